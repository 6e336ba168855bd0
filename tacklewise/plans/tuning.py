"""Tree ensemble tuning. Folds are grouped by play; holdout plays never affect model selection."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tacklewise.operators.classifiers import boosted_trees, random_forest
from tacklewise.operators.training import score_first_trees
from tacklewise.operators.tuning import Candidate, tune, assign_folds
from tacklewise.plans.examples import (
    FEATURES,
    HOLDOUT_PLAY_PREDICATE,
    read_counted_examples,
)
from tacklewise.session import create_report_df
from tacklewise.sources.schemas import PLAY_KEY

# Hyperparameter values to search, simplest first.
BOOSTING_DEPTHS = (3, 5)
BOOSTING_TREE_COUNTS = (10, 20)
FOREST_DEPTHS = (3, 5, 8)


def boosted_trees_cross_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tune the depth and number of boosted trees with three-fold cross-validation.

    A smaller ensemble is a prefix of a larger one, so each depth is fitted only once per fold.
    """
    boosters = {
        depth: boosted_trees(depth, max(BOOSTING_TREE_COUNTS))
        for depth in BOOSTING_DEPTHS
    }
    grid = {
        (depth, tree_count): Candidate(
            booster, partial(score_first_trees, tree_count=tree_count)
        )
        for depth, booster in boosters.items()
        for tree_count in BOOSTING_TREE_COUNTS
    }
    return create_report_df(
        spark,
        _tuning_rows(spark, source_dir, grid, fold_count=3, validated=range(3)),
        "max_depth int, tree_count int, train_rows bigint, cv_auc double, is_best boolean,"
        " test_auc double",
    )


def forest_validation_tuning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tune the random forest depth, validating on a random quarter of the training plays."""
    grid = {(depth,): Candidate(random_forest(depth)) for depth in FOREST_DEPTHS}
    return create_report_df(
        spark,
        _tuning_rows(spark, source_dir, grid, fold_count=4, validated=[0]),
        "max_depth int, train_rows bigint, validation_auc double, is_best boolean, test_auc double",
    )


def _tuning_rows(
    spark: SparkSession,
    source_dir: str,
    grid: Mapping[tuple, Candidate],
    fold_count: int,
    validated: Sequence[int],
) -> list[tuple]:
    examples = read_counted_examples(spark, source_dir)
    train = assign_folds(
        examples.where(f"NOT {HOLDOUT_PLAY_PREDICATE}"), PLAY_KEY, fold_count
    )
    result = tune(
        list(grid.values()),
        train,
        validated,
        examples.where(HOLDOUT_PLAY_PREDICATE),
        FEATURES,
    )
    rows = []
    for index, (params, auc) in enumerate(zip(grid, result.validation_aucs)):
        is_best = index == result.best
        rows.append(
            (
                *params,
                train.row_count,
                auc,
                is_best,
                result.test_auc if is_best else None,
            )
        )
    return rows
