"""Hyperparameter tuning by validation AUC.

MLlib's validators refit PCA for every parameter combination, bin the scores, and report an AUC
even for a fold that lacks a class. Here all candidates share each fold's PCA, AUC is exact, and
an undefined AUC is null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tacklewise.functions.draws import uniform
from tacklewise.operators.joins import union_all
from tacklewise.operators.ranking import with_running_totals
from tacklewise.operators.repeats import ROW_COUNT_COLUMN, CountedRows
from tacklewise.operators.roc import compute_roc_auc, compute_roc_steps
from tacklewise.operators.sampling import SPLIT_SEED
from tacklewise.operators.training import EMPTY_MODEL, TrainingSet, score
from tacklewise.session import checkpoint, map_concurrently


@dataclass(frozen=True)
class Candidate:
    """An estimator and its scoring function. Candidates with the same estimator share one fit."""

    estimator: Estimator
    score: Callable[[PipelineModel, DataFrame], DataFrame] = score


@dataclass(frozen=True)
class TuningResult:
    """Each candidate's mean validation AUC, and the best candidate's index and test AUC."""

    validation_aucs: list[float | None]
    best: int
    test_auc: float | None


def assign_folds(
    counted_rows: CountedRows, keys: list[str], count: int, seed: int = SPLIT_SEED
) -> CountedRows:
    """Add a stratified ``fold`` in [0, ``count``), keeping rows with equal ``keys`` together.

    Groups are sorted by class composition, then randomly, and assigned round-robin. Any class
    that occurs in at least ``count`` groups therefore appears in every fold.
    """
    stratum_expr = expr(f"min({counted_rows.label}) + max({counted_rows.label}) AS mix")
    groups_df = counted_rows.distinct.groupBy(*keys).agg(
        stratum_expr, lit(1).alias("turn")
    )
    ranked_df = with_running_totals(
        groups_df, ["mix", uniform(keys, seed), *keys], ["turn"]
    )
    folds_df = ranked_df.selectExpr(*keys, f"(running_turn - 1) % {count} AS fold")
    return replace(
        counted_rows, distinct=checkpoint(counted_rows.distinct.join(folds_df, keys))
    )


def tune(
    candidates: Sequence[Candidate],
    train: CountedRows,
    folds: Sequence[int],
    test: CountedRows,
    features: Sequence[str],
) -> TuningResult:
    """Validate on ``folds``, refit the best candidate on all of ``train`` and evaluate on ``test``.

    The mean AUC is undefined if any fold's AUC is. Ties go to the earlier candidate.
    """
    splits = [
        (train.where(f"fold != {fold}"), train.where(f"fold = {fold}"))
        for fold in folds
    ]
    aucs = _mean_validation_aucs(candidates, splits, features)
    best_index = max(
        range(len(candidates)), key=lambda i: -1 if aucs[i] is None else aucs[i]
    )
    [test_auc] = _mean_validation_aucs(
        [candidates[best_index]], [(train, test)], features
    )
    return TuningResult(aucs, best_index, test_auc)


def _mean_validation_aucs(
    candidates: Sequence[Candidate],
    splits: Sequence[tuple[CountedRows, CountedRows]],
    features: Sequence[str],
) -> list[float | None]:
    spark = splits[0][0].distinct.sparkSession
    label_column = splits[0][0].label
    estimators = list(dict.fromkeys(candidate.estimator for candidate in candidates))

    def fit_and_score_fold(fold: int) -> DataFrame:
        train, validation = splits[fold]
        models = dict.fromkeys(estimators, EMPTY_MODEL)
        if train.has_both_classes:
            training_set = TrainingSet(train.rows(), features, label_column)
            models = dict(
                zip(
                    estimators,
                    training_set.fit_all(
                        [estimator.copy() for estimator in estimators]
                    ),
                )
            )
        return union_all(
            candidate.score(
                models[candidate.estimator], validation.distinct
            ).selectExpr(
                f"{i} AS candidate",
                f"{fold} AS fold",
                "score",
                label_column,
                ROW_COUNT_COLUMN,
            )
            for i, candidate in enumerate(candidates)
        )

    scores_df = union_all(
        map_concurrently(spark, fit_and_score_fold, range(len(splits)))
    )
    group_by = ["candidate", "fold"]
    auc_df = compute_roc_auc(
        compute_roc_steps(scores_df, label_column, group_by, ROW_COUNT_COLUMN), group_by
    )
    mean_auc_expr = expr(f"IF(count(auc) = {len(splits)}, avg(auc), NULL)")
    mean_aucs = dict(auc_df.groupBy("candidate").agg(mean_auc_expr).collect())
    return [mean_aucs.get(i) for i in range(len(candidates))]
