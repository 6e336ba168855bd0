import pytest

from tacklewise.operators.classifiers import boosted_trees
from tacklewise.operators.repeats import CountedRows
from tacklewise.operators.training import TrainingSet, score, score_first_trees
from tacklewise.operators.tuning import assign_folds
from tacklewise.plans import tuning
from tests import made_up
from tests.expected import assert_same_table, load_expected_examples

# Maps each job to its hyperparameter grid and model selection metric.
TUNING_JOBS = {
    tuning.boosted_trees_cross_validation: (
        [(3, 10), (3, 20), (5, 10), (5, 20)],
        "cv_auc",
    ),
    tuning.forest_validation_tuning: ([(3,), (5,), (8,)], "validation_auc"),
}


@pytest.mark.parametrize("job", TUNING_JOBS)
def test_best_params_generalize_to_held_out_plays(spark, large_dir, job):
    grid, metric = TUNING_JOBS[job]
    rows = sorted(job(spark, large_dir).collect())
    assert [row[: len(grid[0])] for row in rows] == grid
    assert {row.train_rows for row in rows} == {
        (load_expected_examples(large_dir).play_id % 5 != 0).sum()
    }
    assert len({row[metric] for row in rows}) == len(grid)
    [best] = [row for row in rows if row.is_best]
    assert best == max(rows, key=lambda row: row[metric])
    assert [row for row in rows if row.test_auc is not None] == [best]
    assert best.test_auc >= 0.65
    assert best[metric] == pytest.approx(best.test_auc, abs=0.1)


@pytest.mark.parametrize("job", TUNING_JOBS)
def test_selects_simplest_params_when_auc_is_undefined(spark, one_class_dir, job):
    grid, metric = TUNING_JOBS[job]
    rows = sorted(job(spark, one_class_dir).collect())
    assert [row.is_best for row in rows] == [True] + [False] * (len(grid) - 1)
    assert {(row[metric], row.test_auc) for row in rows} == {(None, None)}


def test_held_out_plays_do_not_leak_into_model_selection(
    spark, odd_dir, relabelled_dir
):
    first, second = (
        tuning.forest_validation_tuning(spark, d) for d in (odd_dir, relabelled_dir)
    )
    assert_same_table(first.drop("test_auc"), second.drop("test_auc"))
    test_aucs = [
        report.filter("is_best").first().test_auc for report in (first, second)
    ]
    assert sum(test_aucs) == pytest.approx(1)


def test_folds_keep_groups_intact_and_stratify_minority_class(spark):
    df = spark.range(6000).selectExpr(
        "id", "id DIV 4 AS play", "int(id % 2000 > 0) AS label"
    )
    folds_df = assign_folds(
        CountedRows.stored(df, ["id"], "label"), ["play"], 3
    ).distinct
    play_counts_df = folds_df.select("fold", "play").distinct().groupBy("fold").count()
    assert folds_df.count() == 6000 and dict(play_counts_df.collect()) == {
        0: 500,
        1: 500,
        2: 500,
    }
    assert sorted(row.fold for row in folds_df.filter("label = 0").collect()) == [
        0,
        1,
        2,
    ]


def test_cv_auc_is_null_when_a_fold_is_missing_a_class(spark, sources):
    play_ids = [1, 2, 3, 4, 6, 7, 8]
    missed_ids = (1, 2)
    source_dir = sources(
        tracking=[
            made_up.make_frame(play_id=n, dis=float(n in missed_ids)) for n in play_ids
        ],
        plays=[made_up.make_play(play_id=n) for n in play_ids],
        tackles=[
            made_up.make_tackle(play_id=n, made=n not in missed_ids) for n in play_ids
        ],
    )
    rows = tuning.boosted_trees_cross_validation(spark, source_dir).collect()
    assert [row.cv_auc for row in rows] == [None] * 4


def test_truncated_boosted_ensemble_matches_smaller_model(spark):
    df = spark.range(300).selectExpr(
        "id % 17 AS a", "id % 5 AS b", "int(id % 17 > id % 7) AS y"
    )
    small_model, large_model = TrainingSet(df, ["a", "b"], "y").fit_all(
        boosted_trees(2, n) for n in (3, 6)
    )
    expected = score(small_model, df).selectExpr(*df.columns, "margin AS score")
    assert_same_table(score_first_trees(large_model, df, 3), expected)
