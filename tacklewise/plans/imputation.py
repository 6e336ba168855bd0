"""Missing value imputation jobs that preserve incomplete rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tacklewise.functions.vectors import double_array
from tacklewise.operators import statistics
from tacklewise.operators.components import fit_pca
from tacklewise.operators.imputation import (
    add_null_count,
    fill_from_neighbours,
    impute_nulls,
    is_sparse,
)
from tacklewise.operators.repeats import (
    ROW_COUNT_COLUMN,
    deduplicate_with_counts,
    replicate_rows,
)
from tacklewise.plans.cleaning import VARIANCE_EXEMPT_COLUMNS
from tacklewise.plans.examples import (
    EXAMPLE_SOURCES,
    FEATURES,
    LABEL,
    MOVEMENT_FEATURES,
    PLAY_FEATURES,
    cast_to_numeric,
    build_candidate_examples,
)
from tacklewise.session import (
    checkpoint,
    checkpoint_evenly,
    create_report_df,
    run_concurrently,
)
from tacklewise.sources.output import Output
from tacklewise.sources.schemas import FRAME_KEY, PLAY_KEY
from tacklewise.sources.tables import read_table, read_tables

DISCRETE_PLAY_FEATURES = ["quarter", "down", "yards_to_go", "defenders_in_the_box"]

# Features used to measure the distance between plays for KNN imputation of pass length.
GAME_SITUATION_FEATURES = [
    "quarter",
    "down",
    "yards_to_go",
    "yardline_number",
    "absolute_yardline_number",
    "pre_snap_home_score",
    "pre_snap_visitor_score",
]


def impute_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing movement features in tracking with the column mean."""
    return _impute_movement(spark, source_dir, statistics.means)


def impute_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing movement features in tracking with the exact column median."""
    return _impute_movement(spark, source_dir, statistics.medians)


def impute_median_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing movement features with an approximate median from a bounded-size sketch."""
    return _impute_movement(spark, source_dir, statistics.approximate_medians)


def impute_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing discrete play features with the column mode."""
    plays = read_table(spark, source_dir, "plays").selectExpr(
        *PLAY_KEY, *DISCRETE_PLAY_FEATURES
    )
    plays = cast_to_numeric(plays, DISCRETE_PLAY_FEATURES)
    return impute_nulls(plays, statistics.compute_modes(plays, DISCRETE_PLAY_FEATURES))


def impute_knn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute each missing pass length with the mean of the play's five nearest neighbours."""
    plays = read_table(spark, source_dir, "plays").selectExpr(
        *PLAY_KEY, *GAME_SITUATION_FEATURES, "pass_length"
    )
    imputed_df = fill_from_neighbours(
        cast_to_numeric(plays, ["pass_length"]),
        PLAY_KEY,
        ["pass_length"],
        dict.fromkeys(GAME_SITUATION_FEATURES, 1),
    )
    donor_ids_expr = (
        "transform(donors, donor -> concat(donor.game_id, ':', donor.play_id))"
    )
    return imputed_df.selectExpr(
        *PLAY_KEY,
        "pass_length",
        "donors IS NOT NULL AS is_imputed",
        f"coalesce({donor_ids_expr}, array()) AS donors",
    )


def imputed_feature_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop sparse features, impute medians and drop constant features, preserving all rows.

    Writes the CSV directories ``imputed`` and ``stage_counts``. Median imputation does not change
    whether a column is constant, so one set of summary statistics serves both feature filters.
    """
    examples = _read_candidate_examples(spark, source_dir)
    output = Output(spark, output_dir)
    output.claim("imputed_feature_export", "imputed", "stage_counts")
    dense_summaries = _summarise_dense_features(examples)
    selected_features = statistics.select_columns_by_variance(
        dense_summaries, VARIANCE_EXEMPT_COLUMNS
    )
    imputed_df = impute_nulls(
        examples,
        statistics.medians(
            examples, _features_with_nulls(dense_summaries, selected_features)
        ),
    )
    run_concurrently(
        spark,
        lambda: output.write_csv(
            imputed_df.selectExpr(*selected_features, LABEL), "imputed"
        ),
        lambda: output.write_csv(
            _stage_counts(spark, dense_summaries, selected_features), "stage_counts"
        ),
    )
    feature_names = lit(selected_features).alias("feature_names")
    return imputed_df.select(
        *FRAME_KEY,
        LABEL,
        feature_names,
        double_array(selected_features).alias("features"),
    )


def knn_imputed_components_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ten principal components for every labelled frame after KNN imputation.

    Drops sparse features, imputes missing values from the five nearest neighbours, drops constant
    features, then standardises the rest and applies PCA. Writes the Parquet table
    ``components`` and the CSV directory ``stage_counts``.
    """
    examples = _read_candidate_examples(spark, source_dir)
    output = Output(spark, output_dir)
    output.claim("knn_imputed_components_export", "components", "stage_counts")
    dense_summaries = _summarise_dense_features(examples)
    selected_features = statistics.select_columns_by_variance(
        dense_summaries, VARIANCE_EXEMPT_COLUMNS
    )
    imputed_df = checkpoint(
        impute_features_knn(
            examples, {name: dense_summaries[name] for name in selected_features}
        )
    )
    projected_df = fit_pca(imputed_df, selected_features, scaled=True).project(
        imputed_df
    )
    result_df = projected_df.selectExpr(
        *FRAME_KEY, LABEL, "filled_values", "components"
    )
    saved_df, _ = run_concurrently(
        spark,
        lambda: output.save_parquet(result_df, "components"),
        lambda: output.write_csv(
            _stage_counts(spark, dense_summaries, selected_features), "stage_counts"
        ),
    )
    return saved_df


def impute_features_knn(frames: DataFrame, summaries: dict[str, Row]) -> DataFrame:
    """Return the frame key, label, KNN-imputed ``summaries`` features and ``filled_values`` count.

    Play-level features are imputed once per play, so all its frames get the same values and its
    neighbours are not just five frames of one other play. Frame-level features are imputed from
    the nearest frames by those features. Distances are scaled by standard deviation so that angles
    do not dominate small-range features such as down. Duplicate rows count as one neighbour.
    """
    play_features = [name for name in summaries if name in PLAY_FEATURES]
    frame_features = [name for name in summaries if name not in PLAY_FEATURES]
    distinct_plays = frames.selectExpr(*PLAY_KEY, *play_features).distinct()
    distinct_frames = deduplicate_with_counts(
        frames.selectExpr(*FRAME_KEY, LABEL, *frame_features)
    )
    imputed_plays, imputed_frames = run_concurrently(
        frames.sparkSession,
        lambda: checkpoint(_impute_knn_or_mean(distinct_plays, PLAY_KEY, summaries)),
        lambda: _impute_knn_or_mean(distinct_frames, FRAME_KEY, summaries),
    )
    imputed_plays = imputed_plays.withColumnRenamed("filled_values", "filled_in_play")
    joined_df = imputed_frames.join(imputed_plays, PLAY_KEY)
    row_count = max(summary.row_count for summary in summaries.values())
    return replicate_rows(joined_df, FRAME_KEY, ROW_COUNT_COLUMN, row_count).selectExpr(
        *FRAME_KEY, LABEL, *summaries, "filled_values + filled_in_play AS filled_values"
    )


def _impute_movement(
    spark: SparkSession, source_dir: str, statistic: Callable
) -> DataFrame:
    tracking = read_table(spark, source_dir, "tracking").selectExpr(
        *FRAME_KEY, *MOVEMENT_FEATURES
    )
    tracking = cast_to_numeric(tracking, MOVEMENT_FEATURES)
    return impute_nulls(tracking, statistic(tracking, MOVEMENT_FEATURES))


def _read_candidate_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read labelled frames of non-nullified plays, with double features to hold any fill value."""
    examples = build_candidate_examples(
        *read_tables(spark, source_dir, *EXAMPLE_SOURCES)
    )
    cast_exprs = [f"double({feature}) AS {feature}" for feature in FEATURES]
    return checkpoint_evenly(examples.selectExpr(*FRAME_KEY, LABEL, *cast_exprs))


def _summarise_dense_features(df: DataFrame) -> dict[str, Row]:
    """Return summary statistics for the features with enough non-null values to impute."""
    return {
        feature: summary
        for feature, summary in statistics.collect_column_summaries(
            df, FEATURES
        ).items()
        if not is_sparse(summary.row_count - summary.present, summary.row_count)
    }


def _features_with_nulls(
    summaries: dict[str, Row], features: Sequence[str]
) -> list[str]:
    return [
        name for name in features if summaries[name].present < summaries[name].row_count
    ]


def _impute_knn_or_mean(
    df: DataFrame, keys: Sequence[str], summaries: dict[str, Row]
) -> DataFrame:
    """Impute the summarised features in ``df`` with KNN, or with the mean if no row is complete."""
    features = [name for name in summaries if name in df.columns]
    incomplete_features = _features_with_nulls(summaries, features)
    df = add_null_count(df, incomplete_features)
    if not incomplete_features:
        return df
    stddevs = {name: (summaries[name].variance or 1.0) ** 0.5 for name in features}
    imputed_df = fill_from_neighbours(
        checkpoint(df), keys, incomplete_features, stddevs
    ).drop("donors")
    return imputed_df.fillna(
        {name: summaries[name].mean for name in incomplete_features}
    )


def _stage_counts(
    spark: SparkSession, dense: dict[str, Row], kept: Sequence[str]
) -> DataFrame:
    """Return row and column counts per stage, including the label column. No stage drops rows."""
    row_count = dense[kept[0]].row_count
    stages = {"labelled": FEATURES, "dense": dense, "filled": dense, "varying": kept}
    return create_report_df(
        spark,
        [
            (stage_no, stage, row_count, len(stages[stage]) + 1)
            for stage_no, stage in enumerate(stages, 1)
        ],
        "stage_no int, stage string, row_count bigint, column_count int",
    )
