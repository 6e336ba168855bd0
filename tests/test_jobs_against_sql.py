"""Compare each job that has an exact SQL equivalent against that query run in DuckDB."""

import pytest

from tacklewise.plans import (
    balancing,
    balancing_sql,
    baselines,
    baselines_sql,
    cleaning,
    cleaning_sql,
    clusters,
    clusters_sql,
    deliveries,
    deliveries_sql,
    features,
    features_sql,
    importance,
    importance_sql,
    imputation,
    imputation_sql,
    leaderboards,
    leaderboards_sql,
    merging,
    merging_sql,
    quality,
    quality_sql,
    storage,
    storage_sql,
)
from tacklewise.streaming import leaderboards as streamed_boards
from tacklewise.streaming import leaderboards_sql as streamed_boards_sql
from tacklewise.streaming import tables as streamed_tables
from tacklewise.streaming import tables_sql as streamed_tables_sql
from tests.expected import assert_same_table, run_sql

SQL_BY_JOB = {
    leaderboards.tackle_leaderboards: leaderboards_sql.FRAME_LEADERBOARDS,
    leaderboards.leaderboards_from_csv: leaderboards_sql.DELIVERED_FRAME_LEADERBOARDS,
    leaderboards.event_leaderboards: leaderboards_sql.ATTEMPT_LEADERBOARDS,
    leaderboards.weekly_team_leaderboards: leaderboards_sql.WEEKLY_TEAM_LEADERBOARDS,
    leaderboards.player_tackle_totals: leaderboards_sql.PLAYER_TOTALS,
    deliveries.weekly_tracking_ingest: deliveries_sql.TRACKING_RECORDS,
    deliveries.plays_file_ingest: deliveries_sql.PLAY_RECORDS,
    deliveries.games_file_ingest: deliveries_sql.GAME_RECORDS,
    deliveries.tackles_file_ingest: deliveries_sql.TACKLE_RECORDS,
    deliveries.cleaned_frames_from_csv: deliveries_sql.DELIVERED_MODELLING_TABLE,
    deliveries.csv_file_audit: deliveries_sql.LINE_COUNTS_BY_FILE,
    deliveries.csv_schema_inference: deliveries_sql.INFERRED_COLUMN_TYPES,
    storage.incremental_week_load: storage_sql.EXAMPLES_BY_WEEK,
    storage.weekly_tracking_store: storage_sql.TRACKING_BY_WEEK,
    storage.plays_csv_roundtrip: storage_sql.UNCHANGED_PLAYS,
    quality.source_table_profile: quality_sql.KEY_STATS,
    quality.missing_value_profile: quality_sql.MISSING_VALUES,
    quality.tracking_preview: quality_sql.FIRST_TRACKING_ROWS,
    quality.week_label_audit: quality_sql.FILE_AND_GAME_WEEKS,
    quality.unmatched_tackles: quality_sql.UNMATCHED_CREDITS,
    merging.merged_frames: merging_sql.MERGED_TABLE,
    merging.join_coverage: merging_sql.ROWS_PER_JOIN,
    merging.cleaning_stage_funnel: merging_sql.ROWS_PER_STAGE,
    cleaning.cleaned_frames_export: cleaning_sql.MODELLING_TABLE,
    cleaning.enriched_frames_export: cleaning_sql.ENRICHED_MODELLING_TABLE,
    cleaning.labelled_frames: cleaning_sql.LABELLED_FRAMES,
    cleaning.single_outcome_frames: cleaning_sql.SINGLE_OUTCOME_FRAMES,
    cleaning.player_body_measures: cleaning_sql.FRAMES_WITH_PLAYER_ATTRIBUTES,
    cleaning.game_clock_seconds: cleaning_sql.PLAY_CLOCKS,
    cleaning.drop_sparse_columns: cleaning_sql.SPARSE_COLUMNS,
    cleaning.variance_threshold: cleaning_sql.VARYING_COLUMNS,
    imputation.impute_mean: imputation_sql.MEAN_IMPUTED_FRAMES,
    imputation.impute_median: imputation_sql.MEDIAN_IMPUTED_FRAMES,
    imputation.impute_mode: imputation_sql.MODE_IMPUTED_PLAYS,
    imputation.imputed_feature_export: imputation_sql.MEDIAN_IMPUTED_FEATURES,
    balancing.class_balance: balancing_sql.CLASS_SIZES,
    balancing.stable_play_split: balancing_sql.FRAMES_BY_PLAY_BUCKET,
    features.standard_scale: features_sql.STANDARDISED_FEATURES,
    features.feature_covariance: features_sql.FEATURE_PAIRS,
    importance.class_correlation_ranking: importance_sql.EXTREME_CORRELATIONS,
    clusters.class_silhouette: clusters_sql.SILHOUETTE_BY_CLASS,
    baselines.confusion_matrix: baselines_sql.RULE_CONFUSION,
    baselines.binary_metrics: baselines_sql.RULE_BINARY_METRICS,
    baselines.weighted_metrics: baselines_sql.RULE_WEIGHTED_METRICS,
    baselines.auc_exact: baselines_sql.AUC_FROM_RANK_SUMS,
    baselines.roc_points: baselines_sql.PASS_ROC_POINTS,
    streamed_tables.stream_weekly_ingest: deliveries_sql.TRACKING_RECORDS,
    streamed_tables.stream_cleaned_frames: streamed_tables_sql.EXAMPLES_WITH_IDS,
    streamed_boards.stream_leaderboards: streamed_boards_sql.TRACKED_FRAME_LEADERBOARDS,
}


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, folder):
    source_dir = request.getfixturevalue(folder)
    expected = run_sql(SQL_BY_JOB[job], source_dir)
    assert expected.num_rows or folder == "empty_dir"
    assert_same_table(job(spark, source_dir), expected)


@pytest.mark.parametrize("folder", ["one_class_dir", "one_example_dir"])
@pytest.mark.parametrize(
    "job",
    [
        cleaning.variance_threshold,
        imputation.imputed_feature_export,
        balancing.class_balance,
        features.standard_scale,
        features.feature_covariance,
        importance.class_correlation_ranking,
        clusters.class_silhouette,
        baselines.weighted_metrics,
        baselines.auc_exact,
    ],
    ids=lambda job: job.__name__,
)
def test_statistics_match_reference_sql_on_degenerate_input(
    spark, request, job, folder
):
    source_dir = request.getfixturevalue(folder)
    assert_same_table(job(spark, source_dir), run_sql(SQL_BY_JOB[job], source_dir))


@pytest.mark.parametrize(
    "job", [merging.merged_frames, merging.join_coverage, merging.cleaning_stage_funnel]
)
def test_joins_fan_out_on_duplicate_source_rows(spark, sources, odd_tables, job):
    source_dir = sources(
        **{table: rows + rows[::3] for table, rows in odd_tables.items()}
    )
    assert_same_table(job(spark, source_dir), run_sql(SQL_BY_JOB[job], source_dir))
