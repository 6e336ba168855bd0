import duckdb
import pytest

from tacklewise.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP_SQL,
    queries.benchmark_contamination: queries_sql.CONTAMINATION_SQL,
    queries.near_duplicate_components: queries_sql.JACCARD_COMPONENTS_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = conn.sql(SQL_BY_QUERY[job])
        expected_columns = expected.columns
        expected_rows = expected.fetchall()
    actual_df = job(spark, sample_dir)
    assert actual_df.columns == expected_columns
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected_rows)
