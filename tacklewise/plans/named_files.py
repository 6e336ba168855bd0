"""Load arbitrarily named source files from a manifest, with control totals to validate the load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tacklewise.operators.joins import union_all
from tacklewise.session import map_concurrently
from tacklewise.sources.csv_files import NamedFile, read_named_files
from tacklewise.sources.output import Output

# Expressions used to average non-numeric columns: string length, or seconds since the Unix epoch.
NUMERIC_EXPR_BY_TYPE = {
    "string": "length({})",
    "timestamp_ntz": "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {}) / 1e6D",
}


def load_listed_files(
    spark: SparkSession, file_list: str, output_dir: str | None = None
) -> DataFrame:
    """Load listed CSV files into five Parquet tables in ``loaded``; return their control totals.

    ``file_list`` is a CSV manifest with a header and each file's ``path``, ``table`` and ``week``.
    """
    strict_reader = spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    manifest_df = strict_reader.csv(file_list, "path string, table string, week int")
    tables = read_named_files(spark, [NamedFile(*row) for row in manifest_df.collect()])
    output = Output(spark, output_dir).claim("load_listed_files", "loaded")
    saved_dfs = map_concurrently(
        spark, lambda name: output.save_parquet(tables[name], f"loaded/{name}"), tables
    )
    return compute_control_totals(dict(zip(tables, saved_dfs)))


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, null count and mean per table (per week for tracking)."""
    return union_all(_compute_table_totals(name, df) for name, df in tables.items())


def _compute_table_totals(table_name: str, df: DataFrame) -> DataFrame:
    is_weekly = table_name == "tracking"
    dtypes = dict((df.drop("week") if is_weekly else df).dtypes)
    stats_exprs = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS row_count,"
        f" count(*) - count({name}) AS null_rows,"
        f" avg(double({NUMERIC_EXPR_BY_TYPE.get(dtype, '{}').format(name)})) AS mean_value)"
        for name, dtype in dtypes.items()
    )
    return (
        df.groupBy(expr(f"{'week' if is_weekly else 'int(NULL)'} AS file_week"))
        .agg(expr(f"array({stats_exprs}) AS figures"))
        .selectExpr(
            f"'{table_name}' AS table_name", "file_week AS week", "inline(figures)"
        )
    )
