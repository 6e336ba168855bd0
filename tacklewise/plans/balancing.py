"""Jobs that build training and test sets balanced between missed and made tackles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tacklewise.operators.components import PrincipalComponents, fit_pca
from tacklewise.operators.repeats import (
    REPEAT_NO_COLUMN,
    ROW_COUNT_COLUMN,
    CountedRows,
    replicate_rows,
)
from tacklewise.operators.sampling import (
    COPY_NO_COLUMN,
    balance_exactly,
    oversample,
    random_split,
    split_by_key_hash,
)
from tacklewise.plans.examples import (
    EXAMPLE_SOURCES,
    FEATURES,
    HOLDOUT_PLAY_PREDICATE,
    LABEL,
    STORED_COLUMNS,
    read_counted_examples,
    require_examples,
    build_weighted_examples,
)
from tacklewise.session import checkpoint, map_concurrently, run_concurrently
from tacklewise.sources.output import Output
from tacklewise.sources.schemas import FRAME_KEY, PLAY_KEY
from tacklewise.sources.tables import read_table, read_tables

BALANCED_DATASETS = ("train", "test", "train_pca", "test_pca")

# Components as JSON, rounded to six decimals because the last digits depend on summation order.
COMPONENTS_JSON = (
    "to_json(transform(components, x -> rint(x * 1e6D) / 1e6D)) AS pca_features_str"
)


def balance_and_split(examples: CountedRows) -> DataFrame:
    """Oversample the examples, assign each row a random ``split`` and checkpoint the result.

    Copies of one example can end up in both splits, and this data leakage inflates test metrics.
    ``leak_free_training_sets`` avoids it.
    """
    id_columns = [*examples.keys, REPEAT_NO_COLUMN, COPY_NO_COLUMN]
    return checkpoint(
        oversample(examples).withColumn("split", random_split(id_columns))
    )


def side(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split, 'train' or 'test'."""
    return df.filter(f"split = '{split}'")


def save_feature_datasets(df: DataFrame, output: Output) -> None:
    """Write the features and label to the ``train`` and ``test`` CSV directories."""

    def save_split(split: str) -> None:
        output.write_csv(side(df, split).selectExpr(*STORED_COLUMNS), split)

    map_concurrently(output.spark, save_split, ["train", "test"])


def save_balanced_datasets(
    df: DataFrame, pca: PrincipalComponents, output: Output
) -> None:
    """Write the four ``BALANCED_DATASETS`` from the same sample and split."""
    projected_df = pca.project(df)

    def save_components(split: str) -> None:
        output.write_csv(
            side(projected_df, split).selectExpr(COMPONENTS_JSON), f"{split}_pca"
        )

    run_concurrently(
        output.spark,
        lambda: save_feature_datasets(df, output),
        lambda: save_components("train"),
        lambda: save_components("test"),
    )


def balanced_train_test_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample, split 80/20, project onto ten principal components and write four CSV datasets.

    Returns each distinct example with its row count in each split.
    """
    split_df = balance_and_split(
        require_examples(read_counted_examples(spark, source_dir))
    )
    output = Output(spark, output_dir).claim(
        "balanced_train_test_export", *BALANCED_DATASETS
    )
    pca = fit_pca(side(split_df, "train"), FEATURES)
    save_balanced_datasets(split_df, pca, output)
    example_counts_df = split_df.groupBy(
        *FRAME_KEY, *FEATURES, LABEL, ROW_COUNT_COLUMN
    ).agg(
        expr("count_if(split = 'train') AS train_rows"),
        expr("count_if(split = 'test') AS test_rows"),
    )
    return pca.project(example_counts_df).selectExpr(
        *FRAME_KEY, LABEL, ROW_COUNT_COLUMN, "train_rows", "test_rows", COMPONENTS_JSON
    )


def leak_free_training_sets(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out whole plays, oversample only the training plays, and write ``train`` and ``test``.

    Returns each distinct example with its split and the number of rows written for it.
    """
    examples = read_counted_examples(spark, source_dir)
    train_df, test_df = run_concurrently(
        spark,
        lambda: oversample(examples.where(f"NOT {HOLDOUT_PLAY_PREDICATE}")).drop(
            COPY_NO_COLUMN
        ),
        examples.where(HOLDOUT_PLAY_PREDICATE).rows,
    )
    split_df = train_df.selectExpr("*", "'train' AS split").union(
        test_df.selectExpr("*", "'test' AS split")
    )
    output = Output(spark, output_dir).claim("leak_free_training_sets", "train", "test")
    save_feature_datasets(split_df, output)
    grouped_by_example = split_df.groupBy(*FRAME_KEY, LABEL, "split", ROW_COUNT_COLUMN)
    return grouped_by_example.agg(expr("count(*) AS written_rows"))


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each class's size and the oversampling needed to match the majority class."""
    examples_df = build_weighted_examples(
        *read_tables(spark, source_dir, *EXAMPLE_SOURCES)
    )
    class_sizes_df = examples_df.groupBy(LABEL).agg(
        expr(f"sum({ROW_COUNT_COLUMN}) AS row_count")
    )
    class_stats_df = class_sizes_df.selectExpr(
        "*",
        "row_count / sum(row_count) OVER () AS share",
        f"{LABEL} = min_by({LABEL}, struct(row_count, {LABEL})) OVER () AS is_minority",
        "max(row_count) OVER () - row_count AS shortfall",
    )
    return class_stats_df.selectExpr("*", "shortfall / row_count AS sampling_ratio")


def oversample_minority(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all examples plus random minority copies that balance the classes in expectation."""
    oversampled_df = oversample(read_counted_examples(spark, source_dir))
    return oversampled_df.selectExpr(
        *FRAME_KEY, f"{COPY_NO_COLUMN} > 0 AS is_copy", *STORED_COLUMNS
    )


def oversample_exact(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Parquet table ``balanced`` with exactly equal class sizes.

    Returns each distinct example with its row count before and after oversampling.
    """
    examples = read_counted_examples(spark, source_dir)
    target_counts_df = balance_exactly(examples)
    balanced_df = replicate_rows(
        target_counts_df, FRAME_KEY, "balanced_rows", 2 * examples.row_count
    )
    output = Output(spark, output_dir).claim("oversample_exact", "balanced")
    output.write_parquet(balanced_df.selectExpr(*STORED_COLUMNS), "balanced")
    return target_counts_df.selectExpr(
        *FRAME_KEY, LABEL, ROW_COUNT_COLUMN, "balanced_rows"
    )


def random_train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each example independently to 'train' or 'test' in a random 80/20 split."""
    examples_df = read_counted_examples(spark, source_dir).rows()
    split_df = examples_df.withColumn(
        "split", random_split([*FRAME_KEY, REPEAT_NO_COLUMN])
    )
    return split_df.selectExpr(*FRAME_KEY, *STORED_COLUMNS, "split")


def stable_play_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split tracking 80/20 by play key hash, so loading later weeks never changes an assignment."""
    return split_by_key_hash(
        read_table(spark, source_dir, "tracking").selectExpr(*FRAME_KEY), PLAY_KEY
    )
