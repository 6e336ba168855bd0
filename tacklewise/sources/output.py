"""Read and write named datasets under an output directory."""

import uuid
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tacklewise.session import new_temp_path, make_dir, path_exists, unsorted_writes

QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Whitespace is preserved. Null is written as an empty field and the empty string as "".
CSV_DIALECT = {
    **QUOTE_ESCAPE_OPTIONS,
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A multiline CSV file is not splittable and is read by a single task, so keep files small.
CSV_ROWS_PER_FILE = 1_000_000


class Output:
    """A job's output directory.

    A job claims all its datasets before writing any. Writing a dataset overwrites its previous
    version and leaves the rest of the directory untouched. If no location is given, a new directory
    under ``spark.checkpoint.dir`` is used.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or new_temp_path(spark, "output")
        self._claimed: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def claim(self, owner: str, *datasets: str) -> "Output":
        """Reserve ``datasets`` for the job ``owner``. Raise if one exists that it does not own."""

        def exists(name: str) -> bool:
            return path_exists(self.spark, self.path(name))

        new_datasets = [
            name for name in datasets if not exists(f"_datasets/{name}/{owner}")
        ]
        for name in new_datasets:
            if exists(name) or exists(f"_datasets/{name}"):
                raise FileExistsError(
                    f"{self.path(name)} does not belong to {owner}. Choose another output folder."
                )
        for name in new_datasets:
            make_dir(self.spark, self.path(f"_datasets/{name}/{owner}"))
        self._claimed.update(datasets)
        return self

    def own_path(self, name: str) -> str:
        """Return the write path for ``name``, which must be a claimed dataset or inside one."""
        if name.split("/")[0] not in self._claimed:
            raise ValueError(f"The dataset {name} has not been claimed.")
        return self.path(name)

    def write_csv(self, df: DataFrame, name: str) -> None:
        writer = df.write.options(**CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE)
        writer.csv(self.own_path(name), mode="overwrite")

    def read_csv(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a CSV dataset with one record per line, failing on any ``schema`` mismatch."""
        return self.spark.read.options(**CSV_DIALECT).csv(
            self.path(name), schema, mode="FAILFAST"
        )

    def read_csv_as_text(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Read a multiline CSV dataset with every column as a string, exactly as written."""
        # With the default nullValue, the reader would also convert a quoted "" to null.
        null_sentinel = uuid.uuid4().hex
        return self.spark.read.options(**CSV_DIALECT).csv(
            self.path(name),
            ", ".join(f"{column} string" for column in columns),
            multiLine=True,
            nullValue=null_sentinel,
            mode="FAILFAST",
        )

    def save_csv(self, df: DataFrame, name: str) -> DataFrame:
        """Write a CSV dataset and read it back."""
        self.write_csv(df, name)
        return self.read_csv(name, df.schema)

    def write_parquet(
        self, df: DataFrame, name: str, partition_by: str | None = None
    ) -> None:
        writer = df.write.option("partitionOverwriteMode", "static")
        with unsorted_writes(df.sparkSession) if partition_by else nullcontext():
            writer.parquet(
                self.own_path(name), mode="overwrite", partitionBy=partition_by
            )

    def read_parquet(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def save_parquet(
        self, df: DataFrame, name: str, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and read it back, preserving column order."""
        self.write_parquet(df, name, partition_by)
        return self.read_parquet(name, df.schema).selectExpr(*df.columns)
