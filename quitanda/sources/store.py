"""Read and write named job outputs."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quitanda.sources.files import PARQUET_CODEC, SharedPath
from quitanda.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

OUTPUT_MARKER = "_QUITANDA_OUTPUT"
# Spark's default JSON format truncates to milliseconds, so timestamps would not round-trip.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_RFC_4180_OPTIONS = {"quote": '"', "escape": '"', "lineSep": "\n"}
_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a null sentinel that is never written, an unquoted empty field reads as null and a quoted one as an empty string.
_KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\uffff"}


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the planner knows is empty, so that joins with it are optimised away."""
    return spark.read.schema(schema).parquet().limit(0)


def _is_complete(spark: SparkSession, path: str) -> bool:
    return SharedPath(spark, f"{path}/_SUCCESS").exists()


def _should_reuse(spark: SparkSession, path: str) -> bool:
    if not _is_complete(spark, path):
        return False
    age = datetime.now(UTC) - SharedPath(spark, f"{path}/_SUCCESS").modified()
    log.warning(
        "Reusing %s, which was built %.1f hours ago", path, age.total_seconds() / 3600
    )
    return True


class Store:
    """Manages job outputs under a root directory, with one subdirectory per output.

    Saving overwrites only the named output, using Spark's commit protocol. To avoid overwriting unrelated
    files, the root directory must be new, empty or an existing store. Every ``save`` method returns the
    DataFrame read back from storage.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )
        if not folder:
            log.info("No output folder was given; writing to %s", self.folder)
        if not SharedPath(spark, self.folder).has_content():
            self.file(OUTPUT_MARKER).write_text(
                "Jobs replace what is in this folder.\n"
            )
        elif not self.file(OUTPUT_MARKER).exists():
            raise FileExistsError(
                f"{self.folder} holds files that no job wrote; choose a new or empty output folder"
            )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def file(self, name: str) -> SharedPath:
        return SharedPath(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether an output is complete, rather than missing or partially written."""
        return _is_complete(self.spark, self.path(name))

    def reuses(self, name: str) -> bool:
        """Like ``has``, but also log the output's age. For jobs that reuse an output instead of recomputing it."""
        return _should_reuse(self.spark, self.path(name))

    def load(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a Parquet table."""
        return self.spark.read.load(self.path(name), "parquet", schema)

    def load_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a Parquet table with columns in schema order, or return an empty DataFrame if it does not exist."""
        df = (
            self.load(name, schema)
            if self.file(name).exists()
            else empty_table(self.spark, schema)
        )
        return df.selectExpr(*schema.names)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table."""
        df.write.mode("overwrite").parquet(self.path(name), compression=PARQUET_CODEC)
        return self.load(name, df.schema)

    def save_partitioned(
        self,
        name: str,
        df: DataFrame,
        partition_column: str,
        rebalance: bool = True,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Write a Parquet table partitioned by ``partition_column``, with each file sorted by ``order``.

        Rebalancing costs a shuffle but produces evenly sized files: it splits a large partition across
        tasks and coalesces a small one into a single file.
        """
        output_df = df.hint("rebalance", partition_column) if rebalance else df
        output_df = (
            output_df.sortWithinPartitions(partition_column, *order)
            if order
            else output_df
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(partition_column).parquet(
            self.path(name), compression=PARQUET_CODEC
        )
        return self.load(name, df.schema).selectExpr(*df.columns)

    def load_csv(
        self, name: str, schema: StructType | str, sep: str = ",", header: bool = True
    ) -> DataFrame:
        """Read CSV with an explicit schema. Values of the wrong type raise an error instead of becoming null."""
        reader = self.spark.read.options(
            **_RFC_4180_OPTIONS, **_KEEP_EMPTY_STRING_OPTIONS
        )
        return reader.csv(
            self.path(name),
            schema=schema,
            sep=sep,
            header=header,
            multiLine=True,
            mode="FAILFAST",
        )

    def save_csv(
        self, name: str, df: DataFrame, sep: str = ",", header: bool = True
    ) -> DataFrame:
        """Write RFC 4180 CSV, preserving surrounding whitespace and line breaks in values."""
        writer = df.write.mode("overwrite").options(
            **_RFC_4180_OPTIONS, **_KEEP_WHITESPACE_OPTIONS
        )
        writer.csv(self.path(name), sep=sep, header=header)
        return self.load_csv(name, df.schema, sep, header)

    def save_json(
        self, name: str, df: DataFrame, compression: str = "none"
    ) -> DataFrame:
        """Write UTF-8 JSON Lines."""
        writer = df.write.mode("overwrite").option("timestampFormat", JSON_TIME_FORMAT)
        writer.json(self.path(name), compression=compression, ignoreNullFields=False)
        return self.spark.read.schema(df.schema).json(self.path(name))


def read_stored_output(
    spark: SparkSession, out_dir: str | None, name: str, schema: str | None = None
) -> DataFrame | None:
    """Read an earlier job's Parquet output from ``out_dir`` and log its age. Return ``None`` if missing or incomplete.

    Partitioned tables require ``schema``, because an empty one has no files to infer it from.
    """
    path = f"{out_dir}/{name}"
    return (
        spark.read.load(path, "parquet", schema)
        if out_dir and _should_reuse(spark, path)
        else None
    )
