"""Read delivered CSV files from a directory or a landing table and verify their checksums."""

from dataclasses import dataclass
from functools import partial
from typing import Self
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when
from pyspark.sql.pandas.types import from_arrow_schema

from quitanda.functions import file_pieces
from quitanda.operators.landing import audit_checksums, verify_checksum
from quitanda.operators.relational import lookup
from quitanda.sources.files import SharedPath
from quitanda.sources.schemas import ENTITIES
from quitanda.sources.scratch import materialise
from quitanda.sources.shop import required_source
from quitanda.sources.store import empty_table

# Pickle the chunking module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(file_pieces)

CHUNK_BYTES = 1 << 20
# A line of ``sha256sum`` output: the checksum, a space, a text or binary mode flag, and the path.
_MANIFEST_LINE_PATTERN = r"^(\p{XDigit}+) [ *]?(?:\./)?(.+)$"


@dataclass(frozen=True)
class Delivery:
    """``files`` has ``file_path``, ``entity`` and a checksum ``status``: ok, mismatch, unlisted, or listed but absent.

    ``pieces`` has one row per chunk: the landing table columns, the chunk index ``piece`` and the file's ``status``.
    """

    files: DataFrame
    pieces: DataFrame

    @classmethod
    def from_table(cls, landing_df: DataFrame) -> Self:
        """Build a delivery from a landing table, treating each file as a single chunk."""
        chunks_df = landing_df.withColumns(
            {"piece": lit(0), "status": verify_checksum("sha2(content, 256)")}
        )
        return cls(audit_checksums(landing_df).drop("size_bytes"), chunks_df)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        manifest_path: str | None = None,
        piece_bytes: int = CHUNK_BYTES,
    ) -> Self:
        """Read ``.csv`` files recursively. The manifest is ``sha256sum`` output with paths relative to ``folder``.

        A file or subfolder maps to an entity if its name contains the last word of the entity's name:
        ``2018_orders.csv`` to orders, ``order_items/`` to order items and ``translation.csv`` to the category
        translation. A file's landing time is its modification time. Files of any size are streamed and split
        into chunks for parallel parsing.
        """
        folder = SharedPath(spark, folder).qualified()
        with required_source("delivery", folder):
            text_df = spark.read.text(
                folder,
                lineSep="\n",
                recursiveFileLookup=True,
                pathGlobFilter="*.[cC][sS][vV]",
            )
        lines_df = text_df.selectExpr(
            f"substr(url_decode(replace(_metadata.file_path, '+', '%2B')), {len(folder) + 2}) AS file_path",
            "_metadata.file_size AS size",
            "binary(value) AS line",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS number",
        )
        sorted_df = lines_df.repartition("file_path").sortWithinPartitions(
            "file_path", "split", "number"
        )
        chunker = partial(file_pieces.cut_files, piece_bytes=piece_bytes)
        chunks_df = materialise(
            sorted_df.drop("split", "number").mapInArrow(
                chunker, from_arrow_schema(file_pieces.CHUNK_SCHEMA)
            )
        )

        checksums_df = chunks_df.where("sha256 IS NOT NULL").select(
            "file_path", "sha256"
        )
        present_df = _list_files(text_df, folder).join(
            checksums_df, "file_path", "left"
        )
        entity_cases = (
            when(col("file_path").rlike(f"^[^/]*{e.name.split('_')[-1]}"), e.name)
            for e in ENTITIES
        )
        # A file with no lines is either empty or contains only a byte order mark.
        actual_checksum = "coalesce(sha256, sha2(if(length > 0, X'EFBBBF', X''), 256))"
        status = when(col("is_present"), verify_checksum(actual_checksum)).otherwise(
            "absent"
        )
        joined_df = present_df.join(
            _read_manifest_checksums(spark, manifest_path), "file_path", "full"
        )
        files_df = materialise(
            joined_df.withColumns({"entity": coalesce(*entity_cases), "status": status})
        )
        contents_df = chunks_df.selectExpr(
            "file_path", "piece", "string(content) AS content"
        )
        return cls(
            files_df.select("file_path", "entity", "status"),
            lookup(contents_df, files_df, "file_path"),
        )


def _list_files(text_df: DataFrame, folder: str) -> DataFrame:
    """List each ``file_path`` with ``is_present``, ``landed_at`` and ``length``, including empty files readers skip."""
    spark = text_df.sparkSession
    prefix_length = len(urlsplit(folder).path) + 1
    paths = pa.array(
        [unquote(urlsplit(uri).path)[prefix_length:] for uri in text_df.inputFiles()],
        pa.string(),
    )
    metadata_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True
    ).selectExpr(
        f"substr(path, {len(folder) + 2}) AS file_path",
        "modificationTime AS landed_at",
        "length",
    )
    present_df = spark.createDataFrame(pa.table({"file_path": paths})).withColumn(
        "is_present", lit(True)
    )
    return present_df.join(metadata_df, "file_path", "left")


def _read_manifest_checksums(
    spark: SparkSession, manifest_path: str | None
) -> DataFrame:
    with required_source("manifest", manifest_path):
        lines_df = (
            spark.read.text(manifest_path)
            if manifest_path
            else empty_table(spark, "value STRING")
        )
    entries_df = lines_df.where(col("value").rlike(_MANIFEST_LINE_PATTERN))
    by_file = entries_df.groupBy(
        regexp_extract("value", _MANIFEST_LINE_PATTERN, 2).alias("file_path")
    )
    return by_file.agg(
        F.max(regexp_extract("value", _MANIFEST_LINE_PATTERN, 1)).alias("listed_sha256")
    )
