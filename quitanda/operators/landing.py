"""Parse landed CSV files into records. The input has one row per file, with its ``content``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, lit, posexplode

from quitanda.functions import csv_text
from quitanda.operators.relational import with_column_computed_once
from quitanda.sources.schemas import Entity


def _split_raw_records(files: DataFrame) -> DataFrame:
    raw_records = files.select(
        "*", posexplode(csv_text.records("content")).alias("position", "record")
    )
    return raw_records.drop("content").filter("position > 0")


def parse_file_records(files: DataFrame) -> DataFrame:
    """Return one row per record after each file's header, with the file metadata, ``position`` and ``fields``."""
    return with_column_computed_once(
        _split_raw_records(files), "fields", csv_text.fields("record")
    ).drop("record")


def clean_records(files: DataFrame) -> DataFrame:
    """Return a single-line ``clean_line`` and a field count for every record after each file's header."""
    return _split_raw_records(files).select(
        "entity",
        "file_path",
        F.size(csv_text.fields("record")).alias("n_fields"),
        csv_text.safe_line("record").alias("clean_line"),
    )


def record_counts(files: DataFrame) -> DataFrame:
    """Count the ``clean_records`` rows per file, including empty and header-only files."""
    record_count = greatest(F.size(csv_text.records("content")) - 1, lit(0))
    return files.select(
        "file_path", "entity", record_count.cast("bigint").alias("clean_records")
    )


def map_fields_to_columns(
    records: DataFrame, entity: Entity, *passthrough_columns: str
) -> DataFrame:
    """Map fields to an entity's columns by position. Empty and missing fields become null; extra fields are dropped."""
    column_exprs = [
        f"nullif(get(fields, {position}), '') AS {column}"
        for position, column in enumerate(entity.columns)
    ]
    return records.selectExpr(*passthrough_columns, *column_exprs)


def verify_checksum(actual_sha256: str) -> Column:
    """Compare a file's SHA-256 with its ``listed_sha256``, returning ``ok``, ``mismatch`` or ``unlisted``."""
    return expr(f"""CASE
            WHEN coalesce(trim(listed_sha256), '') = '' THEN 'unlisted'
            WHEN translate(trim(listed_sha256), 'ABCDEF', 'abcdef') = {actual_sha256} THEN 'ok'
            ELSE 'mismatch'
        END""")


def audit_checksums(files: DataFrame) -> DataFrame:
    """Report each file's size and whether its SHA-256 matches the sender's checksum."""
    size = expr("CAST(octet_length(content) AS BIGINT) AS size_bytes")
    return files.select(
        "file_path",
        "entity",
        size,
        verify_checksum("sha2(content, 256)").alias("status"),
    )


def summarise_file_volumes(files: DataFrame) -> DataFrame:
    """Count files, bytes and line feeds per entity."""
    return files.groupBy("entity").agg(
        count("*").alias("files"),
        expr("sum(octet_length(content)) AS raw_bytes"),
        expr(
            "sum(octet_length(content) - octet_length(replace(content, chr(10), ''))) AS raw_lines"
        ),
    )
