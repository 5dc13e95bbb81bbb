"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names of the operators' internal and output columns, plus one name that requires quoting.
CONFLICTING_COLUMNS = "doc_key text_key own_text count node bucket kept runs spans value rank position block score a.b".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words, nearly all distinct."""
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def tokenise(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def make_df(spark: SparkSession, rows, **column_types: pa.DataType) -> DataFrame:
    """Create a DataFrame from tuples with the given column names and types."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from tuples. Omitted trailing columns are null."""
    return make_df(
        spark, rows, **dict(zip(DOCUMENTS_SCHEMA.names, DOCUMENTS_SCHEMA.types))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, a null ID, and a duplicate row."""
    rng = random.Random(99)
    duplicate_row = (9005, random_text(rng, 30))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\n"),
        (9004, random_text(rng, 40_000) + " " + "x" * 100_000),
        duplicate_row,
        duplicate_row,
        (None, "Ünïcödé 🙂 " + random_text(rng, 12)),
    ]


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def find_python_operators(df: DataFrame) -> list[str]:
    """Return the physical plan operators that run Python on the executors."""
    return re.findall(
        r"\w*(?:EvalPython|InPandas|InArrow)\w*",
        df._jdf.queryExecution().executedPlan().toString(),
    )
