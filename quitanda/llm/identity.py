"""Document keys, and helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import DataFrame

# A document is identified by its id and text hash. Neither key is ever null, and a null id sorts last.
KEY = ["doc_key", "text_key"]
KEY_SCHEMA = "doc_key LONG, text_key LONG"
_KEY_EXPRS = (
    f"coalesce(bigint(doc_id), {2**63 - 1}L) AS doc_key",
    "xxhash64(text) AS text_key",
)
# No intermediate column uses this prefix, so pass-through columns cannot collide with one.
_ORIGINAL_PREFIX = "own_"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def select_with_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Select the ``KEY`` of each row along with the given columns or SQL expressions."""
    return docs.selectExpr(*_KEY_EXPRS, *columns)


def prefix_columns(df: DataFrame) -> list[str]:
    """Return SQL expressions that alias every column ``x`` as ``own_x``."""
    return [
        f"{_quote_identifier(name)} AS {_quote_identifier(_ORIGINAL_PREFIX + name)}"
        for name in df.columns
    ]


def restore_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Select the prefixed columns under their original names, replacing or adding ``columns`` from SQL expressions."""
    original_names = [
        name.removeprefix(_ORIGINAL_PREFIX)
        for name in df.columns
        if name.startswith(_ORIGINAL_PREFIX)
    ]
    select_exprs = {
        name.lower(): f"{_quote_identifier(_ORIGINAL_PREFIX + name)} AS {_quote_identifier(name)}"
        for name in original_names
    }
    return df.selectExpr(
        *(
            select_exprs | {name: f"{expr} AS {name}" for name, expr in columns.items()}
        ).values()
    )


def annotate_docs(docs: DataFrame, annotations: DataFrame, **columns: str) -> DataFrame:
    """Add ``columns`` to ``docs`` through a left join to ``annotations``, which has at most one row per ``KEY``."""
    return restore_columns(
        select_with_key(docs, *prefix_columns(docs)).join(annotations, KEY, "left"),
        **columns,
    )
