r"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. Every control token begins with ``<|``, so message text is escaped by
inserting a backslash between those two characters, even if backslashes already separate them. This prevents turn
injection, leaves all other characters unchanged, and is reversed by removing one backslash.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from quitanda.llm.chat_layouts import LAYOUTS, ChatLayout, normalize_turns
from quitanda.llm.identity import prefix_columns, restore_columns
from quitanda.operators.relational import with_column_computed_once

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape_control_tokens(text: Column) -> Column:
    """Escape control tokens so they are treated as literal text."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_control_tokens(text: Column) -> Column:
    """Reverse ``escape_control_tokens``."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_chats(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Apply ``normalize_turns`` to JSON records and add the ``formatted`` text and its ``loss_spans``.

    Each span gives the ``start`` and exclusive ``end`` of one assistant text as zero-based code point offsets. Both
    columns are null if no layout matches. Nulls, duplicates and other columns are handled as in ``normalize_turns``.
    """
    normalized = normalize_turns(records, layouts)
    rendered = with_column_computed_once(
        normalized.selectExpr(*prefix_columns(normalized)),
        "pieces",
        transform("own_turns", _format_turn),
    ).withColumns(
        {
            "formatted": array_join(
                transform(
                    "pieces", lambda turn: concat(turn.head, turn.body, lit(TURN_END))
                ),
                "",
            ),
            "loss_spans": _compute_loss_spans(col("pieces")),
        }
    )
    return restore_columns(rendered, formatted="formatted", loss_spans="loss_spans")


def _format_turn(turn: Column) -> Column:
    """Build a turn's ``head`` and ``body``. Percent-encoding preserves standard roles and keeps others on one line."""
    return struct(
        concat(lit(TURN_START), url_encode(turn.role), lit("\n")).alias("head"),
        escape_control_tokens(turn.text).alias("body"),
        (turn.role == TRAINED_ROLE).alias("is_trained"),
    )


def _compute_loss_spans(formatted_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + length(turn.head)
        end = start + length(turn.body)
        extended_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.is_trained, extended_spans).otherwise(acc.spans)
        return struct((end + len(TURN_END)).alias("length"), spans.alias("spans"))

    initial_state = expr(
        "named_struct('length', 0, 'spans', cast(array() AS ARRAY<STRUCT<start: INT, end: INT>>))"
    )
    return aggregate(
        formatted_turns, initial_state, accumulate_spans, lambda acc: acc.spans
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the exact original turns."""

    def parse_turn(content: Column) -> Column:
        role = substring_index(content, "\n", 1)
        text = substr(content, length(role) + 2)
        return struct(
            url_decode(role).alias("role"), unescape_control_tokens(text).alias("text")
        )

    return transform(
        regexp_extract_all(
            formatted, lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"), 1
        ),
        parse_turn,
    )


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order."""
    return transform(
        loss_spans,
        lambda span: unescape_control_tokens(
            substr(formatted, span.start + 1, span.end - span.start)
        ),
    )
