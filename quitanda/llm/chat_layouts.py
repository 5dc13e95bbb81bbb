"""Normalize chat records from different layouts into canonical turns.

A record's fingerprint is a hash of its nested field paths. Layout detection runs once per distinct fingerprint rather
than per record, against a list of declarative mappings. The matching layout extracts turns with Spark's JSON functions.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from quitanda.llm.identity import prefix_columns, restore_columns
from quitanda.llm.workspace import Workspace
from quitanda.operators.relational import lookup

# Raise the JSON parser's default string length limit of 20 million characters.
JSON_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def _get_json_field(record: Column, path: str, data_type: str = "string") -> Column:
    """Extract the value at a dotted path from a JSON string. Objects read as strings are returned as JSON."""
    name, _, remaining_path = path.partition(".")
    value = from_json(
        record, f"`{name}` {'string' if remaining_path else data_type}", JSON_OPTIONS
    )[name]
    return (
        _get_json_field(value, remaining_path, data_type) if remaining_path else value
    )


def _build_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class SingleTurnSource:
    """Maps the text at a path such as ``input.question`` to one turn with a fixed role.

    A non-empty ``appendix`` is appended after a blank line. An ``optional`` turn is omitted if its text is missing.
    """

    role: str
    text: str
    appendix: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.text]

    def turns(self, record: Column) -> Column:
        text = _get_json_field(record, self.text)
        appendix = (
            [nullif(_get_json_field(record, self.appendix), lit(""))]
            if self.appendix
            else []
        )
        turn = _build_turn(lit(self.role), concat_ws("\n\n", text, *appendix))
        return array_compact(
            array(when(text.isNotNull(), turn) if self.optional else turn)
        )


@dataclass(frozen=True)
class MessageArraySource:
    """Maps each element of the array at ``path`` to a turn. ``role`` and ``text`` are paths within an element.

    If the text is itself an array, ``part`` is the path to the text in each of its elements. ``aliases`` maps
    the layout's role names to canonical ones; unmapped names are unchanged.
    """

    path: str
    role: str
    text: str
    part: str | None = None
    aliases: tuple[tuple[str, str], ...] = ()

    def required_paths(self) -> list[str]:
        return [
            f"{self.path}[].{self.role}",
            f"{self.path}[].{self.text}" + (f"[].{self.part}" if self.part else ""),
        ]

    def turns(self, record: Column) -> Column:
        return transform(
            _get_json_field(record, self.path, "array<string>"),
            lambda message: self._turn_of(message),
        )

    def _turn_of(self, message: Column) -> Column:
        raw_role = _get_json_field(message, self.role)
        text = _get_json_field(message, self.text)
        if self.part:
            parts = transform(
                _get_json_field(message, self.text, "array<string>"),
                lambda part: _get_json_field(part, self.part),
            )
            text = coalesce(array_join(parts, ""), text)
        return _build_turn(
            coalesce(
                *(when(raw_role == alias, role) for alias, role in self.aliases),
                raw_role,
            ),
            text,
        )


@dataclass(frozen=True)
class ChatLayout:
    """A named schema mapping that matches records containing every path required by its turn sources."""

    name: str
    sources: tuple[SingleTurnSource | MessageArraySource, ...]

    def fits(self, paths: Column) -> Column:
        required = [path for source in self.sources for path in source.required_paths()]
        return size(array_except(lit(required), paths)) == 0

    def turns(self, record: Column) -> Column:
        return concat(*(source.turns(record) for source in self.sources))


_SYSTEM_TURN = SingleTurnSource("system", "system", optional=True)
# Common layouts in public instruction and chat datasets. The first match is used.
LAYOUTS = (
    ChatLayout(
        "message_parts",
        (_SYSTEM_TURN, MessageArraySource("messages", "role", "content", part="text")),
    ),
    ChatLayout(
        "messages", (_SYSTEM_TURN, MessageArraySource("messages", "role", "content"))
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_TURN,
            MessageArraySource(
                "conversations",
                "from",
                "value",
                aliases=(("human", "user"), ("gpt", "assistant")),
            ),
        ),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            SingleTurnSource("user", "instruction", appendix="input"),
            SingleTurnSource("assistant", "output"),
        ),
    ),
    ChatLayout(
        "context",
        (
            _SYSTEM_TURN,
            SingleTurnSource("user", "instruction", appendix="context"),
            SingleTurnSource("assistant", "response"),
        ),
    ),
    ChatLayout(
        "completion",
        (
            _SYSTEM_TURN,
            SingleTurnSource("user", "prompt"),
            SingleTurnSource("assistant", "completion"),
        ),
    ),
    ChatLayout(
        "response",
        (
            _SYSTEM_TURN,
            SingleTurnSource("user", "prompt"),
            SingleTurnSource("assistant", "response"),
        ),
    ),
    ChatLayout(
        "question",
        (
            _SYSTEM_TURN,
            SingleTurnSource("user", "question"),
            SingleTurnSource("assistant", "answer"),
        ),
    ),
)


def extract_field_paths(record: str | None) -> list[str]:
    """Return the sorted field paths of a JSON string, such as ``messages[].role``, or an empty list if parsing fails."""
    try:
        stack = [("", json.loads(record or "null"))]
    except (ValueError, RecursionError):
        return []
    paths = set()
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            fields = [
                (f"{path}.{name}" if path else name, child)
                for name, child in value.items()
            ]
            paths.update(name.encode(errors="replace").decode() for name, _ in fields)
            stack += fields
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
    return sorted(paths)


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` columns derived from each row's JSON ``record``.

    Each turn has a ``role`` and an untruncated ``text``, with nulls replaced by empty strings. The fingerprint is
    independent of values and field order. Null, malformed or unrecognized records get a null layout and null turns,
    so they can be counted and mapped later. Duplicate rows are preserved. Other columns pass through unless an
    output column overwrites them. Empty input returns an empty result.
    """

    def extract_batch_paths(texts: pa.Array) -> pa.Array:
        return pa.array(
            (extract_field_paths(text.as_py()) for text in texts), pa.list_(pa.string())
        )

    paths = arrow_udf(extract_batch_paths, "array<string>")("own_record")
    fingerprinted = records.selectExpr(*prefix_columns(records)).withColumn(
        "paths", paths
    )
    fingerprinted = fingerprinted.withColumn("fingerprint", xxhash64("paths"))
    first_match = coalesce(
        *(when(layout.fits(col("paths")), layout.name) for layout in layouts)
    )
    with Workspace(records.sparkSession) as workspace:
        schemas = fingerprinted.select("fingerprint", "paths").distinct()
        layout_lookup = workspace.keep(
            schemas.select("fingerprint", first_match.alias("layout"))
        )
    with_layout = lookup(
        fingerprinted.drop("paths"), layout_lookup, "fingerprint", "left"
    )
    turns = (
        when(col("layout") == layout.name, layout.turns(col("own_record")))
        for layout in layouts
    )
    normalized = with_layout.withColumn("turns", coalesce(*turns))
    return restore_columns(
        normalized, fingerprint="fingerprint", layout="layout", turns="turns"
    )


def rows_to_json_records(rows: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Aggregate (``conv_id``, ``turn``, ``role``, ``text``) rows into a JSON ``record`` per ``conv_id`` and ``part``.

    Long conversations are split into parts so that no task has to hold a whole one in memory. Concatenating the
    formatted texts in ``part`` order gives the full formatted conversation. Null turns sort last, and ties are broken
    by role and text. Duplicate rows become duplicate turns, and rows with a null id form a single conversation.
    """
    turn_sql = f"coalesce(bigint(turn), {2**63 - 1}L)"
    parts = rows.groupBy("conv_id", expr(f"{turn_sql} div {turns_per_part} AS part"))
    entry_sql = f"struct({turn_sql} AS turn, coalesce(role, '') AS role, coalesce(text, '') AS text)"
    messages_sql = f"transform(sort_array(collect_list({entry_sql})), t -> named_struct('role', t.role, 'content', t.text))"
    return parts.agg(
        expr(f"to_json(named_struct('messages', {messages_sql})) AS record")
    )
