"""Deduplicate runs of lines across and within documents, keeping the first occurrence.

Each line is hashed to an id, and a suffix array is built over the id sequences. Suffixes that begin with the same run
fall in one interval of the array, and all but the earliest are duplicates. A unique line cannot be part of a repeated
run, so the sequences are split there and most lines never enter the array. Only built-in Spark operators are used,
and the texts are shuffled once, to apply the deletions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    size,
    sort_array,
)

from quitanda.llm.identity import KEY, annotate_docs, select_with_key
from quitanda.llm.suffix_array import build_suffix_array, with_intervals
from quitanda.llm.workspace import Workspace
from quitanda.operators.relational import with_column_computed_once, lookup
from quitanda.sources.scratch import releasing_scratch

_DOC_KEY_SQL = ", ".join(KEY)
_REMOVE_RUNS_SQL = r"""transform(array(split(own_text, '\n')), lines -> array_join(flatten(zip_with(
    array_prepend(runs.last_line, 0), array_append(runs.first_line, size(lines) + 1),
    (after, before) -> slice(lines, after + 1, before - after - 1))), '\n'))[0]"""


@dataclass(frozen=True)
class RunSettings:
    """A repeated run is deleted if it meets either size threshold, occurs ``min_occurrences`` times, or is a whole text.

    Other repeats, such as a "Yes." in two or three places, are treated as coincidental.
    """

    min_lines: int = 3
    min_chars: int = 30
    min_occurrences: int = 10

    def __post_init__(self):
        if self.min_lines < 1:
            raise ValueError("min_lines must be at least 1")


DEFAULTS = RunSettings()


@releasing_scratch()
def delete_repeated_runs(
    docs: DataFrame, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Remove from each ``text`` the runs of lines that also occur earlier, ordered by ``doc_id`` and line number.

    ``deleted_runs`` lists the 1-based ``first_line`` and ``last_line`` of each maximal deleted range.
    ``longest_shared_run`` is the most consecutive lines that the text shares with any other location, earlier or
    later. Lines are compared after trimming spaces, tabs and carriage returns. Blank lines do not interrupt a run,
    and are deleted only inside a deleted run. The first occurrence of every line is kept.

    Null and empty texts are unchanged, and a text may become empty. A null id sorts last; different texts with the
    same id are ordered by hash. Duplicate rows are treated as one document and all get the same result. Other
    columns pass through, unless a new one replaces them. Empty input yields an empty result.
    """
    with Workspace(docs.sparkSession) as workspace:
        lines = workspace.store(_explode_lines(docs))
        sequences = workspace.store(_build_repeated_sequences(lines, settings))
        workspace.release(lines)
        suffixes = build_suffix_array(sequences, workspace)
        runs = _merge_overlapping_runs(
            _find_duplicate_runs(suffixes, sequences, settings)
        )
        annotations = workspace.keep(
            _find_longest_matches(suffixes, sequences).join(runs, KEY, "left")
        )
    return annotate_docs(
        docs,
        annotations,
        text=f"if(runs IS NULL, own_text, {_REMOVE_RUNS_SQL})",
        deleted_runs="coalesce(runs, array())",
        longest_shared_run="coalesce(longest, 0)",
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line: its ``ordinal`` among those, ``line`` number, ``chars`` and hash ``symbol``.

    ``total`` is the number of non-blank lines in the text.
    """
    trimmed_sql = r"transform(split(text, '\n'), line -> btrim(line, ' \t\r'))"
    line_struct_sql = "struct(i + 1 AS line, length(line) AS chars, shiftrightunsigned(xxhash64(line), 1) AS symbol)"
    non_blank_sql = f"filter(transform({trimmed_sql}, (line, i) -> {line_struct_sql}), line -> line.chars > 0)"
    line_arrays = with_column_computed_once(
        select_with_key(docs, "text"), "filled", expr(non_blank_sql)
    ).withColumn("total", size("filled"))
    exploded = line_arrays.selectExpr(
        *KEY, "total", "posexplode(filled) AS (ordinal, entry)"
    )
    return exploded.select(*KEY, "total", "ordinal", "entry.*")


def _build_repeated_sequences(lines: DataFrame, settings: RunSettings) -> DataFrame:
    """Build the suffix array input: sequences of consecutive lines that each occur more than once.

    ``ends`` describes the runs of 1, 2, ... ``min_lines`` lines starting at each row: the ``last_line``, which is null
    past the end of the sequence, and whether the run ``is_large`` enough to delete regardless of frequency.
    """
    repeated_lines = lookup(
        lines,
        lines.groupBy("symbol").count().filter("count > 1"),
        "symbol",
        "left_semi",
    )
    sequence_id_sql = f"ordinal - row_number() OVER (PARTITION BY {_DOC_KEY_SQL} ORDER BY ordinal) AS stretch"
    window = f"PARTITION BY {_DOC_KEY_SQL}, stretch ORDER BY ordinal"

    def run_end_sql(run_length: int) -> str:
        chars_sql = f"sum(chars) OVER ({window} ROWS BETWEEN CURRENT ROW AND {run_length - 1} FOLLOWING)"
        is_large_sql = f"{run_length} = {settings.min_lines} OR {chars_sql} >= {settings.min_chars} OR {run_length} = total"
        return f"struct(lead(line, {run_length - 1}) OVER ({window}) AS last_line, {is_large_sql} AS is_large)"

    sequences = (
        repeated_lines.distinct()
        .selectExpr("*", sequence_id_sql)
        .selectExpr(
            *KEY,
            "line",
            "symbol",
            f"count(*) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS length",
            f"row_number() OVER ({window}) AS place",
            f"array({', '.join(run_end_sql(i + 1) for i in range(settings.min_lines))}) AS ends",
        )
    )
    sorted_sequences = sequences.withColumn(
        "remaining", expr("length - place + 1")
    ).sortWithinPartitions(*KEY, "line")
    return sorted_sequences.withColumn("position", monotonically_increasing_id()).drop(
        "place"
    )


def _find_duplicate_runs(
    suffixes: DataFrame, sequences: DataFrame, settings: RunSettings
) -> DataFrame:
    """Find large or frequent runs, from ``line`` to ``last_line``, excluding the earliest in each interval.

    A longer repeated run is a chain of overlapping runs of ``min_lines`` lines, so deeper intervals are not needed.
    """
    suffix_intervals = with_intervals(suffixes, range(1, settings.min_lines + 1)).join(
        sequences, "position"
    )
    runs = suffix_intervals.selectExpr(
        *KEY, "line", "intervals", "posexplode(ends) AS (depth, run)"
    )
    runs = runs.selectExpr(
        *KEY, "line", "depth", "run.*", "intervals[depth] AS start"
    ).filter("last_line IS NOT NULL")
    location_sql = f"struct({_DOC_KEY_SQL}, line)"
    first_occurrences = runs.groupBy("depth", "start").agg(
        expr(f"min({location_sql}) AS earliest"), count("*").alias("members")
    )
    duplicate_runs = lookup(runs, first_occurrences, ["depth", "start"]).filter(
        f"{location_sql} > earliest"
    )
    return duplicate_runs.filter(f"is_large OR members >= {settings.min_occurrences}")


def _merge_overlapping_runs(duplicate_runs: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent duplicate runs into one ``runs`` array per document."""
    window = f"PARTITION BY {_DOC_KEY_SQL} ORDER BY line, last_line"
    prev_end_sql = f"max(last_line) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = duplicate_runs.selectExpr(
        *KEY, "line", "last_line", f"line > {prev_end_sql} + 1 AS starts_anew"
    )
    grouped_runs = flagged.selectExpr(
        "*", f"count_if(starts_anew) OVER ({window}) AS number"
    ).groupBy(*KEY, "number")
    spans = grouped_runs.agg(
        expr("struct(min(line) AS first_line, max(last_line) AS last_line) AS run")
    )
    return spans.groupBy(*KEY).agg(sort_array(collect_list("run")).alias("runs"))


def _find_longest_matches(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return each document's longest match length. A suffix's longest match is always adjacent in the suffix array."""
    matches = suffixes.filter("lcp > 0").selectExpr(
        "explode(array(position, previous)) AS position", "lcp"
    )
    return (
        matches.join(sequences, "position")
        .groupBy(*KEY)
        .agg(F.max("lcp").alias("longest"))
    )
