"""Detect mentions of fixed-format personal data (PII) and other identifier-like tokens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline_outer,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from quitanda.llm.identity import KEY, select_with_key

# Kind assigned to tokens that can only be classified as personal data from their context.
IDENTIFIER = "identifier"

_LOCAL_PART = "[A-Za-z0-9._%+-]"
# Token delimiters: whitespace, quotes, brackets and punctuation, in their ASCII, typographic and East Asian forms.
_DELIMITERS = (
    r"""\s,;:=()<>\[\]{}"'`|!?*\xA0\xA1\xAB\xBB\xBF\x{2000}-\x{206F}"""
    r"\x{3000}-\x{3002}\x{3008}-\x{3011}\x{FF01}\x{FF08}-\x{FF09}\x{FF0C}\x{FF1A}-\x{FF1F}"
)
_TOKEN = f"[^{_DELIMITERS}]"
# The token character class is slow to test, so check lowercase letters and spaces, the most common characters, first.
_TOKEN_START = f"(?<![a-z])(?<!(?! ){_TOKEN})"
# The lookbehinds and possessive quantifiers do not affect the matches. They keep matching time linear and stack depth
# constant on very long runs of letters or digits.
PATTERNS_BY_KIND = {
    "email": rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Five or more characters including a digit, an at sign or an underscore, excluding any trailing full stop.
    IDENTIFIER: rf"{_TOKEN_START}(?=[a-z]*+(?! )[^{_DELIMITERS}0-9@_]*+[0-9@_]){_TOKEN}{{4}}{_TOKEN}*[^{_DELIMITERS}.]",
}
KINDS = list(PATTERNS_BY_KIND)
# Number of characters on each side of a mention to search for context words.
_CONTEXT_CHARS = 64

_DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"
_LUHN_TERM_SQL = "if(i % 2 = 0, int(digit), 2 * int(digit) % 10 + int(digit) div 5)"
_LUHN_TERMS_SQL = (
    f"transform(split(reverse({_DIGITS_SQL}), ''), (digit, i) -> {_LUHN_TERM_SQL})"
)
_IS_VALID_SQL = f"""CASE kind
    WHEN 'email' THEN true
    WHEN 'ip' THEN forall(split(value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))
    WHEN 'card' THEN length({_DIGITS_SQL}) BETWEEN 12 AND 19 AND aggregate({_LUHN_TERMS_SQL}, 0L, (a, b) -> a + b) % 10 = 0
    WHEN 'phone' THEN length({_DIGITS_SQL}) BETWEEN 9 AND 15
    ELSE false
END"""


def extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention: ``KEY``, ``kind``, ``start``, ``end``, ``value`` and ``before``/``after`` context.

    Each kind is matched independently, leftmost first and without overlaps. IP addresses with an octet above 255, card
    numbers that fail the Luhn check or do not have 12 to 19 digits, and phone numbers without 9 to 15 digits are
    dropped, not retried. So are identifiers that overlap a mention of another kind. Offsets are 0-based code points.
    """
    match_array = concat(*(_find_matches(col("text"), kind) for kind in KINDS))
    # With a plain inline, Spark adds a filter for empty arrays, which would search each text three times.
    matches = (
        select_with_key(docs, "text")
        .select(*KEY, inline_outer(match_array))
        .filter("kind IS NOT NULL")
        .distinct()
    )
    doc_partition = f"PARTITION BY {', '.join(KEY)}"
    end_sql = f"int(sum(skipped + length(value)) OVER ({doc_partition}, kind ORDER BY ordinal)) AS end"
    with_offsets = (
        matches.repartition(*KEY)
        .selectExpr("*", end_sql)
        .selectExpr("*", "end - length(value) AS start")
    )
    validated = with_offsets.withColumn("is_seed", col("kind") != IDENTIFIER).filter(
        f"NOT is_seed OR {_IS_VALID_SQL}"
    )
    with_overlap_flags = validated.selectExpr(
        "*",
        f"max(if(is_seed, end, NULL)) OVER ({doc_partition} ORDER BY start) > start AS begins_inside",
        f"min(if(is_seed, start, NULL)) OVER ({doc_partition} ORDER BY start DESC) < end AS runs_into",
    )
    mentions = with_overlap_flags.filter(
        "is_seed OR (begins_inside OR runs_into) IS NOT TRUE"
    )
    return mentions.select(
        *KEY, "kind", "start", "end", "value", "is_seed", "before", "after"
    )


def _find_matches(text: Column, kind: str) -> Column:
    """Find all matches of one kind. Splitting on its pattern gives the gaps used to derive offsets and context."""

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, i: struct(
                lit(kind).alias("kind"),
                i.alias("ordinal"),
                value.alias("value"),
                length(gaps[i]).alias("skipped"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, PATTERNS_BY_KIND[kind]))
        return transform(
            array(gaps), lambda bound_gaps: build_match_structs(values, bound_gaps)
        )[0]

    # A transform over a one-element array evaluates that element once, however often it is used.
    return transform(
        array(regexp_extract_all(text, lit(PATTERNS_BY_KIND[kind]), 0)), with_gaps
    )[0]
