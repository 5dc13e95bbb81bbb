"""Detect personal data (PII) by bootstrapping from identifiers with known formats.

Valid email addresses, IP addresses, card numbers and phone numbers are the seeds. Their surrounding words yield context
patterns such as "reach me at _". Patterns and the values they match form a bipartite graph that is scored iteratively:
patterns by how likely their values are to be personal, and values by the confidence of their patterns (Agichtein and
Gravano, "Snowball", 2000). Trusted patterns can therefore discover identifiers in unlisted formats, which in turn
provide support for new patterns. Only built-in Spark operators are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from quitanda.llm.identifiers import KINDS, extract_mentions
from quitanda.llm.identity import KEY, annotate_docs
from quitanda.llm.workspace import Workspace
from quitanda.operators.relational import with_column_computed_once, lookup

_PATTERN_KEY = ["side", "phrase"]


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds and limits for pattern bootstrapping."""

    rounds: int = 3
    # Minimum number of distinct known values and minimum confidence for a pattern to be trusted.
    min_support: int = 3
    min_confidence: float = 0.6
    # Penalty when a pattern matches an identifier not known to be personal. Matching an ordinary word costs 1.
    unknown_penalty: float = 0.25
    # Broadcast threshold for counting phrase occurrences. Above it, all phrases are counted first and then joined.
    max_broadcast_phrases: int = 1_000_000

    def __post_init__(self):
        if min(self.rounds, self.min_support) < 1 or not 0 < self.min_confidence < 1:
            raise ValueError(
                "rounds and min_support must be at least 1, and min_confidence between 0 and 1"
            )


DEFAULTS = BootstrapSettings()


def find_personal_data(
    docs: DataFrame,
    settings: BootstrapSettings = DEFAULTS,
    known: DataFrame | None = None,
) -> DataFrame:
    """Annotate every row of ``docs`` with the ``spans`` of personal data found in its full ``text``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` (zero-based code point offsets), and a ``confidence``.
    Seeds have confidence 1 and are always included. Discovered values have the kind "identifier" and are flagged at
    every occurrence. Spans are sorted by start, then by kind in the order email, ip, card, phone.

    ``known`` can supply additional seeds in a ``value`` column, such as account numbers from a customer file.

    Null and empty texts have no spans. Duplicate rows are kept and get identical spans, and ids may be null. Other
    columns pass through, but an existing ``spans`` column is overwritten. Empty input returns an empty result.
    """
    with Workspace(docs.sparkSession) as workspace:
        mentions = workspace.store(
            _apply_known_labels(extract_mentions(docs), known)
            if known
            else extract_mentions(docs)
        )
        discovered = _bootstrap(
            _build_pattern_graph(mentions, docs, settings, workspace),
            settings,
            workspace,
        )
        seeds = mentions.filter("is_seed").withColumn("confidence", lit(1.0))
        spans = seeds.unionByName(
            lookup(mentions.filter("NOT is_seed"), discovered, "value")
        )
        kind_order = array_position(lit(KINDS), col("kind")).alias("order")
        sortable_span = struct(
            "start",
            kind_order,
            struct("kind", "start", "end", "confidence").alias("span"),
        )
        spans_by_doc = workspace.keep(
            spans.groupBy(*KEY).agg(
                sort_array(collect_list(sortable_span))["span"].alias("spans")
            )
        )
    return annotate_docs(docs, spans_by_doc, spans="coalesce(spans, array())")


def _apply_known_labels(mentions: DataFrame, known: DataFrame) -> DataFrame:
    labelled = lookup(
        mentions,
        known.selectExpr("value", "true AS is_known").distinct(),
        "value",
        "left",
    )
    return labelled.withColumn("is_seed", coalesce("is_known", "is_seed"))


def _extract_words_sql(text_col: str) -> str:
    return rf"regexp_extract_all(lower({text_col}), '\\p{{L}}+', 0)"


def _build_pattern_graph(
    mentions: DataFrame,
    docs: DataFrame,
    settings: BootstrapSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return one edge per pattern and ``value``, with ``is_seed``, ``fillers`` (distinct value count) and ``misses``.

    A pattern is the one or two words on one ``side`` of a mention. Its misses count the corpus-wide occurrences of
    those words with no mention in that position. Texts are deduplicated so that copies do not affect confidence.
    """
    unique_mentions = mentions.select(
        "text_key", "kind", "start", "value", "is_seed", "before", "after"
    ).distinct()
    contexts = unique_mentions.selectExpr(
        "value",
        "is_seed",
        f"reverse({_extract_words_sql('before')}) AS b",
        f"{_extract_words_sql('after')} AS a",
    )
    patterns_sql = """stack(4,
        'before', if(size(b) > 0, xxhash64(b[0]), NULL), 'before', if(size(b) > 1, xxhash64(b[1], b[0]), NULL),
        'after', if(size(a) > 0, xxhash64(a[0]), NULL), 'after', if(size(a) > 1, xxhash64(a[0], a[1]), NULL)
    ) AS (side, phrase)"""
    grouped_matches = (
        contexts.selectExpr("value", "is_seed", patterns_sql)
        .filter("phrase IS NOT NULL")
        .groupBy(*_PATTERN_KEY, "value")
    )
    edges = workspace.store(
        grouped_matches.agg(
            count("*").alias("times"), F.max("is_seed").alias("is_seed")
        )
    )
    pattern_counts = edges.groupBy(*_PATTERN_KEY).agg(
        count("*").alias("fillers"), F.sum("times").alias("hits")
    )
    frequent_patterns = workspace.store(
        pattern_counts.filter(f"fillers >= {settings.min_support}")
    )
    with_occurrences = frequent_patterns.join(
        _count_phrase_occurrences(docs, frequent_patterns.select("phrase"), settings),
        "phrase",
        "left",
    )
    pattern_stats = with_occurrences.selectExpr(
        *_PATTERN_KEY, "fillers", "greatest(occurrences - hits, 0) AS misses"
    )
    # Prune patterns that could not reach min_confidence even if all their values were personal data.
    candidate_patterns = pattern_stats.filter(
        f"fillers / (fillers + misses + 1) >= {settings.min_confidence}"
    )
    return workspace.store(lookup(edges, candidate_patterns, _PATTERN_KEY))


def _count_phrase_occurrences(
    docs: DataFrame, phrases: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Count the occurrences of each one- or two-word ``phrase`` across the distinct texts in the corpus."""
    tokenized = with_column_computed_once(
        docs.select("text").distinct(), "words", expr(_extract_words_sql("text"))
    )
    exploded = tokenized.selectExpr("words", "posexplode(words) AS (at, word)")
    word_pairs = exploded.selectExpr("word", "get(words, at + 1) AS next")
    ngrams = word_pairs.selectExpr(
        "stack(2, xxhash64(word), if(next IS NULL, NULL, xxhash64(word, next))) AS phrase"
    )
    occurrences = count("*").alias("occurrences")
    if phrases.count() <= settings.max_broadcast_phrases:
        return (
            ngrams.join(broadcast(phrases), "phrase", "left_semi")
            .groupBy("phrase")
            .agg(occurrences)
        )
    return ngrams.groupBy("phrase").agg(occurrences)


def _bootstrap(
    graph: DataFrame, settings: BootstrapSettings, workspace: Workspace
) -> DataFrame:
    """Return each discovered ``value`` and its ``confidence``, the probability that any trusted match is correct."""
    scored_edges = graph.withColumn("confidence", lit(None).cast("double"))
    for _ in range(settings.rounds):
        confidence_sql = "if(is_seed, 1D, confidence)"
        pattern_support = scored_edges.groupBy(*_PATTERN_KEY, "fillers", "misses").agg(
            expr(f"sum({confidence_sql}) AS support"),
            expr(f"count({confidence_sql}) AS known"),
        )
        trust_sql = f"support / (support + {settings.unknown_penalty}D * (fillers - support) + misses + 1) AS trust"
        scored_patterns = pattern_support.filter(
            f"known >= {settings.min_support}"
        ).selectExpr(*_PATTERN_KEY, trust_sql)
        trusted_matches = lookup(
            graph.filter("NOT is_seed"),
            scored_patterns.filter(f"trust >= {settings.min_confidence}D"),
            _PATTERN_KEY,
        )
        discovered = workspace.store(
            trusted_matches.groupBy("value").agg(
                expr("1 - exp(sum(ln(1 - trust))) AS confidence")
            )
        )
        scored_edges = lookup(graph, discovered, "value", "left")
    return discovered
