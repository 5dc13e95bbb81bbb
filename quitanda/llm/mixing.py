"""Interleave sources so that every prefix of the training stream has the target mixture.

The stream is a sequence of slots, each holding one block of documents. Block ``j`` (0-based) of a source with share
``w`` is released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot takes the released
block with the earliest deadline. No deadline is missed, so after any ``t`` slots a source's block count differs from
``w * t`` by less than one (Baruah, Cohen, Plaxton and Varvel, "Proportionate Progress", 1996).

With integer weights the schedule repeats with a period equal to their sum. One period is computed from the weights
alone, and each document's slot is then derived arithmetically. Only built-in Spark expressions are used.

An exhausted source drops out of the schedule: its slots stay empty, so the others share the rest of the stream in
proportion to their weights, until every document is scheduled.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from math import gcd, lcm

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
)

from quitanda.llm.identity import prefix_columns, restore_columns
from quitanda.llm.workspace import Workspace, get_shuffle_partitions
from quitanda.operators.ranking import with_row_numbers
from quitanda.operators.relational import lookup

# A period is replayed in segments of this many slots, so that no row has to hold all of it.
_SEGMENT_SIZE = 256
_SOURCE_SQL = "coalesce(string(source), '') AS source"


@dataclass(frozen=True)
class MixSettings:
    """Parameters that control how documents are assigned to blocks and when the mixture ends."""

    block_docs: int = 4
    # Sources that together have less than this share of the weight, or of the documents, may run out without ending
    # the mixture. Otherwise a few documents from tiny sources would end it, however large the corpus.
    negligible_share: float = 0.02
    # Determines the order of the documents within each source, and therefore which fall outside the mixture.
    seed: int = 42

    def __post_init__(self):
        if self.block_docs < 1 or not 0 <= self.negligible_share <= 1:
            raise ValueError(
                "block_docs must be at least 1, and negligible_share lie between 0 and 1"
            )


DEFAULTS = MixSettings()


def shares_to_weights(spark: SparkSession, shares: Mapping[str, float]) -> DataFrame:
    """Convert each ``source``'s share, rounded to four decimals, to the smallest proportional integer ``weight``."""
    rational_shares = {
        source: Fraction(f"{share:.4f}") for source, share in shares.items()
    }
    if not any(rational_shares.values()) or min(rational_shares.values()) < 0:
        raise ValueError("Shares must not be negative, and one must be positive")
    unit = Fraction(
        gcd(*(s.numerator for s in rational_shares.values())),
        lcm(*(s.denominator for s in rational_shares.values())),
    )
    entries = [
        struct(lit(source), lit(int(share / unit)).cast("long"))
        for source, share in rational_shares.items()
    ]
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(*entries)))
        .toDF("source", "weight")
    )


def compute_temperature_weights(
    docs: DataFrame, temperature: float = 2.0, resolution: int = 100
) -> DataFrame:
    """Compute a ``weight`` per ``source``, proportional to its document count to the power ``1 / temperature``.

    Temperatures above 1 downweight large sources. The largest source gets weight ``resolution``, and the minimum
    weight is 1.
    """
    source_counts = docs.selectExpr(_SOURCE_SQL).groupBy("source").count()
    max_count = source_counts.agg(F.max("count")).first()[0] or 1
    weight = F.round(
        resolution * F.pow(col("count") / max_count, 1 / temperature)
    ).cast("long")
    return source_counts.select("source", greatest(weight, lit(1)).alias("weight"))


def interleave(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = DEFAULTS
) -> DataFrame:
    """Assign every row of ``docs`` a position in a stream that mixes each ``source`` by its integer ``weight``.

    The new columns are the source's ``target_share``; the document's ``block`` within its source, with the block's
    ``release``, ``deadline`` and ``slot``; the document's ``position``, which is the stream's sort key; and
    ``in_mixture``. The mixture ends once a non-negligible share of the sources is exhausted, because the weights can
    no longer be maintained. Later documents follow, mixed by the weights of the remaining sources. A source's last
    block may be partial, and unfilled positions are skipped.

    A null source is treated as ''. Sources without a positive weight get null positions and are not in the mixture;
    weights of sources without documents are ignored. Texts and ids only determine the shuffled order, and may be null.
    Duplicate rows each get their own position. Other columns pass through, unless a new one replaces them. Empty
    input yields an empty result.
    """
    # Use many more buckets than tasks, so that even a single source spreads evenly. Bucketing does not affect order.
    bucket_bits = (8 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    hashed_docs = docs.selectExpr(
        *prefix_columns(docs),
        _SOURCE_SQL,
        f"xxhash64({settings.seed}L, doc_id, text) AS draw",
    )
    hashed_docs = hashed_docs.withColumn("bucket", shiftright("draw", 64 - bucket_bits))
    with Workspace(docs.sparkSession) as workspace:
        bucket_counts = workspace.store(
            hashed_docs.groupBy("source", "bucket").agg(count("*").alias("docs"))
        )
        sources = workspace.store(_join_source_weights(bucket_counts, weights))
        period = sources.agg(F.sum("weight")).first()[0] or 1
        schedule = workspace.keep(
            sources.join(_schedule_period(sources, period), ["weight", "member"]).drop(
                "member"
            )
        )
        first_empty_blocks = schedule.withColumn(
            "block",
            expr(f"(docs + {settings.block_docs - 1}) div {settings.block_docs}"),
        )
        slot_sql = f"block div weight * {period} + offset"
        cutoff_exprs = (
            f"percentile({slot_sql}, {settings.negligible_share}D, {frequency_col})"
            for frequency_col in ("weight", "docs")
        )
        end_slot_sql = f"nvl(bigint(greatest({', '.join(cutoff_exprs)})), 0)"
        end_slot = (
            first_empty_blocks.filter("block % weight = turn")
            .selectExpr(end_slot_sql)
            .first()[0]
        )
        bucket_offset_sql = (
            "sum(docs) OVER (PARTITION BY source ORDER BY bucket) - docs AS before"
        )
        bucket_offsets = bucket_counts.selectExpr(
            "source", "bucket", bucket_offset_sql
        ).join(sources.select("source", "weight"), "source")
        bucket_offsets = workspace.keep(bucket_offsets)

    row_number_sql = "before + row_number() OVER (PARTITION BY source, bucket ORDER BY draw, own_doc_id) - 1 AS number"
    numbered_docs = hashed_docs.join(
        bucket_offsets, ["source", "bucket"], "left"
    ).selectExpr("*", row_number_sql)
    doc_blocks = numbered_docs.selectExpr(
        "*", f"number div {settings.block_docs} AS block", "block % weight AS turn"
    )
    return restore_columns(
        lookup(
            doc_blocks,
            schedule.select("source", "turn", "offset"),
            ["source", "turn"],
            "left",
        ),
        target_share=f"coalesce(weight / {period}, 0)",
        block="block",
        release=f"block * {period} div weight",
        deadline=f"((block + 1) * {period} + weight - 1) div weight",
        slot=slot_sql,
        position=f"({slot_sql}) * {settings.block_docs} + number % {settings.block_docs}",
        in_mixture=f"coalesce({slot_sql} < {end_slot}, false)",
    )


def _join_source_weights(bucket_counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the sources in the mixture with ``docs``, ``weight`` and ``member``, the row number within that weight."""
    source_weights = (
        weights.selectExpr(_SOURCE_SQL, "weight")
        .groupBy("source")
        .agg(F.sum("weight").cast("long").alias("weight"))
    )
    source_counts = bucket_counts.groupBy("source").agg(F.sum("docs").alias("docs"))
    return with_row_numbers(
        source_counts.join(source_weights.filter("weight > 0"), "source"),
        ["weight"],
        ["source"],
        "member",
    )


def _schedule_period(sources: DataFrame, period: int) -> DataFrame:
    """Schedule one period earliest-deadline-first, returning ``weight``, ``member`` and ``turn`` per slot ``offset``.

    Sources of equal weight have equal deadlines and are served round-robin. The state is therefore one count of
    ``served`` blocks per distinct weight, regardless of the number of sources. Ties go to the larger weight.
    """
    weight_classes = sources.groupBy("weight").agg(count("*").alias("members"))
    # There are fewer distinct weights than the square root of twice the period.
    collected_classes = weight_classes.agg(
        sort_array(collect_list(struct("weight", "members")), asc=False).alias(
            "classes"
        )
    )

    def next_class_sql(served_sql: str) -> str:
        turn_sql = f"({served_sql}[i] div c.members)"
        release_sql = f"{turn_sql} * {period} div c.weight"
        deadline_sql = f"(({turn_sql} + 1) * {period} + c.weight - 1) div c.weight"
        return f"array_min(transform(classes, (c, i) -> if({release_sql} <= slot, struct({deadline_sql}, i AS i), NULL))).i"

    def increment_served_sql(served_sql: str) -> str:
        return f"transform({served_sql}, (blocks, k) -> blocks + int(k = chosen))"

    def segment_slots_sql(segment_sql: str) -> str:
        return f"sequence({segment_sql} * {_SEGMENT_SIZE}L, least(({segment_sql} + 1) * {_SEGMENT_SIZE}L, {period}) - 1)"

    # In these folds, a transform over a one-element array binds a name to a value that is used more than once.
    advance_state_sql = f"(served, slot) -> transform(array({next_class_sql('served')}), chosen -> {increment_served_sql('served')})[0]"
    segment_states_sql = f"""aggregate(
        sequence(0, {(period - 1) // _SEGMENT_SIZE}), array(transform(classes, c -> 0L)),
        (states, stretch) -> array_append(states, aggregate({segment_slots_sql('stretch')}, states[stretch], {advance_state_sql})),
        states -> slice(states, 1, size(states) - 1))"""
    assignments_sql = f"""aggregate(
        {segment_slots_sql('stretch')},
        named_struct('served', served, 'log', cast(array() AS ARRAY<STRUCT<class: INT, nth: LONG>>)),
        (state, slot) -> transform(array({next_class_sql('state.served')}), chosen -> named_struct(
            'served', {increment_served_sql('state.served')},
            'log', array_append(state.log, named_struct('class', chosen, 'nth', state.served[chosen]))))[0],
        state -> state.log)"""
    segments = collected_classes.filter("size(classes) > 0").selectExpr(
        "*", f"posexplode({segment_states_sql}) AS (stretch, served)"
    )
    return segments.selectExpr(
        "*", f"posexplode({assignments_sql}) AS (step, choice)"
    ).selectExpr(
        f"stretch * {_SEGMENT_SIZE}L + step AS offset",
        "classes[choice.class].weight AS weight",
        "choice.nth % classes[choice.class].members + 1 AS member",
        "choice.nth div classes[choice.class].members AS turn",
    )
