"""Build a generalised suffix array with longest common prefix (LCP) lengths by prefix doubling in Spark SQL.

Level ``k`` ranks every suffix by its first ``2 ** k`` symbols. The next level ranks the pairs of a suffix's rank and
the rank ``2 ** k`` positions ahead (Manber and Myers, 1993). Pairs are deduplicated before sorting, so a very frequent
symbol does not skew the sort. A sequence is dropped from the iteration once a level covers its full length.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from quitanda.llm.workspace import Workspace, get_shuffle_partitions
from quitanda.operators.ranking import with_row_numbers
from quitanda.operators.relational import union_by_name


def build_suffix_array(symbols: DataFrame, workspace: Workspace) -> DataFrame:
    """Index all suffixes in lexicographic order. Suffixes do not cross sequence boundaries.

    ``symbols`` has one row per ``position`` (unique, and consecutive within a sequence), with a non-negative
    ``symbol``, the sequence ``length``, and the number of positions ``remaining``, including the current one. The
    result has the 1-based ``index``, the ``position``, the position of the ``previous`` suffix, and their ``lcp``.
    """
    levels = _build_rank_levels(symbols, workspace)
    ranks = union_by_name(
        level.withColumn("r", F.expr(f"struct({k} AS k, rank)"))
        for k, level in enumerate(levels)
    )
    rank_arrays = ranks.groupBy("position", "remaining").agg(
        F.expr("sort_array(collect_list(r)).rank AS ranks")
    )
    pairs = workspace.store(
        _pair_adjacent_suffixes(
            with_row_numbers(rank_arrays, [], ["ranks", "position"], "index")
        )
    )
    suffixes = workspace.store(_with_exact_lcp(pairs, levels))
    workspace.release(pairs, *levels)
    return suffixes


def with_intervals(suffixes: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Add ``intervals``: for each depth, the index of the first suffix sharing a prefix of that length with this one.

    An interval can be arbitrarily large, so the running maximum is computed within equal-sized blocks of the
    suffix array and then carried across blocks.
    """
    block_size = (
        ceil(suffixes.count() / (8 * get_shuffle_partitions(suffixes.sparkSession)))
        or 1
    )
    blocked = suffixes.selectExpr("*", f"index div {block_size} AS block")
    start_exprs = {depth: f"max(if(lcp < {depth}, index, NULL))" for depth in depths}
    per_block = blocked.groupBy("block").agg(
        *(F.expr(f"{expr} AS last_{depth}") for depth, expr in start_exprs.items())
    )
    preceding_window = (
        "OVER (ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    carries = per_block.selectExpr(
        "block",
        *(f"max(last_{depth}) {preceding_window} AS carry_{depth}" for depth in depths),
    )
    block_window = "OVER (PARTITION BY block ORDER BY index)"
    intervals_sql = ", ".join(
        f"coalesce({expr} {block_window}, carry_{depth})"
        for depth, expr in start_exprs.items()
    )
    return blocked.join(carries, "block").selectExpr(
        *suffixes.columns, f"array({intervals_sql}) AS intervals"
    )


def _build_rank_levels(symbols: DataFrame, workspace: Workspace) -> list[DataFrame]:
    max_length = symbols.agg(F.max("length")).first()[0] or 1
    position_cols = ["position", "length", "remaining"]
    ranked = symbols.selectExpr(*position_cols, "symbol AS rank")
    levels = []
    for k in range((max_length - 1).bit_length() + 1):
        following_expr = f"lead(rank, {2**k}, -1L) OVER (PARTITION BY position + remaining ORDER BY position) AS following"
        levels.append(workspace.store(ranked.selectExpr("*", following_expr)))
        active_suffixes = levels[k].filter(f"length > {2**k}")
        pair_cols = ["rank", "following"]
        # The pairs are distinct and the partition ranges are fixed, so a retried task assigns the same ranks.
        sorted_pairs = (
            active_suffixes.select(*pair_cols)
            .distinct()
            .repartitionByRange(*pair_cols)
            .sortWithinPartitions(*pair_cols)
        )
        pair_ranks = sorted_pairs.withColumn("doubled", monotonically_increasing_id())
        ranked = active_suffixes.join(pair_ranks, pair_cols).selectExpr(
            *position_cols, "doubled AS rank"
        )
    return levels


def _pair_adjacent_suffixes(suffixes: DataFrame) -> DataFrame:
    """Join each suffix to its predecessor. The highest level with equal ranks gives the top bit of ``lcp``."""
    predecessors = suffixes.selectExpr(
        "index + 1 AS index",
        "position AS previous",
        "remaining AS rest",
        "ranks AS others",
    )
    return suffixes.join(predecessors, "index", "left").selectExpr(
        "index",
        "position",
        "previous",
        "least(remaining, rest) AS room",
        "coalesce(array_size(filter(zip_with(ranks, others, (a, b) -> a = b), same -> same)), 0) AS agreeing",
        "least(shiftleft(1L, agreeing) div 2, room) AS lcp",
    )


def _with_exact_lcp(pairs: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Refine ``lcp`` by one bit per lower level, comparing the ranks just past the known common prefix."""
    needs_refinement = "agreeing > 1 AND lcp < room"
    refined = pairs.filter(needs_refinement)
    for k in reversed(
        range(refined.selectExpr("nvl(max(agreeing) - 1, 0)").first()[0])
    ):
        for side in ("position", "previous"):
            ranks = levels[k].selectExpr(
                f"position AS {side}_next", f"rank AS {side}_rank"
            )
            refined = refined.join(ranks, F.expr(f"{side} + lcp = {side}_next"), "left")
        lcp_expr = f"if(position_rank = previous_rank, least(lcp + {2**k}, room), lcp)"
        refined = refined.withColumn("lcp", F.expr(lcp_expr)).select(pairs.columns)
    return (
        pairs.filter(f"NOT ({needs_refinement})")
        .union(refined)
        .select("index", "position", "previous", "lcp")
    )
