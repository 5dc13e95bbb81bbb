"""Build recommendations from ranked candidate lists.

A customer's candidate sources are the lists of the categories they bought from, in alphabetical order, followed by
the overall list. Products not already purchased or selected are added until the candidate pool is full.

Joining customers to every product in their categories would be quadratic. Instead, purchase history is reduced to
one bitmask per customer and list, marking the purchased positions in the list's head. Bit counts determine which
sources are needed, and the recommendations are then built in one of three ways, all exact:

- Single source: the first list fills the pool for nearly all customers, so the result is a slice of one head.
- Multiple sources: for customers with small categories, slices of several heads are concatenated.
- Full scan: the full lists are used when the pool size plus the purchased products may exceed the head size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, coalesce, col, expr, lit, struct, when

from quitanda.operators.ranking import top_n_per_group
from quitanda.operators.relational import lookup
from quitanda.operators.shelves import (
    CATEGORY_LIST_KEY,
    HEAD_SIZE,
    OVERALL_LIST_KEY,
    RankingSpec,
    CandidateLists,
)
from quitanda.sources.scratch import materialise, materialise_with_metrics, materialised

# A full scan is split into chunks of this many positions so that it can be distributed across tasks.
STRETCH_PLACES = 10_000


def walk(
    history: DataFrame,
    products: DataFrame,
    rankings: Sequence[RankingSpec],
    top_n: int,
    **extra_fields: Column,
) -> DataFrame:
    """Return up to ``top_n`` ``recommendations`` (``rank``, ``product_id``) in one row per customer and ``model``.

    ``history`` has a ``product_id`` and ``category`` per purchase, both null for a customer without purchases.
    Its other columns identify the customer and are preserved in the result. ``products`` has one row per
    product, with its ``category``. ``extra_fields`` adds fields to each entry; see ``CandidateLists``.
    """
    person = [
        column for column in history.columns if column not in ("product_id", "category")
    ]
    pool_keys = [*person, "model"]
    candidate_lists = CandidateLists(products, rankings, extra_fields)
    allocated = _allocate_pool_capacity(
        _get_candidate_sources(history, candidate_lists, person), pool_keys
    )
    sources, metrics = materialise_with_metrics(
        allocated, long_walks="count_if(is_long)"
    )

    single_source_lists = _build_single_source_lists(
        sources.filter("is_only"), candidate_lists, pool_keys, top_n
    )
    pools = _build_multi_source_pools(
        sources.filter("NOT is_only"), candidate_lists, pool_keys, top_n
    )
    if metrics["long_walks"]:
        full_scan_pools = _build_full_scan_pools(
            history,
            sources.filter("is_long").select(*pool_keys, "pool"),
            candidate_lists,
            person,
        )
        pools = pools.join(full_scan_pools, pool_keys, "left").withColumn(
            "taken", expr("if(is_long, long_pool, taken)")
        )
    sortable_sql = "transform(taken, (offer, at) -> struct(if(by_merit, 0 - offer.merit, 0), at, offer AS offer))"
    return single_source_lists.union(
        pools.select(
            *pool_keys,
            candidate_lists.as_list(f"sort_array({sortable_sql}).offer", top_n),
        )
    )


def _get_candidate_sources(
    history: DataFrame, candidate_lists: CandidateLists, person: list[str]
) -> DataFrame:
    """Return one row per customer, model and list they bought from, with the ``owned`` bitmask for its head.

    Models are carried through the shuffles as columns, so comparing many costs little more than running one.
    """
    category_heads = candidate_lists.heads.filter(f"shelf != {OVERALL_LIST_KEY}")
    head_positions = category_heads.selectExpr(
        "model", "posexplode(head.product_id) AS (at, product_id)"
    )

    def build_model_aggregate(ranking: RankingSpec) -> Column:
        bit = when(col("model") == ranking.name, expr("shiftleft(1L, at)")).otherwise(0)
        return struct(
            lit(ranking.name), lit(ranking.pool), lit(ranking.by_merit), bit_or(bit)
        )

    per_model = map(build_model_aggregate, candidate_lists.rankings)
    sources = (
        lookup(history, head_positions, "product_id", "left")
        .groupBy(*person, "category")
        .agg(
            expr(f"coalesce({CATEGORY_LIST_KEY}, {OVERALL_LIST_KEY}) AS shelf"),
            array(*per_model).alias("models"),
        )
        .repartition(*person)
        .selectExpr(
            *person, "shelf", "inline(models) AS (model, pool, by_merit, owned)"
        )
    )
    head_sizes = candidate_lists.heads.selectExpr(
        "model", "shelf", "size(head) AS places"
    )
    with_sizes = lookup(sources, head_sizes, ["model", "shelf"], "left")
    return with_sizes.selectExpr(
        *sources.columns, "coalesce(places, 0) - bit_count(owned) AS free"
    )


def _allocate_pool_capacity(sources: DataFrame, pool_keys: list[str]) -> DataFrame:
    """Keep the sources needed to fill each pool, and add the capacity remaining before each one (``room``).

    ``is_only`` marks a pool's only source. ``is_long`` marks the source at which the cumulative count of purchased
    products means that a head may not be enough. That pool needs a full scan, so its later sources are dropped.
    """
    window_sql = f"PARTITION BY {', '.join(pool_keys)} ORDER BY shelf ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    allocated = sources.selectExpr(
        "*",
        f"int(pool - coalesce(sum(free) OVER ({window_sql}), 0)) AS room",
        f"sum(bit_count(owned)) OVER ({window_sql}) AS owned_before",
    ).filter(
        f"owned_before IS NULL OR (room > 0 AND owned_before + pool <= {HEAD_SIZE})"
    )
    needs_full_scan = (
        f"coalesce(owned_before, 0) + bit_count(owned) + pool > {HEAD_SIZE}"
    )
    is_single_source = f"owned_before IS NULL AND NOT ({needs_full_scan}) AND (free >= pool OR shelf = {OVERALL_LIST_KEY})"
    return allocated.selectExpr(
        *sources.columns,
        "room",
        f"{needs_full_scan} AS is_long",
        f"{is_single_source} AS is_only",
    )


def _selected_candidates_sql(top_n: int) -> str:
    """Return SQL for the candidates selected from a source, capped at ``top_n`` as later ones cannot be recommended."""
    unpurchased_sql = f"filter(slice(head, 1, {top_n} + bit_count(owned)), (offer, at) -> bit_get(owned, at) = 0)"
    return f"slice({unpurchased_sql}, 1, least(room, {top_n}))"


def _build_single_source_lists(
    sources: DataFrame,
    candidate_lists: CandidateLists,
    pool_keys: list[str],
    top_n: int,
) -> DataFrame:
    """Build single-source recommendations. Customers with no purchases in the head share a precomputed list."""
    heads = candidate_lists.heads.withColumn(
        "shared", candidate_lists.as_list("head", top_n)
    )
    recommendations = coalesce(
        expr("if(owned = 0, shared, NULL)"),
        candidate_lists.as_list(_selected_candidates_sql(top_n), top_n),
    )
    return lookup(sources, heads, ["model", "shelf"], "left").select(
        *pool_keys, recommendations.alias("recommendations")
    )


def _build_multi_source_pools(
    sources: DataFrame,
    candidate_lists: CandidateLists,
    pool_keys: list[str],
    top_n: int,
) -> DataFrame:
    """Collect each pool's candidates (``taken``) from its sources, at most 64, and then from the overall head."""
    per_pool = lookup(
        sources, candidate_lists.heads, ["model", "shelf"], "left"
    ).groupBy(*pool_keys, "by_merit")
    pools = per_pool.agg(
        expr(
            f"sort_array(collect_list(struct(shelf, coalesce({_selected_candidates_sql(top_n)}, array()) AS taken))) AS route"
        ),
        expr("greatest(min(room - free), 0) AS room"),
        F.max("is_long").alias("is_long"),
    )
    # A pool with capacity left has exhausted the customer's categories, so exclude them from the overall head.
    fallback_sql = "filter(coalesce(head, array()), offer -> NOT array_contains(route.shelf, offer.home))"
    selected = expr(
        f"concat(flatten(route.taken), slice({fallback_sql}, 1, least(room, {top_n})))"
    )
    return lookup(
        pools,
        candidate_lists.heads.filter(f"shelf = {OVERALL_LIST_KEY}"),
        "model",
        "left",
    ).withColumn("taken", selected)


def _places(sources: DataFrame) -> DataFrame:
    """Explode each source into one row per ``place`` up to its ``reach``, distributing large ranges across tasks."""
    chunks = sources.selectExpr(
        "*", f"explode(sequence(1, reach, {STRETCH_PLACES})) AS start"
    )
    position_sql = (
        f"explode(sequence(start, least(start + {STRETCH_PLACES - 1}, reach))) AS place"
    )
    return chunks.repartition(*chunks.columns).selectExpr(
        *sources.columns, position_sql
    )


def _build_full_scan_pools(
    history: DataFrame,
    pool_sizes: DataFrame,
    candidate_lists: CandidateLists,
    person: list[str],
) -> DataFrame:
    """Build a ``long_pool`` from the full lists for each customer and model in ``pool_sizes``, omitting empty pools.

    For a customer who purchased n products in a list, only the first n + pool positions are needed, so the cost
    is proportional to their purchases. In the overall list, a purchase excludes its whole category.
    """
    pool_keys = [*person, "model"]
    exclusion_key = expr(f"if(shelf = {OVERALL_LIST_KEY}, category, product_id)")
    with materialised(
        lookup(history, pool_sizes, person, "left_semi").distinct()
    ) as purchases:
        list_purchases = purchases.selectExpr(
            "*", f"explode(array({CATEGORY_LIST_KEY}, {OVERALL_LIST_KEY})) AS shelf"
        )
        purchase_counts = (
            list_purchases.groupBy(*person, "shelf").count().join(pool_sizes, person)
        )
        positions = _places(
            purchase_counts.selectExpr(
                *pool_keys, "pool", "shelf", "count + pool AS reach"
            )
        )
        candidates = lookup(
            positions, candidate_lists.numbered(), ["model", "shelf", "place"]
        ).withColumn("barred_by", exclusion_key)
        exclusions = list_purchases.select(
            *person, "shelf", exclusion_key.alias("barred_by")
        ).distinct()
        eligible = lookup(
            candidates, exclusions, [*person, "shelf", "barred_by"], "left_anti"
        )
        max_pool_size = max(ranking.pool for ranking in candidate_lists.rankings)
        selected = top_n_per_group(
            eligible, pool_keys, ["shelf", "place"], max_pool_size, "position"
        ).filter("position <= pool")
        return materialise(
            selected.groupBy(*pool_keys).agg(
                candidate_lists.offers("position").alias("long_pool")
            )
        )
