"""Exact top-k product search for each person under a factor model, without scoring all pairs.

A score is an inner product, so it is bounded by the person's norm times the product's (Teflioudi, Gemulla and
Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product", 2015). Factors are non-negative, so within any
bounding box of products it is also bounded by the score of the box's upper corner. A box is pruned for a person
when either bound is no higher than their current k-th best score.

The first block holds the highest-norm products, has a fixed size and is broadcast. Nearly all lists are final after
it. The remaining products are partitioned into cells of similar norm and direction, and only cells that could still
improve a person's list are searched. Within a cell, product blocks are cogrouped with groups of persons, both of
bounded size.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from quitanda.functions import block_search
from quitanda.operators.ranking import descending_order, top_n_per_group
from quitanda.operators.relational import lookup, split_by_bloom_filter
from quitanda.sources.scratch import materialise, materialise_with_metrics

# Pickle the search module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(block_search)

PRODUCTS_PER_BLOCK = 16_384
GROUP_PERSONS = 20_000
# There is at most one cell per norm band and direction, so the cell table is small enough to broadcast.
NUM_NORM_BANDS = 32
NUM_DIRECTIONS = 256

_RESULT_SCHEMA = (
    "person STRING, norm DOUBLE, best ARRAY<STRUCT<product_id: STRING, score: DOUBLE>>"
)
_NORM_SQL = "sqrt(aggregate(factors, 0D, (total, factor) -> total + double(factor) * factor)) AS norm"
_NO_SCORE_THRESHOLD = "double('-Infinity')"


def recommend_top_products(
    persons: DataFrame,
    products: DataFrame,
    owned: DataFrame,
    top_k: int,
    block_size: int = PRODUCTS_PER_BLOCK,
) -> DataFrame:
    """Return each person's ``top_k`` highest-scoring products as ``person``, ``rank``, ``product_id``, ``score``.

    ``persons`` has ``person`` and ``factors``, ``products`` has ``product_id`` and ``factors``, and ``owned``
    holds the (``person``, ``product_id``) pairs to exclude.
    """
    persons = persons.selectExpr("*", _NORM_SQL)
    products = products.selectExpr("*", _NORM_SQL)
    first_block = (
        products.orderBy(*descending_order("norm", "product_id"))
        .limit(block_size)
        .toArrow()
    )
    first_block_ids = products.sparkSession.createDataFrame(
        first_block.select(["product_id"])
    )
    results = _search_first_block(
        persons,
        lookup(owned, first_block_ids, "product_id", "left_semi"),
        first_block,
        top_k,
    )
    if first_block.num_rows < block_size:
        return _explode_recommendations(results)

    norm_bound = first_block["norm"][-1].as_py()
    with_threshold = results.selectExpr(
        "*", f"coalesce(get(best, {top_k - 1}).score, {_NO_SCORE_THRESHOLD}) AS floor"
    )
    flagged = with_threshold.withColumn(
        "is_open", col("norm") * norm_bound > col("floor")
    )
    results, metrics = materialise_with_metrics(flagged, open_lists="count_if(is_open)")
    if not metrics["open_lists"]:
        return _explode_recommendations(results)

    pending = results.filter("is_open")
    maybe_pending, _ = split_by_bloom_filter(persons, pending, "person")
    pending_persons = maybe_pending.join(pending.select("person", "floor"), "person")
    remaining_products = products.join(
        first_block_ids, "product_id", "left_anti"
    ).withColumn("cell", _assign_cell(norm_bound))
    cell_results = _search_cells(
        pending_persons, owned, materialise(remaining_products), top_k, block_size
    )
    candidates = _explode_recommendations(pending).union(
        _explode_recommendations(cell_results)
    )
    merged = top_n_per_group(
        candidates, ["person"], descending_order("score", "product_id"), top_k
    )
    return _explode_recommendations(results.filter("NOT is_open")).unionByName(merged)


def _explode_recommendations(results: DataFrame) -> DataFrame:
    exploded = results.selectExpr("person", "posexplode(best) AS (place, entry)")
    return exploded.selectExpr("person", "place + 1 AS rank", "entry.*")


def _search_first_block(
    persons: DataFrame, owned: DataFrame, first_block: pa.Table, top_k: int
) -> DataFrame:
    broadcast_block = persons.sparkSession.sparkContext.broadcast(first_block)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from block_search.find_top_products_in_block(
                pa.table(batch), broadcast_block.value, top_k
            ).to_batches()

    exclusions = owned.groupBy("person").agg(collect_set("product_id").alias("owned"))
    return (
        persons.join(exclusions, "person", "left")
        .withColumn("floor", expr(_NO_SCORE_THRESHOLD))
        .mapInArrow(search_batches, _RESULT_SCHEMA)
    )


def _assign_cell(max_norm: float) -> Column:
    """Compute a product's cell id from its norm band and direction (the indices of its two largest factors)."""
    band_sql = f"floor({NUM_NORM_BANDS} * least(try_divide(norm, {max_norm}D), 1))"
    top_indices_sql = "slice(sort_array(transform(factors, (factor, at) -> struct(factor, at)), false).at, 1, 2)"
    direction_sql = f"aggregate({top_indices_sql}, 0, (code, at) -> code * size(factors) + at) % {NUM_DIRECTIONS}"
    return expr(f"{band_sql} * {NUM_DIRECTIONS} + {direction_sql}")


def _find_candidate_cells(persons: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per person and ``cell`` that could improve their top-k list."""
    per_dimension = products.selectExpr(
        "cell", "norm", "posexplode(factors) AS (at, factor)"
    ).groupBy("cell", "at")
    per_cell = per_dimension.agg(
        F.max("factor").alias("factor"), F.max("norm").alias("norm")
    ).groupBy("cell")
    upper_corner = expr(
        "sort_array(collect_list(struct(at, factor))).factor AS factors"
    )
    cell_bounds = per_cell.agg(upper_corner, F.max("norm").alias("norm"))
    broadcast_bounds = persons.sparkSession.sparkContext.broadcast(
        cell_bounds.toArrow()
    )

    def select_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(
                0, batch.num_rows if broadcast_bounds.value.num_rows else 0, 256
            ):
                yield block_search.find_candidate_cells(
                    batch.slice(start, 256), broadcast_bounds.value
                )

    return persons.mapInArrow(select_cells, f"{persons.schema.toDDL()}, cell LONG")


def _search_cells(
    persons: DataFrame,
    owned: DataFrame,
    products: DataFrame,
    top_k: int,
    block_size: int,
) -> DataFrame:
    """Return each person's top products from every block in their candidate cells."""
    candidate_cells = materialise(_find_candidate_cells(persons, products))
    group_counts = candidate_cells.groupBy("cell").agg(
        expr(f"ceil(count(*) / {GROUP_PERSONS}) AS groups")
    )
    block_counts = products.groupBy("cell").agg(
        expr(f"ceil(count(*) / {block_size}) AS blocks")
    )
    cell_sizes = materialise(group_counts.join(block_counts, "cell"))
    product_blocks = lookup(products, cell_sizes, "cell").selectExpr(
        "*", "pmod(xxhash64(product_id), blocks) AS block"
    )

    prefiltered_owned, _ = split_by_bloom_filter(owned, candidate_cells, "person")
    exclusions = (
        lookup(
            prefiltered_owned,
            product_blocks.select("product_id", "cell", "block"),
            "product_id",
        )
        .groupBy("person", "cell", "block")
        .agg(collect_set("product_id").alias("owned"))
    )
    cogroup_keys = ["cell", "block", "group"]
    replicated_persons = (
        lookup(candidate_cells, cell_sizes, "cell")
        .selectExpr(
            "*",
            "pmod(xxhash64(person), groups) AS group",
            "explode(sequence(0L, blocks - 1)) AS block",
        )
        .join(exclusions, ["person", "cell", "block"], "left")
        .select(*cogroup_keys, "person", "factors", "norm", "floor", "owned")
    )
    replicated_products = product_blocks.selectExpr(
        "*", "explode(sequence(0L, groups - 1)) AS group"
    )
    cogrouped = replicated_persons.groupBy(*cogroup_keys).cogroup(
        replicated_products.groupBy(*cogroup_keys)
    )
    return cogrouped.applyInArrow(
        lambda group, block: block_search.find_top_products_in_block(
            group, block, top_k
        ),
        _RESULT_SCHEMA,
    )
