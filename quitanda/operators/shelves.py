"""Ranked candidate lists for the category recommenders.

A candidate list (``shelf``) holds products in rank order. Each model has one list per category and an overall list
of all products. The top 64 products of a list are its head, which is enough to serve most customers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from quitanda.operators.ranking import with_row_numbers, top_n_per_group
from quitanda.sources.scratch import materialise

# One position per bit of a 64-bit mask.
HEAD_SIZE = 64

# SQL expressions for the list keys. The overall key sorts after all category keys.
CATEGORY_LIST_KEY = "concat('category:', category)"
OVERALL_LIST_KEY = "'overall'"


@dataclass(frozen=True)
class RankingSpec:
    """A model's product ranking: by ``merit``, then ``tie_break``, both descending, then by product ID.

    Each customer gets up to ``pool`` candidates. With ``by_merit``, the highest-scoring candidates are
    recommended; otherwise they are recommended in selection order.
    """

    name: str
    merit: Column
    tie_break: Column
    pool: int
    by_merit: bool


def _ranking_order() -> list[Column]:
    return [desc("merit"), desc("tie_break"), asc("product_id")]


def _score_products(products: DataFrame, rankings: Sequence[RankingSpec]) -> DataFrame:
    """Score the products, returning one row per product and ``model``."""
    score_schema = "STRUCT<model: STRING, merit: DOUBLE, tie_break: BIGINT>"
    scores = [
        struct(lit(ranking.name), ranking.merit, ranking.tie_break).cast(score_schema)
        for ranking in rankings
    ]
    return products.select("*", inline(array(*scores)))


class CandidateLists:
    """Candidate lists for several models. ``heads`` has one row per ``model`` and ``shelf``, with its ``head``.

    A head is an array of candidate structs. Each has the ``product_id``, its category list key (``home``), its
    score (``merit``) and the ``extra_fields``, which may reference product columns, ``merit`` and ``model``.
    """

    def __init__(
        self,
        products: DataFrame,
        rankings: Sequence[RankingSpec],
        extra_fields: Mapping[str, Column],
    ):
        self.rankings = rankings
        self._shown = extra_fields
        list_keys_sql = (
            f"explode(array({CATEGORY_LIST_KEY}, {OVERALL_LIST_KEY})) AS shelf"
        )
        self._shelved = _score_products(products, rankings).selectExpr(
            "*", list_keys_sql
        )
        top_products = top_n_per_group(
            self._shelved, ["model", "shelf"], _ranking_order(), HEAD_SIZE, "place"
        )
        self.heads = materialise(
            top_products.groupBy("model", "shelf").agg(
                self.offers("place").alias("head")
            )
        )

    def numbered(self) -> DataFrame:
        """Return the full ranked lists, with one row per ``model``, ``shelf`` and ``place``."""
        return with_row_numbers(
            self._shelved, ["model", "shelf"], _ranking_order(), "place"
        )

    def offers(self, order_column: str) -> Column:
        """Return an aggregate that collects a small group of candidates into an array sorted by ``order_column``."""
        extra_columns = [value.alias(name) for name, value in self._shown.items()]
        candidate = struct(
            "product_id", expr(f"{CATEGORY_LIST_KEY} AS home"), "merit", *extra_columns
        )
        return sort_array(collect_list(struct(order_column, candidate.alias("offer"))))[
            "offer"
        ]

    def as_list(self, candidates_sql: str, top_n: int) -> Column:
        """Convert the first ``top_n`` candidates to structs of ``rank``, ``product_id`` and the extra fields."""
        fields = ", ".join(
            f"offer.{field} AS {field}" for field in ("product_id", *self._shown)
        )
        slice_sql = f"slice(coalesce({candidates_sql}, array()), 1, {top_n})"
        return expr(
            f"transform({slice_sql}, (offer, at) -> struct(at + 1 AS rank, {fields}))"
        )


def build_cold_start_recommendations(
    customers: DataFrame,
    products: DataFrame,
    rankings: Sequence[RankingSpec],
    top_n: int,
) -> DataFrame:
    """Recommend the overall top products to customers without history, with one row per customer, model and rank."""
    top_products = top_n_per_group(
        _score_products(products, rankings), ["model"], _ranking_order(), top_n
    )
    entries = top_products.selectExpr(
        "collect_list(struct(model, rank, product_id))"
    ).scalar()
    return customers.withColumn("entries", entries).selectExpr(
        *customers.columns, "inline(entries)"
    )
