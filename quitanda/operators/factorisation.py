"""Collaborative filtering by non-negative matrix factorisation of ratings derived from purchases."""

from dataclasses import dataclass
from itertools import cycle
from math import ceil, sqrt
from typing import Self

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from quitanda.functions import least_squares
from quitanda.functions.arithmetic import cents_to_decimal, ratio
from quitanda.functions.compact_ids import encode_ids
from quitanda.operators import factor_search
from quitanda.operators.customers import PERSON_KEY
from quitanda.operators.placement import OPPOSITE_KIND, assign_home_blocks
from quitanda.operators.ranking import with_dense_ids
from quitanda.operators.relational import values_to_dataframe, lookup, union_by_name
from quitanda.settings import FactorSettings
from quitanda.sources.scratch import cached, materialise, materialise_with_metrics

# Pickle the solver module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(least_squares)

# An id's ratings are sharded across blocks once they exceed this fraction of one block.
MAX_SHARD_FRACTION = 0.25
# Checkpoint factors after about this many half-iterations to limit recomputation if an executor is lost.
CHECKPOINT_INTERVAL = 6
# With at least this many blocks, colocating ids that share a neighbour in the rating graph is worth the overhead.
COLOCATION_BLOCK_THRESHOLD = 8
# Only ids with at most this many ratings are colocated. The rest are assigned round-robin.
COLOCATION_MAX_RATINGS = 50

_EXPLODE_IDS_EXPR = (
    f"explode(map('person', {PERSON_KEY}, 'product', product_id)) AS (kind, source_id)"
)


def build_interactions(purchases: DataFrame) -> DataFrame:
    """Aggregate ``priced_items`` and their ``price_cents`` into one row per known person and product.

    The ``rating`` is log1p of the item count plus a spend term of 1 per 100 spent. The spend term is capped at 5.
    """
    per_pair = purchases.where(
        f"priced_items > 0 AND {PERSON_KEY} IS NOT NULL"
    ).groupBy(PERSON_KEY, "product_id")
    return per_pair.agg(
        F.sum("priced_items").alias("purchases"),
        cents_to_decimal("sum(price_cents)").alias("total_spend"),
        expr(
            "(rint(10000 * log1p(sum(priced_items))) + least(sum(price_cents), 50000)) / 10000 AS rating"
        ),
    )


def modelled(interactions: DataFrame, min_products: int) -> DataFrame:
    """Filter ``build_interactions`` output to persons with at least ``min_products`` products."""
    eligible_persons = (
        interactions.groupBy(PERSON_KEY).count().where(f"count >= {min_products}")
    )
    return lookup(interactions, eligible_persons, PERSON_KEY, "left_semi")


def count_ratings_per_id(ratings: DataFrame) -> DataFrame:
    """Count the ``ratings`` of each person and each product, keyed by ``kind`` and ``source_id``."""
    return (
        ratings.selectExpr(_EXPLODE_IDS_EXPR)
        .groupBy("kind", "source_id")
        .agg(count("*").alias("ratings"))
    )


def compute_matrix_statistics(interactions: DataFrame, min_products: int) -> DataFrame:
    """Count pairs, persons, products and pairs per person for ``all`` interactions and the ``model`` subset."""
    scopes = {"all": interactions, "model": modelled(interactions, min_products)}
    rating_counts = [
        count_ratings_per_id(df).withColumn("scope", lit(scope))
        for scope, df in scopes.items()
    ]
    pair_count_sql = "coalesce(sum(ratings) FILTER (WHERE kind = 'person'), 0)"
    person_count_sql = "count_if(kind = 'person')"
    per_scope = union_by_name(
        [
            *rating_counts,
            values_to_dataframe(interactions.sparkSession, "scope", scopes),
        ]
    ).groupBy("scope")
    return per_scope.agg(
        expr(f"{pair_count_sql} AS pairs"),
        expr(f"{person_count_sql} AS customers"),
        expr("count_if(kind = 'product') AS products"),
        zeroifnull(ratio(pair_count_sql, person_count_sql, 2)).alias(
            "pairs_per_customer"
        ),
    )


def _join_dense_ids(ratings: DataFrame, ids: DataFrame) -> DataFrame:
    """Map source ids to dense ``person`` and ``product`` ids, adding ``person_ratings`` and ``product_ratings``."""
    pairs = encode_ids(
        ratings.select(PERSON_KEY, "product_id", col("rating").cast("double")),
        PERSON_KEY,
        "product_id",
    )
    for kind, join_key in {"product": "product_id", "person": PERSON_KEY}.items():
        id_mapping = encode_ids(ids.where(f"kind = '{kind}'"), "source_id").selectExpr(
            f"source_id AS {join_key}",
            f"dense_id AS {kind}",
            f"ratings AS {kind}_ratings",
        )
        pairs = lookup(pairs, id_mapping, join_key).drop(join_key)
    return pairs


def _encode_ratings(
    ratings: DataFrame, ids: DataFrame, blocks: int, settings: FactorSettings
) -> DataFrame:
    """Encode each rating's person and product as structs of ``id``, ``ratings``, ``pieces`` and ``piece``.

    ``pieces`` is the id's shard count and ``piece`` is this rating's shard index. ``id`` is the dense id times
    ``blocks``, plus its home block. Factors are sent once to each block that needs them, so the more of an id's
    neighbours share a home block, the less data is shuffled in each half-iteration.
    """
    max_shard_ratings = MAX_SHARD_FRACTION * settings.block_ratings
    pairs = _join_dense_ids(ratings, ids)
    entities = ids.selectExpr(
        "kind",
        "dense_id AS id",
        "ratings",
        f"xxhash64({settings.seed}L, source_id) AS draw",
    )
    home_block_sql = f"id % {blocks}"
    if blocks >= COLOCATION_BLOCK_THRESHOLD:
        pairs = materialise(pairs)
        home_blocks = assign_home_blocks(
            pairs, blocks, min(COLOCATION_MAX_RATINGS, int(sqrt(max_shard_ratings)))
        )
        entities = entities.join(home_blocks, ["kind", "id"], "left")
        home_block_sql = f"coalesce(home, {home_block_sql})"
    shard_count_sql = f"int(least(ceil(ratings / {max_shard_ratings}D), {blocks}))"
    entity_sql = f"struct(id * {blocks}L + {home_block_sql} AS id, ratings, {shard_count_sql} AS pieces)"
    products = entities.where("kind = 'product'").selectExpr(
        "id AS product_number", f"{entity_sql} AS product"
    )
    persons = entities.where("kind = 'person'").selectExpr(
        "id AS person_number", f"{entity_sql} AS person", "draw"
    )
    pairs = pairs.selectExpr(
        "person AS person_number", "product AS product_number", "rating"
    )
    return lookup(
        lookup(pairs, products, "product_number"), persons, "person_number"
    ).select(
        col("person")
        .withField("piece", expr("pmod(xxhash64(product_number), person.pieces)"))
        .alias("person"),
        col("product")
        .withField("piece", expr("pmod(xxhash64(person_number), product.pieces)"))
        .alias("product"),
        "draw",
        "rating",
    )


def _solve_factors(
    encoded_ratings: DataFrame, blocks: int, settings: FactorSettings
) -> DataFrame:
    """Solve for ``factors`` per ``kind`` and ``dense_id``. Each half-iteration is one shuffle and one Arrow step."""
    ratings_by_kind = {
        own_kind: encoded_ratings.selectExpr(
            f"int(({own_kind}.id + {own_kind}.piece) % {blocks}) AS block",
            *(
                f"{own_kind}.id",
                f"{own_kind}.ratings",
                f"{own_kind}.piece = 0 AS is_home",
            ),
            *(
                f"{other_kind}.id AS other",
                f"{other_kind}.pieces AS other_pieces",
                "rating",
                "draw",
            ),
        ).repartitionById(blocks, "block")
        for own_kind, other_kind in OPPOSITE_KIND.items()
    }
    num_factors = settings.factors
    regularisation = settings.regularisation

    def init_messages(ratings):
        return least_squares.pack_messages(
            least_squares.init_factor_messages(ratings, num_factors, blocks)
        )

    def solve(messages, ratings):
        return least_squares.solve_block(
            least_squares.unpack_messages(messages),
            ratings,
            num_factors,
            regularisation,
        )

    def build_messages(solution, ratings):
        return least_squares.pack_messages(
            least_squares.build_factor_messages(solution, ratings, num_factors, blocks)
        )

    def solve_and_build_messages(messages, ratings):
        return build_messages(solve(messages, ratings), ratings)

    def extract_factors(solution, ratings):
        return least_squares.get_owned_factors(solution, ratings, num_factors, blocks)

    def solve_and_extract_factors(messages, ratings):
        return extract_factors(solve(messages, ratings), ratings)

    def apply_per_block(
        func, messages: DataFrame, kind: str, schema=least_squares.PACKED_MESSAGE_SCHEMA
    ) -> DataFrame:
        partitioned = messages.repartitionById(blocks, "block")
        cogrouped = partitioned.groupBy("block").cogroup(
            ratings_by_kind[kind].drop("draw").groupBy("block")
        )
        return cogrouped.applyInArrow(func, from_arrow_schema(schema))

    num_steps = 2 * settings.iterations - 1
    # Always checkpoint the final product factors, because both outputs are derived from them.
    checkpoint_steps = range(0, max(num_steps - 1, 1), CHECKPOINT_INTERVAL)
    # Cache the partitioned ratings: each checkpoint starts a new query, which would otherwise reshuffle them.
    with cached(*ratings_by_kind.values()):
        factor_messages = (
            ratings_by_kind["person"]
            .groupBy("block")
            .applyInArrow(
                init_messages, from_arrow_schema(least_squares.PACKED_MESSAGE_SCHEMA)
            )
        )
        for steps_left, kind in zip(reversed(range(num_steps)), cycle(OPPOSITE_KIND)):
            if steps_left in checkpoint_steps:
                checkpoint = materialise(
                    apply_per_block(
                        solve, factor_messages, kind, least_squares.MESSAGE_SCHEMA
                    )
                )
                factor_messages = apply_per_block(build_messages, checkpoint, kind)
            else:
                factor_messages = apply_per_block(
                    solve_and_build_messages, factor_messages, kind
                )
    products = apply_per_block(
        extract_factors, checkpoint, "product", least_squares.FACTOR_SCHEMA
    )
    persons = apply_per_block(
        solve_and_extract_factors,
        factor_messages,
        "person",
        least_squares.FACTOR_SCHEMA,
    )
    return union_by_name(
        [
            products.withColumn("kind", lit("product")),
            persons.withColumn("kind", lit("person")),
        ]
    )


@dataclass(frozen=True)
class FactorModel:
    """A matrix factorisation model.

    ``table`` has one row per person or product: ``kind``, ``source_id``, ``dense_id``, ``ratings`` and ``factors``.
    """

    table: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, settings: FactorSettings) -> Self:
        """Fit by non-negative alternating least squares (ALS), initialised from a seeded hash of each person's id.

        Each id is solved exactly over all its ratings, so the model does not depend on row order, the number of
        blocks or the cluster. This holds even for skewed ids, such as wholesale buyers or bestsellers, whose
        ratings are sharded across many blocks.
        """
        ids, metrics = materialise_with_metrics(
            with_dense_ids(materialise(count_ratings_per_id(ratings))),
            ratings="sum(ratings) div 2",
        )
        columns = ["kind", "source_id", "dense_id", "ratings"]
        if not metrics["ratings"]:
            return cls(ids.selectExpr(*columns, "array(0F) AS factors"))
        blocks = ceil(metrics["ratings"] / settings.block_ratings)
        factors = _solve_factors(
            materialise(_encode_ratings(ratings, ids, blocks, settings)),
            blocks,
            settings,
        )
        return cls(ids.join(factors, ["kind", "dense_id"]).select(*columns, "factors"))

    def vectors(
        self, kind: str, id_column: str, factor_column: str = "factors"
    ) -> DataFrame:
        """Return the factor vectors of all persons or all products, depending on ``kind``."""
        entities = self.table.where(f"kind = '{kind}'")
        return entities.selectExpr(
            f"source_id AS {id_column}", f"factors AS {factor_column}"
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the ``prediction`` for each pair; null if the model has not seen the person or the product."""
        with_person_factors = lookup(
            pairs, self.vectors("person", PERSON_KEY, "tastes"), PERSON_KEY, "left"
        )
        with_factors = lookup(
            with_person_factors,
            self.vectors("product", "product_id", "traits"),
            "product_id",
            "left",
        )
        terms_sql = "zip_with(tastes, traits, (taste, trait) -> double(taste) * trait)"
        return with_factors.selectExpr(
            *pairs.columns,
            f"aggregate({terms_sql}, 0D, (sum, term) -> sum + term) AS prediction",
        )

    def recommend(self, owned: DataFrame, top_k: int) -> DataFrame:
        """Return the ``top_k`` products for each person in the model, excluding products they already own."""
        recommendations = factor_search.recommend_top_products(
            self.vectors("person", "person"),
            self.vectors("product", "product_id"),
            owned.selectExpr(f"{PERSON_KEY} AS person", "product_id"),
            top_k,
        )
        return recommendations.selectExpr(
            f"person AS {PERSON_KEY}", "rank", "product_id", "round(score, 4) AS score"
        )


def compute_error_metrics(model: FactorModel, split: DataFrame) -> DataFrame:
    """Return one row with the split sizes and test RMSE against a baseline that predicts the mean training rating."""
    predictions = union_by_name(
        [model.predict(split.where("is_test")), split.where("NOT is_test")]
    )
    test_filter = "FILTER (WHERE is_test)"
    train_filter = "FILTER (WHERE NOT is_test)"
    # The MSE of a constant prediction is the variance plus the squared bias, so one pass is enough.
    baseline_mse_sql = f"var_pop(rating) {test_filter} + pow(avg(rating) {test_filter} - avg(rating) {train_filter}, 2)"
    return predictions.selectExpr(
        "count(*) AS model_pairs",
        f"count(DISTINCT {PERSON_KEY}) AS model_customers",
        "count_if(NOT is_test) AS train_rows",
        "count_if(is_test) AS test_rows",
        f"count(prediction) {test_filter} AS scored_rows",
        f"sqrt(avg(pow(prediction - rating, 2)) {test_filter}) AS rmse",
        f"sqrt({baseline_mse_sql}) AS baseline_rmse",
    ).selectExpr(
        "*",
        "try_divide(100 * (baseline_rmse - rmse), baseline_rmse) AS improvement_pct",
    )
