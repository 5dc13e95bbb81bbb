"""Collaborative filtering jobs: matrix factorisation of purchases using alternating least squares (ALS)."""

from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from quitanda.concurrency import run_concurrently
from quitanda.functions.arithmetic import ratio
from quitanda.functions.compact_ids import encode_ids, decode_ids
from quitanda.functions.sampling import is_sampled
from quitanda.operators import (
    documents,
    factorisation,
    holdout,
    recommenders,
    scores,
    walks,
)
from quitanda.operators.customers import PERSON_KEY
from quitanda.operators.factorisation import FactorModel
from quitanda.operators.holdout import LeaveOneOutSplit
from quitanda.operators.ranking import with_dense_ids
from quitanda.operators.relational import lookup
from quitanda.operators.sales import Sales
from quitanda.plans.recommendations import purchases
from quitanda.reporting import log_summary
from quitanda.settings import FactorSettings, RecommenderSettings
from quitanda.sources.scratch import materialise, materialised, releasing_scratch
from quitanda.sources.shop import Shop
from quitanda.sources.store import Store

DEFAULTS = FactorSettings()
# Paths of the models fitted on the training split and on all ratings, respectively.
TRAINED_MODEL_PATH = "models/als"
FULL_MODEL_PATH = "models/als_full"
EXPORT_PATH = "exports/als_recommendations"
# Sidecar file recording the settings used for a model or export.
PARAMETERS_FILE = "_parameters.json"
EXPORT_SCHEMA = f"{PERSON_KEY} STRING, rank INT, product_id STRING, score DOUBLE"


def _materialise_interactions(shop: Shop) -> DataFrame:
    """Materialise interactions with compactly encoded IDs, since IDs make up nearly all of the shuffled data."""
    orders = encode_ids(shop.orders, "order_id", "customer_id")
    items = encode_ids(shop.items, "order_id", "product_id")
    lines = (
        Sales.warehouse(orders, items)
        .with_customers(encode_ids(shop.customers, "customer_id", PERSON_KEY))
        .per_line()
    )
    lines_with_counts = lines.selectExpr(
        "*", "int(price_cents IS NOT NULL) AS priced_items"
    )
    return materialise(factorisation.build_interactions(lines_with_counts))


def _ratings(shop: Shop, settings: FactorSettings) -> DataFrame:
    return decode_ids(
        factorisation.modelled(_materialise_interactions(shop), settings.min_products),
        PERSON_KEY,
        "product_id",
    )


def _materialise_ratings(shop: Shop, settings: FactorSettings) -> DataFrame:
    return materialise(
        _ratings(shop, settings).select(PERSON_KEY, "product_id", "rating")
    )


def _split_and_train(
    ratings: DataFrame, settings: FactorSettings
) -> tuple[FactorModel, DataFrame]:
    """Return a model fitted on the training split, and all ratings with an ``is_test`` flag."""
    split = ratings.withColumn(
        "is_test",
        is_sampled(settings.test_share, settings.seed, PERSON_KEY, "product_id"),
    )
    return FactorModel.fit(split.filter("NOT is_test"), settings), split


def _store_metrics(
    model: FactorModel, split: DataFrame, store: Store, settings: FactorSettings
) -> DataFrame:
    parameters = struct(
        *(lit(value).alias(name) for name, value in asdict(settings).items())
    )
    metrics = factorisation.compute_error_metrics(model, split).withColumn(
        "parameters", parameters
    )
    return store.save_json("metrics/als", metrics).drop("parameters")


def _save_model(
    name: str, model: FactorModel, store: Store, settings: FactorSettings
) -> FactorModel:
    saved_factors = store.save(name, model.table)
    store.file(f"{name}/{PARAMETERS_FILE}").write_text(settings.parameters)
    return FactorModel(saved_factors)


def _export_recommendations(
    model: FactorModel, ratings: DataFrame, store: Store, settings: FactorSettings
) -> DataFrame:
    recommendations = store.save_csv(
        EXPORT_PATH, model.recommend(ratings, settings.list_length)
    )
    store.file(f"{EXPORT_PATH}/{PARAMETERS_FILE}").write_text(settings.parameters)
    return recommendations


def train_and_export(
    ratings: DataFrame, store: Store, settings: FactorSettings
) -> DataFrame:
    """Fit on the training split of materialised ratings, then save the model, metrics and recommendations."""
    fitted_model, split = _split_and_train(ratings, settings)
    model = _save_model(TRAINED_MODEL_PATH, fitted_model, store, settings)
    recommendations, _ = run_concurrently(
        store.spark,
        lambda: _export_recommendations(model, ratings, store, settings),
        lambda: _store_metrics(model, split, store, settings),
    )
    return recommendations


def refit_and_export(
    shop: Shop, store: Store, settings: FactorSettings
) -> tuple[FactorModel, DataFrame]:
    """Fit on all ratings, save the model and its recommendations, and return the saved versions."""
    ratings = _materialise_ratings(shop, settings)
    model = _save_model(
        FULL_MODEL_PATH, FactorModel.fit(ratings, settings), store, settings
    )
    return model, _export_recommendations(model, ratings, store, settings)


def _get_or_create_export(
    data_dir: str, store: Store, settings: FactorSettings, refresh: bool
) -> DataFrame:
    """Reuse the existing export if its settings match and ``refresh`` is false; otherwise regenerate it."""
    parameters_file = store.file(f"{EXPORT_PATH}/{PARAMETERS_FILE}")
    if (
        not refresh
        and parameters_file.exists()
        and parameters_file.read_text() == settings.parameters
        and store.reuses(EXPORT_PATH)
    ):
        return store.load_csv(EXPORT_PATH, EXPORT_SCHEMA)
    return als_recommendations(store.spark, data_dir, store.folder, settings)


def als_ratings(
    spark: SparkSession, data_dir: str, settings: FactorSettings = DEFAULTS
) -> DataFrame:
    """Derive ratings from purchase counts and spend for customers with enough distinct products to train on."""
    return _ratings(Shop(spark, data_dir), settings)


def interaction_matrix_stats(
    spark: SparkSession, data_dir: str, settings: FactorSettings = DEFAULTS
) -> DataFrame:
    """Compute the customer-product matrix size and sparsity for ``all`` customers and for those in the ``model``."""
    return factorisation.compute_matrix_statistics(
        _materialise_interactions(Shop(spark, data_dir)), settings.min_products
    )


def dense_id_index(
    spark: SparkSession, data_dir: str, settings: FactorSettings = DEFAULTS
) -> DataFrame:
    """Assign deterministic, unique, contiguous integer IDs to the customers and products in the model."""
    ids = factorisation.count_ratings_per_id(_ratings(Shop(spark, data_dir), settings))
    return with_dense_ids(ids.select("kind", "source_id"))


def als_holdout_predictions(
    spark: SparkSession, data_dir: str, settings: FactorSettings = DEFAULTS
) -> DataFrame:
    """Fit on a deterministic training split and predict all ratings, including the held-out ones."""
    model, split = _split_and_train(
        _materialise_ratings(Shop(spark, data_dir), settings), settings
    )
    return model.predict(split)


@releasing_scratch()
def als_training_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: FactorSettings = DEFAULTS,
) -> DataFrame:
    """Save the model's test error alongside that of a mean-rating baseline for comparison."""
    model, split = _split_and_train(
        _materialise_ratings(Shop(spark, data_dir), settings), settings
    )
    return _store_metrics(model, split, Store(spark, out_dir), settings)


@releasing_scratch()
def als_factor_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: FactorSettings = DEFAULTS,
) -> DataFrame:
    """Fit on all ratings, save the factors with their ID mappings, and return the reloaded factors."""
    model = FactorModel.fit(
        _materialise_ratings(Shop(spark, data_dir), settings), settings
    )
    return _save_model(
        FULL_MODEL_PATH, model, Store(spark, out_dir), settings
    ).table.drop("dense_id")


@releasing_scratch()
def als_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: FactorSettings = DEFAULTS,
) -> DataFrame:
    """Recommend the unpurchased products with the highest predicted ratings to each customer in the model.

    Saves the model and its metrics, and exports the recommendations as CSV.
    """
    return train_and_export(
        _materialise_ratings(Shop(spark, data_dir), settings),
        Store(spark, out_dir),
        settings,
    )


def als_recommendation_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: FactorSettings = DEFAULTS,
    refresh: bool = False,
) -> DataFrame:
    """Convert the ``als_recommendations`` CSV export to one ranked document per customer and save the result.

    Runs that job first if ``refresh`` is set or ``out_dir`` has no export with matching settings.
    """
    store = Store(spark, out_dir)
    customer_documents = documents.nest_by_score(
        _get_or_create_export(data_dir, store, settings, refresh),
        settings.name,
        datetime.now(UTC),
    )
    return store.save(
        "collections/als_recommendations",
        customer_documents.sortWithinPartitions(PERSON_KEY),
    )


def als_high_score_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = 4.0,
    count: int = 5,
    settings: FactorSettings = DEFAULTS,
    refresh: bool = False,
) -> DataFrame:
    """Return the products that ``als_recommendations`` most often recommends with a score above ``threshold``.

    Runs that job first if ``refresh`` is set or ``out_dir`` has no export with matching settings.
    """
    recommendations = _get_or_create_export(
        data_dir, Store(spark, out_dir), settings, refresh
    )
    return documents.get_most_recommended_above(recommendations, threshold, count)


def als_hit_rate_with_fallback(
    spark: SparkSession, data_dir: str, settings: FactorSettings = DEFAULTS
) -> DataFrame:
    """Evaluate ALS on the leave-one-out split, falling back to the popularity baseline for cold-start customers.

    Returns each evaluated customer with the ``source`` of their recommendations and the rank of their held-out
    product. Logs the hit rate per source and overall.
    """
    fallback_settings = RecommenderSettings(
        list_length=settings.list_length, seed=settings.seed
    )
    split = LeaveOneOutSplit.of(
        purchases(Shop(spark, data_dir), "priced_items", "price_cents"),
        fallback_settings,
    )
    training_lines = split.training_lines
    join_keys = [PERSON_KEY, "product_id"]
    with materialised(
        factorisation.build_interactions(training_lines).select(*join_keys, "rating")
    ) as interactions:
        ratings = materialise(
            factorisation.modelled(interactions, settings.min_products)
        )
    als_customers = ratings.selectExpr(PERSON_KEY, "'als' AS source").distinct()

    def compute_als_ranks() -> DataFrame:
        model = FactorModel(materialise(FactorModel.fit(ratings, settings).table))
        return model.recommend(training_lines, settings.list_length).selectExpr(
            *join_keys, "rank AS hit_rank"
        )

    def compute_popularity_ranks() -> DataFrame:
        cold_start_history = lookup(
            split.visible_history, als_customers, PERSON_KEY, "left_anti"
        )
        ranking = recommenders.popularity_ranking(fallback_settings)
        recommendations = walks.walk(
            cold_start_history,
            scores.compute_popularity(training_lines),
            [ranking],
            settings.list_length,
        )
        return holdout.compute_hit_ranks(recommendations).select(*join_keys, "hit_rank")

    als_ranks, popularity_ranks = run_concurrently(
        spark, compute_als_ranks, compute_popularity_ranks
    )
    held_out = (
        split.removed_lines.select(*join_keys)
        .distinct()
        .join(als_customers, PERSON_KEY, "left")
        .fillna({"source": "popularity"})
    )
    hit_ranks = materialise(
        held_out.join(als_ranks.union(popularity_ranks), join_keys, "left")
    )
    hit_rates = hit_ranks.rollup("source").agg(
        F.count("*").alias("customers"),
        ratio("count(hit_rank)", "count(*)", 4).alias("hit_rate"),
    )
    log_summary("Hit rate by source", hit_rates.fillna({"source": "overall"}))
    return hit_ranks
