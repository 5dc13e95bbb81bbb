"""Recommendation jobs built on the full purchase history, and the dashboard queries over their output."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from quitanda.concurrency import run_concurrently
from quitanda.functions.arithmetic import cents_to_decimal
from quitanda.functions.labels import product_label
from quitanda.operators import (
    baskets,
    cleaning,
    customers,
    documents,
    recommenders,
    scores,
    shelves,
    walks,
)
from quitanda.operators.customers import PERSON_KEY
from quitanda.operators.ranking import descending_order
from quitanda.operators.recommenders import (
    MODELS,
    POPULARITY_MODEL,
    SCORE_COLUMNS,
    SENTIMENT_MODEL,
)
from quitanda.operators.relational import lookup, union_by_name
from quitanda.operators.sales import Sales
from quitanda.plans.sentiment import order_opinions, store_product_sentiment
from quitanda.settings import RecommenderSettings
from quitanda.sources.keyed import PARTITION_COLUMN, HashPartitionedTable
from quitanda.sources.schemas import CUSTOMERS, ORDERS
from quitanda.sources.scratch import materialise, materialised, releasing_scratch
from quitanda.sources.shop import Shop
from quitanda.sources.store import Store

DEFAULTS = RecommenderSettings()
COLLECTION_PATHS = {
    POPULARITY_MODEL: "collections/baseline_recommendations",
    SENTIMENT_MODEL: "collections/recommendations",
}
PRODUCT_INDEX_PATH = "collections/recommendations_by_product"
BOUGHT_TOGETHER_PATH = "collections/bought_together"
EXPORT_PATH = "exports/recommendations"
MIN_PARTITIONS = 16


def _with_category(df: DataFrame, shop: Shop) -> DataFrame:
    return cleaning.with_category(
        df, cleaning.resolve_product_categories(shop.products, shop.translation)
    )


def _select_purchase_columns(
    df: DataFrame, shop: Shop, *extra_columns: str
) -> DataFrame:
    return _with_category(df, shop).select(
        PERSON_KEY, "product_id", "category", "revenue_cents", *extra_columns
    )


def purchases(shop: Shop, *extra_columns: str) -> DataFrame:
    """Return one row per delivered order and product, with customer (null if unknown), category and revenue."""
    sales = Sales.warehouse(shop.orders, shop.items).with_customers(
        shop.customers, "left"
    )
    return _select_purchase_columns(sales.per_purchase(), shop, *extra_columns)


def get_purchases_with_sentiment(
    shop: Shop, *extra_columns: str, reviews: DataFrame | None = None
) -> DataFrame:
    """Return ``purchases`` with order sentiment, plus undelivered purchases that have sentiment (null customer)."""
    sales = Sales.warehouse(shop.orders, shop.items).with_customers(
        shop.customers, "left"
    )
    purchase_sentiment = scores.join_purchase_sentiment(
        sales, order_opinions(shop, reviews)
    )
    return _select_purchase_columns(
        purchase_sentiment, shop, "is_sold", "weight", "opinion", *extra_columns
    )


def _build_scores_and_recommendations(
    shop: Shop, models: Sequence[str], settings: RecommenderSettings
) -> tuple[DataFrame, DataFrame]:
    with materialised(get_purchases_with_sentiment(shop)) as purchase_sentiment:
        products = scores.with_score_components(
            scores.aggregate_product_metrics(purchase_sentiment)
        )
        return products, recommenders.build_scored_recommendations(
            purchase_sentiment, products, models, settings
        )


def _build_recommendations(
    shop: Shop, models: Sequence[str], settings: RecommenderSettings = DEFAULTS
) -> DataFrame:
    return _build_scores_and_recommendations(shop, models, settings)[1]


def _get_person_table(store: Store, model: str) -> HashPartitionedTable:
    return HashPartitionedTable(store, COLLECTION_PATHS[model], PERSON_KEY)


def _get_product_table(store: Store) -> HashPartitionedTable:
    return HashPartitionedTable(store, PRODUCT_INDEX_PATH, "product_id")


def _store_documents(
    lists: DataFrame,
    model: str,
    store: Store,
    parts: int,
    generated_at: datetime,
    by_product: bool = False,
) -> DataFrame:
    """Overwrite a model's collection. For the sentiment model, rebuild derived outputs from the stored documents."""
    stored = _get_person_table(store, model).save(
        documents.build_model_documents(lists, model, generated_at), parts
    )
    if model == SENTIMENT_MODEL:
        entries = documents.explode_entries(stored).select(
            PERSON_KEY, "product_id", "rank", "score"
        )
        writes = [lambda: store.save_csv(EXPORT_PATH, entries)]
        if by_product or store.file(PRODUCT_INDEX_PATH).exists():
            writes.append(lambda: _get_product_table(store).save(entries, parts))
        run_concurrently(store.spark, *writes)
    return stored


@releasing_scratch()
def store_documents(
    shop: Shop,
    store: Store,
    models: Sequence[str] = MODELS,
    settings: RecommenderSettings = DEFAULTS,
    by_product: bool = False,
) -> DataFrame:
    """Build the given models' recommendations once, then overwrite their collections and the product sentiment."""
    products, recommendations = _build_scores_and_recommendations(
        shop, models, settings
    )
    num_partitions = max(
        MIN_PARTITIONS, shop.size(CUSTOMERS.table) // settings.part_bytes
    )
    now = datetime.now(UTC)
    writes = (
        partial(
            _store_documents,
            recommendations,
            model,
            store,
            num_partitions,
            now,
            by_product,
        )
        for model in models
    )
    *stored, _ = run_concurrently(
        shop.spark, *writes, lambda: store_product_sentiment(products, store)
    )
    return union_by_name(stored)


def stored_documents(store: Store, models: Sequence[str] = MODELS) -> DataFrame | None:
    """Read the given models' stored documents, or return None if any collection is missing or cannot be reused."""
    if all(
        _get_person_table(store, model).exists()
        and store.reuses(COLLECTION_PATHS[model])
        for model in models
    ):
        return union_by_name(_get_person_table(store, model).read() for model in models)
    return None


def _load_or_build_recommendations(
    shop: Shop, out_dir: str | None, models: Sequence[str]
) -> DataFrame:
    """Load the recommendations that ``recommendation_documents`` wrote to ``out_dir``, or build them if unavailable."""
    return (
        out_dir
        and stored_documents(Store(shop.spark, out_dir), models)
        or _build_recommendations(shop, models)
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each buyer's products, categories and spend, and flag eligibility for evaluation and factorisation."""
    shop = Shop(spark, data_dir)
    order_lines = (
        Sales.warehouse(shop.orders, shop.items)
        .with_customers(shop.customers)
        .per_line()
    )
    return customers.build_profiles(
        order_lines,
        cleaning.resolve_product_categories(shop.products, shop.translation),
    )


def _get_recommendable_products(shop: Shop) -> DataFrame:
    purchase_sentiment = scores.join_purchase_sentiment(
        Sales.warehouse(shop.orders, shop.items), order_opinions(shop)
    )
    product_metrics = _with_category(
        scores.aggregate_product_metrics(purchase_sentiment, keys=["product_id"]), shop
    )
    return scores.filter_recommendable(scores.with_score_components(product_metrics))


def product_scores(
    spark: SparkSession, data_dir: str, settings: RecommenderSettings = DEFAULTS
) -> DataFrame:
    """Blend each sold product's popularity with its review sentiment, weighting the sentiment by review count."""
    return _get_recommendable_products(Shop(spark, data_dir)).select(
        "product_id",
        "category",
        cents_to_decimal("revenue_cents").alias("popularity"),
        "orders",
        "popularity_norm",
        "sentiment_norm",
        "confidence",
        "sentiment_part",
        scores.blended_score(
            settings.popularity_weight, settings.sentiment_weight
        ).alias("nlp_score"),
    )


def baseline_recommendations(
    spark: SparkSession, data_dir: str, settings: RecommenderSettings = DEFAULTS
) -> DataFrame:
    """Recommend the bestsellers in each buyer's purchased categories, padding the list with overall bestsellers."""
    ranking = recommenders.popularity_ranking(settings)
    with materialised(purchases(Shop(spark, data_dir))) as purchases_df:
        recommendations = walks.walk(
            recommenders.get_purchase_history(purchases_df),
            scores.compute_popularity(purchases_df),
            [ranking],
            settings.list_length,
        )
    return documents.explode_entries(recommendations)


def sentiment_recommendations(
    spark: SparkSession, data_dir: str, settings: RecommenderSettings = DEFAULTS
) -> DataFrame:
    """Recommend the top products by blended score from a candidate pool based on each buyer's categories."""
    return documents.explode_entries(
        _build_recommendations(Shop(spark, data_dir), [SENTIMENT_MODEL], settings)
    )


def cold_start_recommendations(
    spark: SparkSession, data_dir: str, settings: RecommenderSettings = DEFAULTS
) -> DataFrame:
    """Recommend each model's overall top products to known customers with no delivered purchases."""
    shop = Shop(spark, data_dir)
    cold_start_customers = customers.find_customers_without_sales(
        shop.customers, Sales.warehouse(shop.orders, shop.items).per_order()
    )
    return shelves.build_cold_start_recommendations(
        cold_start_customers,
        _get_recommendable_products(shop),
        recommenders.rankings(settings),
        settings.list_length,
    )


def recommendation_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: RecommenderSettings = DEFAULTS,
) -> DataFrame:
    """Store one ranked document per buyer and model, the product sentiment, and a flat CSV export for other tools."""
    return store_documents(
        Shop(spark, data_dir), Store(spark, out_dir), MODELS, settings
    )


def recommendation_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: RecommenderSettings = DEFAULTS,
) -> DataFrame:
    """Store the documents for lookup by customer, and the sentiment model's entries for lookup by product.

    Return those entries with the partition IDs used for customer and product lookups. Once the product index
    exists, every job that overwrites the documents also rebuilds it.
    """
    store = Store(spark, out_dir)
    store_documents(Shop(spark, data_dir), store, MODELS, settings, by_product=True)
    entries = _get_person_table(store, SENTIMENT_MODEL).with_part(
        _get_product_table(store).read_with_part(), "person_part"
    )
    return entries.selectExpr(
        "product_id",
        PERSON_KEY,
        "rank",
        "score",
        "person_part",
        f"{PARTITION_COLUMN} AS product_part",
    )


@releasing_scratch()
def products_bought_together(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Store each product's most frequent co-purchases in delivered orders. This does not require repeat buyers.

    ``confidence`` is the fraction of the product's orders that contain the co-purchased product. ``lift`` is
    ``confidence`` divided by the fraction of all orders that contain the co-purchased product.
    """
    shop = Shop(spark, data_dir)
    copurchases = baskets.find_top_copurchases(
        Sales.warehouse(shop.orders, shop.items).per_line(), count
    )
    num_partitions = max(MIN_PARTITIONS, shop.size(ORDERS.table) // DEFAULTS.part_bytes)
    return HashPartitionedTable(
        Store(spark, out_dir), BOUGHT_TOGETHER_PATH, "product_id"
    ).save(copurchases, num_partitions)


def _find_most_frequent_buyer(shop: Shop) -> str | None:
    orders = (
        Sales.warehouse(shop.orders, shop.items)
        .with_customers(shop.customers)
        .per_order()
    )
    top_buyer = (
        orders.groupBy(PERSON_KEY)
        .count()
        .orderBy(*descending_order("count", PERSON_KEY))
        .first()
    )
    return top_buyer[PERSON_KEY] if top_buyer else None


def recommendation_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    person: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Return a customer's stored recommendations with product categories. Defaults to the most frequent buyer.

    Recommendations are read from the customer's partition in ``out_dir``. The documents are written first if
    ``refresh`` is set or they do not exist yet.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, out_dir)
    serving_table = _get_person_table(store, SENTIMENT_MODEL)
    can_reuse = (
        not refresh
        and serving_table.exists()
        and store.reuses(COLLECTION_PATHS[SENTIMENT_MODEL])
    )
    _, lookup_key = run_concurrently(
        spark,
        lambda: can_reuse or store_documents(shop, store, [SENTIMENT_MODEL]),
        lambda: _find_most_frequent_buyer(shop) if person is None else person,
    )
    # Materialise the entries so Spark knows they are small and can filter the catalogue without a shuffle.
    entries = materialise(documents.explode_entries(serving_table.lookup(lookup_key)))
    recommended_products = lookup(shop.products, entries, "product_id", "left_semi")
    categorised = cleaning.with_category(
        entries,
        cleaning.resolve_product_categories(recommended_products, shop.translation),
    )
    return categorised.select(
        PERSON_KEY, "rank", "product_id", "category", *SCORE_COLUMNS
    ).orderBy("rank")


def most_recommended_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Return the sentiment model's most recommended products, reusing results in ``out_dir`` if available."""
    shop = Shop(spark, data_dir)
    entries = documents.explode_entries(
        _load_or_build_recommendations(shop, out_dir, [SENTIMENT_MODEL])
    )
    return _with_category(documents.most_recommended(entries, count), shop).select(
        "product_id",
        "rank",
        "customers",
        "category",
        product_label("product_id", "category").alias("label"),
    )


def recommendation_list_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each model's recommendation lists and entries, reusing results in ``out_dir`` if available."""
    return documents.compute_list_statistics(
        _load_or_build_recommendations(Shop(spark, data_dir), out_dir, MODELS), MODELS
    )


def recommendation_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each model's catalogue coverage, which hit rate alone does not capture."""
    shop = Shop(spark, data_dir)
    return documents.compute_catalogue_coverage(
        _load_or_build_recommendations(shop, out_dir, MODELS), shop.products
    )


def product_audience(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Return the customers the sentiment model recommends a product to, reusing results in ``out_dir`` if available.

    Once ``recommendation_index`` has run, only the product's partition is read. ``product_id`` defaults to the top
    recommendation for the customer with the smallest ID.
    """
    store = Store(spark, out_dir)

    @cache
    def get_recommendations() -> DataFrame:
        models = [SENTIMENT_MODEL]
        return stored_documents(store, models) or materialise(
            _build_recommendations(Shop(spark, data_dir), models)
        )

    if product_id is None:
        top_products = get_recommendations().selectExpr(
            PERSON_KEY, "get(recommendations, 0).product_id AS product_id"
        )
        first_row = top_products.orderBy(isnull("product_id"), PERSON_KEY).first()
        product_id = first_row.product_id if first_row else None
    if _get_product_table(store).exists() and store.reuses(PRODUCT_INDEX_PATH):
        return documents.build_audience(_get_product_table(store).lookup(product_id))
    return documents.build_audience(
        documents.get_product_entries(get_recommendations(), product_id)
    )
