"""Check each deterministic job against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quitanda.plans import (
    analytics,
    analytics_sql,
    batch_run,
    batch_run_sql,
    curated,
    curated_sql,
    dashboard,
    dashboard_sql,
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    factors,
    factors_sql,
    intake,
    intake_sql,
    landing,
    landing_sql,
    line_jobs,
    line_jobs_sql,
    quality,
    quality_sql,
    recommendations,
    recommendations_sql,
    sentiment,
    sentiment_sql,
    warehouse,
    warehouse_sql,
)
from quitanda.streaming import landing as live_landing
from quitanda.streaming import results_sql
from quitanda.streaming import reviews as live_reviews
from quitanda.streaming import sales as live_sales
from tests.support.tables import assert_tables_equal, run_duckdb_query

CASES = [
    (intake.import_csv, intake_sql.IMPORTED_ROWS),
    (intake.synthetic_scale_up, intake_sql.TRIPLED_ID_COUNTS),
    (deliveries.landing_to_curated_fact, deliveries_sql.CURRENT_FACT),
    (deliveries.landing_to_serving, deliveries_sql.LIST_CHANGES),
    (recommendations.products_bought_together, recommendations_sql.BOUGHT_TOGETHER),
    (landing.landing_ingest, landing_sql.LANDING_COUNTS),
    (landing.clean_layer_records, landing_sql.CLEAN_LAYER_RECORDS),
    (landing.landing_checksum_audit, landing_sql.CHECKSUM_AUDIT),
    (landing.landing_to_monthly_gmv, landing_sql.LANDED_MONTHLY_GMV),
    (line_jobs.revenue_by_product, line_jobs_sql.REVENUE_BY_PRODUCT),
    (line_jobs.top_raw_products, line_jobs_sql.TOP_RAW_PRODUCTS),
    (line_jobs.orders_by_month, line_jobs_sql.ORDERS_BY_MONTH),
    (line_jobs.payment_totals, line_jobs_sql.PAYMENT_TOTALS),
    (line_jobs.raw_line_counters, line_jobs_sql.RAW_LINE_COUNTERS),
    (batch_run.full_batch_run, batch_run_sql.STAGE_OUTPUTS),
    (warehouse.warehouse_orders_partitioned, warehouse_sql.DELIVERED_ORDERS),
    (warehouse.warehouse_partition_sizes, warehouse_sql.PARTITION_SIZES),
    (warehouse.purchase_hours, warehouse_sql.PURCHASE_HOURS),
    (warehouse.orders_incremental_merge, warehouse_sql.MERGED_ORDERS),
    (analytics.monthly_gmv, analytics_sql.MONTHLY_GMV),
    (analytics.top_categories, analytics_sql.TOP_CATEGORIES),
    (analytics.top_categories_per_month, analytics_sql.TOP_CATEGORIES_PER_MONTH),
    (analytics.top_states, analytics_sql.TOP_STATES),
    (analytics.zip_revenue_map, analytics_sql.ZIP_REVENUE_MAP),
    (analytics.seller_scorecard, analytics_sql.SELLER_SCORECARD),
    (analytics.payment_mix, analytics_sql.PAYMENT_MIX),
    (analytics.delivery_by_state, analytics_sql.DELIVERY_BY_STATE),
    (analytics.repeat_customer_rate, analytics_sql.REPEAT_CUSTOMER_RATE),
    (analytics.repeat_purchase_cohorts, analytics_sql.REPEAT_PURCHASE_COHORTS),
    (analytics.review_score_distribution, analytics_sql.REVIEW_SCORE_DISTRIBUTION),
    (analytics.best_reviewed_categories, analytics_sql.BEST_REVIEWED_CATEGORIES),
    (curated.curated_fact, curated_sql.CURATED_FACT),
    (curated.join_cardinality_audit, curated_sql.JOIN_CARDINALITY_AUDIT),
    (curated.clean_orders, curated_sql.CLEAN_ORDERS),
    (curated.clean_order_items, curated_sql.CLEAN_ORDER_ITEMS),
    (curated.product_categories, curated_sql.PRODUCT_CATEGORIES),
    (curated.order_payment_summary, curated_sql.ORDER_PAYMENT_SUMMARY),
    (curated.order_review_summary, curated_sql.ORDER_REVIEW_SUMMARY),
    (curated.monthly_order_value, curated_sql.MONTHLY_ORDER_VALUE),
    (curated.revenue_by_payment_type, curated_sql.REVENUE_BY_PAYMENT_TYPE),
    (curated.category_summary_export, curated_sql.CATEGORY_SUMMARY),
    (curated.curated_top_states, curated_sql.CURATED_TOP_STATES),
    (curated.late_lines_by_state, curated_sql.LATE_LINES_BY_STATE),
    (curated.review_score_by_lateness, curated_sql.REVIEW_SCORE_BY_LATENESS),
    (quality.source_row_counts, quality_sql.SOURCE_ROW_COUNTS),
    (quality.null_profile, quality_sql.NULL_PROFILE),
    (quality.revenue_reconciliation, quality_sql.REVENUE_RECONCILIATION),
    (quality.payment_reconciliation, quality_sql.PAYMENT_RECONCILIATION),
    (quality.duplicate_row_removal, quality_sql.DUPLICATE_COUNTS),
    (dashboard.sales_trend, dashboard_sql.SALES_TREND),
    (dashboard.state_revenue_labelled, dashboard_sql.STATE_REVENUE),
    (dashboard.delivery_performance_labelled, dashboard_sql.DELIVERY_PERFORMANCE),
    (dashboard.delivery_insight, dashboard_sql.DELIVERY_INSIGHT),
    (dashboard.top_products, dashboard_sql.TOP_PRODUCTS),
    (dashboard.category_stats, dashboard_sql.CATEGORY_STATS),
    (dashboard.overview_kpis, dashboard_sql.OVERVIEW_KPIS),
    (dashboard.serving_aggregates_load, dashboard_sql.COLLECTION_TOTALS),
    (dashboard.stored_top_categories, dashboard_sql.LEADING_CATEGORIES),
    (dashboard.snapshot_export, dashboard_sql.SNAPSHOT_TOTALS),
    (sentiment.review_text_normalise, sentiment_sql.NORMALISED_TEXTS),
    (sentiment.review_sentiment, sentiment_sql.REVIEW_SENTIMENT),
    (sentiment.sentiment_summary, sentiment_sql.SENTIMENT_SUMMARY),
    (sentiment.sentiment_by_star_score, sentiment_sql.SENTIMENT_BY_STAR_SCORE),
    (
        sentiment.sentiment_by_month_and_lateness,
        sentiment_sql.SENTIMENT_BY_MONTH_AND_LATENESS,
    ),
    (sentiment.lexicon_candidates, sentiment_sql.LEXICON_CANDIDATES),
    (sentiment.product_sentiment, sentiment_sql.PRODUCT_SENTIMENT),
    (sentiment.sentiment_coverage, sentiment_sql.SENTIMENT_COVERAGE),
    (recommendations.customer_profiles, recommendations_sql.CUSTOMER_PROFILES),
    (recommendations.product_scores, recommendations_sql.PRODUCT_SCORES),
    (
        recommendations.baseline_recommendations,
        recommendations_sql.BASELINE_RECOMMENDATIONS,
    ),
    (
        recommendations.sentiment_recommendations,
        recommendations_sql.SENTIMENT_RECOMMENDATIONS,
    ),
    (
        recommendations.cold_start_recommendations,
        recommendations_sql.COLD_START_RECOMMENDATIONS,
    ),
    (recommendations.recommendation_lookup, recommendations_sql.FREQUENT_BUYER_LIST),
    (
        recommendations.most_recommended_products,
        recommendations_sql.MOST_RECOMMENDED_PRODUCTS,
    ),
    (recommendations.recommendation_list_stats, recommendations_sql.LIST_STATISTICS),
    (recommendations.recommendation_coverage, recommendations_sql.CATALOGUE_COVERAGE),
    (recommendations.product_audience, recommendations_sql.PRODUCT_AUDIENCE),
    (evaluation.holdout_split, evaluation_sql.HOLDOUT_SPLIT),
    (evaluation.holdout_leakage_audit, evaluation_sql.LEAKAGE_AUDIT),
    (evaluation.holdout_hits, evaluation_sql.HOLDOUT_HITS),
    (evaluation.recommender_evaluation, evaluation_sql.RECOMMENDER_EVALUATION),
    (evaluation.recommender_comparison, evaluation_sql.RECOMMENDER_COMPARISON),
    (evaluation.blend_weight_sweep, evaluation_sql.BLEND_WEIGHT_SWEEP),
    (evaluation.time_split_evaluation, evaluation_sql.TIME_SPLIT_EVALUATION),
    (factors.als_ratings, factors_sql.RATINGS),
    (factors.interaction_matrix_stats, factors_sql.MATRIX_STATISTICS),
    (live_landing.stream_landing_ingest, results_sql.LOADED_FILES),
    (live_reviews.stream_sentiment_per_minute, results_sql.SENTIMENT_PER_MINUTE),
    (live_reviews.stream_sentiment_sliding, results_sql.SLIDING_SENTIMENT),
    (live_reviews.stream_trending_words, results_sql.TRENDING_WORDS),
    (live_reviews.stream_reviews_once, results_sql.DISTINCT_REVIEWS),
    (live_reviews.stream_product_sentiment, results_sql.PRODUCT_SENTIMENT),
    (live_sales.stream_monthly_gmv, results_sql.MONTHLY_GMV),
]


def check(spark, job, statement, folder):
    assert_tables_equal(job(spark, folder), run_duckdb_query(statement, folder))


@pytest.fixture(scope="module")
def checks(request, spark):
    """Submit the selected cases to a thread pool up front, because a single case leaves most cores idle."""
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for item in request.session.items:
        if item.originalname == "test_job_agrees_with_sql":
            job = item.callspec.params["job"]
            tables = item.callspec.params["tables"]
            futures[job, tables] = pool.submit(
                check, spark, job, dict(CASES)[job], request.getfixturevalue(tables)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", [job for job, _ in CASES])
def test_job_agrees_with_sql(checks, job, tables):
    checks[job, tables].result()


def test_raw_reviews_agree_with_sql(spark, sample_dir, awkward_dir):
    for folder in (sample_dir, awkward_dir):
        check(spark, landing.raw_reviews_read, landing_sql.RAW_REVIEWS, folder)


def test_warehouse_tables_agree_with_sql_after_each_registration(
    spark, sample_dir, awkward_dir, empty_dir
):
    for folder in (sample_dir, awkward_dir, empty_dir):
        check(
            spark,
            landing.warehouse_tables_register,
            landing_sql.NON_NULL_COUNTS,
            folder,
        )
