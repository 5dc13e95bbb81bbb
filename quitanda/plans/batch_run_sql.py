"""SQL equivalent of the ``batch_run`` output."""

from quitanda.plans.curated_sql import CURATED_FACT
from quitanda.plans.dashboard_sql import COLLECTION_TOTALS
from quitanda.plans.factors_sql import RATINGS
from quitanda.plans.landing_sql import LANDING_COUNTS
from quitanda.plans.line_jobs_sql import (
    ORDERS_BY_MONTH,
    PAYMENT_TOTALS,
    REVENUE_BY_PRODUCT,
)
from quitanda.plans.recommendations_sql import CUSTOMER_PROFILES
from quitanda.plans.warehouse_sql import DELIVERED_ORDERS


def _total_row_count_sql(*queries: str) -> str:
    return " + ".join(f"(SELECT count(*) FROM ({query}))" for query in queries)


STAGE_OUTPUTS = f"""
SELECT stage, position, 'ok' AS status, output_rows::BIGINT AS output_rows FROM (
    SELECT 'ingest' AS stage, 1 AS position, sum(clean_records) AS output_rows FROM ({LANDING_COUNTS})
    UNION ALL SELECT 'line_jobs', 2, {_total_row_count_sql(REVENUE_BY_PRODUCT, ORDERS_BY_MONTH, PAYMENT_TOTALS)}
    UNION ALL SELECT 'warehouse', 3, {_total_row_count_sql(DELIVERED_ORDERS)}
    UNION ALL SELECT 'curated', 4, {_total_row_count_sql(CURATED_FACT)}
    UNION ALL SELECT 'als', 5, {_total_row_count_sql(RATINGS)}
    UNION ALL SELECT 'serving', 6, sum(documents) + 2 * {_total_row_count_sql(CUSTOMER_PROFILES)} FROM ({COLLECTION_TOTALS})
)"""
