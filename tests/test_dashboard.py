import csv
import gzip
import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from quitanda.operators import snapshots
from quitanda.plans import curated, dashboard, dashboard_sql
from quitanda.sources.shop import MissingSourceError
from tests.support.tables import add_file, assert_tables_equal, rows, run_duckdb_query


def read_snapshot_documents(out_dir, collection):
    part_files = sorted((out_dir / "snapshot" / collection).glob("*.json.gz"))
    return [
        json.loads(line)
        for path in part_files
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]


def test_load_replaces_all_collections_or_none(
    spark, tiny_dir, awkward, awkward_dir, tmp_path, store
):
    dashboard.serving_aggregates_load(spark, tiny_dir, store.folder)
    started_at = datetime.now(UTC).replace(tzinfo=None)
    dashboard.serving_aggregates_load(spark, awkward_dir, store.folder)
    for table in awkward.keys() - {"order_payments"}:
        add_file(tmp_path / "incomplete", table, [])
    with pytest.raises(MissingSourceError, match="order_payments"):
        dashboard.serving_aggregates_load(spark, tmp_path / "incomplete", store.folder)

    queries = {
        "state_revenue": dashboard_sql.STATE_REVENUE,
        "delivery_performance": dashboard_sql.DELIVERY_PERFORMANCE,
        "top_products": dashboard_sql.TOP_PRODUCTS,
        "category_stats": dashboard_sql.CATEGORY_STATS,
    }
    for name, query in queries.items():
        assert_tables_equal(
            store.load(f"collections/{name}"), run_duckdb_query(query, awkward_dir)
        )
    assert rows(store.load("collections/repeat_customers"), "computed_at") >= [
        (started_at,)
    ]


def test_pages_read_only_from_stored_collections(spark, awkward_dir, out):
    dashboard.serving_aggregates_load(spark, awkward_dir, out)
    queries = {
        dashboard.overview_kpis: dashboard_sql.OVERVIEW_KPIS,
        dashboard.sales_trend: dashboard_sql.SALES_TREND,
        dashboard.stored_top_categories: dashboard_sql.LEADING_CATEGORIES,
        dashboard.delivery_insight: dashboard_sql.DELIVERY_INSIGHT,
    }
    for job, query in queries.items():
        assert_tables_equal(
            job(spark, out / "no tables", out), run_duckdb_query(query, awkward_dir)
        )


def test_snapshot_is_gzipped_json_sorted_by_key(spark, store, out, configure, caplog):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    states = [
        {"customer_state": f"{n:02}", "label": "São Paulo", "revenue": n or None}
        for n in range(40)
    ]
    collections = {
        "state_revenue": spark.createDataFrame(
            states[::-1], "customer_state STRING, label STRING, revenue INT"
        ),
        "monthly_gmv": spark.createDataFrame([], "purchase_month STRING, gmv INT"),
    }
    for _ in range(2):
        totals_df = dashboard.export_snapshot(collections, store)
        assert read_snapshot_documents(out, "state_revenue") == states
    assert rows(totals_df) == [
        ("monthly_gmv", 0, 0, True),
        ("state_revenue", 40, 780, True),
    ]
    assert "collection monthly_gmv is empty" in caplog.text


def test_verification_detects_changed_nested_value(spark):
    def compute_totals(**collections):
        dfs = {
            name: spark.createDataFrame(rows, "n INT, words ARRAY<STRING>")
            for name, rows in collections.items()
        }
        return snapshots.compute_control_totals(spark, dfs, dict.fromkeys(dfs, "n"))

    first, second = (1, ["maçã", "pão"]), (2, [])
    source_totals_df = compute_totals(
        reordered=[first, second], altered=[first, second], shortened=[first, second]
    )
    snapshot_totals_df = compute_totals(
        reordered=[second, first],
        altered=[(1, ["maçã", "pao"]), second],
        shortened=[first],
    )
    results = dict(
        rows(
            snapshots.verify_control_totals(snapshot_totals_df, source_totals_df),
            "collection",
            "verified",
        )
    )
    assert results == {"reordered": True, "altered": False, "shortened": False}


def test_category_summary_csv_is_sorted_by_revenue_descending(spark, sample_dir, out):
    category_count = curated.category_summary_export(spark, sample_dir, out).count()
    part_files = sorted(out.glob("category_summary/*.csv"))
    revenues = [
        Decimal(row["revenue"])
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(revenues) == category_count
    assert revenues == sorted(revenues, reverse=True)


def test_reused_collection_is_logged_and_can_be_refreshed(
    spark, tiny_dir, awkward_dir, out, caplog
):
    stale, fresh = (
        run_duckdb_query(dashboard_sql.LEADING_CATEGORIES, data_dir)
        for data_dir in (tiny_dir, awkward_dir)
    )
    dashboard.stored_top_categories(spark, tiny_dir, out)
    assert_tables_equal(dashboard.stored_top_categories(spark, awkward_dir, out), stale)
    assert "category_stats, which was built 0.0 hours ago" in caplog.text
    assert_tables_equal(
        dashboard.stored_top_categories(spark, awkward_dir, out, refresh=True), fresh
    )
