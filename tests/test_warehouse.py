from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructType

from quitanda.operators import fact
from quitanda.plans import curated, curated_sql, warehouse, warehouse_sql
from quitanda.sources.shop import Shop
from tests.support.tables import (
    add_file,
    assert_tables_equal,
    rows,
    run_duckdb_query,
    write_shop,
)


def order(order_id, month):
    ts = f"{month}-10 12:00:00"
    return {
        "order_id": order_id,
        "customer_id": "c",
        "order_status": "delivered",
        "order_purchase_timestamp": ts,
    }


def make_order_file(path, day, *records):
    content = "\n".join(["header", *records])
    return {
        "file_path": path,
        "entity": "orders",
        "landed_at": datetime(2019, 1, day, tzinfo=UTC),
        "content": content,
    }


def test_reload_removes_stale_partitions(spark, tiny_dir, tmp_path, out, caplog):
    warehouse.warehouse_orders_partitioned(spark, tiny_dir, out)
    caplog.set_level("INFO", "quitanda")
    orders = [order("a", "2018-01"), order("b", "2018-03"), order("c", "n/d")]
    folder = write_shop(tmp_path / "shop", shop_orders=orders)
    assert rows(
        warehouse.warehouse_orders_partitioned(spark, folder, out), "order_id"
    ) == [("a",), ("b",)]
    partitions = sorted(
        path.name for path in (out / warehouse.DELIVERED_ORDERS_TABLE).glob("purchase*")
    )
    assert partitions == ["purchase_year_month=2018-01", "purchase_year_month=2018-03"]
    assert "partitions=2" in caplog.text


def test_purchase_hours_prunes_out_of_range_partitions(spark, sample_dir, out):
    warehouse.warehouse_orders_partitioned(spark, sample_dir, out)
    out_of_range_files = list(out.glob("*/purchase_year_month=2016-*/*.parquet"))
    assert out_of_range_files
    for file in out_of_range_files:
        # Deliberately corrupt the file so that any read fails.
        file.write_text("not Parquet")
    assert_tables_equal(
        warehouse.purchase_hours(spark, sample_dir, out),
        run_duckdb_query(warehouse_sql.PURCHASE_HOURS, sample_dir),
    )
    assert all(file.exists() for file in out_of_range_files)


def test_merge_rewrites_only_changed_partitions(spark, tmp_path, out):
    shop_dir = tmp_path / "shop"
    write_shop(
        shop_dir,
        shop_orders=[
            order("stays", "2018-01"),
            order("moves", "2018-02"),
            order("beside", "2018-03"),
        ],
    )
    warehouse.orders_incremental_merge(spark, shop_dir, out)
    unchanged_files = list(out.glob("orders_current/purchase_month=2018-01/*.parquet"))

    newer_file = make_order_file(
        "a.csv",
        2,
        "moves,c,shipped,2018-03-01 08:00:00,,,,",
        "new,c,created,,,,,",
        "short,c",
    )
    add_file(
        shop_dir,
        "landing_files",
        [
            newer_file,
            make_order_file("b.csv", 1, "moves,c,created,2018-04-01 08:00:00,,,,"),
        ],
    )
    merged_df = warehouse.orders_incremental_merge(spark, shop_dir, out)
    assert rows(merged_df, "order_id", "order_status", "purchase_month", "change") == [
        ("beside", "delivered", "2018-03", "kept"),
        ("moves", "shipped", "2018-03", "updated"),
        ("new", "created", None, "inserted"),
        ("stays", "delivered", "2018-01", "kept"),
    ]
    assert unchanged_files and all(file.exists() for file in unchanged_files)


def test_merge_is_idempotent_and_independent_of_file_order(spark, awkward_dir, store):
    shop = Shop(spark, awkward_dir)
    for predicate in ("day(landed_at) = 2", "day(landed_at) = 1"):
        warehouse.merge_orders(shop.orders, shop.landing_files.filter(predicate), store)
    merged_df = warehouse.orders_incremental_merge(spark, awkward_dir, store.folder)
    assert_tables_equal(
        merged_df, run_duckdb_query(warehouse_sql.MERGED_ORDERS, awkward_dir)
    )


def test_curated_fact_partitions_by_month_and_logs_source_row_counts(
    spark, tiny_dir, out, caplog
):
    caplog.set_level("INFO", "quitanda")
    months = {
        month
        for (month,) in rows(
            curated.curated_fact(spark, tiny_dir, out), "purchase_month"
        )
    }
    assert {path.name for path in out.glob("curated_fact/purchase*")} == {
        f"purchase_month={m}" for m in months
    }
    assert (
        f"table_name=order_items  row_count={Shop(spark, tiny_dir).items.count()}"
        in caplog.text
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_reports_depend_only_on_stored_fact_table(spark, request, tables, out):
    folder = request.getfixturevalue(tables)
    assert curated.curated_fact(spark, folder, out).schema == StructType.fromDDL(
        fact.FACT_SCHEMA
    )
    statements = {
        curated.monthly_order_value: curated_sql.MONTHLY_ORDER_VALUE,
        curated.revenue_by_payment_type: curated_sql.REVENUE_BY_PAYMENT_TYPE,
        curated.category_summary_export: curated_sql.CATEGORY_SUMMARY,
        curated.curated_top_states: curated_sql.CURATED_TOP_STATES,
        curated.late_lines_by_state: curated_sql.LATE_LINES_BY_STATE,
        curated.review_score_by_lateness: curated_sql.REVIEW_SCORE_BY_LATENESS,
    }
    for job, statement in statements.items():
        assert_tables_equal(
            job(spark, out / "no tables", out), run_duckdb_query(statement, folder)
        )


def test_duplicate_join_key_fails_fact_build_and_cardinality_audit(spark, tmp_path):
    item = {
        "order_id": "a",
        "order_item_id": "1",
        "product_id": "p",
        "seller_id": "s",
        "price": "5",
    }
    duplicates = [{"product_id": "p"}] * 2
    folder = write_shop(
        tmp_path,
        shop_orders=[order("a", "2018-01")],
        order_items=[item],
        shop_products=duplicates,
    )
    with pytest.raises(curated.FactRowCountError, match="2 rows for 1 kept"):
        curated.curated_fact(spark, folder)
    assert not curated.join_cardinality_audit(spark, folder).first().balanced
