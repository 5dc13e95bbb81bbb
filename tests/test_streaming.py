"""Check that streaming jobs match the batch result regardless of arrival order or failure point."""

import time
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from quitanda.concurrency import run_concurrently
from quitanda.plans import landing_sql
from quitanda.settings import StreamSettings
from quitanda.sources.batch_log import BatchLog
from quitanda.sources.clean_layer import CleanLayer
from quitanda.sources.shop import MissingSourceError
from quitanda.streaming import landing, results_sql, reviews, sales
from tests.support.tables import (
    add_file,
    assert_tables_equal,
    rows,
    run_duckdb_query,
    write_shop,
)

CASES = [
    (landing.stream_landing_ingest, "landing_files", results_sql.LOADED_FILES),
    (
        reviews.stream_sentiment_per_minute,
        "order_reviews",
        results_sql.SENTIMENT_PER_MINUTE,
    ),
    (reviews.stream_sentiment_sliding, "order_reviews", results_sql.SLIDING_SENTIMENT),
    (reviews.stream_trending_words, "order_reviews", results_sql.TRENDING_WORDS),
    (reviews.stream_reviews_once, "order_reviews", results_sql.DISTINCT_REVIEWS),
    (reviews.stream_product_sentiment, "order_reviews", results_sql.PRODUCT_SENTIMENT),
    (sales.stream_monthly_gmv, "order_items", results_sql.MONTHLY_GMV),
]


@pytest.fixture
def stops(monkeypatch):
    """Return a mutable set of batch IDs to fail once, after their writes but before the checkpoint commit."""
    pending_failures = set()
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failures(writer, process_batch):
        def process_and_maybe_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id in pending_failures:
                pending_failures.remove(batch_id)
                raise InterruptedError("stopped by the test")

        return original_foreach_batch(writer, process_and_maybe_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failures)
    return pending_failures


@pytest.mark.parametrize(
    ("job", "table", "statement"), CASES, ids=[job.__name__ for job, *_ in CASES]
)
def test_late_rows_and_replayed_batches_count_once(
    spark, awkward, tmp_path, out, stops, job, table, statement
):
    source_rows = awkward[table]
    shop_dir = tmp_path / "shop"
    write_shop(shop_dir, **{**awkward, table: source_rows[0::3]})
    for batch_id, late_rows in enumerate([source_rows[1::3], source_rows[2::3]]):
        stops.add(batch_id)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, shop_dir, out, StreamSettings(files_per_batch=1))
        add_file(shop_dir, table, late_rows)
    expected = run_duckdb_query(statement, shop_dir)
    assert_tables_equal(
        job(spark, shop_dir, out, StreamSettings(files_per_batch=1)), expected
    )
    assert_tables_equal(job(spark, shop_dir, out), expected)


def test_polling_job_ingests_new_files_while_running(spark, awkward, tmp_path, out):
    order_items = awkward["order_items"]
    shop_dir = tmp_path / "shop"
    write_shop(shop_dir, **{**awkward, "order_items": order_items[0::2]})

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not list(out.glob(f"checkpoints/**/commits/{batch_id}")):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    def add_file_and_stop():
        try:
            wait_for_batch(0)
            add_file(shop_dir, "order_items", order_items[1::2])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()

    settings = StreamSettings(poll_seconds=1)
    df, _ = run_concurrently(
        spark,
        lambda: sales.stream_monthly_gmv(spark, shop_dir, out, settings),
        add_file_and_stop,
    )
    assert_tables_equal(df, run_duckdb_query(results_sql.MONTHLY_GMV, shop_dir))


def answered(order_id, day):
    """Build a synthetic review answered on the given day."""
    return {
        "order_id": order_id,
        "review_comment_message": "otimo",
        "review_answer_timestamp": f"{day} 10:00:00",
    }


def get_data_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in folder.glob("live/**/*.parquet")
        if "_staged" not in str(path)
    }


@pytest.mark.parametrize(
    "job, windows",
    [
        (reviews.stream_sentiment_per_minute, 1),
        (reviews.stream_sentiment_sliding, 4),
        (reviews.stream_trending_words, 1),
    ],
)
def test_late_review_is_counted_and_updates_only_its_month_partition(
    spark, tmp_path, out, job, windows
):
    shop_dir = tmp_path / "shop"
    write_shop(
        shop_dir,
        order_reviews=[answered("a", "2018-01-02"), answered("b", "2018-02-27")],
    )
    add_file(shop_dir, "order_reviews", [answered("c", "2018-03-20")])
    job(spark, shop_dir, out, StreamSettings(files_per_batch=1))
    before = get_data_file_mtimes(out)
    add_file(shop_dir, "order_reviews", [answered("d", "2018-01-02")])
    assert [row.reviews for row in sorted(job(spark, shop_dir, out).collect())] == [
        2
    ] * windows + [1] * 2 * windows
    assert {
        path.parent.name
        for path, _ in before.items() ^ get_data_file_mtimes(out).items()
    } == {"month=2018-01"}


@pytest.mark.parametrize(
    "job, table",
    [
        (reviews.stream_product_sentiment, "order_reviews"),
        (sales.stream_monthly_gmv, "order_items"),
    ],
)
def test_small_batch_does_not_read_or_rewrite_unrelated_partitions(
    spark, tmp_path, out, job, table
):
    shop_dir = tmp_path / "shop"
    order_ids = [f"o{i}" for i in range(600)]
    order_fields = {
        "order_status": "delivered",
        "order_purchase_timestamp": "2018-01-01 10:00:00",
    }
    tables = {
        "shop_orders": [{"order_id": oid, **order_fields} for oid in order_ids],
        "order_items": [
            {"order_id": oid, "product_id": oid, "price": "5", "freight_value": "1"}
            for oid in order_ids
        ],
        "order_reviews": [answered(oid, "2018-01-02") for oid in order_ids],
    }
    write_shop(shop_dir, **tables)
    add_file(shop_dir, table, tables[table])
    job(spark, shop_dir, out, StreamSettings(files_per_batch=1, part_bytes=1_000))
    target_partition = (
        f"part={zlib.crc32(b'o7') % int(next(out.glob('live/*_parts')).read_text())}"
    )
    unrelated_files = [
        path
        for path in out.glob("live/**/part=*/*.parquet")
        if path.parent.name != target_partition
    ]
    for path in unrelated_files:
        # Deliberately corrupt the file so that any read fails.
        path.write_bytes(b"not a table")
    before = get_data_file_mtimes(out)
    add_file(shop_dir, table, [tables[table][7]])
    assert_tables_equal(
        job(spark, shop_dir, out),
        run_duckdb_query({case[0]: case[2] for case in CASES}[job], shop_dir),
    )
    # These rewrites are cheap: level 0 of the log was empty, and a year partition holds only a few monthly rows.
    rewritten_partitions = {
        path.parent.name
        for path, _ in before.items() - get_data_file_mtimes(out).items()
    }
    assert len(unrelated_files) > 4 and rewritten_partitions <= {"level=0", "year=2018"}
    assert all(
        pq.read_metadata(path).num_rows == 1
        for path, _ in get_data_file_mtimes(out).items() - before.items()
    )


def test_monthly_gmv_reflects_later_order_delivery_or_cancellation(
    spark, tmp_path, out
):
    def make_order(order_id, status, month):
        return {
            "order_id": order_id,
            "order_status": status,
            "order_purchase_timestamp": f"{month}-01 10:00:00",
        }

    shop_dir = tmp_path / "shop"
    order_items = [
        {"order_id": order_id, "price": "10", "freight_value": "1"}
        for order_id in ("early", "cancelled")
    ]
    write_shop(
        shop_dir,
        order_items=order_items,
        shop_orders=[make_order("cancelled", "delivered", "2017-05")],
    )
    assert rows(sales.stream_monthly_gmv(spark, shop_dir, out)) == [
        ("2017-05", 1, 1, 11)
    ]
    add_file(
        shop_dir,
        "shop_orders",
        [
            make_order("early", "delivered", "2018-01"),
            make_order("cancelled", "canceled", "2017-05"),
        ],
    )
    (shop_dir / "shop_orders.parquet" / "part-001.parquet").unlink()
    assert rows(sales.stream_monthly_gmv(spark, shop_dir, out)) == [
        ("2018-01", 1, 1, 11)
    ]
    add_file(shop_dir, "order_items", order_items)
    assert rows(sales.stream_monthly_gmv(spark, shop_dir, out)) == [
        ("2018-01", 1, 2, 22)
    ]


def test_batch_log_compacts_and_ignores_replayed_batches(spark, store, out):
    log = BatchLog(store, "log", "name STRING, amount BIGINT", summed_by=["name"])
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        log.append(
            spark.sql(f"SELECT 'a' AS name, {10**batch_id}L AS amount"), batch_id
        )
    assert rows(log.totals()) == [("a", 11_111)]
    assert rows(store.load("log"), "level", "amount") == [(0, 10_000), (2, 1_111)]


def test_incomplete_write_does_not_register_files_as_loaded(
    spark, tiny_dir, out, monkeypatch
):
    original_write = CleanLayer.write
    monkeypatch.setattr(
        CleanLayer,
        "write",
        lambda layer, df, *folders: original_write(layer, df.limit(5), *folders),
    )
    with pytest.raises(StreamingQueryException, match="holds 5 of the"):
        landing.stream_landing_ingest(spark, tiny_dir, out)
    assert not (out / "live" / "clean_files").exists()


def test_streaming_clean_layer_stores_each_record_exactly_once(
    spark, awkward_dir, store, stops
):
    stops.add(0)
    with pytest.raises(StreamingQueryException):
        landing.stream_landing_ingest(spark, awkward_dir, store.folder)
    landing.stream_landing_ingest(spark, awkward_dir, store.folder)
    stored_df = spark.read.text(store.path("live/clean")).fillna({"entity": ""})
    records = rows(
        run_duckdb_query(landing_sql.CLEAN_LAYER_RECORDS, awkward_dir),
        "entity",
        "clean_line",
    )
    expected = Counter(
        (entity, line if line.strip() else f'"{line}"') for entity, line in records
    )
    assert Counter(rows(stored_df, "entity", "value")) == expected


def test_windows_use_utc_regardless_of_session_time_zone(spark, awkward_dir, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    windows_df = reviews.stream_sentiment_sliding(spark, awkward_dir)
    assert_tables_equal(
        windows_df, run_duckdb_query(results_sql.SLIDING_SENTIMENT, awkward_dir)
    )


def test_missing_source_raises_error(spark, tmp_path):
    with pytest.raises(MissingSourceError, match="order_reviews"):
        reviews.stream_trending_words(spark, tmp_path)
