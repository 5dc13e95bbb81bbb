import csv
import io
import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from quitanda.operators.landing import parse_file_records
from quitanda.plans import landing, line_jobs, line_jobs_sql
from quitanda.sources.clean_layer import CleanLayer
from quitanda.sources.schemas import ORDERS
from quitanda.sources.shop import MissingSourceError, Shop
from tests.support import plain
from tests.support.tables import rows, run_duckdb_query


def test_parsed_records_match_python_csv_reader(spark, sample_dir, awkward_dir):
    for folder in (sample_dir, awkward_dir):
        files_df = Shop(spark, folder).landing_files
        expected = [
            (path, position, record)
            for path, content in rows(files_df, "file_path", "content")
            for position, record in enumerate(plain.parse_csv_records(content), start=1)
        ]
        assert (
            rows(parse_file_records(files_df), "file_path", "position", "fields")
            == expected
        )


def test_random_fields_round_trip_with_any_quoting_style(spark):
    rng, files, expected = random.Random(3), [], []
    for file_index in range(400):
        field_lengths = [
            [rng.randint(0, 4) for _ in range(rng.randint(1, 3))] for _ in range(6)
        ]
        records = [
            ["".join(rng.choices('aaé ",\\\r\n\u2028', k=length)) for length in lengths]
            for lengths in field_lengths
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerows(records)
        files.append((file_index, buffer.getvalue()))
        expected += [
            (file_index, position, record)
            for position, record in enumerate(records)
            if position
        ]
    assert (
        rows(
            parse_file_records(
                spark.createDataFrame(files, "number INT, content STRING")
            )
        )
        == expected
    )


def test_large_quoted_field_is_not_truncated(spark):
    value = 'a "b",\r\n' * 200_000
    content = 'header\n1,"' + value.replace('"', '""') + '",2\n'
    assert parse_file_records(
        spark.createDataFrame([(content,)], "content STRING")
    ).first().fields == ["1", value, "2"]


def test_ingest_keeps_exact_raw_copies_and_overwrites_existing_layers(
    spark, tiny_dir, awkward, awkward_dir, store, out
):
    landing.landing_ingest(spark, tiny_dir, out)
    counts = {
        row.entity: row
        for row in landing.landing_ingest(spark, awkward_dir, out).collect()
    }
    assert counts["sellers"].status == "missing"
    assert not list(out.glob("*/entity=sellers"))
    for entity in counts.keys() - {"sellers"}:
        source_files = [
            (file["file_path"], file["content"])
            for file in awkward["landing_files"]
            if file["entity"] == entity
        ]
        assert rows(
            store.load(f"raw/entity={entity}"), "file_path", "content"
        ) == sorted(source_files)
        clean_bytes = b"".join(
            part.read_bytes() for part in out.glob(f"clean/entity={entity}/part-*")
        )
        assert clean_bytes.count(b"\n") == counts[entity].clean_records
        assert b"\r" not in clean_bytes and b"\\" not in clean_bytes


def test_ingest_propagates_write_errors(spark, tiny_dir, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(DataFrameWriter, "text", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        landing.landing_ingest(spark, tiny_dir)


def test_reading_reviews_raises_when_review_file_is_missing(spark, empty_dir):
    with pytest.raises(MissingSourceError, match="No review file"):
        landing.raw_reviews_read(spark, empty_dir)


def test_tables_can_be_queried_by_name_and_reregistered_without_modifying_files(
    spark, tiny_dir, out
):
    counts_df = landing.warehouse_tables_register(
        spark, tiny_dir, out, database="named"
    )
    order_count = counts_df.filter("entity = 'orders'").first().row_count
    mtimes = {path: path.stat().st_mtime_ns for path in out.glob("clean/**/part-*")}
    landing.warehouse_tables_register(spark, tiny_dir, out, database="named")
    assert spark.sql("SELECT count(*) FROM named.orders").first()[0] == order_count > 0
    assert len(spark.catalog.listTables("named")) == 8
    assert {
        path: path.stat().st_mtime_ns for path in out.glob("clean/**/part-*")
    } == mtimes


def test_register_does_not_replace_managed_table(spark, out):
    spark.sql("CREATE DATABASE precious")
    spark.range(3).write.saveAsTable("precious.orders")
    with pytest.raises(ValueError, match="not an external table"):
        CleanLayer(spark, str(out)).register(ORDERS, "precious")
    assert spark.table("precious.orders").count() == 3


@pytest.mark.parametrize(
    ("job", "entity"),
    [
        (line_jobs.revenue_by_product, "order_items"),
        (line_jobs.orders_by_month, "orders"),
    ],
)
def test_line_jobs_write_sorted_files_and_log_counters(
    spark, tiny_dir, awkward_dir, out, caplog, job, entity
):
    job(spark, tiny_dir, out)
    caplog.set_level("INFO", "quitanda")
    result_df = job(spark, awkward_dir, out)
    written_records = Counter()
    for part in out.glob(f"{job.__name__}/part-*"):
        records = list(csv.reader(part.read_text().splitlines(), delimiter="\t"))
        assert records == sorted(records)
        written_records.update(map(tuple, records))
    assert written_records == Counter(
        (key, str(value)) for key, value in result_df.collect()
    )
    for counter_entity, counter, line_count in rows(
        run_duckdb_query(line_jobs_sql.RAW_LINE_COUNTERS, awkward_dir)
    ):
        assert (
            counter_entity != entity or f"{counter}={line_count}" in caplog.text.split()
        )
