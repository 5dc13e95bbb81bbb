import pytest

from quitanda import cli
from quitanda.plans import batch_run, batch_run_sql, dashboard, dashboard_sql
from tests.support.tables import add_file, assert_tables_equal, rows, run_duckdb_query


@pytest.fixture
def only_orders(tmp_path):
    """Write only the orders table, so every stage except the warehouse load fails."""
    order = {
        "order_id": "a",
        "order_status": "delivered",
        "order_purchase_timestamp": "2018-01-01 00:00:00",
    }
    add_file(tmp_path / "shop", "shop_orders", [order])
    return str(tmp_path / "shop")


def test_run_continues_after_stage_failure(spark, only_orders, out):
    status_df = batch_run.full_batch_run(spark, only_orders, out)
    assert rows(status_df, "position", "stage", "status", "output_rows") == [
        (1, "ingest", "failed", None),
        (2, "line_jobs", "failed", None),
        (3, "warehouse", "ok", 1),
        (4, "curated", "failed", None),
        (5, "als", "failed", None),
        (6, "serving", "failed", None),
    ]
    assert (out / "run_status").read_text() == "failed\n"
    assert (
        "Source 'landing_files' is missing" in (out / "logs" / "ingest.log").read_text()
    )
    assert "partitions=1" in (out / "logs" / "warehouse.log").read_text()
    assert "missing" not in (out / "logs" / "warehouse.log").read_text()


def test_cli_exits_nonzero_on_stage_failure(spark, only_orders, out, caplog):
    assert (
        cli.main(["full_batch_run", "--data-dir", only_orders, "--out-dir", str(out)])
        == 1
    )
    assert "Stages failed: ingest, line_jobs, curated, als, serving" in caplog.text


def test_rerun_overwrites_partial_output_and_writes_all_snapshot_inputs(
    spark, only_orders, tiny_dir, out
):
    batch_run.full_batch_run(spark, only_orders, out)
    (out / "curated_fact").mkdir()
    # Simulate a corrupt file left by an interrupted write.
    (out / "curated_fact" / "part-0.parquet").write_text("half a file")
    status_df = batch_run.full_batch_run(spark, tiny_dir, out, check=True)
    assert_tables_equal(
        status_df, run_duckdb_query(batch_run_sql.STAGE_OUTPUTS, tiny_dir)
    )
    assert (out / "run_status").read_text() == "ok\n"
    snapshot_df = dashboard.snapshot_export(spark, out / "no tables", out)
    assert_tables_equal(
        snapshot_df, run_duckdb_query(dashboard_sql.SNAPSHOT_TOTALS, tiny_dir)
    )
