"""Entry point for the full nightly batch pipeline."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from io import StringIO

from pyspark.sql import DataFrame, SparkSession

from quitanda.concurrency import run_concurrently
from quitanda.operators.relational import union_by_name
from quitanda.plans import (
    curated,
    dashboard,
    factors,
    landing,
    line_jobs,
    recommendations,
    warehouse,
)
from quitanda.reporting import log
from quitanda.sources.scratch import releasing_scratch
from quitanda.sources.store import Store

Stage = Callable[[SparkSession, str, str], int]


class BatchRunError(RuntimeError):
    """At least one stage of a batch run failed."""


def _sum_column(df: DataFrame, column: str) -> int:
    return df.selectExpr(f"sum({column})").first()[0]


def _run_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    return _sum_column(
        landing.landing_ingest(spark, data_dir, out_dir), "clean_records"
    )


def _run_line_jobs(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    jobs = (
        line_jobs.revenue_by_product,
        line_jobs.orders_by_month,
        line_jobs.payment_totals,
    )
    return union_by_name(
        run_concurrently(
            spark, *(partial(job, spark, data_dir, out_dir) for job in jobs)
        )
    ).count()


def _run_warehouse(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    return warehouse.warehouse_orders_partitioned(spark, data_dir, out_dir).count()


def _run_curated(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    return curated.curated_fact(spark, data_dir, out_dir).count()


def _run_als(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    store = Store(spark, out_dir)
    ratings = store.save("als_ratings", factors.als_ratings(spark, data_dir))
    factors.train_and_export(ratings, store, factors.DEFAULTS)
    return ratings.count()


def _run_serving(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    document_counts = run_concurrently(
        spark,
        lambda: _sum_column(
            dashboard.serving_aggregates_load(spark, data_dir, out_dir), "documents"
        ),
        lambda: recommendations.recommendation_documents(
            spark, data_dir, out_dir
        ).count(),
    )
    return sum(document_counts)


STAGES: dict[str, Stage] = {
    "ingest": _run_ingest,
    "line_jobs": _run_line_jobs,
    "warehouse": _run_warehouse,
    "curated": _run_curated,
    "als": _run_als,
    "serving": _run_serving,
}


@contextmanager
def _capture_logs(store: Store, name: str) -> Iterator[None]:
    """Capture the library's log output and write it to a file in the store on exit."""
    handler = logging.StreamHandler(StringIO())
    handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
    previous_level = log.level
    log.setLevel(min(logging.INFO, log.getEffectiveLevel()))
    log.addHandler(handler)
    try:
        yield
    finally:
        log.removeHandler(handler)
        log.setLevel(previous_level)
        store.file(name).write_text(handler.stream.getvalue())


def _run_stage(name: str, stage: Stage, data_dir: str, store: Store) -> int | None:
    """Run a stage and return its output row count, or None if it failed."""
    with _capture_logs(store, f"logs/{name}.log"), releasing_scratch():
        log.info("Stage %s started", name)
        try:
            output_rows = stage(store.spark, data_dir, store.folder)
        except Exception:
            log.exception("Stage %s failed", name)
            return None
        log.info("Stage %s stored %d rows", name, output_rows)
        return output_rows


def full_batch_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, check: bool = False
) -> DataFrame:
    """Run all batch stages in order and return each stage's status and output row count.

    A failed stage does not stop later stages, but marks the run as failed in the ``run_status`` file.
    With ``check``, which the CLI sets, a failed run raises ``BatchRunError`` after the last stage.
    """
    store = Store(spark, out_dir)
    store.file("run_status").write_text("running\n")
    row_counts = {
        name: _run_stage(name, stage, data_dir, store) for name, stage in STAGES.items()
    }
    rows = [
        (name, position, "failed" if output_rows is None else "ok", output_rows)
        for position, (name, output_rows) in enumerate(row_counts.items(), start=1)
    ]
    statuses = spark.createDataFrame(
        rows, "stage STRING, position INT, status STRING, output_rows BIGINT"
    )
    statuses = store.save_json("stage_status", statuses.coalesce(1))
    failed = [name for name, output_rows in row_counts.items() if output_rows is None]
    store.file("run_status").write_text("failed\n" if failed else "ok\n")
    if failed and check:
        raise BatchRunError(
            f"Stages failed: {', '.join(failed)}. Their logs are in {store.path('logs')}"
        )
    return statuses
