"""Streaming ingestion of CSV files from the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quitanda.operators import landing
from quitanda.settings import StreamSettings
from quitanda.sources.batch_log import BatchLog
from quitanda.sources.clean_layer import CleanLayer
from quitanda.sources.schemas import LANDING_TABLE
from quitanda.sources.scratch import materialised
from quitanda.streaming.job import DEFAULTS, StreamingJob


def stream_landing_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StreamSettings = DEFAULTS,
) -> DataFrame:
    """Ingest each new landing file into the clean layer exactly once, and return the log of loaded files.

    A file and its record count are logged only after the batch's record count is verified in the clean layer.
    """
    job = StreamingJob("clean", spark, data_dir, out_dir, settings)
    clean_layer = CleanLayer(spark, job.store.path(job.name))
    ingestion_log = BatchLog(
        job.store,
        f"{job.name}_files",
        "file_path STRING, entity STRING, clean_records BIGINT",
    )

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        clean_layer.write(
            landing.clean_records(files_df).withColumn("batch_id", lit(batch_id)),
            "batch_id",
        )
        with materialised(landing.record_counts(files_df)) as source_counts_df:
            expected_count, stored_count = (
                counts_df.selectExpr("coalesce(sum(clean_records), 0)").first()[0]
                for counts_df in (
                    source_counts_df,
                    clean_layer.record_counts(f"batch_id={batch_id}"),
                )
            )
            if stored_count != expected_count:
                raise OSError(
                    f"The clean layer holds {stored_count} of the {expected_count} records of batch {batch_id}"
                )
            ingestion_log.append(source_counts_df, batch_id)

    job.consume(job.arrivals(LANDING_TABLE), process_batch)
    return ingestion_log.read()
