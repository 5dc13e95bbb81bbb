"""Shared infrastructure for streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quitanda.settings import StreamSettings
from quitanda.sources.keyed import HashPartitionedTable
from quitanda.sources.partitioned import PartitionedTable
from quitanda.sources.shop import Shop
from quitanda.sources.store import Store

DEFAULTS = StreamSettings()


class StreamingJob:
    """Manage a streaming job's source tables, and store its output and checkpoint under the job name."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        settings: StreamSettings,
    ):
        self.name = f"live/{name}"
        self.shop = Shop(spark, data_dir)
        self.store = Store(spark, out_dir)
        self.settings = settings

    def arrivals(self, table_name: str) -> DataFrame:
        """Read a source table as a stream."""
        return self.shop.stream(table_name, self.settings.files_per_batch)

    def result_table(self, schema_ddl: str, partition_column: str) -> PartitionedTable:
        """Return the output table for a job that updates existing rows."""
        return PartitionedTable(
            self.store, self.name, StructType.fromDDL(schema_ddl), partition_column
        )

    def consume(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Process all new data since the last run. An interrupted micro-batch is replayed on restart."""
        poll_seconds = self.settings.poll_seconds
        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        query = writer.option(
            "checkpointLocation", self.store.path(f"checkpoints/{self.name}")
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


class OrderLookup(HashPartitionedTable):
    """Lookup table derived from a static source and hash-partitioned by order ID to avoid per-batch source scans."""

    def __init__(
        self,
        job: StreamingJob,
        source: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        name = f"{job.name}_{source}"
        super().__init__(job.store, name, "order_id")
        self._job = job
        self._source = source
        self._derive = transform
        self._made_from = job.store.file(f"{name}/_source_version")

    def refresh(self, on_rebuild: Callable[[], None] = lambda: None) -> None:
        """Rebuild the table and call ``on_rebuild`` if the source has changed. Both steps rerun if interrupted."""
        shop = Shop(self._job.shop.spark, self._job.shop.folder)
        source_df = shop.table(self._source)
        version = shop.version(self._source)
        if not self._made_from.exists() or self._made_from.read_text() != version:
            # The job's logs use the same partitioning, so the partition count must not change once set.
            partition_count_file = self._job.store.file(f"{self._job.name}_parts")
            if (
                not partition_count_file.exists()
                or not partition_count_file.read_text()
            ):
                partition_count_file.write_text(
                    str(shop.size(self._source) // self._job.settings.part_bytes + 1)
                )
            self.save(self._derive(source_df), int(partition_count_file.read_text()))
            on_rebuild()
            self._made_from.write_text(version)
