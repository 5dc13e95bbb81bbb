"""Manage the intermediate tables of one operator run in storage shared by all executors."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from quitanda.sources.files import TemporaryFolder
from quitanda.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Some tables have multi-megabyte rows. Checking sizes early keeps row groups, and therefore read batches, small.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _trim_native_heap(spark: SparkSession) -> None:
    """Ask the driver JVM to return freed native memory to the operating system, if supported.

    Planning many different queries causes heavy JIT compilation, and the C allocator retains the compiler's scratch
    memory. This adds a few hundred megabytes of off-heap usage, which can get a small container OOM-killed.
    """
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    # The MBean server's implementation class is not accessible by reflection, so call it through the interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )


class Workspace:
    """Truncates lineage by writing Parquet tables to the session's shared directory, where they survive executor loss.

    A table's shuffle files are deleted as soon as it is written. The table itself is deleted on ``release`` or when
    the ``with`` block exits. Tables returned by ``keep`` are retained until the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet. The planner then knows its size and broadcasts it only if it is small."""
        path = new_scratch_path(self._spark, "corpus")
        folder = TemporaryFolder(self._spark, path)
        with _enable_shuffle_cleanup(self._spark):
            df.write.options(**_PARQUET_OPTIONS).mode("append").parquet(path)
        _trim_native_heap(self._spark)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._folders[table] = folder
        return table

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` unless already stored here, and exclude it from cleanup so results can still read it."""
        table = df if df in self._folders else self.store(df)
        del self._folders[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables that are no longer needed."""
        for table in tables:
            self._folders.pop(table).release()
