"""Read corpus tables: documents, labels, benchmark, pages, embeddings and conversations."""

from pyspark.sql import DataFrame, SparkSession

from quitanda.sources.shop import required_source


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    with required_source(name, path):
        return spark.read.parquet(path)
