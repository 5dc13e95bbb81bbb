"""The marketplace's source tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from quitanda.sources import schemas
from quitanda.sources.files import SharedPath


class MissingSourceError(FileNotFoundError):
    """Raised when a required job input does not exist."""


@contextmanager
def required_source(name: str, path: str) -> Iterator[None]:
    """Convert Spark's path-not-found error into a ``MissingSourceError`` that names the source."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingSourceError(
                f"Source '{name}' is missing: nothing at {path}"
            ) from error
        raise


def _table_property(name: str) -> property:
    return property(lambda shop: shop.table(name), doc=f"The table ``{name}``.")


class Shop:
    """Reads the source tables in a directory, each a Parquet file or directory named ``<table>.parquet``."""

    orders = _table_property(schemas.ORDERS.table)
    items = _table_property(schemas.ITEMS.table)
    payments = _table_property(schemas.PAYMENTS.table)
    reviews = _table_property(schemas.REVIEWS.table)
    customers = _table_property(schemas.CUSTOMERS.table)
    products = _table_property(schemas.PRODUCTS.table)
    sellers = _table_property(schemas.SELLERS.table)
    geolocation = _table_property(schemas.GEOLOCATION.table)
    translation = _table_property(schemas.TRANSLATION.table)
    lexicon = _table_property(schemas.LEXICON_TABLE)
    landing_files = _table_property(schemas.LANDING_TABLE)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return SharedPath(self.spark, self.path(name)).exists()

    def size(self, name: str) -> int:
        """Return a table's storage size in bytes."""
        return SharedPath(self.spark, self.path(name)).size()

    def version(self, name: str) -> str:
        """Return a fingerprint that changes when a table's files change."""
        files_df = self.spark.read.load(
            self.path(name), "binaryFile", recursiveFileLookup=True
        )
        return str(
            files_df.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        )

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Files are listed once, so a job sees a consistent snapshot."""
        if name not in self._opened:
            schema = schemas.TABLE_SCHEMAS[name]
            df = self._open(name, self.spark.read.schema(schema))
            # Spark adds discovered partition columns to the schema, so select only the declared columns.
            self._opened[name] = df.selectExpr(
                *(column.split()[0] for column in schema.split(", "))
            )
        return self._opened[name]

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its physical schema. The declared schema would read missing columns as null."""
        return self._open(name, self.spark.read)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a file stream, oldest files first."""
        reader = self.spark.readStream.schema(self.table(name).schema)
        # The file source requires a directory or a glob; using a glob also matches a single file.
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )

    def _open(self, name: str, reader: DataFrameReader) -> DataFrame:
        with required_source(name, self.path(name)):
            return reader.parquet(self.path(name))
