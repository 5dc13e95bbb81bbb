"""The clean layer: headerless CSV with one physical line per record, partitioned by entity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from quitanda.sources.files import SharedPath
from quitanda.sources.schemas import Entity
from quitanda.sources.store import empty_table


class CleanLayer:
    """Reads and writes the clean layer in a directory. Its files are splittable and work with any CSV reader."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def write(self, records_df: DataFrame, *partition_columns: str) -> None:
        """Write ``clean_line`` partitioned by ``entity``, overwriting the layer.

        With additional partition columns, only the partitions present in the records are overwritten.
        """
        # CSV readers skip blank lines, so quote records that consist of a single blank field.
        line = expr(
            r"""if(clean_line RLIKE r'^[\x00- ]*\z', concat('"', clean_line, '"'), clean_line)"""
        )
        writer = records_df.select("entity", *partition_columns, line).write.mode(
            "overwrite"
        )
        writer = writer.option(
            "partitionOverwriteMode", "dynamic" if partition_columns else "static"
        )
        writer.partitionBy("entity", *partition_columns).text(self.folder)

    def record_counts(self, subfolder: str = "") -> DataFrame:
        """Count the stored records per entity as ``clean_records``, optionally within one subfolder of each."""
        schema = "value STRING, entity STRING"
        glob = SharedPath(self.spark, f"{self.folder}/entity=*/{subfolder}")
        if glob.has_matches():
            lines_df = (
                self.spark.read.schema(schema)
                .option("basePath", self.folder)
                .text(glob.qualified())
            )
        else:
            lines_df = empty_table(self.spark, schema)
        return lines_df.groupBy("entity").agg(count("*").alias("clean_records"))

    def read(self, entity: Entity) -> DataFrame:
        """Read an entity's records with its declared string schema. The result is empty if none were delivered."""
        if not SharedPath(self.spark, self._folder_of(entity)).exists():
            return empty_table(self.spark, entity.schema)
        return self.spark.read.csv(
            self._folder_of(entity), schema=entity.schema, recursiveFileLookup=True
        )

    def register(self, entity: Entity, database: str) -> DataFrame:
        """Create or replace an external table over an entity's directory without modifying its files."""
        table = f"{database}.{entity.name}"
        catalog = self.spark.catalog
        if catalog.tableExists(table):
            if catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} exists and is not an external table; replacing it would lose its data"
                )
            self.spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})
        schema = StructType.fromDDL(entity.schema)
        return catalog.createTable(
            table, self._folder_of(entity), "csv", schema, recursiveFileLookup="true"
        )

    def _folder_of(self, entity: Entity) -> str:
        return f"{self.folder}/entity={entity.name}"
