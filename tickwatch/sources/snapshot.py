"""A system snapshot: a directory with one Parquet table per pipeline stage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwatch import schemas


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer input files than cores, so costly parsing uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df


@dataclass(frozen=True)
class Snapshot:
    """Reads `<folder>/<table>.parquet` with the table's declared schema."""

    spark: SparkSession
    folder: str

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table by name, inferring the schema from its files if none is given."""
        return self.spark.read.load(f"{self.folder}/{name}.parquet", "parquet", schema)

    @property
    def responses(self) -> DataFrame:
        """One row per call to the listing service."""
        return self.table("listing_responses", schemas.LISTING_RESPONSE_SCHEMA)

    @property
    def messages(self) -> DataFrame:
        """The retained messages of the quote topic."""
        return self.table("topic_messages", schemas.MESSAGE_SCHEMA)

    @property
    def files(self) -> DataFrame:
        """One row per file under the detector's output root."""
        return self.table("output_files", schemas.OUTPUT_FILE_SCHEMA)

    @property
    def manifest(self) -> DataFrame:
        """The file paths that the loader has recorded as loaded."""
        return self.table("loaded_files", schemas.LOADED_FILE_SCHEMA)

    @property
    def events(self) -> DataFrame:
        """The ticks stored in the warehouse."""
        return self.table("raw_events", schemas.EVENT_SCHEMA)

    @property
    def alerts(self) -> DataFrame:
        """The alerts stored in the warehouse."""
        return self.table("raw_alerts", schemas.ALERT_SCHEMA)
