"""The stored dataset: a directory of named Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from entrepot import schemas
from entrepot.storage.files import literal_path

TABLE_SCHEMAS = {
    "trade_flows": schemas.FLOWS,
    "country_codes": schemas.COUNTRIES,
    "product_codes": schemas.PRODUCTS,
    "flow_revisions": schemas.REVISIONS,
}

# Limits how much data a stream reprocesses if it fails while catching up on a backlog.
MAX_BYTES_PER_BATCH = 256 << 30

# Copied files keep their original timestamps, and a stream must not skip them as too old.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Dataset:
    """Tables stored at ``<folder>/<name>.parquet``, each a file or a directory of part files.

    Schemas are explicit, so opening a table does not trigger a schema inference job.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            literal_path(self.path(name))
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream that also picks up part files added later."""
        # The file stream source rejects a path to a single file but accepts a glob matching it.
        pattern = f"{literal_path(self.folder)}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        reader = reader.options(
            maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge=MAX_FILE_AGE
        )
        return reader.parquet(pattern)

    @property
    def flows(self) -> DataFrame:
        return self.table("trade_flows")

    @property
    def countries(self) -> DataFrame:
        return self.table("country_codes")

    @property
    def products(self) -> DataFrame:
        return self.table("product_codes")

    @property
    def revisions(self) -> DataFrame:
        return self.table("flow_revisions")
