"""Queries that enrich flows and export them in each supported format."""

from pyspark.sql import DataFrame, SparkSession

from entrepot.operators import cleaning, enrichment
from entrepot.queries.stored import write_and_read_back
from entrepot.queries.views import ENRICHED_FLOWS_SQL, FILLED_FLOWS_SQL
from entrepot.scaling.partitions import repartition_small_scan
from entrepot.sinks.formats import write_table
from entrepot.sources.dataset import Dataset
from entrepot.sources.outputs import read_csv, read_feather
from entrepot.storage.workspace import scratch_path

ZERO_FILLED_SQL = f"WITH {FILLED_FLOWS_SQL} SELECT * FROM filled"


def fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flows with missing values and quantities filled with 0."""
    return cleaning.fill_missing_measures(Dataset(spark, data_dir).flows)


WITH_EXPORTER_SQL = """
SELECT f.*, country_code, country_name AS exporter_name,
       country_iso2 AS exporter_iso2, country_iso3 AS exporter_iso3
FROM trade_flows f LEFT JOIN country_codes ON i = country_code
"""


def join_exporter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join exporter names and ISO codes to the flows, leaving measures unchanged."""
    dataset = Dataset(spark, data_dir)
    return enrichment.build_exporter_lookup(dataset.countries).attach(dataset.flows)


WITH_IMPORTER_SQL = """
SELECT f.*, country_code AS country_code_importer, country_name AS importer_name,
       country_iso2 AS importer_iso2, country_iso3 AS importer_iso3
FROM trade_flows f LEFT JOIN country_codes ON j = country_code
"""


def join_importer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join importer names and ISO codes to the flows, leaving measures unchanged."""
    dataset = Dataset(spark, data_dir)
    return enrichment.build_importer_lookup(dataset.countries).attach(dataset.flows)


WITH_PRODUCT_SQL = "SELECT * FROM trade_flows LEFT JOIN product_codes ON k = code"


def join_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join product descriptions to the flows, leaving measures unchanged."""
    dataset = Dataset(spark, data_dir)
    return enrichment.build_product_lookup(dataset.products).attach(dataset.flows)


ENRICHED_SQL = f"WITH {ENRICHED_FLOWS_SQL} SELECT * FROM enriched"


def enrich_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the enriched flows as Parquet and read them back."""
    return write_and_read_back(_enriched(Dataset(spark, data_dir)), output, "enriched")


def export_flows_feather(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the enriched flows as Feather and read them back."""
    enriched_df = _enriched(Dataset(spark, data_dir))
    path = write_table(
        enriched_df, output or scratch_path(spark, "enriched"), "feather"
    )
    return read_feather(spark, path)


ENRICHED_WITHOUT_EMPTY_TEXT_SQL = f"""
WITH {ENRICHED_FLOWS_SQL}
SELECT * REPLACE (
    nullif(k, '') AS k, nullif(code, '') AS code, nullif(description, '') AS description,
    nullif(exporter_name, '') AS exporter_name, nullif(importer_name, '') AS importer_name,
    nullif(exporter_iso2, '') AS exporter_iso2, nullif(importer_iso2, '') AS importer_iso2,
    nullif(exporter_iso3, '') AS exporter_iso3, nullif(importer_iso3, '') AS importer_iso3
) FROM enriched
"""


def export_flows_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the enriched flows as CSV and read them back. Empty strings are read as null."""
    enriched_df = _enriched(Dataset(spark, data_dir))
    path = write_table(enriched_df, output or scratch_path(spark, "enriched"), "csv")
    return read_csv(spark, path, enriched_df.schema)


def _enriched(dataset: Dataset) -> DataFrame:
    flows = cleaning.fill_missing_measures(repartition_small_scan(dataset.flows))
    return enrichment.enrich(flows, dataset.countries, dataset.products)
