"""Convert a release folder into the stored dataset that the queries read."""

from entrepot.operators.releases import winning_files, winning_records
from entrepot.scaling.keyed import MaterializedTable
from entrepot.schemas import COUNTRIES, FLOW_COLUMNS, PRODUCTS
from entrepot.sinks.formats import write_parquet
from entrepot.sources.dataset import Dataset
from entrepot.sources.flow_files import check_files, keep_sound, read_sound_files
from entrepot.sources.folder import ReleaseFolder, FileRole
from entrepot.sources.lookup_files import read_countries, read_products


def build_dataset(folder: ReleaseFolder, data_dir: str) -> Dataset:
    """Write the folder's flows and lookups as tables in ``data_dir``, overwriting existing ones.

    If several valid files cover the same exporter and year, only the latest is used, so a reissued
    year is not double-counted. Missing measures stay null, and flows store codes rather than names.

    Raises:
        FileNotFoundError: the country or product lookup is missing.
        ValueError: a country code is not an integer, or there are no valid flow files.
    """
    spark = folder.spark
    dataset = Dataset(folder.spark, data_dir)
    products = read_products(folder)
    countries = read_countries(folder)
    valid_files = keep_sound(check_files(spark, folder.csv_files(FileRole.FLOWS)))
    if not valid_files:
        raise ValueError(f"{folder.path} has no sound flow file")
    release_df = read_sound_files(spark, valid_files)
    flows = winning_records(
        release_df, MaterializedTable(winning_files(release_df, valid_files))
    )
    write_parquet(flows.select(*FLOW_COLUMNS), dataset.path("trade_flows"))
    write_parquet(countries.select(COUNTRIES.names), dataset.path("country_codes"))
    write_parquet(products.select(PRODUCTS.names), dataset.path("product_codes"))
    return dataset
