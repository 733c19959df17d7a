"""Quarantine invalid flow records and keep the valid ones instead of rejecting entire files."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from entrepot.sinks.formats import write_table
from entrepot.sources.flow_files import good_and_bad_records
from entrepot.sources.folder import ReleaseFolder, FileRole
from entrepot.sources.outputs import read_parquet


class QuarantineResult(NamedTuple):
    """The two output tables. Each record from a file with a valid header is in exactly one."""

    accepted: DataFrame
    quarantined: DataFrame


def quarantine_folder(folder: ReleaseFolder, output_dir: str) -> QuarantineResult:
    """Write valid, typed records to ``accepted.parquet``, the rest to ``quarantined.parquet``."""
    spark = folder.spark
    valid_df, invalid_df = good_and_bad_records(spark, folder.csv_files(FileRole.FLOWS))

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        return read_parquet(spark, write_table(df, f"{output_dir}/{name}"), df.schema)

    return QuarantineResult(
        write_and_reload(valid_df, "accepted"),
        write_and_reload(invalid_df, "quarantined"),
    )
