"""Helper for materialising query results as tables."""

from pyspark.sql import DataFrame

from entrepot.sinks.formats import write_table
from entrepot.sources.outputs import read_parquet
from entrepot.storage.workspace import scratch_path


def write_and_read_back(
    df: DataFrame, output: str | None, scratch_label: str
) -> DataFrame:
    """Write ``df`` as Parquet to ``output`` (or a new scratch path if unset) and read it back."""
    spark = df.sparkSession
    return read_parquet(
        spark, write_table(df, output or scratch_path(spark, scratch_label)), df.schema
    )
