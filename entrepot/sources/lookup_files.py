"""Readers for the country and product lookup tables of a release.

String values are preserved verbatim. Only empty fields become null, so the country code ``NA`` is
not treated as missing, and product codes keep their leading zeros.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrepot import schemas
from entrepot.functions.columns import sanitize_column_names
from entrepot.functions.fields import to_integer, unquote
from entrepot.sources.folder import ReleaseFolder, FileRole, read_headers
from entrepot.sources.pieces import CHUNK_BYTES, is_scannable
from entrepot.sources.records import read_records
from entrepot.storage.files import FileInfo
from entrepot.storage.workspace import checkpoint_df, materialize_to_parquet


def read_countries(folder: ReleaseFolder) -> DataFrame:
    """Read the folder's country lookup. Raises ValueError if any code is not an integer."""
    file = folder.lookup_file(FileRole.COUNTRIES)
    countries_df = _read_country_file(folder.spark, file).drop("file_path")
    if not countries_df.filter(F.col("country_code").isNull()).isEmpty():
        raise ValueError(f"{file.path} has a country_code that is no integer")
    return countries_df


def read_products(folder: ReleaseFolder) -> DataFrame:
    """Read the folder's product lookup."""
    file = folder.lookup_file(FileRole.PRODUCTS)
    return _read_lookup(folder.spark, file, schemas.PRODUCTS.names).drop("file_path")


def read_country_candidates(folder: ReleaseFolder) -> DataFrame:
    """Read all country files, setting ``key_ok`` to false for codes that would fail a run."""
    empty_df = folder.spark.range(0).select(
        F.lit("").alias("file_path"),
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in schemas.COUNTRIES
        ),
    )
    files = folder.lookup_candidates(FileRole.COUNTRIES)
    country_dfs = (_read_country_file(folder.spark, file) for file in files)
    df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), country_dfs, empty_df
    )
    return df.withColumn("key_ok", F.col("country_code").isNotNull())


def _read_country_file(spark: SparkSession, file: FileInfo) -> DataFrame:
    countries_df = _read_lookup(spark, file, schemas.COUNTRIES.names)
    return countries_df.withColumn("country_code", to_integer(F.trim("country_code")))


def _read_lookup(
    spark: SparkSession, file_info: FileInfo, expected_cols: Sequence[str]
) -> DataFrame:
    """Read the expected columns by header name (null if missing), followed by any extra columns.

    The file is parsed once and materialized, so all joins in a run see the validated version.
    """
    (file,) = read_headers(spark, [file_info])
    header = file.columns
    col_indices = {
        name: header.index(name) if name in header else None for name in expected_cols
    }
    extra_indices = [
        index for index in range(len(header)) if index not in col_indices.values()
    ]
    extra_cols = sanitize_column_names(
        (header[i] for i in extra_indices), taken=["file_path", *expected_cols]
    )
    col_indices.update(zip(extra_cols, extra_indices, strict=True))

    def parse_field(index: int | None) -> Column:
        if index is None:
            return F.lit(None).cast("string")
        return F.nullif(unquote(F.get("fields", index)), F.lit(""))

    columns = [parse_field(index).alias(name) for name, index in col_indices.items()]
    df = read_records(spark, [file]).select("file_path", *columns)
    # Only a single-scan plan preserves the size estimate used to decide whether to broadcast.
    is_single_scan = is_scannable(file) and file.size_bytes <= CHUNK_BYTES
    return checkpoint_df(df) if is_single_scan else materialize_to_parquet(df)
