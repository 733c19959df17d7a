"""A persisted catalog of file profiles with incremental refresh."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrepot.operators.profiling import profile
from entrepot.sources.folder import ReleaseFolder, read_headers
from entrepot.sources.metadata import create_metadata_df
from entrepot.storage.versions import VersionedTable

# A stored profile remains valid while these file attributes are unchanged.
FINGERPRINT_COLUMNS = ["file_path", "size_bytes", "modified_ms"]


def refresh_catalog(spark: SparkSession, input_dir: str, catalog_dir: str) -> DataFrame:
    """Incrementally refresh the catalog from the folder's CSV files and return it.

    The catalog has one row per file and column. New and modified files are profiled, and deleted
    files are removed. Unchanged files are not read; their rows are marked ``reused``.
    """
    catalog = VersionedTable(spark, catalog_dir)
    files = ReleaseFolder(spark, input_dir).files
    listing = create_metadata_df(
        spark,
        [(file.name, file.size_bytes, file.modified_ms) for file in files],
        "file_path string, size_bytes long, modified_ms long",
    )
    profile_dfs = []
    if catalog.latest():
        unchanged_df = catalog.read().join(listing, FINGERPRINT_COLUMNS, "left_semi")
        unchanged_paths = {
            row.file_path
            for row in unchanged_df.select("file_path").distinct().collect()
        }
        files = [file for file in files if file.name not in unchanged_paths]
        profile_dfs.append(unchanged_df.withColumn("reused", F.lit(True)))
    changed_df = listing.join(profile(spark, read_headers(spark, files)), "file_path")
    profile_dfs.append(changed_df.withColumn("reused", F.lit(False)))
    catalog.replace(reduce(DataFrame.unionByName, profile_dfs))
    return catalog.read()
