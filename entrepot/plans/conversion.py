"""Convert a folder's CSV files to typed Parquet tables.

Files with the same schema are processed together, so the number of Spark jobs scales with the
number of distinct schemas rather than the number of files.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrepot.functions.columns import decode_path
from entrepot.operators.profiling import compute_column_stats
from entrepot.session import run_concurrently
from entrepot.sinks.formats import write_parquet
from entrepot.sources.folder import ReleaseFolder
from entrepot.sources.metadata import create_metadata_df
from entrepot.sources.tables import (
    SOURCE_COLUMN,
    Layout,
    infer_layouts,
    read_table,
    read_with_layout,
)

# Characters that Spark percent-encodes in partition directory names.
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


class ConvertedTable(NamedTuple):
    file_name: str
    path: str
    layout: Layout


def convert_folder(
    spark: SparkSession, input_dir: str, output_dir: str
) -> list[ConvertedTable]:
    """Convert each CSV file that has a header to a separate Parquet table.

    Each table is written to ``<output_dir>/source_file=<name>.parquet``, overwriting existing data.
    """
    files = [
        file for file in ReleaseFolder(spark, input_dir).csv_files() if file.columns
    ]
    tables, files_by_layout = [], defaultdict(list)
    for file, layout, record_count in infer_layouts(spark, files):
        table = ConvertedTable(file.name, _table_path(output_dir, file.name), layout)
        tables.append(table)
        if record_count:
            files_by_layout[layout].append(file)
        else:
            write_parquet(
                read_with_layout(spark, [], layout).drop(SOURCE_COLUMN), table.path
            )

    def convert_files(layout: Layout) -> None:
        df = read_with_layout(spark, files_by_layout[layout], layout)
        writer = df.withColumn(
            SOURCE_COLUMN, F.concat(SOURCE_COLUMN, F.lit(".parquet"))
        ).write
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(SOURCE_COLUMN).parquet(output_dir)

    run_concurrently(spark, convert_files, files_by_layout)
    return tables


def describe_tables(spark: SparkSession, tables: Sequence[ConvertedTable]) -> DataFrame:
    """Return the type, row count, null count and numeric range of each stored column."""
    tables_by_layout = defaultdict(list)
    for table in tables:
        tables_by_layout[table.layout].append(table)

    def read_group(group: Sequence[ConvertedTable]) -> DataFrame:
        return read_table(spark, *(table.path for table in group))

    group_dfs = run_concurrently(spark, read_group, tables_by_layout.values())
    columns_df = create_metadata_df(
        spark,
        [
            (table.path.rpartition("/")[2], table.file_name, ordinal, data_type)
            for group, df in zip(tables_by_layout.values(), group_dfs, strict=True)
            for table in group
            for ordinal, (_, data_type) in enumerate(df.dtypes, 1)
        ],
        "folder string, file_path string, ordinal int, data_type string",
    )
    part_file_stats = (
        compute_column_stats(df, F.col("_metadata.file_path")) for df in group_dfs
    )
    stats_df = reduce(
        DataFrame.unionByName,
        part_file_stats,
        compute_column_stats(spark.range(0), F.lit("")),
    )
    folder = decode_path(F.split_part("group", F.lit("/"), F.lit(-2)))
    return (
        columns_df.join(
            stats_df.withColumn("folder", folder), ["folder", "ordinal"], "left"
        )
        .groupBy("file_path", "ordinal", "data_type")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("row_count", "null_count")
            ),
            F.min("min_number").alias("min_number"),
            F.max("max_number").alias("max_number"),
        )
    )


def _table_path(output_dir: str, file_name: str) -> str:
    escaped = PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", file_name
    )
    return f"{output_dir}/{SOURCE_COLUMN}={escaped}.parquet"
