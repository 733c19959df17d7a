"""Discover candidate join keys between tables.

Column pairs are scored by containment: the fraction of the main column's distinct values that also
appear in the auxiliary column. Dense integer ranges can overlap by chance, so a high score needs
manual review and does not prove a key relationship.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entrepot.functions.columns import named
from entrepot.functions.fields import is_missing
from entrepot.functions.measures import nan_to_null
from entrepot.operators.profiling import (
    explode_fields,
    compatible_type_mask,
    infer_narrowest_type,
)
from entrepot.operators.sketches import SKETCH_PRECISION
from entrepot.scaling.joins import broadcast_if_small
from entrepot.scaling.keyed import MaterializedTable
from entrepot.sources.folder import CsvFile
from entrepot.sources.metadata import create_metadata_df
from entrepot.sources.records import read_records
from entrepot.storage.workspace import checkpoint_df

MIN_SCORE = 0.9

# Sampling this many distinct values keeps a score's standard error below 0.008.
PROBE_SAMPLE_SIZE = 4096


class StoredColumn(NamedTuple):
    column_id: int
    table: str | None
    name: str
    data_type: str


class ColumnComparison:
    """Pairs each main table column with the auxiliary table columns of the same data type."""

    def __init__(self, main_df: DataFrame, aux_tables: Mapping[str, DataFrame]):
        self.spark = main_df.sparkSession
        self.tables = {None: main_df, **aux_tables}
        ids = count()
        columns = [
            StoredColumn(next(ids), table, name, data_type)
            for table, df in self.tables.items()
            for name, data_type in df.dtypes
        ]
        self._pairs = [
            (left, right)
            for left in columns
            for right in columns
            if left.table is None
            and right.table is not None
            and left.data_type == right.data_type
        ]
        self.main_columns = sorted({left for left, _ in self._pairs})
        self.aux_columns = sorted({right for _, right in self._pairs})

    def pairs(self) -> DataFrame:
        rows = [
            (m.column_id, a.column_id, m.name, a.table, a.name) for m, a in self._pairs
        ]
        ddl = "main_id int, aux_id int, main_column string, aux_table string, aux_column string"
        return create_metadata_df(self.spark, rows, ddl)

    def values(
        self,
        columns: Sequence[StoredColumn],
        encode: Callable[[StoredColumn], Column],
        value_type: str,
    ) -> DataFrame:
        """Unpivot ``columns`` into rows of ``column_id`` and encoded ``value``, dropping nulls."""
        dfs = [create_metadata_df(self.spark, [], f"column_id int, value {value_type}")]
        for table, df in self.tables.items():
            entries = [
                (F.lit(c.column_id), encode(c)) for c in columns if c.table == table
            ]
            if entries:
                dfs.append(df.select(F.stack(F.lit(len(entries)), *chain(*entries))))
        return reduce(DataFrame.union, dfs).filter(F.col("value").isNotNull())


def score_key_candidates(
    main_df: DataFrame,
    aux_tables: Mapping[str, DataFrame],
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Compute the exact containment score for every column pair with the same data type."""
    comparison = ColumnComparison(main_df, aux_tables)
    columns = [*comparison.main_columns, *comparison.aux_columns]
    values = comparison.values(
        columns, lambda c: named(c.name).cast("string"), "string"
    )
    is_main = F.col("column_id").isin([c.column_id for c in comparison.main_columns])
    values = checkpoint_df(values.distinct().withColumn("is_main", is_main))
    distinct_counts = values.groupBy("column_id").agg(F.count("*").alias("distinct"))
    return (
        _add_column_stats(comparison.pairs(), distinct_counts)
        .join(_count_shared_values(values), ["main_id", "aux_id"], "left")
        .fillna(0, ["main_distinct", "aux_distinct", "shared_values"])
        .withColumn("score", F.try_divide("shared_values", "main_distinct"))
        .withColumn("suggested", F.coalesce(F.col("score") >= min_score, F.lit(False)))
        .drop("main_id", "aux_id")
    )


def estimate_key_overlap(
    main_df: DataFrame, aux_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Estimate containment scores for large tables without shuffling all their distinct values.

    HyperLogLog sketches estimate each column's distinct count. Each main column is then sampled
    down to the few thousand values with the lowest hashes, which are matched against the full
    auxiliary columns. Unlike sketch intersection, this stays accurate when one column has a dozen
    values and the other has billions.
    """
    comparison = ColumnComparison(main_df, aux_tables)
    main_values = comparison.values(comparison.main_columns, _hash_column, "long")
    aux_values = comparison.values(comparison.aux_columns, _hash_column, "long")
    sketch = F.hll_sketch_agg("value", SKETCH_PRECISION)
    distinct_counts = checkpoint_df(
        main_values.union(aux_values)
        .groupBy("column_id")
        .agg(F.hll_sketch_estimate(sketch).alias("distinct"))
    )
    is_sampled = F.col("value") / 2.0**64 + 0.5 <= PROBE_SAMPLE_SIZE / F.col("distinct")
    # The counts have only one row per column, so they are safe to broadcast.
    sampled_values = MaterializedTable(
        main_values.join(F.broadcast(distinct_counts), "column_id")
        .filter(is_sampled)
        .select(F.col("column_id").alias("main_id"), "value")
        .distinct()
        .withColumn("probed", F.count("*").over(Window.partitionBy("main_id")))
    )
    scores = (
        sampled_values.join_to(
            aux_values.withColumnRenamed("column_id", "aux_id"), ["value"]
        )
        .groupBy("main_id", "aux_id")
        .agg((F.count_distinct("value") / F.max("probed")).alias("score"))
    )
    return (
        _add_column_stats(comparison.pairs(), distinct_counts)
        .join(scores, ["main_id", "aux_id"], "left")
        .fillna(0, ["main_distinct", "aux_distinct", "score"])
        .withColumn("score", F.when(F.col("main_distinct") > 0, F.col("score")))
        .drop("main_id", "aux_id")
    )


def suggest_file_keys(
    spark: SparkSession,
    main_files: Sequence[CsvFile],
    aux_files: Sequence[CsvFile],
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Suggest main and auxiliary CSV column pairs that share a name or reach ``min_score``.

    Values are compared as trimmed strings. ``score`` is null if the inferred types differ or either
    column has no values. For duplicate header names, only the first column is used.
    """
    columns = _list_file_columns(spark, main_files, aux_files)
    values = checkpoint_df(
        explode_fields(
            read_records(spark, [*main_files, *aux_files]).filter("complete")
        )
        .join(broadcast_if_small(columns), ["file_path", "ordinal"])
        .select("column_id", "is_main", F.col("text").alias("value"))
        .filter(~is_missing(F.col("value")))
        .distinct()
    )
    profiles = values.groupBy("column_id").agg(
        F.count("*").alias("distinct"),
        infer_narrowest_type(compatible_type_mask(F.col("value"))).alias("type"),
    )
    names = columns.select("column_id", F.col("file_path").alias("file"), "column")
    pairs = _find_same_name_pairs(columns).join(
        _count_shared_values(values), ["main_id", "aux_id"], "full"
    )
    containment = F.coalesce("shared_values", F.lit(0)) / F.col("main_distinct")
    return (
        _add_column_stats(pairs, names.join(profiles, "column_id", "left"))
        .select(
            *("main_file", "main_column", "aux_file", "aux_column"),
            (F.col("main_column") == F.col("aux_column")).alias("same_name"),
            F.when(F.col("main_type") == F.col("aux_type"), containment).alias("score"),
        )
        .filter(F.col("same_name") | (F.col("score") >= min_score))
    )


def find_common_columns(
    spark: SparkSession, main_files: Sequence[CsvFile], aux_files: Sequence[CsvFile]
) -> DataFrame:
    """Find the column names shared by main and auxiliary files, using only their headers."""
    columns = _list_file_columns(spark, main_files, aux_files)
    names = columns.select("column_id", F.col("file_path").alias("file"), "column")
    pairs = _add_column_stats(_find_same_name_pairs(columns), names)
    return pairs.select(
        "main_file", "aux_file", F.col("main_column").alias("column_name")
    )


def _hash_column(column: StoredColumn) -> Column:
    value = named(column.name)
    if column.data_type in ("double", "float"):
        value = nan_to_null(value)
    return F.when(value.isNotNull(), F.xxhash64(value))


def _list_file_columns(
    spark: SparkSession, main_files: Sequence[CsvFile], aux_files: Sequence[CsvFile]
) -> DataFrame:
    ids = count()
    rows = [
        (next(ids), is_main, file.name, file.columns.index(name) + 1, name)
        for is_main, files in ((True, main_files), (False, aux_files))
        for file in files
        for name in dict.fromkeys(file.columns)
    ]
    ddl = "column_id int, is_main boolean, file_path string, ordinal int, column string"
    return create_metadata_df(spark, rows, ddl)


def _find_same_name_pairs(columns: DataFrame) -> DataFrame:
    main_df = columns.filter("is_main").select(
        "column", F.col("column_id").alias("main_id")
    )
    aux_df = columns.filter("NOT is_main").select(
        "column", F.col("column_id").alias("aux_id")
    )
    return main_df.join(aux_df, "column").drop("column")


def _count_shared_values(distinct_values: DataFrame) -> DataFrame:
    """Count the distinct values shared by each pair of main and auxiliary columns.

    Values are pre-aggregated by the set of auxiliary columns that contain them, so the explode
    emits each column pair once per set rather than once per value.
    """
    main_df = distinct_values.filter("is_main")
    aux_df = distinct_values.filter("NOT is_main")
    inverted_index = aux_df.groupBy("value").agg(
        F.sort_array(F.collect_list("column_id")).alias("aux_ids")
    )
    return (
        main_df.join(inverted_index, "value")
        .groupBy(F.col("column_id").alias("main_id"), "aux_ids")
        .count()
        .withColumn("aux_id", F.explode("aux_ids"))
        .groupBy("main_id", "aux_id")
        .agg(F.sum("count").alias("shared_values"))
    )


def _add_column_stats(pairs: DataFrame, column_stats: DataFrame) -> DataFrame:
    """Join ``column_stats`` to both sides of each pair, as ``main_*`` and ``aux_*`` columns."""
    for side in ("main", "aux"):
        names = [
            f"{side}_{name.removeprefix('column_')}" for name in column_stats.columns
        ]
        pairs = pairs.join(column_stats.toDF(*names), f"{side}_id", "left")
    return pairs
