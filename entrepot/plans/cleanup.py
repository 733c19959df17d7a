"""Clean and deduplicate stored flows to one row per key, with row count reconciliation."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.functions.measures import nan_to_null
from entrepot.operators.quality import suggest_product_code_repairs
from entrepot.scaling.keyed import MaterializedTable
from entrepot.schemas import FLOW_COLUMNS, FLOW_KEY, MEASURES
from entrepot.sinks.formats import write_table
from entrepot.sources.outputs import read_parquet


class CleanupResult(NamedTuple):
    """The output tables of clean and rejected rows."""

    clean: DataFrame
    set_aside: DataFrame


def clean_flows(
    flows: DataFrame, products: DataFrame, output_dir: str
) -> CleanupResult:
    """Write cleaned flows to ``clean.parquet`` and rejected rows to ``set_aside.parquet``.

    Rows missing a product or value are rejected. Malformed product codes are repaired, exact
    duplicates are then dropped, and the remaining rows are summed by key. A key's quantity is null
    if any of its rows has a null quantity. Existing output is overwritten.

    Raises:
        RuntimeError: input and output row counts do not reconcile, e.g. if the input changed.
    """
    spark = flows.sparkSession

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        return read_parquet(spark, write_table(df, f"{output_dir}/{name}"), df.schema)

    reason = F.when(F.isnull("k"), "missing_product").when(
        F.isnull("v"), "missing_value"
    )
    normalized_df = flows.withColumns({name: nan_to_null(name) for name in MEASURES})
    result = CleanupResult(
        write_and_reload(
            _repair_and_deduplicate(normalized_df.filter(reason.isNull()), products),
            "clean",
        ),
        write_and_reload(
            normalized_df.filter(reason.isNotNull()).withColumn("reason", reason),
            "set_aside",
        ),
    )
    actual_count = (
        result.clean.agg(F.sum("source_rows")).first()[0] or 0
    ) + result.set_aside.count()
    if actual_count != (expected_count := flows.count()):
        raise RuntimeError(
            f"The tables in {output_dir} account for {actual_count} of {expected_count} rows"
        )
    return result


def _repair_and_deduplicate(valid_flows: DataFrame, products: DataFrame) -> DataFrame:
    repairs = (
        suggest_product_code_repairs(valid_flows, products)
        .select("k", "suggested_code")
        .dropna()
    )
    return (
        MaterializedTable(repairs)
        .join_to(valid_flows, ["k"], "left")
        .withColumn("k", F.coalesce("suggested_code", "k"))
        .groupBy(*FLOW_COLUMNS)
        .agg(F.count("*").alias("copies"), F.count("suggested_code").alias("repaired"))
        .groupBy(*FLOW_KEY)
        .agg(
            F.sum("v").alias("v"),
            F.when(F.count("q") == F.count("*"), F.sum("q")).alias("q"),
            F.sum("copies").alias("source_rows"),
            F.sum("repaired").alias("repaired_rows"),
            (F.sum("copies") - F.count("*")).alias("dropped_copies"),
        )
    )
