"""Data quality checks for issues that joins, null filling and aggregation would otherwise hide."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrepot.functions.measures import (
    round_ratio,
    is_positive,
    nan_to_null,
    missing_to_zero,
    total,
)
from entrepot.operators.enrichment import Lookup
from entrepot.operators.selections import with_unit_values
from entrepot.scaling.joins import broadcast_if_small
from entrepot.scaling.keyed import MaterializedTable
from entrepot.scaling.medians import exact_medians
from entrepot.schemas import FLOW_COLUMNS, FLOW_KEY


def find_unmatched_codes(
    flows: DataFrame, countries: DataFrame, products: DataFrame
) -> DataFrame:
    """Find exporter, importer and product codes with no lookup match, and the trade affected.

    Flows are pre-aggregated to one row per code, so only distinct codes are joined.
    """
    role = (
        F.when(F.grouping("i") == 0, "exporter")
        .when(F.grouping("j") == 0, "importer")
        .otherwise("product")
    )
    code_stats = flows.groupingSets([["i"], ["j"], ["k"]], "i", "j", "k").agg(
        role.alias("role"),
        F.coalesce(F.coalesce("i", "j").cast("string"), "k").alias("code"),
        F.count("*").alias("flow_rows"),
        total("v").alias("total_value"),
        F.min("t").alias("first_year"),
        F.max("t").alias("last_year"),
    )
    country_roles = F.explode(F.lit(["exporter", "importer"])).alias("role")
    known_codes = countries.select(
        country_roles, F.col("country_code").cast("string").alias("code")
    )
    known_codes = known_codes.unionByName(
        products.select(F.lit("product").alias("role"), "code")
    )
    return code_stats.drop("i", "j", "k").join(
        broadcast_if_small(known_codes), ["role", "code"], "left_anti"
    )


def suggest_product_code_repairs(flows: DataFrame, products: DataFrame) -> DataFrame:
    """Suggest a known product code for each unmatched one by comparing normalized codes.

    Spreadsheets drop leading zeros and fixed-width exports add spaces, so matching ignores both,
    as well as case. ``suggested_code`` is null unless exactly one known code matches.
    """

    def normalize_code(code_col: str) -> Column:
        return F.ltrim(F.upper(F.trim(code_col)), F.lit("0")).alias("bare")

    code_stats = flows.groupBy("k").agg(
        F.count("*").alias("flow_rows"), total("v").alias("total_value")
    )
    unique_code = F.when(F.min("code") == F.max("code"), F.min("code")).alias(
        "suggested_code"
    )
    return (
        code_stats.filter(F.col("k").isNotNull())
        .join(broadcast_if_small(products), F.col("k") == F.col("code"), "left_anti")
        .select("*", normalize_code("k"))
        .join(
            broadcast_if_small(
                products.groupBy(normalize_code("code")).agg(unique_code)
            ),
            "bare",
            "left",
        )
        .select("k", "suggested_code", "flow_rows", "total_value")
    )


def compute_lookup_fanout(
    flows: DataFrame, countries: DataFrame, products: DataFrame
) -> DataFrame:
    """Measure how duplicate lookup keys inflate the enriched flows' yearly row count and value."""
    fanout = F.lit(1)
    for flow_key, lookup_df, key in (
        ("i", countries, "country_code"),
        ("j", countries, "country_code"),
        ("k", products, "code"),
    ):
        match_count_col = f"{flow_key}_matches"
        duplicate_keys = (
            lookup_df.groupBy(F.col(key).alias("_key"))
            .agg(F.count("*").alias(match_count_col))
            .filter(F.col(match_count_col) > 1)
        )
        flows = Lookup(duplicate_keys, "_key", flow_key).attach(flows).drop("_key")
        fanout = fanout * F.coalesce(match_count_col, F.lit(1))
    return flows.groupBy("t").agg(
        F.count("*").alias("flow_rows"),
        F.count_if(fanout > 1).alias("multiplied_rows"),
        F.sum(fanout).alias("joined_rows"),
        total("v").alias("flow_value"),
        F.sum(missing_to_zero("v") * fanout).alias("joined_value"),
    )


def find_duplicate_keys(flows: DataFrame) -> DataFrame:
    """Find flow keys that occur more than once. A ``variant_count`` of 1 means exact duplicates."""
    variants = flows.groupBy(
        *FLOW_KEY, nan_to_null("v").alias("v"), nan_to_null("q").alias("q")
    ).count()
    return (
        variants.groupBy(*FLOW_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("variant_count"),
            F.min("v").alias("min_v"),
            F.max("v").alias("max_v"),
            F.sum(F.col("v") * F.col("count")).alias("total_value"),
        )
        .filter(F.col("row_count") > 1)
    )


def measure_completeness(flows: DataFrame) -> DataFrame:
    """Report missing and zero counts and the value share with a quantity, by year and exporter."""
    return flows.groupBy("t", "i").agg(
        F.count("*").alias("flow_rows"),
        F.count_if(nan_to_null("v").isNull()).alias("missing_v"),
        F.count_if(nan_to_null("q").isNull()).alias("missing_q"),
        F.count_if(F.col("v") == 0).alias("zero_v"),
        F.count_if(F.col("q") == 0).alias("zero_q"),
        F.count_if(F.col("k").isNull()).alias("missing_k"),
        F.try_divide(total("v", where=is_positive("q")), total("v")).alias(
            "quantified_share"
        ),
    )


def find_unit_value_outliers(
    flows: DataFrame, factor: float = 100, min_rows: int = 10
) -> DataFrame:
    """Find flows whose value per ton is over ``factor`` times off their product's exact median.

    This usually means a quantity in the wrong unit. Products below ``min_rows`` rows are skipped.
    """
    priced_flows = with_unit_values(flows)
    medians = (
        exact_medians(priced_flows, ["k"], "unit_value")
        .filter(F.col("group_rows") >= min_rows)
        .select("k", F.col("median").alias("median_unit_value"))
    )
    ratio = F.col("unit_value") / F.col("median_unit_value")
    # Rounding is slow, so it is only applied to the few rows flagged by the unrounded ratio.
    is_outlier = ~ratio.between(1 / factor, factor) & ~round_ratio(ratio).between(
        1 / factor, factor
    )
    return (
        MaterializedTable(medians)
        .join_to(priced_flows, ["k"])
        .filter(is_outlier)
        .select(*FLOW_COLUMNS, "unit_value", "median_unit_value")
    )


def find_reporting_gaps(flows: DataFrame) -> DataFrame:
    """Find ranges of missing years between each exporter's first and last reported year."""
    exporter_window = Window.partitionBy("i").orderBy("t")
    return (
        flows.groupBy("i", "t")
        .agg(total("v").alias("value"))
        .select(
            "i",
            (F.lag("t").over(exporter_window) + 1).alias("first_missing"),
            (F.col("t") - 1).alias("last_missing"),
            F.lag("value").over(exporter_window).alias("value_before"),
            F.col("value").alias("value_after"),
        )
        .filter(F.col("first_missing") <= F.col("last_missing"))
    )


def compute_match_coverage(loaded_flows: DataFrame) -> DataFrame:
    """Report row count, value and rows missing any lookup match, by file, year and exporter."""
    lookup_keys = ("country_code", "country_code_importer", "code")
    is_unmatched = F.expr(" OR ".join(f"{key} IS NULL" for key in lookup_keys))
    return loaded_flows.groupBy("file_path", "t", "i").agg(
        F.count("*").alias("rows_written"),
        total("v").alias("total_value"),
        F.count_if(is_unmatched).alias("unmatched_rows"),
    )
