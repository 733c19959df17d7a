"""Trade totals by product hierarchy level, country and route."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrepot.functions.codes import chapter_code, heading
from entrepot.functions.measures import round_amount, total
from entrepot.operators.selections import unpivot_trade_directions, filter_cross_border
from entrepot.scaling.joins import broadcast_if_small


def compute_product_hierarchy_totals(flows: DataFrame) -> DataFrame:
    """Roll up yearly value, row and exact country counts by product, heading, chapter and overall.

    Distinct counts are not additive, but country bitmaps can be merged. Flows are therefore
    aggregated once per product, and only those aggregates are replicated for each level.
    """
    is_export = F.col("is_export")
    unpivoted = flows.selectExpr(
        "t", "k", "v", "stack(2, true, i, false, j) AS (is_export, country)"
    )
    product_totals = unpivoted.groupBy(
        "t", "k", is_export, F.shiftright("country", 6).alias("word")
    ).agg(
        F.bit_or(F.expr("shiftleft(1L, int(country & 63))")).alias("bits"),
        total("v").alias("value"),
        F.count("*").alias("rows"),
    )
    codes = {
        "product": F.col("k"),
        "heading": heading(),
        "chapter": chapter_code(),
        "all": F.lit(None),
    }
    stack_args = [arg for level, code in codes.items() for arg in (F.lit(level), code)]
    country_count = F.bit_count("bits")
    return (
        product_totals.select(
            "*", F.stack(F.lit(len(codes)), *stack_args).alias("level", "code")
        )
        .groupBy("t", "level", "code", is_export, "word")
        .agg(
            F.bit_or("bits").alias("bits"),
            F.sum("value").alias("value"),
            F.sum("rows").alias("rows"),
        )
        .groupBy("t", "level", "code")
        .agg(
            total("value", where=is_export).alias("total_value"),
            F.sum(F.when(is_export, F.col("rows"))).alias("flow_rows"),
            F.sum(F.when(is_export, country_count)).alias("exporters"),
            F.sum(F.when(~is_export, country_count)).alias("importers"),
        )
    )


def compute_trade_balance(flows: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each country's yearly exports, imports and trade balance.

    If a country code has several names, the first in sort order is used.
    """
    country_names = countries.groupBy(F.col("country_code").alias("country")).agg(
        F.min("country_name").alias("country_name")
    )
    return (
        unpivot_trade_directions(flows.withColumnRenamed("v", "value"))
        .groupBy("t", "country")
        .agg(total("exports").alias("exports"), total("imports").alias("imports"))
        .join(broadcast_if_small(country_names), "country", "left")
        .withColumn("balance", round_amount(F.col("exports") - F.col("imports")))
        .select("t", "country", "country_name", "exports", "imports", "balance")
    )


def route_year_panel(flows: DataFrame) -> DataFrame:
    """Build a balanced panel of all observed routes and years, filling gaps with zeros.

    Each country pair's totals are collected into two maps keyed by year, one per direction. Map
    lookups for every year then fill gaps and supply the reverse and previous-year values in one pass.
    """
    all_years = flows.select("t").distinct().agg(F.collect_list("t")).scalar()
    has_product = F.col("k").isNotNull() & (F.col("value") > 0)
    route_totals = (
        flows.groupBy("t", "i", "j", "k")
        .agg(total("v").alias("value"))
        .groupBy("t", "i", "j")
        .agg(F.sum("value").alias("value"), F.count_if(has_product).alias("products"))
    )

    def collect_year_map(direction_filter: Column) -> Column:
        entry = F.struct("t", F.struct("value", "products"))
        return F.map_from_entries(F.collect_list(F.when(direction_filter, entry)))

    def lookup_value(map_col: str, year: Column) -> Column:
        return F.coalesce(F.try_element_at(map_col, year)["value"], F.lit(0.0))

    is_a_to_b = F.col("i") < F.col("j")
    year = F.col("t")
    return (
        filter_cross_border(route_totals)
        .groupBy(F.least("i", "j").alias("a"), F.greatest("i", "j").alias("b"))
        .agg(
            collect_year_map(is_a_to_b).alias("a_to_b"),
            collect_year_map(~is_a_to_b).alias("b_to_a"),
        )
        .selectExpr(
            "stack(2, a, b, a_to_b, b_to_a, b, a, b_to_a, a_to_b) AS (i, j, there, back)"
        )
        .filter(F.size("there") > 0)
        .withColumn("calendar", all_years)
        .withColumn("t", F.explode("calendar"))
        .select(
            *("t", "i", "j"),
            lookup_value("there", year).alias("route_value"),
            lookup_value("back", year).alias("reverse_value"),
            F.coalesce(F.try_element_at("there", year)["products"], F.lit(0)).alias(
                "products"
            ),
            F.when(
                F.array_contains("calendar", year - 1), lookup_value("there", year - 1)
            ).alias("previous_value"),
        )
    )
