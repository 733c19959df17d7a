"""Rankings of exporters worldwide, partners per country and suppliers per product.

Windows run over per-country aggregates, so window partition size is bounded by the country count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entrepot.functions.measures import total
from entrepot.operators.ranking import row_number_by_value, top_n_per_group
from entrepot.operators.selections import (
    unpivot_trade_directions,
    filter_cross_border,
    filter_positive_flows,
    filter_positive_product_flows,
    sum_value_by,
)


def rank_exporters(enriched_flows: DataFrame) -> DataFrame:
    """Return each named exporter's yearly value, rank, world share and previous-year rank.

    The world total includes exporters with a null name.
    """
    previous_year_window = (
        Window.partitionBy("exporter_name").orderBy("t").rangeBetween(-1, -1)
    )
    world_value = F.sum("total_value").over(Window.partitionBy("t"))
    return (
        enriched_flows.groupBy("t", "exporter_name")
        .agg(total("v").alias("total_value"))
        .withColumn("world_share", F.try_divide("total_value", world_value))
        .filter(F.col("exporter_name").isNotNull())
        .withColumn(
            "pos",
            row_number_by_value("total_value", ties=["exporter_name"], within=["t"]),
        )
        .withColumn("previous_pos", F.max("pos").over(previous_year_window))
        .select(
            "t", "exporter_name", "total_value", "pos", "world_share", "previous_pos"
        )
    )


def top_partners(flows: DataFrame, count: int = 5) -> DataFrame:
    """Return each country's top partners per year, ranked by exports plus imports."""
    country_total = F.sum("two_way").over(Window.partitionBy("t", "country"))
    partners = (
        unpivot_trade_directions(
            sum_value_by(
                filter_cross_border(filter_positive_flows(flows)), "t", "i", "j"
            )
        )
        .repartition("t", "country")
        .groupBy("t", "country", "partner")
        .agg(F.sum("exports").alias("exports"), F.sum("imports").alias("imports"))
        .withColumn("two_way", F.col("exports") + F.col("imports"))
        .withColumn("trade_share", F.col("two_way") / country_total)
    )
    ranked = top_n_per_group(
        partners, count, "two_way", ties=["partner"], within=["t", "country"]
    )
    return ranked.select(
        "t", "country", "pos", "partner", "exports", "imports", "trade_share"
    )


def top_suppliers(flows: DataFrame, count: int = 3) -> DataFrame:
    """Return each product's top exporters per year, with their world market share."""
    market_window = Window.partitionBy("t", "k")
    suppliers = sum_value_by(
        filter_positive_product_flows(flows), "t", "k", "i"
    ).select(
        *(
            "t",
            "k",
            row_number_by_value("value", ties=["i"], within=["t", "k"]).alias("pos"),
            "i",
        ),
        F.col("value").alias("export_value"),
        (F.col("value") / F.sum("value").over(market_window)).alias("market_share"),
        F.count("*").over(market_window).alias("suppliers"),
    )
    return suppliers.filter(F.col("pos") <= count)
