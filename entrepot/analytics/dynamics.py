"""Year-over-year trade dynamics. A link is an (exporter, importer, product) combination."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entrepot.functions.measures import is_positive, total
from entrepot.operators.selections import (
    filter_positive_product_flows,
    sum_value_by,
    sum_with_previous_year,
)
from entrepot.schemas import LINK_KEY


def trade_margins(flows: DataFrame) -> DataFrame:
    """Aggregate new, lost and continuing links per exporter across consecutive years with trade."""
    is_new = F.col("previous_value").isNull()
    is_lost = F.col("value").isNull()
    is_continuing = ~is_new & ~is_lost
    margins = (
        sum_with_previous_year(filter_positive_product_flows(flows), *LINK_KEY)
        .groupBy("t", "i")
        .agg(
            F.count_if(is_new).alias("new_links"),
            total("value", where=is_new).alias("new_value"),
            F.count_if(is_lost).alias("lost_links"),
            total("previous_value", where=is_lost).alias("lost_value"),
            F.count_if(is_continuing).alias("kept_links"),
            total("previous_value", where=is_continuing).alias("kept_value_before"),
            total("value", where=is_continuing).alias("kept_value_after"),
        )
    )
    year_window = Window.partitionBy("t")
    continuing_links = F.col("kept_links")
    current_links = F.sum(continuing_links + F.col("new_links")).over(year_window)
    previous_links = F.sum(continuing_links + F.col("lost_links")).over(year_window)
    flagged_margins = margins.withColumn(
        "comparable", (current_links > 0) & (previous_links > 0)
    )
    return flagged_margins.filter("comparable").drop("comparable")


def trade_spells(flows: DataFrame) -> DataFrame:
    """Return each link's trade spells (runs of consecutive active years).

    ``open_start`` and ``open_end`` flag censored spells: they include the first or last year of
    the data, so their true length is unknown.
    """
    year_range = flows.agg(
        F.struct(F.min("t").alias("first"), F.max("t").alias("last"))
    ).scalar()
    # Gaps and islands: year minus row number is constant across consecutive years.
    spell_id = F.col("t") - F.row_number().over(
        Window.partitionBy(*LINK_KEY).orderBy("t")
    )
    return (
        sum_value_by(filter_positive_product_flows(flows), *LINK_KEY, "t")
        .withColumn("run", spell_id)
        .groupBy(*LINK_KEY, "run")
        .agg(
            F.min("t").alias("first_year"),
            F.max("t").alias("last_year"),
            F.sum("value").alias("total_value"),
        )
        .withColumn("open_start", F.col("first_year") == year_range["first"])
        .withColumn("open_end", F.col("last_year") == year_range["last"])
        .drop("run")
    )


def export_price_index(flows: DataFrame) -> DataFrame:
    """Compute Laspeyres, Paasche and Fisher price indices and the implied volume index.

    Each index compares an exporter's year with the previous one, over products priced in both.
    """
    lag_window = Window.partitionBy("i", "k").orderBy("t")
    v = F.col("v")
    q = F.col("q")
    old_v = F.col("old_v")
    old_q = F.col("old_q")
    laspeyres = F.sum(v / q * old_q) / F.sum(old_v)
    paasche = F.sum(v) / F.sum(old_v / old_q * q)
    fisher = F.sqrt(laspeyres * paasche)
    return (
        filter_positive_product_flows(flows)
        .filter(is_positive("q"))
        .groupBy("i", "k", "t")
        .agg(F.sum(v).alias("v"), F.sum(q).alias("q"))
        .withColumns(
            {f"old_{name}": F.lag(name).over(lag_window) for name in ("t", "v", "q")}
        )
        .filter(F.col("old_t") == F.col("t") - 1)
        .groupBy("t", "i")
        .agg(
            F.count("*").alias("matched_products"),
            laspeyres.alias("laspeyres"),
            paasche.alias("paasche"),
            fisher.alias("price_index"),
            (F.sum(v) / F.sum(old_v) / fisher).alias("volume_index"),
        )
    )


def export_growth_sources(flows: DataFrame) -> DataFrame:
    """Decompose each exporter's year-over-year growth using constant-market-share analysis.

    ``world_effect`` is the change expected at the world growth rate, and ``mix_effect`` is the
    additional gain from selling faster-growing products. ``share_effect`` is the residual: market
    share won or lost within products. The three effects sum to the total change.
    """
    product_window = Window.partitionBy("t", "k")
    value = F.col("value")
    previous = F.col("previous_value")
    product_growth = F.try_divide(
        F.sum(value).over(product_window), F.sum(previous).over(product_window)
    )
    year_window = Window.partitionBy("t")
    world_growth = F.try_divide(
        F.sum(value).over(year_window), F.sum(previous).over(year_window)
    )
    value_at_world_growth = previous * F.col("world_growth")
    return (
        sum_with_previous_year(filter_positive_product_flows(flows), "i", "k")
        .fillna(0)
        .withColumn("like_products", previous * product_growth)
        .groupBy("t", "i")
        .agg(
            *(
                total(name).alias(name)
                for name in ("previous_value", "value", "like_products")
            )
        )
        .withColumn("world_growth", world_growth)
        .filter(F.col("world_growth") > 0)
        .select(
            *("t", "i", previous, value.alias("total_value")),
            (value_at_world_growth - previous).alias("world_effect"),
            (F.col("like_products") - value_at_world_growth).alias("mix_effect"),
            (value - F.col("like_products")).alias("share_effect"),
        )
    )
