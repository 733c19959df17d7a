"""Down-market and up-market exports (Fontagné, Gaulier and Zignago, 2008)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.functions.measures import is_positive, total
from entrepot.operators.selections import filter_positive_product_flows
from entrepot.scaling.keyed import MaterializedTable
from entrepot.schemas import FLOW_KEY
from entrepot.storage.workspace import checkpoint_df

# Higher values shrink a flow's middle-range share faster as it deviates from the world price.
SMOOTHING_EXPONENT = 4
VALUE_DECIMALS = 6


def compute_export_price_ranges(flows: DataFrame) -> DataFrame:
    """Split each exporter's yearly value into low, middle and high price ranges.

    A product's world price is the value-weighted geometric mean of its flows' unit prices. A flow's
    middle share is the ratio of the smaller to the larger of its price and the world price, raised
    to ``SMOOTHING_EXPONENT``. The remainder goes to the low range if the flow is priced below the
    world price, and to the high range otherwise. Flows without a positive quantity are excluded.
    """
    priced_flows = checkpoint_df(
        filter_positive_product_flows(flows)
        .filter(is_positive("q"))
        .groupBy(*FLOW_KEY)
        .agg(
            F.sum("v").alias("value"), F.log(F.sum("v") / F.sum("q")).alias("log_price")
        )
        .drop("j")
    )
    value = F.col("value")
    log_price_ratio = F.col("log_price") - F.col("log_world_price")
    log_world_price = (F.sum(value * F.col("log_price")) / F.sum(value)).alias(
        "log_world_price"
    )
    middle_value = value * F.exp(-SMOOTHING_EXPONENT * F.abs(log_price_ratio))
    range_totals = {
        "low_value": total(value - middle_value, where=log_price_ratio < 0),
        "middle_value": total(middle_value),
        "high_value": total(value - middle_value, where=log_price_ratio >= 0),
    }
    return (
        MaterializedTable(priced_flows.groupBy("t", "k").agg(log_world_price))
        .join_to(priced_flows, ["t", "k"])
        .groupBy("t", "i")
        .agg(
            F.sum(value).alias("total_value"),
            *(
                F.round(expr, VALUE_DECIMALS).alias(name)
                for name, expr in range_totals.items()
            ),
        )
    )
