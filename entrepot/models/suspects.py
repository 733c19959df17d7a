"""Anomaly detection for flows that are likely to be misreported."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from entrepot.functions.measures import round_amount, is_positive, missing_to_zero
from entrepot.scaling.joins import join_null_safe
from entrepot.scaling.keyed import MaterializedTable
from entrepot.scaling.medians import binned_medians
from entrepot.scaling.partitions import repartition_by_keys
from entrepot.scaling.skew import (
    MIN_SLICE_ROWS,
    Probe,
    find_skewed_groups,
    with_group_positions,
)
from entrepot.schemas import FLOW_COLUMNS, FLOW_KEY, LINK_KEY
from entrepot.storage.workspace import materialize_to_parquet

# Log-scale metrics compared with the other flows of the same link.
SIGNALS = ("value", "quantity", "price")

# Weight of the variance pooled over all links, as an equivalent number of the link's own flows.
POOLED_WEIGHT = 4

# Variance floor, so that even a constant link can vary by about 10% without being anomalous.
MIN_VARIANCE = 0.01

PRICE_BIN_WIDTH = 0.05


def score_flows(
    flows: DataFrame,
    revisions: DataFrame | None = None,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add each flow's largest absolute z-score as ``score`` and the signal behind it as ``reason``.

    Value and quantity are compared with the other flows of the same link. The value per ton is
    also compared with the product median, so it can be scored on new links too. A flow with no
    baseline scores 0. If ``revisions`` is given, a ``revised`` column flags the flows whose key
    appears in it.
    """
    priced_df = _with_signals(flows, F.lit(0.0)).filter(F.col("price").isNotNull())
    median_prices = MaterializedTable(
        binned_medians(priced_df, ["k"], "price", PRICE_BIN_WIDTH).drop("group_rows")
    )
    tagged_df = flows.withColumn("_is_revision", F.lit(False))
    flag_cols = []
    if revisions is not None:
        revision_keys = (
            revisions.select(*FLOW_KEY)
            .distinct()
            .withColumn("_is_revision", F.lit(True))
        )
        tagged_df = tagged_df.unionByName(revision_keys, allowMissingColumns=True)
        flag_cols = ["revised"]

    # A link's rows are contiguous, so its repeated moments compress well.
    histories = materialize_to_parquet(
        _with_link_history(tagged_df, median_prices, min_slice_rows)
        .filter(~F.col("_is_revision"))
        .select(
            *flows.columns,
            *flag_cols,
            "median",
            *(f"{name}_moments" for name in SIGNALS),
        )
    )
    signals_df = _with_signals(histories, F.col("median"))
    pooled_variances = signals_df.agg(*map(_pooled_variance, SIGNALS)).first()
    z_scores = [
        missing_to_zero(_leave_one_out_z_score(name, pooled_variances[name])).alias(
            f"{name}_z"
        )
        for name in SIGNALS
    ]
    scored_df = signals_df.select(*flows.columns, *z_scores, *flag_cols)
    return scored_df.select(
        *scored_df.drop(*flag_cols).columns, *_score_and_reason(), *flag_cols
    )


def rank_suspect_flows(
    flows: DataFrame, revisions: DataFrame, min_slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Rank all flows within each year by descending anomaly score, adding the rank as ``pos``.

    Flows that are already ``revised`` rank last.
    """
    scored_df = score_flows(flows, revisions, min_slice_rows)
    sort_exprs = {
        "_urgency": -round_amount("score"),
        "_copy": F.monotonically_increasing_id(),
    }
    sortable_df = scored_df.withColumns(sort_exprs)
    probe = Probe.of(sortable_df)

    def repartition_narrow(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition without the derived columns to reduce shuffle size, then recompute them."""
        narrow_df = repartition_by_keys(
            df.drop("score", "reason", *sort_exprs), keys, probe.row_count
        )
        return narrow_df.select("*", *_score_and_reason()).withColumns(sort_exprs)

    sort_cols = ["revised", "_urgency", *FLOW_COLUMNS[1:], "_copy"]
    skewed_groups = find_skewed_groups(
        sortable_df, ["t"], sort_cols, probe, min_slice_rows
    )
    pos = (F.col("rows_before") + 1).alias("pos")
    return with_group_positions(
        sortable_df, ["t"], sort_cols, skewed_groups, gather=repartition_narrow
    ).select(pos, *scored_df.columns)


def _with_signals(flows: DataFrame, price_level: Column) -> DataFrame:
    """Add the signal columns. They are null for flows without a product, which have no link."""
    value, quantity = (
        F.when(is_positive(x) & F.col("k").isNotNull(), F.log(x)) for x in "vq"
    )
    price = value - quantity - price_level
    return flows.withColumns({"value": value, "quantity": quantity, "price": price})


def _with_link_history(
    df: DataFrame, median_prices: MaterializedTable, min_slice_rows: int
) -> DataFrame:
    """Add the product's ``median``, the link's moments, and whether the key has been ``revised``.

    There are nearly as many links as flows, so one shuffle of the narrow rows is much cheaper than
    aggregating per link and joining back. Only links too large for a task are aggregated and joined.
    """

    def add_signals(subset_df: DataFrame) -> DataFrame:
        return _with_signals(
            median_prices.join_to(subset_df, ["k"], "left"), F.col("median")
        )

    probe = Probe.of(df)
    skewed_groups = find_skewed_groups(
        df, LINK_KEY, probe=probe, min_slice_rows=min_slice_rows
    )
    non_skewed_df = (
        df
        if skewed_groups is None
        else join_null_safe(df, skewed_groups.table, LINK_KEY, "left_anti")
    )
    link_window = Window.partitionBy("k", "i", "j")
    key_window = Window.partitionBy("k", "i", "j", "t")
    histories = (
        add_signals(repartition_by_keys(non_skewed_df, LINK_KEY, probe.row_count))
        .withColumn("revised", F.max("_is_revision").over(key_window))
        .select("*", *(_moments(name, link_window) for name in SIGNALS))
    )
    if skewed_groups is None:
        return histories
    skewed_df = add_signals(
        join_null_safe(df, skewed_groups.table, LINK_KEY, "left_semi")
    )
    link_moments = MaterializedTable(
        skewed_df.groupBy(*LINK_KEY).agg(*map(_moments, SIGNALS))
    )
    revision_flags = MaterializedTable(
        skewed_df.groupBy(*FLOW_KEY).agg(F.max("_is_revision").alias("revised"))
    )
    return histories.unionByName(
        link_moments.join_to(revision_flags.join_to(skewed_df, FLOW_KEY), LINK_KEY)
    )


def _moments(signal: str, window: WindowSpec | None = None) -> Column:
    x = F.col(signal)
    aggregates = {"n": F.count(x), "sum": F.sum(x), "squares": F.sum(x * x)}
    fields = [
        (expr.over(window) if window else expr).alias(name)
        for name, expr in aggregates.items()
    ]
    return F.struct(*fields).alias(f"{signal}_moments")


def _pooled_variance(signal: str) -> Column:
    """Compute the pooled within-link variance.

    Each flow contributes its share of its link's sum of squared deviations and degrees of freedom.
    """
    x = F.col(signal)
    moments = F.col(f"{signal}_moments")
    sum_sq_dev = F.sum((x - F.try_divide(moments["sum"], moments["n"])) ** 2)
    degrees_of_freedom = F.sum(
        F.when(x.isNotNull(), F.try_divide(moments["n"] - 1, moments["n"]))
    )
    return F.coalesce(
        F.try_divide(sum_sq_dev, F.rint(degrees_of_freedom)), F.lit(1.0)
    ).alias(signal)


def _score_and_reason() -> tuple[Column, Column]:
    """Return the ``score`` and ``reason`` columns for a flow's largest absolute z-score."""
    max_z = F.greatest(
        *(
            F.struct(F.abs(f"{name}_z").alias("size"), F.lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    return max_z["size"].alias("score"), F.when(max_z["size"] > 0, max_z["name"]).alias(
        "reason"
    )


def _leave_one_out_z_score(signal: str, pooled_variance: float) -> Column:
    """Compute the z-score against the link's other flows, so an outlier cannot bias its baseline."""
    x = F.col(signal)
    moments = F.col(f"{signal}_moments")
    # Prices are centred on the product median, which counts as one extra observation at 0.
    n_others = (
        moments["n"] if signal == "price" else F.nullif(moments["n"] - 1, F.lit(0))
    )
    mean = F.try_divide(moments["sum"] - x, n_others)
    sum_sq_dev = moments["squares"] - x * x - n_others * mean * mean
    variance = (sum_sq_dev + POOLED_WEIGHT * pooled_variance) / (
        n_others - 1 + POOLED_WEIGHT
    )
    predictive_variance = F.greatest(variance, F.lit(MIN_VARIANCE)) * F.try_divide(
        n_others + 1, n_others
    )
    return (x - mean) / F.sqrt(predictive_variance)
