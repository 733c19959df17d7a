"""Unit price model (value per ton) and imputation of missing quantities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrepot.functions.codes import chapter_code
from entrepot.functions.measures import is_positive, nan_to_null, missing_to_zero
from entrepot.models.fitting import MAX_LOG, get_latest_year
from entrepot.operators.selections import filter_positive_flows
from entrepot.scaling.keyed import MaterializedTable
from entrepot.scaling.medians import binned_medians
from entrepot.schemas import FLOW_COLUMNS
from entrepot.storage.workspace import checkpoint_df

# Log-price bin width, which gives medians accurate to within 1%.
BIN_WIDTH = 0.02

# An effect estimated from this many rows is shrunk halfway towards zero.
SHRINKAGE_PRIOR_ROWS = 10


class PriceModel:
    """Model the log value per ton as a product baseline plus exporter and year effects.

    Every term is median-based, so the model is robust to quantities in the wrong unit. Unseen
    products fall back to the chapter baseline, then the global one. Flows after ``last_year`` are
    excluded from training and use that year's effect.
    """

    def __init__(self, flows: DataFrame, last_year: int):
        training_df = (
            filter_positive_flows(flows)
            .filter(is_positive("q") & (F.col("t") <= last_year))
            .withColumn("observed", F.log("v") - F.log("q"))
        )
        self._last_year = last_year
        self._products = MaterializedTable(
            binned_medians(training_df, ["k"], "observed", BIN_WIDTH)
        )
        product_medians = self._products.rows
        (global_median,) = product_medians.agg(
            F.percentile("median", 0.5, F.col("group_rows"))
        ).first()
        self._overall = F.lit(global_median).cast("double")
        offset = _shrink_effect(F.avg("median") - self._overall, F.sum("group_rows"))
        self._chapters = MaterializedTable(
            product_medians.groupBy(chapter_code()).agg(offset.alias("offset"))
        )

        residuals = self._with_level(training_df).selectExpr(
            "observed - level AS residual", "stack(2, i, NULL, NULL, t) AS (i, year)"
        )
        effects = checkpoint_df(
            binned_medians(residuals, ["i", "year"], "residual", BIN_WIDTH)
        )
        effect = _shrink_effect(F.col("median"), F.col("group_rows"))
        self._effects = {
            key: MaterializedTable(
                effects.dropna(subset=key).select(key, effect.alias(f"{key}_effect"))
            )
            for key in ("i", "year")
        }

    def with_log_price(self, flows: DataFrame) -> DataFrame:
        """Add the predicted ``log_price``, which is null only if the training set was empty."""
        priced_df = self._with_level(flows).withColumn(
            "year", F.least("t", F.lit(self._last_year))
        )
        for key, effects in self._effects.items():
            priced_df = effects.join_to(priced_df, [key], "left")
        log_price = (
            F.col("level")
            + missing_to_zero("i_effect")
            + missing_to_zero("year_effect")
        )
        return priced_df.select(*flows.columns, log_price.alias("log_price"))

    def _with_level(self, flows: DataFrame) -> DataFrame:
        joined_df = self._products.join_to(
            flows.select("*", chapter_code()), ["k"], "left"
        )
        joined_df = self._chapters.join_to(joined_df, ["chapter"], "left")
        # Flows with a null product code mix many products, so they use the global median.
        product_level = F.coalesce("median", self._overall + missing_to_zero("offset"))
        level = F.when(F.col("k").isNotNull(), product_level).otherwise(self._overall)
        return joined_df.select(*flows.columns, level.alias("level"))


def impute_quantities(flows: DataFrame) -> DataFrame:
    """Estimate ``q`` for positive flows that lack a quantity or fall in the latest year.

    The latest year is held out of training, so its known quantities can be used for evaluation.
    """
    test_year = get_latest_year(flows)
    target_df = filter_positive_flows(flows).withColumn("q", nan_to_null("q"))
    target_df = target_df.filter(F.col("q").isNull() | (F.col("t") == test_year))
    log_q = F.log("v") - F.col("log_price")
    clipped_log_q = F.when(F.abs(log_q) > MAX_LOG, F.signum(log_q) * MAX_LOG).otherwise(
        log_q
    )
    priced_df = PriceModel(flows, last_year=test_year - 1).with_log_price(target_df)
    return priced_df.select(*FLOW_COLUMNS, F.exp(clipped_log_q).alias("estimated_q"))


def _shrink_effect(effect: Column, row_count: Column) -> Column:
    return effect * row_count / (row_count + SHRINKAGE_PRIOR_ROWS)
