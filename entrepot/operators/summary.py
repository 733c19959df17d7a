"""Totals, rankings and summary metrics, and the report that combines them."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from entrepot.functions.measures import total
from entrepot.operators.enrichment import (
    Lookup,
    build_exporter_lookup,
    build_product_lookup,
)
from entrepot.operators.ranking import add_position, top_n
from entrepot.storage.workspace import checkpoint_df

RANKING_LENGTH = 10

REPORT_SCHEMA = (
    StructType()
    .add("country", "string")
    .add("country_value", "double")
    .add("product_code", "string")
    .add("product_description", "string")
    .add("product_value", "double")
    .add("year", "long")
    .add("year_value", "double")
    .add("metric", "string")
    .add("value", "double")
)

# Summary metrics and their labels, in report order.
METRIC_LABELS = {
    "total_value": "Total Trade Value",
    "unique_countries": "Unique Countries",
    "unique_products": "Unique Products",
}


def value_by_exporter(enriched_df: DataFrame) -> DataFrame:
    """Sum value by exporter name, merging codes that share a name and excluding null names."""
    return _sum_value_by(enriched_df, "exporter_name")


def value_by_product(enriched_df: DataFrame) -> DataFrame:
    """Sum value by product code and description, excluding products without a description."""
    return _sum_value_by(enriched_df, "k", "description")


def top_exporters(enriched_df: DataFrame, count: int = RANKING_LENGTH) -> DataFrame:
    """Return the top named exporters by value, breaking ties by ascending name."""
    return top_n(
        value_by_exporter(enriched_df), count, "total_value", ties=["exporter_name"]
    )


def top_products(enriched_df: DataFrame, count: int = RANKING_LENGTH) -> DataFrame:
    """Return the top products with a description by value, breaking ties by ascending code."""
    return top_n(
        value_by_product(enriched_df), count, "total_value", ties=["k", "description"]
    )


def value_by_year(flows: DataFrame) -> DataFrame:
    """Return the row count, total value and year-over-year growth factor per year.

    The growth factor is null if the previous calendar year is missing or totals zero.
    """
    yearly_totals = flows.groupBy("t").agg(
        F.count("*").alias("flow_rows"), total("v").alias("year_value")
    )
    stack_expr = (
        "stack(2, t, flow_rows, year_value, NULL, t + 1, NULL, NULL, year_value)"
    )
    return (
        yearly_totals.selectExpr(
            f"{stack_expr} AS (t, flow_rows, year_value, previous_value)"
        )
        .groupBy("t")
        .agg(
            F.max("flow_rows").alias("flow_rows"),
            F.max("year_value").alias("year_value"),
            F.try_divide(F.max("year_value"), F.max("previous_value")).alias(
                "growth_factor"
            ),
        )
        .filter(F.col("flow_rows").isNotNull())
    )


def compute_summary_metrics(flows: DataFrame) -> DataFrame:
    """Return one row with the total value and exact distinct counts of countries and products.

    ``unique_countries`` is exporters plus importers, so a country in both roles counts twice.
    ``distinct_countries`` counts it once.
    """
    by_code = flows.groupingSets([["i"], ["j"], ["k"]], "i", "j", "k").agg(
        total("v").alias("v")
    )
    return _aggregate_metrics(
        by_code.withColumn("v", F.when(F.col("i").isNotNull(), F.col("v")))
    )


class Summary:
    """Summary statistics for enriched flows, computed in a single scan.

    The scan aggregates the flows into three small grouping sets: by exporter, by product, and by
    year and importer. All other results are derived from these totals.
    """

    def __init__(
        self, totals: DataFrame, by_exporter: DataFrame, by_product: DataFrame
    ):
        self._totals = totals
        self._by_exporter = by_exporter
        self._by_product = by_product

    @classmethod
    def of_codes(
        cls, df: DataFrame, countries: DataFrame, products: DataFrame
    ) -> "Summary":
        """Summarise flows fanned out to one row per lookup match, reading only codes and values."""
        totals = _totals(df, ["i"], ["k"])
        lookups = build_exporter_lookup(countries), build_product_lookup(products)
        return cls(
            totals,
            *(_split_totals_across_matches(totals, lookup) for lookup in lookups),
        )

    @classmethod
    def of_named_rows(cls, enriched_df: DataFrame) -> "Summary":
        """Summarise any enriched rows, including samples that omit some of a flow's matches."""
        totals = _totals(enriched_df, ["i", "exporter_name"], ["k", "description"])
        return cls(totals, totals, totals)

    def row_count(self) -> int:
        """Return the number of input rows."""
        return self._totals.filter("by_year").agg(F.sum("rows")).first()[0] or 0

    def report(self) -> DataFrame:
        """Return top exporters, top products, yearly totals and summary metrics side by side.

        The four sections are aligned only by ``pos``; shorter ones are padded with nulls.
        """
        totals = self._totals
        yearly_totals = totals.filter("by_year").groupBy("t").agg(total("v"))
        metrics = _aggregate_metrics(
            totals.withColumn("v", F.when(F.col("by_year"), F.col("v")))
        )
        metric_structs = [
            F.struct(
                F.lit(pos), F.lit(label), F.col(name).cast("double").alias("value")
            )
            for pos, (name, label) in enumerate(METRIC_LABELS.items(), 1)
        ]
        sections = [
            top_exporters(self._by_exporter).toDF("pos", "country", "country_value"),
            top_products(self._by_product).toDF(
                "pos", "product_code", "product_description", "product_value"
            ),
            add_position(yearly_totals.toDF("year", "year_value"), "year"),
            metrics.select(F.inline(F.array(metric_structs))).toDF(
                "pos", "metric", "value"
            ),
        ]
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), sections
        )
        return combined.groupBy("pos").agg(
            *(F.max(name).alias(name) for name in REPORT_SCHEMA.names)
        )


def _totals(
    df: DataFrame, exporter_cols: list[str], product_cols: list[str]
) -> DataFrame:
    return checkpoint_df(
        df.groupingSets(
            [exporter_cols, product_cols, ["t", "j"]],
            *exporter_cols,
            *product_cols,
            "t",
            "j",
        ).agg(
            total("v").alias("v"),
            F.count("*").alias("rows"),
            (F.grouping("t") == 0).alias("by_year"),
        )
    )


def _split_totals_across_matches(totals: DataFrame, lookup: Lookup) -> DataFrame:
    """Split each code's total evenly across its lookup matches to account for join fan-out."""
    match_count = F.count("*").over(Window.partitionBy(lookup.flow_key))
    code_totals = totals.select(lookup.flow_key, "v").dropna(subset=lookup.flow_key)
    return lookup.attach(code_totals).withColumn("v", F.col("v") / match_count)


def _sum_value_by(enriched_df: DataFrame, *keys: str) -> DataFrame:
    return (
        enriched_df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(total("v").alias("total_value"))
    )


def _aggregate_metrics(code_totals: DataFrame) -> DataFrame:
    """Compute summary metrics from rows that each contain one of i, j or k and a partial total."""
    return (
        code_totals.groupBy(F.coalesce("i", "j").alias("country"), "k")
        .agg(total("v").alias("v"), F.max("i").alias("i"), F.max("j").alias("j"))
        .agg(
            total("v").alias("total_value"),
            (F.count("i") + F.count("j")).alias("unique_countries"),
            F.count("country").alias("distinct_countries"),
            F.count("k").alias("unique_products"),
        )
    )
