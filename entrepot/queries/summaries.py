"""Totals, rankings and the summary report for the trade flows table."""

from pyspark.sql import DataFrame, SparkSession

from entrepot.operators import summary
from entrepot.operators.enrichment import compute_enriched_totals, apply_lookup_fanout
from entrepot.queries.views import ENRICHED_FLOWS_SQL, FILLED_FLOWS_SQL
from entrepot.sinks.formats import write_report
from entrepot.sources.dataset import Dataset
from entrepot.storage.workspace import checkpoint_df, scratch_path

VALUE_BY_EXPORTER_SQL = f"""
WITH {ENRICHED_FLOWS_SQL}
SELECT exporter_name, sum(v) AS total_value
FROM enriched WHERE exporter_name IS NOT NULL GROUP BY ALL
"""


def value_by_exporter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trade value by exporter, excluding exporters with no name."""
    return summary.value_by_exporter(_totals(spark, data_dir, "i"))


VALUE_BY_PRODUCT_SQL = f"""
WITH {ENRICHED_FLOWS_SQL}
SELECT k, description, sum(v) AS total_value
FROM enriched WHERE description IS NOT NULL GROUP BY ALL
"""


def value_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trade value by product, excluding products with no description."""
    return summary.value_by_product(_totals(spark, data_dir, "k"))


TOP_EXPORTERS_SQL = f"""
SELECT row_number() OVER (ORDER BY round(total_value, 3) DESC, exporter_name)::INT AS pos, *
FROM ({VALUE_BY_EXPORTER_SQL}) QUALIFY pos <= 10
"""


def top_exporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten exporters by trade value."""
    return summary.top_exporters(_totals(spark, data_dir, "i"))


TOP_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY round(total_value, 3) DESC, k, description)::INT AS pos, *
FROM ({VALUE_BY_PRODUCT_SQL}) QUALIFY pos <= 10
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by trade value."""
    return summary.top_products(_totals(spark, data_dir, "k"))


VALUE_BY_YEAR_SQL = f"""
WITH {FILLED_FLOWS_SQL},
years AS (SELECT t, count(*) AS flow_rows, sum(v) AS year_value FROM filled GROUP BY t)
SELECT y.*, y.year_value / nullif(p.year_value, 0) AS growth_factor
FROM years y LEFT JOIN years p ON p.t = y.t - 1
"""


def value_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum world trade value by year and compute the year-over-year growth factor."""
    return summary.value_by_year(Dataset(spark, data_dir).flows)


SUMMARY_METRICS_SQL = f"""
WITH {FILLED_FLOWS_SQL}
SELECT coalesce(sum(v), 0) AS total_value,
       count(DISTINCT i) + count(DISTINCT j) AS unique_countries,
       (SELECT count(*) FROM (SELECT i FROM filled UNION SELECT j FROM filled))
           AS distinct_countries,
       count(DISTINCT k) AS unique_products
FROM filled
"""


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the total value and exact distinct counts of countries and products."""
    return summary.compute_summary_metrics(Dataset(spark, data_dir).flows)


# SQL fragment: must be appended to a WITH clause that defines the "enriched" CTE.
REPORT_OF_ENRICHED_SQL = """
leading_exporters AS (
    SELECT exporter_name AS country, sum(v) AS country_value,
           row_number() OVER (ORDER BY round(sum(v), 3) DESC, exporter_name) AS pos
    FROM enriched WHERE exporter_name IS NOT NULL GROUP BY exporter_name QUALIFY pos <= 10
),
leading_products AS (
    SELECT k AS product_code, description AS product_description, sum(v) AS product_value,
           row_number() OVER (ORDER BY round(sum(v), 3) DESC, k, description) AS pos
    FROM enriched WHERE description IS NOT NULL GROUP BY k, description QUALIFY pos <= 10
),
years AS (
    SELECT t AS year, sum(v) AS year_value, row_number() OVER (ORDER BY t) AS pos
    FROM enriched GROUP BY t
),
metrics AS (
    SELECT 1 AS pos, 'Total Trade Value' AS metric, coalesce(sum(v), 0) AS value FROM enriched
    UNION ALL SELECT 2, 'Unique Countries', count(DISTINCT i) + count(DISTINCT j) FROM enriched
    UNION ALL SELECT 3, 'Unique Products', count(DISTINCT k) FROM enriched
)
SELECT pos::INT AS pos, * EXCLUDE (pos)
FROM leading_exporters FULL JOIN leading_products USING (pos)
FULL JOIN years USING (pos) FULL JOIN metrics USING (pos)
"""

SUMMARY_REPORT_SQL = f"WITH {ENRICHED_FLOWS_SQL}, {REPORT_OF_ENRICHED_SQL}"


def summary_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the side-by-side report as CSV, and return it with its row positions."""
    dataset = Dataset(spark, data_dir)
    flows_df = apply_lookup_fanout(dataset.flows, dataset.countries, dataset.products)
    report_df = checkpoint_df(
        summary.Summary.of_codes(flows_df, dataset.countries, dataset.products).report()
    )
    write_report(report_df, output or f"{scratch_path(spark, 'summary')}.csv")
    return report_df


def _totals(spark: SparkSession, data_dir: str, group_key: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return compute_enriched_totals(
        dataset.flows, dataset.countries, dataset.products, group_key
    )
