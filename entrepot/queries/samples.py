"""Sampling and sketch queries over the trade flows table."""

from pyspark.sql import DataFrame, SparkSession

from entrepot.operators import sampling, sketches
from entrepot.operators.cleaning import fill_missing_measures
from entrepot.queries.stored import write_and_read_back
from entrepot.queries.views import FILLED_FLOWS_SQL, TRADED_FLOWS_SQL
from entrepot.sources.dataset import Dataset


def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float | None = 0.25,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Draw an exact-size, reproducible sample stratified by year, exporter and importer.

    Returns all rows if ``fraction`` is None.
    """
    flows_df = fill_missing_measures(Dataset(spark, data_dir).flows)
    return sampling.stratified_sample(flows_df, fraction, seed)


def estimate_totals_from_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 0.25,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Write a weighted sample that covers every stratum, and estimate yearly totals from it."""
    flows_df = fill_missing_measures(Dataset(spark, data_dir).flows)
    sample_df = write_and_read_back(
        sampling.weighted_sample(flows_df, fraction, seed), output, "weighted-sample"
    )
    return sampling.estimate_yearly_totals(sample_df)


SAMPLE_COVERAGE_SQL = f"""
WITH {FILLED_FLOWS_SQL},
strata AS (
    SELECT t, count(*) AS n, sum(v) AS v, unnest([1, 10, 25]) AS sample_percent
    FROM filled GROUP BY t, i, j
),
quotas AS (SELECT *, round_even(n * (sample_percent::DOUBLE / 100), 0) AS quota FROM strata)
SELECT t, sample_percent, count(*) AS strata, sum(n)::BIGINT AS flow_rows,
       sum(quota)::BIGINT AS sample_rows, count(*) FILTER (quota = 0) AS lost_strata,
       coalesce(sum(v) FILTER (quota = 0), 0) AS lost_value
FROM quotas GROUP BY t, sample_percent
"""


def sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly sample sizes and dropped strata for 1%, 10% and 25% samples."""
    return sampling.compute_sample_coverage(Dataset(spark, data_dir).flows)


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write yearly sketches and use them to estimate distinct product, route and link counts."""
    sketches_df = sketches.build_yearly_sketches(Dataset(spark, data_dir).flows)
    return sketches.estimate_distinct_counts(
        write_and_read_back(sketches_df, output, "sketches")
    )


def approx_unit_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of unit value (value per ton) for each product."""
    return sketches.estimate_unit_value_quantiles(Dataset(spark, data_dir).flows)


HEAVY_EXPORTS_SQL = f"""
WITH {TRADED_FLOWS_SQL}
SELECT i, k, sum(v) AS estimated_value, sum(sum(v)) OVER () AS world_value
FROM traded GROUP BY i, k QUALIFY round(estimated_value / world_value, 12) >= 0.001
"""


def approx_heavy_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: exporter-product pairs with at least 0.1% of world trade."""
    return sketches.find_export_heavy_hitters(Dataset(spark, data_dir).flows)
