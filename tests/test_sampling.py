"""Tests for exact stratified sampling, with and without skewed strata."""

import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from entrepot.operators.cleaning import fill_missing_measures
from entrepot.operators.enrichment import enrich, sample_enriched
from entrepot.operators.sampling import (
    DUPLICATES_PER_CHUNK,
    StratifiedSampler,
    estimate_yearly_totals,
    stratified_sample,
    weighted_sample,
)
from entrepot.queries import samples
from entrepot.sources.dataset import Dataset
from entrepot.storage.workspace import materialize_to_parquet
from tests.costs import collect_plan_metrics
from tests.support import assert_same_rows, create_flows_df


def row_counts(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def stratum_sizes(rows: Counter) -> Counter:
    return Counter(row[:3] for row in rows.elements())


def assert_exact_sample(sample: Counter, population: Counter, fraction: float) -> None:
    assert sample <= population
    quotas = {
        key: round(size * fraction) for key, size in stratum_sizes(population).items()
    }
    assert stratum_sizes(sample) == Counter(quotas)


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_sample_meets_every_stratum_quota(spark, request, data):
    data_dir = request.getfixturevalue(data)
    population = row_counts(samples.stratified_sample(spark, data_dir, fraction=None))
    assert_exact_sample(
        row_counts(samples.stratified_sample(spark, data_dir)), population, 0.25
    )


@pytest.mark.parametrize("fraction", [0, 0.01, 0.5, 1])
def test_quotas_round_half_to_even(spark, fraction):
    sizes = [1, 3, 5, 50, 51, 149, 150, 250, 251]
    rows = [(2020, 1, size, str(n), 1.0, None) for size in sizes for n in range(size)]
    flows = create_flows_df(spark, rows)
    assert_exact_sample(
        row_counts(stratified_sample(flows, fraction)), row_counts(flows), fraction
    )


@pytest.mark.parametrize("fraction", [-0.1, 1.1, float("nan")])
def test_invalid_fraction_is_rejected(fraction):
    with pytest.raises(ValueError, match="between 0 and 1"):
        StratifiedSampler(fraction)


def test_sample_is_deterministic_for_given_seed(spark, awkward_dir):
    flows = fill_missing_measures(Dataset(spark, awkward_dir).flows)
    sample = row_counts(StratifiedSampler(0.4).draw(flows))
    assert (
        row_counts(StratifiedSampler(0.4).draw(flows.orderBy(F.rand()).repartition(7)))
        == sample
    )
    assert row_counts(StratifiedSampler(0.4, min_slice_rows=1).draw(flows)) == sample
    assert row_counts(StratifiedSampler(0.4, seed=7).draw(flows)) != sample


def test_slicing_skewed_stratum_with_duplicate_and_distinct_rows_preserves_sample(
    spark,
):
    num_duplicates = 2 * DUPLICATES_PER_CHUNK + 5
    flows = spark.range(num_duplicates + 30_000).selectExpr(
        "0L AS t",
        "0L AS i",
        f"if(id < {num_duplicates + 20_000}, 0, id % 9) AS j",
        f"greatest(id, {num_duplicates}) AS v",
    )
    sliced = StratifiedSampler(0.1, min_slice_rows=1000).draw(flows)
    unsliced = StratifiedSampler(0.1, min_slice_rows=10**9).draw(flows)
    assert row_counts(sliced) == row_counts(unsliced)


def test_duplicate_rows_are_sampled_uniformly(spark):
    num_strata = 6000
    flows = spark.range(num_strata).selectExpr(
        "id AS t", "0 AS i", "0 AS j", "explode(array('a', 'a', 'b', 'c')) AS k"
    )
    draws = (
        stratified_sample(flows, 0.5)
        .groupBy("t")
        .agg(F.sort_array(F.collect_list("k")))
    )
    counts = Counter("".join(pair) for _, pair in draws.collect())
    expected = {"aa": 1 / 6, "ab": 2 / 6, "ac": 2 / 6, "bc": 1 / 6}
    assert {pair: n / num_strata for pair, n in counts.items()} == pytest.approx(
        expected, abs=0.025
    )


def test_enriched_sample_accounts_for_lookup_fanout(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    flows = fill_missing_measures(dataset.flows)
    enriched = enrich(flows, dataset.countries, dataset.products)
    sample = sample_enriched(
        flows, dataset.countries, dataset.products, StratifiedSampler(0.3)
    )
    assert sample.columns == enriched.columns
    assert_exact_sample(row_counts(sample), row_counts(enriched), 0.3)
    full_sample = sample_enriched(
        flows, dataset.countries, dataset.products, StratifiedSampler(1)
    )
    assert_same_rows(full_sample, enriched)


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_weighted_estimates_are_within_six_standard_errors(spark, request, data):
    data_dir = request.getfixturevalue(data)
    strata_by_year = defaultdict(lambda: defaultdict(list))
    for flow in fill_missing_measures(Dataset(spark, data_dir).flows).collect():
        strata_by_year[flow.t][flow.i, flow.j].append(flow.v)
    estimates = samples.estimate_totals_from_sample(spark, data_dir).collect()
    assert sorted(row.t for row in estimates) == sorted(strata_by_year)
    for row in estimates:
        strata = [
            (v, len(v), max(1, round(len(v) / 4)))
            for v in strata_by_year[row.t].values()
        ]
        variance = sum(
            n * (n - m) / m * statistics.variance(v) for v, n, m in strata if n > 1
        )
        assert row.sample_rows == sum(m for _, _, m in strata)
        assert row.flow_rows == sum(n for _, n, _ in strata)
        true_value = sum(sum(values) for values, _, _ in strata)
        assert abs(row.estimated_value - true_value) <= 6 * variance**0.5 + 1e-6


def test_large_sample_bounds_partition_size_regardless_of_shuffle_config(
    spark, settings
):
    settings("spark.sql.shuffle.partitions", "1")
    flows = spark.range(500_000).selectExpr(
        "0L AS t", "0L AS i", "id % 1000 AS j", "id AS v"
    )
    by_partition = (
        stratified_sample(materialize_to_parquet(flows), 0.25)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in by_partition.collect()]
    assert sum(partition_sizes) == 125_000
    assert max(partition_sizes) <= 100_000


@pytest.mark.parametrize("strata", [1, 1000], ids=["hot", "ordinary"])
def test_large_weighted_sample_bounds_partition_size(spark, settings, strata):
    settings("spark.sql.shuffle.partitions", "2")
    settings("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    flows = spark.range(500_000).selectExpr(
        "0L AS t", "0L AS i", f"id % {strata} AS j", "id AS v"
    )
    sample = weighted_sample(materialize_to_parquet(flows), 0.5)
    by_partition = sample.groupBy(F.spark_partition_id()).sum("weight")
    partition_weights = [weight for _, weight in by_partition.collect()]
    assert sum(partition_weights) == 500_000
    assert max(partition_weights) <= 400_000


def test_counting_duplicates_in_skewed_stratum_bounds_partition_size(spark, settings):
    settings("spark.sql.shuffle.partitions", "1")
    flows = spark.range(0, 500_000, 1, 1).selectExpr(
        "0L AS t", "0L AS i", "0L AS j", "id / 2 AS v"
    )
    sample = weighted_sample(flows, 0.001)
    partition_counts = collect_plan_metrics(sample, "Exchange", "numPartitions")
    record_counts = collect_plan_metrics(sample, "Exchange", "shuffleRecordsWritten")
    assert (
        max(rows / n for rows, n in zip(record_counts, partition_counts, strict=True))
        <= 400_000
    )
    assert [row.weight for row in sample.collect()] == [1000] * 500


def test_frequent_duplicates_are_aggregated_before_shuffle(spark):
    duplicate_expr = "element_at(array(0D, -0D, double('NaN'), NULL), int(id % 4) + 1)"
    flows = spark.range(100_000).selectExpr(
        "0L AS t",
        "0L AS i",
        "0L AS j",
        f"if(id < 500, id % 200, {duplicate_expr}) AS `v.usd`",
    )
    sliced = StratifiedSampler(0.01, min_slice_rows=1000).draw(flows)
    assert (
        sum(collect_plan_metrics(sliced, "Exchange", "shuffleRecordsWritten")) < 10_000
    )
    assert_same_rows(sliced, StratifiedSampler(0.01, min_slice_rows=10**9).draw(flows))


def test_estimates_do_not_shuffle_per_stratum_totals(spark):
    flows = spark.range(6000).selectExpr(
        "0L AS t",
        "0L AS i",
        "id AS j",
        "explode(array_repeat(2D, int(id % 30) + 1)) AS v",
    )
    estimates = estimate_yearly_totals(
        materialize_to_parquet(weighted_sample(flows, 0.25))
    )
    assert (
        sum(collect_plan_metrics(estimates, "Exchange", "shuffleRecordsWritten")) < 1000
    )
    sample_size = 200 * sum(max(1, round(size / 4)) for size in range(1, 31))
    assert_same_rows(estimates, [(0, sample_size, 93_000, 186_000.0)])
