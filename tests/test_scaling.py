"""Tests that the skew and broadcast helpers match their unoptimised equivalents."""

import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from entrepot.analytics.similarity import export_similarity, compute_product_proximity
from entrepot.operators.enrichment import Lookup
from entrepot.operators.revisions import build_revision_history
from entrepot.queries import indicators, updates
from entrepot.scaling.keyed import MaterializedTable, salted
from entrepot.scaling.medians import binned_medians, exact_medians
from entrepot.scaling.skew import (
    SLICES_PER_PARTITION,
    find_skewed_groups,
    with_group_positions,
)
from entrepot.session import shuffle_partitions
from entrepot.sources.dataset import Dataset
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have a null key."""
    return spark.range(9000).selectExpr(
        "if(id % 3 = 0, NULL, id % 500) AS key",
        "xxhash64(id) AS place",
        "id % 4 + 1 AS weight",
    )


def test_skew_detection_finds_only_the_skewed_group(spark, skewed):
    skewed_groups = find_skewed_groups(skewed, ["key"], ["place"], min_slice_rows=1)
    assert [row.key for row in skewed_groups.table.collect()] == [None]
    assert (
        4
        <= skewed_groups.most_slices
        <= SLICES_PER_PARTITION * shuffle_partitions(spark)
    )
    assert find_skewed_groups(skewed.dropna(), ["key"], min_slice_rows=1) is None


@pytest.mark.parametrize("keys", [["key"], []], ids=["groups", "whole"])
def test_slicing_preserves_group_positions(skewed, keys):
    skewed_groups = find_skewed_groups(skewed, keys, ["place"], min_slice_rows=1)
    assert_same_rows(
        with_group_positions(skewed, keys, ["place"], skewed_groups, F.col("weight")),
        with_group_positions(skewed, keys, ["place"], None, F.col("weight")),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_above_broadcast_threshold_matches_broadcast_join(spark, skewed, how):
    lookup = spark.range(250).selectExpr("nullif(id, 7) AS key", "-id AS fact")
    assert_same_rows(
        MaterializedTable(lookup, max_broadcast_bytes=0).join_to(skewed, ["key"], how),
        MaterializedTable(lookup).join_to(skewed, ["key"], how),
    )


def test_salting_distributes_skewed_key_and_preserves_matches(spark):
    flows = spark.range(900_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 999) AS k"
    )
    products = spark.range(1000).selectExpr("id % 500 AS code", "id AS description")
    salted_flows, _ = salted(flows, ["k"], products, ["code"])
    assert (
        salted_flows.groupBy("k", "_salt").count().agg(F.max("count")).first()[0]
        <= 450_000 / 2
    )

    def count_matches(max_broadcast_bytes):
        joined = Lookup(products, "code", "k", max_broadcast_bytes).attach(flows)
        return joined.groupBy(joined.columns).count()

    assert_same_rows(
        count_matches(max_broadcast_bytes=0), count_matches(max_broadcast_bytes=1 << 20)
    )


def test_revision_history_handles_skewed_key(spark, awkward_dir):
    history = build_revision_history(
        Dataset(spark, awkward_dir).revisions, min_slice_rows=1
    )
    assert_matches_sql(history, updates.REVISION_HISTORY_SQL, awkward_dir)


def test_medians_handle_clustered_tied_and_extreme_values(spark):
    df = spark.range(6001).selectExpr(
        "id % 4 AS key",
        """CASE id % 4 WHEN 0 THEN 1 + id * 1e-9 WHEN 1 THEN 5
           WHEN 2 THEN if(id < 3000, 1e-200, 1e200) ELSE exp(id % 37) END AS x""",
    )
    groups = defaultdict(list)
    for key, x in df.collect():
        groups[key].append(x)
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(
        exact_medians(df, ["key"], "x", min_slice_rows=1), expected, tolerance=0
    )
    assert_same_rows(
        binned_medians(df, ["key"], "x", width=0.01), expected, tolerance=0.005
    )


def test_tiling_preserves_similarity_scores(spark, small_dir):
    flows = Dataset(spark, small_dir).flows
    similarity = export_similarity(
        flows, exporters_per_block=50, products_per_slice=600
    )
    assert_matches_sql(similarity, indicators.EXPORT_SIMILARITY_SQL, small_dir)
    proximity = compute_product_proximity(flows, headings_per_block=90)
    assert_matches_sql(proximity, indicators.PRODUCT_PROXIMITY_SQL, small_dir)


def test_tiling_handles_empty_blocks(spark, awkward_dir):
    flows = Dataset(spark, awkward_dir).flows
    similarity = export_similarity(flows, exporters_per_block=1)
    assert_matches_sql(similarity, indicators.EXPORT_SIMILARITY_SQL, awkward_dir)
    proximity = compute_product_proximity(flows, headings_per_block=1)
    assert_matches_sql(proximity, indicators.PRODUCT_PROXIMITY_SQL, awkward_dir)
