"""Test physical plan properties that affect performance at scale but do not change results."""

import re
from dataclasses import replace

import pytest

from entrepot.operators.enrichment import (
    enrich,
    build_exporter_lookup,
    build_product_lookup,
)
from entrepot.operators.quality import compute_lookup_fanout
from entrepot.queries import indicators, models, samples, summaries
from entrepot.scaling.keyed import MaterializedTable
from entrepot.scaling.skew import find_skewed_groups, with_group_positions
from entrepot.sources.dataset import Dataset
from entrepot.sources.lookup_files import read_products
from entrepot.sources.pieces import CHUNK_BYTES


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"\bExchange ", plan_text))


def test_small_lookups_are_broadcast_with_auto_broadcast_disabled(
    spark, small_dir, plan, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    dataset = Dataset(spark, small_dir)
    plan_text = plan(enrich(dataset.flows, dataset.countries, dataset.products))
    assert (plan_text.count("BroadcastHashJoin"), count_shuffles(plan_text)) == (3, 0)


def test_top_n_avoids_global_sort(spark, small_dir, plan):
    plan_text = plan(summaries.top_products(spark, small_dir))
    assert "TakeOrderedAndProject" in plan_text
    assert count_shuffles(plan_text) == 1


@pytest.mark.parametrize(
    "query",
    [summaries.top_products, summaries.top_exporters, indicators.exporter_league_table],
)
def test_flows_are_aggregated_before_lookup_joins(spark, small_dir, plan, query):
    grouping_keys = re.findall(
        r"HashAggregate\(keys=\[(.*?)\]", plan(query(spark, small_dir))
    )[-1]
    assert set(re.findall(r"(\w+)#", grouping_keys)) <= {"t", "i", "k"}


def test_materialized_table_broadcast_depends_on_bytes_not_row_count(
    spark, plan, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")

    def is_broadcast(column_expr: str) -> bool:
        table = MaterializedTable(
            spark.range(10).selectExpr("id", column_expr), max_broadcast_bytes=5000
        )
        return "Broadcast" in plan(table.join_to(spark.range(10), ["id"]))

    assert is_broadcast("array(struct('short')) AS notes")
    assert not is_broadcast("array(struct(repeat('long', 200))) AS notes")


def test_large_lookup_joins_are_salted(spark, small_dir):
    dataset = Dataset(spark, small_dir)
    large_lookup = spark.range(10**10).selectExpr(
        "id AS country_code", "string(id) AS country_name"
    )
    stream = build_exporter_lookup(large_lookup).attach(dataset.stream("trade_flows"))
    for joined in (
        stream,
        compute_lookup_fanout(dataset.flows, large_lookup, dataset.products),
    ):
        assert re.search(
            r"Join .*_salt", joined._jdf.queryExecution().analyzed().toString()
        )


def test_scan_prunes_unused_columns(spark, small_dir, plan):
    plan_text = plan(summaries.value_by_year(spark, small_dir))
    assert "ReadSchema: struct<t:bigint,v:double>" in plan_text


def test_stratified_sample_without_skew_uses_one_shuffle(spark, small_dir, plan):
    assert count_shuffles(plan(samples.stratified_sample(spark, small_dir))) == 1


def test_slice_search_plan_stays_small_as_slice_count_grows(spark, plan):
    df = spark.range(1000).selectExpr("0 * id AS key", "id AS place")
    skewed = find_skewed_groups(df, ["key"], ["place"], min_slice_rows=1)

    def assign_positions(search_steps: int):
        return with_group_positions(
            df, ["key"], ["place"], replace(skewed, most_slices=2**search_steps - 1)
        )

    assert len(plan(assign_positions(7))) < 1.5 * len(plan(assign_positions(6)))
    assert assign_positions(17).filter("rows_before = place").count() == 1000


@pytest.mark.parametrize(
    "query",
    [
        indicators.route_year_panel,
        indicators.trade_spells,
        indicators.export_similarity,
        indicators.product_proximity,
        models.recommend_new_exports,
    ],
)
def test_pairwise_queries_avoid_cross_joins(spark, small_dir, plan, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan(query(spark, small_dir))
    )


def test_lookup_larger_than_one_chunk_is_still_broadcast(spark, release_folder, plan):
    description = "two\nlines".ljust(1000)
    records = "".join(
        f'{code},"{description}"\n' for code in range(CHUNK_BYTES // 1000)
    )
    products = read_products(
        release_folder({"product_codes.csv": f"code,description\n{records}"})
    )
    assert products.count() == CHUNK_BYTES // 1000
    flows = spark.range(10**12).selectExpr("string(id) AS k")
    assert count_shuffles(plan(build_product_lookup(products).attach(flows))) == 0
