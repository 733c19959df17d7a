"""Test rerouting on a complete trade graph, where detours far outnumber flows."""

import random
from itertools import product

from entrepot.analytics import rerouting
from entrepot.queries import indicators
from tests.costs import collect_plan_metrics
from tests.support import assert_matches_sql, create_flows_df


def test_detours_are_aggregated_before_shuffle(spark, tmp_path):
    rng, countries = random.Random(0), range(-5, 95)
    keys = list(product((2020, 2021), countries, countries, "AB"))
    flows = create_flows_df(
        spark, [(*key, rng.randrange(50) / 8, None) for key in keys]
    )
    flows.write.parquet(f"{tmp_path}/trade_flows.parquet")
    routes = indicators.trade_rerouting(spark, str(tmp_path))
    assert_matches_sql(routes, indicators.TRADE_REROUTING_SQL, str(tmp_path))
    assert sum(route.detours for route in routes.collect()) > 5 * len(keys)
    assert sum(
        collect_plan_metrics(routes, "Exchange", "shuffleRecordsWritten")
    ) < 2 * len(keys)


def test_route_totals_are_aggregated_across_product_batches(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(rerouting, "ROWS_PER_TASK", 1000)
    routes = indicators.trade_rerouting(spark, medium_dir)
    assert_matches_sql(routes, indicators.TRADE_REROUTING_SQL, medium_dir)
