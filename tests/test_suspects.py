"""Tests for per-row shuffle size and skew handling in suspect flow scoring."""

from entrepot.models.suspects import score_flows, rank_suspect_flows
from tests.costs import collect_plan_metrics
from tests.support import assert_same_rows, create_flows_df


def test_ranking_shuffles_only_flow_columns_and_z_scores(spark):
    rows = [
        (2020 + n % 4, 1, n % 101, "010121", 1.0 + n, 1.0 + n % 7) for n in range(1000)
    ]
    flows = create_flows_df(spark, rows)
    ranked = rank_suspect_flows(flows, flows.filter("j = 0"))
    # Each row uses 12 eight-byte words: ten fields, the null bitmap and the product code string.
    assert (
        0
        < sum(collect_plan_metrics(ranked, "Exchange", "dataSize"))
        <= 12 * 8 * len(rows)
    )


def test_skew_handling_preserves_flow_scores(spark):
    links = [(0, "A"), (0, None)] * 400 + [(1 + n % 37, "B") for n in range(200)]
    rows = [
        (2020 + n % 3, 1, *link, 1.0 + n, float(n % 7)) for n, link in enumerate(links)
    ]
    flows = create_flows_df(spark, rows)
    revisions = flows.filter("t = 2021 AND j < 5")
    scored = score_flows(flows, revisions, min_slice_rows=1).collect()
    assert_same_rows(scored, score_flows(flows, revisions))
    assert all(row.revised == (row.t == 2021 and row.j < 5) for row in scored)
    assert all(row.score == 0 for row in scored if row.k is None)
