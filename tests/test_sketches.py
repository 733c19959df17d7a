"""Tests comparing sketch-based approximations with exact results."""

from collections import defaultdict

import pytest

from entrepot.queries import quality, samples
from entrepot.sources.dataset import Dataset

pytestmark = pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "empty_dir"])


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    links_by_year = defaultdict(list, {None: []})
    for flow in Dataset(spark, data_dir).flows.collect():
        links_by_year[flow.t].append(flow[1:4])
        links_by_year[None].append(flow[1:4])
    estimates = {
        row.t: row for row in samples.approx_distinct_counts(spark, data_dir).collect()
    }
    assert estimates.keys() == links_by_year.keys()
    for year, links in links_by_year.items():
        assert estimates[year].flow_rows == len(links)
        assert estimates[year].products == approx_count(
            len({k for _, _, k in links} - {None})
        )
        assert estimates[year].routes == approx_count(len({link[:2] for link in links}))
        assert estimates[year].links == approx_count(
            len({link for link in links if link[2] is not None})
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    unit_values = defaultdict(list)
    for _, _, _, k, v, q in Dataset(spark, data_dir).flows.collect():
        if k is not None and (v or 0) > 0 and (q or 0) > 0:
            unit_values[k].append(v / q)
    estimates = {
        row.k: row
        for row in samples.approx_unit_value_quantiles(spark, data_dir).collect()
    }
    assert estimates.keys() == unit_values.keys()
    for k, values in unit_values.items():
        assert estimates[k].flow_rows == len(values)
        for probability, quantile in zip(
            (0.1, 0.5, 0.9), estimates[k][2:], strict=True
        ):
            assert quantile in values
            assert (
                sum(value < quantile for value in values) / len(values)
                <= probability + 0.01
            )
            assert (
                sum(value <= quantile for value in values) / len(values)
                >= probability - 0.01
            )


def test_approx_key_overlap_is_within_tolerance(spark, request, data):
    dataset = Dataset(spark, request.getfixturevalue(data))
    table_names = ("trade_flows", "flow_revisions", "country_codes", "product_codes")
    pandas_dfs = {
        name: dataset.table(name).toArrow().to_pandas() for name in table_names
    }
    column_pairs = quality.approx_key_overlap(spark, dataset.folder).collect()
    assert len(column_pairs) == 3 * 5 + 1 * 6 + 2 * 2
    for pair in column_pairs:
        main_keys = set(pandas_dfs["trade_flows"][pair.main_column].dropna())
        aux_keys = set(pandas_dfs[pair.aux_table][pair.aux_column].dropna())
        assert (pair.main_distinct, pair.aux_distinct) == (
            approx_count(len(main_keys)),
            approx_count(len(aux_keys)),
        )
        assert pair.score == (
            pytest.approx(len(main_keys & aux_keys) / len(main_keys), abs=0.1)
            if main_keys
            else None
        )
