"""Tests for indicators and data repairs on synthetic flows, against hand-computed results."""

import pytest

from entrepot.analytics import dynamics, leaders, similarity, specialisation, totals
from entrepot.analytics.price_ranges import compute_export_price_ranges
from entrepot.analytics.rerouting import compute_trade_rerouting
from entrepot.operators import summary
from entrepot.operators.enrichment import (
    enrich,
    compute_enriched_totals,
    apply_lookup_fanout,
)
from entrepot.operators.quality import suggest_product_code_repairs
from entrepot.plans.cleanup import clean_flows
from entrepot.schemas import FLOW_COLUMNS
from entrepot.sources.metadata import create_metadata_df
from tests.support import assert_same_rows, create_flows_df

PRODUCTS = "code string, description string"
COUNTRIES = "country_code long, country_name string"

# World trade grows from 100 to 160. Product A triples and B stays at 70.
EXAMPLE_FLOWS = [
    (2020, 1, 2, "A", 10.0, 10.0),
    (2020, 1, 3, "B", 30.0, 10.0),
    (2020, 2, 1, "A", 20.0, 10.0),
    (2020, 3, 2, "B", 40.0, 10.0),
    (2021, 1, 2, "A", 40.0, 20.0),
    (2021, 1, 2, "B", 20.0, 10.0),
    (2021, 2, 1, "A", 50.0, 10.0),
    (2021, 3, 2, "B", 50.0, 10.0),
]

EXAMPLES = {
    dynamics.export_growth_sources: (
        "true",
        [
            (2021, 1, 40.0, 60.0, 24.0, -4.0, 0.0),
            (2021, 2, 20.0, 50.0, 12.0, 28.0, -10.0),
            (2021, 3, 40.0, 50.0, 24.0, -24.0, 10.0),
        ],
    ),
    dynamics.trade_margins: ("i = 1", [(2021, 1, 1, 20.0, 1, 30.0, 1, 10.0, 40.0)]),
    # The price of A goes from 1 to 2, and that of B from 3 to 2.
    dynamics.export_price_index: (
        "i = 1",
        [(2021, 1, 2, 1.0, 1.2, 1.2**0.5, 1.5 / 1.2**0.5)],
    ),
    dynamics.trade_spells: (
        "i = 1",
        [
            (1, 2, "A", 2020, 2021, 50.0, True, True),
            (1, 2, "B", 2021, 2021, 20.0, False, True),
            (1, 3, "B", 2020, 2020, 30.0, True, False),
        ],
    ),
    specialisation.export_concentration: (
        "i = 1",
        [(2020, 1, 40.0, 2, 2, 5 / 8, 5 / 8), (2021, 1, 60.0, 2, 1, 5 / 9, 1.0)],
    ),
    specialisation.comparative_advantage: (
        "t = 2020 AND i = 1",
        [
            (2020, 1, "A", 10.0, 0.25 / 0.3, False),
            (2020, 1, "B", 30.0, 0.75 / 0.7, True),
        ],
    ),
    specialisation.import_dependence: (
        "t = 2021 AND j = 2",
        [(2021, 2, 1, 1, 1, 40.0, 4 / 11), (2021, 2, 3, 1, 0, 50.0, 5 / 11)],
    ),
    specialisation.intra_industry_trade: (
        "t = 2020 AND country_a = 1",
        [(2020, 1, 2, 30.0, 1, 2 / 3), (2020, 1, 3, 30.0, 0, 0.0)],
    ),
    similarity.export_similarity: (
        "t = 2020",
        [(2020, 1, 2, 1, 0.25), (2020, 1, 3, 1, 0.75)],
    ),
    leaders.top_partners: (
        "t = 2020 AND country = 2",
        [(2020, 2, 1, 3, 0.0, 40.0, 4 / 7), (2020, 2, 2, 1, 20.0, 10.0, 3 / 7)],
    ),
    leaders.top_suppliers: (
        "t = 2021 AND k = 'B'",
        [(2021, "B", 1, 3, 50.0, 5 / 7, 2), (2021, "B", 2, 1, 20.0, 2 / 7, 2)],
    ),
    totals.route_year_panel: (
        "i = 1 AND t = 2021",
        [(2021, 1, 2, 60.0, 50.0, 2, 10.0), (2021, 1, 3, 0.0, 0.0, 0, 30.0)],
    ),
}


@pytest.mark.parametrize(
    "indicator", EXAMPLES, ids=lambda indicator: indicator.__name__
)
def test_indicator_matches_worked_example(spark, indicator):
    condition, expected = EXAMPLES[indicator]
    assert_same_rows(
        indicator(create_flows_df(spark, EXAMPLE_FLOWS)).filter(condition), expected
    )


def test_totals_account_for_fanout_from_duplicate_lookup_keys(spark):
    # Country 2 has two names and product A is listed twice, so a flow of A fans out to four rows.
    countries = create_metadata_df(
        spark, [(1, "One"), (2, "Two"), (2, "Deux")], COUNTRIES
    )
    products = create_metadata_df(
        spark, [("A", "Apples"), ("A", "Apples"), ("B", "Beans")], PRODUCTS
    )
    tables = create_flows_df(spark, EXAMPLE_FLOWS[:4]), countries, products
    by_exporter = summary.value_by_exporter(compute_enriched_totals(*tables, "i"))
    assert_same_rows(by_exporter, [("One", 70.0), ("Two", 40.0), ("Deux", 40.0)])
    by_product = summary.value_by_product(compute_enriched_totals(*tables, "k"))
    assert_same_rows(by_product, [("A", "Apples", 120.0), ("B", "Beans", 110.0)])
    assert_same_rows(
        summary.Summary.of_codes(
            apply_lookup_fanout(*tables), countries, products
        ).report(),
        summary.Summary.of_named_rows(enrich(*tables)).report(),
    )


def test_rerouted_value_is_capped_by_smallest_component(spark):
    flows = create_flows_df(
        spark,
        [*EXAMPLE_FLOWS, (2021, 2, 3, "B", 25.0, None), (2020, 3, 1, "A", 5.0, None)],
    )
    expected = [(2021, 1, 3, 30.0, 1, 20.0, 2), (2021, 3, 1, 5.0, 0, 0.0, None)]
    assert_same_rows(compute_trade_rerouting(flows), expected)


def test_middle_range_share_is_one_sixteenth_at_half_or_twice_world_price(spark):
    flows = create_flows_df(
        spark, [(2020, 1, 9, "A", 16.0, 16.0), (2020, 2, 9, "A", 16.0, 4.0)]
    )
    expected = [(2020, 1, 16.0, 15.0, 1.0, 0.0), (2020, 2, 16.0, 0.0, 1.0, 15.0)]
    assert_same_rows(compute_export_price_ranges(flows), expected)


def test_product_code_repair_requires_unique_match(spark):
    products = create_metadata_df(
        spark, [(k, "") for k in ("0101", "99AA", "07", "007")], PRODUCTS
    )
    codes = ["0101", "101", "99aa ", "7", "555", None]
    flows = create_flows_df(spark, [(2020, 1, 2, k, 1.0, 1.0) for k in codes])
    repairs = suggest_product_code_repairs(flows, products)
    expected = [("101", "0101"), ("99aa ", "99AA"), ("7", None), ("555", None)]
    assert_same_rows(repairs.select("k", "suggested_code"), expected)


def test_cleaning_accounts_for_every_row_and_is_idempotent(spark, tmp_path):
    rows = [
        ("0101", 2.0, 1.0),
        ("101", 2.0, 1.0),
        ("0101", 3.0, 0.0),
        ("55", 1.0, float("nan")),
    ]
    rows += [("55", 4.0, 4.0), (None, 9.0, 9.0), ("0101", float("nan"), 1.0)]
    flows = create_flows_df(spark, [(2020, 1, 2, *row) for row in rows])
    products = create_metadata_df(
        spark, [("0101", "Horses"), ("0101", "Ponies")], PRODUCTS
    )
    cleaned, rejected = clean_flows(flows, products, str(tmp_path / "first"))
    expected = [("0101", 5.0, 1.0, 3, 1, 1), ("55", 5.0, None, 2, 0, 0)]
    assert_same_rows(cleaned.drop("t", "i", "j"), expected)
    expected_reasons = [(None, "missing_product"), ("0101", "missing_value")]
    assert_same_rows(rejected.select("k", "reason"), expected_reasons)
    recleaned = clean_flows(
        cleaned.select(*FLOW_COLUMNS), products, str(tmp_path / "second")
    ).clean
    assert_same_rows(recleaned.select(*FLOW_COLUMNS), cleaned.select(*FLOW_COLUMNS))
