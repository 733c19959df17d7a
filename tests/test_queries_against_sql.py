"""Compare each query that has a SQL equivalent with the result of running that SQL in DuckDB."""

import pytest

from entrepot.queries import (
    exports,
    indicators,
    networks,
    quality,
    samples,
    streams,
    summaries,
    updates,
)
from tests.support import assert_matches_sql

STATEMENTS = {
    exports.fill_measures: exports.ZERO_FILLED_SQL,
    exports.join_exporter: exports.WITH_EXPORTER_SQL,
    exports.join_importer: exports.WITH_IMPORTER_SQL,
    exports.join_product: exports.WITH_PRODUCT_SQL,
    exports.enrich_flows: exports.ENRICHED_SQL,
    exports.export_flows_csv: exports.ENRICHED_WITHOUT_EMPTY_TEXT_SQL,
    exports.export_flows_feather: exports.ENRICHED_SQL,
    summaries.value_by_exporter: summaries.VALUE_BY_EXPORTER_SQL,
    summaries.value_by_product: summaries.VALUE_BY_PRODUCT_SQL,
    summaries.top_exporters: summaries.TOP_EXPORTERS_SQL,
    summaries.top_products: summaries.TOP_PRODUCTS_SQL,
    summaries.value_by_year: summaries.VALUE_BY_YEAR_SQL,
    summaries.summary_metrics: summaries.SUMMARY_METRICS_SQL,
    summaries.summary_report: summaries.SUMMARY_REPORT_SQL,
    samples.sample_coverage: samples.SAMPLE_COVERAGE_SQL,
    samples.approx_heavy_exports: samples.HEAVY_EXPORTS_SQL,
    quality.unmatched_codes: quality.UNMATCHED_CODES_SQL,
    quality.product_code_repairs: quality.PRODUCT_CODE_REPAIRS_SQL,
    quality.clean_flow_dataset: quality.CLEAN_FLOWS_SQL,
    quality.lookup_fanout: quality.LOOKUP_FANOUT_SQL,
    quality.repeated_flow_keys: quality.REPEATED_FLOW_KEYS_SQL,
    quality.measure_completeness: quality.MEASURE_COMPLETENESS_SQL,
    quality.unit_value_outliers: quality.UNIT_VALUE_OUTLIERS_SQL,
    quality.reporting_gaps: quality.REPORTING_GAPS_SQL,
    quality.join_key_candidates: quality.JOIN_KEY_CANDIDATES_SQL,
    updates.merge_flow_revisions: updates.REVISED_FLOWS_SQL,
    updates.flow_revision_history: updates.REVISION_HISTORY_SQL,
    updates.refresh_exporter_totals: updates.EXPORTER_TOTALS_BY_BATCH_SQL,
    indicators.exporter_league_table: indicators.EXPORTER_LEAGUE_TABLE_SQL,
    indicators.top_partners: indicators.TOP_PARTNERS_SQL,
    indicators.top_suppliers: indicators.TOP_SUPPLIERS_SQL,
    indicators.product_hierarchy_totals: indicators.PRODUCT_HIERARCHY_TOTALS_SQL,
    indicators.trade_balance: indicators.TRADE_BALANCE_SQL,
    indicators.route_year_panel: indicators.ROUTE_YEAR_PANEL_SQL,
    indicators.export_concentration: indicators.EXPORT_CONCENTRATION_SQL,
    indicators.import_dependence: indicators.IMPORT_DEPENDENCE_SQL,
    indicators.comparative_advantage: indicators.COMPARATIVE_ADVANTAGE_SQL,
    indicators.intra_industry_trade: indicators.INTRA_INDUSTRY_TRADE_SQL,
    indicators.trade_margins: indicators.TRADE_MARGINS_SQL,
    indicators.trade_spells: indicators.TRADE_SPELLS_SQL,
    indicators.export_price_index: indicators.EXPORT_PRICE_INDEX_SQL,
    indicators.export_growth_sources: indicators.EXPORT_GROWTH_SOURCES_SQL,
    indicators.export_similarity: indicators.EXPORT_SIMILARITY_SQL,
    indicators.product_proximity: indicators.PRODUCT_PROXIMITY_SQL,
    indicators.export_price_ranges: indicators.EXPORT_PRICE_RANGES_SQL,
    indicators.trade_rerouting: indicators.TRADE_REROUTING_SQL,
    streams.stream_enrich_revisions: streams.ENRICHED_REVISIONS_SQL,
    streams.stream_current_figures: streams.CURRENT_FIGURES_SQL,
    streams.stream_daily_revisions: streams.DAILY_REVISIONS_SQL,
    streams.stream_yearly_metrics: streams.YEARLY_METRICS_SQL,
    streams.stream_top_products: streams.YEARLY_TOP_PRODUCTS_SQL,
    networks.trade_network_rank: networks.SUPPLIER_RANK_SQL,
    networks.export_complexity: networks.EXPORT_COMPLEXITY_SQL,
    networks.product_trade_components: networks.TRADING_CIRCLES_SQL,
    networks.supply_hops: networks.SUPPLY_HOPS_SQL,
    networks.project_trade_matrix: networks.PROJECTED_ROUTES_SQL,
}


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(query(spark, data_dir), STATEMENTS[query], data_dir)
