"""Trade indicator queries over the trade flows table."""

from pyspark.sql import DataFrame, SparkSession

from entrepot.analytics import (
    dynamics,
    leaders,
    price_ranges,
    rerouting,
    similarity,
    specialisation,
    totals,
)
from entrepot.operators.enrichment import compute_enriched_totals
from entrepot.queries.stored import write_and_read_back
from entrepot.queries.views import (
    ENRICHED_FLOWS_SQL,
    FILLED_FLOWS_SQL,
    ROUTES_SQL,
    TRADED_FLOWS_SQL,
)
from entrepot.sources.dataset import Dataset

EXPORTER_LEAGUE_TABLE_SQL = f"""
WITH {ENRICHED_FLOWS_SQL},
world AS (SELECT t, sum(v) AS v FROM enriched GROUP BY t),
league AS (
    SELECT t, exporter_name, sum(v) AS total_value,
           row_number() OVER (PARTITION BY t ORDER BY round(sum(v), 3) DESC, exporter_name)::INT
               AS pos
    FROM enriched WHERE exporter_name IS NOT NULL GROUP BY t, exporter_name
)
SELECT l.*, l.total_value / nullif(world.v, 0) AS world_share, p.pos AS previous_pos
FROM league l JOIN world USING (t)
LEFT JOIN league p ON p.exporter_name = l.exporter_name AND p.t = l.t - 1
"""


def exporter_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all named exporters per year, with their world share and prior-year rank."""
    dataset = Dataset(spark, data_dir)
    totals_df = compute_enriched_totals(
        dataset.flows, dataset.countries, dataset.products, "t", "i"
    )
    return leaders.rank_exporters(totals_df)


TOP_PARTNERS_SQL = f"""
WITH {ROUTES_SQL},
partners AS (
    SELECT t, country, partner, coalesce(x, 0) AS exports, coalesce(m, 0) AS imports
    FROM routes a(t, country, partner, x)
    FULL JOIN routes b(t, partner, country, m) USING (t, country, partner)
)
SELECT t, country,
       row_number() OVER (own ORDER BY round(exports + imports, 3) DESC, partner)::INT AS pos,
       partner, exports, imports,
       (exports + imports) / sum(exports + imports) OVER own AS trade_share
FROM partners WINDOW own AS (PARTITION BY t, country) QUALIFY pos <= 5
"""


def top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five partners per country and year, ranked by exports plus imports."""
    return leaders.top_partners(Dataset(spark, data_dir).flows)


TOP_SUPPLIERS_SQL = f"""
WITH {TRADED_FLOWS_SQL}
SELECT t, k, row_number() OVER (market ORDER BY round(sum(v), 3) DESC, i)::INT AS pos, i,
       sum(v) AS export_value, sum(v) / sum(sum(v)) OVER market AS market_share,
       count(*) OVER market AS suppliers
FROM traded GROUP BY t, k, i WINDOW market AS (PARTITION BY t, k) QUALIFY pos <= 3
"""


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three exporters per product and year."""
    return leaders.top_suppliers(Dataset(spark, data_dir).flows)


PRODUCT_HIERARCHY_TOTALS_SQL = f"""
WITH {FILLED_FLOWS_SQL}
SELECT t, level, code, sum(v) AS total_value, count(*) AS flow_rows,
       count(DISTINCT i) AS exporters, count(DISTINCT j) AS importers
FROM (
    SELECT *, unnest(['product', 'heading', 'chapter', 'all']) AS level,
           unnest([k, left(k, 4), left(k, 2), NULL]) AS code
    FROM filled
) GROUP BY t, level, code
"""


def product_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly trade to product, heading, chapter and grand totals."""
    return totals.compute_product_hierarchy_totals(Dataset(spark, data_dir).flows)


TRADE_BALANCE_SQL = f"""
WITH {FILLED_FLOWS_SQL}
SELECT t, country,
       (SELECT min(country_name) FROM country_codes WHERE country_code = country) AS country_name,
       coalesce(x, 0) AS exports, coalesce(m, 0) AS imports, round(exports - imports, 3) AS balance
FROM (
    FROM (SELECT t, i AS country, sum(v) AS x FROM filled GROUP BY ALL)
    FULL JOIN (SELECT t, j AS country, sum(v) AS m FROM filled GROUP BY ALL) USING (t, country)
)
"""


def trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exports, imports and trade balance per country and year."""
    dataset = Dataset(spark, data_dir)
    return totals.compute_trade_balance(dataset.flows, dataset.countries)


ROUTE_YEAR_PANEL_SQL = f"""
WITH {FILLED_FLOWS_SQL},
cells AS (
    SELECT t, i, j, sum(v) AS v, count(DISTINCT k) FILTER (v > 0) AS products
    FROM filled GROUP BY t, i, j
),
panel AS (
    SELECT unnest((SELECT list(DISTINCT t) FROM filled)) AS t, i, j
    FROM (SELECT DISTINCT i, j FROM filled WHERE i <> j)
)
SELECT p.*, coalesce(own.v, 0) AS route_value, coalesce(back.v, 0) AS reverse_value,
       coalesce(own.products, 0) AS products,
       CASE WHEN p.t - 1 IN (SELECT t FROM filled) THEN coalesce(past.v, 0) END AS previous_value
FROM panel p
LEFT JOIN cells own ON own.t = p.t AND own.i = p.i AND own.j = p.j
LEFT JOIN cells back ON back.t = p.t AND back.i = p.j AND back.j = p.i
LEFT JOIN cells past ON past.t = p.t - 1 AND past.i = p.i AND past.j = p.j
"""


def route_year_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the balanced exporter-importer-year panel."""
    return write_and_read_back(
        totals.route_year_panel(Dataset(spark, data_dir).flows), output, "panel"
    )


EXPORT_CONCENTRATION_SQL = f"""
WITH {TRADED_FLOWS_SQL},
shares AS (SELECT *, v / sum(v) OVER (PARTITION BY t, i) AS share FROM traded),
by_product AS (
    SELECT t, i, sum(v) AS total_value, count(*) AS products, sum(share * share) AS product_hhi
    FROM (SELECT t, i, sum(v) AS v, sum(share) AS share FROM shares GROUP BY t, i, k) GROUP BY t, i
),
by_market AS (
    SELECT t, i, count(*) AS markets, sum(share * share) AS market_hhi
    FROM (SELECT t, i, sum(share) AS share FROM shares GROUP BY t, i, j) GROUP BY t, i
)
SELECT t, i, total_value, products, markets, product_hhi, market_hhi
FROM by_product JOIN by_market USING (t, i)
"""


def export_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product and market Herfindahl-Hirschman indices (HHI) per exporter and year."""
    return specialisation.export_concentration(Dataset(spark, data_dir).flows)


IMPORT_DEPENDENCE_SQL = f"""
WITH {TRADED_FLOWS_SQL},
supplies AS (
    SELECT t, j, i, sum(v) AS own,
           sum(sum(v)) OVER (PARTITION BY t, j, k) AS market,
           count(*) OVER (PARTITION BY t, j, k) AS suppliers,
           sum(sum(v)) OVER (PARTITION BY t, j) AS imports
    FROM traded WHERE i <> j GROUP BY t, j, k, i
)
SELECT t, j, i, count(*) AS products, count(*) FILTER (suppliers = 1) AS sole_products,
       sum(own) AS dominated_value, sum(own) / max(imports) AS import_share
FROM supplies WHERE suppliers = 1 OR round(own, 3) > round(market - own, 3) GROUP BY t, j, i
"""


def import_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product count and value that importers source from each majority supplier."""
    return specialisation.import_dependence(Dataset(spark, data_dir).flows)


COMPARATIVE_ADVANTAGE_SQL = f"""
WITH {TRADED_FLOWS_SQL}
SELECT t, i, k, v AS export_value,
       (v / sum(v) OVER (PARTITION BY t, i))
           / (sum(v) OVER (PARTITION BY t, k) / sum(v) OVER (PARTITION BY t)) AS rca,
       round(rca, 9) >= 1 AS advantage
FROM (SELECT t, i, k, sum(v) AS v FROM traded GROUP BY ALL)
"""


def comparative_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revealed comparative advantage (RCA) per year, exporter and product."""
    return specialisation.comparative_advantage(Dataset(spark, data_dir).flows)


INTRA_INDUSTRY_TRADE_SQL = f"""
WITH {TRADED_FLOWS_SQL},
links AS (SELECT t, i, j, k, sum(v) AS v FROM traded WHERE i <> j GROUP BY ALL)
SELECT a.t, least(a.i, a.j) AS country_a, greatest(a.i, a.j) AS country_b,
       sum(a.v) AS total_value, count(DISTINCT b.k) AS two_way_products,
       sum(least(a.v, coalesce(b.v, 0))) / sum(a.v) AS two_way_share
FROM links a LEFT JOIN links b ON a.t = b.t AND a.k = b.k AND a.i = b.j AND a.j = b.i
GROUP BY ALL
"""


def intra_industry_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intra-industry trade share (Grubel-Lloyd index) per country pair and year."""
    return specialisation.intra_industry_trade(Dataset(spark, data_dir).flows)


TRADE_MARGINS_SQL = f"""
WITH {TRADED_FLOWS_SQL}
SELECT t, i,
       count(*) FILTER (earlier IS NULL) AS new_links,
       coalesce(sum(later) FILTER (earlier IS NULL), 0) AS new_value,
       count(*) FILTER (later IS NULL) AS lost_links,
       coalesce(sum(earlier) FILTER (later IS NULL), 0) AS lost_value,
       count(earlier + later) AS kept_links,
       coalesce(sum(earlier) FILTER (later IS NOT NULL), 0) AS kept_value_before,
       coalesce(sum(later) FILTER (earlier IS NOT NULL), 0) AS kept_value_after
FROM (SELECT t, i, j, k, sum(v) AS later FROM traded GROUP BY ALL)
FULL JOIN (SELECT t + 1 AS t, i, j, k, sum(v) AS earlier FROM traded GROUP BY ALL)
    USING (t, i, j, k)
WHERE t IN (SELECT t FROM traded) AND t - 1 IN (SELECT t FROM traded)
GROUP BY t, i
"""


def trade_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each exporter's year-over-year change into new, lost and continuing links."""
    return dynamics.trade_margins(Dataset(spark, data_dir).flows)


TRADE_SPELLS_SQL = f"""
WITH {TRADED_FLOWS_SQL},
active AS (SELECT i, j, k, t, sum(v) AS v FROM traded GROUP BY ALL),
starts AS (SELECT i, j, k, t FROM active EXCEPT SELECT i, j, k, t + 1 FROM active)
SELECT a.i, a.j, a.k, s.t AS first_year, max(a.t) AS last_year, sum(v) AS total_value,
       s.t = (SELECT min(t) FROM trade_flows) AS open_start,
       max(a.t) = (SELECT max(t) FROM trade_flows) AS open_end
FROM active a ASOF JOIN starts s ON a.i = s.i AND a.j = s.j AND a.k = s.k AND a.t >= s.t
GROUP BY a.i, a.j, a.k, s.t
"""


def trade_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spells of consecutive active years for each exporter-importer-product link."""
    return dynamics.trade_spells(Dataset(spark, data_dir).flows)


EXPORT_PRICE_INDEX_SQL = f"""
WITH {TRADED_FLOWS_SQL},
sales AS (SELECT t, i, k, sum(v) AS v, sum(q) AS q FROM traded WHERE q > 0 GROUP BY ALL)
SELECT n.t, n.i, count(*) AS matched_products,
       sum(n.v / n.q * o.q) / sum(o.v) AS laspeyres,
       sum(n.v) / sum(o.v / o.q * n.q) AS paasche,
       sqrt(laspeyres * paasche) AS price_index,
       sum(n.v) / sum(o.v) / price_index AS volume_index
FROM sales n JOIN sales o ON o.i = n.i AND o.k = n.k AND o.t = n.t - 1
GROUP BY n.t, n.i
"""


def export_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year Fisher price and volume indices for each exporter."""
    return dynamics.export_price_index(Dataset(spark, data_dir).flows)


EXPORT_GROWTH_SOURCES_SQL = f"""
WITH {TRADED_FLOWS_SQL},
world AS (SELECT t, sum(v) AS v FROM traded GROUP BY t),
markets AS (SELECT t, k, sum(v) AS v FROM traded GROUP BY t, k),
earlier AS (
    SELECT f.t + 1 AS t, i, sum(f.v) AS v, sum(f.v / o.v * coalesce(n.v, 0)) AS same_shares
    FROM traded f JOIN markets o USING (t, k)
    LEFT JOIN markets n ON n.t = f.t + 1 AND n.k = f.k GROUP BY ALL
),
exporters AS (
    SELECT t, i, coalesce(earlier.v, 0) AS previous_value, coalesce(later.v, 0) AS total_value,
           coalesce(same_shares, 0) AS same_shares
    FROM earlier FULL JOIN (SELECT t, i, sum(v) AS v FROM traded GROUP BY ALL) later USING (t, i)
)
SELECT e.t, i, previous_value, total_value,
       previous_value * (n.v / o.v - 1) AS world_effect,
       same_shares - previous_value * n.v / o.v AS mix_effect,
       total_value - same_shares AS share_effect
FROM exporters e JOIN world n ON n.t = e.t JOIN world o ON o.t = e.t - 1
"""


def export_growth_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each exporter's yearly change into world growth, product mix and market share."""
    return dynamics.export_growth_sources(Dataset(spark, data_dir).flows)


EXPORT_SIMILARITY_SQL = f"""
WITH {TRADED_FLOWS_SQL},
shares AS (
    SELECT t, i, k, sum(v) / sum(sum(v)) OVER (PARTITION BY t, i) AS share
    FROM traded GROUP BY t, i, k
)
SELECT t, a.i AS exporter_a, b.i AS exporter_b, count(*) AS shared_products,
       sum(least(a.share, b.share)) AS similarity
FROM shares a JOIN shares b USING (t, k) WHERE a.i < b.i GROUP BY ALL
"""


def export_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Finger-Kreinin export similarity index per exporter pair and year."""
    return similarity.export_similarity(Dataset(spark, data_dir).flows)


PRODUCT_PROXIMITY_SQL = f"""
WITH {TRADED_FLOWS_SQL},
advantages AS (
    SELECT i, heading FROM (SELECT i, left(k, 4) AS heading, sum(v) AS v FROM traded GROUP BY ALL)
    QUALIFY round(
        (v / sum(v) OVER (PARTITION BY i)) / (sum(v) OVER (PARTITION BY heading) / sum(v) OVER ()),
        9
    ) >= 1
),
counted AS (SELECT *, count(*) OVER (PARTITION BY heading) AS n FROM advantages),
pairs AS (
    SELECT a.heading, b.heading AS neighbour, count(*) AS shared_exporters,
           count(*) / max(greatest(a.n, b.n)) AS proximity
    FROM counted a JOIN counted b USING (i) WHERE a.heading <> b.heading GROUP BY ALL
)
SELECT heading,
       row_number() OVER (PARTITION BY heading ORDER BY proximity DESC, neighbour)::INT AS pos,
       neighbour, shared_exporters, proximity
FROM pairs QUALIFY pos <= 5
"""


def product_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each heading's five nearest neighbours in the product space."""
    return similarity.compute_product_proximity(Dataset(spark, data_dir).flows)


EXPORT_PRICE_RANGES_SQL = f"""
WITH {TRADED_FLOWS_SQL},
sales AS (
    SELECT t, i, j, k, sum(v) AS value, sum(v) / sum(q) AS price
    FROM traded WHERE q > 0 GROUP BY t, i, j, k
),
compared AS (
    SELECT *, exp(sum(value * ln(price)) OVER product / sum(value) OVER product) AS world,
           value * pow(least(price, world) / greatest(price, world), 4) AS middle
    FROM sales WINDOW product AS (PARTITION BY t, k)
)
SELECT t, i, sum(value) AS total_value,
       round(sum(if(price < world, value - middle, 0)), 6) AS low_value,
       round(sum(middle), 6) AS middle_value,
       round(sum(if(price < world, 0, value - middle)), 6) AS high_value
FROM compared GROUP BY t, i
"""


def export_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each exporter's yearly value across its products' low, middle and high price ranges."""
    return price_ranges.compute_export_price_ranges(Dataset(spark, data_dir).flows)


TRADE_REROUTING_SQL = f"""
WITH {TRADED_FLOWS_SQL},
sales AS (SELECT t, i, j, k, v FROM traded WHERE i <> j),
changes AS (
    SELECT t, i, j, k, round(sum(v), 3) AS change
    FROM (FROM sales UNION ALL SELECT t + 1, i, j, k, -v FROM sales)
    WHERE t IN (SELECT t FROM sales) AND t - 1 IN (SELECT t FROM sales) GROUP BY t, i, j, k
),
paths AS (
    SELECT d.t, d.i, d.j, d.k, a.j AS via, least(-d.change, a.change, b.change) AS size
    FROM changes d
    JOIN changes a ON a.t = d.t AND a.k = d.k AND a.i = d.i
    JOIN changes b ON b.t = d.t AND b.k = d.k AND b.i = a.j AND b.j = d.j
    WHERE d.change < 0 AND a.change > 0 AND b.change > 0
),
per_link AS (SELECT t, i, j, k, count(*) AS n, sum(size) AS size FROM paths GROUP BY t, i, j, k),
main AS (
    SELECT t, i, j, via FROM paths GROUP BY t, i, j, via
    QUALIFY row_number() OVER (PARTITION BY t, i, j ORDER BY round(sum(size), 3) DESC, via) = 1
)
SELECT t, i, j, sum(-change) AS lost_value, coalesce(sum(n), 0)::BIGINT AS detours,
       sum(least(-change, coalesce(size, 0))) AS rerouted_value, min(via) AS main_via
FROM changes LEFT JOIN per_link USING (t, i, j, k) LEFT JOIN main USING (t, i, j)
WHERE change < 0 GROUP BY t, i, j
"""


def trade_rerouting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of each route's lost trade may have been rerouted via third countries."""
    return rerouting.compute_trade_rerouting(Dataset(spark, data_dir).flows)
