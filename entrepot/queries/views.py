"""Common table expressions (CTEs) shared by several SQL queries."""

FILLED_FLOWS_SQL = """filled AS (
    SELECT t, i, j, k,
           coalesce(if(isnan(v), NULL, v), 0) AS v, coalesce(if(isnan(q), NULL, q), 0) AS q
    FROM trade_flows
)"""

TRADED_FLOWS_SQL = f"""{FILLED_FLOWS_SQL},
traded AS (SELECT * FROM filled WHERE v > 0 AND k IS NOT NULL)"""

ROUTES_SQL = f"""{FILLED_FLOWS_SQL},
routes AS (SELECT t, i, j, sum(v) AS v FROM filled WHERE v > 0 AND i <> j GROUP BY ALL)"""

ENRICHED_FLOWS_SQL = f"""{FILLED_FLOWS_SQL},
enriched AS (
    SELECT f.*,
           e.country_code, e.country_name AS exporter_name,
           e.country_iso2 AS exporter_iso2, e.country_iso3 AS exporter_iso3,
           m.country_code AS country_code_importer, m.country_name AS importer_name,
           m.country_iso2 AS importer_iso2, m.country_iso3 AS importer_iso3,
           p.code, p.description
    FROM filled f
    LEFT JOIN country_codes e ON f.i = e.country_code
    LEFT JOIN country_codes m ON f.j = m.country_code
    LEFT JOIN product_codes p ON f.k = p.code
)"""

LATEST_REVISIONS_SQL = """winners AS (
    SELECT * REPLACE (if(isnan(v), NULL, v) AS v, if(isnan(q), NULL, q) AS q)
    FROM flow_revisions
    QUALIFY row_number() OVER (
        PARTITION BY t, i, j, k ORDER BY revised_at DESC, revision_id DESC
    ) = 1
)"""
