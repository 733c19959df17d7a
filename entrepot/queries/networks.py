"""Network analysis queries over the trade flows table."""

from pyspark.sql import DataFrame, SparkSession

from entrepot.networks import (
    blocs,
    centrality,
    circles,
    complexity,
    potential,
    projection,
    reach,
)
from entrepot.queries.views import TRADED_FLOWS_SQL
from entrepot.sources.dataset import Dataset


def _build_iteration_ctes(step_template: str, num_iterations: int) -> str:
    """Unroll ``step_template`` into chained CTEs named ``step1`` to ``step<num_iterations>``.

    The ``{before}`` placeholder is replaced with the name of the previous CTE.
    """
    cte_bodies = (
        step_template.format(before=f"step{n}") for n in range(num_iterations)
    )
    return ", ".join(
        f"step{n} AS MATERIALIZED ({body})" for n, body in enumerate(cte_bodies, 1)
    )


_PAGERANK_STEP_SQL = """
SELECT t, chapter, country, n, imports,
       0.15 / n + 0.85 * (coalesce(received, 0) + idle / n) AS score
FROM (
    SELECT *, sum(if(imports = 0, score, 0)) OVER (PARTITION BY t, chapter) AS idle FROM {before}
) LEFT JOIN (
    SELECT t, chapter, i AS country, sum(score * v / imports) AS received
    FROM edges e(t, chapter, i, country, v) JOIN {before} USING (t, chapter, country)
    GROUP BY t, chapter, i
) USING (t, chapter, country)
"""

SUPPLIER_RANK_SQL = f"""
WITH {TRADED_FLOWS_SQL},
edges AS (SELECT t, left(k, 2) AS chapter, i, j, sum(v) AS v FROM traded WHERE i <> j GROUP BY ALL),
step0 AS (
    SELECT t, chapter, country, count(*) OVER (PARTITION BY t, chapter) AS n,
           sum(bought) AS imports, 1 / n AS score
    FROM (SELECT t, chapter, unnest([i, j]) AS country, unnest([0, v]) AS bought FROM edges)
    GROUP BY t, chapter, country
),
{_build_iteration_ctes(_PAGERANK_STEP_SQL, 20)}
SELECT t, chapter, country, score FROM step20
"""


def trade_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's PageRank centrality as a supplier, per year and chapter."""
    return centrality.supplier_rank(Dataset(spark, data_dir).flows)


_REFLECTION_STEP_SQL = """
SELECT t, i, diversity,
       if(stddev_pop(raw) OVER year < 1e-9, 0,
          (raw - avg(raw) OVER year) / stddev_pop(raw) OVER year) AS score
FROM (
    SELECT t, i, count(*) AS diversity, avg(heading_score) AS raw
    FROM (
        SELECT t, i, avg(score) OVER (PARTITION BY t, heading) AS heading_score
        FROM advantages JOIN {before} USING (t, i)
    ) GROUP BY t, i
) WINDOW year AS (PARTITION BY t)
"""

EXPORT_COMPLEXITY_SQL = f"""
WITH {TRADED_FLOWS_SQL},
advantages AS (
    SELECT t, i, heading
    FROM (SELECT t, i, left(k, 4) AS heading, sum(v) AS v FROM traded GROUP BY ALL)
    QUALIFY round(
        (v / sum(v) OVER (PARTITION BY t, i))
        / (sum(v) OVER (PARTITION BY t, heading) / sum(v) OVER (PARTITION BY t)), 9
    ) >= 1
),
step0 AS (SELECT t, i, count(*) AS score FROM advantages GROUP BY t, i),
{_build_iteration_ctes(_REFLECTION_STEP_SQL, 10)}
SELECT t, i, diversity, round(score, 8) AS complexity FROM step10
"""


def export_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute economic complexity per exporter and year using the method of reflections."""
    return complexity.export_complexity(Dataset(spark, data_dir).flows)


TRADING_CIRCLES_SQL = f"""
WITH RECURSIVE {TRADED_FLOWS_SQL},
ties AS (SELECT DISTINCT t, k, unnest([i, j]) AS a, unnest([j, i]) AS b FROM traded WHERE i <> j),
connected(t, k, origin, a) AS (
    SELECT t, k, a, a FROM ties GROUP BY t, k, a HAVING a < min(b)
    UNION
    SELECT t, k, origin, b FROM connected JOIN ties USING (t, k, a)
),
circles AS (SELECT t, k, a AS i, min(origin) AS circle_id FROM connected GROUP BY ALL)
SELECT t, k, circle_id, count(DISTINCT i) AS countries, sum(v) FILTER (i <> j) AS total_value
FROM circles LEFT JOIN traded USING (t, k, i) GROUP BY t, k, circle_id
"""


def product_trade_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the trade graph for each product and year."""
    return circles.trading_circles(Dataset(spark, data_dir).flows)


SUPPLY_HOPS_SQL = f"""
WITH RECURSIVE {TRADED_FLOWS_SQL},
edges AS (SELECT t, k, i, j, sum(v) AS v FROM traded WHERE i <> j GROUP BY ALL),
reached(t, k, i, source_country, hops) USING KEY (t, k, i) AS (
    SELECT t, k, i, i, 0 FROM edges GROUP BY t, k, i
    QUALIFY row_number() OVER (PARTITION BY t, k ORDER BY round(sum(v), 3) DESC, i) = 1
    UNION ALL
    SELECT t, k, j, source_country, hops + 1
    FROM (FROM reached JOIN edges USING (t, k, i))
    ANTI JOIN recurring.reached seen(t, k, j) USING (t, k, j)
)
SELECT t, k, i AS country, source_country, hops FROM reached WHERE hops > 0
"""


def supply_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries reachable from each product's top exporter, with minimum hop counts."""
    return reach.supply_hops(Dataset(spark, data_dir).flows)


_IPF_STEP_SQL = """
SELECT * REPLACE (v * imports / sum(v) OVER (PARTITION BY t, chapter, j) AS v)
FROM (SELECT * REPLACE (v * exports / sum(v) OVER (PARTITION BY t, chapter, i) AS v) FROM {before})
"""

PROJECTED_ROUTES_SQL = f"""
WITH {TRADED_FLOWS_SQL},
edges AS (SELECT t, left(k, 2) AS chapter, i, j, sum(v) AS v FROM traded GROUP BY ALL),
step0 AS (
    SELECT *, v AS previous_value FROM (SELECT * REPLACE (t + 1 AS t) FROM edges)
    JOIN (SELECT t, chapter, i, sum(v) AS exports FROM edges GROUP BY ALL) USING (t, chapter, i)
    JOIN (SELECT t, chapter, j, sum(v) AS imports FROM edges GROUP BY ALL) USING (t, chapter, j)
),
{_build_iteration_ctes(_IPF_STEP_SQL, 10)}
SELECT t, chapter, i, j, previous_value, v AS projected_value FROM step10
"""


def project_trade_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each chapter's trade matrix one year ahead from known country totals."""
    return projection.project_trade_matrix(Dataset(spark, data_dir).flows)


def trade_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each year's communities of countries with higher-than-expected internal trade."""
    return blocs.detect_trade_blocs(Dataset(spark, data_dir).flows)


def route_trade_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's actual trade with the value expected for its exporter and importer."""
    return potential.route_trade_potential(Dataset(spark, data_dir).flows)
