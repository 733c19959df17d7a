"""Data quality checks and join key discovery on the source tables."""

from pyspark.sql import DataFrame, SparkSession

from entrepot.operators import join_keys, quality
from entrepot.plans.cleanup import clean_flows
from entrepot.queries.views import FILLED_FLOWS_SQL, TRADED_FLOWS_SQL
from entrepot.sources.dataset import Dataset
from entrepot.storage.workspace import scratch_path

UNMATCHED_CODES_SQL = f"""
WITH {FILLED_FLOWS_SQL},
unknown AS (
    SELECT 'exporter' AS role, i::VARCHAR AS code, t, v
    FROM filled ANTI JOIN country_codes ON i = country_code
    UNION ALL
    SELECT 'importer', j::VARCHAR, t, v FROM filled ANTI JOIN country_codes ON j = country_code
    UNION ALL
    SELECT 'product', k, t, v FROM filled ANTI JOIN product_codes ON k = code
)
SELECT role, code, count(*) AS flow_rows, sum(v) AS total_value,
       min(t) AS first_year, max(t) AS last_year
FROM unknown GROUP BY ALL
"""


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes missing from the lookups, with the value excluded from name-based rankings."""
    dataset = Dataset(spark, data_dir)
    return quality.find_unmatched_codes(
        dataset.flows, dataset.countries, dataset.products
    )


PRODUCT_CODE_REPAIRS_SQL = f"""
WITH {FILLED_FLOWS_SQL}
SELECT k,
       (SELECT CASE WHEN count(DISTINCT code) = 1 THEN min(code) END FROM product_codes
        WHERE ltrim(upper(trim(code, ' ')), '0') = ltrim(upper(trim(k, ' ')), '0'))
           AS suggested_code,
       count(*) AS flow_rows, sum(v) AS total_value
FROM filled ANTI JOIN product_codes ON k = code WHERE k IS NOT NULL GROUP BY k
"""


def product_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest valid replacements for malformed product codes, with the trade value affected."""
    dataset = Dataset(spark, data_dir)
    return quality.suggest_product_code_repairs(dataset.flows, dataset.products)


CLEAN_FLOWS_SQL = f"""
WITH repairs AS ({PRODUCT_CODE_REPAIRS_SQL}),
variants AS (
    SELECT t, i, j, coalesce(suggested_code, k) AS code, v, if(isnan(q), NULL, q) AS tons,
           count(*) AS copies, count(suggested_code) AS repaired
    FROM trade_flows LEFT JOIN repairs USING (k) WHERE k IS NOT NULL AND NOT isnan(v) GROUP BY ALL
)
SELECT t, i, j, code AS k, sum(v) AS v, if(count(tons) = count(*), sum(tons), NULL) AS q,
       sum(copies)::BIGINT AS source_rows, sum(repaired)::BIGINT AS repaired_rows,
       source_rows - count(*) AS dropped_copies
FROM variants GROUP BY t, i, j, code
"""


def clean_flow_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair codes, drop duplicates and return one row per flow key. Quarantine invalid rows."""
    dataset = Dataset(spark, data_dir)
    return clean_flows(
        dataset.flows, dataset.products, output or scratch_path(spark, "cleanup")
    ).clean


LOOKUP_FANOUT_SQL = f"""
WITH {FILLED_FLOWS_SQL},
weighted AS (
    SELECT t, v,
           greatest(1, (SELECT count(*) FROM country_codes WHERE country_code = i))
           * greatest(1, (SELECT count(*) FROM country_codes WHERE country_code = j))
           * greatest(1, (SELECT count(*) FROM product_codes WHERE code = k)) AS weight
    FROM filled
)
SELECT t, count(*) AS flow_rows, count(*) FILTER (weight > 1) AS multiplied_rows,
       sum(weight)::BIGINT AS joined_rows, sum(v) AS flow_value, sum(v * weight) AS joined_value
FROM weighted GROUP BY t
"""


def lookup_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how join fan-out from duplicate lookup keys inflates yearly row counts and value."""
    dataset = Dataset(spark, data_dir)
    return quality.compute_lookup_fanout(
        dataset.flows, dataset.countries, dataset.products
    )


REPEATED_FLOW_KEYS_SQL = """
SELECT t, i, j, k, count(*) AS row_count, count(DISTINCT (v, q)) AS variant_count,
       min(v) AS min_v, max(v) AS max_v, sum(v) AS total_value
FROM (SELECT * REPLACE (if(isnan(v), NULL, v) AS v, if(isnan(q), NULL, q) AS q) FROM trade_flows)
GROUP BY t, i, j, k HAVING count(*) > 1
"""


def repeated_flow_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flow keys, distinguishing exact duplicates from conflicting measures."""
    return quality.find_duplicate_keys(Dataset(spark, data_dir).flows)


MEASURE_COMPLETENESS_SQL = """
SELECT t, i, count(*) AS flow_rows,
       count(*) - count(v) AS missing_v, count(*) - count(q) AS missing_q,
       count(*) FILTER (v = 0) AS zero_v, count(*) FILTER (q = 0) AS zero_q,
       count(*) - count(k) AS missing_k,
       coalesce(sum(v) FILTER (q > 0), 0) / nullif(sum(v), 0) AS quantified_share
FROM (SELECT * REPLACE (if(isnan(v), NULL, v) AS v, if(isnan(q), NULL, q) AS q) FROM trade_flows)
GROUP BY t, i
"""


def measure_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing measures and reported zeros per year and exporter."""
    return quality.measure_completeness(Dataset(spark, data_dir).flows)


UNIT_VALUE_OUTLIERS_SQL = f"""
WITH {TRADED_FLOWS_SQL}
SELECT *, v / q AS unit_value, median(v / q) OVER (PARTITION BY k) AS median_unit_value
FROM traded WHERE q > 0
QUALIFY count(*) OVER (PARTITION BY k) >= 10
    AND round(unit_value / median_unit_value, 9) NOT BETWEEN 0.01 AND 100
"""


def unit_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flows whose value per ton differs from the product median by a factor of over 100."""
    return quality.find_unit_value_outliers(Dataset(spark, data_dir).flows)


REPORTING_GAPS_SQL = f"""
WITH {FILLED_FLOWS_SQL},
years AS (SELECT i, t, sum(v) AS v FROM filled GROUP BY ALL)
SELECT a.i, a.t + 1 AS first_missing, b.t - 1 AS last_missing,
       a.v AS value_before, b.v AS value_after
FROM years a ASOF JOIN years b ON a.i = b.i AND a.t < b.t
WHERE b.t > a.t + 1
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing years between each exporter's reported years."""
    return quality.find_reporting_gaps(Dataset(spark, data_dir).flows)


JOIN_KEY_CANDIDATES_SQL = """
WITH main(name, type, items) AS (
    SELECT 't', 'bigint', list(t::VARCHAR) FROM trade_flows
    UNION ALL SELECT 'i', 'bigint', list(i::VARCHAR) FROM trade_flows
    UNION ALL SELECT 'j', 'bigint', list(j::VARCHAR) FROM trade_flows
    UNION ALL SELECT 'k', 'string', list(k) FROM trade_flows
),
aux(source, name, type, items) AS (
    SELECT 'country_codes', 'country_code', 'bigint', list(country_code::VARCHAR) FROM country_codes
    UNION ALL
    SELECT 'country_codes', 'country_name', 'string', list(country_name) FROM country_codes
    UNION ALL
    SELECT 'country_codes', 'country_iso2', 'string', list(country_iso2) FROM country_codes
    UNION ALL
    SELECT 'country_codes', 'country_iso3', 'string', list(country_iso3) FROM country_codes
    UNION ALL SELECT 'product_codes', 'code', 'string', list(code) FROM product_codes
    UNION ALL SELECT 'product_codes', 'description', 'string', list(description) FROM product_codes
)
SELECT main.name AS main_column, aux.source AS aux_table, aux.name AS aux_column,
       coalesce(list_unique(main.items), 0)::BIGINT AS main_distinct,
       coalesce(list_unique(aux.items), 0)::BIGINT AS aux_distinct,
       coalesce(list_unique(list_intersect(main.items, aux.items)), 0)::BIGINT AS shared_values,
       shared_values / nullif(main_distinct, 0) AS score,
       coalesce(score >= 0.9, false) AS suggested
FROM main JOIN aux USING (type)
"""


def join_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact join key overlap for each pair of flow and lookup columns of the same type."""
    dataset = Dataset(spark, data_dir)
    lookups = {name: dataset.table(name) for name in ("country_codes", "product_codes")}
    return join_keys.score_key_candidates(dataset.flows, lookups)


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate join key overlap between the flows and the revision and lookup tables."""
    dataset = Dataset(spark, data_dir)
    table_names = ("flow_revisions", "country_codes", "product_codes")
    return join_keys.estimate_key_overlap(
        dataset.flows, {name: dataset.table(name) for name in table_names}
    )
