"""Streaming queries that process all available data in the source tables, then stop.

When rerun with the same ``output``, each query resumes from its checkpoint and reads only the
part files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from entrepot.queries.views import FILLED_FLOWS_SQL, LATEST_REVISIONS_SQL
from entrepot.sources.dataset import Dataset
from entrepot.storage.files import literal_path
from entrepot.storage.workspace import scratch_path
from entrepot.streaming import flows, revisions
from entrepot.streaming.runner import StreamTarget

ENRICHED_REVISIONS_SQL = """
SELECT revision_id, t, i, j, k,
       coalesce(if(isnan(v), NULL, v), 0) AS v, coalesce(if(isnan(q), NULL, q), 0) AS q,
       withdrawn, e.country_name AS exporter_name, m.country_name AS importer_name, description
FROM (SELECT DISTINCT * FROM flow_revisions)
LEFT JOIN country_codes e ON i = e.country_code
LEFT JOIN country_codes m ON j = m.country_code
LEFT JOIN product_codes ON k = code
"""


def stream_enrich_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the revision stream and enrich it with country names and product descriptions."""
    dataset = Dataset(spark, data_dir)
    target = _target(spark, output)
    stream_df = dataset.stream("flow_revisions")
    revisions.enriched_revisions(
        stream_df, dataset.countries, dataset.products, target
    ).awaitTermination()
    return spark.read.parquet(literal_path(target.table_path))


CURRENT_FIGURES_SQL = f"""
WITH {LATEST_REVISIONS_SQL}
SELECT t, i, j, k, revision_id, withdrawn,
       CASE WHEN NOT withdrawn THEN v END AS v, CASE WHEN NOT withdrawn THEN q END AS q
FROM winners
"""


def stream_current_figures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest value and quantity for each flow in the revision stream."""
    dataset = Dataset(spark, data_dir)
    target = _target(spark, output)
    revisions.current_figures(
        dataset.stream("flow_revisions"), target
    ).awaitTermination()
    return revisions.open_current_figures_table(spark, target).read().drop("revised_at")


DAILY_REVISIONS_SQL = """
SELECT revised_at::DATE AS revised_day, i, count(*) AS revisions,
       count(*) FILTER (withdrawn) AS withdrawals,
       count(*) FILTER (published_at > revised_at + INTERVAL 24 HOURS) AS late_revisions,
       coalesce(sum(if(isnan(v), NULL, v)) FILTER (NOT withdrawn), 0) AS revised_value
FROM (SELECT DISTINCT * FROM flow_revisions) GROUP BY ALL
"""


def stream_daily_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count revisions, withdrawals and late arrivals per exporter and revision date."""
    dataset = Dataset(spark, data_dir)
    target = _target(spark, output)
    revisions.daily_revisions(
        dataset.stream("flow_revisions"), target
    ).awaitTermination()
    return target.table(spark).read()


YEARLY_METRICS_SQL = f"""
WITH {FILLED_FLOWS_SQL}
SELECT t, count(*) AS flow_rows, sum(v) AS total_value,
       count(DISTINCT i) + count(DISTINCT j) AS unique_countries,
       count(DISTINCT k) AS unique_products
FROM filled GROUP BY t
"""


def stream_yearly_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute yearly totals and exact distinct counts from the flow stream."""
    dataset = Dataset(spark, data_dir)
    target = _target(spark, output)
    flows.yearly_metrics(dataset.stream("trade_flows"), target).awaitTermination()
    return target.table(spark).read()


YEARLY_TOP_PRODUCTS_SQL = f"""
WITH {FILLED_FLOWS_SQL}
SELECT t,
       row_number() OVER (PARTITION BY t ORDER BY round(sum(v), 3) DESC, k, description)::INT
           AS pos,
       k, description, sum(v) AS total_value
FROM filled JOIN product_codes ON k = code
WHERE description IS NOT NULL GROUP BY t, k, description QUALIFY pos <= 10
"""


def stream_top_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each year's top ten products by value from the flow stream."""
    dataset = Dataset(spark, data_dir)
    target = _target(spark, output)
    flows.top_products(
        dataset.stream("trade_flows"), dataset.products, target
    ).awaitTermination()
    return target.table(spark).read()


def stream_stratum_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Uniformly sample five flows per year, exporter and importer from the flow stream."""
    dataset = Dataset(spark, data_dir)
    target = _target(spark, output)
    flows.stratum_sample(dataset.stream("trade_flows"), target).awaitTermination()
    return (
        target.table(spark)
        .read()
        .select("t", "i", "j", "slot", "stratum_rows", "k", "v", "q")
    )


def _target(spark: SparkSession, output: str | None) -> StreamTarget:
    return StreamTarget(output or scratch_path(spark, "stream"))
