"""Queries that apply the revision feed to the trade flows table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrepot.functions.measures import total
from entrepot.operators.revisions import build_revision_history
from entrepot.plans.updates import ExporterTotals, merge_revisions, store_flows
from entrepot.queries.stored import write_and_read_back
from entrepot.queries.views import FILLED_FLOWS_SQL, LATEST_REVISIONS_SQL
from entrepot.sources.dataset import Dataset
from entrepot.storage.workspace import scratch_path

REVISED_FLOWS_SQL = f"""
WITH {FILLED_FLOWS_SQL}, {LATEST_REVISIONS_SQL}
SELECT f.*, NULL::BIGINT AS revision_id
FROM filled f ANTI JOIN winners w
    ON f.t = w.t AND f.i = w.i AND f.j = w.j AND f.k IS NOT DISTINCT FROM w.k
UNION ALL
SELECT t, i, j, k, coalesce(v, 0), coalesce(q, 0), revision_id FROM winners WHERE NOT withdrawn
"""


def merge_flow_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the flows to an updatable table, merge all revisions into it, and return the result."""
    dataset = Dataset(spark, data_dir)
    table = store_flows(dataset.flows, output or scratch_path(spark, "flows"))
    merge_revisions(table, dataset.revisions)
    return table.read()


REVISION_HISTORY_SQL = """
SELECT revision_id, t, i, j, k,
       CASE WHEN NOT withdrawn THEN if(isnan(v), NULL, v) END AS v,
       CASE WHEN NOT withdrawn THEN if(isnan(q), NULL, q) END AS q,
       withdrawn, row_number() OVER versions::INT AS version_no,
       revised_at AS valid_from, lead(revised_at) OVER versions AS valid_to
FROM (SELECT DISTINCT * FROM flow_revisions)
WINDOW versions AS (PARTITION BY t, i, j, k ORDER BY revised_at, revision_id)
"""


def flow_revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return every version of each revised flow with its validity period (SCD Type 2)."""
    return write_and_read_back(
        build_revision_history(Dataset(spark, data_dir).revisions), output, "history"
    )


EXPORTER_TOTALS_BY_BATCH_SQL = f"""
WITH {FILLED_FLOWS_SQL},
revisions AS (
    SELECT *, CASE WHEN withdrawn THEN 0 ELSE coalesce(if(isnan(v), NULL, v), 0) END AS value
    FROM flow_revisions
),
keys AS (
    SELECT t, i, j, k, sum(v) AS stored FROM filled GROUP BY ALL
    UNION ALL BY NAME
    SELECT t, i, j, k,
           last(value ORDER BY revised_at, revision_id) FILTER (published_at < '2024-07-01')
               AS midway,
           last(value ORDER BY revised_at, revision_id) AS final
    FROM revisions GROUP BY t, i, j, k
)
SELECT t, i, round(sum(coalesce(stored, 0)), 3) AS value_before,
       round(sum(coalesce(midway, stored, 0)), 3) AS value_midway,
       round(sum(coalesce(final, stored, 0)), 3) AS value_after
FROM (
    SELECT t, i, max(stored) AS stored, max(midway) AS midway, max(final) AS final
    FROM keys GROUP BY t, i, j, k
) GROUP BY t, i
"""


def refresh_exporter_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Build yearly exporter totals and incrementally update them with two batches of revisions.

    Returns one column per snapshot: the initial totals, the totals after revisions published
    before ``cutoff``, and the totals after all revisions.
    """
    dataset = Dataset(spark, data_dir)
    exporter_totals = ExporterTotals(
        dataset.flows, output or scratch_path(spark, "totals")
    )
    is_before_cutoff = F.col("published_at") < F.lit(cutoff).cast("timestamp_ntz")
    snapshots_df = exporter_totals.read().withColumnRenamed(
        "total_value", "value_before"
    )
    for col_name, batch_filter in (
        ("value_midway", is_before_cutoff),
        ("value_after", ~is_before_cutoff),
    ):
        exporter_totals.apply(dataset.revisions.filter(batch_filter))
        updated_df = exporter_totals.read().withColumnRenamed("total_value", col_name)
        snapshots_df = snapshots_df.unionByName(updated_df, allowMissingColumns=True)
    return snapshots_df.groupBy("t", "i").agg(
        *(total(c).alias(c) for c in snapshots_df.columns[2:])
    )
