"""Streaming jobs that maintain tables from the revision feed.

Revisions and their duplicates may arrive arbitrarily late, so there is no watermark. Seen IDs are
kept in state, which the RocksDB state store holds on disk under the recommended configuration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from entrepot.functions.measures import total
from entrepot.operators.cleaning import fill_missing_measures
from entrepot.operators.enrichment import enrich
from entrepot.operators.revisions import select_effective_revisions, winning_revisions
from entrepot.schemas import FLOW_COLUMNS
from entrepot.storage.layers import LayeredTable
from entrepot.streaming.runner import StreamTarget

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


def enriched_revisions(
    revisions: DataFrame,
    countries: DataFrame,
    products: DataFrame,
    target: StreamTarget,
) -> StreamingQuery:
    """Append deduplicated, enriched revisions to a plain Parquet table at ``target.table_path``."""
    columns = ("revision_id", *FLOW_COLUMNS, "withdrawn")
    deduplicated_df = _deduplicate_revisions(revisions.select(*columns))
    enriched_df = enrich(fill_missing_measures(deduplicated_df), countries, products)
    output_df = enriched_df.select(
        *columns, "exporter_name", "importer_name", "description"
    )
    return target.start(
        output_df.writeStream.format("parquet").option("path", target.table_path)
    )


def open_current_figures_table(
    spark: SparkSession, target: StreamTarget
) -> LayeredTable:
    """Return the table maintained by :func:`current_figures`."""
    return LayeredTable(target.table(spark), winning_revisions)


def current_figures(revisions: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert the effective revision for each revised key. Batch replays are idempotent."""

    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        open_current_figures_table(batch_df.sparkSession, target).add(
            select_effective_revisions(batch_df)
        )

    return target.start(revisions.writeStream.foreachBatch(upsert))


def daily_revisions(revisions: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Publish revision, withdrawal and late-arrival metrics per exporter and revision date."""
    is_late = F.col("published_at") > F.col("revised_at") + F.expr(
        LATE_ARRIVAL_THRESHOLD
    )
    daily_metrics = (
        _deduplicate_revisions(revisions.drop("t", "j", "k", "q"))
        .groupBy(F.col("revised_at").cast("date").alias("revised_day"), "i")
        .agg(
            F.count("*").alias("revisions"),
            F.count_if("withdrawn").alias("withdrawals"),
            F.count_if(is_late).alias("late_revisions"),
            total("v", where=~F.col("withdrawn")).alias("revised_value"),
        )
    )
    return target.publish(daily_metrics)


def _deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Deduplicate revisions by ``revision_id``.

    Streaming deduplication shuffles every duplicate to its ID's task, with no map-side combine.
    Deduplicating each Arrow batch first prevents a frequently resent revision from causing skew.
    """
    return revisions.mapInArrow(
        _deduplicate_within_batches, revisions.schema
    ).dropDuplicates(["revision_id"])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["revision_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
