"""Apply revisions to stored flows.

The latest revision of each key takes precedence, with ties broken by the highest id. Publication
order is irrelevant, so every operator here is idempotent: replaying revisions or batching them
differently produces the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrepot.functions.measures import nan_to_null
from entrepot.operators.cleaning import fill_missing_measures
from entrepot.scaling.keyed import MaterializedTable
from entrepot.scaling.skew import (
    MIN_SLICE_ROWS,
    find_skewed_groups,
    with_group_positions,
)
from entrepot.schemas import FLOW_COLUMNS, FLOW_KEY, MEASURES

PRECEDENCE_COLUMNS = ("revised_at", "revision_id")


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per key. Partial aggregation deduplicates before the shuffle."""
    payload_columns = [
        name
        for name in revisions.columns
        if name not in (*FLOW_KEY, *PRECEDENCE_COLUMNS)
    ]
    latest = F.max(F.struct(*PRECEDENCE_COLUMNS, *payload_columns)).alias("winner")
    return revisions.groupBy(*FLOW_KEY).agg(latest).select(*FLOW_KEY, "winner.*")


def effective_measures() -> list[Column]:
    """Return a revision's ``v`` and ``q``, null where they are missing or the key is withdrawn."""
    return [
        F.when(~F.col("withdrawn"), nan_to_null(name)).alias(name) for name in MEASURES
    ]


def select_effective_revisions(revisions: DataFrame) -> DataFrame:
    """Select each revision's key, precedence columns, withdrawal flag and effective measures."""
    return revisions.select(
        *FLOW_KEY, *PRECEDENCE_COLUMNS, "withdrawn", *effective_measures()
    )


def apply_latest_revisions(
    flows: DataFrame, latest_revisions: MaterializedTable
) -> DataFrame:
    """Upsert the latest revisions, replacing all rows of each key and deleting withdrawn keys.

    Upserted rows carry their ``revision_id``. Missing measures are filled with 0.
    """
    unchanged = latest_revisions.join_to(flows, FLOW_KEY, "left_anti")
    upserts = latest_revisions.rows.filter(~F.col("withdrawn")).select(
        *FLOW_COLUMNS, "revision_id"
    )
    return fill_missing_measures(
        unchanged.unionByName(upserts, allowMissingColumns=True)
    )


def build_revision_history(
    revisions: DataFrame, min_slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history per key, each version valid from its revision until the next."""
    skewed = find_skewed_groups(
        revisions, FLOW_KEY, PRECEDENCE_COLUMNS, min_slice_rows=min_slice_rows
    )
    versions = select_effective_revisions(revisions).distinct()
    return with_group_positions(versions, FLOW_KEY, PRECEDENCE_COLUMNS, skewed).select(
        "revision_id",
        *FLOW_COLUMNS,
        "withdrawn",
        (F.col("rows_before") + 1).cast("int").alias("version_no"),
        F.col("revised_at").alias("valid_from"),
        F.col("successor.revised_at").alias("valid_to"),
    )
