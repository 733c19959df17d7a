"""Tests for year-over-year aggregation on inputs too large for a single partition."""

from pyspark.sql import functions as F

from entrepot.analytics.dynamics import trade_margins
from entrepot.operators.selections import sum_with_previous_year
from entrepot.schemas import LINK_KEY
from entrepot.storage.workspace import materialize_to_parquet
from tests.costs import collect_plan_metrics
from tests.support import assert_same_rows


def create_large_flows_df(spark, importer_expr: str):
    columns = [
        "2020 + id % 2 AS t",
        "1L AS i",
        f"{importer_expr} AS j",
        "'A' AS k",
        "1D AS v",
    ]
    return materialize_to_parquet(spark.range(500_000).selectExpr(*columns))


def test_link_aggregation_bounds_partition_size_regardless_of_shuffle_config(
    spark, settings
):
    settings("spark.sql.shuffle.partitions", "1")
    links = sum_with_previous_year(create_large_flows_df(spark, "id"), *LINK_KEY)
    partition_sizes = [
        size for _, size in links.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) <= 800_000


def test_skewed_link_is_aggregated_before_shuffle(spark):
    margins = trade_margins(create_large_flows_df(spark, "least(id, 1000)"))
    assert (
        sum(collect_plan_metrics(margins, "Exchange", "shuffleRecordsWritten")) < 3000
    )
    assert_same_rows(
        margins, [(2021, 1, 500, 500.0, 500, 500.0, 1, 249_500.0, 249_500.0)]
    )
