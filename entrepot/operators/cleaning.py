"""Fill missing values in trade flows and count the tokens that represent them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.functions.fields import is_missing
from entrepot.functions.measures import missing_to_zero
from entrepot.schemas import FLOW_COLUMNS, MEASURES


def fill_missing_measures(flows: DataFrame) -> DataFrame:
    """Fill missing values and quantities with 0, making them indistinguishable from true zeros."""
    return flows.withColumns(
        {measure: missing_to_zero(measure) for measure in MEASURES}
    )


def count_missing_tokens(raw_flows: DataFrame) -> DataFrame:
    """Count the occurrences of each missing-value token per file and flow column."""
    return (
        raw_flows.unpivot("file_path", list(FLOW_COLUMNS), "column_name", "token")
        .filter(is_missing(F.col("token")))
        .groupBy("file_path", "column_name", "token")
        .agg(F.count("*").alias("field_count"))
    )
