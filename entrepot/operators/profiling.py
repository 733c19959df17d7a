"""Profile CSV files: infer column types from all records and collect sample values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from entrepot.functions import fields
from entrepot.sources.folder import CsvFile
from entrepot.sources.metadata import create_metadata_df
from entrepot.sources.records import (
    read_first_records,
    header_columns,
    read_records,
    with_file_metadata,
)

PREVIEW_LENGTH = 5

# Bit flags for the types a field can be parsed as. A column's mask is the AND of its fields' masks.
FITS_BIGINT, FITS_DOUBLE, FITS_BOOLEAN = 1, 2, 4


def compatible_type_mask(text: Column) -> Column:
    """Return the bitmask of types compatible with a trimmed field, or null if it is missing.

    Digit strings with a leading zero are treated as codes, since a numeric cast would drop the zero.
    """
    return (
        F.when(fields.is_missing(text), None)
        .when(text.startswith("0") & fields.is_full_match(text, "0[0-9]++"), 0)
        .when(
            ~text.contains(".") & fields.to_integer(text).isNotNull(),
            FITS_BIGINT | FITS_DOUBLE,
        )
        .when(fields.is_number(text), FITS_DOUBLE)
        .when(fields.is_full_match(text, "(?i:true|false)"), FITS_BOOLEAN)
        .otherwise(0)
    )


def infer_narrowest_type(type_mask: Column) -> Column:
    """Aggregate :func:`compatible_type_mask` into a type name. All-missing columns are double."""
    common_mask = F.coalesce(F.bit_and(type_mask), F.lit(FITS_DOUBLE))
    return (
        F.when(common_mask.bitwiseAND(FITS_BIGINT) > 0, "bigint")
        .when(common_mask.bitwiseAND(FITS_DOUBLE) > 0, "double")
        .when(common_mask.bitwiseAND(FITS_BOOLEAN) > 0, "boolean")
        .otherwise("string")
    )


def explode_fields(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode records into one row per field, with a 1-based ``ordinal`` and trimmed ``text``."""
    exploded = records.select("file_path", *extra_columns, F.posexplode("fields"))
    ordinal = F.col("pos") + 1
    text = fields.unquote_field(F.col("col"))
    return exploded.select(
        "file_path", *extra_columns, ordinal.alias("ordinal"), text.alias("text")
    )


def infer_column_types(
    spark: SparkSession, files: Sequence[CsvFile], max_records: int | None = None
) -> DataFrame:
    """Infer the narrowest ``data_type`` per file and column, with the ``record_count`` examined.

    Records whose field count differs from the header's are skipped. Columns with no records default
    to string. For a faster estimate, ``max_records`` limits inference to each file's first records.
    """
    if max_records is None:
        records = read_records(spark, files).filter("complete")
    else:
        records = read_first_records(spark, files, max_records, only_complete=True)
    inferred_types = (
        explode_fields(records)
        .groupBy("file_path", "ordinal")
        .agg(
            infer_narrowest_type(compatible_type_mask(F.col("text"))).alias(
                "data_type"
            ),
            F.count("*").alias("record_count"),
        )
    )
    column_types = header_columns(spark, files).join(
        inferred_types, ["file_path", "ordinal"], "left"
    )
    return column_types.fillna({"data_type": "string", "record_count": 0})


def profile(
    spark: SparkSession, files: Sequence[CsvFile], max_records: int | None = None
) -> DataFrame:
    """Add ``samples`` to :func:`infer_column_types`: each column's first values, null if missing."""
    first_records = read_first_records(spark, files, PREVIEW_LENGTH, only_complete=True)
    entry = F.struct("row_no", fields.normalize_nulls(F.col("text")).alias("value"))
    samples = (
        explode_fields(first_records, "row_no")
        .groupBy("file_path", "ordinal")
        .agg(F.sort_array(F.collect_list(entry))["value"].alias("samples"))
    )
    return (
        infer_column_types(spark, files, max_records)
        .join(samples, ["file_path", "ordinal"], "left")
        .withColumn("samples", F.coalesce("samples", F.array()))
    )


def preview(
    spark: SparkSession, files: Sequence[CsvFile], length: int = PREVIEW_LENGTH
) -> DataFrame:
    """Return each file's first records, one row per header field, null if missing or absent."""
    text = fields.unquote_field(F.get("fields", F.col("ordinal") - 1))
    return (
        read_first_records(spark, files, length)
        .join(header_columns(spark, files), "file_path")
        .withColumn("field_text", fields.normalize_nulls(text))
        .select("file_path", "row_no", "ordinal", "column_name", "field_text")
    )


def count_skipped_records(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Count each file's records whose field count is equal to, below or above its header's.

    ``first_skipped`` is the 1-based record number of the file's first malformed record.
    """
    header_widths = [(file.name, len(file.columns)) for file in files]
    width_diff = F.size("fields") - F.col("width")
    record_number = F.col("position.number")
    counts = {
        "record_count": F.count("*"),
        "kept_records": F.count_if(width_diff == 0),
        "short_records": F.count_if(width_diff < 0),
        "long_records": F.count_if(width_diff > 0),
    }
    pos_in_block = (
        F.min(F.when(width_diff != 0, record_number)) - F.min(record_number) + 1
    )
    running_count = F.sum("record_count").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    file_counts = (
        with_file_metadata(read_records(spark, files), header_widths, "width int")
        .groupBy("file_path", "position.block")
        .agg(
            pos_in_block.alias("in_block"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .withColumn("place", running_count - F.col("record_count") + F.col("in_block"))
        .groupBy("file_path")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.min("place").alias("first_skipped"),
        )
    )
    file_paths = create_metadata_df(
        spark, [(file.name,) for file in files], "file_path string"
    )
    return file_paths.join(file_counts, "file_path", "left").fillna(0, list(counts))


def compute_column_stats(df: DataFrame, group_col: Column) -> DataFrame:
    """Compute row count, null count and numeric min/max per group and column of a typed table."""

    def build_stats_sql(ordinal: int, data_type: DataType) -> str:
        numeric_expr = (
            f"double({f'c{ordinal}' if isinstance(data_type, NumericType) else 'NULL'})"
        )
        return f"""struct(
            {ordinal} AS ordinal, count(*) AS row_count, count(*) - count(c{ordinal}) AS null_count,
            min({numeric_expr}) AS min_number, max({numeric_expr}) AS max_number)"""

    column_types = dict(enumerate((column.dataType for column in df.schema), 1))
    stats_sql = ", ".join(build_stats_sql(*column) for column in column_types.items())
    return (
        df.select(group_col, "*")
        .toDF("group", *(f"c{ordinal}" for ordinal in column_types))
        .groupBy("group")
        .agg(F.expr(f"array({stats_sql})").alias("entries"))
        .select("group", F.inline("entries"))
    )
