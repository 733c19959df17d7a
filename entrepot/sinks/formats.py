"""Table writers for the supported formats. Each output is a directory of part files."""

import posixpath

from pyspark.sql import DataFrame

from entrepot.sinks.feather import write_feather

# RFC 4180: embedded quotes are doubled, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so each part file must be small enough for one task to read.
MAX_CSV_RECORDS_PER_FILE = 2_000_000


def write_parquet(rows: DataFrame, path: str) -> None:
    """Write Parquet files, preserving all data types."""
    rows.write.mode("overwrite").parquet(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files, each with a header. Nulls are written as empty fields."""
    writer = rows.write.mode("overwrite").options(**CSV_DIALECT)
    writer.option("maxRecordsPerFile", MAX_CSV_RECORDS_PER_FILE).csv(path)


WRITERS = {"parquet": write_parquet, "csv": write_csv, "feather": write_feather}


def validate_format(file_format: str) -> None:
    """Raise ValueError if the format is not supported."""
    if file_format not in WRITERS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {', '.join(WRITERS)}"
        )


def output_base(output_path: str) -> str:
    """Return the output path without its extension, used as the prefix for all files of a run."""
    return posixpath.splitext(output_path.rstrip("/"))[0]


def write_table(rows: DataFrame, output_path: str, file_format: str = "parquet") -> str:
    """Write to ``<base>.<file_format>``, overwriting existing output, and return that path."""
    validate_format(file_format)
    path = f"{output_base(output_path)}.{file_format}"
    WRITERS[file_format](rows, path)
    return path


def write_report(report_df: DataFrame, path: str) -> None:
    """Write a small report as a single CSV file, sorted by ``pos`` and with that column dropped."""
    write_csv(report_df.repartition(1).sortWithinPartitions("pos").drop("pos"), path)
