"""The main job: process a release folder into enriched data, a summary and a run record."""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from entrepot.operators.cleaning import fill_missing_measures
from entrepot.operators.enrichment import enrich, apply_lookup_fanout, sample_enriched
from entrepot.operators.sampling import DEFAULT_SEED, StratifiedSampler
from entrepot.operators.summary import Summary
from entrepot.scaling.skew import MAX_SAMPLE_FRACTION, Probe
from entrepot.sinks.formats import (
    validate_format,
    output_base,
    write_report,
    write_table,
)
from entrepot.sources.flow_files import (
    FileCheck,
    check_files,
    keep_sound,
    read_sound_files,
)
from entrepot.sources.folder import FLOW_MARKER, ReleaseFolder, FileRole
from entrepot.sources.lookup_files import read_countries, read_products
from entrepot.sources.outputs import read_parquet
from entrepot.storage.files import SharedPath
from entrepot.storage.workspace import checkpoint_df, materialize_to_parquet

logger = logging.getLogger(__name__)

DEFAULT_FRACTION = 0.01

RUN_RECORD_DDL = """
    input_directory string, output_file string, file_format string, use_sample boolean,
    sample_fraction double, seed long, total_rows_processed long, total_files_processed long,
    files_failed long
"""


@dataclass(frozen=True)
class RunRecord:
    """Audit record of a run's settings and counts.

    ``total_rows_processed`` counts the rows written. ``total_files_processed`` counts all flow
    files, including the ``files_failed`` that were skipped.
    """

    input_directory: str
    output_file: str
    file_format: str
    use_sample: bool
    sample_fraction: float | None
    seed: int
    total_rows_processed: int
    total_files_processed: int
    files_failed: int


@dataclass(frozen=True)
class RunResult:
    """A run's output paths, audit record and file validation results."""

    data_path: str
    summary_path: str
    record_path: str
    record: RunRecord
    checks: list[FileCheck]


def log_progress(percent: int, message: str) -> None:
    """Log a run's progress. This is the default progress callback."""
    logger.info("%3d%% %s", percent, message)


def process_folder(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    *,
    use_sample: bool = True,
    sample_fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    file_format: str = "parquet",
    flow_marker: str = FLOW_MARKER,
    on_progress: Callable[[int, str], None] = log_progress,
) -> RunResult:
    """Validate, enrich and optionally sample the flow files in ``input_dir``.

    Writes ``<base>.<format>``, ``<base>_summary.csv`` and finally ``<base>_metadata.json``, where
    ``<base>`` is ``output_path`` without its suffix. Existing output is overwritten. The summary
    describes the written rows, so sample totals are not extrapolated.

    A flow file with an invalid header or any invalid record is reported and skipped entirely.

    Raises:
        FileNotFoundError: the country or product lookup is missing.
        ValueError: a setting is invalid, a country code is not an integer, or there are no valid
            flow files.
    """
    validate_format(file_format)
    sampler = StratifiedSampler(sample_fraction, seed)

    folder = ReleaseFolder(spark, input_dir, flow_marker)
    base = output_base(output_path)
    summary_path = f"{base}_summary.csv"
    record_path = f"{base}_metadata.json"
    for path in (f"{base}.{file_format}", summary_path):
        if SharedPath(spark, path).holds_any(folder.files):
            raise ValueError(f"Writing {path} would replace the input")

    products = read_products(folder)
    countries = read_countries(folder)
    on_progress(10, "Read the lookups")

    # Retain a small random sample during validation so the sampler can detect skewed strata.
    probe_fraction = MAX_SAMPLE_FRACTION if use_sample else 0
    checks = check_files(spark, folder.csv_files(FileRole.FLOWS), probe_fraction)
    valid_files = keep_sound(checks)
    if not valid_files:
        raise ValueError(f"{input_dir} has no sound flow file")
    on_progress(35, f"Found {len(valid_files)} of {len(checks)} flow files sound")

    flows = fill_missing_measures(
        read_sound_files(spark, valid_files).drop("file_path")
    )
    # The summary needs a second pass, and reading back the Parquet output is cheapest. For other
    # formats, materialize the sample or the unenriched flows to avoid parsing the CSV again.
    is_parquet = file_format == "parquet"
    if use_sample:
        record_count = sum(check.record_count for check in checks if check.sound)
        read_sample = partial(read_sound_files, spark, valid_files)
        probe = Probe(
            record_count, lambda fraction: fill_missing_measures(read_sample(fraction))
        )
        output_df = sample_enriched(flows, countries, products, sampler, probe)
        output_df = summary_input = (
            output_df if is_parquet else checkpoint_df(output_df)
        )
    else:
        flows = flows if is_parquet else materialize_to_parquet(flows)
        output_df = enrich(flows, countries, products)
        summary_input = apply_lookup_fanout(flows, countries, products)
    data_path = write_table(output_df, output_path, file_format)
    if is_parquet:
        summary_input = read_parquet(spark, data_path, output_df.schema)
    on_progress(80, f"Wrote the data to {data_path}")

    if use_sample:
        summary = Summary.of_named_rows(summary_input)
    else:
        summary = Summary.of_codes(summary_input, countries, products)
    write_report(summary.report(), summary_path)
    on_progress(95, f"Wrote the summary to {summary_path}")

    record = RunRecord(
        input_directory=input_dir,
        output_file=data_path,
        file_format=file_format,
        use_sample=use_sample,
        sample_fraction=sample_fraction if use_sample else None,
        seed=seed,
        total_rows_processed=summary.row_count(),
        total_files_processed=len(checks),
        files_failed=len(checks) - len(valid_files),
    )
    record_json = json.dumps(asdict(record), indent=2)
    SharedPath(spark, record_path).write_bytes(f"{record_json}\n".encode())
    on_progress(100, f"Wrote the run record to {record_path}")
    return RunResult(data_path, summary_path, record_path, record, checks)


def read_run_records(spark: SparkSession, pattern: str) -> DataFrame:
    """Read run records matching the path or glob ``pattern`` into an audit table, one row each."""
    return spark.read.schema(RUN_RECORD_DDL).json(
        pattern, multiLine=True, mode="FAILFAST"
    )
