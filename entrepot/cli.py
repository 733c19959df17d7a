"""Command-line interface: ``python -m entrepot <command>``."""

import argparse
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from entrepot.operators.join_keys import suggest_file_keys
from entrepot.operators.profiling import preview, profile, count_skipped_records
from entrepot.operators.sampling import DEFAULT_SEED
from entrepot.plans.catalog import refresh_catalog
from entrepot.plans.conversion import convert_folder
from entrepot.plans.dataset_build import build_dataset
from entrepot.plans.folder_load import FolderLoad
from entrepot.plans.folder_run import DEFAULT_FRACTION, process_folder
from entrepot.plans.quarantine import quarantine_folder
from entrepot.session import build_session
from entrepot.sinks.formats import WRITERS, write_table
from entrepot.sources.flow_files import check_files, check_report
from entrepot.sources.folder import FLOW_MARKER, ReleaseFolder, FileRole
from entrepot.streaming.folder import ingest_folder

MAX_DISPLAY_ROWS = 1000
MAX_DISPLAY_CHARS = 80


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 on an I/O error or invalid input or configuration."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("entrepot").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = build_session(args.master)
        spark.sparkContext.setLogLevel("WARN")
    try:
        args.run(spark, args)
    except (OSError, ValueError) as error:
        print(f"entrepot: {error}", file=sys.stderr)
        return 1
    return 0


def _run_process(folder: ReleaseFolder, args: argparse.Namespace) -> None:
    """Write enriched or sampled flows, their summary and a run record."""
    process_folder(
        folder.spark,
        folder.path,
        args.output,
        use_sample=not args.no_sample,
        sample_fraction=args.fraction,
        seed=args.seed,
        file_format=args.format,
        flow_marker=args.flow_marker,
    )


def _run_load(folder: ReleaseFolder, args: argparse.Namespace) -> None:
    """Load the flow files that earlier runs have not settled."""
    loader = FolderLoad(folder.spark, folder.path, args.output, args.flow_marker)
    if args.watch:
        ingest_folder(loader, interval=args.watch).awaitTermination()
    else:
        loader.run()
    _show(loader.ledger(), "file_path")


def _run_store(folder: ReleaseFolder, args: argparse.Namespace) -> None:
    """Build the stored data set that queries read, from the newest issue of each year."""
    build_dataset(folder, args.output)


def _run_check(folder: ReleaseFolder, args: argparse.Namespace) -> None:
    """List the folder's files and say which flow files a run would drop."""
    manifest = folder.manifest()
    checks = check_report(
        folder.spark, check_files(folder.spark, folder.csv_files(FileRole.FLOWS))
    )
    _write_or_show(manifest.join(checks, "file_path", "left"), args, "file_path")


def _run_quarantine(folder: ReleaseFolder, args: argparse.Namespace) -> None:
    """Write the good and the bad records of the flow files to separate tables."""
    quarantined = quarantine_folder(folder, args.output).quarantined
    _show(quarantined.groupBy("file_path", "reason").count(), "file_path", "reason")


def _run_preview(folder: ReleaseFolder, args: argparse.Namespace) -> None:
    """Show the first records of every CSV file."""
    _write_or_show(
        preview(folder.spark, folder.csv_files()),
        args,
        "file_path",
        "row_no",
        "ordinal",
    )


def _run_profile(folder: ReleaseFolder, args: argparse.Namespace) -> None:
    """Show the columns, types and sample values of every CSV file."""
    if args.catalog:
        profiles = refresh_catalog(folder.spark, folder.path, args.catalog)
    else:
        profiles = profile(folder.spark, folder.csv_files())
    _write_or_show(profiles, args, "file_path", "ordinal")


def _run_skipped(folder: ReleaseFolder, args: argparse.Namespace) -> None:
    """Count the records of every CSV file that have more or fewer fields than its header."""
    _write_or_show(
        count_skipped_records(folder.spark, folder.csv_files()), args, "file_path"
    )


def _keys(folder: ReleaseFolder, args: argparse.Namespace) -> None:
    """Suggest columns on which the flow files join to the other files."""
    suggestions = suggest_file_keys(folder.spark, *folder.flow_and_side_files())
    _write_or_show(suggestions, args, "main_file", "aux_file", "main_column")


def _run_convert(folder: ReleaseFolder, args: argparse.Namespace) -> None:
    """Store every CSV file as a Parquet table with inferred types."""
    for table in convert_folder(folder.spark, folder.path, args.output):
        print(f"{table.file_name} -> {table.path}")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a stored data set, and show or write its result."""
    module, _, name = args.name.partition(".")
    try:
        query = pkgutil.resolve_name(f"entrepot.queries.{module}:{name}")
    except (ImportError, AttributeError, ValueError):
        query = None
    if not callable(query):
        raise ValueError(f"There is no query {args.name!r}")
    _write_or_show(query(spark, args.data_dir), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace, *sort_cols: str) -> None:
    if args.output:
        print(write_table(df, args.output, args.format))
    else:
        _show(df, *sort_cols)


def _show(df: DataFrame, *sort_cols: str) -> None:
    (df.orderBy(*sort_cols) if sort_cols else df).show(
        MAX_DISPLAY_ROWS, truncate=MAX_DISPLAY_CHARS
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "entrepot", description="Process and query trade data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        subparser.set_defaults(run=run)
        return subparser

    def add_folder_command(
        name: str, job: Callable, output_help: str | None = None
    ) -> argparse.ArgumentParser:
        def run(spark: SparkSession, args: argparse.Namespace) -> None:
            job(ReleaseFolder(spark, args.input_dir, args.flow_marker), args)

        subparser = add_command(name, run, job.__doc__)
        subparser.add_argument("input_dir", help="folder with the CSV files")
        if output_help:
            subparser.add_argument("output", help=output_help)
        subparser.add_argument(
            "--flow-marker", default=FLOW_MARKER, help="text in flow files' names"
        )
        return subparser

    def add_output_options(
        subparser: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--output", help="write the whole result here instead of showing some"
        )
        subparser.add_argument("--format", choices=list(WRITERS), default="parquet")
        return subparser

    process_parser = add_folder_command(
        "process", _run_process, "path that the three outputs are named after"
    )
    process_parser.add_argument("--format", choices=list(WRITERS), default="parquet")
    process_parser.add_argument(
        "--no-sample", action="store_true", help="keep all flows"
    )
    process_parser.add_argument("--fraction", type=float, default=DEFAULT_FRACTION)
    process_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    load_parser = add_folder_command(
        "load", _run_load, "folder for the table and its ledger"
    )
    load_parser.add_argument(
        "--watch", metavar="INTERVAL", help="keep looking for files, e.g. '1 minute'"
    )
    add_folder_command("store", _run_store, "folder for the data set's tables")
    add_output_options(add_folder_command("check", _run_check))
    add_folder_command("quarantine", _run_quarantine, "folder for the two tables")
    add_output_options(add_folder_command("preview", _run_preview))
    profile_parser = add_output_options(add_folder_command("profile", _run_profile))
    profile_parser.add_argument("--catalog", help="folder that keeps the profiles")
    add_output_options(add_folder_command("skipped", _run_skipped))
    add_output_options(add_folder_command("keys", _keys))
    add_folder_command("convert", _run_convert, "folder for the tables")

    query_parser = add_output_options(
        add_command("query", _run_query, _run_query.__doc__)
    )
    query_parser.add_argument(
        "name", help="module and function, e.g. summaries.top_exporters"
    )
    query_parser.add_argument("data_dir", help="folder with the stored tables")
    return parser
