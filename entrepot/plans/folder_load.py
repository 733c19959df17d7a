"""Load a release folder incrementally so that an interrupted load can be resumed."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, astuple, dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrepot.operators.cleaning import fill_missing_measures
from entrepot.operators.enrichment import enrich
from entrepot.sources.flow_files import (
    FileCheck,
    check_files,
    keep_sound,
    read_sound_files,
)
from entrepot.sources.folder import (
    FLOW_MARKER,
    CsvFile,
    ReleaseFolder,
    FileRole,
    read_headers,
)
from entrepot.sources.lookup_files import read_countries, read_products
from entrepot.sources.metadata import create_metadata_df
from entrepot.storage.files import FileInfo, SharedPath, literal_path

# Batches should be large enough to saturate a cluster, but small enough to retry.
MAX_BATCH_BYTES = 1 << 40

LOADED = "loaded"
FAILED = "failed"


@dataclass(frozen=True)
class LedgerEntry:
    """The load outcome of a processed file. ``finding`` is its validation result."""

    file_path: str
    run_no: int
    batch_no: int
    status: str
    finding: str


class FolderLoad:
    """A single run that loads the flow files in ``input_dir`` into a Parquet table exactly once.

    Files are processed in batches. A batch first writes its enriched rows to
    ``<output_dir>/flows/batch_no=<n>``, and then its entries to ``<output_dir>/ledger``. The ledger
    write commits the batch. After an interruption, the next batch reuses the uncommitted batch
    number and overwrites any partial output.

    Raises:
        FileNotFoundError: the country or product lookup is missing.
        ValueError: a country code is not an integer.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        flow_marker: str = FLOW_MARKER,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir
        self.flow_marker = flow_marker
        folder = ReleaseFolder(spark, input_dir, flow_marker)
        self._products = read_products(folder)
        self._countries = read_countries(folder)
        self._entries = self._read_ledger()
        self._run_no = None

    def pending(self) -> list[FileInfo]:
        """List the unprocessed flow files currently in the folder, sorted by name."""
        processed = {entry.file_path for entry in self._entries}
        folder = ReleaseFolder(self.spark, self.input_dir, self.flow_marker)
        return [
            file for file in folder.listed(FileRole.FLOWS) if file.name not in processed
        ]

    def run(
        self, max_files: int | None = None, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> None:
        """Process the pending files, up to ``max_files`` if given.

        Raises ValueError if all files have been processed and none was valid.
        """
        pending_files = self.pending()
        if pending_files:
            self._take_run_number()
        selected_files = pending_files[:max_files]
        for batch in _batch_files_by_size(selected_files, max_batch_bytes):
            self.settle(batch)
        if selected_files == pending_files and not any(
            entry.status == LOADED for entry in self._entries
        ):
            raise ValueError(f"{self.input_dir} has no sound flow file")

    def settle(self, files: Sequence[FileInfo]) -> None:
        """Process pending ``files`` as one batch: load valid ones and record all in the ledger."""
        self._take_run_number()
        batch_no = max((entry.batch_no for entry in self._entries), default=0) + 1
        checks = check_files(self.spark, read_headers(self.spark, files))
        enriched_df = self._enriched(keep_sound(checks))
        enriched_df.write.mode("overwrite").parquet(self._batch_path(batch_no))
        entries = [self._entry(check, batch_no) for check in checks]
        json_lines = "".join(f"{json.dumps(asdict(entry))}\n" for entry in entries)
        ledger_file = SharedPath(
            self.spark, f"{self.output_dir}/ledger/{batch_no:010}.json"
        )
        ledger_file.publish(json_lines.encode())
        self._entries.extend(entries)

    def rows(self) -> DataFrame:
        """Return the enriched rows of all committed batches with their source ``file_path``."""
        batch_numbers = sorted({entry.batch_no for entry in self._entries})
        if not batch_numbers:
            return self._enriched([])
        paths = [literal_path(self._batch_path(batch_no)) for batch_no in batch_numbers]
        return self.spark.read.option("mergeSchema", True).parquet(*paths)

    def ledger(self) -> DataFrame:
        """Return the ledger, with one row per processed file."""
        ddl = (
            "file_path string, run_no int, batch_no int, status string, finding string"
        )
        return create_metadata_df(self.spark, map(astuple, self._entries), ddl)

    def report(self) -> DataFrame:
        """Return the status, written row count and total value of each processed file."""
        by_file = self.rows().groupBy("file_path")
        totals = by_file.agg(
            F.count("*").alias("rows_written"), F.sum("v").alias("total_value")
        )
        files = self.ledger().select("file_path", "run_no", "status")
        return files.join(totals, "file_path", "left").fillna(
            0, ["rows_written", "total_value"]
        )

    def _take_run_number(self) -> None:
        """Reserve the next run number, unless this run already has one.

        Every run with pending files gets a number, even if it stops before processing any.
        """
        run_numbers = count(1)
        while self._run_no is None:
            run_no = next(run_numbers)
            marker_file = SharedPath(self.spark, f"{self.output_dir}/runs/{run_no}")
            if not marker_file.exists():
                marker_file.write_bytes(b"")
                self._run_no = run_no

    def _enriched(self, valid_files: Sequence[CsvFile]) -> DataFrame:
        flows = fill_missing_measures(read_sound_files(self.spark, valid_files))
        return enrich(flows, self._countries, self._products)

    def _entry(self, check: FileCheck, batch_no: int) -> LedgerEntry:
        status = LOADED if check.sound else FAILED
        return LedgerEntry(
            check.file.name, self._run_no, batch_no, status, check.status.value
        )

    def _batch_path(self, batch_no: int) -> str:
        return f"{self.output_dir}/flows/batch_no={batch_no}"

    def _read_ledger(self) -> list[LedgerEntry]:
        ledger_dir = SharedPath(self.spark, f"{self.output_dir}/ledger")
        ledger_files = (
            [f for f in ledger_dir.files() if f.name.endswith(".json")]
            if ledger_dir.exists()
            else []
        )
        return [
            LedgerEntry(**json.loads(line))
            for ledger_file in ledger_files
            for line in SharedPath(self.spark, ledger_file.path)
            .read_bytes()
            .splitlines()
        ]


def _batch_files_by_size(
    files: Sequence[FileInfo], max_bytes: int
) -> Iterator[list[FileInfo]]:
    """Yield consecutive batches of up to ``max_bytes``. An oversized file gets its own batch."""
    batch, batch_bytes = [], 0
    for file in files:
        if batch and batch_bytes + file.size_bytes > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(file)
        batch_bytes += file.size_bytes
    if batch:
        yield batch
