"""Discovery of the CSV files in a release folder, including their headers and roles."""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from enum import StrEnum
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from entrepot.functions.fields import FIELD_PATTERN, QUOTED_PATTERN
from entrepot.sources.metadata import create_metadata_df
from entrepot.storage.files import FileInfo, SharedPath

# File name substrings that determine a file's role.
FLOW_MARKER = "TRADE_HS"
COUNTRY_MARKER = "country_codes"
PRODUCT_MARKER = "product_codes"

# Opening files on remote storage is I/O-bound, so headers are fetched concurrently.
MAX_HEADER_THREADS = 32
FILES_PER_HEADER_THREAD = 16


class FileRole(StrEnum):
    FLOWS = "flows"
    COUNTRIES = "countries"
    PRODUCTS = "products"
    OTHER = "other"


@dataclass(frozen=True)
class CachedLineSample:
    """A cached random sample of lines from one or more files.

    ``share`` is the sampling fraction; each line has a random ``draw`` value below it.
    """

    table: DataFrame
    share: float


@dataclass(frozen=True)
class CsvFile(FileInfo):
    """A CSV file's metadata and header line, which is None if the file is empty.

    ``multiline`` is set once it is known that a quoted field may span multiple lines. ``plain`` is
    None until checked, then True if there are no unclosed quotes on any line and no repeated header.
    ``ranges`` is set once the record-aligned split boundaries are stored, and ``kept`` once a line
    sample is cached. Multiple files may share those tables.
    """

    header: str | None
    multiline: bool = False
    plain: bool | None = None
    ranges: DataFrame | None = field(default=None, compare=False, repr=False)
    kept: CachedLineSample | None = field(default=None, compare=False, repr=False)

    @cached_property
    def columns(self) -> tuple[str, ...]:
        """The unquoted column names from the header."""
        if self.header is None:
            return ()
        return tuple(
            (
                name[1:-1].replace('""', '"')
                if re.fullmatch(QUOTED_PATTERN, name)
                else name
            )
            for name in re.findall(f"({FIELD_PATTERN}),", f"{self.header},")
        )


def read_headers(spark: SparkSession, files: Sequence[FileInfo]) -> list[CsvFile]:
    """Read only the first line of each file."""

    def read_header(file: FileInfo) -> CsvFile:
        header = SharedPath(spark, file.path).first_line() if file.size_bytes else None
        return CsvFile(file.name, file.path, file.size_bytes, file.modified_ms, header)

    num_threads = min(MAX_HEADER_THREADS, len(files) // FILES_PER_HEADER_THREAD + 1)
    with ThreadPoolExecutor(num_threads) as pool:
        return list(pool.map(read_header, files))


class ReleaseFolder:
    """A non-recursive listing of a folder's ``*.csv`` files, taken at construction time."""

    def __init__(self, spark: SparkSession, path: str, flow_marker: str = FLOW_MARKER):
        self.spark = spark
        self.path = path
        self.files = [
            f for f in SharedPath(spark, path).files() if f.name.endswith(".csv")
        ]
        self._markers = {
            FileRole.FLOWS: flow_marker,
            FileRole.COUNTRIES: COUNTRY_MARKER,
            FileRole.PRODUCTS: PRODUCT_MARKER,
        }

    def role(self, file: FileInfo) -> FileRole:
        """Return the first role whose marker is in the file name, ignoring parent directories."""
        matching_roles = (
            role for role, marker in self._markers.items() if marker in file.name
        )
        return next(matching_roles, FileRole.OTHER)

    def listed(self, role: FileRole) -> list[FileInfo]:
        return [file for file in self.files if self.role(file) is role]

    def csv_files(self, role: FileRole | None = None) -> list[CsvFile]:
        """Return the files with their headers, optionally filtered by role."""
        return read_headers(
            self.spark, self.files if role is None else self.listed(role)
        )

    def flow_and_side_files(self) -> tuple[list[CsvFile], list[CsvFile]]:
        """Return the flow files and the non-flow files, with their headers."""
        non_flow_files = [
            file for file in self.files if self.role(file) is not FileRole.FLOWS
        ]
        return self.csv_files(FileRole.FLOWS), read_headers(self.spark, non_flow_files)

    def lookup_candidates(self, role: FileRole) -> list[FileInfo]:
        """Return the non-flow files matching a lookup's marker. A file may match both lookups."""
        marker = self._markers[role]
        return [
            f
            for f in self.files
            if marker in f.name and self.role(f) is not FileRole.FLOWS
        ]

    def lookup_file(self, role: FileRole) -> FileInfo:
        """Return the lookup file to use for a run: the first candidate by name."""
        candidates = self.lookup_candidates(role)
        if not candidates:
            raise FileNotFoundError(
                f"{self.path} has no *{self._markers[role]}*.csv file"
            )
        return candidates[0]

    def manifest(self) -> DataFrame:
        """Return each file's role and size without opening any files.

        All flow files and the first file of each lookup role are flagged as ``chosen``. Raises
        FileNotFoundError if a lookup is missing.
        """
        selected_files = set(self.listed(FileRole.FLOWS))
        for role in (FileRole.COUNTRIES, FileRole.PRODUCTS):
            self.lookup_file(role)
            selected_files.update(self.listed(role)[:1])
        return create_metadata_df(
            self.spark,
            [
                (f.name, self.role(f).value, f in selected_files, f.size_bytes)
                for f in self.files
            ],
            "file_path string, role string, chosen boolean, size_bytes long",
        )
