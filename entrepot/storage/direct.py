"""Storage access for Python tasks, which cannot use Spark's JVM file systems."""

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem

log = logging.getLogger(__name__)

# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class DirectPath:
    """A path on an Arrow file system."""

    system: FileSystem
    path: str

    @classmethod
    def of(cls, uri: str) -> "DirectPath":
        """Convert a fully qualified Hadoop path, which is not percent-encoded."""
        scheme, _, rest = uri.partition(":")
        if scheme == "file":
            return cls(LocalFileSystem(), f"/{rest.lstrip('/')}")
        authority, _, path = rest.removeprefix("//").partition("/")
        fs, root = FileSystem.from_uri(
            f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        )
        return cls(fs, f"{root.rstrip('/')}/{path}")


def is_reachable(uri: str) -> bool:
    """Return whether Arrow can access a path that is known to be accessible through Hadoop."""
    try:
        location = DirectPath.of(uri)
        return location.system.get_file_info(location.path).type != FileType.NotFound
    except (pa.ArrowException, OSError) as error:
        log.info("Arrow cannot reach %s: %s", uri, error)
        return False
