"""A keyed merge-on-read table whose upsert cost is proportional to the batch size.

Each batch is written as a layer of a versioned table, and readers deduplicate keys across layers.
A new layer is compacted with the most recent ones unless they are much larger. Layer sizes thus
decrease geometrically, so the layer count and the rewrites per row are at most logarithmic.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from entrepot.storage.versions import VersionedTable

COMPACTION_SIZE_RATIO = 3


class LayeredTable:
    """A merge-on-read table with size-based compaction.

    ``deduplicate`` must reduce rows to one per key, and must be associative and commutative.
    """

    def __init__(
        self, table: VersionedTable, deduplicate: Callable[[DataFrame], DataFrame]
    ):
        self._table = table
        self._resolve = deduplicate

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._resolve(self._table.read())

    def add(self, df: DataFrame) -> None:
        """Upsert ``df`` as a new version. Key conflicts are resolved by ``deduplicate``."""
        version = self._table.latest()
        layers_to_compact = []
        if version:
            row_count = df.count()
            for layer in reversed(version.folders):
                layer_row_count = self._table.read([layer]).count()
                if layer_row_count > COMPACTION_SIZE_RATIO * row_count:
                    break
                layers_to_compact.append(layer)
                row_count += layer_row_count
            df = df.unionByName(self._table.read(layers_to_compact))
        self._table.append(self._resolve(df), replacing=layers_to_compact)
