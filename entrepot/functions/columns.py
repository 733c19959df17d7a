"""Helpers for naming and evaluating columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal ``name``, even if it contains dots or backticks."""
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so Catalyst does not inline it into downstream filters.

    Without this, a filter on several parsed fields is pushed below the projection and splits the
    line again for every field it references.
    """
    return F.explode(F.array(expr))


def decode_path(encoded: Column) -> Column:
    """Decode a path from a scan's ``_metadata``, which is percent-encoded except for plus signs."""
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)


def sanitize_column_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Make column names non-empty, unique and distinct from ``taken``, ignoring case."""
    used = {name.lower() for name in taken}
    result = []
    for name in names:
        base = name or "unnamed"
        candidate, suffix = base, 1
        while candidate.lower() in used:
            suffix += 1
            candidate = f"{base}_{suffix}"
        used.add(candidate.lower())
        result.append(candidate)
    return result
