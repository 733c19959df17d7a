"""Schemas of the trade tables.

A flow records the trade of product ``k`` from exporter ``i`` to importer ``j`` in year ``t``, with
value ``v`` in thousands of currency units and quantity ``q`` in tons.
"""

from pyspark.sql.types import StructType

# Product codes are strings to preserve leading zeros.
FLOWS = (
    StructType()
    .add("t", "long")
    .add("i", "long")
    .add("j", "long")
    .add("k", "string")
    .add("v", "double")
    .add("q", "double")
)

COUNTRIES = (
    StructType()
    .add("country_code", "long")
    .add("country_name", "string")
    .add("country_iso2", "string")
    .add("country_iso3", "string")
)

PRODUCTS = StructType().add("code", "string").add("description", "string")

# A revision either upserts the full record for a flow key or deletes it (``withdrawn``).
REVISIONS = (
    StructType([*StructType().add("revision_id", "long"), *FLOWS])
    .add("withdrawn", "boolean")
    .add("revised_at", "timestamp_ntz")
    .add("published_at", "timestamp_ntz")
)

STRATUM_KEY = ("t", "i", "j")
LINK_KEY = ("i", "j", "k")
FLOW_KEY = ("t", "i", "j", "k")
MEASURES = ("v", "q")
FLOW_COLUMNS = (*FLOW_KEY, *MEASURES)
