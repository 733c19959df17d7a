"""Enrich flows with exporter, importer and product attributes.

All joins are left joins, so no flow is dropped, and duplicate lookup keys fan out the matching
flows. Small lookups are broadcast to avoid shuffling the flows; large ones use a shuffle join
with hot keys salted.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrepot.functions.columns import named, sanitize_column_names
from entrepot.functions.measures import total
from entrepot.operators.sampling import StratifiedSampler
from entrepot.scaling.joins import MAX_BROADCAST_BYTES, estimate_size_bytes
from entrepot.scaling.keyed import salted
from entrepot.scaling.skew import Probe
from entrepot.schemas import FLOW_COLUMNS

# The standard lookup columns added for each flow join key.
LOOKUP_COLUMNS = {
    "i": ("country_code", "exporter_name", "exporter_iso2", "exporter_iso3"),
    "j": ("country_code_importer", "importer_name", "importer_iso2", "importer_iso3"),
    "k": ("code", "description"),
}

ENRICHED_COLUMNS = tuple(chain(FLOW_COLUMNS, *LOOKUP_COLUMNS.values()))

COUNTRY_ATTRIBUTES = ("name", "iso2", "iso3")

# A stream cannot be sampled for hot keys, so every key is salted across this many buckets.
STREAM_SALT_BUCKETS = 16


@dataclass(frozen=True)
class Lookup:
    """A lookup table whose ``key`` column joins to the flows' ``flow_key`` column."""

    table: DataFrame
    key: str
    flow_key: str
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    def attach(self, flows: DataFrame, *extra_conditions: Column) -> DataFrame:
        """Left-join the lookup to ``flows``. Its key column is kept and is null if unmatched."""
        standard_columns = LOOKUP_COLUMNS[self.flow_key]
        lookup_df = _rename_conflicting_columns(
            self.table, {*flows.columns, *ENRICHED_COLUMNS}, keep=standard_columns
        )
        flows = _rename_conflicting_columns(flows, lookup_df.columns)
        conditions = [F.col(self.flow_key) == F.col(self.key), *extra_conditions]
        if estimate_size_bytes(lookup_df) <= self.max_broadcast_bytes:
            return flows.join(F.broadcast(lookup_df), conditions, "left")
        if flows.isStreaming:
            salt = F.pmod(
                F.xxhash64(*map(named, flows.columns)), F.lit(STREAM_SALT_BUCKETS)
            )
            flows = flows.withColumn("_salt", salt)
            lookup_df = lookup_df.withColumn(
                "_table_salt", F.explode(F.lit(list(range(STREAM_SALT_BUCKETS))))
            )
        else:
            flows, lookup_df = salted(flows, [self.flow_key], lookup_df, [self.key])
        conditions.append(F.col("_salt") == F.col("_table_salt"))
        return flows.join(lookup_df, conditions, "left").drop("_salt", "_table_salt")

    def multiply(self, flows: DataFrame) -> DataFrame:
        """Apply the row fan-out of :meth:`attach` to ``flows`` without adding any columns."""
        key_lookup = replace(
            self, table=self.table.select(F.col(self.key).alias("_key")), key="_key"
        )
        return key_lookup.attach(flows).drop("_key")


def build_exporter_lookup(countries: DataFrame) -> Lookup:
    """Build the exporter lookup, renaming ``country_name`` to ``exporter_name`` and so on."""
    renames = {f"country_{attr}": f"exporter_{attr}" for attr in COUNTRY_ATTRIBUTES}
    return Lookup(countries.withColumnsRenamed(renames), "country_code", "i")


def build_importer_lookup(countries: DataFrame) -> Lookup:
    """Build the importer lookup. Columns not renamed to ``importer_*`` end in ``_importer``."""
    renames = {f"country_{attr}": f"importer_{attr}" for attr in COUNTRY_ATTRIBUTES}
    lookup_df = countries.toDF(
        *(renames.get(name, f"{name}_importer") for name in countries.columns)
    )
    return Lookup(lookup_df, "country_code_importer", "j")


def build_product_lookup(products: DataFrame) -> Lookup:
    """Build the product lookup, which matches codes by exact string equality."""
    return Lookup(products, "code", "k")


def enrich(flows: DataFrame, countries: DataFrame, products: DataFrame) -> DataFrame:
    """Join exporter, importer and product attributes to the flows."""
    for lookup in _build_lookups(countries, products):
        flows = lookup.attach(flows)
    return flows


def apply_lookup_fanout(
    flows: DataFrame, countries: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the same rows as :func:`enrich`, without the lookup columns."""
    for lookup in _build_lookups(countries, products):
        flows = lookup.multiply(flows)
    return flows


def compute_enriched_totals(
    flows: DataFrame, countries: DataFrame, products: DataFrame, *keys: str
) -> DataFrame:
    """Sum the enriched flows' value ``v`` by ``keys`` and add those keys' lookup attributes.

    Flows are aggregated by code first, so names and descriptions are joined only to the totals.
    """
    lookups = _build_lookups(countries, products)
    for lookup in lookups:
        flows = flows if lookup.flow_key in keys else lookup.multiply(flows)
    totals = flows.groupBy(*keys).agg(total("v").alias("v"))
    for lookup in lookups:
        totals = lookup.attach(totals) if lookup.flow_key in keys else totals
    return totals


def sample_enriched(
    flows: DataFrame,
    countries: DataFrame,
    products: DataFrame,
    sampler: StratifiedSampler,
    probe: Probe | None = None,
) -> DataFrame:
    """Sample the output of :func:`enrich` without shuffling names and descriptions.

    Duplicate lookup keys enlarge strata, so sampling must follow the join. Each match is
    represented by its lookup row number during sampling, and attributes are joined only to the
    sampled rows. ``probe`` describes ``flows`` before enrichment.
    """
    lookups = _build_lookups(countries, products)
    numbered_lookups = {
        f"_match_{lookup.flow_key}": _add_lookup_row_numbers(lookup)
        for lookup in lookups
    }

    def add_match_ids(df: DataFrame) -> DataFrame:
        for match_col, lookup in numbered_lookups.items():
            match_ids = lookup.table.select(lookup.key, "_match").toDF(
                "_key", match_col
            )
            df = Lookup(match_ids, "_key", lookup.flow_key).attach(df).drop("_key")
        return df

    matched_probe = probe and replace(
        probe, sample=lambda fraction: add_match_ids(probe.sample(fraction))
    )
    sampled = sampler.draw(add_match_ids(flows), matched_probe).drop("stratum_rows")
    for match_col, lookup in numbered_lookups.items():
        sampled = lookup.attach(sampled, F.col(match_col) == F.col("_match")).drop(
            match_col, "_match"
        )
    return sampled


def _build_lookups(countries: DataFrame, products: DataFrame) -> tuple[Lookup, ...]:
    return (
        build_exporter_lookup(countries),
        build_importer_lookup(countries),
        build_product_lookup(products),
    )


def _add_lookup_row_numbers(lookup: Lookup) -> Lookup:
    """Number the rows within each lookup key, ordering by all columns for determinism."""
    key_window = Window.partitionBy(lookup.key).orderBy(
        *map(named, lookup.table.columns)
    )
    return replace(
        lookup, table=lookup.table.withColumn("_match", F.row_number().over(key_window))
    )


def _rename_conflicting_columns(
    df: DataFrame, reserved: Collection[str], keep: Collection[str] = ()
) -> DataFrame:
    """Add a numeric suffix to columns with a ``reserved`` name, except those in ``keep``."""
    names = [name for name in df.columns if name not in keep]
    name_pairs = zip(names, sanitize_column_names(names, reserved), strict=True)
    renames = {name: new_name for name, new_name in name_pairs if name != new_name}
    return df.withColumnsRenamed(renames) if renames else df
