"""Exact, deterministic stratified sampling.

Each row gets a sample key (``_ticket``): a hash of the seed, its values and its duplicate index.
The rows with the lowest keys in each stratum are selected. Sampling is therefore uniform, treats
duplicates as separate rows, and is independent of input order, partitioning and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrepot.functions.columns import named
from entrepot.functions.measures import missing_to_zero, sample_quota, total
from entrepot.scaling.joins import join_null_safe
from entrepot.scaling.partitions import repartition_by_keys
from entrepot.scaling.skew import MIN_SLICE_ROWS, Probe, find_skewed_groups
from entrepot.schemas import STRATUM_KEY

DEFAULT_SEED = 42

# A row's duplicates are numbered in chunks of this size to spread the work across tasks.
DUPLICATES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class StratifiedSampler:
    """Samples ``fraction`` of each stratum, with the row count rounded half to even.

    A stratum whose quota rounds to 0 is dropped, unless ``at_least`` sets a minimum sample size.
    """

    fraction: float
    seed: int = DEFAULT_SEED
    strata: Sequence[str] = STRATUM_KEY
    at_least: int = 0
    min_slice_rows: int = MIN_SLICE_ROWS

    def __post_init__(self):
        if not 0 <= self.fraction <= 1:
            raise ValueError(
                f"The sample fraction must lie between 0 and 1, not {self.fraction}"
            )

    def quota(self, stratum_size: Column) -> Column:
        """Return the number of rows to sample from a stratum of the given size."""
        minimum = F.least(stratum_size, F.lit(self.at_least))
        return F.greatest(sample_quota(stratum_size, float(self.fraction)), minimum)

    def draw(self, df: DataFrame, probe: Probe | None = None) -> DataFrame:
        """Return the sampled rows, with the size of their stratum in ``stratum_rows``."""
        probe = probe or Probe.of(df)
        skewed = find_skewed_groups(
            df, self.strata, probe=probe, min_slice_rows=self.min_slice_rows
        )
        if skewed is None:
            return self._draw_ordinary(df, probe.row_count)
        non_skewed_df = join_null_safe(df, skewed.table, self.strata, "left_anti")
        skewed_df = join_null_safe(df, skewed.table, self.strata)
        sampled = self._draw_ordinary(non_skewed_df, probe.row_count)
        return sampled.unionByName(self._draw_hot(skewed_df, df.columns, probe))

    def _draw_ordinary(self, df: DataFrame, row_count: int) -> DataFrame:
        """Sample non-skewed strata with one shuffle by stratum; later steps are partition-local."""
        columns = [named(name) for name in df.columns]
        # Spark sorts fastest on the first key, so lead with a hash that distinguishes strata.
        stratum_window = Window.partitionBy("_hash", *self.strata).orderBy(
            _sample_key_order(df.columns)
        )
        full_window = stratum_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            _number_duplicates(df, self.strata, row_count)
            .select(
                *columns,
                self._ticket(df.columns),
                F.xxhash64(*self.strata).alias("_hash"),
            )
            .select(
                *columns,
                F.row_number().over(stratum_window).alias("_rank"),
                F.count("*").over(full_window).alias("stratum_rows"),
            )
            .filter(F.col("_rank") <= self.quota(F.col("stratum_rows")))
            .drop("_rank")
        )

    def _draw_hot(
        self, df: DataFrame, column_names: Sequence[str], probe: Probe
    ) -> DataFrame:
        """Sample skewed strata by slicing the sample key range, sorting only slices within quota."""
        columns = [named(name) for name in column_names]
        keyed_df = (
            self._number_hot_copies(df, column_names, probe)
            .select(*columns, "_slices", self._ticket(column_names))
            .withColumn(
                "_slice", F.floor(F.col("_ticket") / 2.0**64 * F.col("_slices"))
            )
        )
        slice_keys = [*self.strata, "_slice"]
        stratum_window = Window.partitionBy(*self.strata)
        slice_offset = F.sum("count").over(stratum_window.orderBy("_slice")) - F.col(
            "count"
        )
        slice_quotas = (
            keyed_df.groupBy(slice_keys)
            .count()
            .withColumn("stratum_rows", F.sum("count").over(stratum_window))
            .withColumn("_wanted", self.quota(F.col("stratum_rows")) - slice_offset)
            .filter(F.col("_wanted") > 0)
            .drop("count")
        )
        slice_window = Window.partitionBy(slice_keys).orderBy(
            _sample_key_order(column_names)
        )
        candidates = join_null_safe(keyed_df, F.broadcast(slice_quotas), slice_keys)
        return (
            repartition_by_keys(candidates, slice_keys, probe.row_count)
            .withColumn("_rank", F.row_number().over(slice_window))
            .filter(F.col("_rank") <= F.col("_wanted"))
            .select(*columns, "stratum_rows")
        )

    def _number_hot_copies(
        self, df: DataFrame, column_names: Sequence[str], probe: Probe
    ) -> DataFrame:
        """Number duplicates in strata too large for one task, partitioning by row hash instead.

        Aggregating before the shuffle would hold every distinct row of a file split in memory, so
        only the few rows with too many duplicates for one task are counted map-side.
        """
        row_hash = F.hash(*map(named, column_names)).alias("_row")
        hashed_df = df.select("*", row_hash)
        hash_probe = replace(
            probe, sample=lambda fraction: probe.sample(fraction).select(row_hash)
        )
        skewed = find_skewed_groups(
            hashed_df, ["_row"], probe=hash_probe, min_slice_rows=self.min_slice_rows
        )
        if skewed is None:
            return _number_duplicates(hashed_df, ["_row"], probe.row_count)
        non_skewed_df = join_null_safe(hashed_df, skewed.table, ["_row"], "left_anti")
        skewed_df = join_null_safe(hashed_df, skewed.table, ["_row"], "left_semi")
        numbered_df = _number_duplicates(non_skewed_df, ["_row"], probe.row_count)
        return numbered_df.unionByName(
            _number_duplicates_in_chunks(skewed_df, ["_row"], probe.row_count)
        )

    def _ticket(self, column_names: Sequence[str]) -> Column:
        # xxhash64 skips nulls, so add flags to distinguish rows with nulls in different columns.
        columns = [named(name) for name in sorted(column_names)]
        null_flags = [column.isNull() for column in columns]
        seed = F.lit(self.seed).cast("long")
        return F.xxhash64(seed, "_copy", *columns, *null_flags).alias("_ticket")


def _number_duplicates(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by ``keys`` and assign identical rows a 1-based duplicate index in ``_copy``."""
    columns = [named(name) for name in df.columns]
    return (
        repartition_by_keys(df, keys, row_count)
        .groupBy(columns)
        .agg(F.count("*").alias("_copies"))
        .select(*columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
    )


def _number_duplicates_in_chunks(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Like :func:`_number_duplicates`, but for a few distinct rows that are heavily duplicated."""
    columns = [named(name) for name in df.columns]
    chunk_starts = F.sequence(F.lit(1), "_copies", F.lit(DUPLICATES_PER_CHUNK))
    chunk_end = F.least(F.col("_run") + (DUPLICATES_PER_CHUNK - 1), "_copies")
    duplicate_counts = df.groupBy(columns).agg(F.count("*").alias("_copies"))
    chunks = duplicate_counts.withColumn("_run", F.explode(chunk_starts))
    duplicate_index = F.explode(F.sequence("_run", chunk_end)).alias("_copy")
    return repartition_by_keys(chunks, [*keys, "_run"], row_count).select(
        *columns, duplicate_index
    )


def _sample_key_order(column_names: Sequence[str]) -> list[Column]:
    """Return the sort columns: the sample key, then row values to break ties on hash collisions."""
    return [named(name) for name in ("_ticket", *sorted(column_names))]


def stratified_sample(
    df: DataFrame,
    fraction: float | None,
    seed: int = DEFAULT_SEED,
    strata: Sequence[str] = STRATUM_KEY,
) -> DataFrame:
    """Sample an exact fraction of each stratum, or return all rows if ``fraction`` is None."""
    if fraction is None:
        return df
    return StratifiedSampler(fraction, seed, strata).draw(df).drop("stratum_rows")


def weighted_sample(
    flows: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample at least one row per stratum. ``weight`` is the number of rows each one represents."""
    sampler = StratifiedSampler(fraction, seed, at_least=1)
    stratum_size = F.col("stratum_rows")
    return sampler.draw(flows).withColumn(
        "weight", stratum_size / sampler.quota(stratum_size)
    )


def estimate_yearly_totals(sample: DataFrame) -> DataFrame:
    """Compute unbiased estimates of yearly totals using only a :func:`weighted_sample`.

    There can be nearly as many strata as rows but few distinct weights, so rows are aggregated by
    weight. A stratum's weights sum to its integer size, which rounding recovers exactly.
    """
    return (
        sample.groupBy("t", "weight")
        .agg(
            F.count("*").alias("drawn"),
            F.sum(missing_to_zero("v") * F.col("weight")).alias("estimate"),
        )
        .groupBy("t")
        .agg(
            F.sum("drawn").alias("sample_rows"),
            F.sum(F.round(F.col("drawn") * F.col("weight")).cast("long")).alias(
                "flow_rows"
            ),
            F.sum("estimate").alias("estimated_value"),
        )
    )


def compute_sample_coverage(
    flows: DataFrame, percents: Sequence[int] = (1, 10, 25)
) -> DataFrame:
    """Compute sample size and dropped strata and value per year and percent, without sampling."""
    stratum_size = F.col("stratum_rows")
    quota = F.col("quota")
    return (
        flows.groupBy(*STRATUM_KEY)
        .agg(F.count("*").alias("stratum_rows"), total("v").alias("value"))
        .withColumn("sample_percent", F.explode(F.lit(list(percents))))
        .withColumn(
            "quota", sample_quota(stratum_size, F.col("sample_percent") / 100.0)
        )
        .groupBy("t", "sample_percent")
        .agg(
            F.count("*").alias("strata"),
            F.sum(stratum_size).alias("flow_rows"),
            F.sum(quota).alias("sample_rows"),
            F.count_if(quota == 0).alias("lost_strata"),
            total("value", where=quota == 0).alias("lost_value"),
        )
    )
