"""Resample data sources to target mixture weights, using only DataFrame functions.

Document sizes are summed per source, and the budget is allocated by weight. A source that would
exceed the maximum sampling rate is capped, and its excess budget is redistributed to the others.
Each document is then emitted floor(rate) times, plus once more if its normalised hash is below the
fractional part of the rate.

Sampling can miss the target by a wide margin for sources with few or unevenly sized documents, so
several seeds are evaluated and each source uses the one whose total is closest to its target.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrepot.functions.columns import named
from entrepot.llm.corpus import WORD_PATTERN, columns_except, sanitize_text
from entrepot.scaling.keyed import MaterializedTable
from entrepot.scaling.skew import find_skewed_groups, with_group_positions
from entrepot.storage.workspace import checkpoint_df, materialize_to_parquet

PLAN_COLUMNS = ["size", "source_size", "target", "copies"]

# Adds a ``weight`` column to a DataFrame that has one row per ``source`` with its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source by name, using ``default`` if it is not listed."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", F.coalesce(*cases, F.lit(default))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that cycles through ``weights`` for sources sorted by name, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        df = sources_df.withColumn("unnamed", F.isnull("source"))
        sort_columns = ["unnamed", "source"]
        ranked_df = with_group_positions(
            df, [], sort_columns, find_skewed_groups(df, [], sort_columns)
        )
        weight_index = (F.col("rows_before") % len(weights)).cast("int")
        weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
        return ranked_df.select(*sources_df.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class SourceMix:
    """Resamples sources to the proportions given by ``weighting``.

    Document size is read from ``size_column`` (such as a token count) if set, and is otherwise the
    word count; null counts as 0. ``budget`` is the target output size and defaults to the input
    size. Sampling rates are capped at ``max_rate``, even if the budget is then not reached. A null
    source is treated like any other, and sources with no size or weight get no copies. Sampling
    depends only on the seed chosen from ``seeds``, the ``doc_id`` and the text, so reruns are
    deterministic and duplicate rows get the same number of copies.
    """

    weighting: Weighting
    size_column: str | None = None
    budget: float | None = None
    max_rate: float = 3.0
    seeds: Sequence[int] = range(16)

    def plan(self, docs: DataFrame) -> DataFrame:
        """Add each document's ``size`` and ``copies``, and its source's size and ``target``."""
        plan_df = self._planned(docs, columns_except(docs, PLAN_COLUMNS))
        return plan_df.select("row.*", *PLAN_COLUMNS)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Emit each row of ``docs`` unchanged, ``copies`` times as computed by :meth:`plan`."""
        copies = F.explode(F.array_repeat(F.lit(0), "copies"))
        return self._planned(docs, docs.columns).select("row", copies).select("row.*")

    def _planned(
        self, docs: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        word_count = F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN))
        size = F.zeroifnull(
            named(self.size_column) if self.size_column else word_count
        ).cast("long")
        sized_docs_df = docs.select(
            F.struct(*map(named, passthrough_columns)),
            "source",
            size,
            F.xxhash64("doc_id", "text"),
        ).toDF("row", "source", "size", "identity")
        sizes_df = materialize_to_parquet(sized_docs_df.drop("row"))
        sources_df = checkpoint_df(
            sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        rates = MaterializedTable(
            self._rates(checkpoint_df(self.weighting(sources_df)))
        )

        def evaluate_seed(seed: int) -> Column:
            sampled_size = F.sum(F.col("size") * _sample_copy_count(F.lit(seed)))
            return F.struct(
                F.abs(sampled_size - F.col("target")).alias("gap"),
                F.lit(seed).alias("seed"),
            )

        best_seed = F.array_min(F.array(*map(evaluate_seed, self.seeds)))["seed"].alias(
            "seed"
        )
        source_seeds_df = (
            rates.join_to(sizes_df, ["source"])
            .groupBy(rates.rows.columns)
            .agg(best_seed)
        )
        plan_df = MaterializedTable(source_seeds_df).join_to(sized_docs_df, ["source"])
        return plan_df.withColumn("copies", _sample_copy_count(F.col("seed")))

    def _rates(self, sources_df: DataFrame) -> DataFrame:
        """Compute each source's target size and sampling rate by water-filling.

        The allocation per unit of weight is raised until no additional source reaches its cap.
        """
        weight = F.greatest("weight", F.lit(0.0))
        max_rate = F.lit(float(self.max_rate))
        size_cap = F.col("source_size") * max_rate
        size_per_weight = 0.0
        while True:
            is_capped = weight * size_per_weight > size_cap
            sum_columns = [
                "source_size",
                F.when(is_capped, size_cap).otherwise(0),
                F.when(~is_capped, weight),
            ]
            total_size, capped_size, uncapped_weight = sources_df.agg(
                *map(F.sum, sum_columns)
            ).first()
            budget = total_size if self.budget is None else self.budget
            if (
                not uncapped_weight
                or (budget - capped_size) / uncapped_weight <= size_per_weight
            ):
                break
            size_per_weight = (budget - capped_size) / uncapped_weight
        target = F.least(weight * size_per_weight, size_cap)
        rate = F.least(F.zeroifnull(F.try_divide(target, "source_size")), max_rate)
        return sources_df.select(
            "source", "source_size", target.alias("target"), rate.alias("rate")
        )


def _sample_copy_count(seed: Column) -> Column:
    uniform_sample = F.shiftrightunsigned(
        F.xxhash64(seed.cast("long"), "identity"), 11
    ) / float(1 << 53)
    base_copies = F.floor("rate")
    return (
        base_copies + (uniform_sample < F.col("rate") - base_copies).cast("int")
    ).cast("int")
