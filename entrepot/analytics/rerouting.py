"""Trade that may have been rerouted: direct sales fall while both legs via a third country rise."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.functions.measures import round_amount, missing_to_zero
from entrepot.operators.selections import (
    filter_cross_border,
    filter_positive_product_flows,
    sum_with_previous_year,
)
from entrepot.scaling.partitions import ROWS_PER_TASK, repartition_by_keys
from entrepot.schemas import LINK_KEY, STRATUM_KEY

# A task follows about this many first legs at a time, which bounds its memory.
MAX_LEGS_PER_CHUNK = 1 << 18

SUBTOTALS_SCHEMA = (
    "t long, i long, j long, fall double, rerouted double, detours long, "
    "via array<long>, size array<double>"
)


def compute_trade_rerouting(flows: DataFrame) -> DataFrame:
    """Per year and route with a falling link: the value lost, and how much detours could explain.

    A detour of a link leads through a country to which the exporter's sales of the product rose and
    whose own sales of it to the importer rose. Its size is the smallest of the fall and both rises.
    ``main_via`` is the country with the largest detours, ties going to the smaller code.
    """
    amounts = ("fall", "rerouted", "detours")
    is_first = F.coalesce("pos", F.lit(0)) == 0
    return (
        _compute_route_subtotals(
            filter_cross_border(filter_positive_product_flows(flows))
        )
        .select(*STRATUM_KEY, *amounts, F.posexplode_outer(F.arrays_zip("via", "size")))
        .groupBy(*STRATUM_KEY, "col.via")
        .agg(
            *(F.sum(F.when(is_first, F.col(name))).alias(name) for name in amounts),
            round_amount(F.sum("col.size")).alias("size"),
        )
        .groupBy(*STRATUM_KEY)
        .agg(
            F.sum("fall").alias("lost_value"),
            F.sum("detours").alias("detours"),
            F.sum("rerouted").alias("rerouted_value"),
            F.max_by("via", F.struct("size", F.bitwise_not("via"))).alias("main_via"),
        )
    )


def _compute_route_subtotals(sales: DataFrame) -> DataFrame:
    """Each route's sums over a batch of products, with the ``size`` of its detours per ``via``.

    Detours multiply faster than flows as trade gets denser. Each stays within one year and product,
    so a task finds and sums those of its batch, and no detour is ever sorted or shuffled.
    """
    years = dict(sales.groupBy("t").count().collect())
    row_count = sum(years.values())
    batches = max(years.values(), default=0) // ROWS_PER_TASK + 1
    changes = (
        sum_with_previous_year(sales, *LINK_KEY)
        .filter(F.col("t").isin([year for year in years if year - 1 in years]))
        .select(
            *(F.col(name).cast("long") for name in STRATUM_KEY),
            "k",
            round_amount(
                missing_to_zero("value") - missing_to_zero("previous_value")
            ).alias("change"),
            F.pmod(F.xxhash64("k"), F.lit(batches)).alias("batch"),
        )
    )
    in_batches = repartition_by_keys(changes, ["t", "batch"], row_count).groupBy(
        "t", "batch"
    )
    subtotals = in_batches.applyInArrow(
        lambda batch: _aggregate_detours(batch), SUBTOTALS_SCHEMA
    )
    return repartition_by_keys(subtotals, STRATUM_KEY, row_count)


def _aggregate_detours(batch: pa.Table) -> pa.Table:
    """The subtotals of one batch. A route whose links take several steps has a row for each."""
    codes, ends = np.unique(
        [batch["i"].to_numpy(), batch["j"].to_numpy()], return_inverse=True
    )
    (i, j), n, change = ends.reshape(2, -1), len(codes), batch["change"].to_numpy()
    k = (
        batch["k"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    # Adding a country to these numbers the link to it from the exporter, or on to the importer.
    leaving = (k * n + i) * n
    reaching = (k * n + j) * n
    route = i * n + j
    first_legs, first_rises = _get_increasing_links(leaving + j, change)
    second_legs, second_rises = _get_increasing_links(reaching + i, change)

    def subtotals(
        links: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        owner = np.repeat(np.arange(len(links)), counts)
        fall = -change[links]
        first = np.arange(len(owner)) + (starts + counts - np.cumsum(counts))[owner]
        wanted = first_legs[first] + (reaching[links] - leaving[links])[owner]
        second = np.searchsorted(second_legs[:-1], wanted)
        found = np.flatnonzero(second_legs[second] == wanted)
        owner = owner[found]
        first = first[found]
        second = second[found]
        size = np.minimum(
            fall[owner], np.minimum(first_rises[first], second_rises[second])
        )

        routes, row = np.unique(route[links], return_inverse=True)
        ways, way = np.unique(
            row[owner] * n + first_legs[first] % n, return_inverse=True
        )
        bounds = np.searchsorted(ways, np.arange(len(routes) + 1) * n)
        return pa.table(
            {
                "t": pa.repeat(batch["t"][0], len(routes)),
                "i": codes[routes // n],
                "j": codes[routes % n],
                "fall": _sum_by_group(fall, row, len(routes)),
                "rerouted": _sum_by_group(
                    fall.clip(max=_sum_by_group(size, owner, len(links))),
                    row,
                    len(routes),
                ),
                "detours": np.bincount(row[owner], minlength=len(routes)),
                "via": pa.ListArray.from_arrays(bounds, codes[ways % n]),
                "size": pa.ListArray.from_arrays(
                    bounds, _sum_by_group(size, way, len(ways))
                ),
            }
        )

    falling = np.flatnonzero(change < 0)
    falling = falling[np.argsort(route[falling], kind="stable")]
    starts = np.searchsorted(first_legs, leaving[falling])
    counts = np.searchsorted(first_legs, leaving[falling] + n) - starts
    cuts = np.flatnonzero(np.diff(np.cumsum(counts) // MAX_LEGS_PER_CHUNK)) + 1
    steps = [slice(*step) for step in pairwise([0, *cuts, len(falling)])]
    return pa.concat_tables(
        subtotals(falling[step], starts[step], counts[step]) for step in steps
    )


def _get_increasing_links(
    links: np.ndarray, change: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted numbers of the links that rise, and their rises."""
    rising = np.flatnonzero(change > 0)
    rising = rising[np.argsort(links[rising])]
    return links[rising], change[rising]


def _sum_by_group(
    amounts: np.ndarray, groups: np.ndarray, group_count: int
) -> np.ndarray:
    return np.bincount(groups, amounts, group_count).astype(np.float64)
