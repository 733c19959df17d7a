"""Bin packing by bin completion (Korf, 2002 and 2003), for one pool of items in one task.

Best-fit decreasing provides the initial solution. A branch-and-bound search then fills one bin at a
time, branching over the undominated completions that contain the largest remaining item. Branches
are pruned when their total wasted capacity is too large to improve on the incumbent.
"""

from array import array
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import accumulate

# Completions are generated in batches and tried fullest first (Fukunaga and Korf, 2007).
COMPLETIONS_PER_BATCH = 32

Bins = list[list[int]]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins, residuals = [], []
    for size in sorted(sizes, reverse=True):
        best_fit = bisect_left(residuals, (size, 0))
        if best_fit == len(residuals):
            residuals.append((capacity, len(bins)))
            bins.append([])
        residual, bin_index = residuals.pop(best_fit)
        bins[bin_index].append(size)
        insort(residuals, (residual - size, bin_index))
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unavoidable waste next to large items."""
    items = sorted(sizes)
    waste = surplus = smallest_index = 0
    while smallest_index < len(items):
        residual = capacity - items.pop()
        while smallest_index < len(items) and items[smallest_index] <= residual:
            surplus += items[smallest_index]
            smallest_index += 1
        waste += max(0, residual - surplus)
        surplus = max(0, surplus - residual)
    return -(-(sum(sizes) + waste) // capacity)


def bin_completion(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack items with sizes from 1 to ``capacity`` and return the sizes in each bin.

    The result is optimal if the search ends within ``max_steps``; otherwise it is the best found.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    search = _BinCompletionSearch(capacity, max_steps)
    while len(incumbent) > min_bins and (
        improved := search.pack(sizes, len(incumbent) - 1)
    ):
        incumbent = improved
    return incumbent


class _BinCompletionSearch:
    def __init__(self, capacity: int, max_steps: int):
        self._capacity = capacity
        self._steps_left = max_steps

    def pack(self, sizes: Sequence[int], max_bins: int) -> Bins | None:
        """Search depth-first for a packing into at most ``max_bins`` bins, or return None."""
        items, bins = sorted(sizes), []
        slack = max_bins * self._capacity - sum(items)
        branches = [self._fullest_first(self._fillings(items, slack))]
        while branches and self._steps_left > 0:
            if completion := next(branches[-1], None):
                bins.append(completion)
                slack -= self._capacity - sum(completion)
                for size in completion:
                    del items[bisect_left(items, size)]
                if not items:
                    return bins
                branches.append(self._fullest_first(self._fillings(items, slack)))
                continue
            branches.pop()
            if bins:
                slack += self._capacity - sum(bins[-1])
                for size in bins.pop():
                    insort(items, size)
        # If the step budget ran out, finishing the partial packing with best fit may still succeed.
        bins += best_fit_decreasing(items, self._capacity)
        return bins if len(bins) <= max_bins else None

    def _fullest_first(self, completions: Iterator[list[int]]) -> Iterator[list[int]]:
        batch = []
        for completion in completions:
            if sum(completion) == self._capacity:
                yield completion
                continue
            batch.append(completion)
            if len(batch) == COMPLETIONS_PER_BATCH:
                yield from sorted(batch, key=sum, reverse=True)
                batch = []
        yield from sorted(batch, key=sum, reverse=True)

    def _fillings(self, items: list[int], slack: int) -> Iterator[list[int]]:
        """Yield undominated completions that contain the largest item and waste at most ``slack``.

        ``items`` must be sorted. The caller may mutate it, but must restore it before resuming.
        """
        selected, end = [], len(items) - 1
        residual = self._capacity - items[end]
        extended = True
        prefix_sums = array(
            "q", accumulate(items[: bisect_right(items, residual)], initial=0)
        )
        while self._steps_left > 0:
            self._steps_left -= 1
            candidate_count = bisect_right(items, residual, 0, end)
            if residual - prefix_sums[candidate_count] <= slack:
                if candidate_count:
                    end, extended = candidate_count - 1, True
                    selected.append(end)
                    residual -= items[end]
                    continue
                if extended and not self._is_dominated(items, selected, residual):
                    yield [items[-1], *(items[index] for index in selected)]
            if not selected:
                return
            size = items[selected.pop()]
            residual, extended = residual + size, False
            # The removed item dominates any smaller replacement unless another item then fits too.
            end = min(
                bisect_left(items, size), bisect_right(items, residual - items[0])
            )

    def _is_dominated(
        self, items: list[int], selected: list[int], residual: int
    ) -> bool:
        """Check whether an excluded item could replace a selected subset of no greater total size."""
        included = {len(items) - 1, *selected}

        def has_excluded_item(min_size: int, max_size: int) -> bool:
            indices = range(bisect_left(items, min_size), bisect_right(items, max_size))
            return any(index not in included for index in indices)

        subset_sums = set()
        for size in (items[index] for index in reversed(selected)):
            new_sums = {total + size for total in subset_sums}
            self._steps_left -= len(new_sums)
            if has_excluded_item(size + 1, size + residual):
                return True
            if any(has_excluded_item(total, total + residual) for total in new_sums):
                return True
            subset_sums |= {size, *new_sums}
        return has_excluded_item(1, residual)
