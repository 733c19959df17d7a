"""Jaccard similarity join within one tile, using a trie of ordered sets probed in batches.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed only once.
A subtree is pruned for a probe as soon as the current overlap, plus the smaller of the probe's and
the subtree's remaining weights, cannot reach the threshold with the subtree's smallest set.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction

import numpy as np

from entrepot.llm.spans import counts_to_offsets

# Size limit for the token-by-probe membership matrix. Probes that do not fit go in a later pass.
PROBE_TABLE_BYTES = 32 << 20


class WeightedSets:
    """Sorted sets of zero-based token ids. Set ``n`` is ``tokens[offsets[n]:offsets[n + 1]]``.

    ``weights`` is indexed by token id. A set's size may exceed its total token weight, because the
    size also counts elements unique to that set.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        weights: np.ndarray,
        sizes: np.ndarray,
    ):
        self.weights, self.sizes = weights, sizes
        self._tokens, self._offsets = tokens, offsets
        self._weight_before = counts_to_offsets(weights[tokens])
        self._places = (
            np.repeat(np.arange(len(sizes)), np.diff(offsets)) * len(weights) + tokens
        )

    def __getitem__(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]

    def weight_after(self, set_ids: np.ndarray | int, token: int) -> np.ndarray:
        """Return the total weight of the tokens after ``token`` in each set."""
        suffix_starts = np.searchsorted(
            self._places, set_ids * len(self.weights) + token, "right"
        )
        return (
            self._weight_before[self._offsets[set_ids + 1]]
            - self._weight_before[suffix_starts]
        )


@dataclass
class _Node:
    """A path-compressed trie node with pruning bounds over all sets in its subtree."""

    path: np.ndarray
    children: dict[int, "_Node"] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)
    most_weight_left: int = 0
    smallest_size: float = np.inf
    last_set: int = 0


class PrefixTree:
    """A path-compressed trie of the sets selected by ``set_ids``, which must all be non-empty."""

    def __init__(self, sets: WeightedSets, set_ids: Sequence[int]):
        self._sets = sets
        self._root = _Node(np.zeros(0, np.int64))
        for set_id in set_ids:
            self._insert(set_id)

    def links(
        self, probes: np.ndarray, threshold: Fraction, owned_token_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set_id, probe_ids)`` for probes that meet ``threshold`` and have id <= set_id.

        A pair is emitted only if its first common token is in ``owned_token_mask``.
        """
        batch_size = max(1, PROBE_TABLE_BYTES // len(self._sets.weights))
        for start in range(0, len(probes), batch_size):
            yield from self._traverse(
                probes[start : start + batch_size], threshold, owned_token_mask
            )

    def _insert(self, set_id: int) -> None:
        node, suffix = self._root, self._sets[set_id]
        while len(suffix):
            parent = node
            node = node.children.setdefault(suffix[0], _Node(suffix))
            mismatches = np.flatnonzero(
                node.path[: len(suffix)] != suffix[: len(node.path)]
            )
            prefix_len = (
                mismatches[0] if len(mismatches) else min(len(suffix), len(node.path))
            )
            if prefix_len < len(node.path):
                child = replace(node, path=node.path[prefix_len:])
                node = replace(
                    node,
                    path=suffix[:prefix_len],
                    children={child.path[0]: child},
                    ending=[],
                )
                node.most_weight_left += self._sets.weights[child.path].sum()
                parent.children[suffix[0]] = node
            suffix = suffix[prefix_len:]
            remaining_weight = self._sets.weight_after(set_id, node.path[-1])
            node.most_weight_left = max(node.most_weight_left, remaining_weight)
            node.smallest_size = min(node.smallest_size, self._sets.sizes[set_id])
            node.last_set = max(node.last_set, set_id)
        node.ending.append(set_id)

    def _traverse(
        self, probes: np.ndarray, threshold: Fraction, owned_token_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        sets = self._sets
        numerator = threshold.numerator
        denominator = threshold.denominator
        membership = np.zeros((len(sets.weights), len(probes)), bool)
        for column, probe in enumerate(probes):
            membership[sets[probe], column] = True

        def meets_threshold(
            overlap: np.ndarray, columns: np.ndarray, size: int
        ) -> np.ndarray:
            return overlap * (numerator + denominator) >= numerator * (
                sets.sizes[probes[columns]] + size
            )

        initial_state = np.arange(len(probes)), np.zeros(len(probes), np.int64)
        stack = [(child, *initial_state) for child in self._root.children.values()]
        while stack:
            node, columns, parent_overlap = stack.pop()
            hits = membership[node.path].take(columns, axis=1)
            overlap = parent_overlap + np.einsum(
                "t,tp->p", sets.weights[node.path], hits
            )
            remaining_weight = sets.weight_after(probes[columns], node.path[-1])
            max_overlap = overlap + np.minimum(remaining_weight, node.most_weight_left)
            is_candidate = meets_threshold(max_overlap, columns, node.smallest_size)
            newly_overlapping = np.flatnonzero(
                is_candidate & (parent_overlap == 0) & (overlap > 0)
            )
            is_candidate[newly_overlapping] = owned_token_mask[
                node.path[hits[:, newly_overlapping].argmax(axis=0)]
            ]
            columns, overlap = columns[is_candidate], overlap[is_candidate]
            for set_id in node.ending:
                similar_probes = probes[
                    columns[meets_threshold(overlap, columns, sets.sizes[set_id])]
                ]
                if len(matches := similar_probes[similar_probes <= set_id]):
                    yield set_id, matches
            for child in node.children.values() if len(columns) else ():
                if count := np.searchsorted(probes[columns], child.last_set, "right"):
                    stack.append((child, columns[:count], overlap[:count]))
