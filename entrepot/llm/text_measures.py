"""Vectorized, lazily computed text statistics used by the quality rules."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from entrepot.llm.spans import (
    decode_code_points,
    group_sums,
    is_space,
    mix64,
    counts_to_offsets,
    split_lines,
    split_words,
    get_utf8_buffers,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

Counts = dict[str, np.ndarray]


class Measures:
    """Per-text counts, keyed by name. Each group of counts is computed on first access and cached."""

    def __init__(self, texts: pa.Array, cached: Counts | None = None):
        self._texts = texts
        self._known = cached or {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known |= MEASURES[name](self._texts)
        return self._known[name]

    def of(self, mask: np.ndarray) -> "Measures":
        """Return the measures for the texts selected by ``mask``, reusing cached counts."""
        cached = {name: counts[mask] for name, counts in self._known.items()}
        return Measures(self._texts if mask.all() else self._texts.filter(mask), cached)


def _words(texts: pa.Array) -> Counts:
    data, offsets = get_utf8_buffers(texts)
    space_counts = np.diff(np.searchsorted(np.flatnonzero(is_space(data)), offsets))
    return {
        "n_words": split_words(texts).counts(),
        "word_chars": pc.utf8_length(texts).to_numpy() - space_counts,
    }


def _count_symbols(texts: pa.Array) -> Counts:
    data, offsets = get_utf8_buffers(texts)
    positions = np.flatnonzero(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )
    return {"n_symbols": np.diff(np.searchsorted(positions, offsets))}


def _count_letters(texts: pa.Array) -> Counts:
    code_points = decode_code_points(get_utf8_buffers(texts)[0])
    offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy())
    char_table = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    return {
        "n_letters": group_sums(np.char.isalpha(char_table).take(code_points), offsets),
        "n_capitals": group_sums(
            np.char.isupper(char_table).take(code_points), offsets
        ),
    }


def _count_lines(texts: pa.Array) -> Counts:
    lines = split_lines(texts)
    _, duplicates = _find_duplicate_pairs(lines.hashes(), lines.owners())
    lengths = lines.ends - lines.starts
    text_indices = lines.owners()[duplicates]
    return {
        "n_lines": lines.counts(),
        "line_bytes": group_sums(lengths, lines.offsets),
        "n_dup_lines": np.bincount(text_indices, minlength=len(texts)),
        "dup_line_bytes": np.bincount(
            text_indices, lengths[duplicates], len(texts)
        ).astype(np.int64),
    }


def _count_repeated_words(texts: pa.Array) -> Counts:
    words = split_words(texts)
    hashes, remaining_words = window_hashes(words, REPEAT_WINDOW_WORDS)
    full_windows = np.flatnonzero(remaining_words >= REPEAT_WINDOW_WORDS)
    starts = full_windows[
        np.concatenate(
            _find_duplicate_pairs(hashes[full_windows], words.owners()[full_windows])
        )
    ]
    is_repeated = np.zeros(len(hashes), bool)
    for step in range(REPEAT_WINDOW_WORDS):
        is_repeated[starts + step] = True
    return {"n_repeat_words": group_sums(is_repeated, words.offsets)}


def _find_duplicate_pairs(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of a text's equal hashes, adjacent after sorting (n - 1 pairs for n copies)."""
    keys = hashes + mix64(text_indices.view(np.uint64))
    order = np.argsort(keys)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[matches], order[matches + 1]


MEASURES: dict[str, Callable[[pa.Array], Counts]] = {
    "n_words": _words,
    "word_chars": _words,
    "n_symbols": _count_symbols,
    "n_letters": _count_letters,
    "n_capitals": _count_letters,
    "n_lines": _count_lines,
    "line_bytes": _count_lines,
    "n_dup_lines": _count_lines,
    "dup_line_bytes": _count_lines,
    "n_repeat_words": _count_repeated_words,
}
