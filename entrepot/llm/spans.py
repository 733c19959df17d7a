"""Vectorized splitting and 64-bit hashing of words, lines and n-grams using NumPy."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

BLOCK_BYTES = 8
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(BLOCK_BYTES + 1)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + GOLDEN_GAMMA
    for shift, factor in zip((30, 27), MIX_MULTIPLIERS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= factor
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, given consecutive group sizes."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` by group. The groups must cover all values, and empty groups sum to 0."""
    dtype = np.int64 if values.dtype.kind in "bi" else values.dtype
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows in sorted columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets into that buffer."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


@dataclass(frozen=True)
class Spans:
    """Byte ranges in ``data``. Text ``n`` has the spans from ``offsets[n]`` up to ``offsets[n + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each span belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def strings(self, indices: np.ndarray) -> list[str]:
        """Decode the selected spans to strings."""
        data = self.data.tobytes()
        bounds = zip(
            self.starts[indices].tolist(), self.ends[indices].tolist(), strict=True
        )
        return [data[start:end].decode() for start, end in bounds]

    def hashes(self) -> np.ndarray:
        """Hash the full content of each span, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(BLOCK_BYTES, np.uint8)])
        block_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return mix64(
                block_view[starts]
                & LOW_BYTE_MASKS[np.minimum(remaining_bytes, BLOCK_BYTES)]
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_spans = np.flatnonzero(lengths > BLOCK_BYTES)
        n_tail_blocks = (lengths[long_spans] - 1) // BLOCK_BYTES
        span = np.repeat(long_spans, n_tail_blocks)
        offset = BLOCK_BYTES * (positions_in_groups(n_tail_blocks) + 1)
        tail_hashes = mix64(
            hash_blocks(self.starts[span] + offset, lengths[span] - offset)
            + offset.view(np.uint64)
        )
        hashes[long_spans] += group_sums(tail_hashes, counts_to_offsets(n_tail_blocks))
        return mix64(hashes + lengths.view(np.uint64))


def split_words(texts: pa.Array) -> Spans:
    """Split texts into word spans on ASCII whitespace."""
    data, offsets = _get_buffers_with_newlines(texts)
    boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))


def split_lines(texts: pa.Array) -> Spans:
    """Split texts into spans of non-blank lines, excluding the trailing newline."""
    data, offsets = _get_buffers_with_newlines(texts)
    bounds = np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])
    non_blank = ~np.logical_and.reduceat(is_space(data), bounds[:-1])
    starts = bounds[:-1][non_blank]
    ends = bounds[1:][non_blank] - 1
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(words: Spans, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the window starting at each word and the remaining word count of its text.

    Each window covers ``window_size`` words and is truncated at the end of its text.
    """
    hashes = words.hashes()
    remaining_words = np.repeat(words.offsets[1:], words.counts()) - np.arange(
        len(hashes)
    )
    windows = hashes.copy()
    for step in range(1, window_size):
        windows *= MIX_MULTIPLIERS[0]
        windows[:-step] += hashes[step:] * (remaining_words[:-step] > step)
    return mix64(windows), remaining_words


def _get_buffers_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    return get_utf8_buffers(pc.binary_join_element_wise(texts, empty, newline))
