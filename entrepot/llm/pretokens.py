"""Encode texts through a pre-token cache, so each distinct pre-token is tokenized only once.

A tokenizer first splits text into pre-tokens and never merges across their boundaries. For
supported tokenizer types, the boundaries are computed over whole arrays of text. Other types fall
back to encoding whole texts, which is slower but still exact.
"""

import json
import os
import re
import string
from array import array
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from entrepot.llm.hash_table import HashTable
from entrepot.llm.spans import (
    Spans,
    decode_code_points,
    counts_to_offsets,
    positions_in_groups,
    split_words,
    get_utf8_buffers,
)

# A worker's cache is cleared when it reaches this many pre-tokens or ids (at most 64 MB in total).
MAX_CACHED_PRETOKENS = 1 << 20
MAX_CACHED_IDS = 1 << 23
PRETOKENS_PER_CALL = 2000

UNSEEN, LETTER, NUMBER, SYMBOL, SPACE = range(5)
CLASS_EXAMPLES = {LETTER: "a", NUMBER: "1", SYMBOL: "."}

# Normalisers that have no effect across whitespace boundaries.
WORDWISE_NORMALIZERS = [
    *(
        {"type": kind}
        for kind in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# The word-level BPE pre-tokenizer. It always splits where a symbol follows a letter or number.
WORD_LEVEL_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# The lowest UTF-8 lead byte of any combining mark.
MIN_COMBINING_MARK_BYTE = 0xCC

Splitter = Callable[[pa.Array], Spans]


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizers ``.json`` file or a SentencePiece ``.model`` file to the executors."""
    file = Path(path)
    if file.suffix not in (".json", ".model"):
        raise ValueError(f"{path} is neither a .json nor a .model vocabulary")
    return spark.sparkContext.broadcast(
        {"suffix": file.suffix, "content": file.read_bytes()}
    )


def get_worker_encoder(vocabulary: Broadcast) -> "Encoder":
    """Return this worker's encoder, stored on the broadcast value so tasks reuse its cache."""
    worker_state = vocabulary.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = Encoder(
            worker_state["suffix"], worker_state["content"]
        )
    return worker_state["encoder"]


class Encoder:
    """A caching tokenizer wrapper that does not add special tokens, truncate or pad."""

    def __init__(
        self, suffix: str, content: bytes, cache_pieces: int = MAX_CACHED_PRETOKENS
    ):
        if suffix == ".model":
            model = SentencePieceProcessor(model_proto=content)
            self.split: Splitter = _whole_text_spans
            self._encode = lambda pretokens: model.encode(pretokens, num_threads=1)
        else:
            # Spark already runs one worker per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.split = _select_splitter(tokenizer, json.loads(content))
            self._encode = lambda pretokens: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    pretokens, add_special_tokens=False
                )
            ]
        self._cache_pieces = cache_pieces
        self._clear()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        pretokens = self.split(texts)
        starts, lengths = self.lookup(
            pretokens, np.arange(len(pretokens.starts)), pretokens.hashes()
        )
        ids = np.frombuffer(self._ids, np.uint32)[
            np.repeat(starts, lengths) + positions_in_groups(lengths)
        ]
        return ids, counts_to_offsets(lengths)[pretokens.offsets]

    def lookup(
        self, pretokens: Spans, indices: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offsets and token counts of the pre-tokens at ``indices``.

        ``hashes`` are their cache keys. Cache misses are encoded and added to the cache.
        """
        if self._table.is_full() or len(self._ids) > MAX_CACHED_IDS:
            self._clear()
        entries = self._table.get(hashes)
        misses = np.flatnonzero(entries < 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        strings = pretokens.strings(indices[misses[first_indices]])
        lengths = []
        base_offset = len(self._ids)
        for start in range(0, len(strings), PRETOKENS_PER_CALL):
            encoded = self._encode(strings[start : start + PRETOKENS_PER_CALL])
            lengths += map(len, encoded)
            self._ids.extend(chain.from_iterable(encoded))
        lengths = np.array(lengths, np.int64)
        new_entries = (base_offset + counts_to_offsets(lengths)[:-1]) << 32 | lengths
        self._table.put(new_hashes, new_entries)
        entries[misses] = new_entries[inverse]
        return entries >> 32, entries & 0xFFFFFFFF

    def _clear(self) -> None:
        self._table = HashTable.empty(self._cache_pieces, np.int64)
        self._ids = array("I")


def _select_splitter(tokenizer: Tokenizer, config: dict) -> Splitter:
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"]
    special_tokens = [token["content"] for token in added_tokens]
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
    if not pre_tokenizer or any(
        token[option] for token in added_tokens for option in unsupported_options
    ):
        return _whole_text_spans
    normalizer = config["normalizer"] or {"normalizers": []}
    normalizers = normalizer.get("normalizers", [normalizer])
    if pre_tokenizer["type"] == "ByteLevel" and not normalizers:
        is_supported = (
            pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        return (
            _ByteLevelSplitter(tokenizer, special_tokens)
            if is_supported
            else _whole_text_spans
        )
    sample_spans = [
        span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str("a b\t\n\v\f\r c")
    ]
    is_wordwise = all(step in WORDWISE_NORMALIZERS for step in normalizers)
    if (
        is_wordwise
        and sample_spans == [(0, 1), (2, 3), (9, 10)]
        and not re.search(r"\s", "".join(special_tokens))
    ):
        if pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0] == WORD_LEVEL_SPLIT:
            return _WordLevelSplitter(
                special_tokens, {"type": "Lowercase"} in normalizers
            )
        return split_words
    return _whole_text_spans


def _whole_text_spans(texts: pa.Array) -> Spans:
    data, offsets = get_utf8_buffers(texts)
    return Spans(data, offsets[:-1], offsets[1:], np.arange(len(offsets)))


class _WordLevelSplitter:
    """Split on whitespace and before trailing punctuation, lowercasing for uncased tokenizers.

    This lets "Word", "word," and "word." share one cache entry. Only ASCII is split or lowercased.
    Special tokens are preserved, as are uppercase letters that may precede a combining mark.
    """

    def __init__(self, special_tokens: list[str], lowercase: bool):
        self._specials = [token.encode().lower() for token in special_tokens]
        self._ignores_case = lowercase
        char_classes = {
            **dict.fromkeys(string.ascii_letters + string.digits, LETTER),
            **dict.fromkeys(string.punctuation, SYMBOL),
            **dict.fromkeys(string.whitespace, SPACE),
        }
        self._classes = bytes(
            char_classes.get(chr(byte), UNSEEN) for byte in range(256)
        )

    def __call__(self, texts: pa.Array) -> Spans:
        data, offsets = get_utf8_buffers(texts)
        lowercased = data.tobytes().lower()
        is_modifiable = np.ones(len(data), bool)
        for token in self._specials:
            pos = -1
            while (pos := lowercased.find(token, pos + 1)) >= 0:
                is_modifiable[pos : pos + len(token)] = False

        char_classes = np.frombuffer(lowercased.translate(self._classes), np.uint8)
        in_word = char_classes != SPACE
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (char_classes[:-1] == LETTER)
            & (char_classes[1:] == SYMBOL)
            & is_modifiable[1:]
        )
        is_boundary[1:-1] |= in_word[:-1] != in_word[1:]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        if self._ignores_case:
            is_modifiable[:-1] &= data[1:] < MIN_COMBINING_MARK_BYTE
            data = np.where(is_modifiable, np.frombuffer(lowercased, np.uint8), data)
        return Spans(data, starts, ends, np.searchsorted(starts, offsets))


class _ByteLevelSplitter:
    """Split at byte-level BPE boundaries: between letters, numbers, symbols and whitespace.

    The last whitespace character before a word starts a new pre-token, and attaches to the word if
    it is a space. Letters stay attached to a preceding apostrophe, so the tokenizer handles
    contractions. Character classes also come from the tokenizer, to avoid Unicode version mismatches.
    """

    def __init__(self, tokenizer: Tokenizer, special_tokens: list[str]):
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._classes = np.full(0x110000, UNSEEN, np.uint8)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def __call__(self, texts: pa.Array) -> Spans:
        data, offsets = get_utf8_buffers(texts)
        code_points = decode_code_points(data)
        byte_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        joined_text = str(data.data, "utf-8")
        text_offsets = np.searchsorted(byte_offsets, offsets).tolist()
        matches = (
            self._specials.finditer(joined_text, *span)
            for span in pairwise(text_offsets)
        )
        special_spans = [match.span() for match in chain.from_iterable(matches)]
        is_forced_boundary = np.zeros(len(byte_offsets), bool)
        is_forced_boundary[list(chain(text_offsets, *special_spans))] = True

        char_classes = self._classes_of(code_points)
        prev_chars = code_points[:-1]
        is_space = char_classes == SPACE
        joins_prev = (prev_chars == ord(" ")) | (
            (prev_chars == ord("'")) & (char_classes[1:] == LETTER)
        )
        is_boundary = is_forced_boundary.copy()
        is_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & ~joins_prev
        is_boundary[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_forced_boundary[1:-1]
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        boundaries = byte_offsets[np.flatnonzero(is_boundary)]
        return Spans(
            data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
        )

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._classes.take(code_points)
        unseen = np.flatnonzero(char_classes == UNSEEN)
        for code_point in np.unique(code_points[unseen]).tolist():
            matching_classes = (
                char_class
                for char_class, example in CLASS_EXAMPLES.items()
                if len(self._pre_tokenize(example + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matching_classes, SPACE)
        char_classes[unseen] = self._classes[code_points[unseen]]
        return char_classes
