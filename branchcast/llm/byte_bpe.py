"""Byte-level BPE tokenization that encodes each distinct word in a batch only once.

A byte-level BPE tokenizer pre-tokenizes text into words with a fixed pattern, and tokens never
cross word boundaries. Pre-tokenization is therefore vectorized over the whole batch, and the
expensive BPE merges run once per distinct word.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from branchcast.errors import SettingsError
from branchcast.llm.batches import (
    TextBatch,
    kept_for_stage,
    sizes_to_offsets,
    concat_ranges,
)

WORD_BATCH_BYTES = 2 << 20
MEMO_WORDS = 1 << 19
MAX_CACHED_WORD_BYTES = 32

# Contraction suffixes that the pre-tokenizer keeps attached to their apostrophe.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_UNKNOWN, _LETTER, _DIGIT, _SIGN, SPACE = range(5)

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_CODE_POINT = [
    byte if byte in _PRINTABLE else 256 + _UNPRINTABLE.index(byte)
    for byte in range(256)
]


class WordCache(dict):
    """Bounded cache that calls ``compute(word)`` on a miss. Only short words are cached."""

    def __init__(self, compute: Callable[[bytes], bytes]) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, word: bytes) -> bytes:
        value = self._compute(word)
        if len(word) <= MAX_CACHED_WORD_BYTES:
            if len(self) >= MEMO_WORDS:
                # Evict the newest half, since frequent words tend to be inserted early.
                for _ in range(MEMO_WORDS // 2):
                    self.popitem()
            self[word] = value
        return value


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a pre-tokenized text batch.

    Attributes:
        bounds: Code point offset of each word, followed by the end offset of the last word.
        distinct: Distinct words, encoded as UTF-8.
        index: Index into ``distinct`` for each word.
        classes: Character class of each code point: letter, digit, symbol or ``SPACE``.
        fused: (start, end) spans of contractions and special tokens, which cross class boundaries.
    """

    bounds: np.ndarray
    distinct: list[bytes]
    index: np.ndarray
    classes: np.ndarray
    fused: list[tuple[int, int]]


def _check_supported(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or (pre_tokenizer["use_regex"], pre_tokenizer["add_prefix_space"])
        != (True, False)
        or any(model.get(name) for name in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise SettingsError(f"{path} is not a plain byte-level BPE tokenizer")


class ByteBpe:
    """Byte-level BPE tokenizer loaded from a ``tokenizers`` file.

    Each special token in the text is encoded as a single ID, matching the library's default.
    """

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        _check_supported(json.loads(tokenizer.to_str()), path)
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        added_tokens = {
            token.content: id_
            for id_, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self.specials = {content.encode(): id_ for content, id_ in added_tokens.items()}
        self._special = re.compile("|".join(map(re.escape, longest_first)) or r"\A(?!)")
        self._classes = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        self._packed_ids = WordCache(
            lambda word: np.array(self.word_ids(word), "<u4").tobytes()
        )

    def tokens(self) -> dict[int, bytes]:
        """Return a mapping from token ID to raw bytes, excluding special tokens."""
        code_point_to_byte = {
            code_point: byte for byte, code_point in enumerate(_BYTE_TO_CODE_POINT)
        }
        return {
            id_: token.translate(code_point_to_byte).encode("latin-1")
            for token, id_ in self._tokenizer.get_vocab().items()
            if token.encode() not in self.specials
        }

    def word_ids(self, word: bytes) -> list[int]:
        """Return the token IDs for a single word."""
        if word in self.specials:
            return [self.specials[word]]
        return [
            token.id
            for token in self._tokenize(
                word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
        ]

    def split(self, texts: TextBatch) -> WordBatch:
        """Split the texts into words, matching the tokenizer's own pre-tokenization."""
        classes = self._classify(texts.points)
        joined = texts.joined
        is_boundary = np.zeros(len(classes) + 1, bool)
        is_boundary[texts.point_offsets] = True
        fused_spans = []
        if self.specials and self._special.search(joined):
            for start, end in pairwise(texts.point_offsets.tolist()):
                fused_spans += [
                    match.span() for match in self._special.finditer(joined, start, end)
                ]
            is_boundary[np.array(fused_spans, int)] = True

        # A word is a run of one character class. The last whitespace character before a word is
        # split from its run, and becomes the word's prefix if it is an ASCII space.
        is_space = classes == SPACE
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (texts.points[:-1] != 32)
        is_word_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
        for start, end in fused_spans:
            is_word_start[start + 1 : end] = False
        for match in _CONTRACTION.finditer(joined):
            start, end = match.span()
            if (
                is_word_start[start]
                and is_word_start[start + 1]
                and not is_boundary[start + 1 : end].any()
            ):
                is_word_start[start + 1], is_word_start[end] = False, True
                fused_spans.append((start, end))

        bounds = np.flatnonzero(is_word_start)
        buffers = [
            None,
            pa.py_buffer(texts.point_bytes[bounds]),
            pa.py_buffer(texts.data),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        return WordBatch(
            bounds, distinct, words.indices.to_numpy(), classes, fused_spans
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets, including the final end offset."""
        words = self.split(texts)
        packed_ids = list(map(self._packed_ids.__getitem__, words.distinct))
        sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        starts = sizes_to_offsets(sizes).take(words.index)
        sizes = sizes.take(words.index)
        ids = np.frombuffer(b"".join(packed_ids), "<u4").take(
            concat_ranges(starts, sizes)
        )
        return (
            ids,
            sizes_to_offsets(sizes)[np.searchsorted(words.bounds, texts.point_offsets)],
        )

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Unseen code points are classified by probing the pre-tokenizer, because it has its own
        Unicode tables.
        """
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        samples = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
        for code_point in np.unique(code_points[classes == _UNKNOWN]).tolist():
            matches = (
                char_class
                for char_class, sample in samples.items()
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, SPACE)
        return self._classes.take(code_points)


@kept_for_stage
def load_byte_bpe(path: str) -> ByteBpe:
    """Load the tokenizer at ``path``, cached per process. Raises unless it is plain byte-level BPE."""
    return ByteBpe(path)
