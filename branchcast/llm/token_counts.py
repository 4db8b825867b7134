"""Exact token counts for every prefix of a text, computed by dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is. Of the tokens that
end at a position, exactly one is therefore compatible with the last token of the preceding prefix,
and the count at that position is that prefix's count plus one. The resulting table answers
truncation and token budget queries without re-encoding. Counts are not monotonic in the prefix
length, so binary search would give wrong results.

Edge cases: null text is treated as empty and has no tokens. Texts are never truncated. Each special
token counts as one token. Duplicate rows get identical results. Output columns overwrite existing
columns of the same name; all other columns pass through.
"""

from __future__ import annotations

from array import array
from functools import lru_cache, partial
from itertools import pairwise

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, transform, when

from branchcast.errors import SettingsError
from branchcast.llm.batches import (
    TextBatch,
    kept_for_stage,
    list_array,
    sizes_to_offsets,
    apply_text_kernel,
    concat_ranges,
)
from branchcast.llm.byte_bpe import (
    SPACE,
    WORD_BATCH_BYTES,
    WordCache,
    WordBatch,
    load_byte_bpe,
)

PAIR_CACHE_SIZE = 1 << 18


class PrefixCounter:
    """Computes prefix token counts for one byte-level BPE tokenizer file."""

    def __init__(self, path: str) -> None:
        self._bpe = load_byte_bpe(path)
        self._tokens = self._bpe.tokens()
        self._endings = ahocorasick.Automaton()
        for token_id, token_bytes in self._tokens.items():
            if self._bpe.word_ids(token_bytes) == [token_id]:
                self._endings.add_word(
                    token_bytes.decode("latin-1"), (token_id, len(token_bytes) - 1)
                )
        self._endings.make_automaton()
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._rows = WordCache(self._word_row)

    def _stay_apart(self, left: int, right: int) -> bool:
        return self._bpe.word_ids(self._tokens[left] + self._tokens[right]) == [
            left,
            right,
        ]

    def _word_row(self, word: bytes) -> bytes:
        """Return the token count of each non-empty byte prefix of a word, packed as int32."""
        if word in self._bpe.specials:
            return array("i", [1] * len(word)).tobytes()
        last_tokens = [-1]
        counts = [0]
        last_end = -1
        is_valid_pair = self._may_follow
        for end, (token_id, lookback) in self._endings.iter(word.decode("latin-1")):
            if end > last_end and (
                end == lookback or is_valid_pair(last_tokens[end - lookback], token_id)
            ):
                last_tokens.append(token_id)
                counts.append(counts[end - lookback] + 1)
                last_end = end
        return array("i", counts[1:]).tobytes()

    def _running_counts(self, texts: TextBatch, words: WordBatch) -> np.ndarray:
        """Return the batch's token count at each code point offset, given fixed word boundaries."""
        word_tables = np.frombuffer(
            b"".join(map(self._rows.__getitem__, words.distinct)), np.intc
        )
        sizes = np.fromiter(map(len, words.distinct), np.int64, len(words.distinct))
        starts = sizes_to_offsets(sizes).take(words.index)
        sizes = sizes.take(words.index)
        token_offsets = sizes_to_offsets(word_tables.take(starts + sizes - 1))[
            :-1
        ].astype(np.int32)
        counts_by_byte = np.repeat(token_offsets, sizes) + word_tables.take(
            concat_ranges(starts, sizes)
        )
        return np.insert(counts_by_byte, 0, 0).take(texts.point_bytes)

    def tables(self, texts: TextBatch) -> list[np.ndarray]:
        """Return one array per text, where entry n counts the tokens in its first n code points."""
        words = self._bpe.split(texts)
        counts = self._running_counts(texts, words)
        offsets = texts.point_offsets

        # A prefix ending after a run of whitespace, or inside a contraction or special token, is
        # pre-tokenized differently from the full text, so recount its last three words separately.
        is_space = words.classes == SPACE
        after_spaces = (
            np.flatnonzero(is_space[:-2] & is_space[1:-1] & ~is_space[2:]) + 2
        )
        inside_fused = [
            pos for start, end in words.fused for pos in range(start + 1, end)
        ]
        if len(
            ends := np.setdiff1d(
                np.append(after_spaces, np.array(inside_fused, int)), offsets
            )
        ):
            third_last = words.bounds[
                np.maximum(np.searchsorted(words.bounds, ends) - 3, 0)
            ]
            starts = np.maximum(third_last, offsets[np.searchsorted(offsets, ends) - 1])
            tails = TextBatch(
                [texts.joined[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            )
            tail_counts = self._running_counts(tails, self._bpe.split(tails))[
                tails.point_offsets
            ]
            counts[ends] = counts[starts] + np.diff(tail_counts)
        return [
            counts[start : end + 1] - counts[start] for start, end in pairwise(offsets)
        ]


@kept_for_stage
def _load_prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def _compute_prefix_tables(path: str, texts: TextBatch) -> list:
    tables = _load_prefix_counter(path).tables(texts)
    return [
        list_array(
            np.concatenate(tables), sizes_to_offsets([len(table) for table in tables])
        )
    ]


def _compute_token_stats(path: str, limit: int, texts: TextBatch) -> list:
    tables = _load_prefix_counter(path).tables(texts)
    chars_in_limit = [
        len(table) - 1 - np.argmax(table[::-1] <= limit) for table in tables
    ]
    return [
        np.diff(texts.byte_offsets),
        [int(table[-1]) for table in tables],
        chars_in_limit,
    ]


def prefix_counts(text: Column | str, tokenizer_path: str) -> Column:
    """Return a storable array column whose entry n counts the tokens in the first n code points."""
    load_byte_bpe(tokenizer_path)
    return apply_text_kernel(
        partial(_compute_prefix_tables, tokenizer_path), "table array<int>", text
    )["table"]


def max_prefix_length(table: Column | str, max_tokens: Column | int) -> Column:
    """Return the longest prefix length within ``max_tokens``, given a ``prefix_counts`` table."""
    return array_max(
        transform(table, lambda count, n_chars: when(count <= max_tokens, n_chars))
    )


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``over_limit`` and ``chars_in_limit`` for each ``text``.

    ``chars_in_limit`` is the length of the longest prefix with at most ``limit`` tokens. Prefix
    tables are consumed inside the Python worker because they are four times the size of the texts.
    """
    if limit < 0:
        raise SettingsError("limit must not be negative")
    load_byte_bpe(tokenizer_path)
    stats = apply_text_kernel(
        partial(_compute_token_stats, tokenizer_path, limit),
        "n_bytes long, n_tokens long, chars_in_limit long",
        "text",
        batch_bytes=WORD_BATCH_BYTES,
    )
    return docs.withColumns(
        {
            "n_bytes": stats["n_bytes"],
            "n_tokens": stats["n_tokens"],
            "over_limit": stats["n_tokens"] > limit,
            "chars_in_limit": stats["chars_in_limit"],
        }
    )
