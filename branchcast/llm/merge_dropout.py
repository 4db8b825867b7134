"""SentencePiece BPE encoding with seeded merge dropout, and lossless decoding.

Every pair of adjacent symbols that forms a piece is added to a priority queue, and the best-ranked
pair is merged next, leftmost first on ties. BPE-dropout (Provilkov et al., 2020) skips a candidate
if a hash of the seed, row key, position and pair falls below the dropout rate. Each seed therefore
gives a different segmentation, while task retries are deterministic. Without dropout the ids match
the ``sentencepiece`` library, except that a literal U+2581 is encoded as bytes because the library
would decode it as a space.

Edge cases: a null text is treated as empty and has no ids. A null id list decodes to null, and
unknown ids and control pieces are skipped. Texts are never truncated. Rows with the same key and
text, including null keys, get the same ids. Other columns pass through; output columns are
overwritten.
"""

from __future__ import annotations

import heapq
import sys
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from branchcast.errors import SettingsError
from branchcast.llm.batches import (
    TextBatch,
    kept_for_stage,
    list_array,
    splitmix64,
    apply_text_kernel,
    prepare_workers,
    concat_ranges,
)

ENCODING_BATCH_BYTES = 1 << 18
# Runs of up to this many characters use vectorized merging; longer runs each use a heap.
SHORT_RUN = 32

_NO_PIECE, _ABSORBED = 0, -1
_EMPTY_SLOT = np.iinfo(np.int32).max
_PROBE_TEXT = " The  quick brown fox\njumps über 12 ｌａｚｙ dogs, 世界 🦊"


class PieceModel:
    """Lookup tables for a SentencePiece BPE model with byte fallback and no text normalization."""

    def __init__(self, path: str) -> None:
        processor = SentencePieceProcessor(model_file=path)
        self.size = len(processor)
        self.byte_ids = np.array(
            [processor[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(id_).replace("▁", " "): id_
            for id_ in range(self.size)
            if not any(is_special(id_) for is_special in special_checks)
        }
        id_to_bytes = {id_: piece.encode() for piece, id_ in vocab.items()}
        id_to_bytes |= {
            id_: bytes([byte]) for byte, id_ in enumerate(self.byte_ids.tolist())
        }
        self._contents = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(self.size)]
        )

        char_to_id = {
            ord(piece): id_ for piece, id_ in vocab.items() if len(piece) == 1
        }
        self.character_ids = np.full(sys.maxunicode + 1, _NO_PIECE, np.int32)
        self.character_ids[list(char_to_id)] = list(char_to_id.values())
        # Whether two characters may be adjacent in a piece, indexed by their code points' low bytes.
        self.may_join = np.zeros(1 << 16, bool)
        bigrams = {pair for piece in vocab for pair in pairwise(piece)}
        self.may_join[[ord(a) % 256 * 256 + ord(b) % 256 for a, b in bigrams]] = True

        merges = {
            vocab[piece[:split]] * self.size + vocab[piece[split:]]: id_
            for piece, id_ in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self.pairs = pd.Index(list(merges), np.int64)
        self.pair_numbers = {pair: idx for idx, pair in enumerate(merges)}
        self.merged_ids = np.array(list(merges.values()), np.int32)
        costs = [-processor.get_score(id_) for id_ in merges.values()]
        self.ranks = np.unique(costs, return_inverse=True)[1].astype(np.int32)

        probe_ids = self.encode(TextBatch([_PROBE_TEXT]), np.zeros(1, np.int64), 0.0)
        is_lossless = self.decode(probe_ids).to_pylist() == [_PROBE_TEXT.encode()]
        if probe_ids.to_pylist() != [processor.encode(_PROBE_TEXT)] or not is_lossless:
            raise SettingsError(
                f"{path} is not a lossless BPE model with byte fallback"
            )

    def encode(self, texts: TextBatch, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as a list of ids. ``keys`` holds one 64-bit dropout seed per text."""
        texts = TextBatch([text and f" {text}" for text in texts.array.to_pylist()])
        symbols = _SymbolMerger(self, texts, keys, dropout).merge_all()
        token_idx = np.flatnonzero(symbols != _ABSORBED)
        has_piece = symbols[token_idx] != _NO_PIECE
        starts = texts.point_bytes[token_idx]
        sizes = np.where(has_piece, 1, texts.point_bytes[token_idx + 1] - starts)
        ids = np.repeat(symbols[token_idx], sizes)
        byte_positions = concat_ranges(starts, sizes)
        fallback_idx = np.flatnonzero(ids == _NO_PIECE)
        ids[fallback_idx] = self.byte_ids[texts.data[byte_positions[fallback_idx]]]
        return list_array(ids, np.searchsorted(byte_positions, texts.byte_offsets))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by ``encode``."""
        ids = id_lists.flatten().fill_null(_NO_PIECE).to_numpy()
        piece_bytes = self._contents.take(
            np.where((ids >= 0) & (ids < self.size), ids, _NO_PIECE)
        )
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        piece_lists = pa.ListArray.from_arrays(
            offsets, piece_bytes, mask=id_lists.is_null()
        )
        decoded = pc.binary_join(piece_lists, b"")
        stripped = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)


class _SymbolMerger:
    """Applies BPE merges to a linked list of symbols, split into runs that no piece can cross."""

    def __init__(
        self, model: PieceModel, texts: TextBatch, keys: np.ndarray, dropout: float
    ) -> None:
        self.model = model
        self.symbols = model.character_ids.take(texts.points)
        self.following = np.arange(1, len(self.symbols) + 2)
        self.preceding = self.following - 2
        lengths = np.diff(texts.point_offsets)
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        self.sites = (np.repeat(keys, lengths) + (positions << 32)).view(np.uint64)
        self.skip_below = np.uint64(dropout * 2**32)

        low_bytes = texts.points & 0xFF
        is_boundary = np.ones(len(self.symbols) + 1, bool)
        is_boundary[1:-1] = ~model.may_join.take(low_bytes[:-1] << 8 | low_bytes[1:])
        is_boundary[texts.point_offsets] = True
        self.cuts = np.flatnonzero(is_boundary)

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return one entry per character.

        Each entry is the id of the piece that starts there, ``_ABSORBED``, or ``_NO_PIECE``.
        """
        starts, sizes = self.cuts[:-1], np.diff(self.cuts)
        is_short = (sizes > 1) & (sizes <= SHORT_RUN)
        is_long = sizes > SHORT_RUN
        if is_short.any():
            self._merge_side_by_side(starts[is_short], sizes[is_short])
        for start, size in zip(starts[is_long].tolist(), sizes[is_long].tolist()):
            self._merge_from_heap(start, start + size)
        return self.symbols

    def _survives(self, position_seeds: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        return splitmix64(position_seeds + pairs) >> 32 >= self.skip_below

    def _join(self, left: np.ndarray | int, pair: np.ndarray | int) -> None:
        right = self.following[left]
        self.symbols[left], self.symbols[right] = self.model.merged_ids[pair], _ABSORBED
        self.following[left] = successor = self.following[right]
        self.preceding[successor] = left

    def _merge_side_by_side(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Merge short runs in vectorized steps, applying each run's best candidate per step.

        Each run's priority queue is a matrix column with one slot per position.
        """
        model = self.model
        symbols = self.symbols
        ends = starts + sizes
        queues = np.full((sizes.max(), len(starts)), _EMPTY_SLOT, np.int32)
        pair_by_position = np.empty(len(symbols), np.int64)

        def enqueue(run: np.ndarray, left: np.ndarray) -> None:
            pair_keys = (
                symbols[left] * np.int64(model.size) + symbols[self.following[left]]
            )
            pair_by_position[left] = pair = model.pairs.get_indexer(pair_keys)
            slot = left - starts[run]
            can_merge = (pair >= 0) & self._survives(
                self.sites[left], pair.view(np.uint64)
            )
            priority = model.ranks[pair] * SHORT_RUN + slot
            queues[slot, run] = np.where(can_merge, priority, _EMPTY_SLOT)

        enqueue(
            np.repeat(np.arange(len(starts)), sizes - 1),
            concat_ranges(starts, sizes - 1),
        )
        while len(run := np.flatnonzero((best := queues.min(axis=0)) < _EMPTY_SLOT)):
            if 3 * len(run) < len(best):
                queues, best = queues.take(run, axis=1), best[run]
                starts, ends, run = starts[run], ends[run], np.arange(len(run))
            slot, start = best[run] % SHORT_RUN, starts[run]
            left = start + slot
            queues[slot, run] = queues[self.following[left] - start, run] = _EMPTY_SLOT
            self._join(left, pair_by_position[left])
            not_last = np.flatnonzero(self.following[left] < ends[run])
            not_first = np.flatnonzero(slot)
            enqueue(run[not_last], left[not_last])
            enqueue(run[not_first], self.preceding[left[not_first]])

    def _merge_from_heap(self, start: int, end: int) -> None:
        model = self.model
        symbols = self.symbols
        heap = []

        def find_pair(left: int) -> int | None:
            if left < start or symbols.item(left) == _ABSORBED:
                return None
            if (right := self.following.item(left)) >= end:
                return None
            return model.pair_numbers.get(
                symbols.item(left) * model.size + symbols.item(right)
            )

        def enqueue(left: int) -> None:
            if (pair := find_pair(left)) is not None:
                heapq.heappush(heap, (model.ranks.item(pair), left, pair))

        for left in range(start, end):
            enqueue(left)
        while heap:
            _, left, pair = heapq.heappop(heap)
            if (
                find_pair(left) == pair
                and self._survives(self.sites[left : left + 1], pair)[0]
            ):
                self._join(left, pair)
                enqueue(left)
                enqueue(self.preceding.item(left))


@kept_for_stage
def load_piece_model(path: str) -> PieceModel:
    """Load the model at ``path``, cached per process. Raises if the model type is unsupported."""
    return PieceModel(path)


def _encode(
    path: str, dropout: float, texts: TextBatch, keys: pa.Array
) -> list[pa.Array]:
    return [load_piece_model(path).encode(texts, keys.to_numpy(), dropout)]


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Tokenize ``text`` and add the ids as a ``piece_ids`` column.

    Args:
        dropout: Probability of skipping a candidate merge; 1 leaves only single characters.
        seed: Dropout seed. Use a different one for each training epoch.
        key: Column hashed with the seed so that duplicate texts get different segmentations.
    """
    if not 0 <= dropout <= 1:
        raise SettingsError("dropout must be from 0 to 1")
    load_piece_model(model_path)
    encoded = apply_text_kernel(
        partial(_encode, model_path, dropout),
        "ids array<int>",
        "text",
        xxhash64(lit(seed).cast("long"), key),
        batch_bytes=ENCODING_BATCH_BYTES,
    )
    return docs.withColumn("piece_ids", encoded["ids"])


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode a column of id lists to text, replacing invalid UTF-8 with U+FFFD."""
    prepare_workers(SparkSession.active())

    def decode(id_lists: pa.Array) -> pa.Array:
        return load_piece_model(model_path).decode(id_lists)

    return make_valid_utf8(arrow_udf(decode, "binary")(ids).cast("string"))
