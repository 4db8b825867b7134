"""Hierarchical packing of documents into training sequences of several context sizes.

A document is split only if it exceeds the largest context size. Each piece is assigned to the
smallest tier that fits it. Tiers are packed largest first, and the remaining space in their
sequences is filled with pieces from smaller tiers. A sequence that cannot be filled exactly is
promoted to the next tier, so only sequences of the largest size are ever padded. Finally, sequences
of equal size and similar attention cost are grouped into training steps to balance device load.

Pieces are hash-bucketed into pools of bounded size. This makes the result independent of input
partitioning and prevents a long document or a large source from skewing a single task.

Edge cases: null or empty text yields only the end token. Texts are never truncated. Duplicate rows
and rows with a null id are packed like any other row. Ties are broken by content. Empty input gives
an empty result. Only ``doc_id`` and ``text`` are read, so other column names cannot collide.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from branchcast.errors import SettingsError
from branchcast.functions.numbers import zero_if_null
from branchcast.llm.batches import TextBatch, sizes_to_offsets, apply_text_kernel
from branchcast.llm.byte_bpe import WORD_BATCH_BYTES, load_byte_bpe
from branchcast.operators.skew import spread

ID_BYTES = 4
# Used only to estimate the number of pools before tokenization.
TEXT_BYTES_PER_TOKEN = 3
PLACEMENT_COLUMNS = ("sequence_id", "offset", "window", "step_id")


@dataclass(frozen=True)
class PackingSettings:
    """Size settings for packed sequences and training steps.

    Attributes:
        tiers: Context sizes in tokens, ascending.
        end_id: Id of the end-of-document token.
        step_tokens: Tokens per training step, including padding.
        pool_pieces: Approximate number of pieces per pool. Larger pools reduce padding.
    """

    tiers: tuple[int, ...] = (512, 1024, 2048)
    end_id: int = 1
    step_tokens: int = 16_384
    pool_pieces: int = 4096

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise SettingsError("tiers must be positive and ascending")
        if self.step_tokens < self.tiers[-1] or self.pool_pieces < 1:
            raise SettingsError(
                "a step must hold the longest tier, and a pool at least one piece"
            )


class PackedSequence(NamedTuple):
    """A packed sequence with its context size, attention cost and piece indices."""

    size: int
    cost: int
    pieces: list[int]


class _UnplacedPieces:
    """Pieces not yet assigned to a sequence, indexed by length."""

    def __init__(self, lengths: list[int], max_length: int) -> None:
        self._counts = np.bincount(lengths, minlength=max_length + 1)
        self._pieces = defaultdict(list)
        for piece, length in enumerate(lengths):
            self._pieces[length].append(piece)

    def longest(self, capacity: int) -> int:
        """Return the largest available length that fits in ``capacity``, or 0 if none does."""
        return int(np.flatnonzero(self._counts[: capacity + 1] > 0).max(initial=0))

    def take(self, length: int) -> int:
        """Remove a piece of the given length and return its index."""
        self._counts[length] -= 1
        return self._pieces[length].pop()

    def next_length(self, capacity: int) -> int:
        """Return the next piece length to pack, or 0 if none fits.

        Prefers an exact fit, then one of a pair that sums to ``capacity``, then the best fit.
        """
        counts = self._counts[: capacity + 1]
        if counts[capacity]:
            return capacity
        has_complement = np.minimum(counts, counts[::-1]) > 0
        if capacity % 2 == 0:
            has_complement[capacity // 2] = counts[capacity // 2] > 1
        # Pick the most balanced pair to save the shortest pieces for gaps only they can fill.
        half = (capacity + 1) // 2
        if has_complement.any():
            return half + int(has_complement[half:].argmax())
        return self.longest(capacity)


def pack_sequences(
    lengths: list[int], tiers: tuple[int, ...]
) -> Iterator[PackedSequence]:
    """Bin-pack pieces by length, assigning each to exactly one sequence."""
    unplaced = _UnplacedPieces(lengths, tiers[-1])
    while used := unplaced.longest(tiers[-1]):
        pieces = [unplaced.take(used)]
        for size in tiers:
            while used < size and (length := unplaced.next_length(size - used)):
                pieces.append(unplaced.take(length))
                used += length
            if used == size:
                break
        yield PackedSequence(size, sum(lengths[piece] ** 2 for piece in pieces), pieces)


def group_into_steps(
    sequences: list[PackedSequence], step_tokens: int
) -> Iterator[tuple[PackedSequence, ...]]:
    """Batch sequences of equal size and similar cost. Each tier's last step may be partial."""
    for size, tier in groupby(sorted(sequences), lambda sequence: sequence.size):
        yield from batched(tier, step_tokens // size)


def _pack_pool(settings: PackingSettings, pool: pa.Table) -> pa.Table:
    lengths = pool["length"].to_numpy()
    first_id = pool["pool"][0].as_py() << 32
    order = np.argsort(pool["lot"].to_numpy())
    ordered_lengths = lengths[order].tolist()
    placements = [None] * len(pool)
    sequence_id = first_id
    steps = group_into_steps(
        list(pack_sequences(ordered_lengths, settings.tiers)), settings.step_tokens
    )
    for step_id, step in enumerate(steps, first_id):
        for sequence in step:
            offset = 0
            for piece in sequence.pieces:
                placements[order[piece]] = sequence_id, offset, sequence.size, step_id
                offset += ordered_lengths[piece]
            sequence_id += 1
    pool = pool.drop_columns(["pool", "lot"])
    for name, values in zip(PLACEMENT_COLUMNS, zip(*placements)):
        pool = pool.append_column(name, pa.array(values, pa.int64()))
    return pool


def _tokenize_to_bytes(path: str, end_id: int, texts: TextBatch) -> list[pa.Array]:
    ids, offsets = load_byte_bpe(path).encode(texts)
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = sizes_to_offsets(np.diff(offsets) + 1)
    buffers = [None, pa.py_buffer(ID_BYTES * offsets), pa.py_buffer(ids)]
    return [pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize documents and split them into pieces that fit the largest tier.

    Returns:
        Rows of (doc_id, start, length, ids, doc_tokens), with ``ids`` encoded as little-endian
        32-bit integers.
    """
    load_byte_bpe(tokenizer_path)
    kernel = partial(_tokenize_to_bytes, tokenizer_path, settings.end_id)
    max_length = settings.tiers[-1]
    ids = apply_text_kernel(kernel, "ids binary", "text", batch_bytes=WORD_BATCH_BYTES)[
        "ids"
    ]
    n_tokens = (F.length("ids") / ID_BYTES).cast("long")
    start = col("start")
    starts = explode(F.sequence(lit(0), n_tokens - 1, lit(max_length)))
    return (
        docs.select("doc_id", ids.alias("ids"))
        .withColumn("start", starts)
        .select(
            "doc_id",
            start,
            least(n_tokens - start, lit(max_length)).alias("length"),
            substring(
                "ids", (start * ID_BYTES + 1).cast("int"), max_length * ID_BYTES
            ).alias("ids"),
            n_tokens.alias("doc_tokens"),
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    settings: PackingSettings = PackingSettings(),
    carry: Callable[[str], Column] = col,
) -> DataFrame:
    """Tokenize documents and pack the pieces into sequences and training steps.

    Adds ``sequence_id``, ``offset``, ``window`` and ``step_id`` to the output of
    ``tokenize_into_pieces``. Sequence and step ids are unique, but not consecutive.

    Args:
        carry: Transformation applied to the ``ids`` column before the shuffle. With a checksum
            such as ``crc32``, the result is only a packing plan and no tokens are shuffled.
    """
    text_bytes_per_piece = TEXT_BYTES_PER_TOKEN * settings.tiers[-1]
    estimated_pieces = F.sum(
        1 + floor(zero_if_null(octet_length("text")) / text_bytes_per_piece)
    )
    n_pools = max(
        1,
        math.ceil(
            docs.agg(zero_if_null(estimated_pieces)).first()[0] / settings.pool_pieces
        ),
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, settings).withColumns(
        {"lot": xxhash64("doc_id", "start", "ids"), "ids": carry("ids")}
    )
    output_schema = ", ".join(
        [pieces.drop("lot").schema.toDDL(), *(f"{c} long" for c in PLACEMENT_COLUMNS)]
    )
    pooled = spread(pieces.withColumn("pool", pmod("lot", lit(n_pools))), ["pool"])
    return pooled.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(settings, pool), output_schema
    )
