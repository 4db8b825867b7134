"""Order MinHash fingerprints, whose similarity decreases as the edit distance between texts grows.

Each k-mer is tagged with its occurrence number, so that repeats count, and hashed onto a ring.
Each fingerprint slot starts at its own offset on the ring, takes the next ``tuple_size`` hashes,
sorts them by text position and hashes the resulting tuple. Two texts match in a slot only if they
contain these k-mers in the same order (Marçais et al., 2019).

Edge cases: null text is treated as empty, and empty text is fingerprinted like any other. Texts are
never truncated. Identical texts, including duplicate rows, have identical fingerprints. Other
columns pass through unchanged, but an existing ``fingerprint`` column is overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, length, lit, sequence, substring

from branchcast.errors import SettingsError
from branchcast.llm.batches import (
    TextBatch,
    read_uint64_windows,
    splitmix64,
    apply_text_kernel,
)

SLOT_BYTES = 4

# Pack each hash and its position into one integer so a single sort orders by hash, then position.
_POSITION_MASK = np.uint64((1 << 31) - 1)
_HASH_MASK = ~_POSITION_MASK


@dataclass(frozen=True)
class FingerprintSettings:
    """Order MinHash parameters. Fingerprints are comparable only if their settings are equal.

    Attributes:
        kmer_bytes: k-mer length in UTF-8 bytes, at most 8.
        tuple_size: Number of k-mers per slot. A value of 1 ignores k-mer order.
        slots: Number of slots. The error of the similarity estimate scales as 1 / sqrt(slots).
        seed: Seed for the hash function.
    """

    kmer_bytes: int = 8
    tuple_size: int = 2
    slots: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 1 <= self.kmer_bytes <= 8
            or min(self.tuple_size, self.slots) < 1
            or self.seed < 0
        ):
            raise SettingsError(
                "kmer_bytes must be 1 to 8, sizes positive and seed not negative"
            )


def _build_hash_ring(data: bytes, settings: FingerprintSettings) -> np.ndarray:
    """Return the sorted hashes of a text's occurrence-numbered k-mers, packed with their positions."""
    kmers = read_uint64_windows(data) << np.uint64(64 - 8 * settings.kmer_bytes)
    index = np.arange(len(kmers), dtype=np.uint64)
    sorted_entries = np.sort(
        splitmix64(kmers + np.uint64(settings.seed)) & _HASH_MASK | index
    )
    hashes = sorted_entries & _HASH_MASK
    run_starts = index.copy()
    run_starts[1:] *= hashes[1:] != hashes[:-1]
    occurrence = index - np.maximum.accumulate(run_starts)
    return np.sort(
        splitmix64(hashes | occurrence) & _HASH_MASK | sorted_entries & _POSITION_MASK
    )


def _compute_fingerprints(
    settings: FingerprintSettings, texts: TextBatch
) -> list[list[bytes]]:
    slot_starts = np.arange(settings.slots, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // settings.slots
    )
    slot_starts = slot_starts & _HASH_MASK
    tuple_offsets = np.arange(settings.tuple_size)
    selected = np.empty((len(texts), settings.slots, settings.tuple_size), np.uint64)
    for row, (start, end) in zip(selected, pairwise(texts.byte_offsets.tolist())):
        ring = _build_hash_ring(texts.data[start:end].tobytes(), settings)
        ring.take(
            ring.searchsorted(slot_starts)[:, None] + tuple_offsets,
            mode="wrap",
            out=row,
        )
    ordered_hashes = (
        np.take_along_axis(selected, np.argsort(selected & _POSITION_MASK), axis=2)
        & _HASH_MASK
    )
    digests = slot_starts
    for tuple_index in range(settings.tuple_size):
        digests = splitmix64(digests + ordered_hashes[:, :, tuple_index])
    return [[row.tobytes() for row in digests.astype(f"<u{SLOT_BYTES}")]]


def fingerprint(
    text: Column | str, settings: FingerprintSettings = FingerprintSettings()
) -> Column:
    """Return the Order MinHash fingerprint of ``text`` as a binary column, four bytes per slot."""
    return apply_text_kernel(
        partial(_compute_fingerprints, settings), "value binary", text
    )["value"]


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots between two fingerprint columns, from 0 to 1."""
    slot_positions = sequence(lit(1), length(left), lit(SLOT_BYTES))
    matching_slots = F.filter(
        slot_positions,
        lambda pos: substring(left, pos, SLOT_BYTES)
        == substring(right, pos, SLOT_BYTES),
    )
    return array_size(matching_slots) / array_size(slot_positions)


def add_fingerprints(
    docs: DataFrame, settings: FingerprintSettings = FingerprintSettings()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from the ``text`` column."""
    return docs.withColumn("fingerprint", fingerprint("text", settings))
