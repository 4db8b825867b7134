"""Word shingle sets as sorted arrays of 64-bit hashes, and Jaccard comparison within a tile."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from branchcast.llm.batches import (
    TextBatch,
    read_uint64_windows,
    splitmix64,
    concat_ranges,
)

BITMAP_BITS_PER_SHINGLE = 4

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_WORD_STEP = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word and each text's offset into those hashes."""
    data = texts.data
    in_word = np.pad((data != 0x20) & ((data < 0x09) | (data > 0x0D)), 1)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[texts.byte_offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    byte_windows = read_uint64_windows(data.tobytes().lower())

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        content = byte_windows[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return splitmix64(splitmix64(content) + bytes_left.view(np.uint64))

    hashes = hash_blocks(starts, ends - starts)
    long_words = np.flatnonzero(ends - starts > 8)
    extra_blocks = (ends[long_words] - starts[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_blocks)
    positions = starts[word_indices] + 8 * concat_ranges(
        np.ones_like(extra_blocks), extra_blocks
    )
    np.add.at(
        hashes, word_indices, hash_blocks(positions, ends[word_indices] - positions)
    )
    return hashes, np.searchsorted(starts, texts.byte_offsets)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    return values[is_new]


def compute_shingle_sets(texts: TextBatch, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    word_hashes, offsets = _hash_words(texts)
    # Zero-pad each text so that shingles never span two texts and short texts still yield one.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    hashes = padded[: len(padded) - width + 1]
    for shift in range(1, width):
        hashes = hashes * _WORD_STEP + padded[shift : shift + len(hashes)]
    hashes, n_words = splitmix64(hashes), np.diff(offsets)
    starts = offsets[:-1] + (width - 1) * np.arange(len(texts))
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    return [
        _distinct(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def bitmap(shingles: np.ndarray, min_bits: int) -> np.ndarray:
    """Build a bitmap of power-of-two width, as 64-bit words, in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference. XOR-folding a bitmap's two halves gives the same set's bitmap at half the width.
    """
    n_bits = max(64, 1 << min_bits.bit_length())
    flips = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(flips.astype(np.uint8) & 1).view(np.uint64)


def _build_signatures(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sizes and equal-width bitmaps of a tile's sets."""
    sizes = np.array([len(shingles) for shingles in sets])
    min_bits = BITMAP_BITS_PER_SHINGLE * int(sizes.max())
    return sizes, np.array([bitmap(shingles, min_bits) for shingles in sets])


def _min_required_overlap(size_sums: np.ndarray, percent: int) -> np.ndarray:
    return np.maximum(-(-percent * size_sums // (100 + percent)), 1)


def _filter_candidates(
    bitmaps: np.ndarray,
    sizes: np.ndarray,
    one: int,
    candidates: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Keep candidates whose sizes and bitmaps allow enough overlap with the set at index ``one``."""
    size_sums = sizes[candidates] + sizes[one]
    hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[one]).sum(
        axis=1, dtype=np.int64
    )
    max_overlaps = np.minimum(
        (size_sums - hamming_distances) // 2, np.minimum(sizes[candidates], sizes[one])
    )
    return candidates[max_overlaps >= _min_required_overlap(size_sums, percent)]


def has_candidate_match(
    signatures: Sequence[bytes], sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of the sets that could match another set, using only sizes and bitmaps."""
    width = min(map(len, signatures)) // 8
    chunked_signatures = (
        np.frombuffer(signature, np.uint64).reshape(-1, width)
        for signature in signatures
    )
    bitmaps = np.array([np.bitwise_xor.reduce(chunks) for chunks in chunked_signatures])
    has_candidate = np.zeros(len(sizes), bool)
    for i in range(len(sizes) - 1):
        candidates = _filter_candidates(
            bitmaps, sizes, i, np.arange(i + 1, len(sizes)), percent
        )
        if len(candidates):
            has_candidate[candidates] = has_candidate[i] = True
    return has_candidate


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty sets."""
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)


def find_similar_pairs(
    sets: Sequence[np.ndarray], pair_mask: np.ndarray, percent: int
) -> np.ndarray:
    """Filter the square ``pair_mask`` to pairs with a Jaccard similarity of at least ``percent``."""
    sizes, bitmaps = _build_signatures(sets)
    is_similar = np.zeros_like(pair_mask)
    for i in np.flatnonzero(pair_mask.any(axis=1)).tolist():
        candidates = _filter_candidates(
            bitmaps, sizes, i, np.flatnonzero(pair_mask[i]), percent
        )
        overlaps = [overlap(sets[i], sets[j]) for j in candidates.tolist()]
        is_similar[i, candidates] = overlaps >= _min_required_overlap(
            sizes[candidates] + sizes[i], percent
        )
    return is_similar


def merge_linked_labels(
    sets: Sequence[np.ndarray], labels: np.ndarray, percent: int
) -> np.ndarray:
    """Merge the component ``labels`` of sets with a Jaccard similarity of at least ``percent``.

    Pairs that already share a label are skipped. For the rest, sizes and bitmaps give an upper
    bound on the overlap, and the exact intersection is computed only if it can meet the threshold.
    """
    labels = labels.copy()
    sizes, bitmaps = _build_signatures(sets)
    for i in range(len(sets) - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        if not len(candidates):
            break
        candidates = _filter_candidates(bitmaps, sizes, i, candidates, percent)
        min_overlaps = _min_required_overlap(sizes[candidates] + sizes[i], percent)
        for j, min_overlap in zip(candidates.tolist(), min_overlaps.tolist()):
            if labels[j] != labels[i] and overlap(sets[i], sets[j]) >= min_overlap:
                labels[labels == labels[j]] = labels[i]
    return labels
