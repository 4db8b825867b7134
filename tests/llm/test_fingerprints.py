"""Tests for Order MinHash: parity with a reference implementation and sensitivity to edits."""

import random
from collections import Counter

import numpy as np
import pytest

from branchcast import SettingsError
from branchcast.llm.batches import splitmix64
from branchcast.llm.fingerprints import (
    FingerprintSettings,
    add_fingerprints,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.support import make_documents, random_texts, table

TEXT = "".join(random.Random(0).choices("abcdefgh ", k=8000))


def mix_scalar(value):
    return splitmix64(np.array([value % 2**64], np.uint64)).item()


def reference_fingerprint(text, settings):
    data = (text or "").encode()
    kmer_counts = Counter()
    hashes = []
    for position in range(len(data) + 1):
        kmer = (data + b"\xff" * 8)[position : position + settings.kmer_bytes]
        seeded_kmer = int.from_bytes(kmer.rjust(8, b"\0"), "little") + settings.seed
        hashes.append(
            mix_scalar(mix_scalar(seeded_kmer) >> 31 << 31 | kmer_counts[kmer])
            >> 31
            << 31
        )
        kmer_counts[kmer] += 1
    result = b""
    for slot in range(settings.slots):
        digest = offset = slot * ((2**64 - 1) // settings.slots) >> 31 << 31
        ranked_positions = sorted(
            range(len(hashes)), key=lambda i: (hashes[i] - offset) % 2**64
        )
        for position in sorted(
            (ranked_positions * settings.tuple_size)[: settings.tuple_size]
        ):
            digest = mix_scalar(digest + hashes[position])
        result += digest.to_bytes(8, "little")[:4]
    return result


def compute_similarities(spark, pairs, **settings):
    settings = FingerprintSettings(slots=512, **settings)
    fingerprints = [fingerprint(name, settings).alias(name) for name in "ab"]
    df = (
        table(spark, pairs, "a string, b string")
        .select(*fingerprints)
        .select(fingerprint_similarity("a", "b"))
    )
    return [row[0] for row in df.collect()]


def test_fingerprints_match_reference(spark):
    settings = FingerprintSettings(kmer_bytes=3, tuple_size=3, slots=7, seed=11)
    texts = [None, "", "a", "a", "a" * 50, *random_texts("ab é😀", 60, 80)]
    rows = add_fingerprints(
        make_documents(spark, [(None, text) for text in texts]), settings
    ).collect()
    assert [row.fingerprint for row in rows] == [
        reference_fingerprint(t, settings) for t in texts
    ]


def test_similarity_decreases_with_edit_count(spark):
    edited_texts = [
        "".join("#" if i % step == 1 else c for i, c in enumerate(TEXT))
        for step in (400, 50, 15, 4)
    ]
    similarities = compute_similarities(
        spark, [(TEXT, other) for other in [TEXT, *edited_texts]]
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0)


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    pairs = [(TEXT, TEXT[4000:] + TEXT[:4000]), (TEXT, TEXT * 2)]
    assert compute_similarities(spark, pairs, tuple_size=1) == pytest.approx(
        [1, 0.5], abs=0.08
    )
    assert compute_similarities(spark, pairs, tuple_size=2)[0] == pytest.approx(
        0.5, abs=0.08
    )


def test_long_text_is_not_truncated(spark):
    (similarity,) = compute_similarities(
        spark, [(TEXT * 200, TEXT * 100 + TEXT.upper() * 100)], tuple_size=1
    )
    assert similarity == pytest.approx(1 / 3, abs=0.08)


def test_empty_input(spark):
    assert add_fingerprints(make_documents(spark, [])).collect() == []


def test_rejects_invalid_settings():
    with pytest.raises(SettingsError):
        FingerprintSettings(kmer_bytes=9)
