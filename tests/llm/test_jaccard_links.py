"""Tests for near-duplicate link counts against a brute-force pairwise comparison."""

import random

import numpy as np

from branchcast.llm.jaccard_join import JaccardSettings
from branchcast.llm.jaccard_links import count_links
from branchcast.llm.shingles import find_similar_pairs
from tests.llm.support import make_documents
from tests.support import to_multiset


def reference_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_link_counts(rows):
    sets = [
        reference_shingles(text) if doc_id is not None else set()
        for doc_id, text in rows
    ]
    counts = [
        sum(100 * len(a & b) >= 80 * len(a | b) for b in sets) - 1 if a else 0
        for a in sets
    ]
    return to_multiset(
        (doc_id, len(reference_shingles(text)), n)
        for (doc_id, text), n in zip(rows, counts)
    )


def make_word_sequence(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def test_link_counts_for_clusters_chains_duplicates_and_edge_cases(spark):
    """The first cluster straddles the band boundary at 128 shingles."""
    rng = random.Random(0)
    texts = [
        make_word_sequence("a", rng.randint(0, 25), rng.randint(130, 155))
        for _ in range(70)
    ]
    texts += [make_word_sequence("b", start, start + 60) for start in range(0, 60, 2)]
    texts += [
        make_word_sequence("c", 0, 30_000),
        make_word_sequence("c", 100, 30_000),
        make_word_sequence("d", 0, 9),
    ]
    texts += [*texts[:5], texts[0].upper(), "one two", "One\ttwo", None, None, "", " "]
    rows = list(enumerate(texts))
    rows += [
        rows[7],
        rows[-1],
        (8, "one two"),
        (9, None),
        (None, texts[0]),
        (None, texts[0]),
    ]
    actual = count_links(
        make_documents(spark, rows), JaccardSettings(tile_documents=16)
    )
    assert actual.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert to_multiset(actual.drop("component_id")) == brute_force_link_counts(rows)


def test_matches_only_candidate_pairs_at_or_above_threshold():
    sets = [np.arange(size, dtype=np.uint64) for size in (100, 80, 79, 100)]
    candidate_mask = np.zeros((4, 4), bool)
    candidate_mask[0, 1:3] = candidate_mask[2, 3] = True
    assert np.argwhere(find_similar_pairs(sets, candidate_mask, 80)).tolist() == [
        [0, 1]
    ]


def test_empty_input(spark):
    assert count_links(make_documents(spark, [])).collect() == []
