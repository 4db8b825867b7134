"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from branchcast import SettingsError
from branchcast.llm import jaccard_join, shingles
from branchcast.llm.batches import TextBatch, splitmix64
from branchcast.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    find_jaccard_components,
)
from branchcast.llm.queries import near_duplicate_documents
from branchcast.operators import skew
from tests.llm.support import (
    make_documents,
    random_texts,
    sample_texts,
    brute_force_components,
)
from tests.support import to_multiset


def reference_shingles(text, shingle_size=5):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_components(texts, shingle_size=5, threshold_pct=80):
    sets = {
        doc_id: reference_shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_match(a, b):
        overlap = len(sets[a] & sets[b])
        return overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        )

    return to_multiset(
        (i, len(sets[i]), root)
        for i, root in brute_force_components(sets, is_match).items()
    )


def make_near_duplicate_groups(seed):
    """Generate text clusters that straddle the similarity threshold, some sharing boilerplate."""
    rng = random.Random(seed)

    def random_words(count):
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    boilerplate, texts = random_words(60), []
    for length, n_docs in [
        (8, 12),
        (34, 30),
        (68, 30),
        (130, 150),
        (260, 5),
        (500, 2),
        (0, 40),
    ]:
        cluster = [random_words(length) + boilerplate * (length in (0, 260))]
        while len(cluster) < n_docs:
            variant = list(rng.choice(cluster))
            i = rng.randrange(len(variant) + 1)
            variant[i : i + rng.randrange(3)] = random_words(
                rng.randrange(2 + len(variant) // 10)
            )
            cluster.append(variant)
        texts += map(" ".join, cluster)
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


def test_hashed_shingle_overlaps_match_reference():
    fragments = [
        "a",
        "A",
        "É",
        "é",
        " ",
        "\t",
        "\x0b",
        "\xa0",
        "\x1c",
        "\x00",
        "longer-than-eight",
        "\n",
    ]
    texts = random_texts(fragments, 300, 30)
    hashed = [
        set(hashes.tolist())
        for hashes in shingles.compute_shingle_sets(TextBatch(texts), 3)
    ]
    reference = [reference_shingles(text, 3) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


def test_bitmap_filter_skips_intersection_for_dissimilar_sets(monkeypatch):
    texts = [
        " ".join(f"{doc * (word > 60)}-{word}" for word in range(100))
        for doc in range(50)
    ]
    monkeypatch.delattr(shingles, "overlap")
    labels = shingles.merge_linked_labels(
        shingles.compute_shingle_sets(TextBatch(texts), 5), np.arange(50), 80
    )
    assert labels.tolist() == list(range(50))


def test_finds_candidates_across_different_bitmap_widths():
    spans = [(0, 1000), (0, 1100), (500, 1500), (5000, 6100)]
    sets = [splitmix64(np.arange(start, end, dtype=np.uint64)) for start, end in spans]
    signatures = [shingles.bitmap(hashes, len(hashes)).tobytes() for hashes in sets]
    sizes = np.array([len(hashes) for hashes in sets])
    assert shingles.has_candidate_match(signatures, sizes, 80).tolist() == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(),
        JaccardSettings(words=2, percent=70, tile_documents=16, max_common=40),
    ],
)
def test_components_match_brute_force(spark, settings):
    texts = make_near_duplicate_groups(settings.words)
    actual = find_jaccard_components(make_documents(spark, texts.items()), settings)
    assert to_multiset(actual) == reference_components(
        texts, settings.words, settings.percent
    )


def test_small_tiles_and_shuffle_joins_preserve_components(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    texts = make_near_duplicate_groups(0)
    actual = find_jaccard_components(
        make_documents(spark, texts.items()), JaccardSettings(tile_documents=6)
    )
    assert to_multiset(actual) == reference_components(texts)


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    tile_sizes = []
    original_compare = jaccard_join._compare

    def compare_spy(texts, tiles, settings):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("tile").count().collect()
        )
        return original_compare(texts, tiles, settings)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    base = " ".join(f"w{word}" for word in range(100))
    rows = [(i, f"{base} end{min(i, 3000)}") for i in range(6000)]
    actual = find_jaccard_components(
        make_documents(spark, rows), JaccardSettings(tile_documents=50)
    )
    assert to_multiset(actual.select("component_id")) == {(0,): 6000}
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 3200


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Few words"),
        (4, "Few words"),
        (5, "few\tWORDS "),
    ]
    rows += [
        (None, "few words"),
        (6, long_text),
        (7, long_text + " more"),
        (8, long_text[:9999]),
    ]
    rows += [(9, "a b c d e f g h"), (10, "a b c d e f g h i"), (11, "a b c d e f g")]
    assert to_multiset(
        find_jaccard_components(make_documents(spark, rows))
    ) == to_multiset(
        [
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (4, 1, 4),
            (5, 1, 4),
            (None, 1, None),
        ]
        + [
            (6, 199_996, 6),
            (7, 199_997, 6),
            (8, 2218, 8),
            (9, 4, 9),
            (10, 5, 9),
            (11, 3, 11),
        ]
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs = make_documents(
        spark, [(2, "a b"), (1, "A b"), (1, "A b"), (3, None), (4, None), (None, "a b")]
    )
    docs = docs.select(*reversed(docs.columns))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id", "stays")) == to_multiset(
        (i, "clash") for i in (1, 3, 4, None)
    )


def test_empty_input(spark):
    assert find_jaccard_components(make_documents(spark, [])).collect() == []


def test_rejects_invalid_settings():
    with pytest.raises(SettingsError):
        JaccardSettings(percent=0)


def test_near_duplicate_documents_query_matches_brute_force(spark, sample_dir):
    texts = sample_texts(spark, sample_dir)
    sets = {i: reference_shingles(text) for i, text in texts.items()}
    link_counts = Counter()
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= 80 * (len(sets[a]) + len(sets[b]) - overlap):
            link_counts.update((a, b))
    expected = to_multiset(
        (*row, link_counts[row[0]]) for row in reference_components(texts)
    )
    assert (
        link_counts
        and to_multiset(near_duplicate_documents(spark, sample_dir)) == expected
    )
