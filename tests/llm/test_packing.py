"""Tests that sequence packing places each token once, limits padding and balances steps."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from branchcast import SettingsError
from branchcast.llm.packing import (
    PackingSettings,
    pack_sequences,
    group_into_steps,
    pack_documents,
)
from branchcast.llm.queries import packing_plan
from tests.llm.support import byte_bpe_path, make_documents, random_texts, sample_texts
from tests.support import to_multiset, to_pandas_df

SMALL_SETTINGS = PackingSettings(tiers=(8, 16, 32), step_tokens=64, pool_pieces=50)


def reference_pieces(rows, max_length):
    tokenizer = Tokenizer.from_file(byte_bpe_path())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), max_length):
            piece = ids[start : start + max_length]
            yield doc_id, start, len(piece), piece.tobytes(), len(ids)


def validate_and_unpack_sequences(packed_df, max_length):
    """Validate the packed layout and return each sequence's token count, window size and step."""
    pieces = to_pandas_df(packed_df).sort_values(["sequence_id", "offset"])
    by_sequence = pieces.groupby("sequence_id")
    assert (by_sequence["length"].cumsum() - pieces["length"]).equals(pieces["offset"])
    assert (by_sequence[["window", "step_id"]].nunique() == 1).all(axis=None)
    sequences = by_sequence.agg({"length": "sum", "window": "max", "step_id": "max"})
    assert (sequences["length"] <= sequences["window"]).all()
    assert (
        (sequences["length"] == sequences["window"])
        | (sequences["window"] == max_length)
    ).all()
    assert (sequences.groupby("step_id")["window"].nunique() == 1).all()
    return sequences


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), min_size=1, max_size=200))
def test_each_piece_is_packed_once_and_short_windows_are_full(lengths):
    windows = list(pack_sequences(lengths, SMALL_SETTINGS.tiers))
    assert sorted(piece for w in windows for piece in w.pieces) == list(
        range(len(lengths))
    )
    for window in windows:
        n_tokens = sum(lengths[piece] for piece in window.pieces)
        assert n_tokens == window.size or n_tokens < window.size == 32


def test_short_pieces_fill_larger_windows_before_their_own_tier():
    lengths = [27, 5, 12, 4, 6, 2, 3]
    windows = [
        (w.size, [lengths[p] for p in w.pieces])
        for w in pack_sequences(lengths, SMALL_SETTINGS.tiers)
    ]
    assert windows == [(32, [27, 5]), (16, [12, 4]), (8, [6, 2]), (32, [3])]


def test_sequence_costs_are_balanced_within_steps():
    lengths = random.Random(0).choices(range(1, 2049), k=4000)
    steps = list(
        group_into_steps(list(pack_sequences(lengths, (512, 1024, 2048))), 16_384)
    )
    assert all(sum(window.size for window in step) <= 16_384 for step in steps)
    synchronized_cost = sum(
        len(step) * max(window.cost for window in step) for step in steps
    )
    assert synchronized_cost < 1.01 * sum(length**2 for length in lengths)


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(spark):
    rows = [*enumerate(random_texts([" word", "é", "\n", "<|endoftext|>"], 200, 50))]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        rows[0],
        rows[0],
        (-3, "long text " * 30_000),
    ]
    packed_df = pack_documents(
        make_documents(spark, rows), byte_bpe_path(), SMALL_SETTINGS
    )
    assert Counter(row[:5] for row in packed_df.collect()) == Counter(
        reference_pieces(rows, 32)
    )
    validate_and_unpack_sequences(packed_df, 32)
    repacked_df = pack_documents(
        make_documents(spark, rows[::-1]).repartition(3),
        byte_bpe_path(),
        SMALL_SETTINGS,
    )
    assert to_multiset(repacked_df) == to_multiset(packed_df)


def test_duplicate_texts_do_not_skew_pools(spark):
    packed_df = pack_documents(
        make_documents(spark, enumerate(["same"] * 2000)),
        byte_bpe_path(),
        SMALL_SETTINGS,
    )
    assert (
        max(Counter(row.sequence_id >> 32 for row in packed_df.collect()).values())
        < 100
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_documents(spark, []), byte_bpe_path()).collect() == []


def test_rejects_unsorted_tiers():
    with pytest.raises(SettingsError):
        PackingSettings(tiers=(2048, 512))


def test_packing_plan_matches_reference_with_low_padding(spark, sample_dir):
    plan = packing_plan(spark, sample_dir)
    pieces = reference_pieces(sample_texts(spark, sample_dir).items(), 2048)
    expected = Counter((*piece[:3], zlib.crc32(piece[3]), piece[4]) for piece in pieces)
    assert Counter(row[:5] for row in plan.collect()) == expected
    sequences = validate_and_unpack_sequences(plan, 2048)
    assert sequences["length"].sum() / sequences["window"].sum() > 0.99
    assert sequences["window"].nunique() > 1
