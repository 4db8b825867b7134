"""Tests for BPE dropout: parity with ``sentencepiece`` and encode/decode round trips."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from branchcast import SettingsError
from branchcast.llm import merge_dropout
from branchcast.llm.batches import TextBatch, resolve_tokenizer_path
from branchcast.llm.merge_dropout import decode_pieces, encode_pieces, load_piece_model
from branchcast.llm.queries import PIECE_MODEL_FILE, sampled_segmentations
from tests.llm.support import make_documents, random_texts, sample_texts, table

PARTS = [
    *"  \n\t\0aeint1=é世😀Ａ",
    " the",
    "international",
    " " * 20,
    "=" * 20,
    "<s>",
    "<0x41>",
    "при",
]
TEXTS = random_texts(PARTS, 2000, 12)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(PIECE_MODEL_FILE)


def encode(path, texts, dropout):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, len(texts))
    return load_piece_model(path).encode(TextBatch(texts), keys, dropout)


def test_ids_match_sentencepiece_without_dropout(spark, sample_dir, path):
    texts = [*TEXTS, *sample_texts(spark, sample_dir).values()]
    assert encode(path, texts, 0).to_pylist() == SentencePieceProcessor(path).encode(
        texts
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("▁ a")), st.floats(0, 1))
def test_round_trip_is_lossless_at_any_dropout_rate(path, texts, dropout):
    ids = encode(path, texts, dropout)
    assert load_piece_model(path).decode(ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_sentencepiece_decodes_sampled_ids(path):
    texts = [*TEXTS, "▁a▁ ▁"]
    processor = SentencePieceProcessor(path)
    assert [
        processor.decode(ids) for ids in encode(path, texts, 0.3).to_pylist()
    ] == texts


def test_short_and_long_run_strategies_skip_same_merges(path, monkeypatch):
    expected_ids = encode(path, TEXTS, 0.3)
    monkeypatch.setattr(merge_dropout, "SHORT_RUN", 1)
    assert encode(path, TEXTS, 0.3) == expected_ids


@pytest.mark.parametrize("dropout", [0, 0.1, 0.5, 1])
def test_merges_are_skipped_at_dropout_rate(path, dropout):
    (ids,) = encode(path, [" ".join("a" * 20_000)], dropout).to_pylist()
    assert len(ids) / 20_000 - 1 == pytest.approx(dropout, abs=0.015)


def test_segmentations_depend_on_seed_and_key_but_not_partitioning(spark, path):
    docs = make_documents(
        spark, [(key, "international " * 30) for key in (1, 2, 2, None)]
    )

    def collect_segmentations(df, seed):
        return {
            (r.doc_id, *r.piece_ids)
            for r in encode_pieces(df, path, seed=seed).collect()
        }

    assert collect_segmentations(docs, 0) == collect_segmentations(docs.coalesce(1), 0)
    assert (
        len(
            {
                row[1:]
                for row in collect_segmentations(docs, 0)
                | collect_segmentations(docs, 1)
            }
        )
        == 6
    )


def test_round_trip_handles_null_empty_and_long_inputs(spark, path):
    texts = [None, "", " ", "a" * 50_000, "many words " * 100_000]
    encoded = encode_pieces(make_documents(spark, enumerate(texts)), path)
    decoded = encoded.select(decode_pieces("piece_ids", path)).collect()
    assert [row[0] for row in decoded] == [text or "" for text in texts]
    assert encode_pieces(make_documents(spark, []), path).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, path):
    processor = SentencePieceProcessor(path)
    id_lists = [
        None,
        [],
        [1, processor["▁a"], None, -5, 10**6, 2],
        [processor["b"], processor["<0xFF>"]],
    ]
    df = table(spark, [(ids,) for ids in id_lists], "ids array<int>").coalesce(1)
    decoded = df.select(decode_pieces("ids", path)).collect()
    assert [row[0] for row in decoded] == [None, "", "a", "b\ufffd"]


def test_rejects_out_of_range_dropout(spark, path):
    with pytest.raises(SettingsError):
        encode_pieces(make_documents(spark, []), path, dropout=1.5)


def test_sampled_segmentations_are_lossless(spark, sample_dir):
    flags = sampled_segmentations(spark, sample_dir).select("lossless").collect()
    assert flags == [(True,)] * len(sample_texts(spark, sample_dir))
