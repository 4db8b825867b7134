"""Tests for token IDs and prefix counts against the ``tokenizers`` library."""

from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from branchcast import SettingsError
from branchcast.llm import byte_bpe
from branchcast.llm.batches import TextBatch, resolve_tokenizer_path
from branchcast.llm.queries import document_token_counts
from branchcast.llm.token_counts import (
    PrefixCounter,
    max_prefix_length,
    count_tokens,
    prefix_counts,
)
from tests.llm.support import byte_bpe_path, make_documents, random_texts, sample_texts

PARTS = [
    *"  \n\t\xa0\u2003\x1c\x85'''srelvdmtS1²!<é世😀\u0301",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
PARTS += ["'re", "'ll", " the", "international", "====", "\r\n"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(byte_bpe_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(texts):
    ids, offsets = byte_bpe.load_byte_bpe(byte_bpe_path()).encode(TextBatch(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_ids_match_reference_for_edge_case_texts(encode):
    texts = random_texts(PARTS, 20_000, 8)
    assert encode_texts(texts) == list(map(encode, texts))


@settings(deadline=None, database=None)
@given(st.lists(st.text()))
def test_ids_match_reference_for_arbitrary_texts(encode, texts):
    assert encode_texts(texts) == list(map(encode, texts))


def test_prefix_counts_match_encoding_each_prefix_separately(encode):
    texts = [*random_texts(PARTS, 3000, 8), "a" * 300, "-" * 300, " " * 70 + "x", ""]
    for text, counts in zip(
        texts, PrefixCounter(byte_bpe_path()).tables(TextBatch(texts))
    ):
        assert counts.tolist() == [
            len(encode(text[:n])) for n in range(len(text) + 1)
        ], repr(text)


def test_finds_longest_prefix_within_budget_with_non_monotonic_counts(spark, encode):
    text = " international law"
    assert len(encode(text[:9])) > len(encode(text[:14])) == 1
    docs = make_documents(spark, [(1, text)])
    counts_df = docs.select(prefix_counts("text", byte_bpe_path()).alias("counts"))
    assert counts_df.select(
        *(max_prefix_length("counts", n) for n in (0, 1, 2))
    ).first() == (0, 14, 18)
    assert count_tokens(docs, byte_bpe_path(), limit=1).first().chars_in_limit == 14


def test_count_tokens_handles_edge_cases(spark, encode):
    texts = [
        None,
        "",
        "é",
        "é",
        "<|endoftext|>",
        " a" * 512,
        " a" * 513,
        "ab" * 100_000,
    ]
    rows = count_tokens(
        make_documents(spark, [(None, t) for t in texts]), byte_bpe_path()
    ).collect()
    assert [(row.n_bytes, row.n_tokens, row.over_limit) for row in rows] == [
        (len((text or "").encode()), len(encode(text)), len(encode(text)) > 512)
        for text in texts
    ]
    assert count_tokens(make_documents(spark, []), byte_bpe_path()).collect() == []


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMO_WORDS", 8)
    cache = byte_bpe.WordCache(bytes.upper)
    assert all(cache[b"w%d" % n] == b"W%d" % n and len(cache) <= 8 for n in range(100))


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(SettingsError):
        count_tokens(
            make_documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_document_token_counts_match_reference(spark, sample_dir, encode):
    actual = dict(
        document_token_counts(spark, sample_dir).select("doc_id", "n_tokens").collect()
    )
    assert actual == {
        i: len(encode(text)) for i, text in sample_texts(spark, sample_dir).items()
    }
