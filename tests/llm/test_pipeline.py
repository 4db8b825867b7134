"""Tests for each stage of the corpus pipeline. The email address is synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from branchcast.sources.scratch import materialize
from tests.llm.support import byte_bpe_path, table, with_conflicting_columns
from tests.support import to_multiset

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "The weather was fine, and all the children were playing in the garden behind the house."
GERMAN = "Das Wetter war schön, und die Kinder spielten in dem Garten hinter dem Haus. "
ROWS = [
    (1, ENGLISH, "en", "a", 0),
    (1, ENGLISH, "en", "a", 0),
    (2, ENGLISH + " Indeed.", "en", None, None),
    (3, GERMAN * 5000, "de", "a", 0),
    (4, "The children write to ann@mail.example from the garden.", None, "b", 0),
    (5, None, "en", "b", None),
    (6, "", None, "b", 0),
    (7, "1234 5678", "de", "b", 9),
    (None, "The garden behind the house was fine.", "en", "b", 0),
]


def test_stages_filter_deduplicate_redact_and_pack(spark):
    docs = with_conflicting_columns(table(spark, ROWS, COLUMNS))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1] if results else docs, "")))
    filtered_df, deduplicated_df, redacted_df, packed_df = results
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        [(1,), (1,), (2,), (3,), (4,), (None,)]
    )
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(1,), (3,), (4,), (None,)]
    )

    texts = {
        row.doc_id: row.text
        for row in redacted_df.collect()
        if row.n_chars == len(row.text)
    }
    assert texts[4] == "The children write to <EMAIL> from the garden."
    tokenizer = Tokenizer.from_file(byte_bpe_path())
    ids_by_doc = {}
    for piece in packed_df.orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == texts


def test_downstream_stages_handle_unfiltered_edge_cases(spark):
    docs = table(spark, ROWS[5:], COLUMNS)
    assert [
        stage(spark, docs, "").count() for _, stage in corpus_pipeline.STAGES[1:]
    ] == [4, 4, 4]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    table(spark, [], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
