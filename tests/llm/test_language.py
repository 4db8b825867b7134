"""Tests for language identification: cross-parsing against brute force, and held-out accuracy."""

import numpy as np
import pytest

from branchcast import SettingsError
from branchcast.llm.language import (
    CrossParser,
    identify_languages,
    filter_by_language,
    train_language_id_model,
)
from branchcast.llm.queries import document_languages, read_table
from tests.llm.support import (
    make_documents,
    random_texts,
    table,
    with_conflicting_columns,
)

LABELLED = [
    (
        "en",
        "The weather was fine, and the children were playing in the garden behind the house.",
    ),
    (
        "de",
        "Das Wetter war schön, und die Kinder spielten in dem Garten hinter dem Haus.",
    ),
    ("ru", "Погода была хорошая, и дети играли в саду за домом."),
]


def make_labelled_documents(spark, rows):
    return with_conflicting_columns(table(spark, rows, "lang string, text string"))


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, "unlabelled"), ("xx", None), ("xx", "123"), LABELLED[0]]
    return train_language_id_model(
        make_labelled_documents(spark, LABELLED + edge_case_rows)
    )


def reference_phrase_count(text, sample):
    count = 0
    while text:
        match_length = max(n for n in range(len(text) + 1) if text[:n] in sample)
        text, count = text[max(match_length, 1) :], count + 1
    return count


def test_cross_parser_phrase_counts_match_reference():
    texts = random_texts("abcx", 100, 40)
    code_points = np.array([[ord(c) for c in text.ljust(40, "\0")] for text in texts]).T
    for sample in filter(None, random_texts("abc", 20, 300, seed=1)):
        actual = CrossParser(sample).phrases(code_points).tolist()
        assert actual == [reference_phrase_count(text, sample) for text in texts]


def test_trains_only_on_distinct_labelled_texts_with_letters(model):
    assert list(zip(model.languages, model.samples)) == sorted(LABELLED)


def test_handles_edge_case_texts(spark, model):
    mostly_german = (
        "the children were playing " * 2_000 + "die Kinder spielten " * 30_000
    )
    expected = {
        None: "und",
        "": "und",
        "12 … 😀": "und",
        "THE HOUSE": "en",
        "дети": "ru",
    }
    expected[mostly_german] = "de"
    rows = identify_languages(
        make_documents(spark, [(1, t) for t in expected] * 2), model
    ).collect()
    assert [row.lang_pred for row in rows] == list(expected.values()) * 2
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )


def test_ties_resolve_alphabetically_and_are_filtered_out(spark):
    tied_model = train_language_id_model(
        make_labelled_documents(spark, [("b", "same text"), ("a", "same text")])
    )
    docs = make_documents(spark, [(1, "same")])
    assert identify_languages(docs, tied_model).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)
    assert filter_by_language(docs, tied_model).count() == 0


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs = make_documents(
        spark, enumerate(["the garden was fine", "die Kinder im Haus", None, "42"])
    )
    assert filter_by_language(docs, model).collect() == docs.collect()[:2]
    assert filter_by_language(docs, model, ["de"]).collect() == docs.collect()[1:2]


def test_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_id_model(make_labelled_documents(spark, []))
    docs = make_documents(spark, [(1, "text"), (2, "")])
    assert [
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    ] == ["und"] * 2
    assert [row.doc_id for row in filter_by_language(docs, empty_model).collect()] == [
        1
    ]
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    small_model = train_language_id_model(docs, passages=8)
    assert small_model == train_language_id_model(docs.repartition(5), passages=8)
    assert all(len(sample) < 8 * 257 for sample in small_model.samples)
    with pytest.raises(SettingsError):
        train_language_id_model(docs, passages=8, max_languages=3)


def test_held_out_accuracy(spark, sample_dir):
    labels = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert len(rows) > 200
    assert sum(row.lang_pred == row.lang for row in rows) / len(rows) > 0.97
