"""Language identification using Ziv-Merhav cross-parsing.

A text is greedily split into the longest phrases that occur in a language's sample, using a suffix
automaton with one transition per letter. Each phrase costs the bits needed to reference it in the
sample. The predicted language is the one that encodes the text in the fewest bits per letter.

Edge cases: a null text, or one without letters, is labelled ``und`` with a score of 0, as is every
text if the model has no languages. Training ignores rows with no label or no letters. Texts are
never truncated for prediction. Ties are broken by language name. Duplicate rows get the same
prediction and count once in training. Other columns pass through; output columns are overwritten.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Collection
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from branchcast.errors import SettingsError
from branchcast.llm.batches import (
    TextBatch,
    kept_for_stage,
    sizes_to_offsets,
    apply_text_kernel,
    concat_ranges,
    sanitize_text,
)

UNDETERMINED = "und"
PASSAGE_CHARS = 256
PHRASE_LENGTH_BITS = 8
# Texts are split into lanes of this many symbols for vectorized parsing, which caps phrase length.
LANE = 128

# Automaton alphabet. Letters too rare for a dedicated symbol are assigned shared ones round-robin.
_PADDING, _UNSEEN, _FIRST_LETTER = range(3)
_OWN_SYMBOLS, _SHARED_SYMBOLS = 62, 64


@dataclass(frozen=True)
class LanguageIdModel:
    """One text sample per language, sorted by language name."""

    languages: tuple[str, ...]
    samples: tuple[str, ...]


def train_language_id_model(
    labelled_docs: DataFrame, passages: int = 256, max_languages: int = 64
) -> LanguageIdModel:
    """Build a model by sampling ``text`` for each ``lang``, independently of partitioning.

    Args:
        passages: Maximum number of 256-code-point passages per language, sampled from as many
            distinct texts as possible. A task needs up to 0.25 MB per passage.
        max_languages: Maximum number of distinct labels. Exceeding it raises an error, as the
            model would not fit in a task's memory.
    """
    if passages < 1:
        raise SettingsError("passages must be at least 1")
    text = sanitize_text("text")
    rows = labelled_docs.filter(isnotnull("lang") & text.rlike(r"\p{L}")).select(
        col("lang").cast("string"), text.alias("text"), xxhash64(text).alias("lot")
    )
    sample_keys = rows.groupBy("lang", pmod("lot", lit(passages))).agg(
        F.min("lot").alias("lot")
    )
    sample_keys = (
        sample_keys.select("lang", "lot").limit(passages * max_languages + 1).toArrow()
    )
    if len(sample_keys["lang"].unique()) > max_languages:
        raise SettingsError(
            f"the labels name more than max_languages={max_languages} languages"
        )
    sampled_docs = rows.join(
        broadcast(rows.sparkSession.createDataFrame(sample_keys)), ["lang", "lot"]
    )
    passage = explode(regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0))
    text_window = Window.partitionBy("lang", "lot").orderBy(xxhash64("lot", "passage"))
    language_window = Window.partitionBy("lang").orderBy("turn", "lot")
    sampled_passages = (
        sampled_docs.select("lang", "lot", passage.alias("passage"))
        .filter(col("passage").rlike(r"\p{L}"))
        .distinct()
        .withColumn("turn", row_number().over(text_window))
        .withColumn("place", row_number().over(language_window))
        .filter(col("place") <= passages)
    )
    sorted_passages = sort_array(collect_list(struct("place", "passage")))["passage"]
    samples = dict(
        sorted(
            sampled_passages.groupBy("lang")
            .agg(array_join(sorted_passages, " "))
            .collect()
        )
    )
    return LanguageIdModel(tuple(samples), tuple(samples.values()))


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and the rest to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 32 for c in characters), np.int32
    )


def _normalize_texts(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and text lengths, collapsing non-letter runs to one space."""
    folded = _build_case_fold_table().take(texts.points)
    is_letter = folded != 32
    follows_letter = np.append(False, is_letter)
    follows_letter[texts.point_offsets] = False
    keep_idx = np.flatnonzero(is_letter | follows_letter[:-1])
    return folded[keep_idx], np.diff(np.searchsorted(keep_idx, texts.point_offsets))


def build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 are exactly the input's substrings."""
    transitions = [{}]
    suffix_link = [-1]
    max_len = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_len.append(max_len[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][symbol]
        if max_len[target] > max_len[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_len.append(max_len[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions


class CrossParser:
    """Table-driven suffix automaton for one sample. A missing transition starts a new phrase."""

    def __init__(self, sample: str) -> None:
        letters, _ = _normalize_texts(TextBatch([sample]))
        alphabet, counts = np.unique(letters, return_counts=True)
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        rank = np.where(
            rank < _OWN_SYMBOLS, rank, _OWN_SYMBOLS + rank % _SHARED_SYMBOLS
        )
        self._symbols = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self._symbols[0], self._symbols[alphabet] = _PADDING, _FIRST_LETTER + rank
        self.phrase_bits = math.log2(len(letters) + 1) + PHRASE_LENGTH_BITS

        # Each entry is twice the next state's row offset, plus 1 if a new phrase begins.
        # The extra last state has no transitions: it is used at the start and after unseen letters.
        transitions = build_suffix_automaton(self._symbols[letters].tolist())
        width = int(self._symbols.max()) + 1
        restarts = [
            2 * width * transitions[0].get(symbol, len(transitions)) + 1
            for symbol in range(width)
        ]
        table = np.tile(np.array(restarts, np.int32), (len(transitions) + 1, 1))
        table[:, _PADDING] -= 1
        for row, targets in zip(table, transitions):
            for symbol, target in targets.items():
                row[symbol] = 2 * width * target
        self._table = table.ravel()
        self._start = width * len(transitions)

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of code points, treating 0 as padding."""
        state = np.full(lanes.shape[1], self._start, np.int32)
        counts = np.zeros_like(state)
        for code_points in lanes:
            entry = self._table.take(state + self._symbols.take(code_points))
            counts += entry & 1
            state = entry >> 1
        return counts


@kept_for_stage
def _build_parsers(model: LanguageIdModel) -> list[CrossParser]:
    return [CrossParser(sample) for sample in model.samples]


def _predict(model: LanguageIdModel, texts: TextBatch) -> tuple[np.ndarray, ...]:
    letters, lengths = _normalize_texts(texts)
    lane_offsets = sizes_to_offsets(-(-lengths // LANE))
    padded = np.zeros(lane_offsets[-1] * LANE, np.int32)
    padded[concat_ranges(lane_offsets[:-1] * LANE, lengths)] = letters
    lanes = np.ascontiguousarray(padded.reshape(-1, LANE).T)
    parsers = _build_parsers(model)
    phrase_counts = [
        np.diff(sizes_to_offsets(parser.phrases(lanes))[lane_offsets])
        for parser in parsers
    ]
    bits = np.array(
        [counts * parser.phrase_bits for counts, parser in zip(phrase_counts, parsers)]
    )
    extra_phrases = (bits - bits.min(axis=0)) / max(
        parser.phrase_bits for parser in parsers
    )
    return (
        np.where(
            lengths > 0,
            np.array(model.languages, object)[bits.argmin(axis=0)],
            UNDETERMINED,
        ),
        np.where(lengths > 0, 1 / np.exp(-extra_phrases).sum(axis=0), 0.0),
        np.ma.masked_where(lengths == 0, bits.min(axis=0) / np.maximum(lengths, 1)),
    )


def predict_language(text: Column | str, model: LanguageIdModel) -> Column:
    """Return a struct of ``lang_pred``, its ``score`` and the cross-entropy in ``bits_per_letter``.

    The score is the predicted language's softmax probability: each extra phrase that another
    language needs divides that language's weight by e.
    """
    schema = "lang_pred string, score double, bits_per_letter double"
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(f"struct<{schema}>")
    return apply_text_kernel(partial(_predict, model), schema, text)


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add the fields of ``predict_language(text)`` as columns."""
    prediction = predict_language("text", model)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "bits_per_letter")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdModel,
    allowed_languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep documents predicted to be in an allowed language with a score of at least ``min_score``.

    All of the model's languages are allowed by default. A model with no languages cannot classify
    text, so only documents without letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text("text").rlike(r"\p{L}"))
    prediction = predict_language("text", model)
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if allowed_languages is None else allowed_languages)
    )
    return docs.filter(is_allowed & (prediction["score"] >= min_score))
