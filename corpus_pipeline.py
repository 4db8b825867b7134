"""Four-stage pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns, including any extra ones. Texts are never truncated,
and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from branchcast.llm.batches import resolve_tokenizer_path
from branchcast.llm.jaccard_join import drop_near_duplicates
from branchcast.llm.language import filter_by_language, train_language_id_model
from branchcast.llm.packing import pack_documents
from branchcast.llm.pii import redact_personal_data
from branchcast.llm.queries import BYTE_BPE_FILE, read_table
from branchcast.session import build_session
from branchcast.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the training labels.

    Texts that are null, empty, contain no letters or tie between languages are dropped. A null or
    incorrect label does not exclude a document, and duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, train_language_id_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows are kept once. Documents with no words or a null id never match and are kept.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped.

    A null text stays null, with a null length.
    """
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document segment, with its token ids, checksum and position.

    Every row is packed, including duplicates. A null or empty text yields only the EOS token.
    """
    segments = pack_documents(docs, resolve_tokenizer_path(BYTE_BPE_FILE))
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
