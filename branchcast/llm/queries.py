"""Predefined reports that each apply one operator to a full table with default settings.

Each report takes a SparkSession and a directory containing ``documents``, ``pages`` or
``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat, crc32, sha2, size

from branchcast.llm import pii, secret_scan, spans
from branchcast.llm.batches import resolve_tokenizer_path, sanitize_text
from branchcast.llm.embedding_dedup import find_embedding_components
from branchcast.llm.jaccard_links import count_links
from branchcast.llm.language import identify_languages, train_language_id_model
from branchcast.llm.merge_dropout import decode_pieces, encode_pieces
from branchcast.llm.packing import pack_documents
from branchcast.llm.token_counts import count_tokens
from branchcast.llm.urls import UrlRule, classify_urls
from branchcast.sources.scratch import scratch_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

SITE_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _build_span_report(spans_df: DataFrame, core_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of each document's core spans, plus a list of all its spans."""
    all_spans = col("spans")
    core_spans = F.filter(all_spans, lambda span: span["kind"].isin(*core_kinds))
    return spans_df.select(
        "doc_id",
        *(spans.count_spans(all_spans, kind).alias(f"n_{kind}") for kind in core_kinds),
        sha2(spans.format_spans(core_spans), 256).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII spans per document, such as email and IP addresses, card and phone numbers."""
    spans_df = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        spans_df, [detector.kind for detector in pii.CORE_DETECTORS]
    )


def secret_report(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Report secret spans per document. Runs a full scan unless given a previous run's ledger."""
    ledger = secret_scan.SecretLedger(spark, ledger_path or scratch_folder(spark))
    spans_df = ledger.scan(read_table(spark, data_dir, "documents"))
    return _build_span_report(spans_df, [rule.kind for rule in secret_scan.CORE_RULES])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count.

    Two documents are linked if their five-word shingles have a Jaccard similarity of at least 80%.
    """
    return count_links(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, with 25% ``held_out`` of training to measure accuracy."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = train_language_id_model(docs.filter(~col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and how much of it fits in 512 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(
        docs, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    ).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``SITE_RULES``, falling back to URL keywords."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
    terms = array_join(concat("strict_terms", "soft_terms"), ",").alias("terms")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", terms, "soft_weight"
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with merge dropout and report whether its piece ids round-trip."""
    path = resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    return encode_pieces(read_table(spark, data_dir, "documents"), path).select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_pieces"),
        (decode_pieces("piece_ids", path) == sanitize_text("text")).alias("lossless"),
        "piece_ids",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and group, using a cosine similarity threshold of 0.95."""
    return find_embedding_components(read_table(spark, data_dir, "embeddings"))


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in sequences of up to 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    path = resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    return pack_documents(docs, path, carry=crc32).withColumnRenamed("ids", "ids_crc32")
