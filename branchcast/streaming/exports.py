"""Streaming ingestion of order export files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    split,
    url_decode,
    when,
)

from branchcast.jobs.exports import ExportLoader
from branchcast.operators.exports import build_load_report
from branchcast.operators.skew import join_skewed
from branchcast.schemas import BIGINT, LOCAL_TIME, TEXT, schema_of
from branchcast.sources.scratch import materialize
from branchcast.sources.tables import Table
from branchcast.streaming.job import StreamJob

BYTE_ORDER_MARK = "\ufeff"
FILE_LINES = schema_of(file_name=TEXT, raw_line=TEXT)
LOAD_REPORT = schema_of(
    file_name=TEXT,
    n_lines=BIGINT,
    skipped=BIGINT,
    rejected=BIGINT,
    loaded=BIGINT,
    first_ready_ts=LOCAL_TIME,
    last_ready_ts=LOCAL_TIME,
)


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream UTF-8 text files from ``folder`` and its subdirectories, splitting lines on LF."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark percent-encodes file names. Escape "+" so url_decode does not turn it into a space.
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return reader.text(folder, lineSep="\n").select(
        url_decode(encoded_name).alias("file_name"),
        "value",
        *(
            f"_metadata.{name}"
            for name in ("file_path", "file_size", "file_block_start")
        ),
    )


def restore_raw_lines(batch_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``raw_line`` for a micro-batch from ``read_line_stream``.

    Lines may end in CR, LF or CRLF. Spark strips a file's byte-order mark (BOM), whereas a load
    from a table of raw lines would include it. The BOM is restored when the lines total three
    bytes less than the file size, or two if the last line has no trailing LF.
    """
    numbered_df = materialize(
        batch_df.withColumn("line", monotonically_increasing_id())
    )
    file_stats_df = numbered_df.groupBy("file_path").agg(
        F.min(when(col("file_block_start") == 0, col("line"))).alias("line"),
        (F.max("file_size") - F.sum(octet_length("value") + 1)).alias("lost_bytes"),
    )
    bom_df = materialize(
        file_stats_df.filter(col("lost_bytes").isin(2, 3)).drop("file_path")
    )
    raw_text = concat_ws("", when(isnotnull("lost_bytes"), BYTE_ORDER_MARK), "value")
    lines = split(regexp_replace(raw_text, r"\r\z", ""), r"\r")
    return join_skewed(numbered_df, bom_df, ["line"], "left").select(
        "file_name", explode(lines).alias("raw_line")
    )


class ExportIngestJob(StreamJob):
    """Loads each file exactly once into typed order, quarantine and load report tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.loader = ExportLoader(spark, folder, FILE_LINES)
        self.report = Table(spark, f"{folder}/report", LOAD_REPORT)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.report.has_batch(batch_id):
            return
        lines_df = restore_raw_lines(batch_df)
        self.loader.load(lines_df, batch_id)
        self.report.append(build_load_report(lines_df), batch_id)

    def result(self) -> DataFrame:
        return self.report.read()
