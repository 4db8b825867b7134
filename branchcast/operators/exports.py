"""Parse text exports of orders: one order per line, semicolon-delimited, without quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    nullif,
    size,
    split,
    struct,
    trim,
    when,
)

from branchcast.functions.text import parse_strictly, is_null_marker
from branchcast.schemas import ORDER_FACTS, TEXT, extend_schema

EXPORTED_ORDERS = extend_schema(ORDER_FACTS, remark=TEXT)
HEADER_START = "order_id;"


def is_skipped() -> Column:
    """Return a predicate that matches empty lines and header lines."""
    return (col("raw_line") == "") | col("raw_line").startswith(HEADER_START)


def _with_pushdown_barrier(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns through a generator so predicate pushdown cannot duplicate their expressions."""
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(record)))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into typed columns and ``error``. Malformed lines never fail the job.

    ``error`` is ``field_count``, the name of the first invalid field, or null. If it is set, all
    parsed columns are null. The remark is everything after the fifth semicolon, verbatim.
    """
    n_fields = len(EXPORTED_ORDERS)
    fields = col("fields")
    parsed_cols = {}
    error = when(size(fields) < n_fields, "field_count")
    for position, field in enumerate(ORDER_FACTS):
        text = trim(get(fields, position))
        parsed_cols[field.name] = parse_strictly(text, field.dataType)
        error = error.when(col(field.name).isNull() & ~is_null_marker(text), field.name)
    parsed_cols["remark"] = nullif(get(fields, n_fields - 1), lit(""))
    split_lines = _with_pushdown_barrier(
        lines, {"fields": split("raw_line", ";", n_fields)}
    )
    return (
        _with_pushdown_barrier(split_lines, parsed_cols)
        .withColumn("error", error)
        .withColumns(
            {name: when(col("error").isNull(), col(name)) for name in parsed_cols}
        )
        .drop("fields")
    )


def build_load_report(lines: DataFrame) -> DataFrame:
    """Report skipped, rejected and loaded line counts and the loaded time range per file."""
    is_rejected = ~is_skipped() & col("error").isNotNull()
    return (
        parse_export_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_skipped()).alias("skipped"),
            count_if(is_rejected).alias("rejected"),
            count_if(col("error").isNull()).alias("loaded"),
            F.min("ready_ts").alias("first_ready_ts"),
            F.max("ready_ts").alias("last_ready_ts"),
        )
    )
