"""Compaction of the forecast history to remove duplicates left by reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from branchcast.errors import WriteError
from branchcast.functions.numbers import zero_if_null
from branchcast.operators.history import merge_copies
from branchcast.schemas import BIGINT, FORECAST, extend_schema
from branchcast.sources.tables import Table

COMPACT_HISTORY_SCHEMA = extend_schema(FORECAST, n_copies=BIGINT)


def compact_history(history: DataFrame, path: str) -> Table:
    """Write one row per run and slot to a table at ``path``, partitioned by run date.

    The write is committed only if ``n_copies`` sums to the input row count. The table can be read
    as a ``ParquetHistory``.
    """
    n_rows = history.count()

    def validate_row_count(compacted: DataFrame) -> None:
        (n_copies,) = compacted.agg(zero_if_null(F.sum("n_copies"))).first()
        if n_copies != n_rows:
            raise WriteError(
                f"the compacted history accounts for {n_copies} of {n_rows} rows"
            )

    table = Table(history.sparkSession, path, COMPACT_HISTORY_SCHEMA, col("run_date"))
    table.replace(merge_copies(history), check=validate_row_count)
    return table
