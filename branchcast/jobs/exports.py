"""Ingestion of order text exports into a typed table, with a quarantine for invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from branchcast.operators.exports import EXPORTED_ORDERS, is_skipped, parse_export_lines
from branchcast.schemas import EXPORT_LINES, TEXT, extend_schema
from branchcast.sources.tables import Table


class ExportLoader:
    """Parse export lines and route them to the orders table or the quarantine table.

    Args:
        line_schema: ``raw_line`` and the lineage columns that identify each line's source. Both
            tables keep the lineage columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        line_schema: StructType = EXPORT_LINES,
    ):
        lineage_schema = StructType(
            [field for field in line_schema if field.name != "raw_line"]
        )
        self.orders = Table(
            spark, f"{base_path}/orders", extend_schema(lineage_schema, EXPORTED_ORDERS)
        )
        self.quarantine = Table(
            spark, f"{base_path}/quarantine", extend_schema(line_schema, error=TEXT)
        )

    def load(self, lines: DataFrame, batch: int) -> None:
        """Append a batch of lines. Retrying the same ``batch`` completes an interrupted load."""
        parsed = parse_export_lines(lines.filter(~is_skipped()))
        is_valid = col("error").isNull()
        for table, condition in ((self.orders, is_valid), (self.quarantine, ~is_valid)):
            if not table.has_batch(batch):
                table.append(
                    parsed.filter(condition).select(*table.schema.names), batch
                )
