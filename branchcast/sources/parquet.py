"""Parquet sources read with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from branchcast import schemas
from branchcast.sources.tables import Table


class Source(Protocol):
    """Interface for reading a job's input table."""

    def read(
        self, spark: SparkSession, schema: StructType, where: Column | None = None
    ) -> DataFrame:
        """Read the rows matching ``where``; raise ``SchemaError`` on a schema mismatch."""


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file or folder, or a ``Table`` written by another job."""

    path: str

    def read(
        self, spark: SparkSession, schema: StructType, where: Column | None = None
    ) -> DataFrame:
        """Validate the stored schema, then read; Spark would fill a missing column with nulls."""
        table = Table(spark, self.path, schema)
        if table.exists():
            df = table.read()
        else:
            schemas.check_schema(
                spark.read.parquet(self.path).schema, schema, self.path
            )
            df = spark.read.schema(schema).parquet(self.path).select(*schema.names)
        return df if where is None else df.filter(where)


@dataclass(frozen=True)
class DataFolder:
    """A folder that holds each input table as ``<name>.parquet``."""

    spark: SparkSession
    path: str

    @property
    def order_source(self) -> ParquetSource:
        """The orders source, for jobs that read it directly."""
        return self._source("delivery_orders")

    @property
    def city_source(self) -> ParquetSource:
        """The branch-to-city lookup source, for jobs that read it directly."""
        return self._source("branch_cities")

    def orders(self, schema: StructType = schemas.ORDER_FACTS) -> DataFrame:
        """Read the order table; by default only the five columns needed for order counts."""
        return self.order_source.read(self.spark, schema)

    def lookup(self) -> DataFrame:
        """Read the branch-to-city lookup table."""
        return self.city_source.read(self.spark, schemas.BRANCH_CITIES)

    def history(self) -> DataFrame:
        """Read the forecasts from previous runs."""
        return self._source("forecast_history").read(self.spark, schemas.FORECAST)

    def changes(self) -> DataFrame:
        """Read the order table's change feed."""
        return self._source("order_changes").read(self.spark, schemas.ORDER_CHANGES)

    def export_lines(self) -> DataFrame:
        """Read the raw lines of the order export files."""
        return self._source("order_export_lines").read(self.spark, schemas.EXPORT_LINES)

    def holidays(self) -> DataFrame:
        """Read the holiday calendar; a row with a null city applies to the whole network."""
        return self._source("holiday_calendar").read(self.spark, schemas.HOLIDAYS)

    def _source(self, table: str) -> ParquetSource:
        return ParquetSource(f"{self.path}/{table}.parquet")
