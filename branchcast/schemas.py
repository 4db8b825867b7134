"""Table schemas, key columns and schema validation."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from branchcast.errors import SchemaError

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TEXT = StringType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()

BRANCH_SERVICE = ["branch_id", "service_type_id"]
CITY_SERVICE = ["city", "service_type_id"]
SERIES = ["branch_id", "city", "service_type_id"]


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate ``schemas`` and append ``columns``."""
    return StructType(
        [field for schema in (*schemas, schema_of(**columns)) for field in schema]
    )


ORDER_FACTS = schema_of(
    order_id=BIGINT,
    ready_ts=LOCAL_TIME,
    branch_id=BIGINT,
    service_type_id=INT,
    cancel_ts=LOCAL_TIME,
)
RECORDED_ORDERS = extend_schema(ORDER_FACTS, created_ts=LOCAL_TIME)
ORDERS = extend_schema(RECORDED_ORDERS, remark=TEXT)
ORDER_CHANGES = extend_schema(
    schema_of(change_seq=BIGINT, change_type=TEXT, changed_ts=LOCAL_TIME), ORDERS
)
BRANCH_CITIES = schema_of(branch_id=BIGINT, city=TEXT)
HOLIDAYS = schema_of(holiday_date=DATE, city=TEXT)
EXPORT_LINES = schema_of(line_id=BIGINT, file_name=TEXT, raw_line=TEXT)
FORECAST = schema_of(
    branch_id=BIGINT,
    service_type_id=INT,
    detail_level=TEXT,
    forecast_date=DATE,
    hour=INT,
    forecast=BIGINT,
    run_date=DATE,
)

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), INT, BIGINT]


def _can_widen_to(actual: DataType, expected: DataType) -> bool:
    if actual in _INTEGERS_BY_WIDTH and expected in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(actual) <= _INTEGERS_BY_WIDTH.index(expected)
    return actual == expected


def check_schema(
    actual: StructType, expected: StructType, table: str, exact: bool = False
) -> None:
    """Raise ``SchemaError`` if an expected column is missing or has an incompatible type.

    Integer widening is allowed. With ``exact``, extra columns are also an error.
    """
    errors = []
    for field in expected:
        if field.name not in actual.names:
            errors.append(f"column {field.name} is missing")
        elif not _can_widen_to(actual[field.name].dataType, field.dataType):
            errors.append(
                f"column {field.name} is {actual[field.name].dataType.simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if exact:
        errors += [
            f"column {n} is not expected"
            for n in actual.names
            if n not in expected.names
        ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def cast_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Validate and cast ``df`` for writing to ``table``, rejecting missing or extra columns."""
    check_schema(df.schema, schema, table, exact=True)
    return cast_to(df, schema)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
