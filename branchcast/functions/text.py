"""Strict text field parsing and name normalization."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, when
from pyspark.sql.types import DataType

from branchcast.schemas import LOCAL_TIME

# Validate the format first, since Spark's casts also accept signs, decimals, bare dates and zones.
ID_PATTERN = r"\A[0-9]+\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{3})?\z"
NULL_MARKERS = ["", "NULL"]


def is_null_marker(text: Column) -> Column:
    """Check whether a field represents a missing value."""
    return text.isin(NULL_MARKERS)


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse an id or local timestamp. Return null if malformed, out of range or an invalid date."""
    pattern = TIME_PATTERN if data_type == LOCAL_TIME else ID_PATTERN
    return when(text.rlike(pattern), text.try_cast(data_type))


def canonical_spelling(name: Column | str) -> Column:
    """Trim spaces from ``name``, lowercase it and normalize it to Unicode NFC.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct values.
    """

    @pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.str.strip(" ").str.lower().str.normalize("NFC")

    return normalize_names(name)
