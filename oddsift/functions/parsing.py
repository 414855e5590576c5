"""Strict parsers for string columns. Spark's built-in casts also accept ``NaN``, ``1e3`` and partial dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from oddsift.functions.text import literal, quoted

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_MONTH_FIRST_DATE = "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR
_TIME_OF_DAY = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?"
_DATETIME_PATTERN = f"((?:{_ISO_DATE}|{_MONTH_FIRST_DATE})(?:[ T]{_TIME_OF_DAY})?)Z?"

# Accepted input formats for each data type. Capture group 1 is the value to cast.
_PATTERNS_BY_TYPE = {
    DateType: f"({_ISO_DATE}|{_MONTH_FIRST_DATE})",
    TimestampNTZType: f"({_ISO_DATE} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])",
    DecimalType: r"([+-]?[0-9]+(?:\.[0-9]+)?)",
    IntegerType: r"([+-]?[0-9]+)(?:\.0+)?",
    LongType: r"([+-]?[0-9]+)(?:\.0+)?",
}


def parse_cell(
    name: str, data_type: DataType, lenient_datetime: bool = False
) -> Column:
    """Parse a string column as ``data_type``, ignoring surrounding spaces. Empty or malformed values become null.

    With ``lenient_datetime``, ISO and month-first dates accept an optional time, which may use a ``T`` separator,
    omit seconds or include fractional seconds. The time is discarded for date columns.
    """
    if isinstance(data_type, StringType):
        return expr(f"nullif({quoted(name)}, '')")
    is_temporal = isinstance(data_type, DateType | TimestampNTZType)
    pattern = (
        _DATETIME_PATTERN
        if is_temporal and lenient_datetime
        else _PATTERNS_BY_TYPE.get(type(data_type), "(.*?)")
    )
    anchored_pattern = literal(rf"\A *{pattern} *\z")
    value_sql = f"regexp_extract({quoted(name)}, {anchored_pattern}, 1)"
    if is_temporal:
        value_sql = (
            f"regexp_replace({value_sql}, '^([0-9]+)/([0-9]+)/([0-9]+)', '$3-$1-$2')"
        )
    return expr(f"try_cast({value_sql} AS {data_type.simpleString()})")
