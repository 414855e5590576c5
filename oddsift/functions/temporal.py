"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, extract, lit

from oddsift.functions.text import literal, quoted

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def timestamp_literal(text: str | None) -> Column:
    """Convert a date or timestamp string to a ``timestamp_ntz`` literal."""
    return expr(f"cast({'NULL' if text is None else literal(text)} AS timestamp_ntz)")


def interval_literal(duration: timedelta) -> Column:
    return expr(f"INTERVAL '{duration.total_seconds():f}' SECOND")


def whole_days_since(start: Column, name: str) -> Column:
    """Count full 24-hour periods from ``start`` to a later date or timestamp. ``datediff`` would count date boundaries."""
    return extract(lit("DAY"), col(name).cast("timestamp_ntz") - start)


def month_key(name: str) -> Column:
    """Format the column as a year-month key, such as ``2024-06``."""
    return expr(f"date_format(cast({quoted(name)} AS timestamp_ntz), 'yyyy-MM')")


def iso_week_key(name: str) -> Column:
    """Format the column as an ISO week key, such as ``2025-W01``, using the ISO week-numbering year."""
    date_sql = quoted(name)
    return expr(
        f"format_string('%04d-W%02d', extract(YEAROFWEEK FROM {date_sql}), weekofyear({date_sql}))"
    )


def weekday_name(name: str) -> Column:
    return expr(f"date_format(cast({quoted(name)} AS timestamp_ntz), 'EEEE')")
