"""String expressions and SQL quoting helpers."""

from __future__ import annotations

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract

_WHITESPACE = r"\p{IsWhite_Space}"


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Render a value as a SQL literal. ``None`` becomes a null double."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if value is None:
        return "double(NULL)"
    return str(value) if isinstance(value, int) else f"double('{value}')"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_extract(text, rf"(?s)\A{_WHITESPACE}*+(.*[^{_WHITESPACE}])?", 1)


def format_template(template: str) -> Column:
    """Render a template such as ``"ratio {ratio:.1f}x in {state}"`` with each row's column values.

    Numbers are rounded half to even and have no thousands separator. Nulls render as ``None``.
    """
    parts = []
    for text, name, format_spec, _ in Formatter().parse(template):
        parts.append(literal(text))
        if name is not None:
            parts.append(f"coalesce({_format_field_sql(name, format_spec)}, 'None')")
    return expr(f"concat({', '.join(parts)})")


def _format_field_sql(name: str, format_spec: str) -> str:
    if not format_spec:
        return f"string({quoted(name)})"
    precision_match = re.fullmatch(r"\.(\d+)f", format_spec)
    if precision_match is None:
        raise ValueError(
            f"unsupported format {format_spec!r} for {name}: use a fixed number of decimals, as in .2f"
        )
    pattern = ("0." + "0" * int(precision_match[1])).rstrip(".")
    return f"format_number(double({quoted(name)}), '{pattern}')"
