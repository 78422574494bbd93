"""Cell-level parsing of session values.

Session sources hold numbers as text, mark missing text with ``\\N`` and
carry junk such as ``n/a`` or ``1.2.3``. These expressions turn such cells
into typed values without raising under ANSI mode, so one bad cell never
fails a job over billions of rows.

Each rule exists as SQL text (``*_sql``), so a wide table is typed with one
``selectExpr`` call, and as a ``Column`` for use in DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from xdrlens.schema import NULL_MARKER

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent. Surrounding spaces are trimmed first.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed run of digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Session start and end times: M/D/YYYY H:MM, local time without zone.
SESSION_TIME_PATTERN = r"^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}) *$"


def sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def text_sql(expr: str, marker: str = NULL_MARKER) -> str:
    """Text equal to the missing marker becomes NULL; other text is kept."""
    return f"CASE WHEN {expr} = {sql_string(marker)} THEN CAST(NULL AS STRING) ELSE {expr} END"


def number_sql(expr: str, source_type: str = "string") -> str:
    """Double from a text or double cell.

    Text: trimmed decimal numbers parse, anything else (marker, empty, NaN,
    junk) is NULL. Doubles: NaN is NULL.
    """
    if source_type == "string":
        t = f"trim({expr})"
        return f"CASE WHEN {t} RLIKE {sql_string(DECIMAL_PATTERN)} THEN try_cast({t} AS DOUBLE) END"
    return f"CASE WHEN isnan(CAST({expr} AS DOUBLE)) THEN CAST(NULL AS DOUBLE) ELSE CAST({expr} AS DOUBLE) END"


def session_time_sql(expr: str) -> str:
    """``M/D/YYYY H:MM`` text as TIMESTAMP_NTZ; NULL when unparseable.

    Built from the parsed parts so the session time zone cannot shift it and
    impossible dates give NULL instead of an error.
    """
    p = sql_string(SESSION_TIME_PATTERN)

    def part(i: int) -> str:
        return f"CAST(regexp_extract({expr}, {p}, {i}) AS INT)"

    return (
        f"CASE WHEN {expr} RLIKE {p} THEN "
        f"try_make_timestamp_ntz({part(3)}, {part(1)}, {part(2)}, {part(4)}, {part(5)}, 0) END"
    )


def _name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_marker(c: Column | str, marker: str = NULL_MARKER) -> Column:
    """Text cell equal to the missing marker becomes NULL; other text is kept."""
    c = _name(c)
    return F.when(c == F.lit(marker), F.lit(None).cast("string")).otherwise(c)


def nan_to_null(c: Column | str) -> Column:
    """NaN doubles become NULL (Spark keeps NaN as a value otherwise)."""
    c = _name(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def parse_number(c: Column | str, source_type: str = "string") -> Column:
    """Column form of ``number_sql``."""
    c = _name(c)
    if source_type == "string":
        t = F.trim(c)
        return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return nan_to_null(c.cast("double"))


def marker_to_zero_number(c: Column | str, marker: str = NULL_MARKER) -> Column:
    """Like ``parse_number`` but the missing marker reads as 0."""
    c = _name(c)
    return F.when(c == F.lit(marker), F.lit(0.0)).otherwise(parse_number(c))


def parse_session_time(c: str) -> Column:
    """Column form of ``session_time_sql`` for a named column."""
    return F.expr(session_time_sql(quote(c)))
