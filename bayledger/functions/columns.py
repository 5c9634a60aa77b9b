"""Column expressions shared by every report.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row. The text parsers take a
column name (or SQL expression text) and build one SQL expression, which
is sent to the JVM in a single call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import expressions as sx

# English month abbreviations as typed in the monthly sheets ('23-Feb').
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

# Full English month names as written in workbook titles ('August 2024').
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december"]

# Two-digit years below this pivot belong to the 2000s, the rest to the 1900s.
TWO_DIGIT_YEAR_PIVOT = 69

MONEY = "decimal(18,2)"
MEASURE = "decimal(18,3)"


def _lookup(names: list[str]) -> str:
    """SQL map literal: name -> 1-based position."""
    return "map(" + ", ".join(f"'{n}', {i}" for i, n in enumerate(names, start=1)) + ")"


def _sql(c: Column | str) -> str:
    if not isinstance(c, str):
        raise TypeError("pass a column name or SQL expression text")
    return c


def strip_ws_sql(c: str) -> str:
    """SQL: strip leading and trailing Unicode white space."""
    return rf"regexp_replace({c}, '(?U)^\\s+|\\s+$', '')"


def strip_ws(c: str) -> Column:
    """Strip leading and trailing Unicode white space (tabs and no-break spaces too)."""
    return F.expr(strip_ws_sql(_sql(c)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month_key(c: str) -> Column:
    """'24-Aug' -> 2024-08-01; anything else -> NULL.

    The month abbreviation is matched case-insensitively; two-digit years
    below 69 are 20yy, the others 19yy.
    """
    t = _sql(c)
    yy = f"try_cast(substr({t}, 1, 2) AS INT)"
    month_no = f"element_at({_lookup(MONTH_ABBREVIATIONS)}, lower(substr({t}, 4, 3)))"
    return F.expr(
        f"CASE WHEN {t} RLIKE '^[0-9]{{2}}-[A-Za-z]{{3}}$' AND {month_no} IS NOT NULL "
        f"THEN make_date(CASE WHEN {yy} < {TWO_DIGIT_YEAR_PIVOT} THEN 2000 ELSE 1900 END + {yy}, "
        f"{month_no}, 1) END")


def _month_year_sql(t: str) -> str:
    s = strip_ws_sql(t)
    pattern = r"'^([A-Za-z]+)\\s+([0-9]{4})$'"
    month_no = f"element_at({_lookup(MONTH_NAMES)}, lower(regexp_extract({s}, {pattern}, 1)))"
    year = f"try_cast(regexp_extract({s}, {pattern}, 2) AS INT)"
    return (f"CASE WHEN {s} RLIKE {pattern} AND {month_no} IS NOT NULL "
            f"THEN make_date({year}, {month_no}, 1) END")


def parse_month_year(c: str) -> Column:
    """'August 2024' (full month name, any case) -> 2024-08-01; else NULL."""
    return F.expr(_month_year_sql(_sql(c)))


def _statement_date_sql(t: str) -> str:
    pattern = "'([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})'"
    month_no = f"element_at({_lookup(MONTH_NAMES)}, lower(regexp_extract({t}, {pattern}, 1)))"
    day = f"try_cast(regexp_extract({t}, {pattern}, 2) AS INT)"
    year = f"try_cast(regexp_extract({t}, {pattern}, 3) AS INT)"
    first = f"make_date({year}, {month_no}, 1)"
    return (f"CASE WHEN regexp_extract({t}, {pattern}, 0) != '' AND {month_no} IS NOT NULL "
            f"AND {day} >= 1 AND {day} <= day(last_day({first})) THEN {first} END")


def parse_statement_date_month(c: str) -> Column:
    """First 'August 31, 2024' found in the text, floored to its month; else NULL.

    The day must exist in that month, otherwise the text is not a date.
    """
    return F.expr(_statement_date_sql(_sql(c)))


def period_sql(kind: str, text: str) -> str:
    """SQL: period of a workbook title by its statement kind ('pl' or 'bal')."""
    return _month_year_sql(text) if kind == "pl" else _statement_date_sql(text)


def month_text(c: Column | str) -> Column:
    """2024-08-01 -> 'August 2024'."""
    return F.date_format(_col(c), "MMMM yyyy")


def month_label(c: Column | str) -> Column:
    """2024-08-01 -> 'Aug 24' (sort on the date, never on this label)."""
    return F.date_format(_col(c), "MMM yy")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(_col(c).cast("date"), "month")


_PLAIN_SQL = r"'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"
_NUMBER_SQL = r"'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def parse_plain_decimal(c: str, dtype: str = MEASURE) -> Column:
    """Text typed by hand -> decimal, after trimming white space.

    Only plain decimal numbers are accepted; blanks, 'n/a' and thousands
    separators give NULL.
    """
    s = strip_ws_sql(_sql(c))
    return F.expr(f"CASE WHEN {s} RLIKE {_PLAIN_SQL} THEN try_cast({s} AS {dtype}) END")


def is_bad_number_text(c: str) -> Column:
    """True for non-blank text that is not a plain decimal number."""
    s = strip_ws_sql(_sql(c))
    return F.expr(f"({s} IS NOT NULL AND {s} != '' AND NOT ({s} RLIKE {_PLAIN_SQL}))")


def parse_cell_amount(text: str, number: str) -> Column:
    """Workbook cell -> money: numeric cells keep their number; text loses
    every '=' and must then read as a number ('=1234.56', '=0.00').

    Formulas such as '=(B7)+(C7)' and '1,234.56' give NULL.
    """
    cleaned = strip_ws_sql(f"replace({strip_ws_sql(_sql(text))}, '=', '')")
    from_text = f"CASE WHEN {cleaned} RLIKE {_NUMBER_SQL} THEN try_cast({cleaned} AS DOUBLE) END"
    return F.expr(f"try_cast(coalesce({_sql(number)}, {from_text}) AS {MONEY})")


def clean_money(c: Column | str) -> Column:
    """Double -> decimal(18,2), with NaN and infinities as NULL."""
    v = _col(c)
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(finite, v).try_cast(MONEY)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round a double half-to-even at `digits` places: scale, rint, unscale.

    Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10 ** digits)
    x = _col(c).cast("double")
    if digits == 0:
        return F.rint(x) + F.lit(0.0)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def zero_to_null(c: Column | str) -> Column:
    """NULL when the value equals 0, else the value."""
    v = _col(c)
    return F.when(v != 0, v)


def safe_div(a: Column | str, b: Column | str) -> Column:
    """a / b as double; NULL for a NULL side or a zero divisor."""
    if isinstance(a, str) and isinstance(b, str):
        return F.expr(sx.div(a, b))
    num = _col(a).cast("double")
    den = _col(b).cast("double")
    return F.when(den != 0, num / den)


def null_safe_isin(c: Column | str, values: list) -> Column:
    """Membership where a NULL in `values` matches a NULL value; never NULL,
    and plain enough to reach the scan."""
    v = _col(c)
    present = [x for x in values if x is not None]
    cond = v.isNotNull() & v.isin(present) if present else F.lit(False)
    if any(x is None for x in values):
        cond = cond | v.isNull()
    return cond
