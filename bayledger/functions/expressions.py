"""Spark SQL expression text for multi-step report formulas.

A formula with many steps (round, zero-to-null, guarded division, range
sums) is written as Spark SQL expression text and turned into one Column
with `F.expr`, so building a report sends one expression to the JVM instead
of one call per operator. Only built-in functions are used: the plan is the
same as with the Column API, and it stays inside whole-stage code generation.

Arguments are SQL expressions (usually column names).
"""

from __future__ import annotations


def rnd(x: str, digits: int) -> str:
    """Round half to even at `digits` places (scale, rint, unscale); +0.0
    turns a negative zero into zero."""
    if digits == 0:
        return f"(rint(CAST({x} AS DOUBLE)) + 0.0D)"
    scale = f"{10 ** digits}.0D"
    return f"(rint(CAST({x} AS DOUBLE) * {scale}) / {scale} + 0.0D)"


def z(x: str) -> str:
    """NULL when the value equals 0."""
    return f"(CASE WHEN ({x}) != 0 THEN ({x}) END)"


def div(a: str, b: str) -> str:
    """a / b as double; NULL for a NULL side or a zero divisor."""
    return f"(CASE WHEN CAST({b} AS DOUBLE) != 0 THEN CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) END)"


def in_range(low: int, high: int, num: str = "account_num") -> str:
    """low < num < high, both bounds exclusive."""
    return f"({num} > {low} AND {num} < {high})"


def range_total(low: int, high: int, value: str = "value", num: str = "account_num",
                extra: str = "") -> str:
    """S(low, high): sum of non-null values in the open range, 0 when none.
    `extra` adds a further condition (such as a cost class)."""
    cond = in_range(low, high, num) + (f" AND {extra}" if extra else "")
    return f"coalesce(sum(CASE WHEN {cond} THEN {value} END), 0)"


def range_total_or_null(low: int, high: int, value: str = "value",
                        num: str = "account_num") -> str:
    """R(low, high): sum in the open range with NULLs as 0; NULL without rows."""
    return f"sum(CASE WHEN {in_range(low, high, num)} THEN coalesce({value}, 0) END)"


def account_total_or_null(number: int, value: str = "value", num: str = "account_num") -> str:
    """acct(n): one account's sum with NULLs as 0; NULL when it has no rows."""
    return f"sum(CASE WHEN {num} = {number} THEN coalesce({value}, 0) END)"


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
