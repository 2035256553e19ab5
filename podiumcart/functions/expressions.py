"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Medal colours as stored in the entries; matching ignores case.
MEDAL_COLOURS = ("Gold", "Silver", "Bronze")

# Default loyalty rules per product tier name: earn `points` for every whole `unit` of price.
DEFAULT_POINT_RULES: Mapping[str, tuple[int, int]] = {"p1": (5, 1), "p2": (10, 5), "p3": (5, 1)}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def same_text(c: str | Column, value: str) -> Column:
    """``c`` equals ``value`` ignoring case; trailing spaces still count."""
    return F.lower(col(c)) == F.lit(value.lower())


def text_in(c: str | Column, values: Iterable[str]) -> Column:
    """``c`` equals one of ``values`` ignoring case."""
    return F.lower(col(c)).isin([v.lower() for v in values])


def medal_prefilter(c: str | Column = "medal") -> Column:
    """A superset of medal rows that Parquet can evaluate in the scan.

    Plain comparisons are pushed to the reader while ``lower(...)`` is not, so the
    case-insensitive medal test is preceded by this exact, pushable one: a null or the
    no-medal placeholder ``NA`` is never a medal.
    """
    return col(c).isNotNull() & (col(c) != F.lit("NA"))


def is_medal(c: str | Column = "medal") -> Column:
    """Gold, silver or bronze, ignoring case."""
    return text_in(c, MEDAL_COLOURS)


def count_where(condition: Column, weight: str | None = None) -> Column:
    """Number of rows where ``condition`` holds, zero (never null) for an empty group.

    With ``weight``, each row stands for that many rows (a rolled-up input).
    """
    one = F.col(weight) if weight else F.lit(1)
    return F.coalesce(F.sum(F.when(condition, one).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def row_count(weight: str | None = None) -> Column:
    """Rows in a group, or the sum of ``weight`` over a rolled-up input."""
    return F.coalesce(F.sum(weight), F.lit(0)).cast("bigint") if weight else F.count(F.lit(1))


def label(name: str | Column, count: str | Column) -> Column:
    """``'<name> - <count>'`` with a null name printed as empty text."""
    return F.concat(F.coalesce(col(name), F.lit("")), F.lit(" - "), col(count).cast("string"))


def ratio_text(numerator: str | Column, denominator: str | Column, prefix: str = "1:") -> Column:
    """``prefix`` followed by numerator/denominator rounded half away from zero to two places.

    Division is decimal, so 201/200 prints 1.01. A zero denominator fails with a division
    error and a rounded value of 1000 or more with an overflow error, whatever the session's
    ANSI setting.
    """
    num, den = col(numerator).cast("decimal(20,0)"), col(denominator).cast("decimal(20,0)")
    rounded = F.round(num / F.when(den != 0, den), 2)
    checked = (F.when(den == 0, F.raise_error(F.lit("division by zero: the denominator of the ratio is 0")))
                .when(rounded >= 1000, F.raise_error(F.lit("overflow: the ratio does not fit decimal(5,2)")))
                .otherwise(rounded.cast("decimal(5,2)")))
    return F.concat(F.lit(prefix), checked.cast("string"))


def int_div(value: str | Column, divisor: int | Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``); ``/`` would give a double."""
    d = divisor if isinstance(divisor, Column) else F.lit(int(divisor))
    return F.call_function("div", col(value).cast("bigint"), d)


def whole_units(amount: str | Column, unit: int, points: int) -> Column:
    """``points`` for every whole ``unit`` of ``amount``; null stays null."""
    return (int_div(amount, unit) * F.lit(int(points))).cast("bigint")


def points_for(product_name: str | Column, price: str | Column,
               rules: Mapping[str, tuple[int, int]] = DEFAULT_POINT_RULES) -> Column:
    """Points one product earns by its tier name (matched ignoring case, trailing spaces count).

    ``rules`` maps a tier name to ``(unit, points)``. Names without a rule, and null prices,
    earn null.
    """
    expr = None
    for name, (unit, pts) in rules.items():
        cond = same_text(product_name, name)
        value = whole_units(price, unit, pts)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("bigint")


def add_years(date: str | Column, years: int) -> Column:
    """Calendar date ``years`` later; 29 February maps to 28 February."""
    return F.add_months(col(date), 12 * int(years))


def parse_month_first_date(text: str | Column) -> Column:
    """Month-first text such as ``09-22-2017`` to a date."""
    return F.to_date(col(text), "MM-dd-yyyy")
