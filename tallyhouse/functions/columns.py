"""Column expressions shared by the operators. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schema import FEED_DATE_FORMATS, MERCHANT_ATTRS, MONEY_SUM, OPEN_END, UNKNOWN


def c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def day(value: dt.date | str) -> Column:
    """A date literal; accepts a date or ISO text."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def open_end() -> Column:
    return F.lit(OPEN_END)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def money_sum(col: str | Column) -> Column:
    """Exact decimal sum, 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(c(col)).cast(MONEY_SUM), zero_money())


def attrs_struct(prefix: str = "", names: Iterable[str] = MERCHANT_ATTRS) -> Column:
    return F.struct(*[F.col(f"{prefix}{n}").alias(n) for n in names])


def attrs_differ(left: str = "", right: str = "", names: Iterable[str] = MERCHANT_ATTRS) -> Column:
    """True when any attribute differs, null-safely: null equals null, and null
    differs from any text. Case and blanks count."""
    return ~attrs_struct(left, names).eqNullSafe(attrs_struct(right, names))


def is_placeholder(prefix: str = "") -> Column:
    """A placeholder version has all four attributes exactly 'unknown'."""
    cond = F.lit(True)
    for n in MERCHANT_ATTRS:
        cond = cond & F.coalesce(F.col(f"{prefix}{n}") == F.lit(UNKNOWN), F.lit(False))
    return cond


def row_fingerprint(prefix: str = "") -> Column:
    """MD5 change-detection fingerprint of a merchant's four attributes, written
    '(' name ',|,' address ',|,' phone ',|,' email ')'. Null when any part is null."""
    parts = [F.lit("(")]
    for i, n in enumerate(MERCHANT_ATTRS):
        if i:
            parts.append(F.lit(",|,"))
        parts.append(F.col(f"{prefix}{n}"))
    parts.append(F.lit(")"))
    return F.md5(F.concat(*parts))


def amount_text(total: Column) -> Column:
    """A money total as API text: '0' when nothing matched, else the decimal ('12.50')."""
    return F.coalesce(total.cast("string"), F.lit("0"))


def char_length(col: str | Column) -> Column:
    """Length in Unicode characters, blanks included."""
    return F.char_length(c(col))


def rule_violations(required: Iterable[str], max_length: Mapping[str, int]) -> list[tuple[str, Column]]:
    """(rule name, violated?) for declared not-null and length rules."""
    rules = [(f"{name}_not_null", F.col(name).isNull()) for name in required]
    rules += [
        (f"{name}_max_length", F.coalesce(char_length(name) > F.lit(limit), F.lit(False)))
        for name, limit in max_length.items()
    ]
    return rules


def reasons_array(rules: list[tuple[str, Column]]) -> Column:
    """Sorted list of the names of the rules a row breaks (empty when none)."""
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])))


def parse_feed_date(text: Column) -> Column:
    """Parse a feed date in any accepted form; null when no form matches or the
    date does not exist (such as 2024-02-30)."""
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in FEED_DATE_FORMATS])


def days_between(later: str | Column, earlier: str | Column) -> Column:
    return F.datediff(c(later), c(earlier))
