"""Column expressions used across the jobs.

All helpers return ``pyspark.sql.Column`` objects built from built-in Spark
functions, so they stay inside whole-stage code generation.  Time helpers
work on UTC microseconds directly, which makes results independent of the
session time zone.
"""

from __future__ import annotations

from datetime import date, datetime
from typing import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``trim_ws``: ASCII white space.
WHITESPACE = " \t\n\r\x0b\x0c"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Trim ASCII white space (not only blanks) from both ends."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def upper_trim(c: str | Column) -> Column:
    return F.upper(trim_ws(c))


def lower_trim(c: str | Column) -> Column:
    return F.lower(trim_ws(c))


def ladder(cases: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """First-match-wins CASE chain; a NULL condition falls through."""
    expr = None
    for cond, value in cases:
        value_col = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value_col) if expr is None else expr.when(cond, value_col)
    default_col = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(default_col)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_away(x: str | Column, digits: int) -> Column:
    """Round half away from zero on the decimal scale ``digits``."""
    scale = float(10**digits)
    x = col(x)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; 0 over no rows."""
    return F.count_if(cond).cast("long")


def ts_literal(ts: datetime | str | Column) -> Column:
    if isinstance(ts, Column):
        return ts
    if isinstance(ts, str):
        return F.lit(ts).cast("timestamp")
    return F.lit(ts)


def date_literal(d: date | str | Column) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        return F.lit(d).cast("date")
    return F.lit(d)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """Hour of day 0-23 of an instant in UTC, as bigint."""
    return F.pmod(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("long")


def utc_midnight(d: str | Column) -> Column:
    """The instant at 00:00 UTC starting date ``d``."""
    return F.timestamp_micros(F.unix_date(col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def whole_hours(start: str | Column, end: str | Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero; NULL if either is NULL."""
    micros = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return (micros / F.lit(float(MICROS_PER_HOUR))).cast("long")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Days from date ``start`` to date ``end`` as bigint."""
    return F.datediff(col(end), col(start)).cast("long")


def digits_only(c: str | Column) -> Column:
    """Keep the ASCII digits of a string, in order."""
    return F.regexp_replace(col(c), "[^0-9]", "")


def surrogate_key(*cols: str | Column) -> Column:
    """Deterministic hash key of one or more columns (NULL-safe)."""
    parts = [F.coalesce(col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.md5(F.concat_ws("\u001f", *parts))


def map_lookup(mapping: dict, key: Column, default=None) -> Column:
    """Look ``key`` up in a literal map; ``default`` when absent or NULL."""
    items: list[Column] = []
    for k, v in mapping.items():
        items.extend([F.lit(k), F.lit(v)])
    found = F.try_element_at(F.create_map(*items), key)
    return found if default is None else F.coalesce(found, F.lit(default))


def in_set(c: Column, values: Iterable) -> Column:
    return c.isin(list(values))


def is_json_object(text: str | Column) -> Column:
    """Whether a text is exactly one JSON object: nothing after it, no single-quoted names.

    Spark's parser stops at the end of the first value, so the text becomes the
    first element of an array that ends with the text's own hash: only if the
    text neither closes the array nor adds elements is the hash the second one.
    """
    text = F.col(text) if isinstance(text, str) else text
    end = F.sha2(text, 256)
    framed = F.concat(F.lit("["), text, F.lit(',{"end":"'), end, F.lit('"}]'))
    inside = F.from_json(framed, "array<map<string,string>>", {"allowSingleQuotes": "false"})
    closed = (F.size(inside) == 2) & (F.try_element_at(F.get(inside, F.lit(1)), F.lit("end")) == end)
    return F.coalesce(closed & F.get(inside, F.lit(0)).isNotNull(), F.lit(False))


def days_before(instant: Column, days: int) -> Column:
    """The instant that many times 24 hours earlier, whatever the session's time zone."""
    return F.timestamp_micros(F.unix_micros(instant) - days * 86_400_000_000)
