"""Column expressions shared by the models.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(cond: Column) -> Column:
    """A two-valued flag: a NULL condition counts as false."""
    return F.coalesce(cond, F.lit(False))


def lower_text(c) -> Column:
    """Unicode-aware lower case, without trimming."""
    return F.lower(_col(c))


def upper_text(c) -> Column:
    """Unicode-aware upper case, without trimming."""
    return F.upper(_col(c))


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c), F.lit(" "))


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, as a long.

    Range frames need a numeric order key; this works for TIMESTAMP_NTZ, which
    unix_micros does not accept.
    """
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))


def seconds_between(start, end) -> Column:
    """Whole seconds from start to end when end >= start, else NULL."""
    s, e = _col(start), _col(end)
    return F.when(e >= s, F.timestamp_diff("SECOND", s, e))


def _exact_div(a: Column, b: Column) -> Column:
    """Floor division of a non-negative integer by a positive one, exact for any size.

    a - pmod(a, b) is an exact multiple of b, so the quotient has no rounding.
    """
    return (a - F.pmod(a, b)) / b


def pct_half_up(numerator, denominator) -> Column:
    """100 x n / d rounded half up to two decimals, as a double; NULL when d is 0.

    Integer arithmetic, floor((20000 n + d) / (2 d)) / 100, so the result never
    depends on binary floating point. Both inputs are non-negative counts.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    q = _exact_div(F.lit(20000) * n + d, F.lit(2) * d).cast("long")
    return F.when(d != 0, q / F.lit(100.0))


def money_avg_half_up(total, count) -> Column:
    """total / count rounded half away from zero to two decimals, as decimal(38,2).

    total carries two decimals; the division runs on integer cents so that a
    large count cannot introduce double rounding.
    """
    cents = (_col(total) * F.lit(100)).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    mag = F.abs(cents)
    q = _exact_div(F.lit(2) * mag + n, F.lit(2) * n).cast("decimal(38,0)")
    signed = F.when(cents < 0, -q).otherwise(q)
    return F.when(n != 0, (signed / F.lit(100)).cast("decimal(38,2)"))


def round2(c) -> Column:
    """Round a double half away from zero to two decimals; -0.0 becomes 0.0."""
    return F.round(_col(c), 2) + F.lit(0.0)


def month_start(c) -> Column:
    """First day of the month at 00:00:00, keeping the zone-less timestamp type."""
    return F.date_trunc("month", _col(c)).cast("timestamp_ntz")


def hour_start(c) -> Column:
    """The timestamp truncated to its hour, keeping the zone-less type."""
    return F.date_trunc("hour", _col(c)).cast("timestamp_ntz")


def salted_sha256(c, salt: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of salt followed by the value; NULL stays NULL."""
    v = _col(c)
    return F.when(v.isNotNull(), F.sha2(F.concat(F.lit(salt), v), 256))


def mask_email(c) -> Column:
    """Keep the first character and everything from the first '@', with '***' between.

    A value with no '@', or starting with '@', becomes '***'. NULL stays NULL.
    """
    v = _col(c)
    at = F.instr(v, "@")
    masked = F.concat(F.substring(v, 1, 1), F.lit("***"), v.substr(at, F.length(v)))
    return F.when(v.isNull(), F.lit(None).cast("string")).when(at > 1, masked).otherwise(F.lit("***"))


def with_decimal38(c) -> Column:
    """Widen a money sum to decimal(38,2)."""
    return _col(c).cast("decimal(38,2)")
