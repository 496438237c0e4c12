"""Column-level helpers: two-valued flags, casing, rounding, time arithmetic and hashing."""

from rentlake.functions.columns import (
    flag,
    lower_text,
    upper_text,
    trim_spaces,
    seconds_between,
    epoch_micros,
    pct_half_up,
    money_avg_half_up,
    month_start,
    hour_start,
    round2,
    salted_sha256,
    mask_email,
    with_decimal38,
)

__all__ = [
    "flag", "lower_text", "upper_text", "trim_spaces", "seconds_between", "epoch_micros",
    "pct_half_up", "money_avg_half_up", "month_start", "hour_start", "round2",
    "salted_sha256", "mask_email", "with_decimal38",
]
