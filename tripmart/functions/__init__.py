"""Column expressions used by the trip warehouse; all run inside Spark's JVM."""

from tripmart.functions.columns import (
    approx_top_count,
    avg_rounded,
    cents_to_dollars,
    date_parts,
    day_of_week,
    div_round_half_away,
    exact_decimal,
    first_item_field,
    flag_in_list,
    minutes_between,
    round_half_away,
    safe_divide,
    speed_mph,
    sum_exact,
    sum_rounded,
    surrogate_key,
    timestamp_text,
    tip_pct,
)

__all__ = [
    "approx_top_count",
    "avg_rounded",
    "cents_to_dollars",
    "date_parts",
    "day_of_week",
    "div_round_half_away",
    "exact_decimal",
    "first_item_field",
    "flag_in_list",
    "minutes_between",
    "round_half_away",
    "safe_divide",
    "speed_mph",
    "sum_exact",
    "sum_rounded",
    "surrogate_key",
    "timestamp_text",
    "tip_pct",
]
