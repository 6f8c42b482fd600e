"""Column expressions shared by every operator: prices, strikes, times and sessions."""

from marketframe.functions.prices import (
    atm_strike,
    cents,
    floor_to_tick,
    floor_to_tick_exact,
    gcd_of,
    nan_to_null,
    text_number,
)
from marketframe.functions.timecols import (
    DEFAULT_SESSIONS,
    epoch_ntz,
    after_session_start,
    at_or_after_time,
    before_time,
    from_instant,
    in_session,
    order_key,
    seconds_of_day,
    to_instant,
)

__all__ = [
    "DEFAULT_SESSIONS",
    "epoch_ntz",
    "after_session_start",
    "at_or_after_time",
    "atm_strike",
    "before_time",
    "cents",
    "floor_to_tick",
    "floor_to_tick_exact",
    "from_instant",
    "gcd_of",
    "in_session",
    "nan_to_null",
    "order_key",
    "seconds_of_day",
    "text_number",
    "to_instant",
]
