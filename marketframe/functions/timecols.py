"""Time expressions for naive exchange wall-clock timestamps (TIMESTAMP_NTZ).

Batch tables keep exchange wall-clock time without a zone. Event-time streaming needs
``TIMESTAMP``; ``to_instant``/``from_instant`` convert by reading the wall clock as UTC,
which is exact and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

# Trading sessions as [start, end) seconds of the day, per exchange:
# NSE and NFO 09:15 to 15:30, MCX 09:00 to 23:30. Other exchanges are unrestricted.
DEFAULT_SESSIONS: dict[str, tuple[int, int]] = {
    "NSE": (9 * 3600 + 15 * 60, 15 * 3600 + 30 * 60),
    "NFO": (9 * 3600 + 15 * 60, 15 * 3600 + 30 * 60),
    "MCX": (9 * 3600, 23 * 3600 + 30 * 60),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hms(text: str) -> int:
    """'HH:MM[:SS]' as seconds of the day."""
    parts = [int(p) for p in text.split(":")]
    while len(parts) < 3:
        parts.append(0)
    return parts[0] * 3600 + parts[1] * 60 + parts[2]


def seconds_of_day(ts: Column | str) -> Column:
    """Whole seconds since midnight; fractions are dropped, which keeps [start, end) tests exact."""
    t = _col(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def at_or_after_time(ts: Column | str, hhmmss: str) -> Column:
    return seconds_of_day(ts) >= hms(hhmmss)


def before_time(ts: Column | str, hhmmss: str) -> Column:
    return seconds_of_day(ts) < hms(hhmmss)


def in_session(
    exch: Column | str, ts: Column | str, sessions: dict[str, tuple[int, int]] | None = None
) -> Column:
    """True when ``ts`` lies in [start, end) of its exchange's session; other exchanges always pass."""
    sessions = DEFAULT_SESSIONS if sessions is None else sessions
    e, sod = _col(exch), seconds_of_day(ts)
    cond = None
    for name, (start, end) in sessions.items():
        test = (sod >= start) & (sod < end)
        cond = F.when(e == name, test) if cond is None else cond.when(e == name, test)
    return F.lit(True) if cond is None else cond.otherwise(F.lit(True))


def after_session_start(
    exch: Column | str, ts: Column | str, sessions: dict[str, tuple[int, int]] | None = None
) -> Column:
    """True unless ``ts`` is before its exchange's session start (late ticks still count)."""
    sessions = DEFAULT_SESSIONS if sessions is None else sessions
    e, sod = _col(exch), seconds_of_day(ts)
    cond = None
    for name, (start, _end) in sessions.items():
        test = sod >= start
        cond = F.when(e == name, test) if cond is None else cond.when(e == name, test)
    return F.lit(True) if cond is None else cond.otherwise(F.lit(True))


def to_instant(ts: Column | str) -> Column:
    """TIMESTAMP_NTZ -> TIMESTAMP with the same reading in UTC (needed for watermarks)."""
    return F.timestamp_seconds(F.lit(0)) + (_col(ts) - epoch_ntz())


def from_instant(ts: Column | str) -> Column:
    """Inverse of ``to_instant``."""
    return epoch_ntz() + (_col(ts) - F.timestamp_seconds(F.lit(0)))


def order_key(ts: Column | str, seq: Column | str) -> Column:
    """(ts, seq) packed into one DECIMAL(38,0), ordered like the pair.

    A single decimal key keeps ``min_by``/``max_by`` in hash aggregation with a map-side
    partial step; a struct key would force sort-based aggregation.
    """
    micros = F.unix_micros(to_instant(ts)).cast("decimal(38,0)")
    shift = F.expr("CAST(10000000000000000000 AS DECIMAL(38,0))")
    return micros * shift + _col(seq).cast("decimal(38,0)")
