"""Price and strike arithmetic as native Spark expressions.

Every function returns a ``Column`` so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Euclid needs at most 92 remainder steps for any pair of 64-bit integers
# (consecutive Fibonacci numbers are the worst case), so a fixed-length fold is exact.
_EUCLID_STEPS = 93


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; Spark sorts NaN above every number, so it must not reach comparisons."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def text_number(text: Column | str) -> Column:
    """A plain decimal number from text, NULL for anything else.

    A cast alone would also read texts such as ``5d``, ``NaN`` or ``Infinity``.
    """
    c = F.trim(_col(text))
    plain = c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?$")
    return F.when(plain, c.try_cast("double"))


def floor_to_tick(price: Column | str) -> Column:
    """Round to two decimals (half to even), then floor to a multiple of 0.05.

    Every step is double arithmetic in this order, so a price can lose a tick:
    1.15 * 100 is 114.99999999999999, which floors to 1.10.
    """
    p = _col(price)
    r = F.rint(p * 100) / 100
    return F.floor(r * 100 / 5) * 5 / 100


def floor_to_tick_exact(price: Column | str) -> Column:
    """The same floor in whole cents, so 1.15 stays 1.15."""
    c = F.rint(_col(price) * 100).cast("long")
    return (c - F.pmod(c, F.lit(5))) / 100


def cents(value: Column | str) -> Column:
    """A price or strike as whole cents, rounded half to even; used as a join key."""
    return F.rint(_col(value) * 100).cast("long")


def atm_strike(price: Column | str, step: Column | str) -> Column:
    """Nearest multiple of ``step``, halves to even (20025 -> 20000, 20075 -> 20100 at step 50)."""
    s = _col(step)
    return F.rint(_col(price) / s) * s


def gcd_of(values: Column) -> Column:
    """Greatest common divisor of a non-empty array of non-negative longs."""

    def euclid(a: Column, b: Column) -> Column:
        state = F.struct(F.abs(a).alias("a"), F.abs(b).alias("b"))
        steps = F.sequence(F.lit(1), F.lit(_EUCLID_STEPS))
        done = F.aggregate(
            steps,
            state,
            lambda s, _: F.when(
                s["b"] == 0, s
            ).otherwise(F.struct(s["b"].alias("a"), F.pmod(s["a"], s["b"]).alias("b"))),
        )
        return done["a"]

    return F.aggregate(F.slice(values, 2, F.size(values)), values[0], euclid)
