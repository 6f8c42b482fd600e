"""Contract master: load into one canonical schema, clean, and store by exchange."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTRACT_COLUMNS = [
    "exchange",
    "token",
    "symbol",
    "trading_symbol",
    "kind",
    "instrument_type",
    "expiry",
    "strike",
    "option_type",
    "lot_size",
]

# Exchanges whose rows the option system never trades.
EXCLUDED_EXCHANGES = ("CDS", "BSE")


def load_contracts(raw: DataFrame) -> DataFrame:
    """Raw master rows -> one canonical row per (exchange, token).

    kind is FUT for instrument types starting with FUT, OPT for CE/PE rows, else SPOT.
    Futures carry 0 or -1 as a strike in the raw master; only options keep one.
    Expiry text is ISO, except day-first on CDS; unreadable text becomes NULL.
    """
    it, ot, exch = F.col("instrument_type"), F.col("option_type"), F.col("exch")
    kind = F.when(it.startswith("FUT"), "FUT").when(ot.isin("CE", "PE"), "OPT").otherwise("SPOT")
    expiry = F.when(exch == "CDS", F.try_to_date("expiry_date", "dd-MM-yyyy")).otherwise(
        F.try_to_date("expiry_date", "yyyy-MM-dd")
    )
    out = raw.select(
        exch.alias("exchange"),
        F.col("token").cast("long").alias("token"),
        "symbol",
        F.trim("trading_symbol").alias("trading_symbol"),
        kind.alias("kind"),
        "instrument_type",
        expiry.alias("expiry"),
        F.when(kind == "OPT", F.col("strike_price").cast("double")).alias("strike"),
        F.when(ot.isin("CE", "PE"), ot).alias("option_type"),
        F.col("lot_size").cast("long").alias("lot_size"),
    )
    # Rows equal in (exchange, token) are copies of one contract, so a plain distinct
    # (a hash aggregation on all columns) leaves one row per key.
    return out.distinct()


def load_contracts_instrument_dialect(raw: DataFrame) -> DataFrame:
    """A master with columns exchange, name, instrument, expiryDate, strikePrice, tradingSymbol.

    kind comes from the instrument text (containing FUT or OPT); the option type from the
    trading symbol's CE/PE suffix; this dialect carries no token or lot size.
    """
    inst, tsym = F.col("instrument"), F.trim("tradingSymbol")
    kind = F.when(inst.contains("FUT"), "FUT").when(inst.contains("OPT"), "OPT").otherwise("SPOT")
    suffix = F.substring(tsym, -2, 2)
    out = raw.select(
        F.col("exchange").alias("exchange"),
        F.lit(None).cast("long").alias("token"),
        F.col("name").alias("symbol"),
        tsym.alias("trading_symbol"),
        kind.alias("kind"),
        inst.alias("instrument_type"),
        F.try_to_date(F.col("expiryDate").cast("string"), "yyyy-MM-dd").alias("expiry"),
        F.when(kind == "OPT", F.col("strikePrice").try_cast("double")).alias("strike"),
        F.when((kind == "OPT") & suffix.isin("CE", "PE"), suffix).alias("option_type"),
        F.lit(None).cast("long").alias("lot_size"),
    )
    return out.distinct()


def load_contracts_segment_dialect(raw: DataFrame) -> DataFrame:
    """A master with columns instrument_token, tradingsymbol, name, expiry, strike, segment, instrument_type.

    The exchange is the segment's prefix (NFO-OPT -> NFO); FUT and OPT segments mark futures
    and options, and instrument_type holds the option type (CE/PE).
    """
    seg, it = F.col("segment"), F.col("instrument_type")
    kind = F.when(seg.endswith("-FUT"), "FUT").when(seg.endswith("-OPT"), "OPT").otherwise("SPOT")
    out = raw.select(
        F.split(seg, "-").getItem(0).alias("exchange"),
        F.col("instrument_token").cast("long").alias("token"),
        F.col("name").alias("symbol"),
        F.trim("tradingsymbol").alias("trading_symbol"),
        kind.alias("kind"),
        F.lit(None).cast("string").alias("instrument_type"),
        F.try_to_date(F.col("expiry").cast("string"), "yyyy-MM-dd").alias("expiry"),
        F.when(kind == "OPT", F.col("strike").try_cast("double")).alias("strike"),
        F.when(it.isin("CE", "PE"), it).alias("option_type"),
        F.lit(None).cast("long").alias("lot_size"),
    )
    return out.distinct()


def clean_contracts(
    contracts: DataFrame,
    as_of: dt.date | str,
    excluded_exchanges: tuple[str, ...] = EXCLUDED_EXCHANGES,
) -> DataFrame:
    """Drop excluded exchanges and contracts that expired before ``as_of``; NULL expiry stays."""
    day = F.lit(as_of).cast("date")
    return contracts.filter(
        ~F.col("exchange").isin(*excluded_exchanges)
        & (F.col("expiry").isNull() | (F.col("expiry") >= day))
    )
