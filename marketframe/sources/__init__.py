"""Readers, parsers and writers for the stored market tables."""

from marketframe.sources.bars import bars_from_raw, load_bars, normalize_bars, write_bars
from marketframe.sources.contracts import (
    CONTRACT_COLUMNS,
    clean_contracts,
    load_contracts,
    load_contracts_instrument_dialect,
    load_contracts_segment_dialect,
)
from marketframe.sources.feed import decode_feed, feed_quarantine
from marketframe.sources.orders import (
    latest_order_states,
    normalize_orders,
    position_status,
    typed_orders,
    upsert_order_states,
)
from marketframe.sources.tables import (
    output_path,
    output_root,
    publish,
    read_table,
    read_text_table,
    run_path,
    stored_path,
)
from marketframe.sources.watchlist import load_watchlist

__all__ = [
    "CONTRACT_COLUMNS",
    "bars_from_raw",
    "clean_contracts",
    "decode_feed",
    "feed_quarantine",
    "latest_order_states",
    "load_bars",
    "load_contracts",
    "load_contracts_instrument_dialect",
    "load_contracts_segment_dialect",
    "load_watchlist",
    "normalize_bars",
    "normalize_orders",
    "output_path",
    "output_root",
    "position_status",
    "publish",
    "read_table",
    "read_text_table",
    "run_path",
    "stored_path",
    "typed_orders",
    "upsert_order_states",
    "write_bars",
]
