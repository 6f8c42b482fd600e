"""Feed decoding against Python's JSON parser, and quotes put together from it (messages are made up)."""

from __future__ import annotations

import datetime as dt
import json
import re

from marketframe.sources import decode_feed, feed_quarantine
from marketframe.sources.feed import DATA_TYPES, DOUBLE_FIELDS, KNOWN_KEYS, quote_board

T0 = dt.datetime(2024, 4, 24, 9, 15)
MESSAGES = [
    '{"t":"tk","e":"NSE","tk":"22","ts":"A-EQ","ft":"1713930300","lp":"10.5","v":"7","o":"1e1","pp":"2"}',
    '{"t":"tf","e":"NSE","tk":"22","ft":"1713930301","lp":11,"v":"","bp1":"10.95","sp1":"11.05"}',
    '{"t":"df","e":"NSE","tk":"22","ft":"1713930299","lp":"9.0","c":"8","bp1":"1"}',
    '{"t":"tf","e":"NSE","tk":"23","lp":"5d","o":"Infinity","h":"NaN","l":"-","c":"-0.5","oi":".5","ap":" 4 "}',
    '{"t":"ck","s":"OK"}', '{"t":5}', '{"t":{"a":1}}', '{"t":null}', "{}", "[]", "", "null", '"t"', '{"t":"tf","e":"NS',
    "{'t':'tf','e':'NSE'}", '{"t":"tf","e":"NSE"} and more', '{"t":"tf"},{"t":"tf"}', '{"t":"tf","e":"BSE","tk":"1","x":{"y":[1]}}',
]
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def parsed(text):
    try:
        m = json.loads(text)
    except ValueError:
        return None
    return m if isinstance(m, dict) and isinstance(m.get("t"), str) else None


def number(v):
    v = "" if v is None else str(v).strip()
    return float(v) if NUMBER.fullmatch(v) else None


def table(spark):
    rows = [(k, T0, m) for k, m in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, "msg_offset long, recv_ts timestamp_ntz, value string")


def test_every_message_is_decoded_or_quarantined(spark):
    rows = {r["msg_offset"]: r for r in decode_feed(table(spark)).collect()}
    bad = {r["msg_offset"] for r in feed_quarantine(table(spark)).collect()}
    for k, text in enumerate(MESSAGES):
        m = parsed(text)
        assert (k in bad) == (m is None), text
        assert (k in rows) == (m is not None and m["t"] in DATA_TYPES), text
        if k in rows:
            for key, name in DOUBLE_FIELDS:
                assert rows[k][name] == number(m.get(key)), (text, key)
            extra = {x: v if isinstance(v, str) else json.dumps(v, separators=(",", ":")) for x, v in m.items() if x not in KNOWN_KEYS}
            assert rows[k]["extra"] == extra


def test_quotes_keep_the_newest_value_of_every_field(spark):
    quotes = {(r["exchange"], r["token"]): r for r in quote_board(decode_feed(table(spark))).collect()}
    q = quotes["NSE", 22]
    assert (q["ltp"], q["open"], q["close"], q["volume"], q["trading_symbol"]) == (11.0, 10.0, 8.0, 7, "A-EQ")
    assert (q["bid"], q["ask"], q["feed_time"]) == (10.95, 11.05, dt.datetime(2024, 4, 24, 9, 15, 1))
    assert set(quotes) == {("NSE", 22), ("NSE", 23), ("BSE", 1)}
