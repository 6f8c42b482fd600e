"""Stores that rewrite only what a load changes (all bars and orders are made up)."""

from __future__ import annotations

import datetime as dt

from marketframe.sources import latest_order_states, read_table, upsert_order_states
from marketframe.sources.bar_store import deliver_bars, stored_bars
from marketframe.sources.partitioned import merge_parts, stored_parts
from marketframe.streaming.corrections import corrected_bars, store_ticks

RAW = "symbol string, exchange string, token long, date_time string, open string, high string, low string, close string, volume string"


def bar(token, time, close, symbol="A"):
    return (symbol, "NFO", token, f"{time}.0", "1.0", "9.0", "1.0", close, "5.0")


def files(folder):
    return {str(f.relative_to(folder)): f.stat().st_mtime_ns for f in folder.rglob("*.parquet") if "unreadable" not in str(f)}


def test_a_delivery_changes_only_its_days(spark, tmp_path):
    store = str(tmp_path)

    def deliver(rows, source, name):
        return deliver_bars(spark.createDataFrame(rows, RAW), store, source, name)

    first = [bar(t, f"2024-04-{d} 10:0{m}:00", "2.0") for t in (1, 2) for d in (22, 23) for m in range(3)]
    first += [bar(1, "2024-04-22 10:05:00", ""), bar(1, "2024-04-22 20:00:00", "2.0")]
    assert deliver(first, "history", "all") == ["2024-04-22", "2024-04-23"]
    before = files(tmp_path)
    late = [bar(1, "2024-04-23 10:01:00", "3.0"), bar(1, "2024-04-23 10:02:00", "x"), bar(3, "2024-04-23 10:00:00", "4.0")]
    assert deliver(late, "live", "23") == ["2024-04-23"]
    after = files(tmp_path)
    assert {f: t for f, t in before.items() if "day=2024-04-22" in f} == {f: t for f, t in after.items() if "day=2024-04-22" in f}
    assert before != after
    assert deliver(late, "live", "23") == [] and files(tmp_path) == after

    rows = {(r["token"], r["ts"]): (r["close"], r["source"]) for r in stored_bars(spark, store).collect()}
    assert len(rows) == 13 == stored_bars(spark, store).count()
    assert rows[1, dt.datetime(2024, 4, 23, 10, 1)] == (3.0, "live")
    assert rows[1, dt.datetime(2024, 4, 23, 10, 2)] == (2.0, "history")
    assert stored_bars(spark, store, first="2024-04-23").count() == 7
    assert spark.read.parquet(f"{store}/unreadable").count() == 2


def test_older_states_do_not_replace_newer_ones(spark, tmp_path):
    path = str(tmp_path / "orders")
    schema = "id long, part int, at long, status string"
    load = lambda rows: merge_parts(spark.createDataFrame(rows, schema), path, "part", ["id", "part"], newest="at")
    assert stored_parts(spark, path, "part") == []
    assert load([(k, k % 3, 5, "open") for k in range(9)]) == ["0", "1", "2"]
    assert load([(1, 1, 4, "late news"), (4, 1, 5, "same time"), (7, 1, 6, "done")]) == ["1"]
    assert load([(1, 1, 4, "late news"), (2, 2, 5, "open")]) == []
    found = {r["id"]: r["status"] for r in spark.read.parquet(path).collect()}
    assert found == {**dict.fromkeys(range(9), "open"), 4: "same time", 7: "done"}


def test_loading_a_few_orders_leaves_the_other_folders_alone(spark, sf0001, tmp_path):
    states = latest_order_states(read_table(spark, sf0001, "order_book")).cache()
    path = str(tmp_path)
    first = upsert_order_states(spark, states, path)
    everything = sorted(map(str, states.collect()))
    assert sorted(map(str, first.collect())) == everything
    before = files(tmp_path)
    again = upsert_order_states(spark, states, path)
    assert files(tmp_path) == before and sorted(map(str, again.collect())) == everything
    few = states.orderBy("oms_order_id").limit(3).selectExpr("* EXCEPT (fetched_at, order_tag)", "fetched_at + INTERVAL 1 DAY AS fetched_at", "'new' AS order_tag")
    found = upsert_order_states(spark, few, path).collect()
    assert len(found) == 3 and {r["order_tag"] for r in found} == {"new"}
    changed = {f.split("/")[0] for f, _ in set(files(tmp_path).items()) ^ set(before.items())}
    assert 1 <= len(changed) <= 3
    assert sorted(map(str, first.collect())) == everything  # an earlier load's result stays as it was


def test_a_tick_an_hour_late_changes_its_own_minute(spark, tmp_path):
    schema = "exch string, token long, ts timestamp_ntz, seq long, price double, recv_ts timestamp_ntz"
    at = lambda h, m, s=0: dt.datetime(2024, 4, 24, h, m, s)
    tick = lambda seq, price, ts, recv=None: ("NFO", 7, ts, seq, price, recv or ts)
    first = [tick(1, 10.0, at(10, 0, 5)), tick(2, 12.0, at(10, 0, 50)), tick(3, 11.0, at(10, 1)), tick(4, 9.0, at(9, 0))]
    late = tick(5, 15.0, at(10, 0, 59), at(11, 0))
    batches = [first, [late, first[1]], [late, tick(6, 13.0, at(9, 20), at(11, 5))]]
    bars = []
    for number, rows in enumerate(batches):
        for _ in range(2):  # a batch run again after a failure changes nothing
            store_ticks(spark.createDataFrame(rows, schema), number, str(tmp_path))
        bars.append({r["ts"]: tuple(r)[3:] for r in corrected_bars(spark, str(tmp_path)).collect()})
    assert bars[0] == {at(10, 0): (10.0, 12.0, 10.0, 12.0, 0, 0)}
    assert bars[1] == {at(10, 0): (10.0, 15.0, 10.0, 15.0, 0, 1), at(10, 1): (11.0, 11.0, 11.0, 11.0, 0, 0)}
    assert bars[2] == {**bars[1], at(9, 20): (13.0, 13.0, 13.0, 13.0, 0, 1)}
