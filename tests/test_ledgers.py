"""Positions, orders and oracle averages against plain Python, on the exported tables and on hand-worked rows."""

import datetime as dt
import math
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from poolscope.operators import analytics, ledgers, state
from poolscope.plans import feed_jobs
from poolscope.sources import tables

B = 1.0000005
UTC = dt.timezone.utc


def _export(root, name):
    return list({r["event_id"]: r for r in pq.read_table(f"{root}/{name}.parquet").to_pylist()}.values())


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=UTC).timestamp() if v.tzinfo is None else v.timestamp()
    return int(v) if hasattr(v, "as_tuple") else v


def _keyed(df, size):
    rows = [tuple(map(_plain, r)) for r in df.collect()]
    found = {r[:size]: r[size:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_positions(spark, odd_root):
    expected = defaultdict(lambda: [0] * 5)
    for name, owner, amounts in (("db_position_updates", "locker", ["liquidity_delta", "delta0", "delta1"]),
                                 ("db_position_fees_collected", "owner", [None, None, None, "delta0", "delta1"])):
        for r in _export(odd_root, name):
            sums = expected[r["pool_key_hash"], r[owner], r["salt"], r["lower_bound"], r["upper_bound"]]
            for i, a in enumerate(amounts):
                sums[i] += int(r[a]) if a else 0
    ticks = {}
    for r in sorted(_export(odd_root, "db_pool_initializations"), key=lambda r: r["event_id"]):
        ticks[r["pool_key_hash"]] = r["tick"]
    for r in sorted(_export(odd_root, "db_swaps"), key=lambda r: r["event_id"]):
        ticks[r["pool_key_hash"]] = r["tick_after"]
    unknown = sorted(ticks)[0]
    events = {k: tables.read_export_events(spark, odd_root, k) for k in ("position_updates", "position_fees_collected", "pool_initializations", "swaps")}
    anchors = state.pool_anchors(tables.read_export_pool_keys(spark, odd_root), events["pool_initializations"], events["swaps"])
    found = _keyed(ledgers.position_portfolio(events["position_updates"], events["position_fees_collected"],
                                              anchors.where(F.col("pool_key_hash") != unknown)), 5)
    assert set(found) == set(expected)
    for key, (liquidity, paid0, paid1, fees0, fees1) in expected.items():
        got, (low, high), tick = found[key], key[3:], None if key[0] == unknown else ticks.get(key[0])
        assert (got[0], *got[4:]) == (liquidity, paid0, paid1, fees0, fees1)
        if tick is None:
            assert got[1:4] == (None, None, None)
            continue
        t = min(max(tick, low), high)
        assert got[1] == (low <= tick < high)
        size = abs(liquidity) * max(B ** -low, B ** high) * 1e-9
        assert math.isclose(got[2], liquidity * (B ** -t - B ** -high), rel_tol=1e-6, abs_tol=size)
        assert math.isclose(got[3], liquidity * (B ** t - B ** low), rel_tol=1e-6, abs_tol=size)


def _time(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


def _orders(spark, updates, withdrawals, now):
    updates = [("p", o, "s", _time(a), _time(b), _time(at), r0, r1) for o, a, b, at, r0, r1 in updates]
    withdrawals = [("p", o, "s", _time(a), _time(b), a0, a1) for o, a, b, a0, a1 in withdrawals]
    key = "pool_key_hash string, owner string, salt string, start_time timestamp, end_time timestamp"
    return _keyed(ledgers.order_ledger(
        spark.createDataFrame(updates, key + ", block_time timestamp, r0 string, r1 string").selectExpr(
            "*", "cast(r0 as decimal(38,0)) sale_rate_delta0", "cast(r1 as decimal(38,0)) sale_rate_delta1"),
        spark.createDataFrame(withdrawals, key + ", a0 string, a1 string").selectExpr(
            "*", "cast(a0 as decimal(38,0)) amount0", "cast(a1 as decimal(38,0)) amount1"), F.lit(_time(now))), 5)


def test_orders(spark):
    big = str(10 ** 36 + 7)
    found = _orders(spark, [("a", 0, 100, 0, "10", "0"), ("a", 0, 100, 50, "-4", "0"),
                            ("b", 100, 10 ** 7, 20, "0", big), ("b", 100, 10 ** 7, 300, "0", "-" + big),
                            ("c", 50, 60, 0, "-" + big, "1"), ("d", 90, 95, 0, "5", "0")],
                    [("a", 0, 100, "3", "0"), ("e", 0, 100, "0", "8"), ("e", 0, 100, "0", "9")], 80)
    assert {k[1]: v for k, v in found.items()} == {
        "a": (6, 0, "680", "0", 3, 0), "b": (0, 0, "0", "0", 0, 0), "c": (-int(big), 1, str(-10 * int(big)), "10", 0, 0),
        "d": (5, 0, "0", "0", 0, 0), "e": (0, 0, "0", "0", 0, 17)}
    late = _orders(spark, [("b", 100, 10 ** 7, 20, "0", big), ("b", 100, 10 ** 7, 300, "0", "-3")], [], 10 ** 9)
    assert list(late.values()) == [(0, int(big) - 3, "0", str(int(big) * (10 ** 7 - 100) - 3 * (10 ** 7 - 300)), 0, 0)]


def test_exported_orders(spark, odd_root):
    updates = _export(odd_root, "db_twamm_order_updates")
    now = max(r["block_time"] for r in updates)
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for r in updates:
        sums = expected[tuple(_plain(r[c]) for c in ledgers.ORDER)]
        seconds = max(0, int((min(now, r["end_time"]) - max(r["block_time"], r["start_time"])).total_seconds()))
        for i, rate in enumerate((int(r["sale_rate_delta0"]), int(r["sale_rate_delta1"]))):
            sums[i] += rate
            sums[i + 2] += rate * seconds
    none = tables.read_export_events(spark, odd_root, "twamm_order_updates").limit(0).selectExpr("*", "sale_rate_delta0 amount0", "sale_rate_delta1 amount1")
    found = _keyed(ledgers.order_ledger(tables.read_export_events(spark, odd_root, "twamm_order_updates"), none, F.lit(now)), 5)
    assert found == {k: (a, b, str(c), str(d), 0, 0) for k, (a, b, c, d) in expected.items()}


def _averages(points):
    """{hour: (average, snapshots)} from {second: cumulative tick}."""
    times = sorted(points)

    def at(t):
        low, high = max(s for s in times if s <= t), min(s for s in times if s >= t)
        return points[low] if low == high else points[low] + Fraction(points[high] - points[low], high - low) * (t - low)

    first, last = -(-times[0] // 3600) * 3600, times[-1] // 3600 * 3600
    return {h: (float((at(h + 3600) - at(h)) / 3600), sum(h <= t < h + 3600 for t in times)) for h in range(first, last, 3600)}


def test_hourly_twap(spark, odd_root):
    ddl = "event_id long, emitter string, token string, snapshot_block_timestamp long, snapshot_tick_cumulative long"
    series = {"even": {0: 0, 3600: 7200, 10800: 18000}, "one": {5: 1}, "inside": {10: 0, 3500: 9}, "odd": {1800: 5, 1900: 10 ** 17, 3600: 3, 3601: 4, 20000: -10 ** 17, 21600: 7}}
    rows = [(i, "o", token, t, c) for token, points in series.items() for i, (t, c) in enumerate(points.items(), 1)]
    rows += [(0, "o", "even", 3600, 5), (1, "o", "even", 0, 0)]  # an older value for the same second, and a copy
    for r in _export(odd_root, "db_oracle_snapshots"):
        rows.append((r["event_id"], r["emitter"], r["token"], r["snapshot_block_timestamp"], r["snapshot_tick_cumulative"]))
    points = defaultdict(dict)
    for _, oracle, token, t, c in sorted(rows):
        points[oracle, token][t] = c
    expected = {(*k, float(h)): v for k, p in points.items() for h, v in _averages(p).items()}
    found = _keyed(analytics.hourly_twap(spark.createDataFrame(rows, ddl)), 3)
    assert set(found) == set(expected) and [expected["o", "even", h] for h in (0, 3600, 7200)] == [(2, 1), (1.5, 1), (1.5, 0)]
    for key, (average, snapshots) in expected.items():
        assert found[key][1] == snapshots and found[key][0] == pytest.approx(average, rel=1e-9, abs=1e-9)


def test_registered_ledgers(spark, odd_root):
    """The positions' liquidity, added up at their bounds, gives the nets of the tick table."""
    positions = feed_jobs.position_portfolio(spark, odd_root).selectExpr("pool_key_hash", "lower_bound", "upper_bound", "liquidity liquidity_delta")
    ticks = feed_jobs.live_tick_liquidity(spark, odd_root).select("pool_key_hash", "tick", "net_liquidity_delta_diff")
    sums = state.tick_liquidity(positions).select(*ticks.columns)
    assert sorted(map(tuple, sums.collect())) == sorted(map(tuple, ticks.collect()))
    orders, oracle = feed_jobs.twamm_order_ledger(spark, odd_root), feed_jobs.oracle_hourly_twap(spark, odd_root)
    assert orders.count() == orders.select(*ledgers.ORDER).distinct().count() > 0
    assert oracle.count() == oracle.select("oracle", "token", "hour").distinct().count() > 0
