"""Time-weighted liquidity and daily pool values against plain Python, on hand-worked rows and on the exported tables."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from poolscope.operators import incentives, rollups, valuation
from poolscope.operators.ledgers import POSITION
from poolscope.plans.export_jobs import ExportStore, export_tip_time
from poolscope.sources import tables

UTC = dt.timezone.utc
UPDATE = "event_id long, block_time timestamp, pool_key_hash string, locker string, salt string, lower_bound int, upper_bound int, liquidity_delta decimal(38,0)"


def _whole_second(time):
    return math.ceil(time.replace(tzinfo=UTC).timestamp() if time.tzinfo is None else time.timestamp())


def _expected(updates, swaps, inits, end):
    """{position: (liquidity seconds, seconds in range)}, walking every position through every tick change of its pool."""
    marks, changes = defaultdict(list), defaultdict(list)
    for rank, tick, events in ((1, "tick_after", swaps), (0, "tick", inits)):
        for r in events:
            marks[r["pool_key_hash"]].append((_whole_second(r["block_time"]), (rank, r["event_id"], r[tick])))
    for r in updates:
        changes[r["pool_key_hash"], r["locker"], r["salt"], r["lower_bound"], r["upper_bound"]].append((_whole_second(r["block_time"]), int(r["liquidity_delta"])))
    found = {}
    for key, deltas in changes.items():
        events = sorted([(t, 0, m) for t, m in marks[key[0]]] + [(t, 1, d) for t, d in deltas], key=lambda e: e[0])
        total = seconds = liquidity = 0
        mark = None
        for (t, is_delta, value), following in zip(events, [e[0] for e in events[1:]] + [end]):
            if is_delta:
                liquidity += value
            else:
                mark = value if mark is None else max(mark, value)
            span = max(0, min(following, end) - t)
            if mark and key[3] <= mark[2] < key[4]:
                total += liquidity * span
                seconds += span if liquidity > 0 else 0
        found[key] = (str(total), seconds)
    return found


def _found(df):
    rows = [tuple(r) for r in df.select(*POSITION, "liquidity_seconds", "seconds_in_range").collect()]
    assert len({r[:5] for r in rows}) == len(rows)
    return {r[:5]: r[5:] for r in rows}


def _at(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


@pytest.mark.parametrize("bits", [2, 20])
def test_liquidity_seconds_by_hand(spark, monkeypatch, bits):
    monkeypatch.setattr(incentives, "BLOCK_BITS", bits)
    big = 10 ** 37
    updates = [(1, 0, "p", "a", 0, 10, 5), (2, 0, "p", "b", 5, 20, big), (3, 25, "p", "b", 5, 20, -big), (4, 0, "p", "c", 0, 10, -3),
               (5, 40, "p", "late", 0, 10, 1), (6, 0, "untraded", "a", -5, 5, 2), (7, 0, "unknown", "a", 0, 9, 4), (8, 19.5, "p", "half", 10, 11, 7),
               (9, 30, "p", "at the end", 0, 90, 7)]
    updates = spark.createDataFrame([(i, _at(t), p, o, "s", low, high, str(d)) for i, t, p, o, low, high, d in updates],
                                    UPDATE.replace("decimal(38,0)", "string")).withColumn("liquidity_delta", F.col("liquidity_delta").cast("decimal(38,0)"))
    events = "event_id long, block_time timestamp, pool_key_hash string, {} int"
    swaps = spark.createDataFrame([(10, _at(0), "p", 3), (11, _at(20), "p", 10), (12, _at(35), "p", 3)], events.format("tick_after"))
    inits = spark.createDataFrame([(13, _at(5), "p", 90), (14, _at(10), "untraded", 0)], events.format("tick"))
    found = _found(incentives.position_liquidity_seconds(updates, swaps, inits, F.lit(_at(30))))
    assert {(k[0], k[1]): v for k, v in found.items()} == {
        ("p", "a"): ("100", 20), ("p", "b"): (str(5 * big), 5), ("p", "c"): ("-60", 0), ("p", "late"): ("0", 0), ("untraded", "a"): ("40", 20),
        ("unknown", "a"): ("0", 0), ("p", "half"): ("70", 10), ("p", "at the end"): ("0", 0)}
    none = incentives.position_liquidity_seconds(updates.limit(0), swaps, inits, F.lit(_at(30)))
    assert none.count() == 0


def test_seconds_below():
    """Spans and questions of one block, against every pair of rows."""
    draw = np.random.default_rng(5)
    age, tick, seconds = draw.integers(0, 90, 300), draw.integers(-9, 9, 300), draw.integers(0, 3, 300)
    expected = [int(seconds[(age < a) & (tick < t)].sum()) for a, t in zip(age, tick)]
    found = incentives.seconds_below(age, tick, seconds)
    assert [int(f) for f, s in zip(found, seconds) if s == 0] == [e for e, s in zip(expected, seconds) if s == 0]


def test_spans_are_filed_a_few_times(spark):
    """A span of a hundred days' history is copied once for each digit of its block, not of its second."""
    spans = spark.range(0, 100 * incentives.DAY, 86_399).withColumnRenamed("id", "age")
    assert incentives._by_digit(spans, 0, 24).count() <= 4 * spans.count()


@pytest.mark.parametrize("parts", [2, 64])
def test_liquidity_seconds_of_the_export(spark, odd_root, monkeypatch, parts):
    monkeypatch.setattr(incentives, "TICK_PARTS", parts)
    rows = {k: list({r["event_id"]: r for r in pq.read_table(f"{odd_root}/db_{k}.parquet").to_pylist()}.values())
            for k in ("position_updates", "swaps", "pool_initializations")}
    now = max(r["block_time"] for r in rows["swaps"]) - dt.timedelta(days=3)
    events = {k: tables.read_export_events(spark, odd_root, k) for k in rows}
    found = _found(incentives.position_liquidity_seconds(events["position_updates"], events["swaps"], events["pool_initializations"], F.lit(now)))
    expected = _expected(*rows.values(), _whole_second(now))
    assert any(seconds for _, seconds in expected.values()) and found == expected


def _daily(volume, flows, prices, pools, last):
    """{(pool, day): (tvl0, tvl1, volume, fees)} from collected hourly rows."""
    series = defaultdict(dict)
    for r in prices:
        if r["token0"] == valuation.NATIVE_TOKEN:
            series[r["token1"]][r["hour"]] = r["price"]

    def value(amount, token, hour):
        if not amount or token == valuation.NATIVE_TOKEN:
            return float(amount)
        known = [h for h in series[token] if h <= hour]
        return float(amount) / series[token][max(known)] if known else None

    def total(values):
        return None if None in values else math.fsum(values)

    found = {}
    for pool, tokens in pools.items():
        mine = [r for r in flows if r["pool_key_hash"] == pool]
        traded = [r for r in volume if r["pool_key_hash"] == pool]
        day = min((r["hour"].date() for r in mine), default=last + dt.timedelta(1))
        while day <= last:
            hour = dt.datetime.combine(day, dt.time(23))
            locked = [value(sum(r["delta"] for r in mine if r["token"] == t and r["hour"] <= hour), t, hour) for t in tokens]
            today = [r for r in traded if r["hour"].date() == day]
            found[pool, day] = (*locked, *(total([value(r[a], r["token"], r["hour"]) for r in today]) for a in ("volume", "fees")))
            day += dt.timedelta(1)
    return found


def test_daily_value_of_the_export(spark, odd_root):
    store = ExportStore(spark, odd_root)
    events = {k: tables.read_export_events(spark, odd_root, k) for k in ("swaps", "position_updates", "position_fees_collected", "fees_accumulated")}
    pools = store.pool_keys()
    volume = rollups.hourly_volume_by_token(events["swaps"], events["fees_accumulated"], pools)
    flows = rollups.hourly_tvl_delta_by_token(*events.values(), pools)
    # Without its early prices, a token has hours in which it cannot be valued.
    prices = rollups.hourly_pair_price(rollups.hourly_price_data(events["swaps"], pools)).where("day(hour) > 9 or month(hour) > 4")
    tip = export_tip_time(store)
    found = {(r["pool_key_hash"], r["day"]): tuple(r)[2:] for r in valuation.pool_daily_value(volume, flows, prices, pools, tip).select(
        "pool_key_hash", "day", "tvl0", "tvl1", "volume", "fees").collect()}
    last = spark.range(1).select(F.to_date(tip)).first()[0]
    expected = _daily(volume.collect(), flows.collect(), prices.collect(), {r["key_hash"]: (r["token0"], r["token1"]) for r in pools.collect()}, last)
    assert found.keys() == expected.keys()
    assert any(None in v for v in expected.values()) and any(v[2] for v in expected.values())
    for key, values in expected.items():
        for got, value in zip(found[key], values):
            assert got == value or math.isclose(got, value, rel_tol=1e-9), (key, found[key], values)
