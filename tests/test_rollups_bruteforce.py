"""Rollups over the export tables against Python integer arithmetic."""

import collections
import datetime as dt

import pyarrow.parquet as pq

from poolscope.plans import export_jobs

Q = 2**64


def _rows(root, name, cols):
    t = pq.read_table(f"{root}/{name}.parquet", columns=cols).to_pylist()
    seen, out = set(), []
    for r in t:
        if "event_id" in r:
            if r["event_id"] in seen:
                continue
            seen.add(r["event_id"])
        out.append(r)
    return out


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)


def _pools(root):
    return {r["key_hash"]: r for r in _rows(root, "db_pool_keys", ["key_hash", "token0", "token1", "fee"])}


def test_hourly_volume(spark, odd_root):
    pools = _pools(odd_root)
    exp = collections.defaultdict(lambda: [0, 0, 0])
    for r in _rows(odd_root, "db_swaps", ["event_id", "pool_key_hash", "block_time", "delta0", "delta1"]):
        p = pools.get(r["pool_key_hash"])
        if p is None:
            continue
        d0, d1, fee = int(r["delta0"]), int(r["delta1"]), int(p["fee"])
        tok, v = (p["token0"], d0) if d0 >= 0 else (p["token1"], d1)
        e = exp[(r["pool_key_hash"], _hour(r["block_time"]), tok)]
        e[0] += v
        e[1] += (v * fee) // Q
        e[2] += 1
    for r in _rows(odd_root, "db_fees_accumulated", ["event_id", "pool_key_hash", "block_time", "amount0",
                                                     "amount1"]):
        p = pools.get(r["pool_key_hash"])
        if p is None:
            continue
        for tok, a in ((p["token0"], int(r["amount0"])), (p["token1"], int(r["amount1"]))):
            if a > 0:
                exp[(r["pool_key_hash"], _hour(r["block_time"]), tok)][1] += a
    got = {(r.pool_key_hash, r.hour, r.token): [int(r.volume), int(r.fees), r.swap_count]
           for r in export_jobs.hourly_volume_by_token(spark, odd_root).collect()}
    assert got == dict(exp)


def test_revenue_tvl_and_price(spark, odd_root):
    pools = _pools(odd_root)
    pu = _rows(odd_root, "db_position_updates", ["event_id", "pool_key_hash", "block_time", "liquidity_delta",
                                                 "delta0", "delta1"])
    rev = collections.defaultdict(int)
    tvl = collections.defaultdict(int)

    def ceil_div(a, b):
        return -((-a) // b)

    for r in pu:
        p = pools.get(r["pool_key_hash"])
        if p is None:
            continue
        fee, h = int(p["fee"]), _hour(r["block_time"])
        for tok, d in ((p["token0"], int(r["delta0"])), (p["token1"], int(r["delta1"]))):
            if fee and d < 0:
                rev[(r["pool_key_hash"], h, tok)] += ceil_div(-d * Q, Q - fee) + d
            tvl[(r["pool_key_hash"], h, tok)] += ceil_div(d * Q, Q - fee) if int(r["liquidity_delta"]) < 0 else d
    for name, sign in (("db_swaps", 1), ("db_position_fees_collected", -1)):
        for r in _rows(odd_root, name, ["event_id", "pool_key_hash", "block_time", "delta0", "delta1"]):
            p = pools.get(r["pool_key_hash"])
            if p is None:
                continue
            h = _hour(r["block_time"])
            tvl[(r["pool_key_hash"], h, p["token0"])] += sign * int(r["delta0"])
            tvl[(r["pool_key_hash"], h, p["token1"])] += sign * int(r["delta1"])
    for r in _rows(odd_root, "db_fees_accumulated", ["event_id", "pool_key_hash", "block_time", "amount0",
                                                     "amount1"]):
        p = pools.get(r["pool_key_hash"])
        if p is None:
            continue
        h = _hour(r["block_time"])
        tvl[(r["pool_key_hash"], h, p["token0"])] += int(r["amount0"])
        tvl[(r["pool_key_hash"], h, p["token1"])] += int(r["amount1"])
    got = {(r.pool_key_hash, r.hour, r.token): int(r.revenue)
           for r in export_jobs.hourly_revenue_by_token(spark, odd_root).collect()}
    assert got == dict(rev)
    got = {(r.pool_key_hash, r.hour, r.token): int(r.delta)
           for r in export_jobs.hourly_tvl_delta_by_token(spark, odd_root).collect()}
    assert got == dict(tvl)

    blocks = collections.defaultdict(lambda: [0, 0, 0, None])
    for r in _rows(odd_root, "db_swaps", ["event_id", "pool_key_hash", "block_number", "block_time", "delta0",
                                          "delta1"]):
        p = pools.get(r["pool_key_hash"])
        if p is None:
            continue
        g = blocks[(p["token0"], p["token1"], r["block_number"])]
        g[0] += int(r["delta0"])
        g[1] += int(r["delta1"])
        g[2] += 1
        g[3] = _hour(r["block_time"])
    price = collections.defaultdict(lambda: [0, 0, 0])
    for (t0, t1, _), (d0, d1, n, h) in blocks.items():
        if d0 and d1:
            e = price[(t0, t1, h)]
            e[0] += abs(d0 * d1)
            e[1] += d1 * d1
            e[2] += n
    got = {(r.token0, r.token1, r.hour): [int(r.k_volume), int(r.total), r.swap_count]
           for r in export_jobs.hourly_price_data(spark, odd_root).collect()}
    assert got == dict(price)


def test_tick_liquidity_nets_sum_to_zero(spark, odd_root):
    ticks = export_jobs.export_tick_table(spark, odd_root).collect()
    per_pool = collections.defaultdict(int)
    for r in ticks:
        per_pool[r.pool_key_hash] += int(r.net_liquidity_delta_diff)
    assert all(v == 0 for v in per_pool.values())


def test_pair_price_and_volatility(spark, odd_root):
    import math

    sums = export_jobs.hourly_price_data(spark, odd_root).collect()
    end = export_jobs.export_tip_time(export_jobs.ExportStore(spark, odd_root))
    end_value = spark.range(1).select(end.alias("e")).first().e
    prices = collections.defaultdict(list)
    for r in sums:
        if int(r.k_volume) != 0:
            prices[(r.token0, r.token1)].append((r.hour, int(r.total) / int(r.k_volume)))
    got_prices = {(r.token0, r.token1, r.hour): r.price for r in export_jobs.hourly_pair_price(spark, odd_root).collect()}
    for (t0, t1), rows in prices.items():
        for h, p in rows:
            assert abs(got_prices[(t0, t1, h)] - p) <= 1e-12 * abs(p)
    expected = {}
    for pair, rows in prices.items():
        window = sorted((h, p) for h, p in rows if end_value - dt.timedelta(days=7) <= h <= end_value)[1:]
        changes = [math.log(b[1]) - math.log(a[1]) for a, b in zip(window, window[1:])]
        if changes:
            vol = math.sqrt(sum(c * c for c in changes))
            expected[pair] = (vol, len(window))
    got = {(r.token0, r.token1): r for r in export_jobs.token_pair_realized_volatility(spark, odd_root).collect()}
    assert set(got) == set(expected)
    for pair, (vol, count) in expected.items():
        r = got[pair]
        assert abs(r.realized_volatility - vol) <= 1e-9 * max(vol, 1e-300)
        assert r.observation_count == count
        assert abs(r.volatility_in_ticks - math.floor(vol / math.log(1.000001))) <= 1


def test_market_depth(spark, odd_root):
    import math

    pools = {r["key_hash"]: r for r in _rows(odd_root, "db_pool_keys", ["key_hash", "token0", "token1", "fee"])}
    medians = {(r.token0, r.token1): r.last_tick for r in export_jobs.pair_median_ticks(spark, odd_root).collect()}
    curve = collections.defaultdict(list)
    for r in export_jobs.liquidity_curve(spark, odd_root).collect():
        curve[r.pool_key_hash].append((r.tick_start, r.tick_end, float(r.liquidity)))
    b = 1.0000005
    expected = {}
    for key, p in pools.items():
        t = medians.get((p["token0"], p["token1"]))
        f = math.ceil(math.log(1 + int(p["fee"]) / 2**64) / math.log(1.000001))
        for level in range(41):
            d = math.floor(math.log(1 + 0.00005 * 1.21**level) / math.log(1.000001))
            if f >= d:
                continue
            below = above = 0.0
            hit = False
            for ts, te, liq in curve.get(key, []):
                lo = ts if t is None else max(ts, t - d)
                hi = te if t is None else (t - f if te is None else min(te, t - f))
                if hi is not None and lo < hi:
                    below += liq * (b**hi - b**lo)
                    hit = True
                lo = ts if t is None else max(ts, t + f)
                hi = te if t is None else (t + d if te is None else min(te, t + d))
                if hi is not None and lo < hi:
                    above += liq * (b**-lo - b**-hi)
                    hit = True
            if hit:
                expected[(key, level)] = (math.floor(above), math.floor(below))
    got = {(r.pool_key_hash, r.level): (r.depth0, r.depth1)
           for r in export_jobs.pool_market_depth(spark, odd_root).collect()}
    assert set(got) == set(expected)
    for k, (a, bl) in expected.items():
        ga, gb = got[k]
        assert abs(ga - a) <= 1e-9 * max(abs(a), 1) + 1 and abs(gb - bl) <= 1e-9 * max(abs(bl), 1) + 1
