"""Small hand-worked cases for each operator.  All inputs are made up for the
tests; pools, tokens and hashes are short placeholder strings."""

import datetime as dt
import math
from decimal import Decimal

from poolscope.operators import analytics, chain, rollups, state

Q = 2**64
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
POOL_DDL = "key_hash string, core_address string, pool_id string, token0 string, token1 string, " \
           "fee decimal(20,0), tick_spacing int, extension string"


def pools(spark, fee=2**62, extension="ext"):
    return spark.createDataFrame([("p", "core", "id", "t0", "t1", Decimal(fee), 1, extension)], POOL_DDL)


def swaps(spark, rows):
    """rows: (event_id, block_number, time, delta0, delta1, tick_after, liquidity_after)"""
    return spark.createDataFrame(
        [(e, b, t, "p", Decimal(d0), Decimal(d1), "1", tick, Decimal(liq)) for e, b, t, d0, d1, tick, liq in rows],
        "event_id bigint, block_number bigint, block_time timestamp, pool_key_hash string, delta0 decimal(38,0), "
        "delta1 decimal(38,0), sqrt_ratio_after string, tick_after int, liquidity_after decimal(38,0)")


def updates(spark, rows):
    """rows: (event_id, time, lower, upper, liquidity_delta, delta0, delta1)"""
    return spark.createDataFrame(
        [(e, t, "p", lo, up, Decimal(ld), Decimal(d0), Decimal(d1)) for e, t, lo, up, ld, d0, d1 in rows],
        "event_id bigint, block_time timestamp, pool_key_hash string, lower_bound int, upper_bound int, "
        "liquidity_delta decimal(38,0), delta0 decimal(38,0), delta1 decimal(38,0)")


def empty(spark, ddl):
    return spark.createDataFrame([], ddl)


FEES_DDL = "event_id bigint, block_time timestamp, pool_key_hash string, amount0 decimal(38,0), amount1 decimal(38,0)"
COLLECT_DDL = "event_id bigint, block_time timestamp, pool_key_hash string, delta0 decimal(38,0), delta1 decimal(38,0)"


def test_hourly_volume(spark):
    sw = swaps(spark, [(1, 1, T0, 1001, -500, 0, 1), (2, 1, T0, -300, 700, 0, 1), (3, 1, T0, 0, 9, 0, 1)])
    fa = spark.createDataFrame([(4, T0, "p", Decimal(5), Decimal(0))], FEES_DDL)
    got = {r.token: (int(r.volume), int(r.fees), r.swap_count)
           for r in rollups.hourly_volume_by_token(sw, fa, pools(spark)).collect()}
    assert got == {"t0": (1001, 255, 2), "t1": (700, 175, 1)}


def test_revenue_and_tvl_of_a_withdrawal(spark):
    pu = updates(spark, [(1, T0, -10, 10, -1, -100, 0)])
    rev = {r.token: int(r.revenue) for r in rollups.hourly_revenue_by_token(pu, pools(spark)).collect()}
    assert rev == {"t0": 34}
    tvl = rollups.hourly_tvl_delta_by_token(empty(spark, swaps(spark, []).schema.simpleString()[7:-1]), pu,
                                            empty(spark, COLLECT_DDL), empty(spark, FEES_DDL), pools(spark))
    assert {r.token: int(r.delta) for r in tvl.collect()} == {"t0": -133, "t1": 0}


def test_hourly_price_data_nets_blocks(spark):
    sw = swaps(spark, [(1, 1, T0, 10, -20, 0, 1), (2, 1, T0, 5, -10, 0, 1),
                       (3, 2, T0, 7, -14, 0, 1), (4, 2, T0, -7, 15, 0, 1)])
    r = rollups.hourly_price_data(sw, pools(spark)).collect()
    assert [(x.k_volume, x.total, x.swap_count) for x in r] == [("450", "900", 2)]


def test_pool_state_adds_in_range_updates(spark):
    inits = spark.createDataFrame([(0, "p", "1", 0)], "event_id bigint, pool_key_hash string, sqrt_ratio string, "
                                                       "tick int")
    sw = swaps(spark, [(1, 1, T0, 1, -1, 10, 100)])
    pu = updates(spark, [(2, T0, 10, 20, 7, 0, 0), (3, T0, 0, 10, 9, 0, 0)])
    r = state.pool_states(pools(spark), inits, sw, pu).first()
    assert (int(r.liquidity), r.last_event_id, r.last_liquidity_update_event_id, r.tick) == (107, 3, 3, 10)


def test_tick_tables_filter_differently(spark):
    pu = updates(spark, [(1, T0, 0, 10, 5, 0, 0), (2, T0, 10, 20, 5, 0, 0)])
    p2 = sorted((r.tick, int(r.net_liquidity_delta_diff), int(r.total_liquidity_on_tick))
                for r in state.tick_liquidity(pu).collect())
    c2 = sorted((r.tick, int(r.net_liquidity_delta_diff), int(r.total_liquidity_on_tick))
                for r in state.tick_liquidity_incremental(None, pu).collect())
    assert p2 == [(0, 5, 5), (20, -5, 5)]
    assert c2 == [(0, 5, 5), (10, 0, 10), (20, -5, 5)]
    # deleting what was inserted empties the table
    assert state.tick_liquidity_incremental(state.tick_liquidity_incremental(None, pu), pu.limit(0), pu).count() == 0


def test_twamm_rates_and_deltas(spark):
    t = T0
    m = dt.timedelta(seconds=60)
    ex = spark.createDataFrame([(1, t, "p", Decimal(10), Decimal(0))],
                               "event_id bigint, block_time timestamp, pool_key_hash string, "
                               "token0_sale_rate decimal(38,0), token1_sale_rate decimal(38,0)")
    ou = spark.createDataFrame(
        [(e, "p", Decimal(d), Decimal(0), s, f) for e, d, s, f in
         [(2, 8, t - m, t), (3, 3, t, t + m), (4, 4, t + m, t + 2 * m)]],
        "event_id bigint, pool_key_hash string, sale_rate_delta0 decimal(38,0), sale_rate_delta1 decimal(38,0), "
        "start_time timestamp, end_time timestamp")
    ps = spark.createDataFrame([("p", 0)], "pool_key_hash string, last_event_id bigint")
    st = state.twamm_pool_states(pools(spark), ex, ou, ps)
    r = st.first()
    assert (int(r.token0_sale_rate), r.last_event_id) == (13, 3)
    deltas = sorted((x.time, int(x.net_sale_rate_delta0)) for x in state.twamm_sale_rate_deltas(ou).collect())
    assert [d for _, d in deltas] == [8, -5, 1, -4]
    ahead = sorted(int(x.net_sale_rate_delta0) for x in state.twamm_sale_rate_deltas_ahead(
        state.twamm_sale_rate_deltas(ou), st).collect())
    assert ahead == [-4, 1]


def test_oracle_latest_snapshot(spark):
    snaps = spark.createDataFrame([("ext", "t1", 200), ("ext", "t1", 100), ("other", "t1", 300)],
                                  "emitter string, token string, snapshot_block_timestamp bigint")
    r = state.oracle_pool_states(snaps, pools(spark)).collect()
    assert [(x.pool_key_hash, x.last_snapshot_block_timestamp) for x in r] == [("p", 200)]


def test_last_24h_window_starts_at_now_minus_a_day(spark):
    hv = spark.createDataFrame(
        [("p", dt.datetime(2024, 1, 1, 12), "t0", Decimal(1), Decimal(0), 1),
         ("p", dt.datetime(2024, 1, 1, 13), "t0", Decimal(2), Decimal(0), 1)],
        "pool_key_hash string, hour timestamp, token string, volume decimal(38,0), fees decimal(38,0), "
        "swap_count bigint")
    tvl = spark.createDataFrame([], "pool_key_hash string, hour timestamp, token string, delta decimal(38,0)")
    r = analytics.last_24h_pool_stats(pools(spark), hv, tvl, "2024-01-02 12:30:00").first()
    assert int(r.volume0_24h) == 2 and int(r.tvl0_total) == 0


def test_realized_volatility(spark):
    def prices(vals):
        return spark.createDataFrame([("a", "b", T0 + dt.timedelta(hours=i), float(v), 1) for i, v in enumerate(vals)],
                                     "token0 string, token1 string, hour timestamp, price double, swap_count bigint")
    end = T0 + dt.timedelta(hours=5)
    r = analytics.token_pair_realized_volatility(prices([1, 4, 8]), end).collect()
    assert len(r) == 1
    assert abs(r[0].realized_volatility - math.log(2)) < 1e-12
    assert (r[0].observation_count, r[0].volatility_in_ticks) == (2, 693147)
    assert analytics.token_pair_realized_volatility(prices([1, 4]), end).count() == 0


def test_market_depth(spark):
    ticks = spark.createDataFrame([("p", -100, Decimal(10**9), Decimal(10**9)), ("p", 100, Decimal(-(10**9)),
                                                                                 Decimal(10**9))],
                                  "pool_key_hash string, tick int, net_liquidity_delta_diff decimal(38,0), "
                                  "total_liquidity_on_tick decimal(38,0)")
    curve = analytics.liquidity_curve(ticks)
    med = spark.createDataFrame([("t0", "t1", 0.0, 0)], "token0 string, token1 string, median_tick double, "
                                                           "last_tick int")
    rows = {r.level: r for r in analytics.pool_market_depth(pools(spark, fee=0), med, curve).collect()}
    assert (rows[0].depth0, rows[0].depth1) == (24499.0, 24499.0)
    no_median = med.limit(0)
    rows = analytics.pool_market_depth(pools(spark, fee=0), no_median, curve).collect()
    assert len(rows) == 41 and all((r.depth0, r.depth1) == (99999.0, 99999.0) for r in rows)


def test_median_tick_interpolates_and_rounds_half_even(spark):
    sw = swaps(spark, [(1, 1, T0, 1, -1, 1, 5), (2, 1, T0, 1, -1, 2, 5), (3, 2, T0, 1, -1, 100, 0)])
    r = analytics.pair_median_ticks(sw, pools(spark)).first()
    assert (r.median_tick, r.last_tick) == (1.5, 2)


FEED_DDL = "seq bigint, kind string, block_number bigint, block_hash string, block_time timestamp, " \
           "logs array<struct<address:string,topics:array<string>,data:string,transaction_hash:string," \
           "transaction_index:int,event_index:int>>"


def test_canonical_chain_and_retractions(spark):
    msgs = [(1, "data", 1, "h1"), (2, "data", 2, "h2"), (3, "data", 3, "h3"), (4, "invalidate", 1, None),
            (5, "data", 2, "h2b"), (6, "data", 3, "h3b"), (7, "data", 3, "h3c"), (8, "invalidate", None, None)]
    feed = spark.createDataFrame([(s, k, b, h, T0, []) for s, k, b, h in msgs], FEED_DDL)
    canon = sorted((r.block_number, r.block_hash) for r in chain.canonical_chain(feed).collect())
    assert canon == [(1, "h1"), (2, "h2b"), (3, "h3c")]
    gone = sorted((r.seq, r.removed_by_seq, r.removed_by_kind) for r in chain.reorg_retractions(feed).collect())
    assert gone == [(2, 4, "invalidate"), (3, 4, "invalidate"), (6, 7, "data")]
