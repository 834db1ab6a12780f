"""Market analytics: trailing 24-hour pool statistics, realized volatility,
median ticks, the liquidity curve and market depth.

Windows only ever run over data that was aggregated first (hourly prices,
distinct ticks), partitioned by pair or pool, so no window sees raw facts or
a single global partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.wide import DEC, lit_dec

LN_TICK = math.log(1.000001)
# Depth levels: fraction 0.00005 * 1.21^i for i = 0..40; amounts use base 1.0000005.
DEPTH_LEVELS = 41
DEPTH_START = 0.00005
DEPTH_STEP = 1.21
DEPTH_BASE = 1.0000005


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def last_24h_pool_stats(pool_keys: DataFrame, hourly_volume: DataFrame, hourly_tvl: DataFrame, now) -> DataFrame:
    """Volume, fees and TVL change over hours ``>= now - 24h`` (no upper bound),
    and all-time TVL, per pool; missing data gives 0."""
    start = _ts(now) - F.expr("INTERVAL 24 HOURS")
    pools = pool_keys.select(F.col("key_hash").alias("pool_key_hash"), "token0", "token1")
    in_window = F.col("hour") >= start

    def pick(token: str, value: str, cond: Column | None = None) -> Column:
        c = F.col("token") == F.col(token)
        if cond is not None:
            c = c & cond
        return F.sum(F.when(c, F.col(value))).cast(DEC)

    vol = hourly_volume.filter(in_window).join(pools, "pool_key_hash").groupBy("pool_key_hash").agg(
        pick("token0", "volume").alias("volume0_24h"), pick("token1", "volume").alias("volume1_24h"),
        pick("token0", "fees").alias("fees0_24h"), pick("token1", "fees").alias("fees1_24h"))
    tvl = hourly_tvl.join(pools, "pool_key_hash").groupBy("pool_key_hash").agg(
        pick("token0", "delta").alias("tvl0_total"), pick("token1", "delta").alias("tvl1_total"),
        pick("token0", "delta", in_window).alias("tvl0_delta_24h"),
        pick("token1", "delta", in_window).alias("tvl1_delta_24h"))
    out = pools.select("pool_key_hash").join(vol, "pool_key_hash", "left").join(tvl, "pool_key_hash", "left")
    cols = ["volume0_24h", "volume1_24h", "fees0_24h", "fees1_24h", "tvl0_total", "tvl1_total",
            "tvl0_delta_24h", "tvl1_delta_24h"]
    return out.select("pool_key_hash", *[F.coalesce(F.col(c), lit_dec(0)).cast(DEC).alias(c) for c in cols])


def token_pair_realized_volatility(hourly_pair_price: DataFrame, end) -> DataFrame:
    """Seven-day realized volatility of each pair from hourly log prices.

    Hours in ``[end - 7 days, end]``; each pair's first row is dropped before
    differencing, so ``n`` prices give ``n - 2`` returns and a count of
    ``n - 1``.  Volatility is ``sqrt(sum(change^2))`` and, in ticks,
    ``floor(volatility / ln(1.000001))``.
    """
    end_col = _ts(end)
    prices = hourly_pair_price.filter(
        (F.col("hour") >= end_col - F.expr("INTERVAL 7 DAYS")) & (F.col("hour") <= end_col)
    ).select("token0", "token1", "hour", F.ln("price").alias("lp"))
    w = Window.partitionBy("token0", "token1").orderBy("hour")
    kept = prices.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") > 1)
    changes = kept.withColumn("change", F.col("lp") - F.lag("lp").over(w))
    agg = changes.groupBy("token0", "token1").agg(
        F.sqrt(F.sum(F.col("change") * F.col("change"))).alias("realized_volatility"),
        F.count(F.lit(1)).alias("observation_count"),
    ).filter(F.col("realized_volatility").isNotNull())
    return agg.select(
        "token0", "token1", "realized_volatility", "observation_count",
        F.floor(F.col("realized_volatility") / F.lit(LN_TICK)).cast("bigint").alias("volatility_in_ticks"),
    )


def pair_median_ticks(swaps: DataFrame, pool_keys: DataFrame) -> DataFrame:
    """Interpolated median ``tick_after`` of each pair's swaps (with non-zero
    liquidity) within one hour of the pair's last such swap.

    The exact median is found from per-tick counts and a running count per
    pair, so a pair with very many swaps never has to be gathered into one
    task; only its distinct ticks are ordered.
    """
    pools = pool_keys.select(F.col("key_hash").alias("pool_key_hash"), "token0", "token1")
    s = swaps.filter(F.col("liquidity_after") != lit_dec(0)).select(
        "pool_key_hash", "event_id", "block_time", "tick_after").join(pools, "pool_key_hash")
    last = s.groupBy("token0", "token1").agg(F.max(F.struct("event_id", "block_time")).alias("_l")).select(
        "token0", "token1", F.col("_l.block_time").alias("T"))
    recent = s.join(last, ["token0", "token1"]).filter(
        F.col("block_time") >= F.col("T") - F.expr("INTERVAL 1 HOUR"))
    counts = recent.groupBy("token0", "token1", F.col("tick_after").alias("tick")).agg(F.count(F.lit(1)).alias("c"))
    return medians_of_counts(counts, "token0", "token1")


def medians_of_counts(counts: DataFrame, *group: str) -> DataFrame:
    """Interpolated median tick of each group, from rows of ``tick`` and its count ``c``."""
    w = Window.partitionBy(*group).orderBy("tick").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wall = Window.partitionBy(*group)
    ranked = counts.select(
        *group, "tick",
        (F.sum("c").over(w) - F.col("c")).alias("before"), F.sum("c").over(w).alias("upto"),
        F.sum("c").over(wall).alias("n"),
    )
    lo_pos = F.floor((F.col("n") - 1) / 2)
    hi_pos = F.floor(F.col("n") / 2)
    med = ranked.groupBy(*group).agg(
        F.max(F.when((F.col("before") <= lo_pos) & (lo_pos < F.col("upto")), F.col("tick"))).alias("lo"),
        F.max(F.when((F.col("before") <= hi_pos) & (hi_pos < F.col("upto")), F.col("tick"))).alias("hi"),
    )
    median = ((F.col("lo").cast("double") + F.col("hi").cast("double")) / 2.0)
    return med.select(*group, median.alias("median_tick"),
                      F.bround(median, 0).cast("int").alias("last_tick"))


def liquidity_curve(ticks: DataFrame) -> DataFrame:
    """Active liquidity over each segment ``[tick_start, tick_end)`` between
    consecutive initialized ticks of a pool: the running sum of net changes."""
    w = Window.partitionBy("pool_key_hash").orderBy("tick")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ticks.select(
        "pool_key_hash", F.col("tick").alias("tick_start"), F.lead("tick").over(w).alias("tick_end"),
        F.sum("net_liquidity_delta_diff").over(run).cast(DEC).alias("liquidity"),
    ).filter(F.col("liquidity") != lit_dec(0))


def _floor_double(x: Column) -> Column:
    """Floor that stays a double: ``floor`` on a double returns a bigint and
    saturates above 2^63, while depth amounts in raw token units exceed it."""
    frac = x % F.lit(1.0)
    return F.when(frac < 0, x - frac - F.lit(1.0)).otherwise(x - frac)


def pool_market_depth(pool_keys: DataFrame, median_ticks: DataFrame, curve: DataFrame) -> DataFrame:
    """Token amounts available within 41 price distances of the pair's median tick.

    For level ``p``: ``d = floor(ln(1 + p) / ln(1.000001))`` and the fee gap
    ``f = ceil(ln(1 + fee / 2^64) / ln(1.000001))``; levels with ``f >= d``
    are skipped.  Each segment is intersected with ``[t - d, t - f)`` (token1
    below the price) and ``[t + f, t + d)`` (token0 above); a null median
    leaves both ranges unbounded.  Sums are floored after summing.
    """
    k = math.log1p(DEPTH_BASE - 1.0)
    levels = pool_keys.select(
        F.col("key_hash").alias("pool_key_hash"), "token0", "token1",
        F.col("fee").cast("double").alias("fee"),
        F.explode(F.sequence(F.lit(0), F.lit(DEPTH_LEVELS - 1))).alias("level"),
    ).withColumn("depth_percent", F.lit(DEPTH_START) * F.pow(F.lit(DEPTH_STEP), F.col("level")))
    levels = levels.select(
        "pool_key_hash", "token0", "token1", "level", "depth_percent",
        F.floor(F.log1p("depth_percent") / F.lit(LN_TICK)).cast("bigint").alias("d"),
        F.ceil(F.log1p(F.col("fee") / F.lit(2.0**64)) / F.lit(LN_TICK)).cast("bigint").alias("f"),
    ).filter(F.col("f") < F.col("d"))
    pool_t = pool_keys.select(F.col("key_hash").alias("pool_key_hash"), "token0", "token1").join(
        median_ticks.select("token0", "token1", F.col("last_tick").cast("bigint").alias("t")),
        ["token0", "token1"], "left").select("pool_key_hash", "t")
    # Segments beyond the widest level can never overlap a range; drop them
    # before multiplying each segment by the 41 levels.
    reach = math.floor(math.log1p(DEPTH_START * DEPTH_STEP ** (DEPTH_LEVELS - 1)) / LN_TICK) + 1
    seg = curve.select("pool_key_hash", F.col("tick_start").cast("bigint").alias("ts"),
                       F.col("tick_end").cast("bigint").alias("te"), F.col("liquidity").cast("double").alias("L")
                       ).join(pool_t, "pool_key_hash", "left")
    seg = seg.filter(F.col("t").isNull() | ((F.col("te").isNull() | (F.col("te") > F.col("t") - F.lit(reach)))
                                            & (F.col("ts") < F.col("t") + F.lit(reach))))
    j = levels.drop("token0", "token1").join(seg, "pool_key_hash")
    t, d, f = F.col("t"), F.col("d"), F.col("f")
    b_lo, b_hi = F.greatest(F.col("ts"), t - d), F.least(F.col("te"), t - f)
    a_lo, a_hi = F.greatest(F.col("ts"), t + f), F.least(F.col("te"), t + d)
    below_ok = b_lo < b_hi
    above_ok = a_lo < a_hi
    kk = F.lit(k)
    # L * (b^hi - b^lo) and L * (b^-lo - b^-hi), written to avoid cancellation
    below_amt = F.col("L") * F.exp(b_lo * kk) * F.expm1((b_hi - b_lo) * kk)
    above_amt = F.col("L") * F.exp(-a_hi * kk) * F.expm1((a_hi - a_lo) * kk)
    contrib = j.select(
        "pool_key_hash", "level", "depth_percent",
        F.when(below_ok, below_amt).alias("b"), F.when(above_ok, above_amt).alias("a"),
        (F.coalesce(below_ok, F.lit(False)) | F.coalesce(above_ok, F.lit(False))).alias("any_overlap"),
    ).filter(F.col("any_overlap"))
    return contrib.groupBy("pool_key_hash", "level", "depth_percent").agg(
        _floor_double(F.coalesce(F.sum("a"), F.lit(0.0))).alias("depth0"),
        _floor_double(F.coalesce(F.sum("b"), F.lit(0.0))).alias("depth1"),
    ).select("pool_key_hash", F.col("level").cast("int").alias("level"), "depth_percent", "depth0", "depth1")


def hourly_twap(snapshots: DataFrame) -> DataFrame:
    """Time-weighted average tick of each oracle (emitter) and token by hour.

    Between snapshots the cumulative tick runs in a straight line, so an hour
    needs no snapshot of its own, only one before and one after it.  Snapshots
    are reduced to the first and last of each hour before any window, so a busy
    token costs its number of hours.
    """
    time = F.col("snapshot_block_timestamp")
    single = snapshots.groupBy(F.col("emitter").alias("oracle"), "token", time.alias("at")).agg(
        F.max(F.struct("event_id", "snapshot_tick_cumulative")).alias("last")).select("oracle", "token", "at", F.col("last.snapshot_tick_cumulative").alias("tick_sum"))
    point = F.struct("at", "tick_sum")
    hours = single.groupBy("oracle", "token", (F.col("at") - F.pmod("at", F.lit(3600))).alias("hour")).agg(
        F.min(point).alias("first"), F.max(point).alias("last"), F.count("*").alias("snapshots"))
    in_order = Window.partitionBy("oracle", "token").orderBy("hour")
    # The cumulative tick at each hour's start since the previous snapshot, on the
    # line from it to the next one, as a whole part and a rest.
    opening = F.when(F.col("first.at") == F.col("hour"), F.col("hour"))
    lines = hours.select("*", F.coalesce(F.lag("last").over(in_order), F.col("first")).alias("before"),
                         F.coalesce(F.lag("hour").over(in_order) + 3600, opening).alias("open"))
    lines = lines.where("open is not null").withColumn("start", F.explode(F.sequence("open", "hour", F.lit(3600).cast("bigint"))))
    steps = (F.col("first.tick_sum") - F.col("before.tick_sum")).cast("double") / F.greatest(F.col("first.at") - F.col("before.at"), F.lit(1))
    placed = lines.select("oracle", "token", "start", F.col("before.tick_sum").alias("whole"), (steps * (F.col("start") - F.col("before.at"))).alias("rest"),
                          F.when(F.col("start") == F.col("hour"), F.col("snapshots")).otherwise(0).alias("snapshots"))
    following = Window.partitionBy("oracle", "token").orderBy("start")
    change = (F.lead("whole").over(following) - F.col("whole")) + (F.lead("rest").over(following) - F.col("rest"))
    return placed.withColumn("twap_tick", change / 3600).where(F.col("twap_tick").isNotNull()).select(
        "oracle", "token", F.timestamp_seconds("start").alias("hour"), "twap_tick", F.col("snapshots").cast("bigint").alias("snapshots"))


# Reference SQL (DuckDB, tables registered as views under their names) for the
# export-side analytics whose results SQL states exactly.
LIQUIDITY_CURVE_SQL = """
WITH pu AS (SELECT DISTINCT ON (event_id) * FROM db_position_updates),
changes AS (
    SELECT pool_key_hash, lower_bound AS tick, liquidity_delta AS net, liquidity_delta AS total FROM pu
    UNION ALL
    SELECT pool_key_hash, upper_bound AS tick, -liquidity_delta AS net, liquidity_delta AS total FROM pu
),
ticks AS (
    SELECT pool_key_hash, tick, SUM(net) AS net FROM changes GROUP BY pool_key_hash, tick HAVING SUM(total) <> 0
),
curve AS (
    SELECT pool_key_hash, tick AS tick_start,
           LEAD(tick) OVER (PARTITION BY pool_key_hash ORDER BY tick) AS tick_end,
           SUM(net) OVER (PARTITION BY pool_key_hash ORDER BY tick
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS liquidity
    FROM ticks
)
SELECT pool_key_hash, tick_start, tick_end, CAST(liquidity AS DECIMAL(38,0)) AS liquidity
FROM curve WHERE liquidity <> 0
"""

PAIR_MEDIAN_TICKS_SQL = """
WITH sw AS (
    SELECT DISTINCT ON (s.event_id) s.event_id, s.block_time, s.tick_after, k.token0, k.token1
    FROM db_swaps s JOIN db_pool_keys k ON k.key_hash = s.pool_key_hash
    WHERE s.liquidity_after <> 0
),
last AS (SELECT token0, token1, arg_max(block_time, event_id) AS t FROM sw GROUP BY token0, token1),
med AS (
    SELECT sw.token0, sw.token1, quantile_cont(sw.tick_after, 0.5) AS median_tick
    FROM sw JOIN last ON sw.token0 = last.token0 AND sw.token1 = last.token1
    WHERE sw.block_time >= last.t - INTERVAL 1 HOUR
    GROUP BY sw.token0, sw.token1
)
SELECT token0, token1, CAST(median_tick AS DOUBLE) AS median_tick,
       CAST(round_even(median_tick, 0) AS INTEGER) AS last_tick
FROM med
"""


def last_24h_pool_stats_sql(now: str) -> str:
    """Reference SQL for :func:`last_24h_pool_stats` with a fixed ``now``."""
    from poolscope.operators.rollups import TVL_FLOW_CTES_SQL, HOURLY_VOLUME_BY_TOKEN_SQL

    start = f"TIMESTAMPTZ '{now}+00' - INTERVAL 24 HOUR"
    return "WITH vol AS (" + HOURLY_VOLUME_BY_TOKEN_SQL + ")," + TVL_FLOW_CTES_SQL + f""",
v AS (
    SELECT v.pool_key_hash,
           SUM(CASE WHEN v.token = k.token0 THEN v.volume END) AS volume0_24h,
           SUM(CASE WHEN v.token = k.token1 THEN v.volume END) AS volume1_24h,
           SUM(CASE WHEN v.token = k.token0 THEN v.fees END) AS fees0_24h,
           SUM(CASE WHEN v.token = k.token1 THEN v.fees END) AS fees1_24h
    FROM vol v JOIN db_pool_keys k ON k.key_hash = v.pool_key_hash
    WHERE v.hour >= {start} GROUP BY v.pool_key_hash
),
t AS (
    SELECT t.pool_key_hash,
           SUM(CASE WHEN t.token = k.token0 THEN t.delta END) AS tvl0_total,
           SUM(CASE WHEN t.token = k.token1 THEN t.delta END) AS tvl1_total,
           SUM(CASE WHEN t.token = k.token0 AND t.hour >= {start} THEN t.delta END) AS tvl0_delta_24h,
           SUM(CASE WHEN t.token = k.token1 AND t.hour >= {start} THEN t.delta END) AS tvl1_delta_24h
    FROM tvl t JOIN db_pool_keys k ON k.key_hash = t.pool_key_hash GROUP BY t.pool_key_hash
)
SELECT k.key_hash AS pool_key_hash,
       CAST(COALESCE(v.volume0_24h, 0) AS DECIMAL(38,0)) AS volume0_24h,
       CAST(COALESCE(v.volume1_24h, 0) AS DECIMAL(38,0)) AS volume1_24h,
       CAST(COALESCE(v.fees0_24h, 0) AS DECIMAL(38,0)) AS fees0_24h,
       CAST(COALESCE(v.fees1_24h, 0) AS DECIMAL(38,0)) AS fees1_24h,
       CAST(COALESCE(t.tvl0_total, 0) AS DECIMAL(38,0)) AS tvl0_total,
       CAST(COALESCE(t.tvl1_total, 0) AS DECIMAL(38,0)) AS tvl1_total,
       CAST(COALESCE(t.tvl0_delta_24h, 0) AS DECIMAL(38,0)) AS tvl0_delta_24h,
       CAST(COALESCE(t.tvl1_delta_24h, 0) AS DECIMAL(38,0)) AS tvl1_delta_24h
FROM db_pool_keys k LEFT JOIN v ON v.pool_key_hash = k.key_hash LEFT JOIN t ON t.pool_key_hash = k.key_hash
"""
