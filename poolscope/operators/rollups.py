"""Hourly rollups of pool activity: volume and fees, protocol revenue, price
sums and net token flow (TVL deltas).

Each rollup joins facts to the pool dimension, expands every event into its
per-token contributions and aggregates by ``(pool, hour, token)``.  Spark
combines map-side before the shuffle, so a pool that holds a large share of
all swaps only sends one partial row per hour and token from each task.

Where tasks read events of many hours, as in a store's files, they find little
to combine.  With ``by_hour`` a rollup shuffles one narrow row per event, by
ranges of hours, and adds up in place: its rows then come in those ranges too,
and can be written by date without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.functions import wide
from poolscope.functions.wide import DEC, lit_dec

Q = 2**64


def _hour(col: str = "block_time") -> Column:
    return F.date_trunc("hour", F.col(col))


def _since_filter(df: DataFrame, since) -> DataFrame:
    """Keep events from the hour of ``since`` on (``None`` keeps everything)."""
    if since is None:
        return df
    since_col = since if isinstance(since, Column) else F.lit(since).cast("timestamp")
    return df.filter(F.col("block_time") >= F.date_trunc("hour", since_col))


def _together(rows: DataFrame, by_hour: bool) -> DataFrame:
    """With ``by_hour``, all rows of an hour in one task."""
    return rows.repartitionByRange("hour") if by_hour else rows


def _pools(pool_keys: DataFrame) -> DataFrame:
    return pool_keys.select(
        F.col("key_hash").alias("pool_key_hash"), "token0", "token1", F.col("fee").cast(DEC).alias("fee")
    )


def volume_rows(swaps: DataFrame, fees_accumulated: DataFrame, pool_keys: DataFrame, since=None,
                by_hour: bool = False) -> DataFrame:
    """Per-event contributions to hourly volume: one row per swap (at its input
    token) and one per positive accumulated fee amount."""
    pools = _pools(pool_keys)
    s = _since_filter(swaps, since).select("pool_key_hash", "block_time", "delta0", "delta1").join(
        pools, "pool_key_hash")
    is0 = F.col("delta0") >= lit_dec(0)
    vol = F.when(is0, F.col("delta0")).otherwise(F.col("delta1")).cast(DEC)
    swap_rows = s.select(
        "pool_key_hash",
        _hour().alias("hour"),
        F.when(is0, F.col("token0")).otherwise(F.col("token1")).alias("token"),
        vol.alias("volume"), F.col("fee"), lit_dec(0).cast(DEC).alias("accumulated"),
        F.lit(1).cast("bigint").alias("swap_count"),
    )
    fa = _since_filter(fees_accumulated, since).select("pool_key_hash", "block_time", "amount0", "amount1").join(
        pools, "pool_key_hash")
    fee_rows = fa.select(
        "pool_key_hash",
        _hour().alias("hour"),
        F.inline(F.array(
            F.struct(F.col("token0").alias("token"), F.col("amount0").cast(DEC).alias("amount")),
            F.struct(F.col("token1").alias("token"), F.col("amount1").cast(DEC).alias("amount")),
        )),
    ).filter(F.col("amount") > lit_dec(0)).select(
        "pool_key_hash", "hour", "token", lit_dec(0).cast(DEC).alias("volume"), lit_dec(0).cast(DEC).alias("fee"),
        F.col("amount").alias("accumulated"), F.lit(0).cast("bigint").alias("swap_count"),
    )
    # Ranges of hours are found from a sample, for which all that comes before is computed once more.
    fees = wide.floor_mul_fee_div_q(F.col("volume"), F.col("fee")) + F.col("accumulated")
    return _together(swap_rows.unionByName(fee_rows), by_hour).select(
        "pool_key_hash", "hour", "token", "volume", fees.cast(DEC).alias("fees"), "swap_count")


def hourly_volume_by_token(swaps: DataFrame, fees_accumulated: DataFrame, pool_keys: DataFrame,
                           since=None, by_hour: bool = False) -> DataFrame:
    """Input volume, fees and swap count by pool, hour and token.

    A swap's input token is token0 when ``delta0 >= 0`` (so ``delta0 = 0``
    counts as token0 with volume 0), else token1.  Its fee is
    ``floor(delta * fee / 2^64)``, exact and floored per swap.  Positive
    accumulated fee amounts add to that token's fees with no volume or count.
    """
    return (
        volume_rows(swaps, fees_accumulated, pool_keys, since, by_hour)
        .groupBy("pool_key_hash", "hour", "token")
        .agg(F.sum("volume").cast(DEC).alias("volume"), F.sum("fees").cast(DEC).alias("fees"),
             F.sum("swap_count").alias("swap_count"))
    )


def hourly_revenue_by_token(position_updates: DataFrame, pool_keys: DataFrame, since=None,
                            by_hour: bool = False) -> DataFrame:
    """Protocol fee implied by withdrawals: for each side with ``delta < 0`` in
    a pool with a fee, ``ceil(-delta * 2^64 / (2^64 - fee)) + delta``, exact."""
    pools = _pools(pool_keys).filter(F.col("fee") != lit_dec(0))
    pu = _since_filter(position_updates, since).select("pool_key_hash", "block_time", "delta0", "delta1").join(
        pools, "pool_key_hash")
    sides = pu.select(
        "pool_key_hash", _hour().alias("hour"), "fee",
        F.inline(F.array(
            F.struct(F.col("token0").alias("token"), F.col("delta0").cast(DEC).alias("delta")),
            F.struct(F.col("token1").alias("token"), F.col("delta1").cast(DEC).alias("delta")),
        )),
    ).filter(F.col("delta") < lit_dec(0))
    revenue = (wide.ceil_mul_q_div(wide.neg(F.col("delta")), lit_dec(Q) - F.col("fee")) + F.col("delta")).cast(DEC)
    return (
        _together(sides.select("pool_key_hash", "hour", "token", revenue.alias("revenue")), by_hour)
        .groupBy("pool_key_hash", "hour", "token")
        .agg(F.sum("revenue").cast(DEC).alias("revenue"))
    )


def block_pair_flows(swaps: DataFrame, pool_keys: DataFrame, since=None, by_hour: bool = False) -> DataFrame:
    """Swap flows netted by block and token pair across all pools of the pair."""
    pools = _pools(pool_keys).select("pool_key_hash", "token0", "token1")
    s = _since_filter(swaps, since).select("pool_key_hash", "block_number", "block_time", "delta0", "delta1").join(
        pools, "pool_key_hash")
    # Without ``by_hour``, sums per block are taken on each task before the shuffle,
    # so a busy pair sends one row per task and block rather than all its swaps.
    s = s.select("token0", "token1", _hour().alias("hour"), "block_number", "delta0", "delta1")
    return _together(s, by_hour).groupBy("token0", "token1", "hour", "block_number").agg(
        F.sum("delta0").cast(DEC).alias("d0"), F.sum("delta1").cast(DEC).alias("d1"),
        F.count(F.lit(1)).alias("n"),
    )


def hourly_price_data(swaps: DataFrame, pool_keys: DataFrame, since=None, by_hour: bool = False) -> DataFrame:
    """Per pair and hour: ``k_volume = sum |D0 * D1|`` and ``total = sum D1^2``
    over blocks whose netted flows ``D0, D1`` are both non-zero, as exact digits.

    The products exceed 38 digits, so each is split into base-10^13
    coefficients that are summed as decimals and carried once at the end.
    """
    flows = block_pair_flows(swaps, pool_keys, since, by_hour).filter(
        (F.col("d0") != lit_dec(0)) & (F.col("d1") != lit_dec(0)))
    kc = wide.product_coefficients(F.col("d0"), F.col("d1"))
    tc = wide.product_coefficients(F.col("d1"), F.col("d1"))
    aggs = [F.sum(c).cast(DEC).alias(f"k{i}") for i, c in enumerate(kc)]
    aggs += [F.sum(c).cast(DEC).alias(f"t{i}") for i, c in enumerate(tc)]
    aggs.append(F.sum("n").alias("swap_count"))
    sums = flows.groupBy("token0", "token1", "hour").agg(*aggs)
    return sums.select(
        "token0", "token1", "hour",
        wide.coefficients_to_digits([F.col(f"k{i}") for i in range(5)]).alias("k_volume"),
        wide.coefficients_to_digits([F.col(f"t{i}") for i in range(5)]).alias("total"),
        "swap_count",
    )


def hourly_pair_price(hourly_price: DataFrame) -> DataFrame:
    """Price of token0 in raw units of token1: ``total / k_volume``."""
    return hourly_price.filter(F.col("k_volume") != F.lit("0")).select(
        "token0", "token1", "hour",
        (F.col("total").cast("double") / F.col("k_volume").cast("double")).alias("price"),
        "swap_count",
    )


def hourly_tvl_delta_by_token(swaps: DataFrame, position_updates: DataFrame, fees_collected: DataFrame,
                              fees_accumulated: DataFrame, pool_keys: DataFrame, since=None,
                              by_hour: bool = False) -> DataFrame:
    """Net token flow into each pool by hour and token.

    Swaps add their deltas; withdrawals (``liquidity_delta < 0``) add
    ``ceil(delta * 2^64 / (2^64 - fee))`` per side and deposits their deltas;
    fee collections subtract what was paid out; accumulated fees add their
    amounts.  Every event touches both tokens, so zero sums still get a row.
    """
    pools = _pools(pool_keys)

    def flows(df: DataFrame, a0: Column, a1: Column) -> DataFrame:
        return df.select("pool_key_hash", _hour().alias("hour"), "token0", "token1",
                         a0.cast(DEC).alias("flow0"), a1.cast(DEC).alias("flow1"))

    sw = _since_filter(swaps, since).select("pool_key_hash", "block_time", "delta0", "delta1").join(
        pools, "pool_key_hash")
    pu = _since_filter(position_updates, since).select(
        "pool_key_hash", "block_time", "liquidity_delta", "delta0", "delta1").join(pools, "pool_key_hash")
    pc = _since_filter(fees_collected, since).select("pool_key_hash", "block_time", "delta0", "delta1").join(
        pools, "pool_key_hash")
    fa = _since_filter(fees_accumulated, since).select("pool_key_hash", "block_time", "amount0", "amount1").join(
        pools, "pool_key_hash")

    d = lit_dec(Q) - F.col("fee")
    withdrawal = F.col("liquidity_delta") < lit_dec(0)

    def pu_side(c: str) -> Column:
        return F.when(withdrawal, wide.ceil_signed_mul_q_div(F.col(c), d)).otherwise(F.col(c))

    rows = (
        flows(sw, F.col("delta0"), F.col("delta1"))
        .unionByName(flows(pu, pu_side("delta0"), pu_side("delta1")))
        .unionByName(flows(pc, wide.neg(F.col("delta0")), wide.neg(F.col("delta1"))))
        .unionByName(flows(fa, F.col("amount0"), F.col("amount1")))
    )
    sides = _together(rows, by_hour).select(
        "pool_key_hash", "hour",
        F.inline(F.array(
            F.struct(F.col("token0").alias("token"), F.col("flow0").alias("delta")),
            F.struct(F.col("token1").alias("token"), F.col("flow1").alias("delta")),
        )),
    )
    return sides.groupBy("pool_key_hash", "hour", "token").agg(F.sum("delta").cast(DEC).alias("delta"))


# Reference SQL (DuckDB, tables registered as views under their names) for the
# hourly volume.  The per-swap fee floor(v * fee / 2^64) is exact: |v| is split
# at 2^64 and 2^32 so every partial product fits a HUGEINT.
HOURLY_VOLUME_BY_TOKEN_SQL = """
WITH sw AS (SELECT DISTINCT ON (event_id) * FROM db_swaps),
fa AS (SELECT DISTINCT ON (event_id) * FROM db_fees_accumulated),
s AS (
    SELECT s.pool_key_hash, date_trunc('hour', s.block_time) AS hour,
           CASE WHEN s.delta0 >= 0 THEN k.token0 ELSE k.token1 END AS token,
           CAST(CASE WHEN s.delta0 >= 0 THEN s.delta0 ELSE s.delta1 END AS HUGEINT) AS v,
           CAST(k.fee AS HUGEINT) AS fee
    FROM sw s JOIN db_pool_keys k ON k.key_hash = s.pool_key_hash
),
parts AS (
    SELECT *, abs(v) // CAST(18446744073709551616 AS HUGEINT) AS q,
           (abs(v) % CAST(18446744073709551616 AS HUGEINT)) // 4294967296 AS r1,
           (abs(v) % CAST(18446744073709551616 AS HUGEINT)) % 4294967296 AS r0
    FROM s
),
fl AS (
    SELECT *, q * fee + (r1 * fee + (r0 * fee) // 4294967296) // 4294967296 AS floor_mag,
           ((((r1 * fee) % 4294967296) * 4294967296 + r0 * fee) % CAST(18446744073709551616 AS HUGEINT)) AS rem
    FROM parts
),
rows AS (
    SELECT pool_key_hash, hour, token, v AS volume,
           CASE WHEN v >= 0 THEN floor_mag WHEN rem = 0 THEN -floor_mag ELSE -floor_mag - 1 END AS fees,
           1 AS swap_count
    FROM fl
    UNION ALL
    SELECT f.pool_key_hash, date_trunc('hour', f.block_time), k.token0, 0, CAST(f.amount0 AS HUGEINT), 0
    FROM fa f JOIN db_pool_keys k ON k.key_hash = f.pool_key_hash WHERE f.amount0 > 0
    UNION ALL
    SELECT f.pool_key_hash, date_trunc('hour', f.block_time), k.token1, 0, CAST(f.amount1 AS HUGEINT), 0
    FROM fa f JOIN db_pool_keys k ON k.key_hash = f.pool_key_hash WHERE f.amount1 > 0
)
SELECT pool_key_hash, hour, token, CAST(SUM(volume) AS DECIMAL(38,0)) AS volume,
       CAST(SUM(fees) AS DECIMAL(38,0)) AS fees, CAST(SUM(swap_count) AS BIGINT) AS swap_count
FROM rows GROUP BY pool_key_hash, hour, token
"""

# ceil(a * 2^64 / d) for 0 <= a and 0 < d <= 2^64, and the matching floor,
# split so that every product fits a HUGEINT.
_Q_HUGE = "CAST(18446744073709551616 AS HUGEINT)"


def _ceil_q_div_sql(a: str, d: str) -> str:
    n1 = f"(({a}) % ({d})) * 4294967296"
    n2 = f"(({n1}) % ({d})) * 4294967296"
    floor = f"(({a}) // ({d})) * {_Q_HUGE} + (({n1}) // ({d})) * 4294967296 + ({n2}) // ({d})"
    return f"({floor} + CASE WHEN ({n2}) % ({d}) > 0 THEN 1 ELSE 0 END)", f"({floor})"


_REV_CEIL, _ = _ceil_q_div_sql("-CAST(delta AS HUGEINT)", f"{_Q_HUGE} - fee")
_TVL_POS_CEIL, _ = _ceil_q_div_sql("CAST(delta AS HUGEINT)", f"{_Q_HUGE} - fee")
_, _TVL_NEG_FLOOR = _ceil_q_div_sql("-CAST(delta AS HUGEINT)", f"{_Q_HUGE} - fee")

HOURLY_REVENUE_BY_TOKEN_SQL = f"""
WITH pu AS (SELECT DISTINCT ON (event_id) * FROM db_position_updates),
sides AS (
    SELECT p.pool_key_hash, date_trunc('hour', p.block_time) AS hour, k.token0 AS token, p.delta0 AS delta,
           CAST(k.fee AS HUGEINT) AS fee
    FROM pu p JOIN db_pool_keys k ON k.key_hash = p.pool_key_hash
    UNION ALL
    SELECT p.pool_key_hash, date_trunc('hour', p.block_time), k.token1, p.delta1, CAST(k.fee AS HUGEINT)
    FROM pu p JOIN db_pool_keys k ON k.key_hash = p.pool_key_hash
)
SELECT pool_key_hash, hour, token, CAST(SUM({_REV_CEIL} + CAST(delta AS HUGEINT)) AS DECIMAL(38,0)) AS revenue
FROM sides WHERE fee <> 0 AND delta < 0
GROUP BY pool_key_hash, hour, token
"""

TVL_FLOW_CTES_SQL = f"""
sw AS (SELECT DISTINCT ON (event_id) * FROM db_swaps),
pu AS (SELECT DISTINCT ON (event_id) * FROM db_position_updates),
pc AS (SELECT DISTINCT ON (event_id) * FROM db_position_fees_collected),
fa AS (SELECT DISTINCT ON (event_id) * FROM db_fees_accumulated),
flows AS (
    SELECT pool_key_hash, block_time, 0 AS src, delta0 AS a0, delta1 AS a1, 0 AS liquidity_delta FROM sw
    UNION ALL SELECT pool_key_hash, block_time, 1, delta0, delta1, liquidity_delta FROM pu
    UNION ALL SELECT pool_key_hash, block_time, 2, -delta0, -delta1, 0 FROM pc
    UNION ALL SELECT pool_key_hash, block_time, 3, amount0, amount1, 0 FROM fa
),
sides AS (
    SELECT f.pool_key_hash, date_trunc('hour', f.block_time) AS hour, k.token0 AS token, f.src, f.a0 AS delta,
           f.liquidity_delta, CAST(k.fee AS HUGEINT) AS fee
    FROM flows f JOIN db_pool_keys k ON k.key_hash = f.pool_key_hash
    UNION ALL
    SELECT f.pool_key_hash, date_trunc('hour', f.block_time), k.token1, f.src, f.a1, f.liquidity_delta,
           CAST(k.fee AS HUGEINT)
    FROM flows f JOIN db_pool_keys k ON k.key_hash = f.pool_key_hash
),
tvl AS (
    SELECT pool_key_hash, hour, token, CAST(SUM(
        CASE WHEN src = 1 AND liquidity_delta < 0 AND delta >= 0 THEN {_TVL_POS_CEIL}
             WHEN src = 1 AND liquidity_delta < 0 THEN -{_TVL_NEG_FLOOR}
             ELSE CAST(delta AS HUGEINT) END) AS DECIMAL(38,0)) AS delta
    FROM sides GROUP BY pool_key_hash, hour, token
)"""

HOURLY_TVL_DELTA_BY_TOKEN_SQL = "WITH" + TVL_FLOW_CTES_SQL + """
SELECT pool_key_hash, hour, token, delta FROM tvl
"""
