"""Ledgers of the two things users own: liquidity positions and TWAMM orders.

Both kinds of events of a position or an order are put into one table of
amounts and added up once, so one that has only the other kind keeps its row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.functions import wide
from poolscope.functions.wide import DEC, lit_dec

POSITION = ("pool_key_hash", "owner", "salt", "lower_bound", "upper_bound")
ORDER = ("pool_key_hash", "owner", "salt", "start_time", "end_time")
# Logarithm of the square root price's step from tick to tick.
TICK_STEP = math.log1p(5e-7)


def _summed(parts: list[DataFrame], key: tuple[str, ...], amounts: list[str]) -> DataFrame:
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy(*key).agg(*(F.coalesce(F.sum(a), lit_dec(0)).cast(DEC).alias(a) for a in amounts))


def position_portfolio(position_updates: DataFrame, fees_collected: DataFrame, ticks: DataFrame) -> DataFrame:
    """Liquidity, token amounts, net payments and collected fees of each position, closed ones too.

    ``ticks`` has each pool's current tick.  The amounts are what the
    liquidity is worth at that tick; without one they are null.
    """
    updates = position_updates.select(F.col("locker").alias("owner"), *(c for c in POSITION if c != "owner"), F.col("liquidity_delta").alias("liquidity"),
                                      F.col("delta0").alias("paid0"), F.col("delta1").alias("paid1"))
    fees = fees_collected.select(*POSITION, F.col("delta0").alias("fees0"), F.col("delta1").alias("fees1"))
    sums = _summed([updates, fees], POSITION, ["liquidity", "paid0", "paid1", "fees0", "fees1"])
    tick, lower, upper = F.col("tick"), F.col("lower_bound"), F.col("upper_bound")
    # Inside the range both tokens count; outside, the range's near end.  Nulls must stay null, which least and greatest would skip.
    at = F.when(tick.isNotNull(), F.least(F.greatest(tick, lower), upper))

    def power_difference(high: Column, low: Column) -> Column:
        """b^high - b^low without cancellation."""
        return F.exp(low * TICK_STEP) * F.expm1((high - low) * TICK_STEP)

    liquidity = F.col("liquidity").cast("double")
    return sums.join(ticks.select("pool_key_hash", "tick"), "pool_key_hash", "left").select(
        *POSITION, "liquidity", ((lower <= tick) & (tick < upper)).alias("in_range"),
        (liquidity * power_difference(-at, -upper)).alias("amount0"), (liquidity * power_difference(at, lower)).alias("amount1"),
        "paid0", "paid1", "fees0", "fees1")


def order_ledger(order_updates: DataFrame, withdrawals: DataFrame, now: Column) -> DataFrame:
    """Sale rate, quantity sold up to ``now`` and withdrawn proceeds of each order.

    A change of the rate sells from its block or the order's start, whichever
    is later, until the order's end.  Sold quantities are exact integers in rate
    times seconds, which can exceed 38 digits, so they are digit strings.
    """
    begin, end = F.greatest("block_time", "start_time"), F.least(now, F.col("end_time"))
    seconds = F.greatest(F.floor((F.unix_micros(end) - F.unix_micros(begin)) / F.lit(1_000_000)), F.lit(0)).cast(DEC)
    limbs = []
    for side in (0, 1):
        rate = F.col(f"sale_rate_delta{side}").cast(DEC)
        sign = F.when(rate < lit_dec(0), lit_dec(-1)).otherwise(lit_dec(1)).cast(DEC)
        limbs += [(limb * sign * F.col("seconds")).cast(DEC).alias(f"sold{side}_{i}") for i, limb in enumerate(wide.split13(wide.absd(rate)))]
    updates = order_updates.withColumn("seconds", seconds).select(
        *ORDER, F.col("sale_rate_delta0").alias("sale_rate0"), F.col("sale_rate_delta1").alias("sale_rate1"), *limbs)
    taken = withdrawals.select(*ORDER, F.col("amount0").alias("withdrawn0"), F.col("amount1").alias("withdrawn1"))
    names = [f"sold{side}_{i}" for side in (0, 1) for i in range(3)]
    sums = _summed([updates, taken], ORDER, ["sale_rate0", "sale_rate1", *names, "withdrawn0", "withdrawn1"])
    sold = [wide.signed_coefficients_to_digits([F.col(n) for n in names if n.startswith(f"sold{side}")]).alias(f"sold{side}") for side in (0, 1)]
    return sums.select(*ORDER, "sale_rate0", "sale_rate1", *sold, "withdrawn0", "withdrawn1")
