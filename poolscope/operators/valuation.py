"""Values of pools in one currency, the chain's native token, so that pools of different tokens can be compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.wide import DEC, lit_dec

NATIVE_TOKEN = "0x" + "0" * 40


def native_values(hourly_pair_price: DataFrame, last_hour: Column) -> DataFrame:
    """What a raw unit of each token is worth in raw native units, for every hour from its first price to ``last_hour``.

    An hour without trades keeps the latest earlier price.
    """
    until = F.lead("hour").over(Window.partitionBy("token").orderBy("hour")) - F.expr("INTERVAL 1 HOUR")
    prices = hourly_pair_price.where((F.col("token0") == NATIVE_TOKEN) & (F.col("hour") <= last_hour)).select(
        F.col("token1").alias("token"), "hour", (1 / F.col("price")).alias("unit"))
    return prices.withColumn("until", F.coalesce(until, last_hour)).select(
        "token", F.explode(F.sequence("hour", "until", F.expr("INTERVAL 1 HOUR"))).alias("hour"), "unit")


def _valued(rows: DataFrame, token: str, hour: str, units: DataFrame, **amounts: str) -> DataFrame:
    """Add the native value of each amount: null if an amount other than zero has no price."""
    unit = F.when(F.col(token) == NATIVE_TOKEN, 1.0).otherwise(F.col("unit"))
    priced = rows.join(units.select(F.col("token").alias(token), F.col("hour").alias(hour), "unit"), [token, hour], "left")
    return priced.withColumns({name: F.when(F.col(a) == lit_dec(0), 0.0).otherwise(F.col(a).cast("double") * unit)
                               for name, a in amounts.items()}).drop("unit")


def pool_daily_value(hourly_volume: DataFrame, hourly_tvl_delta: DataFrame, hourly_pair_price: DataFrame, pool_keys: DataFrame,
                     now: Column) -> DataFrame:
    """Locked value by token, volume and fees of each pool and day, from its first flow to the day of ``now``.

    Locked amounts are valued at the price of the day's last hour, volume and fees
    at that of their own hour.  Days without events have a row too.
    """
    last_day, late = F.to_date(now), F.expr("INTERVAL 23 HOURS")
    units = native_values(hourly_pair_price, last_day.cast("timestamp") + late)
    tokens = pool_keys.select(F.col("key_hash").alias("pool_key_hash"), "token0", "token1")
    flows = hourly_tvl_delta.groupBy("pool_key_hash", F.to_date("hour").alias("day"), "token").agg(F.sum("delta").cast(DEC).alias("delta")).join(
        tokens, "pool_key_hash").groupBy("pool_key_hash", "token0", "token1", "day").agg(
        *(F.sum(F.when(F.col("token") == F.col(t), F.col("delta"))).cast(DEC).alias(f"delta{i}") for i, t in enumerate(("token0", "token1"))))
    # A day's sums hold until the day before the pool's next day with flows.
    order = Window.partitionBy("pool_key_hash").orderBy("day")
    held = flows.where(F.col("day") <= last_day).withColumns({
        "until": F.coalesce(F.date_sub(F.lead("day").over(order), 1), last_day),
        **{f"locked{i}": F.coalesce(F.sum(f"delta{i}").over(order), lit_dec(0)).cast(DEC) for i in (0, 1)}})
    locked = held.select("pool_key_hash", "token0", "token1", "locked0", "locked1", F.explode(F.sequence("day", "until")).alias("day"))
    values = locked.withColumn("hour", F.col("day").cast("timestamp") + late)
    for side in (0, 1):
        values = _valued(values, f"token{side}", "hour", units, **{f"tvl{side}": f"locked{side}"})
    traded = _valued(hourly_volume, "token", "hour", units, volume_value="volume", fees_value="fees").groupBy(
        "pool_key_hash", F.to_date("hour").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), *(F.struct(F.count(f"{a}_value").alias("n"), F.sum(f"{a}_value").alias("sum")).alias(a) for a in ("volume", "fees")))
    return values.join(traded, ["pool_key_hash", "day"], "left").select(
        "pool_key_hash", "day", "tvl0", "tvl1",
        *(F.when(F.col("n").isNull(), 0.0).when(F.col(f"{a}.n") == F.col("n"), F.col(f"{a}.sum")).alias(a) for a in ("volume", "fees")))
