"""Event tables are written by the tasks that read them, without copies of rows; rollups are shuffled once."""

import re
from decimal import Decimal

from pyspark.sql import functions as F

from poolscope import schemas
from poolscope.operators import rollups
from poolscope.plans import store_jobs


def _events(spark, first, last):
    rows = spark.range(first, last, 1, 2).withColumnRenamed("id", "event_id")
    return rows.withColumn("block_time", F.lit("2026-06-01 12:00:00").cast("timestamp")).withColumn("emitter", F.lit(None).cast("string"))


def test_tasks_write_their_own_rows(spark, tmp_path):
    store_jobs.write_partitioned(_events(spark, 0, 4000), str(tmp_path))
    files = list((tmp_path / "block_date=2026-06-01").glob("*.parquet"))
    assert len(files) == 2
    for file in files:
        ids = [r[0] for r in spark.read.parquet(str(file)).select("event_id").collect()]
        assert ids == sorted(ids) and len(ids) == 2000


def test_only_whole_copies_are_dropped(spark, tmp_path):
    unknown = _events(spark, 0, 2).withColumn("event_id", F.lit(None).cast("long"))
    other = _events(spark, 5, 6).withColumn("emitter", F.lit("another"))
    rows = _events(spark, 0, 100).union(_events(spark, 90, 110)).union(other).union(unknown)
    store_jobs.write_partitioned(rows, str(tmp_path), copies=True)
    found = spark.read.parquet(str(tmp_path)).select("event_id", "emitter").collect()
    expected = [(n, None) for n in [None, *range(110)]] + [(5, "another")]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


class _Store:
    """Made-up events of two pools and an unknown one, over three days; the second pool has one token on both sides."""

    def __init__(self, spark):
        self.spark = spark

    def pool_keys(self):
        return self.spark.createDataFrame([("0xa", "0x1", "0x2", Decimal(2**60)), ("0xb", "0x2", "0x2", Decimal(0))], "key_hash string, token0 string, token1 string, fee decimal(20,0)")

    def events(self, kind):
        n = F.col("event_id")
        sign = F.when(n % 3 == 0, -1).otherwise(1)
        values = {"block_number": n / 2, "block_time": F.timestamp_seconds(n * 600 + 1_780_000_000), "pool_key_hash": F.element_at(F.array(*map(F.lit, ("0xa", "0xb", "0xc"))), (n % 3 + 1).cast("int")),
                  "delta0": sign * (n + 7), "delta1": -sign * (n + 1) * 5, "liquidity_delta": -sign, "amount0": n % 5, "amount1": n % 2}
        return self.spark.range(432).withColumnRenamed("id", "event_id").select(
            *[values.get(c, F.lit(None) if c != "event_id" else n).cast(schemas.column_type(c)).alias(c) for c in schemas.EVENT_COLUMNS[kind]])


def test_rollups_shuffle_events_once(spark, tmp_path, monkeypatch):
    store, plans, write = _Store(spark), {}, store_jobs._replace_hours

    def replace_hours(spark, path, fresh, since):
        fresh.collect()
        plans[path.rsplit("/", 1)[1]] = fresh._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        write(spark, path, fresh, since)

    monkeypatch.setattr(store_jobs, "_replace_hours", replace_hours)
    store_jobs.refresh_rollups(spark, store, str(tmp_path), None)
    assert {name: re.findall(r" Exchange (\w+)", plan) for name, plan in plans.items()} == dict.fromkeys(store_jobs.ROLLUPS, ["rangepartitioning"])
    swaps, updates, collected, accumulated = map(store.events, ("swaps", "position_updates", "position_fees_collected", "fees_accumulated"))
    expected = {
        "hourly_volume_by_token": rollups.hourly_volume_by_token(swaps, accumulated, store.pool_keys()),
        "hourly_revenue_by_token": rollups.hourly_revenue_by_token(updates, store.pool_keys()),
        "hourly_price_data": rollups.hourly_price_data(swaps, store.pool_keys()),
        "hourly_tvl_delta_by_token": rollups.hourly_tvl_delta_by_token(swaps, updates, collected, accumulated, store.pool_keys()),
    }
    for name, rows in expected.items():
        found = spark.read.parquet(f"{tmp_path}/rollups/{name}").select(*rows.columns)
        assert rows.count() and sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.collect())), name
