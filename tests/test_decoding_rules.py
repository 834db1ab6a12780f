"""Rules for malformed and odd feed rows. Payloads here are made up or deliberately corrupted."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from poolscope.operators import chain, decode
from poolscope.plans import export_jobs, feed_jobs, store_jobs
from poolscope.sources import tables


def test_short_payload_raises(spark):
    spec = [("extension", "address")]
    good, short = "0x" + "0" * 24 + "ab" * 20, "0x" + "0" * 24 + "ab" * 10
    logs = spark.createDataFrame([(good,), (short,)], "data string")
    assert decode.decode_abi_logs(spark.createDataFrame([(good,)], "data string"), spec).first()["extension"] == "0x" + "ab" * 20
    with pytest.raises(PySparkException, match="too short"):
        decode.decode_abi_logs(logs, spec).collect()
    assert [r["_short"] for r in decode.flag_abi_logs(logs, spec).collect()] == [False, True]


def test_oversized_order_time_is_out_of_range(spark):
    word = lambda n: f"{n:064x}"
    times = [1_750_000_000, 2**63, 2**64 + 5, 2**200]
    rows = [("0xaa", "0xbb", "0xee", 1, 5, word(t), word(1_750_003_600), False, True) for t in times]
    orders = spark.createDataFrame(rows, "sell_token string, buy_token string, emitter string, fee long, quantity long, start string, end string, "
                                         "_short boolean, _range_ok boolean").withColumn("quantity", F.col("quantity").cast("decimal(38,0)"))
    found = decode.orient_orders(orders).select("start", "start_time", "_range_ok").collect()
    assert {r["start"]: (r["start_time"] is not None, r["_range_ok"]) for r in found} == {
        word(t): (t == times[0], t == times[0]) for t in times}


def test_every_data_message_is_kept_or_retracted(spark, odd_root):
    feed = tables.read_feed(spark, odd_root)
    both = chain.canonical_chain(feed).select("seq").union(chain.reorg_retractions(feed).select("seq"))
    data = feed.filter("kind = 'data'").select("seq")
    assert both.count() == data.count() == both.distinct().count() and both.exceptAll(data).isEmpty()


def test_one_kind_writes_no_routed_copy(spark, small_root, monkeypatch):
    written = []
    original = feed_jobs.materialize
    monkeypatch.setattr(feed_jobs, "materialize", lambda df, **kw: written.append(df.columns) or original(df, **kw))
    assert feed_jobs.swaps(spark, small_root).count() > 0
    assert all("topics" not in columns for columns in written)


def test_latest_swaps_are_hash_aggregated(spark, small_root):
    df = export_jobs.pool_states(spark, small_root)
    df.collect()
    assert "SortAggregate" not in df._jdf.queryExecution().executedPlan().toString()


def test_rows_without_block_date_follow_the_cursor(spark, tmp_path):
    path = str(tmp_path / "events")
    rows = [(1, 10, "2026-06-01"), (2, 20, "2026-06-01"), (3, 11, None), (4, 21, None), (5, 30, "2026-06-02")]
    (spark.createDataFrame(rows, "event_id long, block_number long, day string")
     .select("event_id", "block_number", F.to_date("day").alias("block_date")).write.partitionBy("block_date").parquet(path))
    for _ in range(2):
        store_jobs._truncate_after(spark, path, "event_id long, block_number long", 15)
        assert sorted(r["event_id"] for r in spark.read.parquet(path).collect()) == [1, 3]


def test_replaced_hours_leave_earlier_ones(spark, tmp_path):
    path = str(tmp_path / "rollup")

    def hours(*rows):
        return spark.createDataFrame(rows, "at string, volume long").select(F.col("at").cast("timestamp").alias("hour"), "volume")

    def stored():
        return sorted((str(r["hour"])[5:13], r["volume"]) for r in spark.read.parquet(path).collect())

    store_jobs._replace_hours(spark, path, hours(("2026-06-01 05:00:00", 1), ("2026-06-02 05:00:00", 2), ("2026-06-02 09:00:00", 3), ("2026-06-03 01:00:00", 4)), None)
    first_day = sorted((tmp_path / "rollup" / "date=2026-06-01").glob("*.parquet"))
    since = F.lit("2026-06-02 09:00:00").cast("timestamp")
    store_jobs._replace_hours(spark, path, hours(("2026-06-02 09:00:00", 30), ("2026-06-03 02:00:00", 40)), since)
    assert stored() == [("06-01 05", 1), ("06-02 05", 2), ("06-02 09", 30), ("06-03 02", 40)]
    assert sorted((tmp_path / "rollup" / "date=2026-06-01").glob("*.parquet")) == first_day
    store_jobs._replace_hours(spark, path, hours(("2026-06-02 10:00:00", 50)), since)
    assert stored() == [("06-01 05", 1), ("06-02 05", 2), ("06-02 10", 50)]
