"""Rolling a written store back to a block undoes exactly the later blocks."""

import os
import tempfile

from pyspark.sql import functions as F

from poolscope.plans import feed_jobs, store_jobs


def test_rollback_undoes_later_blocks_and_is_idempotent(spark, small_root):
    cursor = feed_jobs.ROLLBACK_CURSOR
    out = tempfile.mkdtemp(prefix="rollback-")
    ticks = sorted(map(tuple, store_jobs.rollback_to_block(spark, small_root, out=out).collect()))
    assert ticks == sorted(map(tuple, feed_jobs.rollback_tick_table(spark, small_root).collect()))
    for table in ("swaps", "position_updates", "event_keys"):
        top = spark.read.parquet(f"{out}/{table}").agg(F.max("block_number")).first()[0]
        assert top is None or top <= cursor
    assert spark.read.parquet(f"{out}/blocks").filter(F.col("number") > cursor).count() == 0
    assert spark.read.parquet(f"{out}/cursor").first()[0] == cursor
    keys_before = spark.read.parquet(f"{out}/pool_keys").count()
    store_jobs.rollback_store(spark, out, cursor)
    assert sorted(map(tuple, spark.read.parquet(f"{out}/ticks").collect())) == ticks
    assert spark.read.parquet(f"{out}/pool_keys").count() == keys_before


def _table(spark, path, blocks):
    rows = spark.createDataFrame([(n, n, f"2026-06-{day:02} 12:00:00") for n, day in blocks], "event_id long, block_number long, block_time string")
    store_jobs.write_partitioned(rows.withColumn("block_time", F.col("block_time").cast("timestamp")), path, copies=True)


def _files(path):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name)) for folder, _, names in os.walk(path) for name in names}


def test_copies_are_dropped_when_written(spark, tmp_path):
    _table(spark, str(tmp_path), [(1, 1), (2, 1), (2, 1), (3, 2), (1, 1)])
    assert sorted(r[0] for r in spark.read.parquet(str(tmp_path)).select("event_id").collect()) == [1, 2, 3]


def test_rollback_leaves_earlier_dates_alone(spark, tmp_path):
    path = str(tmp_path)
    _table(spark, path, [(1, 1), (2, 2), (3, 2), (4, 3)])
    before = _files(f"{path}/block_date=2026-06-01")
    store_jobs._truncate_after(spark, path, "event_id long, block_number long, block_time timestamp", 2)
    assert sorted(r[0] for r in spark.read.parquet(path).select("event_id").collect()) == [1, 2]
    assert before and _files(f"{path}/block_date=2026-06-01") == before
