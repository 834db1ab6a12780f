"""Median ticks after every message, against plain Python over the same swaps."""

import os
import statistics
import tempfile
from datetime import timedelta

import pyarrow.parquet as pq
from made_up_feeds import late_pools
from pyspark.sql import functions as F

from poolscope.operators import decode
from poolscope.plans import feed_jobs, stream_jobs
from poolscope.sources import tables


def _expected(spark, root, feed_path):
    ctx = feed_jobs.FeedContext(spark, root, feed=spark.read.parquet(feed_path), kinds=("swaps",))
    pools = {r["key_hash"]: ((r["token0"], r["token1"]), -1) for r in tables.read_export_pool_keys(spark, root).collect()}
    inits = decode.pool_initializations_from(decode.decode_kind(ctx.routed_all, "pool_initializations"))
    for key, seq in inits.where("NOT _short").groupBy("pool_key_hash").agg(F.min("seq")).collect():
        pair = next((r["token0"], r["token1"]) for r in ctx.pool_keys.where(F.col("key_hash") == key).collect())
        pools.setdefault(key, (pair, seq))
    columns = ("event_id", "block_time", "pool_key_hash", "tick_after")
    exported = tables.read_export_events(spark, root, "swaps").where("liquidity_after != 0").select(*columns).collect()
    by_message = {}
    for r in decode.events_of(ctx.decoded("swaps", ctx.routed_all), "swaps", extra=("seq",)).where("liquidity_after != 0").select("seq", *columns).collect():
        by_message.setdefault(r["seq"], []).append(r[1:])
    messages, standing, found = ctx.feed.select("seq", "kind", "block_number").orderBy("seq").collect(), [], {}
    for seq, kind, block in messages:
        if block is None:
            continue
        cut = block if kind == "data" else block + 1
        standing = [m for m in standing if m[0] < cut]
        if kind != "data":
            continue
        standing.append((block, by_message.get(seq, [])))
        pairs = {}
        for event_id, at, pool, tick in [*exported, *(s for _, swaps in standing for s in swaps)]:
            if pools[pool][1] <= seq:
                pairs.setdefault(pools[pool][0], []).append((event_id, at, tick))
        for pair, swaps in pairs.items():
            last = max(swaps)[1]
            ticks = [t for _, at, t in swaps if last is not None and at is not None and at >= last - timedelta(hours=1)]
            if ticks:
                found[(*pair, seq)] = (statistics.median(ticks), round(statistics.median(ticks)))
    return found


def test_medians_after_each_message(spark, odd_root):
    feed = late_pools(odd_root)
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="medians-")
    glob, size = f"{landing}/*.parquet", feed.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(feed.slice(i * size, size), os.path.join(landing, f"part-{i}.parquet"))
        if i:  # after two files the stream stops once, and resumes with the third
            stream_jobs.stream_pair_median_ticks(spark, odd_root, out, glob, files_per_trigger=1)
    rows = stream_jobs.stream_pair_median_ticks(spark, odd_root, out, glob).collect()
    found = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    assert found == _expected(spark, odd_root, glob)
    at_once = stream_jobs.stream_pair_median_ticks(spark, odd_root, landing=glob).collect()
    assert sorted(map(tuple, at_once)) == sorted(map(tuple, rows))
