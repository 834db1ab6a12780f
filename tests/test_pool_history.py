"""Pool states after every message, against the batch job over the feed up to that message."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from poolscope.plans import feed_jobs, stream_jobs
from poolscope.sources import tables


def _states_at(spark, root, seq):
    """Pool states over the export and the feed's messages up to ``seq``."""
    store = feed_jobs.CombinedStore(spark, root)
    feed = tables.read_feed(spark, root).where(F.col("seq") <= seq)
    store.ctx = feed_jobs.FeedContext(spark, root, feed=feed, kinds=feed_jobs.STATE_KINDS)
    return {r["pool_key_hash"]: tuple(r)[1:] for r in store.pool_states().collect()}


def test_states_after_each_message(spark, odd_root):
    feed = pq.read_table(f"{odd_root}/chain_feed.parquet").sort_by("seq")
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="history-")
    glob, size = f"{landing}/*.parquet", feed.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(feed.slice(i * size, size), os.path.join(landing, f"part-{i}.parquet"))
        if i:  # after two files the stream stops once, and resumes with the third
            stream_jobs.stream_pool_states(spark, odd_root, out, glob, files_per_trigger=1)
    found = stream_jobs.stream_pool_states(spark, odd_root, out, glob).collect()
    at_once = stream_jobs.stream_pool_states(spark, odd_root).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, at_once))

    states = {}
    for r in found:
        assert r["pool_key_hash"] not in states.setdefault(r["batch"], {})
        states[r["batch"]][r["pool_key_hash"]] = (r["sqrt_ratio"], r["tick"], r["liquidity"], r["last_event_id"], r["last_liquidity_update_event_id"])
    messages = [r for r in feed.select(["seq", "kind", "block_number"]).to_pylist()]
    assert set(states) == {m["seq"] for m in messages if m["kind"] == "data" and m["block_number"] is not None}
    replaced = [r["removed_by_seq"] for r in feed_jobs.reorg_retractions(spark, odd_root).where("removed_by_kind = 'data'").orderBy("seq").collect()]
    for seq in {min(states), replaced[0], replaced[-1], max(states)}:
        assert states[seq] == _states_at(spark, odd_root, seq), seq
