"""Streaming the feed in several files, with a stop and restart, gives the
batch result."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from poolscope import schemas
from poolscope.operators import rollups
from poolscope.plans import feed_jobs, store_jobs, stream_jobs
from poolscope.streaming.feed_stream import FeedStreamProcessor, current_ticks


def _land(table, landing, parts):
    n = table.num_rows
    bounds = [round(i * n / 3) for i in range(4)]
    for i in parts:
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(landing, f"part-{i:03d}.parquet"))


def test_stream_with_restart_equals_batch(spark, small_root):
    feed = pq.read_table(f"{small_root}/chain_feed.parquet").sort_by("seq")
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-")
    glob = f"{landing}/*.parquet"
    _land(feed, landing, [0, 1])
    stream_jobs.stream_tick_liquidity(spark, small_root, out=out, landing=glob, files_per_trigger=1)
    _land(feed, landing, [2])
    ticks = stream_jobs.stream_tick_liquidity(spark, small_root, out=out, landing=glob, files_per_trigger=1)
    expected = feed_jobs.tick_liquidity_incremental(spark, small_root)
    assert sorted(map(tuple, ticks.collect())) == sorted(map(tuple, expected.collect()))

    out2 = tempfile.mkdtemp(prefix="stream-")
    vol = stream_jobs.stream_hourly_volume(spark, small_root, out=out2, landing=glob, files_per_trigger=1)
    ctx = feed_jobs.FeedContext(spark, small_root)
    batch = rollups.hourly_volume_by_token(ctx.events("swaps"), ctx.events("fees_accumulated"), ctx.pool_keys)
    assert sorted(map(tuple, vol.collect())) == sorted(map(tuple, batch.collect()))


def test_canonical_and_retracted_cover_every_data_message(spark, small_root):
    canon = feed_jobs.canonical_chain(spark, small_root).select("seq")
    gone = feed_jobs.reorg_retractions(spark, small_root).select("seq")
    data = spark.read.parquet(f"{small_root}/chain_feed.parquet").filter("kind = 'data'").select("seq")
    both = canon.unionByName(gone)
    assert both.count() == data.count() == both.distinct().count()
    assert canon.join(gone, "seq").count() == 0
    blocks = feed_jobs.canonical_chain(spark, small_root)
    assert blocks.count() == blocks.select("block_number").distinct().count()


def test_replayed_batch_changes_nothing(spark, small_root):
    feed = pq.read_table(f"{small_root}/chain_feed.parquet").sort_by("seq")
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-")
    _land(feed, landing, [0, 1, 2])
    glob = f"{landing}/*.parquet"
    before = stream_jobs.stream_tick_liquidity(spark, small_root, out=out, landing=glob, files_per_trigger=1)
    before = sorted(map(tuple, before.collect()))
    proc = FeedStreamProcessor(spark, small_root, f"{out}/log", fold_volume=False)
    last = proc.store.last_batch()
    proc.process(spark.read.parquet(os.path.join(landing, "part-002.parquet")), last)
    assert sorted(map(tuple, current_ticks(proc.store).collect())) == before


def test_forked_feed_decodes_like_its_canonical_feed(spark, small_root):
    full = feed_jobs.FeedContext(spark, small_root)
    canon_seqs = feed_jobs.canonical_chain(spark, small_root).select("seq")
    only_canonical = full.feed.join(canon_seqs, "seq", "left_semi")
    clean = feed_jobs.FeedContext(spark, small_root, feed=only_canonical)
    for kind in ("swaps", "position_updates", "twamm_order_updates", "oracle_snapshots", "position_transfers"):
        a = sorted(map(tuple, full.events(kind).collect()))
        b = sorted(map(tuple, clean.events(kind).collect()))
        assert a == b, kind


def _cut_at_reorg(spark, root):
    """The feed in two landed files, the second starting with the message that first cuts a block away."""
    feed = pq.read_table(f"{root}/chain_feed.parquet").sort_by("seq")
    gone = feed_jobs.reorg_retractions(spark, root).orderBy("seq").first()
    cut = feed.column("seq").to_pylist().index(gone.removed_by_seq)
    landing = tempfile.mkdtemp(prefix="landing-")
    pq.write_table(feed.slice(0, cut), os.path.join(landing, "part-000.parquet"))
    pq.write_table(feed.slice(cut), os.path.join(landing, "part-001.parquet"))
    return f"{landing}/*.parquet"


def _assert_same_tables(spark, streamed, batch, folders):
    for folder in folders:
        a, b = (spark.read.parquet(f"{out}/{folder}") for out in (streamed, batch))
        assert sorted(map(repr, a.select(*sorted(b.columns)).collect())) == sorted(map(repr, b.select(*sorted(b.columns)).collect())), folder


def test_streamed_store_equals_ingested_store(spark, small_root):
    out, ingested = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="ingest-")
    counts = stream_jobs.stream_ingest_feed(spark, small_root, out=out, landing=_cut_at_reorg(spark, small_root), files_per_trigger=1)
    assert spark.read.parquet(f"{out}/log/retracted").filter("batch = 1").count() >= 1
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, store_jobs.ingest_feed(spark, small_root, out=ingested).collect()))
    filled = [r["kind"] for r in counts.collect() if r["events"]]
    _assert_same_tables(spark, out, ingested, [*filled, "event_keys", "decode_rejects", "blocks", "pool_keys"])
    store = feed_jobs.CombinedStore(spark, small_root)
    tip = spark.read.parquet(f"{out}/blocks").agg(F.max("number")).first()[0]
    for name, df in store_jobs.state_snapshots(store.pool_keys(), store.events).items():
        got = spark.read.parquet(f"{out}/snapshots/{name}")
        assert sorted(map(tuple, got.collect())) == sorted((*r, tip) for r in df.collect()), name
    log = stream_jobs.StreamStore(spark, small_root, f"{out}/log")
    assert sorted(map(tuple, current_ticks(log).collect())) == sorted(map(tuple, feed_jobs.tick_liquidity_incremental(spark, small_root).collect()))


class Stopped(Exception):
    pass


def test_refreshed_stream_survives_a_stop_and_equals_batch_refresh(spark, small_root, monkeypatch):
    landing = _cut_at_reorg(spark, small_root)
    streamed, batch = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="store-")
    write, calls = store_jobs.write_table, []

    def stop_at_depth(df, path):
        if path.endswith("snapshots/pool_market_depth") and len(calls) < 2:
            calls.append(path)
            if len(calls) == 2:
                raise Stopped
        write(df, path)

    # The second batch stops between two snapshots, after all event tables and rollups.
    monkeypatch.setattr(store_jobs, "write_table", stop_at_depth)
    # All states follow from the written store; the export is not put together with the log again.
    monkeypatch.delattr(stream_jobs, "_ViewStore")
    with pytest.raises(Exception):
        stream_jobs.stream_refresh_tables(spark, small_root, out=streamed, landing=landing, files_per_trigger=1)
    assert len(calls) == 2
    got = stream_jobs.stream_refresh_tables(spark, small_root, out=streamed, landing=landing, files_per_trigger=1)
    expected = store_jobs.refresh_tables(spark, small_root, out=batch)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    kinds = [r["relation"] for r in store_jobs.open_store(spark, batch).collect() if r["relation"] in schemas.EVENT_KINDS and r["row_count"]]
    names = [n for n in os.listdir(f"{batch}/snapshots") if not n.startswith(".")]
    _assert_same_tables(spark, streamed, batch, [*kinds, "event_keys", "blocks", "pool_keys", *(f"rollups/{n}" for n in store_jobs.ROLLUPS),
                                                 *(f"snapshots/{n}" for n in names)])
