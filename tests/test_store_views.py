"""A written store read by SQL names, and the chain tip of a feed without blocks."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from poolscope.plans import export_jobs, feed_jobs, store_jobs


def _files(path):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name)) for folder, _, names in os.walk(path) for name in names}


def test_store_relations(spark, odd_root, tmp_path):
    out = str(tmp_path)
    counts = {r["relation"]: r["row_count"] for r in store_jobs.store_sql_views(spark, odd_root, out).collect()}
    before = _files(out)
    assert {r["relation"]: r["row_count"] for r in store_jobs.open_store(spark, out).collect()} == counts and _files(out) == before
    jobs = {
        "pool_states_materialized": feed_jobs.live_pool_states, "per_pool_per_tick_liquidity_view": feed_jobs.live_tick_liquidity,
        "per_pool_per_tick_liquidity_incremental_view": feed_jobs.tick_liquidity_incremental, "mev_resist_pool_keys": feed_jobs.mev_resist_pool_keys,
        "blocks": feed_jobs.chain_blocks, "hourly_price_data": feed_jobs.live_hourly_price_data, "pool_market_depth": feed_jobs.live_market_depth,
        "token_pair_realized_volatility": feed_jobs.live_realized_volatility,
    }
    for name, job in jobs.items():
        expected = job(spark, odd_root)
        found = spark.sql(f"select {', '.join(expected.columns)} from {name}")
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect())), name
        assert counts[name] == found.count()
    totals = {k: n for k, n in counts.items() if k in store_jobs.schemas.EVENT_KINDS}
    rejects = spark.read.parquet(f"{out}/decode_rejects").count()
    assert len(totals) == 16 and sum(totals.values()) + rejects == counts["event_keys"]


def test_tip_without_canonical_blocks(spark, small_root, tmp_path):
    """The export's last block ends the window if the feed only invalidates."""
    for name in os.listdir(small_root):
        if name.startswith(("db_", "deployments")):
            os.symlink(os.path.join(small_root, name), tmp_path / name)
    feed = pq.read_table(f"{small_root}/chain_feed.parquet")
    kinds = feed.column("kind").to_pylist()
    pq.write_table(feed.filter(pa.array([k == "invalidate" for k in kinds])), tmp_path / "chain_feed.parquet")
    found, expected = (sorted(map(tuple, job(spark, str(tmp_path)).collect())) for job in (
        feed_jobs.live_realized_volatility, export_jobs.token_pair_realized_volatility))
    assert found == expected and found


def test_states_share_what_they_follow_from(spark, small_root):
    """The swaps are read for the pool states alone, not again for the TWAMM states that build on them."""
    store = export_jobs.ExportStore(spark, small_root)
    states = store_jobs.state_snapshots(store.pool_keys(), store.events)
    assert not [f for f in states["twamm_pool_states"].inputFiles() if "db_swaps" in f]
    expected = export_jobs.twamm_pool_states(spark, small_root)
    assert sorted(map(tuple, states["twamm_pool_states"].collect())) == sorted(map(tuple, expected.collect()))
