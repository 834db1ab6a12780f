"""Export-side state jobs against their reference SQL run in DuckDB."""

import datetime as dt
import glob
import os

import duckdb
import pytest

from poolscope.operators import analytics, chain, rollups, state
from poolscope.plans import export_jobs, feed_jobs


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "db_*.parquet")) + [os.path.join(root, "chain_feed.parquet"),
                                                                  os.path.join(root, "deployments.parquet")]:
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return int(v) if hasattr(v, "as_integer_ratio") else v


@pytest.mark.parametrize("job, sql", [
    (export_jobs.tick_liquidity, state.TICK_LIQUIDITY_SQL),
    (export_jobs.oracle_pool_states, state.ORACLE_POOL_STATES_SQL),
    (export_jobs.twamm_sale_rate_deltas, state.TWAMM_SALE_RATE_DELTAS_SQL),
    (export_jobs.pool_states, state.POOL_STATES_SQL),
    (export_jobs.liquidity_curve, analytics.LIQUIDITY_CURVE_SQL),
    (export_jobs.pair_median_ticks, analytics.PAIR_MEDIAN_TICKS_SQL),
    (export_jobs.hourly_volume_by_token, rollups.HOURLY_VOLUME_BY_TOKEN_SQL),
    (feed_jobs.canonical_chain, chain.CANONICAL_CHAIN_SQL),
    (feed_jobs.chain_blocks, chain.CHAIN_BLOCKS_SQL),
    (feed_jobs.reorg_retractions, chain.REORG_RETRACTIONS_SQL),
    (feed_jobs.read_logs, chain.READ_LOGS_SQL),
    (feed_jobs.route_logs, chain.ROUTE_LOGS_SQL),
    (feed_jobs.event_keys, chain.EVENT_KEYS_SQL),
    (export_jobs.twamm_pool_states, state.TWAMM_POOL_STATES_SQL),
    (export_jobs.twamm_sale_rate_deltas_ahead, state.TWAMM_SALE_RATE_DELTAS_AHEAD_SQL),
    (export_jobs.hourly_revenue_by_token, rollups.HOURLY_REVENUE_BY_TOKEN_SQL),
    (export_jobs.hourly_tvl_delta_by_token, rollups.HOURLY_TVL_DELTA_BY_TOKEN_SQL),
    (export_jobs.last_24h_pool_stats, analytics.last_24h_pool_stats_sql(export_jobs.EXPORT_STATS_NOW)),
])
def test_job_matches_reference_sql(spark, odd_root, job, sql):
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    expected = sorted((tuple(_norm(v) for v in r) for r in _duck(odd_root).execute(sql).fetchall()), key=key)
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, odd_root).collect()), key=key)
    assert got == expected
