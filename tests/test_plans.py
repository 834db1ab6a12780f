"""Physical plan checks: state, rollup and analytics jobs run without Python
workers, prune their scans and never window over an unpartitioned input."""

import re

import pytest

from poolscope.plans import export_jobs

JOBS = ["pool_states", "tick_liquidity", "twamm_pool_states", "twamm_sale_rate_deltas_ahead", "oracle_pool_states",
        "hourly_volume_by_token", "hourly_revenue_by_token", "hourly_price_data", "hourly_tvl_delta_by_token",
        "last_24h_pool_stats", "token_pair_realized_volatility", "pair_median_ticks", "liquidity_curve",
        "pool_market_depth"]


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_partitioned_windows(spark, small_root, name):
    plan = _plan(getattr(export_jobs, name)(spark, small_root))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), f"unpartitioned window in {name}"


def test_scan_reads_only_needed_columns(spark, small_root):
    df = export_jobs.hourly_volume_by_token(spark, small_root)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    swaps_schema = [s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", text) if "delta0" in s and "amount0" not in s]
    assert swaps_schema and all("sqrt_ratio_after" not in s and "locker" not in s for s in swaps_schema)
