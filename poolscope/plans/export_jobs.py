"""Jobs over the exported event store alone: state views, hourly rollups and
analytics, each a function of ``(spark, root)`` returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope import schemas
from poolscope.operators import analytics, rollups, state
from poolscope.session import apply_required_conf
from poolscope.sources import tables

# Columns the state, rollup and analytics operators read from each fact table.
SWAP_FLOW = ("pool_key_hash", "block_number", "block_time", "delta0", "delta1")
SWAP_STATE = ("pool_key_hash", "block_time", "sqrt_ratio_after", "tick_after", "liquidity_after")
PU_COLS = ("block_number", "block_time", "pool_key_hash", "lower_bound", "upper_bound", "liquidity_delta", "delta0", "delta1")
INIT_COLS = ("pool_key_hash", "sqrt_ratio", "tick")
FEE_COLS = ("pool_key_hash", "block_time", "amount0", "amount1")
COLLECT_COLS = ("pool_key_hash", "block_time", "delta0", "delta1")
EXEC_COLS = ("pool_key_hash", "block_time", "token0_sale_rate", "token1_sale_rate")
ORDER_COLS = ("pool_key_hash", "sale_rate_delta0", "sale_rate_delta1", "start_time", "end_time")

# Parameter of the trailing-24-hour statistics over the export.
EXPORT_STATS_NOW = "2026-05-30 00:00:00"


class ExportStore:
    """Lazily read, de-duplicated tables of the exported store."""

    def __init__(self, spark: SparkSession, root: str):
        apply_required_conf(spark)
        self.spark, self.root = spark, root
        self._cache: dict[str, DataFrame] = {}

    def events(self, kind: str) -> DataFrame:
        """All declared columns, de-duplicated."""
        return self.cols(kind, *schemas.EVENT_COLUMNS[kind])

    def cols(self, kind: str, *columns: str) -> DataFrame:
        """Only ``columns`` (plus ``event_id``), de-duplicated after pruning."""
        key = (kind, columns)
        if key not in self._cache:
            self._cache[key] = tables.read_export_events(self.spark, self.root, kind, list(columns))
        return self._cache[key]

    def raw(self, kind: str, *columns: str) -> DataFrame:
        """Only ``columns`` (plus ``event_id``), copies included, for uses that ignore copies."""
        return tables.read_table(self.spark, self.root, tables.EXPORT_TABLE_OF_KIND[kind]).select(
            "event_id", *[c for c in columns if c != "event_id"])

    def pool_keys(self) -> DataFrame:
        return tables.read_export_pool_keys(self.spark, self.root)


def export_tip_time(store: ExportStore) -> F.Column:
    """Block time of the highest block number across the exported event tables."""
    parts = [tables.read_table(store.spark, store.root, t).select("block_number", "block_time")
             for t in tables.EXPORT_TABLE_OF_KIND.values()]
    allb = parts[0]
    for p in parts[1:]:
        allb = allb.unionByName(p)
    return allb.agg(F.max(F.struct("block_number", "block_time")).alias("m")).select("m.block_time").scalar()


def pool_states(spark: SparkSession, root: str) -> DataFrame:
    s = ExportStore(spark, root)
    return state.pool_states(s.pool_keys(), s.raw("pool_initializations", *INIT_COLS), s.raw("swaps", *SWAP_STATE),
                             s.cols("position_updates", *PU_COLS), stored=True)


def tick_liquidity(spark: SparkSession, root: str) -> DataFrame:
    return state.tick_liquidity(ExportStore(spark, root).cols("position_updates", *PU_COLS))


def twamm_pool_states(spark: SparkSession, root: str) -> DataFrame:
    s = ExportStore(spark, root)
    ps = state.pool_states(s.pool_keys(), s.raw("pool_initializations", *INIT_COLS), s.raw("swaps", *SWAP_STATE),
                           s.cols("position_updates", *PU_COLS), stored=True)
    return state.twamm_pool_states(s.pool_keys(), s.raw("twamm_virtual_order_executions", *EXEC_COLS),
                                   s.cols("twamm_order_updates", *ORDER_COLS), ps)


def twamm_sale_rate_deltas(spark: SparkSession, root: str) -> DataFrame:
    return state.twamm_sale_rate_deltas(ExportStore(spark, root).cols("twamm_order_updates", *ORDER_COLS))


def twamm_sale_rate_deltas_ahead(spark: SparkSession, root: str) -> DataFrame:
    s = ExportStore(spark, root)
    return state.twamm_sale_rate_deltas_ahead(state.twamm_sale_rate_deltas(s.cols("twamm_order_updates", *ORDER_COLS)),
                                              twamm_pool_states(spark, root))


def oracle_pool_states(spark: SparkSession, root: str) -> DataFrame:
    s = ExportStore(spark, root)
    snaps = s.cols("oracle_snapshots", "emitter", "token", "snapshot_block_timestamp")
    return state.oracle_pool_states(snaps, s.pool_keys())


def hourly_volume_by_token(spark: SparkSession, root: str) -> DataFrame:
    s = ExportStore(spark, root)
    return rollups.hourly_volume_by_token(s.cols("swaps", *SWAP_FLOW), s.cols("fees_accumulated", *FEE_COLS),
                                          s.pool_keys())


def hourly_revenue_by_token(spark: SparkSession, root: str) -> DataFrame:
    s = ExportStore(spark, root)
    return rollups.hourly_revenue_by_token(s.cols("position_updates", *PU_COLS), s.pool_keys())


def hourly_price_data(spark: SparkSession, root: str) -> DataFrame:
    s = ExportStore(spark, root)
    return rollups.hourly_price_data(s.cols("swaps", *SWAP_FLOW), s.pool_keys())


def hourly_pair_price(spark: SparkSession, root: str) -> DataFrame:
    return rollups.hourly_pair_price(hourly_price_data(spark, root))


def hourly_tvl_delta_by_token(spark: SparkSession, root: str) -> DataFrame:
    s = ExportStore(spark, root)
    return rollups.hourly_tvl_delta_by_token(
        s.cols("swaps", *SWAP_FLOW), s.cols("position_updates", *PU_COLS),
        s.cols("position_fees_collected", *COLLECT_COLS), s.cols("fees_accumulated", *FEE_COLS), s.pool_keys())


def last_24h_pool_stats(spark: SparkSession, root: str) -> DataFrame:
    s = ExportStore(spark, root)
    return analytics.last_24h_pool_stats(s.pool_keys(), hourly_volume_by_token(spark, root),
                                         hourly_tvl_delta_by_token(spark, root), EXPORT_STATS_NOW)


def token_pair_realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    s = ExportStore(spark, root)
    end = export_tip_time(s)
    recent = rollups.hourly_price_data(s.cols("swaps", *SWAP_FLOW), s.pool_keys(), end - F.expr("INTERVAL 7 DAYS"))
    return analytics.token_pair_realized_volatility(rollups.hourly_pair_price(recent), end)


def pair_median_ticks(spark: SparkSession, root: str) -> DataFrame:
    s = ExportStore(spark, root)
    return analytics.pair_median_ticks(s.cols("swaps", *SWAP_STATE), s.pool_keys())


def export_tick_table(spark: SparkSession, root: str) -> DataFrame:
    """The incrementally maintained tick table over the export alone."""
    return state.tick_liquidity_incremental(None, ExportStore(spark, root).cols("position_updates", *PU_COLS))


def liquidity_curve(spark: SparkSession, root: str) -> DataFrame:
    return analytics.liquidity_curve(export_tick_table(spark, root))


def pool_market_depth(spark: SparkSession, root: str) -> DataFrame:
    s = ExportStore(spark, root)
    return analytics.pool_market_depth(s.pool_keys(), pair_median_ticks(spark, root),
                                       liquidity_curve(spark, root))
