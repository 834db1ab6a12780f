"""Jobs over the landed feed and over the combined store (export + feed).

:class:`FeedContext` holds the lazily built pieces every feed job shares:
the routing table, the canonical logs, the pool dimension (export pools plus
every pool initialized anywhere in the feed) and the extension registrations.
:class:`CombinedStore` unions the de-duplicated export with the canonical feed
events, so every state, rollup and analytics operator runs unchanged over it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope import schemas
from poolscope.operators import analytics, chain, decode, incentives, ledgers, rollups, state, valuation
from poolscope.plans.export_jobs import (
    COLLECT_COLS,
    EXEC_COLS,
    FEE_COLS,
    INIT_COLS,
    ORDER_COLS,
    PU_COLS,
    SWAP_FLOW,
    SWAP_STATE,
    ExportStore,
    export_tip_time,
)
from poolscope.session import apply_required_conf, materialize
from poolscope.sources import tables

# Wall-clock parameter of the trailing statistics at the end of the feed.
LIVE_STATS_NOW = "2026-06-29 00:00:00"
# Cursor of the rollback job.
ROLLBACK_CURSOR = 24856000

# Event kinds that the combined-store jobs read.
STATE_KINDS = ("pool_initializations", "swaps", "position_updates")
TWAMM_STATE_KINDS = (*STATE_KINDS, "twamm_virtual_order_executions", "twamm_order_updates")
VOLUME_KINDS = ("swaps", "fees_accumulated")
FLOW_KINDS = (*VOLUME_KINDS, "position_updates", "position_fees_collected")


class FeedContext:
    """The shared pieces of a feed job.

    Jobs that read many kinds write the routed logs once, by kind; ``kinds``
    names those that the job reads, and only they are routed and written, with
    the initializations and registrations that their pools follow from.  With
    ``shared=False``, for jobs that need one or two kinds, each kind's logs are
    routed straight from the feed and nothing is written.
    """

    def __init__(self, spark: SparkSession, root: str, feed: DataFrame | None = None, shared: bool = True,
                 kinds: tuple[str, ...] = tuple(schemas.EVENT_KINDS)):
        apply_required_conf(spark)
        self.shared = shared
        self.kinds = {*kinds, "pool_initializations"}
        if self.kinds & set(decode.TWAMM_KINDS):
            self.kinds.add("extension_registrations")
        self.spark, self.root = spark, root
        self.feed = feed if feed is not None else tables.read_feed(spark, root)
        self._decoded: dict[str, DataFrame] = {}

    @cached_property
    def deployments(self) -> DataFrame:
        return tables.read_deployments(self.spark, self.root)

    @cached_property
    def routes(self) -> DataFrame:
        return chain.route_table(self.spark, self.deployments).filter(F.col("kind").isin(*self.kinds))

    def address_of(self, role: str):
        return self.deployments.filter(F.col("role") == role).select("address").scalar()

    @cached_property
    def routed_all(self) -> DataFrame:
        """Routed logs of every data message, canonical or not, flagged with
        ``canonical``; materialized once, as every event kind reads it."""
        return materialize(self._flagged(self.routes), partition_by="kind")

    def _flagged(self, routes: DataFrame) -> DataFrame:
        keep = chain.canonical_seqs(self.feed).select("seq", F.lit(True).alias("canonical"))
        return chain.route_logs(chain.read_logs(self.feed), routes).join(keep, "seq", "left").withColumn(
            "canonical", F.coalesce("canonical", F.lit(False)))

    def canonical_logs(self) -> DataFrame:
        """Routed logs of the canonical chain for a single reader: not written out."""
        return self._flagged(self.routes).filter(F.col("canonical")).drop("canonical")

    def logs_of(self, kind: str, canonical: bool = True) -> DataFrame:
        """Routed logs of one kind, on the canonical chain or in every message."""
        if self.shared:
            logs = self.routed_all
        elif canonical:
            logs = self._flagged(self.routes.filter(F.col("kind") == kind))
        else:
            return chain.route_logs(chain.read_logs(self.feed), self.routes.filter(F.col("kind") == kind))
        return (logs.filter(F.col("canonical")) if canonical else logs).drop("canonical")

    @cached_property
    def routed(self) -> DataFrame:
        """Routed logs of the canonical chain."""
        return self.routed_all.filter(F.col("canonical")).drop("canonical")

    @cached_property
    def feed_pool_keys(self) -> DataFrame:
        inits = decode.decode_kind(self.logs_of("pool_initializations", canonical=False), "pool_initializations")
        return materialize(decode.pool_keys_from_inits(inits))

    @cached_property
    def pool_keys(self) -> DataFrame:
        """Export pools together with the pools initialized in the feed."""
        export = tables.read_export_pool_keys(self.spark, self.root)
        return materialize(export.unionByName(self.feed_pool_keys.select(*schemas.POOL_KEY_COLUMNS))
                           .dropDuplicates(["key_hash"]))

    @cached_property
    def feed_registrations(self) -> DataFrame:
        d = decode.decode_with_reasons(self.logs_of("extension_registrations"), "extension_registrations")
        return decode.events_of(d, "extension_registrations")

    @cached_property
    def registrations(self) -> DataFrame:
        export = tables.read_export_events(self.spark, self.root, "extension_registrations")
        return materialize(export.unionByName(self.feed_registrations).dropDuplicates(["event_id"]))

    def decoded(self, kind: str, routed: DataFrame | None = None) -> DataFrame:
        if routed is None:
            if kind not in self._decoded:
                self._decoded[kind] = self._decode(self.logs_of(kind), kind)
            return self._decoded[kind]
        return self._decode(routed, kind)

    def _decode(self, routed: DataFrame, kind: str) -> DataFrame:
        """Decode one kind; pools and registrations are only read where the kind refers to them."""
        pools = self.pool_keys if kind in decode.CORE_POOL_KINDS or kind in decode.TWAMM_KINDS else None
        return decode.decode_with_reasons(routed, kind, pools, self.registrations if kind in decode.TWAMM_KINDS else None)

    def events(self, kind: str, routed: DataFrame | None = None) -> DataFrame:
        return decode.events_of(self.decoded(kind, routed), kind)

    def rejects(self) -> DataFrame:
        parts = [decode.rejects_of(self.decoded(k)) for k in schemas.EVENT_KINDS]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def retracted_routed(self) -> DataFrame:
        """Routed logs of the data messages that later messages cut away."""
        return self.routed_all.filter(~F.col("canonical")).drop("canonical")


class CombinedStore:
    """The export (each event once) plus the canonical feed's events."""

    def __init__(self, spark: SparkSession, root: str, *kinds: str):
        self.spark, self.root = spark, root
        self.ctx = FeedContext(spark, root, kinds=kinds or tuple(schemas.EVENT_KINDS))

    def export_events(self, kind: str, columns=None) -> DataFrame | None:
        if kind not in tables.EXPORT_TABLE_OF_KIND:
            return None
        return tables.read_export_events(self.spark, self.root, kind, columns)

    def events(self, kind: str, *columns: str) -> DataFrame:
        """A kind's events from both sources; with ``columns``, only those (and
        ``event_id``), so the export scan is pruned before de-duplication."""
        feed = self.ctx.events(kind)
        if columns:
            feed = feed.select("event_id", *[c for c in columns if c != "event_id"])
        export = self.export_events(kind, list(columns) if columns else None)
        return feed if export is None else export.unionByName(feed)

    def pool_keys(self) -> DataFrame:
        return self.ctx.pool_keys

    def blocks(self) -> DataFrame:
        return chain.chain_blocks(self.ctx.feed)

    def tip_time(self):
        """Time of the highest block: the feed's, which continues the export, or the export's if the feed has none."""
        tip = self.blocks().agg(F.max(F.struct("number", "time")).alias("tip")).select("tip.time").first()[0]
        return export_tip_time(ExportStore(self.spark, self.root)) if tip is None else F.lit(tip)

    # state, rollups and analytics over the store
    def pool_states(self) -> DataFrame:
        return state.pool_states(self.pool_keys(), self.events("pool_initializations", *INIT_COLS),
                                 self.events("swaps", *SWAP_STATE), self.events("position_updates", *PU_COLS))

    def twamm_pool_states(self) -> DataFrame:
        return state.twamm_pool_states(self.pool_keys(), self.events("twamm_virtual_order_executions", *EXEC_COLS),
                                       self.events("twamm_order_updates", *ORDER_COLS), self.pool_states())

    def twamm_sale_rate_deltas_ahead(self) -> DataFrame:
        deltas = state.twamm_sale_rate_deltas(self.events("twamm_order_updates", *ORDER_COLS))
        return state.twamm_sale_rate_deltas_ahead(deltas, self.twamm_pool_states())

    def oracle_pool_states(self) -> DataFrame:
        snaps = self.events("oracle_snapshots", "emitter", "token", "snapshot_block_timestamp")
        return state.oracle_pool_states(snaps, self.pool_keys())

    def tick_table(self) -> DataFrame:
        return state.tick_liquidity_incremental(None, self.events("position_updates", *PU_COLS))

    def hourly_volume_by_token(self, since=None) -> DataFrame:
        return rollups.hourly_volume_by_token(self.events("swaps", *SWAP_FLOW),
                                              self.events("fees_accumulated", *FEE_COLS), self.pool_keys(), since)

    def hourly_revenue_by_token(self, since=None) -> DataFrame:
        return rollups.hourly_revenue_by_token(self.events("position_updates", *PU_COLS), self.pool_keys(), since)

    def hourly_price_data(self, since=None) -> DataFrame:
        return rollups.hourly_price_data(self.events("swaps", *SWAP_FLOW), self.pool_keys(), since)

    def hourly_tvl_delta_by_token(self, since=None) -> DataFrame:
        return rollups.hourly_tvl_delta_by_token(
            self.events("swaps", *SWAP_FLOW), self.events("position_updates", *PU_COLS),
            self.events("position_fees_collected", *COLLECT_COLS), self.events("fees_accumulated", *FEE_COLS),
            self.pool_keys(), since)

    def last_24h_pool_stats(self, now=LIVE_STATS_NOW) -> DataFrame:
        return analytics.last_24h_pool_stats(self.pool_keys(), self.hourly_volume_by_token(),
                                             self.hourly_tvl_delta_by_token(), now)

    def realized_volatility(self) -> DataFrame:
        end = self.tip_time()
        recent = self.hourly_price_data(end - F.expr("INTERVAL 7 DAYS"))
        return analytics.token_pair_realized_volatility(rollups.hourly_pair_price(recent), end)

    def pair_median_ticks(self) -> DataFrame:
        return analytics.pair_median_ticks(self.events("swaps", *SWAP_STATE), self.pool_keys())

    def liquidity_curve(self) -> DataFrame:
        return analytics.liquidity_curve(self.tick_table())

    def market_depth(self) -> DataFrame:
        return analytics.pool_market_depth(self.pool_keys(), self.pair_median_ticks(), self.liquidity_curve())


# ------------------------------------------------------------- feed queries


def read_logs(spark: SparkSession, root: str) -> DataFrame:
    return chain.read_logs(tables.read_feed(spark, root), start_block=0)


def canonical_chain(spark: SparkSession, root: str) -> DataFrame:
    return chain.canonical_chain(tables.read_feed(spark, root))


def reorg_retractions(spark: SparkSession, root: str) -> DataFrame:
    return chain.reorg_retractions(tables.read_feed(spark, root))


def chain_blocks(spark: SparkSession, root: str) -> DataFrame:
    return chain.chain_blocks(tables.read_feed(spark, root))


def route_logs(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root)
    return ctx.canonical_logs().select("seq", "log_position", "event_id", "kind", "emitter")


def event_keys(spark: SparkSession, root: str) -> DataFrame:
    return chain.event_keys(FeedContext(spark, root).canonical_logs())


def pool_keys_from_feed(spark: SparkSession, root: str) -> DataFrame:
    return FeedContext(spark, root, shared=False).feed_pool_keys


def mev_resist_pools(ctx: FeedContext) -> DataFrame:
    """The pools whose extension is the deployed MEV-resist contract."""
    return ctx.pool_keys.filter(F.lower("extension") == ctx.address_of("mev_resist")).select(
        F.lower("key_hash").alias("pool_key_hash")).distinct()


def mev_resist_pool_keys(spark: SparkSession, root: str) -> DataFrame:
    return mev_resist_pools(FeedContext(spark, root, shared=False))


def unresolved_pool_events(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root, kinds=decode.CORE_POOL_KINDS)
    return decode.unresolved_pool_events(ctx.routed, ctx.pool_keys)


def resolve_extension_pools(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root, kinds=decode.TWAMM_KINDS)
    return decode.resolve_extension_pools(ctx.routed, ctx.pool_keys, ctx.registrations)


def orient_orders(spark: SparkSession, root: str) -> DataFrame:
    ctx = FeedContext(spark, root, shared=False)
    parts = []
    for kind in ("twamm_order_updates", "twamm_proceeds_withdrawals"):
        d = decode.orient_orders(decode.decode_kind(ctx.logs_of(kind), kind).filter(~F.col("_short")))
        parts.append(d.select("event_id", "kind", "token0", "token1", "pool_id", "quantity0", "quantity1",
                              "start_time", "end_time"))
    return parts[0].unionByName(parts[1])


def decode_abi_logs(spark: SparkSession, root: str) -> DataFrame:
    """Generic ABI decoding of the canonical position-update logs that are not quarantined."""
    logs = FeedContext(spark, root, shared=False).logs_of("position_updates")
    spec = decode.ABI_SPECS["position_updates"]
    sound = decode.flag_abi_logs(logs, spec).filter(~F.col("_short") & F.col("_range_ok")).select(*logs.columns)
    return decode.decode_abi_logs(sound, spec).drop("topics")


def decode_rejects(spark: SparkSession, root: str) -> DataFrame:
    return FeedContext(spark, root).rejects()


def feed_events(kind: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return FeedContext(spark, root, shared=False).events(kind)
    job.__name__ = kind
    job.__doc__ = f"Typed {kind.replace('_', ' ')} of the canonical feed."
    return job


swaps = feed_events("swaps")
oracle_snapshots = feed_events("oracle_snapshots")
twamm_virtual_order_executions = feed_events("twamm_virtual_order_executions")
pool_initializations = feed_events("pool_initializations")
position_updates = feed_events("position_updates")
position_fees_collected = feed_events("position_fees_collected")
fees_accumulated = feed_events("fees_accumulated")
protocol_fees_withdrawn = feed_events("protocol_fees_withdrawn")
extension_registrations = feed_events("extension_registrations")
position_transfers = feed_events("position_transfers")
order_transfers = feed_events("order_transfers")
twamm_order_updates = feed_events("twamm_order_updates")
twamm_proceeds_withdrawals = feed_events("twamm_proceeds_withdrawals")
incentives_funded = feed_events("incentives_funded")
incentives_refunded = feed_events("incentives_refunded")
token_wrapper_deployed = feed_events("token_wrapper_deployed")


def tick_liquidity_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Export tick state, then every feed message's position updates inserted
    and those of retracted messages deleted."""
    ctx = FeedContext(spark, root, kinds=("position_updates",))
    export = tables.read_export_events(spark, root, "position_updates")
    start = state.tick_liquidity_incremental(None, export)
    inserted = ctx.events("position_updates", ctx.routed_all.drop("canonical"))
    deleted = ctx.events("position_updates", ctx.retracted_routed())
    return state.tick_liquidity_incremental(start, inserted, deleted)


# ------------------------------------------------------- combined-store queries


def live_pool_states(spark: SparkSession, root: str) -> DataFrame:
    return CombinedStore(spark, root, *STATE_KINDS).pool_states()


def live_twamm_pool_states(spark: SparkSession, root: str) -> DataFrame:
    return CombinedStore(spark, root, *TWAMM_STATE_KINDS).twamm_pool_states()


def live_oracle_pool_states(spark: SparkSession, root: str) -> DataFrame:
    return CombinedStore(spark, root, "oracle_snapshots").oracle_pool_states()


def live_last_24h_pool_stats(spark: SparkSession, root: str) -> DataFrame:
    return CombinedStore(spark, root, *FLOW_KINDS).last_24h_pool_stats()


def live_realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    return CombinedStore(spark, root, "swaps").realized_volatility()


def live_market_depth(spark: SparkSession, root: str) -> DataFrame:
    return CombinedStore(spark, root, "swaps", "position_updates").market_depth()


def live_hourly_revenue_by_token(spark: SparkSession, root: str) -> DataFrame:
    return CombinedStore(spark, root, "position_updates").hourly_revenue_by_token()


def live_hourly_price_data(spark: SparkSession, root: str) -> DataFrame:
    return CombinedStore(spark, root, "swaps").hourly_price_data()


def live_hourly_tvl_delta_by_token(spark: SparkSession, root: str) -> DataFrame:
    return CombinedStore(spark, root, *FLOW_KINDS).hourly_tvl_delta_by_token()


def live_tick_liquidity(spark: SparkSession, root: str) -> DataFrame:
    return state.tick_liquidity(CombinedStore(spark, root, "position_updates").events("position_updates", *PU_COLS))


def live_twamm_sale_rate_deltas_ahead(spark: SparkSession, root: str) -> DataFrame:
    return CombinedStore(spark, root, *TWAMM_STATE_KINDS).twamm_sale_rate_deltas_ahead()


def rollback_tick_table(spark: SparkSession, root: str, cursor: int = ROLLBACK_CURSOR) -> DataFrame:
    """Tick table after undoing every block above ``cursor``: the combined
    store's tick state with the position updates of those blocks folded back
    out (computed without writing; the writing job is in ``store_jobs``)."""
    store = CombinedStore(spark, root, "position_updates")
    pu = store.events("position_updates", *PU_COLS)
    before = state.tick_liquidity_incremental(None, pu)
    undone = pu.filter(F.col("block_number") > F.lit(cursor))
    return state.tick_liquidity_incremental(before, None, undone)


def live_hourly_volume_by_token(spark: SparkSession, root: str) -> DataFrame:
    """Hourly volume and fees over the export and the canonical feed together."""
    return CombinedStore(spark, root, *VOLUME_KINDS).hourly_volume_by_token()


def live_hourly_pair_price(spark: SparkSession, root: str) -> DataFrame:
    """Hourly price of each pair over the export and the canonical feed together."""
    return rollups.hourly_pair_price(CombinedStore(spark, root, "swaps").hourly_price_data())


def live_pair_median_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Median recent tick of each pair after the export and the whole feed."""
    return CombinedStore(spark, root, "swaps").pair_median_ticks()


def live_liquidity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Active liquidity segments after the export and the canonical feed."""
    return CombinedStore(spark, root, "position_updates").liquidity_curve()


def position_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Every liquidity position with its liquidity, token amounts, payments and collected fees."""
    store = CombinedStore(spark, root, *STATE_KINDS, "position_fees_collected")
    ticks = state.pool_anchors(store.pool_keys(), store.events("pool_initializations", *INIT_COLS), store.events("swaps", *SWAP_STATE))
    bounds = ("pool_key_hash", "salt", "lower_bound", "upper_bound", "delta0", "delta1")
    return ledgers.position_portfolio(store.events("position_updates", "locker", "liquidity_delta", *bounds),
                                      store.events("position_fees_collected", "owner", *bounds), ticks)


def twamm_order_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every TWAMM order with its sale rate, the quantity sold so far and the proceeds withdrawn."""
    store = CombinedStore(spark, root, "twamm_order_updates", "twamm_proceeds_withdrawals")
    order = ("pool_key_hash", "owner", "salt", "start_time", "end_time")
    return ledgers.order_ledger(store.events("twamm_order_updates", "block_time", "sale_rate_delta0", "sale_rate_delta1", *order),
                                store.events("twamm_proceeds_withdrawals", "amount0", "amount1", *order), store.tip_time())


def oracle_hourly_twap(spark: SparkSession, root: str) -> DataFrame:
    """Hourly time-weighted average tick of each oracle token."""
    store = CombinedStore(spark, root, "oracle_snapshots")
    return analytics.hourly_twap(store.events("oracle_snapshots", "emitter", "token", "snapshot_block_timestamp", "snapshot_tick_cumulative"))


def position_liquidity_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Liquidity that each position kept in range, added up over time."""
    store = CombinedStore(spark, root, *STATE_KINDS)
    updates = store.events("position_updates", "block_time", "locker", "pool_key_hash", "salt", "lower_bound", "upper_bound", "liquidity_delta")
    return incentives.position_liquidity_seconds(updates, store.events("swaps", "block_time", "pool_key_hash", "tick_after"),
                                                 store.events("pool_initializations", "block_time", "pool_key_hash", "tick"), store.tip_time())


def pool_daily_value(spark: SparkSession, root: str) -> DataFrame:
    """Locked value, volume and fees of every pool by day in the native token."""
    store = CombinedStore(spark, root, *FLOW_KINDS)
    return valuation.pool_daily_value(store.hourly_volume_by_token(), store.hourly_tvl_delta_by_token(),
                                      rollups.hourly_pair_price(store.hourly_price_data()), store.pool_keys(), store.tip_time())
