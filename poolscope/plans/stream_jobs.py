"""Streaming jobs over the landed feed, each a function of ``(spark, root)``.

The landing location is the feed's Parquet files under ``root``.  An output
folder holds the stream's log and checkpoint, from which a later run resumes,
and, where a job keeps a whole store, its tables laid out as in ``store_jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope import schemas
from poolscope.functions.wide import DEC, lit_dec
from poolscope.operators import state
from poolscope.plans.feed_jobs import LIVE_STATS_NOW
from poolscope.plans.store_jobs import StoredStore, default_store_dir, refresh_rollups, refresh_snapshots, write_snapshots
from poolscope.session import materialize
from poolscope.sources import tables
from poolscope.streaming import snapshots
from poolscope.streaming.event_changes import EventChanges
from poolscope.streaming.feed_stream import (
    POOL_KEY_DDL,
    FeedStreamProcessor,
    StreamStore,
    current_ticks,
    current_volume,
    kind_counts,
    run_stream,
)
from poolscope.streaming.pair_medians import PairMedians
from poolscope.streaming.pool_history import PoolHistory
from poolscope.streaming.published import PublishedStore


DELTAS_DDL = "pool_key_hash string, time timestamp, net_sale_rate_delta0 decimal(38,0), " \
             "net_sale_rate_delta1 decimal(38,0)"


def landing_of(root: str) -> str:
    return f"{root.rstrip('/')}/chain_feed*.parquet"


def _run(spark: SparkSession, root: str, name: str, out: str | None, landing: str | None,
         files_per_trigger: int | None = None, **kw) -> StreamStore:
    out = out or default_store_dir(spark, root, name)
    proc = FeedStreamProcessor(spark, root, f"{out}/log", **kw)
    run_stream(spark, landing or landing_of(root), proc, f"{out}/_checkpoint", files_per_trigger)
    return proc.store


def stream_ingest_feed(spark: SparkSession, root: str, out: str | None = None, landing: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Typed event store kept current while the feed streams in; returns
    events and rejects per kind once every landed file is processed."""
    out = out or default_store_dir(spark, root, "stream-ingest")

    def publish(log: StreamStore, b: int, gone: DataFrame, msgs: DataFrame) -> None:
        states = _fold_states(log, b, gone, _ViewStore(spark, root, log, b))
        PublishedStore(log, out, with_export=False).update(b, gone)
        write_snapshots(states, out, StoredStore(spark, out).tip()[0])

    return kind_counts(_run(spark, root, "stream-ingest", out, landing, files_per_trigger, on_batch=publish))


def stream_tick_liquidity(spark: SparkSession, root: str, out: str | None = None, landing: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Tick table folded batch by batch from the exported state."""
    store = _run(spark, root, "stream-ticks", out, landing, files_per_trigger, fold_volume=False, kinds=("position_updates",))
    return current_ticks(store)


def stream_hourly_volume(spark: SparkSession, root: str, out: str | None = None, landing: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Hourly volume of the feed's swaps with reorg retractions folded in."""
    store = _run(spark, root, "stream-volume", out, landing, files_per_trigger, fold_ticks=False,
                 kinds=("swaps", "fees_accumulated"))
    return current_volume(store)


def stream_pool_states(spark: SparkSession, root: str, out: str | None = None, landing: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """State of every pool after every message with a block, kept as a history."""
    out = out or default_store_dir(spark, root, "stream-pools")
    history = PoolHistory(spark, root, f"{out}/log")
    run_stream(spark, landing or landing_of(root), history, f"{out}/_checkpoint", files_per_trigger)
    return history.states()


def stream_pair_median_ticks(spark: SparkSession, root: str, out: str | None = None, landing: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Median recent tick of every pair after every message with a block."""
    out = out or default_store_dir(spark, root, "stream-medians")
    history = PairMedians(spark, root, f"{out}/log")
    run_stream(spark, landing or landing_of(root), history, f"{out}/_checkpoint", files_per_trigger)
    return history.medians()


def stream_event_changes(spark: SparkSession, root: str, out: str | None = None, landing: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Every event that a message adds to the event tables or removes from them."""
    out = out or default_store_dir(spark, root, "stream-changes")
    changes = EventChanges(spark, root, out)
    run_stream(spark, landing or landing_of(root), changes, f"{out}/_checkpoint", files_per_trigger)
    return changes.changes()


class _ViewStore:
    """Export plus the streamed feed's current events, for refreshes."""

    def __init__(self, spark: SparkSession, root: str, stream: StreamStore, upto: int):
        self.spark, self.root, self.stream, self.upto = spark, root, stream, upto

    def events(self, kind: str) -> DataFrame:
        feed = self.stream.events(kind, self.upto)
        if kind in tables.EXPORT_TABLE_OF_KIND:
            return tables.read_export_events(self.spark, self.root, kind).unionByName(feed)
        return feed

    def pool_keys(self) -> DataFrame:
        feed = self.stream.read("pool_keys", POOL_KEY_DDL).filter(F.col("batch") <= self.upto)
        return tables.read_export_pool_keys(self.spark, self.root).unionByName(
            feed.select(*schemas.POOL_KEY_COLUMNS)).dropDuplicates(["key_hash"])

    def blocks(self) -> DataFrame:
        return self.stream.blocks(self.upto)


def _fold_states(store: StreamStore, b: int, gone: DataFrame, view) -> dict[str, DataFrame]:
    """The state snapshots after a batch, by name, brought up to date incrementally.

    The batch's surviving events are folded into the previous versions; pools
    (and oracle keys) that lost events to a reorg in this batch are recomputed
    from ``view``, a store with all events after the batch.  The first batch
    builds the state from it.
    """
    pk = view.pool_keys()
    gone_seqs, first = gone.select("seq"), store.first_retracted(gone, b)

    def batch_events(kind: str) -> DataFrame:
        ev = store.events_all(kind, b).filter(F.col("batch") == b).join(gone_seqs, "seq", "left_anti")
        return ev.select(*schemas.EVENT_COLUMNS[kind])

    def retracted_events(kind: str) -> DataFrame:
        return store.retracted_events(kind, b, gone, first).select(*schemas.EVENT_COLUMNS[kind])

    done = store.last_done("state/done", b)
    prev_ps = store.version("state/pool_state", snapshots.POOL_STATE_DDL, done)
    prev_tw = store.version("state/twamm_state", snapshots.TWAMM_STATE_DDL, done)
    prev_or = store.version("state/oracle_state", snapshots.ORACLE_STATE_DDL, done)
    prev_dl = store.version("state/sale_rate_deltas", DELTAS_DDL, done)
    if done is None:
        ps = snapshots.pool_state_from_scratch(pk, view.events("pool_initializations"), view.events("swaps"),
                                               view.events("position_updates"))
        tw = snapshots.twamm_state_from_scratch(pk, view.events("twamm_virtual_order_executions"),
                                                view.events("twamm_order_updates"))
        orc = snapshots.oracle_maxima(view.events("oracle_snapshots"))
        dl = state.twamm_sale_rate_deltas(view.events("twamm_order_updates"))
    else:
        hit = None
        for kind in ("pool_initializations", "swaps", "position_updates"):
            part = retracted_events(kind).select("pool_key_hash")
            hit = part if hit is None else hit.unionByName(part)
        hit = materialize(hit.distinct())
        keep_pk = pk.join(hit.withColumnRenamed("pool_key_hash", "key_hash"), "key_hash", "left_anti")
        redo_pk = pk.join(hit.withColumnRenamed("pool_key_hash", "key_hash"), "key_hash", "left_semi")

        def on_hit(df: DataFrame) -> DataFrame:
            return df.join(hit, "pool_key_hash", "left_semi")

        ps = snapshots.fold_pool_state(prev_ps, keep_pk, batch_events("pool_initializations"),
                                       batch_events("swaps"), batch_events("position_updates")).unionByName(
            snapshots.pool_state_from_scratch(redo_pk, on_hit(view.events("pool_initializations")),
                                              on_hit(view.events("swaps")), on_hit(view.events("position_updates"))))

        tw_hit = None
        for kind in ("twamm_virtual_order_executions", "twamm_order_updates"):
            part = retracted_events(kind).select("pool_key_hash")
            tw_hit = part if tw_hit is None else tw_hit.unionByName(part)
        tw_hit = materialize(tw_hit.distinct())
        tw_keep_pk = pk.join(tw_hit.withColumnRenamed("pool_key_hash", "key_hash"), "key_hash", "left_anti")
        tw_redo_pk = pk.join(tw_hit.withColumnRenamed("pool_key_hash", "key_hash"), "key_hash", "left_semi")
        tw = snapshots.fold_twamm_state(prev_tw.join(tw_hit, "pool_key_hash", "left_anti"), tw_keep_pk,
                                        batch_events("twamm_virtual_order_executions"),
                                        batch_events("twamm_order_updates")).unionByName(
            snapshots.twamm_state_from_scratch(
                tw_redo_pk, view.events("twamm_virtual_order_executions").join(tw_hit, "pool_key_hash", "left_semi"),
                view.events("twamm_order_updates").join(tw_hit, "pool_key_hash", "left_semi")))

        or_hit = materialize(snapshots.oracle_maxima(retracted_events("oracle_snapshots")).select(
            "extension", "token1"))
        orc = snapshots.fold_oracle_state(prev_or.join(or_hit, ["extension", "token1"], "left_anti"),
                                          batch_events("oracle_snapshots")
                                          .join(or_hit.withColumnRenamed("extension", "emitter")
                                                .withColumnRenamed("token1", "token"), ["emitter", "token"],
                                                "left_anti")).unionByName(
            snapshots.oracle_maxima(view.events("oracle_snapshots").join(
                or_hit.withColumnRenamed("extension", "emitter").withColumnRenamed("token1", "token"),
                ["emitter", "token"], "left_semi")))

        signed = state.twamm_sale_rate_deltas(batch_events("twamm_order_updates"), keep_zero=True).unionByName(
            state.twamm_sale_rate_deltas(retracted_events("twamm_order_updates"), keep_zero=True, sign=-1))
        dl = signed.unionByName(prev_dl).groupBy("pool_key_hash", "time").agg(
            F.sum("net_sale_rate_delta0").cast(DEC).alias("net_sale_rate_delta0"),
            F.sum("net_sale_rate_delta1").cast(DEC).alias("net_sale_rate_delta1"),
        ).filter((F.col("net_sale_rate_delta0") != lit_dec(0)) | (F.col("net_sale_rate_delta1") != lit_dec(0)))

    ps = materialize(ps)
    tw = materialize(tw)
    for name, df in (("pool_state", ps), ("twamm_state", tw), ("oracle_state", orc), ("sale_rate_deltas", dl)):
        _write_version(df, f"{store.out}/state/{name}", b)
    store.mark("state/done", b)
    twamm_out = snapshots.twamm_output(tw, ps)
    return {
        "pool_states": ps.select(*snapshots.POOL_STATE_COLUMNS),
        "twamm_pool_states": twamm_out,
        "twamm_sale_rate_deltas_ahead": state.twamm_sale_rate_deltas_ahead(
            store.version("state/sale_rate_deltas", DELTAS_DDL, b), twamm_out),
        "oracle_pool_states": snapshots.oracle_output(store.version("state/oracle_state", snapshots.ORACLE_STATE_DDL, b), pk),
    }


def _write_version(df: DataFrame, path: str, b: int) -> None:
    (df.withColumn("v", F.lit(b).cast("bigint")).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("v").parquet(path))


def stream_refresh_tables(spark: SparkSession, root: str, out: str | None = None, landing: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Refresh rollups and snapshots after every feed batch: hours from the
    earliest new or retracted block on are replaced, older hours kept.  The
    pool, TWAMM and oracle states and the tick table are maintained
    incrementally by the stream; the analytics are rewritten from them."""
    out = out or default_store_dir(spark, root, "stream-refresh")

    def refresh(log: StreamStore, b: int, gone: DataFrame, msgs: DataFrame) -> None:
        PublishedStore(log, out, with_export=True).update(b, gone)
        store = StoredStore(spark, out)
        states = _fold_states(log, b, gone, store)
        touched = msgs.filter(F.col("kind") == "data").select("block_time").unionByName(
            log.headers(b).join(gone.select("seq"), "seq", "left_semi").select("block_time"))
        first = touched.agg(F.min("block_time")).first()[0]
        # Stored hours are only kept if the last refresh that began also ended; else
        # every hour is computed again, as in the first refresh.
        begun, ended = (log.last_done(f"refresh/{n}", b + 1) for n in ("begun", "ended"))
        whole = ended is None or begun != ended
        if first is None and not whole:
            return
        log.mark("refresh/begun", b)
        refresh_rollups(spark, store, out, None if whole else F.date_trunc("hour", F.lit(first)))
        refresh_snapshots(spark, store, out, LIVE_STATS_NOW, ticks=current_ticks(log), states=states)
        log.mark("refresh/ended", b)

    _run(spark, root, "stream-refresh", out, landing, files_per_trigger, fold_volume=False, on_batch=refresh)
    return spark.read.parquet(f"{out}/rollups/hourly_volume_by_token").drop("date")
