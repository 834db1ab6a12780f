"""Jobs that persist the event store and its derived tables.

Layout under a store folder::

    <kind>/block_date=YYYY-MM-DD/   one Parquet table per event kind
    decode_rejects/ blocks/ event_keys/ pool_keys/ registrations/
    rollups/<name>/                 hourly rollups, partitioned by date
    snapshots/<name>/               state and analytics snapshots, stamped with the tip block

Every write replaces what it covers, so running a job twice on the same input
leaves the same tables.
"""

from __future__ import annotations

import datetime
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope import schemas
from poolscope.operators import analytics, chain, rollups, state
from poolscope.plans.feed_jobs import LIVE_STATS_NOW, ROLLBACK_CURSOR, FeedContext, mev_resist_pools
from poolscope.session import COMPRESSION, materialize, path_exists, work_dir
from poolscope.sources import tables
from poolscope.streaming.feed_stream import ENVELOPE_DDL

_ROW_DDL = {"decode_rejects": "seq bigint", "blocks": "number bigint", "pool_keys": "key_hash string"}
ROLLUPS = ("hourly_volume_by_token", "hourly_revenue_by_token", "hourly_price_data", "hourly_tvl_delta_by_token")
# So many event ids are sent to every task at most.
BROADCAST_IDS = 1_000_000
# The relations of a store by their SQL names, with the folder of each.
RELATIONS = {kind: kind for kind in schemas.EVENT_KINDS} | {name: f"rollups/{name}" for name in ROLLUPS} | {
    "pool_keys": "pool_keys",
    "mev_resist_pool_keys": "mev_resist_pool_keys",
    "blocks": "blocks",
    "event_keys": "event_keys",
    "per_pool_per_tick_liquidity_view": "snapshots/net_tick_liquidity",
    "per_pool_per_tick_liquidity_incremental_view": "snapshots/tick_liquidity",
    "pool_states_materialized": "snapshots/pool_states",
    "twamm_pool_states_materialized": "snapshots/twamm_pool_states",
    "oracle_pool_states_materialized": "snapshots/oracle_pool_states",
    "last_24h_pool_stats_materialized": "snapshots/last_24h_pool_stats",
    "twamm_sale_rate_deltas_materialized": "snapshots/twamm_sale_rate_deltas_ahead",
    "token_pair_realized_volatility": "snapshots/token_pair_realized_volatility",
    "pool_market_depth": "snapshots/pool_market_depth",
}


def default_store_dir(spark: SparkSession, root: str, name: str) -> str:
    """A new folder in the shared working folder for one run of a job.

    Pass an explicit ``out`` to keep working in one folder across runs (a
    stream then resumes from its checkpoint there)."""
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{name}-{tag}-{uuid.uuid4().hex[:12]}"


def without_copies(rows: DataFrame) -> DataFrame:
    """The rows of a table with copies, each once.

    Only rows whose ``event_id`` repeats are compared as a whole; of all others
    nothing but the id is shuffled.
    """
    repeated = materialize(rows.groupBy("event_id").count().where("count > 1").select(F.col("event_id").alias("repeated_id")))
    if repeated.count() <= BROADCAST_IDS:
        repeated = F.broadcast(repeated)
    repeats = F.col("event_id").eqNullSafe(F.col("repeated_id"))
    return rows.join(repeated, repeats, "left_anti").unionByName(rows.join(repeated, repeats, "left_semi").distinct())


def write_partitioned(df: DataFrame, path: str, by_date_of: str = "block_time", sort_col: str = "event_id",
                      copies: bool = False, mode: str = "overwrite") -> None:
    """Write a fact table partitioned by block date, files sorted by ``sort_col``.

    Every task writes the rows that it has read, so nothing is shuffled and a
    busy day is spread over many tasks.  Exports and feeds are mostly in chain
    order, so a task meets few dates; in any other order there are more files,
    at most one for each task and date.  With ``copies``, rows that ``df``
    holds several times are written once.
    """
    out = without_copies(df) if copies else df
    (out.withColumn("block_date", F.to_date(F.col(by_date_of))).sortWithinPartitions("block_date", sort_col)
        .write.mode(mode).option("compression", COMPRESSION).partitionBy("block_date").parquet(path))


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)


def empty_dates(spark: SparkSession, path: str, ddl: str, dates: list[datetime.date | None]) -> None:
    """Leave no rows on these dates of a table by block date; overwriting partitions alone cannot empty one."""
    for date in dates:
        write_table(spark.createDataFrame([], ddl), f"{path}/block_date={date or '__HIVE_DEFAULT_PARTITION__'}")


def write_event_tables(ctx: FeedContext, out: str) -> None:
    """Persist the 16 event tables, rejects, blocks, envelopes and pool keys."""
    for kind in schemas.EVENT_KINDS:
        write_partitioned(ctx.events(kind), f"{out}/{kind}")
    write_table(ctx.rejects(), f"{out}/decode_rejects")
    write_table(chain.chain_blocks(ctx.feed), f"{out}/blocks")
    write_partitioned(chain.event_keys(ctx.routed), f"{out}/event_keys")
    write_table(ctx.feed_pool_keys, f"{out}/pool_keys")


def stored_counts(spark: SparkSession, out: str, kinds: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows per kind of the written event tables and of the written rejects."""
    parts = [spark.read.schema(schemas.event_ddl(k)).parquet(f"{out}/{k}").select(F.lit(k).alias("kind"))
             for k in kinds]
    ev = parts[0]
    for p in parts[1:]:
        ev = ev.unionByName(p)
    ev = ev.groupBy("kind").agg(F.count(F.lit(1)).alias("events"))
    rj = spark.read.parquet(f"{out}/decode_rejects").groupBy("kind").agg(F.count(F.lit(1)).alias("rejects"))
    return ev, rj


def ingest_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Canonical typed event store of the feed, with its quarantine, written
    under ``out``; returns events and rejects per routed kind."""
    out = out or default_store_dir(spark, root, "ingest")
    ctx = FeedContext(spark, root)
    write_event_tables(ctx, out)
    ev, rj = stored_counts(spark, out, schemas.EVENT_KINDS)
    routed_kinds = ctx.routed.select("kind").distinct()
    return routed_kinds.join(ev, "kind", "left").join(rj, "kind", "left").select(
        "kind", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("rejects", F.lit(0)).cast("bigint").alias("rejects"))


def write_event_tables_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Persist the feed's tables and list what was written (table, rows)."""
    out = out or default_store_dir(spark, root, "tables")
    write_event_tables(FeedContext(spark, root), out)
    names = list(schemas.EVENT_KINDS) + ["decode_rejects", "blocks", "event_keys", "pool_keys"]
    parts = [spark.read.schema(_ROW_DDL.get(n, "event_id bigint")).parquet(f"{out}/{n}")
             .select(F.lit(n).alias("table")) for n in names]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("table").agg(F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------- synced store


class StoredStore:
    """A written store read back: event tables, pools and blocks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def events(self, kind: str) -> DataFrame:
        return self.spark.read.schema(schemas.event_ddl(kind)).parquet(f"{self.path}/{kind}")

    def pool_keys(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/pool_keys").select(*schemas.POOL_KEY_COLUMNS)

    def tip(self) -> tuple[int | None, datetime.datetime | None]:
        """Number and time of the highest block; that of the last event if no block header is stored."""
        blocks = self.spark.read.parquet(f"{self.path}/blocks").select("number", "time")
        keys = self.spark.read.schema(ENVELOPE_DDL).parquet(f"{self.path}/event_keys").select("block_number", "block_time")
        return highest(blocks) or highest(keys) or (None, None)


def highest(blocks: DataFrame) -> tuple[int, datetime.datetime] | None:
    """The row with the greatest number of a table of block numbers and times."""
    number, time = blocks.columns
    row = blocks.where(F.col(number).isNotNull()).agg(F.max(F.struct(number, time)).alias("tip")).first()["tip"]
    return row and tuple(row)


def write_export(spark: SparkSession, root: str, out: str) -> None:
    """Begin a store: the exported events without copies, their envelopes and the exported pools."""
    keys = None
    for kind in tables.EXPORT_TABLE_OF_KIND:
        write_partitioned(tables.read_export_rows(spark, root, kind), f"{out}/{kind}", copies=True)
        stored = StoredStore(spark, out).events(kind).select(*schemas.ENVELOPE)
        keys = stored if keys is None else keys.unionByName(stored)
    write_partitioned(keys, f"{out}/event_keys")
    write_table(tables.read_export_pool_keys(spark, root), f"{out}/pool_keys")


def add_feed(spark: SparkSession, root: str, out: str) -> None:
    """Continue a store that ``write_export`` began with the feed after the
    export's last block, resolved against export and feed pools."""
    ctx = FeedContext(spark, root)
    exported = None
    for kind in tables.EXPORT_TABLE_OF_KIND:
        blocks = tables.read_export_rows(spark, root, kind, ["block_number", "block_time"]).drop("event_id")
        exported = blocks if exported is None else exported.unionByName(blocks)
    export_tip = highest(exported)
    export_tip = F.lit(-1 if export_tip is None else export_tip[0])
    after = F.col("block_number") > export_tip
    for kind in schemas.EVENT_KINDS:
        write_partitioned(ctx.events(kind).filter(after), f"{out}/{kind}",
                          mode="append" if kind in tables.EXPORT_TABLE_OF_KIND else "overwrite")
    write_partitioned(chain.event_keys(ctx.routed).filter(after), f"{out}/event_keys", mode="append")
    write_table(ctx.rejects(), f"{out}/decode_rejects")
    write_table(ctx.pool_keys, f"{out}/pool_keys")
    write_table(mev_resist_pools(ctx), f"{out}/mev_resist_pool_keys")
    write_table(ctx.registrations, f"{out}/registrations")
    write_table(chain.chain_blocks(ctx.feed).filter(F.col("number") > export_tip), f"{out}/blocks")
    write_table(state.tick_liquidity_incremental(None, StoredStore(spark, out).events("position_updates")), f"{out}/ticks")


def sync_from_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One store: the export without copies, then the feed after the export's
    last block; returns how many events of each kind came from either."""
    out = out or default_store_dir(spark, root, "store")
    write_export(spark, root, out)
    add_feed(spark, root, out)

    rows = []
    for kind in schemas.EVENT_KINDS:
        stored = spark.read.schema(schemas.event_ddl(kind)).parquet(f"{out}/{kind}")
        if kind in tables.EXPORT_TABLE_OF_KIND:
            exp = tables.read_table(spark, root, tables.EXPORT_TABLE_OF_KIND[kind]).agg(
                F.count_distinct("event_id")).scalar()
        else:
            exp = F.lit(0).cast("bigint")
        rows.append(stored.agg(F.count(F.lit(1)).alias("total")).select(
            F.lit(kind).alias("kind"), exp.cast("bigint").alias("export_events"), "total"))
    out_df = rows[0]
    for r in rows[1:]:
        out_df = out_df.unionByName(r)
    return out_df.select("kind", "export_events", (F.col("total") - F.col("export_events")).alias("feed_events"),
                         "total").filter(F.col("total") > 0)


def _replace_hours(spark: SparkSession, path: str, fresh: DataFrame, since) -> None:
    """Replace stored rollup hours from ``since`` on with ``fresh``; earlier
    dates are neither read nor written.  Without ``since`` (first refresh) the
    whole rollup is written.

    Overwriting partitions cannot empty one, so if a date loses all its rows
    the whole rollup is written too.

    The tasks that hold ``fresh`` should each have a range of hours: a first
    refresh is written as it comes.
    """
    fresh = fresh.withColumn("date", F.to_date("hour"))
    merged, mode = fresh, "static"
    if since is not None and path_exists(spark, path):
        old = spark.read.schema(fresh.schema).parquet(path)
        late = F.coalesce(F.col("date") >= F.to_date(since), F.lit(False))
        merged = materialize(old.filter(late & (F.col("hour") < since)).unionByName(fresh.filter(F.col("hour") >= since)))
        if old.filter(late).select("date").distinct().join(merged, "date", "left_anti").isEmpty():
            mode = "dynamic"
        else:
            merged = materialize(old.filter(~late).unionByName(merged))
        merged = merged.repartitionByRange("hour")
    (merged.write.mode("overwrite").option("compression", COMPRESSION).option("partitionOverwriteMode", mode)
        .partitionBy("date").parquet(path))


class ShortNames:
    """A number for each pool and token.  Their hashes and addresses would be
    most of what a rollup shuffles."""

    def __init__(self, pool_keys: DataFrame):
        names = pool_keys.select(F.explode(F.array("key_hash", "token0", "token1")).alias("name")).distinct()
        self.names = materialize(names.withColumn("number", F.monotonically_increasing_id()))

    def shorten(self, df: DataFrame, *columns: str) -> DataFrame:
        return self._replace(df, "name", "number", columns)

    def restore(self, df: DataFrame) -> DataFrame:
        return self._replace(df, "number", "name", [c for c in df.columns if c in ("pool_key_hash", "token", "token0", "token1")])

    def _replace(self, df: DataFrame, old: str, new: str, columns) -> DataFrame:
        out = df
        for c in columns:
            names = self.names.select(F.col(old).alias(c), F.col(new).alias("_new"))
            out = out.join(names, c, "left").drop(c).withColumnRenamed("_new", c)
        return out.select(*df.columns)


def refresh_rollups(spark: SparkSession, store, out: str, since) -> None:
    """Recompute rollup hours from ``since`` (all hours when ``None``) and
    replace them in the stored rollups, keeping earlier hours."""
    work_dir(spark)
    short = ShortNames(store.pool_keys())
    pk = materialize(short.shorten(store.pool_keys(), "key_hash", "token0", "token1"))

    def ev(kind: str) -> DataFrame:
        return short.shorten(store.events(kind), "pool_key_hash")

    fresh = {
        "hourly_volume_by_token": rollups.hourly_volume_by_token(ev("swaps"), ev("fees_accumulated"), pk, since, by_hour=True),
        "hourly_revenue_by_token": rollups.hourly_revenue_by_token(ev("position_updates"), pk, since, by_hour=True),
        "hourly_price_data": rollups.hourly_price_data(ev("swaps"), pk, since, by_hour=True),
        "hourly_tvl_delta_by_token": rollups.hourly_tvl_delta_by_token(
            ev("swaps"), ev("position_updates"), ev("position_fees_collected"), ev("fees_accumulated"), pk, since, by_hour=True),
    }
    for name, df in fresh.items():
        _replace_hours(spark, f"{out}/rollups/{name}", short.restore(df), since)


def write_snapshots(snapshots: dict[str, DataFrame], out: str, tip_block: int | None) -> None:
    for name, df in snapshots.items():
        write_table(df.withColumn("tip_block", F.lit(tip_block).cast("bigint")), f"{out}/snapshots/{name}")


def state_snapshots(pk: DataFrame, ev) -> dict[str, DataFrame]:
    """Pool, TWAMM and oracle states over the events that ``ev`` gives for a kind."""
    ps = materialize(state.pool_states(pk, ev("pool_initializations"), ev("swaps"), ev("position_updates")))
    twamm = state.twamm_pool_states(pk, ev("twamm_virtual_order_executions"), ev("twamm_order_updates"), ps)
    return {
        "pool_states": ps,
        "twamm_pool_states": twamm,
        "twamm_sale_rate_deltas_ahead": state.twamm_sale_rate_deltas_ahead(state.twamm_sale_rate_deltas(ev("twamm_order_updates")), twamm),
        "oracle_pool_states": state.oracle_pool_states(ev("oracle_snapshots"), pk),
    }


def refresh_snapshots(spark: SparkSession, store, out: str, now=LIVE_STATS_NOW, ticks: DataFrame | None = None,
                      states: dict[str, DataFrame] | None = None) -> None:
    """Rewrite the snapshots in dependency order, stamped with the tip block.

    ``ticks`` and ``states`` may pass an already maintained tick table and state snapshots.
    What several snapshots follow from is computed once."""
    pk = store.pool_keys()
    ev = store.events
    stored = {n: spark.read.parquet(f"{out}/rollups/{n}").drop("date") for n in ROLLUPS}
    tip_block, tip_time = store.tip()
    if ticks is None:
        ticks = materialize(state.tick_liquidity_incremental(None, ev("position_updates")))
    medians = materialize(analytics.pair_median_ticks(ev("swaps"), pk))
    curve = materialize(analytics.liquidity_curve(ticks))
    snaps = (states or state_snapshots(pk, ev)) | {
        "tick_liquidity": ticks,
        "net_tick_liquidity": state.tick_liquidity(ev("position_updates")),
        "last_24h_pool_stats": analytics.last_24h_pool_stats(
            pk, stored["hourly_volume_by_token"], stored["hourly_tvl_delta_by_token"], now),
        "token_pair_realized_volatility": analytics.token_pair_realized_volatility(
            rollups.hourly_pair_price(stored["hourly_price_data"]), F.lit(tip_time).cast("timestamp")),
        "pair_median_ticks": medians,
        "liquidity_curve": curve,
        "pool_market_depth": analytics.pool_market_depth(pk, medians, curve),
    }
    write_snapshots(snaps, out, tip_block)


def refresh_store(spark: SparkSession, store, out: str, since, now=LIVE_STATS_NOW) -> None:
    """Recompute rollup hours from ``since``, then rewrite the state and
    analytics snapshots, in dependency order, stamped with the tip block."""
    refresh_rollups(spark, store, out, since)
    refresh_snapshots(spark, store, out, now)


def refresh_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sync the store, refresh rollups from its earliest hour and rewrite the
    snapshots; returns the stored hourly volume rows."""
    out = out or default_store_dir(spark, root, "store")
    sync_from_export(spark, root, out)
    store = StoredStore(spark, out)
    first = store.events("swaps").agg(F.min("block_time")).scalar()
    for k in ("fees_accumulated", "position_updates", "position_fees_collected"):
        first = F.least(first, store.events(k).agg(F.min("block_time")).scalar())
    since = F.date_trunc("hour", first)
    refresh_store(spark, store, out, since)
    return spark.read.parquet(f"{out}/rollups/hourly_volume_by_token").drop("date")


def refresh_since(spark: SparkSession, path: str, since: str | None = None) -> None:
    """Refresh a written store as it stands: rollup hours from ``since`` (a UTC
    time; all hours without it) and the snapshots.  Earlier hours stay.  After a
    refresh that was stopped halfway, run it without ``since``."""
    hour = None if since is None else F.date_trunc("hour", F.lit(since).cast("timestamp"))
    refresh_store(spark, StoredStore(spark, path), path, hour)


def open_store(spark: SparkSession, path: str) -> DataFrame:
    """Make every table, rollup and snapshot of a written store readable in SQL
    under its name, and list them with their numbers of rows.

    The store itself is only read.
    """
    # Tables by date can be without files, so their columns are stated.
    stated = {kind: schemas.event_ddl(kind) for kind in schemas.EVENT_KINDS} | {"event_keys": ENVELOPE_DDL}
    counts = None
    for name, folder in RELATIONS.items():
        reader = spark.read.schema(stated[name]) if name in stated else spark.read
        reader.parquet(f"{path}/{folder}").drop("date", "tip_block").createOrReplaceTempView(name)
        count = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation"), "row_count")
        counts = count if counts is None else counts.unionByName(count)
    return counts


def store_sql_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refresh a store and open it for SQL."""
    out = out or default_store_dir(spark, root, "store")
    refresh_tables(spark, root, out)
    return open_store(spark, out)


# ------------------------------------------------------------------ rollback


def _truncate_after(spark: SparkSession, path: str, ddl: str, cursor: int) -> None:
    """Drop rows of blocks above ``cursor``, and only those, from a table partitioned by block date.

    Only the partitions that hold such rows are rewritten (rows without a time have one of their own).
    """
    df = spark.read.schema(ddl + ", block_date date").parquet(path)
    above = F.coalesce(F.col("block_number") > F.lit(cursor), F.lit(False))
    dates = materialize(df.filter(above).select(F.col("block_date").alias("hit")).distinct())
    hits = {r[0] for r in dates.collect()}  # a table has one for each day
    if not hits:
        return
    kept = materialize(df.join(dates, F.col("block_date").eqNullSafe(F.col("hit")), "left_semi").filter(~above))
    (kept.write.mode("overwrite").option("compression", COMPRESSION).option("partitionOverwriteMode", "dynamic")
        .partitionBy("block_date").parquet(path))
    empty_dates(spark, path, ddl, list(hits - {r[0] for r in kept.select("block_date").distinct().collect()}))


def rollback_store(spark: SparkSession, path: str, cursor: int) -> None:
    """Undo every block above ``cursor`` in a written store: delete their
    events, envelopes, headers and registrations, rebuild the tick table and the
    state snapshots from what is kept, and record the resume cursor.  Pool keys
    stay.  Every table follows from the kept events, so a rollback that stopped
    halfway can be run again, and a second one changes nothing."""
    work_dir(spark)
    store = StoredStore(spark, path)
    for kind in schemas.EVENT_KINDS:
        _truncate_after(spark, f"{path}/{kind}", schemas.event_ddl(kind), cursor)
    _truncate_after(spark, f"{path}/event_keys", ENVELOPE_DDL, cursor)
    blocks = materialize(spark.read.parquet(f"{path}/blocks").filter(F.col("number") <= F.lit(cursor)))
    write_table(blocks, f"{path}/blocks")
    registrations = materialize(spark.read.parquet(f"{path}/registrations").filter(F.col("block_number") <= F.lit(cursor)))
    write_table(registrations, f"{path}/registrations")
    pk, ev = store.pool_keys(), store.events
    write_table(state.tick_liquidity_incremental(None, ev("position_updates")), f"{path}/ticks")
    write_snapshots(state_snapshots(pk, ev), path, cursor)
    write_table(spark.range(1).select(F.lit(cursor).cast("bigint").alias("block_number")), f"{path}/cursor")


def rollback_to_block(spark: SparkSession, root: str, out: str | None = None,
                      cursor: int = ROLLBACK_CURSOR) -> DataFrame:
    """Sync the combined store, roll it back to ``cursor`` and return the
    stored tick table afterwards."""
    out = out or default_store_dir(spark, root, "rollback")
    sync_from_export(spark, root, out)
    rollback_store(spark, out, cursor)
    return spark.read.parquet(f"{out}/ticks")
