"""Structured Streaming over the landed block feed.

Feed files land in ``seq`` order and are read with ``readStream``; each
micro-batch is applied in ``foreachBatch`` to an append-only store:

* ``messages/batch=N``   the batch's raw messages (the bronze copy);
* ``retracted/batch=N``  data messages cut away by this batch, with the batch they came in;
* ``events/<kind>/batch=N``, ``rejects/batch=N`` and ``event_keys/batch=N``  typed
  rows, quarantined logs and envelopes of the batch (events also by block date);
* ``ticks/part=K/v=N``   the tick table, split into hash parts by pool; a
  batch writes a new version only of the parts it changes (signed fold);
* ``volume/part=K/v=N``  hourly volume state, likewise (with a contribution
  count so that fully retracted cells disappear).

Every write replaces exactly the partitions of its batch id, so a batch that
is replayed after a restart rewrites the same rows, and each batch reads only
state from earlier batch ids.  Reorgs have no depth limit: a retraction is a
set of ``seq`` values plus negated rows folded into the aggregates, never a
watermark.  Current event tables are the written events without retracted
messages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope import schemas
from poolscope.functions.wide import DEC, lit_dec
from poolscope.operators import chain, decode, rollups, state
from poolscope.session import apply_required_conf, materialize, path_exists, work_dir
from poolscope.sources import tables

TICK_DDL = ("pool_key_hash string, tick int, net_liquidity_delta_diff decimal(38,0), "
            "total_liquidity_on_tick decimal(38,0)")
VOLUME_DDL = ("pool_key_hash string, hour timestamp, token string, volume decimal(38,0), fees decimal(38,0), "
              "swap_count bigint, n bigint")
HEADER_DDL = "seq bigint, kind string, block_number bigint, block_hash string, block_time timestamp, batch bigint"
POOL_KEY_DDL = ("key_hash string, core_address string, pool_id string, token0 string, token1 string, fee decimal(20,0), "
                "tick_spacing int, extension string, batch bigint")
CUTS_DDL = "seq bigint, removed_by bigint, batch bigint"
RETRACT_DDL = "seq bigint, block_number bigint, in_batch bigint, batch bigint"
ENVELOPE_DDL = ", ".join(f"{c} {schemas.column_type(c)}" for c in schemas.ENVELOPE)
REJECT_DDL = "seq bigint, log_position int, event_id bigint, kind string, reason string, data string, batch bigint"


def feed_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed as a stream; ``landing`` is a folder or glob of Parquet files."""
    reader = spark.readStream.schema(schemas.FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def write_batch(df: DataFrame, path: str, col: str, value: int, dated: bool = False) -> None:
    """Write a batch's partition; ``dated`` rows are split by block date inside it."""
    df = df.withColumn(col, F.lit(value).cast("bigint"))
    if dated:
        df = df.withColumn("block_date", F.to_date("block_time"))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*([col, "block_date"] if dated else [col])).parquet(path))


@dataclass
class StreamStore:
    """Folder layout and readers of a streamed store."""

    spark: SparkSession
    root: str
    out: str

    def read(self, name: str, ddl: str) -> DataFrame:
        path = f"{self.out}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(path)

    def headers(self, upto: int) -> DataFrame:
        return self.read("messages", HEADER_DDL).filter(F.col("batch") <= upto)

    def retracted(self, upto: int) -> DataFrame:
        return self.read("retracted", RETRACT_DDL).filter(F.col("batch") <= upto)

    def live_messages(self, upto: int) -> DataFrame:
        """Headers of the data messages that nothing up to this batch cut away."""
        return self.headers(upto).filter(F.col("kind") == "data").join(self.retracted(upto).select("seq"), "seq", "left_anti")

    def events_all(self, name: str, upto: int) -> DataFrame:
        """All written rows of an event kind, or of ``event_keys``, removed ones too."""
        columns = schemas.event_ddl(name) if name in schemas.EVENT_COLUMNS else ENVELOPE_DDL
        folder = f"events/{name}" if name in schemas.EVENT_COLUMNS else name
        return self.read(folder, columns + ", seq bigint, batch bigint, block_date date").filter(F.col("batch") <= upto)

    def first_retracted(self, gone: DataFrame, batch: int) -> int:
        """The first batch that any message in ``gone`` came in; the one after ``batch`` if there is none."""
        first = gone.agg(F.min("in_batch")).first()[0]
        return batch + 1 if first is None else first

    def retracted_events(self, kind: str, batch: int, gone: DataFrame, first: int) -> DataFrame:
        """Events of the messages that ``batch`` cut away.  Batches before ``first`` are not
        read, so without a reorg this costs nothing."""
        return self.events_all(kind, batch).filter(F.col("batch") >= first).join(gone.select("seq"), "seq", "left_semi")

    def current_rows(self, name: str, upto: int) -> DataFrame:
        """The rows of ``events_all`` whose messages were not cut away, with their block date."""
        columns = schemas.EVENT_COLUMNS.get(name, schemas.ENVELOPE)
        return self.events_all(name, upto).join(self.retracted(upto).select("seq"), "seq", "left_anti").select(*columns, "block_date")

    def events(self, kind: str, upto: int | None = None) -> DataFrame:
        """Current events of the streamed feed."""
        return self.current_rows(kind, self.last_batch() if upto is None else upto).drop("block_date")

    def rejects(self, upto: int | None = None) -> DataFrame:
        upto = self.last_batch() if upto is None else upto
        gone = self.retracted(upto).select("seq")
        return self.read("rejects", REJECT_DDL).filter(F.col("batch") <= upto).join(gone, "seq", "left_anti")

    def blocks(self, upto: int | None = None) -> DataFrame:
        """Headers of the blocks that were not cut away."""
        upto = self.last_batch() if upto is None else upto
        return self.live_messages(upto).select(F.col("block_number").alias("number"), F.coalesce(F.lower("block_hash"), F.lit(chain.ZERO_HASH)).alias("hash"),
                            F.col("block_time").alias("time"))

    def mark(self, name: str, batch: int) -> None:
        """Record that a step of a batch is complete, after its last write."""
        write_batch(self.spark.range(1), f"{self.out}/{name}", "v", batch)

    def last_done(self, name: str, before: int) -> int | None:
        """The last batch below ``before`` that ``mark`` recorded."""
        return self.read(name, "id bigint, v bigint").filter(F.col("v") < before).agg(F.max("v")).first()[0]

    def version(self, name: str, ddl: str, batch: int | None) -> DataFrame:
        """A state table as the given batch left it, which may be without rows."""
        return self.read(name, ddl + ", v bigint").filter(F.col("v") == F.lit(batch)).drop("v")

    def last_batch(self) -> int:
        v = self.read("messages", HEADER_DDL).agg(F.max("batch")).first()[0]
        return -1 if v is None else int(v)


def log_messages(store: StreamStore, msgs: DataFrame, b: int) -> DataFrame:
    """Write a batch's message headers and its retraction set, which is returned:
    earlier live blocks at or above the batch's smallest cut, and messages of the
    batch that its later ones cut."""
    write_batch(msgs.drop("logs"), f"{store.out}/messages", "batch", b)
    later = chain.later_min_cut(msgs.select("seq", "kind", "block_number")).select("seq", "kind", "block_number", "cut", "later_cut")
    gone_prev = store.live_messages(b - 1).filter(F.col("block_number") >= later.agg(F.min("cut")).scalar()).select(
        "seq", "block_number", F.col("batch").alias("in_batch"))
    gone_now = later.filter((F.col("kind") == "data") & F.col("later_cut").isNotNull()
                            & (F.col("block_number") >= F.col("later_cut"))).select(
        "seq", "block_number", F.lit(b).cast("bigint").alias("in_batch"))
    gone = materialize(gone_prev.unionByName(gone_now))
    write_batch(gone, f"{store.out}/retracted", "batch", b)
    return gone


def log_cuts(store: StreamStore, msgs: DataFrame, gone: DataFrame, b: int) -> None:
    """Keep which message of the batch cut away each message in ``gone``."""
    # Those of earlier batches stood together until now, so only this batch's cuts reach them.
    header = ("seq", "kind", "block_number", "block_hash")
    heads = store.headers(b - 1).join(gone.select("seq"), "seq", "left_semi").select(*header).unionByName(msgs.select(*header))
    cuts = chain.reorg_retractions(heads).where("removed_by_seq IS NOT NULL").select("seq", F.col("removed_by_seq").alias("removed_by"))
    write_batch(cuts, f"{store.out}/cuts", "batch", b)


STATE_PARTS = 64


class PartedState:
    """An aggregated state table split into hash parts by pool, each part
    versioned by the batch that last changed it.

    A batch rewrites only the parts its changes touch (``part=k/v=batch``);
    the current table is the latest version of every part.  Each written part
    carries a marker row (null pool), so a part that folds down to nothing
    still supersedes its older versions.
    """

    def __init__(self, store: StreamStore, name: str, ddl: str):
        self.store, self.name, self.ddl = store, name, ddl

    @staticmethod
    def part_of(pool: str = "pool_key_hash"):
        return F.pmod(F.xxhash64(F.col(pool)), F.lit(STATE_PARTS)).cast("int")

    def _all(self) -> DataFrame:
        return self.store.read(self.name, self.ddl + ", part int, v bigint")

    def current(self, upto: int, parts: DataFrame | None = None, keep_part: bool = False) -> DataFrame:
        df = self._all().filter(F.col("v") <= upto)
        if parts is not None:
            df = df.join(parts, "part", "left_semi")
        latest = df.groupBy(F.col("part").alias("lp")).agg(F.max("v").alias("lv"))
        cur = df.join(latest, (F.col("part") == F.col("lp")) & (F.col("v") == F.col("lv")), "left_semi")
        cur = cur.filter(F.col("pool_key_hash").isNotNull()).drop("v")
        return cur if keep_part else cur.drop("part")

    def has_versions(self, before: int) -> bool:
        return self._all().filter(F.col("v") < before).limit(1).count() > 0

    def update(self, changes: DataFrame, fold, b: int, initial: DataFrame | None = None) -> None:
        """Fold ``changes`` (rows of the state's shape) into the parts they touch.

        ``fold`` maps the union of old and new rows to the new state rows.
        ``initial`` seeds every part when no earlier version exists."""
        changes = changes.withColumn("part", self.part_of())
        if initial is not None and not self.has_versions(b):
            changes = changes.unionByName(initial.withColumn("part", self.part_of()))
        touched = materialize(changes.select("part").distinct())
        prev = self.current(b - 1, touched, keep_part=True)
        new = fold(prev.unionByName(changes)).withColumn("part", self.part_of())
        cols = [c.split()[0] for c in self.ddl.split(", ")]
        markers = touched.select(*[F.lit(None).cast(t).alias(c) for c, t in
                                   (x.split(" ", 1) for x in self.ddl.split(", "))], "part")
        out = new.select(*cols, "part").unionByName(markers)
        (out.withColumn("v", F.lit(b).cast("bigint")).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("part", "v")
            .parquet(f"{self.store.out}/{self.name}"))


class FeedStreamProcessor:
    """Applies feed micro-batches to a :class:`StreamStore`.

    Only the event ``kinds`` asked for are routed, decoded and stored (pools
    are always followed).  ``fold_ticks`` and ``fold_volume`` keep the signed
    aggregates current;
    ``on_batch`` runs after each batch with the store and batch id (used to
    refresh rollups and snapshots).
    """

    def __init__(self, spark: SparkSession, root: str, out: str, fold_ticks: bool = True,
                 fold_volume: bool = True, on_batch=None, kinds=tuple(schemas.EVENT_KINDS)):
        apply_required_conf(spark)
        work_dir(spark)
        self.store = StreamStore(spark, root, out)
        self.spark, self.root, self.out = spark, root, out
        self.fold_ticks, self.fold_volume, self.on_batch = fold_ticks, fold_volume, on_batch
        self.deployments = tables.read_deployments(spark, root)
        self.kinds = kinds
        self.routes = chain.route_table(spark, self.deployments).filter(F.col("kind").isin("pool_initializations", *kinds))
        self.export_pools = tables.read_export_pool_keys(spark, root)
        self.export_regs = tables.read_export_events(spark, root, "extension_registrations")

    # ---------------------------------------------------------------- batch
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, int(batch_id))

    def process(self, batch: DataFrame, b: int) -> None:
        spark, st = self.spark, self.store
        msgs = materialize(batch.select(*schemas.FEED_SCHEMA.fieldNames()))
        gone = log_messages(st, msgs, b)

        # decode every data message of the batch
        routed = materialize(chain.route_logs(chain.read_logs(msgs), self.routes), partition_by="kind")
        pools = self._pools(routed, b)
        regs = self._registrations(routed, b) if set(self.kinds) & set(decode.TWAMM_KINDS) else None
        rejects = None
        for kind in self.kinds:
            decoded = decode.decode_with_reasons(routed, kind, pools, regs)
            write_batch(decode.events_of(decoded, kind, extra=("seq",)), f"{self.out}/events/{kind}", "batch", b, dated=True)
            r = decode.rejects_of(decoded)
            rejects = r if rejects is None else rejects.unionByName(r)
        write_batch(rejects, f"{self.out}/rejects", "batch", b)
        write_batch(routed.filter(F.col("kind").isin(*self.kinds)).select(*schemas.ENVELOPE, "seq"), f"{self.out}/event_keys", "batch", b, dated=True)

        first = st.first_retracted(gone, b)
        if self.fold_ticks:
            inserted = st.events_all("position_updates", b).filter(F.col("batch") == b)
            deleted = st.retracted_events("position_updates", b, gone, first)
            changes = state.tick_changes(inserted).unionByName(
                state.tick_changes(deleted.withColumn("_sign", lit_dec(-1)), "_sign")).select(
                "pool_key_hash", "tick", F.col("net").alias("net_liquidity_delta_diff"),
                F.col("total").alias("total_liquidity_on_tick"))
            export_ticks = state.tick_liquidity_incremental(
                None, tables.read_export_events(spark, self.root, "position_updates",
                                                ["pool_key_hash", "lower_bound", "upper_bound", "liquidity_delta"]))

            def fold_ticks(rows: DataFrame) -> DataFrame:
                return rows.groupBy("pool_key_hash", "tick").agg(
                    F.sum("net_liquidity_delta_diff").cast(DEC).alias("net_liquidity_delta_diff"),
                    F.sum("total_liquidity_on_tick").cast(DEC).alias("total_liquidity_on_tick"),
                ).filter(F.col("total_liquidity_on_tick") != lit_dec(0))

            PartedState(st, "ticks", TICK_DDL).update(changes, fold_ticks, b, initial=export_ticks)
        if self.fold_volume:
            self._fold_volume(b, gone, first, pools)
        if self.on_batch is not None:
            self.on_batch(st, b, gone, msgs)

    def _pools(self, routed: DataFrame, b: int) -> DataFrame:
        """Export pools plus every initialization received so far."""
        inits = decode.decode_kind(routed, "pool_initializations")
        new_keys = decode.pool_keys_from_inits(inits).select(*schemas.POOL_KEY_COLUMNS)
        earlier = self.store.read("pool_keys", POOL_KEY_DDL).filter(F.col("batch") < b).drop("batch")
        write_batch(new_keys, f"{self.out}/pool_keys", "batch", b)
        return materialize(self.export_pools.unionByName(earlier).unionByName(new_keys).dropDuplicates(["key_hash"]))

    def _registrations(self, routed: DataFrame, b: int) -> DataFrame:
        """Export registrations plus those of feed messages that nothing up to this batch cuts away."""
        kind = "extension_registrations"
        new = decode.events_of(decode.decode_with_reasons(routed, kind), kind, extra=("seq",))
        earlier = self.store.events_all(kind, b - 1).drop("batch", "block_date")
        current = new.unionByName(earlier).join(self.store.retracted(b).select("seq"), "seq", "left_anti").drop("seq")
        return materialize(self.export_regs.unionByName(current).dropDuplicates(["event_id"]))

    def _fold_volume(self, b: int, gone: DataFrame, first: int, pools: DataFrame) -> None:
        st = self.store

        def signed(sw: DataFrame, fa: DataFrame, sign: int) -> DataFrame:
            rows = rollups.volume_rows(sw, fa, pools)
            s = lit_dec(sign)
            return rows.select("pool_key_hash", "hour", "token", (F.col("volume") * s).cast(DEC).alias("volume"),
                               (F.col("fees") * s).cast(DEC).alias("fees"),
                               (F.col("swap_count") * F.lit(sign)).alias("swap_count"),
                               F.lit(sign).cast("bigint").alias("n"))

        sw_all, fa_all = st.events_all("swaps", b), st.events_all("fees_accumulated", b)
        ins = signed(sw_all.filter(F.col("batch") == b), fa_all.filter(F.col("batch") == b), 1)
        dele = signed(st.retracted_events("swaps", b, gone, first), st.retracted_events("fees_accumulated", b, gone, first), -1)
        changes = ins.unionByName(dele)

        def fold_volume(rows: DataFrame) -> DataFrame:
            return rows.groupBy("pool_key_hash", "hour", "token").agg(
                F.sum("volume").cast(DEC).alias("volume"), F.sum("fees").cast(DEC).alias("fees"),
                F.sum("swap_count").alias("swap_count"), F.sum("n").alias("n")).filter(F.col("n") != 0)

        PartedState(st, "volume", VOLUME_DDL).update(changes, fold_volume, b)


def run_stream(spark: SparkSession, landing: str, processor: FeedStreamProcessor, checkpoint: str,
               files_per_trigger: int | None = None) -> None:
    """Process every landed file, resuming from ``checkpoint`` if it exists."""
    q = (feed_stream(spark, landing, files_per_trigger).writeStream
         .foreachBatch(processor).option("checkpointLocation", checkpoint).start())
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()


def current_ticks(store: StreamStore) -> DataFrame:
    return PartedState(store, "ticks", TICK_DDL).current(store.last_batch())


def current_volume(store: StreamStore) -> DataFrame:
    return PartedState(store, "volume", VOLUME_DDL).current(store.last_batch()).drop("n")


def kind_counts(store: StreamStore) -> DataFrame:
    """Events and rejects per routed kind in the current store."""
    parts = [store.events(k).select(F.lit(k).alias("kind"), F.lit(1).alias("e"), F.lit(0).alias("r"))
             for k in schemas.EVENT_KINDS]
    parts.append(store.rejects().select("kind", F.lit(0).alias("e"), F.lit(1).alias("r")))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("kind").agg(F.sum("e").cast("bigint").alias("events"),
                                    F.sum("r").cast("bigint").alias("rejects"))
