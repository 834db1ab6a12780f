"""The change log of the typed event tables: what each message of the feed adds and removes.

An event stands from its message to the one that cuts it away, and only while its
pool is known and its extension has one registration.  These spans follow from the
messages alone, not from how many arrive at once, and a span's ends are the changes.
A log whose pool or extension is not known yet waits, and is decoded again with
the next batch.

The tables lie under ``out`` by block date.  A batch writes again the dates that its
changes touch, and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poolscope import schemas
from poolscope.operators import chain, decode
from poolscope.session import apply_required_conf, materialize, work_dir
from poolscope.sources import tables
from poolscope.streaming.feed_stream import CUTS_DDL, StreamStore, log_cuts, log_messages, write_batch
from poolscope.streaming.published import rewrite_dates

POOLS_DDL = "key_hash string, core_address string, pool_id string, known_from bigint, batch bigint"
WAITING_DDL = ("seq bigint, log_position int, kind string, event_id bigint, block_number bigint, block_time timestamp, transaction_index int, "
               "event_index int, transaction_hash string, emitter string, topics array<string>, data string, batch bigint")
CHANGES_DDL = "seq bigint, kind string, event_id bigint, change string, block_date date, batch bigint"
REGISTRATIONS = "extension_registrations"
# Stands for the message of everything exported, before the feed's first.
EXPORTED = -1


class EventChanges:
    """Keeps the tables and their change log under ``out``, for ``foreachBatch``."""

    def __init__(self, spark: SparkSession, root: str, out: str):
        apply_required_conf(spark)
        work_dir(spark)
        self.spark, self.out, self.store = spark, out, StreamStore(spark, root, f"{out}/log")
        self.routes = chain.route_table(spark, tables.read_deployments(spark, root))
        self.export_pools = tables.read_export_pool_keys(spark, root).select("key_hash", "core_address", "pool_id", F.lit(EXPORTED).cast("bigint").alias("known_from"))
        self.export_regs = tables.read_export_events(spark, root, REGISTRATIONS)

    def __call__(self, batch: DataFrame, b: int) -> None:
        store, b = self.store, int(b)
        msgs = materialize(batch.select(*schemas.FEED_SCHEMA.fieldNames()))
        gone = log_messages(store, msgs, b)
        log_cuts(store, msgs, gone, b)
        new = chain.route_logs(chain.read_logs(msgs), self.routes)
        waiting = store.read("waiting", WAITING_DDL).where(F.col("batch") == b - 1).drop("batch")
        logs = materialize(new.unionByName(waiting), partition_by="kind")
        self._decode(logs, b)

        begin = msgs.agg(F.min("seq")).first()[0]
        if begin is None:
            return
        spans, first = materialize(self._registered(b)), store.first_retracted(gone, b)
        rows = self._rows(b)
        lost = rows.where((F.col("batch") >= first) & (F.col("batch") < b)).join(gone.select("seq"), "seq", "left_semi")
        # Events of earlier messages that stay, but whose extension was registered again or lost a registration.
        moved = spans.where((F.col("since") >= begin) | (F.col("until") >= begin)).select(F.col("extension").alias("emitter")).distinct()
        again = rows.where((F.col("batch") < b) & F.col("kind").isin(*decode.TWAMM_KINDS)).join(moved, "emitter", "left_semi").join(
            gone.select("seq"), "seq", "left_anti")
        touched = rows.where(F.col("batch") == b).unionByName(lost).unionByName(again)
        write_batch(self._ends(self._standing(touched, b, spans), begin), f"{store.out}/changes", "batch", b)

        dates: dict[str, dict] = {}
        mine = store.read("changes", CHANGES_DDL).where(F.col("batch") == b)
        for kind, date, lost in mine.groupBy("kind", "block_date").agg(F.max(F.col("change") == "delete")).collect():  # a few dates for each table
            dates.setdefault(kind, {})[date] = lost
        affected = mine.select("kind", F.col("block_date").alias("date")).distinct()
        on_dates = rows.join(affected, (rows["kind"] == affected["kind"]) & rows["block_date"].eqNullSafe(affected["date"]), "left_semi")
        now = materialize(self._standing(on_dates, b, spans).where("until IS NULL").select("kind", "seq", "event_id"))
        for kind, changed in dates.items():
            kept = store.events_all(kind, b).join(now.where(F.col("kind") == kind), ["seq", "event_id"], "left_semi")
            rewrite_dates(kept.select(*schemas.EVENT_COLUMNS[kind], "block_date"), f"{self.out}/{kind}", schemas.event_ddl(kind), changed)

    def _decode(self, logs: DataFrame, b: int) -> None:
        """Keep the typed rows of a batch's logs, and the logs that still wait for a pool or an extension."""
        store, waiting = self.store, None
        inits = decode.decode_kind(logs, "pool_initializations")
        first = inits.where("NOT _short").groupBy(F.col("emitter").alias("core_address"), "pool_id").agg(F.min("seq").alias("known_from"))
        write_batch(decode.pool_keys_from_inits(inits).join(first, ["core_address", "pool_id"]).select("key_hash", "core_address", "pool_id", "known_from"),
                    f"{store.out}/pools", "batch", b)
        pools, registrations = materialize(self._pools(b)), None
        # Registrations come first: TWAMM events need to know their extension's core.
        for kind in sorted(schemas.EVENT_KINDS, key=lambda k: k != REGISTRATIONS):
            decoded = decode.decode_with_reasons(logs, kind, pools, registrations)
            write_batch(decode.events_of(decoded, kind, extra=("seq",)), f"{store.out}/events/{kind}", "batch", b, dated=True)
            if kind == REGISTRATIONS:
                feed = store.events_all(kind, b).select("extension", "emitter")
                # All of an extension's registrations are with one core; how many count at a time is judged by their spans.
                registrations = materialize(self.export_regs.select("extension", "emitter").unionByName(feed).distinct())
            if kind in (*decode.CORE_POOL_KINDS, *decode.TWAMM_KINDS):
                part = decoded.where(F.col("_reason").isin(decode.NO_EXT, decode.NO_POOL)).select(*[c.split()[0] for c in WAITING_DDL.split(", ")[:-1]])
                waiting = part if waiting is None else waiting.unionByName(part)
        write_batch(waiting.join(store.retracted(b).select("seq"), "seq", "left_anti"), f"{store.out}/waiting", "batch", b)

    def _pools(self, b: int) -> DataFrame:
        """Every pool known by then, with the message that made it known."""
        feed = self.store.read("pools", POOLS_DDL).where(F.col("batch") <= b).drop("batch")
        return self.export_pools.unionByName(feed).groupBy("key_hash").agg(
            F.min_by("core_address", "known_from").alias("core_address"), F.min_by("pool_id", "known_from").alias("pool_id"), F.min("known_from").alias("known_from"))

    def _cuts(self, b: int) -> DataFrame:
        return self.store.read("cuts", CUTS_DDL).where(F.col("batch") <= b).select("seq", "removed_by")

    def _registered(self, b: int) -> DataFrame:
        """The spans of messages in which an extension has exactly one registration."""
        feed = self.store.events_all(REGISTRATIONS, b).join(self._cuts(b), "seq", "left").select("extension", "seq", "removed_by")
        exported = self.export_regs.select("extension", F.lit(EXPORTED).cast("bigint").alias("seq"), F.lit(None).cast("bigint").alias("removed_by"))
        ends = F.explode(F.array(F.struct(F.col("seq").alias("since"), F.lit(1).alias("n")), F.struct(F.col("removed_by").alias("since"), F.lit(-1).alias("n"))))
        steps = exported.unionByName(feed).select(F.lower("extension").alias("extension"), ends.alias("end")).select("extension", "end.*").where(
            "since IS NOT NULL").groupBy("extension", "since").agg(F.sum("n").alias("n")).where("n != 0")
        in_order = Window.partitionBy("extension").orderBy("since")
        return steps.select("extension", "since", F.lead("since").over(in_order).alias("until"), F.sum("n").over(in_order).alias("n")).where("n = 1").drop("n")

    def _rows(self, b: int) -> DataFrame:
        """All kept events in one narrow shape; ``row`` is a hash of all their columns."""
        found = None
        for kind in schemas.EVENT_KINDS:
            pool = F.col("pool_key_hash") if kind in (*decode.CORE_POOL_KINDS, *decode.TWAMM_KINDS) else F.lit(None).cast("string")
            part = self.store.events_all(kind, b).select(
                F.lit(kind).alias("kind"), "seq", "event_id", "emitter", pool.alias("pool_key_hash"), "block_date", "batch",
                F.sha2(F.to_json(F.struct(*schemas.EVENT_COLUMNS[kind])), 256).alias("row"))
            found = part if found is None else found.unionByName(part)
        return found

    def _standing(self, rows: DataFrame, b: int, spans: DataFrame) -> DataFrame:
        """Rows with the messages ``since`` which and ``until`` which they stand in their table, once for each such span."""
        known = self._pools(b).select(F.col("key_hash").alias("pool_key_hash"), "known_from")
        one = spans.select(F.col("extension").alias("emitter"), F.col("since").alias("one_since"), F.col("until").alias("one_until"))
        twamm = F.col("kind").isin(*decode.TWAMM_KINDS)
        # Only TWAMM events come from a registered extension that must have exactly one registration.
        placed = rows.where(~twamm).unionByName(rows.where(twamm).join(one, "emitter"), allowMissingColumns=True)
        return placed.join(self._cuts(b), "seq", "left").join(known, "pool_key_hash", "left").withColumns({
            "since": F.greatest("seq", "known_from", "one_since"), "until": F.least("removed_by", "one_until"),
        }).where("until IS NULL OR since < until")

    @staticmethod
    def _ends(standing: DataFrame, begin: int) -> DataFrame:
        """The ends of spans from message ``begin`` on; an equal row that leaves and comes back in one message is no change."""
        ends = F.explode(F.array(F.struct(F.col("since").alias("seq"), F.lit(1).alias("n")), F.struct(F.col("until").alias("seq"), F.lit(-1).alias("n"))))
        moves = standing.select("kind", "event_id", "block_date", "row", ends.alias("end")).select("kind", "event_id", "block_date", "row", "end.*")
        net = moves.where(F.col("seq") >= begin).groupBy("seq", "kind", "event_id", "block_date", "row").agg(F.sum("n").alias("n")).where("n != 0")
        return net.select("seq", "kind", "event_id", F.when(F.col("n") > 0, "insert").otherwise("delete").alias("change"), "block_date")

    def changes(self) -> DataFrame:
        return self.store.read("changes", CHANGES_DDL).where(F.col("batch") <= self.store.last_batch()).drop("batch")
