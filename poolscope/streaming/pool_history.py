"""The state of every pool after every message of the feed.

A pool's state after a message is the state that the message found, changed by
the pool's events in it.  What a message finds is the chain that its cut leaves:
the state after the last message that still counts.  Messages of one batch keep
these states on a stack; a cut that reaches below the batch goes back to a
stored state.  So a batch costs its own size, however deep a reorg goes, and it
makes no difference how many messages arrive at once.

Pools are followed under their core and pool id from their first event on, also
before their initialization arrives; they are listed once it has.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poolscope import schemas
from poolscope.functions import wide
from poolscope.operators import chain, decode
from poolscope.session import apply_required_conf, materialize, work_dir
from poolscope.sources import tables
from poolscope.streaming import snapshots
from poolscope.streaming.feed_stream import StreamStore, log_messages, write_batch

KINDS = ("pool_initializations", "swaps", "position_updates")
# The last four columns are of the last swap that left liquidity: its event, message and time (in microseconds), and the latest time of any such swap.
STATE = ("sqrt_ratio", "tick", "liquidity", "anchor_id", "anchor_is_swap", "last_update", "priced_id", "priced_seq", "priced_at", "latest_at")
STATE_DDL = ("pool string, seq bigint, sqrt_ratio string, tick int, liquidity string, anchor_id bigint, anchor_is_swap boolean, last_update bigint, "
             "priced_id bigint, priced_seq bigint, priced_at bigint, latest_at bigint")
POOLS_DDL = "pool string, pool_key_hash string, token0 string, token1 string, first_seq bigint, batch bigint"
# Batch and message under which the exported store's states are kept.
EXPORTED = -1
NO_CUT = 1 << 62
NEW_POOL = (None, None, 0, None, False, None, None, None, None, None)
# Order of a pool's rows: stored states, then for each message its header and its events.
STORED, HEADER, EVENT = 0, 1, 2


def _pool(core: str, pool_id: str):
    return F.concat(F.lower(core), F.lower(pool_id))


def change(state: tuple, row: dict) -> tuple:
    """A pool's state after one more event."""
    amount = int(row["amount"])
    if row["kind"] == "swaps":
        priced = state[6:]
        if amount:
            latest = max((t for t in (state[9], row["at"]) if t is not None), default=None)
            priced = (row["event_id"], row["seq"], row["at"], latest)
        return row["sqrt_ratio"], row["tick"], amount, row["event_id"], True, state[5], *priced
    if row["kind"] == "pool_initializations":
        return state if state[4] else (row["sqrt_ratio"], row["tick"], 0, row["event_id"], False, *state[5:])
    held = state[2] + amount if state[3] is not None and row["lower_bound"] <= state[1] < row["upper_bound"] else state[2]
    return (*state[:2], held, *state[3:5], row["event_id"], *state[6:])


def _follow(batches):
    """States after each message, from rows in the order of pool, message, role and event."""
    pool, stored, stack, message, state = None, {}, [], None, NEW_POOL

    def closed() -> list[tuple]:
        """The finished message's state, which later ones find."""
        if message is None or message["block_number"] is None or message["kind"] != "data":
            return []
        stack.append((message["block_number"], state))
        return [(pool, message["seq"], *state[:2], str(state[2]), *state[3:])]

    types = [pa.string(), pa.int64(), pa.string(), pa.int32(), pa.string(), pa.int64(), pa.bool_(), *[pa.int64()] * 5]
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if row["pool"] != pool:
                found += closed()
                pool, stored, stack, message = row["pool"], {}, [], None
            if row["role"] == STORED:
                stored[row["found_seq"]] = tuple(int(row[c]) if c == "liquidity" else row[c] for c in STATE)
            elif row["role"] == HEADER:
                found += closed()
                message = row
                while stack and row["cut"] is not None and stack[-1][0] >= row["cut"]:
                    stack.pop()
                state = stack[-1][1] if stack else stored.get(row["found_seq"], NEW_POOL)
            else:
                state = change(state, row)
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(types)], [c.split()[0] for c in STATE_DDL.split(", ")])
    last = closed()
    yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in last], t) for i, t in enumerate(types)], [c.split()[0] for c in STATE_DDL.split(", ")])


@dataclass
class Followed:
    """A batch's messages, the earlier and own ones that it cut away, its events, and
    the condition that selects stored rows of the messages that it continues from."""

    messages: DataFrame
    gone: DataFrame
    events: DataFrame
    found: Column


class PoolHistory:
    """Keeps the states after each message under ``out``, for ``foreachBatch``."""

    def __init__(self, spark: SparkSession, root: str, out: str):
        apply_required_conf(spark)
        work_dir(spark)
        self.spark, self.root, self.store = spark, root, StreamStore(spark, root, out)
        self.routes = chain.route_table(spark, tables.read_deployments(spark, root)).where(F.col("kind").isin(*KINDS))

    def _begin(self) -> None:
        """Keep the exported pools and their states, before the first batch."""
        if self.store.last_done("begun", 1) is not None:
            return
        pools = tables.read_export_pool_keys(self.spark, self.root)
        ids = pools.select(F.col("key_hash").alias("pool_key_hash"), _pool("core_address", "pool_id").alias("pool"), "token0", "token1")
        states = snapshots.pool_state_from_scratch(pools, *(tables.read_export_events(self.spark, self.root, k) for k in KINDS))
        at = F.unix_micros("block_time")
        priced = tables.read_export_events(self.spark, self.root, "swaps", ["pool_key_hash", "block_time", "liquidity_after"]).where("liquidity_after != 0").groupBy(
            "pool_key_hash").agg(F.max(F.struct("event_id", at.alias("at"))).alias("last"), F.max(at).alias("latest_at"))
        exported = F.lit(EXPORTED).cast("bigint")
        states = states.join(ids, "pool_key_hash").join(priced, "pool_key_hash", "left").select(
            "pool", exported.alias("seq"), "sqrt_ratio", "tick", F.col("liquidity").cast("string").alias("liquidity"), "anchor_id",
            "anchor_is_swap", F.col("last_liquidity_update_event_id").alias("last_update"), F.col("last.event_id").alias("priced_id"),
            F.when(F.col("last").isNotNull(), exported).alias("priced_seq"), F.col("last.at").alias("priced_at"), "latest_at")
        write_batch(states, f"{self.store.out}/states", "batch", EXPORTED)
        write_batch(ids.withColumn("first_seq", F.lit(EXPORTED).cast("bigint")), f"{self.store.out}/pools", "batch", EXPORTED)
        self.store.mark("begun", 0)

    def _events(self, msgs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The batch's events in one shape, and the pools that it initializes."""
        routed = materialize(chain.route_logs(chain.read_logs(msgs), self.routes), partition_by="kind")
        inits = decode.decode_kind(routed, "pool_initializations")
        shapes = {
            "pool_initializations": (inits.withColumn("sqrt_ratio", wide.compact_sqrt_ratio(F.col("sqrt_ratio"))), "sqrt_ratio", "tick", F.lit("0")),
            "swaps": (decode.decode_kind(routed, "swaps"), "sqrt_ratio_after", "tick_after", F.col("liquidity_after")),
            "position_updates": (decode.decode_kind(routed, "position_updates"), None, None, F.col("liquidity_delta")),
        }
        events = None
        for kind, (rows, ratio, tick, amount) in shapes.items():
            bounds = [F.col(c) if kind == "position_updates" else F.lit(None).cast("int").alias(c) for c in ("lower_bound", "upper_bound")]
            part = rows.where(~F.col("_short") & F.col("_range_ok")).select(
                _pool("emitter", "pool_id").alias("pool"), "seq", F.lit(kind).alias("kind"), "event_id",
                (F.col(ratio) if ratio else F.lit(None)).cast("string").alias("sqrt_ratio"), (F.col(tick) if tick else F.lit(None)).cast("int").alias("tick"),
                amount.cast("string").alias("amount"), *bounds, F.unix_micros("block_time").alias("at"))
            events = part if events is None else events.unionByName(part)
        first = inits.where(~F.col("_short")).groupBy(_pool("emitter", "pool_id").alias("pool")).agg(F.min("seq").alias("first_seq"))
        keys = decode.pool_keys_from_inits(inits).select(_pool("core_address", "pool_id").alias("pool"), F.col("key_hash").alias("pool_key_hash"), "token0", "token1")
        return events, keys.join(first, "pool")

    def __call__(self, batch: DataFrame, b: int) -> None:
        self.follow(batch, int(b))

    def follow(self, batch: DataFrame, b: int) -> Followed:
        """Write the states after each message of a batch."""
        self._begin()
        store = self.store
        msgs = materialize(batch.select(*schemas.FEED_SCHEMA.fieldNames()))
        gone = log_messages(store, msgs, b)
        events, pools = self._events(msgs)
        write_batch(pools, f"{store.out}/pools", "batch", b)

        # The message of an earlier batch that each message would go back to if nothing of this batch were left before it.
        cut = chain.message_cut(F.col("kind"), F.col("block_number"))
        heads = msgs.select("seq", "kind", "block_number", cut.alias("cut"))
        heads = heads.withColumn("lowest", F.coalesce(F.min("cut").over(Window.orderBy("seq")), F.lit(NO_CUT)))
        live = store.live_messages(b - 1).select(F.col("seq").alias("live_seq"), F.col("block_number").alias("live_block"), F.col("batch").alias("live_batch"))
        reached = heads.select("lowest").distinct().join(live, F.col("live_block") < F.col("lowest"), "left").groupBy("lowest").agg(
            F.max(F.struct("live_seq", "live_batch")).alias("last"))
        none = F.lit(EXPORTED).cast("bigint")
        reached = materialize(reached.select("lowest", F.coalesce("last.live_seq", none).alias("found_seq"), F.coalesce("last.live_batch", none).alias("found_batch")))
        heads = materialize(heads.join(reached, "lowest").drop("lowest"))

        needed = reached.select("found_seq", "found_batch").distinct().collect()  # one row for each depth that a reorg reaches
        found = F.col("batch").isin([r["found_batch"] for r in needed]) & F.col("seq").isin([r["found_seq"] for r in needed])
        states = store.read("states", STATE_DDL + ", batch bigint").where(found)
        known = store.read("pools", POOLS_DDL).where(F.col("batch") <= b).select("pool")
        followed = known.union(states.select("pool")).union(events.select("pool")).distinct()
        rows = (states.select("pool", F.col("seq").alias("found_seq"), F.lit(STORED).alias("role"), F.lit(EXPORTED).cast("bigint").alias("seq"), *STATE)
                # Every pool has a row for every message, as in the result.
                .unionByName(followed.crossJoin(heads).select("*", F.lit(HEADER).alias("role")), allowMissingColumns=True)
                .unionByName(events.withColumn("role", F.lit(EVENT)), allowMissingColumns=True))
        rows = rows.drop("found_batch").repartition("pool").sortWithinPartitions("pool", "seq", "role", "event_id")
        write_batch(rows.mapInArrow(_follow, STATE_DDL), f"{store.out}/states", "batch", b)
        return Followed(msgs, gone, events, found)

    def states(self) -> DataFrame:
        """One row for each message with a block and each pool known by then."""
        upto = self.store.last_batch()
        pools = self.store.read("pools", POOLS_DDL).where(F.col("batch") <= upto).groupBy("pool", "pool_key_hash").agg(F.min("first_seq").alias("first_seq"))
        states = self.store.read("states", STATE_DDL + ", batch bigint").where((F.col("seq") != EXPORTED) & (F.col("batch") <= upto)).drop("batch")
        return states.join(pools, "pool").where(F.col("first_seq") <= F.col("seq")).select(
            "pool_key_hash", F.col("seq").alias("batch"), "sqrt_ratio", "tick", F.col("liquidity").cast("decimal(38,0)").alias("liquidity"),
            F.greatest("anchor_id", "last_update").alias("last_event_id"), F.col("last_update").alias("last_liquidity_update_event_id"))
