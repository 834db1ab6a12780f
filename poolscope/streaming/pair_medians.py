"""The median recent tick of every token pair after every message of the feed.

A pair's median depends on nothing but its last swap, the chain that leads to it
and the pools known by then.  So it is worked out once for each last swap and kept;
messages without a swap of the pair, and cuts that bring an older swap back,
take it from the messages that they continue from.

Swaps are kept as counts by pool, message, time and tick, split by date.  A batch
reads the counts of the hours before its new last swaps, not the swaps before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.operators import analytics
from poolscope.session import materialize
from poolscope.sources import tables
from poolscope.streaming.feed_stream import CUTS_DDL, log_cuts, write_batch
from poolscope.streaming.pool_history import EXPORTED, POOLS_DDL, STATE_DDL, Followed, PoolHistory

COUNTS_DDL = "pool string, seq bigint, block_time timestamp, tick int, c bigint, batch bigint, block_date date"
# What a pair's median follows from: its last swap and the message by which its latest pool was known.
LAST_SWAP = ("token0", "token1", "priced_seq", "priced_id", "known_by")
MEDIANS_DDL = ("token0 string, token1 string, priced_seq bigint, priced_id bigint, known_by bigint, seq bigint, "
               "median_tick double, last_tick int, batch bigint")
HOUR = 3600 * 10**6


class PairMedians(PoolHistory):
    """Keeps the medians after each message under ``out``, for ``foreachBatch``."""

    def __call__(self, batch: DataFrame, b: int) -> None:
        b = int(b)
        step = self.follow(batch, b)
        self._count(step, b)
        last = materialize(self._last_swaps(b))
        keys = last.select(*LAST_SWAP, "priced_at", "latest_at").distinct()
        kept = self.store.read("medians", MEDIANS_DDL).where(step.found).select(*LAST_SWAP, "median_tick", "last_tick").distinct()
        medians = self._medians(materialize(keys.join(kept, list(LAST_SWAP), "left_anti")), b).unionByName(kept)
        write_batch(last.select(*LAST_SWAP, "seq").join(medians, list(LAST_SWAP)), f"{self.store.out}/medians", "batch", b)

    def _count(self, step: Followed, b: int) -> None:
        """Keep the batch's swaps as counts, and which message cut away which."""
        store = self.store
        if store.last_done("counted", 1) is None:
            swaps = tables.read_export_events(self.spark, self.root, "swaps", ["pool_key_hash", "block_time", "tick_after", "liquidity_after"])
            pools = store.read("pools", POOLS_DDL).where(F.col("batch") == EXPORTED).select("pool", "pool_key_hash")
            exported = swaps.where("liquidity_after != 0").join(pools, "pool_key_hash").groupBy(
                "pool", F.lit(EXPORTED).cast("bigint").alias("seq"), "block_time", F.col("tick_after").alias("tick")).agg(F.count("*").alias("c"))
            write_batch(exported, f"{store.out}/counts", "batch", EXPORTED, dated=True)
            store.mark("counted", 0)
        swaps = step.events.where("kind = 'swaps' AND amount != '0'")
        write_batch(swaps.groupBy("pool", "seq", F.timestamp_micros("at").alias("block_time"), "tick").agg(F.count("*").alias("c")),
                    f"{store.out}/counts", "batch", b, dated=True)
        log_cuts(store, step.messages, step.gone, b)

    def _pools(self, b: int) -> DataFrame:
        """Each pool's pair and the message by which it was known."""
        return self.store.read("pools", POOLS_DDL).where(F.col("batch") <= b).groupBy("pool", "token0", "token1").agg(F.min("first_seq").alias("first_seq"))

    def _last_swaps(self, b: int) -> DataFrame:
        """The last swap of each pair after each message of the batch."""
        states = self.store.read("states", STATE_DDL + ", batch bigint").where(F.col("batch") == b)
        return states.join(self._pools(b), "pool").where(F.col("first_seq") <= F.col("seq")).groupBy("token0", "token1", "seq").agg(
            F.max(F.struct("priced_id", "priced_seq", "priced_at")).alias("last"), F.max("latest_at").alias("latest_at"),
            F.max("first_seq").alias("known_by")).select("token0", "token1", "seq", "last.*", "latest_at", "known_by").where("priced_id IS NOT NULL")

    def _medians(self, keys: DataFrame, b: int) -> DataFrame:
        """Medians over the hour before each last swap, on the chain that leads to it."""
        since = F.col("priced_at") - F.lit(HOUR)
        first, last = keys.agg(F.to_date(F.timestamp_micros(F.min(since))), F.to_date(F.timestamp_micros(F.max("latest_at")))).first()
        counts = self.store.read("counts", COUNTS_DDL).where((F.col("batch") <= b) & F.col("block_date").between(F.lit(first), F.lit(last)))
        at = F.unix_micros("block_time")
        cuts = self.store.read("cuts", CUTS_DDL).where(F.col("batch") <= b).select("seq", "removed_by")
        counts = counts.join(self._pools(b), "pool").join(cuts, "seq", "left").select(
            "token0", "token1", F.floor(at / HOUR).alias("hour"), at.alias("at"), "seq", "removed_by", "first_seq", "tick", "c")
        hours = F.sequence(F.floor(since / HOUR), F.floor(F.col("latest_at") / HOUR))
        near = keys.withColumn("since", since).withColumn("hour", F.explode(hours)).join(counts, ["token0", "token1", "hour"]).where(
            (counts["at"] >= F.col("since")) & (counts["seq"] <= F.col("priced_seq")) & (counts["first_seq"] <= F.col("known_by"))
            & (F.col("removed_by").isNull() | (F.col("removed_by") > F.col("priced_seq"))))
        return analytics.medians_of_counts(near.groupBy(*LAST_SWAP, "tick").agg(F.sum("c").alias("c")), *LAST_SWAP)

    def medians(self) -> DataFrame:
        """One row for each message with a block and each pair with a swap by then."""
        return self.store.read("medians", MEDIANS_DDL).where(F.col("batch") <= self.store.last_batch()).select(
            "token0", "token1", F.col("seq").alias("batch"), "median_tick", "last_tick")
