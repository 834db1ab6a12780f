"""The landed block feed: canonical chain, retraction set, block headers,
flattened logs, routing to event kinds and the event envelope.

Feed messages arrive in ``seq`` order.  Every message has a *cut*: a data
message for block ``n`` first removes blocks ``>= n``; an invalidation with
cursor ``c`` removes blocks ``>= c + 1`` (without a cursor it removes
nothing).  A data message survives exactly when its block number is below the
cut of every later message.

The "minimum cut of all later messages" is a suffix minimum in ``seq`` order.
Instead of one window over the whole feed, messages are grouped by ``seq``
ranges of fixed width, groups by groups of the next level, and so on.  Each
window or search looks at one group's members only, so the work per message
does not grow with the feed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.keccak import topic_of

# A group covers 2 ** GROUP_BITS members of the level below.
GROUP_BITS = 8
ZERO_HASH = "0x" + "0" * 64

# The emitting contract role and event signature of each routed event kind.
# An empty signature means the log has no topics (a packed payload).
ROUTES = [
    ("core", "", "swaps"),
    ("core", "PoolInitialized(bytes32,(address,address,bytes32),int32,uint96)", "pool_initializations"),
    ("core", "PositionUpdated(address,bytes32,(bytes32,(int32,int32),int128),int128,int128)", "position_updates"),
    ("core", "PositionFeesCollected(bytes32,(bytes32,address,(int32,int32)),uint128,uint128)",
     "position_fees_collected"),
    ("core", "ProtocolFeesWithdrawn(address,address,uint256)", "protocol_fees_withdrawn"),
    ("core", "FeesAccumulated(bytes32,uint128,uint128)", "fees_accumulated"),
    ("core", "ExtensionRegistered(address)", "extension_registrations"),
    ("positions", "Transfer(address,address,uint256)", "position_transfers"),
    ("orders", "Transfer(address,address,uint256)", "order_transfers"),
    ("twamm", "", "twamm_virtual_order_executions"),
    ("twamm", "OrderUpdated(address,bytes32,(address,address,uint64,uint256,uint256),int112)",
     "twamm_order_updates"),
    ("twamm", "OrderProceedsWithdrawn(address,bytes32,(address,address,uint64,uint256,uint256),uint128)",
     "twamm_proceeds_withdrawals"),
    ("oracle", "", "oracle_snapshots"),
    ("incentives", "Funded((address,address,bytes32),uint128)", "incentives_funded"),
    ("incentives", "Refunded((address,address,bytes32),uint128)", "incentives_refunded"),
    ("token_wrapper_factory", "TokenWrapperDeployed(address,uint256,address)", "token_wrapper_deployed"),
]


def message_cut(kind: Column, block_number: Column) -> Column:
    return (F.when(kind == "data", block_number)
            .when((kind == "invalidate") & block_number.isNotNull(), block_number + 1))


def _placed_headers(feed: DataFrame) -> tuple[DataFrame, int, int]:
    """Message headers with their cut and ``place`` (distance from the first
    ``seq``), that first ``seq``, and how many levels it takes until one group
    holds every message."""
    low, high = feed.agg(F.min("seq"), F.max("seq")).first()
    low, high = low or 0, high or 0
    headers = feed.select("seq", "kind", "block_number", message_cut(F.col("kind"), F.col("block_number")).alias("cut"),
                          (F.col("seq") - F.lit(low)).alias("place"))
    return headers, low, max(1, math.ceil((high - low).bit_length() / GROUP_BITS))


def _group(level: int) -> Column:
    """A message's group at a level; at level 0, its own place."""
    return F.shiftright("place", min(63, GROUP_BITS * level))


def _group_cuts(headers: DataFrame, level: int) -> DataFrame:
    """The minimum cut of each group of a level, with the group's own group (``parent``)."""
    cuts = headers.groupBy(_group(level).alias("group")).agg(F.min("cut").alias("cut"))
    return cuts.withColumn("parent", F.shiftright("group", GROUP_BITS))


def later_min_cut(feed: DataFrame) -> DataFrame:
    """Each message with ``later_cut``: the minimum cut over all later messages."""
    headers, _, levels = _placed_headers(feed)
    after = Window.partitionBy("parent").orderBy(F.col("group").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = None
    for level in reversed(range(levels)):
        members = _group_cuts(headers, level) if level else headers.withColumns({"group": _group(0), "parent": _group(1)})
        members = members.withColumn("later_cut", F.min("cut").over(after))
        if above is not None:
            members = members.join(above, "parent").withColumn("later_cut", F.least("later_cut", "later_groups_cut"))
        above = members.select(F.col("group").alias("parent"), F.col("later_cut").alias("later_groups_cut")) if level else None
    return members.select("seq", "kind", "block_number", "cut", "place", "later_cut")


def _survives() -> Column:
    return (F.col("kind") == "data") & (F.col("later_cut").isNull() | (F.col("block_number") < F.col("later_cut")))


def canonical_seqs(feed: DataFrame) -> DataFrame:
    """``seq`` and ``block_number`` of the surviving data messages."""
    return later_min_cut(feed).filter(_survives()).select("seq", "block_number")


def canonical_chain(feed: DataFrame) -> DataFrame:
    """One row per surviving data message, with its number of logs."""
    keep = canonical_seqs(feed).select("seq")
    return feed.join(keep, "seq", "left_semi").select(
        "seq", "block_number", "block_hash", "block_time", F.size("logs").cast("int").alias("log_count"))


def reorg_retractions(feed: DataFrame) -> DataFrame:
    """Every data message that a later message cuts away, with the first such
    later message (the smallest later ``seq`` whose cut is at most its block).

    The remover is searched from the widest groups down: at each level it lies
    in the message's own group or in the one found at the level above.  With
    ``canonical_chain`` this covers every data message exactly once.
    """
    headers, low, levels = _placed_headers(feed)
    # A data message without a block number has no place in the chain: it is
    # listed here, unless nothing later cuts anything, with no remover.
    found = later_min_cut(feed).filter((F.col("kind") == "data") & ~F.coalesce(_survives(), F.lit(False))).select(
        "seq", "block_number", "place", F.lit(None).cast("bigint").alias("remover"))
    for level in reversed(range(levels)):
        looked = found.select("seq", "block_number", "place", _group(level).alias("own"),
                              F.explode(F.array(_group(level + 1), "remover")).alias("in_group"))
        cuts = _group_cuts(headers, level)
        reaches = ((F.col("in_group") == F.col("parent")) & (F.col("group") > F.col("own"))
                   & (F.col("cut") <= F.col("block_number")))
        found = looked.join(cuts, reaches, "left").groupBy("seq", "block_number", "place").agg(F.min("group").alias("remover"))
    removed = found.select("seq", (F.col("remover") + F.lit(low)).alias("removed_by_seq"))
    kinds = feed.select(F.col("seq").alias("removed_by_seq"), F.col("kind").alias("removed_by_kind"))
    info = feed.select("seq", "block_number", "block_hash")
    return info.join(removed, "seq").join(kinds, "removed_by_seq", "left").select(
        "seq", "block_number", "block_hash", "removed_by_seq", "removed_by_kind")


def chain_blocks(feed: DataFrame) -> DataFrame:
    """One header per canonical block; a missing hash becomes zero."""
    return canonical_chain(feed).select(
        F.col("block_number").alias("number"),
        F.coalesce(F.lower("block_hash"), F.lit(ZERO_HASH)).alias("hash"),
        F.col("block_time").alias("time"),
    )


def read_logs(feed: DataFrame, start_block: int = 0) -> DataFrame:
    """One row per log of every data message from ``start_block`` on, as given."""
    msgs = feed.filter((F.col("kind") == "data") & (F.col("block_number") >= F.lit(start_block)))
    exploded = msgs.select("seq", "block_number", "block_hash", "block_time",
                           F.posexplode("logs").alias("log_position", "log"))
    return exploded.select(
        "seq", F.col("log_position").cast("int").alias("log_position"), "block_number", "block_hash",
        "block_time", "log.address", "log.topics", "log.data", "log.transaction_hash",
        "log.transaction_index", "log.event_index",
    )


def canonical_logs(feed: DataFrame) -> DataFrame:
    """Logs of the canonical chain only."""
    keep = canonical_seqs(feed).select("seq")
    return read_logs(feed.join(keep, "seq", "left_semi"))


def route_table(spark, deployments: DataFrame) -> DataFrame:
    """Routing rules bound to the deployed addresses: (address, topic0, kind).
    ``topic0`` is null for logs without topics.  At most 16 rows."""
    rows = [(role, topic_of(sig) if sig else None, kind) for role, sig, kind in ROUTES]
    rules = spark.createDataFrame(rows, "role string, topic0 string, kind string")
    return rules.join(deployments.select("role", F.lower("address").alias("address")), "role").select(
        "address", "topic0", "kind")


def event_id(block_number: Column, transaction_index: Column, event_index: Column) -> Column:
    ok = (transaction_index.between(0, 32767)) & (event_index.between(0, 32767))
    eid = (block_number.cast("bigint") * F.lit(2**32) + transaction_index.cast("bigint") * F.lit(2**16)
           + event_index.cast("bigint"))
    return F.when(ok, eid).otherwise(F.raise_error(F.lit("transaction or event index outside 0..32767")))


def route_logs(logs: DataFrame, routes: DataFrame) -> DataFrame:
    """Label logs with their event kind by emitter and first topic; drop the rest.

    The rule table is tiny (one row per kind), so it is broadcast.  Logs keep
    their raw fields and gain the envelope columns.
    """
    topic0 = F.lower(F.try_element_at(F.col("topics"), F.lit(1)))
    l = logs.withColumn("_addr", F.lower("address")).withColumn("_topic0", topic0)
    r = F.broadcast(routes)
    joined = l.join(r, (l["_addr"] == r["address"]) & l["_topic0"].eqNullSafe(r["topic0"]))
    return joined.select(
        "seq", "log_position", "kind",
        event_id(F.col("block_number"), F.col("transaction_index"), F.col("event_index")).alias("event_id"),
        "block_number", "block_time", "transaction_index", "event_index",
        F.lower("transaction_hash").alias("transaction_hash"), F.col("_addr").alias("emitter"),
        l["topics"], "data",
    )


def event_keys(routed: DataFrame) -> DataFrame:
    return routed.select("event_id", "block_number", "block_time", "transaction_index", "event_index",
                         "transaction_hash", "emitter")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the feed jobs return; tests compare the jobs with it.
_CUTS_SQL = """
m AS (
    SELECT seq, kind, block_number, block_hash, block_time, logs,
           CASE WHEN kind = 'data' THEN block_number
                WHEN kind = 'invalidate' AND block_number IS NOT NULL THEN block_number + 1 END AS cut
    FROM chain_feed
),
w AS (
    SELECT *, MIN(cut) OVER (ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_cut FROM m
)"""

CANONICAL_CHAIN_SQL = "WITH" + _CUTS_SQL + """
SELECT seq, block_number, block_hash, block_time, CAST(len(logs) AS INTEGER) AS log_count
FROM w WHERE kind = 'data' AND (later_cut IS NULL OR block_number < later_cut)
"""

CHAIN_BLOCKS_SQL = "WITH" + _CUTS_SQL + """
SELECT block_number AS number, COALESCE(lower(block_hash), '0x' || repeat('0', 64)) AS hash, block_time AS time
FROM w WHERE kind = 'data' AND (later_cut IS NULL OR block_number < later_cut)
"""

REORG_RETRACTIONS_SQL = "WITH" + _CUTS_SQL + """,
gone AS (
    SELECT seq, block_number, block_hash FROM w
    WHERE kind = 'data' AND later_cut IS NOT NULL AND (block_number IS NULL OR block_number >= later_cut)
),
removed AS (
    SELECT g.seq, g.block_number, g.block_hash,
           (SELECT MIN(m2.seq) FROM m m2 WHERE m2.seq > g.seq AND m2.cut <= g.block_number) AS removed_by_seq
    FROM gone g
)
SELECT r.seq, r.block_number, r.block_hash, r.removed_by_seq, m.kind AS removed_by_kind
FROM removed r LEFT JOIN m ON m.seq = r.removed_by_seq
"""

READ_LOGS_SQL = """
SELECT seq, CAST(i - 1 AS INTEGER) AS log_position, block_number, block_hash, block_time,
       logs[i].address AS address, logs[i].topics AS topics, logs[i].data AS data,
       logs[i].transaction_hash AS transaction_hash, logs[i].transaction_index AS transaction_index,
       logs[i].event_index AS event_index
FROM chain_feed, range(1, len(logs) + 1) t(i)
WHERE kind = 'data' AND block_number >= 0
"""


def _route_values_sql() -> str:
    rows = []
    for role, sig, kind in ROUTES:
        topic = f"'{topic_of(sig)}'" if sig else "NULL"
        rows.append(f"('{role}', {topic}, '{kind}')")
    return ",\n        ".join(rows)


_ROUTED_SQL = "WITH" + _CUTS_SQL + f""",
canon AS (
    SELECT seq, block_number, block_time, logs FROM w
    WHERE kind = 'data' AND (later_cut IS NULL OR block_number < later_cut)
),
flat AS (
    SELECT seq, CAST(i - 1 AS INTEGER) AS log_position, block_number, block_time,
           lower(logs[i].address) AS emitter, logs[i].topics AS topics, lower(logs[i].transaction_hash) AS tx_hash,
           logs[i].transaction_index AS transaction_index, logs[i].event_index AS event_index
    FROM canon, range(1, len(logs) + 1) t(i)
),
routes(role, topic0, kind) AS (
    VALUES
        {_route_values_sql()}
),
rules AS (SELECT lower(d.address) AS address, r.topic0, r.kind FROM routes r JOIN deployments d ON d.role = r.role),
routed AS (
    SELECT f.*, rules.kind,
           f.block_number * 4294967296 + CAST(f.transaction_index AS BIGINT) * 65536 + f.event_index AS event_id
    FROM flat f JOIN rules ON f.emitter = rules.address
     AND ((rules.topic0 IS NULL AND len(f.topics) = 0) OR lower(f.topics[1]) = rules.topic0)
)"""

ROUTE_LOGS_SQL = _ROUTED_SQL + """
SELECT seq, log_position, event_id, kind, emitter FROM routed
"""

EVENT_KEYS_SQL = _ROUTED_SQL + """
SELECT event_id, block_number, block_time, transaction_index, event_index, tx_hash AS transaction_hash, emitter
FROM routed
"""
