"""Changes that each message makes to the event tables, against plain Python that keeps the tables message by message."""

import os
import tempfile

import pyarrow.parquet as pq
from made_up_feeds import late_pools, registered_twice
from pyspark.sql import functions as F

from poolscope import schemas
from poolscope.operators import decode
from poolscope.plans import feed_jobs, stream_jobs
from poolscope.sources import tables


def _expected(spark, root, feed_path):
    """The changes of every message, and the tables' rows at the end by kind."""
    ctx = feed_jobs.FeedContext(spark, root, feed=spark.read.parquet(feed_path))
    known = {r["key_hash"]: -1 for r in tables.read_export_pool_keys(spark, root).collect()}
    inits = decode.pool_initializations_from(decode.decode_kind(ctx.routed_all, "pool_initializations"))
    for key, seq in inits.where("NOT _short").groupBy("pool_key_hash").agg(F.min("seq")).collect():
        known.setdefault(key, seq)
    exported = tables.read_export_events(spark, root, "extension_registrations")
    registrations = exported.unionByName(decode.events_of(
        decode.decode_with_reasons(ctx.routed_all, "extension_registrations"), "extension_registrations")).select("extension", "emitter").distinct()
    exported, by_message = [r["extension"] for r in exported.collect()], {}
    for kind in schemas.EVENT_KINDS:
        decoded = decode.decode_with_reasons(ctx.routed_all, kind, ctx.pool_keys, registrations)
        for r in decode.events_of(decoded, kind, extra=("seq",)).collect():
            by_message.setdefault(r["seq"], []).append((kind, r, (kind, *tuple(r)[:-1])))
    standing, before, changes = [], set(), []
    for seq, kind, block in ctx.feed.select("seq", "kind", "block_number").orderBy("seq").collect():
        if block is None:
            continue
        standing = [m for m in standing if m[0] < (block if kind == "data" else block + 1)]
        if kind == "data":
            standing.append((block, by_message.get(seq, [])))
        events = [e for _, message in standing for e in message]
        registered = exported + [r["extension"] for k, r, _ in events if k == "extension_registrations"]
        usable = {e for e in registered if registered.count(e) == 1}
        now = {row for k, r, row in events
               if (k not in (*decode.CORE_POOL_KINDS, *decode.TWAMM_KINDS) or known[r["pool_key_hash"]] <= seq)
               and (k not in decode.TWAMM_KINDS or r["emitter"] in usable)}
        for change, rows in (("insert", now - before), ("delete", before - now)):
            changes += [(seq, row[0], row[1], change, row[3] and row[3].date()) for row in rows]
        before = now
    return changes, before


def test_changes_of_each_message(spark, odd_root):
    # One more registration comes with a block that is cut away later: TWAMM events leave their tables and come back.
    lost = feed_jobs.reorg_retractions(spark, odd_root).where("removed_by_seq > seq + 1").orderBy(F.desc("seq")).first()["seq"]
    feed = registered_twice(late_pools(odd_root), odd_root, lost)
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="changes-")
    glob, size = f"{landing}/*.parquet", feed.num_rows // 2 + 1
    for i in range(2):  # the stream stops after the first file, and resumes with the second
        pq.write_table(feed.slice(i * size, size), os.path.join(landing, f"part-{i}.parquet"))
        found = stream_jobs.stream_event_changes(spark, odd_root, out, glob)
    changes, rows = _expected(spark, odd_root, glob)
    assert {c[1] for c in changes if c[0] == lost and c[3] == "delete"} & set(decode.TWAMM_KINDS)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, changes))
    for kind in {row[0] for row in rows}:
        stored = spark.read.parquet(f"{out}/{kind}").select(*schemas.EVENT_COLUMNS[kind]).collect()
        assert sorted(map(repr, map(tuple, stored))) == sorted(repr(row[1:]) for row in rows if row[0] == kind), kind
