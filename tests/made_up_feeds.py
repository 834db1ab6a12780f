"""Feeds with rare orders of events, made up for the tests from the given one."""

import pyarrow as pa
import pyarrow.parquet as pq

from poolscope.functions.keccak import topic_of
from poolscope.operators import chain


def _topic(event_kind):
    return topic_of(next(signature for _, signature, kind in chain.ROUTES if kind == event_kind))


def late_pools(root):
    """The feed with every pool initialization moved to a message halfway (made up for the test)."""
    feed = pq.read_table(f"{root}/chain_feed.parquet").sort_by("seq")
    rows = feed.to_pylist()
    topic = _topic("pool_initializations")
    late = next(r for r in rows[len(rows) // 2:] if r["kind"] == "data" and r["block_number"] is not None)
    moved = []
    for r in rows:
        inits = [log for log in r["logs"] or [] if log["topics"] and log["topics"][0].lower() == topic]
        moved += inits
        if inits:
            r["logs"] = [log for log in r["logs"] if log not in inits]
    assert moved
    late["logs"] = late["logs"] + moved
    return pa.Table.from_pylist(rows, feed.schema)


def registered_twice(feed, root, seq):
    """The feed with one more registration of the TWAMM extension in message ``seq`` (made up for the test)."""
    address = {r["role"]: r["address"] for r in pq.read_table(f"{root}/deployments.parquet").to_pylist()}
    rows = feed.to_pylist()
    message = next(r for r in rows if r["seq"] == seq)
    message["logs"] = [*message["logs"], {
        "address": address["core"], "topics": [_topic("extension_registrations")], "data": "0x" + "0" * 24 + address["twamm"][2:],
        "transaction_hash": "0x" + "7" * 64, "transaction_index": 30000, "event_index": 30000}]
    return pa.Table.from_pylist(rows, feed.schema)
