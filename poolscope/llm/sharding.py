"""Stable shard assignment by jump consistent hashing.

A key's shard depends only on the key and the number of shards.  Appending a
shard moves about one row in (n + 1), and only into the new shard, so a corpus
can grow its output folders without rewriting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.ranks import running_total
from poolscope.sources.tables import read_table

SHARDS = 24


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a key (null is a key like any other).

    The key draws an increasing sequence of jump points, each from a hash of
    the key and the previous point; its shard is the last point below
    ``shards``.  The points do not depend on ``shards``, which is why growing
    by one shard can only move a key onto the new, last one.
    """
    def jump(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33) + 1) / F.lit(float(1 << 31))
        further = F.least(F.floor((at["next"] + 1) / draw), F.lit(shards).cast("long"))
        return F.when(at["next"] < shards, F.struct(at["next"].alias("last"), further.alias("next"))).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("last"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda at: at["last"]).cast("int")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: its shard, its slot there, and its shard after one more is added.

    ``size`` is the text's UTF-8 bytes plus 8 for the id; a null text has no
    bytes.  ``slot`` numbers a shard's documents from 0 without gaps, in hash
    order of the id.  Repeated rows and ids go to one shard, each with a slot
    of its own.  An empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
    placed = running_total(rows, docs.count(), "shard", F.xxhash64(F.lit("slot"), "doc_id"),
                           ["doc_id", "size", "text_crc32"], F.lit(1), "slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents into one folder per shard, ``shard=0`` and so on.

    Any column named ``shard`` is replaced.  Tasks write their own files, so a
    shard may hold several; no shard is gathered in one task.
    """
    docs.withColumn("shard", jump_shard(F.col("doc_id"), shards)).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Put every document into one of 24 shards."""
    return assign_shards(read_table(spark, root, "documents"))
