"""Readers for the landed feed and the exported event store.

Every table is one Parquet dataset under a root folder.  Readers select
columns explicitly so Catalyst prunes the scan, and export readers drop the
copies that overlapping export chunks leave behind (rows with the same
``event_id`` are the same event).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope import schemas

# Event kind -> table of the exported store holding it.
EXPORT_TABLE_OF_KIND = {
    "pool_initializations": "db_pool_initializations",
    "extension_registrations": "db_extension_registrations",
    "swaps": "db_swaps",
    "position_updates": "db_position_updates",
    "position_fees_collected": "db_position_fees_collected",
    "fees_accumulated": "db_fees_accumulated",
    "twamm_order_updates": "db_twamm_order_updates",
    "twamm_virtual_order_executions": "db_twamm_executions",
    "oracle_snapshots": "db_oracle_snapshots",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_export_rows(spark: SparkSession, root: str, kind: str, columns=None) -> DataFrame:
    """The rows of an exported event table as they are, copies included, with
    ``event_id`` and ``columns`` (or all declared ones)."""
    cols = schemas.EVENT_COLUMNS[kind] if columns is None else \
        ["event_id"] + [c for c in columns if c != "event_id"]
    return read_table(spark, root, EXPORT_TABLE_OF_KIND[kind]).select(*cols)


def read_export_events(spark: SparkSession, root: str, kind: str, columns=None) -> DataFrame:
    """One row per event of an exported event table.

    Overlapping export chunks repeat events as identical rows, so a hash-based
    ``distinct`` removes them, combining map-side before the shuffle.  Pass
    ``columns`` (``event_id`` is always kept) to de-duplicate only what a job
    reads: the scan then prunes every other column.
    """
    return read_export_rows(spark, root, kind, columns).distinct()


def read_export_pool_keys(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "db_pool_keys").select(*schemas.POOL_KEY_COLUMNS)


def read_deployments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "deployments").select(
        "role", F.lower("address").alias("address"), "network", "first_block"
    )


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The landed feed, one row per message, with its declared schema."""
    return spark.read.schema(schemas.FEED_SCHEMA).parquet(table_path(root, "chain_feed"))
