"""Declared schemas of the feed, the pool dimension and the 16 event tables.

Addresses, hashes, pool ids and salts are ``0x`` + fixed-width lower-case hex,
so string order equals numeric order.  Amounts are ``decimal(38,0)``; values
wider than 38 digits (sqrt ratios, uint160/uint256 fields, sums of products)
are decimal-digit strings.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOG_SCHEMA = StructType([
    StructField("address", StringType()),
    StructField("topics", ArrayType(StringType())),
    StructField("data", StringType()),
    StructField("transaction_hash", StringType()),
    StructField("transaction_index", IntegerType()),
    StructField("event_index", IntegerType()),
])

FEED_SCHEMA = StructType([
    StructField("seq", LongType(), False),
    StructField("kind", StringType(), False),
    StructField("block_number", LongType()),
    StructField("block_hash", StringType()),
    StructField("block_time", TimestampType()),
    StructField("logs", ArrayType(LOG_SCHEMA)),
])

ENVELOPE = [
    "event_id", "block_number", "block_time", "transaction_index", "event_index",
    "transaction_hash", "emitter",
]

POOL_KEY_COLUMNS = ["key_hash", "core_address", "pool_id", "token0", "token1", "fee", "tick_spacing", "extension"]

# Payload columns of each event table, after the envelope.
PAYLOAD_COLUMNS = {
    "swaps": ["locker", "pool_key_hash", "delta0", "delta1", "sqrt_ratio_after", "tick_after", "liquidity_after"],
    "oracle_snapshots": ["token", "snapshot_block_timestamp", "snapshot_tick_cumulative",
                         "snapshot_seconds_per_liquidity_cumulative"],
    "twamm_virtual_order_executions": ["pool_key_hash", "token0_sale_rate", "token1_sale_rate"],
    "pool_initializations": ["pool_key_hash", "tick", "sqrt_ratio"],
    "position_updates": ["locker", "pool_key_hash", "salt", "lower_bound", "upper_bound", "liquidity_delta",
                         "delta0", "delta1"],
    "position_fees_collected": ["pool_key_hash", "owner", "salt", "lower_bound", "upper_bound", "delta0", "delta1"],
    "fees_accumulated": ["pool_key_hash", "amount0", "amount1"],
    "protocol_fees_withdrawn": ["recipient", "token", "amount"],
    "extension_registrations": ["extension"],
    "position_transfers": ["token_id", "from_address", "to_address"],
    "order_transfers": ["token_id", "from_address", "to_address"],
    "twamm_order_updates": ["pool_key_hash", "owner", "salt", "sale_rate_delta0", "sale_rate_delta1",
                            "start_time", "end_time"],
    "twamm_proceeds_withdrawals": ["pool_key_hash", "owner", "salt", "amount0", "amount1", "start_time", "end_time"],
    "incentives_funded": ["owner", "token", "root", "amount_next"],
    "incentives_refunded": ["owner", "token", "root", "refund_amount"],
    "token_wrapper_deployed": ["token_wrapper", "underlying_token", "unlock_time"],
}

EVENT_KINDS = list(PAYLOAD_COLUMNS)
EVENT_COLUMNS = {kind: ENVELOPE + cols for kind, cols in PAYLOAD_COLUMNS.items()}

TICK_COLUMNS = ["pool_key_hash", "tick", "net_liquidity_delta_diff", "total_liquidity_on_tick"]

_DEC_COLUMNS = {"delta0", "delta1", "liquidity_after", "liquidity_delta", "amount0", "amount1", "token0_sale_rate",
                "token1_sale_rate", "sale_rate_delta0", "sale_rate_delta1", "amount_next", "refund_amount"}
_INT_COLUMNS = {"transaction_index", "event_index", "tick_after", "tick", "lower_bound", "upper_bound"}
_LONG_COLUMNS = {"event_id", "block_number", "snapshot_block_timestamp", "snapshot_tick_cumulative"}
_TIME_COLUMNS = {"block_time", "start_time", "end_time"}


def column_type(name: str) -> str:
    if name in _DEC_COLUMNS:
        return "decimal(38,0)"
    if name in _INT_COLUMNS:
        return "int"
    if name in _LONG_COLUMNS:
        return "bigint"
    if name in _TIME_COLUMNS:
        return "timestamp"
    return "string"


def event_ddl(kind: str) -> str:
    """DDL schema of an event table, for reading stored tables that may be empty."""
    return ", ".join(f"{c} {column_type(c)}" for c in EVENT_COLUMNS[kind])
