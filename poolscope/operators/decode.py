"""Decoding routed logs into the 16 typed event tables, with a quarantine.

Payloads are hex strings.  ABI events are runs of 32-byte words described by
an :data:`ABI_SPECS` entry; three kinds carry packed payloads that are read
right-aligned (left-padded with zero bytes, extra leading bytes ignored).
All decoding is native column arithmetic from :mod:`poolscope.functions.wide`.

A routed log either becomes one typed row or one reject with the first
reason that applies: ``short_payload``, ``out_of_range`` (a value bound for
``decimal(38,0)`` has 39 or more digits), ``unknown_extension`` (a TWAMM
emitter with zero or several registrations) or ``unknown_pool``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope import schemas
from poolscope.functions import wide
from poolscope.functions.keccak import keccak_words, word

SHORT, RANGE, NO_EXT, NO_POOL = "short_payload", "out_of_range", "unknown_extension", "unknown_pool"

# Word layout of each ABI event's data, in order: (field, type).  Tuples are
# flattened in place.  Transfer carries its fields in topics instead.
ABI_SPECS = {
    "pool_initializations": [("pool_id", "bytes32"), ("token0", "address"), ("token1", "address"),
                             ("config", "bytes32"), ("tick", "int32"), ("sqrt_ratio", "uint96")],
    "position_updates": [("locker", "address"), ("pool_id", "bytes32"), ("salt", "bytes32"),
                         ("lower_bound", "int32"), ("upper_bound", "int32"), ("liquidity_delta", "int128"),
                         ("delta0", "int128"), ("delta1", "int128")],
    "position_fees_collected": [("pool_id", "bytes32"), ("salt", "bytes32"), ("owner", "address"),
                                ("lower_bound", "int32"), ("upper_bound", "int32"), ("delta0", "uint128"),
                                ("delta1", "uint128")],
    "protocol_fees_withdrawn": [("recipient", "address"), ("token", "address"), ("amount", "uint256")],
    "fees_accumulated": [("pool_id", "bytes32"), ("amount0", "uint128"), ("amount1", "uint128")],
    "extension_registrations": [("extension", "address")],
    "twamm_order_updates": [("owner", "address"), ("salt", "bytes32"), ("sell_token", "address"),
                            ("buy_token", "address"), ("fee", "uint64"), ("start", "uint256"),
                            ("end", "uint256"), ("quantity", "int112")],
    "twamm_proceeds_withdrawals": [("owner", "address"), ("salt", "bytes32"), ("sell_token", "address"),
                                   ("buy_token", "address"), ("fee", "uint64"), ("start", "uint256"),
                                   ("end", "uint256"), ("quantity", "uint128")],
    "incentives_funded": [("owner", "address"), ("token", "address"), ("root", "bytes32"),
                          ("amount_next", "uint128")],
    "incentives_refunded": [("owner", "address"), ("token", "address"), ("root", "bytes32"),
                            ("refund_amount", "uint128")],
    "token_wrapper_deployed": [("underlying_token", "address"), ("unlock_time", "uint256"),
                               ("token_wrapper", "address")],
}

PACKED_BYTES = {"swaps": 116, "oracle_snapshots": 52, "twamm_virtual_order_executions": 60}
TRANSFER_KINDS = ("position_transfers", "order_transfers")
CORE_POOL_KINDS = ("swaps", "position_updates", "position_fees_collected", "fees_accumulated")
TWAMM_KINDS = ("twamm_virtual_order_executions", "twamm_order_updates", "twamm_proceeds_withdrawals")


def payload_hex(data: Column) -> Column:
    return F.regexp_replace(F.lower(F.coalesce(data, F.lit(""))), "^0x", "")


def hex0x(h: Column) -> Column:
    return F.concat(F.lit("0x"), h)


def _abi_value(w: Column, typ: str) -> tuple[Column, Column | None]:
    """Typed value of one 32-byte word and, for decimal targets, a fits flag."""
    if typ == "address":
        return hex0x(F.substring(w, 25, 40)), None
    if typ == "bytes32":
        return hex0x(w), None
    if typ == "int32":
        return wide.i32(F.substring(w, 57, 8)), None
    if typ == "uint64":
        return wide.u64(F.substring(w, 49, 16)), None
    if typ == "uint96":
        return F.substring(w, 41, 24), None
    if typ == "uint128":
        low = F.substring(w, 33, 32)
        return wide.u128(low), wide.u128_fits(low)
    if typ == "int128":
        low = F.substring(w, 33, 32)
        return wide.i128(low), wide.i128_fits(low)
    if typ == "int112":
        low = wide.sign_extend(F.substring(w, 37, 28), 28, 32)
        return wide.i128(low), wide.i128_fits(low)
    if typ == "uint256":
        return w, None
    raise ValueError(f"unsupported ABI type {typ}")


def decode_abi_logs(logs: DataFrame, spec: list[tuple[str, str]]) -> DataFrame:
    """Typed columns for one ABI event specification; a malformed payload raises an error.

    See ``flag_abi_logs`` for the columns, and to keep malformed rows.
    """
    flagged = flag_abi_logs(logs, spec)
    fault = F.when(F.col("_short"), "payload is too short").when(~F.col("_range_ok"), "value has over 38 digits")
    names = [name for name, _ in spec]
    # The check is part of the first field, so no plan can leave it out with the row.
    first = F.when(fault.isNull(), F.col(names[0])).otherwise(F.raise_error(fault))
    return flagged.withColumn(names[0], first).drop("_short", "_range_ok")


def flag_abi_logs(logs: DataFrame, spec: list[tuple[str, str]]) -> DataFrame:
    """Typed columns for one ABI event specification, with malformed rows flagged.

    Adds one column per field, ``_short`` (payload has fewer bytes than its
    words need) and ``_range_ok`` (every decimal-bound value has at most 38
    digits).  ``uint256`` fields stay as their 64-hex word; ``uint96`` as its
    24 hex digits.
    """
    h = payload_hex(F.col("data"))
    need = 64 * len(spec)
    df = logs.withColumn("_h", h)
    cols, fits = [], []
    for i, (name, typ) in enumerate(spec):
        w = F.substring(F.col("_h"), 64 * i + 1, 64)
        val, ok = _abi_value(w, typ)
        cols.append(val.alias(name))
        if ok is not None:
            fits.append(ok)
    short = F.length("_h") < F.lit(need)
    range_ok = F.lit(True)
    for ok in fits:
        range_ok = range_ok & ok
    return df.select("*", *cols, short.alias("_short"), range_ok.alias("_range_ok")).drop("_h")


def _packed(logs: DataFrame, kind: str) -> DataFrame:
    # Align the payload once into its own column: every field below is a
    # cheap substring of it instead of repeating the padding expression.
    logs = logs.withColumn("_p", wide.right_bytes(payload_hex(F.col("data")), PACKED_BYTES[kind]))

    def fld(start: int, length: int) -> Column:
        return wide.hex_field(F.col("_p"), start, length)

    if kind == "swaps":
        logs = logs.withColumn("_sqrt", fld(100, 12))
        d0, d1, liq = fld(52, 16), fld(68, 16), fld(84, 16)
        cols = [
            hex0x(fld(0, 20)).alias("locker"), hex0x(fld(20, 32)).alias("pool_id"),
            wide.i128(d0).alias("delta0"), wide.i128(d1).alias("delta1"),
            wide.compact_sqrt_ratio(F.col("_sqrt")).alias("sqrt_ratio_after"),
            wide.i32(fld(112, 4)).alias("tick_after"), wide.u128(liq).alias("liquidity_after"),
        ]
        ok = wide.i128_fits(d0) & wide.i128_fits(d1) & wide.u128_fits(liq)
    elif kind == "oracle_snapshots":
        cols = [
            hex0x(fld(0, 20)).alias("token"),
            wide.u32(fld(48, 4)).alias("snapshot_block_timestamp"),
            wide.i64(fld(20, 8)).alias("snapshot_tick_cumulative"),
            wide.hex_to_digits(fld(28, 20), 20).alias("snapshot_seconds_per_liquidity_cumulative"),
        ]
        ok = F.lit(True)
    else:
        r0, r1 = F.concat(F.lit("0000"), fld(32, 14)), F.concat(F.lit("0000"), fld(46, 14))
        cols = [hex0x(fld(0, 32)).alias("pool_id"), wide.u128(r0).alias("token0_sale_rate"),
                wide.u128(r1).alias("token1_sale_rate")]
        ok = F.lit(True)
    return logs.select("*", *cols, F.lit(False).alias("_short"), ok.alias("_range_ok")).drop("_p", "_sqrt")


def _transfers(logs: DataFrame) -> DataFrame:
    def t(i: int) -> Column:
        return F.lower(F.try_element_at(F.col("topics"), F.lit(i + 1)))

    def tw(i: int) -> Column:
        return F.regexp_replace(t(i), "^0x", "")

    return logs.select(
        "*",
        t(3).alias("token_id"),
        hex0x(F.substring(F.lpad(tw(1), 64, "0"), 25, 40)).alias("from_address"),
        hex0x(F.substring(F.lpad(tw(2), 64, "0"), 25, 40)).alias("to_address"),
        (F.size("topics") < F.lit(4)).alias("_short"), F.lit(True).alias("_range_ok"),
    )


def decode_kind(routed: DataFrame, kind: str) -> DataFrame:
    """Raw decode of one kind (before pool resolution), with flags."""
    logs = routed.filter(F.col("kind") == kind)
    if kind in PACKED_BYTES:
        return _packed(logs, kind)
    if kind in TRANSFER_KINDS:
        return _transfers(logs)
    return flag_abi_logs(logs, ABI_SPECS[kind])


# ------------------------------------------------------------------ pools


def pool_initializations_from(decoded: DataFrame) -> DataFrame:
    """Pool key hash, tick and expanded starting price of decoded initializations.
    The hash is computed once per distinct (core, pool id)."""
    keys = decoded.filter(~F.col("_short")).select("emitter", "pool_id").distinct()
    hashed = keys.select("emitter", "pool_id", keccak_words(word(F.col("emitter")), word(F.col("pool_id")))
                         .alias("pool_key_hash"))
    # Expanded unconditionally: inside a conditional branch Spark would not share
    # the expansion's repeated subexpressions.  Short payloads are quarantined.
    return decoded.join(hashed, ["emitter", "pool_id"], "left").withColumn(
        "sqrt_ratio", wide.compact_sqrt_ratio(F.col("sqrt_ratio")))


def pool_keys_from_inits(decoded_inits: DataFrame) -> DataFrame:
    """Pool dimension from decoded initializations: the earliest received
    (``seq``, then log position) log per key wins."""
    ok = decoded_inits.filter(~F.col("_short"))
    first = ok.groupBy("emitter", "pool_id").agg(
        F.min(F.struct("seq", "log_position", "token0", "token1", "config")).alias("_f"))
    cfg = F.regexp_replace(F.col("_f.config"), "^0x", "")
    keyed = first.select(
        keccak_words(word(F.col("emitter")), word(F.col("pool_id"))).alias("key_hash"),
        F.col("emitter").alias("core_address"), "pool_id",
        F.col("_f.token0").alias("token0"), F.col("_f.token1").alias("token1"),
        wide.u64(F.substring(cfg, 41, 16)).alias("fee"),
        wide.u32(F.substring(cfg, 57, 8)).cast("int").alias("tick_spacing"),
        hex0x(F.substring(cfg, 1, 40)).alias("extension"),
    )
    return keyed


def pool_lookup(pool_keys: DataFrame) -> DataFrame:
    """(core_address, pool_id) -> key_hash over a pool dimension."""
    return pool_keys.select(F.lower("core_address").alias("core_address"), F.lower("pool_id").alias("pool_id"),
                            F.col("key_hash").alias("pool_key_hash")).dropDuplicates(["core_address", "pool_id"])


def registration_lookup(registrations: DataFrame) -> DataFrame:
    """extension -> (core, number of registrations)."""
    return registrations.groupBy(F.lower("extension").alias("extension")).agg(
        F.min(F.lower("emitter")).alias("core_address"), F.count(F.lit(1)).alias("n_registrations"))


def orient_orders(decoded: DataFrame) -> DataFrame:
    """Put an order's quantity on token0 or token1 by its sell token and derive
    its pool id from (token0, token1, config(emitter, fee, 0)); the hash is
    computed per distinct order key and joined back."""
    d = decoded.select(
        "*",
        F.least("sell_token", "buy_token").alias("token0"), F.greatest("sell_token", "buy_token").alias("token1"),
    )
    config = F.concat(F.regexp_replace(F.col("emitter"), "^0x", ""),
                      F.lpad(F.conv(F.col("fee").cast("string"), 10, 16), 16, "0"), F.lit("00000000"))
    keys = d.filter(~F.col("_short")).select("token0", "token1", "emitter", "fee").distinct()
    hashed = keys.select("token0", "token1", "emitter", "fee",
                         keccak_words(word(F.col("token0")), word(F.col("token1")), F.lower(config))
                         .alias("pool_id"))
    sell0 = F.col("sell_token") == F.col("token0")
    zero = wide.lit_dec(0).cast(wide.DEC)

    def is_time(c: str) -> Column:
        """Whether a 32-byte word is a number of seconds that a timestamp can hold (below 2^43)."""
        return F.col(c).rlike("^0{53}[0-7]")

    def secs(c: str) -> Column:
        return F.when(is_time(c), F.timestamp_seconds(F.conv(F.substring(F.col(c), 54, 11), 16, 10).cast("bigint")))

    return d.join(hashed, ["token0", "token1", "emitter", "fee"], "left").select(
        "*",
        F.when(sell0, F.col("quantity")).otherwise(zero).alias("quantity0"),
        F.when(sell0, zero).otherwise(F.col("quantity")).alias("quantity1"),
        secs("start").alias("start_time"), secs("end").alias("end_time"),
    ).withColumn("_range_ok", F.col("_range_ok") & is_time("start") & is_time("end"))


# ------------------------------------------------------------ full decoding


def _reason(short: Column, range_ok: Column, ext_bad: Column | None, pool_bad: Column | None) -> Column:
    r = F.when(short, F.lit(SHORT)).when(~range_ok, F.lit(RANGE))
    if ext_bad is not None:
        r = r.when(ext_bad, F.lit(NO_EXT))
    if pool_bad is not None:
        r = r.when(pool_bad, F.lit(NO_POOL))
    return r


def decode_with_reasons(routed: DataFrame, kind: str, pools: DataFrame | None = None,
                        registrations: DataFrame | None = None) -> DataFrame:
    """Decoded rows of one kind with the envelope, payload columns, the raw
    ``data`` and ``_reason`` (null when the row is a valid event)."""
    d = decode_kind(routed, kind)
    ext_bad = pool_bad = None
    if kind in CORE_POOL_KINDS:
        lk = pool_lookup(pools)
        d = d.join(lk, (d["emitter"] == lk["core_address"]) & (d["pool_id"] == lk["pool_id"]), "left").drop(
            lk["core_address"]).drop(lk["pool_id"])
        pool_bad = F.col("pool_key_hash").isNull()
    elif kind in TWAMM_KINDS:
        reg = registration_lookup(registrations)
        d = d.join(reg, d["emitter"] == reg["extension"], "left").drop(reg["extension"])
        ext_bad = F.coalesce(F.col("n_registrations"), F.lit(0)) != F.lit(1)
        if kind != "twamm_virtual_order_executions":
            d = orient_orders(d)
        lk = pool_lookup(pools).withColumnRenamed("core_address", "_core").withColumnRenamed("pool_id", "_pid")
        d = d.join(lk, (d["core_address"] == lk["_core"]) & (d["pool_id"] == lk["_pid"]), "left").drop(
            "_core", "_pid")
        pool_bad = F.col("pool_key_hash").isNull()
    elif kind == "pool_initializations":
        d = pool_initializations_from(d)
    return d.withColumn("_reason", _reason(F.col("_short"), F.col("_range_ok"), ext_bad, pool_bad))


_RENAMES = {
    "twamm_order_updates": {"sale_rate_delta0": "quantity0", "sale_rate_delta1": "quantity1"},
    "twamm_proceeds_withdrawals": {"amount0": "quantity0", "amount1": "quantity1"},
}


def _digits_cols(kind: str) -> dict[str, Column]:
    if kind == "protocol_fees_withdrawn":
        return {"amount": wide.hex_to_digits(F.col("amount"), 32)}
    if kind == "token_wrapper_deployed":
        return {"unlock_time": wide.hex_to_digits(F.col("unlock_time"), 32)}
    return {}


def events_of(decoded: DataFrame, kind: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The valid typed events of a decoded kind, with the table's columns
    (and any ``extra`` columns carried along, such as ``seq``)."""
    ok = decoded.filter(F.col("_reason").isNull())
    renames = _RENAMES.get(kind, {})
    digits = _digits_cols(kind)
    cols = []
    for c in schemas.EVENT_COLUMNS[kind]:
        if c in digits:
            cols.append(digits[c].alias(c))
        elif c in renames:
            cols.append(F.col(renames[c]).alias(c))
        else:
            cols.append(F.col(c))
    return ok.select(*cols, *extra)


def rejects_of(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("_reason").isNotNull()).select(
        "seq", "log_position", "event_id", "kind", F.col("_reason").alias("reason"), "data")


def unresolved_pool_events(routed: DataFrame, pools: DataFrame) -> DataFrame:
    """Core events whose (emitter, pool id) is not a known pool.  Payloads too
    short to hold a pool id are left to the quarantine."""
    parts = []
    for kind in CORE_POOL_KINDS:
        d = decode_kind(routed, kind)
        if kind in ABI_SPECS:
            word_index = [n for n, _ in ABI_SPECS[kind]].index("pool_id")
            holds_pool_id = F.length(payload_hex(F.col("data"))) >= F.lit(64 * (word_index + 1))
            d = d.filter(holds_pool_id)
        parts.append(d.select("event_id", "kind", "emitter", "pool_id"))
    allk = parts[0]
    for p in parts[1:]:
        allk = allk.unionByName(p)
    lk = pool_lookup(pools).select(F.col("core_address").alias("emitter"), "pool_id")
    return allk.join(lk, ["emitter", "pool_id"], "left_anti").select("event_id", "kind", "emitter", "pool_id")


def resolve_extension_pools(routed: DataFrame, pools: DataFrame, registrations: DataFrame) -> DataFrame:
    """Pool key of each TWAMM event through the core that registered its emitter."""
    parts = []
    for kind in TWAMM_KINDS:
        d = decode_with_reasons(routed, kind, pools, registrations)
        parts.append(d.filter((F.coalesce(F.col("n_registrations"), F.lit(0)) == 1)
                              & F.col("pool_key_hash").isNotNull() & ~F.col("_short"))
                     .select("event_id", "kind", "core_address", "pool_key_hash"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
