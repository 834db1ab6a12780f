"""Current pool state: price and active liquidity, tick liquidity, TWAMM sale
rates and oracle snapshot times.

"Latest row per pool" is a ``max`` of ``event_id`` (the chain order), which
Spark aggregates partially on each task, joined back to the facts.  Range conditions (``lower <= tick < upper``,
``start <= T < end``) are residuals on an equi-join on the pool, joining facts
against one anchor row per pool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.wide import DEC, lit_dec, neg


def _latest(df: DataFrame, key: str, *cols: str, stored: bool = False) -> DataFrame:
    """The row with the greatest ``event_id`` per ``key``; ``df`` may hold copies of a row.

    For a ``stored`` table only the id is aggregated (by hash, combining on
    each task first), and the table is read again for those ids.  Rows that
    would have to be computed twice are aggregated whole.
    """
    if not stored:
        latest = df.groupBy(key).agg(F.max(F.struct("event_id", *cols)).alias("_l"))
        return latest.select(key, *[F.col(f"_l.{c}").alias(c) for c in ("event_id", *cols)])
    last = df.groupBy(key).agg(F.max("event_id").alias("event_id"))
    return df.select(key, "event_id", *cols).join(last, [key, "event_id"]).distinct()


def pool_anchors(pool_keys: DataFrame, initializations: DataFrame, swaps: DataFrame, stored: bool = False) -> DataFrame:
    """The event that sets each pool's price: its last swap, or else its last
    initialization, with liquidity 0; nulls if it has neither.

    ``stored`` says that both are plain tables, cheap to read twice.
    """
    last_swap = _latest(swaps, "pool_key_hash", "sqrt_ratio_after", "tick_after", "liquidity_after", stored=stored).select(
        "pool_key_hash", F.col("event_id").alias("s_id"), F.col("sqrt_ratio_after").alias("s_sqrt"),
        F.col("tick_after").alias("s_tick"), F.col("liquidity_after").alias("s_liq"))
    last_init = _latest(initializations, "pool_key_hash", "sqrt_ratio", "tick", stored=stored).select(
        "pool_key_hash", F.col("event_id").alias("i_id"), F.col("sqrt_ratio").alias("i_sqrt"),
        F.col("tick").alias("i_tick"))
    pools = pool_keys.select(F.col("key_hash").alias("pool_key_hash"))
    has_swap = F.col("s_id").isNotNull()
    return pools.join(last_swap, "pool_key_hash", "left").join(last_init, "pool_key_hash", "left").select(
        "pool_key_hash",
        F.when(has_swap, F.col("s_id")).otherwise(F.col("i_id")).alias("anchor_id"),
        F.when(has_swap, F.col("s_sqrt")).otherwise(F.col("i_sqrt")).alias("sqrt_ratio"),
        F.when(has_swap, F.col("s_tick")).otherwise(F.col("i_tick")).alias("tick"),
        F.when(has_swap, F.col("s_liq")).otherwise(lit_dec(0)).cast(DEC).alias("anchor_liquidity"),
    )


def pool_states(pool_keys: DataFrame, initializations: DataFrame, swaps: DataFrame,
                position_updates: DataFrame, stored: bool = False) -> DataFrame:
    """Sqrt ratio, tick and active liquidity of every pool.

    Liquidity is that of the pool's anchor (see ``pool_anchors``) and adds the
    ``liquidity_delta`` of later position updates whose range
    ``[lower_bound, upper_bound)`` holds the anchor tick.
    """
    anchors = pool_anchors(pool_keys, initializations, swaps, stored)
    pu = position_updates.select("pool_key_hash", "event_id", "lower_bound", "upper_bound", "liquidity_delta")
    in_range = (
        pu.join(anchors.filter(F.col("anchor_id").isNotNull()).select("pool_key_hash", "anchor_id", "tick"),
                "pool_key_hash")
        .filter((F.col("event_id") > F.col("anchor_id")) & (F.col("lower_bound") <= F.col("tick"))
                & (F.col("tick") < F.col("upper_bound")))
        .groupBy("pool_key_hash").agg(F.sum("liquidity_delta").cast(DEC).alias("added"))
    )
    last_update = pu.groupBy("pool_key_hash").agg(F.max("event_id").alias("last_liquidity_update_event_id"))
    return anchors.join(in_range, "pool_key_hash", "left").join(last_update, "pool_key_hash", "left").select(
        "pool_key_hash", "sqrt_ratio", "tick",
        (F.col("anchor_liquidity") + F.coalesce(F.col("added"), lit_dec(0))).cast(DEC).alias("liquidity"),
        F.greatest("last_liquidity_update_event_id", "anchor_id").alias("last_event_id"),
        "last_liquidity_update_event_id",
    )


def tick_changes(position_updates: DataFrame, sign_col: str | None = None) -> DataFrame:
    """Each update of size ``d`` as ``(d, d)`` at its lower bound and
    ``(-d, d)`` at its upper bound; an optional ``sign`` column of -1 turns a
    row into a retraction."""
    d = F.col("liquidity_delta").cast(DEC)
    if sign_col is not None:
        d = (d * F.col(sign_col)).cast(DEC)
    return position_updates.select(
        "pool_key_hash",
        F.inline(F.array(
            F.struct(F.col("lower_bound").alias("tick"), d.alias("net"), d.alias("total")),
            F.struct(F.col("upper_bound").alias("tick"), neg(d).alias("net"), d.alias("total")),
        )),
    )


def _tick_sums(changes: DataFrame) -> DataFrame:
    return changes.groupBy("pool_key_hash", "tick").agg(
        F.sum("net").cast(DEC).alias("net_liquidity_delta_diff"),
        F.sum("total").cast(DEC).alias("total_liquidity_on_tick"),
    )


def tick_liquidity(position_updates: DataFrame) -> DataFrame:
    """Net and gross liquidity change at each boundary tick; ticks whose net
    sums to zero are dropped."""
    return _tick_sums(tick_changes(position_updates)).filter(F.col("net_liquidity_delta_diff") != lit_dec(0))


def fold_tick_changes(changes: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Fold signed tick changes into a stored tick table; rows whose gross
    total sums to zero disappear, rows with net zero stay."""
    if state is not None:
        changes = changes.unionByName(state.select(
            "pool_key_hash", "tick", F.col("net_liquidity_delta_diff").alias("net"),
            F.col("total_liquidity_on_tick").alias("total")))
    return _tick_sums(changes).filter(F.col("total_liquidity_on_tick") != lit_dec(0))


def tick_liquidity_incremental(state: DataFrame | None, inserted: DataFrame | None,
                               deleted: DataFrame | None = None) -> DataFrame:
    """Tick table maintained from inserted and deleted position updates (an
    update is a delete plus an insert)."""
    parts = []
    if inserted is not None:
        parts.append(tick_changes(inserted))
    if deleted is not None:
        parts.append(tick_changes(deleted.withColumn("_sign", lit_dec(-1)), "_sign"))
    changes = parts[0]
    for p in parts[1:]:
        changes = changes.unionByName(p)
    return fold_tick_changes(changes, state)


def twamm_pool_states(pool_keys: DataFrame, executions: DataFrame, order_updates: DataFrame,
                      pool_states_df: DataFrame) -> DataFrame:
    """Sale rates of each TWAMM pool: its last virtual execution plus the
    later order updates active at that execution's block time."""
    last = _latest(executions, "pool_key_hash", "block_time", "token0_sale_rate", "token1_sale_rate").select(
        "pool_key_hash", F.col("event_id").alias("exec_id"), F.col("block_time").alias("T"),
        "token0_sale_rate", "token1_sale_rate",
    ).join(pool_keys.select(F.col("key_hash").alias("pool_key_hash")), "pool_key_hash")
    ou = order_updates.select("pool_key_hash", "event_id", "start_time", "end_time", "sale_rate_delta0",
                              "sale_rate_delta1")
    later = (
        ou.join(last.select("pool_key_hash", "exec_id", "T"), "pool_key_hash")
        .filter((F.col("event_id") > F.col("exec_id")) & (F.col("start_time") <= F.col("T"))
                & (F.col("T") < F.col("end_time")))
        .groupBy("pool_key_hash").agg(
            F.sum("sale_rate_delta0").cast(DEC).alias("add0"), F.sum("sale_rate_delta1").cast(DEC).alias("add1"),
            F.max("event_id").alias("upd_id"))
    )
    ps = pool_states_df.select("pool_key_hash", F.col("last_event_id").alias("ps_last"))
    return last.join(later, "pool_key_hash", "left").join(ps, "pool_key_hash", "left").select(
        "pool_key_hash",
        (F.col("token0_sale_rate") + F.coalesce("add0", lit_dec(0))).cast(DEC).alias("token0_sale_rate"),
        (F.col("token1_sale_rate") + F.coalesce("add1", lit_dec(0))).cast(DEC).alias("token1_sale_rate"),
        F.col("T").alias("last_virtual_execution_time"),
        F.greatest(F.coalesce("upd_id", "exec_id"), F.col("ps_last")).alias("last_event_id"),
    )


def twamm_sale_rate_deltas(order_updates: DataFrame, keep_zero: bool = False, sign: int = 1) -> DataFrame:
    """Net sale-rate change at each order start (plus) and end (minus) time.

    ``sign=-1`` negates the rows (a retraction) and ``keep_zero`` keeps sums
    of zero, for folding into a stored table."""
    d0, d1 = F.col("sale_rate_delta0").cast(DEC), F.col("sale_rate_delta1").cast(DEC)
    if sign < 0:
        d0, d1 = neg(d0), neg(d1)
    rows = order_updates.select(
        "pool_key_hash",
        F.inline(F.array(
            F.struct(F.col("start_time").alias("time"), d0.alias("d0"), d1.alias("d1")),
            F.struct(F.col("end_time").alias("time"), neg(d0).alias("d0"), neg(d1).alias("d1")),
        )),
    )
    sums = rows.groupBy("pool_key_hash", "time").agg(
        F.sum("d0").cast(DEC).alias("net_sale_rate_delta0"), F.sum("d1").cast(DEC).alias("net_sale_rate_delta1"),
    )
    if keep_zero:
        return sums
    return sums.filter((F.col("net_sale_rate_delta0") != lit_dec(0)) | (F.col("net_sale_rate_delta1") != lit_dec(0)))


def twamm_sale_rate_deltas_ahead(deltas: DataFrame, twamm_states: DataFrame) -> DataFrame:
    """The sale-rate changes later than each pool's last virtual execution."""
    states = twamm_states.select("pool_key_hash", "last_virtual_execution_time")
    return deltas.join(states, "pool_key_hash").filter(
        F.col("time") > F.col("last_virtual_execution_time")).drop("last_virtual_execution_time")


def oracle_pool_states(snapshots: DataFrame, pool_keys: DataFrame) -> DataFrame:
    """Latest snapshot timestamp of each oracle pool, matching the snapshot's
    emitter to the pool's extension and its token to the pool's token1."""
    latest = snapshots.groupBy(F.col("emitter").alias("extension"), F.col("token").alias("token1")).agg(
        F.max("snapshot_block_timestamp").alias("last_snapshot_block_timestamp"))
    return pool_keys.select(F.col("key_hash").alias("pool_key_hash"), "extension", "token1").join(
        latest, ["extension", "token1"]).select("pool_key_hash", "last_snapshot_block_timestamp")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the export-side state jobs return; tests compare the jobs with it.
TICK_LIQUIDITY_SQL = """
WITH pu AS (SELECT DISTINCT ON (event_id) * FROM db_position_updates),
changes AS (
    SELECT pool_key_hash, lower_bound AS tick, liquidity_delta AS net, liquidity_delta AS total FROM pu
    UNION ALL
    SELECT pool_key_hash, upper_bound AS tick, -liquidity_delta AS net, liquidity_delta AS total FROM pu
)
SELECT pool_key_hash, tick, CAST(SUM(net) AS DECIMAL(38,0)) AS net_liquidity_delta_diff,
       CAST(SUM(total) AS DECIMAL(38,0)) AS total_liquidity_on_tick
FROM changes GROUP BY pool_key_hash, tick HAVING SUM(net) <> 0
"""

ORACLE_POOL_STATES_SQL = """
SELECT k.key_hash AS pool_key_hash, MAX(s.snapshot_block_timestamp) AS last_snapshot_block_timestamp
FROM db_pool_keys k JOIN db_oracle_snapshots s ON s.emitter = k.extension AND s.token = k.token1
GROUP BY k.key_hash
"""

TWAMM_SALE_RATE_DELTAS_SQL = """
WITH ou AS (SELECT DISTINCT ON (event_id) * FROM db_twamm_order_updates),
changes AS (
    SELECT pool_key_hash, start_time AS time, sale_rate_delta0 AS d0, sale_rate_delta1 AS d1 FROM ou
    UNION ALL
    SELECT pool_key_hash, end_time AS time, -sale_rate_delta0 AS d0, -sale_rate_delta1 AS d1 FROM ou
)
SELECT pool_key_hash, time, CAST(SUM(d0) AS DECIMAL(38,0)) AS net_sale_rate_delta0,
       CAST(SUM(d1) AS DECIMAL(38,0)) AS net_sale_rate_delta1
FROM changes GROUP BY pool_key_hash, time HAVING SUM(d0) <> 0 OR SUM(d1) <> 0
"""

POOL_STATES_SQL = """
WITH sw AS (SELECT DISTINCT ON (event_id) * FROM db_swaps),
ini AS (SELECT DISTINCT ON (event_id) * FROM db_pool_initializations),
pu AS (SELECT DISTINCT ON (event_id) * FROM db_position_updates),
ls AS (
    SELECT pool_key_hash, MAX(event_id) AS s_id, arg_max(sqrt_ratio_after, event_id) AS s_sqrt,
           arg_max(tick_after, event_id) AS s_tick, arg_max(liquidity_after, event_id) AS s_liq
    FROM sw GROUP BY pool_key_hash
),
li AS (
    SELECT pool_key_hash, MAX(event_id) AS i_id, arg_max(sqrt_ratio, event_id) AS i_sqrt,
           arg_max(tick, event_id) AS i_tick
    FROM ini GROUP BY pool_key_hash
),
a AS (
    SELECT k.key_hash AS pool_key_hash,
           CASE WHEN ls.s_id IS NOT NULL THEN ls.s_id ELSE li.i_id END AS anchor_id,
           CASE WHEN ls.s_id IS NOT NULL THEN ls.s_sqrt ELSE li.i_sqrt END AS sqrt_ratio,
           CASE WHEN ls.s_id IS NOT NULL THEN ls.s_tick ELSE li.i_tick END AS tick,
           CASE WHEN ls.s_id IS NOT NULL THEN ls.s_liq ELSE 0 END AS anchor_liquidity
    FROM db_pool_keys k
    LEFT JOIN ls ON ls.pool_key_hash = k.key_hash
    LEFT JOIN li ON li.pool_key_hash = k.key_hash
),
upd AS (SELECT pool_key_hash, MAX(event_id) AS last_update FROM pu GROUP BY pool_key_hash),
added AS (
    SELECT a.pool_key_hash, SUM(pu.liquidity_delta) AS added
    FROM a JOIN pu ON pu.pool_key_hash = a.pool_key_hash
    WHERE pu.event_id > a.anchor_id AND pu.lower_bound <= a.tick AND a.tick < pu.upper_bound
    GROUP BY a.pool_key_hash
)
SELECT a.pool_key_hash, a.sqrt_ratio, a.tick,
       CAST(a.anchor_liquidity + COALESCE(added.added, 0) AS DECIMAL(38,0)) AS liquidity,
       GREATEST(upd.last_update, a.anchor_id) AS last_event_id,
       upd.last_update AS last_liquidity_update_event_id
FROM a LEFT JOIN added ON added.pool_key_hash = a.pool_key_hash
LEFT JOIN upd ON upd.pool_key_hash = a.pool_key_hash
"""

_TWAMM_STATE_CTES = """
ex AS (SELECT DISTINCT ON (event_id) * FROM db_twamm_executions),
ou AS (SELECT DISTINCT ON (event_id) * FROM db_twamm_order_updates),
last_ex AS (
    SELECT e.pool_key_hash, MAX(e.event_id) AS exec_id, arg_max(e.block_time, e.event_id) AS t,
           arg_max(e.token0_sale_rate, e.event_id) AS rate0, arg_max(e.token1_sale_rate, e.event_id) AS rate1
    FROM ex e JOIN db_pool_keys k ON k.key_hash = e.pool_key_hash GROUP BY e.pool_key_hash
),
later AS (
    SELECT l.pool_key_hash, SUM(ou.sale_rate_delta0) AS add0, SUM(ou.sale_rate_delta1) AS add1,
           MAX(ou.event_id) AS upd_id
    FROM last_ex l JOIN ou ON ou.pool_key_hash = l.pool_key_hash
    WHERE ou.event_id > l.exec_id AND ou.start_time <= l.t AND l.t < ou.end_time
    GROUP BY l.pool_key_hash
),
twamm AS (
    SELECT l.pool_key_hash, CAST(l.rate0 + COALESCE(later.add0, 0) AS DECIMAL(38,0)) AS token0_sale_rate,
           CAST(l.rate1 + COALESCE(later.add1, 0) AS DECIMAL(38,0)) AS token1_sale_rate,
           l.t AS last_virtual_execution_time,
           GREATEST(COALESCE(later.upd_id, l.exec_id), ps.last_event_id) AS last_event_id
    FROM last_ex l LEFT JOIN later ON later.pool_key_hash = l.pool_key_hash
    LEFT JOIN ps ON ps.pool_key_hash = l.pool_key_hash
)"""

TWAMM_POOL_STATES_SQL = "WITH ps AS (" + POOL_STATES_SQL + ")," + _TWAMM_STATE_CTES + """
SELECT * FROM twamm
"""

TWAMM_SALE_RATE_DELTAS_AHEAD_SQL = "WITH ps AS (" + POOL_STATES_SQL + ")," + _TWAMM_STATE_CTES + """,
changes AS (
    SELECT pool_key_hash, start_time AS time, sale_rate_delta0 AS d0, sale_rate_delta1 AS d1 FROM ou
    UNION ALL
    SELECT pool_key_hash, end_time AS time, -sale_rate_delta0 AS d0, -sale_rate_delta1 AS d1 FROM ou
),
deltas AS (
    SELECT pool_key_hash, time, CAST(SUM(d0) AS DECIMAL(38,0)) AS net_sale_rate_delta0,
           CAST(SUM(d1) AS DECIMAL(38,0)) AS net_sale_rate_delta1
    FROM changes GROUP BY pool_key_hash, time HAVING SUM(d0) <> 0 OR SUM(d1) <> 0
)
SELECT d.pool_key_hash, d.time, d.net_sale_rate_delta0, d.net_sale_rate_delta1
FROM deltas d JOIN twamm t ON t.pool_key_hash = d.pool_key_hash
WHERE d.time > t.last_virtual_execution_time
"""
