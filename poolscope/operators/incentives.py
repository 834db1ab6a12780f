"""Time-weighted liquidity of positions: the weights for sharing out liquidity incentives.

A position earns for each second in which its pool's tick lies in its range.
Following every position through every price move would multiply the two, so
the time is looked up instead: a change of a position's liquidity counts from
its second on, for all later time spent below the upper bound less that spent
below the lower one.  Time below a tick since a second is a sum over spans of
constant tick.  Spans and changes of the same block of time (about twelve days)
meet in one group, which holds at most one span for each of its seconds.  Across
blocks, each span and each change is filed once for some of the binary digits of
its block's age, so that a later span and an earlier change meet under exactly one
digit; there, a running sum by tick gives the answer.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions import wide
from poolscope.functions.wide import DEC, lit_dec
from poolscope.operators.ledgers import POSITION
from poolscope.session import materialize

DAY = 86_400
# A block of time has 2 ** BLOCK_BITS seconds.
BLOCK_BITS = 20
# Running sums by tick are split at this many quantiles of a pool's ticks.
TICK_PARTS = 64


def _second(time: Column) -> Column:
    """The first whole second at which an event of this time counts."""
    return F.ceil(time.cast("double"))


def _running(rows: DataFrame, key: tuple[str, ...], value: str, total: Callable, merge: Callable) -> DataFrame:
    """Replace ``value`` by its running ``total`` by second, and add the key's ``next_second``.

    The totals of earlier days are carried into each day, so that a busy key's
    rows are spread over many tasks.
    """
    rows = rows.withColumn("day", F.floor(F.col("second") / DAY))
    by_day = Window.partitionBy(*key).orderBy("day")
    days = rows.groupBy(*key, "day").agg(total(value).alias("total"), F.min("second").alias("first")).select(
        *key, "day", total("total").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.lead("first").over(by_day).alias("next_first"))
    inside = Window.partitionBy(*key, "day").orderBy("second")
    return rows.withColumn("within", total(value).over(inside)).withColumn("next_inside", F.lead("second").over(inside)).join(
        days, [*key, "day"]).withColumns({value: merge(F.col("before"), F.col("within")), "next_second": F.coalesce("next_inside", "next_first")}).drop(
        "day", "before", "within", "next_inside", "next_first")


def _tick_spans(swaps: DataFrame, initializations: DataFrame, changes: DataFrame, end: int) -> DataFrame:
    """Spans of constant tick of each pool, also cut wherever a position of the pool changes."""
    def marks(events: DataFrame, tick: str, rank: int) -> DataFrame:
        return events.select("pool_key_hash", _second(F.col("block_time")).alias("second"),
                             F.struct(F.lit(rank).alias("rank"), "event_id", F.col(tick).alias("tick")).alias("mark"))

    # The highest mark so far sets the tick: a swap before any initialization, and then the latest event.
    rows = marks(swaps, "tick_after", 1).unionByName(marks(initializations, "tick", 0)).unionByName(
        changes.select("pool_key_hash", "second"), allowMissingColumns=True)
    seconds = rows.where(F.col("second") < end).groupBy("pool_key_hash", "second").agg(F.max("mark").alias("mark"))
    return _running(seconds, ("pool_key_hash",), "mark", F.max, F.greatest).where("mark is not null").select(
        "pool_key_hash", F.col("mark.tick").alias("tick"), (end - F.col("second")).alias("age"),
        (F.coalesce("next_second", F.lit(end)) - F.col("second")).alias("seconds"))


def _by_digit(rows: DataFrame, bit: int, digits: int) -> DataFrame:
    """A row for each binary digit of the age's block that is ``bit``, with the digits above it as ``prefix``."""
    return rows.withColumn("digit", F.explode(F.sequence(F.lit(BLOCK_BITS), F.lit(digits - 1)))).where(
        F.expr(f"(shiftright(age, digit) & 1) = {bit}")).withColumn("prefix", F.expr("shiftright(age, digit + 1)"))


def seconds_below(age: np.ndarray, tick: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    """For each row without seconds, the seconds of all rows with both a lower age and a lower tick."""
    order = np.lexsort((seconds, tick))  # a row that asks has no seconds, so it comes before the spans at its tick
    rank = np.unique(age, return_inverse=True)[1]
    below = np.zeros(len(age), dtype=np.int64)
    for digit in reversed(range(int(rank.max()).bit_length())):
        # Rows that agree in the higher digits stand together, by tick; those with a 0 here are younger than those with a 1.
        order = order[np.argsort(rank[order] >> (digit + 1), kind="stable")]
        group, older = rank[order] >> (digit + 1), (rank[order] >> digit) & 1 == 1
        total = np.concatenate(([0], np.cumsum(np.where(older, 0, seconds[order]))))
        before = total[np.searchsorted(group, group[older])]
        below[order[older]] += total[:-1][older] - before
    return below


def _time_below_in_block(spans: DataFrame, asked: DataFrame) -> DataFrame:
    """For each (pool, age, tick) asked for, the seconds that later spans of the same block spent below the tick."""
    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        below = seconds_below(*(rows[c].to_numpy() for c in ("age", "tick", "seconds")))
        return rows[["pool_key_hash", "age", "tick"]].assign(below=below)[rows["seconds"] == 0]

    rows = asked.withColumn("seconds", F.lit(0).cast("long")).unionByName(spans)
    return rows.groupBy("pool_key_hash", F.shiftright("age", BLOCK_BITS).alias("block")).applyInPandas(
        answer, "pool_key_hash string, age long, tick int, below long")


def _time_below(spans: DataFrame, asked: DataFrame) -> DataFrame:
    """For each (pool, digit, prefix, tick) asked for, the seconds that the spans filed there spent below the tick."""
    node = ("pool_key_hash", "digit", "prefix")
    rows = asked.select(*node, "tick", F.lit(0).cast("long").alias("seconds")).unionByName(spans.select(*node, "tick", "seconds"))
    cuts = spans.groupBy("pool_key_hash").agg(F.percentile_approx("tick", [i / TICK_PARTS for i in range(1, TICK_PARTS)], 1000).alias("cuts"))
    part = F.when(F.col("cuts").isNull(), 0).otherwise(F.size(F.filter("cuts", lambda c: c < F.col("tick"))))
    ticks = rows.groupBy(*node, "tick").agg(F.sum("seconds").alias("seconds"), F.max(F.col("seconds") == 0).alias("asked")).join(
        cuts, "pool_key_hash", "left").withColumn("part", part).drop("cuts")
    earlier = Window.partitionBy(*node).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ticks.groupBy(*node, "part").agg(F.sum("seconds").alias("seconds")).select(
        *node, "part", F.coalesce(F.sum("seconds").over(earlier), F.lit(0)).alias("before"))
    below = Window.partitionBy(*node, "part").orderBy("tick").rowsBetween(Window.unboundedPreceding, -1)
    return ticks.withColumn("within", F.coalesce(F.sum("seconds").over(below), F.lit(0))).where("asked").join(
        parts, [*node, "part"]).select(*node, "tick", (F.col("before") + F.col("within")).alias("below"))


def position_liquidity_seconds(position_updates: DataFrame, swaps: DataFrame, initializations: DataFrame, now: Column) -> DataFrame:
    """Liquidity times seconds in range, and seconds in range with liquidity, of each position up to ``now``.

    An event counts from the first whole second at or after its block time.  The
    tick is that of the pool's last swap, or without one of its last
    initialization; before both, no position is in range.  Positions that never
    were in range have zeros.  The products can exceed 38 digits, so they are
    exact digit strings.
    """
    end = position_updates.sparkSession.range(1).select(_second(now)).first()[0]
    updates = position_updates.select("pool_key_hash", F.col("locker").alias("owner"), "salt", "lower_bound", "upper_bound",
                                      _second(F.col("block_time")).alias("second"), "liquidity_delta")
    stored = materialize(updates.groupBy(*POSITION, "second").agg(F.sum("liquidity_delta").cast(DEC).alias("change")))
    first = stored.agg(F.min("second")).first()[0]
    digits = max(1, (end - first + 1 if first is not None and first < end else 1).bit_length())
    changes = stored.where(F.col("second") < end)
    held = _running(changes.withColumn("liquidity", F.col("change")), POSITION, "liquidity", F.sum,
                    lambda before, within: (F.coalesce(before, lit_dec(0)) + within).cast(DEC))
    was_held = (F.col("liquidity") - F.col("change")) > lit_dec(0)
    turns = held.withColumn("turn", (F.col("liquidity") > lit_dec(0)).cast("int") - was_held.cast("int"))

    def bounds(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select(*columns, (end - F.col("second") + 1).alias("age"), F.inline(F.array(
            F.struct(F.lit(1).alias("side"), F.col("upper_bound").alias("tick")), F.struct(F.lit(-1).alias("side"), F.col("lower_bound").alias("tick")))))

    # Time before the first change of any position is never asked for.
    spans = materialize(_tick_spans(swaps, initializations, changes, end).where(F.col("age") < (1 << digits)).dropna())
    moments = ("pool_key_hash", "age", "tick")
    asked = materialize(bounds(changes, "pool_key_hash").select(*moments).distinct().dropna())
    below = _time_below_in_block(spans, asked)
    if digits > BLOCK_BITS:
        by_digit = _by_digit(asked, 1, digits)
        below = below.unionByName(by_digit.join(_time_below(_by_digit(spans, 0, digits), by_digit), ["pool_key_hash", "digit", "prefix", "tick"]).select(
            *moments, "below"))
    found = bounds(turns, *POSITION, "change", "turn").join(below.groupBy(*moments).agg(F.sum("below").alias("below")), list(moments))
    seconds = F.col("side") * F.col("below")
    signed = (seconds * F.when(F.col("change") < lit_dec(0), -1).otherwise(1)).cast(DEC)
    limbs = [(limb * signed).cast(DEC).alias(f"limb{i}") for i, limb in enumerate(wide.split13(wide.absd(F.col("change"))))]
    parts = found.select(*POSITION, *limbs, (seconds * F.col("turn")).alias("seconds")).unionByName(stored.select(*POSITION), allowMissingColumns=True)
    sums = parts.groupBy(*POSITION).agg(*(F.coalesce(F.sum(f"limb{i}"), lit_dec(0)).cast(DEC).alias(f"limb{i}") for i in range(3)),
                                        F.coalesce(F.sum("seconds"), F.lit(0)).alias("seconds_in_range"))
    return sums.select(*POSITION, wide.signed_coefficients_to_digits([F.col(f"limb{i}") for i in range(3)]).alias("liquidity_seconds"), "seconds_in_range")
