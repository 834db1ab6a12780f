"""Running totals inside groups of any size, without a window over a whole group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 10_000


def running_total(df: DataFrame, rows: int, group: str, spread: Column, ties: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group``
    that come before this one, in the order of the hash ``spread``.

    With ``value`` = 1 this is a gapless rank from 0.  A group is cut into
    buckets by the leading bits of the hash, about ``ROWS_PER_BUCKET`` rows of
    the table each, so a group holding most rows still spreads over many
    tasks; only one total per bucket meets in a group-wide window.  ``rows``
    is the table's row count and ``ties`` order rows of equal hash.  ``group``
    must not be null.
    """
    bits = max(0, math.ceil(math.log2(max(1, rows) / ROWS_PER_BUCKET)))
    bucket = F.shiftrightunsigned("_spread", 64 - bits) if bits else F.lit(0).cast("long")
    keyed = df.withColumns({"_spread": spread, "_value": value.cast("long")}).withColumn("_bucket", bucket)
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_part")).agg(F.sum("_value").alias("_sum"))
               .select("_group", "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    inside = (Window.partitionBy(group, "_bucket").orderBy("_spread", *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (keyed.join(offsets, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_part")))
            .withColumn(name, F.col("_offset") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .drop("_spread", "_value", "_bucket", "_group", "_part", "_offset"))
