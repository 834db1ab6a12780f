"""Approximate nearest neighbours by cosine, along shifted space-filling curves.

Vectors are projected to a few dimensions, shifted, and ordered by a Hilbert
curve; this is done several times with other projections and shifts.  Close
vectors tend to be close on some curve, so a query looks only at a window
around its place on each curve, and the best of all windows are kept.

How wide the windows must be depends on the data, so it is measured: for a
bounded sample of queries the true neighbours are found by brute force, and
the width is chosen to have the wanted share of them in some window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.vectors import search_blocks, to_matrix, usable_vectors, without_surplus_copies
from poolscope.session import materialize
from poolscope.sources.tables import read_table

CURVES, DIMENSIONS, BITS = 10, 6, 8
RECALL = 0.95
SAMPLE_QUERIES = 200
BLOCK_ROWS = 1024


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of grid cells (rows of whole numbers below 2 ** bits) on a Hilbert curve.

    From the highest bit down, each axis with the bit set mirrors the first
    axis and each other one swaps with it, which turns every sub-cube the way
    the curve enters it; a Gray code of the turned bits is the place.
    """
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in range(len(x)):
            on = (x[axis] >> bit) & 1 == 1
            swap = np.where(on, 0, (x[0] ^ x[axis]) & lower)
            x[axis] ^= swap
            x[0] ^= np.where(on, lower, swap)
    key, parity = np.zeros(x.shape[1], np.int64), np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            parity ^= (x[axis] >> bit) & 1
            key = (key << 1) | parity
    return key


def cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of every query with every vector."""
    return (queries @ vectors.T) / (np.linalg.norm(queries, axis=1)[:, None] * np.linalg.norm(vectors, axis=1))


def _curve_keys(vectors: DataFrame, width: int) -> DataFrame:
    """(curve, key, vec_id) for each vector on each curve."""
    draw = np.random.default_rng(0)
    projections = draw.normal(size=(CURVES, width, DIMENSIONS))
    shifts = draw.uniform(-0.06, 0.06, (CURVES, DIMENSIONS))

    def order(batches):
        for batch in batches:
            x = to_matrix(batch["vector"])
            x = x / np.linalg.norm(x, axis=1)[:, None]
            for curve in range(CURVES):
                # Projections of unit vectors spread by about 1: four spreads to either side fill the grid.
                place = (x @ projections[curve] / 8 + 0.5 + shifts[curve]) * (1 << BITS)
                keys = hilbert_keys(np.clip(place, 0, (1 << BITS) - 1).astype(np.int64), BITS)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), curve)), pa.array(keys), batch["vec_id"]], ["curve", "key", "vec_id"])

    return vectors.mapInArrow(order, "curve long, key long, vec_id long")


def _places(keys: DataFrame) -> DataFrame:
    """(curve, place, vec_id): the ranks of all curves, one curve after the other.

    Rows are range-partitioned and numbered inside partitions; a partition's
    first place comes from the sizes of those before it.
    """
    numbered = materialize(keys.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")
                           .select("curve", "vec_id", F.monotonically_increasing_id().alias("at")))
    part = F.shiftright("at", 33)
    sizes = sorted((r["part"], r["count"]) for r in numbered.groupBy(part.alias("part")).count().collect())
    before, total = {}, 0
    for number, count in sizes:
        before[number], total = total, total + count
    first = numbered.sparkSession.createDataFrame(list(before.items()) or [(0, 0)], "part long, first long")
    return numbered.join(F.broadcast(first), part == F.col("part")).select(
        "curve", (F.col("first") + F.col("at").bitwiseAND((1 << 33) - 1)).alias("place"), "vec_id")


def window_width(places: DataFrame, data: DataFrame, asked: DataFrame, k: int, recall: float) -> int:
    """How far from a query, on its nearest curve, ``recall`` of the true neighbours of a sample of queries are."""
    sample = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_QUERIES)
    rows = data.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, data.count() // BLOCK_ROWS))))
    blocks = rows.select("block").distinct()
    # A bounded sample against all rows.
    true = search_blocks(rows, sample.join(blocks), cosines, k, "double").select("query_id", "vec_id").collect()
    ids = {i for row in true for i in row}
    wanted = places.sparkSession.createDataFrame([(i,) for i in ids] or [(None,)], "vec_id long")
    at: dict[int, dict[int, int]] = {}
    for row in places.join(F.broadcast(wanted), "vec_id").collect():
        at.setdefault(row["vec_id"], {})[row["curve"]] = row["place"]
    apart = [min(abs(at[q][c] - at[x][c]) for c in at[q]) for q, x in true if q in at]
    return int(np.quantile(apart, recall, method="higher")) if apart else 0


def nearest(table: DataFrame, queries: DataFrame, k: int = 5, recall: float = RECALL) -> DataFrame:
    """About ``recall`` of the ``k`` nearest other rows of each query, by cosine.

    Both tables have vec_id and embedding; queries are rows of the table.
    Every row is on every curve, except copies of a vector that no query can
    need.  Returns query_id, rank, vec_id and score, nearest first, ties to
    the smaller vec_id; with fewer rows, all are returned.  Zero vectors and
    those that ``usable_vectors`` leaves out take no part.  Empty tables give
    no rows; repeated query rows count once; other columns are ignored.
    """
    def turned(rows):
        return usable_vectors(rows).where(F.exists("vector", lambda x: x != 0))

    asked = materialize(turned(queries).dropDuplicates(["vec_id"]))
    # Queries stay on the curves even where they are surplus copies: their place is needed.
    data = materialize(without_surplus_copies(turned(table), k + 1).union(asked).dropDuplicates(["vec_id"]))
    one = data.select(F.size("vector").alias("width")).first()
    if one is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    places, rows = materialize(_places(_curve_keys(data, one["width"]))), data.count()
    reach = window_width(places, data, asked, k, recall)
    # Blocks are numbered curve by curve: none holds a vector twice.
    first, place = F.col("curve") * (rows // BLOCK_ROWS + 1), F.col("place") - F.col("curve") * rows
    low, high = F.greatest(place - reach, F.lit(0)), F.least(place + reach, F.lit(rows - 1))
    block = first + F.floor(place / BLOCK_ROWS)
    windows = F.explode(F.sequence(first + F.floor(low / BLOCK_ROWS), first + F.floor(high / BLOCK_ROWS)))
    return search_blocks(places.join(data, "vec_id").withColumn("block", block),
                         places.join(asked, "vec_id").withColumn("block", windows), cosines, k, "double")


def search_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    table = read_table(spark, root, "embeddings")
    return nearest(table, table.where("vec_id % 50 = 0"))
