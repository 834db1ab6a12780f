"""Exact search for the highest integer inner products, over Voronoi cells.

Vectors are grouped by their nearest pivot.  The number of vectors in a cell
and its radius bound every inner product with them, so a query is sent only to
cells that can hold one of its best results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.vectors import search_blocks, to_matrix, usable_vectors, without_surplus_copies
from poolscope.session import materialize
from poolscope.sources.tables import read_table

SCALE = 1024
PIVOTS = 64
# Vectors that a task compares a query with at once; larger cells are split.
BLOCK_ROWS = 2048


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of the scaled and floored vectors."""
    q, x = _whole(queries), _whole(vectors)
    if q.shape[1] * max(1.0, np.abs(q).max()) * max(1.0, np.abs(x).max()) < 2 ** 53:
        return (q @ x.T).astype(np.int64)  # exact in doubles
    return q.astype(np.int64) @ x.astype(np.int64).T


def cells_to_search(queries: np.ndarray, pivots: np.ndarray, radius: np.ndarray, count: np.ndarray, k: int) -> np.ndarray:
    """Which cells (columns) can hold one of the ``k`` best vectors of each query (rows).

    A vector at most r from pivot p has an inner product with q within
    r * |q| of q * p.  Taking cells by their lower bounds until they hold k + 1
    vectors (one may be the query itself) gives a score that the k-th best
    reaches at least; cells whose upper bound is below it are left out.
    """
    centre, reach = queries @ pivots.T, np.linalg.norm(queries, axis=1)[:, None] * radius
    slack = 1e-9 * (np.abs(centre) + reach) + 1e-6
    low, high = np.where(count > 0, centre - reach - slack, -np.inf), centre + reach + slack
    order = np.argsort(-low, axis=1)
    enough = np.cumsum(count[order], axis=1) > k
    at = np.where(enough.any(axis=1), enough.argmax(axis=1), len(pivots) - 1)
    least = np.where(enough.any(axis=1), low[np.arange(len(low)), order[np.arange(len(low)), at]], -np.inf)
    return (high >= least[:, None]) & (count > 0)


def highest_products(table: DataFrame, queries: DataFrame, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` highest inner products for each query among all other rows.

    Both tables have vec_id and embedding.  Components count as
    floor(1024 * x).  Ties go to the smaller vec_id; with fewer rows, all are
    returned.  ``usable_vectors`` says which rows take part.  Empty tables give
    no rows; repeated query rows count once; other columns are ignored.
    """
    data, asked = without_surplus_copies(usable_vectors(table), k + 1), usable_vectors(queries).dropDuplicates(["vec_id"])
    chosen = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()
    if not chosen:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    centres = _whole(np.array([r["vector"] for r in chosen]))

    def assign(batches):
        for batch in batches:
            x = _whole(to_matrix(batch["vector"]))
            cell = np.argmin((centres ** 2).sum(axis=1) - 2 * x @ centres.T, axis=1)
            distance = np.linalg.norm(x - centres[cell], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(distance), batch["vec_id"], batch["vector"]], ["cell", "distance", "vec_id", "vector"])

    cells = materialize(data.mapInArrow(assign, "cell long, distance double, vec_id long, vector array<double>"))
    count, radius = np.zeros(len(centres)), np.zeros(len(centres))
    for row in cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("r")).collect():
        count[row["cell"]], radius[row["cell"]] = row["n"], row["r"]
    parts = np.maximum(1, np.ceil(count / BLOCK_ROWS)).astype(np.int64)
    first = np.cumsum(parts) - parts

    def send(batches):
        for batch in batches:
            wanted = cells_to_search(_whole(to_matrix(batch["vector"])), centres, radius, count, k)
            blocks = [[int(b) for c in np.flatnonzero(row) for b in range(first[c], first[c] + parts[c])] for row in wanted]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.list_(pa.int64())), batch["vec_id"], batch["vector"]], ["blocks", "vec_id", "vector"])

    def of_cell(values):
        return F.element_at(F.array(*(F.lit(int(v)) for v in values)), (F.col("cell") + 1).cast("int"))

    blocks = cells.withColumn("block", (of_cell(first) + F.pmod(F.xxhash64("vec_id"), of_cell(parts))).cast("long"))
    sent = asked.mapInArrow(send, "blocks array<long>, vec_id long, vector array<double>").withColumn("block", F.explode("blocks"))
    return search_blocks(blocks, sent, inner_products, k, "long")


def search_products(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner products."""
    table = read_table(spark, root, "embeddings")
    return highest_products(table, table.where("vec_id % 100 = 0"))
