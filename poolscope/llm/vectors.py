"""Searching blocks of vectors inside tasks, and merging what the blocks find."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Scores of queries (rows) against the vectors of a block (columns).
Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Queries scored at once.
QUERY_ROWS = 512


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of the rows that can take part.

    Left out are null ids, null or empty vectors, those with null or
    non-finite components, and those of another length than most.
    """
    vectors = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    length = sound.agg(F.mode(F.size("vector"), True)).first()[0]
    return sound.where(F.size("vector") == (length or 0))


def without_surplus_copies(vectors: DataFrame, most: int) -> DataFrame:
    """Keep one row for each of the ``most`` smallest ids of each distinct vector.

    Equal vectors score alike and ties go to the smaller id, so no query for
    fewer than ``most`` results can need the others.  Repeated rows count once.
    """
    copies = Window.partitionBy("vector").orderBy("vec_id")
    ranked = vectors.withColumns({"copy": F.dense_rank().over(copies), "before": F.lag("vec_id").over(copies)})
    return ranked.where((F.col("copy") <= most) & ~F.col("before").eqNullSafe(F.col("vec_id"))).drop("copy", "before")


def to_matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_of(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int):
    """For each row of scores, the columns of its ``k`` highest, ties to the smaller id; never the row's own id."""
    for row, mine in zip(scores, own):
        open_to = np.flatnonzero(ids != mine)
        if len(open_to) > k:
            values = row[open_to]
            open_to = open_to[values >= np.partition(values, len(values) - k)[len(values) - k]]
        yield open_to[np.lexsort((ids[open_to], -row[open_to]))[:k]]


def search_blocks(data: DataFrame, queries: DataFrame, score: Scorer, k: int, kind: str) -> DataFrame:
    """The ``k`` best vectors for each query over all blocks it is sent to.

    ``data`` and ``queries`` have block, vec_id and vector.  Blocks of data
    are small; a task holds one of them and streams its queries past, so any
    number of queries fits.  Returns query_id, rank, vec_id and score (of the
    SQL type ``kind``).
    """
    def search(batches):
        block, ids, vectors = None, [], []
        for batch in batches:
            blocks, roles = batch["block"].to_numpy(), batch["role"].to_numpy()
            numbers, matrix = batch["vec_id"].to_numpy(), to_matrix(batch["vector"])
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(roles) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(blocks)]):
                if blocks[a] != block:
                    block, ids, vectors = blocks[a], [], []
                if roles[a] == 0:
                    ids.append(numbers[a:b])
                    vectors.append(matrix[a:b])
                    continue
                if not ids:
                    continue
                ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                found = []
                for c in range(a, b, QUERY_ROWS):
                    own = numbers[c:min(b, c + QUERY_ROWS)]
                    scores = score(matrix[c:min(b, c + QUERY_ROWS)], vectors[0])
                    for q, row, chosen in zip(own, scores, best_of(scores, ids[0], own, k)):
                        found.append((np.full(len(chosen), q), ids[0][chosen], row[chosen]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    rows = data.select("block", F.lit(0).alias("role"), "vec_id", "vector").union(queries.select("block", F.lit(1).alias("role"), "vec_id", "vector"))
    found = rows.repartition("block").sortWithinPartitions("block", "role").mapInArrow(search, f"query_id long, vec_id long, score {kind}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
