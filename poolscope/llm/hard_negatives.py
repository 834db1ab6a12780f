"""Mine hard negatives: rows of another label that score close to an anchor's positives.

Scores are exact integer inner products.  They are found with fast float32
matrix products by a residue number system: both matrices are taken modulo
several small primes, so that every product and sum stays below 2^24, where
float32 is exact.  The Chinese remainder theorem puts the signed score together
again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolscope.llm.vectors import to_matrix
from poolscope.session import materialize

SCALE = 256
# Rows that one task compares the anchors with.
BLOCK_ROWS = 8192
# Anchors scored at once.
ANCHOR_ROWS = 256
# Share of the positive's score, in hundredths, that a negative reaches at least and at most.
WINDOW = (30, 90)
EXACT = 1 << 24


def pick_primes(width: int, largest: int) -> list[int]:
    """Primes for exact inner products of ``width`` components of at most ``largest`` in size.

    Residues lie within half a prime of zero, so a prime may be as large as
    ``width`` squared halves stay below 2^24.  The product of the primes
    exceeds twice the largest score.
    """
    needed, product, primes = 2 * width * largest * largest + 1, 1, []
    if needed >= 1 << 52:  # one more prime still fits 64-bit integers
        raise ValueError("scores of these vectors exceed 51 bits")
    number = 2 * math.isqrt((EXACT - 1) // width)
    while product < needed:
        while number > 2 and any(number % d == 0 for d in range(2, math.isqrt(number) + 1)):
            number -= 1
        if number < 2:
            raise ValueError("vectors are too long for float32 products")
        primes.append(number)
        product *= number
        number -= 1
    return primes


def _residues(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime / 2 and prime / 2, as float32."""
    rest = matrix % prime
    return np.where(2 * rest > prime, rest - prime, rest).astype(np.float32)


def residue_products(left: np.ndarray, right: np.ndarray, primes: list[int]) -> np.ndarray:
    """The exact inner products of the rows of two integer matrices."""
    # Mixed radix: score = d0 + d1 * p0 + d2 * p0 * p1 + ..., digits found prime by prime.
    score, radix = np.zeros((len(left), len(right)), np.int64), 1
    for prime in primes:
        found = (_residues(left, prime) @ _residues(right, prime).T).astype(np.int64)
        digit = (found - score) % prime * pow(radix, -1, prime) % prime
        score += digit * radix
        radix *= prime
    return np.where(score > radix // 2, score - radix, score)


def labelled_vectors(table: DataFrame) -> DataFrame:
    """vec_id, label and whole components floor(256 * x) of the rows that take part.

    Left out are rows with a null id, label or vector, an empty vector, a null
    or non-finite component, or a vector of another length than most.  Of rows
    that repeat an id, the one with the smallest label and vector counts.
    """
    vectors = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    single = sound.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector")
    length = single.agg(F.mode(F.size("vector"), True)).first()[0]
    return single.where(F.size("vector") == (length or 0)).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("long")))


def _against_blocks(data: DataFrame, anchors: DataFrame, primes: list[int], choose, result: str) -> DataFrame:
    """Score every anchor against the blocks it is sent to, and let ``choose`` pick from each row of scores.

    ``data`` and ``anchors`` have block, vec_id, label and vector; anchors may
    carry ``positives``.  A task keeps one block, at most a few thousand rows,
    and streams the anchors past it.
    """
    def scored(own, block):
        ids, labels, vectors = block
        for a in range(0, len(own["vec_id"]), ANCHOR_ROWS):
            part = own.slice(a, ANCHOR_ROWS)
            scores = residue_products(to_matrix(part["vector"]), vectors, primes)
            for row, anchor, label, positives in zip(scores, part["vec_id"].to_pylist(), part["label"].to_pylist(), part["positives"].to_pylist()):
                yield from choose(anchor, label, positives, row, ids, labels)

    def search(batches):
        at, held, block = None, [], None
        for batch in batches:
            places = batch["place"].to_numpy()
            cuts = np.flatnonzero(np.diff(places)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(places)]):
                part = batch.slice(a, b - a)
                if places[a] // 2 != at:
                    at, held, block = places[a] // 2, [], None
                if places[a] % 2 == 0:
                    held.append((part["vec_id"].to_numpy(), part["label"].to_numpy(), to_matrix(part["vector"])))
                elif held:
                    if block is None:
                        ids, labels, vectors = (np.concatenate(c) for c in zip(*held))
                        order = np.argsort(ids)  # so that a stable sort by score settles ties
                        block = ids[order], labels[order], vectors[order]
                    rows = list(scored(part, block))
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    names = [c.split()[0] for c in result.split(", ")]
    none = F.lit(None).cast(POSITIVES)
    role = {c: F.col(c) for c in ("vec_id", "label", "vector")}
    rows = data.select((F.col("block") * 2).alias("place"), *role.values(), none.alias("positives")).union(
        anchors.select((F.col("block") * 2 + 1).alias("place"), *role.values(), (F.col("positives") if "positives" in anchors.columns else none).alias("positives")))
    return (rows.withColumn("block", F.shiftright("place", 1)).repartition("block").sortWithinPartitions("place").drop("block")
            .mapInArrow(search, result))


POSITIVES = "array<struct<id:bigint,score:bigint>>"


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, ties to the smaller id; ids ascend."""
    if len(scores) > most:
        least = np.partition(scores, len(scores) - most)[len(scores) - most]
        open_to = np.flatnonzero(scores >= least)
    else:
        open_to = np.arange(len(scores))
    return open_to[np.argsort(-scores[open_to], kind="stable")[:most]]


def _ranked(found: DataFrame, group: list[str], score: str, tie: str, most: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(table: DataFrame, chosen: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = WINDOW,
         block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``table`` has vec_id, label and embedding; the condition ``chosen`` on
    vec_id and label says which rows are anchors.  An anchor's positives are the
    ``positives`` other rows of its label with the highest scores.  For each of
    them, the ``negatives`` highest scoring rows of other labels count whose
    score is between ``window`` hundredths of the positive's.  Ties go to the
    smaller id.  ``labelled_vectors`` says which rows take part.  Fewer rows
    than asked for are all returned; an empty table gives none; other columns
    are ignored.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    data = materialize(labelled_vectors(table))
    count, width, largest = data.agg(F.count("*"), F.max(F.size("vector")), F.max(
        F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()
    if not count:
        return table.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    primes = pick_primes(width, max(1, largest))
    anchors = data.where(chosen)
    low, high = window

    # Positives: each label in blocks of its own, which only anchors of that label visit.
    sizes = data.groupBy("label").count().select("label", F.ceil(F.col("count") / block_rows).alias("parts"))
    def of_label(part: Column) -> Column:
        return F.shiftright(F.xxhash64("label", part.cast("long")), 2)
    own = data.join(sizes, "label").withColumn("block", of_label(F.pmod(F.xxhash64("vec_id"), "parts")))
    visits = anchors.join(sizes, "label").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumn("block", of_label(F.col("part")))

    def same_label(anchor, label, _, scores, ids, labels):
        fitting = np.flatnonzero((labels == label) & (ids != anchor))
        for i in fitting[_best(scores[fitting], ids[fitting], positives)]:
            yield anchor, ids[i], scores[i]

    near = _ranked(_against_blocks(own, visits, primes, same_label, "anchor_id long, id long, score long"), ["anchor_id"], "score", "id", positives)
    listed = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).cast(POSITIVES).alias("positives"))

    # Negatives: every anchor with positives visits every block.
    blocks = math.ceil(count / block_rows)
    spread = data.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    asking = materialize(anchors.join(listed.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))
    asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def other_label(anchor, label, wanted, scores, ids, labels):
        fitting = np.flatnonzero(labels != label)
        order = fitting[np.argsort(-scores[fitting], kind="stable")]
        falling = -scores[order]
        for p in wanted:
            # low * positive <= 100 * negative <= high * positive, in whole numbers
            first = np.searchsorted(falling, -(high * p["score"] // 100), "left")
            last = np.searchsorted(falling, -low * p["score"] // 100, "right")
            for i in order[first:min(last, first + negatives)]:
                yield anchor, p["id"], ids[i], p["score"], scores[i]

    found = _against_blocks(spread, asking, primes, other_label, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
