"""Score the quality of texts with histogram gradient-boosted trees.

Every text is reduced to a few dozen statistics in one pass.  Trees are grown
on a bounded sample of labelled rows, then flattened into arrays that numpy
walks for whole batches at once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.words import chunks, ids_and_texts
from poolscope.session import materialize
from poolscope.sources.tables import read_table

# At most about so many labelled rows are used to grow the trees.
SAMPLE_ROWS = 40_000

FEATURES = [
    "log_bytes", "log_words", "bytes_per_word", "upper_share", "digit_share", "symbol_share", "common_punctuation_share",
    "space_share", "non_ascii_share", "top_symbol_share", "byte_entropy", "distinct_word_share", "top_word_share",
    "repeated_pair_share", "symbol_word_share", "symbol_end_share", "double_end_share", "upper_word_share", "short_word_share", "long_word_share",
    "words_per_line", "repeated_line_share", "sentence_end_share", "brace_share",
]
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_WORDLIKE = _UPPER | _LOWER | _DIGIT | (_BYTES >= 128)
_COMMON = np.isin(_BYTES, list(b".,;:'\"?!-"))
_SYMBOL = ~(_WORDLIKE | _SPACE)
_BRACE = np.isin(_BYTES, list(b"{}[]<>=\\|"))


def text_statistics(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for a text; a null text counts as empty."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [float(np.log1p(len(raw)))] + [0.0] * (len(FEATURES) - 1)
    data = np.frombuffer(raw, np.uint8)
    counts = np.bincount(data, minlength=256)
    size, n = len(raw), len(words)
    solid = size - counts[_SPACE].sum()
    shares = counts[counts > 0] / size
    space = np.concatenate([[True], _SPACE[data], [True]])
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:]) - 1
    lengths, last, before = ends - starts + 1, data[ends], data[np.maximum(ends - 1, starts)]
    seen = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        np.log1p(size), np.log1p(n), solid / n, counts[_UPPER].sum() / solid, counts[_DIGIT].sum() / solid,
        counts[_SYMBOL].sum() / solid, counts[_COMMON].sum() / solid, 1 - solid / size, counts[128:].sum() / solid,
        counts[_SYMBOL].max() / solid, -(shares * np.log2(shares)).sum(), len(seen) / n, max(seen.values()) / n,
        1 - pairs / max(1, n - 1), np.mean(_SYMBOL[data[starts]] & _SYMBOL[last]), np.mean(_SYMBOL[last]), np.mean(_SYMBOL[last] & _SYMBOL[before]),
        np.mean(_UPPER[last] & _UPPER[data[starts]] | _UPPER[data[np.minimum(starts + 1, ends)]]), np.mean(lengths <= 2), np.mean(lengths >= 12),
        n / len(lines), 1 - len(set(lines)) / len(lines), np.mean(np.isin(last, list(b".?!"))), counts[_BRACE].sum() / solid,
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``stats``, the statistics of the whole text as an array of doubles."""
    def measure(batches):
        for batch in chunks(batches):
            stats = pa.array([[float(v) for v in text_statistics(t)] for t in batch["text"].to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], stats], ["doc_id", "stats"])

    return ids_and_texts(docs).mapInArrow(
        measure, "doc_id long, stats array<double>")


@dataclass
class BoostedTrees:
    """Trees of equal depth in flat arrays: node i of a tree has the children 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes)
    leaf: np.ndarray  # (trees, leaves)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def grow_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2, smooth: float = 1.0) -> BoostedTrees:
    """Fit trees to 0/1 labels by logistic loss on binned features.

    With no rows, or one label only, there are no trees and every score is the
    (smoothed) share of label 1.
    """
    base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    inner = 2 ** depth - 1
    if len(np.unique(y)) < 2:
        return BoostedTrees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)])
    total, made = np.full(len(x), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-9)
            choice = np.full((width, 2), -1)
            for f, column in enumerate(binned):
                cell = (node - first) * bins + column
                g = np.cumsum(np.bincount(cell, slope, width * bins).reshape(width, bins), axis=1)
                h = np.cumsum(np.bincount(cell, curve, width * bins).reshape(width, bins), axis=1)
                gl, hl, ga, ha = g[:, :-1], h[:, :-1], g[:, -1:], h[:, -1:]
                gain = gl ** 2 / (hl + smooth) + (ga - gl) ** 2 / (ha - hl + smooth) - ga ** 2 / (ha + smooth)
                at = np.argmax(gain, axis=1)
                better = gain[np.arange(width), at] > best
                best = np.where(better, gain[np.arange(width), at], best)
                choice[better] = np.stack([np.full(width, f), at], axis=1)[better]
            split = choice[:, 0] >= 0
            feature[first:first + width] = np.maximum(choice[:, 0], 0)
            threshold[first:first + width] = np.where(split, cuts[choice[:, 0], np.maximum(choice[:, 1], 0)], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        leaf = rate * np.bincount(node - inner, slope, inner + 1) / (np.bincount(node - inner, curve, inner + 1) + smooth)
        total += leaf[node - inner]
        made.append((feature, threshold, leaf))
    return BoostedTrees(base, *(np.stack(part) for part in zip(*made)))


def fit_quality(stats: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Grow trees from labelled documents for which ``usable`` (a condition on doc_id) holds.

    About ``sample_rows`` of them at most, chosen by a hash of the id, reach
    the driver: the sample's size doesn't depend on the corpus.  Null ids and
    labels are left out.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & usable).select("doc_id", F.col("quality").cast("int").alias("label"))
    share = min(1.0, 0.95 * sample_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = stats.join(chosen, "doc_id").select("doc_id", "stats", "label").toPandas().sort_values(["doc_id", "label"], kind="stable")
    x = np.array(rows["stats"].tolist(), float).reshape(-1, len(FEATURES))
    return grow_trees(x, rows["label"].to_numpy(float))


def score_column(model: BoostedTrees) -> Column:
    """A column with the model's score of the column ``stats``."""
    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(stats.tolist(), float).reshape(-1, len(FEATURES))))

    return score("stats")


def held_out() -> Column:
    """Whether a document is kept out of training, to measure the classifier on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).

    Only the text decides.  Null and empty texts get a score like any other,
    repeated rows equal ones; an empty table gives no rows, and other columns
    are ignored.
    """
    stats = materialize(document_statistics(docs))
    scored = stats.select("doc_id", held_out().alias("held_out"), score_column(fit_quality(stats, labels, ~held_out())).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def accepted(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents with a score of ``least`` or more, unchanged.

    The model learns from all labelled documents.  Texts are measured once for
    training and again to be judged, which costs less than moving them.
    """
    model = fit_quality(document_statistics(docs), labels, F.lit(True))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([text_statistics(t) for t in texts], float).reshape(-1, len(FEATURES))))

    return docs.where(score(F.col("text").cast("string")) >= least)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
