"""Splitting Arrow text columns into words inside tasks, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text bytes handled at once; a longer text forms a chunk of its own.
CHUNK_BYTES = 4 << 20
# The most text that Spark hands to a Python worker at once.
BATCH_BYTES = "8m"


def ids_and_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """doc_id and text of the documents, as 64-bit integer and string, and ``more`` columns.

    Also lowers the session's Arrow batch size, so that workers reading long
    texts need little memory.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slice record batches so that each holds about ``CHUNK_BYTES`` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The words of each text, cut at spaces and the control characters 9 to 13.

    Returns the first word's position for each text (one more entry closes the
    last text), each word as an index into the distinct words, and those
    distinct words.  Null and empty texts have no words.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, owner = parts.flatten(), pc.list_parent_indices(parts)
    real = pc.greater(pc.binary_length(flat), 0)
    coded = flat.filter(real).dictionary_encode()
    counts = np.bincount(owner.filter(real).to_numpy(zero_copy_only=False), minlength=len(texts))
    starts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    return starts, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.cast(pa.binary()).to_pylist()


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, as split by ``split_words``, and where each text starts."""
    starts, index, distinct = split_words(texts)
    table = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct), np.uint64, len(distinct))
    return starts, table[index] if len(index) else np.empty(0, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` words; empty if there are fewer."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    count = len(words) - n + 1
    result = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(n):
            result += words[i:i + count] * np.uint64((0x9E3779B97F4A7C15 * (2 * i + 1) | 1) & 0xFFFFFFFFFFFFFFFF)
    return mixed(result)
