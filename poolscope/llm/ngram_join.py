"""Find documents whose word n-gram sets are alike (Jaccard similarity), by MinHash bands.

Two texts can only be alike if some band of their MinHash signatures agrees
with the chance that the numbers of bands and rows give.  Texts that meet in a
band are compared on their full n-gram sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poolscope.llm.connected import components
from poolscope.llm.words import chunks, ids_and_texts, mixed, ngram_hashes, word_hashes
from poolscope.session import materialize
from poolscope.sources.tables import read_table

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.999
MOST_BANDS = 20
# Texts in a bucket up to which its pairs are listed; texts of larger ones are
# compared block by block.
SMALL_BUCKET = 32
# Texts compared with one text in one go.
HEAD_ROWS = 1000
# Texts, and bytes of their n-grams, that a block holds at most on average.
BLOCK_ROWS, BLOCK_BYTES = 512, 8 << 20


def choose_bands(similarity: float, recall: float, most_bands: int = MOST_BANDS) -> tuple[int, int]:
    """(bands, rows): the most rows for which ``most_bands`` bands catch a pair at ``similarity`` with chance ``recall``."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity ** rows)))
        if bands <= most_bands:
            return bands, rows
    return most_bands, 1


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    """N-gram hashes; a shorter text counts as one gram, one without words has none."""
    if 0 < len(words) < n:
        words = np.concatenate([words, np.zeros(n - len(words), np.uint64)])
    return ngram_hashes(words, n)


def _text_grams(texts: pa.Array, n: int):
    """(key, grams) for each text.  Texts with the same grams equally often share a key."""
    starts, words = word_hashes(texts)
    with np.errstate(over="ignore"):
        for a, b in zip(starts[:-1], starts[1:]):
            grams = _grams(words[a:b], n)
            yield int(mixed(np.array([mixed(grams + np.uint64(1)).sum(dtype=np.uint64)], np.uint64)).view(np.int64)[0]), grams


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """doc_id, text key and one hash for each band (null for a text without words)."""
    factors = np.random.default_rng(0).integers(0, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches):
        for batch in chunks(batches):
            found = list(_text_grams(batch["text"], n))
            real = [i for i, (_, grams) in enumerate(found) if len(grams)]
            values = np.zeros((len(real), bands), np.int64)
            if real:
                flat = np.concatenate([found[i][1] for i in real])
                starts = np.cumsum([0] + [len(found[i][1]) for i in real[:-1]])
                with np.errstate(over="ignore"):
                    for band in range(bands):
                        total = np.full(len(real), band, np.uint64)
                        for factor in factors[band * rows:(band + 1) * rows]:
                            total = mixed(total + np.minimum.reduceat(flat * factor, starts))
                        values[:, band] = total.view(np.int64)
            hashes = [None] * len(found)
            for i, row in zip(real, values):
                hashes[i] = row
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([k for k, _ in found], pa.int64()), pa.array(hashes, pa.list_(pa.int64()))], ["doc_id", "key", "bands"])

    return ids_and_texts(docs).mapInArrow(
        sign, "doc_id long, key long, bands array<long>")


def _gram_sets(docs: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """key and ``grams`` of the given texts: their sets of n-grams as sorted 32-bit codes.

    Two different grams share a code with a chance of 2 ** -32.
    """
    def grams(batches):
        for batch in chunks(batches):
            keys, codes = [], []
            for key, (found, all_grams) in zip(batch["key"].to_pylist(), _text_grams(batch["text"], n)):
                if key == found:  # else another text with the same id
                    keys.append(key)
                    codes.append(np.unique((all_grams >> np.uint64(32)).astype("<u4")).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(codes, pa.binary())], ["key", "grams"])

    named = ids_and_texts(docs).where("text is not null")
    return (named.join(texts.select("key", "first_id"), F.col("doc_id").eqNullSafe(F.col("first_id"))).select("key", "text")
            .mapInArrow(grams, "key long, grams binary"))


def _compare_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose n-gram sets are alike.

    A text's grams travel once for each pair in which it is the second, and
    once for each ``HEAD_ROWS`` pairs in which it is the first; a task holds
    two texts at a time.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / HEAD_ROWS).alias("parts"))
    split = materialize(pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("parts")).cast("int").alias("part")))
    heads = split.select("a", "part").distinct().join(sets, F.col("a") == F.col("key")).select("a", "part", F.lit(None).cast("long").alias("b"), "grams")
    others = split.join(sets, F.col("b") == F.col("key")).select("a", "part", "b", "grams")

    def compare(batches):
        head = None
        for batch in batches:
            kept = []
            for a, b, raw in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["grams"]):
                mine = np.frombuffer(raw.as_buffer(), "<u4")
                if b is None:
                    head = mine.copy()
                    continue
                few, many = sorted((head, mine), key=len)
                common = int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())
                if common >= similarity * (len(head) + len(mine) - common) - 1e-9:
                    kept.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in kept], pa.int64()) for i in (0, 1)], ["a", "b"])

    return (heads.union(others).repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
            .mapInArrow(compare, "a long, b long").distinct())


def _blocks(large: DataFrame, sets: DataFrame) -> DataFrame:
    """(key, block) for the texts of large buckets: each text goes to one block, with others of its largest bucket."""
    home = large.groupBy("key").agg(F.max(F.struct("size", "bucket"))["bucket"].alias("home"))
    parts = home.join(sets, "key").groupBy("home").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum(F.octet_length("grams")) / BLOCK_BYTES)).alias("parts"))
    return home.join(parts, "home").select("key", F.xxhash64("home", F.pmod(F.xxhash64("key"), F.col("parts"))).alias("block"))


def _compare_blocks(members: DataFrame, blocks: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Compare all texts of any two blocks that meet in a bucket.

    Returns rows (a, null, n): text a is alike to n texts of a block; and rows
    (a, b, 0): links that are enough to join all alike texts.  A task holds one
    block and streams the other past it, so each pair is compared once, however
    many buckets it shares, and no list of pairs arises.
    """
    met = materialize(members.join(blocks, "key").select("bucket", "block").distinct())
    tiles = materialize(met.join(met.select("bucket", F.col("block").alias("other")), "bucket").where("block <= other").select("block", "other").distinct())
    held = tiles.join(blocks, "block").select("block", "other", F.lit(0).alias("role"), "key")
    passing = tiles.join(blocks.select("key", F.col("block").alias("other")), "other").select("block", "other", F.lit(1).alias("role"), "key")

    def compare(batches):
        tile, keys, arrays, index = None, [], [], None
        counts = np.zeros(0, np.int64)

        def totals():
            return [(key, None, n) for key, n in zip(keys, counts.tolist()) if n]

        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["a", "b", "n"])

        for batch in batches:
            kept = []
            columns = (batch[c].to_pylist() for c in ("block", "other", "role", "key"))
            for block, other, role, key, raw in zip(*columns, batch["grams"]):
                if (block, other) != tile:
                    kept += totals()
                    tile, keys, arrays, index = (block, other), [], [], None
                    counts = np.zeros(0, np.int64)
                mine = np.frombuffer(raw.as_buffer(), "<u4")
                if role == 0:
                    keys.append(key)
                    arrays.append(mine.copy())
                    continue
                if index is None:  # every gram of the held texts, sorted, with its owner
                    sizes = np.array([len(x) for x in arrays])
                    codes, owners = np.concatenate(arrays), np.repeat(np.arange(len(keys), dtype=np.int32), sizes)
                    order = np.argsort(codes, kind="stable")
                    index, arrays = (codes[order], owners[order]), []
                    counts, joined, numbers = np.zeros(len(keys), np.int64), np.arange(len(keys)), np.array(keys)
                low, high = (np.searchsorted(index[0], mine, side) for side in ("left", "right"))
                hit = high - low
                hits = np.repeat(low - np.cumsum(hit) + hit, hit) + np.arange(hit.sum())
                common = np.bincount(index[1][hits], minlength=len(keys))
                alike = common >= similarity * (sizes + len(mine) - common) - 1e-9
                if block == other:  # both texts pass; the greater one counts the pair
                    alike &= numbers < key
                alike = np.flatnonzero(alike)
                if len(alike):
                    counts[alike] += 1
                    kept.append((key, None, len(alike)))
                    groups, firsts = np.unique(joined[alike], return_index=True)
                    kept += [(keys[i], key, 0) for i in alike[firsts]]
                    if len(groups) > 1:
                        joined[np.isin(joined, groups)] = groups[0]
            yield table(kept)
        yield table(totals())

    return (held.union(passing).join(sets, "key").select("block", "other", "role", "key", "grams")
            .repartition("block", "other").sortWithinPartitions("block", "other", "role").mapInArrow(compare, "a long, b long, n long"))


def similar_texts(docs: DataFrame, n: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    Documents are linked if their sets of ``n``-word runs have a Jaccard
    similarity of ``similarity`` or more; those joined by links share a class,
    named by its least doc_id.  ``n_links`` counts the different texts linked
    to this one.  Equal texts are one text, so a thousand copies cost as much
    as one.  All texts that share a bucket are compared, whatever its size: in
    buckets of up to ``SMALL_BUCKET`` texts as listed pairs, in larger ones
    block by block.

    Texts shorter than ``n`` words are alike only if equal.  Null texts and
    texts without words are like no other: their class is their own id, with 0
    links.  A null id can't name a class unless all ids in it are null.  An
    empty table gives no rows; other columns are ignored.
    """
    bands, rows = choose_bands(similarity, recall)
    signed = materialize(signatures(docs, n, bands, rows))
    texts = materialize(signed.where("bands is not null").groupBy("key").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")))
    hashed = texts.select("key", F.posexplode("bands").alias("band", "value")).select("key", F.xxhash64("band", "value").alias("bucket"))
    shared = hashed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(hashed.join(shared, "bucket").select("key", "bucket", "size"))
    sets = materialize(_gram_sets(docs, texts.join(members.select("key").distinct(), "key"), n))
    blocks = materialize(_blocks(members.where(F.col("size") > SMALL_BUCKET), sets))
    # Two texts that both have a block are compared there, also if they only meet in a small bucket.
    small = members.where(F.col("size") <= SMALL_BUCKET).join(blocks, "key", "left").select("key", "bucket", F.col("block").isNotNull().alias("placed"))
    other = small.select("bucket", F.col("key").alias("other"), F.col("placed").alias("other_placed"))
    pairs = small.join(other, "bucket").where("key < other and not (placed and other_placed)").select(F.col("key").alias("a"), F.col("other").alias("b"))
    listed = materialize(_compare_pairs(pairs.distinct(), sets, similarity))
    tiled = materialize(_compare_blocks(members, blocks, sets, similarity))
    links = listed.union(tiled.where("b is not null").select("a", "b"))

    degrees = (listed.select(F.explode(F.array("a", "b")).alias("node"), F.lit(1).cast("long").alias("n"))
               .union(tiled.where("b is null").select("a", "n")).groupBy("node").agg(F.sum("n").alias("n_links")))
    classed = (texts.select("key", "first_id").join(components(links).join(degrees, "node"), F.col("key") == F.col("node"), "left")
               .select("key", "first_id", F.coalesce("component", "key").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    names = classed.groupBy("component").agg(F.min("first_id").alias("class_id"))
    known = classed.join(names, "component").select("key", "class_id", "n_links")
    alone = signed.where("bands is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return signed.where("bands is not null").join(known, "key").select("doc_id", "class_id", "n_links").union(alone)


def one_of_each(docs: DataFrame, n: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with the least doc_id of their class, unchanged.

    A repeated row stays once.  Documents without an id all stay.
    """
    kept = similar_texts(docs, n, similarity).where("doc_id = class_id").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("doc"))
    numbered = rows.where("doc.doc_id is not null").join(kept, F.col("doc.doc_id") == F.col("kept_id"), "left_semi").select(
        "doc", F.row_number().over(Window.partitionBy("doc.doc_id", F.xxhash64("doc.text")).orderBy(F.lit(0))).alias("copy"))
    return numbered.where("copy = 1").select("doc.*").union(docs.where("doc_id is null"))


def find_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that share 80% of their five-word runs."""
    return similar_texts(read_table(spark, root, "documents"))
