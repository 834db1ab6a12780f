"""Remove passages of 50 words or more that an earlier document already has.

Matching is done by suffix automata: one is built from reference text, and the
words of later documents are run through it; wherever the current match is long
enough, its words go.

The reference here is the corpus itself, which no executor could hold, so it
is cut into shards by content.  Every window of 50 words picks its least
8-word hash as an anchor, and equal windows pick equal anchors.  The stretch of
text around an anchor goes to the anchor's shard, where it meets every stretch
that it could share a window with.  Anchors found in one document only need no
shard, and equal stretches are settled by their hash.  Where very many different
stretches share an anchor, their windows pick anchors again among longer runs of
words, until every shard is small.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.words import chunks, ids_and_texts, mixed, ngram_hashes, word_hashes
from poolscope.session import materialize
from poolscope.sources.tables import read_table

WINDOW, ANCHOR_WORDS = 50, 8
# The most different stretches that one automaton holds, about 100 MB of them.
SHARD_STRETCHES = 4096
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self):
        self.next, self.link, self.length = [{}], [-1], [0]

    def _state(self, length: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _clone(self, at: int, by: int, target: int) -> int:
        """Split off the part of ``target`` that ends the strings of ``at`` followed by ``by``."""
        copy = self._state(self.length[at] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while at != -1 and self.next[at].get(by) == target:
            self.next[at][by] = copy
            at = self.link[at]
        return copy

    def add(self, sequence: list[int]) -> None:
        last = 0
        for item in sequence:
            target = self.next[last].get(item)
            if target is not None:
                last = target if self.length[target] == self.length[last] + 1 else self._clone(last, item, target)
                continue
            state, at = self._state(self.length[last] + 1, 0, {}), last
            while at != -1 and item not in self.next[at]:
                self.next[at][item] = state
                at = self.link[at]
            if at != -1:
                target = self.next[at][item]
                self.link[state] = target if self.length[target] == self.length[at] + 1 else self._clone(at, item, target)
            last = state

    def match_lengths(self, sequence: list[int]):
        """For each position, how many items up to there the automaton knows in a row."""
        at = size = 0
        for item in sequence:
            while at and item not in self.next[at]:
                at = self.link[at]
                size = self.length[at]
            if item in self.next[at]:
                at, size = self.next[at][item], size + 1
            yield size


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    with np.errstate(over="ignore"):
        return np.cumprod(factors, dtype=np.uint64)


def stretch_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of words[start:end] for each pair, the same wherever the stretch stands."""
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(FACTOR, len(words)), dtype=np.uint64)])
        moved = (sums[ends] - sums[starts]) * _powers(INVERSE, len(words) + 1)[starts]
        return mixed(moved + (ends - starts).astype(np.uint64))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size, done = len(values) - width + 1, 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:size], values[width - done:width - done + size])


def anchored_stretches(starts: np.ndarray, words: np.ndarray, window: int, run: int = ANCHOR_WORDS):
    """Runs of windows with one anchor, the least hash of ``run`` words: (text, first word in the text, number of windows, anchor, hash of the stretch)."""
    empty = np.empty(0, np.int64)
    if len(words) < window:
        return empty, empty, empty, empty, empty
    grams = ngram_hashes(words, run)
    # The place in the low bits finds the anchor again and settles ties from the left.
    low = np.uint64((1 << 28) - 1)
    least = _sliding_least((grams & ~low) | np.arange(len(grams), dtype=np.uint64), window - run + 1)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    whole = np.flatnonzero(owner[:len(least)] == owner[window - 1:])
    if not len(whole):
        return empty, empty, empty, empty, empty
    place = (least[whole] & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], np.diff(place) != 0]))
    begin, count = whole[first], np.diff(np.concatenate([first, [len(whole)]]))
    text = owner[begin]
    return (text, begin - starts[text], count, grams[place[first]].view(np.int64),
            stretch_hashes(words, begin, begin + count + window - 1).view(np.int64))


def _find_stretches(docs: DataFrame, window: int) -> DataFrame:
    def find(batches):
        for batch in chunks(batches):
            text, start, count, anchor, stretch = anchored_stretches(*word_hashes(batch["text"]), window)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(text)), pa.array(start, pa.int32()), pa.array(count, pa.int32()),
                                              pa.array(anchor), pa.array(stretch)], ["doc_id", "start", "windows", "anchor", "stretch"])

    return docs.where("doc_id is not null").mapInArrow(find, "doc_id long, start int, windows int, anchor long, stretch long")


def _covered(size: int, spans) -> np.ndarray:
    """Which words lie in a span of (start, end)."""
    change = np.zeros(size + 1, np.int64)
    for start, end in spans:
        change[start] += 1
        change[end] -= 1
    return np.cumsum(change[:-1]) > 0


def _outcome(text: str | None, spans) -> tuple[int, list[int], str]:
    """Number of words, borders of the removed spans, and the SHA-256 of the kept words."""
    words = (text or "").encode().split()
    gone = _covered(len(words), spans)
    borders = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    kept = b" ".join(w for w, g in zip(words, gone) if not g) if len(borders) else b" ".join(words)
    return len(words), borders.tolist(), hashlib.sha256(kept).hexdigest()


OUTCOME = "doc_id long, n_words long, removed array<long>, kept_sha256 string"
MARK = "array<struct<start:int,windows:int,anchor:bigint,stretch:bigint,kind:int>>"
WHOLE, SHARED, CROWDED = 0, 1, 2


def _judge(marked: DataFrame, window: int) -> DataFrame:
    """Settle documents whose marked stretches all repeat as a whole; cut the others' open stretches out for comparison."""
    piece = pa.struct([("kind", pa.int32()), ("anchor", pa.int64()), ("start", pa.int32()), ("words", pa.list_(pa.int64()))])
    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.string(), pa.string(), pa.int64(), pa.list_(piece)]
    names = ["doc_id", "n_words", "removed", "kept_sha256", "text", "text_key", "pieces"]

    def judge(batches):
        for batch in chunks(batches):
            starts, hashes = word_hashes(batch["text"])
            rows = []
            for i, (doc_id, text, key, marks) in enumerate(zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "text_key", "marks")))):
                words, marks = hashes[starts[i]:starts[i + 1]], marks or []
                marks = [m for m in marks if m["start"] + m["windows"] + window - 1 <= len(words)]
                if marks:  # a repeated id also brings the marks of other texts
                    begin = np.array([m["start"] for m in marks])
                    found = stretch_hashes(words, begin, begin + [m["windows"] + window - 1 for m in marks]).view(np.int64)
                    marks = [m for m, h in zip(marks, found) if m["stretch"] == h]
                ends = [m["start"] + m["windows"] + window - 1 for m in marks]
                spans = [(m["start"], e) for m, e in zip(marks, ends) if m["kind"] == WHOLE]
                pieces = [{"kind": m["kind"], "anchor": m["anchor"], "start": m["start"], "words": words[m["start"]:e].view(np.int64)}
                          for m, e in zip(marks, ends) if m["kind"] != WHOLE]
                if pieces:
                    rows.append((doc_id, None, [b for s in spans for b in s], None, text, key, pieces))
                else:
                    rows.append((doc_id, *_outcome(text, spans), None, key, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return marked.mapInArrow(judge, OUTCOME + ", text string, text_key long, pieces array<struct<kind:int,anchor:long,start:int,words:array<long>>>")


def _match_in_shards(pieces: DataFrame, window: int) -> DataFrame:
    """Spans that an earlier document has, found by an automaton for each anchor, fed in the order of ids."""
    def match(batches):
        anchor = doc = None
        automaton, waiting = SuffixAutomaton(), []
        for batch in batches:
            found = []
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "doc_id", "text_key", "start", "words"))):
                if row[0] != anchor:
                    automaton, waiting = SuffixAutomaton(), []
                elif row[1] != doc:
                    for words in waiting:
                        automaton.add(words)
                    waiting = []
                anchor, doc = row[:2]
                waiting.append(row[4])
                found += [(doc, row[2], row[3] + i + 1 - window, row[3] + i + 1)
                          for i, size in enumerate(automaton.match_lengths(row[4])) if size >= window]
            yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(4)], ["doc_id", "text_key", "start", "end"])

    return (pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
            .mapInArrow(match, "doc_id long, text_key long, start long, end long"))


def _anchor_again(pieces: DataFrame, window: int, run: int) -> DataFrame:
    """Cut pieces into stretches whose windows share an anchor of ``run`` words."""
    types = {"doc_id": pa.int64(), "text_key": pa.int64(), "anchor": pa.int64(), "stretch": pa.int64(), "start": pa.int64(), "words": pa.list_(pa.int64())}

    def cut(batches):
        for batch in batches:
            words = batch["words"].flatten().to_numpy().view(np.uint64)
            starts = np.concatenate([[0], np.cumsum(pc.list_value_length(batch["words"]).to_numpy())]).astype(np.int64)
            piece, begin, count, anchor, stretch = anchored_stretches(starts, words, window, run)
            first = starts[piece] + begin
            at = pa.array(piece)
            columns = [batch["doc_id"].take(at), batch["text_key"].take(at), pa.array(anchor), pa.array(stretch), pa.array(batch["start"].to_numpy()[piece] + begin),
                       pa.array([words[a:b].view(np.int64) for a, b in zip(first, first + count + window - 1)], types["words"])]
            yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, types.values())], list(types))

    return pieces.mapInArrow(cut, "doc_id long, text_key long, anchor long, stretch long, start long, words array<long>")


def _match_crowded(pieces: DataFrame, window: int) -> DataFrame | None:
    """Spans for pieces whose anchor has too many different stretches for one automaton.

    With anchors as long as a window, all stretches of an anchor are equal, so
    this ends with every window compared.
    """
    found, run = None, ANCHOR_WORDS
    while run < window and not pieces.isEmpty():
        run = min(2 * run, window)
        cut = materialize(_anchor_again(pieces, window, run))
        firsts = cut.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("first_id"))
        sizes = firsts.groupBy("anchor").agg(F.count("*").alias("different"))
        known = materialize(cut.join(firsts, ["anchor", "stretch"]).join(sizes, "anchor"))
        equal = known.where("doc_id > first_id").select("doc_id", "text_key", "start", (F.col("start") + F.size("words")).alias("end"))
        first = known.where("doc_id = first_id")
        spans = equal.union(_match_in_shards(first.where(F.col("different").between(2, SHARD_STRETCHES)), window))
        found = spans if found is None else found.union(spans)
        pieces = first.where(F.col("different") > SHARD_STRETCHES)
    return found


def find_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, removed and kept_sha256.

    A word is removed if it lies in ``window`` consecutive words that also
    occur in a document with a smaller doc_id, as the input stands.
    ``removed`` has the borders of the removed word spans (start, end, start,
    ...), and ``kept_sha256`` is the digest of the other words joined by single
    spaces; ``keep_words`` applies the spans.  Words are cut at spaces and the
    control characters 9 to 13.

    A null text has no words.  A document without an id neither loses words
    nor takes them from others.  Rows that repeat an id leave each other alone.
    An empty table gives no rows; other columns are ignored.
    """
    texts = ids_and_texts(docs)
    stretches = materialize(_find_stretches(texts, window))
    anchors = (stretches.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("stretch") != F.max("stretch")).alias("varied"))
               .where("first < last").select("anchor", "varied"))
    # Written out first, the join can split anchors that very many stretches share.
    repeated = materialize(stretches.join(materialize(anchors), "anchor"))
    firsts = materialize(repeated.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("first_id")))
    crowded = materialize(firsts.groupBy("anchor").count().where(F.col("count") > SHARD_STRETCHES).select("anchor", F.lit(True).alias("crowded")))
    kind = (F.when(F.col("doc_id") > F.col("first_id"), WHOLE).when(~F.col("varied"), None)
            .when(F.col("crowded"), CROWDED).otherwise(SHARED))
    marks = (repeated.join(firsts.join(crowded, "anchor", "left"), ["anchor", "stretch"]).withColumn("kind", kind).where("kind is not null")
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor", "stretch", "kind")).cast(MARK).alias("marks")))
    judged = materialize(_judge(texts.join(marks, "doc_id", "left").select("doc_id", "text", F.xxhash64("text").alias("text_key"), "marks"), window))

    pieces = judged.where("text is not null").select("doc_id", "text_key", F.explode("pieces").alias("piece")).select("doc_id", "text_key", "piece.*")
    matches, others = _match_in_shards(pieces.where(F.col("kind") == SHARED), window), _match_crowded(pieces.where(F.col("kind") == CROWDED), window)
    matches = matches if others is None else matches.union(others)
    spans = matches.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def settle(batches):
        for batch in batches:
            rows = []
            for doc_id, text, known, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "removed", "spans"))):
                found = [*zip(known[::2], known[1::2]), *((s["start"], s["end"]) for s in spans or [])]
                rows.append((doc_id, *_outcome(text, found)))
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate(
                (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.string()))], ["doc_id", "n_words", "removed", "kept_sha256"])

    opened = judged.where("text is not null").select("doc_id", "text_key", "text", "removed").join(spans, ["doc_id", "text_key"], "left")
    return judged.where("text is null").select("doc_id", "n_words", "removed", "kept_sha256").union(opened.mapInArrow(settle, OUTCOME))


def keep_words(text, removed):
    """Column expression: the text's words without the removed spans, joined by single spaces."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    kept = F.filter(words, lambda _, i: F.size(F.filter(removed, lambda border: border <= i)) % 2 == 0)
    return F.array_join(kept, " ")


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove from every document the passages of 50 words that an earlier one has."""
    found = find_repeats(read_table(spark, root, "documents"))
    lengths = F.transform("removed", lambda border, i: F.when(i % 2 == 0, -border).otherwise(border))
    return found.select("doc_id", "n_words", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"), "kept_sha256", "removed")
