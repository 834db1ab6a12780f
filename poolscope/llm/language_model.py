"""An interpolated modified Kneser-Ney model of word pairs, to score texts by how likely they are.

Spark counts the pairs.  The model is kept as sorted arrays of word and pair
hashes in files of bounded size in the shared folder.  Workers map these files
into memory one after the other and look up a whole batch of tokens in each, so
a model of any size needs little memory.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.words import chunks, ids_and_texts, mixed, word_hashes
from poolscope.session import work_dir
from poolscope.sources.tables import read_table

# Stand for the start and the end of a text; no word has these hashes but by chance.
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
# Tokens whose pairs are added up in a worker before they are sent on.
BUFFER_TOKENS = 3_000_000
# Tokens of the corpus for each file of pairs, and characters that a token takes on average.
FILE_TOKENS, TOKEN_CHARS = 2_000_000, 6
# Weight that the plain word model gives to each word besides its count.
ADDED = 0.1
FALLBACK = (0.5, 1.0, 1.5)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each text's tokens start, and for every token its predecessor's and its own hash.

    Tokens are the words with A-Z in lower case, then one end.
    """
    starts, words = word_hashes(pc.ascii_lower(texts))
    tokens = np.insert(words, starts[1:], END)
    starts = starts + np.arange(len(starts))
    before = np.concatenate([[START], tokens[:-1]]).astype(np.uint64)
    before[starts[:-1]] = START
    return starts, before, tokens


def pair_hashes(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mixed(before * np.uint64(0x9E3779B97F4A7C15) ^ words)


def _pair_file(before: np.ndarray, words: np.ndarray, side: int) -> np.ndarray:
    """Files form a square by predecessor and word, so even the most frequent word spreads over many."""
    return (before % np.uint64(side) * np.uint64(side) + words % np.uint64(side)).astype(np.int64)


def _added_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, one place of each, and the sums of their values (last axis)."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], order[first], np.add.reduceat(values[..., order], first, axis=-1) if len(first) else values


def _packed(values: np.ndarray) -> bytes:
    """Ascending hashes as differences, which compress better."""
    return np.diff(values, prepend=np.uint64(0)).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint64), dtype=np.uint64)


def _rows(table: dict[str, list], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(table[c], t) for c, t in types.items()], list(types))


def _groups(numbers: np.ndarray):
    """Each distinct number with the places that hold it, in their order."""
    order = np.argsort(numbers, kind="stable")
    cuts = np.flatnonzero(np.diff(numbers[order])) + 1
    for places in np.split(order, cuts):
        if len(places):
            yield int(numbers[places[0]]), places


PAIRS = {"file": pa.int64(), "before": pa.binary(), "words": pa.binary(), "counts": pa.binary()}
# What is known of a part of the model: its file, or (with words and stats) sums for a file of words.
PARTS = {"kind": pa.string(), "file": pa.int64(), "path": pa.string(), "facts": pa.list_(pa.int64()), "words": pa.binary(), "stats": pa.binary()}
PARTS_DDL = "kind string, file long, path string, facts array<long>, words binary, stats binary"


def _count_pairs(side: int):
    def flush(held):
        before, words = (np.concatenate(c) for c in zip(*held))
        _, at, counts = _added_up(pair_hashes(before, words), np.ones(len(words), np.int64))
        before, words = before[at], words[at]
        order = np.argsort(before)
        before, words, counts = before[order], words[order], counts[order].astype(np.int32)
        rows = [(f, _packed(before[p]), words[p].tobytes(), counts[p].tobytes()) for f, p in _groups(_pair_file(before, words, side))]
        for row in rows:
            yield _rows(dict(zip(PAIRS, ([v] for v in row))), PAIRS)

    def count(batches):
        held, size = [], 0
        for batch in chunks(batches):
            _, before, words = tokens_of(batch["text"])
            held.append((before, words))
            size += len(words)
            if size >= BUFFER_TOKENS:
                yield from flush(held)
                held, size = [], 0
        if size:
            yield from flush(held)

    return count


def _by_file(batches, columns: list[str]):
    """Rows that arrive in the order of ``file``, as one list of tuples for each file."""
    at, held = None, []
    for batch in batches:
        for file, *row in zip(batch["file"].to_pylist(), *(batch[c].to_pylist() for c in columns)):
            if file != at and held:
                yield at, held
                held = []
            at = file
            held.append(row)
    if held:
        yield at, held


def _write(folder: str, *arrays: np.ndarray) -> str:
    """Write arrays behind each other into a new file.  A repeated task writes another file, which its own result names."""
    system, path = pyarrow.fs.FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}")
    with system.open_output_stream(path) as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array))
    return f"{folder}/{path.rsplit('/', 1)[-1]}"


def _map(path: str) -> np.ndarray:
    """The bytes of a file: mapped into memory if the shared folder is mounted, else read."""
    system, name = pyarrow.fs.FileSystem.from_uri(path)
    if isinstance(system, pyarrow.fs.LocalFileSystem):
        return np.memmap(name, np.uint8, "r")
    with system.open_input_file(name) as source:
        return np.frombuffer(source.read(), np.uint8)


def _counts_of(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return [int((counts == i).sum()) for i in range(1, 5)]


def _store_pairs(folder: str, word_files: int):
    """Write each file of pairs, and pass on what its words add up to."""
    def store(batches):
        for file, rows in _by_file(batches, ["before", "words", "counts"]):
            before = np.concatenate([_unpacked(r[0]) for r in rows])
            words = np.concatenate([np.frombuffer(r[1], np.uint64) for r in rows])
            counts = np.concatenate([np.frombuffer(r[2], np.int32) for r in rows]).astype(np.int64)
            keys, at, counts = _added_up(pair_hashes(before, words), counts)
            before, words, single = before[at], words[at], counts == 1
            # Most pairs occur once; they need no count.
            path = _write(folder, keys[single], keys[~single], counts[~single])
            yield _rows({"kind": ["pairs"], "file": [file], "path": [path], "facts": [[int(single.sum()), int((~single).sum()), *_counts_of(counts)]],
                         "words": [None], "stats": [None]}, PARTS)
            one, zero = np.ones_like(counts), np.zeros_like(counts)
            # Of a word: occurrences, different predecessors; followers that come once, twice, more often.
            ends = np.stack([counts, one, zero, zero, zero])
            starts = np.stack([zero, zero, single, counts == 2, counts > 2])
            known, _, stats = _added_up(np.concatenate([words, before]), np.concatenate([ends, starts], axis=1))
            for number, places in _groups((known % np.uint64(word_files)).astype(np.int64)):
                yield _rows({"kind": ["words"], "file": [number], "path": [None], "facts": [None],
                             "words": [_packed(known[places])], "stats": [stats[:, places].tobytes()]}, PARTS)

    return store


def _store_words(folder: str):
    """Write each file of words; facts of the pair files pass through."""
    def store(batches):
        for file, rows in _by_file(batches, ["kind", "path", "facts", "words", "stats"]):
            for kind, path, facts, *_ in rows:
                if kind == "pairs":
                    yield _rows({"kind": [kind], "file": [file], "path": [path], "facts": [facts], "words": [None], "stats": [None]}, PARTS)
            parts = [(_unpacked(r[3]), np.frombuffer(r[4], np.int64).reshape(5, -1)) for r in rows if r[0] == "words"]
            if parts:
                keys, _, stats = _added_up(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts], axis=1))
                path = _write(folder, keys, stats[0], stats[1:].astype(np.uint32))
                facts = [len(keys), int((stats[0] > 0).sum()), int(stats[0].sum()), int(stats[1].sum()), *_counts_of(stats[1])]
                yield _rows({"kind": ["words"], "file": [file], "path": [path], "facts": [facts], "words": [None], "stats": [None]}, PARTS)

    return store


def discounts(counts_of_counts: list[int]) -> np.ndarray:
    """What counts of 0, 1, 2 and more lose, from how many counts are 1, 2, 3 and 4.

    Where too few counts are known for an estimate, usual values stand in.
    """
    n, found = [float(c) for c in counts_of_counts], [0.0]
    for i in range(1, 4):
        loss = i - (i + 1) * n[0] / (n[0] + 2 * n[1]) * n[i] / n[i - 1] if n[i - 1] and n[0] else 0.0
        found.append(loss if 0 < loss < i else FALLBACK[i - 1])
    return np.array(found)


@dataclass
class LanguageModel:
    """Files of pairs and words by number, and the totals of the corpus."""

    side: int
    word_files: int
    pairs: dict[int, tuple[str, int, int]]
    words: dict[int, tuple[str, int]]
    n_tokens: int
    n_words: int
    n_pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    # Share of the word estimate that its discounts leave to all words alike.
    spare: float

    def _word_stats(self, words: np.ndarray) -> np.ndarray:
        """The five sums of each word; zeros for unknown words."""
        found = np.zeros((5, len(words)), np.int64)
        for file, at in _groups((words % np.uint64(self.word_files)).astype(np.int64)):
            if file in self.words:
                path, size = self.words[file]
                data = _map(path)
                keys = data[:8 * size].view(np.uint64)
                place = np.minimum(np.searchsorted(keys, words[at]), size - 1)
                hit = keys[place] == words[at]
                found[0, at[hit]] = data[8 * size:16 * size].view(np.int64)[place[hit]]
                found[1:, at[hit]] = data[16 * size:].view(np.uint32).reshape(4, size)[:, place[hit]]
        return found

    def _pair_counts(self, before: np.ndarray, words: np.ndarray) -> np.ndarray:
        keys, counts = pair_hashes(before, words), np.zeros(len(words), np.int64)
        order = np.argsort(keys)  # neighbouring look-ups then touch neighbouring memory
        for file, at in _groups(_pair_file(before, words, self.side)[order]):
            if file in self.pairs:
                path, once, often = self.pairs[file]
                data, at = _map(path), order[at]
                for known, values in ((data[:8 * once], None), (data[8 * once:8 * (once + often)], data[8 * (once + often):])):
                    known = known.view(np.uint64)
                    if len(known):
                        place = np.minimum(np.searchsorted(known, keys[at]), len(known) - 1)
                        hit = known[place] == keys[at]
                        counts[at[hit]] = 1 if values is None else values.view(np.int64)[place[hit]]
        return counts

    def log_scores(self, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every token: 1 if it is known, and its log10 probability by the word model and by this one."""
        words, place = np.unique(np.concatenate([tokens, before, [END]]), return_inverse=True)
        own, last = place[:len(tokens)], place[len(tokens):-1]
        count, preceded, once, twice, often = self._word_stats(words)
        base = np.log10((count + ADDED) / (self.n_tokens + ADDED * (self.n_words + 1)))
        # How likely a word is after a new predecessor: by its number of different ones.
        loss = self.word_discounts
        general = (preceded - loss[np.minimum(preceded, 3)]) / max(1, self.n_pairs) + self.spare / (self.n_words + 1)
        # What the discounts of a predecessor's pairs leave to that estimate.
        total = np.where(words == START, count[place[-1]], count)
        loss = self.pair_discounts
        left = np.where(total > 0, (loss[1] * once + loss[2] * twice + loss[3] * often) / np.maximum(total, 1), 1.0)
        pairs = self._pair_counts(before, tokens)
        chance = (pairs - loss[np.minimum(pairs, 3)]) / np.maximum(total[last], 1) + left[last] * general[own]
        return (count[own] > 0).astype(np.int64), base[own], np.log10(chance)


def learn(docs: DataFrame) -> LanguageModel:
    """Count the pairs of all texts and write the model to the shared folder.  Null texts count as empty."""
    spark = docs.sparkSession
    texts = ids_and_texts(docs)
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    files = max(1, chars / TOKEN_CHARS / FILE_TOKENS)
    side, word_files = math.ceil(math.sqrt(files)), math.ceil(files)
    folder = work_dir(spark)
    folder = f"{folder if ':' in folder else 'file://' + folder}/language-model-{uuid.uuid4().hex}"
    system, path = pyarrow.fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    pairs = texts.mapInArrow(_count_pairs(side), "file long, before binary, words binary, counts binary")
    parts = pairs.repartition("file").sortWithinPartitions("file").mapInArrow(_store_pairs(folder, word_files), PARTS_DDL)
    done = parts.repartition("file").sortWithinPartitions("file").mapInArrow(_store_words(folder), PARTS_DDL)
    found = done.select("kind", "file", "path", "facts").collect()  # one row for each file
    of_pairs = {r["file"]: (r["path"], *r["facts"]) for r in found if r["kind"] == "pairs"}
    of_words = {r["file"]: (r["path"], *r["facts"]) for r in found if r["kind"] == "words"}

    def total(rows: dict, place: int) -> int:
        return sum(r[place] for r in rows.values())

    pair_loss = discounts([total(of_pairs, i) for i in range(3, 7)])
    seen = [total(of_words, i) for i in range(5, 9)]
    word_loss = discounts(seen)
    n_words, n_pairs = total(of_words, 2), total(of_words, 4)
    more = n_words - seen[0] - seen[1]
    spare = (word_loss[1] * seen[0] + word_loss[2] * seen[1] + word_loss[3] * more) / n_pairs if n_pairs else 1.0
    return LanguageModel(side, word_files, {f: r[:3] for f, r in of_pairs.items()}, {f: r[:2] for f, r in of_words.items()},
                         total(of_words, 3), n_words, n_pairs, pair_loss, word_loss, spare)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every text: doc_id, n_tokens, n_known, base_score, score and perplexity.

    Scores are log10 probabilities of the whole text with its end: base_score
    by single words, score by the model.  Perplexity is 10 to the power of
    -score / n_tokens.  A null text counts as empty, so it has one token.
    Repeated rows score alike; an empty table gives no rows; other columns are
    ignored.
    """
    def score(batches):
        for batch in chunks(batches):
            starts, before, tokens = tokens_of(batch["text"])
            known, base, own = (np.add.reduceat(x, starts[:-1]) for x in model.log_scores(before, tokens))
            sizes = np.diff(starts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), pa.array(known), pa.array(base), pa.array(own), pa.array(10 ** (-own / sizes))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    return ids_and_texts(docs).mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a model of nine tenths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = learn(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")
