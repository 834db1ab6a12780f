"""Pack tokenized documents into sequences of fixed length with few gaps.

Only the histogram of piece lengths matters for the plan, and it has at most
one entry per length however large the corpus is.  Patterns of a few lengths
that fill a sequence are fitted to the histogram by non-negative least squares,
their rounded counts are packed, and the rest goes where it fits best.  The
plan then gives each piece its sequence by its rank among pieces of its length.
Documents with a place in the training run are packed stretch by stretch, so
that sequences follow the run.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.ranks import running_total
from poolscope.llm.words import chunks, ids_and_texts, split_words
from poolscope.session import materialize
from poolscope.sources.tables import read_table

LENGTH = 2048
END_ID = 0
# Pattern parts are multiples of this share of a sequence, and a pattern has at most so many parts.
STEPS, MOST_PARTS = 64, 4
# A training run is packed in stretches of about so many sequences, each in one task.
STRETCH_SEQUENCES = 500
# Odd, so that it maps the 32-bit numbers of a stretch's sequences onto themselves in scattered order.
SCATTER = 0x9E3779B1
# Pieces of words whose ids a worker remembers.
REMEMBERED = 200_000


# How the tokenizer splits text, and the characters for which that and lower case are settled here.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN = r"[\n!-~\u00A1-\u024F]*"
WORD_END = "</w>"
# Stands between words; no token has this id.
BREAK = b"\xff" * 4


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the rest from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTokenizer:
    """Token ids of texts, for a lower-casing BPE vocabulary with word ends; each distinct word is looked up once.

    Pieces of plain words are merged by tiktoken, with the byte 255, which no
    text contains, for the word end.  Any other word goes to the tokenizer
    itself.
    """

    def __init__(self, path: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer
        self._tokenizer, self._known = Tokenizer.from_file(path), {}
        code, ranks = _byte_characters(), {}
        for token, number in self._tokenizer.get_vocab(with_added_tokens=False).items():
            stem = token.removesuffix(WORD_END)
            if all(c in code for c in stem):
                ranks[bytes(code[c] for c in stem) + b"\xff" * (stem != token)] = number
        self._merge = tiktoken.Encoding("words", pat_str=".", mergeable_ranks=ranks, special_tokens={})._encode_single_piece
        self._pieces, self._plain = regex.compile(PIECE + r"|\n").findall, regex.compile(PLAIN).fullmatch

    def _word_ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words in one array, where each word's begin, and how many it has."""
        joined, own = b"\n".join(words).decode(), {"\n": BREAK}
        if "<|" in joined or not self._plain(joined):
            texts = joined.split("\n")
            for i, text in enumerate(texts):
                if "<|" in text or not self._plain(text):
                    # A private character stands for the word and its ids.
                    texts[i] = chr(0xF0000 + len(own))
                    own[texts[i]] = array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
            joined = "\n".join(texts)
        pieces = self._pieces(joined.lower())
        if len(self._known) > REMEMBERED:
            self._known.clear()
        self._known.update(own)
        for piece in set(pieces).difference(self._known):
            self._known[piece] = array("I", self._merge(piece.encode() + b"\xff")).tobytes()
        ids = np.frombuffer(b"".join(map(self._known.__getitem__, pieces)) + BREAK, np.uint32)
        ends = np.flatnonzero(ids == ids[-1])
        begins = np.concatenate([[0], ends[:-1] + 1])
        return ids, begins, ends - begins

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        starts, index, distinct = split_words(texts)
        flat, begins, sizes = self._word_ids(distinct)
        counts = sizes[index]
        ends = np.concatenate([[0], np.cumsum(counts)])
        tokens = flat[np.repeat(begins[index] - ends[:-1], counts) + np.arange(ends[-1])]
        for a, b in zip(ends[starts[:-1]], ends[starts[1:]]):
            yield tokens[a:b]


def cut_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID, with_ids: bool = False,
               position: str | None = None) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and cut those longer than a sequence.

    Returns doc_id, piece, start, length, ids_crc32 and, ``with_ids``, the ids
    as little-endian 32-bit words.  ``position`` names a column with a
    document's place in the run, which its pieces then keep as ``position``.  A null or empty text is one piece with
    just the end id.  Repeated rows give pieces each; no rows give none.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "position"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.float64()]
    schema = pa.schema(list(zip(names, types)))

    def cut(batches):
        encoder = WordTokenizer(tokenizer)
        for batch in chunks(batches):
            rows = []
            for doc_id, at, ids in zip(batch["doc_id"].to_pylist(), batch["position"].to_pylist(), encoder.encode(batch["text"])):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for number, start in enumerate(range(0, len(ids), length)):
                    raw = ids[start:start + length].tobytes()
                    rows.append((doc_id, number, start, len(raw) // 4, zlib.crc32(raw), raw if with_ids else None, at))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)

    place = (F.col(position) if position else F.lit(None)).cast("double").alias("position")
    pieces = ids_and_texts(docs, place).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, position double")
    return pieces.drop(*([] if with_ids else ["ids"]), *([] if position else ["position"]))


def _patterns(steps: int, parts: int) -> list[tuple[int, ...]]:
    """All falling combinations of up to ``parts`` whole numbers that add up to ``steps``."""
    def grow(left: int, most: int, room: int):
        if left <= most:
            yield (left,)
        if room > 1:
            for first in range(min(left - 1, most), 0, -1):
                if first * room < left:
                    break
                for rest in grow(left - first, first, room - 1):
                    yield (first, *rest)
    return list(grow(steps, steps, parts))


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least ``|a @ x - b|``, by growing the set of columns in use."""
    used, x = np.zeros(a.shape[1], bool), np.zeros(a.shape[1])
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, float(np.abs(b).max())):
            break
        used[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (trial <= 0)
            if not below.any():
                x = trial
                break
            step = np.min(x[below] / np.maximum(x[below] - trial[below], 1e-300))
            x = x + step * (trial - x)
            used &= x > 1e-12
            x[~used] = 0
    return x


class _Plan:
    """Runs of equal sequences: ``rows`` say which ranks of a length go to which run and offset."""

    def __init__(self, left: np.ndarray, length: int):
        self.left, self.length = left.copy(), length
        self.given = np.zeros(len(left), np.int64)
        self.sequences, self.rows = 0, []
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space -> (first sequence, count)

    def place(self, size: int, count: int, first: int, free: int) -> None:
        self.rows.append((size, int(self.given[size]), count, first, self.length - free))
        self.given[size] += count
        self.left[size] -= count

    def start(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def fill_pattern(self, parts: tuple[int, ...], times: int, width: int) -> None:
        """Pack up to ``times`` sequences by one pattern, taking the longest lengths that each part allows."""
        runs = [(self.start(0), times, self.length)]
        fresh = True
        for part in parts:
            following = []
            for first, count, free in runs:
                top = min(part * width, free)
                for size in range(top, max(top - width, 0), -1):
                    some = int(min(count, self.left[size]))
                    if some:
                        at = self.start(some) if fresh else first
                        self.place(size, some, at, free)
                        following.append((at, some, free - size))
                        first, count = first + some, count - some
                    if not count:
                        break
                if count and not fresh:
                    self.open[free].append((first, count))
            runs, fresh = following, False
        for first, count, free in runs:
            if free:
                self.open[free].append((first, count))

    def fill_rest(self) -> None:
        """Best fit for what is left, longest first: the fullest sequences that can take a length, else new ones."""
        for size in range(self.length, 0, -1):
            while self.left[size]:
                free = next((s for s in range(size, self.length) if self.open.get(s)), None)
                if free is None:
                    per = self.length // size
                    full, some = divmod(int(self.left[size]), per)
                    for count, repeats in ((full, per), (1 if some else 0, some)):
                        if count:
                            first = self.start(count)
                            for i in range(repeats):
                                self.place(size, count, first, self.length - i * size)
                            self.open[self.length - repeats * size].append((first, count))
                    continue
                first, count = self.open[free].pop()
                some = int(min(count, self.left[size]))
                if some < count:
                    self.open[free].append((first + some, count - some))
                self.place(size, some, first, free)
                self.open[free - size].append((first, some))


def plan_packing(histogram: dict[int, int], length: int = LENGTH, steps: int = STEPS, parts: int = MOST_PARTS) -> tuple[np.ndarray, int]:
    """Plan rows (length, first rank, count, first sequence, offset) and the number of sequences.

    Two roundings of the fitted pattern counts are tried, and none at all; the
    plan with the fewest sequences wins.
    """
    counts = np.zeros(length + 1, np.int64)
    for size, count in histogram.items():
        counts[size] = count
    width = -(-length // steps)
    patterns = _patterns(steps, parts)
    a = np.zeros((steps, len(patterns)))
    for column, pattern in enumerate(patterns):
        np.add.at(a[:, column], np.array(pattern) - 1, 1)
    binned = np.bincount((np.arange(1, length + 1) - 1) // width, counts[1:], steps)
    fitted = nonnegative_least_squares(a, binned)
    best = None
    for share in (1.0, 0.8, 0.0):
        plan = _Plan(counts, length)
        for column in np.argsort(-fitted, kind="stable"):
            if times := int(share * fitted[column]):
                plan.fill_pattern(patterns[column], times, width)
        plan.fill_rest()
        if best is None or plan.sequences < best.sequences:
            best = plan
    return np.array(sorted(best.rows), np.int64).reshape(-1, 5), best.sequences


def pack_pieces(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add sequence_id and offset to pieces that have doc_id, piece, length and ids_crc32.

    Offsets in a sequence start at 0 and leave no gaps.  If pieces have a
    ``position`` from 0 to 1, sequences follow the run (see ``_pack_along``).
    """
    if "position" in pieces.columns:
        return _pack_along(pieces, length)
    histogram = dict(pieces.groupBy("length").count().collect())  # one row for each length
    plan, _ = plan_packing(histogram, length)
    ranked = running_total(pieces, sum(histogram.values()), "length", F.xxhash64("doc_id", "piece"), ["doc_id", "piece", "ids_crc32"], F.lit(1), "rank")

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), _places(plan, size.to_numpy(), rank.to_numpy()))))

    return ranked.withColumn("place", place("length", "rank")).select(*pieces.columns, "place.sequence_id", "place.offset")


def _places(plan: np.ndarray, sizes: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, from their lengths and their ranks among pieces of that length."""
    row = plan[np.searchsorted((plan[:, 0] << 40) + plan[:, 1], (sizes.astype(np.int64) << 40) + ranks, "right") - 1]
    return row[:, 3] + ranks - row[:, 1], row[:, 4]


def _pack_along(pieces: DataFrame, length: int) -> DataFrame:
    """Pack a training run stretch by stretch.

    The number of stretches grows with the tokens, so sequences keep the run's
    order at any size.  A stretch is planned and packed in one task; one that
    holds far more than its share, because positions are uneven, is split
    first.  A greater sequence_id is a later stretch; inside one, sequences
    come in scattered order.
    """
    share = length * STRETCH_SEQUENCES
    stretches = max(1, (pieces.agg(F.sum("length")).first()[0] or 0) // share)
    stretch = F.least(F.floor(F.col("position") * stretches), F.lit(stretches - 1)).cast("long")
    cut = pieces.select(F.struct("*").alias("row"), stretch.alias("stretch"))
    sizes = cut.groupBy("stretch").agg(F.ceil(F.sum("row.length") / (2 * share)).alias("parts"))
    split = cut.join(sizes, "stretch").withColumn("part", F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.col("parts")))

    def place(group: pa.Table) -> pa.Table:
        rows = group.combine_chunks()
        row = pa.Table.from_struct_array(rows["row"])
        sizes = row["length"].to_numpy()
        order = np.lexsort((row["piece"].to_numpy(), row["doc_id"].to_numpy(), sizes))
        first = np.concatenate([[0], np.flatnonzero(np.diff(sizes[order])) + 1])
        ranks = np.empty(len(sizes), np.int64)
        ranks[order] = np.arange(len(sizes)) - np.repeat(first, np.diff([*first, len(sizes)]))
        plan, _ = plan_packing(dict(zip(*(v.tolist() for v in np.unique(sizes, return_counts=True)))), length)
        sequence, offset = _places(plan, sizes, ranks)
        number = sequence * rows["parts"][0].as_py() + rows["part"][0].as_py()
        number = (rows["stretch"][0].as_py() << 32) + number * SCATTER % (1 << 32)
        return row.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return split.groupBy("stretch", "part").applyInArrow(place, schema)


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, with_ids: bool = False, position: str | None = None) -> DataFrame:
    """Tokenize, cut and pack documents; see ``cut_pieces`` for rows and odd input."""
    return pack_pieces(materialize(cut_pieces(docs, tokenizer, length, with_ids=with_ids, position=position)), length)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack(read_table(spark, root, "documents"), default_tokenizer())
