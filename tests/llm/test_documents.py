"""Text operators against plain-Python versions, on small tables with odd rows.

All texts, names and numbers are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from poolscope.llm import mixing, ngram_join, packing, pii, quality, sharding, substring_dedup
from poolscope.session import materialize

DDL = "doc_id long, text string, lang string, source string, n_chars long, size string, key string, bucket string, stats string"


def _prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


def _texts() -> list[str | None]:
    a, b, c = _prose(1, 200), _prose(2, 300), _prose(3, 120)
    near = a.copy()
    near[100] = "changed"
    return [" ".join(a), " ".join(a), " ".join(near), " ".join(b[:80] + a[20:90] + b[80:]), None, "", " \t\n ", "one two", "one  two",
            " ".join(c) + " a.b@mail.example.com 4111 1111 1111 1111 +1 (555) 010-9999, 10.0.0.255 999.1.1.1", " ".join(c), "x" * 50_000,
            " ".join(_prose(4, 5000)), "\u65e5\u672c\u8a9e \u00dcber \x1cq", " ".join(b[:49]), "a" * 200 + "@" * 3]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, None, "s" + str(i % 3) if i % 5 else None, None, "s", "k", "b", "x") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DDL).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _operators(spark, tokenizer):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(12)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    return {
        "passages": substring_dedup.find_repeats, "similar": ngram_join.similar_texts, "one of each": ngram_join.one_of_each,
        "personal data": pii.masked, "mix": mixing.schedule, "quality": lambda d: quality.score_documents(d, labels),
        "shards": sharding.assign_shards, "packing": lambda d: packing.pack(d, tokenizer),
    }


def test_empty_and_null_tables(spark, tokenizer):
    empty = spark.createDataFrame([], DDL)
    nothing = spark.createDataFrame([(None,) * 9] * 2, DDL)
    for name, run in _operators(spark, tokenizer).items():
        assert run(empty).count() == 0, name
        assert run(nothing).count() == 2, name


@pytest.mark.parametrize("crowded", [200, 1])
def test_repeated_passages(docs, rows, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "SHARD_STRETCHES", crowded)
    words = {r[0]: (r[1] or "").encode().split() for r in rows}
    first = {}
    for i, w in words.items():
        for at in range(len(w) - 49):
            first.setdefault(tuple(w[at:at + 50]), i)
    found = {r["doc_id"]: r for r in substring_dedup.find_repeats(docs).collect()}
    assert len(found) == len(rows)
    for i, w in words.items():
        gone = {x for at in range(len(w) - 49) if first[tuple(w[at:at + 50])] < i for x in range(at, at + 50)}
        kept = b" ".join(x for at, x in enumerate(w) if at not in gone)
        assert found[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert sum(found[i]["removed"][1::2]) - sum(found[i]["removed"][::2]) == len(gone)


def test_suffix_automaton_matches():
    draw = random.Random(0)
    automaton, added = substring_dedup.SuffixAutomaton(), []
    for _ in range(20):
        word = [draw.randrange(3) for _ in range(draw.randrange(1, 12))]
        known = {tuple(a[i:j]) for a in added for i in range(len(a)) for j in range(i + 1, len(a) + 1)}
        longest = [max([0, *(n for n in range(1, i + 2) if tuple(word[i + 1 - n:i + 1]) in known)]) for i in range(len(word))]
        assert list(automaton.match_lengths(word)) == longest
        automaton.add(word)
        added.append(word)


@pytest.mark.parametrize("small", [32, 1])
def test_similar_texts(spark, monkeypatch, small):
    monkeypatch.setattr(ngram_join, "SMALL_BUCKET", small)
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 5 if small == 1 else ngram_join.BLOCK_ROWS)
    draw, texts = random.Random(5), [None, "", "a b", "a b", "b a"]
    for group in range(6):
        base = _prose(group + 20, 150)
        for copy in range(12):
            words = base.copy()
            for _ in range(copy // 2):
                words[draw.randrange(150)] = f"e{draw.randrange(99)}"
            texts.append(" ".join(words))
    grams = [set(zip(*(w[i:] for i in range(5)))) or ({tuple(w)} if w else set()) for w in ((t or "").split() for t in texts)]
    group, linked = list(range(len(texts))), defaultdict(set)
    for i in range(len(texts)):
        for j in range(i):
            if grams[i] and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j]):
                if texts[i] != texts[j]:
                    linked[i].add(texts[j])
                    linked[j].add(texts[i])
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in ngram_join.similar_texts(table).collect()}
    assert found == {i: (g, len(linked[i])) for i, g in enumerate(group)}


def test_personal_data(docs, rows):
    found = {r["doc"]["doc_id"]: r["found"] for r in pii.find_personal_data(docs).collect()}
    text = rows[9][1]
    spans = [(s["kind"], text[s["start"]:s["end"]]) for s in found[9]]
    assert spans == [("email", "a.b@mail.example.com"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.255")]
    assert all(not f for i, f in found.items() if i != 9)
    masked = {r["doc_id"]: r for r in pii.masked(docs).collect()}
    assert masked[9]["text"].endswith("[EMAIL] [CARD] [PHONE], [IP] 999.1.1.1") and masked[9]["n_chars"] == len(masked[9]["text"])
    assert masked[4]["text"] is None and masked[0]["text"] == rows[0][1]


def test_account_number_and_context(spark):
    table = spark.createDataFrame([(1, "pay GB82 WEST 1234 5698 7654 32 now"), (2, "pay GB83 WEST 1234 5698 7654 32 now"),
                                   (3, "his ssn 078-05-1120"), (4, "part 078-05-1120")], "doc_id long, text string")
    assert {r["doc"]["doc_id"]: [s["kind"] for s in r["found"]] for r in pii.find_personal_data(table).collect()} == {
        1: ["iban"], 2: [], 3: ["ssn"], 4: []}


def test_one_context_word_serves_a_list(spark):
    # Made-up numbers; the last one stands over 40 characters after the word.
    text = "ssn 078-05-1120, 219-09-9999, 219-09-9998, 219-09-9997"
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert pii.masked(table).first()["text"] == "ssn [SSN], [SSN], [SSN], 219-09-9997"


def test_mix_meets_targets(docs, rows):
    mix = mixing.schedule(docs).collect()
    assert len(mix) == len(rows)
    taken, target, size = Counter(), {}, Counter()
    for r in mix:
        source = r["doc"]["source"]
        taken[source] += r["taken"]
        size[source] += r["size"]
        target[source] = r["target"]
        assert r["taken"] <= 2 * r["size"] and all(0 <= p <= 1 for p in r["positions"])
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] + 1e-6 for s in size)
    order = mixing.training_order(mixing.schedule(docs))
    assert order.columns == docs.columns and order.count() == sum(len(r["positions"]) for r in mix)


def test_position_is_the_share_of_words(spark):
    # Three sources of unlike size, in short texts, so that words can be counted finely along the run.
    rows = [(i, "abc"[i % 7 % 3], "word " * 5) for i in range(3000)]
    mix = mixing.schedule(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    positions = np.sort([p for r in mix for p in r["positions"]])
    assert np.abs(positions - np.arange(len(positions)) / len(positions)).max() < 0.005
    early = Counter(r["doc"]["source"] for r in mix for p in r["positions"] if p < 0.5)
    late = Counter(r["doc"]["source"] for r in mix for p in r["positions"] if p >= 0.5)
    assert early["a"] > 1.1 * late["a"] and late["c"] > 1.1 * early["c"]


def test_quality_on_held_out_rows(spark):
    texts = [(i, " ".join(_prose(i, 60)) if i % 2 else " ".join(w + "%%%" for w in _prose(i, 60))) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    scored = quality.score_documents(spark.createDataFrame(texts, "doc_id long, text string"), labels).collect()
    held = [r for r in scored if r["held_out"]]
    assert len(held) > 80 and np.mean([r["predicted"] == r["doc_id"] % 2 for r in held]) > 0.97


def test_shards_grow_by_one(spark):
    table = spark.range(5000).selectExpr("id AS doc_id", "CAST(id AS string) AS text")
    found = sharding.assign_shards(table).collect()
    moved = [r for r in found if r["shard"] != r["grown_shard"]]
    assert {r["grown_shard"] for r in moved} == {24} and 120 < len(moved) < 280
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packing_round_trip(docs, rows, tokenizer):
    from tokenizers import Tokenizer
    reader = Tokenizer.from_file(tokenizer)
    pieces = packing.pack(docs, tokenizer, length=256, with_ids=True).collect()
    texts, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        texts[p["doc_id"]][p["start"]] = np.frombuffer(p["ids"], "<u4").tolist()
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text, *_ in rows:
        assert [x for _, part in sorted(texts[i].items()) for x in part] == reader.encode(text or "", add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert ends[-1] <= 256 and [o for o, _ in sorted(parts)] == ends[:-1].tolist()
    assert len(sequences) <= 1.03 * sum(p["length"] for p in pieces) / 256 + 1


def test_packed_sequences_follow_the_run(spark, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH_SEQUENCES", 1)
    texts = [(i, " ".join(_prose(i, 200)), "abc"[i % 3]) for i in range(240)]
    table = spark.createDataFrame(texts, "doc_id long, text string, source string")
    mixed = materialize(corpus_pipeline.mix_sources(spark, table, ""))
    pieces = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert sorted((p["doc_id"], p["position"]) for p in pieces) == sorted((r["doc_id"], r["training_position"]) for r in mixed.collect())
    stretches = sum(p["length"] for p in pieces) // 2048
    order = [int(p["position"] * stretches) for p in sorted(pieces, key=lambda p: p["sequence_id"])]
    assert stretches > 16 and order == sorted(order)
    places = defaultdict(list)
    for p in pieces:
        places[p["sequence_id"]].append((p["offset"], p["length"], int(p["position"] * stretches)))
    for parts in places.values():
        ends = np.cumsum([0] + [n for _, n, _ in sorted(parts)])
        assert ends[-1] <= 2048 and [o for o, *_ in sorted(parts)] == ends[:-1].tolist() and len({s for *_, s in parts}) == 1


def test_packed_sequences_carry_their_tokens(spark, tokenizer):
    from tokenizers import Tokenizer
    text = "write to [EMAIL] now"
    table = spark.createDataFrame([(1, text, 0.5)], "doc_id long, text string, training_position double")
    piece = corpus_pipeline.pack_sequences(spark, table, "").first()
    assert np.frombuffer(piece["ids"], "<u4").tolist() == Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids + [0]


def test_packing_plan_uses_every_piece():
    draw = random.Random(3)
    histogram = {draw.randrange(1, 2049): draw.randrange(1, 400) for _ in range(300)}
    plan, sequences = packing.plan_packing(histogram)
    placed = Counter()
    for size, _, count, _, offset in plan.tolist():
        placed[size] += count
        assert offset + size <= 2048
    # No packing can do with less: all tokens need room, and no two pieces over half a sequence share one.
    least = max(sum(s * n for s, n in histogram.items()) / 2048, sum(n for s, n in histogram.items() if s > 1024))
    assert placed == histogram and sequences <= 1.05 * least + 1


def test_whole_pipeline(spark, small_root, tmp_path):
    """Every kept document is packed as often as the mix takes it; a column named like the run's is no obstacle."""
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    docs.selectExpr("*", "'x' training_position").write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{small_root}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    known = {r["doc_id"] for r in docs.select("doc_id").collect()}
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p["doc_id"] for p in pieces} <= known and len({p["doc_id"] for p in pieces}) > len(known) / 3
    assert all(len(p["ids"]) == 4 * p["length"] for p in pieces)
    assert len({(p["sequence_id"], p["offset"]) for p in pieces}) == len(pieces)
