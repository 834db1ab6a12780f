"""Text scores against a plain-Python model. All texts are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from poolscope.llm import language_model

DDL = "doc_id long, text string, score string, lang string"


def _tokens(text):
    return [w.decode() for w in "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()] + ["</s>"]


def _expected(train, texts):
    pairs, words = Counter(), Counter()
    for t in map(_tokens, train):
        words.update(t)
        pairs.update(zip(["<s>", *t], t))
    preceded = Counter(w for _, w in pairs)
    total, followers = Counter(), Counter()
    for (v, _), n in pairs.items():
        total[v] += n
        followers[v, min(n, 3)] += 1

    def losses(counts):
        n = [sum(c == i for c in counts) for i in range(5)]
        y = n[1] / (n[1] + 2 * n[2])
        return [0] + [i - (i + 1) * y * n[i + 1] / n[i] for i in (1, 2, 3)]

    of_pairs, of_words = losses(pairs.values()), losses(preceded.values())
    size = len(words)
    spare = sum(of_words[min(n, 3)] for n in preceded.values()) / len(pairs)

    def chance(v, w):
        general = (preceded[w] - of_words[min(preceded[w], 3)]) / len(pairs) + spare / (size + 1)
        if not total[v]:
            return general
        left = sum(of_pairs[i] * followers[v, i] for i in (1, 2, 3)) / total[v]
        return (pairs[v, w] - of_pairs[min(pairs[v, w], 3)]) / total[v] + left * general

    n = sum(words.values())
    for v in ("<s>", "w1", "new"):
        assert math.isclose(sum(chance(v, w) for w in [*words, "unknown word"]), 1)
    return n, [(len(t), sum(words[w] > 0 for w in t), sum(math.log10((words[w] + 0.1) / (n + 0.1 * (size + 1))) for w in t),
                sum(math.log10(chance(v, w)) for v, w in zip(["<s>", *t], t))) for t in map(_tokens, texts)]


@pytest.mark.parametrize("file_tokens", [300, 2_000_000])
def test_scores(spark, monkeypatch, file_tokens):
    monkeypatch.setattr(language_model, "FILE_TOKENS", file_tokens)
    monkeypatch.setattr(language_model, "BUFFER_TOKENS", 500)
    draw = random.Random(0)
    train = [" ".join(f"w{int(draw.paretovariate(0.7)) % 400}" for _ in range(draw.randrange(80))) for _ in range(60)]
    texts = train[:20] + [None, "", " \t", "W1 w2 W3", "w1 w1 w1", "unknown Über w1", "x" * 50_000, "w7 " * 3000, train[5]]
    model = language_model.learn(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(train)], DDL).repartition(3))
    scored = language_model.score_texts(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], DDL), model)
    n, expected = _expected(train, texts)
    found = {r["doc_id"]: r for r in scored.collect()}
    assert model.n_tokens == n and len(found) == len(texts)
    for i, (size, known, base, own) in enumerate(expected):
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (size, known)
        np.testing.assert_allclose([found[i]["base_score"], found[i]["score"]], [base, own], rtol=1e-9)


def test_nothing_to_learn(spark):
    empty, one = spark.createDataFrame([], DDL), spark.createDataFrame([(1, "a b", "", "")], DDL)
    model = language_model.learn(empty)
    assert language_model.score_texts(empty, model).count() == 0
    assert [(r["n_tokens"], r["n_known"], r["score"]) for r in language_model.score_texts(one, model).collect()] == [(3, 0, 0.0)]
    assert language_model.score_texts(one, language_model.learn(one)).first()["score"] < 0
