"""Vector searches against brute force, and url verdicts. All rows are made up for the tests."""

import numpy as np
import pytest

from poolscope.llm import neighbours, topk_search, url_filter


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(0)
    rows = [[float(x) for x in v] for v in draw.normal(size=(1500, 8)).astype("f4")]
    rows[10:60] = [rows[10]] * 50
    rows[3], rows[4], rows[5], rows[6] = None, [None] * 8, [float("nan")] * 8, [0.0] * 8
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, block string, label int")


def _sound(vectors):
    return {i: np.array(v) for i, v in enumerate(vectors) if v is not None and None not in v and np.isfinite(v).all()}


def test_highest_products(table, vectors):
    sound = _sound(vectors)
    whole = {i: np.floor(1024 * v).astype(int) for i, v in sound.items()}
    found = {}
    for r in topk_search.highest_products(table, table.where("vec_id % 10 = 0")).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(found) == {i for i in sound if i % 10 == 0}
    for q, ranks in found.items():
        best = sorted(((-int(whole[q] @ v), i) for i, v in whole.items() if i != q))[:10]
        assert [ranks[k + 1] for k in range(10)] == [(i, -s) for s, i in best]


def test_nearest(table, vectors):
    sound = {i: v / np.linalg.norm(v) for i, v in _sound(vectors).items() if v.any()}
    hits = total = 0
    found = {}
    for r in neighbours.nearest(table, table.where("vec_id % 10 = 0")).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
        assert abs(r["score"] - sound[r["query_id"]] @ sound[r["vec_id"]]) < 1e-9
    for q in (i for i in sound if i % 10 == 0):
        best = sorted(((-round(float(sound[q] @ v), 12), i) for i, v in sound.items() if i != q))[:5]
        hits += len(found[q] & {i for _, i in best})
        total += 5
    assert hits >= 0.9 * total


def test_few_vectors(spark, table):
    for search in (topk_search.highest_products, neighbours.nearest):
        assert search(table.limit(0), table.limit(0)).count() == 0
        three = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(3)], "vec_id long, embedding array<double>")
        assert search(three, three).count() == 6


def test_hilbert_curve_steps_to_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_url_verdicts(spark):
    urls = ["http://a.example.org/es/1", "https://EXAMPLE.org/en/12?x", "http://example.org/en/2", "http://example.org", "http://b.com/de/#x",
            "x://b.com/fr/http://c", None, "no scheme", "http://xorg/es/", "http://b.com?/de/"]
    table = spark.createDataFrame([(i, u, "h", "v") for i, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    found = {r["page_id"]: r for r in url_filter.filter_urls(table).collect()}
    assert [found[i]["rule"] for i in range(10)] == ["example.org/es/", "example.org/en/1", "org/", None, "com/de/", "com/fr/", None, None, None, None]
    assert [found[i]["verdict"] for i in (0, 1, 2, 4, 5)] == ["block", "block", "allow", "block", "allow"]
    assert found[1]["host"] == "example.org" and found[1]["path"] == "/en/12" and found[7]["host"] == found[6]["path"] == ""
    assert url_filter.filter_urls(table.limit(0)).count() == 0


def test_reputation_blocks_pages_without_a_rule(spark):
    urls = ["http://bad.com/de/"] * 60 + ["http://good.com/fr/"] * 60 + ["http://bad.com/new", "http://good.com/new", "http://other.net/"]
    found = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).where("page_id >= 120").collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in found} == {120: (None, "block"), 121: (None, "allow"), 122: (None, "allow")}


def test_reputation_of_blocked_hosts(spark):
    rows = [("bad.example.net", True)] * 40 + [("good.example.com", False)] * 40 + [("new.example.net", None), ("few.example.com", True)]
    found = {r["host"]: r for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, blocked boolean")).collect()}
    # A host without judged pages takes after its domain, with less certainty.
    assert found["bad.example.net"]["mean"] >= found["new.example.net"]["mean"] > 0.5 > found["good.example.com"]["mean"]
    assert found["new.example.net"]["deviation"] > found["bad.example.net"]["deviation"]
    assert found["few.example.com"]["deviation"] > found["good.example.com"]["deviation"]


def test_repeated_rows_take_no_places(spark):
    rows = [(1, [1.0, 2.0])] * 12 + [(i, [1.0, 2.0]) for i in range(2, 26)] + [(30, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for search, k in ((topk_search.highest_products, 10), (neighbours.nearest, 5)):
        found = search(table, table.where("vec_id = 2")).collect()
        assert sorted(r["vec_id"] for r in found) == [i for i in range(1, 26) if i != 2][:k]
