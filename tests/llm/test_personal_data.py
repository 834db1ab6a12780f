"""Places and counts of personal data against Python's own search. All texts are made up for the tests."""

import hashlib
import random
import re
import time

import pytest

from poolscope.llm import pii

BASE = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]
PIECES = ["ann@mail.example.com", "x.y@a.b", "10.0.0.1", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+49 30", "12", "\n", "\U0001f600",
          "word", "@", ".", " ", " ", " ", "+", "-", "a@b", "1.2.3.4.5", "ssn 078-05-1120, 219-09-9999"]


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def _expected(text):
    found = []
    for rank, (kind, pattern) in enumerate(BASE):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False, "card": 12 <= len(digits) <= 19 and _luhn(digits),
                    "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(0)
    return [None, "", *("".join(draw.choice(PIECES) for _ in range(draw.randrange(60))) for _ in range(1500)), "a@b.c " * 300]


def test_registered_columns(spark, texts, tmp_path):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in pii.locate_personal_data(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans = _expected(text or "")
        assert [found[i][f"n_{k}"] for k, _ in BASE] == [sum(s[3] == k for s in spans) for k, _ in BASE], text
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in spans).encode()).hexdigest(), text


def test_masked_texts(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r["doc"]["doc_id"]: r["found"] for r in pii.find_personal_data(rows).collect()}
    for r in pii.masked(rows).collect():
        text, at, parts = texts[r["doc_id"]], 0, []
        for s in spans[r["doc_id"]]:
            if s["start"] >= at:
                parts.append(text[at:s["start"]] + f"[{s['kind'].upper()}]")
            at = max(at, s["end"])
        assert r["text"] == (text and "".join(parts) + text[at:])


def test_time_grows_with_the_number_of_matches(spark):
    def seconds(matches):
        row = spark.createDataFrame([(1, "ann@mail.example.com, " * matches)], "doc_id long, text string")
        began = time.monotonic()
        assert pii.masked(row).first()["text"] == "[EMAIL], " * matches
        return time.monotonic() - began

    seconds(100)
    assert seconds(16_000) < 6 * seconds(4_000) + 2
