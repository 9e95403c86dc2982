"""Removed bytes against counting every string."""

import random
from collections import Counter

import pytest
from made_texts import prose, table
from ordercube.llm import repeated_passages as rp


def expected(texts):
    """Covered places of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[p:p + rp.LENGTH] for t in data for p in range(len(t) - rp.LENGTH + 1))
    covered = []
    for t in data:
        own = set()
        for p in range(len(t) - rp.LENGTH + 1):
            if seen[t[p:p + rp.LENGTH]] > 1:
                own.update(range(p, p + rp.LENGTH))
        covered.append(own)
    return data, covered


def check(spark, texts):
    data, covered = expected(texts)
    rows = rp.remove_repeated_passages(table(spark, texts).repartition(4)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text, own = data[r["doc_id"]], covered[r["doc_id"]]
        assert {p for s in r["spans"] for p in range(s["start"], s["stop"])} == own
        assert (r["n_bytes"], r["n_removed"]) == (len(text), len(own))
        assert bytes(r["kept"]) == bytes(b for p, b in enumerate(text) if p not in own)
        ends = [x for s in r["spans"] for x in (s["start"], s["stop"])]
        assert ends == sorted(set(ends))


def mixed_texts():
    """Passages just below, at and above the length, in texts that are alike before or after them."""
    draw = random.Random(8)
    passage = [prose(900 + i, 300) for i in range(4)]
    texts = []
    for i in range(120):
        source = draw.choice(passage)
        size = draw.choice([399, 400, 401, 402, 430, 500, 700, 900])
        start = draw.randrange(0, 250)
        head, tail = (draw.choice(["", "alike before " * draw.randrange(1, 5), prose(i, 30)]) for _ in range(2))
        texts.append(head + source[start:start + size] + tail)
    return texts


def test_odd_texts(spark, odd_texts):
    check(spark, [t if len(t or "") < 5000 else t[:2500] for t in odd_texts] + ["ab" * 700, "é" * 450, "x" * 401])


def test_partial_matches(spark):
    check(spark, mixed_texts())


def test_small_runs_pieces_and_buckets(spark, monkeypatch):
    """Texts cut into overlapping parts, many runs to merge and many buckets give the same."""
    monkeypatch.setattr(rp, "PIECE_BYTES", 1000)
    monkeypatch.setattr(rp, "RUN_SUFFIXES", 7)
    monkeypatch.setattr(rp, "BUCKET_BYTES", 5000)
    check(spark, mixed_texts() + [prose(5, 900)] * 3 + ["y" * 3000])


def test_merging_runs():
    draw = random.Random(2)
    width = rp.RECORD
    for runs in (1, 2, 5, 8):
        made = [sorted(bytes(draw.choice(b"ab") for _ in range(draw.randrange(6))).ljust(width, b"a") for _ in range(draw.randrange(9)))
                for _ in range(runs)]
        shared = [[rp.mismatch(a, b, 0) if a else 0 for a, b in zip([b"", *run], run)] for run in made]
        found = list(rp.merged(made, shared))
        strings = [made[r][i] for r, i, _ in found]
        assert strings == sorted(s for run in made for s in run)
        assert [p for _, _, p in found[1:]] == [rp.mismatch(a, b, 0) for a, b in zip(strings, strings[1:])]


def test_empty_table(spark):
    assert rp.remove_repeated_passages(table(spark, ["a"]).limit(0)).count() == 0
