"""The mix against its targets, and the flow on overlapping sources."""

import pytest
from made_texts import prose, table
from ordercube.llm import source_mix


def test_targets_are_met(spark, odd_texts):
    texts = odd_texts + [prose(i, 20 + i % 90) for i in range(300)]
    rows = source_mix.mix_sources(table(spark, texts)).collect()
    again = source_mix.mix_sources(table(spark, texts)).collect()
    assert sorted(r["taken"] for r in rows) == sorted(r["taken"] for r in again) and len(rows) == len(texts)
    sources = {}
    for r in rows:
        assert r["size"] == len([w for w in (texts[r["doc_id"]] or "").translate({c: " " for c in range(9, 14)}).split(" ") if w])
        assert 0 <= r["taken"] <= 2 * r["size"]
        sources.setdefault(r["members"][0], []).append(r)
    for own in sources.values():
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert sum(r["taken"] for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), abs=5)


def test_source_targets():
    assert source_mix.source_targets({"a": 100, None: 100, "c": 100, "b": 100}) == {
        "a": 200.0, None: 200.0, "b": pytest.approx(400 / 3), "c": pytest.approx(200 / 3)}
    capped = source_mix.source_targets({"a": 10, "b": 1000})
    assert capped["a"] == 20.0 and capped["b"] == pytest.approx(1.5 * 1010 - 20)
    assert source_mix.source_targets({}) == {} and source_mix.source_targets({"a": 0}) == {"a": 0.0}


def test_flow_shares_overlapping_sources():
    """Words that both sources hold fill whichever quota needs them, and repetition comes last."""
    patterns = {("a",): 100, ("b",): 100, ("a", "b"): 100}
    assert source_mix.route_words(patterns, {"a": 150, "b": 150}) == {("a",): 100, ("b",): 100, ("a", "b"): 100}
    flow = source_mix.route_words(patterns, {"a": 250, "b": 50})
    assert flow["b",] == 50 and sorted((flow["a",], flow["a", "b"])) == [100, 150]


def test_whole_documents(spark):
    docs = table(spark, [prose(i, 50) for i in range(40)] + [None])
    left = source_mix.take_mix(docs)
    assert left.columns == docs.columns
    words = sum(len(r["text"].split()) for r in left.collect())
    assert words == pytest.approx(1.5 * 40 * 50, rel=0.1)
    assert source_mix.take_mix(docs.limit(0)).count() == 0
