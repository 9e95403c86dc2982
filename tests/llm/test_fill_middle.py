"""Rearranged texts against plain slicing."""

import hashlib
import re

from made_texts import prose, table
from ordercube.llm import fill_middle


def cut(doc_id, text, pieces):
    """Form and output of a text, given its units as a list."""
    text = text or ""
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (len(pieces) + 1), h[1] % (len(pieces) + 1)))
    head, middle, tail = ("".join(p) for p in (pieces[:a], pieces[a:b], pieces[b:])) if pieces else ("", "", text)
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{tail}<P>{head}<M>{middle}"
    return "psm", a, b - a, f"<P>{head}<S>{tail}<M>{middle}"


def check(spark, texts, units, pieces):
    docs = table(spark, texts)
    found = fill_middle.fill_in_middle(docs.union(docs), units=units).withColumn("back", fill_middle.restored())
    rows = found.collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["form"], r["prefix_units"], r["middle_units"], r["output"]) == cut(r["doc_id"], text, pieces(text))
        assert r["n"] == len(pieces(text)) and r["back"] == text
    return rows


def test_cuts_between_characters(spark, odd_texts):
    shared = prose(7, 900)
    texts = (odd_texts + ["has <P> inside", "<<S", "<M", "\U0001f600" * 700, "é" * 2000] + [f"{i} {shared} {i}" for i in range(40)])
    rows = check(spark, texts, fill_middle.Characters, list)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_cuts_between_words(spark, odd_texts):
    def words(text):
        found = re.findall(r"[^ \t-\r]+[ \t-\r]*", text)
        return [text[:len(text) - len("".join(found))] + found[0], *found[1:]] if found else []

    check(spark, odd_texts + [" " + prose(i, 1200) for i in range(30)], fill_middle.Words, words)


def test_empty_table_and_missing_id(spark):
    docs = table(spark, ["one two three"])
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0
    row = fill_middle.fill_in_middle(docs.selectExpr("null doc_id", "text")).first()
    assert row["doc_id"] is None and row["n"] == 13


def test_every_document_can_be_rebuilt(spark, sf0001):
    found = fill_middle.rearranged_documents(spark, sf0001).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert len(found) == len(texts)
    for r in found:
        assert r["restored_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
        form, prefix, middle, output = cut(r["doc_id"], texts[r["doc_id"]], list(texts[r["doc_id"]]))
        assert (r["form"], r["prefix_chars"], r["middle_chars"]) == (form, prefix, middle)
        assert r["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
