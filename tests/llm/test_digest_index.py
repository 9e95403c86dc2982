"""Exact de-duplication against plain grouping by text."""

import hashlib

from made_texts import table
from ordercube.llm.digest_index import DigestIndex, drop_repeated_texts
from ordercube.session import fresh_dir


def test_batches_against_plain_grouping(spark, odd_texts):
    texts = odd_texts + odd_texts[::2] + ["copy"] * 40
    index = DigestIndex(spark, fresh_dir(spark, "index"), buckets=4)
    got = {r["doc_id"]: r for r in index.admit(table(spark, texts)).collect()}
    for i, t in enumerate(texts):
        equal = [j for j, other in enumerate(texts) if (other or "") == (t or "")]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(equal), len(equal), i == max(equal))
        assert got[i]["text_sha256"] == hashlib.sha256((t or "").encode()).hexdigest()

    later = index.admit(table(spark, ["copy", "new", "new"], first_id=1000)).orderBy("doc_id").collect()
    assert [(r["keep_id"], r["kept"]) for r in later] == [(len(texts) - 1, False), (1002, False), (1002, True)]
    assert index.table().count() == len({t or "" for t in texts}) + 1


def test_survivors(spark):
    """Repeated rows and rows without an id also leave one row for each text."""
    docs = table(spark, ["a", "b", "a", None, ""])
    docs = docs.union(docs).union(docs.selectExpr("null doc_id", "'c' text", *docs.columns[2:]))
    left = drop_repeated_texts(docs, DigestIndex(spark, fresh_dir(spark, "index")))
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] or -1, r["text"] or "") for r in left.collect()) == [(-1, "c"), (1, "b"), (2, "a"), (4, "")]
    assert drop_repeated_texts(docs.limit(0), DigestIndex(spark, fresh_dir(spark, "index"))).count() == 0
