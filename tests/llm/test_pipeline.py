"""The pipeline end to end, and each stage on odd and empty tables."""

import corpus_pipeline
import numpy as np
from made_texts import prose, table
from ordercube.llm import packing
from ordercube.session import fresh_dir


def test_from_documents_to_sequences(spark):
    texts = [prose(i, 300) for i in range(60)]
    texts += texts[:20] + [t.upper() for t in texts[20:30]] + ["again and again " * 80, "too short", None]
    folder = fresh_dir(spark, "corpus")
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    assert left[0] == set(range(90))
    assert left[1] == set(range(20, 90))
    assert {i % 60 if i < 80 else i - 60 for i in left[2]} == set(range(60)) and len(left[2]) == 60

    rows = corpus_pipeline.run(spark, folder).collect()
    words, ids = 0, packing.Tokens(packing.rank_file())
    for doc in {r["doc_id"] for r in rows}:
        own = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"])
        copies = sum(r["start"] == 0 for r in own)
        joined = b"".join(r["ids"] for r in own[::copies])
        assert joined[:-4] == ids.of(texts[doc]) and np.frombuffer(joined, "<u4")[-1] == 0
        words += copies * len(texts[doc].split())
    assert abs(words - 1.5 * 60 * 300) < 0.1 * 60 * 300


def test_stages_on_odd_and_empty_tables(spark, odd_texts):
    docs = table(spark, odd_texts)
    docs = docs.union(docs.limit(5)).union(docs.limit(3).selectExpr("null doc_id", *docs.columns[1:]))
    for name, stage in corpus_pipeline.STAGES:
        for rows in (docs, docs.limit(0)):
            found = stage(spark, rows, "")
            assert found.count() >= 0
            if name != "packing":
                assert found.columns == docs.columns and found.dtypes == docs.dtypes, name
