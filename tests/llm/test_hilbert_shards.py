"""The curve visits every cell in unit steps; shards are gapless runs of equal count."""

import zlib

from made_texts import prose, table
from ordercube.llm import hilbert_shards
from ordercube.session import fresh_dir
from pyspark.sql import functions as F


def test_curve(spark):
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = spark.range(1 << dimensions * bits).select(
            *(F.expr(f"shiftright(id, {d * bits}) % {1 << bits}").alias(f"c{d}") for d in range(dimensions)))
        path = cells.select("*", hilbert_shards.hilbert_index([F.col(c) for c in cells.columns], bits).alias("at")).orderBy("at").collect()
        assert [r["at"] for r in path] == list(range(len(path)))
        assert all(sum(abs(x - y) for x, y in zip(a[:-1], b[:-1])) == 1 for a, b in zip(path, path[1:]))


def test_shards(spark, odd_texts):
    texts = odd_texts + [prose(i, i) for i in range(100)] + ["copy"] * 77
    rows = hilbert_shards.shard_documents(table(spark, texts)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    runs = [sorted(r["slot"] for r in rows if r["shard"] == k) for k in range(8)]
    assert all(run == list(range(len(run))) for run in runs) and max(map(len, runs)) - min(map(len, runs)) <= 1
    ordered = sorted(rows, key=lambda r: (r["shard"], r["slot"]))
    assert [r["cell"] for r in ordered] == sorted(r["cell"] for r in rows)
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
    assert hilbert_shards.shard_documents(table(spark, texts).limit(0)).count() == 0


def test_large_sizes_have_cells_of_their_own(spark):
    docs = table(spark, ["x" * (1 << k) for k in range(0, 23, 2)]).withColumns({"source": F.lit("s"), "lang": F.lit("en")})
    cells = {r["cell"] for r in hilbert_shards.shard_documents(docs).collect()}
    assert len(cells) == 12


def test_written_shards(spark):
    docs = table(spark, [prose(i, i) for i in range(40)])
    path = fresh_dir(spark, "shards")
    hilbert_shards.write_shards(docs, path, shards=4)
    back = spark.read.parquet(path)
    assert {r["count"] for r in back.groupBy("shard").count().collect()} == {10}
    assert back.drop("shard").exceptAll(docs).isEmpty() and back.count() == 40
