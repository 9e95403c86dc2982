"""Packing as an exact round trip through the tokenizer."""

import os
import zlib

import numpy as np
from made_texts import prose, table
from ordercube.llm import packing
from pyspark.sql import GroupedData
from tokenizers import Tokenizer


def test_round_trip(spark, odd_texts):
    texts = odd_texts + [prose(i, 40 * i) for i in range(60)] + [
        "<|endoftext|> is one token", "a <|endoftext|> b", "a<|endoftext|>b \n <|endoftext|><|endoftext|>", "no <|endoftext |>"]
    rows = packing.pack_documents(table(spark, texts), packing.rank_file(), with_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for r in rows:
        assert r["length"] * 4 == len(r["ids"]) and zlib.crc32(r["ids"]) == r["ids_crc32"]
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append(r)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r["start"] for r in own] == [sum(x["length"] for x in own[:k]) for k in range(len(own))]
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == [sum(x["length"] for x in own[:k]) for k in range(len(own))]
        assert sum(r["length"] for r in own) <= 1024
    assert sum(r["length"] for r in rows) > 0.98 * 1024 * (len(sequences) - 1)


def test_only_parts_meet_in_blocks(spark, monkeypatch):
    grouped, apply = [], GroupedData.applyInPandas
    monkeypatch.setattr(GroupedData, "applyInPandas", lambda self, *rest: grouped.append(self._df) or apply(self, *rest))
    rows = packing.pack_documents(table(spark, [prose(1, 9000), prose(2, 9)]), packing.rank_file()).collect()
    whole = [r for r in rows if r["length"] == 1024]
    assert len(whole) > 5 and all(r["offset"] == 0 for r in whole)
    assert [df.count() for df in grouped] == [len(rows) - len(whole)]


def test_differencing_is_near_equal():
    sizes = np.random.default_rng(3).integers(1, 257, 1500)
    for ways in (1, 2, 190):
        window = packing.differencing(sizes, ways)
        sums = np.bincount(window, weights=sizes, minlength=ways)
        assert len(sums) == ways and sums.sum() == sizes.sum() and sums.max() - sums.min() <= 8
    filled = packing.fill_windows(np.array([1000, 900, 800, 100]), 1024)
    assert np.bincount(filled, weights=[1000, 900, 800, 100]).max() <= 1024


def test_empty_table(spark):
    assert packing.pack_documents(table(spark, ["x"]).limit(0), packing.rank_file()).count() == 0
