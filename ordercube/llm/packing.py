"""Packing tokenised documents into training sequences.

Whole sequences are cut off long documents; what is left over is cut into parts of
a quarter sequence at most. These parts are dealt at random into blocks of bounded
size, and each block is split into the fewest near-equal windows by the largest
differencing method: every part starts as a partition of its own, and the two
partitions with the largest imbalance are merged so that the fullest windows of one
meet the emptiest of the other. If a window overflows, the block gets one more.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercube.llm.common import keep_table, read_documents
from ordercube.llm.text_batches import slices

SEQUENCE_TOKENS = 1024
END_TOKEN = 0
#: Strings that are one token wherever a text holds them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Parts that a block holds on average.
BLOCK_PARTS = 1500
#: Words whose tokens a worker remembers.
KNOWN_WORDS = 400_000

#: Split pattern that belongs to the rank file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoding(path: str):
    """The byte-level BPE vocabulary in a rank file."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_TOKENS)


class SplitsNot(Exception):
    """A word can't be encoded apart from its neighbours."""


class KnownWords(dict):
    """Token ids of words with their leading space, encoded when first met."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise SplitsNot
        self[word] = ids = self.encode(" " + word)
        return ids


class Tokens:
    """Token ids of texts as little-endian 32-bit numbers.

    Where words are parted by single spaces, no token spans two words, so each word
    is encoded once and then looked up. Texts with more white space around a single
    space are encoded whole.
    """

    def __init__(self, path: str):
        self.ids = partial(encoding(path).encode, allowed_special="all")
        self.words = KnownWords(self.encode)

    def encode(self, text: str) -> bytes:
        return np.array(self.ids(text), dtype="<u4").tobytes()

    def of(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        if not words or not first or first[-1].isspace():
            return self.encode(text)
        try:
            return self.encode(first) + b"".join(map(self.words.__getitem__, words))
        except SplitsNot:
            return self.encode(text)


def cut_points(tokens: int, window: int) -> list[int]:
    """Starts of a document's pieces, and its end: whole windows, then quarters."""
    whole = tokens // window * window
    return [*range(0, whole, window), *range(whole, tokens, max(window // 4, 1)), tokens]


def token_pieces(documents: DataFrame, tokenizer: str, window: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Pieces of every row's token sequence, which ends with the end token."""
    end = np.array([END_TOKEN], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(tokenizer)
        for batch in batches:
            for part, texts in slices(batch):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), texts.to_pylist()):
                    ids = tokens.of(text) + end
                    total = len(ids) // 4
                    cuts = cut_points(total, window)
                    for a, b in zip(cuts, cuts[1:]):
                        piece = ids[4 * a:4 * b]
                        rows.append((doc_id, a, b - a, zlib.crc32(piece), total, piece if with_ids else None))
                kinds = [pa.int64()] * 5 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 [f.split()[0] for f in PIECES.split(", ")])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, PIECES)


def differencing(sizes: np.ndarray, ways: int) -> np.ndarray:
    """Window of each part when ``sizes`` are split into ``ways`` near-equal sums.

    A partition is its windows' sums in rising order and, for each window, a node
    of a binary tree whose leaves are parts. Merging adds the sums in opposite order.
    """
    parts = len(sizes)
    left, right = np.full(2 * parts, -1), np.full(2 * parts, -1)
    made = parts
    heap = [(-size if ways > 1 else 0, i, np.array([size]), np.array([i])) for i, size in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, turn, sums, nodes = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        shared = max(len(sums) + len(other) - ways, 0)
        # Empty windows aren't stored; beyond them, these meet in opposite order.
        met = np.arange(made, made + shared)
        left[met], right[met] = nodes[:shared], others[:shared][::-1]
        made += shared
        total = np.concatenate([sums[:shared] + other[:shared][::-1], sums[shared:], other[shared:]])
        joined = np.concatenate([met, nodes[shared:], others[shared:]])
        order = np.argsort(total, kind="stable")
        total, joined = total[order], joined[order]
        lowest = total[0] if len(total) == ways else 0
        heapq.heappush(heap, (-int(total[-1] - lowest), turn, total, joined))
    window = np.full(made, -1)
    window[heap[0][3]] = np.arange(len(heap[0][3]))
    for node in range(made - 1, parts - 1, -1):
        window[left[node]] = window[right[node]] = window[node]
    return window[:parts]


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each part, with as few windows as the method needs to keep to ``capacity``."""
    ways = -(-int(sizes.sum()) // capacity)
    while True:
        window = differencing(sizes, ways)
        if np.bincount(window, weights=sizes).max() <= capacity:
            return window
        ways += 1


def pack_documents(documents: DataFrame, tokenizer: str, window: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Every token of every row in exactly one piece, and every piece at its place in
    a sequence of at most ``window`` tokens.

    ``tokenizer`` is the path of a rank file that every executor can read. A null
    text is empty; an empty text still has the end token; repeated rows are packed
    one by one; an empty table gives no sequences; other columns are ignored.
    A piece that fills a sequence stays where it was cut; only smaller ones meet in
    blocks, and their sequence takes the number of its first piece.
    Returns doc_id, start, length, ids_crc32, doc_tokens, ids (little-endian, null
    unless asked for), sequence_id and offset.
    """
    pieces = keep_table(token_pieces(documents, tokenizer, window, with_ids)
                        .withColumn("sequence_id", F.monotonically_increasing_id()), "token-pieces")
    whole = pieces.where(F.col("length") == window).withColumn("offset", F.lit(0).cast("long"))
    parts = pieces.where(F.col("length") < window)
    blocks = max(parts.count() // BLOCK_PARTS, 1)
    dealt = parts.withColumn("block", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(blocks)))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        place = fill_windows(block["length"].to_numpy(), window)
        block["offset"] = block.groupby(place)["length"].cumsum() - block["length"]
        block["sequence_id"] = block.groupby(place)["sequence_id"].transform("first")
        return block.drop(columns="block")

    return whole.unionByName(dealt.groupBy("block").applyInPandas(pack, whole.schema))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents and their places in sequences of 1024 tokens."""
    return pack_documents(read_documents(spark, folder), rank_file()).drop("ids")
