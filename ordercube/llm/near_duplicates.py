"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Each text becomes 64 bits, the majority vote of its shingles' hashes. Two
fingerprints within the radius agree on at least two of a few bit blocks, so
fingerprints are dealt into shards by each pair of blocks and every shard gets its
own BK-tree: children are keyed by their Hamming distance to the parent, and a
search follows only edges within the radius of its own distance. Trees stay where
their shard lies, since all trees together grow with the corpus. A shard too full for
one tree is dealt again, by pairs of blocks of the bits that its members may differ in.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercube.llm.common import keep_table, read_documents
from ordercube.llm.components import connected_components
from ordercube.llm.text_batches import slices

SHINGLE_WORDS = 3
RADIUS = 3
BITS = 64
SEED = 42
#: Fingerprints in one tree, and free bits that can't tell more apart.
TREE_SIZE, TREE_BITS = 4096, 12


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits set in more than half of the hashes of all word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    last = (ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last.tolist())], dtype=">u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint (as a signed long) of every row's whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                found = np.array([simhash(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))],
                                                 ["doc_id", "fingerprint"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


class BKTree:
    """Numbers under the Hamming distance."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int, radius: int) -> list[int]:
        """Insert ``value`` and return the members within ``radius`` of it."""
        near, todo = [], [self.root]
        while todo:
            member, children = todo.pop()
            distance = (member ^ value).bit_count()
            if distance <= radius:
                near.append(member)
            todo += [child for d, child in children.items() if abs(d - distance) <= radius]
        member, children = self.root
        while (distance := (member ^ value).bit_count()) in children:
            member, children = children[distance]
        children[distance] = (value, {})
        return near


def tree_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join all members reachable from each other, one per merger."""
    group = {members[0]: members[0]}

    def top(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    tree, links = BKTree(members[0]), []
    for value in members[1:]:
        group[value] = value
        for other in tree.add(value, radius):
            if (a := top(value)) != (b := top(other)):
                group[a] = b
                links.append((value, other))
    return links


def finer_masks(mask: int, radius: int) -> list[int]:
    """``mask`` with each pair of blocks of its free bits added. Two fingerprints within
    ``radius`` that agree under ``mask`` also agree under one of these."""
    free = [1 << i for i in range(BITS) if not mask >> i & 1]
    cuts = [len(free) * i // (radius + 2) for i in range(radius + 3)]
    blocks = [sum(free[a:b]) for a, b in zip(cuts, cuts[1:])]
    return [mask | a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> BITS - 1 else value


def linked_fingerprints(distinct: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join every group whose
    members reach each other in steps of at most ``radius`` bits.

    Members of a shard agree under its mask. Those of shards above ``tree_size`` are dealt
    into shards with finer masks, until every shard fits a tree: each round fixes two
    fifths of the free bits (for three bits of radius), so a few rounds are enough.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pair for shard in batch.column("shard").to_pylist()
                     for pair in tree_links([x % (1 << BITS) for x in shard], radius)]
            pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    crowded = (F.col("members") > tree_size) & (F.bit_count(F.bitwise_not("mask")) > TREE_BITS)
    rows, masks, links = distinct.select("fingerprint", F.lit(0).cast("long").alias("mask")), [0], []
    while masks:
        finer = distinct.sparkSession.createDataFrame(
            [(m, _signed(f)) for m in masks for f in finer_masks(m % (1 << BITS), radius)], "mask long, finer long")
        keyed = rows.join(F.broadcast(finer), "mask").select(
            "fingerprint", F.col("finer").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("finer")).alias("key"))
        sizes = keep_table(keyed.groupBy("mask", "key").agg(F.count("*").alias("members")).where("members > 1"), "shard-sizes")
        # Two ways of dealing can lead to the same shard, so its members are a set.
        links.append(keyed.join(sizes.where(~crowded), ["mask", "key"], "left_semi").groupBy("mask", "key")
                     .agg(F.collect_set("fingerprint").alias("shard")).select("shard").mapInArrow(search, "a long, b long"))
        masks = [r["mask"] for r in sizes.where(crowded).select("mask").distinct().collect()]
        if masks:
            rows = keep_table(keyed.join(sizes.where(crowded), ["mask", "key"], "left_semi").select("fingerprint", "mask"), "crowded-shards")
    return reduce(DataFrame.union, links)


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and group of every row.

    Rows belong together when a chain of fingerprints, each at most ``radius`` bits
    from the next, joins them; ``component_id`` is the smallest doc_id of the group
    (null only if no row of it has one). Texts without words, null ones included,
    have fingerprint 0 and are grouped like any other. Rows with equal fingerprints
    are one node of the graph, however many they are. Other columns are ignored.
    Returns doc_id, fingerprint (long), component_id.
    """
    rows = keep_table(fingerprints(documents, shingle_words), "fingerprints")
    nodes = keep_table(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-nodes")
    groups = connected_components(linked_fingerprints(nodes.select("fingerprint"), radius))
    member = nodes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    return (rows.join(member.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``documents`` with one document of each group, columns unchanged: the one with
    the smallest doc_id. Rows that repeat a doc_id share its fate; rows without a
    doc_id stay only in groups where no row has one."""
    kept = (near_duplicate_groups(documents, shingle_words, radius)
            .where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept")))
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("document"))
    return rows.join(kept, F.col("id").eqNullSafe(F.col("kept")), "left_semi").select("document.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints (hexadecimal) and groups of the whole documents table."""
    return near_duplicate_groups(read_documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
