"""Removal of passages that a corpus holds more than once, by a sparse suffix array.

Every byte string of a fixed length that starts at two places or more is removed at all of
them. Not every suffix is sorted: each such string has an anchor, the place in it where the
hash of the next few bytes is smallest, and equal strings have equal anchors. So only
suffixes that begin at anchors are compared.

Tasks sort their suffixes into runs. Anchors with all their surroundings equal inside a run
are settled there, and one of them goes on. Runs are front-coded (each suffix without the
prefix that it shares with the one before) and exchanged by the hash at the anchor. A loser
tree merges the runs of a bucket; it compares two suffixes from the end of the prefix that
both are known to share, and tells the shared prefix of neighbours. From these lengths, and
those of the texts before the anchors, follows exactly which strings are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercube.llm.common import read_documents, text_of

#: Bytes of a repeated string, and of those that choose its anchor (a power of two).
LENGTH, HASHED = 400, 64
#: Places in a string where its anchor can be, so also the most bytes before the anchor.
BEFORE = LENGTH - HASHED + 1
#: A suffix of LENGTH bytes, the bytes before it backwards, and the range of its strings.
RECORD = LENGTH + BEFORE + 4
#: Bytes of text worked on at once, suffixes in a run, and bytes of text in a bucket.
PIECE_BYTES, RUN_SUFFIXES, BUCKET_BYTES = 2_000_000, 50_000, 16_000_000
#: Odd multiplier of the rolling hash, and the bits that hold a place.
BASE, PLACE = 0x9E3779B97F4A7C15, np.uint64((1 << 31) - 1)

RUNS = "bucket int, shared binary, tails binary, places binary, found binary"
SPANS = "text_key binary, start long, stop long"


def anchors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all strings in the texts that ``starts`` and ``ends`` delimit: place, hash,
    and the first and last place where a string with this anchor begins."""
    strings = len(data) - LENGTH + 1
    if strings <= 0:
        return (np.zeros(0, dtype=np.int64),) * 4
    rolling, power, width = data.astype(np.uint64) + np.uint64(1), BASE, 1
    rolling *= rolling ^ np.uint64(BASE)
    while width < HASHED:
        rolling = rolling[:-width] * np.uint64(power) + rolling[width:]
        power, width = power * power % (1 << 64), 2 * width
    ranked = np.full(-(-len(rolling) // BEFORE) * BEFORE, ~np.uint64(0))
    ranked[:len(rolling)] = rolling & ~PLACE | np.arange(len(rolling), dtype=np.uint64)
    blocks = ranked.reshape(-1, BEFORE)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:strings], ahead[BEFORE - 1:BEFORE - 1 + strings]) & PLACE
    long = ends - starts >= LENGTH
    inside = np.zeros(len(data) + 1, dtype=np.int64)
    inside[starts[long]] += 1
    inside[ends[long] - LENGTH + 1] -= 1
    begin = np.flatnonzero(np.cumsum(inside)[:strings])
    place = least[begin].astype(np.int64)
    new = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(new[1:], len(place)) - 1
    return place[new], rolling[place[new]], begin[new], begin[last] if len(begin) else begin


def records(data: np.ndarray, place: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A row of RECORD bytes for each anchor. Bytes outside its strings are zero."""
    padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LENGTH, np.uint8)])
    most, least = place - first, place - last
    after = sliding_window_view(padded, LENGTH)[place + BEFORE] * (np.arange(LENGTH) < (LENGTH - least)[:, None])
    before = sliding_window_view(padded, BEFORE)[place][:, ::-1] * (np.arange(BEFORE) < most[:, None])
    return np.hstack([after, before, np.stack([most, least], axis=1).astype(">u2").view(np.uint8)])


def shared_prefixes(rows: np.ndarray) -> np.ndarray:
    """Leading bytes that each row shares with the one before; none for the first."""
    differ = rows[1:] != rows[:-1]
    return np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])])[:len(rows)]


def sorted_runs(rows: np.ndarray, hashes: np.ndarray, places: np.ndarray, buckets: int, spare: int) -> pa.RecordBatch:
    """Front-coded runs of a block of records, one for each bucket, and the spans of those
    that occur more than once in the block, in bucket ``spare``. Places are the text's key
    (two numbers), the anchor's offset and those of its first and last string."""
    bucket = ((hashes ^ hashes >> np.uint64(32)) * np.uint64(BASE) >> np.uint64(33)).astype(np.int64) % buckets
    order = np.argsort(rows.view(f"S{RECORD}").ravel(), kind="stable")
    order = order[np.argsort(bucket[order], kind="stable")]
    rows, bucket, places = rows[order], bucket[order], places[order]
    shared = shared_prefixes(rows)
    head = np.flatnonzero(shared < RECORD)
    sizes = np.diff(np.append(head, len(rows)))
    repeated = np.repeat(sizes > 1, sizes)
    spans = np.unique(places[repeated][:, [0, 1, 3, 4]] + [0, 0, 0, LENGTH], axis=0)
    rows, bucket, shared, places = rows[head], bucket[head], shared[head], places[head, :3]
    places[sizes > 1, 2] = -1
    cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(rows))
    shared[cuts[:-1]] = 0
    tails = rows[np.arange(RECORD) >= shared[:, None]].tobytes()
    ends = np.concatenate([[0], np.cumsum(RECORD - shared)])
    pack = zstandard.ZstdCompressor(level=3).compress
    runs = [(int(bucket[a]), shared[a:b].astype("<u2").tobytes(), pack(tails[ends[a]:ends[b]]), places[a:b].tobytes(), b"")
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
    if len(spans):
        runs.append((spare % buckets, b"", pack(b""), b"", spans.tobytes()))
    kinds = [pa.int32()] + [pa.binary()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*runs), kinds)], [f.split()[0] for f in RUNS.split(", ")])


def pieces(keys: list[bytes], texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined bytes of about PIECE_BYTES, with each text's end, key and offset in the whole
    text. A longer text is cut up; its parts overlap, so that each string lies in one."""
    joined, ends, names, offsets = [], [], [], []
    size = 0
    for key, text in zip(keys, texts):
        for offset in range(0, max(len(text) - LENGTH + 1, 1), PIECE_BYTES):
            joined.append(text[offset:offset + PIECE_BYTES + LENGTH - 1])
            size += len(joined[-1])
            ends.append(size)
            names.append(key)
            offsets.append(offset)
            if size >= PIECE_BYTES:
                yield np.frombuffer(b"".join(joined), np.uint8), np.array(ends), np.frombuffer(b"".join(names), "<i8").reshape(-1, 2), np.array(offsets)
                joined, ends, names, offsets, size = [], [], [], [], 0
    if size:
        yield np.frombuffer(b"".join(joined), np.uint8), np.array(ends), np.frombuffer(b"".join(names), "<i8").reshape(-1, 2), np.array(offsets)


def suffix_runs(texts: DataFrame, buckets: int) -> DataFrame:
    """Sorted runs of the anchored suffixes of all texts (text_key, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count, spare = [], 0, 0
        for batch in batches:
            for data, ends, keys, offsets in pieces(batch.column("text_key").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                starts = np.append(0, ends[:-1])
                place, hashes, first, last = anchors(data, starts, ends)
                text = np.searchsorted(ends, place, side="right")
                shift = offsets[text] - starts[text]
                where = np.column_stack([keys[text], place + shift, first + shift, last + shift])
                for a in range(0, len(place), RUN_SUFFIXES):
                    part = slice(a, a + RUN_SUFFIXES)
                    waiting.append((records(data, place[part], first[part], last[part]), hashes[part], where[part]))
                    count += len(waiting[-1][1])
                    if count >= RUN_SUFFIXES:
                        yield sorted_runs(*map(np.concatenate, zip(*waiting)), buckets, spare)
                        waiting, count, spare = [], 0, spare + 1
        if count:
            yield sorted_runs(*map(np.concatenate, zip(*waiting)), buckets, spare)

    return texts.mapInArrow(run, RUNS)


def decoded(shared: list[int], tails: bytes) -> list[bytes]:
    """The strings of a front-coded run."""
    strings, text, at = [], b"", 0
    for known in shared:
        text = text[:known] + tails[at:at + RECORD - known]
        at += RECORD - known
        strings.append(text)
    return strings


def mismatch(a: bytes, b: bytes, known: int) -> int:
    """First place from ``known`` on where two strings of equal length differ, or their length."""
    step = 16
    while known < len(a):
        differ = int.from_bytes(a[known:known + step]) ^ int.from_bytes(b[known:known + step])
        step = min(step, len(a) - known)
        if differ:
            return known + step - (differ.bit_length() + 7) // 8
        known += step
        step *= 2
    return known


def merged(runs: list[list[bytes]], shared: list[list[int]]) -> Iterator[tuple[int, int, int]]:
    """All strings of the sorted runs in order: run, place in it, and prefix shared with the
    string before.

    A tournament tree keeps the losers of the last games with the prefix that each shares
    with the winner. The longer this prefix, the smaller the string, so strings are read
    only when two prefixes are equal, and only behind them.
    """
    leaves = 1 << max(len(runs) - 1, 0).bit_length()
    at = [0] * len(runs)

    def play(x: tuple[int, int], y: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        """Winner and loser of two strings (prefix, run); a run at its end has prefix -1."""
        if x[0] != y[0]:
            return (x, y) if x[0] > y[0] else (y, x)
        if x[0] < 0 or x[0] == RECORD:
            return x, y
        a, b = runs[x[1]][at[x[1]]], runs[y[1]][at[y[1]]]
        known = mismatch(a, b, x[0])
        if known == len(a) or a[known] < b[known]:
            return x, (known, y[1])
        return y, (known, x[1])

    losers = [(-1, 0)] * leaves
    winners = [(0, i) if i < len(runs) and runs[i] else (-1, 0) for i in range(leaves)]
    while len(winners) > 1:
        half = len(winners) // 2
        games = [play(winners[2 * i], winners[2 * i + 1]) for i in range(half)]
        losers[half:2 * half] = [g[1] for g in games]
        winners = [g[0] for g in games]
    best = winners[0]
    while best[0] >= 0:
        run = best[1]
        yield run, at[run], best[0]
        at[run] += 1
        best = (shared[run][at[run]] if at[run] < len(runs[run]) else -1, run)
        node = run + leaves >> 1
        while node:
            other = losers[node]
            if other[0] > best[0]:
                best, losers[node] = other, best
            elif other[0] == best[0]:
                best, losers[node] = play(best, other)
            node >>= 1


def repeated_range(rows: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each record, in order, the fewest and the most bytes before the anchor with which a
    string of it occurs in another record; -1 if none does.

    Two strings with ``d`` bytes before the anchor are equal when the records share LENGTH - d
    bytes after it and d before it. Neighbours' shared prefixes, in the order of the texts
    after the anchor and in that of the texts before it, number the classes of equal ones.
    """
    before = np.ascontiguousarray(rows[:, LENGTH:LENGTH + BEFORE])
    order = np.argsort(before.view(f"S{BEFORE}").ravel(), kind="stable")
    ahead = shared_prefixes(before[order])
    most, least = rows[:, -4:].copy().view(">u2").astype(np.int64).T
    low, high = np.full(len(rows), -1), np.full(len(rows), -1)
    same_before = np.empty(len(rows), dtype=np.int64)
    for d in range(BEFORE):
        own = np.flatnonzero((least <= d) & (d <= most))
        if len(own) > 1:
            same_before[order] = np.cumsum(ahead < d)
            keys = np.cumsum(shared < LENGTH - d) * (len(rows) + 1) + same_before
            again = own[pd.Series(keys[own]).duplicated(keep=False).to_numpy()]
            low[again] = np.where(low[again] < 0, d, low[again])
            high[again] = d
    return low, high


def repeated_spans(runs: DataFrame) -> DataFrame:
    """Spans of repeated strings, at most one for each anchor, from the runs of each bucket."""
    def resolve(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        shared = [np.frombuffer(b, "<u2").tolist() for b in table.column("shared").to_pylist()]
        strings = [decoded(s, unpack(t)) for s, t in zip(shared, table.column("tails").to_pylist())]
        places = np.frombuffer(b"".join(table.column("places").to_pylist()), "<i8").reshape(-1, 3)
        spans = [np.frombuffer(b"".join(table.column("found").to_pylist()), "<i8").reshape(-1, 4)]
        order = np.array(list(merged(strings, shared)), dtype=np.int64).reshape(-1, 3)
        joint = order[:, 2] >= HASHED
        alike = np.flatnonzero(joint | np.append(joint[1:], False)[:len(joint)])
        if len(alike):
            first = np.concatenate([[0], np.cumsum([len(s) for s in strings])])
            rows = np.frombuffer(b"".join([strings[r][i] for r, i in order[alike, :2].tolist()]), np.uint8).reshape(-1, RECORD)
            low, high = repeated_range(rows, order[alike, 2])
            own = places[first[order[alike, 0]] + order[alike, 1]]
            open_ = (high >= 0) & (own[:, 2] >= 0)
            spans.append(np.column_stack([own[:, :2], own[:, 2] - high, own[:, 2] - low + LENGTH])[open_])
        found = np.concatenate(spans)
        keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(found), [None, pa.py_buffer(found[:, :2].tobytes())])
        return pa.table([keys.cast(pa.binary()), pa.array(found[:, 2]), pa.array(found[:, 3])], ["text_key", "start", "stop"])

    return runs.groupBy("bucket").applyInArrow(resolve, SPANS)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Every row's text without the bytes of strings that the corpus holds more than once.

    Texts are UTF-8 bytes, and null is an empty one; strings never cross rows. All occurrences
    go, the first included, and repeated rows are occurrences of each other. Texts shorter
    than LENGTH bytes stay whole. Other columns are ignored. Returns doc_id, n_bytes,
    n_removed, spans (removed runs of bytes, end exclusive) and kept (the other bytes, which
    may begin or end inside a character).
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    texts = texts.withColumn("text_key", F.unhex(F.md5("text")))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spans = repeated_spans(suffix_runs(texts.select("text_key", "text"), int(total // BUCKET_BYTES) + 1))
    spans = spans.groupBy("text_key").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                runs = []
                for span in found or []:
                    if runs and span["start"] <= runs[-1]["stop"]:
                        runs[-1]["stop"] = max(runs[-1]["stop"], span["stop"])
                    else:
                        runs.append(span)
                borders = [0, *(x for r in runs for x in (r["start"], r["stop"])), len(text)]
                removed.append(runs)
                sizes.append((len(text), sum(r["stop"] - r["start"] for r in runs)))
                kept.append(b"".join([text[a:b] for a, b in zip(borders[::2], borders[1::2])]))
            sizes = np.array(sizes, dtype=np.int64).reshape(-1, 2)
            span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes[:, 0]), pa.array(sizes[:, 1]), pa.array(removed, span),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    return texts.join(spans, "text_key", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary")


def distinct_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from each document, and the digest of what is left."""
    return remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
