"""Fill-in-the-middle rearrangement of documents.

A text is cut into prefix, middle and suffix, and the middle moves to the end, so a
model trained on the result learns to fill gaps. Cuts are drawn in units (characters or
words), so units have to be counted before a cut's place is known. A rolling hash divides
the texts into chunks whose borders depend on nearby bytes only: passages that documents
share become the same chunks. Each distinct chunk is summarised once, by the units that
begin in it and whether a unit crosses its borders; adding the summaries up gives a
text's length and the chunk of each cut, and only that chunk is searched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercube.llm.common import read_documents
from ordercube.llm.text_batches import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 1
#: Documents in a hundred that are rearranged, and of these the ones that put the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Bytes that the rolling hash covers, and mean length of a chunk (both powers of two).
WINDOW, CHUNK = 32, 512
#: Odd multiplier of the rolling hash.
BASE = 0x9E3779B1
#: Bytes of chunks that a task remembers.
KNOWN_BYTES = 32_000_000

SCHEMA = "doc_id long, n long, form string, prefix_units long, middle_units long, output string"


def chunk_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where chunks begin in the joined bytes of several texts: at every text, and after
    bytes whose rolling hash is small."""
    rolling, power, width = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(BASE), BASE, 1
    rolling ^= rolling >> np.uint32(15)
    while width < WINDOW:
        longer = rolling.copy()
        longer[width:] += rolling[:-width] * np.uint32(power)
        rolling, power, width = longer, power * power % (1 << 32), 2 * width
    after = np.flatnonzero(rolling < np.uint32((1 << 32) // CHUNK)) + 1
    text = np.searchsorted(text_starts, after, side="right") - 1
    inside = (after - text_starts[text] >= WINDOW) & (after < len(data))
    return np.union1d(text_starts[text_starts < len(data)], after[inside])


class Characters:
    """Code points. None crosses a chunk's border, as only first bytes count."""

    @staticmethod
    def summary(chunk: bytes) -> tuple[int, bool, bool]:
        return len(chunk) if chunk.isascii() else len(Characters.starts(chunk)), False, False

    @staticmethod
    def starts(chunk: bytes) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(chunk, dtype=np.uint8) & 0xC0 != 0x80)


class Words:
    """Runs without ASCII white space, each with the white space after it."""

    @staticmethod
    def summary(chunk: bytes) -> tuple[int, bool, bool]:
        return len(chunk.split()), not chunk[:1].isspace(), not chunk[-1:].isspace()

    @staticmethod
    def starts(chunk: bytes) -> list[int]:
        return [m.start() for m in re.finditer(rb"\S+", chunk)]


class ChunkCounts:
    """Unit counts of texts from remembered chunks."""

    def __init__(self, units: type[Characters] | type[Words]):
        self.units, self.known, self.held = units, {}, 0

    def summary(self, chunk: bytes) -> tuple[int, bool, bool]:
        """The chunk is looked up by its whole content, so chunks with equal hashes stay apart."""
        found = self.known.get(chunk)
        if found is None:
            if self.held > KNOWN_BYTES:
                self.known, self.held = {}, 0
            found = self.known[chunk] = self.units.summary(chunk)
            self.held += len(chunk)
        return found

    def count(self, texts: list[bytes]) -> None:
        """Divide ``texts`` into chunks and add up the units before each."""
        self.texts = texts
        self.text_starts = np.cumsum([0] + [len(t) for t in texts])
        joined = b"".join(texts)
        self.starts = chunk_starts(np.frombuffer(joined, dtype=np.uint8), self.text_starts[:-1]) if joined else np.zeros(0, np.int64)
        ends = np.append(self.starts[1:], len(joined))
        self.chunks = [joined[a:b] for a, b in zip(self.starts.tolist(), ends.tolist())]
        found = np.array([self.summary(c) for c in self.chunks], dtype=np.int64).reshape(-1, 3)
        first = np.isin(self.starts, self.text_starts)
        self.crossed = np.concatenate([[0], found[1:, 1] & found[:-1, 2]])[:len(found)] * ~first
        self.before = np.concatenate([[0], np.cumsum(found[:, 0] - self.crossed)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.sizes = np.diff(self.before[self.bounds])

    def place(self, text: int, units: int) -> int:
        """Bytes of a text that its first ``units`` units take."""
        if units == 0 or units == self.sizes[text]:
            return 0 if units == 0 else len(self.texts[text])
        wanted = self.before[self.bounds[text]] + units
        chunk = int(np.searchsorted(self.before, wanted, side="right")) - 1
        inside = self.units.starts(self.chunks[chunk])[int(wanted - self.before[chunk] + self.crossed[chunk])]
        return int(self.starts[chunk] - self.text_starts[text] + inside)


def fill_in_middle(documents: DataFrame, seed: int = SEED, units: type[Characters] | type[Words] = Characters) -> DataFrame:
    """Every row's whole text, rearranged or plain.

    Hashes of ``seed`` and doc_id choose the form and both cuts, so reruns agree and rows
    that repeat a doc_id are treated alike; a null doc_id counts as an empty one. Form
    ``psm`` is prefix, suffix, middle, each after its mark; ``spm`` has the suffix first;
    ``plain`` texts stay as they are: nine in ten don't, but empty texts, null ones included,
    and texts that hold a mark always do. ``n`` counts the text's units; a text without
    units is all suffix. Other columns are ignored. Returns doc_id, n, form, prefix_units,
    middle_units (null if plain), output; ``restored`` gives the text back.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i + 1}") for i in range(4)]
    prefix, suffix, middle = (m.encode() for m in (PREFIX, SUFFIX, MIDDLE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts(units)
        for batch in batches:
            for part, own in slices(batch):
                texts = own.cast(pa.binary()).to_pylist()
                counts.count(texts)
                draw = np.array([part.column(f"draw{i}").to_numpy() for i in range(1, 5)])
                cuts = np.sort(draw[:2] % (counts.sizes + 1), axis=0)
                plain = draw[2] % 100 >= REARRANGED
                forms, outputs = [], []
                for i, text in enumerate(texts):
                    if plain[i] or not text or prefix in text or suffix in text or middle in text:
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    a, b = (counts.place(i, int(c)) for c in cuts[:, i])
                    head, tail = prefix + text[:a], suffix + text[b:]
                    forms.append("spm" if draw[3, i] % 100 < SUFFIX_FIRST else "psm")
                    outputs.append((tail + head if forms[-1] == "spm" else head + tail) + middle + text[a:b])
                whole = np.array([f == "plain" for f in forms], dtype=bool)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts.sizes), pa.array(forms, pa.string()), pa.array(cuts[0], mask=whole),
                     pa.array(cuts[1] - cuts[0], mask=whole), pa.array(outputs, pa.binary()).view(pa.string())],
                    ["doc_id", "n", "form", "prefix_units", "middle_units", "output"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *draws).mapInArrow(run, SCHEMA)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an output of ``fill_in_middle`` was made of."""
    after = lambda mark: F.substring_index(output, mark, -1)
    suffix_first = F.col(form) == "spm"
    head = F.when(suffix_first, F.substring_index(after(PREFIX), MIDDLE, 1)).otherwise(F.substring_index(after(PREFIX), SUFFIX, 1))
    tail = F.when(suffix_first, F.substring_index(after(SUFFIX), PREFIX, 1)).otherwise(F.substring_index(after(SUFFIX), MIDDLE, 1))
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(head, after(MIDDLE), tail))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all rearranged documents and of the texts rebuilt from them."""
    return fill_in_middle(read_documents(spark, folder)).select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
