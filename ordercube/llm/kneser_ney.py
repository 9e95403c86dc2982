"""Interpolated Kneser-Ney character models of words, one per class.

An n-gram of characters is packed into one 64-bit number, 12 bits a character
(higher code points are hashed), with the newest character in the lowest bits: the
context is then a shift and the shorter n-gram a mask. Each order is a sorted array
of such numbers beside the log-probabilities in every class, so that a lookup is a
binary search over a whole batch. Counts come from Spark; what is kept here is
bounded by the sample that the caller trains on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercube.llm.text_batches import slices, words_of

ORDER = 5
CHAR_BITS = 12
START, END = "\x02", "\x03"
#: Log-probability shares below which a class has not seen a context.
TINY = 1e-12


def word_ngrams(words: list[str], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-gram ending at each character and at each word's end, and its word."""
    text = START * (order - 1) + (END + START * (order - 1)).join(words).lower() + END
    points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.int64)
    points = np.where(points < 1 << CHAR_BITS, points, points * 2654435761 >> 7 & (1 << CHAR_BITS) - 1)
    keys = np.zeros(len(points) - order + 1, dtype=np.int64)
    for back in range(order):
        keys |= points[order - 1 - back:len(points) - back] << CHAR_BITS * back
    own = points[order - 1:]
    word = np.cumsum(own == ord(END)) - (own == ord(END))
    real = own != ord(START)
    return keys[real], word[real]


def class_counts(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """How often each n-gram occurs in the texts of each ``label`` (an int column)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                words, rows = words_of(texts)
                words = words.dictionary_encode()
                labels = part.column("label").to_numpy(zero_copy_only=False)[rows]
                keys, word = word_ngrams(words.dictionary.to_pylist(), order) if len(words) else (np.zeros(0, np.int64),) * 2
                for label in np.unique(labels):
                    times = np.bincount(words.indices.to_numpy()[labels == label], minlength=len(words.dictionary))[word]
                    codes, found = pd.factorize(keys[times > 0])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), label, dtype=np.int32)), pa.array(found),
                         pa.array(np.bincount(codes, times[times > 0], len(found)).astype(np.int64))], ["label", "ngram", "n"])

    return (documents.select("label", "text").mapInArrow(run, "label int, ngram long, n long")
            .groupBy("label", "ngram").agg(F.sum("n").alias("n")))


@dataclass
class Level:
    """One order: n-grams with log-probabilities, contexts with log back-off weights."""

    ngrams: np.ndarray
    probability: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class CharacterModels:
    """Models of all classes over shared n-gram arrays.

    Orders up to ``shared`` are estimated from all classes together: an expression
    that a class has hardly seen then gets the same back-off in each.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int = ORDER, shared: int = 0):
        tables = [(ngrams, counts.astype(float))]
        for k in range(order - 1, 0, -1):
            above, seen = tables[-1]
            codes, shorter = pd.factorize(above & (1 << CHAR_BITS * k) - 1, sort=True)
            tables.append((shorter, np.stack([np.bincount(codes, c > 0, len(shorter)) for c in seen.T], axis=1)))
        self.levels: list[Level] = []
        self.order, self.classes = order, counts.shape[1]
        for k, (keys, seen) in enumerate(reversed(tables) if len(ngrams) else (), start=1):
            if k <= shared:
                seen = np.repeat(seen.sum(axis=1, keepdims=True), seen.shape[1], axis=1)
            once, twice = (seen == 1).sum(axis=0), (seen == 2).sum(axis=0)
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
            contexts, first = np.unique(keys >> CHAR_BITS, return_index=True)
            total = np.add.reduceat(seen, first, axis=0)
            kinds = np.add.reduceat((seen > 0).astype(float), first, axis=0)
            spare = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            at = np.searchsorted(contexts, keys >> CHAR_BITS)
            lower = np.exp(self.log_probability(keys & (1 << CHAR_BITS * (k - 1)) - 1, k - 1))
            own = np.maximum(seen - discount, 0) / np.maximum(total, 1)[at] + spare[at] * lower
            self.levels.append(Level(keys, np.log(np.maximum(own, TINY)).astype(np.float32),
                                     contexts, np.log(np.maximum(spare, TINY)).astype(np.float32)))

    def log_probability(self, keys: np.ndarray, k: int) -> np.ndarray:
        """Natural log-probability of each n-gram's last character, by class. Without any
        texts to learn from, all characters are equally likely."""
        if not k or not self.levels and k == self.order:
            return np.full((len(keys), self.classes), -CHAR_BITS * np.log(2), dtype=np.float32)
        level = self.levels[k - 1]
        at, found = _find(level.ngrams, keys)
        out = level.probability[at]
        missing = np.flatnonzero(~found)
        if len(missing):
            rest = keys[missing]
            context, known = _find(level.contexts, rest >> CHAR_BITS)
            out[missing] = (np.where(known[:, None], level.backoff[context], 0)
                            + self.log_probability(rest & (1 << CHAR_BITS * (k - 1)) - 1, k - 1))
        return out

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word in each class."""
        keys, word = word_ngrams(words, self.order)
        scores = self.log_probability(keys, self.order)
        return np.add.reduceat(scores, np.flatnonzero(np.diff(word, prepend=-1)), axis=0)


def train_models(counts: DataFrame, classes: int, shared: int = 0) -> CharacterModels:
    """Models from the counts of a bounded sample of texts."""
    table = counts.toPandas()
    codes, ngrams = pd.factorize(table["ngram"].to_numpy(), sort=True)
    matrix = np.zeros((len(ngrams), classes))
    matrix[codes, table["label"].to_numpy()] = table["n"].to_numpy()
    return CharacterModels(ngrams, matrix, shared=shared)
