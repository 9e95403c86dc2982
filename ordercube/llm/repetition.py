"""Quality rules from repetition inside a document.

A document is mostly repeated when much of it lies in word sequences or lines that
it holds more than once. N-grams of several lengths are compared by rolling
hashes over whole Arrow batches; the share of characters that duplicated n-grams
and lines cover decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ordercube.llm.common import read_documents
from ordercube.llm.text_batches import codes_of, slices, words_of

#: Largest share of characters inside n-grams that occurred before in the text, by n, and
#: inside such lines.
MOST_IN_NGRAMS = {5: 0.15, 7: 0.13, 10: 0.10}
MOST_IN_LINES = 0.20
FEWEST_WORDS = 50
#: Odd multiplier of the rolling hash.
BASE = np.uint64(0x9E3779B97F4A7C15)

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, ngram_share double, line_share double")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    codes, found = pd.factorize(keys)
    return np.bincount(codes, minlength=len(found))[codes] > 1


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of length n that begins at ``starts``."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(starts + n, minlength=size + 1)[:size + 1]
    return np.cumsum(steps)[:size] > 0


def _exact_triples(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A number for each window of three words, equal only for equal windows of one row."""
    key = ids[:-2]
    for nxt in (ids[1:-1], ids[2:], rows[2:]):
        key = pd.factorize(key * (int(nxt.max(initial=0)) + 1) + nxt)[0]
    return key


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts and shares for each text."""
    n = len(texts)
    words, rows = words_of(texts)
    ids, size = codes_of(words), len(words)
    chars = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    total = lambda of, weights=None: np.bincount(of, weights, minlength=n)
    out = {"n_words": total(rows), "word_chars": total(rows, chars),
           "n_symbols": pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy(zero_copy_only=False)}

    parts = pc.split_pattern(texts, "\n")
    lines = parts.flatten()
    line_rows = np.repeat(np.arange(n), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    real = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    lines, line_rows = lines.filter(real), line_rows[real.to_numpy(zero_copy_only=False)]
    again = pd.Series(codes_of(lines) * n + line_rows).duplicated().to_numpy()
    out["n_dup_lines"] = total(line_rows[again])
    line_chars = pc.utf8_length(lines).to_numpy(zero_copy_only=False)
    out["line_share"] = total(line_rows, line_chars * again) / np.maximum(total(line_rows, line_chars), 1)

    out["n_repeat_words"] = np.zeros(n, dtype=np.int64)
    if size >= 3:
        whole = np.flatnonzero(rows[2:] == rows[:-2])
        starts = whole[_repeated(_exact_triples(ids, rows)[whole])]
        out["n_repeat_words"] = total(rows[_covered(starts, 3, size)])

    out["ngram_share"], failed = np.zeros(n), np.zeros(n, dtype=bool)
    power, rolling = np.uint64(1), np.zeros(size, dtype=np.uint64)
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * BASE
    mixed ^= mixed >> np.uint64(29)
    for k in range(1, max(MOST_IN_NGRAMS) + 1):
        windows = size - k + 1
        if windows <= 0:
            break
        rolling = rolling[:windows] * BASE + mixed[k - 1:]
        if k in MOST_IN_NGRAMS:
            whole = np.flatnonzero(rows[k - 1:] == rows[:windows])
            keys = rolling[whole] ^ (rows[whole].astype(np.uint64) * BASE)
            inside = _covered(whole[pd.Series(keys).duplicated().to_numpy()], k, size)
            share = total(rows, chars * inside) / np.maximum(out["word_chars"], 1)
            out["ngram_share"] = np.maximum(out["ngram_share"], share)
            failed |= share > MOST_IN_NGRAMS[k]
    out["base_failed"] = (out["n_words"] < FEWEST_WORDS) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
    out["kept"] = ~(out["base_failed"] | failed | (out["line_share"] > MOST_IN_LINES))
    return out


def quality_rules(documents: DataFrame) -> DataFrame:
    """Measures and verdict for every row, over its whole text.

    Too few words, or half of all words in repeated three-word windows, fails a
    document outright (``base_failed``); the shares of characters in n-grams that
    occurred before (``ngram_share``, the largest of all lengths) and in lines that did
    (``line_share``) decide on the rest. A null, empty or blank text has no words
    and fails. Rows are judged one by one, so repeated rows get equal answers; an
    empty table gives none; other columns are ignored.
    """
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                found = measure(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id")] + [pa.array(found[c]).cast(kinds[f.split()[1]], safe=False)
                                               for c, f in zip(names[1:], SCHEMA.split(", ")[1:])], names)

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)


def drop_poor_documents(documents: DataFrame) -> DataFrame:
    """``documents`` without the rows that the rules reject, columns unchanged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                yield part.filter(pa.array(measure(texts)["kept"]))

    return documents.mapInArrow(run, documents.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality_rules(read_documents(spark, folder))
