"""Language-model scores from a hashed maximum-entropy model.

The softmax is factored: a word's class is predicted from the words before it, and the word
then has its share of the class. Frequent words are classes of their own; the others are
classed by their endings, in ranges of about equal token counts. Classes are leaves of a
binary tree in which like endings are neighbours, so predicting one takes a handful of
two-way decisions. Each decision weighs hashed features: the last word, the word skipped
before it, and both. The numbers of classes and of weights grow with the vocabulary.

Every task learns from its training texts by gradient steps on a copy of the weights, and
the copies are averaged, each weight by how much a task saw of it. So only weights are
exchanged, never counts of word pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercube.llm.common import fold, keep_table, read_documents
from ordercube.llm.text_batches import slices, words_of

#: Words whose counts every task holds.
KNOWN_WORDS = 1 << 17
#: Classes of single words for each square root of a different word, and weights for each class.
CLASSES_PER_ROOT, WEIGHTS_PER_CLASS = 16, 32
#: Tokens in a gradient step, and what a weight counts as having seen before the first one.
STEP_TOKENS, PRIOR = 8192, 2.0
#: Features of a decision, and blocks that the weights are exchanged in.
FEATURES, BLOCKS = 3, 64
#: Levels of the tree whose weights for a feature lie side by side, so that a way down the tree
#: reads few places of memory.
LEVELS = 3
#: Odd multiplier of the hashes.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Last character (10 bits) and the one before it (6 bits).
ENDINGS = 1 << 16
#: Stands for the end of a text; no word can hold it.
END = "\n"
FOLDS, HELD_OUT = 7, 2


@dataclass
class Tokens:
    """The tokens of a slice of texts, each text followed by its end: distinct words
    with their hashes and endings, and for each token its word and text."""

    hashes: np.ndarray
    endings: np.ndarray
    word: np.ndarray
    row: np.ndarray


def tokens_of(texts: pa.Array) -> Tokens:
    n = len(texts)
    words, rows = words_of(pc.ascii_lower(texts))
    words = words.dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist() + [END]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct)).view(np.int64)
    gap = "\0\0"
    points = np.frombuffer((gap + gap.join(distinct)).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    last = np.cumsum(np.fromiter(map(len, distinct), np.int64, len(distinct)) + len(gap)) - 1
    endings = np.minimum(points[last], 1023) << 6 | points[last - 1] & 63
    word, row = np.full(len(rows) + n, len(distinct) - 1), np.zeros(len(rows) + n, dtype=np.int64)
    place = np.arange(len(rows)) + rows
    word[place], row[place] = words.indices.to_numpy(), rows
    row[np.cumsum(np.bincount(rows, minlength=n) + 1) - 1] = np.arange(n)
    return Tokens(hashes, endings, word, row)


def places(values: np.ndarray) -> np.ndarray:
    """Hashes of 32 bits that leave room for a place among neighbouring weights."""
    return (values.astype(np.uint64) * BASE >> np.uint64(32)).astype(np.int64) >> LEVELS << LEVELS


def contexts(tokens: Tokens) -> np.ndarray:
    """Hashes of the features of each token: the word before it, the one before that, and
    both. Before a text begins, both words are the end token."""
    end = len(tokens.hashes) - 1
    before = np.concatenate([[end], tokens.word[:-1]])
    skipped = np.where(before == end, end, np.concatenate([[end], before[:-1]]))
    last, other = (tokens.hashes.view(np.uint64)[w] for w in (before, skipped))
    return places(np.stack([last, other + np.uint64(1), last * BASE ^ other]))


def find(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key among the sorted ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


def word_counts(texts: DataFrame) -> DataFrame:
    """Ending and count of every distinct token (by 64-bit hash) of the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch):
                t = tokens_of(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(t.hashes), pa.array(t.endings.astype(np.int32)), pa.array(np.bincount(t.word, minlength=len(t.hashes)))],
                    ["word", "ending", "n"])

    return (texts.select("text").mapInArrow(run, "word long, ending int, n long")
            .groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")))


def class_of_endings(tokens: np.ndarray, classes: int) -> np.ndarray:
    """Class of each ending, from the endings' token counts: ranges of near-equal mass."""
    middle = np.cumsum(tokens) - tokens / 2
    return np.minimum((middle * classes / max(tokens.sum(), 1)).astype(np.int64), classes - 1)


@dataclass
class Words:
    """Counts of frequent words, and the class of every word."""

    known: np.ndarray  #: hashes, sorted
    counts: np.ndarray
    own: np.ndarray  #: class of a known word that has its own, else -1
    by_ending: np.ndarray  #: class of all other words with an ending
    size: np.ndarray  #: tokens that the shares in a class are taken of

    def classes(self, tokens: Tokens) -> np.ndarray:
        at, found = find(self.known, tokens.hashes)
        own = np.where(found, self.own[at] if len(self.known) else -1, -1)
        return np.where(own >= 0, own, self.by_ending[tokens.endings])


def group_words(known, tokens: np.ndarray, distinct: np.ndarray, alone: int) -> Words:
    """Classes from the known words (word, ending, n) and the counts of tokens and different
    words by ending. The ``alone`` most frequent words get their own."""
    known = known.sort_values(["n", "word"], ascending=[False, True])
    single = known[:alone]
    rest = (tokens + distinct - np.bincount(single["ending"], single["n"] + 1, ENDINGS)).astype(np.int64)
    few = len(single) // 64 + 16
    grouped = class_of_endings(rest, few)
    # Classes are numbered in the order of endings, so that neighbours in the tree are alike.
    place = np.concatenate([single["ending"] * 2 + 1, 2 * np.searchsorted(grouped, np.arange(few))])
    number = np.argsort(np.argsort(place, kind="stable"), kind="stable")
    size = np.empty(len(place))
    size[number] = np.concatenate([single["n"] + 1, np.bincount(grouped, rest, few) + 1])
    known = known.assign(own=np.append(number[:len(single)], np.full(len(known) - len(single), -1))).sort_values("word")
    return Words(*(known[c].to_numpy(np.int64) for c in ("word", "n", "own")), number[len(single):][grouped], size)


@dataclass
class Tree:
    """Decisions that lead to each class: for class c those from start[c] to start[c + 1]."""

    start: np.ndarray
    node: np.ndarray  #: hash of the subtree that the decision belongs to, and its place there
    right: np.ndarray  #: whether the class lies on the right
    odds: np.ndarray  #: natural logarithm of the odds for right, whatever the context


def class_tree(size: np.ndarray) -> Tree:
    """A tree in the order of the classes, with short ways to large ones."""
    share = size / size.sum()
    above = np.concatenate([[0.0], np.cumsum(share)])
    middle = above[:-1] + share / 2
    depth = np.ceil(-np.log2(share)).astype(np.int64) + 1
    found = []
    for level in range(int(depth.max())):
        own = np.flatnonzero(depth > level)
        prefix = np.floor(middle[own] * 2.0 ** level)
        low, half, high = (above[np.searchsorted(middle, (prefix + x) / 2.0 ** level)] for x in (0, 0.5, 1))
        real = np.flatnonzero((half > low) & (high > half))
        top, below = np.divmod(prefix[real].astype(np.int64), 1 << level % LEVELS)
        node = places((1 << level // LEVELS * LEVELS) + top) + (1 << level % LEVELS) + below
        found.append((own[real], node, middle[own[real]] >= (prefix[real] + 0.5) / 2.0 ** level,
                      np.log((high - half)[real] / (half - low)[real])))
    owner, node, right, odds = map(np.concatenate, zip(*found))
    order = np.argsort(owner, kind="stable")
    return Tree(np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(size)))]), node[order], right[order],
                odds[order].astype(np.float32))


@dataclass
class Model:
    words: Words
    tree: Tree
    weights: np.ndarray  #: as many as a power of two

    def decisions(self, tokens: Tokens) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Step by step the first token, where each token's decisions begin and end, their
        places in the tree, and those of their features' weights."""
        kind, last = self.words.classes(tokens)[tokens.word], len(self.weights) - 1
        features, node = contexts(tokens) & last, self.tree.node & last
        for a in range(0, len(kind), STEP_TOKENS):
            first = self.tree.start[kind[a:a + STEP_TOKENS]]
            many = self.tree.start[kind[a:a + STEP_TOKENS] + 1] - first
            ends = np.concatenate([[0], np.cumsum(many)])
            at = np.arange(ends[-1]) + np.repeat(first - ends[:-1], many)
            yield a, ends, at, np.repeat(features[:, a:a + STEP_TOKENS], many, axis=1) ^ node[at]

    def log_chances(self, tokens: Tokens) -> np.ndarray:
        """Natural logarithm of each token's class probability."""
        found = np.zeros(len(tokens.word))
        for a, ends, at, place in self.decisions(tokens):
            odds = self.tree.odds[at] + self.weights.take(place, mode="wrap").sum(axis=0)
            against = np.where(self.tree.right[at], -odds, odds)
            loss = np.maximum(against, 0) + np.log(1 + np.exp(-np.abs(against)))
            found[a:a + len(ends) - 1] = -np.diff(np.concatenate([[0], np.cumsum(loss, dtype=float)])[ends])
        return found


def train(texts: DataFrame, start: Model) -> np.ndarray:
    """Weights after every task has gone through its texts once.

    A step moves a weight by its gradient over all that the weight has seen of its curvature.
    Both sums share a complex number: the weight times what it has seen, and the latter.
    """
    size = len(start.weights) // BLOCKS

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, sums = start.tree, (start.weights * PRIOR + PRIOR * 1j).astype(np.complex64)
        for batch in batches:
            for _, part in slices(batch):
                for _, _, at, place in start.decisions(tokens_of(part)):
                    held = sums.take(place, mode="wrap")
                    weights = held.real / held.imag
                    chance = 1 / (1 + np.exp(-(tree.odds[at] + weights.sum(axis=0))))
                    curve = chance * (1 - chance)
                    held.real = weights * curve + (tree.right[at] - chance) / np.float32(FEATURES)
                    held.imag = curve
                    np.add.at(sums, place.ravel(), held.ravel())
        seen = sums.imag - np.float32(PRIOR)
        parts = [pa.array([x[b * size:(b + 1) * size].tobytes() for b in range(BLOCKS)], pa.binary()) for x in (sums.real / sums.imag * seen, seen)]
        if seen.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS)), *parts], ["block", "weights", "seen"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen, block = np.zeros(size), np.zeros(size), 0
        for batch in batches:
            block = batch.column("block")[0].as_py()
            for w, s in zip(batch.column("weights").to_pylist(), batch.column("seen").to_pylist()):
                weights += np.frombuffer(w, np.float32)
                seen += np.frombuffer(s, np.float32)
        mean = (weights / np.maximum(seen, 1e-9)).astype(np.float32).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([mean], pa.binary())], ["block", "weights"])

    found = (texts.select("text").mapInArrow(learn, "block long, weights binary, seen binary")
             .groupBy("block").applyInArrow(average, "block long, weights binary").collect())
    blocks = {r["block"]: np.frombuffer(r["weights"], np.float32) for r in found}
    return np.concatenate([blocks[b] for b in range(BLOCKS)]) if blocks else start.weights


def score_batches(texts: DataFrame, model: Model) -> DataFrame:
    """For each row (doc_id, training, text): token numbers, the sum of the logarithms of the
    words' counts and that of what the model multiplies them by, and the words whose
    counts the tasks don't hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = model.words
        for batch in batches:
            for part, own in slices(batch):
                n, t = len(own), tokens_of(own)
                at, found = find(words.known, t.hashes)
                count = np.where(found, words.counts[at] if len(words.known) else 0, 0)
                factor = np.bincount(t.row, model.log_chances(t) / np.log(10) - np.log10(words.size)[words.classes(t)][t.word], n)
                rare = ~found[t.word]
                ends = np.concatenate([[0], np.cumsum(np.bincount(t.row[rare], minlength=n))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("training"), pa.array(np.bincount(t.row, minlength=n)),
                     pa.array(np.bincount(t.row, found[t.word], n).astype(np.int64)), pa.array(np.bincount(t.row, np.log10(count + 1.0)[t.word], n)),
                     pa.array(factor), pa.ListArray.from_arrays(ends, pa.array(t.hashes[t.word[rare]]))],
                    ["doc_id", "training", "n_tokens", "n_known", "shares", "factor", "rare"])

    return texts.mapInArrow(run, "doc_id long, training boolean, n_tokens long, n_known long, shares double, factor double, rare array<long>")


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Rows with the highest ``n``, down to a power of two that leaves at most ``most``."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).toPandas()
    fits = sizes["power"][sizes["count"].cumsum() <= most]
    return counts.where(F.col("n") >= F.lit(2 ** int(fits.min()) if len(fits) else 1 << 62))


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """log10 probability of every row's whole text, learned from the rows where
    ``training`` holds.

    Texts are lower-cased (A-Z) and split at ASCII white space; each ends with an end
    token. ``base_score`` is that of smoothed word frequencies alone. A null or blank
    text is the end token only; repeated rows count, and are scored, one by one;
    without training texts every word is unknown. Other columns are ignored.
    Returns doc_id, training, n_tokens, n_known, train_tokens, base_score, score.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    texts = rows.where("training")
    vocabulary = keep_table(word_counts(texts), "word-counts")
    endings = vocabulary.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    tokens, distinct = (np.bincount(endings["ending"], endings[c], ENDINGS) for c in ("n", "words"))
    total, alone = int(tokens.sum() + distinct.sum()) + 1, round(CLASSES_PER_ROOT * distinct.sum() ** 0.5)
    words = group_words(most_frequent(vocabulary, KNOWN_WORDS).select("word", "ending", "n").toPandas(), tokens, distinct, alone)
    bits = max(int(len(words.size) * WEIGHTS_PER_CLASS).bit_length(), 12)
    model = Model(words, class_tree(words.size), np.zeros(1 << bits, dtype=np.float32))
    model.weights = train(texts, model)

    scored = keep_table(score_batches(rows, model).withColumn("row_id", F.monotonically_increasing_id()), "text-scores")
    rare = (scored.select("row_id", F.explode("rare").alias("word")).join(vocabulary.select("word", "n"), "word")
            .groupBy("row_id").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_shares")))
    shares = F.col("shares") + F.coalesce("more_shares", F.lit(0.0))
    return scored.join(rare, "row_id", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(tokens.sum())).cast("long").alias("train_tokens"),
        (shares - F.col("n_tokens") * float(np.log10(total))).alias("base_score"), (shares + F.col("factor")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned without the held-out fold."""
    found = score_texts(read_documents(spark, folder), fold(FOLDS) != HELD_OUT)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
