"""Word counts and base scores against plain loops; the model against the base."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from made_texts import table
from ordercube.llm import maxent_lm
from pyspark.sql import functions as F
from test_char_models import SYLLABLES, text


def plain_tokens(t):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    return [w for w in lower.translate({c: " " for c in range(9, 14)}).split(" ") if w] + ["\n"]


def check(spark, texts, known_words, monkeypatch):
    monkeypatch.setattr(maxent_lm, "KNOWN_WORDS", known_words)
    rows = maxent_lm.score_texts(table(spark, texts), F.col("doc_id") % 3 != 0).collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in plain_tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        own = plain_tokens(texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own), abs_tol=1e-6)
    return rows


def test_scores(spark, odd_texts, monkeypatch):
    names = list(SYLLABLES)
    texts = odd_texts + [text(names[i % 2], i, 300) for i in range(120)]
    for known_words in (1 << 20, 100):  # rare words meet their counts in a join
        rows = check(spark, texts, known_words, monkeypatch)
        held_out = [r for r in rows if not r["training"] and r["doc_id"] >= len(odd_texts)]
        assert np.mean([r["score"] for r in held_out]) > np.mean([r["base_score"] for r in held_out])
        assert all(r["score"] < 0 for r in rows)


def test_words_follow_their_context(spark):
    # Made-up texts: "xa" and "ya" are equally frequent, so only the word before tells them apart.
    texts = ["left xa right ya " * 20] * 30 + ["left xa right ya", "left ya right xa"]
    score = {r["doc_id"]: r["score"] for r in maxent_lm.score_texts(table(spark, texts), F.col("doc_id") < 30).collect()}
    assert score[30] > score[31] + 1


def test_model_score_against_plain_decisions():
    """Chances of all classes add up to one in any context, and a text's score is their product."""
    draw = np.random.default_rng(1)
    size = draw.integers(1, 900, 50).astype(float)
    tree = maxent_lm.class_tree(size)
    ways = [{(int(n), bool(r)) for n, r in zip(tree.node[a:b], tree.right[a:b])} for a, b in zip(tree.start, tree.start[1:])]
    assert len({frozenset(w) for w in ways}) == 50
    odds = {int(n): o for n, o in zip(tree.node, tree.odds)}
    chance = lambda way, more: np.prod([1 / (1 + np.exp(-(odds[n] + more(n)) * (1 if r else -1))) for n, r in way])
    assert np.allclose([chance(w, lambda n: 0) for w in ways], size / size.sum())
    assert np.isclose(sum(chance(w, lambda n: n % 7 - 3) for w in ways), 1)

    known = pd.DataFrame({"word": [xxhash.xxh64_intdigest(w) for w in ("a", "b", "c", maxent_lm.END)], "n": [9, 5, 2, 3]})
    known["word"] = known["word"].to_numpy(np.uint64).view(np.int64)
    known["ending"] = maxent_lm.tokens_of(pa.array(["a b c"])).endings
    counts = np.bincount(known["ending"], known["n"], maxent_lm.ENDINGS)
    words = maxent_lm.group_words(known, counts, (counts > 0).astype(int), 3)
    model = maxent_lm.Model(words, maxent_lm.class_tree(words.size), draw.normal(size=4096))
    tokens = maxent_lm.tokens_of(pa.array(["b a c d", "", "a"]))
    kind, features = words.classes(tokens)[tokens.word], maxent_lm.contexts(tokens)
    want = np.zeros(len(kind))
    for i, c in enumerate(kind):
        for at in range(model.tree.start[c], model.tree.start[c + 1]):
            total = model.tree.odds[at]
            for f in features[:, i]:
                total += model.weights[(int(f) ^ int(model.tree.node[at])) % 4096]
            want[i] -= np.log1p(np.exp(-total if model.tree.right[at] else total))
    assert np.allclose(model.log_chances(tokens), want, atol=1e-5) and (want < 0).all()


def test_without_training_texts(spark):
    docs = table(spark, ["some words", None])
    assert [r["n_known"] for r in maxent_lm.score_texts(docs, F.lit(False)).collect()] == [0, 0]
    assert maxent_lm.score_texts(docs.limit(0), F.lit(True)).count() == 0
