"""Language identification and toxicity by held-out accuracy on made-up texts."""

import random

import numpy as np
from made_texts import table
from ordercube.llm import kneser_ney, language_id, toxicity
from pyspark.sql import functions as F

SYLLABLES = {"aa": "ka to mi re su no".split(), "bb": "krz esch ung pf ber tz".split(), "cc": "eau oux lle qui ège ment".split()}


def text(language, seed, words=60, extra=()):
    draw = random.Random(seed)
    own = ["".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4))) for _ in range(words)]
    for w in extra:
        own.insert(draw.randrange(len(own)), w)
    return " ".join(own)


def test_probabilities_sum_to_one():
    keys, _ = kneser_ney.word_ngrams(["banana", "bandana", "an"] * 3)
    ngrams, counts = np.unique(keys, return_counts=True)
    models = kneser_ney.CharacterModels(ngrams, np.stack([counts, counts[::-1]], axis=1))
    for context in (keys[0], keys[4], 12345678):
        every = (context >> 12 << 12) | np.arange(1 << 12)
        assert np.allclose(np.exp(models.log_probability(every, kneser_ney.ORDER)).sum(axis=0), 1, atol=1e-3)


def test_language_of_held_out_texts(spark, odd_texts):
    names = list(SYLLABLES)
    rows = [(i, text(names[i % 3], i), names[i % 3]) for i in range(240)]
    rows += [(1000, "12345 !!!", None), (1001, None, None), (1002, "你好 " * 50, None), (1003, "", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language_id.identify_language(docs, docs.where("doc_id < 120")).collect()}
    assert len(got) == len(rows)
    assert np.mean([got[i]["lang_pred"] == names[i % 3] for i in range(120, 240)]) > 0.98
    assert [got[i]["lang_pred"] for i in (1000, 1001, 1003)] == ["und"] * 3 and got[1002]["rejected"]
    assert not any(got[i]["rejected"] for i in range(120, 240))
    odd = language_id.identify_language(table(spark, odd_texts), docs)
    assert odd.count() == len(odd_texts) and odd.where("score < 0 OR score > 1 OR score IS NULL").isEmpty()
    assert language_id.identify_language(docs, docs.limit(0)).select("lang_pred").distinct().collect()[0][0] == "und"


def test_toxicity_of_held_out_texts(spark, odd_texts):
    """The slurs are made up for the test; half of them only share a stem with the labelled ones."""
    slurs = ["zwodwit", "zwodhead", "zwodder", "zwodling", "zwodface"]
    rows = [(i, text(list(SYLLABLES)[i % 3], i, 200, [slurs[i // 6 % 5]] * 3 if i % 6 == 0 else ())) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 6 == 0).cast("int").alias("toxic")).where("doc_id < 400")
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 6 == 0) for i in range(400, 600)]) > 0.98
    odd = toxicity.score_toxicity(table(spark, odd_texts), labels.where("toxic = 0"))
    assert {r["score"] for r in odd.collect()} == {0.0}


def test_few_or_blank_labelled_texts(spark):
    """Two labels of each class, labels of documents that don't exist, and labelled texts without words."""
    docs = table(spark, [text("aa", i, 40, ["zwodwit"] * (i % 2)) for i in range(8)] + [" ", "", None, "\n"])
    labels = spark.createDataFrame([(0, 0), (1, 1), (2, 0), (3, 1)], "doc_id long, toxic int")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(score) == 12 and all(0 <= s <= 1 for s in score.values()) and score[5] > score[4]
    for ids, want in (("doc_id + 100", 0), ("if(toxic = 1, doc_id, doc_id + 100)", 1)):
        missing = labels.selectExpr(f"{ids} AS doc_id", "toxic")
        assert {r["score"] for r in toxicity.score_toxicity(docs, missing).collect()} == {want}
    blank = labels.selectExpr("doc_id + 8 AS doc_id", "toxic")
    assert toxicity.score_toxicity(docs, blank).where("score BETWEEN 0 AND 1").count() == 12
    found = language_id.identify_language(docs, docs.where("doc_id >= 8").withColumn("lang", F.lit("aa"))).collect()
    assert {r["lang_pred"] for r in found if r["doc_id"] < 8} == {"aa"} and len(found) == 12
