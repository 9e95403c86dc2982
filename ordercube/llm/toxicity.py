"""Toxicity of texts by class-conditional language models.

Two Kneser-Ney character models, one of toxic and one of ordinary texts, share
their lower orders, so an expression that one class has hardly seen backs off to
the same estimate in both. A text is measured by the difference of the two
log-likelihoods per character: over all of it, and at its most telling word. A
logistic regression on texts held back from the models turns both into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercube.llm.common import bounded_sample, fold, read_documents
from ordercube.llm.kneser_ney import CharacterModels, class_counts, train_models
from ordercube.llm.text_batches import slices, words_of

#: Labelled texts of each class that are read, a quarter of them for calibration.
LABELLED_TEXTS = 5000
CALIBRATION_PART = 4
#: Orders whose counts both classes share.
SHARED_ORDERS = 2
FOLDS, HELD_OUT = 5, 0


def contrast(models: CharacterModels, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Toxic minus ordinary log-likelihood per character of each text and of its most toxic word."""
    n = len(texts)
    words, rows = words_of(texts)
    whole, peak = np.zeros(n), np.zeros(n)
    if len(words):
        words = words.dictionary_encode()
        own, use = words.dictionary.to_pylist(), words.indices.to_numpy()
        scores = models.word_scores(own)
        gain, size = (scores[:, 1] - scores[:, 0]).astype(float), np.array([len(w) + 1 for w in own])
        whole = np.bincount(rows, gain[use], n) / np.maximum(np.bincount(rows, size[use], n), 1)
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        peak[rows[starts]] = np.maximum.reduceat((gain / size)[use], starts)
    return whole, peak


def contrasts(rows: DataFrame, models: CharacterModels, keep: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column(keep), *map(pa.array, contrast(models, texts))],
                                                 [keep, "whole", "peak"])

    kind = rows.schema[keep].dataType.simpleString()
    return rows.select(keep, "text").mapInArrow(run, f"{keep} {kind}, whole double, peak double")


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each row's whole text is toxic.

    ``labels`` has doc_id and toxic (0 or 1; null is no label; of several labels of
    a document the highest counts), and at most ``LABELLED_TEXTS`` of each class are
    used. Null and empty texts are scored like any other, with nothing in their
    favour. With too few labels to hold texts of both classes back, the same texts train
    and calibrate. If only one class is labelled every score is that class, and 0 without
    labels. Returns doc_id and score.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max(F.col("toxic").cast("int")).alias("label")))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return rows.select("doc_id", F.lit(float(max(sizes, default=0))).alias("score"))
    sample = bounded_sample(known, "label", LABELLED_TEXTS).withColumn(
        "calibrates", F.col("turn") % CALIBRATION_PART == 0)
    texts = rows.join(F.broadcast(sample), "doc_id")
    present = {(r["label"], r["calibrates"]) for r in texts.select("label", "calibrates").distinct().collect()}
    if len({label for label, _ in present}) < 2:
        return rows.select("doc_id", F.lit(float(max(present, default=(0,))[0])).alias("score"))
    learning, held_back = (texts.where("NOT calibrates"), texts.where("calibrates")) if len(present) == 4 else (texts, texts)
    models = train_models(class_counts(learning.select("label", "text")), 2, SHARED_ORDERS)
    measured = contrasts(held_back, models, "label").withColumn(
        "weight", F.when(F.col("label") == 1, sizes[1] / min(sizes[1], LABELLED_TEXTS))
        .otherwise(sizes[0] / min(sizes[0], LABELLED_TEXTS)))
    fitted = LogisticRegression(labelCol="label", weightCol="weight", regParam=1e-3, maxIter=50).fit(
        VectorAssembler(inputCols=["whole", "peak"], outputCol="features").transform(measured))
    whole, peak = map(float, fitted.coefficients)
    margin = F.col("whole") * whole + F.col("peak") * peak + float(fitted.intercept)
    return contrasts(rows, models, "doc_id").select("doc_id", (1 / (1 + F.exp(-margin))).alias("score"), "whole", "peak")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned without the held-out fold's labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = score_toxicity(read_documents(spark, folder), labels.where(fold(FOLDS) != HELD_OUT))
    return found.select("doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))
