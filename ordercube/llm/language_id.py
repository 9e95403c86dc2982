"""Language of a text by character language models.

One interpolated Kneser-Ney model per language is trained on a bounded sample of
labelled texts. A text gets the language whose model needs the fewest bits per
character. What each language's own texts need is measured on texts held back from
training; a text far above that is in none of the known languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercube.llm.common import bounded_sample, fold, read_documents
from ordercube.llm.kneser_ney import CharacterModels, class_counts, train_models
from ordercube.llm.text_batches import slices, words_of

#: Labelled texts of each language that a model is trained on, and calibrated on.
TRAIN_TEXTS = 2000
CALIBRATION_TEXTS = 500
FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"
#: Characters over which the confidence weighs the languages' likelihoods.
CONFIDENCE_CHARS = 10

SCORED = "lang_pred string, score double, cross_entropy double"


def label_texts(models: CharacterModels, languages: list[str], texts: pa.Array) -> list[np.ndarray]:
    """Language, confidence and cross-entropy (nats per character) of each text."""
    n = len(texts)
    words, rows = words_of(texts)
    words = words.dictionary_encode()
    own = words.dictionary.to_pylist()
    use = words.indices.to_numpy()
    scores = models.word_scores(own) if own else np.zeros((0, len(languages)))
    size = np.array([len(w) + 1 for w in own])
    chars = np.maximum(np.bincount(rows, size[use] if own else None, n), 1)
    entropy = -np.stack([np.bincount(rows, s[use], n) for s in scores.T], axis=1) / chars[:, None]
    best = entropy.argmin(axis=1)
    lowest = entropy[np.arange(n), best]
    confidence = 1 / np.exp(CONFIDENCE_CHARS * (lowest[:, None] - entropy)).sum(axis=1)
    letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
    return [np.where(letters, np.array(languages, dtype=object)[best], UNKNOWN), np.where(letters, confidence, 0.0), lowest]


def _labelled(documents: DataFrame, models: CharacterModels, languages: list[str], *keep: str) -> DataFrame:
    """The ``keep`` columns with the models' answer for every row."""
    schema = ", ".join([f"{c} {documents.schema[c].dataType.simpleString()}" for c in keep] + [SCORED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                found = label_texts(models, languages, texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep] + [pa.array(found[0], pa.string()), *map(pa.array, found[1:])],
                    [*keep, "lang_pred", "score", "cross_entropy"])

    return documents.select(*keep, "text").mapInArrow(run, schema)


def identify_language(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predicted language of every row of ``documents``, from its whole text.

    ``labelled`` has doc_id, text and lang; rows without a language or text are
    left out, and at most ``TRAIN_TEXTS`` + ``CALIBRATION_TEXTS`` of each language
    are read. A null text, or one without a letter, is ``und`` with score 0, as is
    every text when nothing is labelled. Ties go to the language that comes first
    by name. ``rejected`` marks texts that fit no known language; they still carry
    the nearest one. Returns doc_id, lang_pred, score, cross_entropy and rejected.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sample = bounded_sample(known.select("doc_id", "lang"), "lang", TRAIN_TEXTS + CALIBRATION_TEXTS)
    parts = TRAIN_TEXTS // CALIBRATION_TEXTS + 1
    texts = (known.select("doc_id", "text").join(F.broadcast(sample.dropDuplicates(["doc_id"])), "doc_id")
             .withColumn("calibrates", F.col("turn") % parts == 0))
    languages = [r["lang"] for r in sample.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("cross_entropy"), F.lit(False).alias("rejected"))
    label = (F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1).cast("int").alias("label")
    models = train_models(class_counts(texts.where("NOT calibrates").select(label, "text")), len(languages))
    usual = (_labelled(texts.where("calibrates"), models, languages, "lang").where("lang = lang_pred")
             .groupBy("lang").agg((F.avg("cross_entropy") + 6 * F.coalesce(F.stddev("cross_entropy"), F.lit(1.0))).alias("most")))
    most = {r["lang"]: r["most"] for r in usual.collect()}
    limit = F.lit(float("inf"))
    for language, entropy in most.items():
        limit = F.when(F.col("lang_pred") == language, entropy).otherwise(limit)
    return _labelled(rows, models, languages, "doc_id").withColumn(
        "rejected", (F.col("lang_pred") != UNKNOWN) & (F.col("cross_entropy") > limit))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned without the held-out fold."""
    documents = read_documents(spark, folder)
    found = identify_language(documents, documents.where(fold(FOLDS) != HELD_OUT))
    return found.select("doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")
