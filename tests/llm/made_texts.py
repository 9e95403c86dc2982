"""Small document tables with odd rows. All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, size int, members string"


def table(spark, texts, first_id=0):
    """Documents with the given texts, and extra columns whose names the operators use themselves."""
    rows = [(first_id + i, t, ("en", "de", None)[i % 3], (f"s{i % 4}", None)[i % 5 == 4], len(t or ""), "x", i, "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))
