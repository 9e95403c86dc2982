"""Repetition measures against plain loops over each text."""

import re
from collections import Counter

from made_texts import prose, table
from ordercube.llm import repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(inside), failed)


def test_counts_equal_plain_loops(spark, odd_texts):
    texts = odd_texts + ["# a & b | <c> $5 50% *\n" * 30]
    got = {r["doc_id"]: r for r in repetition.quality_rules(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"],
                r["base_failed"]) == plain(text or ""), i


def test_verdict_keeps_prose_and_drops_repetition(spark):
    passage = prose(7, 40)
    texts = [prose(5, 400), "\n".join([passage, prose(6, 150), passage, passage]), "\n".join([passage] * 2 + [prose(8, 60)]),
             passage + "\n" + prose(9, 20000, 5000) + "\n" + passage]
    kept = [r["kept"] for r in repetition.quality_rules(table(spark, texts)).orderBy("doc_id").collect()]
    assert kept == [True, False, False, True]
    left = repetition.drop_poor_documents(table(spark, texts))
    assert left.columns == table(spark, texts).columns and {r["doc_id"] for r in left.collect()} == {0, 3}


def test_long_passage_repeated_once_is_dropped(spark):
    passage = prose(1, 150, 5000)
    texts = [" ".join([passage, prose(2, 700, 5000), passage]), " ".join([passage, prose(2, 850, 5000)])]
    assert [r["kept"] for r in repetition.quality_rules(table(spark, texts)).orderBy("doc_id").collect()] == [False, True]


def test_empty_table(spark):
    assert repetition.quality_rules(table(spark, ["x"]).limit(0)).count() == 0
