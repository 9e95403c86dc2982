"""Strict spans against plain regular expressions. All personal data here is made up for the tests."""

import hashlib
import re

from made_texts import prose, table
from pyspark.sql import functions as F
from ordercube.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "mail a.b+c@x-y.example.com, or a@b.c%x@d.e.f. not@host", "@a.b x@@y.z q@r.s@t.u 1.2.3.4@h.io",
    "ips 1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 0001.002.3.255 1..2.3.4", "cards 4539 1488 0343 6467 and 4539148803436467, 4539-1488-0343-6468 12",
    "4539148803436467 77 glued 5555555555554444-1", "phones +1 (988) 555-2485 +44 20 7946 0958. +123 +1----2 +49(0)30.1234567-89",
    "\U0001f600 ü x@y.zz 9.9.9.9 \U0001f600 +12025550123", "5" * 30000 + ".1.2.3", "a@b" + ".c" * 20000, "7.7.7.7 " * 2500,
    "x" * 50000 + "@y.z", "call (212) 555-0187 or ssn 219-09-9999; iban DE89 3704 0044 0532 0130 00", "write joe(at)example.org now",
]


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def strict_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and any(int(x) > 255 for x in m[0].split(".")) or kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 9 <= len(digits) <= 15):
                continue
            out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [x[2] for x in sorted(out)]


def test_strict_spans_equal_plain_expressions(spark, odd_texts, monkeypatch):
    texts = TEXTS + odd_texts
    monkeypatch.setattr(pd, "read_documents", lambda spark, folder: table(spark, texts))
    got = {r["doc_id"]: r for r in pd.personal_data(spark, "").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        expected = strict_spans(text or "") if i != 7 else []
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest(), (i, expected[:5], got[i]["spans"][:200])
        assert [got[i][f"n_{k}"] for k in PLAIN] == [sum(x.startswith(k) for x in expected) for k in PLAIN]
        assert set(expected) <= set(got[i]["spans"].split(",")) | {""}


def test_candidates_are_added_and_clean_text_is_left_alone(spark):
    texts = TEXTS[:7] + TEXTS[11:] + [prose(i, 200) for i in range(20)] + ["chapter 12-34 of 5678 pages, 100-200-3000"]
    found = pd.find_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    kinds = [{s["kind"] for s in r["spans"]} for r in found]
    assert kinds[7] >= {"phone", "id"} and kinds[8] == {"email"} and not any(kinds[9:29])


def test_masking(spark):
    spans = "array(struct('ip' kind, 2L start, 9L end), struct('card' kind, 4L start, 9L end), struct('ip' kind, 10L start, 17L end))"
    row = spark.createDataFrame([("a 1.2.3.4 9.9.9.9",)], "t string").select(pd.masked(F.col("t"), F.expr(spans)).alias("m")).first()
    assert row["m"] == "a [ip] [ip]"


def test_empty_table(spark):
    assert pd.find_personal_data(table(spark, ["x"]).limit(0)).count() == 0
