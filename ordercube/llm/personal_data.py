"""Personal data in texts, by weak supervision.

Four strict patterns give spans that always count. Wider patterns give further
candidates, and several labelers vote on every span: its shape, a gazetteer of
issued ranges, cue words before it, and the characters around it. Expectation
maximisation estimates how far each labeler can be trusted, with the strict spans as
known positives and matches that fail a checksum as known negatives, and a logistic regression trained on the resulting
probabilities decides on the candidates. Texts are read once, by built-in functions
only; the models see counts of vote patterns, never texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercube.llm.common import keep_table, read_documents, text_of

LOCAL = r"[A-Za-z0-9._%+-]"
PART = r"[A-Za-z0-9-]++"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


@dataclass(frozen=True)
class Pattern:
    """``needs``: a short string or class without which a text has no match.

    The patterns never give back what they took (possessive quantifiers) and start
    only where a run of their characters starts, so a text of any length is read in
    linear time and without recursion; the matches are those of the plain forms.
    """

    kind: str
    regex: str
    needs: str
    strict: bool = True


PATTERNS = [
    # name@host.tld; after a match, the next one may start right where it ended.
    Pattern("email", rf"(?:(?<!{LOCAL})|\G){LOCAL}++@{PART}(?:\.{PART})++", "@"),
    Pattern("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    Pattern("card", r"[0-9](?:[\x20-]?+[0-9])++", r"[0-9][0-9\x20-]{10}"),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    Pattern("email", rf"(?<!{LOCAL}){LOCAL}++\x20?[(\[]at[)\]]\x20?{PART}(?:\.{PART})++", r"[(\[]at[)\]]", False),
    Pattern("card", r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![0-9])", r"[0-9]{4}[\x20-]?[0-9]{4}", False),
    Pattern("phone", r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
            r"[0-9]{3}[\x20.-][0-9]{4}", False),
    Pattern("id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-[0-9]", False),
    Pattern("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
            r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}", False),
]
KINDS = ["email", "ip", "card", "phone", "id", "iban"]
STRICT = KINDS[:4]
VOTES = ["shape", "gazetteer", "cue", "edge"]

#: Shape in which each kind is usually written.
SHAPES = {
    "email": r"^[A-Za-z0-9].*\.[A-Za-z]{2,}$",
    "ip": rf"^{OCTET}(?:\.{OCTET}){{3}}$",
    "card": r"^(?:[0-9]{12,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})$",
    "phone": r"^(?:\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{2,4}\)?(?:[\x20.-]?[0-9]{2,4}){2,4}$",
    "id": r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    "iban": r"^[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?$",
}
#: Ranges that are issued: public top-level domains, card issuers, area numbers, IBAN countries.
GAZETTEER = {
    "email": r"\.(?:com|org|net|edu|gov|io|info|biz|eu|uk|us|de|fr|es|it|nl|ch|at|be|ca|au|in|br|mx|jp|cn)$",
    "ip": r"^0*(?:[1-9]|[1-9][0-9]|1[01][0-9]|12[0-68-9]|1[3-9][0-9]|2[01][0-9]|22[0-3])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6[05])",
    "phone": r"^(?:\+[1-9]|\(?[2-9])",
    "id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
    "iban": r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
}
#: Words that announce each kind, in the four languages of the corpus.
CUES = {
    "email": r"mail|contact|write|schreib|écri|correo",
    "ip": r"\bip\b|address|server|host|adresse",
    "card": r"card|visa|credit|karte|carte|tarjeta",
    "phone": r"phone|\btel|call|mobile|fax|anruf|handy|appel|móvil|llam",
    "id": r"ssn|social|passport|ausweis|identi",
    "iban": r"iban|account|bank|konto|compte|cuenta",
}
CONTEXT = 32
RUN = 1000


def running_totals(values: Column) -> Column:
    """Sum of an array up to each element. Works in runs of ``RUN`` elements, as an
    array that grows one by one is copied each time."""
    def add_run(state: Column, run: Column) -> Column:
        own = F.aggregate(F.slice(values, run * RUN + 1, F.lit(RUN)),
                          F.struct(state["total"].alias("total"), F.array().cast("array<long>").alias("sums")),
                          lambda s, v: F.struct((s["total"] + v).alias("total"),
                                                F.array_append(s["sums"], s["total"] + v).alias("sums")))
        return F.transform(F.array(own), lambda s: F.struct(
            s["total"].alias("total"), F.array_append(state["runs"], s["sums"]).alias("runs")))[0]

    start = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<array<long>>").alias("runs"))
    runs = F.sequence(F.lit(0), F.floor(F.size(values) / RUN).cast("int"))
    return F.aggregate(runs, start, add_run, lambda s: F.flatten(s["runs"]))


def is_valid(kind: Column, match: Column) -> Column:
    """The checks that a strict match must pass: octets of 255 at most, 12 to 19
    digits with a Luhn sum, 9 to 15 digits."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    count = F.length(digits)
    return (F.when(kind == "ip", match.rlike(SHAPES["ip"]))
            .when(kind == "card", F.when(count.between(12, 19), F.call_function("luhn_check", digits)).otherwise(False))
            .when(kind == "phone", count.between(9, 15)).otherwise(True))


def _spans(pattern: Pattern, found: Column, gaps: Column) -> Column:
    """Structs of kind, start, end, votes and what is known (1: strict and valid, 0: not
    valid) for one pattern's matches. ``gaps`` is the text between the matches; lengths
    add up to positions."""
    lengths = F.transform(found, F.length)
    steps = F.zip_with(F.transform(F.slice(gaps, 1, F.size(found)), F.length),
                       F.concat(F.array(F.lit(0)), F.slice(lengths, 1, F.greatest(F.size(found) - 1, F.lit(0)))),
                       lambda gap, before: (gap + before).cast("long"))
    around = F.transform(found, lambda m, i: F.struct(
        m.alias("match"), F.get(gaps, i).alias("before"), F.get(gaps, i + 1).alias("after")))
    kind = F.lit(pattern.kind)

    def span(start: Column, x: Column) -> Column:
        m, vote = x["match"], lambda yes: F.when(yes, 1).otherwise(-1)
        cue = F.right(x["before"], F.lit(CONTEXT)).rlike(f"(?i){CUES[pattern.kind]}")
        free = ~(x["before"].rlike(r"[\p{L}0-9]\z") | x["after"].rlike(r"\A[\p{L}0-9]"))
        valid = is_valid(kind, m)
        return F.struct(
            kind.alias("kind"), start.alias("start"), (start + F.length(m)).alias("end"),
            F.when(~valid, 0).when(F.lit(pattern.strict), 1).alias("known"),
            F.struct(vote(m.rlike(SHAPES[pattern.kind])).alias("shape"),
                     vote(m.rlike(GAZETTEER[pattern.kind]) & valid).alias("gazetteer"),
                     F.when(cue, 1).otherwise(0).alias("cue"), vote(free).alias("edge")).alias("votes"))

    return F.zip_with(running_totals(steps), around, span)


def candidate_spans(documents: DataFrame) -> DataFrame:
    """doc_id with ``base`` (strict spans), ``more`` (candidates that overlap none) and
    ``failed`` (matches that are not valid)."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    none = F.array().cast("array<string>")
    found = rows.select("doc_id", "text", *(
        F.when(F.contains("text", F.lit(p.needs)) if p.needs == "@" else F.col("text").rlike(p.needs),
               F.regexp_extract_all("text", F.lit(p.regex), F.lit(0))).otherwise(none).alias(f"found{i}")
        for i, p in enumerate(PATTERNS)))
    gaps = found.select("doc_id", *(f"found{i}" for i in range(len(PATTERNS))), *(
        F.when(F.size(f"found{i}") > 0, F.split("text", p.regex, -1)).otherwise(none).alias(f"gaps{i}")
        for i, p in enumerate(PATTERNS)))
    spans = gaps.select("doc_id", *(
        F.when(F.size(f"found{i}") > 0, _spans(p, F.col(f"found{i}"), F.col(f"gaps{i}"))).alias(f"spans{i}")
        for i, p in enumerate(PATTERNS)))

    every = F.flatten(F.array_compact(F.array(*(f"spans{i}" for i in range(len(PATTERNS))))))
    return (spans.select("doc_id", every.alias("every"))
            .select("doc_id", F.filter("every", lambda s: s["known"] == 1).alias("base"),
                    F.filter("every", lambda s: s["known"] == 0).alias("failed"),
                    F.filter("every", lambda s: s["known"].isNull()).alias("wide"))
            .select("doc_id", "base", "failed", F.filter("wide", lambda w: ~F.exists("base", lambda b: (
                b["start"] < w["end"]) & (w["start"] < b["end"]))).alias("more")))


def estimate_reliabilities(patterns: list[dict], rounds: int = 50) -> list[float]:
    """Probability that a span with each vote pattern is personal data.

    Expectation maximisation over two classes with independent labelers. A
    pattern is a dict of the votes, ``known`` (1, 0 or None) and ``n``.
    """
    belief = [min(max(0.5 + sum(p[v] for v in VOTES) / (2 * len(VOTES)), 0.05), 0.95)
              if p["known"] is None else float(p["known"]) for p in patterns]
    for _ in range(rounds):
        yes = sum(p["n"] * b for p, b in zip(patterns, belief)) + 1
        no = sum(p["n"] * (1 - b) for p, b in zip(patterns, belief)) + 1
        rate = {}
        for v in VOTES:
            for value in (-1, 0, 1):
                own = [(p["n"], b) for p, b in zip(patterns, belief) if p[v] == value]
                rate[v, value] = ((sum(n * b for n, b in own) + 1) / (yes + 3), (sum(n * (1 - b) for n, b in own) + 1) / (no + 3))
        for i, p in enumerate(patterns):
            if p["known"] is None:
                odds = math.log(yes / no) + sum(math.log(a / b) for a, b in (rate[v, p[v]] for v in VOTES))
                belief[i] = 1 / (1 + math.exp(-max(min(odds, 30), -30)))
    return belief


def train_span_classifier(spans: DataFrame):
    """A test for a candidate span, as a function of its struct.

    Counts of vote patterns (a few hundred at most) come to the driver for the
    estimation; the classifier is fitted to them by MLlib.
    """
    counts = (spans.select(F.explode(F.concat("base", "failed", "more")).alias("s"))
              .groupBy("s.kind", "s.known", *(f"s.votes.{v}" for v in VOTES)).agg(F.count("*").alias("n")))
    patterns = sorted((r.asDict() for r in counts.collect()), key=lambda p: [str(x) for x in p.values()])
    if all(p["known"] is not None for p in patterns):
        return lambda s: F.lit(False)
    belief = estimate_reliabilities(patterns)
    inputs = VOTES + [f"is_{k}" for k in KINDS]
    rows = [tuple(float(p[v]) for v in VOTES) + tuple(float(p["kind"] == k) for k in KINDS) + (label, p["n"] * weight)
            for p, b in zip(patterns, belief) for label, weight in ((1.0, b), (0.0, 1 - b)) if weight > 0]
    table = spans.sparkSession.createDataFrame(rows, [*inputs, "label", "weight"]).coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(
        VectorAssembler(inputCols=inputs, outputCol="features").transform(table))
    weight = dict(zip(inputs, map(float, model.coefficients)))

    def accepts(s: Column) -> Column:
        margin = F.lit(float(model.intercept))
        for v in VOTES:
            margin += s["votes"][v] * weight[v]
        for k in KINDS:
            margin += F.when(s["kind"] == k, weight[f"is_{k}"]).otherwise(0.0)
        return margin > 0

    return accepts


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every row's whole text.

    ``base`` holds the strict spans and ``spans`` those and the accepted
    candidates, as structs of kind, start and end in characters (end exclusive),
    ordered by start, then kind. A null text is empty and has no spans; repeated
    rows get equal answers; an empty table gives none; other columns are ignored.
    """
    found = keep_table(candidate_spans(documents), "personal-spans")
    accepts = train_span_classifier(found)
    place = F.array(*map(F.lit, KINDS))

    def ordered(spans: Column) -> Column:
        keyed = F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(place, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
        return F.transform(F.array_sort(keyed), lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return found.select("doc_id", ordered(F.col("base")).alias("base"),
                        ordered(F.concat("base", F.filter("more", accepts))).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets. Of overlapping
    spans, the first counts."""
    start = F.struct(F.lit(0).alias("done"), F.array().cast("array<string>").alias("parts"))

    def replace(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["done"] + 1, (s["start"] - state["done"]).cast("int"))
        return F.when(s["start"] >= state["done"], F.struct(
            s["end"].cast("int").alias("done"),
            F.array_append(state["parts"], F.concat(gap, F.lit("["), s["kind"], F.lit("]"))).alias("parts"))).otherwise(state)

    return F.aggregate(spans, start, replace, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["done"] + 1, F.length(text))))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per kind, a digest of the strict spans, and all spans as text."""
    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(read_documents(spark, folder)).select(
        "doc_id", *map(count, STRICT),
        F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
