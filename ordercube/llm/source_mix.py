"""Mixing overlapping sources to target word counts.

Documents are added up by membership pattern (the set of sources that hold
them). A min-cost flow sends each pattern's words to the quotas of its sources;
taking a pattern a second time costs more than a first time, so repetition comes
last and is spread evenly. Within a pattern, documents are chosen in the order of
a seeded hash. Only one row per pattern reaches the driver.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordercube.llm.common import keep_table, read_documents, word_count

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
#: Hash ranges that a pattern's documents are ranked in, each on its own.
RANGES = 4096


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS, share: float = SHARE,
                   most_copies: int = MOST_COPIES) -> dict[str | None, float]:
    """Words wanted from each source.

    ``share`` of all words is split by weight, the weights repeating over the
    sources in code-point order with null last. No source gives more than
    ``most_copies`` times its size; what it can't give is split among the rest.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in order if s in open_ and unit * weight[s] > most_copies * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        for s in full:
            targets[s] = float(most_copies * sizes[s])
            left -= targets[s]
            open_.remove(s)
    return targets
    return targets


def route_words(patterns: dict[tuple, int], targets: dict[str | None, float],
                most_copies: int = MOST_COPIES) -> dict[tuple, int]:
    """Words to take from each pattern, by successive cheapest paths.

    Arcs: corpus → pattern, one per repetition, each as wide as the pattern and
    dearer than the one before; pattern → each of its sources; source → mix, as
    wide as the source's target.
    """
    arcs: list[list] = []  # [to, capacity, cost]; arc i ^ 1 runs back
    out = defaultdict(list)

    def arc(a, b, capacity: int, cost: int) -> None:
        for x, y, c, k in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[x].append(len(arcs))
            arcs.append([y, c, k])

    for members, size in patterns.items():
        for copy in range(most_copies):
            arc("corpus", ("pattern", members), size, copy)
        for s in members:
            arc(("pattern", members), ("source", s), most_copies * size, 0)
    for s, words in targets.items():
        arc(("source", s), "mix", round(words), 0)
    while True:
        cost, via, queue = {"corpus": 0}, {}, deque(["corpus"])
        while queue:
            a = queue.popleft()
            for i in out[a]:
                b, capacity, k = arcs[i]
                if capacity > 0 and cost[a] + k < cost.get(b, float("inf")):
                    cost[b], via[b] = cost[a] + k, i
                    queue.append(b)
        if "mix" not in via:
            break
        path, node = [], "mix"
        while node != "corpus":
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        words = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= words
            arcs[i ^ 1][1] += words
    return {m: sum(arcs[i ^ 1][1] for i in out["corpus"] if arcs[i][0] == ("pattern", m)) for m in patterns}


def mix_sources(documents: DataFrame, sources: str = "source", weights=WEIGHTS, share: float = SHARE,
                most_copies: int = MOST_COPIES, seed: int = 42) -> DataFrame:
    """How many words the mix takes from each document.

    ``sources`` is a column with the document's source, or with an array of all
    sources that hold it. Every document of a pattern is taken as often as its
    flow covers the pattern whole; for the rest, documents follow in seeded hash
    order, and the last one gives only the words still missing. A null source is
    a source of its own; a null or blank text has size 0 and gives nothing; rows
    that repeat a doc_id are taken on their own account. An empty table gives an
    empty result. Returns doc_id, members, size, source_size and target (summed over
    the sources that hold the document), taken, and copies (``taken`` as whole
    documents).
    """
    spark = documents.sparkSession
    column = F.col(sources)
    members = (F.array_sort(F.array_distinct(column)) if documents.schema[sources].dataType.typeName() == "array"
               else F.array(column.cast("string")))
    sized = keep_table(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), members.alias("members"), word_count().alias("size")), "mix-sizes")
    patterns = {tuple(r["members"]): r["size"]
                for r in sized.groupBy("members").agg(F.sum("size").alias("size")).collect()}
    by_source: dict = defaultdict(int)
    for own, size in patterns.items():
        for s in own:
            by_source[s] += size
    targets = source_targets(by_source, weights, share, most_copies)
    flow = route_words(patterns, targets, most_copies)
    plan = spark.createDataFrame(
        [(list(m), flow[m] // max(size, 1), flow[m] % max(size, 1), sum(by_source[s] for s in m),
          float(sum(targets[s] for s in m))) for m, size in patterns.items()],
        "members array<string>, rounds long, rest long, source_size long, target double")

    ranged = sized.withColumn("turn", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "range", F.pmod("turn", F.lit(RANGES)))
    before = Window.partitionBy("members").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("members", "range").agg(F.sum("size").alias("words"))
              .select("members", "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
              .join(plan, "members"))
    inside = (Window.partitionBy("members", "range").orderBy("turn", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    taken = F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - ahead))
    return (ranged.join(starts, ["members", "range"])
            .select("doc_id", "members", "size", "source_size", "target", taken.cast("long").alias("taken"))
            .withColumn("copies", F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0)).cast("int")))


def take_mix(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, columns
    unchanged. A document of which the mix wants a part comes whole if that part
    is at least half."""
    copies = (mix_sources(documents, **options).groupBy(F.col("doc_id").alias("taken_id"))
              .agg(F.max("copies").alias("copies")).where("copies > 0"))
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("document"))
    return (rows.join(copies, F.col("id").eqNullSafe(F.col("taken_id")))
            .select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document, beside its source's size and target."""
    return (mix_sources(read_documents(spark, folder))
            .select("doc_id", "size", "source_size", "target", "taken", "copies"))
