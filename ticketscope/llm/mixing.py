"""Mix document sources to target sizes with a min-cost flow over membership patterns.

Documents may belong to several sources at once.  All documents with the same
set of sources form one *membership pattern*.  A small flow network routes the
patterns' words to the sources' targets; every further pass over a pattern costs
more than the one before, so text is repeated only where a target needs it.

The flow fixes how many words each (pattern, source) pair takes.  The documents
are then chosen by a seeded hash: a pattern's documents, in hash order, form a
line, and each source takes the next stretch of a walk along that line.  The two
ends of a stretch are (pass, hash) pairs, so whether a document is taken is
decided from its own hash and one small broadcast row: no document is shuffled,
and the largest source is never gathered in one task.

The number of patterns is a property of the mixture (combinations of sources),
not of the number of documents; only one row per pattern reaches the driver.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketscope.sources.storage import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"

PLAN = T.StructType([
    T.StructField("pattern", T.StringType()),
    T.StructField("stretches", T.ArrayType(T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("from_pass", T.IntegerType()),
        T.StructField("from_hash", T.LongType()),
        T.StructField("to_pass", T.IntegerType()),
        T.StructField("to_hash", T.LongType()),
    ]))),
])

LOWEST_HASH = -(2**63)


def count_words(text: Column) -> Column:
    """Number of white-space separated words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def pattern_key(members: Column) -> Column:
    """A string naming a set of sources; null is a source of its own."""
    return F.to_json(F.array_sort(F.array_distinct(members)))


def selection_hash(doc_id: Column, text: Column, seed: int) -> Column:
    """The document's place in its pattern's line; rows without an id are placed by their text."""
    return F.xxhash64(F.lit(seed), doc_id, F.when(doc_id.isNull(), text))


def share_targets(
    sizes: dict[str | None, int], weights: dict[str | None, float], share: float = 1.5, most: float = 2.0, words: int | None = None
) -> dict[str | None, float]:
    """Divide ``share`` times all words among the sources by weight.

    ``words`` is their number where sources overlap, otherwise the sum of the sizes.
    No target exceeds ``most`` times its source's size; what a full source cannot
    take is shared again among the others by weight.
    """
    targets = dict.fromkeys(sizes, 0.0)
    left, open_sources = share * (sum(sizes.values()) if words is None else words), {s for s in sizes if sizes[s] > 0 and weights[s] > 0}
    while open_sources and left > 0:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit >= most * sizes[s]}
        if not full:
            for s in open_sources:
                targets[s] = weights[s] * unit
            break
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
        open_sources -= full
    return targets


def route_words(
    patterns: dict[str, tuple[list[str | None], int]], targets: dict[str | None, float], passes: int = 2
) -> dict[str, list[tuple[str | None, int]]]:
    """Words each source takes from each pattern, by min-cost flow.

    ``patterns`` maps a pattern's key to (its sources, its words).  Pass k over a
    pattern offers its words once more at cost k.  Successive cheapest paths, with
    potentials, run within each group of sources that share patterns.
    """
    root: dict[str | None, str | None] = {}

    def find(s):
        while root.setdefault(s, s) != s:
            root[s] = root[root[s]]
            s = root[s]
        return s

    for members, _ in patterns.values():
        for other in members[1:]:
            root[find(other)] = find(members[0])
    groups = defaultdict(list)
    for key in sorted(patterns):
        groups[find(patterns[key][0][0])].append(key)
    routed: dict[str, list[tuple[str | None, int]]] = {}
    for keys in groups.values():
        flow = _cheapest_flow({k: patterns[k] for k in keys}, targets, passes)
        for key in keys:
            routed[key] = [(s, flow[key, s]) for s in patterns[key][0] if flow.get((key, s))]
    return routed


def _cheapest_flow(patterns, targets, passes):
    # Arcs as [head, capacity left, cost, position of the reverse arc].
    arcs: dict[object, list[list]] = defaultdict(list)

    def connect(a, b, capacity, cost):
        arcs[a].append([b, capacity, cost, len(arcs[b])])
        arcs[b].append([a, 0, -cost, len(arcs[a]) - 1])

    start, end = ("start",), ("end",)
    sources = {s for members, _ in patterns.values() for s in members}
    for key, (members, words) in patterns.items():
        for k in range(passes):
            connect(start, ("pattern", key), words, k)
        for s in members:
            connect(("pattern", key), ("source", s), words * passes, 0)
    for s in sorted(sources, key=lambda s: (s is None, s or "")):
        connect(("source", s), end, round(targets.get(s, 0)), 0)
    potential: dict[object, int] = defaultdict(int)
    while True:
        distance, came, queue, tick = {start: 0}, {}, [(0, 0, start)], 0
        while queue:
            d, _, node = heapq.heappop(queue)
            if d > distance[node]:
                continue
            for i, (to, capacity, cost, _) in enumerate(arcs[node]):
                length = d + cost + potential[node] - potential[to]
                if capacity > 0 and length < distance.get(to, float("inf")):
                    tick += 1
                    distance[to], came[to] = length, (node, i)
                    heapq.heappush(queue, (length, tick, to))
        if end not in distance:
            break
        for node in list(arcs):
            potential[node] += distance.get(node, distance[end])
        path, node = [], end
        while node != start:
            node, i = came[node]
            path.append(arcs[node][i])
        amount = min(arc[1] for arc in path)
        for arc in path:
            arc[1] -= amount
            arcs[arc[0]][arc[3]][1] += amount
    return {
        (key, s): arcs["source", s][back][1]
        for key in patterns
        for (kind, s), _, _, back in (a for a in arcs["pattern", key] if a[0][0] == "source")
    }


def plan_mix(
    spark: SparkSession,
    sized: DataFrame,
    targets: dict[str | None, float],
    patterns: dict[str, tuple[list[str | None], int]],
    passes: int = 2,
) -> DataFrame:
    """One row per pattern with the stretches its sources take.

    ``sized`` has pattern, hash and size per document.  A stretch ends between two
    documents, at the border nearest to the routed number of words.
    """
    stretches, borders = {}, []
    for key, takes in route_words(patterns, targets, passes).items():
        words, at = patterns[key][1], 0
        stretches[key] = []
        for source, amount in takes:
            stretches[key].append((source, at, at + amount))
            at += amount
            if at % words:
                borders.append((key, at % words))
    borders = spark.createDataFrame(borders, "pattern string, border long")
    # The border's hash: first among 4,096 slices of the line, then among the documents of that slice.
    piece = F.shiftright("hash", 52)
    slices = sized.groupBy("pattern", piece.alias("slice")).agg(F.sum("size").alias("words"))
    line = Window.partitionBy("pattern").orderBy("slice")
    crossed = (
        slices.withColumn("upto", F.sum("words").over(line))
        .join(F.broadcast(borders), "pattern")
        .where((F.col("border") <= F.col("upto")) & (F.col("border") > F.col("upto") - F.col("words")))
        .select("pattern", "slice", "border", (F.col("border") - F.col("upto") + F.col("words")).alias("rest"))
    )
    within = Window.partitionBy("pattern", "border").orderBy("hash").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (
        sized.withColumn("slice", piece)
        .join(F.broadcast(crossed), ["pattern", "slice"])
        .groupBy("pattern", "border", "slice", "rest", "hash").agg(F.sum("size").alias("size"))
        .withColumn("upto", F.sum("size").over(within))
        .groupBy("pattern", "border", "slice")
        .agg(F.min(F.when(F.col("upto") - F.col("size") / 2 > F.col("rest"), F.col("hash"))).alias("cut"))
        .collect()
    )
    # A slice taken whole ends where the next one begins.
    cut = {(r.pattern, r.border): r.cut if r.cut is not None else min((r.slice + 1) << 52, 2**63 - 1) for r in cuts}

    def place(key, at):
        words = patterns[key][1]
        return at // words, cut[key, at % words] if at % words else LOWEST_HASH

    rows = [
        (key, [(source, *place(key, a), *place(key, b)) for source, a, b in parts]) for key, parts in stretches.items()
    ]
    return spark.createDataFrame(rows, PLAN)


def take_counts(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``takes`` (how often each source takes the document) and ``copies`` to rows with pattern and hash."""
    def copies(s):
        return (
            s.to_pass - s.from_pass
            + (F.col("hash") < s.to_hash).cast("int")
            - (F.col("hash") < s.from_hash).cast("int")
        )

    takes = F.transform("stretches", lambda s: F.struct(s.source.alias("source"), copies(s).alias("copies")))
    return (
        placed.join(F.broadcast(plan), "pattern", "left")
        .withColumn("takes", F.filter(takes, lambda t: t.copies > 0))
        .withColumn("copies", F.coalesce(F.aggregate("takes", F.lit(0), lambda n, t: n + t.copies), F.lit(0)))
        .drop("stretches")
    )


def cycled_weights(sources: list[str | None], cycle: tuple[float, ...] = (3, 1, 2)) -> dict[str | None, float]:
    """Weights dealt in turn to the sources in code-point order, the null source last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def members(docs: DataFrame) -> Column:
    """The document's sources: column ``source`` has one or an array of them; without any, null is the only one."""
    if not isinstance(docs.schema["source"].dataType, T.ArrayType):
        return F.array("source")
    return F.when(F.size("source") > 0, F.array_sort(F.array_distinct("source"))).otherwise(F.array(F.lit(None).cast("string")))


def size_documents(docs: DataFrame, seed: int) -> DataFrame:
    """doc_id, sources, pattern, hash and size of every document, stored so the texts are read once."""
    checkpoint_root(docs.sparkSession)
    return docs.select(
        "doc_id",
        members(docs).alias("sources"),
        pattern_key(members(docs)).alias("pattern"),
        selection_hash(F.col("doc_id"), F.col("text"), seed).alias("hash"),
        count_words(F.col("text")).alias("size"),
    ).checkpoint()


def _plan_by_source(sized: DataFrame, share: float, most: float) -> tuple[DataFrame, list[tuple[str, int, float]]]:
    """The plan of a mix of all sources, and each pattern's size and target, summed over its sources."""
    spark = sized.sparkSession
    found = sized.groupBy("sources", "pattern").agg(F.sum("size").alias("size")).collect()
    sizes: dict[str | None, int] = defaultdict(int)
    for r in found:
        for source in r.sources:
            sizes[source] += r.size
    targets = share_targets(sizes, cycled_weights(list(sizes)), share, most, sum(r.size for r in found))
    plan = plan_mix(spark, sized, targets, {r.pattern: (r.sources, r.size) for r in found if r.size}, int(most))
    return plan, [(r.pattern, sum(sizes[s] for s in r.sources), float(sum(targets[s] for s in r.sources))) for r in found]


def mix_report(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How much of every document a mix of all sources takes.

    Returns doc_id, size, source_size, target (of the document's source, or summed over
    its sources), taken (words, repeats counted) and copies.  A null text has size 0; documents
    without a source form one source; repeated rows share their fate; an empty
    table gives no rows.  The same input and seed always give the same mix.
    """
    sized = size_documents(docs, seed)
    plan, facts = _plan_by_source(sized, share, most)
    facts = docs.sparkSession.createDataFrame(facts, "pattern string, source_size long, target double")
    return take_counts(sized, plan).join(F.broadcast(facts), "pattern").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def mix_documents(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """The mixed corpus itself: each document as many times as the mix takes it, with its own columns.

    Documents that the mix does not take are absent.
    """
    plan, _ = _plan_by_source(size_documents(docs, seed), share, most)
    placed = docs.select(
        F.struct("*").alias("row"),
        pattern_key(members(docs)).alias("pattern"),
        selection_hash(F.col("doc_id"), F.col("text"), seed).alias("hash"),
    )
    taken = take_counts(placed, plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
