"""Mixing overlapping sources to target weights, with repeated documents where a source is short.

Documents are grouped by the set of sources they belong to. A min-cost flow routes the words of
each set to the quotas of its sources; every further copy of a document costs more than the last,
so nothing is repeated while fresh text is left. The flow says how many words each set supplies,
and documents in a seeded random order supply them. A null text has no words; a null source is a
source like any other.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumcart.session import checkpoint_root

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
#: The flow is solved on Spark's driver; more distinct sets of sources than this raise an error.
MAX_SETS = 100_000
#: The random order of a set is cut into slots; only the slot where its supply ends is filled document by document.
SLOT_ROWS = 256
MAX_SLOTS = 1 << 16


def targets(sizes: Sequence[int], weights: Sequence[float], max_copies: int = MAX_COPIES) -> list[float]:
    """Shares the sum of ``sizes`` by weight, none above ``max_copies`` times its size; the excess is shared again."""
    out = [0.0] * len(sizes)
    left, total = set(range(len(sizes))), float(sum(sizes))
    while left:
        weight = sum(weights[i] for i in left)
        over = [i for i in left if total * weights[i] / weight > max_copies * sizes[i]]
        for i in over or left:
            out[i] = float(max_copies * sizes[i]) if over else total * weights[i] / weight
        if not over:
            break
        total -= sum(out[i] for i in over)
        left -= set(over)
    return out


def route(supply: dict[str, int], members: dict[str, list], quotas: dict, max_copies: int = MAX_COPIES) -> dict[str, int]:
    """Words that each set of sources supplies in a min-cost flow to the quotas.

    The cost of a set's words rises with every copy, and a flow that grows along shortest paths
    never takes supply back. So the flow of least cost is found copy by copy: all paths that
    begin with a first copy, then those with a second, and so on.
    """
    number = {s: i for i, s in enumerate(quotas)}
    members = {p: [number[s] for s in own if s in number] for p, own in members.items()}
    quotas = {number[s]: quota for s, quota in quotas.items()}
    sent = {(p, s): 0 for p in supply for s in members[p] if quotas.get(s, 0) > 0}
    of_source: dict = {}
    for p, s in sent:
        of_source.setdefault(s, []).append(p)
    open_quota, given = dict(quotas), dict.fromkeys(supply, 0)
    for copy in range(1, max_copies + 1):
        for first in supply:
            while given[first] < copy * supply[first]:
                # Breadth first over sets; a set may hand a source's quota over from another set.
                came: dict = {first: None}
                queue, end = deque([first]), None
                while queue and end is None:
                    p = queue.popleft()
                    for s in members[p]:
                        if (p, s) not in sent or ("source", s) in came:
                            continue
                        came["source", s] = p
                        if open_quota[s] > 0:
                            end = s
                            break
                        for other in of_source[s]:
                            if other not in came and sent[other, s] > 0:
                                came[other] = s
                                queue.append(other)
                if end is None:
                    break
                path, s = [], end
                while s is not None:
                    path.append((came["source", s], s))
                    s = came[came["source", s]]
                amount = min([copy * supply[first] - given[first], open_quota[end],
                              *(sent[p, came[p]] for p, _ in path if came[p] is not None)])
                for p, s in path:
                    sent[p, s] += amount
                    if came[p] is not None:
                        sent[p, came[p]] -= amount
                open_quota[end] -= amount
                given[first] += amount
    return given


def fill(sizes: Iterable[int], rest: int) -> list[int]:
    """Which documents to take, in order, so that their sizes sum to about ``rest``: all that still fit, and
    then the smallest of the others if that comes nearer."""
    taken, left = [], []
    for i, size in enumerate(sizes):
        if size <= rest:
            taken.append(i)
            rest -= size
        else:
            left.append((size, i))
    if left and min(left)[0] < 2 * rest:
        taken.append(min(left)[1])
    return taken


def mix(docs: DataFrame, quotas: dict, max_copies: int = MAX_COPIES, seed: int = 11) -> DataFrame:
    """Adds ``taken``, the words that the mix takes of each document, repeats counted.

    ``docs`` has ``doc_id``, ``size`` and ``members``, the names of the document's sources, and is
    read several times. ``quotas`` gives the words wanted of each source. Where the supply of a set
    ends, rows of one id are taken or left together.
    """
    docs = docs.withColumn("sources", F.to_json(F.array_sort(F.array_distinct("members"))))
    found = docs.groupBy("sources").agg(F.sum("size").alias("words"), F.count("*").alias("rows"),
                                        F.first("members").alias("members")).limit(MAX_SETS + 1).collect()
    if len(found) > MAX_SETS:
        raise ValueError(f"over {MAX_SETS} distinct sets of sources")
    given = route({r.sources: r.words for r in found}, {r.sources: list(dict.fromkeys(r.members)) for r in found},
                  quotas, max_copies)
    plan = []
    for r in found:
        copies = min(given[r.sources] // r.words, max_copies) if r.words else 0
        plan.append((r.sources, copies, given[r.sources] - copies * r.words, min(1 + r.rows // SLOT_ROWS, MAX_SLOTS)))
    plan = docs.sparkSession.createDataFrame(plan, "sources string, copies long, rest long, slots long")
    order = F.xxhash64(F.lit(seed), "doc_id")
    docs = (docs.join(F.broadcast(plan), "sources")  # at most MAX_SETS rows
            .withColumn("order", order).withColumn("slot", F.pmod("order", "slots")))

    so_far = F.sum("words").over(Window.partitionBy("sources").orderBy("slot"))
    last = (docs.groupBy("sources", "slot", "rest").agg(F.sum("size").alias("words"))
            .withColumn("before", so_far - F.col("words"))
            .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
            .select("sources", F.col("slot").alias("last_slot"), (F.col("rest") - F.col("before")).alias("missing")))
    docs = docs.join(F.broadcast(last), "sources", "left")

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "doc_id"]).reset_index(drop=True)
        return rows.loc[fill(rows["size"], rows["missing"].iloc[0]), ["doc_id"]]

    chosen = (docs.where("slot = last_slot").select("sources", "doc_id", "size", "order", "missing")
              .groupBy("sources").applyInPandas(choose, "doc_id long").distinct().withColumn("chosen", F.lit(1)))
    more = F.when(F.col("slot") < F.col("last_slot"), 1).otherwise(F.coalesce("chosen", F.lit(0)))
    return docs.join(chosen, "doc_id", "left").withColumn("taken", F.col("size") * (F.col("copies") + more)).drop(
        "sources", "order", "slot", "slots", "copies", "rest", "last_slot", "missing", "chosen")


def mix_by_source(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Mixes documents of one ``source`` each; sources in the order of their names take the weights in turn, null last.

    Returns ``doc_id``, ``source``, ``size`` in words (0 for a null text), ``source_size``,
    ``target`` of the source and ``taken``.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
                        .cast("long").alias("size")).checkpoint()
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .orderBy(F.col("source").asc_nulls_last()).limit(MAX_SETS + 1).collect())
    if len(sources) > MAX_SETS:
        raise ValueError(f"over {MAX_SETS} sources")
    goals = targets([r.source_size for r in sources], [weights[i % len(weights)] for i in range(len(sources))], max_copies)
    mixed = mix(sizes.withColumn("members", F.array("source")),
                {r.source: round(goal) for r, goal in zip(sources, goals)}, max_copies)
    table = docs.sparkSession.createDataFrame([(r.source, r.source_size, goal) for r, goal in zip(sources, goals)],
                                              "source string, source_size long, target double")
    named = table.withColumnRenamed("source", "name")
    return (mixed.join(F.broadcast(named), mixed.source.eqNullSafe(named.name))
            .select("doc_id", "source", "size", "source_size", "target", "taken"))


def take_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The documents, with all their columns, each as often as the mix by source takes it.

    Rows of one id and source are taken equally often. Ids and sources can be null.
    """
    copies = (mix_by_source(docs, weights, max_copies).where("taken > 0")
              .select(F.col("doc_id").alias("id"), F.col("source").alias("of"), F.expr("int(taken / size)").alias("copies")).distinct())
    # Columns of the table can have any name, so they travel as one.
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    return (rows.join(copies, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of")))
                .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def mix_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes all of ``documents``."""
    return mix_by_source(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("source")
