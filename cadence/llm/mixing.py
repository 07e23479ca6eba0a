"""How many words to take from each document so that the sources reach target weights.

The corpus is counted in words.  Sources share a budget by weight, none more
than a set number of times its own size.  The budget is dealt out in blocks of
equally many words by Sainte-Laguë apportionment: seat after seat goes to the
highest quotient size / (2 * seats + 1).  Blocks are apportioned to sources
first, by their targets, and then within each source to its shards, by their
sizes, so that every shard has a whole number of blocks to take and the shards
of a source add up to its quota.  Inside a shard, documents stand in an order
drawn from a seed, and the first blocks in that order are taken.

A shard holds a bounded number of words, so a source with a third of all
documents has many shards, and no task sees more than one at a time.  Only one
row per source reaches the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm import share_package
from cadence.sources.snapshots import fresh_folder

BLOCK_WORDS = 16
SHARD_WORDS = 1_000_000
WEIGHTS = (5, 2, 1)
BUDGET = 1.5
REPEATS = 2
#: Sources whose shares are copied to every executor; those of more are joined like any table.
BROADCAST_SOURCES = 100_000


def share_out(sizes: Sequence[int], weights: Sequence[float], budget: float, repeats: int = REPEATS) -> list[float]:
    """Share ``budget`` by weight; what exceeds ``repeats`` times a size is shared again among the others."""
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(budget)
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(repeats * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def apportion(votes: Sequence[float], seats: int) -> np.ndarray:
    """Whole seats by the Sainte-Laguë method; ties go to the first.

    All but a few seats follow from rounding each share of the votes; the rest
    are given to the highest quotients, or taken from the lowest.
    """
    votes = np.asarray(votes, dtype=float)
    if not len(votes) or votes.sum() <= 0:
        return np.zeros(len(votes), dtype=np.int64)
    got = np.floor(votes * seats / votes.sum() + 0.5).astype(np.int64)
    spare = seats - int(got.sum())
    if spare > 0:
        quotients = list(zip((-votes / (2 * got + 1)).tolist(), range(len(votes))))
        heapq.heapify(quotients)
        for _ in range(spare):
            i = quotients[0][1]
            got[i] += 1
            heapq.heapreplace(quotients, (-votes[i] / (2 * got[i] + 1), i))
    elif spare < 0:
        quotients = [(votes[i] / (2 * got[i] - 1), -i) for i in np.flatnonzero(got).tolist()]
        heapq.heapify(quotients)
        for _ in range(-spare):
            i = -heapq.heappop(quotients)[1]
            got[i] -= 1
            if got[i]:
                heapq.heappush(quotients, (votes[i] / (2 * got[i] - 1), -i))
    return got


def _shard_quotas(shards: DataFrame) -> DataFrame:
    """Blocks of each shard: its source's ``quota`` apportioned by ``shard_size``, on one row per shard."""
    source = Window.partitionBy("place")
    exact = F.col("shard_size") * F.col("quota") / F.greatest(F.sum("shard_size").over(source), F.lit(1))
    rounded = shards.withColumn("got", F.floor(exact + 0.5)).withColumn("spare", F.col("quota") - F.sum("got").over(source))
    # With one seat more or less than rounding gives each shard, the quotients that decide who gets or gives it.
    gains = F.row_number().over(source.orderBy(F.desc(F.col("shard_size") / (2 * F.col("got") + 1)), "shard"))
    loses = F.row_number().over(
        source.orderBy(
            F.when(F.col("got") > 0, F.col("shard_size") / F.greatest(2 * F.col("got") - 1, F.lit(1))).asc_nulls_last(),
            F.desc("shard"),
        )
    )
    return rounded.withColumn("gains", gains).withColumn("loses", loses).select(
        "place", "shard",
        (
            F.col("got")
            + F.when(F.col("gains") <= F.col("spare"), 1).when(F.col("loses") <= -F.col("spare"), -1).otherwise(0)
        ).alias("blocks"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    repeats: int = REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 7,
) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``, ``source``): how many of its words the mix takes.

    Returns ``doc_id, size, source, source_size, target, taken``.  Sources in
    code-point order, null last, get ``weights`` in turn and share ``budget``
    times all words; no target exceeds ``repeats`` times its source.  A document
    is taken whole as often as its shard's blocks go round; one document per
    shard at most is taken in part, from its start.  ``taken`` counts repeats
    and is at most ``repeats`` times ``size``.  A null or blank text has size 0.
    The result depends on the rows and ``seed`` only, not on their order.  Rows
    that are identical in id and size may trade places, with the same counts.
    """
    spark = docs.sparkSession
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[^ \t-\r]+", "x")
    folder = fresh_folder(spark, "source-mix")
    docs.select(
        "doc_id", "source", F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("size")
    ).write.parquet(folder)
    sized = spark.read.parquet(folder)
    sources = sorted(
        (tuple(r) for r in sized.groupBy("source").agg(F.sum("size")).collect()),
        key=lambda r: (r[0] is None, (r[0] or "").encode("utf-8", "surrogatepass")),
    )
    sizes = [s for _, s in sources]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], budget * sum(sizes), repeats)
    quotas = apportion(targets, round(sum(targets) / block_words))
    rows = [
        (i, name, size, target, int(quota), max(1, -(-size // shard_words)))
        for i, ((name, size), target, quota) in enumerate(zip(sources, targets, quotas))
    ]
    table = spark.createDataFrame(
        rows, "place int, source string, source_size long, target double, quota long, shards long"
    )
    table = table.withColumnRenamed("source", "name")
    placed = sized.join(
        F.broadcast(table) if len(rows) <= BROADCAST_SOURCES else table, F.col("source").eqNullSafe(F.col("name"))
    )
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    placed = placed.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), F.col("shards"))).drop("name", "shards")

    shards = placed.groupBy("place", "shard").agg(F.sum("size").alias("shard_size"), F.first("quota").alias("quota"))
    whole = F.col("shard_size")
    quota = _shard_quotas(shards).join(shards.select("place", "shard", "shard_size"), ["place", "shard"]).select(
        "place", "shard",
        F.least(F.col("blocks") * block_words, whole * repeats).alias("wanted"), "shard_size",
    )
    inside = Window.partitionBy("place", "shard").orderBy(order, "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(inside), F.lit(0))
    rounds = F.floor(F.col("wanted") / F.greatest(whole, F.lit(1)))
    rest = F.col("wanted") - rounds * whole
    return (
        placed.withColumn("before", before)
        .join(quota, ["place", "shard"])
        .select(
            "doc_id", "size", "source", "source_size", "target",
            (rounds * F.col("size") + F.least(F.greatest(rest - F.col("before"), F.lit(0)), F.col("size"))).cast("long").alias("taken"),
        )
    )


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from every document for a mix of its sources; see :func:`mix_sources`."""
    share_package(spark)
    return mix_sources(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
