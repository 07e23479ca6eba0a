"""Graph algorithms with DataFrame joins: connected components and longest parent chains.

Connected components use minimum-label propagation with pointer jumping: every node starts with its own
name as label; each round, a smaller label across an edge goes to the node and
to the node that its label names, then every node jumps to its label's label.
Labels only decrease and always name a node of the same component, so they
converge to the smallest node of each component, long paths included, in few
rounds.

Each round's labels are written to a folder in the cluster's shared
checkpoint folder, so the lineage stays one round long and a lost executor
costs one round, not the whole history.  The loop stops when a round
changes no label.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.snapshots import shuffles_end_with_their_query


def connected_components(nodes: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """``node, component`` where component is the smallest node reachable from ``node``.

    ``nodes`` has one column ``node``; ``edges`` has ``a, b`` (undirected).
    Nodes without edges are their own component.  Edges from or to a node that
    is not in ``nodes``, or to a null, are ignored.  The edge list and each
    round's labels are written to a new folder under ``work_dir``.
    """
    spark = nodes.sparkSession
    root = f"{work_dir.rstrip('/')}/{uuid.uuid4().hex}"
    pairs = edges.select("a", "b").where(F.col("a") != F.col("b"))
    pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().write.parquet(
        f"{root}/edges"
    )
    both = spark.read.parquet(f"{root}/edges")
    nodes.select("node", F.col("node").alias("label"), F.lit(True).alias("changed")).write.parquet(f"{root}/round=0")
    k, labels = 0, spark.read.parquet(f"{root}/round=0")
    while labels.where("changed").limit(1).count():
        # A smaller label across an edge is offered to the node itself and to
        # the node that its label names, which carries it to the whole group.
        offers = (
            both.join(labels.select(F.col("node").alias("a"), F.col("label").alias("own")), "a")
            .join(labels.select(F.col("node").alias("b"), F.col("label").alias("offer")), "b")
            .where(F.col("offer") < F.col("own"))
            .select(F.explode(F.array("a", "own")).alias("node"), "offer")
            .groupBy("node")
            .agg(F.min("offer").alias("offer"))
        )
        stepped = labels.join(offers, "node", "left").select(
            "node", F.col("label").alias("before"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        k += 1
        stepped.alias("s").join(
            stepped.select(F.col("node").alias("label"), F.col("label").alias("next")).alias("t"), "label"
        ).select(
            "node", F.least("label", "next").alias("label"), (F.least("label", "next") != F.col("before")).alias("changed")
        ).write.parquet(f"{root}/round={k}")
        labels = spark.read.parquet(f"{root}/round={k}")
    return labels.select("node", F.col("label").alias("component"))


# No chain is this long; sums of two such weights still fit a BIGINT.
_LONGEST = 1 << 61


def longest_path_depth(nodes: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """``node, depth, parents``: the longest chain of edges behind each distinct node of a directed graph.

    ``edges`` holds ``child, parent`` pairs; those from or to a node that is not
    in ``nodes`` are ignored, and ``parents`` counts a node's distinct others.  A
    node without parents has depth 0, otherwise 1 + the largest depth of its
    parents.  Nodes on a cycle, or with a cycle behind them, get a null depth.

    Iterating one level per round would take as many rounds as the deepest
    chain (the length of a repository's history).  Instead every unresolved
    node keeps weighted edges to unresolved ancestors plus the best depth
    already known through resolved ones; each round

    * turns edges into parents resolved in the round before into known depths,
      and resolves nodes whose edges are all gone,
    * drops an edge to an ancestor that a longer way over another parent reaches
      too (only if that parent's number is the larger one, so that the parents of
      a node can't all stand in for each other),
    * lets an edge jump over an ancestor that has exactly one edge left, so that
      chains collapse in few rounds, keeping the longest weight per pair.

    In an acyclic graph the shallowest unresolved node always resolves, so a
    round that resolves nothing proves that the rest lies on or above a cycle.

    Names are long and don't compress, so nodes are numbered first and the rounds
    handle numbers only.  A round writes one table to a new folder under ``work_dir`` with rows of three kinds: ``e``
    (edge ``m <- p`` of weight ``w``), ``b`` (best depth ``w`` known for the
    unresolved ``m``) and ``r`` (``m`` was resolved in this round at depth
    ``w``).  It replaces the table of the last round but one.  Resolved nodes are
    added to a table of their own and not carried on.
    """
    spark = nodes.sparkSession
    root = f"{work_dir.rstrip('/')}/{uuid.uuid4().hex}"
    with shuffles_end_with_their_query(spark):
        nodes.select("node").distinct().withColumn("m", F.monotonically_increasing_id()).write.parquet(f"{root}/names")
        names = spark.read.parquet(f"{root}/names")
        by_parent = edges.select("child", "parent").join(names.toDF("parent", "p"), "parent").select("child", "p")
        by_parent.join(names.toDF("child", "m"), "child").select("m", "p").distinct().write.parquet(f"{root}/edges")
        numbered = spark.read.parquet(f"{root}/edges")
        _resolve_depths(names.where("node is not null").select("m"), numbered, root)
    depths = spark.read.schema("m long, w long").parquet(f"{root}/resolved")
    parents = numbered.groupBy("m").agg(F.count(F.lit(1)).alias("parents"))
    return names.join(depths, "m", "left").join(parents, "m", "left").select(
        "node", F.col("w").alias("depth"), F.coalesce("parents", F.lit(0)).alias("parents")
    )


def _resolve_depths(nodes: DataFrame, edges: DataFrame, root: str) -> None:
    """Write ``m, w``, the depth of each node that has one, to the table ``resolved`` in ``root``."""
    spark = nodes.sparkSession

    def rows(df: DataFrame, kind: str) -> DataFrame:
        return df.select("m", "p" if "p" in df.columns else F.lit(None).cast("long").alias("p"), "w", F.lit(kind).alias("kind"))

    def plus(a: str, b: str):
        return F.least(F.col(a) + F.col(b), F.lit(_LONGEST))

    first = edges.withColumn("w", F.lit(1).cast("long"))
    roots = nodes.join(edges, "m", "left_anti").withColumn("w", F.lit(0).cast("long"))
    rows(first, "e").unionByName(rows(roots, "r")).write.parquet(f"{root}/state-0")
    k = 0
    while True:
        state = spark.read.parquet(f"{root}/state-{k % 2}")
        fresh = state.where("kind = 'r'").select("m", "w")
        fresh.write.mode("append").parquet(f"{root}/resolved")
        if not fresh.limit(1).count():
            break
        step = state.where("kind = 'e'").select("m", "p", "w").join(fresh.toDF("p", "depth"), "p", "left")
        gained = step.where("depth is not null").select("m", plus("w", "depth").alias("w"))
        best = state.where("kind = 'b'").select("m", "w").unionByName(gained).groupBy("m").agg(F.max("w").alias("best"))
        pending = step.where("depth is null").select("m", "p", "w")

        detours = (
            pending.toDF("m", "over", "w1").join(pending.toDF("over", "p", "w2"), "over").where("over > p")
            .groupBy("m", "p").agg(F.max(plus("w1", "w2")).alias("detour"))
        )
        open_ = pending.join(detours, ["m", "p"], "left").where("detour is null or detour < w").select("m", "p", "w")
        known = open_.groupBy("m").agg(F.count(F.lit(1)).alias("n"), F.min("p").alias("q"), F.min("w").alias("w2")).join(best, "m", "full")
        singles = known.where("n = 1").select(F.col("m").alias("p"), "q", "w2", F.col("best").alias("p_best"))
        jump = open_.join(singles, "p", "left")
        ahead = jump.select(
            "m", F.coalesce("q", "p").alias("p"), F.when(F.col("q").isNull(), F.col("w")).otherwise(plus("w", "w2")).alias("w")
        ).groupBy("m", "p").agg(F.max("w").alias("w"))
        passed = jump.where("p_best is not null").select("m", plus("w", "p_best").alias("w"))
        still = known.where("n is not null and best is not null").select("m", F.col("best").alias("w")).unionByName(passed)
        done = known.where("n is null").select("m", F.col("best").alias("w"))
        k += 1
        rows(ahead, "e").unionByName(rows(still.groupBy("m").agg(F.max("w").alias("w")), "b")).unionByName(rows(done, "r")).write.mode(
            "overwrite"
        ).parquet(f"{root}/state-{k % 2}")
