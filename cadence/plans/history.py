"""Repository and committer histories: fork networks, working sessions, streaks, dormancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.labels import DAY_PATTERN, DAY_SECONDS, utc_date
from cadence.operators.graph import connected_components, longest_path_depth
from cadence.operators.ordered import running_max, with_previous
from cadence.plans import inputs
from cadence.sources.snapshots import fresh_folder

# End of the observed commit period: 2016-07-01T00:00:00Z.
PERIOD_END_SEC = 1_467_331_200
SESSION_BREAK_SEC = 3_600


def fork_networks(raw_commits: DataFrame, work_dir: str) -> DataFrame:
    """``repo_name, network, network_size``: repositories linked through shared commit hashes.

    Each commit carried by several repositories links them all to the smallest
    of them (a star, linear in the carriers), so no commit emits all pairs of
    its repositories.  Components are then found on the repository graph;
    the rounds' states are written under ``work_dir``.
    """
    pairs = raw_commits.where(F.col("repo_name").isNotNull()).select("commit", "repo_name").distinct()
    hubs = pairs.groupBy("commit").agg(F.min("repo_name").alias("hub"), F.count(F.lit(1)).alias("carriers"))
    edges = (
        pairs.join(hubs.where(F.col("carriers") >= 2), "commit")
        .where(F.col("repo_name") != F.col("hub"))
        .select(F.col("repo_name").alias("a"), F.col("hub").alias("b"))
        .distinct()
    )
    nodes = pairs.select(F.col("repo_name").alias("node")).distinct()
    comp = connected_components(nodes, edges, work_dir)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("network_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("repo_name"), F.col("component").alias("network"), "network_size"
    )


def fork_networks_query(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories grouped into fork networks through shared commit hashes."""
    return fork_networks(inputs.raw_commits(spark, folder), fresh_folder(spark, "fork-networks"))


def commit_sessions(raw_commits: DataFrame, gap: int = SESSION_BREAK_SEC) -> DataFrame:
    """Working sessions per committer e-mail: a new session starts after more than ``gap`` idle seconds.

    The ordering per e-mail uses the bucketed scans of
    :mod:`cadence.operators.ordered`, so a very active committer is never
    gathered into one task.
    """
    rows = raw_commits.select(
        F.col("committer.email").alias("email"), F.col("committer.time_sec").alias("t"), "repo_name"
    ).where(F.col("email").isNotNull() & F.col("t").isNotNull())
    points = rows.groupBy("email", "t").agg(F.count(F.lit(1)).alias("n"))
    linked = with_previous(points, ["email"], "t", DAY_SECONDS, "prev")
    starts = linked.withColumn(
        "__start", F.when(F.col("prev").isNull() | (F.col("t") - F.col("prev") > F.lit(gap)), F.col("t"))
    )
    tagged = running_max(starts, ["email"], "t", "__start", DAY_SECONDS, "session_start")
    per_session = tagged.groupBy("email", "session_start").agg(
        F.max("t").alias("session_end"), F.sum("n").alias("commits")
    )
    repos = (
        rows.where(F.col("repo_name").isNotNull())
        .select("email", "t", "repo_name")
        .distinct()
        .join(tagged.select("email", "t", "session_start"), ["email", "t"])
        .groupBy("email", "session_start")
        .agg(F.countDistinct("repo_name").alias("repos"))
    )
    return per_session.join(repos, ["email", "session_start"], "left").select(
        "email", "session_start", "session_end", "commits", F.coalesce("repos", F.lit(0)).cast("long").alias("repos")
    )


def commit_sessions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each committer's working sessions, split after more than an hour without commits."""
    return commit_sessions(inputs.raw_commits(spark, folder))


def repo_activity_streaks_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository: active UTC days and the longest run of consecutive active days.

    The run detection numbers each repository's distinct days; the window
    holds one row per active day, which the calendar bounds.
    """
    raw = inputs.raw_commits(spark, folder)
    days = (
        raw.where(F.col("repo_name").isNotNull() & F.col("committer.date").isNotNull())
        .select("repo_name", utc_date("committer.date").alias("d"))
        .distinct()
    )
    order = Window.partitionBy("repo_name").orderBy("d")
    runs = (
        days.withColumn("__run", F.unix_date("d") - F.row_number().over(order))
        .groupBy("repo_name", "__run")
        .agg(F.count(F.lit(1)).alias("len"), F.min("d").alias("start"))
    )
    best = runs.groupBy("repo_name").agg(
        F.sum("len").cast("int").alias("active_days"),
        F.min(F.struct((-F.col("len")).alias("neg"), F.col("start"))).alias("b"),
    )
    return best.select(
        "repo_name",
        "active_days",
        (-F.col("b.neg")).cast("int").alias("longest_streak"),
        F.date_format("b.start", DAY_PATTERN).alias("streak_start"),
    )


def dormant_repos_query(spark: SparkSession, folder: str, idle_min: int = 180, end_sec: int = PERIOD_END_SEC) -> DataFrame:
    """Repositories whose last commit lies ``idle_min`` days or more before the end of the period."""
    raw = inputs.raw_commits(spark, folder)
    last = (
        raw.where(F.col("repo_name").isNotNull() & F.col("committer.time_sec").isNotNull())
        .groupBy("repo_name")
        .agg(F.max("committer.time_sec").alias("last_sec"))
    )
    idle = F.floor((F.lit(end_sec) - F.col("last_sec")) / F.lit(DAY_SECONDS)).cast("int")
    return last.select("repo_name", "last_sec", idle.alias("idle_days")).where(F.col("idle_days") >= idle_min)


def commit_generations(raw_commits: DataFrame, work_dir: str) -> DataFrame:
    """``commit, generation, known_parents`` for every distinct commit hash.

    A commit's parents are the union of the parent arrays of all its rows,
    restricted to hashes present in the table.  The generation is the longest
    chain of known parents behind a commit (0 without known parents) and null
    on or above a parent cycle.  Round states are written under ``work_dir``.
    """
    links = raw_commits.select(F.col("commit").alias("child"), F.explode("parent").alias("parent"))
    return longest_path_depth(raw_commits.select(F.col("commit").alias("node")), links, work_dir).select(
        F.col("node").alias("commit"), F.col("depth").alias("generation"), F.col("parents").cast("int").alias("known_parents")
    )


def commit_generations_query(spark: SparkSession, folder: str) -> DataFrame:
    """Depth of every commit in the ancestry graph; round states go to a fresh folder."""
    return commit_generations(inputs.raw_commits(spark, folder), fresh_folder(spark, "commit-generations"))
