"""Jobs that weigh commits by the lines and languages that they changed.

The table of changes has a row per measurement of a commit, with its files
nested.  A measurement may repeat or be cut short, so of several the largest
sum counts.  Sums are taken inside each row's array; files are never exploded
to rows of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.labels import calendar_day, day_number_label
from cadence.operators.gaps import GapInput, gap_totals
from cadence.plans import inputs
from cadence.plans.daily import CADENCE
from cadence.sources.snapshots import fresh_folder, shuffles_end_with_their_query
from cadence.sources.tables import read_named

CHANGES_TABLE = "commit_changes"
# Pairs of files that one query counts, about 1 GB of shuffle files.
PAIRS_AT_ONCE = 50_000_000


def _lines(files: Column) -> Column:
    """Lines added and deleted over an array of files, nulls as 0."""
    none = F.lit(0).cast("long")
    return F.aggregate(files, none, lambda total, f: total + F.coalesce(f["added"], none) + F.coalesce(f["deleted"], none))


def commit_sizes(changes: DataFrame) -> DataFrame:
    """``commit, size``: the lines that each commit changed, 0 without files."""
    return changes.groupBy("commit").agg(F.max(F.coalesce(_lines(F.col("files")), F.lit(0))).alias("size"))


def commit_language_lines(changes: DataFrame) -> DataFrame:
    """``commit, language, lines``: the lines changed in each non-null language of a commit's files."""
    languages = F.array_distinct(F.filter(F.transform("files", lambda f: f["language"]), lambda name: name.isNotNull()))
    each = changes.select("commit", "files", F.explode(languages).alias("language"))
    own = F.filter("files", lambda f: f["language"] == F.col("language"))
    return each.groupBy("commit", "language").agg(F.max(_lines(own)).alias("lines"))


def changed_language_cadence(raw_commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Daily cadence by the languages that commits changed, each commit once however many forks carry it.

    A commit's time is the latest of its rows.  Returns ``language, date_commit,
    avg_time, commits, lines``; a time beyond the calendar has a null day.
    """
    times = raw_commits.groupBy("commit").agg(F.max("committer.time_sec").alias("time_sec")).where("time_sec is not null")
    rows = times.join(commit_language_lines(changes), "commit").withColumn("__day", calendar_day("time_sec"))
    totals = gap_totals(rows, GapInput(label="__day"), size="lines", tie="commit")
    return totals.select(
        "language", day_number_label("__day").alias("date_commit"), (F.col("gap_sum") / F.col("rows")).alias("avg_time"),
        F.col("rows").alias("commits"), F.col("size_sum").alias("lines"),
    )


def changed_language_cadence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cadence by the languages that commits really changed, with the lines changed."""
    return changed_language_cadence(inputs.raw_commits(spark, folder), read_named(spark, folder, CHANGES_TABLE))


def change_weighted_cadence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cadence in which each commit weighs as much as the lines it changed, so that trivial commits don't set the pace.

    Commits of no known size still shape the gaps of others.  A day without any
    changed line has a null mean.
    """
    sizes = commit_sizes(read_named(spark, folder, CHANGES_TABLE))
    commits = inputs.commits(spark, folder, extra=("commit",)).join(sizes, "commit", "left")
    commits = commits.withColumn("size", F.coalesce("size", F.lit(0).cast("long")))
    tagged = inputs.tag(commits, inputs.bridge(spark, folder), columns=("commit", "time_sec", "__day", "size"))
    totals = gap_totals(tagged, CADENCE, size="size", tie="commit")
    return totals.select(
        "language", day_number_label("__day").alias("date_commit"),
        F.when(F.col("size_sum") > 0, F.col("sized_gap_sum") / F.col("size_sum")).alias("avg_time"), F.col("size_sum").alias("lines"),
    )


def language_migrations(raw_commits: DataFrame, changes: DataFrame) -> DataFrame:
    """``year, from_language, to_language, repos, share``: main languages of repositories in a year and the next.

    A repository's main language of a year is the one in which it changed the
    most lines, of equals the first in code-point order.
    """
    own = raw_commits.where("repo_name is not null").groupBy("repo_name", "commit").agg(F.max("committer.time_sec").alias("time_sec"))
    year = F.year(F.date_from_unix_date(calendar_day("time_sec")))
    lines = (
        own.select("repo_name", "commit", year.alias("year")).where("year is not null")
        .join(commit_language_lines(changes), "commit")
        .groupBy("repo_name", "year", "language").agg(F.sum("lines").alias("lines")).where("lines > 0")
    )
    main = lines.groupBy("repo_name", "year").agg(F.min(F.struct((-F.col("lines")).alias("rank"), "language"))["language"].alias("from_language"))
    years = Window.partitionBy("repo_name").orderBy("year")
    following = F.when(F.lead("year").over(years) == F.col("year") + 1, F.lead("from_language").over(years))
    moves = main.withColumn("to_language", following).where("to_language is not null")
    counted = moves.groupBy("year", "from_language", "to_language").agg(F.count(F.lit(1)).alias("repos"))
    return counted.withColumn("share", F.col("repos") / F.sum("repos").over(Window.partitionBy("year", "from_language")))


def language_migrations_query(spark: SparkSession, folder: str) -> DataFrame:
    """Between which main languages repositories move from one year to the next, judged by the lines they change."""
    return language_migrations(inputs.raw_commits(spark, folder), read_named(spark, folder, CHANGES_TABLE))


def repo_key_authors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which repositories hang on few people: the fewest authors who together made more than half of the changed lines.

    Authors are ranked by lines; the window holds one row per author of a
    repository.  A commit counts once, for the first of its authors by e-mail.
    """
    raw = inputs.raw_commits(spark, folder).where("repo_name is not null")
    authors = raw.groupBy("repo_name", "commit").agg(F.min("author.email").alias("email")).where("email is not null")
    lines = (
        authors.join(commit_sizes(read_named(spark, folder, CHANGES_TABLE)), "commit")
        .groupBy("repo_name", "email").agg(F.sum("size").alias("lines")).where("lines > 0")
    )
    ranked = Window.partitionBy("repo_name").orderBy(F.desc("lines"), "email")
    total = F.sum("lines").over(Window.partitionBy("repo_name"))
    before = F.coalesce(F.sum("lines").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return lines.select("repo_name", "lines", total.alias("total"), before.alias("before")).groupBy("repo_name").agg(
        F.max("total").alias("lines"),
        F.count(F.lit(1)).alias("authors"),
        # An author is needed as long as those before them don't exceed half.
        F.count_if(F.col("before") * 2 <= F.col("total")).alias("key_authors"),
        (F.max("lines") / F.max("total")).alias("top_share"),
    )


def _best(ranked: DataFrame) -> DataFrame:
    """``file, rank, other``: of each file's partners, the one of the lowest rank, of equals the smallest number."""
    return ranked.groupBy("file").agg(F.min(F.struct("rank", "other")).alias("best")).select("file", "best.*")


def file_companions(raw_commits: DataFrame, changes: DataFrame, work_dir: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``repo_name, path, companion, together, changes, share``: for each file, the one that changes with it most often.

    A commit counts once per repository, with all paths of its rows.  Of equally
    frequent companions, the first path in code-point order is taken.  Files that
    only ever change alone have no row.

    Two files can change together twice only if each changes twice beside others,
    so pairs are formed among such files alone; any other file takes the first path
    beside it.  A pair is counted once, for both of its files.  A query counts about
    ``pairs_at_once`` pairs, and the best partner over all queries is taken at the end.
    Steps are written to ``work_dir``, a new folder.
    """
    spark = raw_commits.sparkSession
    read = lambda step: spark.read.parquet(f"{work_dir}/{step}")
    # Dealt by commit alone, the distinct rows need no second shuffle to meet their paths.
    own = raw_commits.where("repo_name is not null").select("repo_name", "commit").repartition("commit").distinct()
    named = changes.select("commit", F.filter(F.transform("files", lambda f: f["path"]), lambda path: path.isNotNull()).alias("paths"))
    paths = named.groupBy("commit").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("paths")))).alias("paths"))
    with shuffles_end_with_their_query(spark):
        own.join(paths, "commit").select(F.monotonically_increasing_id().alias("id"), "repo_name", "paths").write.parquet(f"{work_dir}/touched")
        first, second = F.get("paths", F.lit(0)), F.get("paths", F.lit(1))
        each = read("touched").select("repo_name", F.explode("paths").alias("path"), first.alias("first"), second.alias("second"))
        beside = F.when(F.col("path") == F.col("first"), F.col("second")).otherwise(F.col("first"))
        files = each.groupBy("repo_name", "path").agg(F.count(F.lit(1)).alias("changes"), F.count("second").alias("shared"), F.min(beside).alias("beside"))
        files.where("beside is not null").write.parquet(f"{work_dir}/files")
        # Numbers rise with the paths, so that the smaller number is the first path.
        often = read("files").where("shared > 1").drop("shared").orderBy("path").withColumn("file", F.monotonically_increasing_id())
        often.write.parquet(f"{work_dir}/often")

        several = read("touched").where(F.size("paths") > 1).select("id", "repo_name", F.explode("paths").alias("path"))
        met = several.join(read("often").select("repo_name", "path", "file"), ["repo_name", "path"])
        met.groupBy("id").agg(F.sort_array(F.collect_list("file")).alias("files")).where(F.size("files") > 1).select("files").write.parquet(f"{work_dir}/met")
        size = F.size("files").cast("long")
        parts = -(-(read("met").agg(F.sum(size * (size - 1)).alias("n")).first()["n"] or 1) // (2 * pairs_at_once))
        for part in range(parts):
            mine = read("met").select("files", F.posexplode("files").alias("at", "file")).where(F.pmod(F.xxhash64("file"), F.lit(parts)) == part)
            pairs = mine.select("file", F.explode(F.slice("files", F.col("at") + 2, F.size("files"))).alias("other"))
            counted = pairs.groupBy("file", "other").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            ways = F.array(F.struct("file", "other"), F.struct(F.col("other").alias("file"), F.col("file").alias("other")))
            _best(counted.select((-F.col("n")).alias("rank"), F.inline(ways))).write.mode("append").parquet(f"{work_dir}/best")

    columns = ["repo_name", "path", F.coalesce("companion", "beside").alias("companion"), F.coalesce("together", F.lit(1)).alias("together"), "changes"]
    names = read("often").select(F.col("file").alias("other"), F.col("path").alias("companion"))
    best = _best(read("best")).select("file", "other", (-F.col("rank")).alias("together"))
    paired = read("often").join(best.join(names, "other"), "file", "left").select(*columns)
    once = read("files").where("shared = 1").select("repo_name", "path", F.col("beside").alias("companion"), F.lit(1).cast("long").alias("together"), "changes")
    return paired.unionByName(once).withColumn("share", F.col("together") / F.col("changes"))


def file_companions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which file most often changes with each file of a repository: dependencies that the code doesn't state."""
    work_dir = fresh_folder(spark, "file-companions")
    return file_companions(inputs.raw_commits(spark, folder), read_named(spark, folder, CHANGES_TABLE), work_dir)
