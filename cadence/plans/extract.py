"""Extraction steps of the cadence job and the row-level views behind it.

Reading with a column list and a condition, flattening, unnesting, tagging
commits with languages, ORC snapshots and the end-to-end job that strings
them together and returns the chart report.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.labels import MONTH_PATTERN, day_label
from cadence.operators.gaps import gap_rows
from cadence.operators.report import CHART_AFTER, CHART_BEFORE, CHART_LANGUAGES, cadence_report, first_rows
from cadence.plans import inputs
from cadence.plans.daily import CADENCE, daily_cadence
from cadence.sources.loads import refresh
from cadence.sources.nested import flatten, unnest
from cadence.sources.snapshots import (
    fresh_folder, materialize_once, read_snapshot, shared_folder, version_folder, write_snapshot,
)
from cadence.sources.tables import read_table, table_path

# The repositories whose languages the job extracts (compared exactly).
JOB_REPOSITORIES = (
    "corvalis/kernel", "brightloom/ui-kit", "ferrous-labs/compiler",
    "Nimbus-Dev/editor", "quarkstack/ml-engine", "tidewater/web-styles",
)


def connector_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """Read commits of one repository since 2015 with a column list and a source condition."""
    return read_table(
        spark,
        table_path(folder, inputs.COMMITS_TABLE),
        columns=["commit", "committer.time_sec AS time_sec", "subject"],
        where="repo_name = 'corvalis/kernel' AND committer.time_sec >= 1420070400",
    )


def row_cap_query(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """A repeatable capped extract: the first ``n`` rows by commit, then repository."""
    rows = inputs.raw_commits(spark, folder).select("commit", "repo_name")
    order = [F.col("commit").asc_nulls_first(), F.col("repo_name").asc_nulls_first()]
    return first_rows(rows, order, n).select("rank", "commit", "repo_name")


def flatten_commits_query(spark: SparkSession, folder: str) -> DataFrame:
    """Nested committer fields lifted to flat columns named after the leaf."""
    return flatten(
        inputs.raw_commits(spark, folder),
        ["commit", "repo_name", "committer.time_sec", "committer.date", "committer.tz_offset"],
    )


def unnest_languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each repository's language array."""
    rows = unnest(inputs.raw_languages(spark, folder), "language")
    return rows.select("repo_name", F.col("name").alias("language"), "bytes")


def tagged_commits_query(spark: SparkSession, folder: str) -> DataFrame:
    """Commits fanned out to their repository's languages, one row per matching pair."""
    commit_rows = inputs.commits(spark, folder, extra=("commit",))
    tagged = inputs.tag(
        commit_rows, inputs.bridge(spark, folder), columns=("commit", "time_sec", "date_commit"), weighted=False
    )
    return tagged.select("repo_name", "commit", "language", "time_sec", "date_commit")


def commit_gaps_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per joined row: the previous time within its language and the gap to it."""
    tagged = inputs.tag(inputs.commits(spark, folder), inputs.bridge(spark, folder))
    rows = gap_rows(tagged, CADENCE)
    return rows.select(
        "language",
        "time_sec",
        F.col("prev").alias("prev_sec"),
        "gap",
        F.coalesce(F.col("gap"), F.lit(0)).cast("long").alias("gap_or_zero"),
    )


def day_labels_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each commit with the UTC calendar day of its committer date."""
    return inputs.raw_commits(spark, folder).select("commit", day_label("committer.date").alias("date_commit"))


def lowercase_languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge rows with lower-cased language names (nothing trimmed)."""
    return inputs.bridge(spark, folder).select("repo_name", F.lower("language").alias("name"))


# Caller expressions, evaluated as written; get() returns null past the end of an array.
SELECTED_EXPRESSIONS = (
    "repo_name",
    "concat(repo_name, '!') AS tagged",
    "get(language, 0).name AS first_language",
    "size(language) AS n_languages",
)


def select_expressions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate caller-given SQL expressions, literals and subscripts included."""
    return read_table(spark, table_path(folder, inputs.LANGUAGES_TABLE), columns=list(SELECTED_EXPRESSIONS))


def listed_repo_commits_query(spark: SparkSession, folder: str) -> DataFrame:
    """Commits of a literal list of repositories, matched case-sensitively (pushed to the scan)."""
    listed = ["corvalis/kernel", "Nimbus-Dev/editor", "tidewater/web-styles", "CORVALIS/KERNEL"]
    return inputs.raw_commits(spark, folder).where(F.col("repo_name").isin(listed)).select("commit", "repo_name")


SQL_OVER_FRAMES = """
WITH per_repo AS (
  SELECT repo_name, count(*) AS n FROM {commits} GROUP BY repo_name
),
per_language AS (
  SELECT b.language, sum(c.n) AS n FROM per_repo c JOIN {bridge} b USING (repo_name) GROUP BY b.language
)
SELECT language, n FROM per_language
"""


def sql_over_frames_query(spark: SparkSession, folder: str) -> DataFrame:
    """Joined commit rows per language, in SQL with chained CTEs over frames passed by name.

    Commits are counted per repository before the join, so a busy repository is one row in it.
    """
    return spark.sql(
        SQL_OVER_FRAMES,
        commits=inputs.commits(spark, folder).select("repo_name"),
        bridge=inputs.bridge(spark, folder),
    )


def orc_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ORC twice (the second write replaces the first) and read it back."""
    write_snapshot(df, path)
    write_snapshot(df, path)
    return read_snapshot(df.sparkSession, path)


def orc_round_trip_query(spark: SparkSession, folder: str) -> DataFrame:
    """The unnested language rows written twice to ORC in a fresh folder (the second write replaces the first) and read back."""
    return orc_round_trip(unnest_languages_query(spark, folder), fresh_folder(spark, "orc-round-trip"))


def commits_snapshot(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Flat commits ``repo_name, time_sec, date`` extracted once into an ORC snapshot at ``path``."""

    def build() -> DataFrame:
        return read_table(spark, source, columns=["repo_name", "committer.time_sec AS time_sec", "committer.date AS date"])

    return materialize_once(spark, path, build)


def languages_snapshot(
    spark: SparkSession, source: str, path: str, repositories: tuple[str, ...] = JOB_REPOSITORIES
) -> DataFrame:
    """``repo_name, name`` of the listed repositories' languages, extracted once into ORC."""

    def build() -> DataFrame:
        raw = read_table(spark, source, where=F.col("repo_name").isin(list(repositories)))
        return unnest(raw.select("repo_name", "language"), "language").select("repo_name", "name")

    return materialize_once(spark, path, build)


def cadence_job(spark: SparkSession, commits_source: str, languages_source: str, snapshot_dir: str) -> DataFrame:
    """The end-to-end job: snapshot both extracts, compute the daily cadence, return the chart report.

    A rerun that finds both snapshots complete reads neither source.
    """
    snap = snapshot_dir.rstrip("/")
    commit_rows = inputs.with_days(commits_snapshot(spark, commits_source, f"{snap}/commits"))
    bridge_rows = languages_snapshot(spark, languages_source, f"{snap}/languages").withColumnRenamed("name", "language")
    daily = daily_cadence(commit_rows, bridge_rows, ordered=False)
    return cadence_report(daily, CHART_LANGUAGES, CHART_AFTER, CHART_BEFORE)


def commits_snapshot_query(spark: SparkSession, folder: str) -> DataFrame:
    """Flat commits served from an ORC snapshot, which is extracted only if the table has changed since."""
    source = table_path(folder, inputs.COMMITS_TABLE)
    return commits_snapshot(spark, source, version_folder(spark, "commits-snapshot", source))


def languages_snapshot_query(spark: SparkSession, folder: str) -> DataFrame:
    """The listed repositories' languages served from an ORC snapshot, which is extracted only if the table has changed."""
    source = table_path(folder, inputs.LANGUAGES_TABLE)
    return languages_snapshot(spark, source, version_folder(spark, "languages-snapshot", source))


def cadence_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """The end-to-end job over the tables in ``folder``; a rerun on unchanged tables reads its snapshots only."""
    sources = table_path(folder, inputs.COMMITS_TABLE), table_path(folder, inputs.LANGUAGES_TABLE)
    return cadence_job(spark, *sources, version_folder(spark, "cadence-job", *sources))


def commits_by_load(source: DataFrame, copy: str) -> DataFrame:
    """Refresh the saved copy of the commits at ``copy``; return ``load, rows, total_rows, new_repos`` per load.

    ``new_repos`` counts the repositories that no earlier load has.
    """
    columns = [F.col("repo_name"), F.col("committer.time_sec").alias("time_sec"), F.col("committer.date").alias("date")]
    saved = refresh(source, copy, columns)
    # One pass groups the rows by load and by repository; the earliest load of a repository counts it as new.
    groups = saved.groupingSets([["load"], ["repo_name"]], "load", "repo_name").agg(
        F.min(F.col("load").cast("date")).alias("month"), F.count(F.lit(1)).alias("rows"), F.grouping("load").alias("of_repo")
    )
    loads = groups.groupBy(F.date_format("month", MONTH_PATTERN).alias("load")).agg(
        F.sum(F.when(F.col("of_repo") == 0, F.col("rows"))).alias("rows"),
        F.count_if((F.col("of_repo") == 1) & F.col("repo_name").isNotNull()).alias("new_repos"),
    )
    # One row per month, so one task can add them up.
    total = F.sum("rows").over(Window.orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return loads.select("load", "rows", total.alias("total_rows"), "new_repos")


def commits_snapshot_refresh_query(spark: SparkSession, folder: str) -> DataFrame:
    """The loads of the saved copy of the commits, after adding only those that it lacked; it stays in the shared folder."""
    source = table_path(folder, inputs.COMMITS_TABLE)
    name = hashlib.sha256(source.encode()).hexdigest()[:16]
    return commits_by_load(spark.read.parquet(source), f"{shared_folder(spark)}/commits-by-load-{name}")
