"""Commit volume, shares, rankings and profiles per language, repository and committer.

All of these are aggregations over the tagged commit rows (commits fanned out
to their repository's languages).  The bridge is collapsed to
``(repo_name, language, __w)`` first, so a repeated bridge row counts through
its weight instead of repeating joined rows; every count below is a sum of
weights.  Aggregations run partially on the map side, so hot repositories and
languages are combined before any shuffle; rankings use the two-stage top-k of
:func:`cadence.operators.ordered.top_k_per_group`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.labels import month_label, month_number, month_number_label, utc_date
from cadence.operators.gaps import nearest_rank_percentiles
from cadence.operators.ordered import running_sum, top_k_per_group
from cadence.plans import inputs

WEIGHT = "__w"


def _tagged(spark: SparkSession, folder: str, extra: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    commit_rows = inputs.commits(spark, folder, extra=extra)
    return inputs.tag(commit_rows, inputs.bridge(spark, folder), columns=columns)


def _rows() -> Column:
    return F.sum(WEIGHT).cast("long")


def language_daily_commits_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per language and UTC day: joined rows, distinct commits and distinct repositories."""
    tagged = _tagged(spark, folder, ("commit",), ("commit", "date_commit"))
    return tagged.groupBy("language", "date_commit").agg(
        _rows().alias("rows"),
        F.countDistinct("commit").alias("commits"),
        F.countDistinct("repo_name").alias("repos"),
    )


def language_monthly_share_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's share of the joined rows of each calendar month."""
    tagged = _tagged(spark, folder, (), ("date",))
    per = (
        tagged.where(F.col("date").isNotNull() & F.col("language").isNotNull())
        .groupBy(month_label("date").alias("month"), "language")
        .agg(_rows().alias("rows"))
    )
    # One row per (month, language): the window per month sees at most one row per language.
    month_total = F.sum("rows").over(Window.partitionBy("month"))
    return per.withColumn("share", F.col("rows") / month_total)


def cumulative_language_commits_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per language and active day: that day's joined rows and the running total up to it."""
    tagged = _tagged(spark, folder, (), ("date_commit",))
    per_day = (
        tagged.where(F.col("language").isNotNull() & F.col("date_commit").isNotNull())
        .groupBy("language", "date_commit")
        .agg(_rows().alias("rows"))
        .withColumn("__day", F.unix_date(F.to_date("date_commit")).cast("long"))
    )
    out = running_sum(per_day, ["language"], "__day", "rows", width=64, out="running_rows")
    return out.select("language", "date_commit", "rows", "running_rows")


def top_repos_per_language_query(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` repositories with the most joined rows under each language."""
    tagged = _tagged(spark, folder, (), ())
    per = tagged.where(F.col("language").isNotNull()).groupBy("language", "repo_name").agg(_rows().alias("rows"))
    order = [F.col("rows").desc(), F.col("repo_name").asc_nulls_first()]
    top = top_k_per_group(per, ["language"], order, k, spread_by=["repo_name"])
    return top.select("language", F.col("rank").cast("int"), "repo_name", "rows")


def top_committers_per_repo_query(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` committer e-mails with the most rows in each repository."""
    raw = inputs.raw_commits(spark, folder).select("repo_name", F.col("committer.email").alias("email"))
    per = (
        raw.where(F.col("repo_name").isNotNull() & F.col("email").isNotNull())
        .groupBy("repo_name", "email")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = [F.col("rows").desc(), F.col("email").asc()]
    top = top_k_per_group(per, ["repo_name"], order, k, spread_by=["email"])
    return top.select("repo_name", F.col("rank").cast("int"), "email", "rows")


def language_elements(spark: SparkSession, folder: str) -> DataFrame:
    """``repo_name, language, bytes``: one row per element of every language array."""
    raw = inputs.raw_languages(spark, folder)
    return raw.select("repo_name", F.inline("language")).withColumnRenamed("name", "language")


def repo_primary_language(elements: DataFrame) -> DataFrame:
    """Per repository, the language with the most summed bytes (ties: smallest name).

    Null names and null byte counts are ignored; repeats add their bytes again.
    """
    per = (
        elements.where(F.col("language").isNotNull() & F.col("bytes").isNotNull())
        .groupBy("repo_name", "language")
        .agg(F.sum("bytes").alias("bytes"))
    )
    # min over (-bytes, name) picks the largest total and, among equals, the smallest name.
    best = per.groupBy("repo_name").agg(F.min(F.struct((-F.col("bytes")).alias("neg"), F.col("language"))).alias("b"))
    return best.select("repo_name", F.col("b.language").alias("language"), (-F.col("b.neg")).alias("bytes"))


def repo_primary_language_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository's primary language: the one with the most summed bytes."""
    return repo_primary_language(language_elements(spark, folder))


def language_bytes_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per language name: repositories listing it and its total bytes."""
    elements = language_elements(spark, folder).where(F.col("language").isNotNull())
    return elements.groupBy("language").agg(
        F.countDistinct("repo_name").alias("repos"), F.sum("bytes").alias("total_bytes")
    )


def language_cooccurrence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Number of repositories using each unordered pair of languages together.

    Each repository's set of distinct names is bounded by the language
    vocabulary, not by the data; its pairs are generated in place with array
    functions, then counted across repositories.
    """
    elements = language_elements(spark, folder).where(F.col("language").isNotNull())
    sets = elements.groupBy("repo_name").agg(F.array_sort(F.collect_set("language")).alias("langs"))
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "langs",
                    lambda a, i: F.transform(
                        F.slice("langs", i + 2, F.greatest(F.size("langs") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("lang_a"), b.alias("lang_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.lang_a").alias("lang_a"), F.col("p.lang_b").alias("lang_b")).agg(
        F.count(F.lit(1)).alias("repos")
    )


def _committer_months(spark: SparkSession, folder: str) -> DataFrame:
    tagged = _tagged(spark, folder, ("committer.email",), ("email", "date"))
    return tagged.where(
        F.col("language").isNotNull() & F.col("email").isNotNull() & F.col("date").isNotNull()
    ).select("language", month_label("date").alias("month"), "email")


def distinct_committers_monthly_query(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct committer e-mails per language and month."""
    rows = _committer_months(spark, folder).distinct()
    return rows.groupBy("language", "month").agg(F.count(F.lit(1)).alias("committers"))


def approx_distinct_committers_query(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct committers per language and month (relative SD ``rsd``)."""
    rows = _committer_months(spark, folder)
    return rows.groupBy("language", "month").agg(F.approx_count_distinct("email", rsd).alias("committers"))


def weekday_hour_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows per language, UTC weekday (1 = Monday) and UTC hour of the commit time."""
    tagged = _tagged(spark, folder, (), ("time_sec",))
    t = F.col("time_sec")
    day = F.floor(t / F.lit(86_400))
    # 1970-01-01 was a Thursday (weekday 4).
    weekday = (F.pmod(day + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")
    hour = F.floor(F.pmod(t, F.lit(86_400)) / F.lit(3_600)).cast("int")
    return (
        tagged.where(F.col("language").isNotNull() & t.isNotNull())
        .groupBy("language", weekday.alias("weekday"), hour.alias("hour"))
        .agg(_rows().alias("rows"))
    )


def timezone_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per language and committer time-zone offset: rows and their share of the language."""
    tagged = _tagged(spark, folder, ("committer.tz_offset",), ("tz_offset",))
    per = (
        tagged.where(F.col("language").isNotNull() & F.col("tz_offset").isNotNull())
        .groupBy("language", "tz_offset")
        .agg(_rows().alias("rows"))
    )
    # One row per offset of the language: a few dozen at most.
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("language")))


def merge_commit_share_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per language and month: rows, merge commits (two or more parents) and their share."""
    tagged = _tagged(spark, folder, ("parent",), ("parent", "date"))
    per = (
        tagged.where(F.col("language").isNotNull() & F.col("date").isNotNull())
        .groupBy("language", month_label("date").alias("month"))
        .agg(
            _rows().alias("rows"),
            F.sum(F.when(F.size("parent") >= 2, F.col(WEIGHT)).otherwise(0)).cast("long").alias("merges"),
        )
    )
    return per.withColumn("merge_share", F.col("merges") / F.col("rows"))


def author_commit_delay_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: rows, share committed after authoring, and the nearest-rank median delay."""
    raw = inputs.raw_commits(spark, folder).select(
        "repo_name", (F.col("committer.time_sec") - F.col("author.time_sec")).alias("delay")
    )
    rows = inputs.tag(raw, inputs.bridge(spark, folder), columns=("delay",))
    rows = rows.where(F.col("language").isNotNull() & F.col("delay").isNotNull())
    hist = rows.groupBy("language", "delay").agg(_rows().alias("count"))
    median = nearest_rank_percentiles(hist, "language", "delay", "count", {"median_delay": 0.5})
    shares = hist.groupBy("language").agg(
        F.sum("count").alias("rows"),
        (F.sum(F.when(F.col("delay") > 0, F.col("count")).otherwise(0)) / F.sum("count")).alias("delayed_share"),
    )
    return shares.join(median.select("language", "median_delay"), "language").select(
        "language", "rows", "delayed_share", "median_delay"
    )


def committer_turnover_query(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each language's circle of committers grows: who is new, stayed, returned or is gone, month by month.

    Committers are told by e-mail.  A window orders the months in which a
    committer was active in a language, at most one row per calendar month.
    """
    month = month_number(utc_date("date"))
    people = inputs.commits(spark, folder, extra=("committer.email",)).where("email is not null and date is not null")
    people = people.select("repo_name", "email", month.alias("month")).distinct()
    tagged = inputs.tag(people, inputs.bridge(spark, folder), columns=("email", "month"), weighted=False)
    active = tagged.where("language is not null").select("language", "email", "month").distinct()
    months = Window.partitionBy("language", "email").orderBy("month")
    before, after, m = F.lag("month").over(months), F.lead("month").over(months), F.col("month")
    kind = F.when(before.isNull(), "newcomers").when(before == m - 1, "stayed").otherwise("returned")
    left = F.when(after.isNull() | (after != m + 1), F.lit("gone"))
    events = active.select("language", F.array(F.struct("month", kind.alias("kind")), F.struct((m + 1).alias("month"), left.alias("kind"))).alias("e"))
    events = events.select("language", F.inline("e")).where("kind is not null")
    of = {name: F.count_if(F.col("kind") == name).alias(name) for name in ("newcomers", "stayed", "returned", "gone")}
    counted = events.groupBy("language", "month").agg(F.count_if(F.col("kind") != "gone").alias("active"), *of.values())
    return counted.where("active > 0").withColumn("month", month_number_label("month"))
