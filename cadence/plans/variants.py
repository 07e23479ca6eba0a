"""Variants of the cadence metric: other keys, calendars, de-duplication and distributions.

Everything here reuses the exact gap plan of :mod:`cadence.operators.gaps`.
Coarser calendars add up the per-day parts (row counts and gap sums), so a
monthly or weekly mean is the mean over all gaps of the period, never a mean
of daily means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.labels import DAY_PATTERN, day_number_label, week_start_of_label
from cadence.functions.names import canonical_names
from cadence.operators.gaps import (
    GapInput,
    gap_histogram,
    gap_rows,
    gap_totals,
    instants,
    linked_points,
    nearest_rank_percentiles,
)
from cadence.plans import inputs
from cadence.plans.activity import language_elements, repo_primary_language
from cadence.plans.daily import CADENCE, cadence_from_totals, daily_cadence, daily_totals


def _totals(spark: SparkSession, folder: str) -> DataFrame:
    return daily_totals(inputs.commits(spark, folder), inputs.bridge(spark, folder))


def _tagged(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.tag(inputs.commits(spark, folder), inputs.bridge(spark, folder))


def rollup(totals: DataFrame, period: F.Column, name: str) -> DataFrame:
    """Re-aggregate daily parts to a coarser period: ``language, <name>, avg_time, rows``."""
    per = totals.groupBy("language", period.alias(name)).agg(
        F.sum("rows").alias("rows"), F.sum("gap_sum").alias("gap_sum")
    )
    return per.select("language", name, (F.col("gap_sum") / F.col("rows")).alias("avg_time"), "rows")


def daily_cadence_distinct_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cadence over distinct commit tuples and distinct bridge pairs, so copies add no zero gaps."""
    commit_rows = inputs.commits(spark, folder, extra=("commit",)).dropDuplicates(
        ["repo_name", "commit", "time_sec", "date"]
    )
    bridge_rows = inputs.bridge(spark, folder).dropDuplicates(["repo_name", "language"])
    return daily_cadence(commit_rows, bridge_rows, ordered=False)


def repo_daily_cadence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gap between consecutive commits within each repository, per repository and UTC day."""
    rows = inputs.commits(spark, folder).where(F.col("repo_name").isNotNull())
    spec = GapInput(key="repo_name", time="time_sec", label="__day")
    totals = gap_totals(rows, spec)
    return totals.select(
        "repo_name",
        day_number_label("__day").alias("date_commit"),
        (F.col("gap_sum") / F.col("rows")).alias("avg_time"),
        F.col("rows").alias("commits"),
    )


def monthly_cadence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gap per language and calendar month over all gaps of the month."""
    return rollup(_totals(spark, folder), F.substring("date_commit", 1, 7), "month")


def weekly_cadence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gap per language and week starting Monday (UTC)."""
    return rollup(_totals(spark, folder), week_start_of_label("date_commit"), "week_start")


def rolling_cadence_7d_query(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean gap per language and active day, every commit weighted equally.

    The window runs over one row per active day of a language, so its size is
    bounded by the calendar, not by the number of commits.
    """
    totals = _totals(spark, folder).where(F.col("language").isNotNull() & F.col("date_commit").isNotNull())
    totals = totals.withColumn("__day", F.unix_date(F.to_date("date_commit", DAY_PATTERN)))
    w = Window.partitionBy("language").orderBy("__day").rangeBetween(-(days - 1), 0)
    return totals.select(
        "language",
        "date_commit",
        (F.sum("gap_sum").over(w) / F.sum("rows").over(w)).alias("avg_time_7d"),
        F.sum("rows").over(w).alias("rows_7d"),
    )


def cadence_anomaly_days_query(spark: SparkSession, folder: str, min_days: int = 30, z_min: float = 3.0) -> DataFrame:
    """Days whose mean gap lies more than ``z_min`` population standard deviations above the language's mean."""
    daily = cadence_from_totals(_totals(spark, folder)).where(
        F.col("language").isNotNull() & F.col("date_commit").isNotNull()
    )
    stats = daily.groupBy("language").agg(
        F.count(F.lit(1)).alias("days"), F.avg("avg_time").alias("m"), F.stddev_pop("avg_time").alias("s")
    )
    stats = stats.where((F.col("days") >= min_days) & (F.col("s") > 0))
    scored = daily.join(stats, "language").withColumn("z", (F.col("avg_time") - F.col("m")) / F.col("s"))
    return scored.where(F.col("z") > z_min).select("language", "date_commit", "avg_time", "z")


def primary_language_cadence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cadence where each repository counts only under its primary (largest) language."""
    bridge_rows = repo_primary_language(language_elements(spark, folder)).select("repo_name", "language")
    return daily_cadence(inputs.commits(spark, folder), bridge_rows, ordered=False)


def language_cadence_by_repo_size_query(spark: SparkSession, folder: str, large_bytes: int = 1_000_000) -> DataFrame:
    """Daily cadence per language, apart for small and large repositories, so that big projects don't hide small ones.

    A repository is large from ``large_bytes`` bytes of code on, all its
    languages together; without any known size its class is null.
    """
    elements = language_elements(spark, folder)
    size = F.sum("bytes")
    classes = elements.groupBy("repo_name").agg(F.when(size >= large_bytes, "large").when(size < large_bytes, "small").alias("size_class"))
    series = F.struct("language", "size_class").alias("language")
    bridge_rows = elements.join(classes, "repo_name").select("repo_name", series)
    totals = daily_totals(inputs.commits(spark, folder), bridge_rows)
    return totals.select(
        "language.language", "language.size_class", "date_commit", (F.col("gap_sum") / F.col("rows")).alias("avg_time"), "rows"
    )


def language_gap_extremes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: first and last commit time, total and largest gap, joined rows."""
    counts, points = instants(_tagged(spark, folder), CADENCE)
    linked = linked_points(points, CADENCE)
    gaps = linked.select(
        "language",
        F.lit(0).cast("long").alias("n"),
        F.col("time_sec"),
        F.coalesce(F.col("time_sec") - F.col("prev"), F.lit(0)).alias("gap"),
    )
    parts = counts.select(
        "language", "n", F.lit(None).cast("long").alias("time_sec"), F.lit(None).cast("long").alias("gap")
    ).unionByName(gaps)
    return parts.groupBy("language").agg(
        F.min("time_sec").alias("first_sec"),
        F.max("time_sec").alias("last_sec"),
        F.coalesce(F.sum("gap"), F.lit(0)).cast("long").alias("gap_sum"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("long").alias("max_gap"),
        F.sum("n").cast("long").alias("rows"),
    )


def gap_percentiles_query(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of the gaps of each language."""
    hist = gap_histogram(_tagged(spark, folder), CADENCE)
    out = nearest_rank_percentiles(hist, "language", "gap", "count", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return out.where(F.col("n") >= 1).select("language", "p50", "p90", "p99", F.col("n").cast("long"))


def approx_gap_percentiles_query(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of the gaps (Greenwald-Khanna summaries, rank error 1/accuracy)."""
    rows = gap_rows(_tagged(spark, folder), CADENCE).where(F.col("gap").isNotNull())
    out = rows.groupBy("language").agg(
        F.percentile_approx("gap", [0.5, 0.9], accuracy).alias("q"), F.count(F.lit(1)).alias("n")
    )
    return out.select("language", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), "n")


def canonical_language_cadence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cadence after merging spellings of a language (NFC, trimmed, lower-cased)."""
    bridge_rows = canonical_names(inputs.bridge(spark, folder), "language", "__canon").select(
        "repo_name", F.col("__canon").alias("language")
    )
    return daily_cadence(inputs.commits(spark, folder), bridge_rows, ordered=False)


def forecast_trend(daily: DataFrame, last_day: int, horizon: int = 14) -> DataFrame:
    """Linear-trend forecast of each language's daily mean gap for ``horizon`` days after ``last_day``.

    ``daily`` has ``language, day`` (number since 1970), ``avg_time`` and ``rows``.
    The trend is a least-squares line through all days of the language, each
    weighted by its commits, so that a day with one commit says little.  Days are
    counted from ``last_day``, which keeps the sums small.  Forecasts are clipped
    at zero, since a gap cannot be negative.  Languages with fewer than two
    active days get no forecast.
    """
    x, y, w = F.col("day") - F.lit(last_day), F.col("avg_time"), F.col("rows").cast("double")
    sums = daily.groupBy("language").agg(
        F.count(F.lit(1)).alias("days_used"), F.sum(w).alias("n"), F.sum(w * x).alias("x"), F.sum(w * y).alias("y"),
        F.sum(w * x * x).alias("xx"), F.sum(w * x * y).alias("xy"),
    )
    fit = sums.where("days_used >= 2").withColumn("slope", F.expr("(n * xy - x * y) / (n * xx - x * x)"))
    ahead = fit.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return ahead.select(
        "language",
        F.date_format(F.date_from_unix_date(F.lit(last_day) + F.col("ahead")), DAY_PATTERN).alias("date_commit"),
        F.greatest(F.lit(0.0), F.expr("(y - slope * x) / n + slope * ahead")).alias("forecast_avg_time"),
        "slope",
        "days_used",
    )


def cadence_forecast_query(spark: SparkSession, folder: str, horizon: int = 14) -> DataFrame:
    """Forecast of each language's daily mean gap for the days after the last commit of the table."""
    last_day = inputs.commits(spark, folder).agg(F.max("__day")).first()[0]
    daily = _totals(spark, folder).where(F.col("language").isNotNull() & F.col("date_commit").isNotNull())
    day = F.unix_date(F.to_date("date_commit", DAY_PATTERN))
    rates = daily.select("language", day.alias("day"), (F.col("gap_sum") / F.col("rows")).alias("avg_time"), "rows")
    return forecast_trend(rates, last_day or 0, horizon)


def committer_daily_cadence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gap between consecutive commits of each committer e-mail per UTC day, across repositories.

    The per-person counterpart of the language cadence: rows with a committer
    e-mail (compared exactly), ordered by time then day with nulls first, the
    first gap and gaps next to a null time 0; ``commits`` counts the rows.
    """
    rows = inputs.commits(spark, folder, extra=("committer.email",)).where(F.col("email").isNotNull())
    totals = gap_totals(rows, GapInput(key="email", time="time_sec", label="__day"))
    return totals.select(
        "email",
        day_number_label("__day").alias("date_commit"),
        (F.col("gap_sum") / F.col("rows")).alias("avg_time"),
        F.col("rows").alias("commits"),
    )
