"""Reports and views derived from the daily cadence.

Each ``*_query(spark, folder)`` computes the daily cadence over the whole
commit and language tables in ``folder`` first and then shapes its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.labels import MONTH_PATTERN, label_to_epoch_seconds, relabel
from cadence.operators.reconcile import reconcile
from cadence.operators.report import (
    CHART_AFTER,
    CHART_BEFORE,
    CHART_LANGUAGES,
    cadence_report,
    first_rows,
    keep_keys_ignoring_case,
    keep_listed_keys,
    open_range,
    series_per_key,
    with_minutes,
)
from cadence.plans import inputs
from cadence.plans.daily import daily_cadence, daily_cadence_sql


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return daily_cadence(inputs.commits(spark, folder), inputs.bridge(spark, folder), ordered=False)


def cadence_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """The chart job's report: its languages, case-insensitively, strictly inside its date range, in minutes."""
    return cadence_report(_daily(spark, folder), CHART_LANGUAGES, CHART_AFTER, CHART_BEFORE)


def cadence_series_query(spark: SparkSession, folder: str) -> DataFrame:
    """One ordered ``(date_commit, avg_minutes)`` series per language of the chart report."""
    return series_per_key(cadence_report_query(spark, folder))


def relabel_month_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows with their label rewritten as ``yyyy-MM``; days are not merged."""
    daily = _daily(spark, folder)
    return daily.select("language", relabel("date_commit", MONTH_PATTERN).alias("date_commit"), "avg_time")


def parse_label_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows with ``axis_sec``, the epoch seconds of the day's UTC midnight."""
    daily = _daily(spark, folder)
    return daily.select("language", "date_commit", label_to_epoch_seconds("date_commit").alias("axis_sec"))


def selected_language_days_query(spark: SparkSession, folder: str, repo: str = "corvalis/kernel") -> DataFrame:
    """Daily rows of the languages that repository ``repo`` lists (a semi join with a key table)."""
    keys = (
        inputs.bridge(spark, folder)
        .where((F.col("repo_name") == F.lit(repo)) & F.col("language").isNotNull())
        .select("language")
        .distinct()
    )
    return keep_listed_keys(_daily(spark, folder), keys, "language")


def case_insensitive_language_filter_query(
    spark: SparkSession, folder: str, languages: tuple[str, ...] | None = ("C", "Shell", "VISUAL BASIC")
) -> DataFrame:
    """Daily rows of the listed languages, compared lower-cased, keeping their case."""
    return keep_keys_ignoring_case(_daily(spark, folder), "language", languages)


def open_date_range_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows strictly inside the chart range, filtered after the metric."""
    return open_range(_daily(spark, folder), "date_commit", CHART_AFTER, CHART_BEFORE)


def distinct_languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct language values of the daily result (exact comparison)."""
    return _daily(spark, folder).select("language").distinct()


def cadence_minutes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows with the mean gap also in minutes."""
    return with_minutes(_daily(spark, folder))


def sort_by_day_query(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` daily rows by day, then language (nulls first), ranked."""
    order = [F.col("date_commit").asc_nulls_first(), F.col("language").asc_nulls_first()]
    return first_rows(_daily(spark, folder), order, n).select("rank", "language", "date_commit", "avg_time")


def api_parity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the DataFrame and SQL forms of the daily cadence over the whole tables."""
    commit_rows, bridge_rows = inputs.commits(spark, folder), inputs.bridge(spark, folder)
    left = daily_cadence(commit_rows, bridge_rows, ordered=False)
    right = daily_cadence_sql(spark, commit_rows, bridge_rows)
    return reconcile(left, right, ["language", "date_commit"], "avg_time")
