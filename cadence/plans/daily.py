"""Daily cadence: the mean time between consecutive commits per language and UTC day.

Two forms give the same rows:

* :func:`daily_cadence` -- DataFrame API, with the hot-key split of the
  commit-to-language join and the bucketed gap plan of
  :mod:`cadence.operators.gaps`;
* :func:`daily_cadence_sql` -- one SQL statement over the two inputs passed as
  named frames (``spark.sql(text, commits=..., bridge=...)``), stating the same
  plan in SQL.  No view is registered, so it can run any number of times in a
  session.

Rules: commits fan out to every language row of their repository (exact,
case-sensitive ``repo_name``; null names never match; repeats all count).
Within each language, rows are ordered by ``time_sec`` then the day label,
nulls first; the gap is the difference to the previous row's time, 0 for the
first row and whenever a time is null.  Gaps cross repositories and days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from cadence.functions.labels import DAY_SECONDS, day_number_label
from cadence.operators.gaps import GapInput, gap_totals
from cadence.operators.joins import DEFAULT_BROADCAST_ROWS, DEFAULT_HOT_ROWS, EVEN_SPLITS, split_evenly
from cadence.plans import inputs

CADENCE = GapInput(key="language", time="time_sec", label="__day", weight="__w")


def daily_totals(
    commit_rows: DataFrame,
    bridge_rows: DataFrame,
    *,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    width: int = DAY_SECONDS,
) -> DataFrame:
    """``language, date_commit, rows, gap_sum`` -- the additive parts of the metric.

    Coarser calendars (weeks, months, trailing windows) are sums of these.
    """
    tagged = inputs.tag(commit_rows, bridge_rows, hot_rows=hot_rows, broadcast_rows=broadcast_rows)
    totals = gap_totals(tagged, CADENCE, width)
    return totals.select("language", day_number_label("__day").alias("date_commit"), "rows", "gap_sum")


def cadence_from_totals(totals: DataFrame) -> DataFrame:
    """``language, date_commit, avg_time`` = gap_sum / rows."""
    return totals.select(
        "language", "date_commit", (F.col("gap_sum").cast("double") / F.col("rows").cast("double")).alias("avg_time")
    )


def daily_cadence(
    commit_rows: DataFrame,
    bridge_rows: DataFrame,
    *,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    width: int = DAY_SECONDS,
    ordered: bool = True,
) -> DataFrame:
    """``language, date_commit, avg_time`` from flat commits and bridge rows.

    ``commit_rows`` needs ``repo_name, time_sec, __day`` (see
    :func:`cadence.plans.inputs.with_days`);
    ``bridge_rows`` needs ``repo_name, language``.  The result is sorted by
    day, then language, unless ``ordered`` is false.
    """
    totals = daily_totals(commit_rows, bridge_rows, hot_rows=hot_rows, broadcast_rows=broadcast_rows, width=width)
    out = cadence_from_totals(totals)
    return out.orderBy("date_commit", "language") if ordered else out


# The metric in Spark SQL.  {commits} and {bridge} are DataFrames passed by name.  A window over each range of
# {width} seconds finds the gaps inside it; what enters a range from before is added on the range's summary.
DAILY_CADENCE_SPARK_SQL = """
WITH points AS (
  SELECT b.language,
         c.time_sec,
         CAST(floor(unix_micros(c.date) / 86400000000) AS BIGINT) AS day,
         CAST(floor(c.time_sec / {width}) AS BIGINT) AS r,
         count(*) AS n
  FROM {commits} c JOIN {bridge} b USING (repo_name, split)
  GROUP BY 1, 2, 3, 4
),
linked AS (
  SELECT *, lag(time_sec) OVER (PARTITION BY language, r ORDER BY time_sec, day) AS prev
  FROM points
),
ranges AS (
  SELECT language, r, day,
         sum(n) AS n,
         coalesce(sum(time_sec - prev), 0) AS gap,
         min(time_sec) FILTER (WHERE prev IS NULL) AS first_t,
         max(time_sec) AS last_t
  FROM linked
  GROUP BY language, r, day
),
entered AS (
  SELECT language, day, n, gap,
         first_t - max(last_t) OVER (
           PARTITION BY language ORDER BY r RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
         ) AS enter_gap
  FROM ranges
),
per_day AS (
  SELECT language, day, CAST(sum(gap + coalesce(enter_gap, 0)) AS DOUBLE) / CAST(sum(n) AS DOUBLE) AS avg_time
  FROM entered
  GROUP BY language, day
)
SELECT language, date_format(date_from_unix_date(CAST(day AS INT)), 'yyyy-MM-dd') AS date_commit, avg_time
FROM per_day
"""


def daily_cadence_sql(
    spark: SparkSession,
    commit_rows: DataFrame,
    bridge_rows: DataFrame,
    width: int = DAY_SECONDS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The same metric as :func:`daily_cadence`, stated as one SQL statement.

    ``commit_rows`` needs ``repo_name, time_sec, date``; ``bridge_rows`` needs
    ``repo_name, language``.  Rows come in no set order; sort the result
    (``orderBy("date_commit", "language")``) for day order.  A bridge of more
    than ``broadcast_rows`` rows is joined with every repository split into parts.
    """
    small = bridge_rows.count() <= broadcast_rows
    commit_rows, bridge_rows = split_evenly(
        commit_rows.select("repo_name", "time_sec", "date"), bridge_rows.select("repo_name", "language"),
        ["time_sec", "date"], 1 if small else EVEN_SPLITS,
    )
    return spark.sql(
        DAILY_CADENCE_SPARK_SQL,
        commits=commit_rows,
        bridge=F.broadcast(bridge_rows) if small else bridge_rows,
        width=int(width),
    )


def daily_cadence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cadence over the commit and language tables stored in ``folder`` (rows in no set order)."""
    return daily_cadence(inputs.commits(spark, folder), inputs.bridge(spark, folder), ordered=False)


def daily_cadence_sql_query(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL form over the tables in ``folder``."""
    return daily_cadence_sql(spark, inputs.commits(spark, folder), inputs.bridge(spark, folder))
