"""Chart data from a daily cadence result: filters, units, labels and series.

All filters apply to the finished metric, so earlier commits still shape the
gaps of the first kept day.  Catalyst may move the language filter below the
gap computation (it is a filter on the partition key) but never the date
range, which is not.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.labels import DAY_PATTERN, relabel

# The languages of the chart job, lower-cased as the job matches them.
# 'reat' is kept as written in the job's list; it names no language.
CHART_LANGUAGES = (
    "c", "c++", "shell", "python", "go", "java", "reat", "html", "css", "visual basic", "javascript", "dockerfile",
)
# The chart's open date range: both days are excluded.
CHART_AFTER = "2014-01-01"
CHART_BEFORE = "2015-12-15"


def keep_keys_ignoring_case(df: DataFrame, column: str, values: Iterable[str] | None) -> DataFrame:
    """Keep rows whose ``column``, lower-cased, equals a lower-cased value.

    ``None`` keeps every row; an empty list keeps none.  Nothing is trimmed,
    and the kept rows keep their own case, so 'Shell' and 'shell' stay two
    series.  Null values never match.
    """
    if values is None:
        return df
    wanted = sorted({v.lower() for v in values})
    if not wanted:
        return df.where(F.lit(False))
    return df.where(F.lower(F.col(column)).isin(wanted))


def open_range(df: DataFrame, column: str, after: str | None = None, before: str | None = None) -> DataFrame:
    """Keep ``after < column < before``; both bounds excluded, either may be omitted.

    Null values drop whenever a bound is given.
    """
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col(column) > F.lit(after))
    if before is not None:
        cond = cond & (F.col(column) < F.lit(before))
    return df.where(cond) if (after is not None or before is not None) else df


def keep_listed_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` occurs in ``keys`` (a left semi join; each row at most once)."""
    return df.join(keys.select(column), column, "left_semi")


def with_minutes(df: DataFrame, seconds: str = "avg_time", out: str = "avg_minutes") -> DataFrame:
    """Add ``out`` = ``seconds`` / 60, unrounded."""
    return df.withColumn(out, F.col(seconds) / F.lit(60.0))


def cadence_report(
    daily: DataFrame,
    languages: Iterable[str] | None = None,
    after: str | None = None,
    before: str | None = None,
    pattern: str = DAY_PATTERN,
) -> DataFrame:
    """``language, date_commit, avg_minutes`` for the chosen languages and open date range.

    The range is tested on the day itself; the label is rewritten with
    ``pattern`` afterwards, without merging days.
    """
    out = open_range(keep_keys_ignoring_case(daily, "language", languages), "date_commit", after, before)
    if pattern != DAY_PATTERN:
        out = out.withColumn("date_commit", relabel("date_commit", pattern))
    return out.select("language", "date_commit", (F.col("avg_time") / F.lit(60.0)).alias("avg_minutes"))


def series_per_key(
    report: DataFrame, key: str = "language", x: str = "date_commit", y: str = "avg_minutes", out: str = "points"
) -> DataFrame:
    """One row per key with its ``(x, y)`` points in ascending ``x`` order.

    The array per key is as long as the key's distinct days in the report,
    which the calendar bounds; rows with a null key or x are left out.
    """
    return (
        report.where(F.col(key).isNotNull() & F.col(x).isNotNull())
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct(F.col(x), F.col(y)))).alias(out))
    )


def first_rows(df: DataFrame, order: list, n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows under a total ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a top-k per partition followed by one merge
    of at most ``n`` rows per partition (``TakeOrderedAndProject``).
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
