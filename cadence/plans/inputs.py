"""The commit and language inputs every cadence job starts from.

``commits``: ``repo_name, time_sec, date`` flattened from the committer record.
``bridge``: ``repo_name, language``, one row per element of a repository's
language array.  Both keep every row: nothing is cleaned or de-duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.labels import day_label, utc_day_number
from cadence.operators.joins import DEFAULT_BROADCAST_ROWS, DEFAULT_HOT_ROWS, fan_out
from cadence.sources.nested import bridge_from_extract, commits_from_extract
from cadence.sources.tables import read_named

COMMITS_TABLE = "repo_commits"
LANGUAGES_TABLE = "repo_languages"
EXPORTS_TABLE = "commit_exports"


def raw_commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, COMMITS_TABLE)


def raw_languages(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, LANGUAGES_TABLE)


def commits(spark: SparkSession, folder: str, extra: Sequence[str] = ()) -> DataFrame:
    """Flat commits with their UTC day as text (``date_commit``) and as a day number (``__day``)."""
    flat = commits_from_extract(raw_commits(spark, folder), extra)
    return with_days(flat)


def with_days(commit_rows: DataFrame, date: str = "date") -> DataFrame:
    """Add ``date_commit`` (UTC ``yyyy-MM-dd``) and ``__day`` (UTC day number) from ``date``."""
    return commit_rows.withColumn("date_commit", day_label(date)).withColumn("__day", utc_day_number(date))


def bridge(spark: SparkSession, folder: str) -> DataFrame:
    return bridge_from_extract(raw_languages(spark, folder))


def weighted_bridge(bridge_rows: DataFrame, key: str = "repo_name", category: str = "language") -> DataFrame:
    """Bridge rows ``(key, category, __w)`` with weight 1 each.

    Repeated bridge rows stay repeated: each joined copy carries weight 1 and
    the map-side partial aggregation after the join combines them, which is
    cheaper than collapsing the bridge with a shuffle of its own.
    """
    return bridge_rows.select(key, category, F.lit(1).cast("long").alias("__w"))


def tag(
    commit_rows: DataFrame,
    bridge_rows: DataFrame,
    *,
    columns: Sequence[str] = ("time_sec", "__day"),
    weighted: bool = True,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Fan commits out to the languages of their repository (exact, case-sensitive).

    With ``weighted`` each joined row carries ``__w`` (1 per bridge row), the
    weight the gap metric sums.  The bridge's rows are counted first: a bridge
    of at most ``broadcast_rows`` rows is broadcast, a larger one is joined
    with the hot-repository split of :func:`cadence.operators.joins.fan_out`.
    """
    events = commit_rows.select("repo_name", *columns)
    side = weighted_bridge(bridge_rows) if weighted else bridge_rows.select("repo_name", "language")
    # One count of the bridge (a scan, no shuffle) decides between broadcast and split.
    bound = bridge_rows.count() if broadcast_rows is not None else None
    return fan_out(
        events, side, "repo_name", hot_rows=hot_rows, broadcast_rows=broadcast_rows, bridge_rows_at_most=bound
    )
