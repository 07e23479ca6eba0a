"""Saved copies that grow by loads, archives read in part, and percentiles from stored summaries.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from cadence.plans import extract, inputs, summaries
from cadence.sources.loads import complete_loads
from tests.conftest import data_dir, duck


def _commits(spark, rows):
    """Commits (repository, month fetched) of 2015."""
    when = lambda month: dt.datetime(2015, month, 3, tzinfo=dt.timezone.utc)
    schema = "repo_name string, committer struct<time_sec: bigint, date: timestamp>, fetched_at timestamp"
    return spark.createDataFrame([(repo, (5, when(1)) if repo else None, when(month)) for repo, month in rows], schema)


def _times(folder):
    return {f: os.stat(f"{folder}/{f}").st_mtime_ns for f in os.listdir(folder)}


def test_copy_grows_by_loads_and_survives_stops(spark, scratch):
    copy = f"{scratch}/copy"
    first = [("a", 1), ("a", 1), ("b", 1), (None, 2), ("c", 4)]
    assert extract.commits_by_load(_commits(spark, []), copy).count() == 0
    got = lambda rows: [tuple(r) for r in extract.commits_by_load(_commits(spark, rows), copy).orderBy("load").collect()]
    assert got(first) == [("2015-01", 3, 3, 2), ("2015-02", 1, 4, 0), ("2015-04", 1, 5, 1)]
    untouched = _times(f"{copy}/2015-01")
    # A load is complete: its rows are not read again, whatever the source has for it now.
    later = [("x", 1), ("b", 3), ("d", 3), ("c", 4), ("e", 5)]
    after = [("2015-01", 3, 3, 2), ("2015-02", 1, 4, 0), ("2015-03", 2, 6, 1), ("2015-04", 1, 7, 1), ("2015-05", 1, 8, 1)]
    assert got(later) == after
    # A stop cut the last load off: it has files but no mark.
    os.rename(f"{copy}/2015-05/_SUCCESS", f"{scratch}/mark")
    assert complete_loads(spark, copy) == ["2015-01", "2015-02", "2015-03", "2015-04"]
    assert got(later) == after and _times(f"{copy}/2015-01") == untouched


def test_a_refresh_reads_the_source_once_however_many_loads_it_adds(spark, scratch):
    rows = [("a", 1), ("a", 1), (None, 1), ("b", 2), ("a", 3), ("c", 5)]
    table = _commits(spark, rows)
    undated = table.limit(1).withColumn("fetched_at", F.lit(None).cast("timestamp"))
    given, read = table.unionByName(undated).collect(), spark.sparkContext.accumulator(0)

    def row(r):
        read.add(1)
        return r

    source = spark.createDataFrame(spark.sparkContext.parallelize(given, 2).map(row), table.schema)
    got = extract.commits_by_load(source, f"{scratch}/copy")
    assert read.value == len(given)
    want = [("2015-01", 3, 3, 1), ("2015-02", 1, 4, 1), ("2015-03", 1, 5, 0), ("2015-05", 1, 6, 1)]
    assert [tuple(r) for r in got.orderBy("load").collect()] == want and read.value == len(given)
    copied = spark.read.orc(f"{scratch}/copy/2015-01")
    assert sorted((r["repo_name"] or "", r["date"] is None) for r in copied.collect()) == [("", True), ("a", False), ("a", False)]


GAPS = """
WITH bridge AS (SELECT repo_name, l.name AS language FROM repo_languages, unnest(language) AS u(l)),
tagged AS (SELECT language, committer.time_sec AS t, strftime(committer.date AT TIME ZONE 'UTC', '%Y-%m-%d') AS day FROM repo_commits JOIN bridge USING (repo_name)),
gaps AS (SELECT language, day, t - lag(t) OVER (PARTITION BY language ORDER BY t NULLS FIRST, day NULLS FIRST) AS gap FROM tagged)
SELECT language, day, gap FROM gaps WHERE gap IS NOT NULL AND day IS NOT NULL
"""


def test_percentiles_of_periods_are_within_their_error(spark):
    folder = data_dir("sf0.01")
    gaps = defaultdict(list)
    for language, day, gap in duck(folder).execute(GAPS).fetchall():
        for period in (day[:4], day[:7], f"{day[:4]}-Q{(int(day[5:7]) + 2) // 3}"):
            gaps[language, period].append(gap)
    got = {(r["language"], r["period"]): r for r in summaries.gap_percentile_periods_query(spark, folder).collect()}
    assert {k: r["n"] for k, r in got.items()} == {k: len(v) for k, v in gaps.items()}
    for key, values in gaps.items():
        for name, q in (("p50", 0.5), ("p90", 0.9)):
            v, n = got[key][name], len(values)
            assert v in values and sum(g < v for g in values) <= (q + 0.01) * n and sum(g <= v for g in values) >= (q - 0.01) * n


def test_summaries_of_any_range_of_days(spark):
    folder = data_dir("sf0.001")
    days = summaries.daily_gap_summaries(inputs.commits(spark, folder), inputs.bridge(spark, folder))
    got = summaries.gap_percentiles_of(days.where(F.col("day").between(16100, 16120)), F.lit("part"), {"p50": 0.5})
    want = duck(folder).execute(f"SELECT language, count(*) FROM ({GAPS}) WHERE day BETWEEN '2014-01-30' AND '2014-02-19' GROUP BY 1").fetchall()
    assert {(r["language"], r["n"]) for r in got.collect()} == set(want)
