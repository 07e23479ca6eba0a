"""The daily cadence on hand-made inputs: the golden example, edge cases and random inputs."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadence.functions.labels import day_label
from cadence.plans import inputs, variants
from cadence.plans.daily import daily_cadence, daily_cadence_query, daily_cadence_sql, daily_cadence_sql_query
from cadence.plans.extract import commit_gaps_query
from cadence.plans.inputs import with_days
from tests import brute
from tests.conftest import data_dir

COMMIT_SCHEMA = "repo_name string, time_sec long, date timestamp"
BRIDGE_SCHEMA = "repo_name string, language string"


def ts(day: str, hms: str = "00:00:00") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{hms}")


def frames(spark, commits, bridge):
    c = with_days(spark.createDataFrame(commits, COMMIT_SCHEMA))
    b = spark.createDataFrame(bridge, BRIDGE_SCHEMA)
    return c, b


def as_dict(df):
    return {(r["language"], r["date_commit"]): r["avg_time"] for r in df.collect()}


def both_forms(spark, commits, bridge, **kw):
    c, b = frames(spark, commits, bridge)
    a = as_dict(daily_cadence(c, b, **kw))
    s = as_dict(daily_cadence_sql(spark, c, b, **({"width": kw["width"]} if "width" in kw else {})))
    assert a == pytest.approx(s) if a.keys() == s.keys() else a == s
    return a


def test_golden_example(spark):
    # Five commits whose times arrive as text and are cast to seconds on entry.
    raw = spark.createDataFrame(
        [
            ("x", "12321312", ts("2020-01-01")),
            ("x", "12321320", ts("2020-02-01")),
            ("y", "12321324", ts("2020-01-01")),
            ("Z", "12321324", ts("2020-01-01")),
            ("Z", "12321329", ts("2020-01-02")),
        ],
        "repo_name string, time_sec string, date timestamp",
    )
    commits = with_days(raw.withColumn("time_sec", F.col("time_sec").cast("long")))
    bridge = spark.createDataFrame([("x", "C"), ("y", "C"), ("Z", "C++")], BRIDGE_SCHEMA)
    rows = daily_cadence(commits, bridge).collect()
    assert [(r.language, r.date_commit, r.avg_time) for r in rows] == [
        ("C", "2020-01-01", 2.0),
        ("C++", "2020-01-01", 0.0),
        ("C++", "2020-01-02", 5.0),
        ("C", "2020-02-01", 8.0),
    ]
    assert dict(daily_cadence(commits, bridge).dtypes) == {
        "language": "string", "date_commit": "string", "avg_time": "double",
    }


D1, D2, D3 = "2020-01-01", "2020-01-02", "2020-01-03"


@pytest.mark.parametrize(
    "commits, bridge, expected",
    [
        # every language of the repository counts the commit in full
        ([("r", 10, ts(D1)), ("r", 20, ts(D1))], [("r", "A"), ("r", "B")], {("A", D1): 5.0, ("B", D1): 5.0}),
        # null, unknown and differently cased repositories never match
        ([(None, 10, ts(D1)), ("R", 20, ts(D1)), ("q", 30, ts(D1))], [("r", "A"), (None, "A")], {}),
        # a repeated bridge row repeats the commits and adds zero gaps
        ([("r", 10, ts(D1)), ("r", 20, ts(D1))], [("r", "A"), ("r", "A")], {("A", D1): 2.5}),
        # gaps cross repositories and days; days without commits have no row
        ([("r1", 10, ts(D1)), ("r2", 40, ts(D3))], [("r1", "A"), ("r2", "A")], {("A", D1): 0.0, ("A", D3): 30.0}),
        # a single commit has gap 0
        ([("r", 10, ts(D1))], [("r", "A")], {("A", D1): 0.0}),
        # null times sort first and count as gap 0
        ([("r", None, ts(D1)), ("r", 10, ts(D1)), ("r", 40, ts(D1))], [("r", "A")], {("A", D1): 10.0}),
        # a null day is its own group
        ([("r", 10, ts(D1)), ("r", 40, None)], [("r", "A")], {("A", D1): 0.0, ("A", None): 30.0}),
        # equal times: the earlier day takes the gap, the later one 0
        ([("r", 10, ts(D1)), ("r", 20, ts(D2)), ("r", 20, ts(D3))], [("r", "A")], {("A", D1): 0.0, ("A", D2): 10.0, ("A", D3): 0.0}),
        # a null language is its own series
        ([("r", 10, ts(D1)), ("r", 25, ts(D1))], [("r", None)], {(None, D1): 7.5}),
        # the day comes from the date, the order from the time
        ([("x", 1, ts("2020-02-01")), ("x", 9, ts("2020-01-01"))], [("x", "C")], {("C", "2020-02-01"): 0.0, ("C", "2020-01-01"): 8.0}),
    ],
)
def test_edge_cases(spark, commits, bridge, expected):
    assert both_forms(spark, commits, bridge, hot_rows=1) == pytest.approx(expected)


def test_empty_input_keeps_schema(spark):
    c, b = frames(spark, [], [])
    out = daily_cadence(c, b)
    assert out.count() == 0
    assert out.columns == ["language", "date_commit", "avg_time"]


def test_label_is_utc_whatever_the_session_zone(spark):
    c, _ = frames(spark, [("r", 1, dt.datetime(2020, 1, 1, 23, 30))], [])
    before = c.select("date_commit").first()[0]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        # The stored instant is 23:30 UTC; the label must stay the UTC day.
        raw = spark.createDataFrame([(1,)], "x int").select(
            day_label(F.timestamp_micros(F.lit(1577921400 * 1_000_000))).alias("d")
        )
        assert raw.first()[0] == "2020-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == "2020-01-01"


def test_sql_form_runs_twice(spark):
    c, b = frames(spark, [("r", 10, ts(D1)), ("r", 20, ts(D2))], [("r", "A")])
    first = daily_cadence_sql(spark, c, b).collect()
    second = daily_cadence_sql(spark, c, b).collect()
    assert first == second and len(first) == 2


repos = st.sampled_from(["hot", "hot", "hot", "a", "b", "B", None])
days = st.sampled_from([D1, D2, D3, None])
commit_rows = st.lists(
    st.tuples(repos, st.one_of(st.none(), st.integers(-200, 400)), days), min_size=0, max_size=40
)
bridge_rows = st.lists(st.tuples(repos, st.sampled_from(["A", "a", "B", None])), min_size=0, max_size=8)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(commit_rows, bridge_rows, st.sampled_from([1, 7, 50, 86_400]))
def test_random_inputs_match_brute_force(spark, commits, bridge, width):
    rows = [(r, t, ts(d) if d else None) for r, t, d in commits]
    want = brute.daily_cadence([(r, t, d) for r, t, d in commits], bridge)
    got = both_forms(spark, rows, bridge, hot_rows=3, width=width)
    assert got.keys() == want.keys()
    assert got == pytest.approx(want)


@pytest.mark.parametrize(
    "job",
    [
        daily_cadence_query, daily_cadence_sql_query, commit_gaps_query, variants.gap_percentiles_query,
        variants.approx_gap_percentiles_query,
    ],
    ids=lambda job: job.__name__,
)
def test_commits_are_scanned_once(spark, job):
    result = job(spark, data_dir("sf0.01"))
    result.collect()
    executed = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[.*committer", executed)) == 1
