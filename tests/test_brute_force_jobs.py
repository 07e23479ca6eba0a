"""Jobs without a SQL statement, checked against plain-Python versions on the real tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from cadence.plans import activity, history, variants
from tests import brute
from tests.conftest import data_dir, duck

SCALES = ["sf0.01", "odd"]


def _exports(folder):
    return duck(folder).execute("SELECT export_id, file_name, exported_at, body FROM commit_exports").fetchall()


def _utc(v):
    if v is None:
        return None
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", SCALES)
def test_fork_networks(spark, scale):
    folder = data_dir(scale)
    pairs = duck(folder).execute(
        "SELECT DISTINCT commit, repo_name FROM repo_commits WHERE repo_name IS NOT NULL"
    ).fetchall()
    by_commit = defaultdict(list)
    for c, r in pairs:
        by_commit[c].append(r)
    nodes = {r for _, r in pairs}
    edges = [(rs[0], r) for rs in by_commit.values() for r in rs[1:]]
    want = brute.components(nodes, edges)
    got = {r.repo_name: (r.network, r.network_size) for r in history.fork_networks_query(spark, folder).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


@pytest.mark.parametrize("scale", SCALES)
def test_commit_generations(spark, scale):
    folder = data_dir(scale)
    rows = duck(folder).execute("SELECT commit, parent FROM repo_commits").fetchall()
    want = brute.generations(rows)
    got = {r.commit: (r.generation, r.known_parents) for r in history.commit_generations_query(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_committers_within_bounds(spark, scale):
    folder = data_dir(scale)
    exact = {(r.language, r.month): r.committers for r in activity.distinct_committers_monthly_query(spark, folder).collect()}
    approx = {(r.language, r.month): r.committers for r in activity.approx_distinct_committers_query(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_gap_percentiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    rows = duck(folder).execute(
        open(__file__.replace("test_brute_force_jobs.py", "gaps_per_language.sql")).read()
    ).fetchall()
    gaps = defaultdict(list)
    for lang, gap in rows:
        gaps[lang].append(gap)
    got = variants.approx_gap_percentiles_query(spark, folder).collect()
    assert {r.language for r in got} == set(gaps)
    for r in got:
        g = gaps[r.language]
        assert r.n == len(g)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in g
            assert sum(x < v for x in g) <= (q + 0.01) * len(g)
            assert sum(x <= v for x in g) >= (q - 0.01) * len(g)


def test_forecast_recovers_a_trend_and_starts_after_the_data(spark):
    # A made-up series that falls by two seconds a day; the outliers have one commit against a million.
    days = [("x", d, 500.0 - 2 * d, 1_000_000) for d in range(100, 160, 3)] + [("x", 101, 9e3, 1), ("y", 120, 5.0, 3)]
    daily = spark.createDataFrame(days, "language string, day int, avg_time double, rows long")
    got = {r.date_commit: r.forecast_avg_time for r in variants.forecast_trend(daily, 200, horizon=3).collect()}
    want = {(dt.date(1970, 1, 1) + dt.timedelta(days=d)).isoformat(): 500 - 2 * d for d in (201, 202, 203)}
    assert got.keys() == want.keys() and all(abs(got[d] - want[d]) < 0.1 for d in want)
    folder = data_dir("sf0.001")
    last = duck(folder).execute("SELECT strftime(max(committer.date), '%Y-%m-%d') FROM repo_commits").fetchone()[0]
    assert {r.date_commit > last for r in variants.cadence_forecast_query(spark, folder).collect()} == {True}
