"""Boundary rules of the history and quality jobs, on small commit tables built here."""

from __future__ import annotations

import datetime as dt

import pytest

from cadence.plans import history, quality
from tests.conftest import data_dir

UTC = dt.timezone.utc
BASE = 1_420_070_400  # 2015-01-01T00:00:00Z


def at(sec):
    return None if sec is None else dt.datetime.fromtimestamp(sec, UTC).replace(tzinfo=None)


@pytest.fixture
def commits_table(spark, scratch):
    """Write rows (commit, parents, repo, email, time_sec, date_sec, fetched_sec) as a commit table."""
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/repo_commits.parquet").schema

    def write(rows):
        data = []
        for commit, parents, repo, email, t, d, fetched in rows:
            person = ("Made Up", email, t, 0, at(d))
            data.append((commit, parents, person, person, "subject", "message", repo, at(fetched)))
        folder = f"{scratch}/tables"
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(f"{folder}/repo_commits.parquet")
        return folder

    return write


def test_sessions_break_only_after_more_than_an_hour(spark, commits_table):
    # E-mail addresses below are made up for the test.
    folder = commits_table(
        [
            ("a1", [], "r/one", "dev@example.test", BASE, BASE, BASE),
            ("a2", [], "r/two", "dev@example.test", BASE + 3600, BASE, BASE),
            ("a3", [], "r/one", "dev@example.test", BASE + 7201, BASE, BASE),
            ("a4", [], "r/one", "dev@example.test", BASE + 7201, BASE, BASE),
            ("b1", [], None, "other@example.test", BASE, BASE, BASE),
            ("c1", [], "r/one", None, BASE, BASE, BASE),
        ]
    )
    got = sorted(tuple(r) for r in history.commit_sessions_query(spark, folder).collect())
    assert got == [
        ("dev@example.test", BASE, BASE + 3600, 2, 2),
        ("dev@example.test", BASE + 7201, BASE + 7201, 2, 1),
        ("other@example.test", BASE, BASE, 1, 0),
    ]


def test_late_arrivals_exclude_exactly_thirty_days(spark, commits_table):
    day = 86_400
    folder = commits_table(
        [
            ("on-time", [], "r", "e", BASE, BASE, BASE + 30 * day),
            ("late", [], "r", "e", BASE, BASE, BASE + 30 * day + 1),
            ("very-late", [], "r", "e", BASE, BASE, BASE + 45 * day + 5),
            ("no-date", [], "r", "e", BASE, None, BASE + 90 * day),
        ]
    )
    got = sorted((r.commit, r.days_late) for r in quality.late_arrivals_query(spark, folder).collect())
    assert got == [("late", 30), ("very-late", 45)]


def test_dormant_repositories_from_their_last_time(spark, commits_table):
    end = history.PERIOD_END_SEC
    day = 86_400
    folder = commits_table(
        [
            ("x1", [], "idle", "e", end - 400 * day, end, end),
            ("x2", [], "idle", "e", end - 180 * day, end, end),
            ("y1", [], "busy", "e", end - 179 * day - 1, end, end),
            ("z1", [], "timeless", "e", None, end, end),
        ]
    )
    got = sorted(tuple(r) for r in history.dormant_repos_query(spark, folder).collect())
    assert got == [("idle", end - 180 * day, 180)]


def test_generations_with_merges_missing_parents_and_a_cycle(spark, commits_table):
    folder = commits_table(
        [
            ("root", ["outside"], "r", "e", BASE, BASE, BASE),
            ("a", ["root"], "r", "e", BASE, BASE, BASE),
            ("b", ["root"], "fork", "e", BASE, BASE, BASE),
            ("merge", ["a", "b"], "r", "e", BASE, BASE, BASE),
            ("tip", ["merge"], "r", "e", BASE, BASE, BASE),
            ("tip", ["a"], "fork", "e", BASE, BASE, BASE),
            ("c1", ["c2"], "r", "e", BASE, BASE, BASE),
            ("c2", ["c1"], "r", "e", BASE, BASE, BASE),
            ("above", ["c1", "root"], "r", "e", BASE, BASE, BASE),
        ]
    )
    got = {r.commit: (r.generation, r.known_parents) for r in history.commit_generations_query(spark, folder).collect()}
    assert got == {
        "root": (0, 0),
        "a": (1, 1),
        "b": (1, 1),
        "merge": (2, 2),
        "tip": (3, 2),
        "c1": (None, 1),
        "c2": (None, 1),
        "above": (None, 2),
    }


@pytest.fixture
def languages_table(spark):
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/repo_languages.parquet").schema

    def write(folder, rows):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/repo_languages.parquet")

    return write


def test_quality_rules_and_clean_split(spark, commits_table, languages_table, scratch):
    folder = commits_table(
        [
            ("ok", [], "r/known", "e", BASE, BASE, BASE),
            ("no-repo", [], None, "e", BASE, BASE, BASE),
            ("epoch", [], "r/known", "e", 0, 0, BASE),
            ("shifted", [], "r/known", "e", BASE, BASE + 7200, BASE),
            ("no-time", [], "r/known", "e", None, BASE, BASE),
            ("no-date", [], "R/KNOWN", "e", BASE, None, BASE),
        ]
    )
    languages_table(folder, [("r/known", [("C", 10)])])
    quarantine = quality.commit_quality_checks(spark, folder, f"{scratch}/quality")
    got = sorted((r.commit, r.rule) for r in quarantine.collect())
    assert got == [
        ("epoch", "epoch_time"),
        ("no-date", "null_date"),
        ("no-date", "unknown_repo"),
        ("no-repo", "null_repo"),
        ("no-time", "null_time"),
        ("shifted", "date_mismatch"),
    ]
    clean = spark.read.parquet(f"{scratch}/quality/clean")
    assert [r.commit for r in clean.collect()] == ["ok"]


def test_unmatched_commit_reasons(spark, commits_table, languages_table):
    folder = commits_table(
        [
            ("m", [], "r/has", "e", BASE, BASE, BASE),
            ("n", [], None, "e", BASE, BASE, BASE),
            ("x", [], "r/none", "e", BASE, BASE, BASE),
            ("y", [], "r/empty", "e", BASE, BASE, BASE),
            ("z", [], "r/has ", "e", BASE, BASE, BASE),
        ]
    )
    languages_table(folder, [("r/has", [("C", 1)]), ("r/empty", []), ("r/empty", None)])
    got = sorted((r.commit, r.reason) for r in quality.unmatched_commits_query(spark, folder).collect())
    assert got == [("n", "null_repo"), ("x", "no_language_row"), ("y", "no_languages"), ("z", "no_language_row")]
