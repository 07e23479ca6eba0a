"""Building blocks on small inputs built here, checked against plain Python."""

from __future__ import annotations

import contextlib
import io
import os
import shutil
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadence.functions.labels import check_pattern, relabel
from cadence.operators.gaps import GapInput, gap_histogram, nearest_rank_percentiles
from cadence.operators.graph import connected_components, longest_path_depth
from cadence.operators.joins import fan_out
from cadence.operators.ordered import repeat_rows, running_max, running_sum, top_k_per_group, with_previous
from cadence.operators.report import cadence_report, keep_keys_ignoring_case, open_range, series_per_key
from cadence.plans import daily, extract
from cadence.plans.history import commit_sessions
from cadence.sources.snapshots import materialize_once, snapshot_complete
from tests import brute
from tests.conftest import data_dir

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
keys = st.sampled_from(["a", "b", "c", None])


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(-500, 500)), max_size=40, unique=True), st.sampled_from([1, 3, 100]))
def test_with_previous_equals_lag(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, o long")
    got = {(r.k, r.o): r.prev for r in with_previous(df, ["k"], "o", width).collect()}
    assert got == brute.previous_values(rows)


@SETTINGS
@given(
    st.lists(st.tuples(keys, st.integers(-300, 300), st.integers(0, 9)), max_size=40, unique_by=lambda r: (r[0], r[1])),
    st.sampled_from([1, 7, 1000]),
)
def test_running_sum_and_max(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, o long, v long")
    summed = running_sum(df, ["k"], "o", "v", width, out="cum", total="tot").collect()
    maxed = running_max(df, ["k"], "o", "v", width, out="mx").collect()
    per = defaultdict(list)
    for k, o, v in rows:
        per[k].append((o, v))
    for r in summed:
        vals = per[r.k]
        assert r.cum == sum(v for o, v in vals if o <= r.o)
        assert r.tot == sum(v for _, v in vals)
    for r in maxed:
        assert r.mx == max(v for o, v in per[r.k] if o <= r.o)


@SETTINGS
@given(st.lists(st.tuples(keys, st.text("xyz", min_size=1, max_size=3), st.integers(0, 5)), max_size=40,
                unique_by=lambda r: (r[0], r[1])))
def test_top_k_per_group(spark, rows):
    df = spark.createDataFrame(rows, "g string, m string, v long")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("m").asc()], 2, spread_by=["m"], spread=3).collect()
    per = defaultdict(list)
    for g, m, v in rows:
        per[g].append((-v, m))
    want = {(g, i + 1, m) for g, vals in per.items() for i, (_, m) in enumerate(sorted(vals)[:2])}
    assert {(r.g, r.rank, r.m) for r in got} == want


def test_repeat_rows_counts(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7), ("d", 10)], "k string, n long")
    got = defaultdict(int)
    for r in repeat_rows(df, "n", chunk=3).collect():
        got[r.k] += 1
    assert dict(got) == {"b": 1, "c": 7, "d": 10}


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("path", [{"broadcast_rows": 10_000}, {"broadcast_rows": None, "hot_rows": 2}])
def test_fan_out_paths_equal_plain_join(spark, how, path):
    events = spark.createDataFrame(
        [("hot", i) for i in range(9)] + [("cold", 1), (None, 2), ("lonely", 3), ("hot", 0)], "repo string, t long"
    )
    bridge = spark.createDataFrame([("hot", "A"), ("hot", "B"), ("cold", "A"), ("cold", "A"), (None, "A")], "repo string, lang string")
    got = sorted(map(tuple, fan_out(events, bridge, "repo", how=how, **path).select("repo", "t", "lang").collect()), key=repr)
    want = sorted(map(tuple, events.join(bridge, "repo", how).select("repo", "t", "lang").collect()), key=repr)
    assert got == want


def test_snapshot_built_once_reused_and_rebuilt_when_incomplete(spark, scratch):
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([("r", 1), ("r", 1)], "repo_name string, time_sec long")

    path = f"{scratch}/snap"
    first = materialize_once(spark, path, build).collect()
    assert snapshot_complete(spark, path) and len(first) == 2

    def fail():
        raise AssertionError("the source must not be read again")

    assert sorted(materialize_once(spark, path, fail).collect()) == sorted(first)
    # A folder without the completion marker, as left by a stop mid-write.
    broken = f"{scratch}/broken"
    os.makedirs(broken)
    for name in os.listdir(path):
        if name != "_SUCCESS" and not name.startswith("."):
            shutil.copyfile(f"{path}/{name}", f"{broken}/{name}")
    assert not snapshot_complete(spark, broken)
    assert sorted(materialize_once(spark, broken, build).collect()) == sorted(first)
    assert len(calls) == 2


def test_job_rerun_reads_snapshots_only(spark, scratch):
    folder = data_dir("sf0.001")
    src_c, src_l = f"{folder}/repo_commits.parquet", f"{folder}/repo_languages.parquet"
    first = sorted(extract.cadence_job(spark, src_c, src_l, f"{scratch}/job").collect())
    again = sorted(extract.cadence_job(spark, f"{scratch}/missing-c", f"{scratch}/missing-l", f"{scratch}/job").collect())
    assert first == again


def test_week_based_year_patterns_are_rejected():
    with pytest.raises(ValueError):
        check_pattern("YYYY-MM-dd")
    with pytest.raises(ValueError):
        check_pattern("yyyy-DD")
    assert check_pattern("yyyy-MM-dd 'Year'") == "yyyy-MM-dd 'Year'"


def test_report_filters_and_series(spark):
    daily_rows = spark.createDataFrame(
        [
            ("C", "2014-01-01", 60.0), ("C", "2014-01-05", 120.0), ("c", "2014-01-06", 60.0),
            ("Python ", "2014-01-05", 60.0), (None, "2014-01-05", 60.0), ("Go", None, 60.0),
            ("Java", "2016-01-01", 60.0),
        ],
        "language string, date_commit string, avg_time double",
    )
    assert keep_keys_ignoring_case(daily_rows, "language", None).count() == 7
    assert keep_keys_ignoring_case(daily_rows, "language", []).count() == 0
    assert {r.language for r in keep_keys_ignoring_case(daily_rows, "language", ["c"]).collect()} == {"C", "c"}
    assert open_range(daily_rows, "date_commit", "2014-01-01", "2015-12-15").count() == 4
    report = cadence_report(daily_rows, ["c", "python", "java"], "2014-01-01", "2015-12-15")
    assert sorted(map(tuple, report.collect())) == [("C", "2014-01-05", 2.0), ("c", "2014-01-06", 1.0)]
    month = cadence_report(daily_rows, ["c"], "2014-01-01", None, pattern="yyyy-MM").collect()
    assert sorted(r.date_commit for r in month) == ["2014-01", "2014-01"]
    series = {r.language: [tuple(p) for p in r.points] for r in series_per_key(report).collect()}
    assert series == {"C": [("2014-01-05", 2.0)], "c": [("2014-01-06", 1.0)]}
    labels = spark.range(1).select(
        relabel(F.lit("2014-12-28"), "yyyy-MM-dd").alias("d"), relabel(F.lit("2013-12-29"), "yyyy-MM").alias("m")
    ).first()
    assert (labels.d, labels.m) == ("2014-12-28", "2013-12")


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_source_condition_and_columns_reach_the_scan(spark):
    plan = _plan(extract.connector_scan_query(spark, data_dir("sf0.001")), "formatted")
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(repo_name,corvalis/kernel)" in pushed
    assert "GreaterThanOrEqual(committer.time_sec,1420070400)" in pushed
    assert "ReadSchema: struct<commit:string,committer:struct<time_sec:bigint>,subject:string,repo_name:string>" in plan


def test_daily_cadence_plan_runs_the_inputs_once_without_python(spark):
    df = daily.daily_cadence_query(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    final = plan.split("isFinalPlan=true")[1].split("Initial Plan")[0]
    assert final.count("FileScan parquet [committer") == 1
    # Combined instants, their ranges, and the ranges' summaries: nothing else is shuffled, and no branch runs twice.
    assert final.count("Exchange hashpartitioning") == 3 and "ReusedExchange" not in final
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "struct<time_sec:bigint,date:timestamp>" in plan


def _sessions_brute(rows, gap=3600):
    per = defaultdict(list)
    for email, t, repo in rows:
        if email is not None and t is not None:
            per[email].append((t, repo))
    out = set()
    for email, vals in per.items():
        vals.sort(key=lambda v: v[0])
        start, prev, n, repos = None, None, 0, set()
        for t, repo in vals:
            if prev is not None and t - prev > gap:
                out.add((email, start, prev, n, len(repos)))
                start, n, repos = None, 0, set()
            if start is None:
                start = t
            n += 1
            prev = t
            if repo is not None:
                repos.add(repo)
        out.add((email, start, prev, n, len(repos)))
    return out


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a@x.test", "b@x.test", None]),
            st.one_of(st.none(), st.integers(0, 5).map(lambda k: k * 1800), st.integers(-90_000, 200_000)),
            st.sampled_from(["r1", "r2", None]),
        ),
        max_size=30,
    )
)
def test_commit_sessions_match_brute_force(spark, rows):
    # Made-up committers for the test.
    df = spark.createDataFrame(
        [((e, t), r) for e, t, r in rows], "committer struct<email:string,time_sec:bigint>, repo_name string"
    )
    got = {tuple(r) for r in commit_sessions(df).collect()}
    assert got == _sessions_brute(rows)


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["A", "B", None]), st.one_of(st.none(), st.integers(-50, 300))),
        max_size=40,
    ),
    st.sampled_from([1, 16, 4096]),
)
def test_gap_percentiles_match_brute_force(spark, rows, width):
    spec = GapInput(key="language", time="t", label="d")
    df = spark.createDataFrame([(k, t, 0) for k, t in rows], "language string, t long, d long")
    hist = gap_histogram(df, spec)
    got = {
        r.language: (r.p50, r.p90, r.n)
        for r in nearest_rank_percentiles(hist, "language", "gap", "count", {"p50": 0.5, "p90": 0.9}, width).collect()
        if r.n >= 1
    }
    per = defaultdict(list)
    for k, t in rows:
        per[k].append(t)
    want = {}
    for k, times in per.items():
        ordered = sorted(times, key=lambda v: (v is not None, v if v is not None else 0))
        gaps = [b - a for a, b in zip(ordered, ordered[1:]) if a is not None and b is not None]
        if gaps:
            want[k] = (brute.nearest_rank(gaps, 0.5), brute.nearest_rank(gaps, 0.9), len(gaps))
    assert got == want


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), max_size=20),
    st.sets(st.integers(0, 15), max_size=6),
)
def test_connected_components_match_union_find(spark, scratch, edges, lonely):
    names = {i: f"n{i:02d}" for i in range(16)}
    nodes = sorted({names[a] for a, _ in edges} | {names[b] for _, b in edges} | {names[i] for i in lonely})
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame([(names[a], names[b]) for a, b in edges], "a string, b string")
    got = {r.node: r.component for r in connected_components(node_df, edge_df, f"{scratch}/cc").collect()}
    want = {n: root for n, (root, _) in brute.components(nodes, [(names[a], names[b]) for a, b in edges]).items()}
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10), st.lists(st.integers(0, 12), max_size=3)), min_size=1, max_size=14))
def test_longest_parent_chains_match_kahn_layering(spark, scratch, rows):
    named = [(f"c{c:02d}", [f"c{p:02d}" for p in ps]) for c, ps in rows]
    nodes = spark.createDataFrame([(c,) for c in sorted({c for c, _ in named})], "node string")
    known = {c for c, _ in named}
    links = spark.createDataFrame(
        sorted({(c, p) for c, ps in named for p in ps if p in known}), "child string, parent string"
    )
    got = {r.node: r.depth for r in longest_path_depth(nodes, links, f"{scratch}/depth").collect()}
    want = {c: g for c, (g, _) in brute.generations(named).items()}
    assert got == want


def test_components_of_a_long_chain_with_falling_names(spark, scratch):
    names = [f"r{200 - i:03d}" for i in range(200)]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "a string, b string")
    got = connected_components(spark.createDataFrame([(n,) for n in names], "node string"), edges, f"{scratch}/chain")
    assert {r.component for r in got.collect()} == {"r001"}


def test_depth_of_a_history_with_two_parents_each(spark, scratch):
    edges = [(f"c{i:03d}", f"c{i - k:03d}") for i in range(300) for k in (1, 2) if i >= k]
    nodes = spark.createDataFrame([(f"c{i:03d}",) for i in range(300)], "node string")
    got = longest_path_depth(nodes, spark.createDataFrame(edges, "child string, parent string"), f"{scratch}/depth")
    assert {r.node: r.depth for r in got.collect()} == {f"c{i:03d}": i for i in range(300)}


def test_rounds_of_a_long_chain_keep_only_two_states(spark, scratch):
    edges = [(f"c{i:02d}", f"c{i - 1:02d}") for i in range(1, 40)]
    nodes = spark.createDataFrame([(f"c{i:02d}",) for i in range(40)], "node string")
    got = longest_path_depth(nodes, spark.createDataFrame(edges, "child string, parent string"), f"{scratch}/depth")
    assert {r.node: r.depth for r in got.collect()} == {f"c{i:02d}": i for i in range(40)}
    [root] = os.listdir(f"{scratch}/depth")
    assert sorted(os.listdir(f"{scratch}/depth/{root}")) == ["edges", "names", "resolved", "state-0", "state-1"]
