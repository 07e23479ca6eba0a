"""Sources: reading JSON array files with a declared schema, ORC round trips, flattening."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.plans import extract
from cadence.sources.nested import flatten, unnest
from cadence.sources.tables import read_json_array
from tests.conftest import data_dir, duck

SCHEMA = T.StructType(
    [
        T.StructField("repo_name", T.StringType()),
        T.StructField("time_sec", T.StringType()),
        T.StructField("date", T.TimestampType()),
    ]
)


def test_json_array_file_round_trip(spark, scratch):
    rows = duck(data_dir("sf0.001")).execute(
        "SELECT repo_name, committer.time_sec, committer.date AT TIME ZONE 'UTC' FROM repo_commits"
    ).fetchall()
    records = [
        {"repo_name": r, "time_sec": None if t is None else str(t), "date": None if d is None else d.strftime("%Y-%m-%dT%H:%M:%S.000Z")}
        for r, t, d in rows
    ]
    # Odd records written for this test: a missing field, an extra key and a zone-less date.
    records += [{"repo_name": "x/y"}, {"repo_name": "x/y", "time_sec": "1", "date": "2015-03-01 12:00:00", "note": 1}]
    path = f"{scratch}/commits.json"
    with open(path, "w") as fh:
        json.dump(records, fh, indent=2)
    got = sorted(((r.repo_name, r.time_sec, r.date) for r in read_json_array(spark, path, SCHEMA).collect()), key=repr)
    want = sorted(
        (
            (rec.get("repo_name"), rec.get("time_sec"),
             None if rec.get("date") is None else dt.datetime.fromisoformat(rec["date"].replace("Z", "")))
            for rec in records
        ),
        key=repr,
    )
    assert got == want


def test_orc_round_trip_keeps_every_row_once(spark, scratch):
    folder = data_dir("odd")
    rows = extract.unnest_languages_query(spark, folder)
    back = extract.orc_round_trip(rows, f"{scratch}/bridge")
    assert back.schema.simpleString() == rows.schema.simpleString()
    assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.collect()))


def test_flatten_and_unnest(spark):
    df = spark.createDataFrame(
        [("r", (1, None), [("A", 3), ("B", None)]), ("s", None, []), ("t", (2, None), None)],
        "repo_name string, committer struct<time_sec:long,date:timestamp>, language array<struct<name:string,bytes:long>>",
    )
    flat = flatten(df, ["repo_name", "committer.time_sec"]).collect()
    assert [tuple(r) for r in flat] == [("r", 1), ("s", None), ("t", 2)]
    names = sorted((r.repo_name, r.name) for r in unnest(df, "language").collect())
    assert names == [("r", "A"), ("r", "B")]
    assert unnest(df, "language").columns == ["repo_name", "name", "bytes"]
    assert df.select(F.size("language")).count() == 3
