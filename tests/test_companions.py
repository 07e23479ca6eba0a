"""Files that change together, counted in several queries.  All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

from cadence.plans.changes import file_companions


def test_companions_are_the_same_however_many_pairs_a_query_counts(spark, scratch):
    touched = {"1": "abc", "2": "bc", "3": "cd", "4": "cdz", "5": "e", "6": "ey", "7": "b"}
    commits = spark.createDataFrame([("r", c) for c in touched] + [("r", "1"), ("s", "1"), (None, "2")], "repo_name string, commit string")
    rows = [(c, [(path,) for path in paths]) for c, paths in touched.items()] + [("2", [("b",), (None,)])]
    changes = spark.createDataFrame(rows, "commit string, files array<struct<path: string>>")
    want = {
        ("r", "a", "b", 1, 1, 1.0), ("r", "b", "c", 2, 3, 2 / 3), ("r", "c", "b", 2, 4, 0.5), ("r", "d", "c", 2, 2, 1.0),
        ("r", "e", "y", 1, 2, 0.5), ("r", "y", "e", 1, 1, 1.0), ("r", "z", "c", 1, 1, 1.0),
        ("s", "a", "b", 1, 1, 1.0), ("s", "b", "a", 1, 1, 1.0), ("s", "c", "a", 1, 1, 1.0),
    }
    for at_once in (3, 1000):
        got = [tuple(r) for r in file_companions(commits, changes, f"{scratch}/{at_once}", at_once).collect()]
        assert len(got) == len(want) and set(got) == want


def test_only_files_that_change_twice_beside_others_are_paired(spark, scratch):
    touched = {"1": "ab", "2": "ab", "3": "bc", "4": "c", "5": "c", "6": "", "7": "d"}
    commits = spark.createDataFrame([("r", c) for c in touched], "repo_name string, commit string")
    changes = spark.createDataFrame([(c, [(path,) for path in paths]) for c, paths in touched.items()], "commit string, files array<struct<path: string>>")
    got = {tuple(r) for r in file_companions(commits, changes, f"{scratch}/steps").collect()}
    assert got == {("r", "a", "b", 2, 2, 1.0), ("r", "b", "a", 2, 3, 2 / 3), ("r", "c", "b", 1, 3, 1 / 3)}
    assert {r["path"] for r in spark.read.parquet(f"{scratch}/steps/often").collect()} == {"a", "b"}


def test_the_best_partner_over_several_queries_is_taken(spark, scratch):
    pick = random.Random(5)
    touched = {str(c): pick.sample("abcdefghij", pick.randint(1, 5)) for c in range(60)}
    commits = spark.createDataFrame([("rs"[int(c) % 2], c) for c in touched], "repo_name string, commit string")
    changes = spark.createDataFrame([(c, [(path,) for path in paths]) for c, paths in touched.items()], "commit string, files array<struct<path: string>>")
    alone, together = Counter(), defaultdict(Counter)
    for c, paths in touched.items():
        repo = "rs"[int(c) % 2]
        alone.update((repo, path) for path in paths)
        for path, other in permutations(paths, 2):
            together[repo, path][other] += 1
    want = {(*file, *min(others.items(), key=lambda x: (-x[1], x[0])), alone[file]) for file, others in together.items()}
    for at_once in (40, 1000):
        got = [tuple(r)[:5] for r in file_companions(commits, changes, f"{scratch}/{at_once}", at_once).collect()]
        assert len(got) == len(want) and set(got) == want
