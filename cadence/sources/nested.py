"""Flattening nested commit records and unnesting repository languages.

A commit extract holds the committer as a struct and a repository's
languages as an array of structs.  These helpers lift the fields the metrics
need to flat columns.  They are projections and generators only, so Catalyst
prunes the nested schema down to the leaves that are used (``ReadSchema``
shows ``struct<time_sec,date>``, not the whole record).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten(df: DataFrame, paths: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Select nested fields as top-level columns.

    ``paths`` is a list of dotted paths, each named after its leaf
    (``"committer.time_sec"`` becomes ``time_sec``), or a mapping from output
    name to path.  A null parent struct gives null leaves.
    """
    if isinstance(paths, Mapping):
        items = list(paths.items())
    else:
        items = [(p.rsplit(".", 1)[-1], p) for p in paths]
    return df.select(*[F.col(path).alias(name) for name, path in items])


def unnest(df: DataFrame, array_col: str, keep: Sequence[str] = ("repo_name",)) -> DataFrame:
    """One row per element of an array of structs, with the struct's fields as columns.

    Null and empty arrays give no row (an inner lateral join, not an outer
    one); repeated elements and repeated rows all stay.
    """
    return df.select(*keep, F.inline(array_col))


def commits_from_extract(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Flat commits ``repo_name, time_sec, date`` (plus ``extra`` paths) from a raw extract.

    ``time_sec`` and ``date`` come from the committer record and are kept as
    they are: they are independent inputs and may disagree.
    """
    cols = {"repo_name": "repo_name", "time_sec": "committer.time_sec", "date": "committer.date"}
    for path in extra:
        cols[path.rsplit(".", 1)[-1]] = path
    return flatten(raw, cols)


def bridge_from_extract(raw: DataFrame, name_as: str = "language") -> DataFrame:
    """Repository-to-language rows ``repo_name, <name_as>`` from nested language arrays.

    One row per array element, with the element's name unchanged (no
    trimming, case kept, null names kept).
    """
    return unnest(raw.select("repo_name", "language"), "language").select(
        "repo_name", F.col("name").alias(name_as)
    )

