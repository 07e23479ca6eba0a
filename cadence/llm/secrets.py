"""Credentials in texts, and how widely each is copied.

Patterns find candidates; whether one is a secret shows in the corpus.  A key
from a tutorial stands in many documents of many owners.  A live key stands in
few places, all of one owner, however often that owner's files are copied.  So
every candidate's hash is counted over the whole corpus: documents, distinct
sources, and distinct owners, where an owner is the first part of a source's
name, up to the first slash (``owner/repository``), or the whole name.

Only hashes of candidates are shuffled, never their text.  Counts are summed
before they are shuffled, so an example key in a third of all documents is one
row from each partition.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import share_package
from cadence.sources.snapshots import fresh_folder

#: Kinds of candidates in the order of their names in digests: pattern, the group that is the secret, its least length.
KINDS = {
    "assign": (
        re.compile(
            r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
            r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        1,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
# Runs of hexadecimal digits shorter than the least length can't matter; looking for long ones only is faster.
_LONG_HEX = re.compile(r"[0-9a-f]{16,}")
#: Further kinds: formats that well-known services give to their keys.
MORE_KINDS = {
    "github": re.compile(r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    "slack": re.compile(r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    "google": re.compile(r"\bAIza[A-Za-z0-9_-]{35}"),
    "stripe": re.compile(r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    "jwt": re.compile(r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    "private_key": re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
}
#: A candidate with this many owners, or this many sources, is a widely copied example.
SHARED_OWNERS, SHARED_SOURCES = 3, 5

_FOUND = "array<struct<kind:string,start:int,end:int,value:string>>"


def find_candidates(text: str | None) -> list[dict]:
    """Matches of all kinds in a text, ordered by start and then kind; positions count characters."""
    if not text:
        return []
    out = []
    for rank, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        pattern = _LONG_HEX if kind == "hex" else pattern
        out += [(m.start(), rank, kind, m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    for rank, (kind, pattern) in enumerate(MORE_KINDS.items(), len(KINDS)):
        out += [(m.start(), rank, kind, m.end(), m[0]) for m in pattern.finditer(text)]
    return [{"kind": kind, "start": start, "end": end, "value": value} for start, _, kind, end, value in sorted(out)]


def _candidates(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([find_candidates(t) for t in texts], index=texts.index)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Candidates in ``docs`` (``doc_id``, ``text``, ``source``), one row each, with how widely they are copied.

    Returns ``doc_id, kind, start, end, value_sha256, places, sources, owners,
    verdict``.  ``start`` and ``end`` count characters, end exclusive.  The
    verdict is ``example`` for a value of several owners or many sources, and
    ``live`` otherwise.  A null text has no candidates.  Documents without a
    source count as one source and owner between them.  Repeated rows are
    reported each and don't add sources or owners.
    """
    found = docs.select("doc_id", "source", F.pandas_udf(_candidates, _FOUND)("text").alias("found"))
    folder = fresh_folder(docs.sparkSession, "secrets")
    found.select("doc_id", "source", F.inline("found")).withColumn("value_sha256", F.sha2("value", 256)).drop(
        "value"
    ).write.parquet(folder)
    spans = docs.sparkSession.read.parquet(folder)
    origin = F.coalesce("source", F.lit(""))
    # Distinct sources first: at most one row per value and source is shuffled from each partition.
    per_source = spans.groupBy("value_sha256", origin.alias("origin")).agg(F.count(F.lit(1)).alias("places"))
    spread = per_source.groupBy("value_sha256").agg(
        F.sum("places").alias("places"),
        F.count(F.lit(1)).alias("sources"),
        F.count_distinct(F.substring_index("origin", "/", 1)).alias("owners"),
    )
    # Nothing above this join may group by value: Spark can then split the task of a key that a third of all documents have.
    example = (F.col("owners") >= SHARED_OWNERS) | (F.col("sources") >= SHARED_SOURCES)
    return spans.join(spread, "value_sha256").select(
        "doc_id", "kind", "start", "end", "value_sha256", "places", "sources", "owners",
        F.when(example, "example").otherwise("live").alias("verdict"),
    )


def _digest(spans, kinds: list[str] | None):
    """Spans as ``kind:start:end``, joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(kinds)) if kinds else spans
    return F.array_join(
        F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _count(field: str, value: str):
    return F.size(F.filter("found", lambda s: s[field] == value))


def summarise_secrets(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: how many candidates of each base kind it has, and where all of them are.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live,
    n_example``.  ``base_sha256`` is the digest of the base kinds' spans, written
    ``kind:start:end`` in order of start and joined by commas; ``spans`` has
    those of all kinds.  ``n_live`` and ``n_example`` count what
    :func:`scan_secrets` takes for live and for widely copied.
    """
    rank = F.array_position(F.lit([*KINDS, *MORE_KINDS]), F.col("kind"))
    per_doc = (
        scan_secrets(docs)
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.struct("start", rank.alias("rank"), "kind", "end", "value_sha256", "verdict"))).alias("found"))
        .select(
            "doc_id", "found", *(_count("kind", k).alias(f"n_{k}") for k in KINDS),
            *(_count("verdict", v).alias(f"n_{v}") for v in ("live", "example")),
        )
    )
    counts = [F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS]
    verdicts = [F.coalesce(f"n_{v}", F.lit(0)).cast("long").alias(f"n_{v}") for v in ("live", "example")]
    return (
        docs.select("doc_id")
        .join(per_doc, "doc_id", "left")
        .select(
            "doc_id", *counts, F.sha2(F.coalesce(_digest(F.col("found"), list(KINDS)), F.lit("")), 256).alias("base_sha256"),
            F.coalesce(_digest(F.col("found"), None), F.lit("")).alias("spans"), *verdicts,
        )
    )


def secrets_query(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document and how widely they are copied; see :func:`summarise_secrets`."""
    share_package(spark)
    return summarise_secrets(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
