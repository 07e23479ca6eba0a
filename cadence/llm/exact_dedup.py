"""Documents with equal texts, found with counting quotient filters and confirmed on their bytes.

Two texts are equal when they are identical after every run of white space
has become one space.  A fingerprint of 52 bits is split into a segment, a
quotient and a remainder.  Every partition builds one small filter per
segment: its quotients are positions in a bit map and only the remainders are
stored, in quotient order, each with a count.  Filters of a segment merge
without loss, because the sorted remainders of the parts are the sorted
remainders of the whole.  Fingerprints with a count above one lead to the
texts that may have an equal; only those are compared, byte by byte.

A text that a third of all rows share is one remainder with a count in each
partition's filter and one row of each partition in the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import share_package
from cadence.sources.snapshots import fresh_folder

SEGMENT_BITS, QUOTIENT_BITS, REMAINDER_BITS = 10, 10, 32
_FILTER_SCHEMA = "segment int, occupied binary, run_ends binary, remainders binary, counts binary"


def encode(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """A filter of sorted distinct keys (quotient and remainder) and their counts.

    One bit per quotient tells whether it has remainders, one bit per remainder
    whether it is the last of its quotient.
    """
    quotients = (keys >> np.uint64(REMAINDER_BITS)).astype(np.int64)
    occupied = np.zeros(1 << QUOTIENT_BITS, dtype=bool)
    occupied[quotients] = True
    run_ends = np.append(quotients[1:] != quotients[:-1], True)[: len(keys)]
    return (
        np.packbits(occupied).tobytes(),
        np.packbits(run_ends).tobytes(),
        keys.astype(np.uint32).tobytes(),
        counts.astype(np.uint32).tobytes(),
    )


def decode(occupied: bytes, run_ends: bytes, remainders: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys and counts of a filter."""
    stored = np.frombuffer(remainders, dtype=np.uint32).astype(np.uint64)
    ends = np.unpackbits(np.frombuffer(run_ends, dtype=np.uint8), count=len(stored)).astype(np.int64)
    used = np.flatnonzero(np.unpackbits(np.frombuffer(occupied, dtype=np.uint8))).astype(np.uint64)
    return (used[np.cumsum(ends) - ends] << np.uint64(REMAINDER_BITS)) | stored, np.frombuffer(counts, dtype=np.uint32)


def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The keys and summed counts of several filters, sorted."""
    keys, counts = np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]).astype(np.int64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = [b.column(0).to_numpy(zero_copy_only=False).astype(np.uint64) for b in batches]
    if not seen:
        return
    fingerprints, counts = np.unique(np.concatenate(seen), return_counts=True)
    bits = np.uint64(QUOTIENT_BITS + REMAINDER_BITS)
    segments = (fingerprints >> bits).astype(np.int32)
    cuts = np.flatnonzero(np.append(True, segments[1:] != segments[:-1])[: len(segments)])
    keys = fingerprints & np.uint64((1 << int(bits)) - 1)
    rows = [encode(keys[a:b], counts[a:b]) for a, b in zip(cuts, [*cuts[1:], len(keys)])]
    columns = [pa.array(segments[cuts]), *(pa.array([r[i] for r in rows], pa.binary()) for i in range(4))]
    yield pa.RecordBatch.from_arrays(columns, ["segment", "occupied", "run_ends", "remainders", "counts"])


def _repeated(key: tuple, table: pa.Table) -> pa.Table:
    columns = [table.column(c).to_pylist() for c in ("occupied", "run_ends", "remainders", "counts")]
    keys, counts = merge([decode(*row) for row in zip(*columns)])
    top = np.uint64(key[0].as_py()) << np.uint64(QUOTIENT_BITS + REMAINDER_BITS)
    return pa.table({"fingerprint": pa.array((keys[counts > 1] | top).astype(np.int64))})


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values of the single column of ``fingerprints`` (52 bits, never null) that occur more than once."""
    filters = fingerprints.mapInArrow(_build, _FILTER_SCHEMA)
    return filters.groupBy("segment").applyInArrow(_repeated, "fingerprint long")


def find_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): which row stays of those with an equal text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``: the smallest
    ``doc_id`` among equal texts, how many rows have the text, whether this is
    the row that stays, and the digest of the text with single spaces.  A null
    text counts as empty.  A null ``doc_id`` stays only if no equal text has an
    id.  Rows that repeat a ``doc_id`` and its text are all marked alike.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " ").alias("normal")
    ).withColumn("fingerprint", F.shiftrightunsigned(F.xxhash64("normal"), 12))
    folder = fresh_folder(spark, "exact-dedup")
    texts.select("doc_id", "fingerprint", F.sha2("normal", 256).alias("text_sha256")).write.parquet(folder)
    digests = spark.read.parquet(folder)
    suspects = texts.join(repeated_fingerprints(digests.select("fingerprint")), "fingerprint", "left_semi")
    groups = (
        suspects.groupBy("normal")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
        .select(F.sha2("normal", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, columns unchanged, of which no row with an equal text and a smaller ``doc_id`` exists.

    Of rows that repeat both ``doc_id`` and text, one stays.
    """
    digest = "__text_digest"
    stays = find_copies(docs).where("kept").select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias(digest)).distinct()
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " ")
    tagged = docs.withColumn(digest, F.sha2(normal, 256))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (tagged[digest] == stays[digest])
    return tagged.join(stays, same, "left_semi").dropDuplicates(["doc_id", digest]).select(*docs.columns)


def exact_copies_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of the row that stays of its equals; see :func:`find_copies`."""
    share_package(spark)
    return find_copies(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
