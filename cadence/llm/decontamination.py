"""Documents that contain items of a benchmark, by MinHash containment search.

A benchmark item is a short set of word shingles, a document may be thousands
of times longer.  Signatures of whole documents say nothing about such a pair,
so only the items are sketched: the sketch of an item is the shingles with
its smallest hashes.  Items are partitioned by size, and each partition has a
sketch length of its own: one more than the shingles that its largest item may
lack and still count as contained.  So a document that contains an item always
has a shingle of the item's sketch, whatever its own length.

The documents are read once.  Sketches and all shingles of the benchmark are
two bit maps of fixed size, however large the benchmark is; a document without
a sketched shingle is done.  The others name the benchmark shingles that they
have, as text, and the exact shares follow from a join on that text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import share_package
from cadence.llm.textscan import blocks, shingle_hashes

SHINGLE_WORDS = 5
PERCENT = 80
#: Bits of each of the two maps that every task receives: 8 MB.
MAP_BITS = 26

_ITEM_SCHEMA = "item_id long, item_key long, shingle string, hash long, item_shingles long, sketched boolean"


def sketch_length(size: int, percent: int = PERCENT) -> int:
    """Sketched shingles of an item of ``size`` shingles: those of the largest item of its partition.

    Partitions are the powers of two.  Of ``largest`` shingles, a document that
    has ``percent`` of them lacks at most the rest.
    """
    largest = (1 << int(size).bit_length()) - 1
    return largest * (100 - percent) // 100 + 1


def _spelled(data: np.ndarray, begin: int, end: int) -> str:
    return b" ".join(data[begin:end].tobytes().split()).decode("utf-8", "replace")


def _item_shingles(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                block = block.lowered()
                hashes, rows, (begin, end) = shingle_hashes(block, SHINGLE_WORDS)
                out = []
                for i in np.unique(rows):
                    own = np.flatnonzero(rows == i)
                    distinct, at = np.unique(hashes[own], return_index=True)
                    id_, key = (batch.column(c)[block.first + int(i)].as_py() for c in ("item_id", "item_key"))
                    sketched = sketch_length(len(distinct), percent)
                    out += [
                        (id_, key, _spelled(block.data, begin[j], end[j]), int(np.int64(h.view(np.int64))), len(distinct), k < sketched)
                        for k, (h, j) in enumerate(zip(distinct, own[at]))
                    ]
                if out:
                    names = ["item_id", "item_key", "shingle", "hash", "item_shingles", "sketched"]
                    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return run


def _bit_map(hashes: DataFrame) -> np.ndarray:
    """A map of 2**MAP_BITS bits with those of the given hashes set; at most 16 MB of words reach the driver."""
    place = F.col("hash").bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    words = hashes.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")
    ).toArrow()
    out = np.zeros(1 << (MAP_BITS - 6), dtype=np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint64)


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64((1 << MAP_BITS) - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def _benchmark_shingles(maps):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketched, known = maps.value
        for batch in batches:
            for block in blocks(batch.column("text")):
                block = block.lowered()
                hashes, rows, (begin, end) = shingle_hashes(block, SHINGLE_WORDS)
                reached = np.zeros(len(block), dtype=bool)
                reached[rows[_has(sketched, hashes)]] = True
                hits = np.flatnonzero(reached[rows])
                hits = hits[_has(known, hashes[hits])]
                if len(hits):
                    ids = batch.column("doc_id").slice(block.first, len(block)).cast(pa.int64())
                    texts = [_spelled(block.data, begin[i], end[i]) for i in hits]
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows[hits])), pa.array(texts)], ["doc_id", "shingle"])

    return run


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs of a document and a benchmark item of which it has at least ``percent`` of the shingles.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.
    Returns ``doc_id, item_id, item_shingles, shared_shingles, containment``.
    A shingle is five consecutive words, A-Z in lower case, wherever it stands
    in the document.  An item of fewer words is one shingle and is found only in
    documents that consist of it: a few words alone occur by chance.  Items and
    documents without words are in no pair.  Repeated items count once; an
    ``item_id`` with several texts has a pair for each that a document contains.
    """
    spark = docs.sparkSession
    items = (
        benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text", F.xxhash64("text").alias("item_key"))
        .distinct()
        .mapInArrow(_item_shingles(percent), _ITEM_SCHEMA)
    )
    maps = spark.sparkContext.broadcast((_bit_map(items.where("sketched").select("hash")), _bit_map(items.select("hash"))))
    found = docs.select("doc_id", "text").mapInArrow(_benchmark_shingles(maps), "doc_id long, shingle string")
    return (
        found.distinct()
        .join(items.drop("hash"), "shingle")
        .groupBy("doc_id", "item_id", "item_key", "item_shingles")
        .agg(F.count(F.lit(1)).alias("shared_shingles"), F.max("sketched").alias("sketched"))
        .where(F.col("sketched") & (F.col("shared_shingles") * 100 >= F.col("item_shingles") * percent))
        .select(
            "doc_id", "item_id", "item_shingles", "shared_shingles",
            (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that contain no benchmark item."""
    found = find_benchmark_items(docs, benchmark, percent).select("doc_id").distinct()
    return docs.join(found.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def benchmark_items_query(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain an item of the benchmark table; see :func:`find_benchmark_items`."""
    share_package(spark)
    root = folder.rstrip("/")
    return find_benchmark_items(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    )
