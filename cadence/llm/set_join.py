"""Similarity join of documents by their word shingles, with PartEnum signatures.

A document is the set of its word shingles.  Two documents are linked when the
Jaccard similarity of their sets reaches a threshold.  Signatures find all such
pairs, not only likely ones:

1. Sizes are cut into bands so that linked sets lie in the same band or in
   neighbouring ones.  For two neighbouring bands, the threshold bounds how
   many shingles may differ.
2. The domain of shingle hashes is partitioned into so many ranges that in one
   of them at most one shingle can differ.  Each range is partitioned into
   three: two of these are then equal in both sets.
3. So each way to leave out one of the three gives a signature, a hash of what
   the set has in the other two, and linked sets share at least one.

Sets that share signatures, directly or over others, form an area, and no link
leaves one.  Inside an area a search walks along links.  It compares parity
sketches first: the bits in which two of them differ never outnumber the
shingles in which the sets do, so that nothing above the threshold is lost.
What passes is confirmed on the full sets.

Equal sets are one node throughout.  A document has dozens of signatures, so
even one that a third of all documents share is a small part of the rows.  An
area too large for one task is searched in blocks: each with the next, and then
what lies outside the largest group with every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import share_package
from cadence.llm.textscan import Block, blocks, distinct_hashes, mix, shingle_hashes
from cadence.operators.graph import connected_components
from cadence.sources.snapshots import fresh_folder

#: Shingles that one search holds, and what a document adds to them, so that its number of documents is bounded too.
SEARCH_SHINGLES, DOCUMENT_WEIGHT = 4_000_000, 300
_SCAN_BYTES = 512 << 10
_NODE = ["set_low", "set_high", "n_shingles"]
_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_low long, set_high long, signatures array<long>"


def size_bands(largest: int, percent: int) -> np.ndarray:
    """The last size of each band, up to one that holds ``largest``: sizes of linked sets are in one or two neighbouring bands."""
    ends = [0]
    while ends[-1] < largest:
        ends.append((ends[-1] + 1) * 100 // percent)
    return np.array(ends[1:], dtype=np.int64)


def set_signatures(hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of each set (sorted hashes of 52 bits), and the index of the first of each (one entry more)."""
    sizes = np.diff(first)
    ends = size_bands(int(sizes.max(initial=0)) * 2, percent)
    own = np.searchsorted(ends, sizes)
    values, counts = [], np.zeros((2, len(sizes)), dtype=np.int64)
    salted = mix(hashes.copy())
    for step in (0, 1):
        # Band b is joined with band b - 1 under the number b, so each set takes part in its own and the next.
        joint = own + step
        differing = 2 * ends[joint] * (100 - percent) // (100 + percent)
        # Sets without room for a difference are linked to equal ones only.
        ranges = np.where((differing > 0) & (sizes > 0), differing // 2 + 1, 0)
        cells = np.concatenate([[0], np.cumsum(3 * ranges)])
        sums = np.zeros(cells[-1], dtype=np.uint64)
        row = np.repeat(np.arange(len(sizes)), np.where(ranges > 0, sizes, 0))
        used = np.repeat(ranges > 0, sizes)
        part = ((hashes[used] >> np.uint64(20)) * (3 * ranges[row]).astype(np.uint64)) >> np.uint64(32)
        cell = cells[row] + part.astype(np.int64)
        if len(cell):
            starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
            sums[cell[starts]] = np.add.reduceat(salted[used], starts)
        sums = mix(sums).reshape(-1, 3)
        place = np.arange(len(sums), dtype=np.uint64) - np.repeat(cells[:-1] // 3, ranges).astype(np.uint64)
        place = mix(place * np.uint64(4096) + np.repeat(joint, ranges).astype(np.uint64) + np.uint64(1))
        both = np.stack([sums[:, (left + 1) % 3] * np.uint64(3) + sums[:, (left + 2) % 3] + np.uint64(left) for left in range(3)], axis=1)
        values.append(mix(both ^ place[:, None]).ravel())
        counts[step] = 3 * ranges
    total = np.concatenate([[0], np.cumsum(counts.sum(axis=0))])
    out = np.empty(total[-1], dtype=np.uint64)
    for step, start in ((0, total[:-1]), (1, total[:-1] + counts[0])):
        before = np.concatenate([[0], np.cumsum(counts[step])])[:-1]
        out[np.repeat(start - before, counts[step]) + np.arange(len(values[step]))] = values[step]
    return out, total


def _sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, rows, _ = shingle_hashes(block.lowered(), words)
    return distinct_hashes(hashes, rows, len(block))


def _sketch(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), _SCAN_BYTES):
                hashes, first = _sets(block, words)
                signatures, starts = set_signatures(hashes, first, percent)
                sums = []
                for salt in (1, 2):
                    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(salt << 60)), dtype=np.uint64)])
                    sums.append(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, len(block)).cast(pa.int64()),
                        pa.array(np.diff(first)),
                        *sums,
                        pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(signatures.view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "set_low", "set_high", "signatures"],
                )

    return run


def parity_sketches(hashes: np.ndarray, first: np.ndarray, words: int) -> np.ndarray:
    """For each set (rows), ``64 * words`` bits: whether an odd number of its shingles falls on the bit."""
    bits = 64 * words
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = (mix(hashes.copy()) >> np.uint64(40)).astype(np.int64) % bits
    out, step = [], max(1, (1 << 22) // bits)
    for low in range(0, len(first) - 1, step):
        high = min(low + step, len(first) - 1)
        here = slice(first[low], first[high])
        odd = np.bincount((rows[here] - low) * bits + at[here], minlength=(high - low) * bits) & 1
        out.append(np.packbits(odd.astype(bool).reshape(high - low, bits), axis=1).view(np.uint64))
    return np.concatenate(out) if out else np.zeros((0, words), dtype=np.uint64)


def linked_sets(ids: np.ndarray, hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set that is reachable over links from one before it: its id, and that of the set the search began with."""
    sizes = np.diff(first)
    width = int(np.clip(2 ** np.ceil(np.log2(np.median(sizes) / 16 + 1)), 2, 64)) if len(ids) else 2
    left = np.argsort(sizes, kind="stable")
    packed = parity_sketches(hashes, first, width)
    waiting, waiting_sizes = packed[left], sizes[left]
    found, roots = [], []
    while len(left) > 1:
        root, queue = left[0], [left[0]]
        left, waiting, waiting_sizes = left[1:], waiting[1:], waiting_sizes[1:]
        while queue and len(left):
            one = queue.pop()
            size = sizes[one]
            low = np.searchsorted(waiting_sizes, -(-size * percent // 100))
            high = np.searchsorted(waiting_sizes, size * 100 // percent, side="right")
            differing = np.bitwise_count(waiting[low:high] ^ packed[one]).sum(axis=1, dtype=np.int64)
            near = low + np.flatnonzero((100 + percent) * differing <= (100 - percent) * (size + waiting_sizes[low:high]))
            own, hits = hashes[first[one] : first[one + 1]], []
            for part in np.array_split(near, len(near) // 512 + 1) if len(near) else []:
                others = left[part]
                start = np.concatenate([[0], np.cumsum(sizes[others])])
                theirs = np.concatenate([hashes[first[i] : first[i + 1]] for i in others])
                at = np.minimum(np.searchsorted(own, theirs), size - 1)
                shared = np.add.reduceat((own[at] == theirs).astype(np.int64), start[:-1])
                hits.append(part[100 * shared >= percent * (size + sizes[others] - shared)])
            if hits and len(hit := np.concatenate(hits)):
                found.append(ids[left[hit]])
                roots.append(np.full(len(hit), ids[root]))
                queue.extend(left[hit])
                stays = np.ones(len(left), dtype=bool)
                stays[hit] = False
                left, waiting, waiting_sizes = left[stays], waiting[stays], waiting_sizes[stays]
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *found]), np.concatenate([none, *roots])


def _search(words: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        parts, first, at = [], [np.zeros(1, dtype=np.int64)], 0
        for block in blocks(table.column("text"), _SCAN_BYTES):
            hashes, starts = _sets(block, words)
            parts.append(hashes)
            first.append(starts[1:] + at)
            at += len(hashes)
        found, roots = linked_sets(table.column("doc_id").to_numpy(), np.concatenate(parts), np.concatenate(first), percent)
        return pa.table({"a": pa.array(found), "b": pa.array(roots)})

    return run


class _Searches:
    """Searches of groups of documents for links, with their results written to ``folder``."""

    def __init__(self, docs: DataFrame, folder: str, words: int, percent: int):
        self.docs, self.folder, self.words, self.percent = docs, folder, words, percent
        self.links: DataFrame | None = None

    def run(self, members: DataFrame, name: str) -> DataFrame:
        """Search the documents (``doc_id``) of each ``area`` and ``unit``; return ``node, root`` by all links found so far."""
        texts = members.hint("shuffle_hash").join(self.docs.select("doc_id", "text"), "doc_id")
        found = texts.groupBy("area", "unit").applyInArrow(_search(self.words, self.percent), "a long, b long")
        found.write.parquet(f"{self.folder}/{name}")
        found = self.docs.sparkSession.read.parquet(f"{self.folder}/{name}")
        self.links = found if self.links is None else self.links.unionByName(found)
        nodes = self.links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        return connected_components(nodes, self.links, f"{self.folder}/{name}-joined").withColumnRenamed("component", "root")


def _blocks_of(weight: F.Column) -> F.Column:
    return F.ceil(F.sum(weight) / F.lit(SEARCH_SHINGLES)).cast("int")


def _each(count: str) -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): the group of documents that links connect it with.

    Returns ``doc_id, n_shingles, component_id``.  Sets are distinct runs of
    ``shingle_words`` words, A-Z in lower case; a shorter text is one run.
    Documents are linked when 100 * intersection >= ``percent`` * union, and
    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included.  A null, empty or blank text has an empty set and
    no links.  Rows that repeat a ``doc_id`` count as one document with the
    links of all of them; a row without ``doc_id`` belongs to the group of an
    equal set, if there is one.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "set-join")
    docs.select("doc_id", "text").mapInArrow(_sketch(shingle_words, percent), _SKETCH_SCHEMA).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*_NODE).agg(F.min("doc_id").alias("node")).write.parquet(
        f"{folder}/nodes"
    )
    nodes = spark.read.parquet(f"{folder}/nodes")

    signed = sketches.join(nodes.select(F.col("node").alias("doc_id"), *_NODE), ["doc_id", *_NODE], "left_semi")
    # Dealt by signature once, for both the count and the join.
    signed = signed.select(F.col("doc_id").alias("a"), F.explode("signatures").alias("signature")).repartition("signature")
    shared = signed.groupBy("signature").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").drop("last")
    signed.join(shared.hint("shuffle_hash"), "signature").where("a != b").select("a", "b").distinct().write.parquet(f"{folder}/meets")
    meets = spark.read.parquet(f"{folder}/meets")
    members = meets.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    areas = connected_components(members, meets, f"{folder}/areas").withColumnRenamed("component", "area")

    weighted = areas.join(nodes.select("node", (F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")), "node")
    splits = weighted.groupBy("area").agg(_blocks_of(F.col("weight")).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")
    weighted.join(splits, "area").select(F.col("node").alias("doc_id"), "area", "weight", "blocks", block).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    searches = _Searches(docs, folder, shingle_words, percent)
    # Unit k has the blocks k and k + 1.
    units = F.sequence(F.greatest(F.col("block") - 1, F.lit(0)), F.least("block", F.greatest(F.col("blocks") - 2, F.lit(0))))
    groups = searches.run(placed.select("doc_id", "area", F.explode(units.cast("array<long>")).alias("unit")), "links")

    large = placed.where("blocks > 2")
    if not large.isEmpty():
        rooted = large.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
        sizes = rooted.groupBy("area", "root").agg(F.sum("weight").alias("size"))
        largest = sizes.groupBy("area").agg(F.max_by("root", F.struct("size", "root")).alias("largest"))
        outside = rooted.join(largest, "area").where("root != largest").select("doc_id", "area", "weight", "blocks")
        parts = outside.groupBy("area").agg(_blocks_of(F.col("weight")).alias("parts"))
        unit = (F.col("part").cast("long") * F.col("blocks") + F.col("block")).alias("unit")
        all_parts = large.join(parts, "area").withColumn("part", _each("parts")).select("doc_id", "area", unit)
        part = F.pmod(F.xxhash64("doc_id", F.lit(1)), "parts").cast("int")
        all_blocks = outside.join(parts, "area").withColumn("part", part).withColumn("block", _each("blocks")).select("doc_id", "area", unit)
        groups = searches.run(all_parts.unionByName(all_blocks).distinct(), "more-links")

    grouped = nodes.join(groups, "node", "left").select(*_NODE, F.coalesce("root", "node").alias("group"))
    return sketches.join(grouped, _NODE, "left").select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))


def similar_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 percent of their three-word shingles; see :func:`similar_groups`."""
    share_package(spark)
    return similar_groups(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"), shingle_words=3, percent=90)
