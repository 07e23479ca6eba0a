"""Groups of documents with nearly equal texts, by b-bit MinHash and exact confirmation.

A document is the set of its word shingles; two documents are linked when the
Jaccard similarity of their sets reaches a threshold, and a group is all that
is reachable over links.  The work narrows down in steps:

1. Documents with the same set (equal size and 128-bit set hash) are one
   node, so copies cost nothing further.
2. ``HASHES`` minima per set, in ``BANDS`` bands.  Sets that agree on a whole
   band meet.  A pair at a similarity of 0.8 misses every band with a
   probability below 0.00001.
3. Meeting is followed to its end with one edge per document and band, never
   all pairs.  What results are neighbourhoods: no link leaves one.
4. Inside a neighbourhood, a search walks along links.  For each document it
   reaches, it takes those not yet reached that share a rare shingle with it,
   estimates the similarity from the low ``BITS`` bits of their minima, packed
   into bit planes, and confirms those in reach of the threshold on their full
   sets.  Documents found leave the search, so a large group of near copies is
   soon exhausted, and unlinked texts of one template hardly meet.

A neighbourhood too large for one task is split into blocks.  Each block is
searched together with the next, which joins a large group of near copies from
end to end.  Documents of the largest group need no more comparing with each
other; only those outside it are then searched against all blocks.  So no link
between groups is lost, and the usual cost is a few readings of each block.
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

BANDS, BAND_ROWS, BITS = 50, 7, 2
HASHES = BANDS * BAND_ROWS
#: How far an estimate may lie below the threshold: six standard deviations at 0.8.
SLACK = 0.16
#: Shingles that one search holds; larger neighbourhoods are split.
SEARCH_SHINGLES = 4_000_000
#: Text that is hashed at once; small, so that its shingles stay in the processor's cache.
_SCAN_BYTES = 512 << 10

_FACTORS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>"


def minima(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The smallest value under each hash function (rows) of each set that isn't empty (columns)."""
    low, high = hashes.astype(np.uint32), (hashes >> np.uint64(20)).astype(np.uint32)
    start = first[:-1][np.diff(first) > 0]
    out = np.empty((HASHES, len(start)), dtype=np.uint32)
    if len(start):
        for k in range(HASHES):
            np.minimum.reduceat(low * _FACTORS[2 * k] + high * _FACTORS[2 * k + 1], start, out=out[k])
    return out


def signatures(smallest: np.ndarray) -> np.ndarray:
    """Low bits of the minima: for each set, ``BITS`` planes of one bit per hash function, packed in bytes."""
    low = (smallest * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    return np.stack([np.packbits((low >> np.uint32(b)) & np.uint32(1), axis=0).T for b in range(BITS)], axis=1)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal low bits, less what chance makes equal."""
    differ = np.bitwise_or.reduce(others ^ one, axis=1)
    equal = 1 - np.bitwise_count(differ).sum(axis=1) / HASHES
    chance = 0.5**BITS
    return (equal - chance) / (1 - chance)


def _sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, rows, _ = shingle_hashes(block.lowered(), words)
    return distinct_hashes(hashes, rows, len(block))


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        salts = mix(np.arange(1000, 1000 + BANDS, dtype=np.uint64))
        for batch in batches:
            for block in blocks(batch.column("text"), _SCAN_BYTES):
                hashes, first = _sets(block, words)
                sizes = np.diff(first)
                full = sizes > 0
                bands = minima(hashes, first).reshape(BANDS, BAND_ROWS, -1).astype(np.uint64)
                bands = mix((bands * weights[None, :, None]).sum(axis=1, dtype=np.uint64) ^ salts[:, None]).T
                sums = []
                for salt in (1, 2):
                    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(salt << 60)), dtype=np.uint64)])
                    sums.append(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)))
                offsets = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(bands).ravel().view(np.int64)))
                ids = batch.column("doc_id").slice(block.first, len(block)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes.astype(np.int64)), *sums, lists],
                    ["doc_id", "n_shingles", "set_low", "set_high", "bands"],
                )

    return run


class RareShingles:
    """The sets that share one of the rarest shingles of a set.

    Of a set's shingles, in order of how many sets have them, a linked set may
    lack ``100 - percent`` percent at most.  So the two share one among that many
    of the first shingles of each, and one more.  What a template puts into every
    set comes last and brings nobody together.
    """

    def __init__(self, hashes: np.ndarray, first: np.ndarray, percent: int):
        sizes = np.diff(first)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        _, shingle, sets = np.unique(hashes, return_inverse=True, return_counts=True)
        rank = np.empty(len(sets), dtype=np.int64)
        rank[np.argsort(sets, kind="stable")] = np.arange(len(sets))
        ranked = np.sort((rows << 32) | rank[shingle]) & 0xFFFFFFFF
        rare = np.arange(len(ranked)) - first[rows] <= (sizes - -(-percent * sizes // 100))[rows]
        # A shingle of one set only brings nobody together either.
        rare &= np.sort(sets)[ranked] > 1
        self.shingles, rows = ranked[rare], rows[rare]
        self.first = np.searchsorted(rows, np.arange(len(sizes) + 1))
        self.sets = rows[np.argsort(self.shingles, kind="stable")]
        self.counts = np.bincount(self.shingles, minlength=len(sets))
        self.starts = np.cumsum(self.counts) - self.counts

    def sharing(self, one: int, waiting: np.ndarray) -> np.ndarray:
        """The waiting sets that share a rare shingle with set ``one``; sets that no longer wait are struck off."""
        shingles = self.shingles[self.first[one] : self.first[one + 1]]
        counts = self.counts[shingles]
        found = self.sets[self._places(shingles, counts)]
        stays = waiting[found]
        found = found[stays]
        left = np.bincount(np.repeat(np.arange(len(shingles)), counts)[stays], minlength=len(shingles))
        self.sets[self._places(shingles, left)] = found
        self.counts[shingles] = left
        return np.unique(found)

    def _places(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.repeat(self.starts[shingles] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def search_links(ids: np.ndarray, hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set reachable over links from one with a smaller id: its id and that of the first set of its group."""
    none = np.zeros(0, dtype=np.int64)
    if len(ids) < 2:
        return none, none
    sizes = np.diff(first)
    cuts = [*range(0, len(ids), 256), len(ids)]
    packed = np.concatenate([signatures(minima(hashes[first[a] : first[b]], first[a : b + 1] - first[a])) for a, b in zip(cuts, cuts[1:])])
    rare = RareShingles(hashes, first, percent)
    waiting = np.ones(len(ids), dtype=bool)
    found, roots = [], []
    for root in np.argsort(ids, kind="stable"):
        if not waiting[root]:
            continue
        waiting[root] = False
        queue = [root]
        while queue:
            one = queue.pop()
            near = rare.sharing(one, waiting)
            if not len(near):
                continue
            near = near[estimated_similarity(packed[one], packed[near]) >= percent / 100 - SLACK]
            own = hashes[first[one] : first[one + 1]]
            for others in np.array_split(near, len(near) // 512 + 1) if len(near) else []:
                start = np.concatenate([[0], np.cumsum(sizes[others])])
                theirs = np.concatenate([hashes[first[i] : first[i + 1]] for i in others])
                at = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
                shared = np.add.reduceat((own[at] == theirs).astype(np.int64), start[:-1])
                linked = others[100 * shared >= percent * (len(own) + sizes[others] - shared)]
                found.append(ids[linked])
                roots.append(np.full(len(linked), ids[root]))
                queue.extend(linked)
                waiting[linked] = False
    return np.concatenate([none, *found]), np.concatenate([none, *roots])


def _search(words: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        parts, first, at = [], [np.zeros(1, dtype=np.int64)], 0
        for block in blocks(table.column("text"), _SCAN_BYTES):
            hashes, starts = _sets(block, words)
            parts.append(hashes)
            first.append(starts[1:] + at)
            at += len(hashes)
        ids = table.column("doc_id").to_numpy().astype(np.int64)
        first, full = np.concatenate(first), None
        full = np.diff(first) > 0
        found, roots = search_links(ids[full], np.concatenate(parts), np.concatenate([first[:1], first[1:][full]]), percent)
        return pa.table({"a": pa.array(found), "b": pa.array(roots)})

    return run


def near_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): its group of nearly equal documents.

    Returns ``doc_id, n_shingles, component_id, kept``.  Sets are distinct runs
    of ``shingle_words`` words, A-Z in lower case; a shorter text is one run.
    Documents are linked when 100 * intersection >= ``percent`` * union.
    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included, and ``kept`` tells whether it is the document.
    A null, empty or blank text has an empty set and no links.  Rows that repeat
    a ``doc_id`` count as one document with the links of all of them; a row
    without ``doc_id`` belongs to the group of an equal set, if there is one.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "near-dedup")
    docs.select("doc_id", "text").mapInArrow(_sketch(shingle_words), _SKETCH_SCHEMA).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    same = ["set_low", "set_high", "n_shingles"]

    # One node per distinct set; its bands are those of any of its documents.
    nodes = (
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("node"))
    )
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    meets = sketches.join(
        nodes.select(F.col("node").alias("doc_id"), *same), ["doc_id", *same], "left_semi"
    ).select(F.col("doc_id").alias("a"), F.explode("bands").alias("band"))
    shared = meets.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").drop("last")
    meets.join(shared, "band").where("a != b").select("a", "b").distinct().write.parquet(f"{folder}/meets")
    edges = spark.read.parquet(f"{folder}/meets")
    members = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    areas = connected_components(members, edges, f"{folder}/areas")

    def search(members: DataFrame, name: str) -> DataFrame:
        """Links among the documents of each ``component`` and ``block``."""
        texts = members.hint("shuffle_hash").join(docs.select("doc_id", "text"), "doc_id")
        texts.groupBy("component", "block").applyInArrow(_search(shingle_words, percent), "a long, b long").write.parquet(
            f"{folder}/{name}"
        )
        return spark.read.parquet(f"{folder}/{name}")

    def joined_up(links: DataFrame, name: str) -> DataFrame:
        linked = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        return connected_components(linked, links, f"{folder}/{name}")

    sized = areas.join(nodes.select("node", "n_shingles"), "node")
    blocks_needed = F.ceil(F.sum("n_shingles") / F.lit(SEARCH_SHINGLES)).cast("int")
    splits = sized.groupBy("component").agg(blocks_needed.alias("splits"))
    sized.join(splits, "component").select(
        F.col("node").alias("doc_id"), "component", "n_shingles", "splits", F.pmod(F.xxhash64("node"), "splits").cast("int").alias("own")
    ).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    # Search k has the blocks k and k + 1.
    searches = F.sequence(F.greatest(F.col("own") - 1, F.lit(0)), F.least(F.col("own"), F.greatest(F.col("splits") - 2, F.lit(0))))
    links = search(placed.select("doc_id", "component", F.explode(searches).alias("block")), "links")
    groups = joined_up(links, "groups")

    large = placed.where("splits > 2")
    if not large.isEmpty():
        rooted = large.join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("root")), "doc_id", "left").withColumn(
            "root", F.coalesce("root", "doc_id")
        )
        largest = rooted.groupBy("component", "root").agg(F.sum("n_shingles").alias("size")).groupBy("component").agg(
            F.max_by("root", F.struct("size", "root")).alias("largest")
        )
        outside = rooted.join(largest, "component").where("root != largest")
        parts = outside.groupBy("component").agg(blocks_needed.alias("parts"))
        part = F.pmod(F.xxhash64("doc_id", F.lit(1)), "parts").cast("int")
        up_to = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        # Every part of the documents outside meets every block.
        members = (
            large.join(parts, "component").withColumn("part", up_to("parts")).select("doc_id", "component", "part", "own", "splits")
            .unionByName(
                outside.join(parts, "component").withColumn("part", part).withColumn("own", up_to("splits"))
                .select("doc_id", "component", "part", "own", "splits")
            )
            .distinct()
        )
        more = search(members.select("doc_id", "component", (F.col("part").cast("long") * F.col("splits") + F.col("own")).alias("block")), "more_links")
        groups = joined_up(links.unionByName(more), "all_groups")

    grouped = nodes.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return sketches.join(grouped, same, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"),
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose ``doc_id`` is the smallest of its group of near copies."""
    dropped = near_groups(docs, shingle_words, percent).where("not kept").select("doc_id")
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def near_copies_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their two-word shingles; see :func:`near_groups`."""
    share_package(spark)
    return near_groups(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"), shingle_words=2, percent=80)
