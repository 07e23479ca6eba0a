"""Passages of words that repeat across documents, removed wherever an earlier document has them.

A window is a run of ``WINDOW`` words of one document.  The document with the
smallest id that has a window is its owner and keeps it; in every other one,
the window's words go.

1. Every task hashes the windows of its documents and names one owner for each
   among them, so that a passage in a third of all documents leaves a task once.
   Hashes travel in packed arrays, by segments of their range.  A segment's
   merge names the owner in the corpus and tells who else has the window.
2. Owners give the recurring passages' text, so that from here on words are
   compared, not hashes.  Documents are dealt into shards, and a passage goes to
   the shards that have a document with it.
3. Each shard compiles the passages into an Aho-Corasick automaton and streams
   its documents through it.  The automaton holds phrases of ``PHRASE`` words,
   one after the other; any window covers one of them whole.  From a phrase that
   is found, the match is followed over the words around it in both directions,
   and counts if it is a window long.

Only documents that share a window with another are read again; a bit map of
fixed size tells the others apart before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import share_package
from cadence.llm.textscan import blocks, shingle_hashes
from cadence.sources.snapshots import fresh_folder

WINDOW = 13
#: A window covers a whole phrase of this length when phrases follow each other.
PHRASE = (WINDOW + 1) // 2
#: Bits of the map of documents that share windows: 8 MB.
MAP_BITS = 26
#: Text of documents in a shard, about.
SHARD_BYTES = 4 << 20

_PACKED = "segment int, docs binary, counts binary, windows binary, later_docs binary, later_windows binary"
_LOW = np.uint64((1 << 48) - 1)


def _pack48(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray((hashes & _LOW).view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _unpack48(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    out[:, :6] = np.frombuffer(data, dtype=np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def _windows(segments: int):
    """The windows of each block of documents by segment: one document for each, and which others have it too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                hashes, rows, _ = shingle_hashes(block, WINDOW, short_texts=False)
                if not len(hashes):
                    continue
                docs = ids[block.first + rows].astype(np.int64)
                order = np.lexsort((docs, hashes))
                hashes, docs = hashes[order], docs[order]
                new = np.append(True, hashes[1:] != hashes[:-1])
                owner = docs[np.flatnonzero(new)][np.cumsum(new) - 1]
                later = np.flatnonzero((docs != owner) & np.append(True, (docs[1:] != docs[:-1]) | new[1:]))
                kept = np.flatnonzero(new)
                # Documents in order within each segment, so that each is named once.
                place = ((hashes >> np.uint64(48)) % np.uint64(segments)).astype(np.int64)
                kept = kept[np.lexsort((docs[kept], place[kept]))]
                later = later[np.argsort(place[later], kind="stable")]
                cuts = np.searchsorted(place[kept], np.arange(segments + 1))
                late = np.searchsorted(place[later], np.arange(segments + 1))
                out = []
                for s in range(segments):
                    own, more = kept[cuts[s] : cuts[s + 1]], later[late[s] : late[s + 1]]
                    if len(own):
                        at = np.flatnonzero(np.append(True, docs[own][1:] != docs[own][:-1]))
                        counts = np.diff(np.append(at, len(own))).astype(np.uint32)
                        out.append((s, docs[own][at].tobytes(), counts.tobytes(), _pack48(hashes[own]), docs[more].tobytes(), _pack48(hashes[more])))
                kinds = [pa.int32(), *[pa.binary()] * 5]
                names = ["segment", "docs", "counts", "windows", "later_docs", "later_windows"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return run


def _owners(table: pa.Table) -> pa.Table:
    """Of one segment: each document that has a window whose owner is another, with the owner and the windows."""
    docs, windows = [], []
    for row in table.to_pylist():
        docs += [np.repeat(np.frombuffer(row["docs"], np.int64), np.frombuffer(row["counts"], np.uint32)), np.frombuffer(row["later_docs"], np.int64)]
        windows += [_unpack48(row["windows"]), _unpack48(row["later_windows"])]
    docs, windows = np.concatenate(docs), np.concatenate(windows)
    order = np.argsort(windows)
    docs, windows = docs[order], windows[order]
    first = np.flatnonzero(np.append(True, windows[1:] != windows[:-1]))
    owner = np.repeat(np.minimum.reduceat(docs, first), np.diff(np.append(first, len(docs))))
    use = np.flatnonzero(docs != owner)
    docs, windows, owner = docs[use], windows[use], owner[use]
    order = np.lexsort((docs, owner))
    docs, windows, owner = docs[order], windows[order], owner[order]
    at = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (owner[1:] != owner[:-1]))[: len(docs)])
    lists = [windows[a:b].tobytes() for a, b in zip(at, [*at[1:], len(docs)])]
    return pa.table({"doc_id": pa.array(docs[at], pa.int64()), "owner": pa.array(owner[at], pa.int64()), "windows": pa.array(lists, pa.binary())})


def _passages(table: pa.Table) -> pa.Table:
    """Of one owner: the runs of words that its windows in demand cover, for each shard that asks for them."""
    wanted: dict[int, list[bytes]] = {}
    for shard, windows in zip(table.column("shard").to_pylist(), table.column("windows").to_pylist()):
        if shard is not None:
            wanted.setdefault(shard, []).append(windows)
    out = []
    for text in table.column("text").drop_null():
        block = next(blocks(pa.array([text])))
        hashes, _, _ = shingle_hashes(block, WINDOW, short_texts=False)
        begin, end, _ = block.words()
        hashes = hashes & _LOW
        for shard, lists in wanted.items():
            hit = np.flatnonzero(np.isin(hashes, np.frombuffer(b"".join(lists), dtype=np.uint64)))
            if len(hit):
                breaks = np.flatnonzero(np.diff(hit) > 1)
                for a, b in zip(hit[np.append(0, breaks + 1)], hit[np.append(breaks, len(hit) - 1)] + WINDOW - 1):
                    out.append((shard, block.data[begin[a] : end[b]].tobytes().decode("utf-8", "replace")))
    owner = table.column("owner")[0].as_py()
    return pa.table(
        {
            "shard": pa.array([s for s, _ in out], pa.int32()), "owner": pa.array([owner] * len(out), pa.int64()),
            "passage": pa.array([p for _, p in out], pa.string()),
        }
    )


def split_words(text: str | None) -> list[str]:
    """The words of a text, as runs of characters that aren't ASCII white space."""
    return [w.decode("utf-8", "surrogatepass") for w in (text or "").encode("utf-8", "surrogatepass").split()]


class Phrases:
    """An automaton of the passages of a shard that finds every window of theirs in a document.

    A window that covers a phrase lies within the words around it.  Places of a
    phrase with the same words around are one, with the smallest owner, so that a
    passage that repeats a few words over and over has few places.
    """

    def __init__(self, passages: list[tuple[int, str]]):
        places: dict[str, dict[tuple[int, tuple[str, ...]], int]] = {}
        for owner, text in sorted(passages):
            words = split_words(text)
            for at in range(0, len(words) - PHRASE + 1, PHRASE):
                low = max(0, at - WINDOW + PHRASE)
                around = at - low, tuple(words[low : at + WINDOW])
                places.setdefault(f" {' '.join(words[at : at + PHRASE])} ", {}).setdefault(around, owner)
        self.automaton = ahocorasick.Automaton()
        for phrase, where in places.items():
            self.automaton.add_word(phrase, [(owner, before, around) for (before, around), owner in where.items()])
        if places:
            self.automaton.make_automaton()

    def covered(self, doc_id: int, words: list[str]) -> np.ndarray:
        """Which words stand in a window that a document with a smaller id owns."""
        out = np.zeros(len(words), dtype=bool)
        if not len(self.automaton) or len(words) < WINDOW:
            return out
        text, words = f" {' '.join(words)} ", tuple(words)
        # The index of the word that ends before each space.
        ends = {at: i for i, at in enumerate(np.cumsum([len(w) + 1 for w in words]).tolist())}
        for end, places in self.automaton.iter(text):
            at = ends[end] - PHRASE + 1
            for owner, before, around in places:
                if owner >= doc_id:
                    continue
                # Where the words around would start; the match is as much of them as the document has.
                start = at - before
                low, high = max(start, 0), start + len(around)
                if start < 0 or words[low:high] != around:
                    low, high = at, at + PHRASE
                    while low > max(start, 0) and words[low - 1] == around[low - 1 - start]:
                        low -= 1
                    while high < min(len(words), start + len(around)) and words[high] == around[high - start]:
                        high += 1
                if high - low >= WINDOW:
                    out[low:high] = True
        return out


def _strip(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    """The documents of a shard that lose words to its passages, with the words that they keep."""
    phrases = Phrases(list(zip(right.column("owner").to_pylist(), right.column("passage").to_pylist())))
    out = []
    for doc_id, text in zip(left.column("doc_id").to_pylist(), left.column("text").to_pylist()):
        words = split_words(text)
        gone = phrases.covered(doc_id, words)
        if gone.any():
            out.append((doc_id, int(gone.sum()), " ".join(w for w, g in zip(words, gone.tolist()) if not g)))
    ids, removed, kept = zip(*out) if out else ((), (), ())
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})


def _only(ids) -> object:
    """Passes on the rows whose id may be in the map."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = ids.value
        for batch in batches:
            place = batch.column("place").to_numpy(zero_copy_only=False).astype(np.int64)
            yield batch.filter(pa.array((bits[place >> 6] >> (place & 63)) & 1 > 0)).drop_columns(["place"])

    return run


def _sharing(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``) whose id is in ``ids``, and a few by chance."""
    place = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    words = ids.select(place.alias("p")).groupBy(F.shiftright("p", 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("p").bitwiseAND(F.lit(63)).cast("int"))).alias("bits")
    ).toArrow()
    bits = np.zeros(1 << (MAP_BITS - 6), dtype=np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bits)
    return docs.withColumn("place", place).mapInArrow(_only(shared), "doc_id long, text string")


def find_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``) that lose words to earlier documents.

    Returns ``doc_id, n_removed, kept``: how many words go, and those that stay,
    joined by single spaces.  A word goes if it stands in a window of 13 words
    that also stands in a document with a smaller ``doc_id``.  Windows are judged
    on the input, not on what is left.  A null text has no words.  A row without
    ``doc_id`` loses nothing and owns nothing.  Rows that repeat a ``doc_id``
    count as one document: none of them is earlier than the others.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "phrase-dedup")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    segments = min(4096, max(64, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    texts.mapInArrow(_windows(segments), _PACKED).groupBy("segment").applyInArrow(
        _owners, "doc_id long, owner long, windows binary"
    ).write.parquet(f"{folder}/repeats")
    repeats = spark.read.parquet(f"{folder}/repeats")

    later = repeats.select("doc_id").distinct()
    shared = _sharing(texts, repeats.select(F.explode(F.array("doc_id", "owner")).alias("doc_id")))
    shared.write.parquet(f"{folder}/texts")
    shared = spark.read.parquet(f"{folder}/texts")
    size = shared.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size")).first()["size"]
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, -(-size // SHARD_BYTES)))).cast("int")

    # One request per owner and shard, however many documents of the shard have the passage.
    asked = repeats.select("owner", shard.alias("shard"), "windows").distinct()
    owned = shared.select(F.col("doc_id").alias("owner"), "text").join(asked.select("owner").distinct(), "owner", "left_semi")
    passages = (
        asked.withColumn("text", F.lit(None).cast("string"))
        .unionByName(owned.select("owner", F.lit(None).cast("int").alias("shard"), F.lit(None).cast("binary").alias("windows"), "text"))
        .groupBy("owner")
        .applyInArrow(_passages, "shard int, owner long, passage string")
    )
    return (
        shared.join(later, "doc_id", "left_semi").withColumn("shard", shard)
        .groupBy("shard")
        .cogroup(passages.groupBy("shard"))
        .applyInArrow(_strip, "doc_id long, n_removed long, kept string")
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the text of documents that lose words replaced by the words that stay."""
    kept = find_repeats(docs).select("doc_id", F.col("kept").alias("__kept"))
    joined = docs.join(kept, "doc_id", "left")
    return joined.withColumn("text", F.coalesce("__kept", "text")).select(*docs.columns)


def phrase_repeats_query(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: words, words that repeat an earlier document's passages, and a digest of the rest.

    ``kept_sha256`` is the digest of the kept words joined by single spaces.
    """
    share_package(spark)
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    spaces = F.length(plain) - F.length(F.translate(plain, " ", ""))
    whole = docs.select(
        "doc_id", F.when(plain == "", 0).otherwise(spaces + 1).cast("long").alias("n_words"), F.sha2(plain, 256).alias("whole")
    )
    less = find_repeats(docs).select("doc_id", "n_removed", F.sha2("kept", 256).alias("less"))
    return whole.join(less, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("less", "whole").alias("kept_sha256"),
    )
