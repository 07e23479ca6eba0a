"""Byte strings that repeat anywhere in the corpus, removed everywhere but where they start first.

A window is a string of ``WINDOW`` bytes of one document, in UTF-8.  A byte goes
if a window that covers it also starts earlier: in a document with a smaller id,
or further up in the same one.

1. Every window has an anchor: the string of ``ANCHOR`` bytes in it with the
   smallest hash.  Equal windows have equal anchors, and neighbours mostly share
   theirs.  Anchors are counted over the corpus; windows whose anchor occurs once
   can't repeat and are done.
2. The stretch of text that an anchor's windows cover is its context.  Contexts
   meet by anchor.  Equal contexts are one string with a first place, which
   settles exact copies.  Different contexts of an anchor are cut to what they
   share with any other before and after the anchor; a context that shares less
   than a window repeats nothing, and equal remains are again one string.
3. Where an anchor still has several different strings, they go into a suffix array.
   It is built in linear time by grouping: suffixes are grouped by their longest
   prefix that is a Lyndon word, from the highest group down, with pointers to
   the previous smaller suffix; a second pass over the groups then emits the
   order inside each.  Nothing is renamed and sorted again.  Suffixes that agree
   on a whole window stand next to each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import share_package
from cadence.llm.textscan import Block, blocks
from cadence.sources.snapshots import fresh_folder

WINDOW, ANCHOR = 100, 36
#: Windows of one context at most, and hashes that compete for a window's anchor.
REACH = WINDOW - ANCHOR + 1
#: Bits of the map of anchors that recur: 16 MB.
MAP_BITS = 27

_CONTEXTS = "bucket int, anchor long, doc_id long, start long, context binary, pivot int"


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of the suffixes of ``text`` (values above 0) in ascending order, by Lyndon grouping."""
    s = [*text, 0]
    n = len(s)
    # `order` lists positions by group; a group is a stretch of it, named by where the stretch begins.
    order = sorted(range(n), key=s.__getitem__)
    place = [0] * n
    group = [0] * n
    size = [0] * n
    start = 0
    for at, i in enumerate(order):
        if s[i] != s[order[start]]:
            start = at
        place[i], group[i] = at, start
        size[start] += 1
    previous = [-1] * n
    end = n
    while end > 0:
        # The highest group not yet done.
        top = group[order[end - 1]]
        members = order[top:end]
        end = top
        members.sort()
        pointed: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= top:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        if not pointed:
            continue
        # Previous smaller suffixes move behind the rest of their group: the more pointers, the further.
        by_count: dict[int, list[int]] = {}
        for j, count in pointed.items():
            by_count.setdefault(count, []).append(j)
        for count in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}
            for j in by_count[count]:
                old = group[j]
                last = old + size[old] - 1
                k, at = order[last], place[j]
                order[last], order[at] = j, k
                place[j], place[k] = last, at
                size[old] -= 1
                moved[old] = moved.get(old, 0) + 1
            for old, number in moved.items():
                new = old + size[old]
                size[new] = number
                for at in range(new, new + number):
                    group[order[at]] = new
    # Emit: each suffix in order settles those before it, the next free place of their group first.
    free = group[:]
    result = [-1] * n
    result[0] = n - 1
    heads = list(range(n))
    done = [False] * n
    done[n - 1] = True
    for at in range(n):
        j = result[at] - 1
        while j >= 0 and not done[j]:
            old = free[j]
            result[heads[old]] = j
            heads[old] += 1
            done[j] = True
            j = previous[j]
    return result[1:]


def _extreme(pick, values: np.ndarray, span: int) -> np.ndarray:
    """The smallest or largest of each ``span`` neighbours, by doubling."""
    done = 1
    while 2 * done <= span:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (span - done)], values[span - done :])


def _contexts_of(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each context: its anchor, the text it is in, its first window, the number of its windows, and how far into it the anchor lies, -1 if it may be periodic."""
    n, none = len(block.data), np.zeros(0, dtype=np.int64)
    if n < WINDOW:
        return none.astype(np.uint64), none, none, none, none
    sums = block.prefix_sums()
    begin = np.arange(n - ANCHOR + 1)
    hashes = block.hash_ranges(sums, begin, begin + ANCHOR)
    least = _extreme(np.minimum, hashes, REACH)
    # Where an anchor lies.  Windows in a row that share an anchor find it again after REACH bytes at most; then the text
    # may repeat itself there.
    edge = np.zeros(REACH - 1, dtype=np.uint64)
    anchored = np.flatnonzero(hashes == _extreme(np.maximum, np.concatenate([edge, least, edge]), REACH))
    again = anchored[:-1][(hashes[anchored[1:]] == hashes[anchored[:-1]]) & (np.diff(anchored) <= REACH)]

    fits = np.ones(n - WINDOW + 1, dtype=bool)
    for edge in block.starts[1:-1]:
        fits[max(0, edge - WINDOW + 1) : edge] = False
    starts = np.flatnonzero(fits)
    anchors = least[starts]
    new = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1))[: len(starts)])
    length = np.diff(np.append(new, len(starts)))
    # A periodic text has the same anchor for long: it is cut into contexts of REACH windows.
    pieces = -(-length // REACH)
    at = np.repeat(new, pieces) + REACH * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    number = np.minimum(at + REACH, np.repeat(new + length, pieces)) - at
    first = starts[at]
    periodic = np.searchsorted(again, first + number + REACH) > np.searchsorted(again, first)
    # The last window has all candidates for the anchor's place from its start on.
    candidate = np.searchsorted(anchored, first + number - 1)
    while len(other := np.flatnonzero(hashes[anchored[candidate]] != anchors[at])):
        candidate[other] += 1
    pivot = np.where(periodic, -1, anchored[candidate] - first)
    return anchors[at], np.searchsorted(block.starts, first, side="right") - 1, first, number, pivot


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            anchors, *_, pivot = _contexts_of(block)
            # A periodic context can repeat itself, so its anchor counts twice.
            anchors, counts = np.unique(np.concatenate([anchors, anchors[pivot < 0]]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(np.minimum(counts, 2).astype(np.int8))], ["anchor", "n"])


def _repeating_contexts(shared, buckets: int):
    """The contexts whose anchor recurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                anchors, rows, first, number, pivot = _contexts_of(block)
                low = (anchors & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
                use = np.flatnonzero((bits[low >> 6] >> (low & 63)) & 1)
                anchors, rows, first, number = anchors[use], rows[use], first[use], number[use]
                raw = block.data.tobytes()
                texts = [raw[a:b] for a, b in zip(first.tolist(), (first + number + WINDOW - 1).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(((anchors >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)), pa.array(anchors.view(np.int64)),
                        pa.array(ids[block.first + rows].astype(np.int64)), pa.array(first - block.starts[rows]), pa.array(texts, pa.binary()),
                        pa.array(pivot[use].astype(np.int32)),
                    ],
                    ["bucket", "anchor", "doc_id", "start", "context", "pivot"],
                )

    return run


def later_windows(contexts: list[bytes], places: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Runs of window starts in the contexts that repeat a window that starts earlier: context, first and last.

    ``places`` has the document and position of each context.
    """
    text = np.frombuffer(b"\0".join(contexts) + b"\0" * WINDOW, dtype=np.uint8)
    lengths = np.array([len(c) for c in contexts])
    offsets = np.cumsum(lengths + 1) - lengths - 1
    order = np.array(suffix_array((text[: -WINDOW].astype(np.int64) + 1).tolist()), dtype=np.int64)
    which = np.searchsorted(offsets, order, side="right") - 1
    inside = order - offsets[which]
    whole = inside <= lengths[which] - WINDOW
    order, which, inside = order[whole], which[whole], inside[whole]
    same = np.zeros(len(order), dtype=bool)
    for a in range(1, len(order), 1 << 15):
        b = min(a + (1 << 15), len(order))
        span = np.arange(WINDOW)
        same[a:b] = (text[order[a:b, None] + span] == text[order[a - 1 : b - 1, None] + span]).all(axis=1)
    docs, at = np.array([p[0] for p in places])[which], np.array([p[1] for p in places])[which] + inside
    # Of suffixes that agree on a whole window, the first in the corpus stays.
    classes = np.cumsum(~same)
    rank = np.lexsort((at, docs, classes))
    first = np.append(True, classes[rank][1:] != classes[rank][:-1])[: len(rank)]
    gone = np.sort(order[rank[~first]])
    cuts = np.flatnonzero(np.append(True, np.diff(gone) > 1)[: len(gone)])
    out = []
    for a, b in zip(gone[cuts].tolist(), gone[np.append(cuts[1:] - 1, len(gone) - 1)].tolist() if len(gone) else []):
        i = int(np.searchsorted(offsets, a, side="right")) - 1
        out.append((i, a - int(offsets[i]), b - int(offsets[i])))
    return out


def _shared_lengths(texts: list[bytes]) -> list[int]:
    """For each text, the length of the longest prefix that it shares with any other."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    longest = [0] * len(texts)
    for i, j in zip(order, order[1:]):
        n = min(len(texts[i]), len(texts[j]))
        differing = int.from_bytes(texts[i][:n]) ^ int.from_bytes(texts[j][:n])
        shared = n - (differing.bit_length() + 7) // 8
        longest[i], longest[j] = max(longest[i], shared), shared
    return longest


def shared_parts(contexts: Sequence[bytes], pivots: Sequence[int]) -> list[tuple[int, int]]:
    """Begin and end of the part of each context that holds all windows that it shares with any other.

    ``pivots`` has the place of the common anchor in each.  A part shorter than
    a window holds none.
    """
    before = _shared_lengths([context[:pivot][::-1] for context, pivot in zip(contexts, pivots)])
    after = _shared_lengths([context[pivot:] for context, pivot in zip(contexts, pivots)])
    return [(pivot - a, pivot + b) for pivot, a, b in zip(pivots, before, after)]


def _find_later(table: pa.Table) -> pa.Table:
    """Of one bucket of anchors: the stretches of documents that windows starting earlier cover."""
    copies: dict[int, dict[tuple[bytes, int], list[tuple[int, int]]]] = {}
    columns = [table.column(c).to_pylist() for c in ("anchor", "doc_id", "start", "context", "pivot")]
    for anchor, doc, start, context, pivot in zip(*columns):
        copies.setdefault(anchor, {}).setdefault((context, pivot), []).append((doc, start))
    gone, contexts, places = [], [], []

    def keep_first(text: bytes, where: list[tuple[int, int]]) -> tuple[int, int]:
        first = min(where)
        gone.extend((doc, start, start + len(text)) for doc, start in where if (doc, start) != first)
        return first

    for found in copies.values():
        firsts = {text: keep_first(text[0], where) for text, where in found.items()}
        periodic = any(pivot < 0 for _, pivot in firsts)
        # One context by itself repeats no window unless it is periodic.
        if len(firsts) == 1 and not periodic:
            continue
        # Where the anchor may recur inside a context, windows can meet at any place, and contexts stay whole.
        parts = [(0, len(context)) for context, _ in firsts] if periodic else shared_parts(*zip(*firsts))
        different: dict[bytes, list[tuple[int, int]]] = {}
        for ((context, _), (doc, start)), (a, b) in zip(firsts.items(), parts):
            if b - a >= WINDOW:
                different.setdefault(context[a:b], []).append((doc, start + a))
        remaining = {text: keep_first(text, where) for text, where in different.items()}
        if len(remaining) > 1 or periodic:
            contexts += remaining
            places += remaining.values()
    if contexts:
        for i, a, b in later_windows(contexts, places):
            doc, start = places[i]
            gone.append((doc, start + a, start + b + WINDOW))
    ids, begin, end = zip(*gone) if gone else ((), (), ())
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "begin": pa.array(begin, pa.int64()), "end": pa.array(end, pa.int64())})


def _merge_spans(key: tuple, table: pa.Table) -> pa.Table:
    """The stretches of one document joined into runs that don't touch."""
    begin, end = table.column("begin").to_numpy(), table.column("end").to_numpy()
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.append(True, begin[1:] > reach[:-1]))
    spans = np.stack([begin[new], reach[np.append(new[1:] - 1, len(begin) - 1)]], axis=1)
    return pa.table({"id": pa.array([key[0].as_py()], pa.int64()), "spans": pa.array([spans.ravel().tolist()], pa.list_(pa.int64()))})


def find_repeated_bytes(docs: DataFrame) -> DataFrame:
    """For documents that lose bytes: ``id, spans``, where ``spans`` lists begin and end of each run of lost bytes.

    ``docs`` has ``doc_id, text``, and every ``doc_id`` once.  A null text is
    empty; a row without ``doc_id`` loses nothing and owns nothing.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    place = F.col("anchor").bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    words = (
        texts.mapInArrow(_count_anchors, "anchor long, n tinyint").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
        .groupBy(F.shiftright(place, 6).alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(1 << (MAP_BITS - 6), dtype=np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    shared = spark.sparkContext.broadcast(bits)
    buckets = 8 * max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (
        texts.mapInArrow(_repeating_contexts(shared, buckets), _CONTEXTS)
        .groupBy("bucket")
        .applyInArrow(_find_later, "doc_id long, begin long, end long")
        .groupBy("doc_id")
        .applyInArrow(_merge_spans, "id long, spans array<long>")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data, spans = (text or "").encode("utf-8", "surrogatepass"), spans or []
            edges = [0, *spans, len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((len(data), len(data) - len(kept), len(spans) // 2, hashlib.sha256(kept).hexdigest()))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        columns = [pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 4, kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def byte_repeats_query(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: bytes, bytes and runs that repeat earlier text, and a digest of the remaining bytes."""
    share_package(spark)
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select("doc_id", "text")
    written = fresh_folder(spark, "suffix-dedup")
    find_repeated_bytes(docs).write.parquet(written)
    spans = spark.read.parquet(written)
    joined = docs.join(spans.hint("shuffle_hash"), docs["doc_id"] == spans["id"], "left").select("doc_id", "text", "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(_cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
