"""The language of texts, from averaged subword embeddings.

A text is the average of the embeddings of its subwords: runs of two to four
bytes, hashed to a fixed number of buckets, with white space as one kind of
byte so that beginnings and ends of words count.  A linear softmax on the
average gives the languages' chances.  Embeddings and softmax are trained
together by stochastic gradient descent on labelled texts and short pieces of
them, so that a few words are enough to tell.  The sample of texts is bounded for
each language by itself: a rare one is learned however many rows the others have.

Averaging and the softmax are both linear.  After training, the two are
multiplied out to one small table of scores per bucket and language, and a
text's scores are sums over a table lookup for each of its bytes.

Part of the sample is kept aside to calibrate: a temperature makes the scores
probabilities, and the lowest score at which enough of the pieces kept aside
are right becomes the limit under which a language is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm import share_package
from cadence.llm.textscan import IS_SPACE, LOWER_ASCII, Block, blocks

#: Labelled rows of each language that are learned from, about; all if it has fewer.
LANGUAGE_ROWS = 750
#: Labelled rows of all languages together, at most about; their subwords are what reaches the driver, some 13 KB a row.
TOTAL_ROWS = 24_000
#: Words in the pieces that each training text gives besides itself.
PIECES = (1, 3, 10, 40)
SUBWORDS = (2, 3, 4)
BUCKETS, DIMENSIONS = 1 << 13, 16
#: Share of accepted predictions that have to be right on the rows kept aside.
PRECISION = 0.99

_PLAIN = LOWER_ASCII.copy()
_PLAIN[IS_SPACE] = 32
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[97:123] = True


class Model(NamedTuple):
    """Score per bucket and language, score per language, and the lowest probability that is accepted."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    accept_at: float


def held_out(doc_id: str = "doc_id"):
    """Rows kept from learning: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def subword_buckets(data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """For each subword length, the bucket of the subword that starts at each byte; past the end of a text there are spaces.

    ``starts`` has where each text starts, and the end of the last.
    """
    padded = np.concatenate([_PLAIN[data], np.full(max(SUBWORDS), 32, dtype=np.uint8)]).astype(np.uint32)
    code = padded[: len(data)].copy()
    for size in range(2, max(SUBWORDS) + 1):
        following = padded[size - 1 : size - 1 + len(data)].copy()
        for left in range(1, size):
            following[starts[1:][np.diff(starts) >= left] - left] = 32
        code = (code << np.uint32(8)) | following
        if size in SUBWORDS:
            yield ((code ^ np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _pieces(text: str, seed: int) -> list[str]:
    words = text.split()
    draw = np.random.default_rng(seed)
    starts = [int(draw.integers(0, max(1, len(words) - n + 1))) for n in PIECES]
    return [text, *(" ".join(words[at : at + n]) for at, n in zip(starts, PIECES) if len(words) > n)]


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text and its pieces as the buckets that they have and how often."""
    for batch in batches:
        out = []
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            group = len(text) * 31 + sum(text[:20].encode("utf-8", "replace"))
            for piece in _pieces(text, group):
                data = np.frombuffer(piece.encode("utf-8", "replace"), dtype=np.uint8)
                if not len(data):
                    continue
                counts = np.bincount(np.concatenate(list(subword_buckets(data, np.array([0, len(data)])))), minlength=BUCKETS)
                used = np.flatnonzero(counts)
                out.append((lang, group % 5 == 0, used.astype(np.int16), counts[used].astype(np.float32)))
        if out:
            kinds = [pa.string(), pa.bool_(), pa.list_(pa.int16()), pa.list_(pa.float32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["lang", "aside", "buckets", "counts"])


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 12, rate: float = 4.0) -> tuple[np.ndarray, np.ndarray]:
    """Bucket table and bias after gradient descent on batches of texts, given as buckets and counts."""
    draw = np.random.default_rng(5)
    embed = draw.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = draw.normal(0, 0.3, (DIMENSIONS, classes)).astype(np.float32)
    bias = np.zeros(classes, dtype=np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = draw.permutation(len(rows))
        for at in range(0, len(order), 32):
            batch = order[at : at + 32]
            inputs = np.zeros((len(batch), BUCKETS), dtype=np.float32)
            for i, r in enumerate(batch):
                inputs[i, rows[r][0]] = rows[r][1] / rows[r][1].sum()
            used = np.flatnonzero(inputs.any(axis=0))
            inputs = inputs[:, used]
            hidden = inputs @ embed[used]
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            back = error @ weights.T
            weights -= step * (hidden.T @ error)
            bias -= step * 0.1 * error.sum(axis=0)
            embed[used] -= step * 8 * (inputs.T @ back)
    return embed @ weights, bias


def _scores(rows: list[tuple[np.ndarray, np.ndarray]], table: np.ndarray, bias: np.ndarray) -> np.ndarray:
    return np.stack([c @ table[b] / c.sum() + bias for b, c in rows])


def calibrate(scores: np.ndarray, labels: np.ndarray, precision: float = PRECISION) -> tuple[float, float]:
    """The factor that makes the scores' softmax most likely, and the lowest accepted probability."""
    at = np.arange(len(labels))
    factors = np.geomspace(0.1, 20, 60)
    loss = [-np.log(_softmax(scores * f)[at, labels] + 1e-12).mean() for f in factors]
    factor = float(factors[int(np.argmin(loss))])
    chance = _softmax(scores * factor)
    order = np.argsort(-chance.max(axis=1), kind="stable")
    right = np.cumsum((chance.argmax(axis=1) == labels)[order]) / (at + 1)
    good = np.flatnonzero(right >= precision)
    return factor, float(chance.max(axis=1)[order[good[-1]]]) if len(good) else 1.0


def training_sample(docs: DataFrame, rows: int = LANGUAGE_ROWS, total: int = TOTAL_ROWS) -> DataFrame:
    """``text, lang`` of about ``rows`` rows of each language that have text and aren't held out, by a hash of the id.

    Languages too many for that share ``total`` rows evenly.
    """
    usable = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.withColumn("wanted", F.least(F.lit(rows), F.lit(total) / F.count(F.lit(1)).over(Window.partitionBy())))
    place = F.pmod(F.xxhash64(F.lit(13), "doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return usable.select("text", "lang", place.alias("place")).join(F.broadcast(sizes), "lang").where(F.col("place") * F.col("size") < F.col("wanted")).select("text", "lang")


def learn(docs: DataFrame, rows: int = LANGUAGE_ROWS) -> Model:
    """A model from about ``rows`` rows of each language, fewer if there are many; see :func:`training_sample`."""
    seen = training_sample(docs, rows).mapInArrow(
        _training_rows, "lang string, aside boolean, buckets array<smallint>, counts array<float>"
    ).toArrow()
    names = seen.column("lang").to_pylist()
    languages = sorted(set(names))
    if not languages:
        return Model(["und"], np.zeros((BUCKETS, 1), dtype=np.float32), np.zeros(1, dtype=np.float32), 1.0)
    labels = np.array([languages.index(x) for x in names])
    lists = [seen.column(c).combine_chunks() for c in ("buckets", "counts")]
    cuts = lists[0].offsets.to_numpy()
    flat = [x.flatten().to_numpy() for x in lists]
    cuts = cuts - cuts[0]
    texts = [(flat[0][a:b].astype(np.int64), flat[1][a:b]) for a, b in zip(cuts, cuts[1:])]
    order = np.lexsort((cuts[1:] - cuts[:-1], labels, [float(c @ (b + 1)) for b, c in texts]))
    aside = seen.column("aside").to_numpy(zero_copy_only=False).astype(bool)
    # A language with all its texts kept aside would not be learned.
    aside &= np.isin(labels, labels[~aside])
    fit, test = order[~aside[order]], order[aside[order]]
    # The texts of a rare language are seen more often, a tenth as often as the commonest's together, or it would never be the likeliest.
    sizes = np.bincount(labels[fit], minlength=len(languages))
    fit = np.repeat(fit, np.maximum(1, -(-sizes.max() // (10 * sizes)))[labels[fit]])
    table, bias = train([texts[i] for i in fit], labels[fit], len(languages))
    test = test if len(test) else fit
    factor, accept_at = calibrate(_scores([texts[i] for i in test], table, bias), labels[test])
    return Model(languages, (table * factor).astype(np.float32), bias * factor, accept_at)


def classify(block: Block, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The best language's index and probability for each text; index -1 for a text without letters."""
    sizes = np.diff(block.starts)
    full = np.flatnonzero(sizes)
    scores = np.zeros((len(block), len(model.languages)), dtype=np.float64)
    if len(full):
        for buckets in subword_buckets(block.data, block.starts):
            for k in range(len(model.languages)):
                scores[full, k] += np.add.reduceat(model.table[:, k][buckets], block.starts[full], dtype=np.float64)
    chance = _softmax(scores / np.maximum(sizes * len(SUBWORDS), 1)[:, None] + model.bias)
    best = chance.argmax(axis=1)
    letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[_PLAIN[block.data]])])[block.starts]
    for i in np.flatnonzero(np.diff(letters) == 0):
        text = block.data[block.starts[i] : block.starts[i + 1]].tobytes().decode("utf-8", "replace")
        if not any(c.isalpha() for c in text):
            best[i] = -1
    return best, chance.max(axis=1)


def _predict(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], dtype=object)
        for batch in batches:
            for block in blocks(batch.column("text"), 1 << 20):
                best, chance = classify(block, model)
                score = np.where(best < 0, 0.0, chance)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, len(block)), pa.array(names[best], pa.string()),
                        pa.array(score), pa.array((best >= 0) & (score >= model.accept_at)),
                    ],
                    ["doc_id", "lang_pred", "score", "accepted"],
                )

    return run


def identify_language(docs: DataFrame, rows: int = LANGUAGE_ROWS) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``, ``lang``): the language of its text.

    ``lang`` is only learned from, on about ``rows`` rows of each language that
    aren't held out.  Returns
    ``doc_id, held_out, lang_pred, score, accepted``: the likeliest language of
    those learned, its calibrated probability, and whether that is high enough
    to rely on.  A text that is null or has no letter gets ``und`` and score 0,
    and so does every text if there is nothing to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs, rows))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", "text")
        .mapInArrow(_predict(shared), f"doc_id {kind}, lang_pred string, score double, accepted boolean")
        .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
    )


def language_query(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; see :func:`identify_language`."""
    share_package(spark)
    return identify_language(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
