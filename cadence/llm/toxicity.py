"""A toxicity score for texts, learned by weak supervision.

Many simple voters look at a text: each lexicon of word beginnings votes on how
often its entries occur, and patterns vote on shouting and piled-up marks.  No
voter is right by itself.  A generative model of the votes estimates how often
each voter is right about toxic and about clean texts, and which voters repeat
each other, so that three lexicons that see the same word don't count three
times.  Its posterior labels then train a linear classifier on the voters'
measurements, which scores every text.

The lexicons are found in a bounded sample of labelled texts: beginnings of
words that occur in many toxic texts and hardly in clean ones.  Beginnings
rather than words, because inflected forms of an insult are many.  Near copies
count once there, or the words of one much-copied text would look telling.

A text is as toxic as its worst passage: only the window of ``WINDOW`` words with
the most entries counts, so that clean text around a passage doesn't hide it.
A long clean text has a few entries by chance, but far apart.  How dense they
stand in toxic texts is measured on the same sample, and occurrences count as
far as they exceed a set share of that density.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import share_package
from cadence.llm.textscan import Block, blocks, mix, shingle_hashes
from cadence.sources.snapshots import fresh_folder

#: Labelled rows that are learned from, about; the only bound on what is read.
TRAINING_ROWS = 12_000
#: Bytes of a word's beginning that make an entry of each lexicon; 0 is the whole word.
BEGINNINGS = (3, 4, 5, 6, 7, 0)
#: An entry occurs in this many toxic texts and this share of them at least, ...
MIN_TEXTS, MIN_SHARE = 4, 0.004
#: ... and in toxic texts this many times as often as in clean ones.
MIN_RATIO = 12.0
#: Share of toxic texts' density of entries that clean texts may have by chance.
CHANCE_SHARE = 0.2
#: Words of the passage that a text is judged by.
WINDOW = 100
REJECT_AT = 0.7

_SLOTS = 1 << 20
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_LETTER = _CAPITAL.copy()
_LETTER[97:123] = True


def held_out(doc_id: str = "doc_id"):
    """Rows kept from learning: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def _beginnings(block: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each lexicon: its number, the hashes of words' beginnings, their words, and the first word of each text."""
    low = block.lowered()
    begin, end, first = low.words()
    sums = low.prefix_sums()
    for k, size in enumerate(BEGINNINGS):
        words = np.flatnonzero(end - begin >= size) if size else np.arange(len(begin))
        to = begin[words] + size if size else end[words]
        yield k, low.hash_ranges(sums, begin[words], to) ^ np.uint64(k), words, first


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with a hash that near copies mostly share and other texts don't: of the minima of their word triples."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            hashes, rows, _ = shingle_hashes(block.lowered(), 3)
            family = np.zeros(len(block), dtype=np.uint64)
            for salt in range(1, 4):
                lowest = np.full(len(block), np.iinfo(np.uint64).max, dtype=np.uint64)
                np.minimum.at(lowest, rows, mix(hashes ^ np.uint64(salt)))
                family = mix(family + lowest)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(block.first, len(block)) for c in ("text", "toxic")), pa.array(family.view(np.int64))],
                ["text", "toxic", "family"],
            )


def _count_entries(known: np.ndarray | None):
    """How many toxic and clean texts have each beginning: of toxic texts all, or of all texts the known ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            for block in blocks(batch.column("text")):
                label = toxic[block.first : block.first + len(block)]
                for _, hashes, words, first in _beginnings(block):
                    rows = np.searchsorted(first, words, side="right") - 1
                    use = np.isin(hashes, known) if known is not None else label[rows]
                    pairs = np.unique(np.stack([hashes[use], rows[use].astype(np.uint64)]), axis=1)
                    entries, at = np.unique(pairs[0], return_inverse=True)
                    bad = np.bincount(at, weights=label[pairs[1].astype(np.int64)], minlength=len(entries))
                    count = np.bincount(at, minlength=len(entries))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(entries.view(np.int64)), pa.array(bad.astype(np.int64)), pa.array((count - bad).astype(np.int64))],
                        ["entry", "toxic", "clean"],
                    )

    return run


def _find_lexicon(sample: DataFrame) -> np.ndarray:
    """Hashes of the beginnings that tell toxic texts; their number is bounded by the sample's."""
    schema, columns = "entry long, toxic long, clean long", sample.select("text", "toxic")
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    least = max(MIN_TEXTS, MIN_SHARE * bad)
    sums = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    often = columns.mapInArrow(_count_entries(None), schema).groupBy("entry").agg(*sums).where(F.col("toxic") >= least)
    known = often.select("entry").toArrow().column(0).to_numpy().astype(np.int64).view(np.uint64)
    told = columns.mapInArrow(_count_entries(np.sort(known)), schema).groupBy("entry").agg(*sums)
    telling = told.where((F.col("toxic") / max(bad, 1)) >= MIN_RATIO * (F.col("clean") + 0.5) / (good + 1))
    return np.sort(telling.select("entry").toArrow().column(0).to_numpy().astype(np.int64).view(np.uint64))


def densest_windows(hits: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the first and the last word (exclusive) of its run of ``size`` words that holds the most of ``hits``.

    ``hits`` are sorted indexes of words and ``first`` those of each text's
    first word, with one entry more.  Of equal runs it is the earliest that
    begins with a hit; without any, the text's beginning.
    """
    text = np.searchsorted(first, hits, side="right") - 1
    held = np.searchsorted(hits, np.minimum(hits + size, first[text + 1])) - np.arange(len(hits))
    order = np.lexsort((hits, -held, text))
    best = order[np.flatnonzero(np.append(True, text[order][1:] != text[order][:-1])[: len(order)])]
    begin = first[:-1].copy()
    # A window keeps its length at the end of a text, if the text has it.
    begin[text[best]] = np.maximum(np.minimum(hits[best], first[text[best] + 1] - size), first[text[best]])
    return begin, np.minimum(begin + size, first[1:])


class Measures:
    """What there is to see of each text: occurrences of each lexicon's entries, the number of words, and the patterns.

    Occurrences and words are those of the text's densest window.
    """

    def __init__(self, lexicon: np.ndarray):
        self.lexicon = lexicon
        self.slots = np.zeros(_SLOTS, dtype=bool)
        self.slots[lexicon & np.uint64(_SLOTS - 1)] = True

    def of(self, block: Block) -> np.ndarray:
        out = np.zeros((len(block), len(BEGINNINGS) + 4))
        found = []
        for _, hashes, words, first in _beginnings(block):
            maybe = np.flatnonzero(self.slots[hashes & np.uint64(_SLOTS - 1)])
            found.append(words[maybe[np.isin(hashes[maybe], self.lexicon)]])
        any_hit = np.unique(np.concatenate(found))
        begin, end = densest_windows(any_hit, first, WINDOW)
        for k, hits in enumerate([*found, any_hit]):
            out[:, k] = np.searchsorted(hits, end) - np.searchsorted(hits, begin)
        out[:, -3] = end - begin
        count = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[block.starts])
        out[:, -2] = count(_CAPITAL[block.data]) / np.maximum(count(_LETTER[block.data]), 1)
        marks = block.data == ord("!")
        out[:, -1] = count(np.append(marks[:-1] & marks[1:], False)) if len(marks) else 0
        return out


def entry_density(measures: np.ndarray, labels: np.ndarray) -> float:
    """Words that are an entry of any lexicon, as a share of all words of the toxic texts."""
    toxic = measures[labels == 1]
    return float(toxic[:, -4].sum() / max(toxic[:, -3].sum(), 1))


def beyond_chance(measures: np.ndarray, density: float) -> np.ndarray:
    """The measurements without the number of words, and with occurrences that may be chance taken off.

    In a short text these are less than one, so every occurrence counts.
    """
    counts = measures[:, :-3] - np.floor(CHANCE_SHARE * density * measures[:, -3:-2])
    return np.concatenate([np.maximum(counts, 0), measures[:, -2:]], axis=1)


def cast_votes(measures: np.ndarray) -> np.ndarray:
    """Votes of every voter on every text: 1 toxic, -1 clean, 0 none.

    Each lexicon has a strict voter (two occurrences) and a lenient one (one
    occurrence); patterns only ever accuse.
    """
    counts, capitals, marks = measures[:, :-2], measures[:, -2], measures[:, -1]
    strict = np.where(counts >= 2, 1, -1)
    lenient = np.where(counts >= 3, 1, np.where(counts >= 1, 0, -1))
    patterns = np.stack([capitals > 0.5, marks >= 2], axis=1).astype(int)
    return np.concatenate([strict, lenient, patterns], axis=1)


def fit_label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability of toxic for each row of votes.

    Expectation maximisation, begun from the labels.  Voters' accuracies are the
    chances of each vote given the class; a voter's say is divided by how much
    its errors go along with those of the others.
    """
    belief = np.clip(labels.astype(float), 0.02, 0.98)
    for _ in range(rounds):
        share = np.clip(belief.mean(), 1e-3, 1 - 1e-3)
        log_odds = np.full(len(votes), np.log(share / (1 - share)))
        say, errors = np.zeros(votes.shape), np.zeros(votes.shape)
        for vote in (-1, 0, 1):
            cast = votes == vote
            chance = [(weight @ cast + 0.5) / (weight.sum() + 1.5) for weight in (1 - belief, belief)]
            say += cast * np.log(chance[1] / chance[0])
            errors += vote * (cast - np.outer(1 - belief, chance[0]) - np.outer(belief, chance[1]))
        scale = errors.std(axis=0) + 1e-9
        together = np.abs((errors / scale).T @ (errors / scale)) / len(votes)
        log_odds += (say / np.maximum(together.sum(axis=1), 1)).sum(axis=1) * 2
        belief = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return belief


def classifier_inputs(measures: np.ndarray) -> np.ndarray:
    """The measurements as a linear model can use them: steps and logarithms of counts, patterns, and a constant."""
    counts = measures[:, :-2]
    steps = [counts >= 1, counts >= 2, np.log1p(counts)]
    return np.concatenate([*steps, measures[:, -2:-1], np.log1p(measures[:, -1:]), np.ones((len(measures), 1))], axis=1)


def fit_classifier(inputs: np.ndarray, belief: np.ndarray, ridge: float = 0.3, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (guess - belief) + ridge * weights
        curve = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def _measure(measures: Measures):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                seen = measures.of(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(block.first, len(block)).cast(pa.int32()), pa.array(list(seen), pa.list_(pa.float64()))],
                    ["toxic", "seen"],
                )

    return run


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measures, density, weights = model.value
        for batch in batches:
            for block in blocks(batch.column("text")):
                inputs = classifier_inputs(beyond_chance(measures.of(block), density))
                score = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
                rest = [batch.column(c).slice(block.first, len(block)) for c in batch.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(score)], [c for c in batch.schema.names if c != "text"] + ["score"])

    return run


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[Measures, float, np.ndarray]:
    """The lexicons, their density in toxic texts and the classifier's weights, from about ``rows`` labelled rows that aren't held out."""
    spark = docs.sparkSession
    usable = labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select(
        F.col("doc_id"), F.col("toxic").cast("int").alias("toxic")
    )
    share = min(1.0, rows / max(usable.count(), 1))
    drawn = usable.where(F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    folder = fresh_folder(spark, "toxicity")
    drawn_texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    families = drawn_texts.mapInArrow(_families, "text string, toxic int, family long")
    families.dropDuplicates(["family", "toxic"]).drop("family").write.parquet(folder)
    sample = spark.read.parquet(folder)
    measures = Measures(_find_lexicon(sample))
    seen = sample.mapInArrow(_measure(measures), "toxic int, seen array<double>").toArrow()
    if not seen.num_rows:
        inputs = classifier_inputs(np.zeros((1, len(BEGINNINGS) + 3))).shape[1]
        return measures, 0.0, np.append(np.zeros(inputs - 1), -5.0)
    matrix, toxic = np.stack(seen.column("seen").to_pylist()), seen.column("toxic").to_numpy()
    density = entry_density(matrix, toxic)
    matrix = beyond_chance(matrix, density)
    belief = fit_label_model(cast_votes(matrix), toxic)
    return measures, density, fit_classifier(classifier_inputs(matrix), belief)


def score_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): how likely its text is toxic.

    ``labels`` has ``doc_id, toxic`` (0 or 1; other values are ignored).  Returns
    ``doc_id, held_out, score, predicted``; ``predicted`` is 1 from a score of
    0.7.  Only the text enters the score.  A null or empty text gets the score
    of a text without any finding.  Without usable labels nothing is toxic.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(learn(docs, labels, rows))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(_score(model), f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose text scores below 0.7."""
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(learn(docs, labels, rows))
    names = docs.columns
    # Every column passes through the scoring task, so rows need no key to find their score again.
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))]).withColumn("text", F.col(f"c{names.index('text')}"))
    fields = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(docs.schema.fields))
    return plain.mapInArrow(_score(model), f"{fields}, score double").where(F.col("score") < REJECT_AT).drop("score").toDF(*names)


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels table; see :func:`score_toxicity`."""
    share_package(spark)
    root = folder.rstrip("/")
    return score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
