"""The similarity join, whitened embeddings and spelling variants against brute force on small built tables."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cadence.llm import set_join, share_package, spelling, whitening

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module", autouse=True)
def workers_find_the_library(spark):
    share_package(spark)


def _component_of(links: list[tuple[int, int]], ids: list[int]) -> dict[int, int]:
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def _expected_groups(rows: list[tuple], words: int, percent: int) -> set[tuple]:
    sets = {}
    for i, text, *_ in rows:
        found = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    ids = list(sets)
    links = [
        (a, b) for k, a in enumerate(ids) for b in ids[:k]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    together = _component_of(links, ids)
    return {(i, len(sets[i]), together[i]) for i in ids}


def _edited_texts(seed: int) -> list[tuple]:
    """Texts of all lengths with chains of ever more edited copies, equal texts and odd rows."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    rows = [(0, None, 1), (1, "", 1), (2, " \n", 1), (3, "one", 1), (4, "ONE", 1), (5, "one two", 1), (6, "same " * 9000, 1), (7, "same " * 50, 1)]
    while len(rows) < 260:
        text = [draw.choice(words) for _ in range(draw.choice([3, 12, 25, 60, 200, 700]))]
        for _ in range(draw.choice([1, 2, 12])):
            rows.append((len(rows), " ".join(text), 1))
            for _ in range(draw.choice([0, 1, 1, max(1, len(text) // 60)])):
                text[draw.randrange(len(text))] = draw.choice(words)
    return rows


@pytest.mark.parametrize("words, percent, shingles", [(3, 90, 4_000_000), (1, 80, 4_000_000), (3, 90, 2_500)])
def test_similarity_join_loses_no_link(spark, monkeypatch, words, percent, shingles):
    # The last case splits every larger area into blocks.
    monkeypatch.setattr(set_join, "SEARCH_SHINGLES", shingles)
    rows = _edited_texts(words)
    docs = spark.createDataFrame(rows, "doc_id long, text string, area int")
    got = {tuple(r) for r in set_join.similar_groups(docs, words, percent).collect()}
    assert got == _expected_groups(rows, words, percent)


def test_similarity_join_of_nothing_and_of_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert set_join.similar_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "x y z u v w"), (3, "X y z u v w"), (None, "a b c d e f")]
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in set_join.similar_groups(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, 1), (1, 1), (2, 1), (2, 1), (3, 1)] or got == [(0, 1), (1, 1), (2, 1), (2, 2), (3, 2)]


def test_signatures_are_shared_by_every_pair_above_the_threshold():
    draw = np.random.default_rng(5)
    for size in (10, 11, 18, 19, 40, 95, 300, 2000):
        for _ in range(40):
            common = draw.integers(0, 1 << 52, size, dtype=np.uint64)
            # As many differences as 90 percent allow, dealt between the two sets.
            apart = size // 9
            split = draw.integers(0, apart + 1)
            extra = draw.integers(0, 1 << 52, apart, dtype=np.uint64)
            pair = [np.unique(np.concatenate([common, extra[:split]])), np.unique(np.concatenate([common, extra[split:]]))]
            found, first = set_join.set_signatures(np.concatenate(pair), np.cumsum([0, len(pair[0]), len(pair[1])]), 90)
            assert apart == 0 or set(found[: first[1]]) & set(found[first[1] :])


def _whitened(spark, rows):
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int")
    return whitening.whiten(docs).toPandas().sort_values(["vec_id", "component"])


def test_whitened_vectors_equal_a_plain_eigendecomposition(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((300, 12)) * np.linspace(0.1, 1, 12)).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(1000 + i, vectors[7].tolist(), 0) for i in range(50)]
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0] * 3]
    got = _whitened(spark, rows + [(2000 + i, v, 0) for i, v in enumerate(odd)])
    x = np.floor(256 * vectors.astype(float))
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(got) == 4 * 350 and set(got["n"]) == {300}
    white = got["whitened"].to_numpy().reshape(-1, 4)[:300]
    assert np.allclose(white * np.sign(white[0]), want * np.sign(want[0]), atol=1e-9)
    assert np.allclose(got["explained"][:4], values[::-1][:4] / values.sum())
    assert got["deviation"].iloc[0] == int(((300 * x[0] - x.sum(axis=0)) ** 2).sum()) and got["identity_error"].max() < 1e-9


def test_whitening_without_variance(spark):
    assert len(_whitened(spark, [(1, None, 0)])) == 0
    assert len(_whitened(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)])) == 0
    # All vectors on a line: one component.
    assert set(_whitened(spark, [(i, [float(i), 2.0 * i], 0) for i in range(5)])["component"]) == {1}


@pytest.mark.parametrize("spectrum", [[5.0] * 6 + [0.0] * 30, [3, 3, 2, 2, 2, 1, 1], [1000, 1, 1e-3, 1e-6, 1e-7], np.linspace(10, 9.99, 50), [4.0]])
def test_leading_eigenpairs(spectrum):
    spectrum = np.array(spectrum, dtype=float)
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))[0]
    matrix = (turn * spectrum) @ turn.T
    values, vectors = whitening.leading_eigenpairs((matrix + matrix.T) / 2, 4)
    assert np.allclose(values, np.sort(spectrum)[::-1][:4], rtol=1e-6, atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * spectrum.max())


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_brute_force(spark):
    draw = random.Random(3)
    counts = {"".join(draw.choice("abé") for _ in range(draw.randrange(3, 8))): draw.randrange(1, 40) for _ in range(400)}
    counts |= {"x" * 300: 3, "x" * 301: 9, "x" * 302: 20}
    rows = [(w, 0) for w, n in counts.items() for _ in range(n)] + [(None, 0)]
    got = {tuple(r) for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int"), 4, 3).collect()}
    kept = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 3}
    near = {w: [v for v in kept if _near(v, w)] for w in kept}
    best = {w: min(vs, key=lambda v: (-kept[v], v)) for w, vs in near.items() if vs}
    form = {w: b for w, b in best.items() if kept[b] >= 2 * kept[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert got == {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Don't É1é ÀB"), (2, None), (3, "12")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [(1, "don"), (1, "t"), (1, "É"), (1, "é"), (1, "Àb")]
    assert spelling.spelling_variants(spelling.letter_runs(docs.limit(0))).count() == 0
