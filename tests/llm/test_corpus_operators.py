"""The corpus operators against brute force, on small rows with odd ones among them.

All texts, passwords and keys here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cadence.llm import (
    decontamination, exact_dedup, language, mixing, near_dedup, page_text, phrase_dedup, secrets, suffix_dedup, toxicity,
)
from cadence.llm.textscan import blocks

SCHEMA = "doc_id long, text string, lang string, source string, score double, anchor string"
SPACE = re.compile(r"[\x20\x09-\x0D]+")
ODD = ["", None, " \n\t ", "one", "ünï çödé", "a " * 300, "x" * 5000, "A.", "\x00 zero"]


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def corpus(seed: int = 1) -> list[tuple]:
    """Random texts, exact and near copies, shared passages, and odd rows; columns whose names operators use inside."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(2, 8))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage, texts = text(30), list(ODD)
    for _ in range(40):
        texts.append(text(draw.randint(1, 120)))
    for _ in range(25):
        base = words(draw.choice(texts[len(ODD):]))
        if draw.random() < 0.5:
            base[draw.randrange(len(base))] = draw.choice(vocabulary)
        texts.append(draw.choice([" ", "  "]).join(base))
    for _ in range(15):
        texts.append(f"{text(draw.randint(0, 20))} {passage} {text(draw.randint(0, 20))}")
    ids = draw.sample(range(1000), len(texts))
    return [(i, t, "en", draw.choice(["s1", "s2", None]), 0.5, "kept") for i, t in zip(ids, texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[SPACE.sub(" ", text or "")].append(i)
    got = by_id(exact_dedup.find_copies(docs))
    for ids in groups.values():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(ids), len(ids), i == min(ids))
    left = exact_dedup.drop_copies(docs.union(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(min(ids) for ids in groups.values())


def test_counting_quotient_filters_merge_without_loss():
    draw = np.random.default_rng(2)
    parts = [np.unique(draw.integers(0, 1 << 42, 500, dtype=np.uint64) // 1000 * 1000, return_counts=True) for _ in range(4)]
    parts.append((np.array([7, 7 << 32], dtype=np.uint64), np.array([3, 1])))
    stored = [exact_dedup.decode(*exact_dedup.encode(*p)) for p in parts]
    assert all((a == b).all() and (c == d).all() for (a, c), (b, d) in zip(parts, stored))
    want = defaultdict(int)
    for keys, counts in parts:
        for k, c in zip(keys.tolist(), counts.tolist()):
            want[k] += c
    keys, counts = exact_dedup.merge(stored)
    assert dict(zip(keys.tolist(), counts.tolist())) == want and (np.diff(keys.astype(np.int64)) > 0).all()


@pytest.mark.parametrize("size", [2, 5])
def test_near_groups(docs, rows, size):
    low = {i: i + 32 for i in range(65, 91)}
    sets = {}
    for i, text, *_ in rows:
        w = words((text or "").translate(low))
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and group[a] < group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    got = by_id(near_dedup.near_groups(docs, size))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }


def test_large_neighbourhoods_are_searched_in_blocks(docs, monkeypatch):
    want = sorted(tuple(r) for r in near_dedup.near_groups(docs, 2).collect())
    monkeypatch.setattr(near_dedup, "SEARCH_SHINGLES", 150)
    assert sorted(tuple(r) for r in near_dedup.near_groups(docs, 2).collect()) == want


def test_benchmark_items(spark, docs, rows):
    long = [t for _, t, *_ in rows if len(words(t)) > 60]
    items = [(1, " ".join(words(long[0])[10:40]).upper()), (2, " ".join(words(long[1])[5:30]) + " quite new words"), (3, None), (4, ""),
             (5, "one"), (6, "never seen in any of the texts"), (1, " ".join(words(long[0])[10:40]).upper())]
    shingles = lambda t: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()) if (w := words((t or "").lower())) else set()
    want = {(i, j) for i, t, *_ in rows for j, x in items if (s := shingles(x)) and 100 * len(s & shingles(t)) >= 80 * len(s)}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert got == want and want
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and left.count() == len(rows) - len({i for i, _ in want})


def test_repeated_phrases(docs, rows):
    first = {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        w = words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    want = {}
    for i, text, *_ in rows:
        w = words(text)
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        if gone:
            want[i] = (len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert {i: (r.n_removed, r.kept) for i, r in by_id(phrase_dedup.find_repeats(docs)).items()} == want and want
    assert by_id(phrase_dedup.remove_repeats(docs)).keys() == {r[0] for r in rows}


def repeated_bytes(rows):
    """By brute force: of each document that loses bytes, their places."""
    seen, want = set(), {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        if gone:
            want[i] = gone
    return want


def found_bytes(docs):
    return {r.id: {j for a, b in zip(r.spans[::2], r.spans[1::2]) for j in range(a, b)} for r in suffix_dedup.find_repeated_bytes(docs).collect()}


def test_repeated_bytes(docs, rows):
    want = repeated_bytes(rows)
    assert found_bytes(docs) == want and want


def test_repeated_bytes_in_periodic_texts(spark):
    draw = random.Random(7)
    periods = [*range(1, 131), *[64, 65, 66] * 8]
    units = ["".join(draw.choices("abcdefgh", k=period)) for period in periods]
    rows = [(i, (unit * 300)[: max(3 * len(unit), len(unit) + 100) + i % 3]) for i, unit in enumerate(units)]
    want = repeated_bytes(rows)
    assert found_bytes(spark.createDataFrame(rows, "doc_id long, text string")) == want and len(want) == len(rows)


def test_parts_shared_with_other_contexts():
    contexts = [b"abcXdef", b"zbcXdeg", b"cXq", b"X", b"bcX"]
    assert suffix_dedup.shared_parts(contexts, [3, 3, 1, 0, 2]) == [(1, 6), (1, 6), (0, 2), (0, 1), (0, 3)]


def test_suffix_array_by_lyndon_groups():
    draw = random.Random(4)
    for _ in range(500):
        text = [draw.randint(1, draw.choice([1, 2, 5])) for _ in range(draw.randint(0, 40))]
        assert suffix_dedup.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_apportionment_gives_each_seat_to_the_highest_quotient():
    draw = random.Random(5)
    for _ in range(100):
        votes = [draw.randint(0, 1000) for _ in range(draw.randint(1, 9))]
        seats = draw.randint(0, 60)
        want = [0] * len(votes)
        for _ in range(seats if sum(votes) else 0):
            want[max(range(len(votes)), key=lambda i: (votes[i] / (2 * want[i] + 1), -i))] += 1
        assert mixing.apportion(votes, seats).tolist() == want


def test_mix_reaches_its_targets(docs, rows):
    got = by_id(mixing.mix_sources(docs, block_words=4, shard_words=500))
    size = {i: len(words(t)) for i, t, *_ in rows}
    taken, target = defaultdict(int), {}
    for i, r in got.items():
        assert r["size"] == size[i] and 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    assert by_id(mixing.mix_sources(docs.repartition(7), block_words=4, shard_words=500)) == got


def test_secrets(spark):
    # Invented values in the shape of credentials.
    key, shared = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [f"é password = 'hunter2hunter2' and {key}", f"token: {shared}", f"API_KEY={shared} x", f"secret:{shared}", "password=short", None, ""]
    docs = spark.createDataFrame([(i, t, f"owner{i}/repo") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = by_id(secrets.summarise_secrets(docs))
    assert [(got[i].n_assign, got[i].n_access, got[i].n_hex) for i in range(7)] == [(1, 1, 0), (1, 0, 1), (1, 0, 1), (1, 0, 1), (0,) * 3, (0,) * 3, (0,) * 3]
    assert got[0].spans == "assign:2:28,access:34:54" and (got[0].n_live, got[0].n_example) == (2, 0)
    assert (got[1].n_live, got[1].n_example) == (0, 2) and got[5].spans == ""


def test_page_text(spark):
    page = """<html><head><title>T</title></head><body><div class="menu"><a href=x>Home</a></div><h1>A &amp; B</h1>
    <p>The first   paragraph is <b>long</b> enough to count as text.</p><p>Short.</p><script>x("</p>")</script>
    <aside>Something else that is long enough to count as text as well</aside><p>Last.</p>
    <div id="comments"><p>A reader wrote a comment that is long enough to count.</p></div></body>"""
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", ""), (4, None, "<p>broken <b")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(pages).collect()}
    want = "A & B\nThe first paragraph is long enough to count as text.\nShort.\nLast."
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("broken", 6)}


def test_every_unmarked_line_of_an_article_is_text():
    # A made-up page: a linked headline, a short section between adverts, and a list of sources.
    page = """<body><div><a href=x>Home</a></div><div>Daily news</div><article><h1><a href=y>A linked headline</a></h1>
    <div class="ad">Buy this</div><section><p>Brief.</p></section><div class="ad">Buy that</div>
    <p>The first paragraph is long enough to count as text.</p>
    <ul><li><a href=1>Source one</a></li><li><a href=2>Source two</a></li><li><a href=3>Source three</a></li></ul></article></body>"""
    want = ["A linked headline", "Brief.", "The first paragraph is long enough to count as text.", "Source one", "Source two", "Source three"]
    assert page_text.main_text(page).split("\n") == want


def test_captions_and_formulas_are_text():
    page = """<article><p>The energy of a body at rest is <math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow>
    <annotation encoding="application/x-tex">E=mc^2</annotation></semantics></math> in all units.</p>
    <figure><img src=x><figcaption>A body at rest.</figcaption></figure><p>Last.</p></article>"""
    assert page_text.main_text(page) == "The energy of a body at rest is E=mc2 in all units.\nA body at rest.\nLast."


def labelled(spark):
    draw = random.Random(6)
    rows, labels = [], []
    for i in range(900):
        lang = draw.choice(["xx", "yy"])
        letters = {"xx": "abcde", "yy": "vwxyz"}[lang]
        text = ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(draw.randint(5, 60))]
        toxic = int(draw.random() < 0.2)
        for _ in range(3 if toxic else 0):
            text.insert(draw.randrange(len(text)), "grobian" + draw.choice(letters))
        rows.append((i, " ".join(text), lang, "s", 0.5, "kept"))
        labels.append((i, toxic))
    rows += [(1000 + i, t, None, None, 0.5, "kept") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA).persist(), spark.createDataFrame(labels, "doc_id long, toxic int"), dict(labels)


def test_toxicity_and_language_on_held_out_rows(spark):
    docs, labels, truth = labelled(spark)
    got = by_id(toxicity.score_toxicity(docs, labels))
    held = [i for i in truth if got[i].held_out]
    assert 200 < len(held) < 400 and np.mean([got[i].predicted == truth[i] for i in held]) > 0.97
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got.values())
    left = toxicity.drop_toxic(docs, labels)
    assert left.columns == docs.columns and left.count() == sum(1 - r.predicted for r in got.values())
    assert not any(r.predicted for r in toxicity.score_toxicity(docs, labels.limit(0)).collect())

    lang = {r.doc_id: r.lang for r in docs.collect()}
    told = by_id(language.identify_language(docs))
    assert np.mean([told[i].lang_pred == lang[i] for i in held]) > 0.97
    assert [told[1000 + i].lang_pred == "und" for i in range(3)] == [True] * 3 and told[1003].lang_pred != "und"


def test_subwords_end_with_their_text():
    texts = ["ab", "", "c", "defgh", "ij", ""]
    block = next(blocks(pa.array(texts)))
    alone = [next(blocks(pa.array([text]))) for text in texts]
    together = zip(*(language.subword_buckets(b.data, b.starts) for b in alone))
    for got, want in zip(language.subword_buckets(block.data, block.starts), together, strict=True):
        assert got.tolist() == np.concatenate(want).tolist()


def test_rare_languages_are_learned(spark):
    docs, *_ = labelled(spark)
    draw = random.Random(8)
    rare = [(5000 + i, " ".join("".join(draw.choices("klmno", k=5)) for _ in range(30)), "zz") for i in range(9)]
    told = by_id(language.identify_language(docs.select("doc_id", "text", "lang").unionByName(spark.createDataFrame(rare, "doc_id long, text string, lang string")), 60))
    assert {told[i].lang_pred for i, *_ in rare} == {"zz"}
    assert {told[i].lang_pred for i in range(900)} == {"xx", "yy"}


def test_sparse_findings_in_long_texts_are_chance():
    # Two lexicons, their sum, the number of words, capitals and marks.
    seen = np.array([[2, 1, 3, 100, 0.1, 0], [2, 1, 3, 5000, 0.1, 0], [60, 0, 60, 3000, 0.1, 0]])
    assert toxicity.entry_density(seen, np.array([0, 0, 1])) == 0.02
    assert toxicity.beyond_chance(seen, 0.02).tolist() == [[2, 1, 3, 0.1, 0], [0, 0, 0, 0.1, 0], [48, 0, 48, 0.1, 0]]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_dedup.find_copies(none).count() == near_dedup.near_groups(none).count() == mixing.mix_sources(none).count() == 0
    assert phrase_dedup.find_repeats(none).count() == suffix_dedup.find_repeated_bytes(none).count() == 0
    assert secrets.summarise_secrets(none).count() == language.identify_language(none).count() == 0
    assert decontamination.find_benchmark_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
