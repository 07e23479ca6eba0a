"""Toxic passages inside clean texts, and pages whose names or link lists could mislead.

All texts and pages here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from cadence.llm import page_text, share_package, toxicity


@pytest.mark.parametrize(
    "page, want",
    [
        ('<article><p>{text}</p><h2 id="related-work">Related work</h2><p>More.</p></article>', "{text}\nRelated work\nMore."),
        ('<article><p>{text}</p><h2 id="comments">Comments</h2><section id="social-history"><p>More.</p></section></article>', "{text}\nComments\nMore."),
        ('<article class="post sidebar-right"><p>{text}</p></article><article class="comment"><p>{text} Me too!</p></article>', "{text}"),
        ('<article><p>{text}</p><article class="comment odd"><p>I agree.</p></article></article>', "{text}"),
        ('<article><p>{text}</p><div class="related-posts box">Read on</div><div id="cookie_banner">Cookies</div></article>', "{text}"),
        ('<main><ul><li><a href=a>Home</a><li><a href=b>News</a><li><a href=c>About us</a></ul><p>{text}</p></main>', "{text}"),
        ('<main><p>{text}</p><ul><li><a href=a>Smith</a><li><a href=b>Jones</a><li><a href=c>Brown</a></ul></main>', "{text}\nSmith\nJones\nBrown"),
        ('<article><p><svg class="icon"/>{text}</p><svg><text>no</text></svg></article>', "{text}"),
        ('<div><a href=a>Home</a></div><div><a href=b>News</a></div><div><a href=c>Us</a></div><div><p>{text}</p><p>More.</p></div>', "{text}\nMore."),
    ],
)
def test_main_text(page, want):
    text = "The harbour was rebuilt after the flood, and trade came back within a few years."
    assert page_text.main_text(page.replace("{text}", text)) == want.replace("{text}", text)


def test_densest_window_equals_brute_force():
    draw = np.random.default_rng(0)
    for _ in range(200):
        first = np.concatenate([[0], np.cumsum(draw.integers(0, 40, 6))])
        hits = np.flatnonzero(draw.random(first[-1]) < 0.2)
        begin, end = toxicity.densest_windows(hits, first, 10)
        for a, b, low, high in zip(first, first[1:], begin, end):
            assert a <= low <= high <= b and high - low == min(10, b - a)
            most = max((((hits >= i) & (hits < min(i + 10, b))).sum() for i in range(a, b)), default=0)
            assert ((hits >= low) & (hits < high)).sum() == most


def test_toxic_passages_are_found_in_clean_texts_of_any_length(spark):
    share_package(spark)
    draw = random.Random(4)
    clean = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(800)]
    insults = ["".join(draw.choices("uvwxyz", k=6)) for _ in range(12)]
    plain = lambda n: draw.choices(clean, k=n)
    passage = lambda: " ".join(draw.choice(insults) if draw.random() < 0.25 else w for w in plain(60))
    texts = [(i, passage() if i % 4 == 0 else " ".join(plain(draw.randint(5, 400))), int(i % 4 == 0)) for i in range(1200)]
    inside = []
    for n in (0, 1000, 20_000):
        for _ in range(10):
            around = plain(n)
            at = draw.randint(0, n)
            inside.append((10_000 + len(inside), " ".join([*around[:at], passage(), *around[at:]]), None))
    long_clean = [(20_000 + i, " ".join(plain(20_000)), None) for i in range(5)]
    rows = texts + inside + long_clean + [(30_000, None, 0), (30_001, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(table, table.select("doc_id", "toxic")).collect()}
    assert len(got) == len(rows)
    assert sum(got[i] for i, *_ in inside) >= 29 and not any(got[i] for i, *_ in long_clean) and not got[30_000] and not got[30_001]
    assert toxicity.score_toxicity(table.limit(0), table.select("doc_id", "toxic")).count() == 0
