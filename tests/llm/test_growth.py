"""Inputs that would take steps in proportion to their square, or more memory than the driver has."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from cadence.llm import language, mixing, near_dedup, phrase_dedup, share_package


@pytest.fixture(scope="module", autouse=True)
def workers_find_the_library(spark):
    share_package(spark)


def test_texts_of_one_template_meet_their_copies_only():
    draw = random.Random(3)
    texts = [f"the price of item {draw.random()} in the city of {draw.random()} is {draw.random()} for all members" for _ in range(5000)]
    texts.append(texts[17] + " now")
    found = near_dedup._search(2, 80)(pa.table({"doc_id": range(len(texts)), "text": texts}))
    assert found.to_pylist() == [{"a": 5000, "b": 17}]


def test_long_texts_of_few_words():
    for words in (["same"] * 100_000, ["one", "two", "three"] * 30_000):
        phrases = phrase_dedup.Phrases([(5, " ".join(words))])
        assert phrases.covered(6, words).all() and not phrases.covered(5, words).any()
        mixed = ["start", *words[:12], "gap", *words[:13], "end"]
        assert phrases.covered(6, mixed).tolist() == [False] * 14 + [True] * 13 + [False]


def test_many_languages_share_the_training_sample(spark):
    docs = spark.range(8000).selectExpr("id AS doc_id", "'some text' AS text", "concat('l', id % 40) AS lang")
    sizes = {r["lang"]: r["count"] for r in language.training_sample(docs, rows=100, total=800).groupBy("lang").count().collect()}
    assert len(sizes) == 40 and 500 < sum(sizes.values()) < 1100
    few = language.training_sample(docs.where("doc_id % 40 < 4"), rows=50, total=800).count()
    assert 130 < few < 280


def test_more_sources_than_are_copied_to_executors(spark, monkeypatch):
    docs = spark.range(600).selectExpr("id AS doc_id", "repeat('word ', 40) AS text", "IF(id % 3 = 0, NULL, concat('s', id % 50)) AS source")
    want = sorted(map(tuple, mixing.mix_sources(docs).collect()))
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 10)
    assert sorted(map(tuple, mixing.mix_sources(docs).collect())) == want and len(want) == 600
