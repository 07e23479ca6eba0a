"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames, and a thin
query of ``(spark, folder)`` that applies it to the tables in ``folder``:

* ``decontamination``  -- documents that contain items of a benchmark.
* ``page_text``        -- the main text of web pages.
* ``language``         -- the language of each text.
* ``secrets``          -- credentials in texts, with how widely each is copied.
* ``mixing``           -- how many words to take from each source.
* ``phrase_dedup``     -- passages of words repeated across documents.
* ``toxicity``         -- a toxicity score for each text.
* ``suffix_dedup``     -- byte strings repeated anywhere in the corpus.
* ``exact_dedup``      -- documents with equal texts.
* ``near_dedup``       -- groups of documents with nearly equal texts.
* ``set_join``         -- all pairs of documents with similar sets of words, as groups.
* ``whitening``        -- the leading whitened components of embeddings.
* ``spelling``         -- spelling variants of words and the form they belong to.

``textscan`` holds what they share: scans of UTF-8 text in Arrow batches.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this library from where the program found it, whatever their working directory."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, known]))
