"""Spelling variants of words, found with a dictionary of trie-node pairs.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  All words are read into two tries, one forwards and one backwards,
whose nodes are numbered.  A word with a letter skipped is then a pair of
integers: the node before the letter and the (backward) node after it.  Words
that agree on such a pair differ in the skipped letter alone; a word that has
the same two nodes with nothing between them lacks it.  So one grouping by
pairs finds all near words and no others, without comparing any texts.

A pair has at most as many words as the alphabet has letters, and one more.
Nodes near the root, which most words pass, are spread over parts when words
are joined with their nodes.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.snapshots import fresh_folder

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Parts over which words are dealt at the nodes of the first letters.
PARTS = 64
_SHALLOW = 3
_LONG = 64


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of Latin letters in the texts, A-Z in lower case; a null text has none."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))
    return docs.select("doc_id", runs.alias("word")).withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def _node_name(text: F.Column) -> F.Column:
    """What a trie node is told by: its text, or a digest if that is long, so that a word of any length has small rows."""
    return F.when(F.length(text) > _LONG, F.concat(F.lit("#"), F.sha2(text, 256))).otherwise(text)


def _numbered(names: DataFrame, name: str, folder: str) -> DataFrame:
    """The distinct node names with a number each; written, so that the numbers stay."""
    names.distinct().withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{folder}/{name}")
    nodes = names.sparkSession.read.parquet(f"{folder}/{name}")
    last = F.when(F.length(name) < _SHALLOW, F.lit(PARTS - 1)).otherwise(F.lit(0))
    return nodes.select(name, F.explode(F.sequence(F.lit(0), last)).alias("part"), F.col("node").alias(f"{name}_node"))


def _part(name: str) -> F.Column:
    return F.when(F.length(name) < _SHALLOW, F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")).otherwise(F.lit(0))


def near_words(vocabulary: DataFrame, folder: str) -> DataFrame:
    """For the words of ``vocabulary`` (``id``, ``word``, ``n``) that have near words: ``id, n_near, best``.

    ``best`` is the near word of largest ``n``, of equals the one of smallest
    ``id``, as a struct of ``rank`` (minus its ``n``) and ``id``.  The numbered
    nodes are written to ``folder``.
    """
    i, skips = F.col("i"), F.col("skips")
    places = vocabulary.where(F.length("word") > 0).select(
        "id", "word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("i")
    ).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("skips")).where(~skips | (i < F.length("word")))
    # Skipping any letter of "ss" leaves the same word: only the first one counts.
    differs = (i == 0) | (F.substr("word", i, F.lit(1)) != F.substr("word", i + 1, F.lit(1)))
    cuts = places.select(
        "id", "n", "skips", (skips & differs).alias("counts"),
        _node_name(F.substr("word", F.lit(1), i)).alias("head"),
        _node_name(F.substr("word", i + 1 + skips.cast("int"))).alias("tail"),
    )
    heads, tails = _numbered(cuts.select("head"), "head", folder), _numbered(cuts.select("tail"), "tail", folder)
    pairs = (
        cuts.withColumn("part", _part("head")).join(heads, ["head", "part"])
        .withColumn("part", _part("tail")).join(tails, ["tail", "part"])
        .select("head_node", "tail_node", "skips", "counts", F.struct((-F.col("n")).alias("rank"), "id").alias("entry"))
    )
    groups = pairs.groupBy("head_node", "tail_node").agg(
        F.array_sort(F.collect_list(F.struct("entry", "skips", "counts"))).alias("members"),
        F.count_if("skips").alias("skipping"),
        F.count_if("counts").alias("longer"),
    ).where(F.size("members") > 1)
    found = groups.select(
        "skipping", "longer", (F.size("members") > F.col("skipping")).alias("shorter"),
        F.col("members")[0]["entry"].alias("first"), F.col("members")[1]["entry"].alias("second"), F.inline("members"),
    )
    near = F.when(skips, F.col("skipping") - 1 + (F.col("shorter") & F.col("counts")).cast("long")).otherwise(F.col("longer"))
    return found.groupBy(F.col("entry.id").alias("id")).agg(
        F.sum(near).alias("n_near"),
        F.min(F.when(F.col("first") == F.col("entry"), F.col("second")).otherwise(F.col("first"))).alias("best"),
    )


def last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """``id, root``: where following ``forms`` (``id``, ``form``, without cycles) from each word ends.

    Each round doubles the steps taken, and is written to ``folder``.
    """
    spark, k = forms.sparkSession, 0
    forms.select("id", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{folder}/round=0")
    steps = spark.read.parquet(f"{folder}/round=0")
    while not steps.where("moved").isEmpty():
        further = steps.select(F.col("id").alias("root"), F.col("root").alias("further"))
        k += 1
        steps.join(further, "root", "left").select(
            "id", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
        ).write.parquet(f"{folder}/round={k}")
        steps = spark.read.parquet(f"{folder}/round={k}")
    return steps.select("id", "root")


def spelling_variants(words: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Each distinct word of ``words`` (``word``, a row per occurrence) with the form that it is a variant of.

    Returns ``word, form, root, n, n_near, form_n`` for words of at least
    ``min_letters`` letters that occur at least ``min_count`` times.  ``n``
    counts the occurrences and ``n_near`` the near words.  ``form`` is the near
    word that occurs most often (of equals, the first in code-point order) if
    it occurs ``ratio`` times as often as the word or more, else null, and
    ``form_n`` its count.  ``root`` is where following forms ends: the word
    itself if it has none.  Null words are left out; an empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("a ratio below 2 lets forms lead in circles")
    spark, folder = words.sparkSession, fresh_folder(words.sparkSession, "spelling")
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Numbered in code-point order, so that numbers can stand for words in ties too.
    counted.where(F.col("n") >= min_count).orderBy("word").withColumn("id", F.monotonically_increasing_id()).write.parquet(
        f"{folder}/vocabulary"
    )
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    leads = -F.col("best.rank") >= F.lit(ratio) * F.col("n")
    vocabulary.join(near_words(vocabulary, f"{folder}/nodes"), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("best.id")).alias("form"), F.when(leads, -F.col("best.rank")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = last_forms(forms.where("form is not null").select("id", "form"), f"{folder}/roots")
    named = lambda column: vocabulary.select(F.col("id").alias(column), F.col("word").alias(f"{column}_word"))
    return forms.join(roots, "id", "left").join(named("form"), "form", "left").join(named("root"), "root", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"
    )
