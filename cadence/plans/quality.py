"""Data-quality checks on the raw commit extract and the language table.

The cadence depends on a handful of fields: the repository name (for the
language join), the committer's time and date, and a language row for the
repository.  These jobs find rows that break those expectations, name the
rule they break and split the extract into a clean and a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.names import canonical_names, trimmed_lower
from cadence.operators.joins import fan_out
from cadence.plans import inputs
from cadence.sources.snapshots import fresh_folder, read_snapshot, write_snapshot

_MICROS = 1_000_000
_LATE_SECONDS = 30 * 86_400


def _known_repos(languages: DataFrame) -> DataFrame:
    """One row per repository name of the language table, with whether any of its arrays has elements."""
    return languages.groupBy("repo_name").agg(
        F.max(F.coalesce(F.size("language"), F.lit(-1)) > 0).alias("__has_languages")
    )


def _date_mismatch() -> F.Column:
    # By whole seconds and the rest, as a time that is itself in microseconds would overflow when multiplied.
    micros = F.unix_micros(F.col("committer.date"))
    return (F.floor(micros / F.lit(_MICROS)) != F.col("committer.time_sec")) | (F.pmod(micros, F.lit(_MICROS)) != 0)


# Rule names and the conditions that break them, in reporting order.
def quality_rules() -> list[tuple[str, F.Column]]:
    committer = F.col("committer")
    t, d = F.col("committer.time_sec"), F.col("committer.date")
    return [
        ("null_repo", F.col("repo_name").isNull()),
        ("null_committer", committer.isNull()),
        ("null_time", committer.isNotNull() & t.isNull()),
        ("null_date", committer.isNotNull() & d.isNull()),
        ("epoch_time", t == F.lit(0)),
        ("date_mismatch", t.isNotNull() & d.isNotNull() & _date_mismatch()),
        ("unknown_repo", F.col("repo_name").isNotNull() & F.col("__has_languages").isNull()),
    ]


def check_commits(raw_commits: DataFrame, languages: DataFrame) -> DataFrame:
    """Each commit row with ``failed``, the array of rules it breaks (empty when clean)."""
    known = _known_repos(languages)
    rows = fan_out(raw_commits, known, "repo_name", how="left", split_by=["commit", "fetched_at"])
    rules = quality_rules()
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    return rows.withColumn("failed", failed).drop("__has_languages")


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """One row per (commit row, failed rule): ``commit, repo_name, rule``."""
    return checked.select("commit", "repo_name", F.explode("failed").alias("rule"))


def clean_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("failed") == 0).drop("failed")


def commit_quality_checks(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write ``quarantine`` and ``clean`` tables under ``out_dir``; return the quarantine table read back."""
    checked = check_commits(inputs.raw_commits(spark, folder), inputs.raw_languages(spark, folder))
    write_snapshot(quarantine_rows(checked), f"{out_dir}/quarantine", "parquet")
    write_snapshot(clean_rows(checked), f"{out_dir}/clean", "parquet")
    return read_snapshot(spark, f"{out_dir}/quarantine", "parquet")


def commit_quality_checks_query(spark: SparkSession, folder: str) -> DataFrame:
    """Commit rows with the rules they break; quarantine and clean tables go to a fresh folder."""
    return commit_quality_checks(spark, folder, fresh_folder(spark, "commit-quality"))


def unmatched_commits_query(spark: SparkSession, folder: str) -> DataFrame:
    """Commit rows the language join drops, with the reason."""
    raw = inputs.raw_commits(spark, folder).select("commit", "repo_name", "fetched_at")
    known = _known_repos(inputs.raw_languages(spark, folder))
    rows = fan_out(raw, known, "repo_name", how="left", split_by=["commit", "fetched_at"])
    reason = (
        F.when(F.col("repo_name").isNull(), F.lit("null_repo"))
        .when(F.col("__has_languages").isNull(), F.lit("no_language_row"))
        .when(~F.col("__has_languages"), F.lit("no_languages"))
    )
    return rows.select("commit", "repo_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def _collisions(names: DataFrame, canon: F.Column | str) -> DataFrame:
    canon_col = F.col(canon) if isinstance(canon, str) else canon
    grouped = names.groupBy(canon_col.alias("canon")).agg(F.array_sort(F.collect_set("name")).alias("variants"))
    return grouped.select("canon", "variants", F.size("variants").alias("n_variants")).where(F.col("n_variants") >= 2)


def repo_name_collisions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Repository names that differ only in case or surrounding white space, across both tables."""
    names = (
        inputs.raw_commits(spark, folder).select(F.col("repo_name").alias("name"))
        .unionByName(inputs.raw_languages(spark, folder).select(F.col("repo_name").alias("name")))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return _collisions(names, trimmed_lower("name"))


def language_name_collisions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Language spellings that coincide after NFC, trimming and lower-casing."""
    names = inputs.bridge(spark, folder).select(F.col("language").alias("name")).where(F.col("name").isNotNull())
    names = canonical_names(names.distinct(), "name", "canon")
    return _collisions(names, "canon")


def date_time_disagreements_query(spark: SparkSession, folder: str) -> DataFrame:
    """Commits whose stored date is not the instant of their epoch seconds, with the difference."""
    raw = inputs.raw_commits(spark, folder)
    t, d = F.col("committer.time_sec"), F.col("committer.date")
    return raw.where(t.isNotNull() & d.isNotNull() & _date_mismatch()).select(
        "commit",
        "repo_name",
        t.alias("time_sec"),
        d.alias("date"),
        (F.floor(F.unix_micros(d) / F.lit(_MICROS)) - t).cast("long").alias("diff_sec"),
    )


def late_arrivals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Commit rows fetched more than 30 days after their commit date."""
    raw = inputs.raw_commits(spark, folder)
    d = F.col("committer.date")
    lag_micros = F.unix_micros(F.col("fetched_at")) - F.unix_micros(d)
    return raw.where(d.isNotNull() & (lag_micros > F.lit(_LATE_SECONDS * _MICROS))).select(
        "commit",
        "repo_name",
        d.alias("date"),
        "fetched_at",
        F.floor(lag_micros / F.lit(86_400 * _MICROS)).cast("int").alias("days_late"),
    )


def duplicate_rows(rows: DataFrame, broadcast_rows: int = 2_000_000) -> DataFrame:
    """Groups of rows identical in every column (nested fields, array order and nulls included).

    Grouping by every column would shuffle whole rows, long messages included.
    Instead, phase one shuffles only a 96-bit hash of each row and its count;
    phase two runs the exact all-column grouping on the rows whose hash occurs
    more than once, so unequal rows that happen to share a hash stay apart.
    The candidate hashes are broadcast when there are at most
    ``broadcast_rows`` of them, otherwise joined by a shuffle on the hash.
    Returns the rows' columns plus ``copies``.
    """
    cols = [F.col(c) for c in rows.columns]
    hashed = rows.withColumn("__h1", F.xxhash64(*cols)).withColumn("__h2", F.hash(*cols))
    repeated = (
        hashed.groupBy("__h1", "__h2").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= 2).select("__h1", "__h2")
    )
    small = repeated.count() <= broadcast_rows
    candidates = hashed.join(F.broadcast(repeated) if small else repeated, ["__h1", "__h2"], "left_semi")
    exact = candidates.drop("__h1", "__h2")
    groups = exact.groupBy(*exact.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2)


def duplicate_commit_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of commit rows identical in every field: ``commit, repo_name, fetched_at, copies``."""
    return duplicate_rows(inputs.raw_commits(spark, folder)).select("commit", "repo_name", "fetched_at", "copies")


def shared_commit_repos_query(spark: SparkSession, folder: str) -> DataFrame:
    """Commit hashes carried by two or more repositories."""
    pairs = inputs.raw_commits(spark, folder).where(F.col("repo_name").isNotNull()).select("commit", "repo_name")
    per = pairs.distinct().groupBy("commit").agg(F.count(F.lit(1)).alias("repos"))
    return per.where(F.col("repos") >= 2)
