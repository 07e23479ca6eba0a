"""Ordered scans per key that never put a whole key into one task.

``Window.partitionBy(key)`` sends every row of a key to one task.  The
category keys of this domain (languages, committers) are few and skewed, so
that plan does not survive growth.  The operators here give the same exact
answers with two levels:

* rows are cut into ranges of the ordering column (``width`` wide) and the
  window runs per ``(key, range)``; on distinct ordering values a range holds
  at most ``width`` rows whatever the key's size;
* one small row per non-empty ``(key, range)`` carries what earlier ranges
  contribute (last value, running total, running maximum).  That table has at
  most ``span / width`` rows per key and is the only per-key window.

The carry is unioned into the next range as a sentinel row sorted first, so
no join is needed and the big side is shuffled once.  Null keys form their
own group, as in ``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__range"
_REAL = "__real"


def _bucket(order: str, width: int) -> Column:
    return F.floor(F.col(order) / F.lit(width)).cast("long")


def _per_range(base: DataFrame, keys: list[str], order: str, aggs: list[Column]) -> DataFrame:
    """Aggregate ``base`` per (keys, range) while reading every one of its columns.

    The per-range branch needs only a column or two.  Left alone, Catalyst
    would prune the rest and, above aggregations, even drop whole upstream
    steps from this branch -- which would then be planned, and run, a second
    time from the inputs.  Folding every column into a hash that a filter
    keeps (any int hash is >= -2^31) makes the branch read exactly what the
    main branch reads, so both share one shuffle (``ReusedExchange``).
    """
    others = [c for c in base.columns if c not in keys and c not in (order, _BUCKET)]
    if not others:
        return base.groupBy(*keys, _BUCKET).agg(*aggs)
    seen = F.max(F.hash(*[F.col(c) for c in others])).alias("__seen")
    out = base.groupBy(*keys, _BUCKET).agg(*aggs, seen)
    return out.where(F.coalesce(F.col("__seen"), F.lit(0)) >= F.lit(-(2**31))).drop("__seen")


def with_previous(df: DataFrame, keys: Sequence[str], order: str, width: int, prev: str = "prev") -> DataFrame:
    """Add ``prev``: the ``order`` value of the preceding row within ``keys``.

    Equivalent to ``lag(order) over (partition by keys order by order)``.
    ``order`` must be integral and non-null; with distinct ``(keys, order)``
    rows every window partition holds at most ``width`` rows.
    """
    keys = list(keys)
    base = df.withColumn(_BUCKET, _bucket(order, width))
    ends = _per_range(base, keys, order, [F.max(order).alias(order)])
    carry = (
        ends.withColumn(_BUCKET, F.lead(_BUCKET).over(Window.partitionBy(*keys).orderBy(_BUCKET)))
        .where(F.col(_BUCKET).isNotNull())
        .withColumn(_REAL, F.lit(False))
    )
    rows = base.withColumn(_REAL, F.lit(True)).unionByName(carry, allowMissingColumns=True)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(F.col(_REAL).asc(), F.col(order).asc())
    return rows.withColumn(prev, F.lag(order).over(w)).where(F.col(_REAL)).drop(_BUCKET, _REAL)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    width: int,
    out: str = "running",
    total: str | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the key with ``order`` <= this row's.

    ``(keys, order)`` must be distinct.  When ``total`` is given, also add the
    key's grand total (computed on the small per-range table, not by a window
    over the key).
    """
    keys = list(keys)
    base = df.withColumn(_BUCKET, _bucket(order, width))
    per_range = _per_range(base, keys, order, [F.sum(value).alias("__range_sum")])
    by_key = Window.partitionBy(*keys).orderBy(_BUCKET)
    carry = per_range.select(
        *keys,
        _BUCKET,
        F.coalesce(
            F.sum("__range_sum").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias(value),
        *(
            [F.sum("__range_sum").over(Window.partitionBy(*keys)).alias(total)]
            if total
            else []
        ),
        F.lit(False).alias(_REAL),
    )
    rows = base.withColumn(_REAL, F.lit(True)).unionByName(carry, allowMissingColumns=True)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(F.col(_REAL).asc(), F.col(order).asc())
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn(out, F.sum(value).over(frame))
    if total:
        rows = rows.withColumn(total, F.max(total).over(Window.partitionBy(*keys, _BUCKET)))
    return rows.where(F.col(_REAL)).drop(_BUCKET, _REAL)


def running_max(df: DataFrame, keys: Sequence[str], order: str, value: str, width: int, out: str) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the key with ``order`` <= this row's."""
    keys = list(keys)
    base = df.withColumn(_BUCKET, _bucket(order, width))
    per_range = _per_range(base, keys, order, [F.max(value).alias("__range_max")])
    by_key = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(
        *keys, _BUCKET, F.max("__range_max").over(by_key).alias(value), F.lit(False).alias(_REAL)
    )
    rows = base.withColumn(_REAL, F.lit(True)).unionByName(carry, allowMissingColumns=True)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(F.col(_REAL).asc(), F.col(order).asc())
    rows = rows.withColumn(out, F.max(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return rows.where(F.col(_REAL)).drop(_BUCKET, _REAL)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread_by: Sequence[str],
    rank: str = "rank",
    spread: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under a total ``order``, numbered 1..k.

    First each group is cut into ``spread`` slices by a hash of ``spread_by``
    and only the top ``k`` of each slice survive; the final ranking then sees
    at most ``k * spread`` rows per group.  ``order`` must be total (include a
    tie-breaker) so that ranks are repeatable.
    """
    group = list(group)
    slice_col = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(spread))
    first = Window.partitionBy(*group, slice_col).orderBy(*order)
    candidates = df.withColumn("__slice_rank", F.row_number().over(first)).where(F.col("__slice_rank") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        candidates.drop("__slice_rank")
        .withColumn(rank, F.row_number().over(final))
        .where(F.col(rank) <= k)
    )


def repeat_rows(df: DataFrame, times: str, chunk: int = 4096) -> DataFrame:
    """Emit each row ``times`` times (rows with ``times`` <= 0 vanish).

    Two nested explodes keep every generated array at most
    ``max(chunk, times / chunk)`` long, so a large count never builds one huge
    array in a task.  Between the two, the chunks are dealt over all tasks, so
    that no task writes out a large count alone.
    """
    positive = df.where(F.col(times) > 0)
    chunks = positive.withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), (F.ceil(F.col(times) / F.lit(chunk)) - F.lit(1)).cast("long")))
    )
    chunks = chunks.repartition(*chunks.columns)
    size = F.least(F.lit(chunk).cast("long"), F.col(times) - F.col("__chunk") * F.lit(chunk))
    return chunks.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), size.cast("long")))).drop(
        "__chunk", "__copy"
    )
