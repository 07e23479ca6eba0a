"""The gap metric: time between consecutive events of a key, summarised per label.

Definition (per key, e.g. a language): order the key's rows by time ascending
with nulls first, then by label (the day) with nulls first.  A row's gap is its
time minus the previous row's time; it is 0 on the key's first row and when
either time is null.  The daily cadence is the mean gap per (key, label).

Plan.  A window over each key would be exact but puts a key's whole history
into one task.  Instead we use what the definition implies:

* rows with a null time, and every row but the first at a given instant, have
  gap 0;
* at each distinct instant ``t`` of a key, the first row in order (the one with
  the smallest label, nulls first) has gap ``t - previous instant``;
* so one aggregation by ``(key, t, label)`` -- partial on the map side, so
  repeated rows and hot keys are combined before any shuffle -- gives both the
  row counts per ``(key, label)`` and the first label per ``(key, t)``; the
  previous instant comes from :func:`cadence.operators.ordered.with_previous`,
  whose windows hold at most one day of distinct seconds.

Every branch reads that one aggregation, so the inputs are scanned and joined
once.  Gap sums are exact 64-bit integers; the mean is their quotient.  The
SQL form of the daily cadence states the plan of :func:`gap_totals`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.labels import DAY_SECONDS
from cadence.operators.ordered import repeat_rows, running_sum, with_previous


@dataclass(frozen=True)
class GapInput:
    """Column names of a row set the gap metric runs on.

    ``label`` must be integral (a day number, for instance): the first label
    at an instant is a ``min`` that hash aggregation can keep in a fixed-width
    buffer.
    """

    key: str = "language"
    time: str = "time_sec"
    label: str = "date_commit"
    weight: str | None = None


# Stands for a null label: it sorts before every real day number, as nulls do.
_NO_LABEL = -(2**62)


def instants(rows: DataFrame, spec: GapInput = GapInput()) -> tuple[DataFrame, DataFrame]:
    """Aggregate rows into label counts and distinct instants.

    Returns ``(counts, points)``:

    * ``counts``: ``key, label, n`` -- rows per (key, label), null groups kept;
    * ``points``: ``key, time, label, n`` -- per distinct instant of a key
      (null time included), the label of its first row in order and its
      number of rows.

    Both come from one aggregation by ``(key, time, label)``.  Neither result
    filters or prunes that aggregation, so its shuffle is identical in every
    branch that uses it and Spark runs it -- and the scan and join below it --
    once (``ReusedExchange`` in the plan).
    """
    k, t, lab = spec.key, spec.time, spec.label
    weight = F.col(spec.weight) if spec.weight else F.lit(1)
    base = rows.groupBy(k, t, F.col(lab).cast("long").alias(lab)).agg(F.sum(weight).cast("long").alias("n"))
    counts = base.groupBy(k, lab).agg(F.sum("n").alias("n"))
    # Both branches read `n`; were it unused, Catalyst would prune it and drop
    # the shared aggregation from this branch, which would then rejoin the inputs.
    first = F.min(F.when(F.col("n") > 0, F.coalesce(F.col(lab), F.lit(_NO_LABEL))))
    points = base.groupBy(k, t).agg(first.alias("__first"), F.sum("n").alias("n")).select(
        k, t, F.when(F.col("__first") != F.lit(_NO_LABEL), F.col("__first")).alias(lab), "n"
    )
    return counts, points


def linked_points(points: DataFrame, spec: GapInput = GapInput(), width: int = DAY_SECONDS) -> DataFrame:
    """Add ``prev``, the previous distinct instant of the same key (null for the first)."""
    return with_previous(points, [spec.key], spec.time, width, "prev")


def gap_totals(
    rows: DataFrame, spec: GapInput = GapInput(), width: int = DAY_SECONDS, size: str | None = None, tie: str | None = None
) -> DataFrame:
    """Per ``(key, label)``: ``rows`` (joined rows) and ``gap_sum`` (sum of gaps, seconds).

    With ``size``, a column of non-negative numbers, also ``size_sum`` and
    ``sized_gap_sum``, the sum of each row's gap times its size.  Rows of equal
    time and label are then ordered by the column ``tie``, as the first of them has
    the gap.

    The rows are combined to distinct (time, label) pairs, and a window over each
    range of ``width`` finds the gaps inside it.  What enters a range from before
    is added on its summary, of which a key has as many as the calendar has ranges.
    """
    k, t, lab = spec.key, F.col(spec.time), spec.label
    weight = F.col(spec.weight) if spec.weight else F.lit(1)
    sized = [F.sum(F.col(size) * weight).alias("size_sum"), F.min_by(size, tie).alias("__size")] if size else []
    points = rows.groupBy(k, spec.time, F.col(lab).cast("long").alias(lab)).agg(F.sum(weight).cast("long").alias("rows"), *sized)

    within = Window.partitionBy(k, "__range").orderBy(spec.time, lab)
    linked = points.withColumn("__range", F.floor(t / F.lit(width)).cast("long")).withColumn("__prev", F.lag(spec.time).over(within))
    gap, enters = t - F.col("__prev"), F.col("__prev").isNull()
    sums = [F.sum("rows").alias("rows"), F.sum(gap).alias("gap_sum"), F.min(F.when(enters, t)).alias("__first"), F.max(t).alias("__last")]
    if size:
        sums += [
            F.sum("size_sum").alias("size_sum"),
            F.sum(gap.cast("double") * F.col("__size")).alias("sized_gap_sum"),
            F.max(F.when(enters, F.col("__size"))).alias("__size"),
        ]
    ranges = linked.groupBy(k, "__range", lab).agg(*sums)

    earlier = Window.partitionBy(k).orderBy("__range").rangeBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("__enter", F.coalesce(F.col("__first") - F.max("__last").over(earlier), F.lit(0)))
    totals = [F.sum("rows").alias("rows"), F.sum(F.coalesce("gap_sum", F.lit(0)) + F.col("__enter")).cast("long").alias("gap_sum")]
    if size:
        entering = F.coalesce(F.col("__enter").cast("double") * F.col("__size"), F.lit(0.0))
        totals += [F.sum("size_sum").alias("size_sum"), F.sum(F.coalesce("sized_gap_sum", F.lit(0.0)) + entering).alias("sized_gap_sum")]
    return ranges.groupBy(k, lab).agg(*totals)


def gap_rows(rows: DataFrame, spec: GapInput = GapInput(), width: int = DAY_SECONDS) -> DataFrame:
    """One row per input row: ``key, time, prev, gap`` (gap null when either time is null).

    Which of several rows at the same instant gets the non-zero gap is not
    observable here: the first gets ``t - previous instant``, the others 0.
    """
    _, points = instants(rows, spec)
    k, t = spec.key, spec.time
    linked = linked_points(points, spec, width)
    # Null times are one point too: all their rows get a null previous time.
    first = F.struct(F.col("prev"), F.lit(1).cast("long").alias("__rows"))
    ties = F.struct(F.col(t).alias("prev"), (F.col("n") - F.lit(1)).alias("__rows"))
    out = repeat_rows(linked.select(k, t, F.inline(F.array(first, ties))), "__rows").select(k, t, "prev")
    return out.withColumn("gap", F.col(t) - F.col("prev"))


def gap_histogram(rows: DataFrame, spec: GapInput = GapInput(), width: int = DAY_SECONDS) -> DataFrame:
    """Per key, the multiset of gaps between non-null consecutive times: ``key, gap, count``.

    Ties contribute zero gaps; a key's first non-null row contributes none.
    """
    _, points = instants(rows, spec)
    k, t = spec.key, spec.time
    linked = linked_points(points, spec, width)
    # The gap into the instant, and a zero gap for each further row at it.
    into = F.struct((F.col(t) - F.col("prev")).alias("gap"), F.lit(1).cast("long").alias("count"))
    ties = F.struct(F.lit(0).cast("long").alias("gap"), (F.col("n") - F.lit(1)).alias("count"))
    entries = linked.where(F.col(t).isNotNull()).select(k, F.inline(F.array(into, ties)))
    return entries.where(F.col("gap").isNotNull() & (F.col("count") > 0)).groupBy(k, "gap").agg(F.sum("count").alias("count"))


def nearest_rank_percentiles(
    hist: DataFrame, key: str, value: str, count: str, quantiles: dict[str, float], width: int = 4096
) -> DataFrame:
    """Nearest-rank percentiles from a weighted histogram, per key.

    For quantile q over n values the result is the smallest value v with at
    least ``ceil(q * n)`` values <= v.  The cumulative counts come from
    :func:`running_sum`, so no key is gathered into one task.  Returns
    ``key, <name>..., n``.
    """
    cum = running_sum(hist, [key], value, count, width, out="__cum", total="__n")
    aggs = [
        F.min(F.when(F.col("__cum") >= F.ceil(F.lit(q) * F.col("__n")), F.col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    return cum.groupBy(key).agg(*aggs, F.max("__n").alias("n"))
