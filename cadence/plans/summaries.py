"""Gap percentiles of any range of days from small stored summaries, one per language and day.

A summary holds a KLL sketch of the day's gaps above zero, their number and
that of the zero gaps, which repeated commits make as many as they like.
Sketches of days merge to those of months or years within the same error of
rank, so that no question needs the commits again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.labels import day_number_label
from cadence.operators.gaps import instants, linked_points
from cadence.plans import inputs
from cadence.plans.daily import CADENCE
from cadence.sources.snapshots import fresh_folder, read_snapshot, write_snapshot

#: Size of the sketches: ranks are off by about a third of a percent.
SKETCH_SIZE = 1000
_STEPS = 1000


def daily_gap_summaries(commits: DataFrame, bridge: DataFrame) -> DataFrame:
    """``language, day, zeros, above, sketch`` over the gaps between rows that have a time; ``day`` is a day number."""
    tagged = inputs.tag(commits.where("time_sec is not null"), bridge)
    counts, points = instants(tagged, CADENCE)
    gap = F.col("time_sec") - F.col("prev")
    # The first row of each instant has the gap into it, all others a gap of zero.
    first = linked_points(points, CADENCE).select("language", "__day", F.lit(-1).cast("long").alias("zeros"), gap.alias("gap"))
    rest = counts.select("language", "__day", F.col("n").alias("zeros"), F.lit(None).cast("long").alias("gap"))
    return first.unionByName(rest).groupBy("language", F.col("__day").alias("day")).agg(
        F.sum("zeros").alias("zeros"), F.count("gap").alias("above"), F.kll_sketch_agg_bigint("gap", SKETCH_SIZE).alias("sketch")
    )


def gap_percentiles_of(summaries: DataFrame, period: Column, quantiles: dict[str, float]) -> DataFrame:
    """``language, period, <name>..., n``: approximate percentiles of the gaps of each period from summaries alone."""
    merged = summaries.groupBy("language", period.alias("period")).agg(
        F.sum("zeros").alias("zeros"), F.sum("above").alias("above"), F.kll_merge_agg_bigint("sketch").alias("sketch")
    )
    merged = merged.withColumn("n", F.col("zeros") + F.col("above")).where("n > 0")

    def value(q: float) -> Column:
        rank = F.ceil(F.lit(q) * F.col("n")) - F.col("zeros")
        # The middle between two ranks, so that rounding to a step doesn't reach the next value of a small period.
        step = F.round(F.lit(_STEPS) * (rank - F.lit(0.5)) / F.col("above")).cast("int")
        return F.when(rank <= 0, F.lit(0).cast("long")).otherwise(F.get("values", step))

    # A sketch answers for constant shares only, so it is asked for all steps, of which each quantile takes one.
    steps = F.array(*[F.lit(i / _STEPS) for i in range(_STEPS + 1)])
    merged = merged.withColumn("values", F.when(F.col("above") > 0, F.kll_sketch_get_quantile_bigint("sketch", steps)))
    return merged.select("language", "period", *[value(q).alias(name) for name, q in quantiles.items()], "n")


def gap_percentile_periods_query(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate gap percentiles per language for every month, quarter and year, from stored daily summaries."""
    stored = fresh_folder(spark, "gap-summaries")
    write_snapshot(daily_gap_summaries(inputs.commits(spark, folder), inputs.bridge(spark, folder)), stored, "parquet")
    label = day_number_label("day")
    year = F.substring(label, 1, 4)
    quarter = F.concat(year, F.lit("-Q"), F.ceil(F.substring(label, 6, 2).cast("int") / 3).cast("string"))
    periods = F.explode(F.array(F.substring(label, 1, 7), quarter, year))
    days = read_snapshot(spark, stored, "parquet").where("day is not null").withColumn("period", periods)
    return gap_percentiles_of(days, F.col("period"), {"p50": 0.5, "p90": 0.9})
