"""How far the cadence of a month moves after the month has ended, as late rows come in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.labels import DAY_SECONDS, month_number, month_number_label, utc_date
from cadence.plans import inputs
from cadence.sources.snapshots import fresh_folder

# The view that has every row; those of a month's end are named by its number.
_FINAL = 1 << 30


def _views(months: Column) -> Column:
    """The final view and those of ``months``, as far as they have rows of the column ``fetched``."""
    return F.filter(F.array_union(months, F.array(F.lit(_FINAL))), lambda view: view >= F.col("fetched"))


def monthly_cadence_revisions(commits: DataFrame, bridge: DataFrame, work_dir: str) -> DataFrame:
    """``language, month, first_avg, final_avg, first_rows, final_rows`` per language and month of commit dates.

    The first figures are the month's as they stood when it ended, from the rows
    fetched by then; gaps, too, are taken among those rows only.  ``commits``
    needs ``repo_name, time_sec, date, __day, fetched_at``.

    The commits are read once; what is left of them after combining equal times
    is written to ``work_dir``.  A range of one day is then looked at only as it
    stood at the ends of the months that its own rows belong to, and finally.
    The last time before a range, as it stood at a month's end, comes from a
    table of the ranges' last times by month fetched.  The calendar bounds its size.
    """
    spark = commits.sparkSession
    fetched = month_number(utc_date("fetched_at"))
    tagged = inputs.tag(commits.withColumn("fetched", fetched), bridge, columns=("time_sec", "__day", "fetched"))
    tagged.groupBy("language", "time_sec", "__day", "fetched").agg(F.sum("__w").alias("n")).write.parquet(work_dir)
    points = (
        spark.read.parquet(work_dir)
        .withColumn("month", month_number(F.date_from_unix_date("__day")))
        .withColumn("range", F.floor(F.col("time_sec") / F.lit(DAY_SECONDS)).cast("long"))
    )

    of_range = F.collect_set("month").over(Window.partitionBy("language", "range"))
    seen = points.withColumn("months", of_range).withColumn("view", F.explode(_views(F.col("months"))))
    order = Window.partitionBy("language", "range", "view").orderBy("time_sec", "__day")
    seen = seen.withColumn("prev", F.lag("time_sec").over(order)).where((F.col("view") == _FINAL) | (F.col("view") == F.col("month")))
    inside = seen.groupBy("language", "view", "range", "month").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.col("time_sec") - F.col("prev")), F.lit(0)).alias("gap_sum"),
        F.min(F.when(F.col("prev").isNull(), F.col("time_sec"))).alias("first_sec"),
    )

    asked = points.groupBy(F.col("language").alias("asking")).agg(F.collect_set("month").alias("months"))
    ends = points.groupBy("language", "range", "fetched").agg(F.max("time_sec").alias("last_sec")).where("last_sec is not null")
    ends = ends.join(asked, F.col("language").eqNullSafe(F.col("asking"))).select(
        "language", F.explode(_views(F.col("months"))).alias("view"), "range", "last_sec"
    )
    earlier = Window.partitionBy("language", "view").orderBy("range").rangeBetween(Window.unboundedPreceding, -1)
    entered = inside.unionByName(ends, allowMissingColumns=True).withColumn("before", F.max("last_sec").over(earlier))
    gaps = F.sum(F.col("gap_sum") + F.coalesce(F.col("first_sec") - F.col("before"), F.lit(0)))
    months = entered.where("rows is not null and month is not null").groupBy("language", "month", "view").agg(
        F.sum("rows").alias("rows"), gaps.alias("gap_sum")
    )
    final, mean = F.col("view") == _FINAL, F.col("gap_sum") / F.col("rows")
    return months.groupBy("language", "month").agg(
        F.max(F.when(~final, mean)).alias("first_avg"),
        F.max(F.when(final, mean)).alias("final_avg"),
        F.coalesce(F.max(F.when(~final, F.col("rows"))), F.lit(0)).alias("first_rows"),
        F.max(F.when(final, F.col("rows"))).alias("final_rows"),
    ).withColumn("month", month_number_label("month"))


def monthly_cadence_revisions_query(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's cadence, as it stood when the month ended, moves once late rows are in."""
    commits = inputs.commits(spark, folder, extra=("fetched_at",))
    return monthly_cadence_revisions(commits, inputs.bridge(spark, folder), fresh_folder(spark, "revisions"))
