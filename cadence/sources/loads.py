"""A saved copy of a table that grows by loads, each written once with a mark of its own.

A load is the UTC month in which the source's rows were fetched.  Each is one
ORC folder, complete when it has Spark's ``_SUCCESS`` marker.  A refresh asks the
source once, and only for rows outside the complete loads (the condition is pushed
to the scan), and writes the others in order.  A load that a stop cut off has no
marker, so the next refresh replaces it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.labels import month_label
from cadence.sources.snapshots import SNAPSHOT_FORMAT, fresh_folder, snapshot_complete, write_snapshot


def _start(load: str, months: int = 0) -> dt.datetime:
    """The first instant of the month ``months`` after a load such as ``2015-03``."""
    number = int(load[:4]) * 12 + int(load[5:]) - 1 + months
    return dt.datetime(number // 12, number % 12 + 1, 1, tzinfo=dt.timezone.utc)


def complete_loads(spark: SparkSession, copy: str) -> list[str]:
    """The loads whose write finished, ascending."""
    try:
        files = spark.read.text(f"{copy}/*").inputFiles()
    except AnalysisException:
        return []
    return sorted(load for load in {f.split("/")[-2] for f in files} if snapshot_complete(spark, f"{copy}/{load}"))


def _within(fetched: str, loads: list[str]) -> Column:
    """Whether the column ``fetched`` lies in one of ``loads``; months in a row are one range."""
    ranges: list[list[dt.datetime]] = []
    for load in loads:
        if ranges and ranges[-1][1] == _start(load):
            ranges[-1][1] = _start(load, 1)
        else:
            ranges.append([_start(load), _start(load, 1)])
    column = F.col(fetched)
    return reduce(Column.__or__, [(column >= F.lit(a)) & (column < F.lit(b)) for a, b in ranges], F.lit(False))


def refresh(source: DataFrame, copy: str, columns: list[Column], fetched: str = "fetched_at") -> DataFrame:
    """Add the loads of ``source`` that the copy lacks, and return the copy read back.

    It holds ``columns`` of every source row, repeats included, and ``load``
    (``yyyy-MM``).  Rows without a ``fetched`` time belong to no load.  A load counts
    as over once it is written, so refresh after the month's end, or leave the
    running month out of ``source``.  New rows pass through a folder under
    ``spark.checkpoint.dir``, which is emptied at the end; a stop leaves them there.
    """
    spark = source.sparkSession
    complete = complete_loads(spark, copy)
    load = month_label(fetched)
    waiting = source.where(~_within(fetched, complete)) if complete else source
    rows = waiting.select(*columns, load.alias("load")).where("load is not null")
    # One pass over the source sorts its rows into loads; each is then added to the copy from there.
    incoming = fresh_folder(spark, "incoming-loads")
    rows.write.partitionBy("load").format(SNAPSHOT_FORMAT).save(incoming)
    reader = spark.read.format(SNAPSHOT_FORMAT).schema(rows.drop("load").schema)
    new = {f.split("/")[-2].removeprefix("load=") for f in reader.load(incoming).inputFiles()}
    for name in sorted(new):
        write_snapshot(reader.load(f"{incoming}/load={name}").withColumn("load", F.lit(name)), f"{copy}/{name}")
    rows.limit(0).write.mode("overwrite").format(SNAPSHOT_FORMAT).save(incoming)  # the copy has them now
    paths = [f"{copy}/{load}" for load in complete_loads(spark, copy)]
    if not paths:
        return source.select(*columns, load.alias("load")).limit(0)
    return spark.read.format(SNAPSHOT_FORMAT).load(paths)
