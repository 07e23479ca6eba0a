"""ORC snapshots of costly extracts, written once and reused.

A snapshot is complete when Spark's job commit has written the ``_SUCCESS``
marker into its folder.  A folder without it (a stop mid-write) is rebuilt;
a complete one is read back without touching the source again.  Results are
always read back from the snapshot, so a first run and a rerun return the
same rows.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_FORMAT = "orc"


def snapshot_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a snapshot whose write finished."""
    try:
        spark.read.format("text").load(f"{path.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def write_snapshot(df: DataFrame, path: str, format: str = SNAPSHOT_FORMAT) -> None:
    """Write ``df`` to ``path``, replacing what is there (unpartitioned)."""
    df.write.mode("overwrite").format(format).save(path)


def read_snapshot(spark: SparkSession, path: str, format: str = SNAPSHOT_FORMAT) -> DataFrame:
    """Read a snapshot back with the schema stored in its files."""
    return spark.read.format(format).load(path)


def materialize_once(
    spark: SparkSession, path: str, build: Callable[[], DataFrame], format: str = SNAPSHOT_FORMAT
) -> DataFrame:
    """Return the snapshot at ``path``, building it with ``build()`` only if it is missing or incomplete."""
    if not snapshot_complete(spark, path):
        write_snapshot(build(), path, format)
    return read_snapshot(spark, path, format)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables (snapshots, iteration states,
    streaming checkpoints) put them under it, so that they survive the loss of
    an executor and are visible to every node.  On a cluster the setting is
    required.  A ``local[...]`` session runs on one machine only; without the
    setting it gets a scratch folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder and spark.conf.get("spark.master", "").startswith("local["):
        folder = tempfile.mkdtemp(prefix="cadence-")
        spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every node of the cluster can reach")
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name under :func:`shared_folder`."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_end_with_their_query(spark: SparkSession) -> Iterator[None]:
    """Inside this block, Spark deletes the shuffle files of each query once the query has ended.

    Otherwise they stay until the driver collects its garbage, so a job of many
    steps would hold the files of all of them.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def version_folder(spark: SparkSession, prefix: str, *sources: str) -> str:
    """A folder name under :func:`shared_folder` that stays the same while the files of ``sources`` do.

    It depends on the files' paths, sizes and modification times, so that a
    changed source gets a new snapshot.  Only the file listing is read.
    """
    files = spark.read.format("binaryFile").load(list(sources)).select("path", "length", "modificationTime")
    seen = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("mark")).first()
    return f"{shared_folder(spark)}/{prefix}-{seen['n']}-{(seen['mark'] or 0) & (2**64 - 1):016x}"
