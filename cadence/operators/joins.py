"""The fan-out join of events to categories, safe against hot keys.

Commits join the repository-to-language bridge on ``repo_name``.  One
repository may hold a large share of all commits; a plain shuffle join sends
all of them to one task.  :func:`fan_out` splits such hot keys:

1. Count rows per key on the event side (a partial aggregation, so the hot
   key is pre-aggregated map-side and never gathered).
2. Keys with more than ``hot_rows`` rows are hot.  Their number is at most
   ``total_rows / hot_rows``, which bounds the broadcast of the hot-key list.
3. Event rows of a hot key get a deterministic split number in
   ``[0, splits)``; the few bridge rows of that key are copied once per split.
4. The join runs on ``(key, split)``, so each task receives at most about
   ``hot_rows`` rows of any key.

Cold keys keep split 0 and are joined exactly as before.  Null keys never
match.

Before any of this, the bridge's rows are counted.  A bridge of at most
``broadcast_rows`` rows is broadcast: the events are then joined where they
lie, nothing of theirs is shuffled and no key can be hot.  The split is the
way beyond that bound, for bridges too large to copy to every executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 2_000_000
# Largest bridge copied to every executor: a few narrow columns, well under
# the memory an executor sets aside for broadcast tables.
DEFAULT_BROADCAST_ROWS = 2_000_000

_SPLITS = "__splits"
_SPLIT = "__split"
_NULL_SPLITS = 4096
#: Parts of each key in joins that split all keys alike.
EVEN_SPLITS = 32


def hot_keys(events: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Keys with more than ``hot_rows`` event rows and the number of splits each needs."""
    return (
        events.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .where(F.col("__rows") > F.lit(hot_rows))
        .select(key, F.ceil(F.col("__rows") / F.lit(hot_rows)).cast("int").alias(_SPLITS))
    )


def split_evenly(events: DataFrame, bridge: DataFrame, by: Sequence[str], splits: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join with a column ``split`` to join on besides the key.

    For plans that can't count their keys first, such as streams and plain SQL:
    every key's events are dealt into ``splits`` parts by the columns ``by``,
    and every bridge row is copied once per part.  Spark judges a bridge by the
    size of its files, which knows nothing of these copies, so it is asked to
    shuffle them; otherwise it may broadcast more than the driver can hold.
    """
    part = F.pmod(F.xxhash64(*by), F.lit(splits)).cast("int")
    copies = bridge.withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))))
    return events.withColumn("split", part), copies.hint("merge") if splits > 1 else copies


def fan_out(
    events: DataFrame,
    bridge: DataFrame,
    key: str = "repo_name",
    *,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
    split_by: Sequence[str] | None = None,
    how: str = "inner",
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    bridge_rows_at_most: int | None = None,
) -> DataFrame:
    """Equi-join of ``events`` and ``bridge`` on ``key`` (one merged key column).

    Every event row meets every bridge row of its key, repeats included.
    ``how`` is ``inner`` or ``left`` (event rows without a bridge row are
    kept with nulls).  ``split_by`` names the event columns hashed to spread a
    hot key (default: all event columns).  ``hot_rows=None`` turns the split
    off.  ``broadcast_rows`` is the largest bridge that is broadcast
    instead (``None``: never broadcast); checking it counts the bridge unless
    the caller already knows an upper bound of its rows
    (``bridge_rows_at_most``).
    """
    if how not in ("inner", "left"):
        raise ValueError("fan_out supports inner and left joins")
    size = bridge_rows_at_most if bridge_rows_at_most is not None else None
    if broadcast_rows is not None and (size if size is not None else bridge.count()) <= broadcast_rows:
        return events.join(F.broadcast(bridge), key, how)
    if hot_rows is None:
        return events.join(bridge, key, how)

    hot = F.broadcast(hot_keys(events, key, hot_rows))
    cols = list(split_by) if split_by else [c for c in events.columns]
    # Null keys match nothing; a left join keeps them, so they are spread over many tasks.
    splits = F.when(F.col(key).isNull(), F.lit(_NULL_SPLITS)).otherwise(F.coalesce(F.col(_SPLITS), F.lit(1)))
    tagged_events = events.join(hot, key, "left").withColumn(
        _SPLIT, F.pmod(F.xxhash64(*[F.col(c) for c in cols]), splits).cast("int")
    ).drop(_SPLITS)
    copied_bridge = bridge.join(hot, key, "left").withColumn(
        _SPLIT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SPLITS), F.lit(1)) - F.lit(1)))
    ).drop(_SPLITS)
    return tagged_events.join(copied_bridge, [key, _SPLIT], how).drop(_SPLIT)
