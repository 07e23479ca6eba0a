"""Reconciling two results that should hold the same rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reconcile(
    left: DataFrame, right: DataFrame, keys: Sequence[str], value: str, rel_tol: float = 1e-9
) -> DataFrame:
    """One row: ``left_rows, right_rows, only_left, only_right``.

    Rows match when their ``keys`` are equal (nulls equal to nulls) and their
    ``value`` agrees within ``rel_tol`` relative difference; each row matches
    at most one row of the other side (multiset semantics: rows sharing keys
    are paired in ``value`` order).
    """
    keys = list(keys)

    def numbered(df: DataFrame, side: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_first())
        return df.select(
            *[F.col(k).alias(f"{side}_{k}") for k in keys],
            F.col(value).alias(f"{side}_v"),
            F.row_number().over(w).alias(f"{side}_n"),
            F.lit(True).alias(f"{side}_present"),
        )

    lt, rt = numbered(left, "l"), numbered(right, "r")
    cond = F.col("l_n") == F.col("r_n")
    for k in keys:
        cond = cond & F.col(f"l_{k}").eqNullSafe(F.col(f"r_{k}"))
    joined = lt.join(rt, cond, "full")
    a, b = F.col("l_v"), F.col("r_v")
    close = (a.isNull() & b.isNull()) | (a == b) | (
        F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    )
    both = F.col("l_present").isNotNull() & F.col("r_present").isNotNull() & F.coalesce(close, F.lit(False))
    return joined.agg(
        F.count("l_present").cast("long").alias("left_rows"),
        F.count("r_present").cast("long").alias("right_rows"),
        F.count_if(F.col("l_present").isNotNull() & ~both).alias("only_left"),
        F.count_if(F.col("r_present").isNotNull() & ~both).alias("only_right"),
    )
