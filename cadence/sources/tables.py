"""Reading source tables through any Spark data source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    source: str | None = None,
    *,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    columns: Sequence[str | Column] | None = None,
    where: str | Column | None = None,
    limit: int | None = None,
    schema=None,
) -> DataFrame:
    """Read a table, or a table expression, through a Spark data source.

    ``format`` is any Spark source: ``parquet``, ``orc``, ``json``, ``jdbc``
    or an installed connector.  ``columns`` are SQL expressions evaluated as
    written (``"committer.time_sec AS time_sec"``, ``"language[0].name"``),
    ``where`` is a bare predicate.  The predicate is applied before the
    projection so that it may use columns that are not returned; Catalyst
    pushes both into the scan (``PushedFilters`` / ``ReadSchema``).

    ``limit`` caps the rows only when given; a cap without an ordering is not
    repeatable, so callers that need the same rows twice should order first
    (see :func:`cadence.operators.report.first_rows`).
    """
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**dict(options))
    df = reader.load(source) if source is not None else reader.load()
    if where is not None:
        df = df.where(where)
    if columns:
        if all(isinstance(c, str) for c in columns):
            df = df.selectExpr(*columns)
        else:
            df = df.select(*columns)
    if limit is not None:
        df = df.limit(limit)
    return df


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_json_array(spark: SparkSession, path: str, schema, zone: str = "UTC") -> DataFrame:
    """Read files that each hold one multi-line JSON array of records, with a declared schema.

    No schema is inferred: fields missing from a record are null, extra keys
    are ignored, and zone-less timestamps are read in ``zone``.
    """
    return spark.read.schema(schema).option("multiLine", True).option("timeZone", zone).json(path)
