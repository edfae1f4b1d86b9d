"""File-based sources: SQL kept in files, CSV exports, generated day series."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erp_marts.functions.scalar import date_lit
from erp_marts.sources.tables import as_date


def sql_file_query(spark: SparkSession, path: str, params: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run the Spark SQL statement kept in a UTF-8 file with named parameters (``:as_of``).

    Parameters are bound, never formatted into the text, so a cutoff date
    arrives as a typed literal and Catalyst can fold and push it down.  DataFrames
    given by name stand for ``{name}`` in the text, so no views are left behind.
    """
    text = Path(path).read_text(encoding="utf-8")
    return spark.sql(text, args=params or {}, **frames)


def date_series(spark: SparkSession, start: str | dt.date, end: str | dt.date, name: str = "d") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(date_lit(as_date(start)), date_lit(as_date(end)))).alias(name))
