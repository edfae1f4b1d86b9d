"""Matching dates with calendar periods and with date windows that may overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_starts(periods: DataFrame, name: str, start: str) -> Column:
    """All periods as one value, an array of ``start`` and ``name``, for :func:`latest_started`.

    A period may have several rows; it starts at the least ``start``.  The array has one entry
    per period, so it stays as small as a calendar of years or months is.
    """
    first = periods.groupBy(name).agg(F.min(F.to_date(start)).alias("start"))
    return first.agg(F.collect_list(F.struct("start", F.col(name).alias("name")))).scalar()


def latest_started(day: Column, starts: Column, before: bool = False) -> Column:
    """The period that starts latest on or before ``day`` (or strictly before it), else NULL.

    Of periods that start on the same day the one with the greatest name counts.
    """
    return F.array_max(F.filter(starts, lambda p: (p.start < day) if before else (p.start <= day)))


def join_windows(facts: DataFrame, windows: DataFrame, keys: Sequence[str], day: str, lo: str, hi: str) -> DataFrame:
    """Every fact with every window of the same ``keys`` that holds its ``day``, bounds included.

    Windows may overlap.  Facts and windows first meet on the keys and a calendar month, which
    Spark can join like any other key, and then on the exact bounds.  A window takes part once
    for each month that it touches, and a fact once for each window that it lies in.
    """
    months = windows.where(F.col(lo) <= F.col(hi)).withColumn(
        "_month", F.explode(F.expr(f"sequence(trunc({lo}, 'month'), trunc({hi}, 'month'), interval 1 month)")))
    return (facts.withColumn("_month", F.trunc(day, "month")).join(months, [*keys, "_month"])
            .where(F.col(day).between(F.col(lo), F.col(hi))).drop("_month"))
