"""Document operators: current versions, repeat-free lines, header-line joins.

The extracts hold every extracted version of a document and exact repeats from
overlapping extracts.  Every mart starts from the same two cleaned inputs:

* the current header of each document, the version with the greatest
  ``(update_date, extracted_at)``;
* the distinct line rows.

The current version is a grouped ``max`` over a struct whose leading fields
are the version order, so Spark combines versions map-side before the
shuffle; a hot document with many versions costs one row per map partition,
not one row per version.  Remaining ties are broken by the other columns with
NULLs lowest, which makes the choice deterministic whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALES_FAMILIES = ("order", "draft", "invoice", "return", "credit")
HEADER_KEY = ("family", "doc_entry")
VERSION_ORDER = ("update_date", "extracted_at")
#: Header columns that are large per row; marts read them only when they need them.
WIDE_HEADER_COLUMNS = ("comments", "landed_costs")


def _orderable(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.ArrayType, T.MapType, T.StructType))


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order``, ties broken by other columns.

    Columns keep their names, types and positions.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order]
    tie = [c for c in rest if _orderable(df.schema[c].dataType)]
    carry = [c for c in rest if c not in tie]
    best = F.max(F.struct(*[F.col(c) for c in list(order) + tie + carry])).alias("_v")
    return (df.groupBy(*keys).agg(best)
            .select(*[F.col(k) for k in keys], *[F.col(f"_v.{c}").alias(c) for c in list(order) + rest])
            .select(*cols))


def current_headers(headers: DataFrame, families: Iterable[str] | None = None) -> DataFrame:
    """Current version of each document, optionally for some families only.

    The family filter is applied before the grouping so that it reaches the
    Parquet scan.
    """
    if families is not None:
        headers = headers.filter(F.col("family").isin(list(families)))
    return latest_version(headers, HEADER_KEY, VERSION_ORDER)


def distinct_lines(lines: DataFrame, families: Iterable[str] | None = None) -> DataFrame:
    """Line rows with exact repeats removed, optionally for some families only.

    Lines are dealt out by document first, which also serves the join with the headers.
    """
    if families is not None:
        lines = lines.filter(F.col("family").isin(list(families)))
    return lines.repartition(*HEADER_KEY).distinct()


def header_columns(headers: DataFrame, names: Sequence[str], prefix: str = "h_") -> DataFrame:
    """Header key plus ``names`` renamed with ``prefix`` for joining to lines."""
    return headers.select("family", "doc_entry", *[F.col(n).alias(prefix + n) for n in names])


def lines_with_headers(lines: DataFrame, headers: DataFrame, names: Sequence[str],
                       how: str = "inner", prefix: str = "h_") -> DataFrame:
    """Join lines to the chosen header columns on ``(family, doc_entry)``."""
    return lines.join(header_columns(headers, names, prefix), list(HEADER_KEY), how)


def signed(c: str, negate: F.Column) -> F.Column:
    """``-c`` where ``negate`` holds, else ``c``."""
    return F.when(negate, -F.col(c)).otherwise(F.col(c))
