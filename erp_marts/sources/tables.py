"""Reading the raw extracts and staged tables.

A :class:`Tables` object hands out the input DataFrames of a job by name.  It is
built either over a folder of Parquet extracts (``<base>/<name>.parquet``, read
with the declared schema so that filters and column pruning reach the scan) or
over DataFrames a caller already has, which is how tests feed hand-made rows.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erp_marts.operators import documents
from erp_marts.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of extract ``name`` under folder ``base``."""
    return posixpath.join(base.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one extract with its declared schema (never inferred)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


class Tables:
    """Named input DataFrames of a job, read lazily and at most once.

    ``prepared`` says that ``doc_headers`` already holds one current version
    per document and ``doc_lines`` no exact repeats (the staged tables), so
    the marts skip that work; see :meth:`from_staging`.
    """

    def __init__(self, spark: SparkSession, base: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, prepared: bool = False):
        self.spark = spark
        self.base = base
        self.prepared = prepared
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    @classmethod
    def from_staging(cls, spark: SparkSession, base: str, headers_path: str, lines_path: str) -> "Tables":
        """Raw master data from ``base``, documents from the staged header and line tables.

        Staging already picked current versions and removed repeated lines
        (and keeps only its trailing window), so every mart built on this
        object reads each document table once instead of re-deriving it.
        """
        heads = spark.read.parquet(headers_path).select(*SCHEMAS["doc_headers"].fieldNames())
        lines = spark.read.parquet(lines_path).select(*SCHEMAS["doc_lines"].fieldNames())
        return cls(spark, base, {"doc_headers": heads, "doc_lines": lines}, prepared=True)

    @classmethod
    def from_staged_tables(cls, spark: SparkSession, base: str, headers_table: str, lines_table: str) -> "Tables":
        """Like :meth:`from_staging`, over catalog tables bucketed on the document key."""
        heads = spark.table(headers_table).select(*SCHEMAS["doc_headers"].fieldNames())
        lines = spark.table(lines_table).select(*SCHEMAS["doc_lines"].fieldNames())
        return cls(spark, base, {"doc_headers": heads, "doc_lines": lines}, prepared=True)

    def current_headers(self, families: Iterable[str] | None = None, keep_wide: Iterable[str] = ()) -> DataFrame:
        """Current version of each document header, optionally for some families.

        The wide columns (free-text comments, landed-cost arrays) are left out
        unless named in ``keep_wide``, so they are never read or shuffled by
        marts that do not use them.  They come last in the version tie-break,
        so leaving them out never changes which version is picked for the
        other columns.
        """
        heads = self["doc_headers"]
        drop = [c for c in documents.WIDE_HEADER_COLUMNS if c not in set(keep_wide) and c in heads.columns]
        heads = heads.drop(*drop)
        if not self.prepared:
            return documents.current_headers(heads, families)
        return heads if families is None else heads.filter(F.col("family").isin(list(families)))

    def distinct_lines(self, families: Iterable[str] | None = None) -> DataFrame:
        """Document lines without exact repeats, optionally for some families."""
        if not self.prepared:
            return documents.distinct_lines(self["doc_lines"], families)
        lines = self["doc_lines"]
        return lines if families is None else lines.filter(F.col("family").isin(list(families)))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base is None:
                raise KeyError(f"no input table {name!r}")
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def with_clean_documents(self, headers: DataFrame, lines: DataFrame) -> "Tables":
        """A copy over documents with one current version each and no exact repeats of lines."""
        return Tables(self.spark, self.base, self._frames | {"doc_headers": headers, "doc_lines": lines}, prepared=True)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy where some inputs are replaced (e.g. by a staged table)."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.base, merged, self.prepared)


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    """Accept ``YYYY-MM-DD`` text, a date or a datetime as a date parameter."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value: str | dt.date | dt.datetime) -> dt.datetime:
    """Accept ISO text, a date or a datetime as a timestamp parameter."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
