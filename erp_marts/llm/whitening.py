"""Whitening of embedding vectors along their principal components.

Covariances come from variances alone.  The variance of a sum of two dimensions holds
both variances and twice their covariance, so the squares of every dimension and of every
sum of two dimensions, added up over all vectors, give the whole covariance matrix.  The
entries are taken as whole numbers and centred before they are squared, so all totals are
exact, whatever the number of vectors and however they are dealt out.  Only these totals,
one for every two dimensions, reach the driver, which finds the components.

Results for odd input: vectors that are NULL or have an entry that is NULL, not finite or
beyond a billion are left out, as are those of another length than most (of
equally common lengths the greatest counts); repeated rows count each; a component without
variance, as with a single vector, has NULL as whitened value; an empty table gives an
empty one; other columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erp_marts.llm.workers import slices

#: An entry c becomes the whole number floor(SCALE * c) + SHIFT.
SCALE = 1024
SHIFT = 100_000

#: Vector entries worked on at once.
CHUNK_ENTRIES = 500_000

_TOTAL = pa.decimal128(38, 0)
_LIMIT = 2**63

#: Scaled entries from here on are left out; below, all totals fit their 38 digits.
_TOO_LARGE = 2.0**40


def _integers(batches: Iterator[pa.RecordBatch], length: int | None = None
              ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The usable vectors of each length (or of one) as rows of whole numbers, with their batch rows."""
    for part in slices(batches, "embedding", CHUNK_ENTRIES):
        part = part.filter(pc.is_valid(part.column("embedding")))
        lists = part.column("embedding")
        values = np.asarray(lists.flatten().to_numpy(zero_copy_only=False), np.float64)  # NULL becomes NaN
        sizes = np.asarray(pc.list_value_length(lists), np.int64)
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes) if length is None else [length]:
            rows = np.flatnonzero(sizes == size)
            if size and len(rows):
                scaled = np.floor(values[starts[rows][:, None] + np.arange(size)] * SCALE)
                fit = (np.abs(scaled) < _TOO_LARGE).all(1)  # also false for NaN
                yield part.take(pa.array(rows[fit])), scaled[fit].astype(np.int64) + SHIFT


def _decimals(values: list[int]) -> pa.Array:
    return pa.array([Decimal(x) if abs(x) < 10**38 else None for x in values], _TOTAL)


def _column_totals(x: np.ndarray) -> list[int]:
    """Exact sums of the columns, of which each half adds up within 64 bits."""
    return [(int(high) << 32) + int(low) for high, low in
            zip((x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0), strict=True)]


def _dimension_totals(vectors: DataFrame) -> tuple[int, list[int], int] | None:
    """Number of vectors, their sums by dimension, and the widest range of a dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in _integers(batches):
            if len(x):
                places = x.shape[1]
                yield pa.record_batch({
                    "length": pa.array([places] * places, pa.int32()), "at": pa.array(range(places), pa.int32()),
                    "n": pa.array([len(x)] * places, pa.int64()), "total": _decimals(_column_totals(x)),
                    "low": x.min(0), "high": x.max(0)})

    by_length = (vectors.select("embedding")
                 .mapInArrow(run, "length int, at int, n long, total decimal(38,0), low long, high long")
                 .groupBy("length", "at").agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,0)").alias("total"),
                                              F.min("low").alias("low"), F.max("high").alias("high"))
                 .groupBy("length").agg(F.first("n").alias("n"), F.sort_array(
                     F.collect_list(F.struct("at", "total", "low", "high"))).alias("dimensions")))
    found = by_length.orderBy(F.desc("n"), F.desc("length")).first()
    if found is None:
        return None
    return (found.n, [int(d.total) for d in found.dimensions],
            max(int(d.high) - int(d.low) for d in found.dimensions))


def _covariance(vectors: DataFrame, n: int, totals: list[int], spread: int) -> np.ndarray:
    """The covariance matrix, from the variances of all dimensions and their sums."""
    size = len(totals)
    middle = [round(total / n) for total in totals]
    off = [total - n * m for total, m in zip(totals, middle, strict=True)]
    # Squares are added in 64 bits where they must fit, else as Python's unbounded integers.
    exact = np.int64 if (2 * spread + 4) ** 2 * CHUNK_ENTRIES < _LIMIT else object

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(size - apart, object) for apart in range(size)]
        for _, x in _integers(batches, size):
            near = x.astype(exact) - np.array(middle, exact)
            sums[0] += (near * near).sum(0)
            for apart in range(1, size):
                both = near[:, apart:] + near[:, :-apart]
                sums[apart] += (both * both).sum(0)
        yield pa.record_batch({
            "a": pa.array(np.concatenate([np.arange(size - apart) for apart in range(size)]), pa.int32()),
            "b": pa.array(np.concatenate([np.arange(apart, size) for apart in range(size)]), pa.int32()),
            "squares": _decimals([int(s) for part in sums for s in part])})

    squares = (vectors.select("embedding").mapInArrow(run, "a int, b int, squares decimal(38,0)")
               .groupBy("a", "b").agg(F.sum("squares").cast("decimal(38,0)").alias("squares")).collect())
    # n * n times each variance; the squares were taken around a whole number near the mean.
    spread_of = {(r.a, r.b): n * int(r.squares) - (off[r.a] if r.a == r.b else off[r.a] + off[r.b]) ** 2
                 for r in squares}
    matrix = np.zeros((size, size))
    for (a, b), both in spread_of.items():
        cross = 2 * both if a == b else both - spread_of[a, a] - spread_of[b, b]
        matrix[a, b] = matrix[b, a] = cross / (2 * n * n)
    return matrix


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """The values of every vector along the leading components, each with variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``.  One row per usable vector and component
    (from 1, by falling variance): ``n`` vectors took part; ``deviation`` is the squared
    distance of the vector's whole numbers from their mean, times ``n`` squared; ``whitened``
    is its value along the component; ``explained`` is the component's share of all variance;
    ``identity_error`` is the largest difference between the covariance matrix of all whitened
    values and the identity matrix.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    result = (f"vec_id {id_type}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    found = _dimension_totals(vectors)
    if found is None:
        return vectors.sparkSession.createDataFrame([], result)
    n, totals, spread = found
    covariance = _covariance(vectors, n, totals, spread)
    strength, directions = np.linalg.eigh(covariance)
    leading = np.argsort(-strength)[:components]
    strength, directions = strength[leading], directions[:, leading]
    alive = strength > max(strength[0], 0) * len(totals) * np.finfo(float).eps
    scale = np.where(alive, 1 / np.sqrt(np.where(alive, strength, 1)), np.nan)
    all_strength = float(np.trace(covariance))
    share = strength / all_strength if all_strength else np.zeros(len(strength))
    share[~alive] = 0.0
    middle = [round(total / n) for total in totals]
    off = [total - n * m for total, m in zip(totals, middle, strict=True)]
    exact = np.int64 if (spread + 2) * max(spread + 2, n) * len(totals) < _LIMIT else object
    count = len(strength)

    def along_components(near: np.ndarray) -> np.ndarray:
        return (near.astype(np.float64) - np.array([o / n for o in off])) @ directions * scale

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((count, count))
        for _, x in _integers(batches, len(totals)):
            values = along_components(x.astype(exact) - np.array(middle, exact))
            products += values.T @ values
        yield pa.record_batch({"a": np.repeat(np.arange(count), count), "b": np.tile(np.arange(count), count),
                               "product": products.ravel()})

    measured = (vectors.select("embedding").mapInArrow(moments, "a long, b long, product double")
                .groupBy("a", "b").agg(F.sum("product").alias("product")).where("NOT isnan(product)").collect())
    error = max((abs(r["product"] / n - (r.a == r.b)) for r in measured), default=None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _integers(batches, len(totals)):
            near = x.astype(exact) - np.array(middle, exact)
            squares, shifted = (near * near).sum(1).tolist(), (near @ np.array(off, exact)).tolist()
            fixed = sum(o * o for o in off)
            deviation = _decimals([n * n * s - 2 * n * a + fixed for s, a in zip(squares, shifted, strict=True)])
            values = along_components(near).ravel()
            row = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.record_batch({
                "vec_id": part.column("vec_id").take(row),
                "component": pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                "n": pa.array(np.full(len(row), n), pa.int64()), "deviation": deviation.take(row),
                "whitened": pa.array(values, mask=np.isnan(values)), "explained": np.tile(share, len(x)),
                "identity_error": pa.array([error] * len(row), pa.float64())})

    return vectors.select("vec_id", "embedding").mapInArrow(run, result)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their eight leading components; a deviation beyond 64 bits is NULL."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumn(
        "deviation", F.expr("try_cast(deviation AS bigint)"))
