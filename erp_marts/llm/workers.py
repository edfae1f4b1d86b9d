"""Helpers for code that runs inside Spark's Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

_kept: list[Any] = []


def kept_for(sent: Any, build: Callable[[Any], Any]) -> Any:
    """What ``build`` makes of a broadcast value, made once per worker and broadcast."""
    if not _kept or _kept[0] is not sent:
        _kept[:] = [sent, build(sent.value)]
    return _kept[1]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with up to ``limit`` bytes (or list items) in ``column``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = value_offsets(batch.column(column))[1:]
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else ends[0] * 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def value_offsets(column: pa.Array) -> np.ndarray:
    """Where each value of a string, binary or list column starts and the last one ends, from 0."""
    kind = np.int64 if "large" in str(column.type) else np.int32
    raw = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1]
    return raw.astype(np.int64) - int(raw[0])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a column, end to end, and their offsets.  NULL is empty."""
    offsets = value_offsets(column)
    kind = np.int64 if "large" in str(column.type) else np.int32
    first = int(np.frombuffer(column.buffers()[1], kind)[column.offset])
    data = column.buffers()[2]
    if data is None or not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    return np.frombuffer(data, np.uint8)[first:first + int(offsets[-1])], offsets


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The rows in batches that split no group of equal ``key``, which must lie next to each other.

    A batch ends with the first group that takes it beyond ``limit`` bytes in ``column``.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for part in slices(batches, column, limit):
        keys = np.asarray(part.column(key))
        if size >= limit:
            # The group that is still open ends where the key changes.
            last = held[-1].column(key)[-1].as_py()
            cut = int(np.argmax(keys != last)) if (keys != last).any() else len(keys)
            held.append(part.slice(0, cut))
            if cut == len(keys):
                continue
            yield _joined(held)
            part, held, size = part.slice(cut), [], 0
        held.append(part)
        size += int(value_offsets(part.column(column))[-1])
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
