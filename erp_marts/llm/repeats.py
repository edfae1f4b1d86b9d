"""Removal of long passages that occur more than once in a corpus.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts anywhere else, in
another text or the same.  The corpus is read as a prefix-free parse: the least rolling
hash of every window is a trigger, and triggers cut each text into phrases.  A phrase
reaches ``LENGTH - 1`` bytes into the next, so every string of ``LENGTH`` bytes starts in
just one phrase, and equal strings start in phrases with the same trigger:

* phrases whose trigger occurs once hold no repeated string and are left at once;
* in a phrase that occurs twice all strings repeat;
* the different phrases of one trigger are the dictionary, in which suffixes are sorted:
  strings repeat where neighbours in the suffix array agree on ``LENGTH`` bytes.

A phrase that thousands of texts share is one dictionary entry with a count.  Triggers with
very many different phrases, such as a short line on a third of all pages, would make one
task sort them all; there, fingerprints of the strings are counted instead, with the same
outcome.  Repeated places are kept as runs.

Results for odd input: a NULL text is empty and stays so; texts shorter than ``LENGTH``
bytes stay whole; repeated rows are copies and lose everything from ``LENGTH`` bytes on;
very long texts are read whole; an empty table gives an empty one; other columns are
ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erp_marts.llm.hashes import Stretches, mix
from erp_marts.llm.storage import stored
from erp_marts.llm.workers import slices, text_bytes, value_offsets, whole_groups

#: Bytes of a string that may not repeat, and of the rolling hash inside it.
LENGTH = 200
GRAM = 96

TEXT_BYTES = 2_000_000

#: Bytes of phrases whose suffixes are sorted at once, and the number of phrases from which a
#: trigger counts as crowded: sorting so many takes a task about 60 MB.
SORT_BYTES = 200_000
CROWD = 4096

#: What tells texts apart: hashes of 96 bits together.
TEXT = ["text_key", "text_more"]


def _fingerprints(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit fingerprints of stretches."""
    size = (end - start).astype(np.uint64)
    return tuple(mix(mix(Stretches(data, which).of(start, end)) + size).view(np.int64) for which in (0, 1))


def _phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first start, number of starts, trigger hash and fingerprint of every phrase."""
    sizes = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    if not sizes.sum():
        return tuple(np.empty(0, np.int64) for _ in range(5))
    places = np.arange(len(data) - GRAM + 1)
    rolling = mix(Stretches(data).of(slice(0, len(places)), slice(GRAM, None)))
    least = rolling & np.uint64(0xFFFFFFFF00000000) | places.astype(np.uint64)
    window, width = LENGTH - GRAM + 1, 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (window - width)], least[window - width:])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.arange(len(owner)) + np.repeat(offsets[:-1] - np.cumsum(sizes) + sizes, sizes)
    trigger = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    heads = np.flatnonzero(np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (owner[1:] != owner[:-1])]))
    number = np.diff(np.append(heads, len(owner)))
    at = starts[heads]
    return (owner[heads], at - offsets[owner[heads]], number, rolling[trigger[heads]].view(np.int64),
            _fingerprints(data, at, at + number - 1 + LENGTH)[0])


def _text_columns(part: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    return {name: part.column(name).take(pa.array(rows)) for name in TEXT}


def _parse(docs: DataFrame) -> DataFrame:
    """The phrases of all texts: the text, ``at``, ``n``, ``trigger`` and the hash ``phrase``.

    Phrases are told apart by trigger and phrase together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", TEXT_BYTES):
            text, at, number, trigger, phrase = _phrases(*text_bytes(part.column("text")))
            yield pa.record_batch(_text_columns(part, text) | {
                "at": pa.array(at, pa.int32()), "n": pa.array(number, pa.int32()), "trigger": trigger, "phrase": phrase})

    return docs.select(*TEXT, "text").mapInArrow(
        run, "text_key long, text_more int, at int, n int, trigger long, phrase long")


def _dictionary_entries(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.StructArray]:
    """The bytes of a batch of texts, and row, first byte and fields of each of their ``phrases``."""
    data, offsets = text_bytes(part.column("text"))
    phrases = part.column("phrases")
    owner = np.repeat(np.arange(part.num_rows), np.diff(value_offsets(phrases)))
    inner = phrases.flatten()
    return data, owner, offsets[owner] + np.asarray(inner.field("at")), inner


def _cut_out(texts: DataFrame) -> DataFrame:
    """The text of every phrase in ``phrases``: ``trigger``, the place and ``content``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", TEXT_BYTES):
            data, owner, start, inner = _dictionary_entries(part)
            end = start + np.asarray(inner.field("n")) - 1 + LENGTH
            raw = data.tobytes()
            yield pa.record_batch(_text_columns(part, owner) | {
                "at": inner.field("at"), "trigger": inner.field("trigger"),
                "content": pa.array([raw[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary())})

    return texts.select(*TEXT, "text", "phrases").mapInArrow(
        run, "text_key long, text_more int, at int, trigger long, content binary")


def _suffixes_that_repeat(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the strings at the given places occur twice, by the sorted order of their suffixes.

    Places whose fingerprint is unique cannot repeat and are not sorted.
    """
    print_of, = np.unique(Stretches(data).of(starts, starts + LENGTH), return_inverse=True)[1:]
    often = np.flatnonzero(np.bincount(print_of)[print_of] > 1)
    repeated = np.zeros(len(starts), bool)
    if len(often):
        windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[starts[often]]
        suffixes = np.ascontiguousarray(windows).view(f"V{LENGTH}").ravel()
        order = np.argsort(suffixes)
        ordered = windows[order]
        same = (ordered[1:] == ordered[:-1]).all(1)
        repeated[often[order[1:][same]]] = repeated[often[order[:-1][same]]] = True
    return repeated


def _runs(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of set flags that have one owner."""
    joined = flags[1:] & flags[:-1] & (owner[1:] == owner[:-1])
    first = np.flatnonzero(flags & ~np.concatenate([[False], joined]))
    last = np.flatnonzero(flags & ~np.concatenate([joined, [False]]))
    return first, last - first + 1


def _sorted_dictionary(phrases: DataFrame) -> DataFrame:
    """Runs of repeated strings among the different phrases of each trigger."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, "trigger", "content", SORT_BYTES):
            data, offsets = text_bytes(part.column("content"))
            number = np.diff(offsets) - LENGTH + 1
            owner = np.repeat(np.arange(part.num_rows), number)
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
            first, size = _runs(_suffixes_that_repeat(data, offsets[owner] + inside), owner)
            yield pa.record_batch(_text_columns(part, owner[first]) | {
                "at": pa.array(np.asarray(part.column("at"))[owner[first]] + inside[first], pa.int32()),
                "n": pa.array(size, pa.int32())})

    return (phrases.repartition("trigger").sortWithinPartitions("trigger")
            .mapInArrow(run, "text_key long, text_more int, at int, n int"))


def _strings(texts: DataFrame) -> DataFrame:
    """Fingerprints ``s1``, ``s2`` and the place of every string in the given ``phrases``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", TEXT_BYTES):
            data, owner, start, inner = _dictionary_entries(part)
            number = np.asarray(inner.field("n"))
            inside = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
            at = np.repeat(start, number) + inside
            s1, s2 = _fingerprints(data, at, at + LENGTH)
            yield pa.record_batch(_text_columns(part, np.repeat(owner, number)) | {
                "at": pa.array(np.repeat(np.asarray(inner.field("at")), number) + inside, pa.int32()),
                "s1": s1, "s2": s2})

    return texts.select(*TEXT, "text", "phrases").mapInArrow(
        run, "text_key long, text_more int, at int, s1 long, s2 long")


def repeated_starts(docs: DataFrame) -> DataFrame:
    """Text, ``at`` and ``n``: runs of places where a repeated string starts.

    ``docs`` has ``text`` and its hashes ``text_key`` and ``text_more``.
    """
    parse = _parse(docs)
    again = parse.groupBy("trigger").agg(F.count("*").alias("seen")).where("seen > 1").select("trigger")
    phrase = ["trigger", "phrase"]
    shared = stored(parse.join(again, "trigger"), "phrases")
    dictionary = stored(shared.groupBy(*phrase).agg(
        F.count("*").alias("seen"), F.min(F.struct(*TEXT, "at", "n")).alias("one")), "dictionary")
    whole = shared.join(dictionary.where("seen > 1").select(*phrase), phrase, "left_semi").select(*TEXT, "at", "n")

    unlike = (dictionary.groupBy("trigger").agg(F.count("*").alias("phrases")).where("phrases > 1")
              .select("trigger", (F.col("phrases") > CROWD).alias("crowded")))
    wanted = (dictionary.join(unlike, "trigger").groupBy("crowded", *[f"one.{c}" for c in TEXT])
              .agg(F.collect_list(F.struct("one.at", "one.n", "trigger")).alias("phrases")))
    texts = docs.dropDuplicates(TEXT)
    compared = _sorted_dictionary(_cut_out(texts.join(wanted.where("NOT crowded"), TEXT)))
    strings = stored(_strings(texts.join(wanted.where("crowded"), TEXT)), "strings")
    twice = strings.groupBy("s1", "s2").agg(F.count("*").alias("seen")).where("seen > 1").select("s1", "s2")
    counted = strings.join(twice, ["s1", "s2"], "left_semi").select(*TEXT, "at", F.lit(1).alias("n"))
    return whole.union(compared).union(counted)


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining bytes ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), F.hash("text").alias("text_more"))
    starts = repeated_starts(keyed.select(*TEXT, "text")).distinct().groupBy(*TEXT).agg(
        F.collect_list(F.struct("at", "n")).alias("starts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", TEXT_BYTES):
            data, offsets = text_bytes(part.column("text"))
            lists = part.column("starts")
            owner = np.repeat(np.arange(part.num_rows), np.diff(value_offsets(lists)))
            inner = lists.flatten()
            low = offsets[owner] + np.asarray(inner.field("at"))
            depth = np.zeros(len(data) + 1, np.int32)
            np.add.at(depth, low, 1)
            np.add.at(depth, low + np.asarray(inner.field("n")) - 1 + LENGTH, -1)
            gone = np.cumsum(depth[:-1]) > 0
            head = gone & np.concatenate([[True], ~gone[:-1]])[:len(gone)]
            inside = offsets[:-1][np.diff(offsets) > 0]
            head[inside] = gone[inside]
            count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
            removed = count(gone)
            rest, ends = data[~gone].tobytes(), np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)])
            yield pa.record_batch({
                "doc_id": part.column("doc_id"),
                "kept": pa.array([rest[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
                "n_bytes": np.diff(offsets), "n_removed": removed.astype(np.int64),
                "n_spans": count(head).astype(np.int64)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(starts, TEXT, "left").select("doc_id", "text", "starts").mapInArrow(
        run, f"doc_id {id_type}, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without repeated passages, as a digest."""
    return drop_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
