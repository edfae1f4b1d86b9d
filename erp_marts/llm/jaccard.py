"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

A chosen-path join finds the candidates.  Each text is embedded as a row of minimum
hashes.  A run splits all texts by one sampled minimum hash, that is by an n-gram they
share; buckets that stay large are split again on further samples, unless most of their
members would stay together.  Small buckets are compared in full, large ones in pairs of
blocks.  Runs are repeated until a pair at the threshold is missed with less than the
allowed probability.  Texts that the sketches join are then compared by their whole
n-gram sets, so every reported link is exact.

Texts with the same n-grams are handled as one and only counted, so copies never become
pairs.  Results for odd input: a NULL text or one without words links to nothing; a text
shorter than an n-gram counts as one n-gram; repeated rows are copies of each other; other
columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erp_marts.llm import hashes
from erp_marts.llm.components import components
from erp_marts.llm.storage import stored
from erp_marts.llm.workers import slices, text_bytes, value_offsets

#: Minimum hashes per text, and the agreement from which sketches make a candidate: five
#: standard errors under the usual threshold of 0.8.
SKETCH = 64
SKETCH_SLACK = 0.25

#: Places in which a sketch may differ from a pivot's to share its comparison.
NEAR_PIVOT = 12

#: Texts compared at once, and the size up to which a bucket is not split again.
BLOCK = 1024
SMALL_BUCKET = 256

#: New samples for each bucket that is split again, and how often that happens at most.
SPLITS = 5
MAX_DEPTH = 4

TEXT_BYTES = 1_000_000
_FACTORS = np.random.default_rng(5).integers(0, 2**63, SKETCH, np.uint64) * np.uint64(2) + np.uint64(1)


def _gram_table(part: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram hashes of a batch, their places by text, and the identity of each text."""
    grams, places = hashes.shingles(*hashes.words(*text_bytes(part.column("text"))), size)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes.mix(grams), dtype=np.uint64)])
    return grams, places, hashes.mix(sums[places[1:]] - sums[places[:-1]]).view(np.int64)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, the identity ``text`` of its n-grams and their minimum hashes, NULL without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", TEXT_BYTES):
            grams, places, identity = _gram_table(part, size)
            filled = np.flatnonzero(np.diff(places))
            least = np.zeros((part.num_rows, SKETCH), np.int32)
            if len(filled):
                for i, factor in enumerate(_FACTORS):
                    least[filled, i] = (np.minimum.reduceat(grams * factor, places[filled])
                                        >> np.uint64(32)).astype(np.uint32).view(np.int32)
            empty = np.diff(places) == 0
            ends = np.arange(part.num_rows + 1, dtype=np.int32) * SKETCH
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "text": pa.array(identity, mask=empty),
                "sketch": pa.ListArray.from_arrays(ends, least.ravel())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, text long, sketch array<int>")


def _gram_sets(docs: DataFrame, size: int) -> DataFrame:
    """The identity ``text`` of every row with words and its n-grams as a sorted set ``grams``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", TEXT_BYTES):
            grams, places, identity = _gram_table(part, size)
            owner = np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(places))
            keys = np.unique(owner << np.uint64(32) | grams >> np.uint64(32))
            ends = np.searchsorted(keys >> np.uint64(32), np.arange(part.num_rows + 1))
            values = (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
            yield pa.record_batch({
                "text": pa.array(identity),
                "grams": pa.ListArray.from_arrays(ends.astype(np.int32), values)}
            ).filter(pa.array(np.diff(places) > 0))

    return docs.select("text").mapInArrow(run, "text long, grams array<int>")


def _buckets(texts: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``bucket``, ``text`` and ``members`` of every bucket with two texts or more."""
    runs = min(SKETCH, math.ceil(math.log(1 - recall) / math.log(1 - threshold)))
    start = F.explode(F.expr(f"transform(sequence(0, {runs - 1}), r -> xxhash64(r, sketch[r]))"))
    rows = texts.select("text", start.alias("bucket"))
    done = []
    for depth in range(MAX_DEPTH + 1):
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
        rows = stored(rows.join(sizes, "bucket"), "buckets")
        large = rows.where(F.col("members") > SMALL_BUCKET)
        if depth == MAX_DEPTH or large.isEmpty():
            return _union([*done, rows])
        samples = F.explode(F.expr(
            f"transform(sequence(1, {SPLITS}), s -> named_struct('s', s, 'at', "
            f"cast(pmod(xxhash64(bucket, s), {SKETCH}) as int)))"))
        split = (large.join(texts.select("text", "sketch"), "text")
                 .select("bucket", "members", "text", "sketch", samples.alias("by"))
                 .select("bucket", "members", "text",
                         F.expr("xxhash64(bucket, by.s, sketch[by.at])").alias("child")))
        split = stored(split, "splits")
        together = (split.groupBy("bucket", "members", "child").agg(F.count("*").alias("n"))
                    .groupBy("bucket").agg((F.max("n") * 2 > F.first("members")).alias("dense"))
                    .where("dense").select("bucket"))
        done += [rows.where(F.col("members") <= SMALL_BUCKET),
                 large.join(together, "bucket", "left_semi")]
        rows = split.join(together, "bucket", "left_anti").select(
            "text", F.col("child").alias("bucket"))
    raise AssertionError("unreachable")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0].select("bucket", "text", "members")
    for part in parts[1:]:
        whole = whole.union(part.select("bucket", "text", "members"))
    return whole


def _compared(groups: DataFrame, columns: str, result: str,
              compare: Callable[[pa.Table, np.ndarray], dict]) -> DataFrame:
    """Runs ``compare`` on all members of every group, or on every two blocks of a large one.

    ``groups`` has ``bucket``, ``members`` and ``text``.  ``compare`` gets the members and
    their blocks, and compares members of two blocks where there are two, else all.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("text", F.lit(3)), blocks).cast("int")
    paired = (groups.withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    key = ["bucket", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # Rows of one group are next to each other, but may span batches.
            keys = np.stack([np.asarray(batch.column(k)) for k in key], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            if held and any(held[0].column(k)[0] != batch.column(k)[0] for k in key):
                yield from finished(held)
                held = []
            for at, to in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if at:
                    yield from finished(held)
                    held = []
                held.append(batch.slice(at, to - at))
        if held:
            yield from finished(held)

    def finished(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        if table.num_rows > 1:
            found = compare(table, np.asarray(table.column("own")))
            if len(next(iter(found.values()))):
                yield pa.record_batch(found)

    return (paired.select(*key, "own", "text", *columns.split()).repartition(*key)
            .sortWithinPartitions(*key).mapInArrow(run, result))


def _linked(texts: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The smallest text that each text is joined to through the links of one block."""
    label = texts.copy()
    a, b = np.nonzero(linked)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        if (new == label).all():
            return label
        label = new


def _across(own: np.ndarray) -> np.ndarray | bool:
    """Which members may be compared: those of different blocks, if there are two."""
    return own[:, None] != own[None, :] if own[0] != own.max() or own[0] != own.min() else True


def _by_sketch(agree: float) -> Callable[[pa.Table, np.ndarray], dict]:
    """Joins all texts whose sketches agree enough, one pivot at a time.

    The number of places in which sketches differ is a distance.  So whatever is a candidate
    of a text near the pivot lies little farther from the pivot than a candidate may: all of
    that is joined, and the texts near the pivot need no comparison of their own.
    """
    limit = SKETCH - math.ceil(agree * SKETCH)

    def compare(table: pa.Table, own: np.ndarray) -> dict:
        texts = np.asarray(table.column("text"))
        sketch = np.asarray(table.column("sketch").combine_chunks().flatten()).reshape(-1, SKETCH)
        label, left = texts.copy(), np.arange(len(texts))
        while len(left) > 1:
            apart = np.count_nonzero(sketch[left] != sketch[left[0]], axis=1)
            near = apart <= NEAR_PIVOT
            labels = np.unique(label[left[apart <= limit + apart[near].max()]])
            if len(labels) > 1:
                label[np.isin(label, labels)] = labels[0]
            left = left[~near]
        moved = label != texts
        return {"a": texts[moved], "b": label[moved]}
    return compare


def _similar(table: pa.Table, own: np.ndarray, threshold: float) -> np.ndarray:
    """Which members' n-gram sets are similar enough, as a matrix."""
    grams = table.column("grams").combine_chunks()
    sizes = np.diff(value_offsets(grams))
    texts = len(sizes)
    member = np.repeat(np.arange(texts), sizes)
    _, code, count = np.unique(np.asarray(grams.flatten()), return_inverse=True, return_counts=True)
    shared = count[code] > 1
    column = (np.cumsum(count > 1) - 1)[code[shared]]
    member = member[shared]
    order = np.argsort(column, kind="stable")
    column, member = column[order], member[order]
    common = np.zeros((texts, texts), np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        has = np.zeros((texts, min(width, int(column[-1]) + 1 - low)), np.float32)
        has[member[a:b], column[a:b] - low] = 1
        common += has @ has.T
    either = sizes[:, None] + sizes[None, :] - common
    linked = (common >= threshold * either - 1e-3) & _across(own)
    np.fill_diagonal(linked, False)
    return linked


def _by_grams(threshold: float) -> Callable[[pa.Table, np.ndarray], dict]:
    """Counts the links of every member, and joins linked ones."""

    def compare(table: pa.Table, own: np.ndarray) -> dict:
        texts, linked = np.asarray(table.column("text")), _similar(table, own, threshold)
        links = linked @ np.asarray(table.column("copies"))
        some = links > 0
        return {"a": texts[some], "b": _linked(texts, linked)[some], "links": links[some]}
    return compare


def _least_similar(threshold: float) -> Callable[[pa.Table, np.ndarray], dict]:
    """The first text by rank that each member is similar to."""

    def compare(table: pa.Table, own: np.ndarray) -> dict:
        texts, rank, linked = np.asarray(table.column("text")), np.asarray(table.column("rank")), _similar(
            table, own, threshold)
        order = np.lexsort((texts, rank))
        some = linked.any(1)
        first = order[linked[:, order].argmax(1)][some]
        return {"near": texts[some], "rank": rank[first], "text": texts[first]}
    return compare


def _candidates(docs: DataFrame, size: int, threshold: float, recall: float
                ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All documents with their sketch, the different texts, and the n-gram sets of candidates.

    A ``bucket`` of the last holds all texts that sketches join, and ``members`` of them.
    """
    rows = stored(_sketches(docs, size), "sketches")
    texts = stored(rows.where("text IS NOT NULL").groupBy("text").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("least_id"),
        F.first("sketch").alias("sketch")), "texts")
    near = _compared(_buckets(texts, threshold, recall).join(texts.select("text", "sketch"), "text"),
                     "sketch", "a long, b long", _by_sketch(threshold - SKETCH_SLACK))
    groups = components(near)
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    members = (groups.join(sizes, "component")
               .select(F.col("component").alias("bucket"), F.col("node").alias("text"), "members")
               .join(texts.select("text", "copies"), "text"))
    return rows, texts, _gram_sets(docs, size).join(members, "text").dropDuplicates(["text"])


def similar_texts(docs: DataFrame, size: int = 5, threshold: float = 0.8,
                  recall: float = 0.99999) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents with a similarity of at least ``threshold``;
    ``class_id`` is the smallest id among the documents that links connect.
    """
    rows, texts, sets = _candidates(docs, size, threshold, recall)
    exact = stored(_compared(sets, "copies grams", "a long, b long, links long", _by_grams(threshold)),
                   "links")
    classes = components(exact)
    links = exact.groupBy(F.col("a").alias("text")).agg(F.sum("links").alias("links"))
    known = (texts.join(links, "text", "left")
             .join(classes.withColumnRenamed("node", "text"), "text", "left")
             .select("text", "copies", "least_id", "links",
                     F.coalesce("component", "text").alias("component")))
    least = known.groupBy("component").agg(F.min("least_id").alias("class_id"))
    known = known.join(least, "component").select(
        "text", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.select("doc_id", "text").join(known, "text", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each(docs: DataFrame, size: int = 5, threshold: float = 0.8,
                     recall: float = 0.99999) -> DataFrame:
    """The documents without copies and near copies, in the same columns.

    Every document that goes is similar to one that stays, and no two that stay are similar.
    Of texts with the same n-grams the one with the smallest id stays (NULL last); of rows
    that repeat both id and text one stays; texts without words stay.
    """
    keyed = docs.select(F.struct("*").alias("doc"), F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("hash")).alias("key"))
    rows, texts, sets = _candidates(
        keyed.select(F.col("key").alias("doc_id"), "doc.text"), size, threshold, recall)
    # A text stays once it comes before all that it is similar to, and those go.  The smallest
    # ids come first; after that the order is random, which settles long chains in a few rounds.
    left = stored(sets.join(texts.select("text", F.coalesce(F.expr("try_cast(least_id.doc_id AS long)"), F.lit(2**62))
                                         .alias("rank")), "text"), "undecided")
    gone = None
    while True:
        near = (_compared(left, "rank grams", "near long, rank long, text long", _least_similar(threshold))
                .groupBy("near").agg(F.min(F.struct("rank", "text")).alias("first")))
        judged = stored(left.join(near, F.col("text") == F.col("near"), "left").select(
            "bucket", "text", F.col("first.text").alias("first"),
            F.coalesce(F.struct("rank", "text") < F.col("first"), F.lit(True)).alias("stays")), "judged")
        staying = judged.where("stays").select(F.col("text").alias("first"))
        dropped = judged.where("NOT stays").join(staying, "first", "left_semi").select("text")
        gone = dropped if gone is None else gone.union(dropped)
        unsettled = judged.where("NOT stays").join(dropped, "text", "left_anti").select("bucket").distinct()
        left = stored(left.join(unsettled, "bucket", "left_semi").join(dropped, "text", "left_anti").drop("rank").join(
            judged.select("text", F.when(F.col("stays"), -2**62).otherwise(0).alias("rank")), "text"), "undecided")
        if left.isEmpty():
            break
    chosen = texts.join(gone, "text", "left_anti").select("text", F.col("least_id").alias("chosen"))
    extra = (rows.where("text IS NOT NULL").join(chosen, "text", "left")
             .where("chosen IS NULL OR doc_id <> chosen").select(F.col("doc_id").alias("key")).distinct())
    return keyed.join(extra, "key", "left_anti").dropDuplicates(["key"]).select("doc.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near copies of every document."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet"))
