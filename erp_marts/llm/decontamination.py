"""Search of benchmark passages in documents, copied or reworded.

Benchmark passages become TF-IDF vectors over their own words, with word weights counted
over all documents.  For each group of passages a randomised singular value decomposition,
summed over the passages' partitions, gives a latent space with a dimension for every passage,
so none of them is blurred by the others.  Windows of every document are projected into these
spaces, and pairs of window and passage that are not far apart are candidates.  A candidate
counts if the longest common subsequence of words covers most of the passage, or a good part
of it together with the passage's answer, its last sentence.

Words are compared without case and punctuation.  Results for odd input: NULL or empty
texts and passages match nothing; repeated rows match alike; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erp_marts.llm import hashes
from erp_marts.llm.workers import slices, text_bytes

#: Passages that share a latent space, and the dimensions it has besides one for each of them.
#: With fewer dimensions than passages, copies of the less weighty ones would not be found.
GROUP_PASSAGES = 256
EXTRA_DIMENSIONS = 16

#: Words of a window; windows start every ``STEP`` words.
WINDOW = 32
STEP = 8

#: Least cosine of a candidate, and the least part of a passage's weight in its window.  Both are
#: low, since a reworded copy may lack just the rare words that weigh most.
MIN_COSINE = 0.1
MIN_WEIGHT = 0.25

#: The weight of a word that every document has.
LEAST_WEIGHT = 0.1

#: Least share of a passage's words in common order, and what is enough with the answer.
MIN_COMMON = 0.8
MIN_COMMON_WITH_ANSWER = 0.6

#: Passages searched in one pass over the documents; it bounds what is sent to executors.
BLOCK_PASSAGES = 5_000

#: Text worked on at once, and steps whose windows are compared at once.  Together they bound a
#: worker's memory, however long a text is or how many dimensions there are.
TEXT_BYTES = 500_000
BLOCK_STEPS = 8_192

#: A blank for every ASCII character but letters and digits.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32


class Index(NamedTuple):
    """What a task needs to search one group of passages."""

    words: np.ndarray  #: sorted hashes of the passages' words
    weights: np.ndarray  #: weight of each word, and 0 for all others
    basis: np.ndarray  #: latent coordinates of each word, and zeros for all others
    ids: list  #: id of each passage
    passages: list[np.ndarray]  #: word hashes of each passage
    answers: list[np.ndarray]  #: word hashes of each passage's last sentence
    latent: np.ndarray  #: unit vector of each passage
    least_product: np.ndarray  #: least product of a window and each unit vector


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    return hashes.words(_PLAIN[data], offsets)


def _places(known: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Place of each word among the known ones, or one past the last."""
    at = np.searchsorted(known, found)
    at[at == len(known)] = 0
    return np.where(known[at] == found, at, len(known))


def _document_frequencies(docs: DataFrame, known: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each known word occurs, and the number of documents."""
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(sent.value) + 1
        counts = np.zeros(size, np.int64)
        for part in slices(batches, "text", TEXT_BYTES):
            found, before = _words(part.column("text"))
            counts[-1] += part.num_rows
            at = _places(sent.value, found)
            owner = np.repeat(np.arange(part.num_rows), np.diff(before))
            keys = np.unique((owner * size + at)[at < size - 1])
            counts += np.bincount(keys % size, minlength=size)
        some = np.flatnonzero(counts)
        yield pa.record_batch({"word": pa.array(some, pa.int64()), "n": pa.array(counts[some], pa.int64())})

    sums = (docs.select("text").mapInArrow(run, "word long, n long").groupBy("word")
            .agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(len(known) + 1, np.int64)
    counts[sums["word"]] = sums["n"]
    return counts[:-1], int(counts[-1])


def _latent_basis(passages: DataFrame, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """An orthonormal basis of all directions of the passages' TF-IDF matrix.

    Each round multiplies the matrix and its transpose with the last basis: partitions
    add up the products of their own passages, and Spark the partitions.
    """
    width = min(len(known), passages.count() + EXTRA_DIMENSIONS)
    basis = np.random.default_rng(7).standard_normal((len(known), width)).astype(np.float32)
    for _ in range(2):
        sent = passages.sparkSession.sparkContext.broadcast((known, weights, basis))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known, weights, basis = sent.value
            total = np.zeros_like(basis)
            for batch in batches:
                found, before = _words(batch.column("text"))
                at = _places(known, found)
                for low, high in zip(before[:-1], before[1:], strict=True):
                    own = at[low:high]
                    np.add.at(total, own, weights[own, None] * (weights[own] @ basis[own]))
            some = np.flatnonzero(total.any(1))
            yield pa.record_batch({"word": pa.array(some, pa.int64()),
                                   "row": pa.array(list(total[some]), pa.list_(pa.float32()))})

        added = F.aggregate(F.collect_list("row"), F.array_repeat(F.lit(0.0), width).cast("array<float>"),
                            lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
        sums = (passages.select("text").mapInArrow(run, "word long, row array<float>")
                .groupBy("word").agg(added.alias("row")).toPandas())
        product = np.zeros(basis.shape)
        product[sums["word"]] = np.stack(sums["row"])
        basis = np.linalg.qr(product)[0].astype(np.float32)
    return basis


def build_indexes(docs: DataFrame, passages: DataFrame) -> list[Index]:
    """Indexes of ``item_id`` and ``text`` of one block of passages; none if they have no words."""
    rows = passages.toPandas().dropna(subset=["text"])
    known = np.unique(_words(pa.array(rows["text"].astype(str), pa.string()))[0])
    if not len(known):
        return []
    frequency, total = _document_frequencies(docs, known)
    # Words of all documents still count a little: in a small corpus there may be no others.
    weights = np.log((total + 1) / (frequency + 1)).clip(LEAST_WEIGHT).astype(np.float32)
    groups = [rows[low:low + GROUP_PASSAGES] for low in range(0, len(rows), GROUP_PASSAGES)]
    indexes = [_group_index(docs.sparkSession, group, known, weights) for group in groups]
    return [index for index in indexes if index is not None]


def _group_index(spark: SparkSession, rows: pd.DataFrame, known: np.ndarray, weights: np.ndarray) -> Index | None:
    """Index of one group of passages, given the weights of all known words."""
    found, before = _words(pa.array(rows["text"].astype(str), pa.string()))
    if not len(found):
        return None
    parts = np.split(found, before[1:-1])
    last = [text.rstrip(" .!?\n").replace("!", ".").replace("?", ".").rpartition(".")[2] for text in rows["text"]]
    ends = _words(pa.array(last, pa.string()))
    own = np.unique(found)
    weights = np.append(weights[np.searchsorted(known, own)], np.float32(0))
    basis = _latent_basis(spark.createDataFrame([(text,) for text in rows["text"]], "text string"), own, weights)
    basis = np.append(basis, np.zeros((1, basis.shape[1]), np.float32), 0)
    basis *= weights[:, None]
    latent = np.stack([basis[_places(own, words)].sum(0) for words in parts])
    length = np.maximum(np.linalg.norm(latent, axis=1), 1e-9)
    covered = np.minimum(1, WINDOW / np.diff(before).clip(1))
    return Index(own, weights, basis, rows["item_id"].tolist(), parts, np.split(ends[0], ends[1][1:-1]),
                 latent / length[:, None], MIN_WEIGHT * length * covered)


def common_share(passage: np.ndarray, region: np.ndarray) -> float:
    """Length of the longest common subsequence as a share of the passage (bit-parallel)."""
    masks: dict[int, int] = {}
    for i, word in enumerate(passage.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    row = full
    for word in region.tolist():
        if mask := masks.get(word):
            row = (row + (row & mask) | row & ~mask) & full
    return (len(passage) - row.bit_count()) / max(len(passage), 1)


def _contains(region: np.ndarray, words: np.ndarray) -> bool:
    """Whether the words stand in the region one after another."""
    if not 0 < len(words) <= len(region):
        return False
    views = np.lib.stride_tricks.sliding_window_view(region, len(words))
    return bool((views == words).all(1).any())


def _near_passages(index: Index, at: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray,
                   low: int) -> tuple[np.ndarray, np.ndarray]:
    """Steps from ``low`` on, up to a block of them, with each passage that their window is near to."""
    # The windows of a block's last steps reach into the next block.
    block = slice(low, low + BLOCK_STEPS + WINDOW // STEP - 1)
    starts, ends, owner = starts[block], ends[block], owner[block]
    # Coordinates of each step's words, one word of all steps at a time.
    sums = np.zeros((len(starts), index.basis.shape[1]), np.float32)
    for k in range(STEP):
        sums += index.basis[at[np.where(starts + k < ends, starts + k, len(at) - 1)]]
    windows = sums[:BLOCK_STEPS].copy()
    for k in range(1, WINDOW // STEP):
        same = np.flatnonzero(owner[k:] == owner[:-k])
        same = same[same < len(windows)]
        windows[same] += sums[same + k]
    length = np.maximum(np.linalg.norm(windows, axis=1), 1e-9)
    product = windows @ index.latent.T
    place, item = np.nonzero(product >= index.least_product)
    close = product[place, item] >= MIN_COSINE * length[place]
    return low + place[close], item[close]


def _search(index: Index, found: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """Text, passage, first word and common share of every match."""
    counts = np.diff(before)
    steps = -(-counts // STEP)
    first_step = np.concatenate([[0], np.cumsum(steps)])
    owner = np.repeat(np.arange(len(counts)), steps)
    starts = before[owner] + (np.arange(first_step[-1]) - first_step[owner]) * STEP
    if not len(starts):
        return
    # Past a text's end all coordinates are zeros.
    at = np.append(_places(index.words, found), len(index.words))
    ends = before[owner + 1]
    near = [_near_passages(index, at, starts, ends, owner, low) for low in range(0, len(starts), BLOCK_STEPS)]
    place, item = (np.concatenate(part) for part in zip(*near, strict=True))
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for p, i in zip(place.tolist(), item.tolist(), strict=True):
        passage, text = index.passages[i], int(owner[p])
        low = max(int(before[text]), int(starts[p]) - len(passage) // 2)
        region = found[low:min(int(before[text + 1]), int(starts[p]) + WINDOW + len(passage))]
        share = common_share(passage, region)
        if share >= MIN_COMMON or share >= MIN_COMMON_WITH_ANSWER and _contains(region, index.answers[i]):
            best[text, i] = max(best.get((text, i), (0.0, 0)), (share, int(starts[p]) - int(before[text])))
    for (text, i), (share, at_word) in best.items():
        yield text, i, at_word, share


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``at_word`` and ``common`` of every passage found in a document."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.lower("text").alias("text"))
    benchmark = benchmark.select("item_id", F.lower("text").alias("text"))
    blocks = -(-benchmark.count() // BLOCK_PASSAGES)
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, at_word long, common double"
    result = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        indexes = build_indexes(docs, own)
        if not indexes:
            continue
        sent = spark.sparkContext.broadcast(indexes)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text", TEXT_BYTES):
                words = _words(part.column("text"))
                for index in sent.value:
                    matches = list(_search(index, *words))
                    if matches:
                        text, item, place, share = zip(*matches, strict=True)
                        yield pa.record_batch({
                            "doc_id": part.column("doc_id").take(pa.array(text)),
                            "item_id": [index.ids[i] for i in item],
                            "at_word": pa.array(place, pa.int64()), "common": pa.array(share, pa.float64())})

        result = result.union(docs.mapInArrow(run, schema))
    return result


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage was found, in the same columns.

    Documents are told apart by id and text, so missing and repeated ids do no harm.
    """
    keyed = docs.select(F.struct("*").alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key"))
    found = leaked_passages(keyed.select(F.col("key").alias("doc_id"), "doc.text"), benchmark)
    return keyed.join(found.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("doc.*")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in all documents."""
    return leaked_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/benchmark.parquet"))
