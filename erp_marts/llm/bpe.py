"""Byte-level BPE encoding and decoding of whole texts.

Each task keeps an in-memory DuckDB database with the vocabulary and its merge
table.  A text is cut into words by the vocabulary's split pattern; the distinct
words of a batch become token-position rows, and a recursive query joins
neighbouring rows to the merge table and contracts each word's leftmost
minimum-rank pair until no pair is left.  Decoding joins the ids back to their
bytes and puts them together with an ordered aggregation, eight ids to a row.

Results for odd input: a NULL or empty text has no tokens and decodes to no
bytes; repeated rows are encoded once each; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from erp_marts.llm.workers import kept_for, slices

if TYPE_CHECKING:
    import duckdb

#: The split pattern of the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: Words kept per worker; beyond it the cache starts anew, which only costs time.
CACHED_WORDS = 400_000

#: Bytes of text worked on at once, and words encoded by one recursive query.
CHUNK_BYTES = 4_000_000
QUERY_WORDS = 15_000

#: Bytes from which a word counts as long.
LONG_WORD = 100

#: Neighbouring tokens in a row while decoding: fewer rows have to be sorted.
ROW_TOKENS = 8

#: Rows are tokens with their place in the batch; words are one place apart, so the row
#: at the end of a token is its neighbour in the same word.  Each step contracts the
#: leftmost pair of least rank in every word that has a pair.
_ENCODE = """
WITH RECURSIVE state(word, step, pos, size, token) AS (
  SELECT word, 0, pos, 1, token FROM start
  UNION ALL
  (WITH pairs AS (
     SELECT s.word, m.merged * 4294967296 + s.pos AS key, n.pos AS gone, n.size AS more
     FROM state s JOIN state n ON n.pos = s.pos + s.size
     JOIN merges m ON m.pair = s.token::BIGINT * 4294967296 + n.token
   ), best AS (
     SELECT word, min(key) % 4294967296 AS pos, (min(key) // 4294967296)::INTEGER AS merged,
            arg_min(gone, key) AS gone, arg_min(more, key) AS more
     FROM pairs GROUP BY word
   )
   SELECT s.word, s.step + 1, s.pos,
          CASE WHEN s.pos = b.pos THEN s.size + b.more ELSE s.size END,
          CASE WHEN s.pos = b.pos THEN b.merged ELSE s.token END
   FROM state s JOIN best b ON b.word = s.word WHERE s.pos <> b.gone)
)
SELECT s.word, s.token
FROM state s JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) l
  ON l.word = s.word AND l.step = s.step
ORDER BY s.pos
"""

#: The same for long words, such as a row of a thousand dashes, in fewer steps.  Where
#: the merged token cannot start a pair of lower rank (``calm``), all its places go in
#: one step, from the left and without overlap; the outcome is the same as one by one.
_ENCODE_LONG = """
WITH RECURSIVE state(word, step, pos, token) AS (
  SELECT word, 0, pos, token FROM start
  UNION ALL
  SELECT word, step + 1, pos, CASE WHEN taken THEN merged ELSE token END
  FROM (
    SELECT *, coalesce(lag(taken) OVER (PARTITION BY word ORDER BY pos), false) AS gone
    FROM (
      SELECT *, hit AND (n - coalesce(max(CASE WHEN NOT hit THEN n END)
                         OVER (PARTITION BY word ORDER BY pos), 0)) % 2 = 1 AS taken
      FROM (
        SELECT *, coalesce(merged = least AND (calm OR pos = first_pos), false) AS hit
        FROM (
          SELECT *, min(merged) OVER (PARTITION BY word) AS least,
                 arg_min(pos, merged * 4294967296 + pos) OVER (PARTITION BY word) AS first_pos
          FROM (
            SELECT s.word, s.step, s.pos, s.token, s.n, m.merged, m.calm
            FROM (SELECT *, row_number() OVER w AS n, lead(token) OVER w AS after
                  FROM state WINDOW w AS (PARTITION BY word ORDER BY pos)) s
            LEFT JOIN merges m ON m.pair = s.token::BIGINT * 4294967296 + s.after
          )
        ) WHERE least IS NOT NULL
      )
    )
  ) WHERE NOT gone
)
SELECT word, token FROM state
QUALIFY step = max(step) OVER (PARTITION BY word) ORDER BY word, pos
"""

_DECODE = f"""
SELECT text, string_agg({" || ".join(f"v{k}.hex" for k in range(ROW_TOKENS))}, '' ORDER BY pos) AS hex
FROM ids {" ".join(f"JOIN vocabulary v{k} ON v{k}.token = t{k}" for k in range(ROW_TOKENS))}
GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token bytes from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens that joins to a token, with ``calm`` as used by the encoder."""
    rows = [(ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items() for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks]
    left, right, merged = (np.array(x, dtype=np.int64) for x in zip(*rows, strict=True))
    size = max(ranks.values()) + 1
    lowest = np.full(size, size)
    np.minimum.at(lowest, left, merged)
    np.minimum.at(lowest, right, merged)
    return pa.table({"pair": left << 32 | right, "merged": merged.astype(np.int32),
                     "calm": lowest[merged] > merged})


class Codec:
    """Encoder and decoder of one worker, backed by its own DuckDB connection."""

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table) -> None:
        import regex

        self.ranks, self.merges = ranks, merges
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words: dict[str, bytes] = {}  # ids of known words, four bytes each
        self.decimals = [str(i).encode() for i in range(max(ranks.values()) + 1)]
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)

    @cached_property
    def db(self) -> duckdb.DuckDBPyConnection:
        """The database with the merge table and the vocabulary."""
        import duckdb

        db = duckdb.connect(config={"threads": 1, "memory_limit": "350MB"})
        db.register("given_merges", self.merges)
        db.register("given_tokens", pa.table({  # -1 fills up the last row of a text
            "token": pa.array([-1, *self.ranks.values()], pa.int32()),
            "hex": pa.array(["", *(token.hex() for token in self.ranks)])}))
        db.execute("CREATE TABLE merges AS SELECT * FROM given_merges")
        db.execute("CREATE TABLE vocabulary AS SELECT * FROM given_tokens")
        return db

    def rest(self) -> None:
        """Gives the database's memory back until it is needed again; known words stay."""
        if "db" in self.__dict__:
            self.__dict__.pop("db").close()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        cut = [self.split(text) for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        self._learn(set(chain.from_iterable(cut)).difference(self.words))
        found = self.words.__getitem__
        return [np.frombuffer(b"".join(map(found, words)), np.int32) for words in cut]

    def _learn(self, words: set[str]) -> None:
        short: list[tuple[str, bytes]] = []
        long: list[tuple[str, bytes]] = []
        for word in words:
            raw = word.encode("utf-8")
            if (rank := self.ranks.get(raw)) is not None:
                self.words[word] = np.int32(rank).tobytes()
            else:
                (short if len(raw) <= LONG_WORD else long).append((word, raw))
        for at in range(0, len(short), QUERY_WORDS):
            self._contract(_ENCODE, short[at:at + QUERY_WORDS])
        for one in long:
            self._contract(_ENCODE_LONG, [one])

    def _contract(self, query: str, todo: list[tuple[str, bytes]]) -> None:
        lengths = np.array([len(raw) for _, raw in todo])
        places = np.arange(lengths.sum()) + np.repeat(np.arange(len(todo)), lengths)
        start = pa.table({
            "word": np.repeat(np.arange(len(todo), dtype=np.int32), lengths), "pos": places,
            "token": self.byte_ids[np.frombuffer(b"".join(raw for _, raw in todo), np.uint8)]})
        self.db.register("start", start)
        rows = self.db.execute(query).fetchnumpy()
        self.db.unregister("start")
        cuts = 4 * np.searchsorted(np.asarray(rows["word"]), np.arange(len(todo) + 1))
        ids = np.asarray(rows["token"], np.int32).tobytes()
        for (word, _), at, to in zip(todo, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            self.words[word] = ids[at:to]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """Bytes that each list of ids stands for."""
        lengths = np.array([len(x) for x in ids], dtype=np.int64)
        if not lengths.sum():
            return [b""] * len(ids)
        rows = -(-lengths // ROW_TOKENS)
        first = np.cumsum(rows) - rows
        shift = first * ROW_TOKENS - (np.cumsum(lengths) - lengths)
        tokens = np.full(rows.sum() * ROW_TOKENS, -1, np.int32)
        tokens[np.arange(lengths.sum()) + np.repeat(shift, lengths)] = np.concatenate(ids)
        self.db.register("ids", pa.table({
            "text": np.repeat(np.arange(len(ids), dtype=np.int32), rows),
            "pos": np.arange(rows.sum(), dtype=np.int32)}
            | {f"t{k}": tokens[k::ROW_TOKENS].copy() for k in range(ROW_TOKENS)}))
        found = dict(self.db.execute(_DECODE).fetchall())
        self.db.unregister("ids")
        return [bytes.fromhex(found.get(i, "")) for i in range(len(ids))]

    def digest(self, ids: np.ndarray) -> str:
        """SHA-256 of the decimal ids joined by commas."""
        return hashlib.sha256(b",".join(map(self.decimals.__getitem__, ids.tolist()))).hexdigest()


def _shared(spark: SparkSession, ranks_path: str | None) -> Callable[[], Codec]:
    """The codec of the worker that calls it; the vocabulary's size bounds what is broadcast."""
    ranks = read_ranks(ranks_path or default_ranks_path())
    sent = spark.sparkContext.broadcast((ranks, merge_table(ranks)))
    return lambda: kept_for(sent, lambda value: Codec(*value))


def _parts(batches: Iterator[pa.RecordBatch], column: str, codec: Callable[[], Codec]) -> Iterator[pa.RecordBatch]:
    """The batches in parts to work on; after the last one the codec rests, as its worker may idle."""
    used = False
    for part in slices(batches, column, CHUNK_BYTES):
        used = True
        yield part
    if used:
        codec().rest()


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [x or "" for x in batch.column("text").to_pylist()]


def encode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id`` and the token ids of ``text`` as ``ids``."""
    codec = _shared(docs.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, "text", codec):
            ids = codec().encode(_texts(part))
            yield pa.record_batch({"doc_id": part.column("doc_id"),
                                   "ids": pa.array(ids, pa.list_(pa.int32()))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id`` and the bytes behind ``ids`` as ``content``."""
    codec = _shared(encoded.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, "ids", codec):
            ids = [np.array(x or [], dtype=np.int32) for x in part.column("ids").to_pylist()]
            yield pa.record_batch({"doc_id": part.column("doc_id"),
                                   "content": pa.array(codec().decode(ids), pa.binary())})

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {id_type}, content binary")


def round_trip(docs: DataFrame, ranks_path: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Encodes and decodes every text in one pass and returns digests of both sides.

    ``ids_sha256`` is taken over the decimal ids joined by commas, ``decoded_sha256``
    over the decoded bytes.  With ``keep_ids`` the token ids follow as ``ids``.
    """
    codec = _shared(docs.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, "text", codec):
            ids = codec().encode(_texts(part))
            back = codec().decode(ids)
            kept = {"ids": pa.array(ids, pa.list_(pa.int32()))} if keep_ids else {}
            yield pa.record_batch({
                "doc_id": part.column("doc_id"),
                "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids_sha256": [codec().digest(x) for x in ids],
                "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in back]} | kept)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
        + ", ids array<int>" * keep_ids)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"))
