"""SentencePiece encoding and decoding of whole texts with a merge-type (BPE) model.

A merge-type model joins the two neighbours that make the best-ranked piece until no
neighbours make one.  The same pieces are found here without merging the text.  An
Aho-Corasick automaton gives the longest piece from every place.  The encoder takes the
longest one that may follow the piece before it, goes on to shorter ones where it may not,
and steps back where none is left; a field of flags remembers the places from which no way
led on.  Whether two pieces may be neighbours is decided by undoing their merges, latest
first: they may not if a merge across their border would have come earlier.

Blanks become word marks, and no piece reaches over the start of a word, so each distinct
word is encoded once per worker.  Pieces of marks alone share one rank, the last; runs of
marks are therefore joined after the words, from the left.  Characters without a piece
become their UTF-8 bytes.

Results for odd input: a NULL or empty text has the begin and end ids alone and decodes to
an empty text; repeated rows are encoded once each; very long texts and words are encoded
whole; an empty table gives an empty one; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from erp_marts.llm.workers import kept_for, slices

MARK = "▁"

#: Words and pairs of neighbours kept per worker; beyond it the memory starts anew,
#: which only costs time.
CACHED_WORDS = 500_000
CACHED_PAIRS = 500_000

#: Bytes of text (or token ids) worked on at once.
TEXT_BYTES = 2_000_000

_UNITS = re.compile(f"{MARK}+[^{MARK}]*")
_PAIR = 1 << 32


@dataclass
class Vocabulary:
    """The pieces of a merge-type model, as the workers need them."""

    begin: int
    end: int
    unknown: int
    first_byte: int
    pieces: dict[int, str]
    marks: dict[int, int]  # ids of the pieces of so many marks and nothing else
    rank: dict[int, int] = field(default_factory=dict)  # -1 for single characters
    halves: dict[int, tuple[int, int]] = field(default_factory=dict)  # what a piece is merged from
    joined: dict[int, int] = field(default_factory=dict)  # rank of what two neighbours make


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces, ranks and merges of the model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = {i: model.id_to_piece(i) for i in normal}
    if any(MARK in piece.lstrip(MARK) for piece in pieces.values()):
        raise ValueError(f"{path} has pieces that reach over the start of a word")
    found = Vocabulary(model.bos_id(), model.eos_id(), model.unk_id(), model.piece_to_id("<0x00>"), pieces,
                       {len(piece): i for i, piece in pieces.items() if not piece.strip(MARK)})
    best = sorted((i for i in normal if i not in found.marks.values() or pieces[i] == MARK),
                  key=lambda i: -model.get_score(i))
    number = {pieces[i]: i for i in best}
    found.rank = {i: -1 if len(pieces[i]) == 1 else k for k, i in enumerate(best)}
    for i in best:
        piece = pieces[i]
        for cut in range(1, len(piece)):
            left, right = number.get(piece[:cut]), number.get(piece[cut:])
            if left is not None and right is not None:
                found.joined[left * _PAIR + right] = found.rank[i]
    by_rank = dict(enumerate(best))
    for i in best:
        if len(pieces[i]) > 1:
            parts = [number.get(c) for c in pieces[i]]
            while len(parts) > 2:
                ranks = [found.joined.get(a * _PAIR + b) if a is not None and b is not None else None
                         for a, b in zip(parts, parts[1:])]
                known = [r for r in ranks if r is not None]
                if not known:
                    break
                at = ranks.index(min(known))
                parts[at:at + 2] = [by_rank[min(known)]]
            if len(parts) == 2 and None not in parts:
                found.halves[i] = (parts[0], parts[1])
            else:
                del found.rank[i]  # no merge leads to this piece, so no text has it
    return found


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Codec:
    """Encoder and decoder of one worker."""

    def __init__(self, known: Vocabulary) -> None:
        import ahocorasick

        codecs.register_error("one_mark_per_byte", _one_mark_per_byte)
        self.known = known
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        number = {known.pieces[i]: i for i in known.rank}
        for piece, i in number.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.size = {i: len(known.pieces[i]) for i in known.rank}
        #: The next shorter piece that a piece starts with, or 0.
        self.shorter = {i: next((number[piece[:cut]] for cut in range(len(piece) - 1, 0, -1)
                                 if piece[:cut] in number), 0) for piece, i in number.items()}
        self.fitting: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}  # ids of known words, four bytes each
        self.runs: dict[int, list[int]] = {}
        self.surface = [b""] * (known.first_byte + 256)
        self.surface += [b""] * (max(known.pieces) + 1 - len(self.surface))
        for i, piece in known.pieces.items():
            self.surface[i] = piece.replace(MARK, " ").encode()
        for byte in range(256):
            self.surface[known.first_byte + byte] = bytes([byte])
        self.surface[known.unknown] = " ⁇ ".encode()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, begin and end included, as little-endian 32-bit integers."""
        cut = [self._cut(text) for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        for word in set(chain.from_iterable(cut)).difference(self.words):
            self.words[word] = array("I", self._tokens(word)).tobytes()
        begin, end = (array("I", [i]).tobytes() for i in (self.known.begin, self.known.end))
        found = self.words.__getitem__
        return [begin + b"".join(map(found, words)) + end for words in cut]

    @staticmethod
    def _cut(text: str) -> list[str]:
        """The words of a text without the mark that begins each of them."""
        if not text:
            return []
        words = text.replace(MARK, " ").split(" ")
        if "" in words:
            return [unit[1:] for unit in _UNITS.findall(MARK + MARK.join(words))]
        return words

    def _tokens(self, word: str) -> list[int]:
        """The pieces of a word with its marks, of which the first is left out of ``word``."""
        bare = word.lstrip(MARK)
        extra, tokens = len(word) - len(bare), self._pieces(MARK + bare)
        if extra:
            lone = tokens[0] == self.known.marks[1]
            tokens = self._marks(extra + lone) + tokens[lone:]
        return tokens

    def _marks(self, number: int) -> list[int]:
        """The pieces of a run of marks: of all neighbours that make a piece, the leftmost are joined."""
        if number not in self.runs:
            sizes = self.known.marks
            size, after = [1] * number, list(range(1, number + 1))
            before = list(range(-1, number - 1))
            agenda = [(at, at + 1, 2) for at in range(number - 1)] if 2 in sizes else []
            while agenda:
                left, right, total = heapq.heappop(agenda)
                if right >= number or after[left] != right or size[left] + size[right] != total:
                    continue
                size[left], size[right] = total, 0
                after[left] = after[right]
                if after[right] < number:
                    before[after[right]] = left
                for a, b in ((before[left], left), (left, after[left])):
                    if a >= 0 and b < number and size[a] + size[b] in sizes:
                        heapq.heappush(agenda, (a, b, size[a] + size[b]))
            self.runs[number] = [sizes[n] for n in size if n]
        return self.runs[number]

    def _pieces(self, word: str) -> list[int]:
        """The pieces of one word."""
        longest, size = [0] * len(word), self.size
        for last, piece in self.automaton.iter(word):
            longest[last - size[piece] + 1] = piece  # longer ones end later
        if 0 not in longest:
            return self._path(longest, 0, len(word))
        tokens: list[int] = []
        at = 0
        for odd in [i for i, piece in enumerate(longest) if not piece] + [len(word)]:
            tokens += self._path(longest, at, odd)
            tokens += [self.known.first_byte + byte for byte in word[odd:odd + 1].encode()]
            at = odd + 1
        return tokens

    def _path(self, longest: list[int], start: int, end: int) -> list[int]:
        """Pieces from ``start`` to ``end``, by longest matches and steps back."""
        size, shorter, fitting = self.size, self.shorter, self.fitting
        failed = bytearray(end - start + 1)  # marks the places from which no way leads to the end
        path: list[int] = []
        at = start
        piece = longest[at] if at < end else 0
        while at < end:
            last = path[-1] if path else 0
            while piece:
                to = at + size[piece]
                if not failed[to - start]:
                    if not last:
                        break
                    pair = last * _PAIR + piece
                    fits = fitting.get(pair)
                    if fits is None:
                        if len(fitting) >= CACHED_PAIRS:
                            fitting.clear()
                        fits = fitting[pair] = self._fit(last, piece)
                    if fits:
                        break
                piece = shorter[piece]
            if piece:
                path.append(piece)
                at = to
                piece = longest[at] if at < end else 0
            else:
                failed[at - start] = 1
                piece = path.pop()
                at -= size[piece]
        return path

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging both pieces' characters together would give these two pieces again."""
        rank, halves, joined = self.known.rank, self.known.halves, self.known.joined
        until = 2 * len(rank) + 2
        while True:
            # Of equal ranks the leftmost merge comes first: a merge over the border loses to
            # one inside the left piece and wins against one inside the right piece.
            across = joined.get(left * _PAIR + right)
            if across is not None and 2 * across < until:
                return False
            if rank[left] > rank[right]:
                until = 2 * rank[left]
                left = halves[left][1]
            elif rank[right] >= 0:
                until = 2 * rank[right] + 1
                right = halves[right][0]
            else:
                return True

    def decode(self, ids: list[int]) -> bytes:
        """The text that the ids stand for, in UTF-8."""
        parts = list(map(self.surface.__getitem__, ids))
        whole = b"".join(parts)
        first = next((i for i in ids if i not in (self.known.begin, self.known.end)), None)
        if first in self.known.pieces and whole[:1] == b" ":
            whole = whole[1:]  # encoding puts a mark before each text
        try:
            whole.decode()
            return whole
        except UnicodeDecodeError:
            return whole.decode("utf-8", "one_mark_per_byte").encode()


def _one_mark_per_byte(error: UnicodeError) -> tuple[str, int]:
    """Every byte that is no character becomes a replacement character of its own."""
    return "�" * (error.end - error.start), error.end


def _shared(spark: SparkSession, path: str | None) -> Callable[[], Codec]:
    """The codec of the worker that calls it; the vocabulary's size bounds what is broadcast."""
    sent = spark.sparkContext.broadcast(read_vocabulary(path or default_model_path()))

    return lambda: kept_for(sent, Codec)


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [text or "" for text in batch.column("text").to_pylist()]


def _id_type(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and the token ids of ``text`` as ``ids``, with begin and end ids."""
    codec = _shared(docs.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", TEXT_BYTES):
            ids = [np.frombuffer(x, "<i4") for x in codec().encode(_texts(part))]
            yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32()))})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {_id_type(docs)}, ids array<int>")


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and the text behind ``ids`` as ``text``."""
    codec = _shared(encoded.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "ids", TEXT_BYTES):
            texts = [codec().decode(ids or []).decode() for ids in part.column("ids").to_pylist()]
            yield pa.record_batch({"doc_id": part.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {_id_type(encoded)}, text string")


def round_trip(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encodes and decodes every text in one pass and returns digests of both sides.

    ``ids_sha256`` is taken over the ids as little-endian 32-bit integers,
    ``decoded_sha256`` over the decoded text in UTF-8.
    """
    codec = _shared(docs.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", TEXT_BYTES):
            ids = codec().encode(_texts(part))
            back = (codec().decode(np.frombuffer(x, "<i4").tolist()) for x in ids)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in back]})

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {_id_type(docs)}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"))
