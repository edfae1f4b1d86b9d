"""Token counts of texts under a unigram vocabulary, without building the tokens.

A text's blanks become word marks and each marked word is counted on its own.  An
Aho-Corasick automaton lists every vocabulary piece inside the distinct words of a
batch, and dynamic programming over their ends carries the best score and the number
of pieces on the best path.  Of equal scores the path whose last piece is longest
stays, as in the tokenizer itself.  Characters without a piece of their own cost ten
points more than the least likely piece and count as their UTF-8 bytes.

Results for odd input: a NULL or empty text has 0 tokens; repeated rows are counted
once each; other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from erp_marts.llm.workers import kept_for, slices

MARK = "▁"
UNKNOWN_PENALTY = 10.0

#: Words kept per worker; beyond it the cache starts anew, which only costs time.
CACHED_WORDS = 400_000

#: Bytes of text worked on at once, and characters of distinct words searched at once.
TEXT_BYTES = 4_000_000
CHUNK_CHARS = 300_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def default_model_path() -> str:
    """A vocabulary whose scores are merge ranks, not log probabilities: its counts compare texts
    with each other, but are not those of the model's own tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Counter:
    """Counts the pieces of words on their best paths."""

    def __init__(self, pieces: list[tuple[str, float]]) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, (piece, _) in enumerate(pieces):
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.scores = np.array([score for _, score in pieces])
        self.lengths = np.array([len(piece) for piece, _ in pieces])
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = float(self.scores.min()) - UNKNOWN_PENALTY
        self.words: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        cut = [self._marked(text) for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        batch: list[str] = []
        size = 0
        for word in {word for words in cut for word in words if word not in self.words}:
            batch.append(word)
            size += len(word)
            if size >= CHUNK_CHARS:
                self._learn(batch)
                batch, size = [], 0
        if batch:
            self._learn(batch)
        found = self.words.__getitem__
        return [sum(map(found, words)) for words in cut]

    @staticmethod
    def _marked(text: str) -> list[str]:
        """The words of a text; each begins with a mark."""
        if not text:
            return []
        text = text.replace(" ", MARK)
        return text[text[0] == MARK:].split(MARK)

    def _learn(self, words: list[str]) -> None:
        joined = MARK + MARK.join(words)
        sizes = np.array([len(word) + 1 for word in words])
        starts = np.cumsum(sizes) - sizes
        word_of = np.repeat(np.arange(len(words)), sizes)
        found = np.fromiter((x for hit in self.automaton.iter(joined) for x in hit), np.int64)
        end, piece = found[0::2] + 1, found[1::2]
        begin, score = end - self.lengths[piece], self.scores[piece]
        weight = np.ones(len(end), np.int64)
        inside = word_of[begin] == word_of[end - 1]
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        odd = [c for c in np.unique(codes).tolist() if chr(c) not in self.single]
        lone = np.flatnonzero(np.isin(codes, np.array(odd, np.uint32)))
        width = 1 + (codes[lone] > 0x7F) + (codes[lone] > 0x7FF) + (codes[lone] > 0xFFFF)
        begin = np.concatenate([begin[inside], lone])
        end = np.concatenate([end[inside], lone + 1])
        score = np.concatenate([score[inside], np.full(len(lone), self.unknown)])
        weight = np.concatenate([weight[inside], width])

        # Pieces by the distance of their end from the start of the word: all words advance together.
        reach = end - starts[word_of[end - 1]]
        order = np.lexsort((begin, end, reach))
        begin, end, score, weight = begin[order], end[order], score[order], weight[order]
        cuts = np.concatenate([[0], np.cumsum(np.bincount(reach))])
        best = np.zeros(len(joined) + 1)
        pieces = np.zeros(len(joined) + 1, np.int64)
        for low, high in zip(cuts[1:-1], cuts[2:], strict=True):
            b, e = begin[low:high], end[low:high]
            first = b == starts[word_of[b]]
            total = np.where(first, 0.0, best[b]) + score[low:high]
            number = np.where(first, 0, pieces[b]) + weight[low:high]
            heads = np.flatnonzero(np.concatenate([[True], e[1:] != e[:-1]]))
            top = np.repeat(np.maximum.reduceat(total, heads),
                            np.diff(np.concatenate([heads, [len(e)]])))
            chosen = np.flatnonzero(total == top)[::-1]  # of equal ones, the first is written last
            best[e[chosen]], pieces[e[chosen]] = total[chosen], number[chosen]
        self.words.update(zip(words, pieces[starts + sizes].tolist(), strict=True))


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and the number of tokens in ``text`` as ``n_tokens``."""
    # The vocabulary's size bounds what is broadcast.
    sent = docs.sparkSession.sparkContext.broadcast(read_pieces(model_path or default_model_path()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept_for(sent, Counter)
        for part in slices(batches, "text", TEXT_BYTES):
            counts = counter.count([x or "" for x in part.column("text").to_pylist()])
            yield pa.record_batch({"doc_id": part.column("doc_id"),
                                   "n_tokens": pa.array(counts, pa.int64())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
