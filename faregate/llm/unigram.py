"""Token counts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from faregate.llm.texts import WordMemory, text_rows

WORD_START = "▁"  # stands for a space as well
#: Parts of a text that no piece reaches across: spaces with the word after them, and each tab or new line.
SEGMENTS = re.compile(f"{WORD_START}+[^{WORD_START}\\t-\\f]*|[^{WORD_START}\\t-\\f]+|[\\t-\\f]")
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Number of pieces in the best split of a word, for a vocabulary of ``(piece, log-probability)``.

    Ties go as in unigram tokenizers: of splits with the same score, the one
    whose last piece starts first wins.  A character that is no piece costs
    the lowest score less a penalty, and counts as one piece for each of its UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.by_segment = WordMemory(self.count)

    def count(self, word: str) -> int:
        """Pieces of the best split; the score and the number of pieces are all that is carried along."""
        size = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        for end, match in self.matches.iter(word):  # longest first for each end
            ending[end].append(match)
        scores, pieces = [0.0] * (size + 1), [0] * (size + 1)
        for end, found in enumerate(ending, 1):
            best = None
            for length, score in found:
                total = score + scores[end - length]
                if best is None or total > best:
                    best, start = total, end - length
            if not found or found[-1][0] > 1:
                total = self.unknown + scores[end - 1]
                if best is None or total > best:
                    scores[end], pieces[end] = total, pieces[end - 1] + len(word[end - 1].encode())
                    continue
            scores[end], pieces[end] = best, pieces[start] + 1
        return pieces[size]

    def count_text(self, text: str | None) -> int:
        """Pieces of a whole text, white space included; a mark of a word's start is put before it."""
        if not text:
            return 0
        return sum(map(self.by_segment.__getitem__, SEGMENTS.findall(WORD_START + text.replace(" ", WORD_START))))


def load_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file, with log-probabilities by Zipf's law.

    The file lists its pieces from the most to the least frequent but holds
    no probabilities, so the piece at place r gets one in proportion to
    1 / (r + 1).  Control and unknown pieces are left out, and so are byte
    pieces, which only stand for characters that are no piece.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (place + 1) for place in range(len(pieces))))
    return [(piece, -math.log(place + 1) - total) for place, piece in enumerate(pieces)]


@lru_cache(maxsize=1)
def unigram_counter(path: str) -> UnigramCounter:
    """The counter of this worker, kept between tasks."""
    return UnigramCounter(load_vocabulary(path))


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens`` with one row per document.

    White space counts: spaces belong to the word after them or to pieces of
    several spaces, and each tab or new line is a byte of its own.
    A null or empty text has no tokens.  Repeated rows appear as often as
    they came, an empty table gives no rows, and other columns are ignored.
    ``vocabulary`` is the path of a sentencepiece file that every executor
    can read.  Its pieces must have spaces only at their start.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = unigram_counter(vocabulary).count_text
        for part, texts in text_rows(batches):
            yield pa.record_batch([part.column("doc_id"), pa.array(map(count, texts), pa.int64())],
                                  names=["doc_id", "n_tokens"])
    return docs.select("doc_id", "text").mapInArrow(run, StructType([docs.schema["doc_id"], StructField("n_tokens", LongType())]))
