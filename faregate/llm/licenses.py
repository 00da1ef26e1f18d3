"""Licence notices in texts: winnowed fingerprints find candidates, banded alignment measures them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from faregate.llm.texts import text_rows

GRAM = 3
WINDOW = 2
BAND = 8
MIN_COVERAGE = 0.8

_WORD = regex.compile(r"[a-z0-9\x80-\U0010ffff]+", regex.IGNORECASE)
#: Lower-cases A-Z and turns all other ASCII characters but digits into spaces.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def plain_words(text: str) -> list[bytes]:
    return text.encode().translate(_PLAIN).split()


class LicenseIndex:
    """An inverted index from winnowed word trigrams to the templates and places that hold them."""

    def __init__(self, templates: dict[str, str]):
        self.names = list(templates)
        self.vocabulary: dict[bytes, int] = {}
        self.templates: list[list[int]] = []
        self.exact: list[list[tuple[int, list[int]]]] = []  # places and words of the parts in square brackets
        for text in templates.values():
            words, exact = [], []
            for number, part in enumerate(regex.split(r"[\[\]]", text)):
                ids = [self.vocabulary.setdefault(word, len(self.vocabulary) + 1) for word in plain_words(part)]
                if number % 2:
                    exact.append((len(words), ids))
                words += ids
            self.templates.append(words)
            self.exact.append(exact)
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, words in enumerate(self.templates):
            for place, gram in self.winnow(np.array(words, np.int64)):
                self.places[gram].append((number, place))

    @staticmethod
    def winnow(words: np.ndarray) -> list[tuple[int, int]]:
        """Places and hashes of the least gram in each window, without grams that hold unknown words (0).

        Any run of GRAM + WINDOW - 1 words that two texts share gives both at least one same fingerprint.
        """
        if len(words) < GRAM:
            return []
        known = np.logical_and.reduce([words[i:len(words) - GRAM + 1 + i] > 0 for i in range(GRAM)])
        starts = np.flatnonzero(known)
        if not len(starts):
            return []
        packed = np.zeros(len(starts), np.uint64)
        for i in range(GRAM):
            packed = packed << np.uint64(21) | words[starts + i].astype(np.uint64)
        hashes = np.full(len(words) - GRAM + 1, np.iinfo(np.uint64).max)
        hashes[starts] = packed * np.uint64(0x9E3779B97F4A7C15)
        windows = np.lib.stride_tricks.sliding_window_view(hashes, min(WINDOW, len(hashes)))
        chosen = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
        chosen = chosen[known[chosen]]
        return list(zip(chosen.tolist(), hashes[chosen].tolist()))

    @staticmethod
    def stands_at(words: list[int], part: list[int], place: int) -> tuple[int, int] | None:
        """Start and end of a run of words in a text, the nearest within BAND words of a place."""
        for start in sorted(range(max(0, place - BAND), place + BAND + 1), key=lambda at: abs(at - place)):
            if words[start:start + len(part)] == part:
                return start, start + len(part)
        return None

    def find(self, text: str | None) -> list[tuple[str, float, int, int, int]]:
        """``(name, coverage, matched words, start, end)`` of each notice, the best one where several overlap."""
        words = plain_words(text) if text else []
        get = self.vocabulary.get
        ids = np.fromiter((get(word, 0) for word in words), np.int64, len(words))
        hits = defaultdict(set)
        for place, gram in self.winnow(ids):
            for number, at in self.places.get(gram, ()):
                hits[number].add(place - at)
        if not hits:
            return []
        found, plain = [], ids.tolist()
        for number, offsets in hits.items():
            template, reached = self.templates[number], None
            for offset in sorted(offsets):
                if reached is not None and offset <= reached + BAND:
                    continue  # the band around an earlier offset covers it
                reached = offset
                exact = [self.stands_at(plain, part, place + offset) for place, part in self.exact[number]]
                if None in exact:
                    continue
                matched, first, last = align(template, ids, offset)
                if matched >= MIN_COVERAGE * len(template) and all(first <= a and b <= last + 1 for a, b in exact):
                    found.append((matched / len(template), matched, self.names[number], first, last))
        spans = [m.span() for m in _WORD.finditer(text)] if found else []
        taken: list[tuple[int, int]] = []
        best = []
        for coverage, matched, name, first, last in sorted(found, key=lambda f: (-f[1], -f[0], f[2], f[3])):
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                best.append((name, coverage, matched, spans[first][0], spans[last][1]))
        return sorted(best, key=lambda row: row[3])


def align(template: list[int], ids: np.ndarray, offset: int) -> tuple[int, int, int]:
    """Longest common subsequence of a template and the text within BAND words of a diagonal.

    Returns the number of matched words and the first and last matched place in the text.
    """
    size = 2 * BAND + 1
    row = [(0, -1, -1)] * (size + 1)  # by text place less the diagonal, with the first and last matched places
    total = len(ids)
    for at, word in enumerate(template):
        base, fresh = at + offset - BAND, []
        for k in range(size):
            place = base + k
            here = row[k + 1]  # skip the template's word
            if k and fresh[-1][0] > here[0]:
                here = fresh[-1]  # skip the text's word
            if 0 <= place < total and ids[place] == word:
                count, first, _ = row[k]
                if count + 1 > here[0]:
                    here = (count + 1, place if first < 0 else first, place)
            fresh.append(here)
        row = [*fresh, fresh[-1]]
    return max(row, key=lambda cell: cell[0])


def license_notices(docs: DataFrame, templates: dict[str, str]) -> DataFrame:
    """``doc_id, license, coverage, matched_words, start, stop`` with one row per notice in a document.

    ``coverage`` is the share of the template's words that the text holds in
    order, at least MIN_COVERAGE, and its words in square brackets must stand
    in the text unchanged; ``start`` and ``stop`` are code points with
    an exclusive end.  Where notices overlap, the one with most matched words
    is reported.  Null and empty texts have none.  The templates go to every
    task, so they must stay few and short.
    """
    schema = StructType([docs.schema["doc_id"], StructField("license", StringType()), StructField("coverage", DoubleType()),
                         StructField("matched_words", LongType()), StructField("start", LongType()), StructField("stop", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(templates)
        for part, texts in text_rows(batches):
            rows = [(row, *notice) for row, text in enumerate(texts) for notice in index.find(text)]
            if rows:
                row, *values = zip(*rows)
                yield pa.record_batch([part.column("doc_id").take(pa.array(row, pa.int64())),
                                       *[pa.array(v, t) for v, t in zip(values, (pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64()))]],
                                      names=schema.names)
    return docs.select("doc_id", "text").mapInArrow(run, schema)
