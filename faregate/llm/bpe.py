"""Byte-level BPE encoding by speculation: longest matches first, checked pair by pair."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from faregate.llm.packing import byte_characters
from faregate.llm.texts import text_rows

#: White space as the tokenizer's pattern understands it.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level tokenizers split a text into words.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _WHITE + r"\p{L}\p{N}]+|["
                + _WHITE + r"]+(?![^" + _WHITE + r"])|[" + _WHITE + r"]+")


class SpeculativeBpe:
    """Exact BPE ids and their decoding, from a tokenizer file.

    A split of a word into tokens is what BPE gives if and only if every
    token encodes to itself and every two neighbours, taken alone, encode to
    themselves.  So the longest matches are proposed for many words at once,
    each distinct pair of neighbours is judged once, and only words with a
    failing pair are merged step by step.
    """

    def __init__(self, path: str, limit: int = 500_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        characters = {character: byte for byte, character in enumerate(byte_characters())}
        vocabulary = spec["model"]["vocab"]
        as_bytes = {token: bytes(characters[c] for c in token) for token in vocabulary}
        self.ids = {as_bytes[token]: number for token, number in vocabulary.items()}
        self.texts = {number: token for token, number in self.ids.items()}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): rank << 32 | vocabulary[a + b] for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.texts |= {number: token.encode() for token, number in self.special.items()}
        self.longest = max(map(len, self.ids))
        self.words = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.limit = limit

    def merge(self, word: bytes) -> list[int]:
        """Token ids of a word by exact merging, the lowest-ranked leftmost pair first.

        Pairs wait in a heap and tokens know their neighbours, so the time hardly grows faster than the word.
        """
        parts = [self.ids[word[i:i + 1]] for i in range(len(word))]
        rank, end = self.merges.get, len(parts)  # a merge is its rank and, in the low 32 bits, its result
        waiting = [(merge, at) for at, pair in enumerate(zip(parts, parts[1:])) if (merge := rank(pair)) is not None]
        heapq.heapify(waiting)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        while waiting:
            merge, at = heapq.heappop(waiting)
            right = after[at]
            if right >= end or rank((parts[at], parts[right])) != merge:
                continue  # one of the two has been merged with another since
            parts[at], parts[right] = merge & 0xFFFFFFFF, -1
            after[at] = following = after[right]
            if following < end:
                before[following] = at
                if (merge := rank((parts[at], parts[following]))) is not None:
                    heapq.heappush(waiting, (merge, at))
            if (left := before[at]) >= 0 and (merge := rank((parts[left], parts[at]))) is not None:
                heapq.heappush(waiting, (merge, left))
        return [part for part in parts if part >= 0]

    def propose(self, word: bytes) -> list[int]:
        """Token ids by greedy longest match."""
        ids, found, at, end = self.ids, [], 0, len(word)
        while at < end:
            stop = min(end, at + self.longest)
            while (token := ids.get(word[at:stop])) is None:
                stop -= 1
            found.append(token)
            at = stop
        return found

    def _fits(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay as they are; the end of a word is token -1."""
        if right < 0:
            return self.merge(self.texts[left]) == [left]
        return self.merge(self.texts[left] + self.texts[right]) == [left, right]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of many distinct words at once."""
        raw = [word.encode() for word in words]
        proposed = [self.propose(word) for word in raw]
        sizes = np.fromiter(map(len, proposed), np.int64, len(proposed))
        ends = np.cumsum(sizes)
        tokens = np.fromiter((t for word in proposed for t in word), np.int64, int(ends[-1]))
        following = np.append(tokens[1:], -1)
        following[ends - 1] = -1
        pairs, place = np.unique(tokens << 32 | following + 1, return_inverse=True)
        for pair in pairs.tolist():
            if pair not in self.pairs:
                self.pairs[pair] = self._fits(pair >> 32, (pair & 0xFFFFFFFF) - 1)
        fits = np.fromiter(map(self.pairs.__getitem__, pairs.tolist()), bool, len(pairs))[place]
        right = np.logical_and.reduceat(fits, ends - sizes)
        packed = tokens.astype("<u4").tobytes()
        return [packed[4 * (end - size):4 * end] if good else np.array(self.merge(word), "<u4").tobytes()
                for word, end, size, good in zip(raw, ends.tolist(), sizes.tolist(), right.tolist())]

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text; the special tokens' own strings become their ids."""
        split = self.words.findall
        pieces = [[None if part in self.special else split(part) for part in self.specials.split(text)]
                  if self.special and "<|" in text else [split(text)] for text in (t or "" for t in texts)]
        new = {word for parts in pieces for part in parts if part for word in part} - self.known.keys()
        if len(self.known) + len(new) > self.limit:
            self.known = {}
            new = {word for parts in pieces for part in parts if part for word in part}
        if new:
            listed = list(new)
            self.known.update(zip(listed, self.encode_words(listed)))
        if len(self.pairs) > self.limit:
            self.pairs = {}
        known = self.known.__getitem__
        found = []
        for text, parts in zip(texts, pieces):
            if len(parts) == 1 and parts[0] is not None:
                found.append(b"".join(map(known, parts[0])))
                continue
            specials = iter(self.specials.findall(text))
            found.append(b"".join(self.special[next(specials)].to_bytes(4, "little") if part is None
                                  else b"".join(map(known, part)) for part in parts))
        return found

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are not valid UTF-8 become replacement characters."""
        return b"".join(map(self.texts.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=1)
def speculative_bpe(path: str) -> SpeculativeBpe:
    """The encoder of this worker, kept between tasks."""
    return SpeculativeBpe(path)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids`` with one row per document; ``ids`` holds little-endian unsigned 32-bit numbers.

    A null or empty text has no ids.  Repeated rows appear as often as they
    came, an empty table gives no rows, and other columns are ignored.
    ``tokenizer`` is the path of a byte-level BPE file that every executor can read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = speculative_bpe(tokenizer)
        for part, texts in text_rows(batches, 250):
            yield pa.record_batch([part.column("doc_id"), pa.array(encoder.encode_batch(texts), pa.binary())],
                                  names=["doc_id", "ids"])
    return docs.select("doc_id", "text").mapInArrow(run, StructType([docs.schema["doc_id"], StructField("ids", BinaryType())]))


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to the rows of :func:`encode_texts`; null ids decode to an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = speculative_bpe(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                part = batch.slice(start, 250)
                yield part.append_column("decoded", pa.array(
                    [encoder.decode(ids or b"") for ids in part.column("ids").to_pylist()], pa.string()))
    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
