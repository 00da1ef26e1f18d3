"""Shared reading of text tables, and per-worker memories of words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.session import fresh_folder, prepare_session

#: Regular expression class of the six ASCII white-space characters that separate words.
SPACE = r"[\x20\x09-\x0D]"
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_PRIMES = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]


def read_llm_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of texts, vectors or labels."""
    prepare_session(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a new folder that all executors share and read them back, which cuts their lineage."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: str | None) -> list[bytes]:
    """UTF-8 words between runs of ASCII white space; ``bytes.split`` splits on exactly those six characters."""
    return text.encode().split() if text else []


def turn(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes << np.uint64(bits) | hashes >> np.uint64(64 - bits)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH64 of many slices of one buffer of bytes; those of under 32 bytes are worked out together."""
    p1, p2, p3, p4, p5 = _PRIMES
    padded = np.append(data, np.zeros(8, np.uint8))
    eight, four = (np.ndarray(len(data) + 1, kind, padded, strides=(1,)) for kind in ("<u8", "<u4"))
    found, at = (ends - starts).astype(np.uint64) + p5, starts.copy()
    for _ in range(3):
        some = np.flatnonzero(ends - at >= 8)
        found[some] = turn(found[some] ^ turn(eight[at[some]] * p2, 31) * p1, 27) * p1 + p4
        at[some] += 8
    some = np.flatnonzero(ends - at >= 4)
    found[some] = turn(found[some] ^ four[at[some]] * p1, 23) * p2 + p3
    at[some] += 4
    for _ in range(3):
        some = np.flatnonzero(ends > at)
        found[some] = turn(found[some] ^ data[at[some]] * p5, 11) * p1
        at[some] += 1
    found = (found ^ found >> np.uint64(33)) * p2
    found = (found ^ found >> np.uint64(29)) * p3
    found ^= found >> np.uint64(32)
    for i in np.flatnonzero(ends - starts >= 32):
        found[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]])
    return found


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of the words of all texts, split as by ``split_words``, and the number of words of each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    inside = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = edges[(edges > 0) & (edges < len(data))]  # a word ends with its text
    first[cuts], last[cuts - 1] = inside[cuts + 1], inside[cuts]
    starts = np.flatnonzero(first)
    return hash_slices(data, starts, np.flatnonzero(last) + 1), np.diff(np.searchsorted(starts, edges))


def text_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Small slices of Arrow batches with their texts as strings, so that few texts are held twice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, part.column("text").to_pylist()


class WordMemory(dict):
    """Results by word, worked out when a word is first seen and forgotten all at once beyond ``limit`` words.

    Python workers outlive tasks, so frequent words are worked out once per
    worker.  The limit bounds the memory whatever the vocabulary.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int = 1_000_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value
