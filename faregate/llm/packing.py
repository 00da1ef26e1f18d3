"""Best-two-fit packing of tokenized documents into sequences of a fixed length."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from faregate.llm.texts import WordMemory, split_words, stored, text_rows

#: How the word tokenizer splits a normalised text, as its file states it.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
END_ID = 1
SHARD_PIECES = 50_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Token ids of white-space separated words, as packed little-endian unsigned 32-bit numbers.

    No token of this tokenizer spans white space, so a text's ids are its
    words' ids in order.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.model = self.tokenizer.model
        self.parts = regex.compile(WORD_PARTS)
        self.bytes = dict(enumerate(byte_characters()))
        self.by_part = WordMemory(self.encode_part, 300_000)
        self.by_word = WordMemory(self.encode_word, 700_000)

    def encode_part(self, part: str) -> bytes:
        letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.bytes)
        return np.array([token.id for token in self.model.tokenize(letters)], "<u4").tobytes()

    def encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if "<|" in text or min(text) < " ":  # may hold a special token or a control character
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        text = text.lower() if text.isascii() else self.tokenizer.normalizer.normalize_str(text)
        return b"".join(map(self.by_part.__getitem__, self.parts.findall(text)))

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.by_word.__getitem__, split_words(text)))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker, kept between tasks."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Token ids of each document and its end token, cut where they exceed ``capacity``.

    Returns ``doc_id, piece, start, length, ids``: pieces count from 0,
    ``start`` is the number of the document's ids before the piece, and
    ``ids`` holds little-endian unsigned 32-bit numbers.  A null or empty
    text gives the end token alone.  ``tokenizer`` is the path of a word-level
    BPE file that every executor can read.
    """
    schema = StructType([docs.schema["doc_id"], StructField("piece", IntegerType()), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("ids", BinaryType())])
    end = END_ID.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer).encode
        for part, texts in text_rows(batches, 250):
            rows, pieces, starts, ids = [], [], [], []
            for row, text in enumerate(texts):
                whole = encode(text) + end
                for piece, at in enumerate(range(0, len(whole), 4 * capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    ids.append(whole[at:at + 4 * capacity])
            yield pa.record_batch([
                part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=schema.names)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item, for items of 1 to ``capacity``.

    Each bin takes the largest item that fits until none does.  If room is
    left, the bin's smallest item gives way to the two unpacked items that
    fill its place and the room best, if they fill more than it did.
    """
    order = np.argsort(lengths, kind="stable")
    sizes, first = np.unique(lengths[order], return_index=True)
    stacks = {int(size): items.tolist() for size, items in zip(sizes, np.split(order, first[1:]))}
    free = sizes.tolist()  # distinct lengths that are still unpacked, ascending
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(size: int) -> int:
        item = stacks[size].pop()
        if not stacks[size]:
            del free[bisect_left(free, size)]
        return item

    number = 0
    while free:
        packed, room = [], capacity
        while free and free[0] <= room:
            size = free[bisect_right(free, room) - 1]
            packed.append((take(size), size))
            room -= size
        if room and free and 2 * free[0] <= room + packed[-1][1]:
            item, smallest = packed[-1]
            pair = _best_pair(free, stacks, room + smallest)
            if sum(pair) > smallest:
                packed[-1:] = [(take(size), size) for size in pair]
                if smallest not in stacks or not stacks[smallest]:
                    free.insert(bisect_left(free, smallest), smallest)
                stacks[smallest].append(item)
        offset = 0
        for item, size in packed:
            bins[item], offsets[item] = number, offset
            offset += size
        number += 1
    return bins, offsets


def _best_pair(free: list[int], stacks: dict[int, list[int]], room: int) -> tuple[int, int]:
    """The two unpacked lengths with the largest sum within ``room``; zeros if no two fit."""
    low, high, best = 0, bisect_right(free, room) - 1, (0, 0)
    while low <= high:
        both = free[low] + free[high]
        if both > room:
            high -= 1
            continue
        if both > sum(best) and (low < high or len(stacks[free[low]]) > 1):
            best = (free[high], free[low])
            if both == room:
                break
        low += 1
    return best


def pack_pieces(pieces: DataFrame, capacity: int = 4096, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    The rows are dealt evenly into shards of about ``shard_pieces``, and each
    shard is packed by itself from its lengths alone, so no task holds more
    than a shard.  Only the last sequence or so of a shard is left part empty.  All
    other columns are kept; an empty table gives no rows.
    """
    numbered = stored(pieces, "pieces").withColumn("_row", F.monotonically_increasing_id())
    shards = max(1, -(-numbered.count() // shard_pieces))

    def run(shard: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_two_fit(shard["length"].to_numpy(), capacity)
        return pd.DataFrame({"_row": shard["_row"], "sequence_id": bins * shards + shard["_shard"], "offset": offsets})
    placed = (numbered.select("_row", "length", F.expr(f"pmod(_row, {shards}L)").alias("_shard"))
              .groupBy("_shard").applyInPandas(run, "_row long, sequence_id long, offset long"))
    return numbered.join(placed, "_row").drop("_row")
