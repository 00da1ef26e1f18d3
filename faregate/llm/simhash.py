"""Near-duplicates by SimHash fingerprints, searched by the general pigeonhole principle.

A fingerprint has 64 bits.  The bits are grouped into partitions so that
correlated bits stand together, and each partition gets its own error
threshold.  If two fingerprints differ in at most ``d`` bits and the
thresholds plus one sum to ``d + 1``, some partition differs in at most its
threshold.  So each fingerprint probes each partition's index with every
value within that partition's threshold, and every candidate is verified on
all 64 bits.  No link within ``d`` bits is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.components import connected_components
from faregate.llm.texts import split_words, stored, text_rows

BITS = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles: a bit is 1 if it is set in over half of the shingles' hashes.

    Words are lower-cased in A-Z.  A text with fewer words than a shingle is
    one shingle; a text without words has fingerprint zero.
    """
    words = split_words(text.lower() if text and text.isascii() else text and text.encode().lower().decode())
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    last = max(1, len(words) - shingle_words + 1)
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[:last].tolist(), ends[span:].tolist())], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, last, 255):
        part = np.unpackbits(hashes[at:at + 255].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += np.add.reduce(part, axis=0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > last).view(">u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fp)`` for each row; ``fp`` holds the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_rows(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch([part.column("doc_id"), pa.array(prints)], names=["doc_id", "fp"])
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long")


def bit_moments(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how often each pair of bits is set together (64 by 64)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            total += len(values)
        yield pa.record_batch([pa.array(np.append(np.arange(BITS * BITS), -1)),
                               pa.array(np.append(both.ravel(), float(total)))], names=["cell", "n"])
    cells = dict(prints.select("fp").mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect())
    return int(cells.get(-1, 0)), np.array([cells.get(i, 0.0) for i in range(BITS * BITS)]).reshape(BITS, BITS)


def group_bits(total: int, both: np.ndarray, partitions: int) -> list[list[int]]:
    """Deal the bits into equal partitions, each started from a free bit and filled with its most correlated ones."""
    mean = np.diag(both) / max(1, total)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs(both / max(1, total) - np.outer(mean, mean)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for left in range(partitions, 0, -1):
        group = [free.pop(0)]
        for _ in range(-(-(len(free) + 1) // left) - 1):
            group.append(free.pop(int(np.argmax([related[b, group].sum() for b in free]))))
        groups.append(sorted(group))
    return groups


def allocate_thresholds(total: int, both: np.ndarray, groups: list[list[int]], distance: int,
                        row_cost: float = 4.0) -> tuple[float, list[int]]:
    """Thresholds by partition that cost least per fingerprint, found by dynamic programming over the partitions.

    A threshold of -1 leaves a partition out.  The cost of a threshold is the
    number of probes it takes, at ``row_cost`` each, plus the estimated
    number of candidates they meet.
    """
    mean = np.diag(both) / max(1, total)
    best = {0: (0.0, [])}  # by the sum of thresholds plus one so far
    for group in groups:
        chance = np.array([1.0])  # of each number of differing bits between two fingerprints
        for bit in group:
            differ = 2 * mean[bit] * (1 - mean[bit])
            chance = np.append(chance * (1 - differ), 0) + np.append(0, chance * differ)
        ball, costs = 0, [0.0]
        for errors in range(distance + 1):
            ball += len(list(combinations(group, errors)))
            costs.append(row_cost * ball + total * float(chance[:errors + 1].sum()))
        following = {}
        for used, (cost, chosen) in best.items():
            for more, extra in enumerate(costs):
                at = min(distance + 1, used + more)
                if at not in following or cost + extra < following[at][0]:
                    following[at] = (cost + extra, [*chosen, more - 1])
        best = following
    return best[distance + 1]


def plan_search(total: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The cheapest partitions with their thresholds, over all numbers of partitions from 1 to ``distance + 2``."""
    plans = []
    for partitions in range(2 if distance else 1, distance + 3):
        groups = group_bits(total, both, partitions)
        plans.append((*allocate_thresholds(total, both, groups, distance), groups))
    _, thresholds, groups = min(plans, key=lambda plan: plan[0])
    return [(group, errors) for group, errors in zip(groups, thresholds) if errors >= 0]


def _signed(bits: tuple[int, ...]) -> int:
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints that differ in at most ``distance`` bits.

    ``prints`` holds distinct values in ``fp``.  Candidates are checked
    inside the join, so only true pairs leave it.
    """
    total, both = bit_moments(prints)
    probes, index = [], []
    for number, (group, errors) in enumerate(plan_search(total, both, distance)):
        mask = _signed(tuple(group))
        flips = [_signed(flip) for size in range(errors + 1) for flip in combinations(group, size)]
        key = F.col("fp").bitwiseAND(F.lit(mask))
        index.append(prints.select(F.lit(number).alias("part"), key.alias("key"), F.col("fp").alias("a")))
        probes.append(prints.select(F.lit(number).alias("part"), key.alias("own"), F.col("fp").alias("b"),
                                    F.explode(F.array(*map(F.lit, flips))).alias("flip"))
                      .select("part", F.col("own").bitwiseXOR(F.col("flip")).alias("key"), "b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return (reduce(DataFrame.union, index).join(reduce(DataFrame.union, probes), ["part", "key"])
            .where((F.col("a") < F.col("b")) & near).select("a", "b").distinct())


def simhash_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` with one row per input row.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable by links,
    its own included.  Null and empty texts have fingerprint zero and are
    linked like any other.  A null ``doc_id`` is never the smallest unless
    all in its component are null.  Repeated rows appear as often as they
    came.  An empty table gives no rows; other columns are ignored.
    """
    prints = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    groups = connected_components(fingerprint_links(classes, distance))
    rooted = classes.join(groups.withColumnRenamed("node", "fp"), "fp", "left") \
        .select("fp", "first", F.coalesce("component_id", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
