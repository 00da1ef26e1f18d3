"""Near-duplicate embeddings, found by sorting vectors by random hashes and comparing neighbours.

Equal vectors are counted and then stand for one, so a vector that makes up a
third of all rows costs no more than any other and fills no neighbour's window.
Each pass gives every distinct vector a key of concatenated random hyperplane bits and
sorts by it, so that similar vectors tend to stand close together.  Vectors
are compared with a bounded number of followers in that order, verified
pairs of all passes are united into groups, and the members of each group
are then compared with one another to count their links.

How many passes that takes depends on how the vectors lie, so it is measured:
made-up twins of some vectors, just similar enough to be linked, take part in
the passes, and passes are added until enough twins are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.components import connected_components
from faregate.llm.texts import stored

KEY_BITS = 62
PASSES = 10  # at least
MOST_PASSES = 150  # vectors in dense groups can hide twins from each other for good; the group is found all the same
RECALL = 0.99
TWINS = 1_000  # about
NEIGHBOURS = 12
TILE = 2_000


def passes_needed(vectors: int, similarity: float, neighbours: int = NEIGHBOURS) -> int:
    """Passes that bring together RECALL of the lone pairs at ``similarity`` among so many distinct vectors.

    Among evenly spread vectors, a pair stands within ``neighbours`` rows once
    its keys share about the first log2(vectors / neighbours) bits, and each
    random hyperplane leaves a pair on one side with a chance of 1 - angle / pi.
    Half a bit is added, as some pairs that share these bits stand further apart.
    """
    if vectors <= neighbours or similarity >= 1:
        return PASSES
    same_side = 1 - math.acos(similarity) / math.pi
    met = same_side ** (math.log2(vectors / neighbours) + 0.5)
    return max(PASSES, math.ceil(math.log(1 - RECALL) / math.log1p(-met)))


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors scaled to length one, in double precision, and their rows.

    Vectors that are null, empty or zero, or that hold null or non-finite
    components, are left out.  All others must have the same length.
    """
    rows = [row for row, v in enumerate(column.to_pylist()) if v and None not in v]
    if not rows:
        return np.zeros((0, 0)), np.zeros(0, np.int64)
    vectors = np.array(column.take(pa.array(rows)).to_pylist(), np.float64)
    largest = np.abs(vectors).max(axis=1)
    good = np.isfinite(largest) & (largest > 0)
    vectors = vectors[good] / largest[good, None]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.array(rows, np.int64)[good]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def _twins(similarity: float, seed: int):
    """A made-up vector for each row, at a cosine just above ``similarity`` in a random direction; its row is -1 - the row's."""
    cosine = similarity + (1 - similarity) / 50

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, twins = batch.column("row").to_numpy(), []
            for row, unit in zip(rows.tolist(), batch.column("unit").to_pylist()):
                unit = np.frombuffer(unit)
                aside = np.random.default_rng([seed, row]).standard_normal(len(unit))
                aside -= aside @ unit * unit
                twins.append((cosine * unit + np.sqrt(1 - cosine ** 2) * aside / (np.linalg.norm(aside) or 1.0)).tobytes())
            yield pa.record_batch([pa.array(-1 - rows), pa.array(twins, pa.binary())], names=["row", "unit"])
    return run


def _with_keys(passes: range, seed: int):
    """Rows ``pass, key, row, unit`` of each vector: one per pass, with the bits of its random hyperplanes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                part = batch.slice(at, 2_000)
                vectors = _matrix(part.column("unit"))
                for number in passes:
                    planes = np.random.default_rng([seed, number]).standard_normal((vectors.shape[1], KEY_BITS))
                    keys = (vectors @ planes > 0) @ (1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64))
                    yield pa.record_batch([pa.array(np.full(len(keys), number, np.int32)), pa.array(keys),
                                           part.column("row"), part.column("unit")], names=["pass", "key", "row", "unit"])
    return run


def _compare_neighbours(similarity: float, neighbours: int):
    """Verified pairs among each row's next ``neighbours`` rows of a sorted partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, rows, vectors = None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            fresh = (batch.column("pass").to_numpy(), batch.column("row").to_numpy(), _matrix(batch.column("unit")))
            before = 0 if rows is None else len(rows)
            numbers, rows, vectors = fresh if rows is None else (
                np.concatenate(pair) for pair in zip((numbers, rows, vectors), fresh))
            left, right = [], []
            for step in range(1, min(neighbours, len(rows) - 1) + 1):
                first = max(0, before - step)
                a, b = slice(first, len(rows) - step), slice(first + step, len(rows))
                near = (np.einsum("ij,ij->i", vectors[a], vectors[b]) >= similarity) & (numbers[a] == numbers[b])
                left.append(rows[a][near])
                right.append(rows[b][near])
            if left:
                yield pa.record_batch([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], names=["a", "b"])
            numbers, rows, vectors = numbers[-neighbours:], rows[-neighbours:], vectors[-neighbours:]
    return run


def _count_links(similarity: float):
    """Links of each member to other vectors of its tile, copies included; a tile's rows stand together in a sorted partition."""
    def count(sides: np.ndarray, rows: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        found = np.zeros(len(rows), np.int64)
        first, second = np.flatnonzero(sides == 0), np.flatnonzero(sides == 1)
        near = vectors[first] @ vectors[second if len(second) else first].T >= similarity
        if len(second):
            found[second] = copies[first] @ near
            found[first] = near @ copies[second]
        else:
            np.fill_diagonal(near, False)
            found[first] = near @ copies[first]
        return pa.record_batch([pa.array(rows), pa.array(found)], names=["row", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            tiles = np.stack([batch.column(c).to_numpy() for c in ("root", "i", "j")], axis=1)
            fresh = (batch.column("side").to_numpy(), batch.column("row").to_numpy(),
                     batch.column("copies").to_numpy(), _matrix(batch.column("unit")))
            cuts = np.flatnonzero((tiles[1:] != tiles[:-1]).any(axis=1)) + 1
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(tiles)]):
                tile = tuple(tiles[start])
                if held and tile != last:
                    yield count(*map(np.concatenate, zip(*held)))
                    held = []
                last = tile
                held.append(tuple(values[start:stop] for values in fresh))
        if held:
            yield count(*map(np.concatenate, zip(*held)))
    return run


def _linked(units: DataFrame, count: int, similarity: float, passes: int | None, neighbours: int, partitions: int, seed: int) -> DataFrame:
    """Verified pairs ``a, b`` of rows from as many passes as given, or else as the twins ask for."""
    twins = None
    if passes is None:
        chosen = units.where(F.expr(f"pmod(xxhash64(row), {max(1, count // TWINS)}) = 0"))
        twins = stored(chosen.mapInArrow(_twins(similarity, seed), "row long, unit binary"), "vector-twins")
    rows, every = (units if twins is None else units.unionByName(twins)), twins.count() if twins is not None else 0
    done, goal, share, found = 0, passes or passes_needed(count, similarity, neighbours), 0.0, []
    while done < goal:
        keyed = rows.mapInArrow(_with_keys(range(done, goal), seed), "pass int, key long, row long, unit binary")
        ordered = keyed.repartitionByRange(partitions, "pass", "key", "row").sortWithinPartitions("pass", "key", "row")
        found.append(stored(ordered.mapInArrow(_compare_neighbours(similarity, neighbours), "a long, b long"), "vector-links"))
        done, links = goal, reduce(DataFrame.union, found)
        if every:
            met = links.where("a + b = -1").select(F.least("a", "b")).distinct().count()
            before, share = share, met / every
            if share < RECALL and (before == 0 or share > before + (1 - before) / 20):
                more = math.log(1 - RECALL) / math.log1p(-min(max(share, 0.1), RECALL))  # if all twins were equally hard to find
                goal = min(MOST_PASSES, math.ceil(done * min(3.0, max(1.3, more))))
    return links.where("a >= 0 AND b >= 0")


def embedding_duplicates(vectors: DataFrame, similarity: float = 0.95, passes: int | None = None,
                         neighbours: int = NEIGHBOURS, tile: int = TILE, seed: int = 7) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` with one row per input row.

    Vectors are linked where their cosine in double precision reaches
    ``similarity``.  ``n_links`` counts a vector's links within its group,
    copies of it included; ``component_id`` is the group's smallest
    ``vec_id``, and the row with that id is kept.  Each pair reported is
    exact; a pair can only be missed if no pass and no chain of other links
    brings its group together.  Unless ``passes`` is given, it starts from the
    number of distinct vectors (see :func:`passes_needed`) and grows until
    RECALL of the made-up twins are found, or more passes find hardly more.

    Vectors that are null, empty or zero, or that hold null or non-finite
    components, link with nothing and are kept.  A null ``vec_id`` can be
    linked, but is never the smallest beside others.  Repeated rows are
    copies of each other.  An empty table gives no rows; other columns are
    ignored.  A group's members are compared in tiles of ``tile`` by
    ``tile``, which different tasks work on, and only counts leave a tile.
    """
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, rows = unit_vectors(batch.column("embedding"))
            packed: list[bytes | None] = [None] * batch.num_rows
            for row, unit in zip(rows.tolist(), units):
                packed[row] = unit.tobytes()
            yield pa.record_batch([batch.column("vec_id"), pa.array(packed, pa.binary())], names=["vec_id", "unit"])
    spark = vectors.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    units = stored(vectors.select("vec_id", "embedding").mapInArrow(scale, f"vec_id {kind}, unit binary"), "units")
    distinct = (units.where("unit IS NOT NULL").groupBy("unit").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
                .withColumn("row", F.monotonically_increasing_id()))
    distinct = stored(distinct, "distinct-units")
    count = distinct.count()
    links = _linked(distinct.select("row", "unit"), count, similarity, passes, neighbours, partitions, seed)
    groups = stored(connected_components(links).withColumnsRenamed({"node": "row", "component_id": "root"}), "vector-groups")

    # Members of a group are dealt into blocks; each pair of blocks is a tile.
    sizes = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / tile).alias("blocks"))
    members = groups.join(sizes, "root").withColumn("block", F.expr("pmod(xxhash64(row), blocks)")).join(distinct, "row")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks").cast("long") - 1)).alias("other")
    tiles = members.select("root", "row", "copies", "unit", "block", other).select(
        "root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), "row", "copies", "unit")
    tiles = tiles.repartition(partitions, "root", "i", "j").sortWithinPartitions("root", "i", "j")
    counts = tiles.mapInArrow(_count_links(similarity), "row long, links long").groupBy("row").agg(F.sum("links").alias("links"))

    least = groups.join(distinct.select("row", "first"), "row").groupBy("root").agg(F.min("first").alias("least"))
    found = groups.join(least, "root").join(counts, "row").select("row", "least", "links")
    # Vectors that stand alone need no join; the others are found by their bytes.
    linked = distinct.join(found, "row", "left").where("copies > 1 OR links IS NOT NULL").select(
        "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.when(F.col("links").isNull(), F.col("first")).otherwise(F.col("least")).alias("component_id"))
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return units.join(linked, "unit", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
