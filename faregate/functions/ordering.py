"""Row positions over a sort order, globally or per key, that scale and stay even under skew.

``row_number()`` over an unpartitioned window moves the whole table into one
task, and over a window partitioned by a hot key it moves that key's rows
into one task.  Here the rows are range-partitioned on the full sort key
(so a hot key is split across many partitions), numbered within each
partition with a vectorized running count, and shifted by the number of
rows of the same key in earlier partitions.  The offsets table has one row
per (partition, key) that occurs, which is small next to the data.

For a top-k per key, prefer ``row_number() <= k`` on a window: Spark then
limits every key to k rows on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_PART = "_pos_part"
_LOCAL = "_pos_local"


def _changes(column: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before it; nulls are equal."""
    before, after = column.slice(0, len(column) - 1), column.slice(1)
    differ = pc.or_(pc.fill_null(pc.not_equal(before, after), False), pc.xor(before.is_null(), after.is_null()))
    return differ.to_numpy(zero_copy_only=False)


def _local_counts(keys: list[str]):
    """Running count of rows per key group over a partition's sorted batches; the other columns pass through as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carry = None, 0
        for batch in batches:
            size = batch.num_rows
            if not size:
                continue
            columns = [batch.column(key) for key in keys]
            changed = np.concatenate([[False], np.logical_or.reduce([_changes(column) for column in columns])])
            starts = np.maximum.accumulate(np.where(changed, np.arange(size), 0))
            local = np.arange(1, size + 1) - starts
            if last == [column[0].as_py() for column in columns]:
                local[starts == 0] += carry
            last, carry = [column[size - 1].as_py() for column in columns], int(local[-1])
            yield batch.append_column(_LOCAL, pa.array(local, pa.int64()))
    return run


def with_position(df: DataFrame, order: Sequence[Column], keys: Sequence[str] = (), name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` within its ``keys`` group.

    ``order`` must be a total order within a group (end it with a unique
    column) for positions to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(keys)
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    # Range bounds come from sampling, which differs run to run; the ranged
    # rows are checkpointed to the shared folder so that the numbering and
    # the per-partition counts see the same partitions.
    ranged = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort).checkpoint(eager=True)
              .withColumn(_PART, F.spark_partition_id()))
    schema = StructType(ranged.schema.fields + [StructField(_LOCAL, LongType())])
    if keys:
        numbered = ranged.mapInArrow(_local_counts(keys), schema)
    else:  # the low 33 bits of the id are the row's place in its partition
        numbered = ranged.withColumn(_LOCAL, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    per_part = ranged.groupBy(_PART, *keys).agg(F.count(F.lit(1)).alias("_pos_n"))
    w = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(_PART, *keys, F.coalesce(F.sum("_pos_n").over(w), F.lit(0)).alias("_pos_off"))
    if keys:
        renamed = offsets.select(F.col(_PART).alias("_pos_p2"), *[F.col(k).alias(f"_pos_k{i}") for i, k in enumerate(keys)],
                                 "_pos_off")
        cond = [numbered[_PART] == renamed["_pos_p2"]] + [
            numbered[k].eqNullSafe(renamed[f"_pos_k{i}"]) for i, k in enumerate(keys)]
        # Only a partition's first key can go on from an earlier one: at most one row per partition is left.
        joined = numbered.join(F.broadcast(renamed.where("_pos_off > 0")), cond, "left").drop(
            "_pos_p2", *[f"_pos_k{i}" for i in range(len(keys))])
    else:
        joined = numbered.join(F.broadcast(offsets), _PART, "left")
    return joined.withColumn(name, F.col(_LOCAL) + F.coalesce("_pos_off", F.lit(0))).drop(_PART, _LOCAL, "_pos_off")
