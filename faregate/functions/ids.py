"""Serial ids for new rows that do not depend on partitioning or file layout.

New rows are numbered in a stated business order (for example request time,
then request id) by :func:`with_position`, and shifted above the table's
current maximum.  The same input always gets the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.functions.ordering import with_position


def max_id(df: DataFrame, col: str) -> int:
    """The largest id in a column (0 for an empty table): one scalar, answered from Parquet statistics."""
    value = df.agg(F.max(col)).first()[0]
    return int(value or 0)


def assign_ids(df: DataFrame, accepted: Column, order: Sequence[Column], base: int, name: str) -> DataFrame:
    """Add ``name``: ``base + n`` for the n-th accepted row in ``order``; null for the rest."""
    flagged = df.withColumn("_ids_ok", accepted)
    numbered = with_position(flagged.filter("_ids_ok"), list(order), name="_ids_pos")
    numbered = numbered.withColumn(name, F.col("_ids_pos") + F.lit(base)).drop("_ids_pos", "_ids_ok")
    rest = flagged.filter(~F.col("_ids_ok")).drop("_ids_ok").withColumn(name, F.lit(None).cast("long"))
    return numbered.unionByName(rest)
