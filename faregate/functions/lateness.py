"""The lateness rule of the scanner stream, computed exactly in batch.

Rows arrive in ``(received_at, tap_id)`` order.  A tap is late when its event
time ``ts`` is more than the allowance before the greatest ``ts`` among the
rows that arrived before it.  That greatest ``ts`` is a running maximum over
the arrival order, i.e. a prefix scan over the whole log.

The scan runs in parallel and stays even under skew (say, a backlog upload
that puts a third of the log into one arrival second): the log is
range-partitioned on the full arrival key, so ties on ``received_at`` are
split by ``tap_id``; each partition takes its own running maximum with
numpy; the per-partition maxima (one row per partition) are prefix-maxed and
joined back.  Nothing is collected to the driver and no window covers the
whole log.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

ALLOWANCE = dt.timedelta(hours=2)

_US_MIN = np.iinfo(np.int64).min


def _prior_max_in_partition(batches):
    """Running maximum of ``ts_us`` over the rows before each row, partition-local."""
    carry = _US_MIN
    for pdf in batches:
        ts = pdf["ts_us"].to_numpy(dtype=np.int64)
        if len(ts) == 0:
            continue
        run = np.maximum.accumulate(ts)
        prior = np.empty_like(ts)
        prior[0] = carry
        prior[1:] = np.maximum(run[:-1], carry)
        carry = max(carry, int(run[-1]))
        pdf = pdf.assign(prior_us=prior)
        yield pdf


def flag_late(scans: DataFrame, allowance: dt.timedelta = ALLOWANCE, partitions: int | None = None) -> DataFrame:
    """Add boolean ``late`` to every row of the raw scanner log (copies included)."""
    spark = scans.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    keyed = scans.withColumn("ts_us", F.timestamp_diff("MICROSECOND", epoch, F.col("ts")))
    # Sampled range bounds differ run to run: checkpoint the ranged rows once
    # so the scan and the per-partition maxima agree on the partitions.
    ranged = (keyed.repartitionByRange(n, "received_at", "tap_id")
              .sortWithinPartitions("received_at", "tap_id").checkpoint(eager=True)
              .withColumn("_part", F.spark_partition_id()))
    schema = StructType(ranged.schema.fields + [StructField("prior_us", LongType())])
    scanned = ranged.mapInPandas(_prior_max_in_partition, schema)
    part_max = ranged.groupBy("_part").agg(F.max("ts_us").alias("_pmax"))
    before = part_max.select(
        "_part",
        F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    allowance_us = int(allowance.total_seconds() * 1_000_000)
    out = scanned.join(F.broadcast(before), "_part", "left")
    prior = F.greatest(F.coalesce("prior_us", F.lit(_US_MIN)), F.coalesce("_before", F.lit(_US_MIN)))
    late = (prior > F.lit(_US_MIN)) & (F.col("ts_us") < prior - F.lit(allowance_us))
    return out.withColumn("late", late).drop("_part", "prior_us", "_before", "ts_us")
