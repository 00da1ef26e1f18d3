"""Fare versions on boundary days, and positions under a hot key, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from faregate.functions.fares import with_fare
from faregate.functions.ordering import with_position


def test_overlapping_fare_versions(spark):
    fares = spark.createDataFrame([
        (1, 1, 2, "12.00", dt.date(2024, 1, 1), None),
        (2, 1, 2, "14.00", dt.date(2024, 1, 10), dt.date(2024, 1, 20)),
        (3, 1, 2, "99.00", dt.date(2023, 1, 1), dt.date(2023, 6, 1)),
        (4, 1, 2, "13.00", dt.date(2024, 1, 10), dt.date(2024, 1, 20)),
    ], "fare_id long, source_station_id long, destination_station_id long, fare_amount string, "
       "effective_from date, effective_until date").withColumn("fare_amount", F.col("fare_amount").cast("decimal(10,2)"))
    days = [(1, 2, dt.date(2024, 1, 5)), (1, 2, dt.date(2024, 1, 10)), (1, 2, dt.date(2024, 1, 20)),
            (2, 1, dt.date(2024, 1, 10)), (1, 1, dt.date(2024, 1, 10)), (1, 2, dt.date(2022, 1, 1)),
            (None, 2, dt.date(2024, 1, 5))]
    rows = spark.createDataFrame([(i, *d) for i, d in enumerate(days)], "i int, s long, d long, day date")
    got = {r.i: float(r.fare) for r in with_fare(rows, fares, "s", "d", "day").collect()}
    assert got == {0: 12.0, 1: 14.0, 2: 12.0, 3: 0.0, 4: 0.0, 5: 0.0, 6: 0.0}


def test_positions_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 == 0 else rng.randint(2, 60)
        rows.append((i, key, rng.randint(0, 50) if i % 17 else None))
    df = spark.createDataFrame(rows, "id long, k long, v long")
    got = {r.id: r.position for r in with_position(
        df, [F.col("v").desc_nulls_first(), F.col("id").asc()], keys=["k"], partitions=7).collect()}
    expected = {}
    by_key: dict = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    for items in by_key.values():
        items.sort(key=lambda r: (r[2] is not None, -(r[2] or 0), r[0]))
        for pos, r in enumerate(items, start=1):
            expected[r[0]] = pos
    assert got == expected
    glob = {r.id: r.position for r in with_position(df, [F.col("id").desc()], partitions=5).collect()}
    assert glob == {i: 3000 - i for i in range(3000)}
