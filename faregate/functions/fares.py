"""Effective-dated fare lookup: the fare of a directed route on a day.

A route (source, destination) has price versions valid on the half-open day
range ``[effective_from, effective_until)``; ``until`` null means open.
Versions may overlap.  The fare on day D is, among the versions valid on D,
the one that started last (ties to the lowest ``fare_id``), or 0.00 when no
version applies.  Filtering before choosing matters: when a short override
ends, an older open-ended version applies again, and a version that started
later but has already ended does not apply.

The lookup is an equi-join on the route plus an array filter, not a range
join: the fares dimension is folded to one row per route holding its
versions newest first, and each fact row takes the first version valid on
its day.  The folded dimension is bounded by stations squared times
versions, whatever the traffic, so Spark's size-checked broadcast (or a
sort-merge join beyond the threshold) keeps the fact side unshuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.schemas import MONEY

def zero_fare():
    """0.00 as money: the fare when no version applies."""
    return F.lit(0).cast(MONEY)


def fare_versions(fares: DataFrame) -> DataFrame:
    """One row per directed route: ``versions`` ordered newest start first.

    Columns: ``fv_src``, ``fv_dst``, ``versions`` array<struct<neg_from,
    fare_id, effective_from, effective_until, fare_amount>> sorted ascending,
    i.e. by effective_from descending, then fare_id ascending.
    """
    version = F.struct(
        (-F.unix_date("effective_from")).alias("neg_from"),
        F.col("fare_id"),
        F.col("effective_from"),
        F.col("effective_until"),
        F.col("fare_amount"),
    )
    return (
        fares.filter(F.col("effective_from").isNotNull())
        .groupBy(F.col("source_station_id").alias("fv_src"), F.col("destination_station_id").alias("fv_dst"))
        .agg(F.array_sort(F.collect_list(version)).alias("versions"))
    )


def _valid_on(day: Column):
    return lambda v: (v["effective_from"] <= day) & (v["effective_until"].isNull() | (day < v["effective_until"]))


def with_fare(rows: DataFrame, fares: DataFrame, src: str, dst: str, day: Column | str,
              out: str = "fare") -> DataFrame:
    """Add column ``out``: the fare of route (src, dst) valid on ``day``; 0.00 when none.

    ``day`` may be a date column or a timestamp column (its calendar date is used).
    """
    day_col = F.to_date(F.col(day) if isinstance(day, str) else day)
    versions = fare_versions(fares)
    joined = rows.join(
        versions,
        (F.col(src) == versions["fv_src"]) & (F.col(dst) == versions["fv_dst"]),
        "left",
    )
    chosen = F.get(F.filter("versions", _valid_on(day_col)), 0)
    return joined.withColumn(out, F.coalesce(chosen["fare_amount"], zero_fare())).drop(
        "fv_src", "fv_dst", "versions")
