"""Stored aggregates (popular routes, daily summary, station usage), refreshed atomically.

Each refresh writes a complete new version into its own folder and then
publishes a new pointer file naming it (pointer names sort by time); a
reader resolves the latest pointer once, so it sees the old or the new
version, never a mix.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.operators import reports
from faregate.plans.store import list_names, read_json, write_json_atomically
from faregate.sources.tables import Tables

VIEWS = {
    "popular_routes": reports.popular_routes,
    "daily_summary": reports.daily_summary,
    "station_usage": reports.station_usage,
}


def refresh_views(t: Tables, folder: str) -> DataFrame:
    """Recompute the three views into a new version, then publish it whole; returns (view_name, row_count)."""
    spark = t.spark
    version = f"{folder}/versions/{uuid.uuid4().hex}"
    for name, build in VIEWS.items():
        build(t).write.parquet(f"{version}/{name}")
    write_json_atomically(spark, f"{folder}/pointers/{time.time_ns():020d}-{uuid.uuid4().hex}.json", {"version": version})
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{version}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("view_name"), "row_count") for name in VIEWS])


def read_views(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The current version of all views, from one refresh."""
    names = [n for n in list_names(spark, f"{folder}/pointers") if n.endswith(".json")]
    if not names:
        raise FileNotFoundError(f"no view has been refreshed in {folder}")
    version = read_json(spark, f"{folder}/pointers/{names[-1]}")["version"]
    return {name: spark.read.parquet(f"{version}/{name}") for name in VIEWS}
