"""Expected station entries by hour, from the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.sources.tables import Tables

DECAY = 0.85  # weight of a week against the one after it
CERTAINTY = 10.0  # entries after which a station's own hours count as much as the network's


def forecast_station_entries(t: Tables, week: dt.date) -> DataFrame:
    """``station_id, hour_start, expected_entries`` for every station and hour of the week that starts on a day.

    Learns from entry taps before that day, whatever was scanned; recent
    weeks count more.  A station's level is spread over the day as in the
    whole network, corrected by what its own hours show, and over the days of the week as in
    the whole network.  Counts are added up per station, weekday and hour
    before anything else, so all further tables are small.
    """
    taps = t.gate_scans.filter((F.col("action") == "ENTRY") & (F.col("ts") < F.lit(week).cast("timestamp_ntz"))).select(
        "tap_id", "ts", "station_id").dropDuplicates(["tap_id"])
    cells = taps.groupBy("station_id", F.to_date("ts").alias("day"), F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    first = cells.agg(F.min("day")).first()[0]
    weeks = max(1, (week - first).days // 7) if first else 1
    ago = F.floor((F.datediff(F.lit(week), "day") - 1) / 7)
    total = sum(DECAY ** k for k in range(weeks))
    weighted = cells.filter(ago < weeks).select("station_id", F.dayofweek("day").alias("weekday"), "hour",
                                                (F.col("n") * F.pow(F.lit(DECAY), ago)).alias("n"))
    own = weighted.groupBy("station_id", "hour").agg(F.sum("n").alias("own"))
    level = weighted.groupBy("station_id").agg(F.sum("n").alias("level"))
    everywhere = Window.partitionBy()  # over 24 hours, and over seven weekdays
    by_hour = weighted.groupBy("hour").agg(F.sum("n").alias("n")).select("hour", (F.col("n") / F.sum("n").over(everywhere)).alias("share"))
    by_day = weighted.groupBy("weekday").agg(F.sum("n").alias("n")).select("weekday", (F.col("n") / F.sum("n").over(everywhere)).alias("of_week"))
    start = F.lit(dt.datetime.combine(week, dt.time())).cast("timestamp_ntz")
    hours = F.transform(F.sequence(F.lit(0), F.lit(7 * 24 - 1)), lambda hour: start + F.make_dt_interval(hours=hour))
    rows = t.stations.select("station_id", F.explode(hours).alias("hour_start")).withColumns(
        {"hour": F.hour("hour_start"), "weekday": F.dayofweek("hour_start")})
    spread = F.col("level") * F.col("share")
    corrected = spread * (F.coalesce("own", F.lit(0.0)) + CERTAINTY) / (spread + CERTAINTY)
    return (rows.join(level, "station_id", "left").join(own, ["station_id", "hour"], "left").join(by_hour, "hour", "left").join(by_day, "weekday", "left")
            .select("station_id", "hour_start", F.coalesce(corrected * F.col("of_week") / total, F.lit(0.0)).alias("expected_entries")))
