"""Travelling the network: the shortest routes over the lines, and what riders and prices make of them.

All tables here are bounded by pairs of stations.  Journeys are counted by
pair and hour before they meet the routes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.fares import with_fare
from faregate.functions.ids import max_id
from faregate.functions.ordering import with_position
from faregate.operators.network import line_stations
from faregate.schemas import KM, MONEY
from faregate.sources.tables import Tables


def line_links(t: Tables) -> DataFrame:
    """``a, b, line_id`` of stations that follow each other on a line in service, in both directions; closed stations are passed.

    Of several lines that link two stations, the one with the lowest id counts.
    """
    active = t.lines.filter(F.col("is_active")).select("line_id")
    stops = line_stations(t.stations, t.lines, t.station_lines).join(active, "line_id", "left_semi")
    following = F.lead("station_id").over(Window.partitionBy("line_id").orderBy("position"))
    ahead = stops.select(F.col("station_id").alias("a"), following.alias("b"), "line_id").filter("b IS NOT NULL AND a != b")
    return ahead.union(ahead.select("b", "a", "line_id")).groupBy("a", "b").agg(F.min("line_id").alias("line_id"))


def station_links(t: Tables) -> DataFrame:
    """``a, b`` of the stations that :func:`line_links` links."""
    return line_links(t).select("a", "b")


def plan_routes(t: Tables) -> DataFrame:
    """The route with the fewest stops between every two stations that lines connect.

    Of several such routes, the one with the lower station id where they
    first differ is taken.  Each round joins routes of the greatest length so far with
    all routes known, which doubles that length: a best route always consists of two
    best routes.  ``route`` lists the stations on the way, both ends included.
    """
    pair = ["source_station_id", "destination_station_id"]
    known = station_links(t).select(F.col("a").alias(pair[0]), F.col("b").alias(pair[1]), F.lit(1).alias("stops"),
                                    F.array("a", "b").alias("route")).checkpoint()
    length = 1
    while True:
        first = known.filter(F.col("stops") == length).select(pair[0], F.col(pair[1]).alias("via"), "route")
        second = known.select(F.col(pair[0]).alias("via"), pair[1], F.col("stops").alias("more"), F.col("route").alias("rest"))
        best = F.min(F.struct((F.col("more") + length).alias("stops"), F.concat("route", F.slice("rest", 2, length)).alias("route"))).alias("best")
        longer = (first.join(second, "via").filter(F.col(pair[0]) != F.col(pair[1])).join(known.select(pair), pair, "left_anti")
                  .groupBy(pair).agg(best).select(*pair, "best.*")).checkpoint()
        if longer.isEmpty():
            return known
        known, length = known.union(longer).checkpoint(), 2 * length


def route_steps() -> F.Column:
    """A route's neighbouring stations, as an array of structs ``a, b``."""
    return F.zip_with(F.slice("route", F.lit(1), F.size("route") - 1), F.slice("route", 2, F.size("route")),
                      lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def segment_loads(t: Tables, routes: DataFrame) -> DataFrame:
    """Riders carried between neighbouring stations per hour, from completed journeys put onto their routes.

    All crossings of a journey count in the hour of its entry.
    """
    trips = t.journeys.filter(F.col("status") == "Completed").groupBy(
        F.col("entry_station_id").alias("source_station_id"), F.col("exit_station_id").alias("destination_station_id"),
        F.date_trunc("hour", "entry_time").cast("timestamp_ntz").alias("hour_start")).agg(F.count(F.lit(1)).alias("riders"))
    crossed = trips.join(routes.withColumn("steps", route_steps()).drop("route"), ["source_station_id", "destination_station_id"]).select(
        "hour_start", "riders", F.inline("steps").alias("from_station_id", "to_station_id"))
    return crossed.groupBy("from_station_id", "to_station_id", "hour_start").agg(F.sum("riders").alias("riders"))


def publish_tariff(t: Tables, routes: DataFrame, effective: dt.date, base: int = 10, per_stop: int = 2, cap: int = 60) -> DataFrame:
    """The fare table after every connected pair has got its price by stops from a day on, with each row's ``change``.

    Pairs that cost that already keep their rows.  Elsewhere the pair's first
    version from that day takes the new price, or a new version is added
    under the next free id.  Publishing again changes nothing.
    """
    pair = ["source_station_id", "destination_station_id"]
    day = F.lit(effective)
    tariff = routes.select(*pair, F.least(F.lit(cap), F.lit(base) + per_stop * F.col("stops")).cast(MONEY).alias("new_fare"),
                           (F.col("stops") * F.lit(1.5)).cast(KM).alias("new_km"))
    changed = with_fare(tariff, t.fares, *pair, day, out="old_fare").filter("old_fare != new_fare").drop("old_fare")
    same_day = t.fares.filter(F.col("effective_from") == day).groupBy(pair).agg(F.min("fare_id").alias("fare_id"))
    changed = changed.join(same_day, pair, "left").checkpoint()
    updates = changed.filter("fare_id IS NOT NULL").select("fare_id", "new_fare", "new_km")
    updated = F.col("new_fare").isNotNull()
    stored = t.fares.join(updates, "fare_id", "left").select(
        "fare_id", *pair, F.coalesce("new_fare", "fare_amount").alias("fare_amount"), F.when(updated, F.col("new_km")).otherwise(F.col("distance_km"))
        .alias("distance_km"), "effective_from", F.when(~updated, F.col("effective_until")).alias("effective_until"),
        F.when(updated, "UPDATED").otherwise("KEPT").alias("change"))
    added = with_position(changed.filter("fare_id IS NULL"), [F.col(name).asc() for name in pair])
    return stored.unionByName(added.select(
        (F.col("position") + max_id(t.fares, "fare_id")).alias("fare_id"), *pair, F.col("new_fare").alias("fare_amount"),
        F.col("new_km").alias("distance_km"), day.alias("effective_from"), F.lit(None).cast("date").alias("effective_until"),
        F.lit("ADDED").alias("change")))


def share_line_revenue(t: Tables, routes: DataFrame) -> DataFrame:
    """What each line earns per day: every paid fare, split over the lines of its route by the links travelled on each.

    Shares are rounded down to 0.01; what is left over goes in steps of 0.01
    to the trip's lines, lowest id first, so that all shares add up to all
    fares.  Trips without a route stand under a null line.  Trips of one day,
    route and fare are counted before they are split.
    """
    pair = ["source_station_id", "destination_station_id"]
    paid = t.payments.filter("status = 'Success'").select("transaction_id")
    booked = t.bookings.join(paid, "transaction_id", "left_semi").select(*pair, F.col("total_fare").alias("fare"), F.to_date("booking_date").alias("revenue_date"))
    ridden = t.journeys.filter("fare_deducted IS NOT NULL").select(
        F.col("entry_station_id").alias(pair[0]), F.col("exit_station_id").alias(pair[1]), F.col("fare_deducted").alias("fare"),
        F.to_date("entry_time").alias("revenue_date"))
    trips = ridden.unionByName(booked).groupBy(*pair, "revenue_date", (F.col("fare") * 100).cast("long").alias("cents")).agg(F.count(F.lit(1)).alias("n"))
    used = (routes.select(*pair, "stops", F.inline(route_steps())).join(line_links(t), ["a", "b"]).groupBy(*pair, "stops", "line_id")
            .agg(F.count(F.lit(1)).alias("links")))
    lines = used.groupBy(*pair, "stops").agg(F.array_sort(F.collect_list(F.struct("line_id", "links"))).alias("lines"))
    alone = F.array(F.struct(F.lit(None).cast("long").alias("line_id"), F.lit(1).cast("long").alias("links")))
    split = trips.join(lines, pair, "left").select("revenue_date", "n", "cents", F.coalesce("stops", F.lit(1)).alias("stops"), F.coalesce("lines", alone).alias("lines"))
    split = split.withColumn("shares", F.expr("transform(lines, x -> (cents * x.links - pmod(cents * x.links, stops)) div stops)"))
    split = split.withColumn("rest", F.expr("cents - aggregate(shares, 0L, (total, x) -> total + x)"))
    shares = split.select("revenue_date", "n", F.expr(
        "inline(transform(lines, (x, i) -> struct(x.line_id AS line_id, shares[i] + if(i < rest, 1L, 0L) AS share)))"))
    return shares.groupBy("revenue_date", "line_id").agg(
        F.sum("n").alias("trips"), (F.sum(F.col("n") * F.col("share")).cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("revenue"))
