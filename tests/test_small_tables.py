"""Queries over a few made-up rows, with the rows they must return."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from faregate.functions.lateness import flag_late
from faregate.operators import forecast, ledger, routes
from faregate.sources.scans import decode_scans
from faregate.sources.tables import load_tables
from tests.conftest import bundle, table_dir

T0 = dt.datetime(2024, 3, 1, 9, 0)
DAY = dt.date(2023, 1, 1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def station(number, open_=True):
    return (number, f"S{number}", f"C{number}", None, open_, None)


NETWORK = {
    "stations": [station(n, n != 3) for n in range(1, 9)],
    "lines": [(1, "Red", "red", 4, None, True), (2, "Blue", "blue", 3, None, True), (3, "Old", "grey", 2, None, False)],
    # Line 1: 1-3-2-4, with two stops under one number; line 2: 1-5-4-6; line 3 is out of service; station 99 does not exist.
    "station_lines": [(1, 1, 1, 1), (3, 2, 1, 3), (2, 3, 1, 3), (4, 4, 1, 9), (5, 1, 2, 1), (6, 5, 2, 2), (7, 4, 2, 3), (8, 6, 2, 4),
                      (9, 7, 3, 1), (10, 8, 3, 2), (11, 99, 1, 5)],
}


def test_routes_take_the_fewest_stops_and_lower_stations(spark):
    t = bundle(spark, **NETWORK)
    found = {(r.source_station_id, r.destination_station_id): (r.stops, r.route) for r in routes.plan_routes(t).collect()}
    assert found[1, 4] == (2, [1, 5, 4]) and found[1, 2] == (2, [1, 3, 2]) and found[2, 6] == (2, [2, 4, 6])
    assert found[3, 6] == (3, [3, 2, 4, 6]) and found[6, 3] == (3, [6, 4, 2, 3]) and found[3, 5] == (2, [3, 1, 5])
    assert (7, 8) not in found and len(found) == 6 * 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_routes_equal_a_plain_search(spark, folder):
    t = load_tables(spark, table_dir(folder))
    following = defaultdict(list)
    for a, b in rows(routes.station_links(t)):
        following[a].append(b)
    want = {}
    for source in following:
        level, seen = [[source]], {source}
        while level:  # routes in order: the first to reach a station is its best
            found = [route + [b] for route in level for b in sorted(following[route[-1]]) if b not in seen]
            level = []
            for route in found:
                if route[-1] not in seen:
                    seen.add(route[-1])
                    level.append(route)
                    want[source, route[-1]] = (len(route) - 1, route)
    got = {(r.source_station_id, r.destination_station_id): (r.stops, r.route) for r in routes.plan_routes(t).collect()}
    assert got == want and len(want) > 10_000


def test_riders_cross_each_segment_of_their_route(spark):
    def journey(number, source, destination, minutes, status="Completed"):
        return (number, "Card", None, 1, source, at(minutes), destination, None, None, status)
    t = bundle(spark, **NETWORK, journeys=[journey(1, 1, 4, 0), journey(2, 5, 4, 59), journey(3, 1, 4, 60), journey(4, 1, 1, 0), journey(5, 1, 7, 0),
                                           journey(6, 1, None, 0), journey(7, 1, 4, 0, "Active")])
    got = rows(routes.segment_loads(t, routes.plan_routes(t)))
    assert sorted(got) == [(1, 5, at(0), 1), (1, 5, at(60), 1), (5, 4, at(0), 2), (5, 4, at(60), 1)]


def test_publishing_a_tariff_again_changes_nothing(spark):
    day = dt.date(2024, 7, 1)
    fares = [(1, 1, 4, D("14.00"), D("9.00"), DAY, None), (2, 1, 5, D("99.00"), D("9.00"), DAY, None),
             (3, 4, 1, D("7.00"), D("9.00"), day, dt.date(2024, 8, 1)), (4, 4, 1, D("8.00"), D("9.00"), day, None), (9, 7, 8, D("1.00"), D("1.00"), DAY, None)]
    t = bundle(spark, **NETWORK, fares=fares)
    planned = routes.plan_routes(t).checkpoint()
    first = routes.publish_tariff(t, planned, day).checkpoint()
    by_id = {r.fare_id: r for r in first.collect()}
    assert [by_id[i].change for i in (1, 2, 3, 4, 9)] == ["KEPT", "KEPT", "UPDATED", "KEPT", "KEPT"]
    assert (by_id[3].fare_amount, by_id[3].distance_km, by_id[3].effective_until) == (D("14.00"), D("3.00"), None)
    added = [by_id[i] for i in sorted(by_id) if i > 9]
    assert len(added) == 28 and [r.fare_id for r in added] == list(range(10, 38)) and {r.change for r in added} == {"ADDED"}
    assert [(r.source_station_id, r.destination_station_id) for r in added] == sorted((r.source_station_id, r.destination_station_id) for r in added)
    again = routes.publish_tariff(t.replace(fares=first.drop("change")), planned, day)
    assert {r[0] for r in rows(again, "change")} == {"KEPT"} and sorted(rows(again.drop("change"))) == sorted(rows(first.drop("change")))


def test_a_top_up_made_online_pays_for_the_next_exit(spark):
    def tap(number, action, place, minutes, amount=None, card=1):
        return (number, at(minutes), at(minutes), action, f"CARD-{card}", place, amount, None)

    def top_up(number, minutes, amount, user=7):
        return (number, at(minutes), "POST /api/cards/recharge", user, f'{{"amount": {amount}, "paymentMethod": "UPI"}}')
    t = bundle(spark, stations=[station(1), station(2)], fares=[(1, 1, 2, D("60.00"), D("1.00"), DAY, None)],
               cards=[(1, 7, D("20.00"), True, T0)],
               gate_scans=[tap(1, "ENTRY", 1, 0), tap(2, "EXIT", 2, 10), tap(3, "EXIT", 2, 20), tap(4, "RECHARGE", 2, 30, D("9950.00")), tap(5, "ENTRY", 1, 40, card=9)],
               api_requests=[top_up(1, 20, 50), top_up(2, 50, 9990), top_up(3, 50, 5), top_up(4, 50, 100, user=8)])
    posted = ledger.post_card_ledger(t).checkpoint()
    found = {(r.source, r.record_id): (r.accepted, r.reason, r.change, r.balance_after) for r in posted.collect()}
    assert found == {
        ("TAP", 1): (True, None, D("0.00"), D("20.00")), ("TAP", 2): (False, "INSUFFICIENT_BALANCE", D("0.00"), D("20.00")),
        ("REQUEST", 1): (True, None, D("50.00"), D("70.00")), ("TAP", 3): (True, None, D("-60.00"), D("10.00")),
        ("TAP", 4): (True, None, D("9950.00"), D("9960.00")), ("TAP", 5): (False, "CARD_NOT_FOUND", D("0.00"), None),
        ("REQUEST", 2): (False, "BALANCE_LIMIT", D("0.00"), D("9960.00"))}
    assert rows(ledger.closing_balances(t, posted), "card_id", "balance", "last_used_at") == [(1, D("9960.00"), at(30))]


SALES = {
    "stations": [station(1), station(2), station(3, False)],
    "users": [(7, "Ana", "a@b.co", "1", "h", T0, T0), (8, "Ben", "b@b.co", "1", "h", T0, T0)],
    "cards": [(1, 7, D("5.00"), True, T0)],
    "transactions": [(10, 7, D("12.00"), "Booking", at(0)), (11, 7, D("30.00"), "Recharge", at(1)), (12, 7, D("50.00"), "Recharge", at(2)),
                     (13, 8, D("15.00"), "Booking", at(1500))],
    "bookings": [(20, 10, 1, 2, D("12.00"), at(0)), (21, 13, 2, 1, D("15.00"), at(1500))],
    "payments": [(30, 10, "UPI", "Success"), (31, 11, "Wallet", "Success"), (32, 12, "UPI", "Failed"), (33, 13, "UPI", "Success")],
    "recharges": [(40, 11, 1, at(1))],
    "tickets": [(20, 20, "QR-20", at(0), at(60), False), (21, 21, "QR-21", at(1500), at(1600), True)],
}


def test_forecast_beats_last_week(spark):
    t = load_tables(spark, table_dir("sf0.01"))
    week = dt.date(2024, 3, 25)
    found = forecast.forecast_station_entries(t, week).checkpoint()
    assert found.count() == t.stations.count() * 168 and found.filter("expected_entries IS NULL OR expected_entries < 0").isEmpty()
    taps = t.gate_scans.filter("action = 'ENTRY'").dropDuplicates(["tap_id"])
    counts = taps.groupBy("station_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))
    last = counts.select("station_id", (F.col("hour_start") + F.expr("INTERVAL 7 DAYS")).alias("hour_start"), F.col("n").alias("last"))
    both = found.join(counts, ["station_id", "hour_start"], "left").join(last, ["station_id", "hour_start"], "left").fillna(0).toPandas()
    both["hour"] = both.hour_start.dt.hour
    for keys in (["station_id", "hour_start"], ["station_id"], ["hour"]):
        sums = both.groupby(keys)[["expected_entries", "n", "last"]].sum()
        assert ((sums.expected_entries - sums.n) ** 2).sum() < ((sums["last"] - sums.n) ** 2).sum(), keys
    empty = forecast.forecast_station_entries(t.replace(gate_scans=t.gate_scans.limit(0)), week)
    assert empty.agg(F.sum("expected_entries")).first()[0] == 0.0


def test_late_taps_are_made_good(spark):
    t = load_tables(spark, table_dir("sf0.01"))
    flagged = flag_late(t.gate_scans.dropDuplicates(["tap_id"])).checkpoint()
    timely = ledger.replay_gate_taps(t.replace(gate_scans=flagged.filter("NOT late").drop("late")))
    late = decode_scans(flagged.filter("late").drop("late")).select(
        "tap_id", "ts", "action", "media_type", "media_id", "station_id", F.lit(False).alias("accepted"), F.lit("LATE").alias("reason"),
        F.lit(None).cast("decimal(10,2)").alias("fare"), F.lit(None).cast("decimal(10,2)").alias("balance_after"))
    streamed = timely.unionByName(late).checkpoint()
    found = ledger.late_tap_corrections(t, streamed).checkpoint()
    whole = ledger.replay_gate_taps(t).checkpoint()
    want = {r.card_id: r.balance for r in ledger.upsert_card_balances(t, whole).collect()}
    assert {r.card_id: r.balance for r in ledger.corrected_cards(t, streamed, found).collect()} == want
    assert found.filter("changed_taps > 0 AND adjustment != 0").count() > 0 and found.filter("late_taps = 0").isEmpty()
    cards = {r[0] for r in rows(streamed.filter("reason = 'LATE' AND media_type = 'Card'").join(t.cards, F.col("media_id") == F.col("card_id")), "card_id")}
    assert {r.card_id for r in found.collect()} == cards
