"""Constrained deletes, repairs, SQL lookups, line revenue, missing exits and the live feed over a few made-up rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from faregate import jobs
from faregate.operators import  routes
from tests.conftest import bundle, table_dir
from tests.test_small_tables import DAY, NETWORK, at, rows, station


@pytest.fixture(scope="module")
def t(spark):
    """Rider 1 has a ticket in use and a card, rider 2 an unused ticket and a top-up of card 1, rider 3 nothing."""
    return bundle(
        spark, stations=[station(n) for n in (1, 2, 3)], lines=[(1, "Red", "red", 2, None, True)], station_lines=[(1, 3, 1, 1)],
        fares=[(1, 1, 2, D(10), None, DAY, None), (2, 3, 1, D(20), None, DAY, None), (3, 1, 3, D(20), None, DAY, None),
               (4, 1, 2, D(15), None, dt.date(2024, 3, 1), dt.date(2024, 3, 5))],
        users=[(n, f"Rider {n}", f"r{n}@example.com", "1234567890", "hash", at(0), at(0)) for n in (1, 2, 3)],
        cards=[(1, 1, D(50), True, at(0)), (2, 3, D(0), True, at(0))],
        transactions=[(1, 1, D(10), "Booking", at(1)), (2, 2, D(10), "Booking", at(2)), (3, 2, D(30), "Recharge", at(3))],
        bookings=[(1, 1, 1, 2, D(10), at(1)), (2, 2, 1, 2, D(10), at(2))], recharges=[(1, 3, 1, at(3))],
        payments=[(n, n, "UPI", "Success", at(n)) for n in (1, 2, 3)],
        tickets=[(1, 1, "QR1", at(1), at(99), True, at(5)), (2, 2, "QR2", at(2), at(99), False)],
        journeys=[(1, "Ticket", 1, None, 1, at(5), 2, at(9), None, "Completed"), (2, "Card", None, 1, 1, at(20), 2, at(30), D(10), "Completed"),
                  (3, "Card", None, 1, 2, at(10), 1, at(15), D(10), "Completed")])


def test_fares_are_split_over_lines_to_the_last_cent(spark):
    def ride(number, source, destination, fare):
        return (number, "Card", None, 1, source, at(number), destination, at(60), fare, "Completed")
    # From 3 to 6: two links on line 1, one on line 2.  Stations 7 and 8 have no line in service.
    t = bundle(spark, **NETWORK, journeys=[ride(1, 3, 6, D("10.01")), ride(2, 3, 6, D("10.01")), ride(3, 7, 8, D(5)), ride(4, 1, 1, D(1)), ride(5, 1, 3, None)],
               bookings=[(1, 1, 1, 3, D(7), at(0)), (2, 2, 1, 3, D(9), at(0))], payments=[(1, 1, "UPI", "Success"), (2, 2, "UPI", "Failed")])
    got = {r.line_id: (r.trips, r.revenue) for r in routes.share_line_revenue(t, routes.plan_routes(t)).collect()}
    assert got == {1: (3, D("20.36")), 2: (2, D("6.66")), None: (2, D(6))}


def test_a_replay_leaves_one_open_journey_at_most(spark):
    found = jobs.rider_timeline_replay(spark, table_dir("sf0.001")).checkpoint()
    taps = jobs.replay_gate_taps(spark, table_dir("sf0.001")).filter("accepted")
    assert found.filter("record = 'JOURNEY'").count() == taps.filter("action = 'ENTRY'").count() > 0
    assert found.filter("status = 'Completed'").count() == taps.filter("action = 'EXIT'").count() > 0
    assert found.filter("status = 'Active'").groupBy("media_type", "media_id").count().filter("count > 1").isEmpty()
