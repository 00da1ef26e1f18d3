"""Scan payload decoding and request validation on rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

from faregate.sources.requests import ingest_requests
from faregate.sources.scans import decode_scans

TS = dt.datetime(2024, 2, 1, 8, 0)


def _scans(spark, payloads):
    rows = [(i, TS, TS, "ENTRY", p, 1, None, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "tap_id long, ts timestamp_ntz, received_at timestamp_ntz, action string, payload string, "
              "station_id long, amount decimal(10,2), gate_id string")


def test_payloads(spark):
    cases = {
        "QR-7-1.5": ("Ticket", 7, None),
        "CARD-12x": ("Card", 12, None),
        "CARD-": (None, None, "BAD_ID"),
        "card-1": (None, None, "BAD_FORMAT"),
        "  CARD-5": (None, None, "BAD_FORMAT"),
        "": (None, None, "BAD_FORMAT"),
        "ＣＡＲＤ-5": (None, None, "BAD_FORMAT"),
        "CARD-0": (None, None, "BAD_ID"),
        "CARD-000": (None, None, "BAD_ID"),
        "CARD-99999999999999999999": (None, None, "BAD_ID"),
        "CARD-9223372036854775808": (None, None, "BAD_ID"),
        "CARD-0009223372036854775807": ("Card", 9223372036854775807, None),
        "QR--5": (None, None, "BAD_ID"),
        "CARD- 12": ("Card", 12, None),
        "CARD-１２": (None, None, "BAD_ID"),
        "QR-41": ("Ticket", 41, None),
        "CARD-7-extra": ("Card", 7, None),
    }
    payloads = list(cases)
    got = {r.tap_id: (r.media_type, r.media_id, r.reason) for r in decode_scans(_scans(spark, payloads)).collect()}
    for i, p in enumerate(payloads):
        assert got[i] == cases[p], p


def test_repeated_taps_count_once(spark):
    df = _scans(spark, ["CARD-1", "CARD-1"]).unionByName(_scans(spark, ["CARD-1"]))
    assert decode_scans(df).count() == 2


def _requests(spark, rows):
    return spark.createDataFrame([(i, TS, ep, 1, body) for i, (ep, body) in enumerate(rows)],
                                 "request_id long, ts timestamp_ntz, endpoint string, user_id long, body string")


def test_request_rules(spark):
    # Request bodies below are made up for the test.
    rows = [
        ("POST /api/auth/signup", '{"name": " Ann Lee ", "email": " Ann@Example.COM ", "phone": "+91 98765 43210", '
                                  '"passwordHash": "x"}'),
        ("POST /api/auth/signup", '{"name": "A", "email": "nope", "phone": "12", "passwordHash": ""}'),
        ("POST /api/auth/signup", '{"name": "Bo'),
        ("GET /api/stations/fares", '{"fromStationId": "12", "toStationId": 3}'),
        ("GET /api/stations/fares", '{"fromStationId": "0", "toStationId": "x"}'),
        ("POST /api/tickets/book", '{"fromStationId": 1, "toStationId": 2, "paymentMethod": "Cash"}'),
        ("POST /api/cards/recharge", '{"amount": "10000", "paymentMethod": "UPI"}'),
        ("POST /api/cards/recharge", '{"amount": 9.99, "paymentMethod": "upi"}'),
        ("POST /api/cards/register", '[1, 2]'),
    ]
    got = {r.request_id: r for r in ingest_requests(_requests(spark, rows)).collect()}
    assert got[0].valid and got[0].email_normalized == "ann@example.com"
    assert got[1].errors == ["email", "name", "passwordHash", "phone"]
    assert got[2].errors == ["body"]
    assert got[3].valid and got[3].kind == "fare_quote"
    assert got[4].errors == ["fromStationId", "toStationId"]
    assert got[5].errors == ["paymentMethod"]
    assert got[6].valid
    assert got[7].errors == ["amount", "paymentMethod"]
    assert got[8].errors == ["body"] and not got[8].valid
