"""Bulk request processing and table upkeep against plain Python over rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from faregate.operators import  sales
from tests.conftest import bundle

T0 = dt.datetime(2024, 3, 1, 9, 0)


def _user(uid, email, created=T0):
    return (uid, f"Rider {uid}", email, "+91 9000000000", "h", created, created)


def _request(rid, endpoint, body, user_id=None, ts=None):
    return (rid, ts or T0 + dt.timedelta(seconds=rid), endpoint, user_id, body)


def test_signups_refuse_taken_emails_in_any_case(spark):
    # Riders and request bodies below are made up for the test.
    t = bundle(spark, users=[_user(5, "Taken@Example.com")], api_requests=[
        _request(1, "POST /api/auth/signup", '{"name": "Ana", "email": "taken@example.com", "phone": "+91 9876543210", "passwordHash": "x"}'),
        _request(2, "POST /api/auth/signup", '{"name": "Ben", "email": " New@Example.com", "phone": "+91 9876543210", "passwordHash": "x"}'),
        _request(3, "POST /api/auth/signup", '{"name": "Ben", "email": "new@example.COM", "phone": "+91 9876543210", "passwordHash": "x"}'),
        _request(4, "POST /api/auth/signup", '{"name": "C", "email": "c@example.com", "phone": "+91 9876543210", "passwordHash": "x"}'),
    ])
    got = {r.request_id: (r.reason, r.user_id, r.email) for r in sales.register_riders(t).collect()}
    assert got == {1: ("DUPLICATE_EMAIL", None, None), 2: (None, 6, "new@example.com"),
                   3: ("DUPLICATE_EMAIL", None, None), 4: ("INVALID", None, None)}


def test_recharges_fold_per_card_under_the_cap(spark):
    cards = [(1, 7, Decimal("9990.00"), True, T0, None), (2, 7, Decimal("50.00"), False, T0, None),
             (3, 8, Decimal("0.00"), True, T0, None)]
    body = '{{"amount": {a}, "paymentMethod": "UPI"{c}}}'
    reqs = [
        _request(1, "POST /api/cards/recharge", body.format(a=20, c=""), 7),
        _request(2, "POST /api/cards/recharge", body.format(a=10, c=""), 7),
        _request(3, "POST /api/cards/recharge", body.format(a=100, c=', "cardId": 2'), 7),
        _request(4, "POST /api/cards/recharge", body.format(a=100, c=', "cardId": 3'), 7),
        _request(5, "POST /api/cards/recharge", body.format(a=5, c=""), 8),
        _request(6, "POST /api/cards/recharge", body.format(a=100, c=""), 9),
    ]
    t = bundle(spark, cards=cards, api_requests=reqs)
    got = {r.request_id: (r.reason, r.card_id, r.old_balance, r.new_balance) for r in sales.recharge_cards(t).collect()}
    assert got == {
        1: ("BALANCE_LIMIT", 1, Decimal("9990.00"), None),
        2: (None, 1, Decimal("9990.00"), Decimal("10000.00")),
        3: (None, 2, Decimal("50.00"), Decimal("150.00")),
        4: ("CARD_NOT_OWNED", 3, Decimal("0.00"), None),
        5: ("INVALID", 3, Decimal("0.00"), None),
        6: ("NO_ACTIVE_CARD", None, None, None),
    }


def test_booking_prices_and_qr_text(spark):
    fares = [(1, 1, 2, Decimal("12.00"), Decimal("1.50"), dt.date(2023, 1, 1), None)]
    stamp = dt.datetime(2024, 3, 1, 9, 0, 0, 500000)
    t = bundle(spark, users=[_user(7, "a@b.co")], fares=fares, tickets=[
        (40, 40, "QR-40-1", T0, T0, False, None)], api_requests=[
        _request(1, "POST /api/tickets/book", '{"fromStationId": 1, "toStationId": 2, "paymentMethod": "UPI"}', 7, stamp),
        _request(2, "POST /api/tickets/book", '{"fromStationId": 2, "toStationId": 1, "paymentMethod": "UPI"}', 7),
        _request(3, "POST /api/tickets/book", '{"fromStationId": 1, "toStationId": 1, "paymentMethod": "UPI"}', 7),
        _request(4, "POST /api/tickets/book", '{"fromStationId": 1, "toStationId": 2, "paymentMethod": "UPI"}', 99),
    ])
    got = {r.request_id: r for r in sales.book_tickets(t).collect()}
    assert got[1].reason is None and got[1].fare == Decimal("12.00") and got[1].booking_id == 41
    assert got[1].qr_code_data == "QR-41-1709283600.5"
    assert got[1].valid_until - got[1].valid_from == dt.timedelta(hours=24)
    assert [got[i].reason for i in (2, 3, 4)] == ["NO_FARE", "SAME_STATION", "USER_NOT_FOUND"]
