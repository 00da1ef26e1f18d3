"""The tap replay against a plain sequential model, and the stream against the replay after a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from faregate.functions.lateness import flag_late
from faregate.operators import ledger, sales
from faregate.sources.scans import decode_scans
from faregate.sources.tables import load_tables
from faregate.streaming import taps
from tests.conftest import table_dir


def _read(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _fare(fares, src, dst, day):
    best = None
    for f in fares:
        if f["source_station_id"] == src and f["destination_station_id"] == dst and f["effective_from"] is not None \
                and f["effective_from"] <= day and (
                f["effective_until"] is None or day < f["effective_until"]):
            key = (f["effective_from"], -f["fare_id"])
            if best is None or key > best[0]:
                best = (key, f["fare_amount"])
    return best[1] if best else Decimal("0.00")


def sequential_model(folder, decoded_rows):
    """Every tap in global (ts, tap_id) order against one dictionary of state: no partitioning at all."""
    stations = {s["station_id"]: s for s in _read(folder, "stations")}
    cards = {c["card_id"]: c for c in _read(folder, "cards")}
    bookings = {b["booking_id"]: b for b in _read(folder, "bookings")}
    tickets = {k["ticket_id"]: k for k in _read(folder, "tickets") if k["booking_id"] in bookings}
    fares = _read(folder, "fares")
    balance = {cid: c["balance"] for cid, c in cards.items()}
    open_at, used, out = {}, set(), {}
    for r in sorted(decoded_rows, key=lambda r: (r["ts"], r["tap_id"])):
        if r["reason"] is not None:
            out[r["tap_id"]] = (r["reason"], None, None)
            continue
        key = (r["media_type"], r["media_id"])
        st = stations.get(r["station_id"])
        st_reason = "STATION_NOT_FOUND" if st is None else ("STATION_CLOSED" if not st["is_operational"] else None)
        reason, fare, bal = None, None, None
        if r["media_type"] == "Card":
            card = cards.get(r["media_id"])
            if r["action"] == "ENTRY":
                reason = st_reason or (card is None and "CARD_NOT_FOUND") or (
                    not card["is_active"] and "CARD_INACTIVE") or (
                    balance[r["media_id"]] < Decimal("10") and "BELOW_MIN_BALANCE") or (
                    key in open_at and "JOURNEY_OPEN") or None
                if reason is None:
                    open_at[key] = r["station_id"]
            elif r["action"] == "EXIT":
                reason = st_reason or (key not in open_at and "NO_OPEN_JOURNEY") or None
                if reason is None:
                    f = _fare(fares, open_at[key], r["station_id"], r["ts"].date())
                    if card is not None and balance[r["media_id"]] < f:
                        reason = "INSUFFICIENT_BALANCE"
                    else:
                        if card is not None:
                            balance[r["media_id"]] -= f
                        fare = f if f > 0 else None
                        del open_at[key]
            else:
                amount = r["amount"]
                if amount is None or not Decimal("10") <= amount <= Decimal("10000"):
                    reason = "INVALID_AMOUNT"
                elif card is None:
                    reason = "CARD_NOT_FOUND"
                elif not card["is_active"]:
                    reason = "NO_ACTIVE_CARD"
                elif balance[r["media_id"]] + amount > Decimal("10000"):
                    reason = "BALANCE_LIMIT"
                else:
                    balance[r["media_id"]] += amount
            bal = balance.get(r["media_id"]) if card is not None else None
        else:
            ticket = tickets.get(r["media_id"])
            if r["action"] == "ENTRY":
                booking = bookings[ticket["booking_id"]] if ticket else None
                reason = st_reason or (ticket is None and "TICKET_NOT_FOUND") or (
                    key in used and "TICKET_USED") or (
                    not ticket["valid_from"] <= r["ts"] <= ticket["valid_until"] and "OUTSIDE_VALIDITY") or (
                    booking["source_station_id"] != r["station_id"] and "WRONG_STATION") or (
                    key in open_at and "JOURNEY_OPEN") or None
                if reason is None:
                    used.add(key)
                    open_at[key] = r["station_id"]
            elif r["action"] == "EXIT":
                reason = st_reason or (key not in open_at and "NO_OPEN_JOURNEY") or None
                if reason is None:
                    paid = bookings[ticket["booking_id"]]["total_fare"] if ticket else None
                    actual = _fare(fares, open_at[key], r["station_id"], r["ts"].date())
                    if paid is not None and actual > paid:
                        reason = "INSUFFICIENT_FARE"
                    else:
                        del open_at[key]
            else:
                reason = "WRONG_MEDIA"
        out[r["tap_id"]] = (reason, fare, bal)
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_replay_matches_sequential_model(spark, which):
    folder = table_dir(which)
    t = load_tables(spark, folder)
    decoded = [r.asDict() for r in decode_scans(t.gate_scans).collect()]
    expected = sequential_model(folder, decoded)
    got = {r.tap_id: (r.reason, r.fare, r.balance_after) for r in ledger.replay_gate_taps(t).collect()}
    assert got.keys() == expected.keys()
    bad = [(k, got[k], expected[k]) for k in got if got[k] != expected[k]]
    assert not bad, bad[:5]


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_a_busy_card_settles_in_chunks_as_in_one_go(spark):
    """All cards' taps made over to one card, whose balance keeps running into both limits."""
    t = load_tables(spark, table_dir("sf0.001"))
    one = F.when(F.col("media_type") == "Card", F.lit(7)).otherwise(F.col("media_id"))
    taps_ = decode_scans(t.gate_scans).filter("reason IS NULL").withColumn("media_id", one.cast("long")).drop("reason")
    cards = t.cards.withColumn("is_active", F.lit(True)).withColumn("balance", F.lit(9000).cast("decimal(10,2)"))
    t = t.replace(cards=cards)
    columns = ("tap_id", "reason", "fare", "balance_after", "journey_seq", "entry_station_id", "entry_ts", *ledger.STATE_COLUMNS)
    whole = _rows(ledger.settle_taps(t, taps_), *columns)
    assert {"BALANCE_LIMIT", "JOURNEY_OPEN", None} <= {r[1] for r in whole}
    for size in (60, 400):
        assert _rows(ledger.settle_taps(t, taps_, chunk_entries=size), *columns) == whole


def test_busy_cards_are_debited_and_credited_in_chunks_as_in_one_go(spark):
    t = load_tables(spark, table_dir("sf0.01"))
    t = t.replace(journeys=t.journeys.withColumn("card_id", F.when(F.col("card_id").isNotNull(), F.col("card_id") % 5 + 1)))
    columns = ("journey_id", "reason", "charged", "balance_after")
    whole = _rows(ledger.deduct_fares(t), *columns)
    assert {"INSUFFICIENT_BALANCE", None} <= {r[1] for r in whole}
    assert _rows(ledger.deduct_fares(t, chunk_entries=50), *columns) == whole
    columns = ("request_id", "reason", "old_balance", "new_balance")
    assert _rows(sales.recharge_cards(t, chunk_entries=1), *columns) == _rows(sales.recharge_cards(t), *columns)


def test_stream_equals_replay_of_timely_taps_after_restart(spark, monkeypatch):
    monkeypatch.setattr(taps, "WHOLE_STATE_EVERY", 2)
    folder = table_dir("sf0.001")
    t = load_tables(spark, folder)
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    # The scanner log split into four arrival-ordered files, delivered in two rounds.
    scans = t.gate_scans.withColumn("_part", F.ntile(4).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at", "tap_id")))
    chunks = os.path.join(work, "chunks")
    scans.write.partitionBy("_part").parquet(chunks)
    os.makedirs(landing)

    def deliver(part):
        src = os.path.join(chunks, f"_part={part}")
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(landing, f"gate_scans-{part}-{name}"))

    state, checkpoint = os.path.join(work, "state"), os.path.join(work, "checkpoint")
    for rounds in ([1, 2], [3, 4]):
        for part in rounds:
            deliver(part)
        query = taps.run_stream(taps.scan_stream(spark, landing, max_files_per_trigger=1),
                                taps.taps_batch(spark, t, state), checkpoint)
        query.awaitTermination()
    got = {r.tap_id: (r.reason, r.fare, r.balance_after) for r in taps.settled_taps(spark, t, state).collect()}
    flagged = flag_late(t.gate_scans).filter(~F.col("late")).drop("late")
    timely = ledger.replay_gate_taps(t.replace(gate_scans=flagged))
    expected = {r.tap_id: (r.reason, r.fare, r.balance_after) for r in timely.collect()}
    late = set(got) - set(expected)
    assert all(got[k][0] == "LATE" for k in late)
    assert {k: got[k] for k in expected} == expected
    log = taps.BatchLog(spark, state)
    assert len(log.committed()) >= 4 and len(log.since_whole_state()) <= 2


def test_station_flow_stream_equals_batch_counts(spark):
    folder = table_dir("sf0.001")
    t = load_tables(spark, folder)
    work = tempfile.mkdtemp(prefix="flow-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    # The scanner log split into three arrival-ordered files, delivered in two rounds.
    from pyspark.sql import Window
    scans = t.gate_scans.withColumn("_part", F.ntile(3).over(Window.orderBy("received_at", "tap_id")))
    chunks = os.path.join(work, "chunks")
    scans.write.partitionBy("_part").parquet(chunks)
    state, checkpoint = os.path.join(work, "state"), os.path.join(work, "checkpoint")
    for rounds in ([1], [2, 3]):
        for part in rounds:
            src = os.path.join(chunks, f"_part={part}")
            for name in sorted(os.listdir(src)):
                if name.endswith(".parquet"):
                    os.link(os.path.join(src, name), os.path.join(landing, f"gate_scans-{part}-{name}"))
        query = taps.run_stream(taps.scan_stream(spark, landing, max_files_per_trigger=1),
                                taps.flow_batch(spark, state), checkpoint)
        query.awaitTermination()
    got = {(r.station_id, r.window_start): (r.entries, r.exits, r.late_dropped)
           for r in taps.station_flow(spark, t, state).collect()}
    moves = flag_late(t.gate_scans.dropDuplicates(["tap_id"])).filter(F.col("action").isin("ENTRY", "EXIT"))
    quarter = F.date_trunc("hour", "ts") + F.make_dt_interval(mins=(F.floor(F.minute("ts") / 15) * 15).cast("int"))
    batch = moves.groupBy("station_id", quarter.alias("w")).agg(
        F.count_if(~F.col("late") & (F.col("action") == "ENTRY")).alias("e"),
        F.count_if(~F.col("late") & (F.col("action") == "EXIT")).alias("x"),
        F.count_if(F.col("late")).alias("l"))
    expected = {(r.station_id, r.w): (r.e, r.x, r.l) for r in batch.collect()}
    assert got == expected
