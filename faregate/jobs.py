"""Job entry points: each takes a session and a folder of tables and returns a DataFrame.

These bind the operators to stored tables with the business parameters the
nightly and reporting runs use (the reporting day is 2024-04-01).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.operators import audit, forecast, gates, history, ledger, maintenance, network, quality, reports, riders, routes, sales
from faregate.sources.requests import REQUEST_COLUMNS, parse_requests, write_requests
from faregate.sources.scans import decode_scans, write_taps
from faregate.functions.ids import assign_ids, max_id
from faregate.session import fresh_folder, shared_folder
from faregate.sources.tables import count_tables, load_tables
from faregate.streaming.events import ticket_booked_events

AS_OF = dt.datetime(2024, 4, 1)
AS_OF_DAY = dt.date(2024, 4, 1)
FARE_LISTING_DAY = dt.date(2024, 2, 10)
FORECAST_WEEK = dt.date(2024, 3, 25)
TARIFF_DAY = dt.date(2024, 7, 1)
TICKET_CHECK_TIME = dt.datetime(2024, 3, 15, 12)


def _t(spark: SparkSession, folder: str):
    return load_tables(spark, folder)


# Sources
def load_and_count_tables(spark: SparkSession, folder: str) -> DataFrame:
    from faregate.schemas import TABLE_NAMES
    from faregate.sources.tables import verify_schema
    for name in TABLE_NAMES:
        verify_schema(spark, folder, name)
    return count_tables(_t(spark, folder))


def ingest_gate_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the scanner log; store resolved taps by event date and the others apart."""
    out = fresh_folder(spark, "ingest_gate_scans")
    decoded = decode_scans(_t(spark, folder).gate_scans).checkpoint()
    write_taps(decoded, f"{out}/resolved", f"{out}/quarantine")
    return decoded


def ingest_api_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the request log; store valid requests by kind and the others apart."""
    out = fresh_folder(spark, "ingest_api_requests")
    parse_requests(_t(spark, folder).api_requests).write.parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    write_requests(parsed, f"{out}/valid", f"{out}/quarantine")
    return parsed.select(*REQUEST_COLUMNS)


# Network and fares
def operational_stations(spark: SparkSession, folder: str) -> DataFrame:
    return network.operational_stations(_t(spark, folder))


def line_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's stations in stop order."""
    t = _t(spark, folder)
    return network.line_stations(t.stations, t.lines, t.station_lines)


def sequence_stations(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh stop table: each line's known stations, numbered without gaps or ties."""
    t = _t(spark, folder)
    known = t.station_lines.join(t.stations.select("station_id"), "station_id").join(t.lines.select("line_id"), "line_id")
    return network.sequence_stations(known.select("station_id", "line_id").distinct())


def plan_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The route with the fewest stops between every two connected stations."""
    return routes.plan_routes(_t(spark, folder))


def segment_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Riders carried between neighbouring stations per hour."""
    t = _t(spark, folder)
    return routes.segment_loads(t, routes.plan_routes(t))


def share_line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """What each line earns per day, from every paid fare."""
    t = _t(spark, folder)
    return routes.share_line_revenue(t, routes.plan_routes(t))


def publish_tariff(spark: SparkSession, folder: str) -> DataFrame:
    """Price all connected pairs by their stops from July 2024 on, and write the new fare table."""
    t = _t(spark, folder)
    out = fresh_folder(spark, "publish_tariff")
    routes.publish_tariff(t, routes.plan_routes(t), TARIFF_DAY).write.parquet(f"{out}/changes")
    published = spark.read.parquet(f"{out}/changes")
    published.drop("change").write.parquet(f"{out}/fares")
    return published


def fare_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return network.fare_matrix(_t(spark, folder).stations, AS_OF_DAY)


def fares_between(spark: SparkSession, folder: str) -> DataFrame:
    return network.fares_between(_t(spark, folder), FARE_LISTING_DAY)


def fares_from(spark: SparkSession, folder: str) -> DataFrame:
    return network.fares_from(_t(spark, folder), FARE_LISTING_DAY)


def journey_fares(spark: SparkSession, folder: str) -> DataFrame:
    return network.journey_fares(_t(spark, folder))


def quote_fares(spark: SparkSession, folder: str) -> DataFrame:
    return network.quote_fares(_t(spark, folder))


# Reports
def popular_routes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.popular_routes(_t(spark, folder))


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_routes(_t(spark, folder), 10)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_summary(_t(spark, folder))


def recent_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recent_daily_summary(_t(spark, folder), AS_OF_DAY, 7)


def station_usage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.station_usage(_t(spark, folder))


def busiest_stations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.busiest_stations(_t(spark, folder), 10)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_revenue(_t(spark, folder), 30)


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    return reports.peak_hours(_t(spark, folder), AS_OF_DAY, 7)


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_mix(_t(spark, folder))


def daily_riders_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_riders_approx(_t(spark, folder))


def forecast_station_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Expected entries per station and hour of the week from 2024-03-25."""
    return forecast.forecast_station_entries(_t(spark, folder), FORECAST_WEEK)


def find_cloned_media(spark: SparkSession, folder: str) -> DataFrame:
    """Cards and tickets that tap at two stations sooner than a train gets there."""
    t = _t(spark, folder)
    return gates.find_cloned_media(t, routes.plan_routes(t))


def late_tap_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_tap_report(_t(spark, folder))


# Riders
def list_users(spark: SparkSession, folder: str) -> DataFrame:
    return riders.list_users(_t(spark, folder))


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return riders.user_profiles(_t(spark, folder))


def user_summary(spark: SparkSession, folder: str) -> DataFrame:
    return riders.user_summary(_t(spark, folder))


def active_cards(spark: SparkSession, folder: str) -> DataFrame:
    return riders.active_cards(_t(spark, folder))


def card_balances(spark: SparkSession, folder: str) -> DataFrame:
    return riders.card_balances(_t(spark, folder))


def card_details(spark: SparkSession, folder: str) -> DataFrame:
    return riders.card_details(_t(spark, folder), 10)


def user_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return riders.user_transactions(_t(spark, folder), 50, 0)


def transaction_details(spark: SparkSession, folder: str) -> DataFrame:
    return riders.transaction_details(_t(spark, folder), 20)


def rider_support_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Each rider's latest payment and card journey, and that journey's price on the reporting day."""
    return riders.support_sheet(_t(spark, folder), AS_OF_DAY)


def export_rider_data(spark: SparkSession, folder: str, user_id: int | None = None) -> DataFrame:
    """Everything stored about one rider; without an id, the one with the most transactions."""
    t = _t(spark, folder)
    return riders.export_rider(t, riders.busiest_rider(t) if user_id is None else user_id)


# History
def list_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return history.list_journeys(_t(spark, folder))


def booking_details(spark: SparkSession, folder: str) -> DataFrame:
    return history.booking_details(_t(spark, folder))


def unused_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return history.unused_tickets(_t(spark, folder), TICKET_CHECK_TIME)


def active_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return history.active_journeys(_t(spark, folder), AS_OF)


def completed_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return history.completed_journeys(_t(spark, folder), 50)


def card_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return history.card_journeys(_t(spark, folder), 50)


def card_statement(spark: SparkSession, folder: str) -> DataFrame:
    return history.card_statement(_t(spark, folder))


def ticket_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.ticket_history(_t(spark, folder), 50)


def card_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.card_history(_t(spark, folder), 50)


def travel_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.travel_history(_t(spark, folder), 50)


def infer_missing_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Where riders without an exit tap probably left, and what they owe."""
    return history.infer_missing_exits(_t(spark, folder), AS_OF)


# Gates and ledger
def admit_cards(spark: SparkSession, folder: str) -> DataFrame:
    return gates.admit_cards(_t(spark, folder))


def admit_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return gates.admit_tickets(_t(spark, folder))


def settle_card_exits(spark: SparkSession, folder: str) -> DataFrame:
    return gates.settle_card_exits(_t(spark, folder))


def settle_ticket_exits(spark: SparkSession, folder: str) -> DataFrame:
    return gates.settle_ticket_exits(_t(spark, folder))


def start_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Decide entries under the start function's checks, number accepted ones and append the journeys."""
    t = _t(spark, folder)
    d = assign_ids(gates.start_journeys(t), F.col("accepted"), [F.col("entry_time"), F.col("tap_id")],
                   max_id(t.journeys, "journey_id"), "journey_id")
    out = fresh_folder(spark, "start_journeys")
    d.write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    decisions.filter("accepted").select(
        "journey_id", F.col("media_type").alias("journey_type"),
        F.when(F.col("media_type") == "Ticket", F.col("media_id")).alias("ticket_id"),
        F.when(F.col("media_type") == "Card", F.col("media_id")).alias("card_id"),
        F.col("station_id").alias("entry_station_id"), "entry_time",
        F.lit(None).cast("long").alias("exit_station_id"), F.lit(None).cast("timestamp_ntz").alias("exit_time"),
        F.lit(None).cast("decimal(10,2)").alias("fare_deducted"), F.lit("Active").alias("status"),
    ).write.parquet(f"{out}/journeys_appended")
    return decisions


def complete_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Close named journeys and write the updated journeys snapshot."""
    t = _t(spark, folder)
    out = fresh_folder(spark, "complete_journeys")
    gates.complete_journeys(t).write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    closing = (decisions.filter("accepted").groupBy("journey_id")
               .agg(F.min_by(F.struct("exit_station_id", "exit_time"), F.struct("exit_time", "tap_id")).alias("_x")))
    j = t.journeys.join(closing, "journey_id", "left")
    j.select("journey_id", "journey_type", "ticket_id", "card_id", "entry_station_id", "entry_time",
             F.coalesce("_x.exit_station_id", "exit_station_id").alias("exit_station_id"),
             F.coalesce("_x.exit_time", "exit_time").alias("exit_time"), "fare_deducted",
             F.when(F.col("_x").isNotNull(), F.lit("Completed")).otherwise(F.col("status")).alias("status")
             ).write.parquet(f"{out}/journeys")
    return decisions


def deduct_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Charge completed card journeys in exit order and write the debited cards snapshot."""
    t = _t(spark, folder)
    out = fresh_folder(spark, "deduct_fares")
    ledger.deduct_fares(t).write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    last = (decisions.filter(F.col("balance_after").isNotNull()).groupBy("card_id")
            .agg(F.min("balance_after").alias("_bal")))
    t.cards.join(last, "card_id", "left").select(
        "card_id", "user_id", F.coalesce("_bal", "balance").alias("balance"), "is_active", "issued_at",
        "last_used_at").write.parquet(f"{out}/cards")
    return decisions


def mark_tickets_used(spark: SparkSession, folder: str) -> DataFrame:
    return gates.mark_tickets_used(_t(spark, folder))


def touch_cards(spark: SparkSession, folder: str) -> DataFrame:
    return gates.touch_cards(_t(spark, folder))


def apply_recharges(spark: SparkSession, folder: str) -> DataFrame:
    return gates.apply_recharges(_t(spark, folder))


def card_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return gates.card_ledger_reconciliation(_t(spark, folder))


def replay_gate_taps(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Settle the whole tap log; write decisions, cards, journeys and used tickets."""
    t = _t(spark, folder)
    out = output or fresh_folder(spark, "replay_gate_taps")
    decode_scans(t.gate_scans).write.parquet(f"{out}/taps")
    decoded = spark.read.parquet(f"{out}/taps")
    good = decoded.filter(F.col("reason").isNull()).drop("reason")
    ledger.settle_taps(t, good).write.parquet(f"{out}/settled")
    settled = spark.read.parquet(f"{out}/settled")
    bad = decoded.filter(F.col("reason").isNotNull()).select(
        "tap_id", "ts", "action", "media_type", "media_id", "station_id", F.lit(False).alias("accepted"), "reason",
        F.lit(None).cast("decimal(10,2)").alias("fare"), F.lit(None).cast("decimal(10,2)").alias("balance_after"))
    decisions = settled.select(*ledger.DECISION_COLUMNS).unionByName(bad)
    ledger.upsert_card_balances(t, decisions).drop("changed").write.parquet(f"{out}/cards")
    ledger.replay_journeys(settled).write.parquet(f"{out}/journeys")
    ledger.replay_used_tickets(settled).write.parquet(f"{out}/tickets_used")
    return decisions


def rider_timeline_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The journeys, used tickets and cards that settling the whole tap log leaves, each also written as its own table."""
    out = fresh_folder(spark, "rider_timeline_replay")
    replay_gate_taps(spark, folder, out)
    return ledger.replay_timeline(*[spark.read.parquet(f"{out}/{name}") for name in ("journeys", "tickets_used", "cards")])


def post_card_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Settle online recharges and gate taps in one ledger per card; write the entries and the cards' closing balances."""
    t = _t(spark, folder)
    out = fresh_folder(spark, "post_card_ledger")
    ledger.post_card_ledger(t).write.parquet(f"{out}/entries")
    posted = spark.read.parquet(f"{out}/entries")
    ledger.closing_balances(t, posted).write.parquet(f"{out}/cards")
    return posted


def upsert_card_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the replay into cards and write the merged snapshot to a fresh folder."""
    t = _t(spark, folder)
    out = fresh_folder(spark, "upsert_card_balances")
    ledger.upsert_card_balances(t, ledger.replay_gate_taps(t)).write.parquet(f"{out}/cards")
    return spark.read.parquet(f"{out}/cards")


# Quality
def check_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_rows(_t(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_t(spark, folder))


def find_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.find_orphans(_t(spark, folder))


def check_booking_fares(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_booking_fares(_t(spark, folder))


def consistency_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.consistency_report(_t(spark, folder), AS_OF)


# Sales
def _payment_rows(t, accepted: DataFrame) -> DataFrame:
    """Successful payments for new transactions, whose ids follow the stored ones without a gap."""
    shift = max_id(t.payments, "payment_id") - max_id(t.transactions, "transaction_id")
    return accepted.select((F.col("transaction_id") + shift).alias("payment_id"), "transaction_id", "payment_method",
                           F.lit("Success").alias("status"), F.col("ts").alias("processed_at"),
                           F.lit(None).cast("string").alias("gateway_ref"))


def register_riders(spark: SparkSession, folder: str) -> DataFrame:
    """Register sign-ups, append accepted riders to users and emit NEW_USER events."""
    from faregate.streaming.events import new_user_events
    t = _t(spark, folder)
    out = fresh_folder(spark, "register_riders")
    sales.register_riders(t).write.parquet(f"{out}/decisions")
    d = spark.read.parquet(f"{out}/decisions")
    new_rows = sales.new_user_rows(d)
    new_rows.write.parquet(f"{out}/users_appended")
    new_user_events(new_rows).write.parquet(f"{out}/events")
    return d.select("request_id", "ts", "accepted", "reason", "user_id", "name", "email")


def insert_with_serial_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The users table after appending accepted sign-ups, written as a new snapshot."""
    t = _t(spark, folder)
    out = fresh_folder(spark, "insert_with_serial_ids")
    sales.insert_users(t).write.parquet(f"{out}/users")
    return spark.read.parquet(f"{out}/users")


def register_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Issue cards; append cards, fee transactions, payments and CARD_REGISTERED events."""
    t = _t(spark, folder)
    out = fresh_folder(spark, "register_cards")
    sales.register_cards(t).write.parquet(f"{out}/decisions")
    d = spark.read.parquet(f"{out}/decisions")
    ok = d.filter("accepted")
    ok.select("card_id", "user_id", F.lit(0).cast("decimal(10,2)").alias("balance"), F.lit(True).alias("is_active"),
              F.col("ts").alias("issued_at"), F.lit(None).cast("timestamp_ntz").alias("last_used_at")
              ).write.parquet(f"{out}/cards_appended")
    ok.select("transaction_id", "user_id", F.col("fee").alias("amount"), F.lit("Recharge").alias("transaction_type"),
              F.col("ts").alias("transaction_time"), F.lit("Smart card registration fee").alias("description")
              ).write.parquet(f"{out}/transactions_appended")
    _payment_rows(t, ok).write.parquet(f"{out}/payments_appended")
    ok.select(F.lit("CARD_REGISTERED").alias("event"), F.col("ts").alias("timestamp"),
              F.col("card_id").alias("record_id"),
              F.to_json(F.struct(F.col("card_id").alias("cardId"), F.col("user_id").alias("userId"),
                                 F.lit(50).alias("fee"))).alias("data")).write.parquet(f"{out}/events")
    return d.drop("payment_method")


def book_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Book tickets; append transactions, bookings, payments, tickets and TICKET_BOOKED events."""
    t = _t(spark, folder)
    out = fresh_folder(spark, "book_tickets")
    sales.book_tickets(t).write.parquet(f"{out}/decisions")
    d = spark.read.parquet(f"{out}/decisions")
    # Booking ids follow the stored bookings without a gap, so the same steps lead on from the stored transactions.
    shift = max_id(t.transactions, "transaction_id") - max_id(t.bookings, "booking_id")
    ok = d.filter("accepted").withColumn("transaction_id", F.col("booking_id") + shift)
    ok.select("transaction_id", "user_id", F.col("fare").alias("amount"),
              F.lit("Booking").alias("transaction_type"), F.col("ts").alias("transaction_time"),
              F.lit(None).cast("string").alias("description")).write.parquet(f"{out}/transactions_appended")
    ok.select("booking_id", "transaction_id",
              F.col("from_station_id").alias("source_station_id"),
              F.col("to_station_id").alias("destination_station_id"), F.col("fare").alias("total_fare"),
              F.col("ts").alias("booking_date")).write.parquet(f"{out}/bookings_appended")
    _payment_rows(t, ok).write.parquet(f"{out}/payments_appended")
    ok.select("ticket_id", "booking_id", "qr_code_data", "valid_from", "valid_until", F.lit(False).alias("is_used"),
              F.lit(None).cast("timestamp_ntz").alias("used_at")).write.parquet(f"{out}/tickets_appended")
    added = {name: spark.read.parquet(f"{out}/{name}_appended") for name in ("transactions", "bookings", "tickets")}
    ticket_booked_events(added["tickets"], t.replace(**added)).write.parquet(f"{out}/events")
    return d.drop("payment_method")


def recharge_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Recharge cards; append transactions, recharges, payments, the cards snapshot and CARD_RECHARGED events."""
    t = _t(spark, folder)
    out = fresh_folder(spark, "recharge_cards")
    sales.recharge_cards(t).write.parquet(f"{out}/decisions")
    d = spark.read.parquet(f"{out}/decisions")
    ok = assign_ids(d.filter("accepted"), F.lit(True), [F.col("ts"), F.col("request_id")],
                    max_id(t.transactions, "transaction_id"), "transaction_id")
    ok.write.parquet(f"{out}/accepted")
    ok = spark.read.parquet(f"{out}/accepted")
    ok.select("transaction_id", "user_id", "amount", F.lit("Recharge").alias("transaction_type"),
              F.col("ts").alias("transaction_time"), F.lit(None).cast("string").alias("description")
              ).write.parquet(f"{out}/transactions_appended")
    shift = max_id(t.recharges, "recharge_id") - max_id(t.transactions, "transaction_id")
    ok.select((F.col("transaction_id") + shift).alias("recharge_id"), "transaction_id", "card_id",
              F.col("ts").alias("recharge_date")).write.parquet(f"{out}/recharges_appended")
    _payment_rows(t, ok).write.parquet(f"{out}/payments_appended")
    last = ok.groupBy("card_id").agg(F.max_by("new_balance", F.struct("ts", "request_id")).alias("_bal"),
                                     F.max("ts").alias("_use"))
    t.cards.join(last, "card_id", "left").select(
        "card_id", "user_id", F.coalesce("_bal", "balance").alias("balance"), "is_active", "issued_at",
        F.greatest("last_used_at", "_use").alias("last_used_at")).write.parquet(f"{out}/cards")
    ok.select(F.lit("CARD_RECHARGED").alias("event"), F.col("ts").alias("timestamp"),
              F.col("transaction_id").alias("record_id"),
              F.to_json(F.struct(F.col("card_id").alias("cardId"), F.col("user_id").alias("userId"),
                                 F.col("amount").alias("amount"), F.col("new_balance").alias("newBalance")))
              .alias("data")).write.parquet(f"{out}/events")
    return d.drop("payment_method")


# Audit and maintenance
def _recharged_cards(t) -> DataFrame:
    applied = gates.apply_recharges(t).select("card_id", F.col("new_balance").alias("_nb"),
                                              F.col("last_used_at").alias("_lu"))
    return t.cards.join(applied, "card_id", "left").select(
        "card_id", "user_id", F.coalesce("_nb", "balance").alias("balance"),
        "is_active", "issued_at", F.when(F.col("_nb").isNotNull(), F.col("_lu")).otherwise(F.col("last_used_at"))
        .alias("last_used_at"))


def audit_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows for the cards table before and after crediting recharges; appended to an audit log."""
    t = _t(spark, folder)
    changes = audit.snapshot_changes(t.cards, _recharged_cards(t), "cards", "card_id")
    out = fresh_folder(spark, "audit_log")
    audit.with_log_ids(changes, 1, AS_OF).write.parquet(f"{out}/audit_log")
    return spark.read.parquet(f"{out}/audit_log").select(*audit.AUDIT_COLUMNS)


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audit.audit_summary(audit.snapshot_changes(t.cards, _recharged_cards(t), "cards", "card_id"))


def backfill_user_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize emails; write the users snapshot and audit rows for changed riders."""
    t = _t(spark, folder)
    out = fresh_folder(spark, "backfill_user_emails")
    maintenance.backfill_user_emails(t, AS_OF).write.parquet(f"{out}/decisions")
    d = spark.read.parquet(f"{out}/decisions")
    after = maintenance.backfilled_users(t, d)
    after.write.parquet(f"{out}/users")
    changed = d.filter("changed").select("user_id")
    before = t.users.join(changed, "user_id", "left_semi").drop("password_hash")
    new = spark.read.parquet(f"{out}/users").join(changed, "user_id", "left_semi").drop("password_hash")
    audit.snapshot_changes(before, new.select(*before.columns), "users", "user_id").write.parquet(f"{out}/audit")
    return d


def repair_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Repair values whose right value is known; write the five tables afterwards and return every changed value."""
    t = _t(spark, folder)
    out = fresh_folder(spark, "repair_tables")
    repaired = maintenance.repairs(t, AS_OF)
    for name, rows in repaired.items():
        maintenance.repaired_table(t, name, rows).write.parquet(f"{out}/{name}")
    return maintenance.repaired_values(repaired)


def merge_duplicate_riders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge accounts that share an email in different spelling; write the users, cards and transactions afterwards."""
    t = _t(spark, folder)
    out = fresh_folder(spark, "merge_duplicate_riders")
    maintenance.merged_riders(t).write.parquet(f"{out}/merged")
    merged = spark.read.parquet(f"{out}/merged")
    for name, rows in maintenance.tables_after_merge(t, merged, AS_OF).items():
        rows.write.parquet(f"{out}/{name}")
    return maintenance.merge_report(t, merged, {name: spark.read.parquet(f"{out}/{name}") for name in ("users", "cards", "transactions")})


PURGE_BEFORE = dt.datetime(2023, 2, 1)


def purge_riders(spark: SparkSession, folder: str) -> DataFrame:
    """Erase riders created before 2023-02-01 with all they own; write the eight purged tables."""
    t = _t(spark, folder)
    out = fresh_folder(spark, "purge_riders")
    riders_ = t.users.filter(F.col("created_at") < F.lit(PURGE_BEFORE).cast("timestamp_ntz")).select("user_id")
    removed = {}
    for name, keys in maintenance.purge_sets(t, riders_).items():
        keys.write.parquet(f"{out}/removed/{name}")
        removed[name] = spark.read.parquet(f"{out}/removed/{name}")
    for name, df in maintenance.purged_tables(t, removed).items():
        df.write.parquet(f"{out}/{name}")
    return maintenance.purge_report(t, removed)


def delete_with_constraints(spark: SparkSession, folder: str, table: str = "users",
                            condition: str = f"created_at < TIMESTAMP_NTZ'{PURGE_BEFORE}'") -> DataFrame:
    """Delete rows of a table (riders created before 2023-02-01) under the rules for rows that refer to them; write the tables left."""
    t = _t(spark, folder)
    out = fresh_folder(spark, "delete_with_constraints")
    chosen = t[table].filter(condition)
    maintenance.deletion_effects(t, table, chosen).write.parquet(f"{out}/effects")
    effects = spark.read.parquet(f"{out}/effects")
    maintenance.deletion_report(table, chosen, effects).write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    for name, left in maintenance.tables_after_deletion(t, table, effects, decisions).items():
        left.write.parquet(f"{out}/{name}")
    return decisions


# Plans and the event feed
def refresh_analytics_views(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Recompute the three stored views and publish them together, where readers of ``output`` find the newest ones."""
    from faregate.plans.views import refresh_views
    return refresh_views(_t(spark, folder), output or f"{shared_folder(spark)}/faregate/views")


def nightly_settlement(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The seven-stage nightly close; a run that was cut off goes on where it stopped if given its ``output`` again."""
    from faregate.plans.settlement import run_nightly
    return run_nightly(_t(spark, folder), output or fresh_folder(spark, "nightly"), AS_OF)


def to_events(spark: SparkSession, folder: str) -> DataFrame:
    from faregate.streaming.events import to_events as build
    return build(_t(spark, folder))


def read_event_feed(spark: SparkSession, folder: str) -> DataFrame:
    from faregate.streaming.events import read_event_feed as build
    return build(_t(spark, folder))


def publish_event_feed(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stream the feed into a sink folder until the sources are read, then return the sink's content."""
    from faregate.streaming.events import publish_event_feed as publish
    from faregate.streaming.events import read_published
    out = output or fresh_folder(spark, "event_feed")  # given again, the stream goes on from its checkpoint
    writer = publish(spark, _t(spark, folder), folder, f"{out}/sink", f"{out}/checkpoint")
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return read_published(spark, f"{out}/sink")


def follow_event_feed(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Follow the feed until its sources are read; return the count and latest event of each type."""
    from faregate.streaming import events
    out = output or fresh_folder(spark, "follow_event_feed")  # given again, the streams go on from their checkpoints
    for query in [writer.trigger(availableNow=True).start() for writer in events.follow_event_feed(spark, _t(spark, folder), folder, out)]:
        query.awaitTermination()
    return events.feed_totals(spark, out)


def stream_gate_taps(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Settle the scanner log as a stream until it is read, then return every tap's decision."""
    from faregate.streaming import taps
    t = _t(spark, folder)
    out = output or fresh_folder(spark, "stream_gate_taps")  # given again, the stream goes on from its checkpoint
    query = taps.run_stream(taps.scan_stream(spark, folder), taps.taps_batch(spark, t, f"{out}/state"),
                            f"{out}/checkpoint")
    query.awaitTermination()
    return taps.settled_taps(spark, t, f"{out}/state")


def late_tap_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the streamed settlement with the full replay for cards with late taps; write the corrected cards."""
    t = _t(spark, folder)
    out = fresh_folder(spark, "late_tap_corrections")
    stream_gate_taps(spark, folder).write.parquet(f"{out}/streamed")
    streamed = spark.read.parquet(f"{out}/streamed")
    ledger.late_tap_corrections(t, streamed).write.parquet(f"{out}/corrections")
    found = spark.read.parquet(f"{out}/corrections")
    ledger.corrected_cards(t, streamed, found).write.parquet(f"{out}/cards")
    return found


def live_station_flow(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Per-station entries and exits in 15-minute windows, computed as a stream."""
    from faregate.streaming import taps
    t = _t(spark, folder)
    out = output or fresh_folder(spark, "live_station_flow")  # given again, the stream goes on from its checkpoint
    query = taps.run_stream(taps.scan_stream(spark, folder), taps.flow_batch(spark, f"{out}/state"),
                            f"{out}/checkpoint")
    query.awaitTermination()
    return taps.station_flow(spark, t, f"{out}/state")
