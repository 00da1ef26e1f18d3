"""Bulk processing of API requests: sign-ups, card issue, ticket booking, recharges.

Requests are validated once (:mod:`faregate.sources.requests`) and judged in
bulk.  "First request wins" rules are grouped ``min_by`` aggregates, and new
ids come from :func:`faregate.functions.ids.assign_ids`, so the outcome never
depends on how the log is split into files or partitions.  Each operator
returns one decision row per request; the ``*_rows`` helpers project the
accepted decisions into the rows every affected table gains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.functions import folds
from faregate.functions.fares import with_fare
from faregate.functions.ids import assign_ids, max_id
from faregate.functions.text import normalize_email, trim_ws
from faregate.schemas import CARD_FEE, MONEY, TICKET_VALIDITY_HOURS
from faregate.sources.requests import parse_requests
from faregate.sources.tables import Tables

def _order() -> list:
    """Request order: time, then request id."""
    return [F.col("ts").asc(), F.col("request_id").asc()]


def _requests(t: Tables, kind: str) -> DataFrame:
    return parse_requests(t.api_requests).filter(F.col("kind") == kind)


def _first_per(df: DataFrame, key: str, eligible: str) -> DataFrame:
    """Request ids that come first, by (ts, request_id), among eligible requests of each key."""
    return (df.filter(F.col(eligible)).groupBy(key)
            .agg(F.min_by("request_id", F.struct("ts", "request_id")).alias("_first_id"))
            .select(F.col("_first_id").alias("request_id"), F.lit(True).alias("_is_first")))


def register_riders(t: Tables) -> DataFrame:
    """Sign-ups in bulk: emails already taken in any letter case, or by an earlier request, are refused."""
    req = _requests(t, "signup")
    taken = t.users.select(normalize_email(F.col("email")).alias("email_normalized")).distinct() \
        .withColumn("_taken", F.lit(True))
    d = req.join(taken, "email_normalized", "left").withColumn(
        "_eligible", F.col("valid") & F.col("_taken").isNull())
    d = d.join(_first_per(d, "email_normalized", "_eligible"), "request_id", "left")
    reason = (F.when(~F.col("valid"), F.lit("INVALID"))
              .when(F.col("_taken").isNotNull() | F.col("_is_first").isNull(), F.lit("DUPLICATE_EMAIL")))
    d = d.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    d = assign_ids(d, F.col("accepted"), _order(), max_id(t.users, "user_id"), "user_id_new")
    return d.select(
        "request_id", "ts", "accepted", "reason", F.col("user_id_new").alias("user_id"),
        F.when(F.col("accepted"), F.col("name")).alias("name"),
        F.when(F.col("accepted"), F.col("email_normalized")).alias("email"),
        F.when(F.col("accepted"), F.col("phone")).alias("phone"),
        F.when(F.col("accepted"), F.col("password_hash")).alias("password_hash"))


def new_user_rows(decisions: DataFrame) -> DataFrame:
    """Rows that ``users`` gains from accepted sign-ups; created and updated at the request time."""
    return decisions.filter("accepted").select(
        "user_id", "name", "email", "phone", "password_hash",
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))


def insert_users(t: Tables) -> DataFrame:
    """The whole users table after appending accepted sign-ups with serial ids."""
    return t.users.unionByName(new_user_rows(register_riders(t)))


def register_cards(t: Tables) -> DataFrame:
    """Card issue in bulk: one new active card per rider without one, charging the fee."""
    req = _requests(t, "card_registration")
    users = t.users.select(F.col("user_id").alias("_uid"))
    holders = t.cards.filter(F.col("is_active") & F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("_holder")).distinct()
    d = (req.join(users, F.col("user_id") == F.col("_uid"), "left")
         .join(holders, F.col("user_id") == F.col("_holder"), "left"))
    d = d.withColumn("_eligible", F.col("valid") & F.col("_uid").isNotNull() & F.col("_holder").isNull())
    d = d.join(_first_per(d, "user_id", "_eligible"), "request_id", "left")
    reason = (F.when(~F.col("valid"), F.lit("INVALID"))
              .when(F.col("_uid").isNull(), F.lit("USER_NOT_FOUND"))
              .when(F.col("_holder").isNotNull() | F.col("_is_first").isNull(), F.lit("HAS_ACTIVE_CARD")))
    d = d.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    d = assign_ids(d, F.col("accepted"), _order(), max_id(t.cards, "card_id"), "card_id")
    d = d.withColumn("transaction_id", F.col("card_id") - F.lit(max_id(t.cards, "card_id"))
                     + F.lit(max_id(t.transactions, "transaction_id")))
    return d.select("request_id", "user_id", "ts", "accepted", "reason", "card_id", "transaction_id",
                    F.when(F.col("accepted"), F.lit(CARD_FEE).cast(MONEY)).alias("fee"), "payment_method")


def _qr_epoch(ts: F.Column) -> F.Column:
    """Seconds since 1970 with up to six decimals, trailing zeros and a bare point dropped."""
    us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    sec = F.floor(us / F.lit(1_000_000)).cast("long")
    frac = (us - sec * F.lit(1_000_000)).cast("long")
    frac_text = F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")
    return F.when(frac == 0, sec.cast("string")).otherwise(F.concat(sec.cast("string"), F.lit("."), frac_text))


def book_tickets(t: Tables) -> DataFrame:
    """Ticket booking in bulk, priced at the fare valid on each request's date."""
    req = _requests(t, "booking")
    users = t.users.select(F.col("user_id").alias("_uid"))
    d = req.join(users, F.col("user_id") == F.col("_uid"), "left")
    d = with_fare(d, t.fares, "from_station_id", "to_station_id", "ts", out="_fare")
    reason = (F.when(~F.col("valid"), F.lit("INVALID"))
              .when(F.col("_uid").isNull(), F.lit("USER_NOT_FOUND"))
              .when(F.col("from_station_id") == F.col("to_station_id"), F.lit("SAME_STATION"))
              .when(F.col("_fare") == 0, F.lit("NO_FARE")))
    d = d.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    base = max(max_id(t.bookings, "booking_id"), max_id(t.tickets, "ticket_id"))
    d = assign_ids(d, F.col("accepted"), _order(), base, "booking_id")
    ok = F.col("accepted")
    return d.select(
        "request_id", "user_id", "from_station_id", "to_station_id", "ts", "accepted", "reason",
        F.when(ok, F.col("_fare")).alias("fare"), "booking_id", F.col("booking_id").alias("ticket_id"),
        F.when(ok, F.col("ts")).alias("valid_from"),
        F.when(ok, F.col("ts") + F.make_dt_interval(hours=F.lit(TICKET_VALIDITY_HOURS))).alias("valid_until"),
        F.when(ok, F.concat(F.lit("QR-"), F.col("booking_id").cast("string"), F.lit("-"), _qr_epoch(F.col("ts"))))
        .alias("qr_code_data"), "payment_method")


def _recharge_requests(t: Tables) -> DataFrame:
    """Recharge requests with the card they mean and the reason that refuses them whatever its balance."""
    req = _requests(t, "recharge")
    cards = t.cards.select(F.col("card_id").alias("_cid"), F.col("user_id").alias("_owner"),
                           (F.col("balance") * 100).cast("long").alias("stored_c"))
    active = t.cards.filter(F.col("is_active") & F.col("user_id").isNotNull()).groupBy(
        F.col("user_id").alias("_au")).agg(F.min("card_id").alias("_active_card"))
    d = (req.join(active, F.col("user_id") == F.col("_au"), "left")
         .withColumn("_want", F.when(F.col("card_given"), F.col("card_id")).otherwise(F.col("_active_card")))
         .drop("card_id")
         .join(cards, F.col("_want") == F.col("_cid"), "left"))
    pre = (F.when(~F.col("valid"), F.lit("INVALID"))
           .when(F.col("card_given") & (F.col("_cid").isNull() | ~F.col("_owner").eqNullSafe(F.col("user_id"))
                                        | F.col("user_id").isNull()), F.lit("CARD_NOT_OWNED"))
           .when(~F.col("card_given") & F.col("_cid").isNull(), F.lit("NO_ACTIVE_CARD")))
    return d.withColumn("pre_reason", pre).withColumn("amount_c", (F.col("amount") * 100).cast("long"))


def recharge_entries(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Recharge requests that have a card, as ledger entries."""
    d = _recharge_requests(t) if requests is None else requests
    return d.filter(F.col("_cid").isNotNull()).select(
        F.lit("Card").alias("media_type"), F.col("_cid").alias("media_id"), "ts", F.lit(0).alias("source"), F.col("request_id").alias("record_id"),
        F.lit(folds.CREDIT).alias("kind"), F.col("pre_reason").alias("blocked"), F.lit(None).cast("string").alias("blocked_later"),
        F.lit(None).cast("long").alias("station_id"), F.lit(0).alias("day"), "amount_c", F.col("stored_c").alias("opening_c"),
        folds.no_state().alias("start"), "user_id", "amount", "payment_method")


def recharge_cards(t: Tables, chunk_entries: int = folds.CHUNK_ENTRIES) -> DataFrame:
    """Recharges in bulk, per card in (ts, request_id) order, refusing any that would pass the cap."""
    d = _recharge_requests(t)
    settled = folds.settle_entries(recharge_entries(t, d), chunk_entries=chunk_entries)
    accepted = F.col("reason").isNull()
    columns = ["request_id", "user_id", "card_id", "ts", "amount", "accepted", "reason", "old_balance", "new_balance", "payment_method"]
    none = F.lit(None).cast("long")
    unknown = d.filter(F.col("_cid").isNull()).select(
        "*", none.alias("card_id"), F.lit(False).alias("accepted"), F.col("pre_reason").alias("reason"),
        none.cast(MONEY).alias("old_balance"), none.cast(MONEY).alias("new_balance"))
    return settled.select(
        F.col("record_id").alias("request_id"), "user_id", F.col("media_id").alias("card_id"), "ts", "amount", accepted.alias("accepted"), "reason",
        ((F.col("balance_c") - F.when(accepted, F.col("amount_c")).otherwise(0)) / 100).cast(MONEY).alias("old_balance"),
        F.when(accepted, F.col("balance_c") / 100).cast(MONEY).alias("new_balance"), "payment_method").unionByName(unknown.select(columns))


__all__ = ["register_riders", "new_user_rows", "insert_users", "register_cards", "book_tickets", "recharge_cards", "recharge_entries",
           "trim_ws"]
