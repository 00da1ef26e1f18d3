"""The card and ticket ledger: settling a whole tap log in time order.

Each medium (a card or a ticket) is a key; its taps apply in ``(ts, tap_id)``
order, each against the state the earlier ones left: balance, open journey,
ticket use.  Everything that does not depend on that state is worked out first,
in Spark, per tap: station existence and status, the card's opening balance
and flag, the ticket's validity and booked route.  Only the transition runs
in order (see :mod:`faregate.functions.folds`).

An exit's fare depends on where the open journey began, which only the
transition knows, so it looks fares up itself.  The fare versions are a
dimension bounded by stations squared times versions, whatever the traffic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.functions import folds
from faregate.functions.fares import with_fare
from faregate.operators.sales import recharge_entries
from faregate.schemas import MONEY
from faregate.sources.scans import decode_scans
from faregate.sources.tables import Tables

RECHARGE_MIN_CENTS = 1_000     # 10.00
RECHARGE_MAX_CENTS = 1_000_000  # 10000.00

DECISION_COLUMNS = ("tap_id", "ts", "action", "media_type", "media_id", "station_id", "accepted", "reason",
                    "fare", "balance_after")

# Per-medium state carried between runs (for example between stream batches).
STATE_COLUMNS = tuple(folds.STATE.names)


def fare_table(fares: DataFrame) -> dict:
    """Fare versions keyed by route, newest start first, as (from_day, until_day, cents).

    Their number is bounded by the network's pairs of stations, not by traffic.
    """
    found = fares.filter(F.col("effective_from").isNotNull()).select(
        "source_station_id", "destination_station_id", F.unix_date("effective_from"), F.unix_date("effective_until"),
        (F.col("fare_amount") * 100).cast("long"), "fare_id").toArrow()
    table: dict = {}
    for source, destination, *version in zip(*(column.to_pylist() for column in found.columns)):
        table.setdefault((source, destination), []).append(version)
    for route, versions in table.items():
        versions.sort(key=lambda version: (-version[0], version[3]))
        table[route] = [tuple(version[:3]) for version in versions]
    return table


def money(cents: str) -> F.Column:
    """Cents as an exact amount."""
    return (F.col(cents) / 100).cast(MONEY)


def tap_entries(t: Tables, taps: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Decoded taps as ledger entries, with every check that does not depend on earlier taps.

    ``state`` (media_type, media_id and the state columns) seeds media that
    earlier runs already settled.
    """
    st = t.stations.select(F.col("station_id").alias("_sid"), F.col("is_operational").alias("_sop"))
    cards = t.cards.select(F.col("card_id").alias("_cid"), (F.col("balance") * 100).cast("long").alias("c_bal"),
                           F.coalesce(F.col("is_active"), F.lit(False)).alias("c_active"))
    tickets = t.tickets.select(F.col("ticket_id").alias("_tid"), "booking_id",
                               F.col("valid_from").alias("k_from"), F.col("valid_until").alias("k_until"))
    bookings = t.bookings.select("booking_id", F.col("source_station_id").alias("k_src"),
                                 (F.col("total_fare") * 100).cast("long").alias("k_paid"))
    is_card, action = F.col("media_type") == "Card", F.col("action")
    d = (taps.join(st, F.col("station_id") == F.col("_sid"), "left")
         .join(cards, is_card & (F.col("media_id") == F.col("_cid")), "left")
         .join(tickets.join(bookings, "booking_id").drop("booking_id"), ~is_card & (F.col("media_id") == F.col("_tid")), "left"))
    if state is None:
        d = d.withColumn("start", folds.no_state())
    else:
        d = d.join(state.select(*folds.MEDIUM, F.struct(*STATE_COLUMNS).alias("start")), folds.MEDIUM, "left").withColumn(
            "start", F.coalesce("start", folds.no_state()))
    station = F.when(F.col("_sid").isNull(), "STATION_NOT_FOUND").when(~F.coalesce("_sop", F.lit(False)), "STATION_CLOSED")
    amount = (F.col("amount") * 100).cast("long")
    inactive = ~F.coalesce("c_active", F.lit(False))
    blocked = (F.when(~action.isin("ENTRY", "EXIT", "RECHARGE"), "UNKNOWN_ACTION")
               .when((action == "RECHARGE") & ~is_card, "WRONG_MEDIA")
               .when((action == "RECHARGE") & ~F.coalesce(amount.between(RECHARGE_MIN_CENTS, RECHARGE_MAX_CENTS), F.lit(False)), "INVALID_AMOUNT")
               .when((action != "RECHARGE") & station.isNotNull(), station)
               .when((action == "ENTRY") & ~is_card & F.col("_tid").isNull(), "TICKET_NOT_FOUND")
               .when((action != "EXIT") & is_card & F.col("_cid").isNull(), "CARD_NOT_FOUND")
               .when((action == "ENTRY") & is_card & inactive, "CARD_INACTIVE")
               .when((action == "RECHARGE") & inactive, "NO_ACTIVE_CARD"))
    later = (F.when((F.col("ts") < F.col("k_from")) | (F.col("ts") > F.col("k_until")), "OUTSIDE_VALIDITY")
             .when(~F.col("k_src").eqNullSafe(F.col("station_id")), "WRONG_STATION"))
    kind = (F.when(action == "ENTRY", F.when(is_card, folds.CARD_ENTRY).otherwise(folds.TICKET_ENTRY))
            .when(action == "EXIT", F.when(is_card, folds.CARD_EXIT).otherwise(folds.TICKET_EXIT))
            .when(action == "RECHARGE", folds.CREDIT).otherwise(folds.NOTHING))
    return d.select(
        "media_type", "media_id", "ts", F.lit(1).alias("source"), F.col("tap_id").alias("record_id"), "action", kind.alias("kind"),
        blocked.alias("blocked"), later.alias("blocked_later"), "station_id", F.unix_date(F.to_date("ts")).alias("day"),
        F.when(is_card, amount).otherwise(F.col("k_paid")).alias("amount_c"), F.col("c_bal").alias("opening_c"), "start")


def settle_taps(t: Tables, taps: DataFrame, state: DataFrame | None = None, chunk_entries: int = folds.CHUNK_ENTRIES) -> DataFrame:
    """Settle decoded taps (with media) in order per medium; returns decisions plus journey links.

    Extra columns: ``journey_seq`` (the medium's n-th journey, on the entry
    that opened it and the exit that closed it), ``entry_station_id`` and
    ``entry_ts`` on closing exits, and the medium's state after the tap
    (:data:`STATE_COLUMNS`), from which :func:`final_state` takes the last.
    """
    fares = t.spark.sparkContext.broadcast(fare_table(t.fares))
    settled = folds.settle_entries(tap_entries(t, taps, state), fares, taps, chunk_entries)
    return settled.select(
        F.col("record_id").alias("tap_id"), "ts", "action", "media_type", "media_id", "station_id",
        F.col("reason").isNull().alias("accepted"), "reason", money("fare_c").alias("fare"), money("balance_c").alias("balance_after"),
        "journey_seq", "entry_station_id", "entry_ts", *STATE_COLUMNS)


def final_state(settled: DataFrame) -> DataFrame:
    """Each medium's state after its last settled tap."""
    last = F.max_by(F.struct(*STATE_COLUMNS), F.struct("ts", "tap_id"))
    return settled.groupBy("media_type", "media_id").agg(last.alias("_s")).select(
        "media_type", "media_id", *[F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS])


def replay_gate_taps(t: Tables, taps: DataFrame | None = None) -> DataFrame:
    """Settle the whole decoded tap log in time order; undecoded taps keep their reason."""
    decoded = decode_scans(t.gate_scans) if taps is None else taps
    good = decoded.filter(F.col("reason").isNull()).drop("reason")
    bad = decoded.filter(F.col("reason").isNotNull()).select(
        "tap_id", "ts", "action", "media_type", "media_id", "station_id", F.lit(False).alias("accepted"), "reason",
        F.lit(None).cast(MONEY).alias("fare"), F.lit(None).cast(MONEY).alias("balance_after"))
    return settle_taps(t, good).select(*DECISION_COLUMNS).unionByName(bad)


def post_card_ledger(t: Tables, chunk_entries: int = folds.CHUNK_ENTRIES) -> DataFrame:
    """Online recharges and gate taps of each card in one order of time, so that a top-up made online pays for the next exit.

    At one instant, requests come before taps.  Requests that name no usable
    card or amount are no entries.  ``change`` is what an entry adds to the
    balance: a card's stored balance and its changes add up to its last ``balance_after``.
    """
    fares = t.spark.sparkContext.broadcast(fare_table(t.fares))
    taps = decode_scans(t.gate_scans).filter("reason IS NULL AND media_type = 'Card'").drop("reason")
    tops = recharge_entries(t).filter("blocked IS NULL").withColumn("action", F.lit("RECHARGE"))
    entries = tap_entries(t, taps)
    settled = folds.settle_entries(entries.unionByName(tops.select(entries.columns)).checkpoint(), fares, None, chunk_entries)
    accepted = F.col("reason").isNull()
    change = F.when(accepted & (F.col("kind") == folds.CREDIT), F.col("amount_c")).otherwise(-F.coalesce("fare_c", F.lit(0)))
    return settled.select(
        F.when(F.col("source") == 0, "REQUEST").otherwise("TAP").alias("source"), "record_id", F.col("media_id").alias("card_id"), "ts", "action",
        accepted.alias("accepted"), "reason", (change / 100).cast(MONEY).alias("change"), money("balance_c").alias("balance_after"))


def closing_balances(t: Tables, posted: DataFrame) -> DataFrame:
    """The cards table with the balances and last uses that a posted ledger leaves; exits are no use."""
    used = F.when(F.col("accepted") & (F.col("action") != "EXIT"), F.col("ts"))
    last = posted.groupBy("card_id").agg(F.max_by("balance_after", F.struct("ts", "source", "record_id")).alias("_bal"), F.max(used).alias("_use"))
    return t.cards.join(last, "card_id", "left").select(
        "card_id", "user_id", F.coalesce("_bal", "balance").alias("balance"), "is_active", "issued_at",
        F.greatest("last_used_at", "_use").alias("last_used_at"))


def upsert_card_balances(t: Tables, decisions: DataFrame) -> DataFrame:
    """Merge replayed outcomes into cards: last balance after, last use moved by entries and recharges."""
    cards_taps = decisions.filter(F.col("media_type") == "Card")
    used = F.col("accepted") & F.col("action").isin("ENTRY", "RECHARGE")
    settled = F.when(F.col("balance_after").isNotNull(), F.struct("ts", "tap_id"))  # rows without an order do not count
    per_card = cards_taps.groupBy(F.col("media_id").alias("card_id")).agg(
        F.max_by("balance_after", settled).alias("_bal"), F.max(F.when(used, F.col("ts"))).alias("_use"))
    d = t.cards.join(per_card, "card_id", "left")
    balance = F.coalesce("_bal", "balance")
    last_used = F.greatest("last_used_at", "_use")
    changed = ~balance.eqNullSafe(F.col("balance")) | ~last_used.eqNullSafe(F.col("last_used_at"))
    return d.select("card_id", "user_id", balance.alias("balance"), "is_active", "issued_at",
                    last_used.alias("last_used_at"), changed.alias("changed"))


def late_tap_corrections(t: Tables, streamed: DataFrame) -> DataFrame:
    """What the balances of cards with late taps become once these taps count, against the streamed settlement.

    Only these cards' taps are settled again: all others have the same rows in both settlements.
    """
    own = streamed.filter("media_type = 'Card'").withColumnRenamed("media_id", "card_id")
    late = own.filter("reason = 'LATE'").groupBy("card_id").agg(F.count(F.lit(1)).alias("late_taps")).join(
        t.cards.select("card_id", "balance"), "card_id").checkpoint()
    taps = decode_scans(t.gate_scans).filter("reason IS NULL AND media_type = 'Card'").drop("reason")
    again = settle_taps(t, taps.join(late.select(F.col("card_id").alias("media_id")), "media_id", "left_semi"))
    now = again.select("tap_id", *[F.col(name).alias(f"_{name}") for name in ("accepted", "reason", "fare", "balance_after")])
    both = own.join(late.select("card_id"), "card_id", "left_semi").join(now, "tap_id")
    same = F.lit(True)
    for name in ("accepted", "reason", "fare"):
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))

    def last(balance: str) -> F.Column:
        return F.max_by(balance, F.when(F.col(balance).isNotNull(), F.struct("ts", "tap_id")))
    found = both.groupBy("card_id").agg(F.count_if(~same & ~F.col("reason").eqNullSafe("LATE")).alias("changed_taps"),
                                        last("balance_after").alias("_streamed"), last("_balance_after").alias("_settled"))
    balances = late.join(found, "card_id", "left").select(
        "card_id", "late_taps", F.coalesce("changed_taps", F.lit(0)).cast("long").alias("changed_taps"),
        F.coalesce("_streamed", "balance").alias("streamed_balance"), F.coalesce("_settled", "balance").alias("settled_balance"))
    return balances.withColumn("adjustment", (F.col("settled_balance") - F.col("streamed_balance")).cast("decimal(11,2)"))


def corrected_cards(t: Tables, streamed: DataFrame, corrections: DataFrame) -> DataFrame:
    """The cards table as the stream left it, with the corrected balances."""
    cards = upsert_card_balances(t, streamed).drop("changed")
    return cards.join(corrections.select("card_id", "settled_balance"), "card_id", "left").withColumn(
        "balance", F.coalesce("settled_balance", "balance")).select(t.cards.columns)


def replay_journeys(decisions: DataFrame) -> DataFrame:
    """Journeys opened and closed by the replay, one row per (medium, journey_seq); they end one second after the exit tap."""
    opened = decisions.filter(F.col("accepted") & (F.col("action") == "ENTRY")).select(
        "media_type", "media_id", "journey_seq", F.col("tap_id").alias("entry_tap_id"), F.col("station_id").alias("entry_station_id"),
        F.col("ts").alias("entry_time"))
    closed = decisions.filter(F.col("accepted") & (F.col("action") == "EXIT")).select(
        "media_type", "media_id", "journey_seq", F.col("station_id").alias("exit_station_id"),
        (F.col("ts") + F.expr("INTERVAL 1 SECOND")).alias("exit_time"), F.col("fare").alias("fare_deducted"))
    j = opened.join(closed, ["media_type", "media_id", "journey_seq"], "left")
    return j.select(
        F.col("media_type").alias("journey_type"),
        F.when(F.col("media_type") == "Ticket", F.col("media_id")).alias("ticket_id"),
        F.when(F.col("media_type") == "Card", F.col("media_id")).alias("card_id"),
        "entry_station_id", "entry_time", "exit_station_id", "exit_time", "fare_deducted",
        F.when(F.col("exit_time").isNull(), F.lit("Active")).otherwise(F.lit("Completed")).alias("status"),
        "journey_seq", "entry_tap_id")


TIMELINE = ("record string, record_id bigint, media_type string, media_id bigint, entry_station_id bigint, entry_time timestamp_ntz, "
            "exit_station_id bigint, exit_time timestamp_ntz, status string, fare decimal(10,2), used_at timestamp_ntz, "
            "balance decimal(10,2), last_used_at timestamp_ntz")


def replay_timeline(journeys: DataFrame, tickets: DataFrame, cards: DataFrame) -> DataFrame:
    """The journeys, used tickets and cards that a replay leaves, in one frame of the columns :data:`TIMELINE`."""
    parts = [
        journeys.select(F.lit("JOURNEY").alias("record"), F.col("entry_tap_id").alias("record_id"), F.col("journey_type").alias("media_type"),
                        F.coalesce("ticket_id", "card_id").alias("media_id"), "entry_station_id", "entry_time", "exit_station_id", "exit_time",
                        "status", F.col("fare_deducted").alias("fare")),
        tickets.select(F.lit("TICKET").alias("record"), F.col("ticket_id").alias("record_id"), "used_at"),
        cards.select(F.lit("CARD").alias("record"), F.col("card_id").alias("record_id"), "balance", "last_used_at")]
    empty = journeys.sparkSession.createDataFrame([], TIMELINE)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, empty)


def replay_used_tickets(decisions: DataFrame) -> DataFrame:
    """Tickets used by the replay: (ticket_id, used_at) of the admitted entry."""
    return decisions.filter(F.col("accepted") & (F.col("action") == "ENTRY") & (F.col("media_type") == "Ticket")
                            ).select(F.col("media_id").alias("ticket_id"), F.col("ts").alias("used_at"))


def deduct_fares(t: Tables, chunk_entries: int = folds.CHUNK_ENTRIES) -> DataFrame:
    """Charge completed card journeys to their cards in exit order, refusing what the balance cannot cover."""
    j = t.journeys.filter((F.col("journey_type") == "Card") & (F.col("status") == "Completed")
                          & F.col("card_id").isNotNull() & F.col("exit_station_id").isNotNull())
    cards = t.cards.select(F.col("card_id").alias("_cid"), (F.col("balance") * 100).cast("long").alias("opening_c"))
    d = with_fare(j, t.fares, "entry_station_id", "exit_station_id", "entry_time", out="_fare").join(
        cards, F.col("card_id") == F.col("_cid"), "left")
    entries = d.select(
        F.lit("Card").alias("media_type"), F.col("card_id").alias("media_id"), F.col("exit_time").alias("ts"), F.lit(0).alias("source"),
        F.col("journey_id").alias("record_id"), F.lit(folds.DEBIT).alias("kind"), F.when(F.col("_cid").isNull(), "CARD_NOT_FOUND").alias("blocked"),
        F.lit(None).cast("string").alias("blocked_later"), F.col("exit_station_id").alias("station_id"), F.lit(0).alias("day"),
        (F.col("_fare") * 100).cast("long").alias("amount_c"), "opening_c", folds.no_state().alias("start"))
    media = j.select(F.lit("Card").alias("media_type"), F.col("card_id").alias("media_id"))
    settled = folds.settle_entries(entries, None, media, chunk_entries)
    return settled.select(F.col("record_id").alias("journey_id"), F.col("media_id").alias("card_id"), money("amount_c").alias("fare"),
                          money("fare_c").alias("charged"), "reason", money("balance_c").alias("balance_after"))
