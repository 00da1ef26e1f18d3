"""The raw gate-scanner log, decoded into typed taps.

A scanner records what it read: ``CARD-<card id>`` for a smart card and
``QR-<booking id>-<epoch seconds>`` for a ticket QR.  The text is taken
exactly as stored (case-sensitive, untrimmed).  The id text is what lies
between the first and second hyphen; its leading ASCII digits (after
optional leading spaces) are the id, so ``CARD-12x`` is card 12 and
``QR-7-1.5`` is ticket 7.  Anything else is quarantined with a reason.

Rows repeated with the same ``tap_id`` are copies of one tap and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.schemas import MAX_LONG

TAP_COLUMNS = ("tap_id", "ts", "received_at", "action", "media_type", "media_id",
               "station_id", "amount", "reason")


# After the prefix, optional spaces and leading zeros, then the significant
# digits of the id; a hyphen or any other character ends them.
_ID_DIGITS = r"^(?:QR|CARD)- *0*([0-9]*)"


def with_decoded(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add media_type, media_id and reason for the scanned ``payload`` column.

    The id digits are extracted once, by one anchored regex, in their own
    projection; junk payloads fail at the first character.
    """
    staged = df.withColumn("_digits", F.regexp_extract(F.col(payload), _ID_DIGITS, 1))
    is_ticket = F.col(payload).startswith("QR-")
    is_card = F.col(payload).startswith("CARD-")
    digits = F.col("_digits")
    fits = (F.length(digits) < 19) | ((F.length(digits) == 19) & (digits <= F.lit(str(MAX_LONG))))
    reason = (F.when(~(is_ticket | is_card), F.lit("BAD_FORMAT"))
              .when((F.length(digits) == 0) | ~fits, F.lit("BAD_ID")))
    return staged.withColumn("reason", reason).select(
        *[c for c in df.columns],
        F.when(F.col("reason").isNull(), F.when(is_ticket, F.lit("Ticket")).otherwise(F.lit("Card")))
        .alias("media_type"),
        F.when(F.col("reason").isNull(), digits.cast("long")).alias("media_id"),
        "reason")


def decode_scans(gate_scans: DataFrame) -> DataFrame:
    """One row per distinct tap_id with the medium decoded (``ingest_gate_scans``).

    Payloads are decoded before de-duplication, so the shuffle that drops
    copies carries only the narrow decoded columns, never the scanned text
    (which can be a URL thousands of characters long).  Copies of a tap are
    identical, so any copy represents it.
    """
    decoded = with_decoded(gate_scans.select("tap_id", "ts", "received_at", "action", "payload", "station_id",
                                             "amount"))
    return decoded.select(*TAP_COLUMNS).dropDuplicates(["tap_id"])


def write_taps(taps: DataFrame, resolved_path: str, quarantine_path: str) -> None:
    """Store resolved taps partitioned by event date, and rejected ones apart.

    The decoded frame is written once to the resolved folder (partitioned by
    ``event_date`` so later jobs prune whole days) and the quarantine is a
    filter of the same plan.
    """
    (taps.filter(F.col("reason").isNull())
     .withColumn("event_date", F.to_date("ts"))
     .write.mode("errorifexists").partitionBy("event_date").parquet(resolved_path))
    taps.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
