"""Declared schemas, enum domains and row rules of the fare-collection tables.

Ids are ``long``, money ``decimal(10,2)``, kilometres ``decimal(5,2)``, times
``timestamp_ntz`` (no zone, microseconds) and fare validity days ``date``.
The first column of every table is its primary key.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
KM = DecimalType(5, 2)
TS = TimestampNTZType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


TABLE_SCHEMAS: dict[str, StructType] = {
    "stations": _schema(
        ("station_id", LongType()), ("station_name", StringType()), ("station_code", StringType()),
        ("location", StringType()), ("is_operational", BooleanType()), ("opened_on", DateType())),
    "fares": _schema(
        ("fare_id", LongType()), ("source_station_id", LongType()), ("destination_station_id", LongType()),
        ("fare_amount", MONEY), ("distance_km", KM), ("effective_from", DateType()),
        ("effective_until", DateType())),
    "users": _schema(
        ("user_id", LongType()), ("name", StringType()), ("email", StringType()), ("phone", StringType()),
        ("password_hash", StringType()), ("created_at", TS), ("updated_at", TS)),
    "cards": _schema(
        ("card_id", LongType()), ("user_id", LongType()), ("balance", MONEY), ("is_active", BooleanType()),
        ("issued_at", TS), ("last_used_at", TS)),
    "transactions": _schema(
        ("transaction_id", LongType()), ("user_id", LongType()), ("amount", MONEY),
        ("transaction_type", StringType()), ("transaction_time", TS), ("description", StringType())),
    "bookings": _schema(
        ("booking_id", LongType()), ("transaction_id", LongType()), ("source_station_id", LongType()),
        ("destination_station_id", LongType()), ("total_fare", MONEY), ("booking_date", TS)),
    "recharges": _schema(
        ("recharge_id", LongType()), ("transaction_id", LongType()), ("card_id", LongType()),
        ("recharge_date", TS)),
    "payments": _schema(
        ("payment_id", LongType()), ("transaction_id", LongType()), ("payment_method", StringType()),
        ("status", StringType()), ("processed_at", TS), ("gateway_ref", StringType())),
    "tickets": _schema(
        ("ticket_id", LongType()), ("booking_id", LongType()), ("qr_code_data", StringType()),
        ("valid_from", TS), ("valid_until", TS), ("is_used", BooleanType()), ("used_at", TS)),
    "journeys": _schema(
        ("journey_id", LongType()), ("journey_type", StringType()), ("ticket_id", LongType()),
        ("card_id", LongType()), ("entry_station_id", LongType()), ("entry_time", TS),
        ("exit_station_id", LongType()), ("exit_time", TS), ("fare_deducted", MONEY), ("status", StringType())),
    "gate_scans": _schema(
        ("tap_id", LongType()), ("ts", TS), ("received_at", TS), ("action", StringType()),
        ("payload", StringType()), ("station_id", LongType()), ("amount", MONEY), ("gate_id", StringType())),
    "api_requests": _schema(
        ("request_id", LongType()), ("ts", TS), ("endpoint", StringType()), ("user_id", LongType()),
        ("body", StringType())),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

# The network's lines and their stops, which are optional beside the tables above.
TABLE_SCHEMAS |= {
    "lines": _schema(
        ("line_id", LongType()), ("line_name", StringType()), ("line_color", StringType()),
        ("total_stations", IntegerType()), ("length_km", KM), ("is_active", BooleanType())),
    "station_lines": _schema(
        ("station_line_id", LongType()), ("station_id", LongType()), ("line_id", LongType()),
        ("sequence_order", IntegerType())),
}

# Enum domains, in declared order.
JOURNEY_TYPES = ("Ticket", "Card")
JOURNEY_STATUSES = ("Active", "Completed", "Cancelled")
TRANSACTION_TYPES = ("Booking", "Recharge")
PAYMENT_STATUSES = ("Success", "Failed", "Pending")
PAYMENT_METHODS = ("UPI", "Credit Card", "Debit Card", "Net Banking", "Wallet")

# Format rules of the schema.  Java regexes: \z anchors at the true end so a
# trailing newline cannot slip through as it would with $.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
PHONE_PATTERN = r"^[0-9+\-\s()]{10,15}\z"
STATION_CODE_PATTERN = r"^[A-Z0-9]{2,10}\z"

# Business constants of the fare system.
CARD_BALANCE_CAP = "10000.00"      # a stored-value card never holds more
MIN_ENTRY_BALANCE = "10.00"        # a card needs this much to pass an entry gate
CARD_FEE = "50.00"                 # charged as a Recharge transaction on card issue
RECHARGE_MIN = "10"                # recharge request amounts, inclusive
RECHARGE_MAX = "10000"
TICKET_VALIDITY_HOURS = 24
MAX_LONG = 9223372036854775807

# Maximum string lengths, in code points: (table, column, limit).
LENGTH_RULES = (
    ("users", "name", 100), ("users", "email", 100), ("users", "phone", 15),
    ("users", "password_hash", 255),
    ("stations", "station_name", 100), ("stations", "station_code", 10), ("stations", "location", 255),
    ("tickets", "qr_code_data", 255),
    ("payments", "gateway_ref", 100),
)

# Primary and unique keys, as column lists per table.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    *((name, (TABLE_SCHEMAS[name].fields[0].name,)) for name in TABLE_NAMES),
    ("users", ("email",)),
    ("stations", ("station_code",)),
    ("bookings", ("transaction_id",)),
    ("recharges", ("transaction_id",)),
    ("payments", ("transaction_id",)),
    ("tickets", ("booking_id",)),
    ("tickets", ("qr_code_data",)),
    ("fares", ("source_station_id", "destination_station_id", "effective_from")),
)

# Foreign keys, child to parent: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("cards", "user_id", "users", "user_id"),
    ("transactions", "user_id", "users", "user_id"),
    ("bookings", "transaction_id", "transactions", "transaction_id"),
    ("recharges", "transaction_id", "transactions", "transaction_id"),
    ("payments", "transaction_id", "transactions", "transaction_id"),
    ("bookings", "source_station_id", "stations", "station_id"),
    ("bookings", "destination_station_id", "stations", "station_id"),
    ("journeys", "entry_station_id", "stations", "station_id"),
    ("journeys", "exit_station_id", "stations", "station_id"),
    ("fares", "source_station_id", "stations", "station_id"),
    ("fares", "destination_station_id", "stations", "station_id"),
    ("recharges", "card_id", "cards", "card_id"),
    ("journeys", "card_id", "cards", "card_id"),
    ("tickets", "booking_id", "bookings", "booking_id"),
    ("journeys", "ticket_id", "tickets", "ticket_id"),
)


def primary_key(table: str) -> str:
    return TABLE_SCHEMAS[table].fields[0].name
