"""Data-quality checks: schema rules, key uniqueness, orphans, fares, consistency.

Each check is one projection per table that turns every failed rule into a
row (``explode`` of an array of rule names), so a table is scanned once for
all its rules.  A rule whose inputs are null passes, as a CHECK constraint
does.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.functions.fares import with_fare
from faregate.schemas import (
    EMAIL_PATTERN,
    FOREIGN_KEYS,
    JOURNEY_STATUSES,
    JOURNEY_TYPES,
    LENGTH_RULES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    PHONE_PATTERN,
    STATION_CODE_PATTERN,
    TRANSACTION_TYPES,
    UNIQUE_KEYS,
    primary_key,
)
from faregate.sources.tables import Tables


def _fails(rule: Column) -> Column:
    """True when a rule is definitely false (a null rule passes)."""
    return ~F.coalesce(rule, F.lit(True))


def _row_rules(t: Tables) -> dict[str, list[tuple[str, Column]]]:
    c = F.col
    rules: dict[str, list[tuple[str, Column]]] = {
        "users": [("email_format", c("email").rlike(EMAIL_PATTERN)),
                  ("phone_format", c("phone").rlike(PHONE_PATTERN))],
        "cards": [("balance_min", c("balance") >= 0), ("balance_max", c("balance") <= 10000)],
        "stations": [("code_format", c("station_code").rlike(STATION_CODE_PATTERN))],
        "transactions": [("amount_positive", c("amount") > 0),
                         ("transaction_type_enum", c("transaction_type").isin(*TRANSACTION_TYPES))],
        "bookings": [("stations_differ", c("source_station_id") != c("destination_station_id")),
                     ("fare_positive", c("total_fare") > 0)],
        "tickets": [("validity_order", c("valid_until") > c("valid_from"))],
        "journeys": [
            ("media_match", F.when(c("journey_type") == "Ticket", c("ticket_id").isNotNull() & c("card_id").isNull())
             .when(c("journey_type") == "Card", c("card_id").isNotNull() & c("ticket_id").isNull())),
            ("exit_after_entry", c("exit_time").isNull() | (c("exit_time") > c("entry_time"))),
            ("fare_positive", c("fare_deducted").isNull() | (c("fare_deducted") > 0)),
            ("journey_type_enum", c("journey_type").isin(*JOURNEY_TYPES)),
            ("status_enum", c("status").isin(*JOURNEY_STATUSES))],
        "fares": [("amount_positive", c("fare_amount") > 0),
                  ("stations_differ", c("source_station_id") != c("destination_station_id")),
                  ("until_after_from", c("effective_until").isNull() | (c("effective_until") > c("effective_from")))],
        "payments": [("payment_method_enum", c("payment_method").isin(*PAYMENT_METHODS)),
                     ("status_enum", c("status").isin(*PAYMENT_STATUSES))],
    }
    for table, column, limit in LENGTH_RULES:
        rules[table].append((f"{column}_length", F.length(c(column)) <= limit))
    return rules


def check_rows(t: Tables) -> DataFrame:
    """One row per (table, record id, rule) violated by a stored row."""
    parts = []
    for table, rules in _row_rules(t).items():
        failed = F.array_compact(F.array(*[F.when(_fails(rule), F.lit(name)) for name, rule in rules]))
        parts.append(t[table].select(
            F.lit(table).alias("table_name"), F.col(primary_key(table)).alias("record_id"),
            F.explode(failed).alias("rule")))
    return reduce(DataFrame.unionByName, parts).distinct()


def check_unique(t: Tables) -> DataFrame:
    """Values of primary and unique keys held by more than one stored row."""
    parts = []
    for table, cols in UNIQUE_KEYS:
        text = [F.date_format(F.col(k), "yyyy-MM-dd") if dict(t[table].dtypes)[k] == "date"
                else F.col(k).cast("string") for k in cols]
        d = t[table].select(*[F.col(k) for k in cols])
        for k in cols:
            d = d.filter(F.col(k).isNotNull())
        parts.append(d.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
                     .filter(F.col("occurrences") > 1)
                     .select(F.lit(f"{table}.{','.join(cols)}").alias("key_name"),
                             F.concat_ws("|", *text).alias("key_value"), "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def find_orphans(t: Tables) -> DataFrame:
    """Non-null foreign-key values with no parent row (one anti-join per foreign key)."""
    parts = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        keys = t[parent].select(F.col(parent_key).alias("_parent"))
        rows = t[child].filter(F.col(column).isNotNull()).select(
            F.col(primary_key(child)).alias("record_id"), F.col(column).alias("missing_value"))
        parts.append(rows.join(keys, F.col("missing_value") == F.col("_parent"), "left_anti").select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "record_id", "missing_value"))
    return reduce(DataFrame.unionByName, parts)


def check_booking_fares(t: Tables) -> DataFrame:
    """Bookings whose paid fare differs by more than 0.01 from the positive fare valid on the booking date."""
    b = with_fare(t.bookings, t.fares, "source_station_id", "destination_station_id", "booking_date",
                  out="expected_fare")
    diff = (F.col("total_fare") - F.col("expected_fare")).cast("decimal(11,2)")
    return b.filter((F.col("expected_fare") > 0) & (F.abs(diff) > F.lit(0.01).cast("decimal(3,2)"))).select(
        "booking_id", "source_station_id", "destination_station_id", "booking_date", "total_fare",
        "expected_fare", diff.alias("difference"))


def consistency_report(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Three integrity gap counts: unpaid transactions, ticketless bookings, journeys open over a day."""
    unpaid = t.transactions.join(t.payments.select("transaction_id"), "transaction_id", "left_anti")
    no_ticket = t.bookings.join(t.tickets.select("booking_id"), "booking_id", "left_anti")
    stale = t.journeys.filter((F.col("status") == "Active")
                              & (F.col("entry_time") < F.lit(as_of - dt.timedelta(hours=24)).cast("timestamp_ntz")))
    parts = [(name, df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("issue"), "count"))
             for name, df in [("Transactions without payments", unpaid), ("Bookings without tickets", no_ticket),
                              ("Active journeys older than 24 hours", stale)]]
    return reduce(DataFrame.unionByName, [p for _, p in parts])


CHECK_BOOKING_FARES_SQL = """
with e as (
  select b.*, coalesce((select f.fare_amount from fares f
      where f.source_station_id = b.source_station_id and f.destination_station_id = b.destination_station_id
        and f.effective_from <= cast(b.booking_date as date)
        and (f.effective_until is null or cast(b.booking_date as date) < f.effective_until)
      order by f.effective_from desc, f.fare_id limit 1), 0.00) as expected_fare from bookings b)
select booking_id, source_station_id, destination_station_id, booking_date, total_fare,
       cast(expected_fare as decimal(10,2)) as expected_fare,
       cast(total_fare - expected_fare as decimal(11,2)) as difference
from e where expected_fare > 0 and abs(total_fare - expected_fare) > 0.01
"""

CONSISTENCY_REPORT_SQL = """
select 'Transactions without payments' as issue, count(*) as count from transactions t
  where not exists (select 1 from payments p where p.transaction_id = t.transaction_id)
union all
select 'Bookings without tickets', count(*) from bookings b
  where not exists (select 1 from tickets k where k.booking_id = b.booking_id)
union all
select 'Active journeys older than 24 hours', count(*) from journeys
  where status = 'Active' and entry_time < timestamp '2024-03-31 00:00:00'
"""

FIND_ORPHANS_SQL = " union all ".join(
    f"select '{child}' as table_name, '{column}' as column_name, c.{primary_key(child)} as record_id, "
    f"c.{column} as missing_value from {child} c where c.{column} is not null and not exists "
    f"(select 1 from {parent} p where p.{parent_key} = c.{column})"
    for child, column, parent, parent_key in FOREIGN_KEYS)


_SQL_RULES = (
    ("users", "email_format", r"regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')"),
    ("users", "phone_format", r"regexp_full_match(phone, '[0-9+\-\s\x0B()]{10,15}')"),
    ("cards", "balance_min", "balance >= 0"),
    ("cards", "balance_max", "balance <= 10000"),
    ("stations", "code_format", "regexp_full_match(station_code, '[A-Z0-9]{2,10}')"),
    ("transactions", "amount_positive", "amount > 0"),
    ("transactions", "transaction_type_enum", "transaction_type in ('Booking', 'Recharge')"),
    ("bookings", "stations_differ", "source_station_id <> destination_station_id"),
    ("bookings", "fare_positive", "total_fare > 0"),
    ("tickets", "validity_order", "valid_until > valid_from"),
    ("journeys", "media_match", "case when journey_type = 'Ticket' then ticket_id is not null and card_id is null "
                                "when journey_type = 'Card' then card_id is not null and ticket_id is null end"),
    ("journeys", "exit_after_entry", "exit_time is null or exit_time > entry_time"),
    ("journeys", "fare_positive", "fare_deducted is null or fare_deducted > 0"),
    ("journeys", "journey_type_enum", "journey_type in ('Ticket', 'Card')"),
    ("journeys", "status_enum", "status in ('Active', 'Completed', 'Cancelled')"),
    ("fares", "amount_positive", "fare_amount > 0"),
    ("fares", "stations_differ", "source_station_id <> destination_station_id"),
    ("fares", "until_after_from", "effective_until is null or effective_until > effective_from"),
    ("payments", "payment_method_enum", "payment_method in ('UPI', 'Credit Card', 'Debit Card', 'Net Banking', 'Wallet')"),
    ("payments", "status_enum", "status in ('Success', 'Failed', 'Pending')"),
    *((table, f"{column}_length", f"length({column}) <= {limit}") for table, column, limit in LENGTH_RULES),
)

CHECK_ROWS_SQL = "select distinct * from (" + " union all ".join(
    f"select '{table}' as table_name, {primary_key(table)} as record_id, '{rule}' as rule "
    f"from {table} where not ({predicate})" for table, rule, predicate in _SQL_RULES) + ")"

CHECK_UNIQUE_SQL = " union all ".join(
    f"select '{table}.{','.join(cols)}' as key_name, "
    f"concat_ws('|', {', '.join(f'cast({c} as varchar)' for c in cols)}) as key_value, count(*) as occurrences "
    f"from {table} where {' and '.join(f'{c} is not null' for c in cols)} "
    f"group by {', '.join(cols)} having count(*) > 1"
    for table, cols in UNIQUE_KEYS)
