"""Lookups that analysts call in SQL text, as temporary functions over one folder's tables.

Inside a query over many rows, each call becomes a join on the function's
first arguments, so a lookup for all riders costs one shuffle, not one scan
for each rider.
"""

from __future__ import annotations

from faregate.functions.fares import fare_versions
from faregate.sources.tables import Tables

FARE_ON_DAY = """
CREATE OR REPLACE TEMPORARY FUNCTION fare_on_day(versions {versions}, day DATE) RETURNS DECIMAL(10,2)
RETURN get(filter(versions, v -> v.effective_from <= day AND (v.effective_until IS NULL OR day < v.effective_until)), 0).fare_amount
"""

CURRENT_FARE = """
CREATE OR REPLACE TEMPORARY FUNCTION get_current_fare(source BIGINT, destination BIGINT, day DATE DEFAULT current_date())
RETURNS DECIMAL(10,2)
COMMENT 'The fare of a route on a day, 0.00 where none applies'
RETURN coalesce(fare_on_day((SELECT any_value(versions) FROM fare_versions WHERE fv_src = source AND fv_dst = destination), day), 0)
"""

USER_TRANSACTIONS = """
CREATE OR REPLACE TEMPORARY FUNCTION get_user_transactions(rider BIGINT, page_size INT DEFAULT 50, skipped INT DEFAULT 0)
RETURNS TABLE(position INT, transaction_id BIGINT, amount DECIMAL(10,2), transaction_type STRING, transaction_time TIMESTAMP_NTZ,
              description STRING, payment_method STRING, payment_status STRING)
COMMENT 'One page of a rider''s transactions, newest first'
RETURN
  SELECT place - skipped, transaction_id, amount, transaction_type, transaction_time, description, payment_method, payment_status
  FROM (SELECT *, row_number() OVER (ORDER BY transaction_time DESC NULLS FIRST, transaction_id) AS place
        FROM transactions WHERE user_id = rider)
  LEFT JOIN (SELECT transaction_id AS paid, min_by(payment_method, payment_id) AS payment_method, min_by(status, payment_id) AS payment_status
             FROM payments GROUP BY transaction_id) ON paid = transaction_id
  WHERE place > skipped AND place <= skipped + page_size
"""

CARD_JOURNEYS = """
CREATE OR REPLACE TEMPORARY FUNCTION get_card_journey_history(card BIGINT, page_size INT DEFAULT 50)
RETURNS TABLE(position INT, journey_id BIGINT, entry_station_id BIGINT, entry_station STRING, exit_station_id BIGINT, exit_station STRING,
              entry_time TIMESTAMP_NTZ, exit_time TIMESTAMP_NTZ, fare_deducted DECIMAL(10,2), status STRING)
COMMENT 'A card''s latest journeys, newest first'
RETURN
  SELECT place, journey_id, entry_station_id, a.station_name, exit_station_id, b.station_name, entry_time, exit_time, fare_deducted, status
  FROM (SELECT *, row_number() OVER (ORDER BY entry_time DESC, journey_id) AS place FROM journeys WHERE card_id = card)
  LEFT JOIN stations a ON a.station_id = entry_station_id LEFT JOIN stations b ON b.station_id = exit_station_id
  WHERE place <= page_size
"""


def register_sql_functions(t: Tables) -> None:
    """Make the tables and these functions known to ``spark.sql`` in this session.

    ``get_current_fare(source, destination, day)`` gives a price;
    ``get_user_transactions(rider, page_size, skipped)`` and
    ``get_card_journey_history(card, page_size)`` give rows, for one rider
    or card or, by ``JOIN LATERAL``, for each row of another table.
    """
    t.register_views()
    versions = fare_versions(t.fares)
    versions.createOrReplaceTempView("fare_versions")
    for text in (FARE_ON_DAY.format(versions=versions.schema["versions"].dataType.simpleString()), CURRENT_FARE, USER_TRANSACTIONS, CARD_JOURNEYS):
        t.spark.sql(text)
