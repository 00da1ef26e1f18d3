"""Typed scans of the stored tables.

Every table is read with its declared schema, never an inferred one, so a
file whose columns cannot be read as the declared types fails the job
instead of silently returning different data.  Scans stay lazy: Catalyst
prunes columns and pushes filters into the Parquet reader for each query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.schemas import TABLE_NAMES, TABLE_SCHEMAS
from faregate.session import prepare_session


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).format(fmt).load(table_path(folder, name, fmt))


class Tables:
    """The bundle of table DataFrames in one folder, loaded on first use.

    Attribute access (``t.cards``) returns a typed, lazy DataFrame.  Tables
    can be replaced with :meth:`replace` to run a job against a changed
    snapshot without touching files.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fmt: str = "parquet",
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.folder, name, self.fmt)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped for other DataFrames."""
        merged = {**self._frames, **frames}
        return Tables(self.spark, self.folder, self.fmt, merged)

    def for_card(self, card_id: int) -> "Tables":
        """The bundle with one card's rows only: a card query on it filters in the scan, before any sort or join."""
        own = F.col("card_id") == card_id
        return self.replace(**{name: self[name].filter(own) for name in ("cards", "recharges", "journeys")})

    def for_rider(self, user_id: int) -> "Tables":
        """The bundle with one rider's rows only, for any rider query: accounts, cards, payments, bookings and journeys."""
        own = {name: self[name].filter(F.col("user_id") == user_id) for name in ("users", "cards", "transactions")}
        for name in ("bookings", "recharges", "payments"):
            own[name] = self[name].join(own["transactions"].select("transaction_id"), "transaction_id", "left_semi")
        own["tickets"] = self.tickets.join(own["bookings"].select("booking_id"), "booking_id", "left_semi")
        by_card = self.journeys.join(own["cards"].select("card_id"), "card_id", "left_semi")
        by_ticket = self.journeys.filter("card_id IS NULL").join(own["tickets"].select("ticket_id"), "ticket_id", "left_semi")
        own["journeys"] = by_card.select(self.journeys.columns).unionByName(by_ticket)
        return self.replace(**own)

    def register_views(self, names: tuple[str, ...] = TABLE_NAMES) -> None:
        """Register each table as a temporary view for SQL use."""
        for name in names:
            self[name].createOrReplaceTempView(name)


def load_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> Tables:
    prepare_session(spark)
    return Tables(spark, folder, fmt)


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def verify_schema(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> None:
    """Compare a file's own schema (merged from the footers of all its part files) with the declared one.

    A missing column would otherwise read as nulls and a wrong type might be
    widened silently; both fail here before any count is taken.
    """
    stored = {f.name: f.dataType for f in spark.read.format(fmt).option("mergeSchema", "true")
              .load(table_path(folder, name, fmt)).schema}
    for field in TABLE_SCHEMAS[name].fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def count_tables(t: Tables, names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Row count of every table, repeated rows counted each time.

    The counts run as one job: a union of global aggregates, each of which
    Spark answers from Parquet footers where it can.  All tables are
    registered as SQL views on the way.
    """
    t.register_views(names)
    parts = [
        t[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)
