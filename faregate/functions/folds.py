"""The ordered ledger of each card and ticket, where each decision depends on earlier ones.

A refused charge changes what every later entry of a card gets, so balances
are no running sums.  Each medium's entries are settled one after the other:
Spark deals them out by medium and sorts them, and one small transition
walks the Arrow batches, so memory is bounded by a batch.

A medium with very many entries is cut into chunks, which are settled at the
same time from guessed states.  Each chunk notes by how much its opening
balance could differ without any other decision.  Chunks whose guess turns
out to be outside of that, or wrong about an open journey, are settled
again; the balances of all others are only shifted.

Amounts are integer cents, which keeps the arithmetic exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from faregate.functions.ordering import with_position

CARD_ENTRY, CARD_EXIT, CREDIT, DEBIT, TICKET_ENTRY, TICKET_EXIT, NOTHING = range(7)

CAP_CENTS = 1_000_000  # 10000.00
MIN_ENTRY_CENTS = 1_000  # 10.00
CHUNK_ENTRIES = 100_000

MEDIUM = ["media_type", "media_id"]
ORDER = ["ts", "source", "record_id"]

#: A medium's state: balance, station and time of the open journey, whether a ticket is used, journeys begun.
STATE = StructType([
    StructField("s_bal", LongType()), StructField("s_open_station", LongType()), StructField("s_open_ts", TimestampNTZType()),
    StructField("s_used", BooleanType()), StructField("s_seq", LongType())])
_RESULT = StructType([
    StructField("reason", StringType()), StructField("fare_c", LongType()), StructField("balance_c", LongType()),
    StructField("journey_seq", LongType()), StructField("entry_station_id", LongType()), StructField("entry_ts", TimestampNTZType()),
    *STATE.fields, StructField("fall", LongType()), StructField("rise", LongType())])
_ANY = 1 << 60


def fare_on(versions: dict, source: int, destination: int, day: int) -> int:
    """Cents of the newest fare version of a route that is valid on a day; 0 without one."""
    for start, until, cents in versions.get((source, destination), ()):
        if start <= day and (until is None or day < until):
            return cents
    return 0


def _settle(fares: Broadcast | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        versions = fares.value if fares else {}
        current = balance = station = since = fall = rise = None
        used, seq = False, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            out: list[tuple] = []
            times = batch.column("ts").cast(pa.int64())
            opened = pa.StructArray.from_arrays(batch.column("start").flatten(), names=STATE.names)
            starts = zip(*[column.cast(pa.int64()).to_pylist() if name == "s_open_ts" else column.to_pylist()
                           for name, column in zip(STATE.names, opened.flatten())])
            columns = [batch.column(name).to_pylist() for name in (*MEDIUM, "chunk", "kind", "blocked", "blocked_later", "station_id", "day",
                                                                   "amount_c", "opening_c")]
            for ts, start, (kind_of, number, chunk, kind, reason, later, place, day, amount, opening) in zip(
                    times.to_pylist(), starts, zip(*columns)):
                if (kind_of, number, chunk) != current:
                    current, fall, rise = (kind_of, number, chunk), _ANY, _ANY
                    balance, station, since, used, seq = start if start[4] is not None else (opening, None, None, False, 0)
                fare = journey = entry_station = entry_ts = None
                if reason is not None:
                    pass
                elif kind == CARD_ENTRY:
                    if balance < MIN_ENTRY_CENTS:
                        reason, rise = "BELOW_MIN_BALANCE", min(rise, MIN_ENTRY_CENTS - 1 - balance)
                    else:
                        fall = min(fall, balance - MIN_ENTRY_CENTS)
                        if station is not None:
                            reason = "JOURNEY_OPEN"
                elif kind == TICKET_ENTRY:
                    reason = "TICKET_USED" if used else later or ("JOURNEY_OPEN" if station is not None else None)
                    used = used or reason is None
                elif kind in (CARD_EXIT, TICKET_EXIT):
                    cost = 0 if station is None else fare_on(versions, station, place, day)
                    if station is None:
                        reason = "NO_OPEN_JOURNEY"
                    elif kind == TICKET_EXIT:
                        reason = "INSUFFICIENT_FARE" if amount is not None and cost > amount else None
                    elif balance is not None and balance < cost:
                        reason, rise = "INSUFFICIENT_BALANCE", min(rise, cost - 1 - balance)
                    elif balance is not None:
                        fall, balance, fare = min(fall, balance - cost), balance - cost, cost or None
                    if reason is None:
                        journey, entry_station, entry_ts, station, since = seq, station, since, None, None
                elif kind == CREDIT:
                    if balance + amount > CAP_CENTS:
                        reason, fall = "BALANCE_LIMIT", min(fall, balance + amount - CAP_CENTS - 1)
                    else:
                        rise, balance = min(rise, CAP_CENTS - balance - amount), balance + amount
                elif kind == DEBIT and amount > 0:
                    if balance < amount:
                        reason, rise = "INSUFFICIENT_BALANCE", min(rise, amount - 1 - balance)
                    else:
                        fall, balance, fare = min(fall, balance - amount), balance - amount, amount
                if reason is None and kind in (CARD_ENTRY, TICKET_ENTRY):
                    seq += 1
                    journey, station, since = seq, place, ts
                out.append((reason, fare, balance, journey, entry_station, entry_ts, balance, station, since, used, seq, fall, rise))
            kinds = {LongType(): pa.int64(), StringType(): pa.string(), BooleanType(): pa.bool_()}
            results = [pa.array(values, pa.int64()).cast(pa.timestamp("us")) if field.dataType == TimestampNTZType()
                       else pa.array(values, kinds[field.dataType]) for field, values in zip(_RESULT.fields, zip(*out))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *results], names=[*batch.schema.names, *_RESULT.names])
    return run


def _walk(entries: DataFrame, fares: Broadcast | None) -> DataFrame:
    """Settle each chunk of each medium in order, from its ``start``."""
    dealt = entries.repartition(*MEDIUM, "chunk").sortWithinPartitions(*MEDIUM, "chunk", *ORDER)
    return dealt.mapInArrow(_settle(fares), StructType([*dealt.schema.fields, *_RESULT.fields]))


def _in_chunks(entries: DataFrame, fares: Broadcast | None, size: int) -> DataFrame:
    """Settle media with many entries, a chunk of ``size`` entries at a time and as many at once as there are tasks."""
    chunk = [*MEDIUM, "chunk"]
    rows = with_position(entries.drop("chunk"), [F.col(name).asc() for name in ORDER], MEDIUM).withColumn(
        "chunk", F.expr(f"(position - 1) div {size}"))
    first = F.coalesce(F.col("start.s_bal"), F.col("opening_c"))
    guess = F.struct(first.alias("s_bal"), F.lit(None).cast("long").alias("s_open_station"), F.lit(None).cast("timestamp_ntz").alias("s_open_ts"),
                     F.coalesce("start.s_used", F.lit(False)).alias("s_used"), F.coalesce("start.s_seq", F.lit(0)).cast("long").alias("s_seq"))
    own = F.when(F.col("start.s_seq").isNull(), guess).otherwise(F.col("start"))
    settled = _walk(rows.withColumn("start", F.when(F.col("chunk") == 0, own).otherwise(guess)), fares).checkpoint()
    while True:
        ends = settled.groupBy(*chunk).agg(F.max_by(F.struct("start", *STATE.names, "fall", "rise"), "position").alias("end")).select(*chunk, "end.*")
        before = Window.partitionBy(*MEDIUM).orderBy("chunk")
        earlier = before.rowsBetween(Window.unboundedPreceding, -1)

        def shift(name: str) -> F.Column:  # from the guessed to the true start: what earlier chunks changed
            changed = F.coalesce(F.sum(F.col(name) - F.col(f"start.{name}")).over(earlier), F.lit(0))
            return (F.first(f"start.{name}").over(before) + changed - F.col(f"start.{name}")).alias(f"by_{name}")
        follows = [F.lag(name).over(before).alias(f"true_{name}") for name in ("s_open_station", "s_open_ts", "s_used")]
        checked = ends.select(*chunk, "start", "fall", "rise", shift("s_bal"), shift("s_seq"), *follows)
        same = [F.col(f"true_{name}").eqNullSafe(F.col(f"start.{name}")) for name in ("s_open_station", "s_open_ts", "s_used")]
        inside = F.coalesce((F.col("by_s_bal") >= -F.col("fall")) & (F.col("by_s_bal") <= F.col("rise")), F.lit(True))
        checked = checked.withColumn("right", (F.col("chunk") == 0) | (same[0] & same[1] & same[2] & inside)).checkpoint()
        wrong = checked.where("NOT right")
        if wrong.isEmpty():
            moved = settled.join(checked.select(*chunk, "by_s_bal", "by_s_seq"), chunk)
            by = {name: F.col(name) + F.col("by_s_bal") for name in ("balance_c", "s_bal")}
            by |= {name: F.col(name) + F.col("by_s_seq") for name in ("journey_seq", "s_seq")}
            return moved.withColumns(by).select(settled.columns).drop("position")
        true = F.struct((F.col("start.s_bal") + F.col("by_s_bal")).alias("s_bal"), F.col("true_s_open_station").alias("s_open_station"),
                        F.col("true_s_open_ts").alias("s_open_ts"), F.col("true_s_used").alias("s_used"),
                        (F.col("start.s_seq") + F.col("by_s_seq")).alias("s_seq"))
        again = rows.join(wrong.select(*chunk, true.alias("_start")), chunk).withColumn("start", F.col("_start")).select(
            settled.columns[:-len(_RESULT)])
        settled = settled.join(wrong.select(*chunk), chunk, "left_anti").select(settled.columns).unionByName(_walk(again, fares)).checkpoint()


def settle_entries(entries: DataFrame, fares: Broadcast | None = None, media: DataFrame | None = None,
                   chunk_entries: int = CHUNK_ENTRIES) -> DataFrame:
    """Decide each medium's entries in order of time, source and record, each against the state the earlier ones left.

    ``entries`` has ``media_type, media_id, ts, source, record_id`` and what
    does not depend on the state: the ``kind`` of entry, the reason
    ``blocked`` that refuses it beforehand, ``blocked_later`` (for ticket
    entries, checked after use), ``station_id``, ``day`` (since 1970, for
    fares), ``amount_c`` (to credit or debit; what was paid for a ticket) and ``opening_c`` (the card's
    stored balance).  ``start`` holds the state that earlier runs left, or
    nulls.  Other columns are kept.

    Adds ``reason`` (null if accepted), ``fare_c`` (what was charged),
    ``balance_c`` after the entry, ``journey_seq`` (the medium's n-th
    journey, where one begins or ends), ``entry_station_id`` and ``entry_ts``
    of a journey that ends, and the columns of STATE.

    ``media`` names the medium of each entry where that is cheaper to count
    than ``entries``.  Media with more than two chunks of entries are spread
    over tasks.
    """
    count = (entries if media is None else media).groupBy(*MEDIUM).count()
    large = count.where(F.col("count") > 2 * chunk_entries).select(*MEDIUM)
    whole = entries.withColumn("chunk", F.lit(0).cast("long"))
    if large.isEmpty():
        return _walk(whole, fares).drop("chunk", "start", "fall", "rise")
    large = large.checkpoint()
    small = _walk(whole.join(large, MEDIUM, "left_anti"), fares)
    many = _in_chunks(whole.join(large, MEDIUM, "left_semi"), fares, chunk_entries)
    return small.unionByName(many.select(small.columns)).drop("chunk", "start", "fall", "rise")


def no_state() -> F.Column:
    """The ``start`` of media that no earlier run has settled."""
    return F.struct(*[F.lit(None).cast(field.dataType).alias(field.name) for field in STATE.fields])
