"""Continuous gate settlement and station flow from the scanner stream.

The scanner log is read as a file stream in arrival order.  A tap is late
when its event time is more than the allowance (2 hours) before the
greatest event time among rows that arrived before it.  That rule is exact
per row, which Spark's per-batch watermark is not, so each micro-batch is
handled in ``foreachBatch``: the batch's own prefix maximum is computed in
parallel (:func:`faregate.functions.lateness.flag_late`) and combined with
the maximum carried from earlier batches.

Exactly-once: every batch writes into a fresh attempt folder and then
publishes a commit marker for its batch id; a batch that Spark replays
after a restart finds its marker and is skipped, and readers only read
committed attempts.  Nothing is overwritten or deleted.

Settlement needs the replay's order, ``(ts, tap_id)`` per medium, while
taps arrive up to 2 hours out of order.  A tap older than the carried
maximum minus the allowance can no longer be preceded by a tap that is not
late, so such taps are sealed and folded, each medium starting from the
state the previous batches committed; younger taps wait in a buffer.
:func:`drain` settles what is still buffered when the input ends.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions.lateness import ALLOWANCE, flag_late
from faregate.operators import ledger
from faregate.plans.store import list_names, read_json, write_json_atomically
from faregate.schemas import MONEY, TABLE_SCHEMAS
from faregate.sources.scans import with_decoded
from faregate.sources.tables import Tables

DECISIONS = ledger.DECISION_COLUMNS
#: Every so many batches, the state of all media is written, not only of those that the batch changed.
WHOLE_STATE_EVERY = 16


def scan_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The scanner log in ``folder`` as a stream (``gate_scans*.parquet``, files or folders of part files)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["gate_scans"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/gate_scans*.parquet")


class BatchLog:
    """Committed batch attempts under a state folder."""

    def __init__(self, spark: SparkSession, state: str):
        self.spark = spark
        self.state = state

    def marker(self, batch_id: int) -> dict | None:
        return read_json(self.spark, f"{self.state}/commits/{batch_id:012d}.json")

    def _names(self) -> list[str]:
        return [n for n in list_names(self.spark, f"{self.state}/commits") if n.endswith(".json")]

    def _read(self, name: str) -> dict:
        return read_json(self.spark, f"{self.state}/commits/{name}")

    def committed(self) -> list[dict]:
        """Markers of all batches, for reading the whole result."""
        return [self._read(name) for name in self._names()]

    def last(self) -> dict | None:
        names = self._names()
        return self._read(names[-1]) if names else None

    def since_whole_state(self) -> list[dict]:
        """Markers of the newest batches, back to the one that last wrote the state of every medium."""
        found: list[dict] = []
        for name in reversed(self._names()):
            found.append(self._read(name))
            if found[-1].get("whole_state"):
                break
        return found

    def commit(self, batch_id: int, payload: dict) -> None:
        write_json_atomically(self.spark, f"{self.state}/commits/{batch_id:012d}.json", payload)

    def read(self, part: str) -> DataFrame | None:
        paths = [m["attempt"] + "/" + part for m in self.committed() if part in m.get("parts", [])]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)


def _late_rows(rows: DataFrame, prev_max: dt.datetime | None, prev_boundary: DataFrame | None) -> DataFrame:
    """De-duplicate a batch against itself and the previous batch's last arrivals; flag late rows."""
    unique = rows.dropDuplicates(["tap_id"])
    if prev_boundary is not None:
        unique = unique.join(prev_boundary, "tap_id", "left_anti")
    flagged = flag_late(unique)
    if prev_max is not None:
        flagged = flagged.withColumn(
            "late", F.col("late") | (F.col("ts") < F.lit(prev_max - ALLOWANCE).cast("timestamp_ntz")))
    return flagged


def _batch_bounds(rows: DataFrame, prev_max):
    stats = rows.agg(F.max("ts").alias("m"), F.max("received_at").alias("r")).first()
    new_max = max([v for v in (prev_max, stats["m"]) if v is not None], default=None)
    return new_max, stats["r"]


def _window_start(ts: F.Column) -> F.Column:
    quarter = F.floor(F.minute(ts) / 15) * 15
    return F.date_trunc("hour", ts) + F.make_dt_interval(mins=quarter.cast("int"))


def flow_batch(spark: SparkSession, state: str):
    """The ``foreachBatch`` function of the station-flow stream."""
    log = BatchLog(spark, state)

    def run(batch: DataFrame, batch_id: int) -> None:
        if log.marker(batch_id) is not None:
            return
        prev = log.last()
        prev_max = dt.datetime.fromisoformat(prev["max_ts"]) if prev and prev.get("max_ts") else None
        boundary = spark.read.parquet(prev["attempt"] + "/boundary") if prev else None
        attempt = f"{state}/attempts/{batch_id:012d}-{uuid.uuid4().hex}"
        flagged = _late_rows(batch, prev_max, boundary)
        flagged.write.parquet(f"{attempt}/rows")
        rows = spark.read.parquet(f"{attempt}/rows")
        new_max, last_arrival = _batch_bounds(rows, prev_max)
        moves = rows.filter(F.col("action").isin("ENTRY", "EXIT"))
        moves.groupBy("station_id", _window_start(F.col("ts")).alias("window_start")).agg(
            F.count_if(~F.col("late") & (F.col("action") == "ENTRY")).alias("entries"),
            F.count_if(~F.col("late") & (F.col("action") == "EXIT")).alias("exits"),
            F.count_if(F.col("late")).alias("late_dropped")).write.parquet(f"{attempt}/partials")
        rows.filter(F.col("received_at") == F.lit(last_arrival)).select("tap_id").write.parquet(
            f"{attempt}/boundary")
        log.commit(batch_id, {"attempt": attempt, "parts": ["partials", "boundary"],
                              "max_ts": new_max.isoformat() if new_max else None})
    return run


def station_flow(spark: SparkSession, t: Tables, state: str) -> DataFrame:
    """Final per-station, per-window counts over all committed batches."""
    partials = BatchLog(spark, state).read("partials")
    if partials is None:
        return spark.createDataFrame([], "station_id bigint, window_start timestamp_ntz, station_name string, "
                                         "entries bigint, exits bigint, late_dropped bigint")
    totals = partials.groupBy("station_id", "window_start").agg(
        F.sum("entries").alias("entries"), F.sum("exits").alias("exits"), F.sum("late_dropped").alias("late_dropped"))
    names = t.stations.select("station_id", "station_name")
    return totals.join(names, "station_id", "left").select(
        "station_id", "window_start", "station_name", "entries", "exits", "late_dropped")


def _media_state(log: BatchLog) -> DataFrame | None:
    """The state of every medium: at most WHOLE_STATE_EVERY folders are read, however long the stream has run."""
    paths = [f"{marker['attempt']}/state" for marker in log.since_whole_state()]
    if not paths:
        return None
    deltas = log.spark.read.parquet(*paths)
    last = F.max_by(F.struct(*ledger.STATE_COLUMNS), F.col("batch"))
    return deltas.groupBy("media_type", "media_id").agg(last.alias("_s")).select(
        "media_type", "media_id", *[F.col(f"_s.{c}").alias(c) for c in ledger.STATE_COLUMNS])


def _decode(rows: DataFrame) -> DataFrame:
    return with_decoded(rows).select("tap_id", "ts", "received_at", "action", "media_type", "media_id",
                                     "station_id", "amount", "reason", "late")


def _settle(t: Tables, sealed: DataFrame, state: DataFrame | None) -> DataFrame:
    return ledger.settle_taps(t, sealed.drop("reason", "late", "received_at"), state)


def taps_batch(spark: SparkSession, t: Tables, state: str):
    """The ``foreachBatch`` function of the settlement stream."""
    log = BatchLog(spark, state)

    def run(batch: DataFrame, batch_id: int) -> None:
        if log.marker(batch_id) is not None:
            return
        prev = log.last()
        prev_max = dt.datetime.fromisoformat(prev["max_ts"]) if prev and prev.get("max_ts") else None
        boundary = spark.read.parquet(prev["attempt"] + "/boundary") if prev else None
        buffer = spark.read.parquet(prev["attempt"] + "/buffer") if prev else None
        attempt = f"{state}/attempts/{batch_id:012d}-{uuid.uuid4().hex}"
        _decode(_late_rows(batch, prev_max, boundary)).write.parquet(f"{attempt}/rows")
        rows = spark.read.parquet(f"{attempt}/rows")
        new_max, last_arrival = _batch_bounds(rows, prev_max)
        rows.filter(F.col("received_at") == F.lit(last_arrival)).select("tap_id").write.parquet(f"{attempt}/boundary")
        late = rows.filter("late")
        undecoded = rows.filter(~F.col("late") & F.col("reason").isNotNull())
        waiting = rows.filter(~F.col("late") & F.col("reason").isNull())
        if buffer is not None:
            waiting = waiting.unionByName(buffer)
        # Without any event time so far, no tap can be waiting.
        seal_before = F.lit((new_max or dt.datetime.min + ALLOWANCE) - ALLOWANCE).cast("timestamp_ntz")
        waiting.filter(F.col("ts") >= seal_before).write.parquet(f"{attempt}/buffer")
        sealed = waiting.filter(F.col("ts") < seal_before)
        before = _media_state(log)
        _settle(t, sealed, before).write.parquet(f"{attempt}/settled")
        settled = spark.read.parquet(f"{attempt}/settled")
        state_now = ledger.final_state(settled)
        whole = before is None or len(log.since_whole_state()) >= WHOLE_STATE_EVERY
        if whole and before is not None:
            state_now = state_now.unionByName(before.join(state_now, ["media_type", "media_id"], "left_anti"))
        state_now.withColumn("batch", F.lit(batch_id)).write.parquet(f"{attempt}/state")
        decisions = reduce(DataFrame.unionByName, [
            settled.select(*DECISIONS),
            _refused(undecoded, F.col("reason")),
            _refused(late, F.lit("LATE")),
        ])
        decisions.write.parquet(f"{attempt}/decisions")
        log.commit(batch_id, {"attempt": attempt, "parts": ["decisions", "state", "boundary", "buffer"],
                              "max_ts": new_max.isoformat() if new_max else None, "whole_state": whole,
                              "late": rows.filter("late").count()})
    return run


def _refused(rows: DataFrame, reason: F.Column) -> DataFrame:
    return rows.select("tap_id", "ts", "action", "media_type", "media_id", "station_id",
                       F.lit(False).alias("accepted"), reason.alias("reason"),
                       F.lit(None).cast(MONEY).alias("fare"), F.lit(None).cast(MONEY).alias("balance_after"))


def drain(spark: SparkSession, t: Tables, state: str) -> DataFrame | None:
    """Settle the taps still buffered after the last committed batch, as at the end of input."""
    log = BatchLog(spark, state)
    last = log.last()
    if last is None:
        return None
    buffer = spark.read.parquet(last["attempt"] + "/buffer")
    return _settle(t, buffer, _media_state(log)).select(*DECISIONS)


def settled_taps(spark: SparkSession, t: Tables, state: str) -> DataFrame:
    """All decisions: committed batches plus the drained buffer."""
    committed = BatchLog(spark, state).read("decisions")
    drained = drain(spark, t, state)
    parts = [p for p in (committed, drained) if p is not None]
    if not parts:
        return spark.createDataFrame([], "tap_id bigint, ts timestamp_ntz, action string, media_type string, "
                                         "media_id bigint, station_id bigint, accepted boolean, reason string, "
                                         "fare decimal(10,2), balance_after decimal(10,2)")
    return reduce(DataFrame.unionByName, parts)


def late_count(spark: SparkSession, state: str) -> int:
    """Taps dropped as late so far."""
    return sum(int(m.get("late", 0)) for m in BatchLog(spark, state).committed())


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    """Start the stream with a ``foreachBatch`` handler and a checkpoint."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
