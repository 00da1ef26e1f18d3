"""The nightly close as one restartable job.

Stages run in order, each writing its output to its own folder and then a
commit marker naming that folder.  A restarted run skips every stage with a
marker and reads its output back, so nothing is written twice and later
stages see exactly what the earlier ones committed.  A stage interrupted
before its marker is simply run again into a fresh folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.operators import ledger, quality
from faregate.plans.store import read_json, write_json_atomically
from faregate.plans.views import refresh_views
from faregate.sources.scans import decode_scans
from faregate.sources.tables import Tables

STAGES = ("ingest_gate_scans", "replay_gate_taps", "upsert_card_balances", "refresh_analytics_views",
          "check_rows", "find_orphans", "consistency_report")


def run_nightly(t: Tables, out: str, as_of: dt.datetime,
                stop_after: int | None = None) -> DataFrame:
    """Run (or resume) the nightly close into ``out``; returns (stage, stage_order, rows).

    ``stop_after`` stops the run after that many stages, as an interruption
    would; calling again resumes.
    """
    spark = t.spark
    outputs: dict[str, DataFrame] = {}

    def build(stage: str) -> Callable[[], DataFrame]:
        if stage == "ingest_gate_scans":
            return lambda: decode_scans(t.gate_scans)
        if stage == "replay_gate_taps":
            return lambda: ledger.replay_gate_taps(t, outputs["ingest_gate_scans"])
        if stage == "upsert_card_balances":
            return lambda: ledger.upsert_card_balances(t, outputs["replay_gate_taps"])
        if stage == "check_rows":
            return lambda: quality.check_rows(t)
        if stage == "find_orphans":
            return lambda: quality.find_orphans(t)
        if stage == "consistency_report":
            return lambda: quality.consistency_report(t, as_of)
        raise KeyError(stage)

    summary = []
    for order, stage in enumerate(STAGES, start=1):
        marker_path = f"{out}/_markers/{order:02d}_{stage}.json"
        marker = read_json(spark, marker_path)
        if marker is None:
            if stop_after is not None and order > stop_after:
                break
            target = f"{out}/{order:02d}_{stage}/{uuid.uuid4().hex}"
            if stage == "refresh_analytics_views":
                refresh_views(t, f"{out}/views").write.mode("errorifexists").parquet(target)
            else:
                build(stage)().write.mode("errorifexists").parquet(target)
            rows = spark.read.parquet(target).count()
            marker = {"path": target, "rows": rows}
            write_json_atomically(spark, marker_path, marker)
        outputs[stage] = spark.read.parquet(marker["path"])
        summary.append((stage, order, int(marker["rows"])))
    return spark.createDataFrame(summary, "stage string, stage_order int, rows bigint")
