"""Streams over tables stored as folders, and the rows that bulk sales append."""

import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from faregate import jobs
from faregate.schemas import TABLE_NAMES
from faregate.sources.requests import parse_requests
from faregate.sources.tables import SchemaMismatch, load_tables, verify_schema


def _copy_tables(source, folder, without):
    """A new folder with all tables but some; the source may be read-only."""
    folder.mkdir()
    for name in set(TABLE_NAMES) - set(without):
        shutil.copyfile(f"{source}/{name}.parquet", folder / f"{name}.parquet")


@pytest.mark.parametrize("job", [jobs.stream_gate_taps, jobs.live_station_flow, jobs.publish_event_feed])
def test_streams_read_folders_like_files(spark, tmp_path, job):
    source, split = table_dir("sf0.001"), tmp_path / "tables"
    folders = ("gate_scans", "users", "tickets", "cards", "recharges", "journeys")
    _copy_tables(source, split, folders)
    for name in folders:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{split}/{name}.parquet")
    want = job(spark, source).count()
    assert want > 0
    assert job(spark, str(split)).count() == want


def test_an_empty_scan_log_gives_no_decisions(spark, tmp_path):
    folder = tmp_path / "tables"
    _copy_tables(table_dir("sf0.001"), folder, ("gate_scans",))
    load_tables(spark, table_dir("sf0.001")).gate_scans.limit(0).write.parquet(f"{folder}/gate_scans.parquet")
    assert jobs.stream_gate_taps(spark, str(folder)).count() == 0


def test_a_stopped_close_goes_on_in_its_folder(spark, tmp_path):
    first = jobs.nightly_settlement(spark, table_dir("sf0.001"), str(tmp_path / "close")).collect()
    assert sorted(jobs.nightly_settlement(spark, table_dir("sf0.001"), str(tmp_path / "close")).collect()) == sorted(first)


@pytest.mark.parametrize("job", [jobs.book_tickets, jobs.register_cards, jobs.recharge_cards])
def test_sales_append_whole_rows_under_new_ids(spark, monkeypatch, tmp_path, job):
    monkeypatch.setattr(jobs, "fresh_folder", lambda spark, purpose: str(tmp_path / purpose))
    t = load_tables(spark, table_dir("sf0.01"))
    accepted = job(spark, table_dir("sf0.01")).where("accepted").count()
    out = tmp_path / job.__name__
    new = {name: spark.read.parquet(f"{out}/{name}_appended") for name in ("transactions", "payments")}
    for name, key in (("transactions", "transaction_id"), ("payments", "payment_id")):
        assert new[name].schema.names == t[name].schema.names
        assert new[name].count() == accepted > 0
        assert t[name].union(new[name]).groupBy(key).count().where("count > 1").join(new[name], key).isEmpty()
    assert new["payments"].join(new["transactions"], "transaction_id", "left_anti").isEmpty()
    if job is jobs.book_tickets:
        places = spark.read.parquet(f"{out}/events").select(F.get_json_object("data", "$.from").alias("name"))
        assert places.join(t.stations, places.name == t.stations.station_name, "left_anti").isEmpty()


def test_text_after_a_body_and_long_card_ids(spark):
    # Request bodies made up for this test.
    rows = [(1, '{"amount":50,"paymentMethod":"UPI","cardId":9223372036854775807}'),
            (2, '{"amount":50,"paymentMethod":"UPI"} x'), (3, '{"amount":50},{"amount":60}')]
    frame = spark.createDataFrame(rows, "request_id long, body string").select(
        "request_id", F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit("POST /api/cards/recharge").alias("endpoint"),
        F.lit(1).cast("long").alias("user_id"), "body")
    got = {r.request_id: (r.valid, r.card_id) for r in parse_requests(frame).collect()}
    assert got == {1: (True, 9223372036854775807), 2: (False, None), 3: (False, None)}


def test_every_part_file_must_have_the_declared_types(spark, tmp_path):
    cards = load_tables(spark, table_dir("sf0.001")).cards.limit(3)
    cards.write.parquet(f"{tmp_path}/cards.parquet")
    cards.withColumn("balance", F.lit("text")).write.mode("append").parquet(f"{tmp_path}/cards.parquet")
    with pytest.raises(Exception) as failure:
        verify_schema(spark, str(tmp_path), "cards")
    assert isinstance(failure.value, SchemaMismatch) or "MERGE" in str(failure.value).upper()
