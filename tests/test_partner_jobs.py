"""Loader jobs over the partner folder: the audit log and the reload of chosen dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.jobs import partner_jobs
from ledgerlake.operators import intake
from ledgerlake.plans.backfill import backfill
from ledgerlake.sources.tables import Tables

LEDGER = "file_uri string, status string, processed_timestamp timestamp, batch_id string"
HEADER = "store_id,store_name,city,state,region,created_date,load_type"


def test_audit_log_tells_start_and_end(spark, sf001):
    tables = Tables(spark, sf001)
    outcome = {r["file_uri"]: r for r in intake.raw_load(tables.table("partner_files"), tables.processed_files).collect()}
    events = {}
    for r in partner_jobs.load_audit_log(spark, sf001).collect():
        events.setdefault(r["source_file_name"], {})[r["status"]] = r
    assert set(events) == {uri for uri, r in outcome.items() if r["status"] != "SKIPPED"}
    for uri, found in events.items():
        last = found[outcome[uri]["status"]]
        assert len(found) == 1 or set(found) == {"STARTED", last["status"]}
        assert last["rows_loaded"] == (outcome[uri]["rows_loaded"] or 0)
        assert last["load_end_time"] >= last["load_start_time"]
        assert (last["error_message"] is None) == (last["status"] == "SUCCESS")
        if "STARTED" in found:
            start = found["STARTED"]
            assert start["load_start_time"] == last["load_start_time"]
            assert (start["load_end_time"], start["error_message"], start["rows_loaded"]) == (None, None, 0)


def _stores(spark, counts):
    """Made-up store files, each with its number of rows."""
    rows = [
        (f"/in/{name}", name, dt.datetime(2026, 1, 1), HEADER + "\n" + "".join(f"S{i},N,C,S,R,2024-01-01,FULL\n" for i in range(n)))
        for name, n in counts.items()
    ]
    files = spark.createDataFrame(rows, "file_uri string, file_name string, modified_at timestamp, content string")
    return files.withColumn("byte_size", F.length("content").cast("bigint"))


def test_backfill_fails_on_request(spark, tmp_path):
    broken = _stores(spark, {"stores_full_20260101.csv": 1}).withColumn("content", F.lit("store_id\nS1\n"))
    args = (spark, broken, ["20260101"], spark.createDataFrame([], LEDGER), str(tmp_path), "run", dt.datetime(2026, 1, 5))
    assert backfill(*args).first()["status"] == "REJECTED"
    with pytest.raises(RuntimeError):
        backfill(*args, fail_on_error=True)


def _read(uri):
    with open(uri.removeprefix("file:"), "rb") as file:
        return file.read()


def test_validation_audit_copies_every_file_unchanged(spark, sf001):
    files = {r["file_uri"]: r for r in Tables(spark, sf001).table("partner_files").collect() if r["file_name"]}
    found = partner_jobs.validation_audit(spark, sf001).collect()
    assert sorted(r["source_uri"] for r in found) == sorted(files)
    passed = sum(r["status"] == "PASSED" for r in found)
    for r in found:
        assert _read(r["target_uri"]) == files[r["source_uri"]]["content"].encode()
        assert (r["passed_files"], r["failed_files"]) == (passed, len(found) - passed)
        assert (r["errors"] is None) == (r["status"] == "PASSED")
