"""Loader jobs over the partner folder, each into a warehouse folder of its own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import intake
from ledgerlake.plans.backfill import backfill
from ledgerlake.plans.loader import run_loader, store_raw
from ledgerlake.plans.validation import store_validation
from ledgerlake.session import scratch_path
from ledgerlake.sources.tables import Tables
from ledgerlake.specs import ENTITIES

BACKFILL_DATES = ["20250501", "20260502", "20260503"]


def load_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """When the load of each partner file started and how it ended, from one loader pass."""
    tables, warehouse = Tables(spark, root), scratch_path(spark, "partner-load")
    run_loader(spark, tables.table("partner_files"), tables.processed_files, warehouse, "partner-load", dt.datetime.now())
    return spark.read.parquet(f"{warehouse}/load_audit_log").drop("seq")


def date_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load the partner files of three load dates again over the raw tables as they are."""
    tables, warehouse = Tables(spark, root), scratch_path(spark, "backfill")
    for entity in ENTITIES:
        store_raw(tables.raw(entity), entity, warehouse)
    files = tables.table("partner_files")
    return backfill(spark, files, BACKFILL_DATES, tables.processed_files, warehouse, "backfill", dt.datetime.now())


def validation_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of one validation run over the partner folder: a line for each file, and the run's totals."""
    files = Tables(spark, root).table("partner_files").where(F.col("file_name") != "")
    folder, at = scratch_path(spark, "validation"), dt.datetime.now()
    return store_validation(spark, intake.file_validation(files), files, folder, f"validation-{at:%Y%m%dT%H%M%S}", at)
