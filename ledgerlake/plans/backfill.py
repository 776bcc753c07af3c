"""Load the files of chosen load dates again, replacing what they left before."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.loader import run_loader
from ledgerlake.sources.fs import exists
from ledgerlake.specs import ENTITIES

LOAD_DATE = r"(?i)_(\d{8})\.csv$"


def backfill(
    spark: SparkSession,
    files: DataFrame,
    dates: Sequence[str],
    ledger: DataFrame,
    warehouse: str,
    run_id: str,
    load_time: dt.datetime,
    fail_on_error: bool = False,
) -> DataFrame:
    """Force a load of the files whose names carry one of ``dates`` (yyyymmdd).

    Returns each file's outcome with the rows loaded and the earlier raw rows replaced;
    both are NULL unless the file was loaded. With ``fail_on_error`` a failed or rejected
    file raises an error after all others are loaded.
    """
    chosen = files.withColumn("load_date", F.regexp_extract("file_name", LOAD_DATE, 1)).where(F.col("load_date").isin(*dates))
    uris = chosen.select(F.col("file_uri").alias("source_file_name"))
    held = None
    for entity in ENTITIES:
        path = os.path.join(warehouse, f"{entity}_raw")
        if exists(spark, path):
            rows = spark.read.parquet(path).join(uris, "source_file_name", "left_semi")
            found = rows.groupBy("source_file_name").agg(F.count(F.lit(1)).alias("rows_held"))
            found = found.select(F.lit(entity).alias("source_name"), F.col("source_file_name").alias("file_uri"), "rows_held")
            held = found if held is None else held.unionByName(found)
    if held is None:
        held = spark.createDataFrame([], "source_name string, file_uri string, rows_held bigint")
    # Written before the load, which replaces these very rows.
    counted = os.path.join(warehouse, "backfills", uuid.uuid4().hex)
    held.write.parquet(counted)

    outcome = run_loader(spark, chosen.drop("load_date"), ledger, warehouse, run_id, load_time, force=True)
    if fail_on_error and not outcome.where(F.col("status").isin("FAILED", "REJECTED")).isEmpty():
        raise RuntimeError("one or more files of the backfill failed or were rejected")
    loaded = F.col("status") == "SUCCESS"
    return (
        outcome.join(chosen.select("file_uri", "load_date"), "file_uri")
        .join(spark.read.parquet(counted), ["source_name", "file_uri"], "left")
        .select(
            "file_uri", "source_name", "load_date", "status",
            F.when(loaded, F.col("rows_loaded")).alias("rows_loaded"),
            F.when(loaded, F.coalesce("rows_held", F.lit(0))).cast("bigint").alias("rows_replaced"),
        )
    )
