"""Incremental loading of landing files as they arrive.

The landing table is read as a file stream; each micro-batch is one loader
pass over the files it contains (``plans.loader.run_loader``), writing raw rows
and the per-file outcome under ``outcomes/epoch=N``. The stream checkpoint
records which files were handled, so a restart continues with the rest and a
replayed epoch overwrites its own outputs instead of adding to them.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.loader import run_loader
from ledgerlake.sources.fs import list_names

OUTCOME_SCHEMA = "file_uri string, source_name string, status string, rows_loaded bigint"

# The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class LoaderStreamStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.outcomes = os.path.join(root, "outcomes")
        self.warehouse = os.path.join(root, "warehouse")
        self.checkpoint = os.path.join(root, "checkpoint")

    def outcome_table(self) -> DataFrame:
        epochs = [n for n in list_names(self.spark, self.outcomes) if n.startswith("epoch=")]
        if not epochs:
            return self.spark.createDataFrame([], OUTCOME_SCHEMA)
        df = self.spark.read.schema(OUTCOME_SCHEMA + ", epoch int").parquet(self.outcomes)
        value = F.struct("file_uri", "source_name", "status", "rows_loaded")
        return df.groupBy("file_uri").agg(F.max_by(value, F.col("epoch")).alias("v")).select("v.*")


def run_loader_stream(
    landing_stream: DataFrame,
    processed: DataFrame,
    store: LoaderStreamStore,
    run_id: str | None = None,
    available_now: bool = True,
):
    def apply(batch: DataFrame, epoch: int) -> None:
        load_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        outcome = run_loader(store.spark, batch, processed, store.warehouse, run_id, load_time)
        outcome.write.mode("overwrite").parquet(os.path.join(store.outcomes, f"epoch={int(epoch)}"))

    writer = landing_stream.writeStream.option("checkpointLocation", store.checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def landing_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files arriving in a landing folder, as landing rows (uri, name,
    size, time, text), oldest first. Zero-byte files carry no content for the
    binary file source and are left to the batch loader's folder listing."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder)
    return files.select(
        F.col("path").alias("file_uri"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("length").cast("bigint").alias("byte_size"),
        F.col("modificationTime").alias("modified_at"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )
