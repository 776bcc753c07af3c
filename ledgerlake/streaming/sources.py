"""Tables read as streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.fs import is_dir
from ledgerlake.sources.tables import table_path


# A micro-batch has fixed costs and looks up what earlier ones wrote, so it should be large.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, root: str, name: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Read table ``name`` of ``root`` as a file stream with its batch schema.

    A micro-batch takes files up to ``max_bytes_per_trigger`` together, and at least one.

    A table stored as a folder streams its part files (oldest first); a table
    stored as one file streams that file from its parent folder.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
