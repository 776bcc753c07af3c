"""Streaming jobs run to completion over what the input tables hold.

Each call gets a fresh state folder under the session's checkpoint folder,
runs its stream with an available-now trigger, and returns the stream's final
result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import scratch_path
from ledgerlake.sources.tables import Tables
from ledgerlake.streaming.loader import LoaderStreamStore, run_loader_stream
from ledgerlake.streaming.sales import OrderStreamStore, run_order_stream
from ledgerlake.streaming.sources import stream_table


def _order_stream(spark: SparkSession, root: str) -> OrderStreamStore:
    store = OrderStreamStore(spark, scratch_path(spark, "order-stream"))
    query = run_order_stream(stream_table(spark, root, "sales_raw"), store)
    query.awaitTermination()
    return store


def sales_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every order after streaming all sales rows."""
    return _order_stream(spark, root).latest_versions()


def daily_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals over the newest version of each order after streaming all sales rows."""
    return _order_stream(spark, root).daily_totals()


def raw_load_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-file loader outcome after streaming every landing file."""
    store = LoaderStreamStore(spark, scratch_path(spark, "loader-stream"))
    tables = Tables(spark, root)
    query = run_loader_stream(stream_table(spark, root, "landing_files"), tables.processed_files, store)
    query.awaitTermination()
    return store.outcome_table()
