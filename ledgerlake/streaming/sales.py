"""Newest version of every order, and running daily totals, as sales stream in.

The stream keeps one state entry per order id (Spark's state store, saved in
the query checkpoint) holding the newest version seen: latest load time, then
greatest file name, then greatest batch id. Each micro-batch writes the orders
it changed to ``versions/epoch=N``; the daily totals are maintained from the
same batch by adding each changed order's new contribution and subtracting its
previous one, written as ``daily/epoch=N``. Writing a whole epoch folder with
overwrite makes a replayed epoch (after a crash or restart) idempotent.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import parse_date, parse_decimal, parse_int
from ledgerlake.session import conf_value
from ledgerlake.sources.fs import exists, list_names
from ledgerlake.specs import DECIMAL_TYPE

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

VERSION_COLUMNS = [
    "order_id", "customer_id", "quantity", "sale_amount", "sale_date",
    "source_file_name", "batch_id", "load_timestamp",
]
# Newest first: load time, file name, batch id; the row's remaining values
# settle rows that repeat an order inside one file, the same way every time.
VERSION_ORDER = ["load_timestamp", "source_file_name", "batch_id", "customer_id", "quantity", "sale_amount", "sale_date"]

# What an order's share in its day follows from.
CONTRIBUTING = ["quantity", "sale_amount", "sale_date"]

VERSIONS_SCHEMA = (
    "order_id string, customer_id string, quantity string, sale_amount string, sale_date string, "
    "source_file_name string, batch_id string, load_timestamp timestamp"
)
DAILY_SCHEMA = "sale_date date, orders bigint, quantity bigint, sales_amount decimal(38,9)"


def newest_versions(sales_stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the newest version of each non-NULL order id."""
    rows = sales_stream.where(F.col("order_id").isNotNull())
    value = F.struct(*[F.col(c) for c in VERSION_COLUMNS])
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    return rows.groupBy("order_id").agg(F.max_by(value, order).alias("v")).select("v.*")


def daily_contribution(rows: DataFrame, sign: int) -> DataFrame:
    """What each order adds to its day: only rows whose date, quantity and
    amount all parse count."""
    day = parse_date("sale_date")
    qty = parse_int("quantity")
    amount = parse_decimal("sale_amount")
    valid = rows.select(day.alias("sale_date"), qty.alias("_q"), amount.alias("_a")).where(
        F.col("sale_date").isNotNull() & F.col("_q").isNotNull() & F.col("_a").isNotNull()
    )
    return valid.select(
        "sale_date",
        F.lit(sign).cast("bigint").alias("orders"),
        (F.col("_q") * sign).cast("bigint").alias("quantity"),
        (F.col("_a") * sign).cast(DECIMAL_TYPE).alias("sales_amount"),
    )


class OrderStreamStore:
    """Folders holding a sales stream's outputs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.versions = os.path.join(root, "versions")
        self.daily = os.path.join(root, "daily")
        self.checkpoint = os.path.join(root, "checkpoint")

    def _epochs(self, folder: str) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in list_names(self.spark, folder) if n.startswith("epoch="))

    def versions_before(self, epoch: int) -> DataFrame | None:
        if not any(e < epoch for e in self._epochs(self.versions)):
            return None
        df = self.spark.read.schema(VERSIONS_SCHEMA + ", epoch int").parquet(self.versions)
        return df.where(F.col("epoch") < epoch)

    def daily_before(self, epoch: int) -> DataFrame | None:
        earlier = [e for e in self._epochs(self.daily) if e < epoch]
        if not earlier:
            return None
        return self.spark.read.schema(DAILY_SCHEMA).parquet(os.path.join(self.daily, f"epoch={earlier[-1]}"))

    def apply_batch(self, changed: DataFrame, epoch: int) -> None:
        """Record one micro-batch: changed orders, then the new daily totals."""
        target = os.path.join(self.versions, f"epoch={epoch}")
        changed.select(*VERSION_COLUMNS).write.mode("overwrite").parquet(target)
        current = self.spark.read.schema(VERSIONS_SCHEMA).parquet(target)
        delta = daily_contribution(current, 1)
        previous = self.versions_before(epoch)
        if previous is not None:
            keys = current.select("order_id")
            before = latest_by_epoch(previous.join(keys, ["order_id"], "left_semi"), CONTRIBUTING)
            delta = delta.unionByName(daily_contribution(before, -1))
        totals = self.daily_before(epoch)
        if totals is not None:
            delta = delta.unionByName(totals)
        merged = delta.groupBy("sale_date").agg(
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("sales_amount").cast(DECIMAL_TYPE).alias("sales_amount"),
        ).where(F.col("orders") != 0)
        merged.write.mode("overwrite").parquet(os.path.join(self.daily, f"epoch={epoch}"))

    def latest_versions(self) -> DataFrame:
        if not exists(self.spark, self.versions) or not self._epochs(self.versions):
            return self.spark.createDataFrame([], VERSIONS_SCHEMA)
        df = self.spark.read.schema(VERSIONS_SCHEMA + ", epoch int").parquet(self.versions)
        return latest_by_epoch(df)

    def daily_totals(self) -> DataFrame:
        epochs = self._epochs(self.daily)
        if not epochs:
            return self.spark.createDataFrame([], DAILY_SCHEMA)
        return self.spark.read.schema(DAILY_SCHEMA).parquet(os.path.join(self.daily, f"epoch={epochs[-1]}"))


def latest_by_epoch(versions: DataFrame, columns: Sequence[str] = VERSION_COLUMNS) -> DataFrame:
    """These columns of one row per order: the version written in the latest epoch."""
    value = F.struct(*[F.col(c) for c in columns])
    return versions.groupBy("order_id").agg(F.max_by(value, F.col("epoch")).alias("v")).select("v.*")


def run_order_stream(sales_stream: DataFrame, store: OrderStreamStore, available_now: bool = True):
    """Start the stream; with ``available_now`` it processes what exists and stops.

    Every order stays in the state, so it is kept in RocksDB on disk, not in executor memory.
    """
    writer = (
        newest_versions(sales_stream).writeStream.outputMode("update")
        .option("checkpointLocation", store.checkpoint)
        .foreachBatch(lambda df, epoch: store.apply_batch(df, int(epoch)))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    session, old = store.spark, conf_value(store.spark, STATE_PROVIDER)
    session.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        return writer.start()  # the stream keeps the settings it starts with
    finally:
        session.conf.unset(STATE_PROVIDER) if old is None else session.conf.set(STATE_PROVIDER, old)
