"""Helpers shared by the corpus operators: free column names, positions in large groups."""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def without(df: DataFrame, *names: str) -> DataFrame:
    """`df` without the columns an operator is about to add, whatever their case."""
    taken = {name.lower() for name in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def names_kept(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Leave names that begin with an underscore to an operator's own columns.

    Columns of its input with such names go by others meanwhile, unless an argument names
    them, and have theirs back in the result.
    """

    @functools.wraps(operator)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        named = {name for value in (*args, *options.values()) for name in (value if isinstance(value, list) else [value]) if isinstance(name, str)}
        hidden = {c: f"input {c}" for c in rows.columns if c.startswith("_") and c not in named}
        result = operator(rows.withColumnsRenamed(hidden), *args, **options)
        return result.withColumnsRenamed({other: c for c, other in hidden.items()})

    return run


def checkpointed(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and cut its lineage there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_total(rows: DataFrame, group: str, key: list[str], amount: str, total: str) -> DataFrame:
    """Add `total`: the sum of `amount` over the rows of the same `group` before this one.

    Rows follow one another in the order of a hash of `key`, then of `key` itself. A
    group is cut into many ranges of that hash, so no task ever holds a whole group:
    each range sums its own rows, and starts from the sum of the ranges before it.
    `group` must not be null. With an `amount` of 1 the total numbers a group's rows
    from 0 without gaps.
    """
    ranges = 4 * shuffle_partitions(rows.sparkSession)
    place = F.shiftrightunsigned(F.xxhash64(*key), 33)
    rows = rows.withColumn("_place", place).withColumn(
        "_range", F.floor(F.col("_place") * ranges / 2**31).cast("int")
    )
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_range")
        .agg(F.sum(amount).alias("_sum"))
        .select(group, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    inside = (
        Window.partitionBy(group, "_range")
        .orderBy("_place", *key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .join(starts, [group, "_range"])
        .withColumn(total, (F.col("_start") + F.col("_inside")).cast("long"))
        .drop("_place", "_range", "_inside", "_start")
    )


def in_small_batches(rows: DataFrame) -> DataFrame:
    """`rows`, in a session that hands Python at most a few megabytes of them at a time.

    A batch is otherwise bounded by its number of rows, and long texts fill the memory.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return rows


_held: dict[str, Any] = {}


def worker_memory(name: str, make: Callable[[], Any]) -> Any:
    """What a Python worker keeps from task to task under `name`, made if it isn't there.

    There is room for one name: an operator that runs in a worker of an earlier one frees
    what that has left behind.
    """
    if name not in _held:
        _held.clear()
        _held[name] = make()
    return _held[name]


def forget_later_half(known: dict) -> None:
    """Make room in a memory of words: frequent words come early, so the first half stays."""
    for word in list(known)[len(known) // 2 :]:
        del known[word]


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))
