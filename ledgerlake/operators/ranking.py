"""Ranking of repeated keys and latest-row selection.

``duplicate_rank`` numbers the rows sharing a key, newest load first, so only
rank 1 can be clean. Ordinary keys are ranked with a window. Keys heavy
enough to overload one task (for example a feed that sends a blank order id
on a third of its rows) are found from a sample and ranked by a distributed
row number instead: the hot rows are range-partitioned on the full sort key,
so one hot key spreads over many tasks, each task numbers its slice, and a
small per-(key, slice) count table gives every slice its offset.

``latest_per_key`` keeps one row per key with an aggregate (``max_by``)
instead of a window: the aggregate combines map-side, so a key holding a
large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root

# A group larger than this many rows is ranked by the distributed path.
HOT_GROUP_ROWS = 2_000_000
# Fraction of rows sampled to find hot groups; a hot group shows up with about
# HOT_GROUP_ROWS * SAMPLE_FRACTION sampled rows.
SAMPLE_FRACTION = 0.001


def newest_first(order_columns: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in order_columns]


def window_rank(df: DataFrame, partition_columns: Sequence[str], order_columns: Sequence[str], out: str) -> DataFrame:
    window = Window.partitionBy(*partition_columns).orderBy(*newest_first(order_columns))
    return df.withColumn(out, F.row_number().over(window).cast("bigint"))


def distributed_rank(
    df: DataFrame, partition_columns: Sequence[str], order_columns: Sequence[str], out: str, slices: int
) -> DataFrame:
    """Exact row numbers per group without gathering a group in one task."""
    sort_key = [F.col(c).asc_nulls_first() for c in partition_columns] + newest_first(order_columns)
    ordered = df.repartitionByRange(slices, *sort_key).sortWithinPartitions(*sort_key)
    ordered = ordered.withColumns({"_slice": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
    # Positions are counted and looked up below: written once, both see the same ones.
    checkpoint_root(df.sparkSession)
    ordered = ordered.checkpoint()
    group = [F.col(c) for c in partition_columns]
    spans = ordered.groupBy(*partition_columns, "_slice").agg(
        F.min("_pos").alias("_first_pos"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    keys = list(partition_columns) + ["_slice"]
    spans = spans.select(*[F.col(c).alias(f"_s_{c}") for c in keys], "_first_pos", "_offset")
    cond = None
    for c in keys:
        term = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        cond = term if cond is None else cond & term
    joined = ordered.join(F.broadcast(spans), cond, "inner")
    rank = (F.col("_pos") - F.col("_first_pos") + F.col("_offset") + 1).cast("bigint")
    return joined.select(*[F.col(c) for c in df.columns], rank.alias(out))


# Inputs smaller than this many bytes per hot-group row cannot hold a hot
# group, so the sample pass is skipped for them.
MIN_BYTES_PER_ROW = 8


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (file sizes for a scan); no job
    runs. Without an estimate the caller samples, as for a large input."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size if isinstance(size, int) else size.toString())
    except Exception:
        return 1 << 62


def hot_groups(
    df: DataFrame,
    partition_columns: Sequence[str],
    hot_rows: int | None = None,
    sample_fraction: float | None = None,
) -> list[tuple]:
    """Groups estimated from a sample to hold more than ``hot_rows`` rows."""
    hot_rows = HOT_GROUP_ROWS if hot_rows is None else hot_rows
    sample_fraction = SAMPLE_FRACTION if sample_fraction is None else sample_fraction
    if estimated_bytes(df) < hot_rows * MIN_BYTES_PER_ROW:
        return []
    threshold = max(1, int(hot_rows * sample_fraction))
    sample = df.select(*partition_columns).sample(fraction=sample_fraction, seed=17)
    heavy = sample.groupBy(*partition_columns).count().where(F.col("count") >= threshold)
    # At most rows / HOT_GROUP_ROWS groups.
    rows = heavy.collect()
    return [tuple(r[c] for c in partition_columns) for r in rows]


def duplicate_rank(
    df: DataFrame,
    partition_columns: Sequence[str],
    order_columns: Sequence[str],
    out: str,
    split_hot_groups: bool = True,
    hot_rows: int | None = None,
    sample_fraction: float | None = None,
    together: Sequence[str] = (),
) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each group of ``partition_columns``,
    ordered by ``order_columns`` descending with NULLs last.

    NULL keys form one group. Rows equal in every order column take
    consecutive ranks in an arbitrary order. Rows are spread by all of
    ``partition_columns``, so blank keys of many runs go to many tasks; hot
    groups are never hash-partitioned.

    With ``together``, some of ``partition_columns``, rows are spread by these alone, so
    that grouping by them afterwards needs no further shuffle.
    """
    spread_by = list(together or partition_columns)
    hot = hot_groups(df, spread_by, hot_rows, sample_fraction) if split_hot_groups else []
    if not hot:
        spread = df.repartition(*spread_by) if together else df
        return window_rank(spread, partition_columns, order_columns, out)
    spark = df.sparkSession
    schema = df.select(*spread_by).schema
    hot_df = F.broadcast(spark.createDataFrame(hot, schema).withColumn("_hot", F.lit(True)))
    cond = None
    for c in spread_by:
        term = df[c].eqNullSafe(hot_df[c])
        cond = term if cond is None else cond & term
    marked = df.join(hot_df, cond, "left").select(*[df[c] for c in df.columns], F.coalesce(hot_df["_hot"], F.lit(False)).alias("_hot"))
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cold = window_rank(marked.where(~F.col("_hot")).drop("_hot"), partition_columns, order_columns, out)
    heavy = distributed_rank(marked.where(F.col("_hot")).drop("_hot"), partition_columns, order_columns, out, slices)
    return cold.unionByName(heavy)


def latest_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_columns: Sequence[str],
    value_columns: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per key: the values of the row greatest in ``order_columns``.

    ``extra_aggs`` are computed over all rows of the key in the same pass.
    """
    order = F.struct(*[F.col(c) for c in order_columns])
    values = F.struct(*[F.col(c) for c in value_columns])
    picked = df.groupBy(*key_columns).agg(F.max_by(values, order).alias("_latest"), *extra_aggs)
    keep = [c for c in picked.columns if c != "_latest"]
    return picked.select(*keep, *[F.col(f"_latest.{c}").alias(c) for c in value_columns])
