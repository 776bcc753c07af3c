"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.ranking import estimated_bytes
from ledgerlake.session import scratch_path


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where NULL matches NULL (a NULL run id is one run).

    The key columns appear once in the output, taken from the left side (or
    the right side for rows only the right side has, in outer joins).
    """
    renamed = right
    for c in on:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    cond = None
    for c in on:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    keep_left = [c for c in left.columns if c not in on]
    keep_right = [c for c in renamed.columns if not c.startswith("_r_") or c[3:] not in on]
    keys = [F.coalesce(left[c], renamed[f"_r_{c}"]).alias(c) if how in ("full", "outer", "full_outer", "right", "right_outer") else left[c] for c in on]
    return joined.select(*keys, *[left[c] for c in keep_left], *[renamed[c] for c in keep_right])


def is_broadcast(df: DataFrame) -> bool:
    """Whether Spark sends ``df``, as a side of a join, to all tasks instead of shuffling both sides."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return estimated_bytes(df) <= limit


def absent_keys(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Distinct non-null values of ``key`` in ``rows`` that ``known`` lacks.

    Only this column is shuffled. The result is written down, so Spark knows its size: where few
    keys are unknown, a check against many known ones need not shuffle the checked rows.
    """
    path = scratch_path(rows.sparkSession, "absent-keys")
    used = rows.select(key).where(F.col(key).isNotNull()).distinct()
    used.join(known.select(key), [key], "left_anti").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def with_known_key(rows: DataFrame, known: DataFrame, key: str, keys_of: DataFrame | None = None) -> DataFrame:
    """Rows whose ``key`` is in ``known``. ``keys_of``, cheap to read, holds all keys of ``rows``."""
    if is_broadcast(known.select(key)):
        return rows.join(known.select(key), [key], "left_semi")
    absent = absent_keys(rows if keys_of is None else keys_of, known, key)
    return rows.where(F.col(key).isNotNull()).join(absent, [key], "left_anti")
