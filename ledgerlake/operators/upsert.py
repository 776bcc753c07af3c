"""Upserts for Parquet tables (which have no MERGE).

``upsert`` merges a batch of source rows into a target table on a key and
returns the new table: matched keys take the source values (optionally only
when a compared set of columns changed), new keys are inserted and untouched
keys are kept as they are. Nothing is deleted.

The plan avoids a full outer join of the whole target: the untouched target
rows are a left-anti join against the (usually small) batch keys, and only
the matched rows are joined to compute their new values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    created_col: str | None = None,
    updated_col: str | None = None,
    change_time: str | None = None,
    compare: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``key``.

    ``source`` must hold at most one row per key. When ``compare`` is given, a
    matched row is replaced only if one of those columns differs (NULL-safe);
    otherwise every match is replaced. ``created_col`` keeps the target's
    value on update; ``updated_col`` and, for inserts, ``created_col`` are set
    from the source column ``change_time``.
    """
    columns = target.columns
    src = source
    if change_time is not None:
        if updated_col:
            src = src.withColumn(updated_col, F.col(change_time))
        if created_col:
            src = src.withColumn(created_col, F.col(change_time))
    src = src.select(*columns)
    keys = src.select(key)
    untouched = target.join(keys, [key], "left_anti")
    old = target.alias("o")
    new = src.alias("n")
    matched = new.join(old, F.col(f"n.{key}") == F.col(f"o.{key}"), "left")
    is_match = F.col(f"o.{key}").isNotNull()
    if compare:
        changed = None
        for c in compare:
            diff = ~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
            changed = diff if changed is None else changed | diff
    else:
        changed = F.lit(True)
    out_cols = []
    for c in columns:
        if c == created_col:
            expr = F.when(is_match, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}"))
        else:
            expr = F.when(is_match & ~changed, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}"))
        out_cols.append(expr.alias(c))
    merged = matched.select(*out_cols)
    return untouched.unionByName(merged)


def change_counts(target: DataFrame, result: DataFrame, key: str, compare: Sequence[str]) -> DataFrame:
    """Inserted, updated and unchanged key counts between two table versions."""
    old = target.select(key, F.struct(*[F.col(c) for c in compare]).alias("_o"))
    new = result.select(key, F.struct(*[F.col(c) for c in compare]).alias("_n"))
    j = new.join(old, [key], "left")
    return j.agg(
        F.count_if(F.col("_o").isNull()).alias("inserted"),
        F.count_if(F.col("_o").isNotNull() & ~F.col("_o").eqNullSafe(F.col("_n"))).alias("updated"),
        F.count_if(F.col("_o").eqNullSafe(F.col("_n"))).alias("unchanged"),
    )
