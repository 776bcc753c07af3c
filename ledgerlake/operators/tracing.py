"""Follow loaded batches from the loader's ledger to the history tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trace_batches(ledger: DataFrame, tagged: Mapping[str, DataFrame], history: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source and batch: rows the ledger promises, the raw table holds,
    the rules fail and the history keeps.

    ``tagged`` and ``history`` hold each source's checked raw rows and history. Counts are
    taken per table before anything is shuffled, then added up; a batch that only the
    history knows cannot occur, as its rows come from the raw table.
    """
    none = F.lit(None).cast("bigint")

    def counts(rows: DataFrame, source: str, **columns) -> DataFrame:
        found = rows.groupBy("batch_id").agg(*[c.alias(name) for name, c in columns.items()])
        names = ["ledger_rows", "raw_rows", "invalid_rows", "history_rows"]
        return found.select(F.lit(source).alias("source_name"), "batch_id", *[n if n in columns else none.alias(n) for n in names])

    parts = []
    for source, rows in tagged.items():
        promised = ledger.where(
            (F.col("status") == "SUCCESS") & (F.col("source_name") == source) & F.col("batch_id").isNotNull()
        )
        parts += [
            counts(promised, source, ledger_rows=F.sum(F.coalesce(F.col("row_count").cast("bigint"), F.lit(0)))),
            counts(rows, source, raw_rows=F.count(F.lit(1)), invalid_rows=F.count_if(F.col("dq_reason") != "")),
            counts(history[source], source, history_rows=F.count(F.lit(1))),
        ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    total = stacked.groupBy("source_name", "batch_id").agg(
        F.sum("ledger_rows").alias("ledger_rows"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("raw_rows", "invalid_rows", "history_rows")],
    )
    status = (
        F.when(F.col("ledger_rows").isNull(), "NOT_IN_LEDGER")
        .when(F.col("raw_rows") < F.col("ledger_rows"), "ROWS_MISSING")
        .when(F.col("raw_rows") > F.col("ledger_rows"), "ROWS_EXTRA")
        .otherwise("MATCH")
    )
    return total.withColumn("status", status)
