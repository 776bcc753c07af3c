"""Jobs around the latest run: what it changed, refreshing stored tables by it, undoing it."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.context import Warehouse
from ledgerlake.operators import reports
from ledgerlake.operators.quality import RUN
from ledgerlake.plans.refresh import HISTORY_TABLES, STAR_TABLES, StoredWarehouse, changed_groups
from ledgerlake.plans.snapshots import restore_snapshots, take_snapshots
from ledgerlake.session import scratch_path
from ledgerlake.sources.tables import ChosenRows, Tables
from ledgerlake.specs import ENTITIES, SOURCES


@dataclass
class LatestRun:
    """The run with the latest load, and stored tables as they were before it."""

    all_rows: Warehouse
    others: Warehouse
    in_run: Column
    at: object
    stored: StoredWarehouse


def before_latest_run(spark: SparkSession, root: str) -> LatestRun:
    """Find the latest run over all four sources and store the history built without it."""
    tables = Tables(spark, root)
    loads = reduce(DataFrame.unionByName, [tables.raw(e).select(RUN, "load_timestamp") for e in SOURCES])
    runs = loads.groupBy(RUN).agg(F.max("load_timestamp").alias("at"))
    last = runs.orderBy(F.desc_nulls_last("at"), F.desc_nulls_last(RUN)).first()
    in_run = F.col(RUN).eqNullSafe(F.lit(last[RUN] if last else None))
    stored = StoredWarehouse(spark, scratch_path(spark, "delta"))
    found = LatestRun(
        Warehouse(spark, root, tables=tables), Warehouse(spark, root, tables=ChosenRows(tables, ~in_run)), in_run, last and last["at"], stored
    )
    stored.store_history(found.others, "before")
    return found


def star_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the star schema that the latest run adds, changes or removes.

    ``waited`` marks sales of earlier runs that only lacked a master row until now.
    """
    run = before_latest_run(spark, root)
    run.stored.store_star("before", run.at)
    history = run.stored.merge_run(run.all_rows, run.in_run, "delta")
    changes = run.stored.refresh_star(history, "delta", run.at)
    sent = run.all_rows.tables.raw("sales").where(run.in_run).select(F.col("order_id").alias("key_value")).distinct()
    action = F.when(F.col("old").isNull(), "INSERTED").when(F.col("new").isNull(), "REMOVED").otherwise("UPDATED")
    found = [changes[name].select(F.lit(name).alias("table_name"), "key_value", action.alias("action")) for name in STAR_TABLES]
    sent = sent.withColumn("_sent", F.lit(True))
    waited = (F.col("table_name") == "fact_sales") & F.col("_sent").isNull()
    listed = reduce(DataFrame.unionByName, found).join(sent, ["key_value"], "left")
    return listed.select("table_name", "key_value", "action", waited.alias("waited"))


def rollup_refresh(spark: SparkSession, root: str) -> DataFrame:
    """What the stored daily rollups hold for each date after the latest run, and what it changed."""
    run = before_latest_run(spark, root)
    run.stored.store_star("before", run.at)
    run.stored.store_rollups("before")
    versions = {name: run.stored.table(name).current_version() for name in reports.ROLLUPS}
    history = run.stored.merge_run(run.all_rows, run.in_run, "delta")
    fact_changes = run.stored.refresh_star(history, "delta", run.at)["fact_sales"]
    run.stored.refresh_rollups(fact_changes, "delta")
    reported = []
    for name, before in versions.items():
        table = run.stored.table(name)
        parts = table.changed_parts(before, table.current_version())
        # Only groups with a changed sale can differ.
        groups = run.stored.noted(changed_groups(fact_changes, name))
        old, new = (df.join(groups, groups.columns, "left_semi") for df in (table.read(before, parts), table.read(parts=parts)))
        changed = old.exceptAll(new).unionByName(new.exceptAll(old)).select("sale_date").distinct().withColumn("_changed", F.lit(True))
        totals = table.read().groupBy("sale_date").agg(
            F.count(F.lit(1)).alias("rollup_rows"),
            *[F.sum(c).alias(c) for c in ("total_orders", "total_quantity", "total_sales_amount")],
        )
        dates = table.read(before).select("sale_date").unionByName(table.read().select("sale_date")).distinct()
        found = dates.join(totals, ["sale_date"], "left").join(changed, ["sale_date"], "left")
        reported.append(
            found.select(
                F.lit(name).alias("rollup"), "sale_date", F.col("_changed").isNotNull().alias("changed"),
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rollup_rows", "total_orders", "total_quantity")],
                F.coalesce("total_sales_amount", F.lit(0)).cast("decimal(38,9)").alias("total_sales_amount"),
            )
        )
    return reduce(DataFrame.unionByName, reported)


def undo_run(spark: SparkSession, root: str) -> DataFrame:
    """Merge the latest run into the history, put the tables back, and list every key affected."""
    run = before_latest_run(spark, root)
    take_snapshots(spark, run.stored.path, HISTORY_TABLES, run.at)
    run.stored.merge_run(run.all_rows, run.in_run, "delta")
    undone = restore_snapshots(spark, run.stored.path, HISTORY_TABLES, run.at)
    found = []
    for e in SOURCES:
        name = f"{e}_history"
        table = run.stored.table(name)
        # From the state with the run back to the one without it.
        changed = table.difference(ENTITIES[e].key, undone[name], table.current_version())
        action = F.when(F.col("new").isNull(), "REMOVED").otherwise("RESTORED")
        found.append(changed.select(F.lit(name).alias("table_name"), "key_value", action.alias("action")))
    return reduce(DataFrame.unionByName, found)
