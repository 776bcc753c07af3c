"""Where clean sales go missing, and how history grows run by run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators import history as hist
from ledgerlake.operators import star
from ledgerlake.operators.joins import join_null_safe
from ledgerlake.operators.quality import RUN
from ledgerlake.specs import ENTITIES, SOURCES


# What the fact asks of an order's current history row.
FACT_INPUTS = ("customer_id", "product_id", "store_id", "quantity", "sale_amount", "sale_date")


def silent_drops(wh) -> DataFrame:
    """Sales rows that pass every rule yet are not in the fact, with the stage
    that dropped them: the history filter, a newer version of the order, the
    fact filter, or a missing dimension row; the first that applies wins.

    The rows of an order are ranked, and compared with the one that history keeps, where
    they are: they are shuffled once.
    """
    clean = hist.with_history_order(hist.with_sales_prices(wh.history_input("sales")).where(F.col("dq_reason") == ""), "sales")
    clean = clean.withColumn("_admitted", hist.admission_filter("sales"))
    values = hist.history_values("sales")
    kept = F.struct(*hist.LATEST_ORDER, *[values[c].alias(c) for c in FACT_INPUTS])
    current = F.max(F.when(F.col("_admitted"), kept)).over(Window.partitionBy("order_id"))
    rows = clean.withColumn("_current", current)
    is_current = F.lit(True)
    for c in ("batch_id", "load_timestamp", "source_file_name"):
        is_current = is_current & F.col(f"_current.{c}").eqNullSafe(F.col(c))
    rows = rows.select(
        "order_id", "batch_id", "load_timestamp", "_admitted", is_current.alias("_is_current"), *[f"_current.{c}" for c in FACT_INPUTS]
    )
    stage = (
        F.when(~F.col("_admitted"), F.lit("HISTORY_FILTER"))
        .when(~F.col("_is_current"), F.lit("SUPERSEDED"))
        .when(~star.may_enter_fact(), F.lit("FACT_FILTER"))
    )
    rows = rows.select("order_id", "batch_id", "load_timestamp", "customer_id", "product_id", "store_id", stage.alias("stage"))
    matched = F.lit(True)
    for entity, dim in wh.dims.items():
        key = ENTITIES[entity].key
        rows = rows.join(dim.select(key, F.lit(True).alias(f"_in_{entity}")), [key], "left")
        matched = matched & F.col(f"_in_{entity}").isNotNull()
    stage = F.coalesce("stage", F.when(~matched, F.lit("DIMENSION_MISSING")))
    return rows.select("order_id", "batch_id", "load_timestamp", stage.alias("stage")).where(F.col("stage").isNotNull())


def run_order(wh) -> DataFrame:
    """Every run with its position: runs ordered by their earliest load time.

    One row per run, so its size is the number of runs, not of rows.
    """
    parts = [wh.tables.raw(e).groupBy(RUN).agg(F.min("load_timestamp").alias("_first")) for e in SOURCES]
    runs = parts[0]
    for p in parts[1:]:
        runs = runs.unionByName(p)
    runs = runs.groupBy(RUN).agg(F.min("_first").alias("_first"))
    order = Window.orderBy(F.col("_first").asc_nulls_last(), F.col(RUN).asc_nulls_first())
    return runs.withColumn("_seq", F.row_number().over(order))


def run_state_replay(wh) -> DataFrame:
    """Per run and entity: keys first admitted now, keys admitted again, and
    distinct keys admitted so far."""
    runs = F.broadcast(run_order(wh))
    out = None
    for e in SOURCES:
        key = ENTITIES[e].key
        present = join_null_safe(wh.tables.raw(e).select(RUN).distinct(), runs, [RUN], "inner").select(RUN, "_seq")
        keys = hist.admitted_rows(wh.tagged(e), e).select(RUN, F.col(key).alias("_key")).distinct()
        keys = join_null_safe(keys, runs, [RUN], "inner").select("_seq", "_key")
        first = keys.groupBy("_key").agg(F.min("_seq").alias("_first_seq"))
        marked = keys.join(first, ["_key"], "inner")
        per_run = marked.groupBy("_seq").agg(
            F.count_if(F.col("_seq") == F.col("_first_seq")).alias("inserted"),
            F.count_if(F.col("_seq") > F.col("_first_seq")).alias("updated"),
        )
        rows = present.join(per_run, ["_seq"], "left").select(
            RUN, "_seq",
            F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
            F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"),
        )
        # Keys first admitted in runs without raw rows of this entity cannot
        # exist, so the running sum over present runs counts every key.
        running = Window.orderBy("_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.withColumn("keys_after", F.sum("inserted").over(running).cast("bigint"))
        rows = rows.select(RUN, F.lit(e).alias("entity"), "inserted", "updated", "keys_after")
        out = rows if out is None else out.unionByName(rows)
    return out
