"""End-to-end properties over the small tables: replaying runs through the
upsert, stream restarts, the nightly run and its rerun, and the approximate
reports' error bounds."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.jobs import quality_jobs, warehouse_jobs
from ledgerlake.jobs.context import Warehouse
from ledgerlake.operators import history as hist
from ledgerlake.operators.quality import RUN
from ledgerlake.operators.upsert import upsert
from ledgerlake.streaming.sales import OrderStreamStore, run_order_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replaying_runs_through_upsert_equals_history(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    tagged = wh.tagged("customers")
    admitted = hist.admitted_rows(tagged, "customers")
    order = admitted.groupBy(RUN).agg(F.min("load_timestamp").alias("t")).orderBy(F.col("t").asc_nulls_first()).collect()
    state = None
    for row in order:
        run = row[RUN]
        this_run = tagged.where(F.col(RUN).isNull() if run is None else F.col(RUN) == run)
        batch = hist.history_table(this_run, "customers")
        if state is None:
            state = batch
        else:
            src = batch.drop("history_created_at", "history_updated_at").withColumn("_t", F.col("load_timestamp"))
            state = upsert(state, src, "customer_id", "history_created_at", "history_updated_at", "_t")
        state = spark.createDataFrame(state.collect(), state.schema)
    assert _rows(state) == _rows(wh.history("customers"))


def test_upserts_keep_keys_unique(spark, sf001):
    for entity in ("customers", "products", "stores", "sales"):
        h = Warehouse(spark, sf001).history(entity)
        key = h.columns[0]
        assert h.groupBy(key).count().where("count > 1").count() == 0


def test_valid_plus_quarantined_equals_total(spark, sf001):
    total = spark.read.parquet(os.path.join(sf001, "sales_raw.parquet")).count()
    dq = quality_jobs.dq_sales(spark, sf001)
    quarantined = quality_jobs.sales_quarantine(spark, sf001).count()
    assert dq.where("dq_reason = ''").count() + quarantined == total


def test_silent_drops_account_for_every_clean_row(spark, sf001):
    clean = quality_jobs.dq_sales(spark, sf001).where("dq_reason = ''").count()
    drops = warehouse_jobs.silent_drops(spark, sf001).count()
    fact = warehouse_jobs.fact_sales(spark, sf001).count()
    assert clean == drops + fact


def test_order_stream_restart_matches_batch(spark, sf0001):
    src = tempfile.mkdtemp(prefix="sales-parts-")
    raw = spark.read.parquet(os.path.join(sf0001, "sales_raw.parquet"))
    days = [r[0] for r in raw.select(F.to_date("load_timestamp").alias("d")).distinct().orderBy("d").collect()]
    half = len(days) // 2
    table = os.path.join(src, "sales_raw.parquet")
    for i, day in enumerate(days[:half]):
        raw.where(F.to_date("load_timestamp") == day).coalesce(1).write.parquet(os.path.join(table, f"part={i:04d}"))
    store = OrderStreamStore(spark, tempfile.mkdtemp(prefix="order-stream-"))

    def stream():
        return spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 3).option("recursiveFileLookup", "true").parquet(table)

    run_order_stream(stream(), store).awaitTermination()
    for i, day in enumerate(days[half:], start=half):
        raw.where(F.to_date("load_timestamp") == day).coalesce(1).write.parquet(os.path.join(table, f"part={i:04d}"))
    run_order_stream(stream(), store).awaitTermination()

    rank = Window.partitionBy("order_id").orderBy(
        *[F.col(c).desc_nulls_last() for c in ["load_timestamp", "source_file_name", "batch_id", "customer_id", "quantity", "sale_amount", "sale_date"]]
    )
    cols = ["order_id", "customer_id", "quantity", "sale_amount", "sale_date", "source_file_name", "batch_id", "load_timestamp"]
    expected = raw.where("order_id IS NOT NULL").withColumn("r", F.row_number().over(rank)).where("r = 1").select(*cols)
    assert _rows(store.latest_versions().select(*cols)) == _rows(expected)

    from ledgerlake.streaming.sales import daily_contribution

    daily = daily_contribution(expected, 1).groupBy("sale_date").agg(
        F.sum("orders").alias("orders"), F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales_amount")
    )
    assert _rows(store.daily_totals()) == _rows(daily)


def test_independent_jobs_run_at_the_same_time(spark):
    import threading

    from ledgerlake.session import at_once

    both = threading.Barrier(2, timeout=60)

    def count(n):
        both.wait()
        return spark.range(n).count()

    assert at_once(spark, [lambda: count(3), lambda: count(5)]) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        at_once(spark, [lambda: 1, lambda: 1 // 0])


def test_approximate_reports_within_bounds(spark, sf001):
    fact = warehouse_jobs.fact_sales(spark, sf001)
    exact = fact.groupBy("sale_date").agg(F.count_distinct("customer_id").alias("c"), F.count_distinct("order_id").alias("o"))
    approx = warehouse_jobs.approx_daily_customers(spark, sf001)
    joined = exact.join(approx, "sale_date").collect()
    assert joined and all(abs(r["approx_customers"] - r["c"]) <= 0.05 * r["c"] and abs(r["approx_orders"] - r["o"]) <= 0.05 * r["o"] for r in joined)
    top = warehouse_jobs.top_products_approx(spark, sf001).collect()
    totals = fact.groupBy("product_id").agg(F.sum("quantity").alias("q"))
    grand = totals.agg(F.sum("q")).first()[0]
    heavy = {r["product_id"] for r in totals.where(F.col("q") > 0.01 * grand).collect()}
    listed = {r["product_id"] for r in top}
    assert len(top) <= 20 and (heavy <= listed or len(heavy) > 20)


def test_rollup_refresh_equals_full_recompute(spark, sf001):
    from ledgerlake.operators import reports

    fact = warehouse_jobs.fact_sales(spark, sf001)
    fact = spark.createDataFrame(fact.collect(), fact.schema)
    dates = [r[0] for r in fact.select("sale_date").distinct().orderBy("sale_date").limit(3).collect()]
    # The earlier version lacks some orders and has one order on another date.
    old = fact.where(~F.col("sale_date").isin(dates[:2]))
    moved = fact.where(F.col("sale_date") == dates[2]).limit(1).withColumn("sale_date", F.lit(dates[0]))
    old = old.join(moved.select("order_id"), "order_id", "left_anti").unionByName(moved)
    for name in reports.ROLLUPS:
        refreshed = reports.refresh_rollup(reports.daily_rollup(old, name), old, fact, name)
        assert _rows(refreshed) == _rows(reports.daily_rollup(fact, name))


def test_sale_amount_quantiles_within_rank_tolerance(spark, sf001):
    fact = warehouse_jobs.fact_sales(spark, sf001)
    amounts = {}
    for r in fact.select("store_id", "sale_amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in warehouse_jobs.sale_amount_quantiles(spark, sf001).collect():
        values = sorted(amounts[r["store_id"]])
        n = len(values)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            low = sum(1 for v in values if v < got)
            high = sum(1 for v in values if v <= got)
            target = q * n
            assert low - 0.01 * n <= target <= high + 0.01 * n
