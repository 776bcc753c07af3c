"""Quality jobs over the raw tables of a warehouse folder.

Each function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import rounded_percentage
from ledgerlake.functions.text import parse_date
from ledgerlake.jobs.context import Warehouse
from ledgerlake.operators import quality, thresholds
from ledgerlake.operators.quality import RUN
from ledgerlake.operators.ranking import duplicate_rank
from ledgerlake.plans.quality_store import store_quality, stored_counts
from ledgerlake.session import at_once, scratch_path
from ledgerlake.specs import CUSTOMERS, ENTITIES, PRODUCTS, SALES, SALES_LEGACY_RULES, SOURCES


def dq_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every customer row with its typed date, duplicate rank and failed rule codes."""
    return quality.dq_results(Warehouse(spark, root).tagged("customers"), "customers")


def dq_products(spark: SparkSession, root: str) -> DataFrame:
    """Every product row with its typed price and date, rank and failed rule codes."""
    return quality.dq_results(Warehouse(spark, root).tagged("products"), "products")


def dq_stores(spark: SparkSession, root: str) -> DataFrame:
    """Every store row with the codes of the five store rules it fails."""
    return quality.dq_results(Warehouse(spark, root).tagged("stores"), "stores")


def dq_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every sales row with failed rule codes, keys checked against all masters ever loaded."""
    return quality.dq_results(Warehouse(spark, root).tagged("sales"), "sales")


def dq_sales_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The older six-rule sales check over all rows regardless of run."""
    wh = Warehouse(spark, root)
    tagged = quality.tag_sales_legacy(wh.tables.sales_raw, wh.tables.masters(), wh.as_of)
    return quality.legacy_results(tagged)


def legacy_sales_checks(spark: SparkSession, root: str) -> DataFrame:
    """The older sales check's six per-check results over all rows, one row per
    check, FAILED when any row fails it."""
    wh = Warehouse(spark, root)
    tagged = quality.tag_sales_legacy(wh.tables.sales_raw, wh.tables.masters(), wh.as_of)
    whole = tagged.withColumn(RUN, F.lit(None).cast("string"))
    out = quality.check_results(whole, SALES_LEGACY_RULES, "sales_raw")
    return out.select("check_name", "check_type", "column_name", "status", "failed_record_count", "total_record_count", "error_message")


def sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows failing any rule, with reasons and parsed values."""
    return quality.sales_quarantine(Warehouse(spark, root).tagged("sales"))


def customers_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows failing any rule, with reasons."""
    return quality.customers_quarantine(Warehouse(spark, root).tagged("customers"))


def products_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Product rows failing any rule, with reasons."""
    return quality.products_quarantine(Warehouse(spark, root).tagged("products"))


def stores_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Store rows failing any rule, with reasons."""
    return quality.stores_quarantine(Warehouse(spark, root).tagged("stores"))


def failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the number of sales rows failing each rule."""
    return quality.failure_summary(Warehouse(spark, root).tagged("sales"), SALES.rules)


def check_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per run, customer rows and failures per rule in one pass."""
    return quality.check_counts(Warehouse(spark, root).tagged("customers"), CUSTOMERS.rules)


def check_results(spark: SparkSession, root: str) -> DataFrame:
    """One validation row per customer check and run."""
    out = quality.check_results(Warehouse(spark, root).tagged("customers"), CUSTOMERS.rules, "customers_raw")
    return out.select(RUN, "check_name", "check_type", "status", "failed_record_count", "total_record_count")


def rule_results(spark: SparkSession, root: str) -> DataFrame:
    """Each active sales threshold evaluated against each run's failures."""
    wh = Warehouse(spark, root)
    out = thresholds.rule_results(wh.tagged("sales"), SALES.rules, wh.tables.dq_rule_thresholds, "sales", all_runs(wh))
    return out.select(
        RUN, "rule_name", "source_file_name", "severity", "total_records", "failed_records",
        "failed_percentage", "dq_status",
    )


def all_batch_summaries(wh: Warehouse) -> DataFrame:
    parts = [
        thresholds.batch_summary(wh.tagged(e), ENTITIES[e].rules, wh.tables.dq_rule_thresholds, e)
        for e in SOURCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run and source: valid and invalid rows and the batch status the gate reads."""
    out = all_batch_summaries(Warehouse(spark, root))
    return out.drop("source_file_name")


def all_runs(wh: Warehouse) -> DataFrame:
    runs = [wh.tables.raw(e).select(RUN) for e in SOURCES]
    out = runs[0]
    for r in runs[1:]:
        out = out.unionByName(r)
    return out.distinct()


def dq_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per run: whether all four sources were summarised and none failed."""
    wh = Warehouse(spark, root)
    return thresholds.gate(all_batch_summaries(wh), all_runs(wh))


def gate_report(spark: SparkSession, root: str) -> DataFrame:
    """Batch summaries of every run in source-name order, for deciding on a failed gate."""
    out = all_batch_summaries(Warehouse(spark, root))
    return out.select(RUN, "source_name", "total_records", "invalid_records", "batch_status").orderBy(
        F.col(RUN).asc_nulls_first(), F.col("source_name").asc()
    )


def fk_check(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows flagged when a customer, product or store id matches no loaded key."""
    wh = Warehouse(spark, root)
    flagged = quality.with_fk_flags(wh.tables.sales_raw, wh.tables.masters())
    return quality.fk_report(flagged)


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-blank master keys with the time each was first loaded."""
    return quality.distinct_master_keys(Warehouse(spark, root).tables.masters())


def duplicate_rank_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated order ids ranked within each run, newest load first."""
    raw = Warehouse(spark, root).tables.sales_raw
    ranked = duplicate_rank(raw, [RUN, "order_id"], quality.rank_order(SALES, raw.columns), "duplicate_rank")
    return ranked.select("order_id", RUN, "source_file_name", "load_timestamp", "duplicate_rank")


def dq_trend(spark: SparkSession, root: str) -> DataFrame:
    """Invalid-row rate per source and load day across all loads."""
    wh = Warehouse(spark, root)
    parts = []
    for e in SOURCES:
        parts.append(
            wh.tagged(e)
            .groupBy(F.to_date("load_timestamp").alias("load_day"))
            .agg(F.count(F.lit(1)).alias("total_records"), F.count_if(F.col("dq_reason") != "").alias("invalid_records"))
            .select(F.lit(e).alias("source_name"), "load_day", "total_records", "invalid_records")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("invalid_percentage", rounded_percentage("invalid_records", "total_records"))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """When each drift column first arrived in its raw table and how often it is filled."""
    wh = Warehouse(spark, root)
    parts = []
    for e in SOURCES:
        spec = ENTITIES[e]
        raw = wh.tables.raw(e)
        aggs = [F.count(F.lit(1)).alias("total_rows")]
        for c in spec.drift:
            aggs.append(F.min(F.when(F.col(c).isNotNull(), F.col("load_timestamp"))).alias(f"first_{c}"))
            aggs.append(F.count(c).alias(f"filled_{c}"))
        one = raw.agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"first_{c}").alias("first_seen_at"),
                F.col(f"filled_{c}").alias("filled_rows"),
            )
            for c in spec.drift
        ]))
        parts.append(
            one.select(F.lit(spec.raw_table).alias("table_name"), rows.alias("_d"), "total_rows").select(
                "table_name", "_d.column_name", "_d.first_seen_at", "_d.filled_rows", "total_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Sales loaded two or more days after their sale date, per store and lateness."""
    raw = Warehouse(spark, root).tables.sales_raw
    lag = F.datediff(F.to_date("load_timestamp"), parse_date("sale_date"))
    rows = raw.select("store_id", lag.alias("lag_days")).where(F.col("lag_days") >= 2)
    return rows.groupBy("store_id", "lag_days").agg(F.count(F.lit(1)).alias("late_rows")).select(
        "store_id", F.col("lag_days").cast("int").alias("lag_days"), "late_rows"
    )


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Order ids occurring in more than one loaded sales row, with counts."""
    raw = Warehouse(spark, root).tables.sales_raw
    return (
        raw.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("batch_id").alias("batches"))
        .where(F.col("occurrences") > 1)
    )


def threshold_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The threshold table after replacing its seeded limit rows by source and rule."""
    wh = Warehouse(spark, root)
    current = wh.tables.dq_rule_thresholds
    seeds = thresholds.seed_rows(spark, wh.as_of)
    return thresholds.threshold_upsert(current, seeds)


def dq_summaries(wh: Warehouse) -> DataFrame:
    """Check summaries per run for the tables with per-check results."""
    parts = []
    for e, spec in (("customers", CUSTOMERS), ("products", PRODUCTS)):
        tagged = wh.tagged(e)
        results = quality.check_results(tagged, spec.rules, spec.raw_table)
        parts.append(quality.check_summary(results, quality.run_times(tagged)))
    return parts[0].unionByName(parts[1])


def quality_store(spark: SparkSession, root: str) -> DataFrame:
    """Check every run of all four sources, store the results, and report what is stored."""
    wh, path = Warehouse(spark, root), scratch_path(spark, "quality")

    def store(source: str) -> None:
        store_quality(spark, path, source, wh.tagged(source), wh.tables.dq_rule_thresholds)

    at_once(spark, [partial(store, source) for source in SOURCES])
    return stored_counts(spark, path, SOURCES)


def dq_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Per-table check summaries, newest first, for a quality dashboard."""
    out = dq_summaries(Warehouse(spark, root))
    return out.select(
        "table_name", RUN, "total_checks", "passed_checks", "failed_checks", "overall_status", "created_at"
    ).orderBy(F.col("created_at").desc_nulls_last(), F.col("table_name"))
