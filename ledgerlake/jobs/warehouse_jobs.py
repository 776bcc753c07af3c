"""History, star-schema and reporting jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.context import Warehouse
from ledgerlake.operators import approx, baskets, cohorts, reports, versions
from ledgerlake.operators.replay import run_state_replay as replay_runs
from ledgerlake.operators.replay import silent_drops as find_silent_drops
from ledgerlake.operators.tracing import trace_batches
from ledgerlake.session import scratch_path
from ledgerlake.specs import SOURCES

MASTERS = ("customers", "products", "stores")


def history_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer history: one current typed row per customer."""
    return Warehouse(spark, root).history("customers")


def history_products(spark: SparkSession, root: str) -> DataFrame:
    """Product history: one current typed row per product."""
    return Warehouse(spark, root).history("products")


def history_stores(spark: SparkSession, root: str) -> DataFrame:
    """Store history: one current typed row per store."""
    return Warehouse(spark, root).history("stores")


def history_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales history: the newest admitted version of every order."""
    return Warehouse(spark, root).history("sales")


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with stable surrogate keys."""
    return Warehouse(spark, root).dims["customers"]


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension with stable surrogate keys."""
    return Warehouse(spark, root).dims["products"]


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    """Store dimension with stable surrogate keys."""
    return Warehouse(spark, root).dims["stores"]


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact: admissible history sales matched to all three dimensions."""
    return Warehouse(spark, root).fact


def silent_drops(spark: SparkSession, root: str) -> DataFrame:
    """Clean sales rows that never reach the fact, with the stage that dropped them."""
    return find_silent_drops(Warehouse(spark, root))


def run_state_replay(spark: SparkSession, root: str) -> DataFrame:
    """Per run and entity: history keys inserted, updated and held afterwards."""
    return replay_runs(Warehouse(spark, root))


def daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales KPIs."""
    return reports.daily_sales_summary(Warehouse(spark, root).fact)


def sales_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Sales KPIs by the customer's state."""
    return reports.sales_by_state(Warehouse(spark, root).described_sales("customers"))


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Sales KPIs by product category."""
    return reports.sales_by_category(Warehouse(spark, root).described_sales("products"))


def store_performance(spark: SparkSession, root: str) -> DataFrame:
    """Sales KPIs per store with its attributes."""
    return reports.store_performance(Warehouse(spark, root).described_sales("stores"))


def payment_method_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sales KPIs by payment method as stored."""
    return reports.payment_method_summary(Warehouse(spark, root).fact)


def sales_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each fact row with customer, product and store attributes."""
    return reports.sales_detail(Warehouse(spark, root).described_sales(*MASTERS))


def sales_detail_secure(spark: SparkSession, root: str) -> DataFrame:
    """Sales detail with masked names and emails and no keys, coupon, channel or price."""
    return reports.sales_detail_secure(reports.sales_detail(Warehouse(spark, root).described_sales(*MASTERS)))


def customer_masked(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with masked name and email."""
    return reports.customer_masked(Warehouse(spark, root).dims["customers"])


def sales_summary_secure(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals by payment method for restricted readers."""
    return reports.sales_summary_secure(Warehouse(spark, root).fact)


def sales_summary_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals by sales channel and payment method."""
    return reports.sales_summary_by_channel(Warehouse(spark, root).fact)


def mv_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup of orders, quantity, sales, discount and tax."""
    return reports.daily_rollup(Warehouse(spark, root).fact, "mv_daily_sales")


def mv_daily_product(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup per product surrogate key."""
    return reports.daily_rollup(Warehouse(spark, root).fact, "mv_daily_product")


def mv_daily_store(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup per store surrogate key."""
    return reports.daily_rollup(Warehouse(spark, root).fact, "mv_daily_store")


def mv_daily_customer(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup per customer: orders, quantity and sales."""
    return reports.daily_rollup(Warehouse(spark, root).fact, "mv_daily_customer")


def daily_product_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Daily product rollup with product attributes instead of the surrogate key."""
    return reports.daily_product_enriched(Warehouse(spark, root).described_sales("products"))


def daily_store_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Daily store rollup with store attributes instead of the surrogate key."""
    return reports.daily_store_enriched(Warehouse(spark, root).described_sales("stores"))


def reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four star tables."""
    wh = Warehouse(spark, root)
    return reports.reconciliation(wh.dims, wh.fact)


def final_assertions(spark: SparkSession, root: str) -> DataFrame:
    """Seven end-of-run checks on the star schema with violation counts."""
    wh = Warehouse(spark, root)
    return reports.final_assertions(wh.dims, wh.fact)


def approx_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers and orders per sale date."""
    return approx.approx_daily_customers(Warehouse(spark, root).fact)


def sale_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of sale amount per store."""
    return approx.sale_amount_quantiles(Warehouse(spark, root).fact)


def top_products_approx(spark: SparkSession, root: str) -> DataFrame:
    """The 20 products with the most quantity sold."""
    return approx.top_products(Warehouse(spark, root).fact)


def approx_kpi_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Sales KPIs by customer state with approximate distinct counts."""
    return approx.approx_kpi_by_state(Warehouse(spark, root).described_sales("customers"))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-purchase month who buy again in later months, and for how much."""
    return cohorts.customer_cohorts(Warehouse(spark, root).fact)


def batch_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded batch from the ledger through raw table and checks to history."""
    wh = Warehouse(spark, root)
    return trace_batches(wh.tables.processed_files, {e: wh.tagged(e) for e in SOURCES}, {e: wh.history(e) for e in SOURCES})


def also_bought(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the ten others that share the most buyers with it."""
    bought, stored = baskets.buyers(Warehouse(spark, root).fact), scratch_path(spark, "buyers")
    # Read by both sides of a join and counted: worked out once.
    bought.write.parquet(stored)
    return baskets.also_bought(spark.read.parquet(stored))


def sales_as_sold(spark: SparkSession, root: str) -> DataFrame:
    """Each sale with the customer, product and store values in force on its date."""
    wh, stored = Warehouse(spark, root), scratch_path(spark, "versions")
    for entity in MASTERS:
        versions.master_versions(wh.tagged(entity), entity).write.parquet(f"{stored}/{entity}")
    return versions.sales_as_sold(wh.fact, {e: spark.read.parquet(f"{stored}/{e}") for e in MASTERS})
