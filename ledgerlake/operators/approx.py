"""Approximate aggregates for fast dashboards.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): exact
while a group is small (the sketch keeps a list of hashes) and about 0.8%
standard error beyond that. Quantiles use Spark's percentile sketch. Both
merge map-side, so no group's rows are gathered in one task and the shuffle
carries only small sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.specs import DECIMAL_TYPE, MONEY_TYPE

# log2 of the HLL sketch size: 2^14 buckets, about 0.8% standard error.
HLL_LG_K = 14


def approx_distinct(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("bigint")
# Accuracy of the percentile sketch: rank error at most 1/accuracy of the rows.
PERCENTILE_ACCURACY = 10_000


def approx_daily_customers(fact: DataFrame) -> DataFrame:
    return fact.groupBy("sale_date").agg(
        approx_distinct("customer_id").alias("approx_customers"),
        approx_distinct("order_id").alias("approx_orders"),
    )


def sale_amount_quantiles(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("sale_amount", [0.5, 0.95], PERCENTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "store_id", "rows",
        F.col("_q")[0].cast(DECIMAL_TYPE).alias("p50"),
        F.col("_q")[1].cast(DECIMAL_TYPE).alias("p95"),
    )


def top_products(fact: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` products by quantity sold.

    Totals per product are exact: the per-product sum combines map-side, so
    even a product holding most of the sales costs one partial row per task.
    The top ``k`` is then taken without a global sort.
    """
    totals = fact.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("est_quantity"))
    top = totals.orderBy(F.col("est_quantity").desc(), F.col("product_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("est_quantity").desc(), F.col("product_id").asc())).cast("int")
    )
    return ranked.select("rank", "product_id", "est_quantity")


def approx_kpi_by_state(described: DataFrame) -> DataFrame:
    agg = described.groupBy("customer_state").agg(
        approx_distinct("order_id").alias("total_orders"),
        approx_distinct("customer_id").alias("total_customers"),
        approx_distinct("product_id").alias("total_products"),
        approx_distinct("store_id").alias("total_stores"),
        F.sum("sale_amount").alias("_sales"),
    )
    return agg.select(
        "customer_state", "total_orders", "total_customers", "total_products", "total_stores",
        F.round("_sales", 2).cast(MONEY_TYPE).alias("total_sales_amount"),
    )
