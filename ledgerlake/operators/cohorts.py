"""Customer retention by the month of the first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.specs import DECIMAL_TYPE


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Customers, orders and amounts of each cohort in each month since its first.

    Sales are first added up per customer and month, so that even an account with a large
    share of all sales brings only one row a month to the windows.
    """
    monthly = fact.groupBy("customer_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sale_amount").alias("amount")
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    active = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("orders").alias("total_orders"),
            F.sum("amount").cast(DECIMAL_TYPE).alias("total_sales_amount"),
        )
    )
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month", "months_since", size.alias("cohort_customers"), "active_customers", "total_orders", "total_sales_amount"
    )
