"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import scratch_path

# The account of all customers without one of their own.
WALK_IN = "CUST0000000000"


def buyers(fact: DataFrame) -> DataFrame:
    """Each product and customer with at least one order of it, once; the walk-in account is no buyer."""
    return fact.where(F.col("customer_id") != WALK_IN).select("customer_id", "product_id").distinct()


def numbered_products(bought: DataFrame) -> DataFrame:
    """Each ``product_id`` with a ``number``; numbers are in the order of the ids.

    Written down, as the ranges that the numbers follow from may differ when worked out again.
    """
    path = scratch_path(bought.sparkSession, "product-numbers")
    in_order = bought.select("product_id").distinct().repartitionByRange("product_id").sortWithinPartitions("product_id")
    in_order.withColumn("number", F.monotonically_increasing_id()).write.parquet(path)
    return bought.sparkSession.read.parquet(path)


def also_bought(bought: DataFrame, shown: int = 10) -> DataFrame:
    """The ``shown`` products that share the most buyers with each product of ``bought``.

    Two products meet in the customers who buy both, once for each pair; counts add up before
    the shuffle. Ties go to the smaller product id. Pairs are many, so they are counted and
    sorted by numbers in place of ids.
    """
    products = numbered_products(bought)
    baskets = bought.join(products, ["product_id"]).select("customer_id", "number")
    pairs = baskets.join(baskets.withColumnRenamed("number", "other"), ["customer_id"]).where(F.col("number") < F.col("other"))
    shared = pairs.groupBy("number", "other").agg(F.count(F.lit(1)).alias("shared_buyers"))
    sides = F.array(
        F.struct(F.col("number"), F.col("other")),
        F.struct(F.col("other").alias("number"), F.col("number").alias("other")),
    )
    both_ways = shared.select(F.explode(sides).alias("pair"), "shared_buyers").select("pair.*", "shared_buyers")
    best_first = Window.partitionBy("number").orderBy(F.col("shared_buyers").desc(), "other")
    top = both_ways.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= shown)
    totals = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    named = top.join(products.join(totals, ["product_id"]), ["number"])
    return named.join(products.toDF("also_product_id", "other"), ["other"]).select(
        "product_id", "rank", "also_product_id", "shared_buyers", "buyers"
    )
