"""Star schema: three dimensions and the sales fact.

Surrogate keys are a function of the natural key. One join per dimension, on the
natural key, drops the sales whose customer, product or store is missing and
brings the surrogate key and the attributes that a report asks for; where no sale
is sent to a large dimension, the fact computes the key itself. Adaptive execution splits a hot key such as the walk-in
customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.keys import surrogate_key
from ledgerlake.functions.text import not_blank
from ledgerlake.operators.joins import is_broadcast, with_known_key

DIMENSION_COLUMNS = {
    "customers": ("customer_sk", "customer_id", ["customer_name", "email", "city", "state", "created_date"]),
    "products": ("product_sk", "product_id", ["product_name", "category", "brand", "price", "created_date"]),
    "stores": ("store_sk", "store_id", ["store_name", "city", "state", "region", "created_date"]),
}

# Dimension columns that reports show, and their names beside a sale.
ATTRIBUTES = {
    "customers": {"customer_name": "customer_name", "email": "customer_email", "city": "customer_city", "state": "customer_state"},
    "products": {"product_name": "product_name", "category": "product_category", "brand": "product_brand", "price": "product_price"},
    "stores": {"store_name": "store_name", "city": "store_city", "state": "store_state", "region": "store_region"},
}


def dimension(history: DataFrame, entity: str) -> DataFrame:
    """One row per history key with its surrogate key and business columns."""
    sk, key, business = DIMENSION_COLUMNS[entity]
    return history.select(surrogate_key(key).alias(sk), key, *business)


def may_enter_fact() -> Column:
    """Whether the fact may hold a history sale: keys present, positive measures, a date."""
    return (
        not_blank("order_id") & not_blank("customer_id") & not_blank("product_id") & not_blank("store_id")
        & F.coalesce(F.col("quantity") > 0, F.lit(False))
        & F.coalesce(F.col("sale_amount") > 0, F.lit(False))
        & F.col("sale_date").isNotNull()
    )


def with_dimension_match(
    sales: DataFrame, dims: dict[str, DataFrame], described_by: Sequence[str] = (), keys_of: DataFrame | None = None
) -> DataFrame:
    """Keep the rows whose three natural keys are all in their dimensions.

    Rows also get the surrogate keys, and the attributes of the dimensions named in ``described_by``. A dimension
    holds a key once, so no sale is repeated. ``keys_of`` are rows with all keys of ``sales``,
    for when those are cheaper to read.
    """
    out = sales
    for entity, (sk, key, _) in DIMENSION_COLUMNS.items():
        attributes = [F.col(c).alias(name) for c, name in ATTRIBUTES[entity].items()] if entity in described_by else []
        found = dims[entity].select(key, sk, *attributes)
        if attributes or is_broadcast(found):
            out = out.join(found, [key], "inner")
        else:
            out = with_known_key(out, dims[entity], key, sales if keys_of is None else keys_of).withColumn(sk, surrogate_key(key))
    return out


def fact_sales(
    history_sales: DataFrame, dims: dict[str, DataFrame], described_by: Sequence[str] = (), keys_of: DataFrame | None = None
) -> DataFrame:
    """The sales fact: admissible history sales whose three keys are in their dimensions.

    With ``described_by``, each sale also has the attributes of these dimensions.
    """
    matched = with_dimension_match(history_sales.where(may_enter_fact()), dims, described_by, keys_of)
    return matched.select(
        surrogate_key("order_id").alias("sales_sk"),
        "order_id",
        "customer_sk", "product_sk", "store_sk",
        "customer_id", "product_id", "store_id",
        "quantity", "unit_price", "discount_amount", "tax_amount", "sale_amount", "sale_date",
        "payment_method", "coupon_code", "sale_channel",
        *[name for entity in described_by for name in ATTRIBUTES[entity].values()],
    )
