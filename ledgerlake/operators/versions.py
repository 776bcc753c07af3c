"""Versions of customers, products and stores, and sales as they were sold.

History keeps the current values of a master row. Here each clean row that was ever loaded
is a version, in force from the day of its load until the day before the next one's.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.history import LATEST_ORDER, admitted_rows, history_values
from ledgerlake.operators.ranking import latest_per_key
from ledgerlake.specs import ENTITIES

FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"


def master_versions(tagged: DataFrame, entity: str) -> DataFrame:
    """Every version of an entity's rows, with ``in_force_from`` and ``in_force_before``.

    Of several versions loaded on one UTC day the newest counts. A key's first version also
    covers all days before it, so a key has exactly one version on any day.
    """
    key, values = ENTITIES[entity].key, history_values(entity)
    rows = admitted_rows(tagged, entity).select(
        *[value.alias(name) for name, value in values.items()],
        *[c for c in LATEST_ORDER if c not in values],
        F.to_date("load_timestamp").alias("loaded_on"),
    )
    newest = latest_per_key(rows, [key, "loaded_on"], LATEST_ORDER, [c for c in values if c != key])
    by_day = Window.partitionBy(key).orderBy("loaded_on")
    first, last = F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date")
    return newest.withColumns({
        "in_force_from": F.when(F.lag("loaded_on").over(by_day).isNull(), first).otherwise(F.col("loaded_on")),
        "in_force_before": F.lead("loaded_on", 1).over(by_day),
    }).withColumn("in_force_before", F.coalesce("in_force_before", last)).drop("loaded_on")


# Columns shown from each entity's version, and their names beside a sale.
SHOWN = {
    "customers": {"city": "customer_city", "state": "customer_state"},
    "products": {"category": "product_category", "price": "product_price"},
    "stores": {"store_name": "store_name", "region": "store_region"},
}


def sales_as_sold(fact: DataFrame, versions: Mapping[str, DataFrame]) -> DataFrame:
    """Each sale with the values of its customer, product and store in force on its date."""
    sales = fact.select("order_id", "sale_date", "customer_id", "product_id", "store_id", "sale_amount")
    for entity, shown in SHOWN.items():
        version = versions[entity].select(
            ENTITIES[entity].key, "in_force_from", "in_force_before", *[F.col(c).alias(name) for c, name in shown.items()]
        )
        in_force = (F.col("sale_date") >= F.col("in_force_from")) & (F.col("sale_date") < F.col("in_force_before"))
        sales = sales.join(version, [ENTITIES[entity].key]).where(in_force).drop("in_force_from", "in_force_before")
    return sales.select(
        "order_id", "sale_date", "customer_id", "customer_city", "customer_state", "product_id", "product_category",
        "product_price", "store_id", "store_name", "store_region", "sale_amount",
    )
