"""Reporting views over the star schema: KPIs, detail, masked views, rollups.

Views that show or group by a dimension's attributes take fact rows that have them
already (``star.fact_sales(..., described_by=...)``), so no dimension is joined twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.masking import mask_email, mask_name
from ledgerlake.specs import DECIMAL_TYPE, MONEY_TYPE


def money(c: Column) -> Column:
    """Round to cents, half away from zero, as ``decimal(38,2)``."""
    return F.round(c, 2).cast(MONEY_TYPE)


def kpi_aggregates(include_stores: bool = True) -> list[Column]:
    """The KPI aggregates over fact rows (or fact rows joined 1:1 to a
    dimension). The fact holds one row per order id, so distinct orders are
    counted as rows; only customers, products and stores need distinct
    counting, which Spark plans as one expanded aggregation."""
    aggs = [
        F.count("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct("product_id").alias("total_products"),
    ]
    if include_stores:
        aggs.append(F.count_distinct("store_id").alias("total_stores"))
    aggs += [
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        F.sum("sale_amount").alias("_sales"),
        F.sum("discount_amount").alias("_discount"),
        F.sum("tax_amount").alias("_tax"),
        F.avg("sale_amount").alias("_avg"),
    ]
    return aggs


def kpi_finish(df: DataFrame, group_columns: Sequence[str], include_stores: bool = True) -> DataFrame:
    counts = ["total_orders", "total_customers", "total_products"] + (["total_stores"] if include_stores else [])
    per_order = F.when(F.col("total_orders") > 0, F.col("_sales") / F.col("total_orders"))
    return df.select(
        *group_columns,
        *counts,
        "total_quantity_sold",
        money(F.col("_sales")).alias("total_sales_amount"),
        money(F.col("_discount")).alias("total_discount_amount"),
        money(F.col("_tax")).alias("total_tax_amount"),
        money(F.col("_avg")).alias("avg_order_value"),
        money(per_order).alias("sales_per_order"),
    )


def kpis(rows: DataFrame, group_columns: Sequence[str], include_stores: bool = True) -> DataFrame:
    """The KPI set per group; NULL group values form their own group."""
    agg = rows.groupBy(*group_columns).agg(*kpi_aggregates(include_stores))
    return kpi_finish(agg, group_columns, include_stores)


SALES_DETAIL_COLUMNS = [
    "sales_sk", "order_id", "sale_date",
    "customer_sk", "customer_id", "customer_name", "customer_email", "customer_city", "customer_state",
    "product_sk", "product_id", "product_name", "product_category", "product_brand", "product_price",
    "store_sk", "store_id", "store_name", "store_city", "store_state", "store_region",
    "quantity", "unit_price", "discount_amount", "tax_amount", "sale_amount",
    "payment_method", "coupon_code", "sale_channel",
]


def sales_detail(described: DataFrame) -> DataFrame:
    """Each fact row with customer, product and store attributes."""
    return described.select(*SALES_DETAIL_COLUMNS)


SECURE_DETAIL_COLUMNS = [
    "order_id", "sale_date", "customer_id", "customer_name", "customer_email", "customer_city", "customer_state",
    "product_id", "product_name", "product_category", "product_brand",
    "store_id", "store_name", "store_city", "store_state", "store_region",
    "quantity", "unit_price", "discount_amount", "tax_amount", "sale_amount", "payment_method",
]


def sales_detail_secure(detail: DataFrame) -> DataFrame:
    masked = detail.withColumns({
        "customer_name": mask_name("customer_name"),
        "customer_email": mask_email("customer_email"),
    })
    return masked.select(*SECURE_DETAIL_COLUMNS)


def customer_masked(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.select(
        "customer_sk", "customer_id",
        mask_name("customer_name").alias("customer_name_masked"),
        mask_email("email").alias("email_masked"),
        "city", "state", "created_date",
    )


def daily_sales_summary(fact: DataFrame) -> DataFrame:
    return kpis(fact, ["sale_date"])


def sales_by_state(described: DataFrame) -> DataFrame:
    return kpis(described, ["customer_state"])


def sales_by_category(described: DataFrame) -> DataFrame:
    return kpis(described, ["product_category"])


def store_performance(described: DataFrame) -> DataFrame:
    return kpis(described, ["store_id", "store_name", "store_city", "store_state", "store_region"], include_stores=False)


def payment_method_summary(fact: DataFrame) -> DataFrame:
    return kpis(fact, ["payment_method"])


def sales_summary_secure(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("sale_date", "payment_method").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("sale_amount").alias("_sales"),
        F.avg("sale_amount").alias("_avg"),
    )
    return agg.select(
        "sale_date", "payment_method", "total_orders", "total_quantity",
        money(F.col("_sales")).alias("total_sales_amount"),
        money(F.col("_avg")).alias("average_order_value"),
    )


def sales_summary_by_channel(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("sale_date", "sale_channel", "payment_method").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        F.sum("sale_amount").alias("_sales"),
    )
    return agg.select(
        "sale_date", "sale_channel", "payment_method", "total_orders", "total_quantity_sold",
        money(F.col("_sales")).alias("total_sales_amount"),
    )


# Daily rollups: unrounded sums over fact rows. Each is keyed by date plus an
# optional grouping column and can be refreshed for the dates that changed.
ROLLUPS = {
    "mv_daily_sales": ([], ["quantity", "sale_amount", "discount_amount", "tax_amount"]),
    "mv_daily_product": (["product_sk"], ["quantity", "sale_amount", "discount_amount", "tax_amount"]),
    "mv_daily_store": (["store_sk"], ["quantity", "sale_amount", "discount_amount", "tax_amount"]),
    "mv_daily_customer": (["customer_id"], ["quantity", "sale_amount"]),
}

_ROLLUP_NAMES = {
    "quantity": "total_quantity",
    "sale_amount": "total_sales_amount",
    "discount_amount": "total_discount_amount",
    "tax_amount": "total_tax_amount",
}


def rollup_groups(name: str) -> list[str]:
    """The columns that a rollup groups by."""
    return ["sale_date", *ROLLUPS[name][0]]


def daily_rollup(fact: DataFrame, name: str, shown: Sequence[str] = ()) -> DataFrame:
    """A daily rollup; ``shown`` are columns that the rollup's keys determine, kept in it."""
    keys, measures = ROLLUPS[name]
    aggs = [F.count(F.lit(1)).alias("total_orders")]
    for m in measures:
        total = F.sum(m)
        total = total.cast("bigint") if m == "quantity" else total.cast(DECIMAL_TYPE)
        aggs.append(total.alias(_ROLLUP_NAMES[m]))
    return fact.groupBy("sale_date", *keys, *shown).agg(*aggs)


def daily_product_enriched(described: DataFrame) -> DataFrame:
    shown = ["product_id", "product_name", "product_category", "product_brand"]
    rollup = daily_rollup(described, "mv_daily_product", shown)
    return rollup.select(
        "sale_date", "product_id", "product_name",
        F.col("product_category").alias("category"), F.col("product_brand").alias("brand"),
        "total_orders", "total_quantity", "total_sales_amount",
    )


def daily_store_enriched(described: DataFrame) -> DataFrame:
    shown = ["store_id", "store_name", "store_city", "store_state", "store_region"]
    rollup = daily_rollup(described, "mv_daily_store", shown)
    return rollup.select(
        "sale_date", "store_id", "store_name",
        F.col("store_city").alias("city"), F.col("store_state").alias("state"), F.col("store_region").alias("region"),
        "total_orders", "total_quantity", "total_sales_amount",
    )


def reconciliation(dims: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Row counts of the four star tables."""
    parts = [
        dims["customers"].select(F.lit("dim_customer").alias("table_name")),
        dims["products"].select(F.lit("dim_product").alias("table_name")),
        dims["stores"].select(F.lit("dim_store").alias("table_name")),
        fact.select(F.lit("fact_sales").alias("table_name")),
    ]
    names = parts[0].sparkSession.createDataFrame(
        [("dim_customer",), ("dim_product",), ("dim_store",), ("fact_sales",)], "table_name string"
    )
    counted = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).groupBy("table_name").count()
    return (
        names.join(F.broadcast(counted), ["table_name"], "left")
        .select("table_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("row_count"))
    )


def final_assertions(dims: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Seven end-of-run checks with their violation counts."""
    dim_counts = reconciliation(dims, fact).groupBy().pivot(
        "table_name", ["dim_customer", "dim_product", "dim_store", "fact_sales"]
    ).agg(F.first("row_count"))
    fact_checks = fact.agg(
        F.count_if(F.col("customer_sk").isNull() | F.col("product_sk").isNull() | F.col("store_sk").isNull()).alias("null_sk"),
        F.count_if(
            F.coalesce(F.col("quantity") <= 0, F.lit(False))
            | F.coalesce(F.col("sale_amount") <= 0, F.lit(False))
            | F.col("quantity").isNull() | F.col("sale_amount").isNull()
            | F.col("sale_date").isNull()
        ).alias("bad_measures"),
    )
    dupes = (
        fact.where(F.col("order_id").isNotNull()).groupBy("order_id").count()
        .agg(F.count_if(F.col("count") > 1).alias("dup_orders"))
    )
    row = dim_counts.crossJoin(fact_checks).crossJoin(dupes)

    def empty(c: str) -> Column:
        return F.when(F.coalesce(F.col(c), F.lit(0)) == 0, 1).otherwise(0).cast("bigint")

    checks = F.array(
        F.struct(F.lit("DIM_CUSTOMER_NOT_EMPTY").alias("check_name"), empty("dim_customer").alias("violations")),
        F.struct(F.lit("DIM_PRODUCT_NOT_EMPTY").alias("check_name"), empty("dim_product").alias("violations")),
        F.struct(F.lit("DIM_STORE_NOT_EMPTY").alias("check_name"), empty("dim_store").alias("violations")),
        F.struct(F.lit("FACT_NOT_EMPTY").alias("check_name"), empty("fact_sales").alias("violations")),
        F.struct(F.lit("NULL_DIMENSION_SK").alias("check_name"), F.col("null_sk").cast("bigint").alias("violations")),
        F.struct(F.lit("BAD_MEASURES").alias("check_name"), F.col("bad_measures").cast("bigint").alias("violations")),
        F.struct(F.lit("DUPLICATE_ORDER_ID").alias("check_name"), F.col("dup_orders").cast("bigint").alias("violations")),
    )
    out = row.select(F.explode(checks).alias("_c")).select("_c.check_name", "_c.violations")
    return out.withColumn("passed", F.col("violations") == 0)


class AssertionsFailed(RuntimeError):
    """Raised at the end of a run when a star-schema check fails."""


def enforce_assertions(results: DataFrame) -> None:
    bad = results.where(~F.col("passed")).collect()
    if bad:
        raise AssertionsFailed("; ".join(f"{r['check_name']}={r['violations']}" for r in bad))


def changed_dates(old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    """Sale dates whose fact rows differ between two versions of the fact
    (an order moved to another date changes both its old and new date)."""
    if "record_hash" in old_fact.columns and "record_hash" in new_fact.columns:
        # The record hash covers every measure, key and the date, so comparing
        # (order, hash, date) finds the same changes while shuffling three columns.
        cols = ["order_id", "record_hash", "sale_date"]
    else:
        cols = ["order_id", "sale_date", "customer_id", "product_sk", "store_sk", "quantity",
                "sale_amount", "discount_amount", "tax_amount"]
    old = old_fact.select(*cols)
    new = new_fact.select(*cols)
    diff = new.subtract(old).unionByName(old.subtract(new))
    return diff.select("sale_date").distinct()


def refresh_rollup(old_rollup: DataFrame, old_fact: DataFrame, new_fact: DataFrame, name: str) -> DataFrame:
    """The rollup after recomputing only the dates whose fact rows changed."""
    dates = changed_dates(old_fact, new_fact)
    kept = old_rollup.join(dates, ["sale_date"], "left_anti")
    fresh = daily_rollup(new_fact.drop("record_hash").join(dates, ["sale_date"], "left_semi"), name)
    return kept.unionByName(fresh.select(*old_rollup.columns))
