"""History tables: one current, typed row per business key.

A run's clean rows are admitted (sales and stores have filters stricter than
the row rules), then every key keeps the values of its newest clean row, with
the first and last admission times. Applying runs one after another with
``upsert`` gives the same table; computing it as one aggregation over all
clean rows lets Spark combine map-side, so a hot key never gathers in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import in_domain, not_blank, parse_decimal
from ledgerlake.operators.quality import RUN
from ledgerlake.operators.ranking import latest_per_key
from ledgerlake.specs import ENTITIES, LOAD_TYPES

# Newest row first: load time, then file name, then batch; the run id and a
# fingerprint of the row's text settle the rare remaining ties the same way
# on every run.
LATEST_ORDER = ["load_timestamp", "source_file_name", "batch_id", "_run_key", "_row_key"]

# Output columns of each history table and the tagged column each is read from.
HISTORY_COLUMNS: dict[str, dict[str, str]] = {
    "customers": {
        "customer_id": "customer_id",
        "customer_name": "customer_name",
        "email": "email",
        "city": "city",
        "state": "state",
        "created_date": "created_date_dt",
        "load_type": "load_type",
    },
    "products": {
        "product_id": "product_id",
        "product_name": "product_name",
        "category": "category",
        "brand": "brand",
        "price": "price_num",
        "created_date": "created_date_dt",
        "load_type": "load_type",
        RUN: RUN,
    },
    "stores": {
        "store_id": "store_id",
        "store_name": "store_name",
        "city": "city",
        "state": "state",
        "region": "region",
        "created_date": "created_date_dt",
        "load_type": "load_type",
    },
    "sales": {
        "order_id": "order_id",
        "customer_id": "customer_id",
        "product_id": "product_id",
        "store_id": "store_id",
        "quantity": "quantity_int",
        "unit_price": "unit_price_num",
        "discount_amount": "discount_amount_num",
        "tax_amount": "tax_amount_num",
        "sale_amount": "sale_amount_num",
        "sale_date": "sale_date_dt",
        "payment_method": "payment_method",
        "load_type": "load_type",
        "coupon_code": "coupon_code",
        "sale_channel": "sale_channel",
    },
}

LINEAGE_OUT = ["source_file_name", "batch_id", "load_timestamp"]


def _lineage_ok() -> Column:
    return not_blank("source_file_name") & not_blank("batch_id") & F.col("load_timestamp").isNotNull()


def _load_type_ok() -> Column:
    return F.coalesce(in_domain("load_type", LOAD_TYPES), F.lit(False))


def admission_filter(entity: str) -> Column:
    """Condition a clean row must also meet to enter the history table."""
    clean = F.col("dq_reason") == ""
    if entity == "stores":
        return clean & not_blank("city") & not_blank("state") & _load_type_ok() & _lineage_ok()
    if entity == "sales":
        return (
            clean
            & F.coalesce(F.col("unit_price_num") > 0, F.lit(False))
            & F.coalesce(F.col("discount_amount_num") >= 0, F.lit(False))
            & F.coalesce(F.col("tax_amount_num") >= 0, F.lit(False))
            & _load_type_ok()
            & _lineage_ok()
        )
    return clean


def with_sales_prices(tagged_sales: DataFrame) -> DataFrame:
    return tagged_sales.withColumns({
        "unit_price_num": parse_decimal("unit_price"),
        "discount_amount_num": parse_decimal("discount_amount"),
        "tax_amount_num": parse_decimal("tax_amount"),
    })


def row_fingerprint(entity: str) -> Column:
    """MD5 of the row's business and drift text, NULL written as empty."""
    cols = ENTITIES[entity].all_columns
    return F.md5(F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in cols]))


def admitted_rows(tagged: DataFrame, entity: str) -> DataFrame:
    """This entity's rows that may enter history, typed as history stores them."""
    df = with_sales_prices(tagged) if entity == "sales" else tagged
    return with_history_order(df.where(admission_filter(entity)), entity)


def with_history_order(df: DataFrame, entity: str) -> DataFrame:
    """Add those columns of ``LATEST_ORDER`` that a clean row lacks.

    A run has one clean row for a key, so rows tie up to the run only if one run id is NULL and
    the other empty. Other rows need no fingerprint, the dearest part of the order.
    """
    run = F.coalesce(F.col(RUN), F.lit(""))
    return df.withColumns({"_run_key": run, "_row_key": F.when(run == "", row_fingerprint(entity))})


def history_values(entity: str) -> dict[str, Column]:
    return {name: F.col(source) for name, source in HISTORY_COLUMNS[entity].items()}


def history_table(tagged: DataFrame, entity: str) -> DataFrame:
    """The history table after applying every run's admitted rows."""
    key = ENTITIES[entity].key
    values = history_values(entity)
    rows = admitted_rows(tagged, entity).select(
        *[expr.alias(name) for name, expr in values.items()],
        *[F.col(c) for c in LINEAGE_OUT if c not in values],
        "_run_key", "_row_key",
    )
    value_cols = [c for c in values if c != key] + [c for c in LINEAGE_OUT if c not in values]
    latest = latest_per_key(
        rows,
        [key],
        LATEST_ORDER,
        value_cols,
        extra_aggs=[
            F.min("load_timestamp").alias("history_created_at"),
            F.max("load_timestamp").alias("history_updated_at"),
        ],
    )
    return latest.select(key, *value_cols, "history_created_at", "history_updated_at")
