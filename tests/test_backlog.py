"""Gated runs by load date, and the stored quality results that the gate reads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.jobs import quality_jobs
from ledgerlake.jobs.context import Warehouse
from ledgerlake.operators.quality import RUN
from ledgerlake.sources.tables import Tables

HEADERS = {
    "customers": "customer_id,customer_name,email,city,state,created_date,load_type",
    "products": "product_id,product_name,category,brand,price,created_date,load_type",
    "stores": "store_id,store_name,city,state,region,created_date,load_type",
    "sales": "order_id,customer_id,product_id,store_id,quantity,unit_price,discount_amount,tax_amount,sale_amount,sale_date,payment_method,load_type",
}


def drop(day, email="someone@example.com", orders=12):
    """Four made-up files of one load date, all rows good unless the email is bad."""
    lines = {
        "customers": [f"NEWC{i},Name {i},{email},City,State,2026-04-01,DELTA" for i in range(10)],
        "products": [f"NEWP{i},Thing {i},Home,Brand,10.00,2026-04-01,DELTA" for i in range(5)],
        "stores": [f"NEWS{i},Store {i},City,State,NORTH,2026-04-01,DELTA" for i in range(3)],
        "sales": [f"O{day}-{i},NEWC{i % 10},NEWP{i % 5},NEWS{i % 3},2,10.00,0.00,1.00,21.00,2026-05-{day:02d},CARD,DELTA" for i in range(orders)],
    }
    return [
        (f"/in/{e}_delta_202605{day:02d}.csv", f"{e}_delta_202605{day:02d}.csv", dt.datetime(2026, 5, day), "\n".join([HEADERS[e], *rows]) + "\n")
        for e, rows in lines.items()
    ]


def as_files(spark, rows):
    files = spark.createDataFrame(rows, "file_uri string, file_name string, modified_at timestamp, content string")
    return files.withColumn("byte_size", F.octet_length("content").cast("bigint"))


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_stored_counts_follow_the_results(spark, request, scale):
    root = request.getfixturevalue(scale)
    found = {tuple(r)[:3]: r["row_count"] for r in quality_jobs.quality_store(spark, root).collect()}
    runs = {e: {r[0] for r in Tables(spark, root).raw(e).select(RUN).distinct().collect()} for e in HEADERS}
    assert len(found) == sum(len(r) * (5 if e in ("customers", "products") else 3) for e, r in runs.items())
    wrong = Warehouse(spark, root).tagged("sales").where("dq_reason <> ''").groupBy(RUN).count()
    wrong = {r[0]: r[1] for r in wrong.collect()}
    assert all(found[run, "sales", "quarantine"] == wrong.get(run, 0) for run in runs["sales"])
    assert all(found[run, "products", "dq_validation_results"] == 14 and found[run, "products", "dq_summary"] == 1 for run in runs["products"])
    assert all(found[run, e, "dq_batch_summary"] == 1 for e in runs for run in runs[e])
