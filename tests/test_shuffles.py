"""How often wide rows are shuffled on their way to the history and the reports."""

import datetime as dt

import pytest

from ledgerlake.jobs.context import Warehouse
from ledgerlake.operators.baskets import also_bought
from ledgerlake.operators.joins import is_broadcast, with_known_key
from ledgerlake.operators.replay import silent_drops
from ledgerlake.sources.tables import table_path
from ledgerlake.specs import ENTITIES

T0 = dt.datetime(2026, 4, 1, 2, 0)
LINEAGE = "source_file_name string, batch_id string, pipeline_run_id string, load_timestamp timestamp"


@pytest.fixture
def made(spark, tmp_path):
    """A few raw rows made up for these tests."""

    def table(entity, *rows):
        schema = ", ".join(f"{c} string" for c in ENTITIES[entity].business) + ", " + LINEAGE
        rows = [(*values, "f", f"b{load}", f"r{load}", T0 + dt.timedelta(days=load)) for *values, load in rows]
        spark.createDataFrame(rows, schema).write.parquet(table_path(str(tmp_path), f"{entity}_raw"))

    def sale(order, customer="C1", price="5", load=0):
        return (order, customer, "P1", "S1", "1", price, "0", "0", "5", "2026-03-01", "CARD", "FULL", load)

    # C2 has no valid address, so it is known but has no history.
    table("customers", ("C1", "A", "a@x.com", "P", "S", "2024-01-01", "FULL", 0), ("C2", "B", "none", "P", "S", "2024-01-01", "FULL", 0))
    table("products", ("P1", "A", "c", "b", "5", "2024-01-01", "FULL", 0))
    table("stores", ("S1", "A", "c", "s", "NORTH", "2024-01-01", "FULL", 0))
    table(
        "sales", sale("O1"), sale("O1", load=1), sale("O2", price="0"), sale("O3", "C2"), sale("O4"), sale("O4", price="0", load=1),
        sale(" "), sale(None), sale("O5", "C3"),
    )
    return Warehouse(spark, str(tmp_path))


def shuffles_by(df, column):
    return df._jdf.queryExecution().executedPlan().toString().count(f"Exchange hashpartitioning({column}#")


def test_history_and_fact_shuffle_sales_once(made):
    assert shuffles_by(made.history("sales"), "order_id") == 1
    assert shuffles_by(made.fact, "order_id") == 1
    assert {r["order_id"]: r["batch_id"] for r in made.history("sales").collect()} == {"O1": "b1", "O3": "b0", "O4": "b0"}
    assert {r["order_id"] for r in made.fact.collect()} == {"O1", "O4"}


def test_fact_takes_surrogate_keys_from_its_dimensions(made):
    columns = made.fact._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
    assert "md5(cast(order_id#" in columns and "md5(cast(customer_id#" not in columns
    keys = {e: {r[0] for r in dim.select(dim.columns[0]).collect()} for e, dim in made.dims.items()}
    for row in made.fact.collect():
        assert row["customer_sk"] in keys["customers"] and row["product_sk"] in keys["products"] and row["store_sk"] in keys["stores"]


def test_silent_drops_shuffle_sales_once(made):
    drops = silent_drops(made)
    assert shuffles_by(drops, "order_id") == 1
    assert sorted((r["order_id"], r["batch_id"], r["stage"]) for r in drops.collect()) == [
        ("O1", "b0", "SUPERSEDED"), ("O2", "b0", "HISTORY_FILTER"), ("O3", "b0", "DIMENSION_MISSING"), ("O4", "b1", "HISTORY_FILTER"),
    ]


def test_checked_rows_stay_in_place_beside_many_known_keys(spark, tmp_path):
    spark.range(20000).selectExpr("concat('C', id) as customer_id").write.parquet(str(tmp_path / "known"))
    known = spark.read.parquet(str(tmp_path / "known"))
    rows = spark.createDataFrame([("O1", "C1"), ("O2", "gone"), ("O3", None), ("O4", "C7")], "order_id string, customer_id string")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")
    try:
        assert not is_broadcast(known)
        found = with_known_key(rows, known, "customer_id")
        assert shuffles_by(found, "customer_id") == 0
        assert sorted(r["order_id"] for r in found.collect()) == ["O1", "O4"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_product_pairs_are_counted_by_number(spark):
    baskets = {"C1": "P1 P2 P10", "C2": "P1 P2 P10", "C3": "P1 P3", "C4": "P4"}
    bought = spark.createDataFrame([(c, p) for c, ps in baskets.items() for p in ps.split()], "customer_id string, product_id string")
    found = also_bought(bought, shown=2)
    assert shuffles_by(found, "product_id") <= 2 and shuffles_by(found, "number") >= 1
    assert sorted(tuple(r) for r in found.collect()) == [
        ("P1", 1, "P10", 2, 3), ("P1", 2, "P2", 2, 3), ("P10", 1, "P1", 2, 2), ("P10", 2, "P2", 2, 2),
        ("P2", 1, "P1", 2, 2), ("P2", 2, "P10", 2, 2), ("P3", 1, "P1", 1, 1),
    ]
