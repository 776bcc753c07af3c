"""Unit cases on small rows built here: parsing, masks, rules, thresholds,
landing-file defects, upserts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import keys, masking, text
from ledgerlake.operators import history, intake, quality, ranking
from ledgerlake.operators.upsert import upsert
from ledgerlake.sources.tables import align_raw
from ledgerlake.specs import CUSTOMERS, SALES, STORES

AS_OF = dt.date(2026, 5, 1)
T0 = dt.datetime(2026, 4, 1, 2, 0)


def test_parsers(spark):
    rows = [(" 2025-7-4 ",), ("2025-02-30",), ("2024/13/45",), ("20240115",), ("2025-07-04 10:00",), (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(text.parse_date("s")).collect()]
    assert got == [dt.date(2025, 7, 4), None, None, None, None, None, None]
    rows = [(" 5 ",), ("+3",), ("-1",), ("1.5",), ("ABC",), ("1,299",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(text.parse_int("s")).collect()]
    assert got == [5, 3, -1, None, None, None, None]
    rows = [("1.5",), (" 12.30 ",), ("1,299.00",), ("ABC",), ("-0",), ("5.",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(text.parse_decimal("s")).collect()]
    assert got == [Decimal("1.5"), Decimal("12.3"), None, None, Decimal("0"), None]


def test_values_are_parsed_without_trimming_them_first(spark):
    rows = [(around + value + around[::-1],) for value in ("2024-1-2", "-12", "1.50", "card") for around in ("", " ", "\t\n", "\x0b\r", "\x01")]
    parsed = [text.parse_date("s"), text.parse_int("s"), text.parse_decimal("s")]
    df = spark.createDataFrame(rows, "s string").select("s", *parsed)
    assert "trim(" not in df._jdf.queryExecution().optimizedPlan().toString()
    got = [tuple(None if v is None else str(v) for v in r[1:]) for r in df.collect()]
    date, number, amount = ("2024-01-02", None, None), (None, "-12", "-12.000000000"), (None, None, "1.500000000")
    nothing = (None, None, None)
    assert got == [*[date] * 4, nothing, *[number] * 4, nothing, *[amount] * 4, nothing, *[nothing] * 5]
    known = [r[0] for r in spark.createDataFrame(rows[-5:], "s string").select(text.in_domain("s", ["CARD"])).collect()]
    assert known == [True] * 4 + [False]


def test_blank_and_trim(spark):
    rows = [(None,), ("",), ("   ",), ("\t",), (" a ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(text.is_blank("s")).collect()]
    assert got == [True, True, True, True, False]


def test_masks(spark):
    names = [("Asha Rao",), ("  ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(names, "s string").select(masking.mask_name("s")).collect()]
    assert got == ["A***", None, None]
    emails = [("john@x.com",), ("a@x.com",), ("a@b@c.com",), ("@x.com",), ("nobody",), (None,)]
    got = [r[0] for r in spark.createDataFrame(emails, "s string").select(masking.mask_email("s")).collect()]
    assert got == ["j***@x.com", "a***@x.com", "a***@c.com", "@x.com", "INVALID_EMAIL", None]


def _customers(spark, rows):
    cols = ["customer_id", "customer_name", "email", "city", "state", "created_date", "load_type",
            "source_file_name", "batch_id", "pipeline_run_id", "load_timestamp"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'timestamp' if c == 'load_timestamp' else 'string'}" for c in cols))
    return align_raw(df, CUSTOMERS)


def test_customer_rules_in_order(spark):
    good = ["C1", "Asha", "asha@x.com", "Pune", "MH", "2024-01-01", "FULL", "f1", "b1", "r1", T0]
    rows = [
        good,
        ["C1", "Asha", "asha@x.com", "Pune", "MH", "2024-01-01", "FULL", "f0", "b0", "r1", T0 - dt.timedelta(days=1)],
        [" ", "", "bad-email", None, "MH", "2027-01-01", "incr", "f1", "b1", "r1", T0],
        ["C3", "X", " ", "Pune", " ", "31-12-2023", "", "f1", None, "r1", None],
    ]
    tagged = quality.tag_rows(_customers(spark, rows), CUSTOMERS, AS_OF)
    got = {(r["source_file_name"], r["customer_id"], r["batch_id"]): r["dq_reason"] for r in tagged.collect()}
    assert got[("f1", "C1", "b1")] == ""
    assert got[("f0", "C1", "b0")] == "DUPLICATE_CUSTOMER_ID|"
    assert got[("f1", " ", "b1")] == (
        "NULL_OR_BLANK_CUSTOMER_ID|NULL_OR_BLANK_CUSTOMER_NAME|INVALID_EMAIL_FORMAT|NULL_OR_BLANK_CITY|"
        "FUTURE_CREATED_DATE|INVALID_LOAD_TYPE|"
    )
    assert got[("f1", "C3", None)] == (
        "NULL_OR_BLANK_EMAIL|NULL_OR_BLANK_STATE|INVALID_CREATED_DATE|NULL_OR_BLANK_LOAD_TYPE|"
        "NULL_BATCH_ID|NULL_LOAD_TIMESTAMP|"
    )


def test_ranks_are_per_run_and_null_run_is_one_run(spark):
    base = ["C1", "A", "a@x.com", "P", "S", "2024-01-01", "FULL", "f1", "b1"]
    rows = [base + ["r1", T0], base + ["r2", T0], base + [None, T0], base[:7] + ["f2", "b2", None, T0]]
    tagged = quality.tag_rows(_customers(spark, rows), CUSTOMERS, AS_OF)
    ranks = sorted((r["pipeline_run_id"] or "", r["source_file_name"], r["rn"]) for r in tagged.collect())
    assert ranks == [("", "f1", 2), ("", "f2", 1), ("r1", "f1", 1), ("r2", "f1", 1)]


def test_store_region_and_date_rules(spark):
    cols = "store_id string, store_name string, city string, state string, region string, created_date string, load_type string, source_file_name string, batch_id string, pipeline_run_id string, load_timestamp timestamp"
    rows = [
        ("S1", "One", "c", "s", " South ", "2024-01-01", "FULL", "f", "b", "r", T0),
        ("S2", "Two", "c", "s", "UNKNOWN_REGION", "bad", "FULL", "f", "b", "r", T0),
        ("S3", "", "c", "s", None, "2026-05-02", "FULL", "f", "b", "r", T0),
    ]
    tagged = quality.tag_rows(align_raw(spark.createDataFrame(rows, cols), STORES), STORES, AS_OF)
    got = {r["store_id"]: r["dq_reason"] for r in tagged.collect()}
    assert got == {
        "S1": "",
        "S2": "INVALID_REGION|FUTURE_CREATED_DATE|",
        "S3": "NULL_OR_BLANK_STORE_NAME|INVALID_REGION|FUTURE_CREATED_DATE|",
    }


def test_sales_foreign_keys_match_exactly(spark):
    masters = {
        "customers": _customers(spark, [["CUST1", "A", "a@x.com", "P", "S", "2024-01-01", "FULL", "f", "b", "r", T0],
                                        ["  ", "A", "a@x.com", "P", "S", "2024-01-01", "FULL", "f", "b", "r", T0]]),
    }
    prod = spark.createDataFrame([("PROD1", "f", "b", "r", T0)], "product_id string, source_file_name string, batch_id string, pipeline_run_id string, load_timestamp timestamp")
    store = spark.createDataFrame([("STORE1", "f", "b", "r", T0)], "store_id string, source_file_name string, batch_id string, pipeline_run_id string, load_timestamp timestamp")
    masters["products"] = prod
    masters["stores"] = store
    sales = spark.createDataFrame(
        [("O1", "CUST1", "PROD1", "STORE1"), ("O2", "cust1", "PROD1", " STORE1"), ("O3", None, "PROD1", "STORE1"), ("O4", "  ", "PROD1", "STORE1")],
        "order_id string, customer_id string, product_id string, store_id string",
    )
    flags = quality.with_fk_flags(sales, masters)
    got = {r["order_id"]: (r["_fk_customer_id"], r["_fk_store_id"]) for r in flags.collect()}
    assert got == {"O1": (False, False), "O2": (True, True), "O3": (True, False), "O4": (True, False)}


def _landing(spark, files):
    rows = [(f"/in/{name}", name, len(content.encode()), T0, content) for name, content in files]
    return spark.createDataFrame(rows, "file_uri string, file_name string, byte_size long, modified_at timestamp, content string")


CUST_HEADER = "customer_id,customer_name,email,city,state,created_date,load_type"
CUST_ROW = "C1,Asha,a@x.com,Pune,MH,2024-01-01,DELTA"
SALES_HEADER = "order_id,customer_id,product_id,store_id,quantity,unit_price,discount_amount,tax_amount,sale_amount,sale_date,payment_method,load_type"
SALES_ROW = "O1,C1,P1,S1,1,10.00,0.00,0.50,10.50,2026-05-02,UPI,DELTA"


def test_landing_file_cases(spark):
    files = [
        ("SALES_Delta_20260503.CSV", f"{SALES_HEADER}\r\n{SALES_ROW}\r\n"),
        ("customers_good_10000.csv", f"{CUST_HEADER}\n{CUST_ROW}\n"),
        ("sales_delta_20260230.csv", f"{SALES_HEADER}\n{SALES_ROW}\n"),
        ("returns_full_20260501.csv", f"{SALES_HEADER}\n{SALES_ROW}\n"),
        ("customers_delta_20260501.csv", ""),
        ("customers_delta_20260502.csv", f"{CUST_HEADER}\n"),
        ("customers_delta_20260503.csv", "customer_id,customer_name,email,city,state,created_date\nC1,A,a@x.com,P,S,2024-01-01\n"),
        ("customers_delta_20260504.csv", f"{CUST_HEADER},EMAIL\n{CUST_ROW},b@x.com\n"),
        ("customers_delta_20260505.csv", f"{CUST_HEADER},loyalty_tier\n{CUST_ROW},GOLD\n"),
        ("customers_delta_20260506.csv", f"{CUST_HEADER},promo code\n{CUST_ROW},X\n"),
        ("customers_delta_20260507.csv", f"city,{CUST_HEADER.replace(',city', '')}\nPune,C1,Asha,a@x.com,MH,2024-01-01,DELTA\n"),
        ("customers_delta_20260508.csv", f"{CUST_HEADER}\nC1,Asha\n"),
        ("customers_delta_20260509.csv", f"{CUST_HEADER}\n{CUST_ROW}\n{CUST_ROW},extra\n"),
        ("stores_delta_20260501.txt", "x"),
        ("", ""),
    ]
    landing = _landing(spark, files)
    v = {r["file_uri"].split("/")[-1]: r for r in intake.file_validation(landing).collect()}
    assert v["SALES_Delta_20260503.CSV"]["status"] == "PASSED"
    assert v["SALES_Delta_20260503.CSV"]["entity"] == "sales" and v["SALES_Delta_20260503.CSV"]["load_type"] == "DELTA"
    assert v["customers_good_10000.csv"]["error_codes"] == ["INVALID_FILE_NAME_PATTERN"]
    assert v["sales_delta_20260230.csv"]["error_codes"] == ["INVALID_LOAD_DATE"]
    assert v["returns_full_20260501.csv"]["error_codes"] == ["INVALID_FILE_NAME_PATTERN"]
    assert v["customers_delta_20260501.csv"]["error_codes"] == ["FILE_READ_ERROR"]
    assert v["customers_delta_20260502.csv"]["error_codes"] == ["EMPTY_DATAFRAME", "ROW_COUNT_LESS_THAN_1"]
    assert v["customers_delta_20260503.csv"]["error_codes"] == ["MISSING_MANDATORY_COLUMNS"]
    assert v["customers_delta_20260504.csv"]["error_codes"] == ["DUPLICATE_COLUMNS"]
    assert v["customers_delta_20260505.csv"]["warning_codes"] == ["ALLOWED_SCHEMA_DRIFT_COLUMNS"]
    assert v["customers_delta_20260506.csv"]["warning_codes"] == ["UNEXPECTED_EXTRA_COLUMNS"]
    assert v["customers_delta_20260507.csv"]["status"] == "PASSED"
    assert v["customers_delta_20260508.csv"]["status"] == "PASSED"
    assert v["customers_delta_20260509.csv"]["error_codes"] == ["FILE_READ_ERROR"]
    assert v["customers_delta_20260509.csv"]["row_count"] is None

    ledger = spark.createDataFrame([], "file_uri string, status string, processed_timestamp timestamp, batch_id string")
    d = {r["file_uri"].split("/")[-1]: r for r in intake.raw_load(landing, ledger).collect()}
    assert "stores_delta_20260501.txt" not in d and "" not in d
    assert d["SALES_Delta_20260503.CSV"]["status"] == "SUCCESS"
    assert d["customers_good_10000.csv"]["status"] == "SUCCESS"
    assert d["sales_delta_20260230.csv"]["status"] == "SUCCESS"
    assert d["returns_full_20260501.csv"]["status"] == "SKIPPED"
    assert d["customers_delta_20260501.csv"]["status"] == "FAILED"
    assert (d["customers_delta_20260502.csv"]["status"], d["customers_delta_20260502.csv"]["rows_loaded"]) == ("SUCCESS", 0)
    assert d["customers_delta_20260503.csv"]["status"] == "REJECTED"
    assert d["customers_delta_20260504.csv"]["status"] == "REJECTED"
    assert d["customers_delta_20260506.csv"]["status"] == "REJECTED"
    assert d["customers_delta_20260509.csv"]["status"] == "FAILED"

    done = spark.createDataFrame([("/in/SALES_Delta_20260503.CSV", "SUCCESS", T0, "b")], "file_uri string, status string, processed_timestamp timestamp, batch_id string")
    again = {r["file_uri"].split("/")[-1]: r["status"] for r in intake.raw_load(landing, done).collect()}
    assert again["SALES_Delta_20260503.CSV"] == "SKIPPED"


def test_csv_rows_by_header_name(spark):
    # Made-up file: reordered header, a quoted comma, a doubled quote and a short row.
    content = 'city,customer_id,customer_name,email,state,created_date,load_type\r\n"Pune, West",C1,"Asha ""A"" Rao",a@x.com,MH,2024-01-01,DELTA\r\nMumbai,C2\r\n'
    landing = _landing(spark, [("customers_delta_20260507.csv", content)])
    rows = sorted(intake.csv_scan(landing).collect(), key=lambda r: r["line"])
    assert rows[0]["fields"]["city"] == "Pune, West"
    assert rows[0]["fields"]["customer_name"] == 'Asha "A" Rao'
    assert rows[1]["fields"]["customer_id"] == "C2" and rows[1]["fields"]["email"] is None


def test_upsert_insert_update_unchanged_untouched(spark):
    target = spark.createDataFrame(
        [("K1", "a", T0, T0), ("K2", "b", T0, T0), ("K3", "c", T0, T0)],
        "k string, v string, created timestamp, updated timestamp",
    )
    later = T0 + dt.timedelta(days=1)
    source = spark.createDataFrame([("K1", "a2", later), ("K2", "b", later), ("K4", "d", later)], "k string, v string, t timestamp")
    merged = upsert(target, source.withColumns({"created": F.col("t"), "updated": F.col("t")}).drop("t"), "k", compare=["v"])
    got = {r["k"]: (r["v"], r["created"], r["updated"]) for r in merged.collect()}
    assert got == {"K1": ("a2", later, later), "K2": ("b", T0, T0), "K3": ("c", T0, T0), "K4": ("d", later, later)}


def test_sales_rule_codes_cover_every_rule():
    assert [r.code for r in SALES.rules] == [
        "INVALID_ORDER_ID", "DUPLICATE_ORDER_ID", "INVALID_QUANTITY", "INVALID_SALE_AMOUNT", "INVALID_SALE_DATE",
        "INVALID_PAYMENT_METHOD", "INVALID_CUSTOMER_FK", "INVALID_PRODUCT_FK", "INVALID_STORE_FK",
    ]


def test_hot_group_rank_matches_window(spark):
    from ledgerlake.operators import ranking

    # Made-up rows: one run where a third of the rows have a NULL order id,
    # plus ordinary keys repeated a few times, and exact repeated rows.
    rows = []
    for i in range(3000):
        rows.append(("r1", None, f"f{i % 7}", i % 13))
    for i in range(6000):
        rows.append(("r1", f"O{i % 2000}", f"f{i % 5}", i % 3))
    rows += [("r2", None, "f1", 1)] * 50
    df = spark.createDataFrame(rows, "run string, k string, f string, v int").repartition(6)
    order = ["f", "v"]
    plain = ranking.window_rank(df, ["run", "k"], order, "rk")
    split = ranking.duplicate_rank(df, ["run", "k"], order, "rk", hot_rows=200, sample_fraction=1.0)
    assert ranking.hot_groups(df, ["run", "k"], 200, 1.0)
    from collections import Counter

    assert Counter(tuple(r) for r in split.collect()) == Counter(tuple(r) for r in plain.collect())


def test_rule_tags_same_when_keys_take_the_hot_path(spark, monkeypatch, sf0001):
    import os

    from ledgerlake.jobs import quality_jobs
    from ledgerlake.operators import ranking

    normal = quality_jobs.dq_sales(spark, sf0001).collect()
    # Treat every group with 2 or more rows as hot, sampling all rows.
    monkeypatch.setattr(ranking, "HOT_GROUP_ROWS", 2)
    monkeypatch.setattr(ranking, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(ranking, "MIN_BYTES_PER_ROW", 0)
    raw = spark.read.parquet(os.path.join(sf0001, "sales_raw.parquet"))
    assert ranking.hot_groups(raw, ["pipeline_run_id", "order_id"])
    split = quality_jobs.dq_sales(spark, sf0001).collect()
    from collections import Counter

    assert Counter(tuple(r) for r in split) == Counter(tuple(r) for r in normal)


def test_hot_ranks_do_not_depend_on_exchange_reuse(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 40).alias("key"), ((F.col("id") * 7919) % 3001).alias("at")
    )
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = ranking.distributed_rank(rows, ["key"], ["at"], "rank", slices=6).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    plain = ranking.window_rank(rows, ["key"], ["at"], "rank").collect()
    assert sorted(map(str, ranked)) == sorted(map(str, plain))


def test_only_rows_that_may_tie_have_a_fingerprint(spark):
    """Made-up rows: a NULL and an empty run id are two runs that sort alike; any other run is told by its id."""
    rows = [(f"S{i}", run) for i, run in enumerate(["run-1", None, "", "run-2"])]
    stores = align_raw(spark.createDataFrame(rows, "store_id string, pipeline_run_id string"), STORES)
    found = {r["store_id"]: r["_row_key"] for r in history.with_history_order(stores, "stores").collect()}
    assert found["S0"] is None and found["S3"] is None
    assert len({found["S1"], found["S2"]} - {None}) == 2
