"""Row rules: tag every raw row with the codes of the rules it fails.

For each entity the job adds typed columns beside the text (a bad value parses
to NULL), ranks repeated keys within a run, checks sales keys against every
master key ever loaded, and evaluates the entity's rules from ``specs``. The
result keeps one boolean column per rule so that counts per rule, quarantine
and the history admission all read the same single tagging pass.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import (
    in_domain,
    is_blank,
    not_blank,
    parse_date,
    parse_decimal,
    parse_int,
    trim_ws,
)
from ledgerlake.operators.joins import absent_keys, is_broadcast, join_null_safe
from ledgerlake.operators.ranking import duplicate_rank
from ledgerlake.specs import EMAIL_PATTERN, ENTITIES, SALES, SALES_LEGACY_RULES, EntitySpec, Rule

RUN = "pipeline_run_id"

_PARSERS = {"date": parse_date, "int": parse_int, "decimal": parse_decimal}


def rule_flag(code: str) -> str:
    """Name of the boolean column that is true when a row fails ``code``."""
    return f"_fails_{code}"


def typed_columns(spec: EntitySpec) -> dict[str, Column]:
    out = {}
    for name, recipe in spec.typed.items():
        kind, source = recipe.split(":")
        out[name] = _PARSERS[kind](F.col(source))
    return out


def rank_order(spec: EntitySpec, columns: Sequence[str]) -> list[str]:
    """Newest load first, then file name, then every other column, so only
    fully identical rows tie."""
    first = ["load_timestamp", "source_file_name"]
    skip = set(first) | {spec.key, RUN}
    rest = [c for c in columns if c not in skip and not c.startswith("_")]
    return first + rest


def master_keys(raw_master: DataFrame, key: str) -> DataFrame:
    """Distinct non-blank keys, as sent, of every row of a master raw table."""
    return raw_master.where(not_blank(key)).select(F.col(key).alias("key_value")).distinct()


def with_fk_flags(sales: DataFrame, masters: Mapping[str, DataFrame], keys_of: DataFrame | None = None) -> DataFrame:
    """Add ``_fk_<column>`` = true when the sale's id is NULL or equals no
    master key exactly (case and spaces count).

    Few master keys are sent to the sales. Of many, only those that sales name and the
    master lacks are looked up. ``keys_of`` are rows with all keys of ``sales``, for when
    those are cheaper to read.
    """
    out = sales
    flags = {}
    drop = []
    for rule in SALES.rules:
        if rule.kind != "fk":
            continue
        spec = ENTITIES[rule.master]
        hit, key = f"_hit_{rule.column}", f"_key_{rule.column}"
        keys = master_keys(masters[rule.master], spec.key)
        if is_broadcast(keys):
            unknown = F.col(hit).isNull()
        else:
            keys = absent_keys(sales if keys_of is None else keys_of, keys.withColumnRenamed("key_value", rule.column), rule.column)
            unknown = F.col(rule.column).isNull() | F.col(hit).isNotNull()
        out = out.join(keys.toDF(key).withColumn(hit, F.lit(True)), F.col(rule.column) == F.col(key), "left")
        flags[f"_fk_{rule.column}"] = unknown
        drop += [hit, key]
    return out.withColumns(flags).drop(*drop)


def rule_condition(rule: Rule, as_of: dt.date, rank_column: str) -> Column:
    c = F.col(rule.column)
    day = F.lit(as_of).cast("date")
    kind = rule.kind
    if kind == "blank":
        cond = is_blank(c)
    elif kind == "duplicate":
        cond = F.col(rank_column) > 1
    elif kind == "email_format":
        cond = not_blank(c) & ~F.lower(trim_ws(c)).rlike(EMAIL_PATTERN)
    elif kind == "unparsed":
        cond = c.isNull()
    elif kind == "future":
        cond = c > day
    elif kind == "unparsed_or_future":
        cond = c.isNull() | (c > day)
    elif kind == "unparsed_or_nonpositive":
        cond = c.isNull() | (c <= 0)
    elif kind == "nonpositive":
        cond = c <= 0
    elif kind == "domain":
        cond = F.coalesce(~in_domain(c, rule.values), F.lit(True))
    elif kind == "domain_nonblank":
        cond = not_blank(c) & ~in_domain(c, rule.values)
    elif kind == "null":
        cond = c.isNull()
    elif kind == "fk":
        cond = F.col(f"_fk_{rule.column}")
    else:
        raise ValueError(f"unknown rule kind {kind!r}")
    # A condition that evaluates to NULL does not fail the row.
    return F.coalesce(cond, F.lit(False))


def reason_text(rules: Sequence[Rule]) -> Column:
    """Failing codes in rule order, each followed by ``|``; ``''`` when clean."""
    return F.concat_ws("", *[F.when(F.col(rule_flag(r.code)), F.lit(r.code + "|")) for r in rules])


def tag_rows(
    raw: DataFrame,
    spec: EntitySpec,
    as_of: dt.date,
    masters: Mapping[str, DataFrame] | None = None,
    rules: Sequence[Rule] | None = None,
    per_run: bool = True,
    for_history: bool = False,
) -> DataFrame:
    """Raw rows plus typed columns, the duplicate rank, one flag per rule and
    ``dq_reason``. Rows are never dropped; repeated rows stay repeated.

    ``per_run`` ranks keys within each ``pipeline_run_id`` (NULL is one run);
    otherwise over the whole table.

    ``for_history`` leaves out rows with a blank key, which are never clean, and keeps the
    others of a key together: history then picks each key's newest row without a shuffle.
    """
    rules = tuple(rules if rules is not None else spec.rules)
    raw_columns = list(raw.columns)
    partition = [spec.key, RUN] if per_run else [spec.key]
    together = [spec.key] if for_history else []
    rows = raw.where(not_blank(spec.key)) if for_history else raw
    df = duplicate_rank(rows, partition, rank_order(spec, raw_columns), spec.rank_column, together=together)
    df = df.withColumns(typed_columns(spec))
    if any(r.kind == "fk" for r in rules):
        if masters is None:
            raise ValueError("foreign-key rules need the master raw tables")
        df = with_fk_flags(df, masters, raw)
    flags = {rule_flag(r.code): rule_condition(r, as_of, spec.rank_column) for r in rules}
    df = df.withColumns(flags)
    return df.withColumn("dq_reason", reason_text(rules))


def tag_entity(tables, entity: str, as_of: dt.date, for_history: bool = False) -> DataFrame:
    """Tag one entity's raw table, reading the masters for the sales keys."""
    spec = ENTITIES[entity]
    masters = tables.masters() if entity == "sales" else None
    return tag_rows(tables.raw(entity), spec, as_of, masters, for_history=for_history)


def tag_sales_legacy(sales_raw: DataFrame, masters: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """The older sales check: six rules, ranks over the whole table."""
    return tag_rows(sales_raw, SALES, as_of, masters, rules=SALES_LEGACY_RULES, per_run=False)


DQ_OUTPUT_COLUMNS = {
    "customers": ["customer_id", "source_file_name", "batch_id", RUN, "load_timestamp", "created_date_dt", "rn", "dq_reason"],
    "products": ["product_id", "source_file_name", "batch_id", RUN, "load_timestamp", "price_num", "created_date_dt", "rn", "dq_reason"],
    "stores": ["store_id", "source_file_name", "batch_id", RUN, "load_timestamp", "created_date_dt", "duplicate_rank", "dq_reason"],
    "sales": [
        "order_id", "source_file_name", "batch_id", RUN, "load_timestamp", "quantity_int",
        "sale_amount_num", "sale_date_dt", "duplicate_rank", "dq_reason",
    ],
}


def dq_results(tagged: DataFrame, entity: str) -> DataFrame:
    """The per-row quality result table of an entity."""
    return tagged.select(*DQ_OUTPUT_COLUMNS[entity])


def legacy_results(tagged: DataFrame) -> DataFrame:
    return tagged.select("order_id", "source_file_name", "batch_id", "load_timestamp", "duplicate_rank", "dq_reason")


def fk_report(sales_with_flags: DataFrame) -> DataFrame:
    return sales_with_flags.select(
        "order_id", "batch_id", "customer_id", "product_id", "store_id",
        F.col("_fk_customer_id").alias("bad_customer"),
        F.col("_fk_product_id").alias("bad_product"),
        F.col("_fk_store_id").alias("bad_store"),
    )


def distinct_master_keys(masters: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-blank keys of every master with the time each was first loaded."""
    parts = []
    for entity in ("customers", "products", "stores"):
        key = ENTITIES[entity].key
        parts.append(
            masters[entity]
            .where(not_blank(key))
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.min("load_timestamp").alias("first_loaded_at"))
            .select(F.lit(entity).alias("entity"), "key_value", "first_loaded_at")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def failed(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("dq_reason") != "")


def quarantine_reason() -> Column:
    return F.regexp_replace(F.col("dq_reason"), r"\|$", "")


def sales_quarantine(tagged_sales: DataFrame) -> DataFrame:
    return failed(tagged_sales).select(
        F.col("order_id").alias("sale_id"),
        "customer_id", "product_id", "store_id",
        F.col("quantity_int").alias("quantity"),
        F.col("sale_amount_num").alias("sale_amount"),
        F.col("sale_date_dt").alias("sale_date"),
        quarantine_reason().alias("quarantine_reason"),
        F.lit("sales_raw").alias("source_table"),
        F.col("sale_date_dt").alias("load_date"),
        "source_file_name", "batch_id", RUN, "load_timestamp",
    )


def customers_quarantine(tagged_customers: DataFrame) -> DataFrame:
    return failed(tagged_customers).select(
        "customer_id", "customer_name", "email",
        F.lit(None).cast("string").alias("phone"),
        "city",
        quarantine_reason().alias("quarantine_reason"),
        F.lit("customers_raw").alias("source_table"),
        F.col("created_date_dt").alias("load_date"),
        RUN,
    )


def products_quarantine(tagged_products: DataFrame) -> DataFrame:
    return failed(tagged_products).select(
        "product_id", "product_name", "category",
        F.col("price_num").alias("price"),
        quarantine_reason().alias("quarantine_reason"),
        F.lit("products_raw").alias("source_table"),
        F.col("created_date_dt").alias("load_date"),
        RUN,
    )


def stores_quarantine(tagged_stores: DataFrame) -> DataFrame:
    return failed(tagged_stores).select(
        "store_id", "store_name", "city", "state",
        quarantine_reason().alias("quarantine_reason"),
        F.lit("stores_raw").alias("source_table"),
        F.col("created_date_dt").alias("load_date"),
        RUN,
    )


QUARANTINES = {
    "customers": customers_quarantine,
    "products": products_quarantine,
    "stores": stores_quarantine,
    "sales": sales_quarantine,
}


def rule_counts(tagged: DataFrame, rules: Sequence[Rule], group: Sequence[str] = (RUN,)) -> DataFrame:
    """Rows and failures per rule for each group, in one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("total_records")]
    aggs += [F.count_if(F.col(rule_flag(r.code))).alias(r.code) for r in rules]
    aggs += [F.count_if(F.col("dq_reason") != "").alias("_invalid_records")]
    aggs += [F.max("source_file_name").alias("_last_file")]
    return tagged.groupBy(*group).agg(*aggs)


def failure_summary(tagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per run and failing rule, the number of rows failing it."""
    counts = rule_counts(tagged, rules)
    stacked = counts.select(
        RUN,
        F.explode(F.array(*[F.struct(F.lit(r.code).alias("reason"), F.col(r.code).alias("failed_records")) for r in rules])).alias("_r"),
    )
    return stacked.select(RUN, "_r.reason", "_r.failed_records").where(F.col("failed_records") > 0)


def check_counts(tagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    counts = rule_counts(tagged, rules)
    failures = F.map_from_arrays(
        F.array(*[F.lit(r.code) for r in rules]),
        F.array(*[F.col(r.code) for r in rules]),
    )
    return counts.select(RUN, "total_records", failures.alias("failures"))


def check_results(tagged: DataFrame, rules: Sequence[Rule], table_name: str) -> DataFrame:
    """One validation row per run and check: type, column, status and counts."""
    counts = rule_counts(tagged, rules)
    rows = F.explode(
        F.array(*[
            F.struct(
                F.lit(r.code).alias("check_name"),
                F.lit(r.check_type).alias("check_type"),
                F.lit(re.sub(r"_(dt|int|num)$", "", r.column)).alias("column_name"),
                F.lit(r.message).alias("error_message"),
                F.col(r.code).alias("failed_record_count"),
            )
            for r in rules
        ])
    )
    out = counts.select(RUN, "total_records", rows.alias("_c"))
    return out.select(
        RUN,
        F.lit(table_name).alias("table_name"),
        "_c.check_name",
        "_c.check_type",
        "_c.column_name",
        F.when(F.col("_c.failed_record_count") > 0, "FAILED").otherwise("PASSED").alias("status"),
        F.col("_c.failed_record_count").alias("failed_record_count"),
        F.col("total_records").alias("total_record_count"),
        "_c.error_message",
    )


def check_summary(results: DataFrame, created_at: DataFrame | None = None) -> DataFrame:
    """Per run and table: total, passed and failed checks; FAILED if any failed."""
    summary = results.groupBy(RUN, "table_name").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("status") == "PASSED").alias("passed_checks"),
        F.count_if(F.col("status") == "FAILED").alias("failed_checks"),
    )
    summary = summary.withColumns({
        "warning_checks": F.lit(0).cast("bigint"),
        "overall_status": F.when(F.col("failed_checks") > 0, "FAILED").otherwise("PASSED"),
    })
    if created_at is not None:
        summary = join_null_safe(summary, created_at, [RUN], "left")
    return summary


def run_times(tagged: DataFrame) -> DataFrame:
    """The latest load time of each run, used as its evaluation time."""
    return tagged.groupBy(RUN).agg(F.max("load_timestamp").alias("created_at"))
