"""Parquet table access.

A table named ``t`` lives at ``<root>/t.parquet`` (a file or a folder of part
files). Reads are lazy, so Catalyst prunes columns and pushes filters into the
scan of whatever each job selects.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import apply_job_settings
from ledgerlake.specs import ENTITIES, LINEAGE_COLUMNS, EntitySpec


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def align_raw(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Give a raw table every business, drift and lineage column.

    Columns a table has not seen yet (drift columns before their first file)
    are added as NULL text; columns beyond the spec are kept after them.
    """
    present = set(df.columns)
    wanted = list(spec.all_columns) + list(LINEAGE_COLUMNS)
    cols = []
    for name in wanted:
        if name in present:
            cols.append(F.col(name))
        elif name == "load_timestamp":
            cols.append(F.lit(None).cast("timestamp").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    extra = [F.col(c) for c in df.columns if c not in set(wanted)]
    return df.select(*cols, *extra)


def read_raw(spark: SparkSession, root: str, entity: str) -> DataFrame:
    spec = ENTITIES[entity]
    return align_raw(read_table(spark, root, spec.raw_table), spec)


class Tables:
    """Lazy handles on the input tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        apply_job_settings(spark)
        self.spark = spark
        self.root = root
        self._read: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The table's DataFrame, read (footers, schema) once per folder handle."""
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.root, name)
        return self._read[name]

    def raw(self, entity: str) -> DataFrame:
        key = f"raw:{entity}"
        if key not in self._read:
            self._read[key] = align_raw(self.table(ENTITIES[entity].raw_table), ENTITIES[entity])
        return self._read[key]

    @cached_property
    def customers_raw(self) -> DataFrame:
        return self.raw("customers")

    @cached_property
    def products_raw(self) -> DataFrame:
        return self.raw("products")

    @cached_property
    def stores_raw(self) -> DataFrame:
        return self.raw("stores")

    @cached_property
    def sales_raw(self) -> DataFrame:
        return self.raw("sales")

    @cached_property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @cached_property
    def processed_files(self) -> DataFrame:
        return self.table("processed_files")

    @cached_property
    def dq_rule_thresholds(self) -> DataFrame:
        return self.table("dq_rule_thresholds")

    def masters(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers_raw,
            "products": self.products_raw,
            "stores": self.stores_raw,
        }


class ChosenRows(Tables):
    """The same tables with only those raw rows that meet a condition on their lineage."""

    def __init__(self, tables: Tables, condition: Column):
        super().__init__(tables.spark, tables.root)
        self.all_rows = tables
        self.condition = condition

    def raw(self, entity: str) -> DataFrame:
        return self.all_rows.raw(entity).where(self.condition)
