"""Shared, lazily built stages of one warehouse folder.

A job asks for what it needs (tagged rows, history, dimensions, fact) and gets
a DataFrame plan; nothing runs until the job's result is written or collected,
so each job is one Catalyst plan that prunes what it does not use.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import history as hist
from ledgerlake.operators import quality, star
from ledgerlake.session import conf_value
from ledgerlake.sources.tables import Tables

# Business date the row rules compare dates with when the caller gives none;
# the session setting ``ledgerlake.as_of`` (yyyy-MM-dd) overrides it.
DEFAULT_AS_OF = dt.date(2026, 5, 1)


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    if isinstance(as_of, dt.date):
        return as_of
    text = as_of or conf_value(spark, "ledgerlake.as_of")
    return dt.date.fromisoformat(text) if text else DEFAULT_AS_OF


class Warehouse:
    """Plans for every stage derived from one folder of input tables."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date | str | None = None, tables: Tables | None = None):
        self.spark = spark
        self.root = root
        self.as_of = resolve_as_of(spark, as_of)
        self.tables = tables or Tables(spark, root)
        self._tagged: dict[str, DataFrame] = {}
        self._history: dict[str, DataFrame] = {}

    def tagged(self, entity: str) -> DataFrame:
        if entity not in self._tagged:
            self._tagged[entity] = quality.tag_entity(self.tables, entity, self.as_of)
        return self._tagged[entity]

    def history(self, entity: str) -> DataFrame:
        if entity not in self._history:
            self._history[entity] = hist.history_table(self.history_input(entity), entity)
        return self._history[entity]

    def history_input(self, entity: str) -> DataFrame:
        """Tagged rows with a key, those of one key together."""
        return quality.tag_entity(self.tables, entity, self.as_of, for_history=True)

    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        return {e: star.dimension(self.history(e), e) for e in ("customers", "products", "stores")}

    @cached_property
    def fact(self) -> DataFrame:
        return self.described_sales()

    def described_sales(self, *entities: str) -> DataFrame:
        """The sales fact with the attributes of these dimensions, from one join with each."""
        return star.fact_sales(self.history("sales"), self.dims, entities, self.tables.raw("sales"))
