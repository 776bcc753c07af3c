"""ledgerlake: a retail warehouse built from Spark DataFrame jobs.

Dated CSV drops of customers, products, stores and sales are validated,
loaded into all-string raw tables with lineage, checked against row rules,
quarantined, gated on thresholds, upserted into history tables and a star
schema, and served as KPI views, daily rollups and masked views.

Every transformation is a ``DataFrame -> DataFrame`` function; jobs in
``ledgerlake.jobs`` read Parquet tables from a folder and call them.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
