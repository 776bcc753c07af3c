"""Readers for the warehouse's Parquet tables and the landing folder."""

from ledgerlake.sources.tables import Tables, read_raw, read_table

__all__ = ["Tables", "read_raw", "read_table"]
