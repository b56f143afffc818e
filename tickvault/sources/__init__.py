"""Readers for landed tables (batch) and landed files (streams)."""

from tickvault.sources.tables import Tables, raw_table_scan, seed_csv_load, spread, table_path

__all__ = ["Tables", "raw_table_scan", "seed_csv_load", "spread", "table_path"]
