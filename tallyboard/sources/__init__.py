"""Readers for the source exports: ingested Parquet tables, spreadsheet files and CSV."""
