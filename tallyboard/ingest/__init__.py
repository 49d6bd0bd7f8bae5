"""File-based jobs: delivery validation, workbook ingestion and CSV exchange."""
