"""Output sinks: snapshots by run date, CSV exports for BI tools, and tables that support batch merges."""
