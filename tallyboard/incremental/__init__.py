"""Incremental updates to stored tables from new, late-arriving and corrected deliveries."""
