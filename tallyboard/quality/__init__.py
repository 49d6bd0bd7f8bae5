"""Data quality checks that identify and explain dropped, duplicated and late-arriving records in the scorecard."""
