"""Read CSV exports, with or without an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# UTF-8 with a header row. Embedded quotes are doubled; there is no other escaping and no whitespace trimming.
DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def scan_csv_text(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read CSV with a header row, treating every column as a string; empty fields become null."""
    return spark.read.options(**{**DIALECT, "multiLine": "true", **options}).csv(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV with a header row. ``schema`` must match the header and every field; if omitted, types are inferred.

    Multiline parsing makes a file unsplittable, so pass ``multiLine="false"`` for large files without quoted
    line breaks.
    """
    reader = spark.read.options(**{**DIALECT, "multiLine": "true", **options})
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(path, schema=schema, enforceSchema=False, mode="FAILFAST")
