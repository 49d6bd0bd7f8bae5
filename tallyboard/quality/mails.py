"""Duplicate ticket checks and file previews for the mail export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, lit, row_number

from tallyboard.functions.text import normalize_key
from tallyboard.operators.columns import move_keys_first
from tallyboard.operators.ordering import FILE_ORDER, top_k, top_k_per_group
from tallyboard.operators.rows import filter_equals, union_by_name
from tallyboard.profiling.completeness import find_duplicate_keys

TICKET_KEY = ("numero_requete", "cree_par")
MAIL_COLUMNS = (*FILE_ORDER, "date_message", "cree_par", "numero_requete")


def find_duplicate_tickets(mails: DataFrame, market: str) -> DataFrame:
    """Return a market's mails with a duplicate (case number, author) key, compared without normalization."""
    return find_duplicate_keys(
        filter_equals(mails, "market", market).select(*MAIL_COLUMNS), TICKET_KEY
    )


def first_duplicate_tickets(mails: DataFrame, market: str, k: int) -> DataFrame:
    """Return the first ``k`` rows of :func:`find_duplicate_tickets`, sorted by case number and then file order."""
    duplicates = find_duplicate_tickets(mails, market).select(
        *TICKET_KEY, "date_message", *FILE_ORDER
    )
    return top_k(
        duplicates, ["numero_requete", *FILE_ORDER], k, position="sort_position"
    )


def count_duplicate_tickets(mails: DataFrame) -> DataFrame:
    """Count duplicate ticket mails per market, both before and after normalizing the author."""
    return (
        mails.groupBy("market", *TICKET_KEY)
        .agg(count("*").alias("rows"))
        .groupBy("market", "numero_requete", normalize_key("cree_par"))
        .agg(
            F.sum("rows").alias("rows"),
            count("*").alias("spellings"),
            count_if(col("rows") > 1).alias("repeated"),
        )
        .groupBy("market")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("repeated").alias("repeated_keys"),
            F.sum(col("rows") - col("spellings")).alias("extra_rows"),
            F.sum(col("rows") - 1).alias("extra_rows_cleaned"),
        )
    )


def get_file_head_and_tail(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows of each file, numbering the head and tail separately in file order."""
    heads = top_k_per_group(df, ["src_file"], [asc("src_row")], n, "line_no")
    tails = top_k_per_group(
        df, ["src_file"], [desc("src_row")], n, "line_no"
    ).withColumn(
        "line_no", row_number().over(Window.partitionBy("src_file").orderBy("src_row"))
    )
    preview = union_by_name(
        [
            heads.withColumn("file_end", lit("head")),
            tails.withColumn("file_end", lit("tail")),
        ]
    )
    return move_keys_first(preview, ["src_file", "file_end", "line_no"])
