"""Corpus jobs with their production settings.

Most jobs take a SparkSession and a directory of Parquet tables. Jobs that also need labels or edits take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tallyboard import filesystem
from tallyboard.llm.decontamination import mark_contamination
from tallyboard.llm.embedding_dedup import group_similar_vectors
from tallyboard.llm.html_extraction import extract_main_text, fit_content_model
from tallyboard.llm.language import identify_language, identify_page_language
from tallyboard.llm.licenses import scan_licenses
from tallyboard.llm.mixing import MixtureConfig, assign_cyclic_weights, plan_mixture
from tallyboard.llm.sharding import assign_shards
from tallyboard.llm.simhash import group_near_duplicates
from tallyboard.llm.token_counts import TokenCounter, apply_edits, index_tokens
from tallyboard.llm.trigrams import fit_trigram_model
from tallyboard.llm.url_filter import ALLOW, BLOCK, fit_url_model, classify_urls
from tallyboard.operators.rows import union_by_name

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
MIN_COSINE = 0.93
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
SEED = 42
SOURCE_WEIGHTS = (5, 2, 1)
MIXTURE_CONFIG = MixtureConfig(budget_ratio=1.5, max_epochs=2, seed=SEED)
NUM_SHARDS = 8


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the corpus directory."""
    return spark.read.parquet(filesystem.join(corpus_dir, f"{name}.parquet"))


def classify_page_urls(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page by :data:`URL_RULES`, falling back to a tree model fitted to (``url``, ``blocked``)."""
    classified = classify_urls(
        pages, fit_url_model(labelled_urls, seed=SEED), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def extract_page_texts(pages: DataFrame, labelled_pages: DataFrame) -> DataFrame:
    """Return each page's main text and its length, using a model fitted to (``html``, ``main_text``)."""
    extracted = extract_main_text(pages, fit_content_model(labelled_pages))
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "confidence",
    )


def count_revised_tokens(
    documents: DataFrame, vocabulary: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after its ``edits``, and the characters re-encoded for the recount."""
    counter = TokenCounter(documents.sparkSession, vocabulary)
    indexed = index_tokens(documents, counter).withColumn("before", col("n_tokens"))
    return apply_edits(indexed, counter).select(
        "doc_id",
        col("before").alias("n_tokens"),
        col("n_tokens").alias("n_tokens_edited"),
        "reencoded_chars",
    )


def detect_document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's declared licenses, their most restrictive terms, and the matching sentence ids."""
    return scan_licenses(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "terms",
        array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def identify_corpus_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify the language of every document (``doc_id``) and every page (``page_id``).

    Existing document labels train the text model but are not used at inference, so incorrect labels can be corrected.
    Documents have no markup or URL, so their source is used as the host.
    """
    documents = read_table(spark, corpus_dir, "documents")
    model = fit_trigram_model(documents)
    doc_languages = identify_language(documents, model, host="source", keep=["doc_id"])
    page_languages = identify_page_language(
        read_table(spark, corpus_dir, "pages"), model, keep=["page_id"]
    )
    return union_by_name([doc_languages, page_languages]).select(
        "doc_id", "page_id", "language", "confidence", "accepted"
    )


def measure_benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and hash the matching item ids."""
    marked = mark_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def find_text_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    documents = read_table(spark, corpus_dir, "documents")
    grouped = group_near_duplicates(
        documents, SHINGLE_WORDS, MAX_BIT_DISTANCE, keep=["doc_id"]
    )
    return grouped.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def find_embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its component id, and whether to keep it."""
    return group_similar_vectors(
        read_table(spark, corpus_dir, "embeddings"),
        MIN_COSINE,
        seed=SEED,
        keep=["vec_id"],
    )


def build_source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the word count sampled from each document for the training mixture, with its source's size and target."""
    documents = read_table(spark, corpus_dir, "documents")
    plan = plan_mixture(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        MIXTURE_CONFIG,
        keep=["doc_id", "source"],
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def build_shard_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its size (including a separator byte) and checksum for verification.

    ``law`` records that shards are balanced by row count. They cannot be extended in place, so ``grown_shard`` is null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    documents = read_table(spark, corpus_dir, "documents").withColumns(
        {"size": length(text_bytes).cast("long") + 1, "text_crc32": crc32(text_bytes)}
    )
    sharded = assign_shards(
        documents, NUM_SHARDS, SEED, keep=["doc_id", "size", "text_crc32", "source"]
    )
    manifest = sharded.withColumns(
        {"law": lit("rows"), "grown_shard": lit(None).cast("int")}
    )
    return manifest.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "source"
    )
