"""Tests that the Bloom filter split preserves all rows and has no false negatives."""

from pyspark.sql.functions import xxhash64

from tallyboard.operators import sieve


def collect_candidate_ids(spark, predicate):
    key_hash = xxhash64("id").alias("digest")
    df = spark.range(3000).selectExpr("nullif(id, 0) AS id")
    splits = sieve.split_by_bloom_filter(
        df, key_hash, df.filter(predicate).select(key_hash)
    )
    candidate_ids, unmatched_ids = (
        sorted(value or 0 for (value,) in split_df.collect()) for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(3000))
    return candidate_ids


def test_bloom_filter_selects_matching_rows(spark):
    assert collect_candidate_ids(spark, "id IS NULL OR id % 100 = 0") == list(
        range(0, 3000, 100)
    )
    assert collect_candidate_ids(spark, "false") == []


def test_undersized_bloom_filter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORD_NUMBER_BITS", 1)
    assert set(collect_candidate_ids(spark, "id % 100 = 1")) > set(range(1, 3000, 100))
