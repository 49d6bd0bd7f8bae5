"""Tests for the corpus jobs and each pipeline stage, using the sample tables."""

import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyboard.llm import jobs, sql
from tallyboard.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    get_executed_plan,
    collect_records,
    with_conflicting_columns,
)
from tests.sessions import settings


def read_parquet_table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def test_benchmark_overlap_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, read_parquet_table(medium_dir, name))
        expected = connection.sql(sql.BENCHMARK_OVERLAP).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows_equal(jobs.measure_benchmark_overlap(spark, medium_dir), expected)


def test_shard_manifest_covers_every_document(spark, small_dir):
    encoded_texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_parquet_table(small_dir, "documents").to_pylist()
    }
    manifest_df = jobs.build_shard_manifest(spark, small_dir).select(
        "doc_id", "size", "text_crc32", "law", "grown_shard"
    )
    assert_rows_equal(
        manifest_df,
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
            for doc_id, text in encoded_texts.items()
        ],
    )


def test_detects_exactly_the_documents_with_license_notices(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_table(medium_dir, "documents").to_pylist()
    }
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if "ed under " in text or "All rights reserved" in text
    }
    detected_ids = {
        row["doc_id"]
        for row in collect_records(jobs.detect_document_licenses(spark, medium_dir))
        if row["terms"]
    }
    assert expected_ids and detected_ids == expected_ids


def test_each_stage_handles_injected_documents_and_preserves_valid_rows(
    spark, small_dir, tmp_path
):
    corpus = read_parquet_table(small_dir, "documents")
    longest_text = max(corpus["text"].to_pylist(), key=len)
    benchmark_text = read_parquet_table(small_dir, "benchmark")["text"][0].as_py()
    # Synthetic documents: three with no known language, an exact duplicate, a near-duplicate and a benchmark item.
    injected_texts = {
        1000: None,
        1001: "12 34",
        1002: "совсем другой язык",
        1003: longest_text,
        1004: f"{longest_text} x",
        1005: benchmark_text,
    }
    injected_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()],
        corpus.schema,
    )
    pq.write_table(
        pa.concat_tables([corpus, injected_table, corpus.slice(0, 5)]),
        tmp_path / "documents.parquet",
    )

    docs_df = with_conflicting_columns(
        jobs.read_table(spark, str(tmp_path), "documents")
    )
    input_dtypes = docs_df.dtypes
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, small_dir))
        id_counts_by_stage.append(
            Counter(row["doc_id"] for row in collect_records(docs_df))
        )
    language_filtered, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage

    assert language_filtered.keys() & injected_texts == {1003, 1004, 1005} and len(
        language_filtered
    ) >= len(corpus)
    assert (
        deduplicated.keys() & injected_texts == {1005}
        and set(deduplicated.values()) == {1}
        and len(deduplicated) > 0.9 * len(corpus)
    )
    contaminated_ids = {
        row["doc_id"]
        for row in collect_records(jobs.measure_benchmark_overlap(spark, small_dir))
        if row["contaminated"]
    }
    assert decontaminated.keys() == deduplicated.keys() - contaminated_ids - {1005}
    assert mixed.keys() <= decontaminated.keys() and set(mixed.values()) == {1, 2}
    assert sharded == mixed and docs_df.columns[-2:] == ["shard", "slot"]
    assert_columns_preserved(collect_records(docs_df))


def test_pipeline_handles_empty_corpus(spark, small_dir, tmp_path):
    for name in ("documents", "benchmark"):
        pq.write_table(
            read_parquet_table(small_dir, name).slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_failed_pipeline_resumes_from_checkpoint_unless_input_changed(
    spark, small_dir, tmp_path, monkeypatch
):
    corpus_dir = str(tmp_path)
    work_dir = str(tmp_path / "work")
    stage_calls = []
    for name in ("documents", "benchmark"):
        pq.write_table(
            read_parquet_table(small_dir, name).slice(0, 10),
            tmp_path / f"{name}.parquet",
        )

    def passthrough_stage(spark, docs_df, sf_dir):
        stage_calls.append("keep")
        return docs_df

    def fail_once_sharding_stage(spark, docs_df, sf_dir):
        stage_calls.append("place")
        if stage_calls.count("place") == 1:
            raise ConnectionError("stopped")
        return docs_df.selectExpr("*", "0 AS shard", "doc_id AS slot")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("keep", passthrough_stage), ("place", fail_once_sharding_stage)],
    )
    argv = [corpus_dir, str(tmp_path / "shards"), "--work-dir", work_dir]
    with pytest.raises(ConnectionError):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert (
        stage_calls == ["keep", "place", "place"]
        and len(pq.read_table(tmp_path / "shards")) == 10
    )
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)

    pq.write_table(
        read_parquet_table(small_dir, "documents").slice(0, 4),
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, corpus_dir, work_dir).count() == 4


def test_stages_do_not_materialize_text_and_shuffle_it_at_most_once(spark, small_dir):
    docs_df = jobs.read_table(spark, small_dir, "documents")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        for _, stage in corpus_pipeline.STAGES:
            plan_parts = get_executed_plan(stage(spark, docs_df, small_dir)).partition(
                "documents.parquet"
            )
            assert plan_parts[1] and plan_parts[0].count("Exchange") <= 1
