import random
from collections import Counter

import pyarrow.parquet as pq

from tallyboard.llm import sharding
from tallyboard.llm.sharding import assign_shards, write_shards
from tallyboard.scratch import materialize
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    collect_records,
    with_conflicting_columns,
)


def index_by_shard_slot(rows):
    return {(row["shard"], row["slot"]): (row["doc_id"], row["source"]) for row in rows}


def test_shards_are_balanced_with_contiguous_slots_and_proportional_sources(
    spark, monkeypatch
):
    rng = random.Random(1)
    sources = rng.choices(["hot", "b", "c", None], [10, 4, 1, 2], k=800)
    rows = [
        (doc_id, rng.choice([None, "", "text"]), None, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, "repeated", None, "hot")] * 202 + [
        (900, "long " * 100_000, None, "single")
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "shard", "position"
    )
    assignments = collect_records(assign_shards(docs_df, 8, seed=1))
    assert_columns_preserved(assignments)

    source_totals = Counter(row[3] for row in rows)
    for shard in range(8):
        shard_rows = [row for row in assignments if row["shard"] == shard]
        assert len(shard_rows) in (125, 126) and sorted(
            row["slot"] for row in shard_rows
        ) == list(range(len(shard_rows)))
        source_counts = Counter(row["source"] for row in shard_rows)
        assert all(
            abs(source_counts[source] - total / 8) < 2
            for source, total in source_totals.items()
        )
        assert 10 < sum(row["doc_id"] is None for row in shard_rows) < 45

    monkeypatch.setattr(sharding, "ROWS_PER_SLICE", 16)
    assert len(assignments) == len(rows)
    assert index_by_shard_slot(
        collect_records(assign_shards(materialize(docs_df.repartition(3)), 8, seed=1))
    ) == index_by_shard_slot(assignments)
    assert index_by_shard_slot(
        collect_records(assign_shards(docs_df, 8, seed=2))
    ) != index_by_shard_slot(assignments)


def test_sources_interleave_by_fractional_rank_and_are_written_in_that_order(
    spark, tmp_path
):
    docs_df = create_documents_df(
        spark,
        [(doc_id, "same", None, source) for doc_id, source in enumerate("aaaabbcc")],
    )
    write_shards(assign_shards(docs_df, 2), str(tmp_path / "shards"))
    for shard in (0, 1):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            source
            for file in files
            for source in pq.read_table(file)["source"].to_pylist()
        ] == list("abca")


def test_fewer_rows_than_shards(spark):
    assignments = collect_records(
        assign_shards(create_documents_df(spark, [(1, "a"), (2, "b"), (3, "c")]), 8)
    )
    assert len({row["shard"] for row in assignments}) == 3 and {
        row["slot"] for row in assignments
    } == {0}
    assert assign_shards(create_documents_df(spark, []), 8).count() == 0
