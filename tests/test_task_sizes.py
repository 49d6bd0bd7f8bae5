"""Test that per-task memory use and output size stay bounded as the input grows."""

import re
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession, functions as F

from tallyboard.ingest.jobs import load_uploads
from tallyboard.operators import sizing
from tallyboard.operators.skew import HOT_KEY_ROWS_SETTING
from tallyboard.profiling import associations, drift
from tallyboard.profiling.previews import preview
from tallyboard.quality import lineage, repairs
from tallyboard.scratch import materialize
from tallyboard.session import with_settings
from tallyboard.sinks.files import unpack_uploads
from tallyboard.sources import folders
from tallyboard.sources.catalog import ATTENDANCE, CLOSED_CASE_FILE, MAIL_MESSAGES
from tallyboard.sources.workbooks import decode_workbooks, get_file_statuses
from tests.compare import assert_rows_equal
from tests.sessions import LARGE_INPUT_CONF, settings
from tests.tables import day, add_ingestion_metadata, create_source_df
from tests.workbook_files import build_workbook, write_files


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100, raising=False)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def track_materialized_row_counts(module, monkeypatch):
    """Patch ``module.materialize`` and return a list that collects the row count of each file it writes."""
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.extend(
            pq.read_table(path).num_rows for path in materialized_df.inputFiles()
        )
        return materialized_df

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return row_counts


def test_drift_scales_partitions_with_input_without_changing_session_conf(
    spark, small_tasks, monkeypatch
):
    received_at_col = F.expr(
        "if(id < 2000, timestamp_ntz'2023-01-05', timestamp_ntz'2023-02-05')"
    ).alias("received_at")
    df = spark.range(4000).select(
        received_at_col, F.expr("string(id % 3000) AS code"), F.lit(1.0).alias("size")
    )
    materialized_counts = track_materialized_row_counts(drift, monkeypatch)
    conf_before = spark.conf.getAll
    february_values = (day("2023-02-01"), 0.0, 0.0)
    expected = [
        ("t", "code", *february_values, 1000, 0.5),
        ("t", "size", *february_values, 0, 0.0),
    ]
    assert_rows_equal(drift.profile_drift({"t": df}), expected)
    assert max(materialized_counts) < 300
    assert spark.conf.getAll == conf_before


def test_with_settings_isolates_overrides_and_inherits_session_conf(spark, tmp_path):
    session_conf = {
        "spark.checkpoint.dir": str(tmp_path),
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    session = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, session_conf
    )
    df = with_settings(session.range(1), {"spark.sql.shuffle.partitions": "3"})
    assert_rows_equal(df.select("id", F.current_timezone()), [(0, "Asia/Tokyo")])
    assert df.sparkSession.conf.get("spark.checkpoint.dir") == str(tmp_path)
    assert df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        SparkSession.getActiveSession().conf.get("spark.sql.shuffle.partitions") != "3"
    )


def test_workbooks_are_read_and_decoded_by_same_worker(spark, tmp_path):
    files = {
        "50% é/CLOSED CASE.xlsx": build_workbook([CLOSED_CASE_FILE.headers]),
        "_b/CLOSED CASE.xlsx": b"",
    }
    decoded_df = decode_workbooks(
        load_uploads(spark, write_files(tmp_path, files)), [CLOSED_CASE_FILE]
    )
    assert_rows_equal(
        get_file_statuses(decoded_df).select("src_file", "status"),
        zip(files, ("ok", "unreadable")),
    )
    plan = decoded_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall("MapInArrow|EvalPython|file_bytes", plan) == ["MapInArrow"]


def corrected_cramers_v(x, y):
    observed = pd.crosstab(x, y).to_numpy()
    n_minus_one = observed.sum() - 1
    dof = np.array(observed.shape) - 1
    phi_squared = (observed**2 / np.outer(observed.sum(1), observed.sum(0))).sum() - 1
    return float(
        np.sqrt(
            max(phi_squared - dof.prod() / n_minus_one, 0)
            / (dof - dof**2 / n_minus_one).min()
        )
    )


@pytest.mark.parametrize("hot_key_rows", ["100", "100000"])
def test_associations_are_exact_without_materializing_high_cardinality_crosstabs(
    spark, monkeypatch, hot_key_rows
):
    df = spark.range(3000).selectExpr(
        "string(id % 4) AS queue",
        "if(id % 7 = 0, NULL, string(id % 1000)) AS code",
        "string(id % 10) AS owner",
    )
    pdf = df.toPandas().fillna("null")
    expected = [
        ("t", a, b, corrected_cramers_v(pdf[a], pdf[b]))
        for a, b in combinations(pdf, 2)
    ]
    materialized_counts = track_materialized_row_counts(associations, monkeypatch)
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        assert_rows_equal(
            associations.compute_associations({"alone": df.select("code"), "t": df}),
            expected,
        )
    assert sum(materialized_counts) < 100


def test_archive_is_unpacked_in_small_batches(spark, tmp_path, monkeypatch):
    original_write_files = folders.write_files

    def write_with_size_limit(batches, uri):
        for batch in batches:
            if batch.nbytes > 2 * 2**20:
                raise MemoryError(f"{batch.nbytes} bytes at once")
            yield from original_write_files([batch], uri)

    monkeypatch.setattr(folders, "write_files", write_with_size_limit)
    archive_df = spark.range(0, 100, 1, 1).selectExpr(
        "string(id) AS src_file", "binary(repeat('x', 99999)) AS file_bytes"
    )
    unpack_uploads(archive_df, str(tmp_path))
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [99999] * 100


def most_rows_limited(plan):
    """Return the largest input row count of any WindowGroupLimit in an executed plan; all those rows are sorted."""
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    row_counts = [0, *map(most_rows_limited, children)]
    if plan.nodeName() == "WindowGroupLimit":
        input_node = children[0]
        while not input_node.metrics().contains("numOutputRows"):
            input_node = input_node.children().head()
        row_counts.append(input_node.metrics().apply("numOutputRows").value())
    return max(row_counts)


@pytest.mark.parametrize(
    ("split_by", "ends"),
    [
        (None, {"": (1022, 51_200, 51_201)}),
        ("feed", {"0": (1022, 51_198, 51_200), None: (1023, 51_199, 51_201)}),
    ],
)
def test_preview_sorts_only_rows_near_head_and_tail(spark, split_by, ends):
    df = spark.range(1022, 51_202).selectExpr(
        "'a' AS src_file",
        "id AS src_row",
        "timestamp_ntz'2023-01-05' AS received_at",
        "string(nullif(id % 2, 1)) feed",
    )
    positions = [("head", 1), ("tail", 1), ("tail", 2)]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        preview_df = preview(df, 1, 2, split_by).select(
            "source_part", "source_end", "line_no", "src_row"
        )
        assert_rows_equal(
            preview_df,
            [
                (group, *position, row)
                for group, rows in ends.items()
                for position, row in zip(positions, rows)
            ],
        )
        assert most_rows_limited(preview_df._jdf.queryExecution().executedPlan()) < 5000


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(index))
        for index in range(plan.children().size())
    )


def test_preview_shuffles_only_head_and_tail_with_auto_broadcast_disabled(spark):
    df = spark.range(50_000).selectExpr(
        "'a' AS src_file",
        "id AS src_row",
        "timestamp_ntz'2023-01-05' AS received_at",
        "string(nullif(id % 2, 1)) feed",
    )
    with settings(spark, {**LARGE_INPUT_CONF, "spark.sql.adaptive.enabled": "false"}):
        preview_df = preview(df, 1, 1, "feed").select(
            "source_part", "source_end", "src_row"
        )
        assert_rows_equal(
            preview_df,
            [
                ("0", "head", 0),
                ("0", "tail", 49_998),
                (None, "head", 1),
                (None, "tail", 49_999),
            ],
        )
        assert (
            0
            < count_shuffled_rows(preview_df._jdf.queryExecution().executedPlan())
            < 100
        )


def test_lineage_aggregation_scales_partitions_with_input(spark, small_tasks):
    metric_key_exprs = (
        "date'2023-01-05' AS work_date",
        "string(id % 2000) AS login",
        "'total' AS metric",
    )
    lineage_df = spark.range(4000).selectExpr(
        *metric_key_exprs, "'a' AS src_file", "id AS src_row", "1d AS worth"
    )
    totals_df = lineage.aggregate_by_file(materialize(lineage_df))
    assert_rows_equal(
        totals_df.select("contributions", "amount", "first_row"),
        [(2, 2.0, row) for row in range(2000)],
    )
    assert (
        totals_df.groupBy(F.spark_partition_id().alias("task"))
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100
    )


def test_only_duplicate_candidates_are_joined_on_content(spark, monkeypatch):
    mail_rows = [("FR", None, "adt_a", str(i)) for i in range(200)]
    # Hashing skips nulls, so these two distinct rows have the same hash.
    colliding_rows = [("FR", None, "x", None), ("FR", None, None, "x")]
    input_rows = add_ingestion_metadata(
        [*mail_rows, mail_rows[1], colliding_rows[0]], "z", "2023-01-01"
    ) + add_ingestion_metadata([mail_rows[0], colliding_rows[1]], "a", "2023-01-02")
    original_join = repairs.balanced_join
    join_input_counts = []

    def join_spy(left, right, keys, *args):
        if keys == ["content"]:
            join_input_counts.append(left.count())
        return original_join(left, right, keys, *args)

    monkeypatch.setattr(repairs, "balanced_join", join_spy)
    repaired = repairs.RepairedSource.of(
        MAIL_MESSAGES, create_source_df(spark, "mail_messages", input_rows), None
    )
    assert_rows_equal(
        repaired.log().select("src_file", "src_row", "repair"), [("a", 1, "resent")]
    )
    assert repaired.rows().count() == len(input_rows) - 1
    assert join_input_counts == [6]


@pytest.mark.parametrize(
    ("source", "sound", "faulty", "mends"),
    [
        (
            MAIL_MESSAGES,
            [("FR", None, "a", str(case_id)) for case_id in range(200)],
            ("FR", None, "a", "7"),
            ["resent"],
        ),
        (
            ATTENDANCE,
            [("2022-11-25", "Anne Martin", 7.0, None, None)] * 200,
            ("25/11/2022", "Ane Martin", 7.0, None, None),
            ["date", "name"],
        ),
    ],
    ids=["export", "sheet"],
)
def test_repair_does_not_shuffle_or_materialize_valid_rows(
    spark, monkeypatch, source, sound, faulty, mends
):
    source_df = create_source_df(
        spark,
        source.name,
        add_ingestion_metadata(sound, "a", "2023-01-01")
        + add_ingestion_metadata([faulty], "b", "2023-01-02"),
    )
    materialized_counts = track_materialized_row_counts(repairs, monkeypatch)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        repaired = repairs.RepairedSource.of(
            source, source_df, spark.sql("SELECT 'anne martin' AS agent")
        )
        assert_rows_equal(
            repaired.log().select("src_file", "repair"),
            [("b", repair_type) for repair_type in mends],
        )
        repaired_df = repaired.rows()
        assert len(repaired_df.collect()) == 201 - mends.count("resent")
        assert (
            count_shuffled_rows(repaired_df._jdf.queryExecution().executedPlan()) == 0
        )
    assert sum(materialized_counts) < 10
