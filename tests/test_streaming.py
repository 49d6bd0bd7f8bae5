"""Streams across batch boundaries, stops and restarts."""

import os
import time
import uuid
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tallyboard import scratch
from tallyboard.operators.literals import literal_table
from tallyboard.sinks.merge_table import MergeTable
from tallyboard.sources.catalog import CLOSED_CASE_FILE
from tallyboard.streaming import jobs, sql
from tallyboard.streaming.base import Feed
from tallyboard.streaming.cases import (
    CaseStatusStream,
    ClosedCaseUploadStream,
    ClosingAnswerStream,
)
from tallyboard.streaming.mails import (
    MailDedupStream,
    MailSessionStream,
    MailVolumeStream,
)
from tallyboard.streaming.satisfaction import (
    PAGE_ROWS,
    TeamSatisfactionStream,
    UnresolvedAlertStream,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.sessions import run_checks_concurrently
from tests.tables import (
    at,
    day,
    get_file_mtimes,
    add_ingestion_metadata,
    create_source_df,
)
from tests.test_sql_agreement import SQL_BY_JOB
from tests.workbook_files import build_workbook, write_files


@pytest.fixture
def make(spark, tmp_path):
    return lambda job_type, *more: job_type(
        spark, str(tmp_path / "inbox"), str(tmp_path / "job"), *more
    )


def run_stream_with_tables(job, *tables):
    job.deliver(
        *(
            create_source_df(job.spark, source.name, rows)
            for source, rows in zip(job.sources, tables)
        )
    )
    query = job.start()
    query.awaitTermination()
    return query


def get_state_row_counts(query):
    (store,) = query.lastProgress.stateOperators
    return store.numRowsTotal, store.numRowsUpdated


def run_with_crash_before_commit(job, table, *tables):
    """Lose the job just before it commits to ``table``, then start it again."""
    replace = MergeTable.replace

    def stopping(self, *arguments):
        if self is table:
            raise ConnectionError("stopped")
        replace(self, *arguments)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergeTable, "replace", stopping)
        run_stream_with_tables(job, *tables)
    job.start().awaitTermination()


def make_mail_rows(times, received):
    return add_ingestion_metadata(
        [("FR", sent and at(sent), "ADT_A", "T") for sent in times],
        f"{received}.xlsx",
        received,
    )


def test_counts_and_late_rows_survive_a_stop_between_their_commits(make):
    job = make(MailVolumeStream)
    run_stream_with_tables(job, make_mail_rows(["2023-01-02 12:00"], "2023-01-03"))
    run_with_crash_before_commit(
        job,
        job.table,
        make_mail_rows(["2023-01-02 12:00", "2023-01-02 11:59:59"], "2023-01-09 12:00"),
    )
    assert_rows_equal(job.result(), [(day("2023-01-02"), "adt_a", 0, 2)])
    assert_rows_equal(
        job.too_late.read().select("date_message"), [(at("2023-01-02 11:59:59"),)]
    )


def test_a_mail_sent_again_a_year_later_is_dropped(make):
    job = make(MailDedupStream)
    run_stream_with_tables(
        job, make_mail_rows(["2023-01-02 12:00", None], "2023-01-03")
    )
    run_stream_with_tables(job, make_mail_rows(["2023-01-02 12:00"], "2024-01-03"))
    assert_rows_equal(
        job.result(), [("FR", at("2023-01-02 12:00"), "adt_a", "T", at("2023-01-03"))]
    )
    assert job.undated.read().count() == 1


def test_mails_of_new_days_are_not_staged_for_a_lookup(make, monkeypatch):
    job = make(MailDedupStream)
    materialize = scratch.materialize
    staged = []

    def recording(df):
        table = materialize(df)
        staged.append(table.count())
        return table

    run_stream_with_tables(job, make_mail_rows(["2023-01-02 12:00"], "2023-01-03"))
    monkeypatch.setattr(scratch, "materialize", recording)
    run_stream_with_tables(
        job,
        make_mail_rows(
            ["2023-01-02 12:00", None, *(f"2023-01-03 12:{n:02d}" for n in range(50))],
            "2023-01-04",
        ),
    )
    assert (job.result().count(), job.undated.read().count()) == (51, 1)
    assert staged == [2]


def test_copies_with_null_keys_or_earlier_arrivals_are_dropped_and_undated_rows_survive_a_stop(
    make,
):
    job = make(MailDedupStream)
    noon = at("2023-01-02 12:00")
    later = at("2023-01-05 12:00")
    blank = ("FR", noon, None, None)
    undated = ("FR", None, "ADT_A", "T")
    run_stream_with_tables(job, add_ingestion_metadata([blank], received="2023-01-10"))
    earlier = add_ingestion_metadata(
        [blank, undated, ("FR", noon, " ", None), ("FR", later, None, None)],
        "earlier.xlsx",
        "0001-01-01",
    )
    run_with_crash_before_commit(
        job,
        job.undated,
        [*earlier, *earlier, (None, None, None, None, noon, None, None)],
    )
    run_stream_with_tables(job, [])
    first = at("0001-01-01")
    added = [
        ("FR", noon, "", None, first),
        ("FR", later, None, None, first),
        (None, noon, None, None, None),
    ]
    assert_rows_equal(job.result(), [(*blank, at("2023-01-10")), *added])
    assert_rows_equal(job.undated.read(), 2 * [earlier[1]])


def test_a_late_mail_joins_two_sessions_stored_in_different_weeks(make):
    job = make(MailSessionStream)
    run_stream_with_tables(
        job,
        make_mail_rows(
            ["2023-01-08 23:40", "2023-01-09 00:40", "2023-01-09 01:10:01"],
            "2023-01-10",
        ),
    )
    assert job.result().count() == 3
    run_stream_with_tables(job, make_mail_rows(["2023-01-09 00:10"], "2023-01-12"))
    last = at("2023-01-09 01:10:01")
    assert_rows_equal(
        job.result(),
        [
            ("adt_a", at("2023-01-08 23:40"), at("2023-01-09 00:40"), 3),
            ("adt_a", last, last, 1),
        ],
    )


def test_an_older_closing_moves_the_first_date_but_not_the_status(make):
    job = make(CaseStatusStream)
    newer, older = at("2023-01-20"), at("2022-12-01")
    run_stream_with_tables(
        job,
        add_ingestion_metadata(
            [("closed", newer, None, " Spam", "1", None)], received="2023-01-21"
        ),
    )
    run_stream_with_tables(
        job,
        add_ingestion_metadata(
            [("closed", older, "adt_a", "Fermée", "1", None)], "late.xlsx", "2023-01-25"
        ),
    )
    assert_rows_equal(job.result(), [("1", "Spam", None, older, newer, 2)])


def test_an_answer_waits_a_year_for_its_closing_in_the_week_before(make):
    job = make(ClosingAnswerStream)
    friday = at("2023-01-06 12:00")
    monday = at("2023-01-09 12:00")
    run_stream_with_tables(
        job,
        [],
        add_ingestion_metadata(
            [(monday, None, None, None, 1.0, "1", None)], "answers.xlsx"
        ),
    )
    closings = [
        ("closed", when, "ADT_A", None, "1", None)
        for when in (friday, at("2023-01-06 11:59:59"))
    ]
    run_with_crash_before_commit(
        job, job.table, add_ingestion_metadata(closings, "late.xlsx", "2024-01-10"), []
    )
    run_stream_with_tables(
        job,
        add_ingestion_metadata(
            [("closed", friday, None, None, "2", None)], "other.xlsx", "2024-01-11"
        ),
        [],
    )
    assert_rows_equal(
        job.result(),
        [("late.xlsx", 1, "answers.xlsx", 1, "1", "adt_a", 72 * 3600, 1.0)],
    )


def test_a_late_answer_corrects_every_window_that_holds_its_day(spark, make):
    job = make(
        TeamSatisfactionStream,
        literal_table(spark, [("adt_a", "nord")], "login string, equipe string"),
        2,
    )
    run_stream_with_tables(
        job,
        add_ingestion_metadata(
            [(at("2023-02-01 23:59"), "adt_a", "E-mail", 5.0, None, None, None)]
        ),
    )
    run_with_crash_before_commit(
        job,
        job.table,
        add_ingestion_metadata(
            [(at("2023-01-31"), "ADT_A", "E-mail", 2.0, 1.0, None, None)]
        ),
    )
    expected = [
        ("2023-01-30", 1, 2.0, 1.0),
        ("2023-01-31", 2, 3.5, 1.0),
        ("2023-02-01", 1, 5.0, None),
    ]
    assert_rows_equal(
        job.result(), [("nord", day(start), *figures) for start, *figures in expected]
    )


def test_runs_of_unsolved_answers_continue_across_batches_and_stops(make):
    def answers(scores, received):
        return add_ingestion_metadata(
            [(None, "adt_a", None, None, score, None, None) for score in scores],
            received,
            received,
        )

    job = make(UnresolvedAlertStream)
    run_stream_with_tables(job, answers([1.0, 0.0], "2023-01-01"))
    run_with_crash_before_commit(
        job, job.table, answers([0.0, None, 0.0], "2023-01-02")
    )
    run_stream_with_tables(
        job, answers([0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0], "2023-01-03")
    )
    first, second, third = (at(f"2023-01-0{n}") for n in (1, 2, 3))
    assert_rows_equal(
        job.result(),
        [
            ("adt_a", 1, "2023-01-02", 3, second, first),
            ("adt_a", 2, "2023-01-03", 7, third, third),
        ],
    )


def test_a_batch_writes_only_its_own_logins_and_the_others_keep_their_runs(make):
    def unsolved(logins, received):
        return add_ingestion_metadata(
            [(None, login, None, None, 0.0, None, None) for login in logins],
            received,
            received,
        )

    job = make(UnresolvedAlertStream, 2)
    run_stream_with_tables(
        job, unsolved([f"adt_{number}" for number in range(300)], "2023-01-01")
    )
    assert get_state_row_counts(
        run_stream_with_tables(job, unsolved(["adt_7"], "2023-01-02"))
    ) == (300, 1)
    run_stream_with_tables(job, unsolved(["adt_7", "adt_8"], "2023-01-03"))
    alerts = job.result().select("login", "alert_no", "src_file", "run_started_at")
    assert_rows_equal(
        alerts,
        [
            ("adt_7", 1, "2023-01-02", at("2023-01-01")),
            ("adt_8", 1, "2023-01-03", at("2023-01-01")),
        ],
    )


def test_faulty_uploads_are_quarantined_once_and_the_stream_goes_on(make):
    job = make(ClosedCaseUploadStream)
    closed = at("2023-01-02 10:00")
    sound = build_workbook([CLOSED_CASE_FILE.headers, (closed, "adt_a", "Spam")])

    def uploads(**contents):
        return [
            (f"{site}/{CLOSED_CASE_FILE.file_name}", closed, content)
            for site, content in contents.items()
        ]

    run_stream_with_tables(
        job,
        [
            *uploads(a=sound, cut=sound[:100], empty=b""),
            ("a/MAILS ARCHIVES.xlsx", closed, sound),
        ],
    )
    run_with_crash_before_commit(
        job, job.table, uploads(b=sound, headless=build_workbook([("Statut",)]))
    )
    assert_rows_equal(job.result(), [(closed.date(), "adt_a", 0, 0, 0, 2, 2)])
    assert_rows_equal(
        job.quarantine.read().select("status"),
        [("unreadable",), ("unreadable",), ("bad_header",)],
    )


def test_one_batch_gives_what_several_give_and_is_not_landed_twice(
    spark, awkward_dir, tmp_path
):
    assert_matches_sql(
        jobs.backfill(spark, "mail_sessions", awkward_dir, str(tmp_path), batches=1),
        sql.MAIL_SESSIONS,
        awkward_dir,
    )
    written = get_file_mtimes(tmp_path)
    again = jobs.backfill(spark, "mail_sessions", awkward_dir, str(tmp_path))
    assert_matches_sql(again, sql.MAIL_SESSIONS, awkward_dir)
    assert get_file_mtimes(tmp_path) == written


@pytest.fixture(scope="module")
def resumed(request, spark, medium_dir, tmp_path_factory):
    """Each entry point is lost at its first commit of the second batch, and then called again."""
    replace = MergeTable.replace
    stopped = set()
    root = tmp_path_factory.mktemp("resumed")

    def stopping(table, batch, *arguments):
        replace(table, batch, *arguments)
        job = Path(table.folder).parent
        if batch == "backfill-1" and job.is_relative_to(root) and job not in stopped:
            stopped.add(job)
            raise ConnectionError("stopped")

    def check(job):
        folder = str(root / job.__name__)
        with pytest.raises(StreamingQueryException):
            job(spark, medium_dir, folder)
        with pytest.raises(FileNotFoundError, match="unfinished"):
            jobs.follow(spark, job.__name__.removeprefix("stream_"), medium_dir, folder)
        if job in SQL_BY_JOB:
            assert_matches_sql(
                job(spark, medium_dir, folder), SQL_BY_JOB[job], medium_dir
            )
        else:
            assert_rows_equal(
                job(spark, medium_dir, folder),
                collect_sorted_rows(job(spark, medium_dir)),
            )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(MergeTable, "replace", stopping)
        return run_checks_concurrently(request, check)


@pytest.mark.parametrize(
    "job", [getattr(jobs, f"stream_{name}") for name in jobs.JOBS], ids=jobs.JOBS
)
def test_every_entry_point_resumes_after_a_stop(resumed, job):
    resumed[job].result()


def test_a_backfill_that_is_stopped_from_outside_is_not_taken_for_finished(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StreamingQuery, "awaitTermination", StreamingQuery.stop)
        jobs.backfill(spark, "mail_sessions", awkward_dir, str(tmp_path), batches=1)
    again = jobs.backfill(spark, "mail_sessions", awkward_dir, str(tmp_path))
    assert_matches_sql(again, sql.MAIL_SESSIONS, awkward_dir)


def test_a_backfill_resumes_when_a_batch_was_absorbed_but_not_recorded(
    spark, awkward_dir, tmp_path, monkeypatch
):
    await_termination = StreamingQuery.awaitTermination

    def lost_afterwards(query):
        await_termination(query)
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StreamingQuery, "awaitTermination", lost_afterwards)
        jobs.backfill(spark, "mail_sessions", awkward_dir, str(tmp_path), batches=2)
    again = jobs.backfill(spark, "mail_sessions", awkward_dir, str(tmp_path))
    assert_matches_sql(again, sql.MAIL_SESSIONS, awkward_dir)


def test_following_continues_a_backfill_without_counting_twice(spark, tmp_path):
    exports = str(tmp_path / "in")
    output = str(tmp_path / "out")

    def arrive(received):
        rows = create_source_df(
            spark, "mail_messages", make_mail_rows(["2023-01-02 12:00"], received)
        )
        rows.write.mode("append").parquet(f"{exports}/mail_messages.parquet")

    arrive("2023-01-04")
    jobs.backfill(spark, "mail_volume", exports, output, batches=1)
    arrive("2023-01-03")
    arrive("2023-01-05")
    jobs.follow(spark, "mail_volume", exports, output).awaitTermination()
    assert_rows_equal(
        jobs.current_result(spark, "mail_volume", exports, output),
        [(day("2023-01-02"), "adt_a", 0, 3)],
    )


def test_old_and_hidden_uploads_are_counted_once(spark, tmp_path):
    uploads = tmp_path / "in"
    output = str(tmp_path / "out")
    closed = at("2023-01-02 10:00")

    def upload(**days_old):
        for site, days in days_old.items():
            file = uploads / site / CLOSED_CASE_FILE.file_name
            file.parent.mkdir(parents=True)
            file.write_bytes(
                build_workbook([CLOSED_CASE_FILE.headers, (closed, "adt_a", "Spam")])
            )
            os.utime(file, (time.time() - days * 86_400,) * 2)
        jobs.follow(spark, "workbook_arrivals", str(uploads), output).awaitTermination()

    upload(fresh=0, _lyon=0)
    upload(copied=30)
    assert (
        jobs.current_result(spark, "workbook_arrivals", str(uploads), output)
        .first()
        .total
        == 3
    )


def make_closed_case_files(*sites):
    content = build_workbook(
        [CLOSED_CASE_FILE.headers, (at("2023-01-02 10:00"), "adt_a", "Spam")]
    )
    return {f"{site}/{CLOSED_CASE_FILE.file_name}": content for site in sites}


def test_the_checkpoint_of_an_upload_stream_does_not_grow_with_the_files(make):
    job = make(ClosedCaseUploadStream)
    write_files(Path(job.inbox), make_closed_case_files(*range(100)))
    job.start().awaitTermination()
    assert job.result().first().total == 100
    tracked = "".join(
        log.read_text()
        for log in Path(job.folder).glob("checkpoints/live/sources/0/[0-9]*")
    )
    assert 0 < tracked.count('"path"') < 100


def test_an_idle_upload_stream_finds_a_later_file_even_in_a_hidden_folder(
    make, tmp_path
):
    job = make(ClosedCaseUploadStream)
    Path(job.inbox).mkdir()
    query = job.start("100 milliseconds")
    deadline = time.monotonic() + 120
    try:
        while not query.lastProgress and time.monotonic() < deadline:
            query.awaitTermination(0.1)
        Path(write_files(tmp_path / "draft", make_closed_case_files("a"))).rename(
            Path(job.inbox, "_lyon")
        )
        while (
            not any(done.sources[0].numInputRows for done in query.recentProgress)
            and time.monotonic() < deadline
        ):
            query.awaitTermination(0.1)
    finally:
        query.stop()
    assert_rows_equal(job.result().select("total"), [(1,)])
    assert len(job.table.applied_batches()) == 1


def test_a_backlog_of_uploads_is_taken_in_batches_of_the_given_size(spark, tmp_path):
    files = make_closed_case_files(*"abcd")
    output = str(tmp_path / "out")
    uploads = write_files(tmp_path / "in", files)
    half = sum(map(len, files.values())) // 2
    query = jobs.follow(spark, "workbook_arrivals", uploads, output, batch_bytes=half)
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    assert (
        jobs.current_result(spark, "workbook_arrivals", uploads, output).first().total
        == 4
    )


def test_an_upsert_updates_only_its_own_cases_and_stores_each_case_once(make):
    job = make(CaseStatusStream)
    run_stream_with_tables(
        job,
        add_ingestion_metadata(
            [
                ("closed", at(f"2023-01-0{1 + n % 2}"), None, "Spam", str(n), None)
                for n in range(500)
            ]
        ),
    )
    other_day = set(job.table.read(["2023-01-01"]).inputFiles())
    for status in ("Doublon", "Fermée"):
        query = run_stream_with_tables(
            job,
            add_ingestion_metadata(
                [("closed", at("2023-01-03"), None, status, "7", None)],
                f"{status}.xlsx",
            ),
        )
        assert get_state_row_counts(query) == (500, 1)
        assert job.table.read().count() == 500
        assert other_day and other_day < set(job.table.read().inputFiles())
        assert_rows_equal(
            job.result().where("numero_requete = '7'").select("statut"), [(status,)]
        )


def backfill_then_stream(spark, folder, name, source, first, *later):
    exports = str(folder / "in")
    output = str(folder / "out")
    create_source_df(spark, source, first).write.parquet(f"{exports}/{source}.parquet")
    jobs.backfill(spark, name, exports, output, batches=1)
    for rows in later:
        create_source_df(spark, source, rows).write.mode("append").parquet(
            f"{exports}/{source}.parquet"
        )
        jobs.follow(spark, name, exports, output).awaitTermination()
    return jobs.current_result(spark, name, exports, output)


def test_following_takes_over_the_cases_of_a_backfill(spark, tmp_path):
    closed = {
        "Spam": at("2023-01-20"),
        "Doublon": at("2023-01-10"),
        "Fermée": at("2022-12-01"),
    }
    exports = [
        add_ingestion_metadata([("closed", when, None, status, "1", None)], status)
        for status, when in closed.items()
    ]
    result = backfill_then_stream(
        spark, tmp_path, "case_status", "case_closures", *exports
    )
    assert_rows_equal(
        result, [("1", "Spam", None, closed["Fermée"], closed["Spam"], 3)]
    )


def test_following_takes_over_the_runs_and_alert_numbers_of_a_backfill(spark, tmp_path):
    scores = {
        "2023-01-02": [0.0, 0.0, 0.0, 1.0, 0.0],
        "2023-01-01": [0.0],
        "2023-01-03": [0.0, 0.0],
    }
    exports = [
        add_ingestion_metadata(
            [(None, "adt_a", None, None, n, None, None) for n in scores[on]], on, on
        )
        for on in scores
    ]
    result = backfill_then_stream(
        spark, tmp_path, "unresolved_alerts", "csat_surveys", *exports
    )
    first, last = at("2023-01-02"), at("2023-01-03")
    assert_rows_equal(
        result,
        [
            ("adt_a", 1, "2023-01-02", 3, first, first),
            ("adt_a", 2, "2023-01-03", 1, last, first),
        ],
    )


def test_a_run_continues_across_the_pages_of_a_file(spark, make):
    job = make(UnresolvedAlertStream)
    scores = [1.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0]
    answers = create_source_df(
        spark,
        "csat_surveys",
        add_ingestion_metadata(
            [(None, "adt_a", None, None, n, None, None) for n in scores]
        ),
    )
    job.deliver(answers.withColumn("src_row", answers["src_row"] + PAGE_ROWS - 4))
    job.start().awaitTermination()
    assert_rows_equal(
        job.result().select("alert_no", "src_row"), [(1, PAGE_ROWS), (2, PAGE_ROWS + 5)]
    )


def test_the_stateful_step_of_the_alerts_gets_one_column_beside_the_login(make):
    job = make(UnresolvedAlertStream)
    job.deliver(create_source_df(job.spark, "csat_surveys", []))
    step = job._stream(Feed())._jdf.queryExecution().analyzed()
    assert step.nodeName() == "FlatMapGroupsInPandasWithState"
    assert len(set(step.child().schema().fieldNames())) == 2


def test_alerts_count_repeated_rows_skip_null_answers_and_take_unknown_arrivals_first(
    make,
):
    def answers(login, scores, *file):
        return add_ingestion_metadata(
            [(None, login, None, None, score, None, None) for score in scores], *file
        )

    job = make(UnresolvedAlertStream)
    quoted = 'é "1"\\\n.xlsx'
    received = at("2023-01-10")
    repeated = 2 * answers(" ADT_A", [0.0, None, 0.5, 0.0], quoted) + answers(
        "adt_a", [0.0, 1.0], "z.xlsx"
    )
    unknown = [
        (None, 1, None, None, "", None, None, 0.0, None, None),
        *answers("", [0.0, 0.0], None),
    ]
    run_stream_with_tables(
        job, repeated + answers("", [1.0], "") + unknown + answers(None, [0.0] * 3)
    )
    run_stream_with_tables(job, [])
    assert_rows_equal(
        job.result(),
        [("adt_a", 1, quoted, 4, received, received), ("", 1, None, 2, received, None)],
    )


def test_a_batch_leaves_no_intermediate_tables(make, tmp_path, monkeypatch):
    monkeypatch.setattr(
        scratch,
        "new_folder",
        lambda spark, purpose: str(tmp_path / "scratch" / uuid.uuid4().hex),
    )
    run_stream_with_tables(
        make(ClosingAnswerStream),
        add_ingestion_metadata([("closed", at("2023-01-02"), None, None, "1", None)]),
        [],
    )
    assert not any((tmp_path / "scratch").iterdir())
