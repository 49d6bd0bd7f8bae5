"""Tests for staging, resuming runs and the CLI."""

import pytest

from tallyboard.cli import main
from tallyboard.incremental.mail_volume import StoredMailVolume
from tallyboard.plans import jobs, sql
from tallyboard.plans.run import AUDIT_TABLE, TASKS, ScorecardRun, csv_table
from tallyboard.plans.scorecard import SCORECARD_TABLE
from tallyboard.quality.sql import ROSTER_CONFLICTS
from tallyboard.sinks.outputs import RunOutput
from tallyboard.streaming.mails import MailVolumeStream
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.tables import (
    at,
    day,
    get_file_mtimes,
    add_ingestion_metadata,
    create_source_df,
    write_tables,
)
from tests.workbook_files import write_files

RUN_DATE = "2023-01-12"


def test_resume_reruns_only_unfinished_tasks(spark, small_dir, tmp_path, monkeypatch):
    output = RunOutput(spark, str(tmp_path), RUN_DATE)
    run_args = [
        "run",
        "--input",
        small_dir,
        "--output",
        output.folder,
        "--run-date",
        RUN_DATE,
    ]
    original_write = RunOutput.write

    def fail_on_csat_write(self, name, df, **options):
        if name != "csat_scores":
            return original_write(self, name, df, **options)
        df.limit(1).write.parquet(f"{self.table(name)}/run_date={RUN_DATE}")
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(RunOutput, "write", fail_on_csat_write)
        main(run_args)
    assert output.record(csv_table(SCORECARD_TABLE)) is None
    mail_volume_mtimes = get_file_mtimes(output.table("mail_volume"))

    assert main([*run_args, "--resume"]) == 0
    assert_matches_sql(output.read(SCORECARD_TABLE), sql.AGENT_SCORECARD, small_dir)
    assert get_file_mtimes(output.table("mail_volume")) == mail_volume_mtimes
    tables = {task: output.read(task) for task in TASKS}
    retried_tasks = ("csat_scores", SCORECARD_TABLE)
    assert_rows_equal(
        output.read(AUDIT_TABLE),
        [
            (task, 1 + (task in retried_tasks), df.count(), len(df.columns))
            for task, df in tables.items()
        ],
    )

    completed_run_mtimes = get_file_mtimes(tmp_path)
    assert main([*run_args, "--resume"]) == 0
    assert get_file_mtimes(tmp_path) == completed_run_mtimes

    jobs.stage_agent_roster(spark, small_dir, output.folder, RUN_DATE)
    assert ScorecardRun(output).unfinished() == [
        "production_hours",
        SCORECARD_TABLE,
        csv_table(SCORECARD_TABLE),
        AUDIT_TABLE,
    ]
    ScorecardRun(output).begin()
    assert set(TASKS) < set(ScorecardRun(output).unfinished())


def test_production_hours_require_roster_from_same_run_date(spark, small_dir, tmp_path):
    jobs.stage_agent_roster(spark, small_dir, str(tmp_path), "2023-01-11")
    with pytest.raises(FileNotFoundError, match=f"agent_roster.*{RUN_DATE}"):
        jobs.stage_production_hours(spark, small_dir, str(tmp_path), RUN_DATE)


def test_consolidates_subset_of_staged_facts_in_any_order(
    spark, small_dir, tmp_path, caplog
):
    output = RunOutput(spark, str(tmp_path), RUN_DATE)
    common_args = ["--output", output.folder, "--run-date", RUN_DATE]
    assert (
        main(
            [
                "stage",
                "agent_roster",
                "closed_cases",
                "csat_scores",
                "--input",
                small_dir,
                *common_args,
            ]
        )
        == 0
    )

    assert main(["consolidate", "closed_cases", "mail_volume", *common_args]) == 2
    assert "mail_volume has no finished snapshot" in caplog.text

    forward_df = jobs.consolidate_staged(output, ["closed_cases", "csat_scores"])
    expected = collect_sorted_rows(forward_df)
    reversed_df = jobs.consolidate_staged(output, ["csat_scores", "closed_cases"])
    assert (forward_df.columns[2], reversed_df.columns[2], reversed_df.columns[-1]) == (
        "fermee",
        "amabilite_telephone",
        "equipe",
    )
    assert_rows_equal(reversed_df.select(forward_df.columns), expected)


def test_cli_report_and_profile_commands(spark, awkward_dir, tmp_path):
    output = RunOutput(spark, str(tmp_path), RUN_DATE)
    common_args = [
        "--input",
        awkward_dir,
        "--output",
        output.folder,
        "--run-date",
        RUN_DATE,
    ]
    assert main(["report", "roster_conflicts", *common_args]) == 0
    assert_matches_sql(
        output.read("reports/roster_conflicts"), ROSTER_CONFLICTS, awkward_dir
    )

    assert (
        main(
            [
                "report",
                "first_duplicate_tickets",
                "--set",
                "k=3",
                "--set",
                "market=BEFR",
                "--csv",
                *common_args,
            ]
        )
        == 0
    )
    assert output.record("reports/first_duplicate_tickets").row_count == 3
    assert main(["report", "roster_conflicts", "--set", "k=3", *common_args]) == 2

    assert main(["profile", "tally_ba", *common_args]) == 0
    row_counts = [
        output.record(f"tally_ba_{suffix}").row_count
        for suffix in ("profile", "top_values", "histograms", "correlations")
    ]
    assert row_counts == [3, 20, 0, 0]


@pytest.mark.usefixtures("spark")
def test_cli_check_exits_nonzero_on_invalid_or_missing_input(tmp_path):
    input_dir = write_files(tmp_path / "in", {"site/NOMINATION.xlsx": b"cut short"})
    assert main(["check", "--input", input_dir, "--output", str(tmp_path / "out")]) == 1
    assert (
        main(
            [
                "check",
                "--input",
                str(tmp_path / "nowhere"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 2
    )


def test_cli_follow_and_merge_commands(spark, tmp_path):
    mails = add_ingestion_metadata([("FR", at("2023-01-09 10:00"), "ADT_A", "T")] * 2)
    expected = [(day("2023-01-09"), "adt_a", 0, 2)]
    output_dir = str(tmp_path / "out")

    job = MailVolumeStream(
        spark, str(tmp_path / "live"), f"{output_dir}/stream_mail_volume"
    )
    job.deliver(create_source_df(spark, "mail_messages", mails))
    assert (
        main(["follow", "mail_volume", "--input", job.inbox, "--output", output_dir])
        == 0
    )
    assert_rows_equal(job.result(), expected)

    input_dir = write_tables(tmp_path / "loaded", mail_messages=mails)
    assert (
        main(
            [
                "merge",
                "mail_volume",
                "--input",
                input_dir,
                "--output",
                output_dir,
                "--run-date",
                "2023-02-01",
            ]
        )
        == 0
    )
    stored_df = StoredMailVolume(spark, f"{output_dir}/stored_mail_volume").table.read()
    assert_rows_equal(stored_df.select(job.result().columns), expected)
