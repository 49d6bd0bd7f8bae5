"""Tests for workbook ingestion, from cell parsing to the published CSV."""

import csv
import datetime as dt
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tallyboard.analytics.sql import AGENT_DAY_FACTS
from tallyboard.cli import main
from tallyboard.functions.cells import MISSING_MARKERS
from tallyboard.incremental.jobs import build_roster_history, dated_team_credit
from tallyboard.ingest import jobs
from tallyboard.plans import sql
from tallyboard.quality.jobs import unmatched_identities
from tallyboard.sinks.files import restore_uploads
from tallyboard.sinks.outputs import RunOutput
from tallyboard.sources import catalog
from tallyboard.sources.uploads import scan_uploads
from tallyboard.sources.workbooks import (
    decode_workbooks,
    scan_cell_grid,
    scan_workbooks,
    scan_workbooks_offset,
)
from tallyboard.steps import storage
from tallyboard.streaming.jobs import stream_workbook_arrivals
from tests.compare import assert_matches_sql, assert_rows_equal, query
from tests.tables import at, day, create_source_df, write_tables
from tests.workbook_files import (
    CUSTOM_FORMATS,
    DATE_STYLE,
    FIRST_CUSTOM_STYLE,
    RawCell,
    as_text,
    load_sample_files,
    build_workbook,
    build_workbook_parts,
    write_files,
    zip_parts,
)

D2, D3 = at("2023-01-02"), at("2023-01-03")
MAIL_HEADERS = catalog.MAIL_FILES[0].headers
_ = None

# A small synthetic delivery; the mojibake in the origin values is intentional.
SHEET_ROWS = {
    "NOMINATION.xlsx": [("Nord", " ADT_A ", "Alex"), ("Sud", "adt_b", "Sam")],
    "FDP JANV.xlsx": [
        (D2, " ALEX", 7, _, _),
        (D3, "Sam", _, 0, _),
        (_, "Alex", 0, _, 0),
        (D2, "Nobody", 8, 0, 0),
    ],
    "BA JANVIER.xlsx": [(D2, "ADT_A", "retard"), (D2, "ADT_A", _)],
    "BATONNAGE BO.xlsx": [
        (D2, "adt_a", 2, 1, _, _, _, _, _, 3),
        (D3, "adt_b", 0, _, 0, 0, 0, 0, 0, 9),
    ],
    "BATONNAGE PDD.xlsx": [
        (at("2023-01-02 09:00"), "adt_a", "C1"),
        (at("2023-01-02 15:00"), "ADT_A", "C1"),
    ],
    "BATONNAGE RS.xlsx": [(D3, "adt_b", "R1")],
    "MAIL BEFR.xlsx": [
        (at("2023-01-02 08:00"), "ADT_A", "T1"),
        (at("2023-01-02 09:00"), "ADT_A", "T1"),
    ],
    "MAIL FR.xlsx": [(D3, "adt_b", "T2"), (D2, "adt_x", "T3"), (_, "adt_b", "T4")],
    "MAILS ARCHIVES.xlsx": [(D2, "adt_a", "Fermée")],
    "CSAT SRP.xlsx": [
        (D2, "ADT_A", "TÃ©lÃ©phone", 4, 1),
        (D2, "ADT_A", "TÃ©lÃ©phone", 5, 0),
        (D3, "adt_b", "E-mail", _, 1),
        (D3, "ADT_A", "Chat", 5, 1),
    ],
    "EVAL SRP.xlsx": [
        (D2, "adt_a", "Call entrant 2021 ", "V1", 80),
        (D2, "adt_a", "Call entrant 2021", _, 10),
        (D3, "adt_b", "Mail 2021", "V2", _),
    ],
    "CLOSED CASE.xlsx": [
        *(
            (D2, "adt_a", status)
            for status in (
                "Fermée",
                "Fermée en attente retour client",
                "Doublon",
                "Autre",
            )
        ),
        (D3, "adt_b", "Spam"),
    ],
    "STAT APPEL GLOBAL FR BEFR.xlsx": [
        *(
            ("Appels Traités", 2, 3, "Total"),
            ("ADT_A Alex", 10, _, 10),
            ("Total", 10, _, 10),
            (),
        ),
        *(
            ("Durée moy de traitement", 2, 3, "Total"),
            ("ADT_A Alex", "00:05:30", _, "00:05:30"),
            (),
            (_, _),
        ),
        *(
            ("Durée moy com", 2, 3, "Total"),
            ("ADT_A Alex", dt.timedelta(minutes=4), _, "00:04:00"),
            (),
        ),
        *(
            ("Sortants effectués", 2, 3, "Total"),
            ("ADT_A Alex", 2, _, 2),
            ("ADT_B Sam", _, 6, 6),
        ),
    ],
}

PUBLISHED_CSV = [
    "Date,Agent,H PROD SC FR,H PROD SC BEFR,RS/BO/PDD,BAT BA,BAT BO,BAT PDD,BAT RS,Mails BEFR,Mails FR,Mails Archivés,"
    "Amabilité_Telephone,Resolution_Telephone,Amabilité_Mail,Resolution_Mail,"
    "Retour_MAIL,EVAL_MAIL,Retour_CALL,EVAL_CALL,"
    "Fermée,FEAR,Doublon,Spam,Total,Appels traités,Durée moy de traitement,Durée moy com,Appels sortants,EQUIPE",
    "2023-01-02,alex,7.0,0.0,0.0,1,3.0,2,,2,0,1,9.0,1.0,,,,,1,90.0,1,1,1,0,4,10,330.0,240.0,2,nord",
    "2023-01-03,alex,,,,,,,,,,,,,,,,,,,,,,,,,,,,nord",
    "2023-01-03,sam,,0.0,,,,,1,0,1,0,,,0.0,1.0,1,0.0,,,0,0,0,1,1,,,,,sud",
]


def build_delivery_files(folder, **options):
    def build_content(workbook):
        rows = SHEET_ROWS[workbook.file_name]
        if workbook.headers:
            rows = [
                *[("Banner",)] * workbook.banner_rows,
                ("Extra", *workbook.headers[::-1]),
                *((_, *row[::-1]) for row in rows),
            ]
        return build_workbook(rows, **options)

    return {
        f"{folder}/{workbook.file_name}": build_content(workbook)
        for workbook in catalog.DELIVERY_WORKBOOKS
    }


@pytest.fixture(scope="module")
def samples(medium_dir):
    return load_sample_files(medium_dir)


def combine_files_into_tables(files):
    tables = defaultdict(list)
    for file in files:
        tables[file.book.source.name] += file.rows()
    return tables


def test_publishes_scorecard_csv_from_workbooks(spark, tmp_path):
    incomplete_delivery = build_delivery_files("second site") | {
        "second site/MAIL FR.xlsx": b""
    }
    del incomplete_delivery["second site/EVAL SRP.xlsx"]
    input_dir = write_files(
        tmp_path / "in",
        build_delivery_files("sité 1", from_1904=True, shared=False)
        | incomplete_delivery,
    )
    output = RunOutput(spark, str(tmp_path / "out"), "2023-02-01")

    scorecard_df = jobs.run_scorecard_from_workbooks(
        spark, input_dir, output.folder, output.run_date, single_file=True
    )

    assert scorecard_df.count() == 3
    (csv_path,) = (tmp_path / "out/agent_scorecard_csv/run_date=2023-02-01").glob(
        "*.csv"
    )
    assert list(csv.reader(csv_path.read_text("utf-8").splitlines())) == list(
        csv.reader(PUBLISHED_CSV)
    )
    assert_rows_equal(
        output.read(jobs.DELIVERY_ERRORS_TABLE).select(
            "delivery", "file_name", "status"
        ),
        [
            ("second site", "MAIL FR.xlsx", "unreadable"),
            ("second site", "EVAL SRP.xlsx", "missing"),
        ],
    )


def test_cell_grid_reads_all_cell_types_from_active_sheet(spark, tmp_path):
    expected_by_cell = {
        "N/A": "N/A",
        "": "",
        RawCell(
            't="inlineStr"',
            "<is><r><t>ri</t></r><r><t>ch_x000D_</t></r><rPh><t>hint</t></rPh></is>",
        ): "rich\r",
        RawCell("", "<f>1+1</f><v>2.0</v>"): "2",
        RawCell('t="str"', "<f>A1</f><v>text</v>"): "text",
        RawCell("", "<f>A1</f>"): None,
        RawCell('t="e"', "<v>#DIV/0!</v>"): None,
        RawCell("", "<v>0.10000000000000001</v>"): "0.1",
        RawCell("", "<v>1E-7</v>"): "0.0000001",
        RawCell('t="b"', "<v>1</v>"): "TRUE",
        RawCell(f's="{DATE_STYLE}"', "<v>1</v>"): "1900-01-01 00:00:00",
        at("2022-10-02 02:29:59.6"): "2022-10-02 02:30:00",
        dt.timedelta(hours=25, seconds=1): "25:00:01",
    }
    styled_cells = [
        RawCell(f's="{FIRST_CUSTOM_STYLE + index}"', "<v>61.5</v>")
        for index in range(len(CUSTOM_FORMATS))
    ]
    input_dir = write_files(
        tmp_path,
        {
            "a.xlsx": build_workbook(
                [("cover",)], [list(expected_by_cell), (), styled_cells], active=1
            ),
            "~$a.xlsx": b"lock",
        },
    )
    expected_styled = [
        "61.5",
        "1900-03-01 12:00:00",
        "1476:00:00",
        "61.5",
        "1900-03-01 12:00:00",
        "61.5",
    ]
    assert_rows_equal(
        scan_cell_grid(spark, input_dir).drop("received_at"),
        [
            ("a.xlsx", 1, list(expected_by_cell.values())),
            ("a.xlsx", 3, expected_styled),
        ],
    )


def test_matches_columns_by_header_and_casts_to_schema(spark, tmp_path):
    rows = [
        ("Banner",),
        ("Owner.LastName", "extra", " #\xa0Date ", "Note", "Note"),
        (" a ", "x", D2, "7.5", 1),
        (12, _, "1/3/2023 9:05", RawCell(f's="{FIRST_CUSTOM_STYLE}"', "<v>8</v>"), 2),
        ("N/A", "only extra", "NULL", "", 3),
        ("n/a", _, 44928, "7,5", 4),
    ]
    input_dir = write_files(
        tmp_path,
        {"deep/er/a.xlsx": build_workbook(rows, [("second sheet",)], active=1)},
    )
    schema = StructType.fromDDL(
        "`# Date` timestamp_ntz, `Owner.LastName` string, Note double"
    )
    assert_rows_equal(
        scan_workbooks_offset(spark, input_dir, schema, 1).drop(
            "src_file", "received_at"
        ),
        [
            (3, D2, " a ", 7.5),
            (4, at("2023-01-03 09:05"), "12", 8.0),
            (6, None, "n/a", None),
        ],
    )


def test_infers_merged_schema_across_files(spark, tmp_path):
    files = {
        "a.xlsx": build_workbook(
            [
                ("Date", "Note", "Mixed", "Note", "Only here"),
                (D2, 1.5, 7, "text", 1),
                (_, "N/A", _),
            ]
        ),
        "b.xlsx": build_workbook(
            [("Date\xa0", _, "Mixed", "Note", "NOTE"), (D3, "headless", "x", 2, "y")]
        ),
    }
    result_df = scan_workbooks(spark, write_files(tmp_path, files)).drop(
        *catalog.LINEAGE_COLUMNS
    )
    common_dtypes = [("Date", "timestamp_ntz"), ("Note", "double"), ("Mixed", "string")]
    assert result_df.dtypes == [
        *common_dtypes,
        ("NOTE (2)", "string"),
        ("Only here", "double"),
    ]
    assert_rows_equal(result_df, [(D2, 1.5, "7", None, 1.0), (D3, 2.0, "x", "y", None)])


def test_lenient_scan_quarantines_invalid_files_without_shuffling_file_bytes(
    spark, tmp_path
):
    files = {
        f"{site}/a.xlsx": build_workbook([("Agent",), (agent,)])
        for site, agent in (("_lyon", "a"), (".old", "b"))
    }
    files["c.xlsx"] = b"?"
    input_dir = write_files(tmp_path / "in", files)
    quarantine_dir = str(tmp_path / "quarantine")
    assert_rows_equal(
        scan_workbooks(spark, input_dir, quarantine=quarantine_dir).select("Agent"),
        zip("ab"),
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_dir).drop("reason"), [("c.xlsx", "unreadable")]
    )
    decoded_df = decode_workbooks(
        scan_uploads(spark, input_dir), catalog.DELIVERY_WORKBOOKS
    )
    plan = decoded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not re.search(
        "file_bytes|Python", plan.partition("Exchange")[2]
    )


def test_loaded_workbooks_are_readable_by_downstream_jobs(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", build_delivery_files("site"))
    cli_args = [
        "--output",
        str(tmp_path / "out"),
        "--run-date",
        "2023-02-01",
        "--report-month",
        "2023-01",
    ]
    assert main(["load-workbooks", "--input", input_dir, *cli_args]) == 0
    unmatched_df = unmatched_identities(
        spark, str(tmp_path / "out/loaded/run_date=2023-02-01")
    )
    assert_rows_equal(
        unmatched_df,
        [("attendance", "nobody", 1, 1, 1), ("mail_messages", "adt_x", 1, 1, 1)],
    )


def test_strict_scan_raises_descriptive_errors(spark, tmp_path):
    schema = catalog.MAIL_MESSAGES.sheet_schema
    input_dir = write_files(
        tmp_path, {"short.xlsx": build_workbook([MAIL_HEADERS[:2]]), "empty.xlsx": b""}
    )
    with pytest.raises(
        PySparkException, match="short.xlsx: Absent headers: Numéro de la requête"
    ):
        scan_workbooks(spark, f"{input_dir}/short.xlsx", schema).count()
    with pytest.raises(PySparkException, match="empty.xlsx: The file is empty"):
        scan_workbooks(spark, input_dir, schema, "empty.*").collect()
    with pytest.raises(FileNotFoundError, match="other.xlsx"):
        scan_workbooks(spark, input_dir, schema, "other.xlsx")


def test_reports_invalid_files_and_ingests_valid_files(spark, tmp_path):
    parts = build_workbook_parts([MAIL_HEADERS, *[(D2, "adt_a", "007")] * 2])
    valid_bytes = zip_parts(parts)
    sheet_path = "xl/worksheets/sheet1.xml"
    corrupt_files = {
        "cut": valid_bytes[:-40],
        "empty": b"",
        "not a workbook": zip_parts({"note.txt": "hello"}),
        "sheet cut after its rows": zip_parts(
            parts | {sheet_path: parts[sheet_path][:-15]}
        ),
        "_row out of range": zip_parts(
            parts
            | {
                sheet_path: re.sub(
                    "<row[^>]*>", f'<row r="{10**20}">', parts[sheet_path]
                )
            }
        ),
        "flipped": valid_bytes[:80] + bytes(8) + valid_bytes[88:],
    }
    files = {
        "sound": valid_bytes,
        "headless": build_workbook([MAIL_HEADERS[:1], (D2,)]),
        **corrupt_files,
    }
    input_dir = write_files(
        tmp_path / "in",
        {f"{name}/MAIL FR.xlsx": content for name, content in files.items()}
        | {"stray.txt": b"?"},
    )
    output = RunOutput(spark, str(tmp_path / "out"))

    mails_df = jobs.ingest_mail_workbooks(
        spark, input_dir, output.folder, output.run_date
    )
    assert_rows_equal(
        mails_df,
        [
            ("sound/MAIL FR.xlsx", row_number, "FR", D2, "adt_a", "007")
            for row_number in (2, 3)
        ],
    )
    assert (
        output.read(jobs.QUARANTINE_TABLE).filter("reason IS NOT NULL").count()
        == len(files) - 1
    )

    status_df = jobs.run_delivery_check(
        spark, input_dir, output.folder, output.run_date
    )
    expected = [
        ("", "missing", None),
        ("sound", "ok", 0),
        ("headless", "bad_header", 2),
        *((name, "unreadable", None) for name in corrupt_files),
    ]
    assert_rows_equal(
        status_df.filter("file_name = 'MAIL FR.xlsx'").drop("file_name"), expected
    )
    assert_rows_equal(
        output.read(jobs.DELIVERY_ERRORS_TABLE).select("absent_header").dropna(),
        zip(MAIL_HEADERS[1:]),
    )


def test_restore_uploads_prevents_path_traversal_and_hidden_files(spark, tmp_path):
    names = [
        "../up.xlsx",
        "/root.xlsx",
        "_old/.a.xlsx",
        "c:d/50%+1 [x].xlsx",
        "a//b",
        "dir/",
        "é/%00.gz",
    ]
    archive_df = create_source_df(
        spark, "workbooks", [(name, D2, name.encode()) for name in names]
    )
    restored_df = restore_uploads(archive_df, str(tmp_path / "in box"))
    assert_rows_equal(
        restored_df.drop("received_at"), [(name, name.encode()) for name in names]
    )
    assert [path.name for path in tmp_path.iterdir()] == ["in box"]


def test_sample_statuses(spark, medium_dir, samples):
    def get_expected_status(file):
        return (
            "unreadable"
            if file.cells is None
            else "bad_header" if file.absent_headers else "ok"
        )

    status_df = jobs.run_delivery_check(spark, medium_dir)
    expected = [
        (*file.path.rsplit("/", 1), get_expected_status(file), file.absent_headers)
        for file in samples
    ]
    assert_rows_equal(status_df.filter("status <> 'missing'"), expected)
    assert status_df.count() == len(catalog.DELIVERY_WORKBOOKS) * len(
        {row[0] for row in expected}
    )


@pytest.mark.parametrize(
    ("job", "source", "width"),
    [
        (jobs.ingest_mail_workbooks, "mail_messages", 4),
        (jobs.ingest_attendance_workbooks, "attendance", 5),
        (storage.attendance_sheets, "attendance", 5),
        (storage.satisfaction_sheets, "csat_surveys", 5),
    ],
)
def test_sample_rows(spark, medium_dir, samples, job, source, width):
    assert_rows_equal(
        job(spark, medium_dir),
        [
            (*row[:2], *row[3 : 3 + width])
            for row in combine_files_into_tables(samples)[source]
        ],
    )


def test_sample_grids(spark, medium_dir, samples):
    expected_grid = [
        (row[0], row[1], row[-1])
        for row in combine_files_into_tables(samples)["call_report_rows"]
    ]
    expected_cells = [
        (file, row_number, column, text)
        for file, row_number, texts in expected_grid
        for column, text in enumerate(texts, 1)
        if text is not None
    ]
    assert_rows_equal(jobs.ingest_call_report_cells(spark, medium_dir), expected_cells)
    serialized_df = storage.call_report_sheets(spark, medium_dir)
    assert_rows_equal(
        serialized_df.selectExpr(
            "src_file", "src_row", "from_json(cells, 'array<string>')"
        ),
        expected_grid,
    )


def test_sample_header_drift(spark, medium_dir, samples):
    occurrences_by_header = defaultdict(list)
    for file in samples:
        for column, raw, header in (
            file.header_cells if file.cells is not None and file.book.headers else []
        ):
            occurrences_by_header[file.book, header].append((file.path, raw, column))
    expected = []
    for (workbook, header), occurrences in occurrences_by_header.items():
        paths, spellings, columns = map(set, zip(*occurrences))
        expected.append(
            (
                workbook.file_name,
                header,
                len(paths),
                len(spellings),
                min(columns),
                max(columns),
                header in workbook.headers,
            )
        )
    assert_rows_equal(jobs.report_header_drift(spark, medium_dir), expected)


def test_sample_column_profile(spark, medium_dir, samples):
    occurrences_by_header = defaultdict(list)
    for file in (
        file for file in samples if file.cells is not None and file.book.headers
    ):
        data_rows = [
            row
            for row_number, row in file.cells.items()
            if row_number > file.book.banner_rows + 1
        ]
        for header, column in {
            name: column for column, _, name in reversed(file.header_cells)
        }.items():
            values = [
                row[column]
                for row in data_rows
                if row.get(column) not in (None, *MISSING_MARKERS)
            ]
            occurrences_by_header[file.book.file_name, header].append((column, values))
    expected = []
    for key, occurrences in occurrences_by_header.items():
        values = [value for _, file_values in occurrences for value in file_values]
        number_count, timestamp_count = (
            sum(isinstance(value, value_type) for value in values)
            for value_type in (float, dt.datetime)
        )
        dtype_by_count = {
            number_count: "double",
            timestamp_count: "timestamp_ntz",
            0: "string",
        }
        first_column = min(column for column, _ in occurrences)
        expected.append(
            (
                *key,
                first_column,
                len(occurrences),
                len(values),
                number_count,
                timestamp_count,
                dtype_by_count.get(len(values), "string"),
            )
        )
    assert_rows_equal(jobs.profile_workbook_columns(spark, medium_dir), expected)


@pytest.fixture(scope="module")
def complete_deliveries(samples):
    valid_by_delivery = defaultdict(list)
    for file in samples:
        if file.absent_headers == 0:
            valid_by_delivery[Path(file.path).parent].append(file)
    return combine_files_into_tables(
        file
        for files in valid_by_delivery.values()
        if len(files) == len(catalog.DELIVERY_WORKBOOKS)
        for file in files
    )


def test_sample_scorecard_combines_complete_deliveries(
    spark, medium_dir, complete_deliveries, tmp_path
):
    tables_dir = write_tables(tmp_path, **complete_deliveries)
    assert_matches_sql(
        jobs.run_scorecard_from_workbooks(spark, medium_dir),
        sql.AGENT_SCORECARD,
        tables_dir,
    )


def test_sample_complete_deliveries_load_all_rows_and_columns(
    spark, medium_dir, complete_deliveries
):
    expected_shapes = [
        (name, len(rows), len(catalog.SOURCES[name].fields))
        for name, rows in complete_deliveries.items()
    ]
    assert_rows_equal(jobs.ingest_deliveries(spark, medium_dir), expected_shapes)


def test_sample_streaming_ingestion_matches_batch_sql(
    spark, medium_dir, samples, tmp_path
):
    assert_matches_sql(
        stream_workbook_arrivals(spark, medium_dir),
        sql.CLOSED_CASES,
        write_tables(tmp_path, **combine_files_into_tables(samples)),
    )


def test_sample_roster_history(spark, medium_dir, samples, tmp_path):
    old_teams, new_teams = (
        dict(query(tables_dir, f"FROM ({sql.LOGIN_TEAMS}) WHERE login IS NOT NULL"))
        for tables_dir in (
            medium_dir,
            write_tables(tmp_path, **combine_files_into_tables(samples)),
        )
    )
    initial_date = day("2022-10-01")
    update_date = day("2023-01-01")
    upserted_logins = {
        login
        for login in new_teams
        if login not in old_teams or new_teams[login] != old_teams[login]
    }
    expected = [
        (
            login,
            initial_date,
            update_date if login in upserted_logins else None,
            team,
            login in new_teams,
        )
        for login, team in old_teams.items()
    ]
    assert_rows_equal(
        build_roster_history(spark, medium_dir),
        expected
        + [
            (login, update_date, None, new_teams[login], True)
            for login in upserted_logins
        ],
    )


def test_sample_work_is_attributed_to_team_as_of_work_date(
    spark, medium_dir, samples, complete_deliveries, tmp_path
):
    old_teams, new_teams = (
        dict(query(tables_dir, f"FROM ({sql.LOGIN_TEAMS})"))
        for tables_dir in (
            medium_dir,
            write_tables(tmp_path / "all", **combine_files_into_tables(samples)),
        )
    )
    current_teams = old_teams | new_teams
    rows_by_group = defaultdict(list)
    for tables_dir in (
        medium_dir,
        write_tables(tmp_path / "complete", **complete_deliveries),
    ):
        for date, login, *metrics in query(
            tables_dir,
            f"SELECT work_date, login, hours, items FROM ({AGENT_DAY_FACTS})",
        ):
            as_of_teams = (
                current_teams
                if date >= day("2023-01-01")
                else old_teams if date >= day("2022-10-01") else {}
            )
            rows_by_group[
                date.replace(day=1), as_of_teams.get(login), current_teams.get(login)
            ].append((login, *metrics))
    expected = []
    for key, rows in rows_by_group.items():
        logins, hours, items = zip(*rows)
        expected.append((*key, len(set(logins)), sum(hours), sum(items)))
    assert_rows_equal(dated_team_credit(spark, medium_dir), expected)


def compute_expected_column_profile(rows, header):
    values = [row[header] for row in rows if header in row]
    value_counts = Counter(map(as_text, values))
    numbers, dates = (
        [value for value in values if isinstance(value, value_type)]
        for value_type in (float, dt.datetime)
    )
    stddev = float(np.std(numbers, ddof=1)) if len(numbers) > 1 else None
    numeric_stats = [None] * 7
    if numbers:
        numeric_stats = [
            float(np.mean(numbers)),
            stddev,
            *np.percentile(numbers, range(0, 101, 25)).tolist(),
        ]
    distinct_rows = {
        frozenset((name, as_text(value)) for name, value in row.items()) for row in rows
    }
    top_value = min(
        value_counts, key=lambda text: (-value_counts[text], text), default=None
    )
    counts = (
        len(rows),
        len(rows) - len(distinct_rows),
        len(rows) - len(values),
        len(value_counts),
    )
    return (
        *counts,
        top_value,
        len(numbers),
        *numeric_stats,
        len(dates),
        min(dates, default=None),
        max(dates, default=None),
    )


def test_sample_workbook_profile(spark, medium_dir, samples):
    rows_by_workbook, columns = defaultdict(list), set()
    for file in (
        file for file in samples if file.cells is not None and file.book.headers
    ):
        column_by_header = {
            name: column for column, _, name in reversed(file.header_cells)
        }
        columns |= {(file.book.file_name, name) for name in column_by_header}
        for row_number, row in file.cells.items():
            cells = {name: row.get(column) for name, column in column_by_header.items()}
            non_null_cells = {
                name: value
                for name, value in cells.items()
                if value not in (None, *MISSING_MARKERS)
            }
            if non_null_cells and row_number > file.book.banner_rows + 1:
                rows_by_workbook[file.book.file_name].append(non_null_cells)
    expected = [
        (name, header, *compute_expected_column_profile(rows_by_workbook[name], header))
        for name, header in columns
    ]
    assert_rows_equal(jobs.profile_workbooks(spark, medium_dir), expected)


def test_profile_command_writes_profile_and_auxiliary_tables(spark, tmp_path):
    files = {
        "a/EVAL SRP.xlsx": build_workbook(
            [("Note", "Extra"), (1, 30), (2, 20), ("3", "N/A"), (_, _, "headless")]
        ),
        "b/EVAL SRP.xlsx": build_workbook([("Extra", "Note", "Unused"), (30, 1)]),
        "c/EVAL SRP.xlsx": b"?",
    }
    output = RunOutput(spark, str(tmp_path / "out"))
    input_dir = write_files(tmp_path / "in", files)
    assert (
        main(["profile", "workbooks", "--input", input_dir, "--output", output.folder])
        == 0
    )
    metric_columns = ("row_count", "duplicate_rows", "null_count", "number_count")
    profile_df = output.read(jobs.PROFILE_TABLE).select("header", *metric_columns)
    assert_rows_equal(
        profile_df,
        [("Note", 4, 1, 0, 3), ("Extra", 4, 1, 1, 3), ("Unused", 4, 1, 4, 0)],
    )
    assert_rows_equal(
        output.read("workbook_correlations"),
        [("EVAL SRP.xlsx", "Extra", "Note", 3, -1.0, -1.0)],
    )
    bins_df = output.read("workbook_histograms").filter(
        "header = 'Note' AND value_count > 0"
    )
    assert_rows_equal(bins_df.select("bin_no", "value_count"), [(0, 2), (49, 1)])
    assert (
        output.record("workbook_top_values").row_count,
        output.record(jobs.QUARANTINE_TABLE).row_count,
    ) == (5, 1)
