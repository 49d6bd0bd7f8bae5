"""Small test tables dense with edge cases: nulls, duplicates, ties, hot keys and boundary values.

All names, comments and deliberately garbled strings are synthetic test data.
"""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Callable

from tests.tables import at, day

NAN = float("nan")

LOGINS = ["adt_a"] * 5 + [
    " ADT_A",
    "adt_b\xa0",
    "\tAdt_B",
    "adt_c",
    "adt_d",
    "adt_é",
    "ADT_AUTO",
    "adt_x",
    "",
    " ",
    None,
]
NAMES = [
    "Alex",
    " ALEX　",
    "Sam",
    "Zoé",
    "Zoé",
    "Chris",
    "alxe",
    "adt_a",
    "Nobody",
    "",
    None,
]
CASES = ["0001"] * 4 + [
    "1",
    "0002",
    "0003",
    "0004",
    "0005",
    "0006",
    "0007",
    "0000000000",
    "",
    None,
]
NUMBERS = [None, None, NAN, 0.0, 0.0, -0.0, 0.5, 1.0, 2.0, -2.0, 7.25, 80.0]
RAW_DATE_STRINGS = [
    *(
        "2022-10-01",
        "2022-10-02 2:30",
        " 2022-10-03\xa0",
        "10/4/2022",
        "10/05/2022 23:59:59",
        "2022-10-31",
        "11/1/2022",
    ),
    *(
        "13/10/2022",
        "10/10/2022",
        "2022-12-20",
        "2022-11-31",
        "2022-10-1",
        "2022-10-02 24:00",
        "0",
        " 0",
        "2022",
        "lundi",
    ),
    *("", None),
]
TEXTS = [
    *(
        'dit "non", puis part',
        "a\r\nb\nc\r",
        " padded\t",
        "back\\",
        '\\"',
        "N/A",
        "#1",
        "😀",
        "￮",
    ),
    *("Ã©tÃ©", "Ã\x83Â©tÃ\x83Â©", "été", "€ Ã©", "í\xa0\x80", "", None, None),
]
STATUSES = [
    "Fermée",
    " Fermée\t",
    "fermée",
    "Fermée en attente retour client",
    "Doublon",
    "Doublon ",
    "Spam",
    "",
    None,
]
ORIGINS = [
    "E-mail",
    "E-mail",
    "Téléphone",
    "TÃ©lÃ©phone",
    "TÃ\x83Â©lÃ\x83Â©phone",
    "E-mail ",
    "Chat",
    "",
    None,
]
TITLES = [
    *(
        "Appels Traités",
        " Appels Traités\xa0",
        "% Traités",
        "Non traités",
        "Durée moy de traitement",
        "Durée moy com",
    ),
    *("Sortants effectués", "Traités et Sortants effectués", "", None),
]
CELLS = [
    "3",
    "12",
    " 7 ",
    "0",
    "007",
    "1.5",
    "-",
    "",
    None,
    None,
    "00:05:30",
    "25:00:01.5",
    "1 days 00:00:01",
    "0:61:00",
]

_START_TIMES = [
    at("2022-10-01 02:30"),
    at("2022-10-02 02:00"),
    at("2022-11-30 23:30"),
    at("2022-12-17 12:00"),
]
_TIME_OFFSETS = [
    dt.timedelta(minutes=minutes)
    for minutes in (0, 0, 0, 30, 60, 90, 72 * 60, 7 * 1440, 14 * 1440)
]
_MICROSECOND_JITTERS = [
    dt.timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1, 500_000)
]
_ARRIVAL_TIMES = [
    at(text)
    for text in (
        "2022-10-02",
        "2022-10-09 02:30",
        "2022-12-01 05:00",
        "2022-12-02",
        "2022-12-15",
        "2023-01-05",
    )
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> dt.datetime | None:
        return (
            None
            if rng.random() < 0.08
            else choice(_START_TIMES)
            + choice(_TIME_OFFSETS)
            + choice(_MICROSECOND_JITTERS)
        )

    def make_table(num_rows: int, row_factory: Callable[[], tuple]) -> list[tuple]:
        rows = [row_factory() for _ in range(num_rows)]
        rows += rng.sample(rows, num_rows // 8)
        arrival_times = [choice(_ARRIVAL_TIMES) for _ in rows]
        return [
            (
                f"{choice('aB')}/{received_at:%m%d}.xlsx",
                2 * index + 1,
                received_at,
                *row,
            )
            for index, (received_at, row) in enumerate(zip(arrival_times, rows))
        ]

    def make_call_report(src_file: str, month: dt.date) -> list[tuple]:
        rows = []
        for title in [*rng.sample(TITLES, 8), choice(TITLES)]:
            headers = rng.sample(
                [
                    "1",
                    "2",
                    "02",
                    "003",
                    "31",
                    "0",
                    "32",
                    " 4",
                    "Total",
                    "Total",
                    "note",
                    None,
                ],
                8,
            )
            rows.append([title, *headers])
            for label in rng.choices(
                [
                    " ADT_A Alex",
                    "adt_b",
                    "adt_c\xa0C",
                    "adt_d D",
                    "adtx",
                    "Total",
                    None,
                ],
                k=choice([0, 3, 4, 5]),
            ):
                rows.append([label, *rng.choices(CELLS, k=choice([3, 8, 8, 9]))])
            rows += rng.choices([None, [], [None, None], "skipped"], k=choice([1, 2]))
        received_at = choice(_ARRIVAL_TIMES)
        return [
            (src_file, src_row, received_at, month, cells)
            for src_row, cells in enumerate(rows, 1)
            if cells != "skipped"
        ]

    def make_closure_row() -> tuple:
        feed = choice(["closed"] * 3 + ["archived", "other"])
        return (
            feed,
            random_timestamp(),
            choice(LOGINS),
            choice(STATUSES),
            choice(CASES),
            choice(CASES),
        )

    duplicate_chain = [
        ("closed", random_timestamp(), "adt_a", "Doublon", f"c{n}", f"c{n + 1}")
        for n in range(6)
    ]
    roster_rows = [
        *(
            ("Nord", " ADT_A ", "Alex"),
            ("SUD", "adt_a", "alex"),
            ("Sud", "adt_b", "Sam"),
            (None, "adt_c", "Zoé"),
        ),
        *(
            ("Sud", "adt_old", "SAM"),
            ("Été", "adt_old", "Sam M"),
            ("", "adt_é", "Sam M"),
            ("Nord", None, "Chris"),
        ),
        *(
            ("Nord", "adt_d", None),
            ("Robots", "adt_auto", "adt_a"),
            ("Nord", " ", ""),
            (None, None, None),
        ),
    ]
    return {
        "roster": [
            ("roster.xlsx", src_row, _ARRIVAL_TIMES[0], *row)
            for src_row, row in enumerate(roster_rows, 2)
        ],
        "attendance": make_table(
            90,
            lambda: (
                choice(RAW_DATE_STRINGS),
                choice(NAMES),
                *rng.choices(NUMBERS, k=3),
            ),
        ),
        "tally_ba": make_table(
            40, lambda: (random_timestamp(), choice(LOGINS), choice(TEXTS))
        ),
        "tally_bo": make_table(
            50,
            lambda: (
                choice(RAW_DATE_STRINGS),
                choice(LOGINS),
                *rng.choices(NUMBERS, k=3),
                0.0,
                None,
                NAN,
                0.0,
                choice(NUMBERS),
            ),
        ),
        "tally_pdd": make_table(
            40,
            lambda: (
                choice(RAW_DATE_STRINGS),
                choice(LOGINS),
                choice(["C1", "C2", "-", None]),
            ),
        ),
        "tally_rs": make_table(
            30, lambda: (choice(RAW_DATE_STRINGS), choice(LOGINS), None)
        ),
        "mail_messages": make_table(
            400,
            lambda: (
                choice(["FR", "FR", "BEFR", "NL"]),
                random_timestamp(),
                choice(LOGINS),
                choice(CASES),
            ),
        ),
        "case_closures": make_table(120, make_closure_row)
        + [
            ("chain.xlsx", n, _ARRIVAL_TIMES[1], *row)
            for n, row in enumerate(duplicate_chain, 2)
        ],
        "csat_surveys": make_table(
            200,
            lambda: (
                random_timestamp(),
                choice(LOGINS),
                choice(ORIGINS),
                choice(NUMBERS),
                choice([0.0] * 6 + [1.0, 1.0, 0.5, NAN, None]),
                choice(CASES),
                choice(TEXTS),
            ),
        ),
        "evaluations": make_table(
            70,
            lambda: (
                random_timestamp(),
                choice(LOGINS),
                choice(["Mail 2021", "Call entrant 2021\xa0", "mail 2021", None]),
                choice(["V1", "", None]),
                choice(NUMBERS),
            ),
        ),
        "call_report_rows": [
            row
            for index, month in enumerate(
                ["2022-10-01", "2022-10-01", "2022-11-01", "2022-12-01", "2022-12-01"]
            )
            for row in make_call_report(f"site{index}/calls.xlsx", day(month))
        ],
    }
