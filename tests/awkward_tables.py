"""Small input tables that combine edge-case values. All names, phone numbers and malformed strings are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from loglab.sources.files import INPUT_SCHEMAS
from tests.sheet_files import (
    HEADERS,
    make_workbook_row,
    build_workbook,
    build_result_workbook,
    rows_xml,
)
from tests.support import arrow_table, make_log_row, make_lab_result_rows

LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)

ADDRESS_LINES = [
    *(
        f"10.0.{n % 3}.{n}\t{region}"
        for n, region in enumerate(["North", "Юг", "north", "😀", "\uffee"] * 3)
    ),
    *(
        "gate\tNorth",
        "gate\tNorth",
        "gate\tEast",
        "bare",
        "",
        None,
        " padded\tNorth",
        "extra\tЮг\tmore",
    ),
    *(
        "2001:db8::7\t😀",
        "2001:db8::7\t\uffee",
        "wide\t" + "A" * 31,
        "wide\tЮг",
        "fits\t" + "😀" * 30,
    ),
]
ADDRESSES = [
    *(f"10.0.{n % 3}.{n}" for n in range(19)),
    "bare",
    "",
    "padded",
    "extra",
    "2001:db8::7",
    "wide",
    "fits",
]
AGENTS = [
    *(
        "Chrome/5.0 (X11)",
        "Chrome/06",
        "Chrome/x",
        "chrome/5",
        "Opera Mini/9.8",
        "Зорька/1/2",
        "curl",
    ),
    *(
        "",
        "/1.0",
        '"Quoted/2"',
        "Eleven char/1",
        "Long/" + "я" * 195,
        "Long/" + "я" * 196,
    ),
]
LINKS = [
    "",
    "/",
    "/a",
    "/A",
    "/a/",
    "😀" * 50,
    "x" * 51,
    *(f"/page/{n}" for n in range(12)),
]
ODD_TIMESTAMPS = [
    *(
        "",
        "-",
        "20240101",
        "20230229120000",
        "20240101240000",
        "20240101126000",
        "20240101120060",
    ),
    *(
        " 20240101120000",
        "202401011200000",
        "٢0240101120000",
        "00000101120000",
        "+0240101120000",
    ),
    *(
        "00010101000000",
        "15821010120000",
        "19691231235959",
        "19700101000000",
        "20370101000000",
    ),
    *("20240229235959", "20240310023000", "99991231235959"),
]

CATALOG = [
    ("HB", "Гемоглобин", "г/л", 120.0, 160.0),
    ("GLU", "Глюкоза", None, 3.5, 5.5),
    ("GLU", "Глюкоза", None, 3.5, 5.5),
    ("TWO", "First method", None, 4.0, 6.0),
    ("TWO", "Second method", None, None, 8.0),
    ("AB", None, None, None, None),
    ("NAN", "Bounds not given", None, float("nan"), 5.0),
    ("INV", "Inverted range", None, 10.0, 5.0),
    ("K/Ж 1", " <Odd> & name ", None, 0.0, None),
    ("", "", None, 1.0, 2.0),
    ("A-CODE-OF-21-LETTERS!", "Long code", None, 1.0, 2.0),
    ("UNUSED", "Never ordered", None, 1.0, 2.0),
    (None, "Draft", None, 1.0, 2.0),
]
CODES = [
    "HB",
    "GLU",
    "TWO",
    "AB",
    "NAN",
    "INV",
    "K/Ж 1",
    "",
    "A-CODE-OF-21-LETTERS!",
    "hb",
    "HB ",
    "XX",
    None,
]
PARSEABLE_VALUES = [
    "4",
    "3.5",
    "5.5",
    "5.",
    ".5",
    ",5",
    "6,1",
    "7",
    "0",
    "007",
    "130",
    "9" * 25,
    "+",
    "-",
    "Пол",
    "Отр",
]
ODD_VALUES = [
    *(
        "положительно",
        "Обнаружено",
        "Не обнаружено",
        "Oтр",
        "Норма",
        "-1.5",
        "+5",
        "1.2.3",
        "1,2.3",
        ".",
        ",",
    ),
    *("1e3", "5d", " 4", "4\n", "NaN", "Infinity", "٣", "", None),
]
PATIENT_IDS = [*range(2, 30), -5, 0, LARGEST_ID, SMALLEST_ID, None]
NAMES = [
    "Иванова Анна",
    " ИВАНОВА  АННА",
    '<Д\'Арк> & "Ко"',
    "",
    "😀" * 40,
    "я" * 101,
    "a\r\nb\x01_x0041_",
    None,
]
PHONES = [
    *(f"+0 (000) 555-01-{n:02d}" for n in range(20)),
    *("0-000-555-0101", "0000000", "123456", "нет", "", "1" * 21, None),
]


def generate_edge_case_rows(seed=7):
    """Generate rows for each input table, skewed so one IP and one patient have about a third of their table's rows."""
    rng = random.Random(seed)
    return {
        "log_lines": _generate_log_lines(rng),
        "ip_lines": [(line,) for line in ADDRESS_LINES],
        "lab_results": _generate_lab_results(rng),
        "test_catalog": CATALOG,
        "patients": _generate_patients(rng),
        "lab_workbooks": _generate_lab_workbooks(rng),
        "mirror_log_lines": _generate_log_lines(rng),
        "address_reviews": _generate_reviews(
            rng, [*ADDRESSES, "gate", " gate ", "never seen", None]
        ),
        "desk_contacts": _generate_patients(rng),
        "duplicate_reviews": _generate_reviews(rng, PATIENT_IDS, PATIENT_IDS),
    }


def write_tables(folder, **rows):
    """Write every input table to `folder` as Parquet. Tables missing from `rows` are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _generate_log_lines(rng):
    lines = []
    for batch_id in range(-2, 38):
        day = datetime(2024, 1, 22) + timedelta(days=rng.randrange(50))
        is_clean = batch_id % 3 == 0
        for _ in range(25):
            event_time = day + timedelta(
                seconds=rng.choice([0, 1800, 3601, 5401, 9000, 86399])
            )
            received_at = event_time + timedelta(
                hours=rng.choice([-1, 0, 20, 20, 50, 168]),
                microseconds=rng.randrange(2),
            )
            timestamp = (
                rng.choice(ODD_TIMESTAMPS)
                if not is_clean and rng.random() < 0.15
                else f"{event_time:%Y%m%d%H%M%S}"
            )
            ip = (
                "gate"
                if rng.random() < 0.33
                else rng.choice(ADDRESSES[:20] if is_clean else ADDRESSES)
            )
            agent = rng.choice(AGENTS[:7] if is_clean else AGENTS)
            link = rng.choice(LINKS[:6] if is_clean else LINKS)
            lines.append(
                make_log_row(ip, agent, timestamp, link, batch_id, received_at)
            )
    malformed = [
        None,
        None,
        "",
        "gate",
        "gate\t-\t-\t20240201000000",
        make_log_row("gate", "Two\nlines/1")[0],
    ]
    lines += [(data, 50 + n, datetime(2024, 2, 1)) for n, data in enumerate(malformed)]
    redelivered = [
        (data, 99, received_at + timedelta(days=2))
        for data, _, received_at in rng.sample(lines, 40)
    ]
    return lines + rng.sample(lines, 40) + redelivered


def _generate_lab_results(rng):
    results = []
    for sheet_id in range(-4, 36):
        values = PARSEABLE_VALUES + (ODD_VALUES if sheet_id % 2 else [])
        patient_ids = [
            1 if rng.random() < 0.33 else rng.choice(PATIENT_IDS)
            for _ in range(rng.randrange(1, 25))
        ]
        day = datetime(2024, 1, 3) + timedelta(days=rng.choice([0, 10, 29, 40, 58, 70]))
        received_at = day + timedelta(microseconds=sheet_id % 2)
        results += make_lab_result_rows(
            [(p, rng.choice(CODES), rng.choice(values)) for p in patient_ids],
            sheet_id,
            received_at,
        )
    single_visit_results = [
        (77, "XX", "7"),
        (78, "GLU", "9"),
        (79, "HB", "1"),
        (79, "HB", "?"),
    ]
    results += make_lab_result_rows(
        single_visit_results, 90, datetime(2024, 3, 10, 2, 30)
    )
    return results + rng.sample(results, 30)


def _generate_patients(rng):
    rows = [
        (rng.choice(PATIENT_IDS), rng.choice(NAMES), rng.choice(PHONES))
        for _ in range(45)
    ]
    boundary_rows = [
        (LARGEST_ID, "Last", "7654321"),
        (SMALLEST_ID, "First", "765-43-21"),
    ]
    return [
        (1, "Walk-ins", "0000000"),
        *rows,
        *rows[:4],
        *boundary_rows,
        (78, "Once", "1"),
        (79, "Junk", "2"),
    ]


def _generate_reviews(rng, *key_choices):
    def make_review(review_id):
        reviewed_at = datetime(2024, rng.randrange(1, 4), 1)
        return (
            review_id,
            *map(rng.choice, key_choices),
            rng.choice([True, False, False, None]),
            reviewed_at,
        )

    return [make_review(review_id) for review_id in range(40 * len(key_choices) ** 3)]


def _generate_lab_workbooks(rng):
    def build_random_workbook(values):
        patient_cells = [1, 1, 2, "3", 4.0, None]
        rows = [
            (rng.choice(patient_cells), rng.choice(CODES[:7]), rng.choice(values))
            for _ in range(12)
        ]
        return build_result_workbook(*rows, (None, None, None), (5, "XX", "Пол"))

    duplicate = build_random_workbook(PARSEABLE_VALUES)
    contents = [
        *(build_random_workbook([*PARSEABLE_VALUES, 6.1, 200]) for _ in range(6)),
        *(build_random_workbook(PARSEABLE_VALUES + ODD_VALUES) for _ in range(3)),
        *(
            duplicate,
            duplicate,
            duplicate,
            duplicate[:-30],
            None,
            None,
            b"plain text",
            build_result_workbook(),
        ),
        build_result_workbook((1, "HB", 1), (1, "HB", 2), ("1 ", "HB", 3)),
        build_result_workbook((1, "HB", 1), (1, "HB", 2), (1, "XX", 3)),
        build_result_workbook((1, "HB", 1), (1, "HB", 2), (2, "XX", 3)),
        build_result_workbook((1, "HB", 1), (1, CODES[8], 3)),
        build_workbook({"Hard": rows_xml([HEADERS])}),
        build_workbook({"hard": rows_xml([HEADERS[:2], (1, "HB")])}),
    ]
    return [
        make_workbook_row(
            n - 3,
            content,
            f"clinic/{rng.randrange(7)}.xlsx",
            datetime(2024, rng.randrange(1, 4), 1),
        )
        for n, content in enumerate(contents)
    ]
