"""Generate random input tables with many edge cases. All values, even corrupt ones, are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from staffspan import codes
from staffspan.sources import schemas
from tests.samples import EXTRACT_DATE, make_delivery, format_source_date

_PLACEHOLDER_ID = 2**40
_POSITIONS = [*range(100, 130), 0, -5]

_ANCHOR_DATES = [
    date(2020, 12, 31),
    date(2021, 3, 31),
    date(2022, 1, 1),
    date(2023, 1, 31),
    date(2023, 9, 17),
    date(2024, 2, 29),
    EXTRACT_DATE,
    date(2027, 12, 31),
]
_DAY_OFFSETS = [-61, -1, 0, 0, 0, 1, 30, 31, 60, 61, 91, 181]
_INVALID_DATES = [
    None,
    "",
    "TBD",
    "2/30/2023",
    "2024-01-05",
    "1/5/24",
    " 1/5/2024",
    "1/5/2024\n",
]
_EXTREME_DATES = ["1/1/0001", "10/10/1582", "1/1/1901", "12/31/2099", "12/31/9999"]

_TRANSACTION_CHOICES = {
    "eff_seq": [0, 0, 0, 1, 9, 10, -1],
    "in_program": [*"YYYYYYNN", "y", "", None],
    "reason_descr": [
        *["Hire", codes.END_OF_TERM, codes.EXTENSION] * 3,
        codes.SUNSET_NOTICE,
        None,
    ],
    "appt_type": [
        *[codes.SUBSTANTIVE] * 4,
        *codes.RULE_CODES["appt_type"],
        " Acting",
        None,
    ],
    "empl_class": [
        *codes.RULE_CODES["empl_class"] * 2,
        "Casual",
        "INDETERMINATE",
        None,
    ],
    "pay_status": [
        *[codes.ACTIVE] * 4,
        *codes.ON_STRENGTH,
        "Terminated",
        "Active\xa0",
        None,
    ],
    "position_no": [*_POSITIONS, *[100] * 8, None, None],
    "work_region": ["North", "North", "Côte Sud", "", None],
    "weekly_hours": [
        Decimal("37.50"),
        Decimal("18.75"),
        Decimal("0"),
        Decimal("99.99"),
        None,
    ],
    "remarks": [None, "", 'said "no",\r\nthen left'],
}

_MISTYPED_NUMBERS = ["0121", "PN122 ", "TBD", " "]
_SHEET_CHOICES = {
    "position_ref": [
        *map(str, _POSITIONS[:20]),
        "100",
        "100",
        *_MISTYPED_NUMBERS,
        "",
        None,
    ],
    "job_title": [
        "Field Biologist",
        " field biologist",
        "Senior Clerk",
        "Clerk",
        "",
        None,
    ],
    "branch_name": ["Science", "Science", "Ops, West", "", None],
    "work_region": _TRANSACTION_CHOICES["work_region"],
    "location_address": ["1 Quay Rd, Unit 2", " 9 Allée ", "", None],
    "city": ["Alder", "Alder", "Birch", "", None],
    "class_code": ["BQ-03", "bq 1", "SZ-LAB 02", "É-1", "123", "", None],
    "notes": ['a "quoted", note', "two\nlines", "C:\\new\\", "#1", '"', " ", "", None],
}


def generate_edge_case_tables(seed):
    """Return rows for all five input tables, keyed by table name."""
    rng = random.Random(seed)
    transactions = _generate_transactions(rng)
    return {
        "hr_transactions": _add_duplicates(rng, transactions),
        "hr_updates": _add_duplicates(rng, _generate_changes(rng, transactions)),
        "position_tracker": [
            _generate_tracker_row(rng, f"T{number}") for number in range(60)
        ],
        "position_list": _add_duplicates(
            rng, [_generate_position_list_row(rng) for _ in range(70)] + [{}]
        ),
        "position_files": [_generate_delivery(rng, file_id) for file_id in range(40)],
    }


def _add_duplicates(rng, rows):
    rows_with_duplicates = [*rows, *rng.sample(rows, len(rows) // 10), *[rows[0]] * 12]
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _random_date(rng):
    return rng.choice(_ANCHOR_DATES) + timedelta(days=rng.choice(_DAY_OFFSETS))


def _random_date_string(rng):
    day = _random_date(rng)
    candidates = [
        format_source_date(day),
        f"{day:%m/%d/%Y}",
        rng.choice(_INVALID_DATES),
        rng.choice(_EXTREME_DATES),
    ]
    return rng.choices(candidates, [60, 30, 6, 4])[0]


def _mutate_row(rng, row):
    """Return a copy of ``row`` with new random dates and some other fields resampled."""
    sampled_fields = {
        name: rng.choice(values) for name, values in _TRANSACTION_CHOICES.items()
    }
    unchanged_fields = {
        name: row[name]
        for name in row
        if name not in sampled_fields or rng.random() < 0.55
    }
    entered_on = rng.choice([None, _random_date(rng), _random_date(rng)])
    return {
        **sampled_fields,
        **unchanged_fields,
        "eff_date": _random_date_string(rng),
        "entered_on": entered_on,
    }


def _generate_transactions(rng):
    record_keys = [
        (person_id, empl_record)
        for person_id in range(-1, 28)
        for empl_record in range(rng.randint(1, 3))
    ]
    record_keys += [(_PLACEHOLDER_ID, empl_record) for empl_record in range(12)]
    rows = []
    for person_id, empl_record in record_keys:
        row = {
            "person_id": person_id,
            "empl_record": empl_record,
            "data_update_date": EXTRACT_DATE,
        }
        for _ in range(rng.choice([1, 3, 8, 20])):
            row = _mutate_row(rng, row)
            rows.append(row)
    rng.shuffle(rows)
    for row in rows[:20]:
        row["data_update_date"] = EXTRACT_DATE - timedelta(days=1)
    return [{**row, "txn_id": txn_id} for txn_id, row in enumerate(rows)]


def _generate_changes(rng, transactions):
    unmatched_rows = [
        {**row, "txn_id": 10_000 + row["txn_id"]} for row in transactions[:15]
    ]
    targets = [*rng.sample(transactions, 50), *unmatched_rows]
    delays = [timedelta(hours=hours) for hours in (0, 0, 3, 24, 200)]
    delays += [timedelta(hours=24, microseconds=1), timedelta(microseconds=-1)]
    return [
        {
            **rng.choice(
                [row, _mutate_row(rng, row), {**row, "person_id": rng.randrange(30)}]
            ),
            "change_id": change_id,
            "change_kind": rng.choice(
                ["insert", "insert", "update", "update", "delete", "Delete"]
            ),
            "changed_at": datetime(2024, 11, 3) + rng.choice(delays),
            "data_update_date": EXTRACT_DATE
            + timedelta(days=rng.choice([-3, 1, 30, change_id // 2])),
        }
        for change_id, row in enumerate(rng.choices(targets, k=150))
    ]


def _generate_sheet_fields(rng, columns):
    return {
        name: rng.choice(_SHEET_CHOICES[name])
        for name in columns
        if name in _SHEET_CHOICES
    }


def _generate_tracker_row(rng, pn_id):
    return {
        **_generate_sheet_fields(rng, schemas.TRACKER_SCHEMA),
        "pn_id": pn_id,
        "approved_on": _random_date_string(rng),
    }


def _generate_position_list_row(rng):
    def generate_code(number):
        return rng.choices(
            [f"PN{number}", f"07{number}", "P", "", None], [30, 6, 1, 1, 1]
        )[0]

    number = rng.choice(_POSITIONS)
    links = {
        "position_code": generate_code(number),
        "reports_to": generate_code(number + rng.choice([-1, -1, 0, 2])),
    }
    return {**_generate_sheet_fields(rng, schemas.POSITION_LIST_SCHEMA), **links}


def _generate_delivery(rng, file_id):
    kind = rng.choice([codes.TRACKER_FILE, codes.POSITIONS_FILE])
    columns = list(
        schemas.TRACKER_SCHEMA
        if kind == codes.TRACKER_FILE
        else schemas.POSITION_LIST_SCHEMA
    )
    columns = (
        rng.sample([*columns, "Budget, $"], len(columns))
        + columns[: rng.random() < 0.15]
    )

    def generate_header(name):
        spaced_name = name.replace("_", " ")
        return rng.choice(
            [
                name,
                spaced_name.upper(),
                f"\xa0{{{spaced_name}}};",
                f"=({name.title()})\t",
            ]
        )

    def format_field(text):
        text = (text or "").translate(str.maketrans("", "", '"\n\\'))
        return (
            f'"{text}"'
            if "," in text or not text.strip() or rng.random() < 0.2
            else text
        )

    def generate_line():
        pn_id = rng.choice(["T1", "T1", "T2", "T3", "N1", ""])
        row = {**_generate_tracker_row(rng, pn_id), **_generate_position_list_row(rng)}
        fields = [*(format_field(row.get(name)) for name in columns), "", "surplus"]
        return ",".join(
            fields[: rng.choice([0, 2, len(columns), len(columns), len(fields)])]
        )

    lines = [",".join(format_field(generate_header(name)) for name in columns)]
    lines += [generate_line() for _ in range(rng.randrange(9))]
    text = rng.choice(["", "\ufeff", "\ufeff\r\n"]) + rng.choice(["\n", "\r\n"]).join(
        lines
    )
    text = rng.choices([text, text + "\n", "", None], [10, 10, 1, 1])[0]
    return make_delivery(file_id, text, kind, f"2024-10-{rng.randint(10, 14)} 09:00")
