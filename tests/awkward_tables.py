"""Generate a small dataset dense in edge cases. All data is synthetic, including the malformed text."""

import json
import random
from dataclasses import replace
from datetime import datetime, timedelta

from reliefledger.schemas import ETL_CONTROL, MONEY, RECORD, TEXT, TIMESTAMP, Field
from reliefledger.sources.envelopes import RECORDS_KEY
from reliefledger.sources.landed import (
    FEED_PAGES,
    FEED_RECORDS,
    LOCATION_LIST,
    PROJECT_UPDATES,
    RUN_LOG,
    STORED_PROJECTS,
)
from tests.builders import make_envelope, page, write_rows

TEXTS = [
    None,
    "",
    " ",
    "A",
    "a",
    "A ",
    "null",
    "Unknown",
    "é",
    "￮",
    "😀",
    "Small",
    "Large",
]
AMOUNTS = [
    None,
    "0",
    "-0.01",
    "-5000",
    "0.01",
    "5000",
    "5000",
    "9999.99",
    "10000",
    "100000",
    "100000.01",
    "9e12",
]
TIMES = [
    None,
    "1999-12-31T23:59:59.999999",
    "2000-01-01",
    "2020-03-08T02:30:00",
    "2020-03-08T02:30:00.000001",
    "2020-11-01T01:30:00",
    "2021-03-31",
    "2023-12-31T23:59:59",
    "2024-01-01",
    "2026-01-01T12:00:00",
    "2026-01-02",
]
RAW_TEXTS = [*TEXTS, "nan", "NaN", "NaT", "None", 'say "hi"\n\t\\', "😀" * 11]
RAW_AMOUNTS = [
    None,
    "",
    "nan",
    "1,000",
    "$5",
    "5d",
    " 12 ",
    ".5",
    "+40.5",
    "1e3",
    "2.675",
    "-0.005",
    "9999.995",
    "7",
]
RAW_TIMES = [
    None,
    "",
    "NaT",
    "2020",
    "2021-02-30",
    "2020-02-29",
    " 2020-03-08 02:30:00 ",
    "2020-03-08T02:30:00.123456Z",
    "2020-03-08T08:00:00+05:30",
    "2020-12-31T23:30:00.5-05:00",
    "2020-03-08T24:00:00",
    "2020-03-08T02:30",
]
# The night daylight saving time ended in the test session's time zone.
FIRST_RECEIVED_AT = datetime(2023, 11, 4, 23)

LANDED_RECORDS = replace(
    FEED_RECORDS, fields=(*FEED_RECORDS.fields, Field("intakeChannel", TEXT))
)
TABLES = (
    STORED_PROJECTS,
    PROJECT_UPDATES,
    LANDED_RECORDS,
    FEED_PAGES,
    RUN_LOG,
    ETL_CONTROL,
    LOCATION_LIST,
)


def generate_edge_case_rows(seed=7):
    """Return shuffled rows for each of ``TABLES``, keyed by table."""
    rng = random.Random(seed)
    projects = [
        _generate_project(rng, disaster_number, index)
        for disaster_number in (-5, 0, 1, 2, 2**40)
        for index in range(60)
    ]
    tables = [
        projects,
        _generate_updates(rng, projects),
        _generate_landed_records(rng),
        _generate_pages(rng),
        _generate_run_log(rng),
        _generate_etl_control(),
        _generate_locations(),
    ]
    for rows in tables:
        rng.shuffle(rows)
    return dict(zip(TABLES, tables))


def write_tables(data_dir, rows_by_table, files=3):
    for table, rows in rows_by_table.items():
        for index in range(files):
            write_rows(
                data_dir / f"{table.name}.parquet" / f"part-{index}.parquet",
                table,
                rows[index::files],
            )
    return str(data_dir)


def _generate_project(rng, disaster_number, index):
    values_by_type = {TEXT: TEXTS, MONEY: AMOUNTS, TIMESTAMP: TIMES}
    row = {
        field.name: rng.choice(values_by_type[field.type])
        for field in STORED_PROJECTS.fields
        if field.type in values_by_type
    }
    row["application_title"] = rng.choice(
        [None, " \t", "Road É", " road\r\n É", "ROAD é", "Dam"]
    )
    if index % 3:
        # Put most projects in a few groups, so the groups are large enough for quartiles and duplicates.
        group_keys = {
            name: rng.choice([None, "A"])
            for name in ("incident_type", "damage_category_code", "applicant_id")
        }
        row |= group_keys | {
            "project_amount": rng.choice([*["5000", "5001", "5002"] * 9, *AMOUNTS])
        }
    return row | {
        "disaster_number": disaster_number,
        "pw_number": ["{}", "0{}", "{} "][index % 3].format(index // 3),
    }


def _generate_updates(rng, projects):
    latest_by_key = {
        (row["disaster_number"], row["pw_number"]): row for row in projects
    }
    rows = []
    for update_id in range(-30, 1200, 3):
        new_row = _generate_project(
            rng, rng.choice([0, 1, 1, 3]), rng.choice([0, 0, rng.randrange(70)])
        )
        key = new_row["disaster_number"], new_row["pw_number"]
        changed_columns = rng.sample(RECORD.columns, rng.choice([0, 1, 3, 25]))
        latest_by_key[key] = latest_by_key.get(key, new_row) | {
            name: new_row[name] for name in changed_columns
        }
        delay = timedelta(
            days=rng.choice([0, 1, 9, 40]),
            minutes=15 * rng.randrange(40),
            microseconds=rng.randrange(2),
        )
        rows += [
            latest_by_key[key]
            | {"update_id": update_id, "received_at": FIRST_RECEIVED_AT + delay}
        ] * rng.choice([1, 1, 3])
    return rows


def _generate_raw_record(rng, invalid_rate):
    values_by_type = {TEXT: RAW_TEXTS, MONEY: RAW_AMOUNTS, TIMESTAMP: RAW_TIMES}
    record = {
        field.feed_name: rng.choice(values_by_type[field.type])
        for field in RECORD.fields
        if field.type in values_by_type
    }
    record["disasterNumber"] = rng.choice(["0", " 1", "+1 ", "-5", "0003"])
    record["pwNumber"] = rng.choice(
        [str(rng.randrange(40)), "01", "x" * 50 + "a", "x" * 50 + "b"]
    )
    if rng.random() < invalid_rate:
        invalid_fields = [
            ("disasterNumber", "7.5"),
            ("disasterNumber", str(2**63)),
            ("pwNumber", "None"),
            ("hash", "h" * 65),
        ]
        record |= dict(
            rng.sample(
                [
                    *invalid_fields,
                    ("projectAmount", "1e16"),
                    ("totalObligated", "-1e20"),
                ],
                rng.choice([1, 2]),
            )
        )
    return record


def _generate_landed_records(rng):
    rows = [
        _generate_raw_record(rng, 0.2)
        | {
            "ingest_seq": 5 * index,
            "received_at": rng.choice(TIMES[1:]),
            "intakeChannel": "fax",
        }
        for index in range(300)
    ]
    rows[17]["damageCategoryDescrip"] = "d" * 300
    return rows


def _generate_pages(rng):
    def make_records(count, invalid_rate=0.0):
        omitted_fields = rng.sample(
            ["projectAmount", "county", "lastRefresh", "hash", "stateAbbreviation"],
            rng.randrange(3),
        )
        overrides = [
            {},
            {},
            {"disasterNumber": 2, "pwNumber": 7},
            {"Hash": None, "audit": {"county": "x"}},
        ]
        return [
            {
                name: value
                for name, value in record.items()
                if name not in (*omitted_fields, rng.choice(["totalObligated", ""]))
            }
            for record in (
                _generate_raw_record(rng, invalid_rate) | rng.choice(overrides)
                for _ in range(count)
            )
        ]

    runs = [
        [
            (0, make_records(100), 200),
            (100, make_records(101), 399),
            (200, make_records(3), 200),
            (300, make_records(5), 200),
        ],
        [
            (0, make_records(100), 200),
            (200, make_records(5), 200),
            (50, make_records(2), 200),
            (-100, make_records(100), 200),
        ],
        [
            (0, make_records(100), 200),
            (100, make_records(100, 0.1), 200),
            (200, make_records(5), 200),
        ],
        [(0, make_records(100), 200), (100, [], 200)],
        [(0, [*make_records(2), 5, None, json.dumps(make_records(1)[0]), []], 200)],
        [(0, [1, None], 200)],
        [(100, make_records(5), 200)],
        [(0, make_records(5), 400)],
        [(0, make_records(5), None)],
        *(
            [(0, body, 200)]
            for body in (
                None,
                "",
                "[]",
                "null",
                "{}",
                json.dumps({RECORDS_KEY: "none"}),
            )
        ),
        *(
            [(0, body, 200)]
            for body in (
                make_envelope(make_records(3))[:-2],
                make_envelope(make_records(3)) + "{}",
                f" {make_envelope(make_records(3))}\n",
            )
        ),
    ]
    page_ids = iter(rng.sample(range(1000), 40))
    return [
        page(next(page_ids), content, offset, run_id, status)
        for run_id, fetches in enumerate(runs)
        for offset, content, status in fetches
    ]


def _generate_run_log(rng):
    return [
        {
            "entry_id": 2 * index,
            "process_name": rng.choice(
                ["busy", "busy", "Busy", "bare", f"once-{rng.randrange(40)}"]
            ),
            "ended_at": FIRST_RECEIVED_AT
            + timedelta(milliseconds=rng.randrange(20_000_000)),
            "outcome": rng.choice(["COMPLETED", "FAILED", "FAILED", "failed", None]),
            "table_rows": rng.choice([None, index]),
        }
        for index in range(200)
    ]


def _generate_etl_control():
    failed_run = {
        "last_run_timestamp": "2030-01-01",
        "last_offset": 300,
        "records_processed": 9,
        "status": "FAILED",
    }
    process_names = {40: "bare", -3: "untouched"}
    return [{"control_id": 7, "process_name": "busy", **failed_run}] + [
        {"control_id": control_id, "process_name": name}
        for control_id, name in process_names.items()
    ]


def _generate_locations():
    entries = [
        ("A", "Northland", "East", None),
        ("a", "Northland", None, "Coast"),
        ("A", "Northland", "West", "Hills"),
        ("A", "Southland", "South", "Plain"),
        ("😀", "Northland", "East", "Coast"),
        ("Unknown", "Northland", "West", "Hills"),
        ("", "Northland", "Unknown", "Unknown"),
    ]
    return [
        dict(zip(LOCATION_LIST.columns, (10 * index - 20, *entry)))
        for index, entry in enumerate(entries)
    ]
