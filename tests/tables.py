"""Builders for small test tables. All patients, encounters and notes are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from carelens.sources.schemas import INPUT_TABLES, TABLES

NAN = float("nan")

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "array<string>": pa.list_(pa.string()),
}

# Lookback window starts, as-of dates, label window ends and month ends clamped by month arithmetic.
EDGE_DAYS = [
    date.fromisoformat(day)
    for day in (
        "2023-02-28 2023-05-31 2023-08-31 2023-11-30 2024-02-29 2024-05-01 2024-05-31 2024-06-30 "
        "2024-08-29 2024-08-31 2024-11-01 2024-11-30"
    ).split()
]
# 02:30 does not exist in some time zones on the day daylight saving time starts.
EDGE_TIMES = [time(0), time(0), time(0, 1), time(2, 30), time(12, 0, 0, 120), time.max]

SENTENCES = [
    "Needs a shelter bed after an eviction.",
    "HOUSING is unstable; rent unpaid!",
    "Seen in the emergency department for acute pain.",
    "Food insecurity discussed, café voucher given.",
    "History of substance use and\tpsychiatric care.\n",
    'Said "no" to discharge planning \\ follow-up.',
    "Жилья нет 14 недель 🙂",
    "été snake_case ²³ 住处",
]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling omitted columns with null."""
    columns = (column.split() for column in TABLES[table_name].ddl.split(","))
    return pa.Table.from_pylist(
        rows, pa.schema({c: ARROW_TYPES[dtype] for c, dtype in columns})
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all twelve input tables to a folder as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table.name, rows.get(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def make_rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate tables with nulls, NaN, ties, boundary dates, duplicate keys and patient_id skew."""
    rng = random.Random(seed)
    patient_ids = [f"P{n:02d}" for n in range(36)] + ["", "O'Neil", "é", "𝒫"]

    def one_of(*values):
        return lambda: rng.choice(values)

    def random_date():
        offset = rng.choice([0, 0, 0, -1, 1, 10, rng.randint(-100, 100)])
        return rng.choice(EDGE_DAYS) + timedelta(offset)

    def random_timestamp():
        return datetime.combine(random_date(), rng.choice(EDGE_TIMES))

    def random_score():
        return rng.choice(
            [0.0, 0.3, 0.5, 0.7, 0.9, 0.9, 1.0, -0.1, 1.2, NAN, rng.random()]
        )

    def random_text():
        text = " ".join(rng.choices(SENTENCES, k=rng.randint(1, 3)))
        return rng.choice([text] * 9 + ["", " \n", "?!"])

    random_facility = one_of(
        "Shelter A", "shelter a ", "Outreach B", "General", "General", "Ünit", ""
    )
    random_service_line = one_of(
        "Emergency", "Emergency", "emergency", "Psychiatry", "Wound Care"
    )
    random_zipcode = one_of("01001", "1001", "01001 ", "10002", "ZZZZZ")
    random_note_type = one_of("Social Work", "social work", "Progress")
    generators_by_column = {
        "patient_id": one_of(*["P00"] * 20, *patient_ids, "X", "X"),
        "encounter_id": lambda: f"e{rng.randrange(420)}",
        "gender": one_of("F", "M", "f"),
        "insurance_status": one_of("public", "none", "Public "),
        "current_zip": random_zipcode,
        "zipcode": random_zipcode,
        "facility_name": random_facility,
        "service_line": random_service_line,
        "icd10_code": one_of("Z59.0", " z59.1", "F102", "F1", " ", ""),
        "diagnosis_description": one_of(
            "acute pain", "Pain, acute", "lack of housing", "", "zzz"
        ),
        "medication_name": one_of("Drug A", "drug a ", "Drug B"),
        "status": one_of("active", "active", "Active", "discontinued"),
        "lab_type": one_of("BP", "A1C"),
        "lab_value": one_of(0.0, -0.0, 1.5, 9999.0, -1.0, NAN, -NAN, float("inf")),
        "flag_type": one_of(
            "homelessness", "food_insecurity", "housing_unstable", "Other", "-"
        ),
        "source": one_of("EHR", "external"),
        "note_type": random_note_type,
        "doc_type": random_note_type,
        "note_text": random_text,
        "risk_weight": one_of(0.25, 0.5, 1.0),
    }
    generators_by_type = {
        "string": one_of("a", "b"),
        "date": random_date,
        "timestamp_ntz": random_timestamp,
        "boolean": one_of(True, True, False),
        "double": random_score,
        "array<string>": one_of([], ["age"]),
    }

    def generate_row(table):
        columns = (column.split() for column in table.ddl.split(","))
        return {
            name: (
                generators_by_column.get(name, generators_by_type[dtype])()
                if name in table.required or rng.random() > 0.1
                else None
            )
            for name, dtype in columns
        }

    def generate_fact_rows(table, count):
        rows = [
            generate_row(table) | {table.key: f"{table.name[0]}{n}"}
            for n in range(count)
        ]
        for _ in range(count // 3):
            new_values = generate_row(table)
            changed_columns = rng.sample(table.columns[1:], rng.randint(0, 2))
            rows.append(
                rng.choice(rows) | {name: new_values[name] for name in changed_columns}
            )
        rng.shuffle(rows)
        return rows

    tables = {}
    for table in INPUT_TABLES:
        if table.key == "patient_id":
            ids = patient_ids if table.name == "patients" else [*patient_ids[:-6], "X"]
            tables[table.name] = [
                generate_row(table) | {"patient_id": patient_id} for patient_id in ids
            ]
        elif table.dated_by:
            tables[table.name] = generate_fact_rows(
                table, 60 if table.name == "social_flags" else 400
            )
        else:
            first_row = generate_row(table)
            duplicate_key_row = generate_row(table) | {table.key: first_row[table.key]}
            tables[table.name] = [
                first_row,
                duplicate_key_row,
                generate_row(table),
                generate_row(table) | {table.key: "unused"},
            ]
    return tables
