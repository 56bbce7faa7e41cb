"""Small test datasets. All records, names and malformed values are synthetic."""

from __future__ import annotations

import csv
import random
import tempfile
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from lotcheck.operators.findings import AUTO_FIXED, FLAGGED
from lotcheck.plans.biochar import APPLICATION_TYPES
from lotcheck.schema import COUNT, DATE, NUMBER, TEXT, TIME
from lotcheck.sheets import BAGS, BATCHES, EVENTS, SCANS, SHEET_NAMES, SHEETS
from lotcheck.sources.csv_exports import EXPORT_SCHEMA
from lotcheck.sources.workbooks import UPLOAD_SCHEMA

Rows = dict[str, list[dict]]
_ARROW_TYPES = {"bigint": "int64", "int": "int32", "timestamp_ntz": "timestamp[us]"}

RUN_TIME = datetime(2025, 12, 31, 7)
EDGE_RUN_TIME = datetime(2024, 12, 31, 7)

# ``types`` lists a row's expected finding types; ``kept`` marks rows expected in the cleaned table.
_EDGE_CASES = {
    BATCHES.name: """\
row_id,activity_id,entry_time,biochar_amount_kg,carbon_content_pct,co2e_100,spc,types,kept,why
2,B1,2024-11-01 09:00:00,38.16,40,50,1,,y,off by exactly 0.01
3,B2,2024-11-02 09:00:00,40,,50,1,3 9,n,a negative bag counts in the sum
4,B3,2024-11-03 09:00:00,20,75,-5,-1,2 2 9,n,one finding per field
5,B4,2025-01-01 00:00:00,20,84,50,1,5,n,the day after the run
6,B5,2024-12-31 23:59:59,30,56,50,0,,y,the day of the run; no usable weights
7,B6,2024-11-06 09:00:00,10,56,50,1,,y,no bags
8,B7,2024-11-07 09:00:00,20.02,56,50,1,9,y,a mismatch alone removes nothing
""",
    BAGS.name: """\
row_id,bag_id,production_id,entry_time,weight,types,kept,why
2,B1-1,B1,2024-11-01 09:00:00,"18,15",1,y,repaired
3,B1-2,B1,2024-11-01 09:00:00,20,,y,shares its row id with a mismatched batch
4,B2-1,B2,2024-11-02 09:00:00,"-22,5",1 2,n,repaired and then negative
5,B2-2,B2,2024-11-02 09:00:00,,3,n,missing
6,B3-1,B3,2024-11-03 09:00:00,20,4,n,the first copy goes too
7,B3-1,B3,2024-11-03 09:00:00,22,4,n,the last readable weight counts
8,B3-1,B3,2024-11-03 09:00:00,none,3 4,n,a word for missing
9,B4-1,B4,2024-11-04 09:00:00,0,,y,zero is allowed
10,B4-2,B4,2025-03-01 09:00:00,20,5,n,future
11,B5-1,B5,not a date,abc,,y,unreadable text passes
12,B5-2,B5,2024-11-05 09:00:00,"1,234.5",1,n,beyond repair
13,B7-1,B7,2024-11-07 09:00:00,20,,y,its batch is off by 0.02
""",
    EVENTS.name: """\
row_id,activity_id,entry_time,application_date,application_type,types,kept,why
2,A1,2024-11-14 10:00:00,2024-12-14,Application-Pure Biochar,,y,exactly 30 days
3,A2,2024-11-14 10:00:00,2024-12-15,Sale-Pure Biochar,5,n,31 days
4,A3,2024-11-14 10:00:00,2025-06-01,Sale-Charged Biochar,5 5,n,future and gap
5,A4,2024-11-14 10:00:00,2024-11-14,sale-pure biochar,6,n,case matters
6,A5,2024-11-14 10:00:00,2024-01-01,,6,n,no type; a negative gap passes
7,A6,2025-01-02 10:00:00,2024-12-30,Application-Charged Biochar,5,n,future entry
""",
    SCANS.name: """\
row_id,application_id,bag_id,entry_time,bag_weight,types,kept,why
2,A1,B1-1,2024-11-14 10:00:00,18.15,,y,equals the repaired weight
3,A1,B1-2,2024-11-14 10:00:00,21,10,n,exactly 5 percent; used twice
4,A2,B1-2,2024-11-14 10:00:00,20,10,n,used twice
5,A1,B3-1,2024-11-14 10:00:00,20,8,n,20 against 22
6,A1,B3-1,2024-11-14 10:00:00,22,,n,removed only for sharing an id
7,A2,B9-9,2024-11-14 10:00:00,20,7,n,orphan
8,A2,B2-1,2024-11-14 10:00:00,22.5,,y,negative base; removal does not cascade
9,A3,B4-1,2024-11-14 10:00:00,5,,y,zero base
10,A3,,2024-11-14 10:00:00,20,,y,blank id
11,A4,B4-2,2025-02-01 10:00:00,20,5,n,future
""",
}

# Source edit that fills in the missing weight of bag B2-2 in the edge cases.
MISSING_WEIGHT_EDIT = {
    "edit_id": 1,
    "sheet": BAGS.name,
    "row_id": 5,
    "edit_kind": "set",
    "field": "weight",
    "new_value": "20",
    "edited_at": EDGE_RUN_TIME,
}

_MALFORMED_CELLS = {
    NUMBER: [
        None,
        "",
        " ",
        "\t",
        "NaN",
        " none ",
        "n/a",
        "inf",
        "12d",
        "1,234.5",
        ",",
        "-0",
        "0",
    ]
    + [
        "-3",
        "-22,5",
        " 20,5 ",
        "1.8E+01",
        "+7",
        "20.0000005",
        "1e12",
        "١٢",
        "-0.0000001",
        "400",
    ],
    COUNT: [None, "", "12.0", "3,0", "2.5", "-1", "many", "1e1"],
    DATE: [
        None,
        "",
        "2026-01-01",
        "2025-12-31",
        "2026-02-30",
        "3/7/2026",
        "2025-9-9",
        "2025-4-9",
    ],
    TIME: [
        None,
        "NaT",
        "2026-01-01 00:00:00",
        "2025-12-31 23:59:59",
        "2026-1-5",
        "2025-11-2",
    ]
    + [
        "3/7/2026 8:05",
        " 2026-03-01",
        "2025-03-09T24:00",
        "2018-11-04 00:30:00",
        "after lunch",
    ],
    TEXT: [
        None,
        "",
        " ",
        "nan",
        'say "hi", \\ twice\r\nthen\nstop\r',
        " Açaí 🌱 ",
        "ｚ",
        "NO-TAG",
    ],
}


def arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = (column.replace("`", "").split(" ") for column in schema.split(", "))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES.get(dtype, dtype)) for name, dtype in fields]
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def mounted(path: str | Path) -> str:
    """Return the ViewFS URI of a local path in the test session's mount table."""
    return f"viewfs://sites/disk{path}"


def list_parquet_files(directory: str) -> set[str]:
    """Recursively list Parquet files as relative paths. Every write produces new file names."""
    return {
        str(file.relative_to(directory)) for file in Path(directory).rglob("*.parquet")
    }


def read(directory: str, name: str) -> list[dict]:
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def write_landing_files(landing_dir: Path, tables: Rows) -> str:
    """Add one Parquet file per non-empty sheet to the landing directory."""
    for sheet in SHEETS:
        (landing_dir / sheet.name).mkdir(parents=True, exist_ok=True)
        if rows := tables.get(sheet.name):
            with tempfile.NamedTemporaryFile(
                dir=landing_dir / sheet.name, delete=False
            ) as file:
                pq.write_table(arrow_table(sheet.raw_schema, rows), file)
    return str(landing_dir)


def build_edge_case_rows() -> Rows:
    """Return passing and failing rows for every validation rule, for a run at ``EDGE_RUN_TIME``."""
    return {
        name: [
            {column: cell or None for column, cell in row.items()}
            | {"row_id": int(row["row_id"]), "landed_at": datetime(2024, 12, 1)}
            for row in csv.DictReader(csv_text.splitlines())
        ]
        for name, csv_text in _EDGE_CASES.items()
    }


def generate_messy_rows(seed: int = 7) -> Rows:
    """Generate random tables with malformed values, duplicate keys and out-of-order rows."""
    rng = random.Random(seed)
    batch_ids = [
        f"25{rng.randint(1, 13):02}{rng.randint(1, 31):02}-M{n}" for n in range(90)
    ]
    batch_ids += ["690101", "681231", "25"]
    bag_ids = [f"bag-{n}" for n in range(500)]
    event_ids = [f"event-{n}" for n in range(70)]
    typical_values = {
        "username": [f"operator.{n}@kilns.example" for n in (1, 2, 12)]
        + ["operator.operator.03"],
        "feedstock_type": ["Paddy straw", "Maize stover", "Paddy straw ", "Palm frond"],
        "application_type": [*APPLICATION_TYPES * 3, "Application-Compost Blend"],
        "application_date": ["2025-03-09", "2025-03-23", "2025-03-24", "2025-04-08"],
        "entry_time": ["2025-03-09 02:30:00", "2025-03-10"],
        "number_of_bags": ["2", "3", "5", "8"],
        "production_id": batch_ids,
        "application_id": event_ids,
        "bag_id": bag_ids,
    }

    def random_cell(sheet, field):
        if rng.random() < 0.12:
            return rng.choice(_MALFORMED_CELLS[field.kind])
        if field.name == "activity_id":
            return rng.choice(batch_ids if sheet is BATCHES else event_ids)
        return rng.choice(
            typical_values.get(
                field.name, ["20", "20", "20.01", "21", "19,5", "22", "40"]
            )
        )

    def random_timestamp():
        return datetime(2025, 1, 1) + timedelta(
            days=rng.choice([0, 89, 90, 200, 300, 364, 365])
        )

    def random_finding_key():
        return {
            "sheet": rng.choice([*SHEET_NAMES, BAGS.name, SCANS.name, None, ""]),
            "anomaly_type": rng.choice(["TYPE 1", "TYPE 4", "TYPE 5", "TYPE 7", None]),
            "record_id": rng.choice([*bag_ids[:4], "NO-TAG", " ", "", None]),
        }

    tables = {
        sheet.name: [
            {"row_id": row_id, "landed_at": random_timestamp()}
            | {f.name: random_cell(sheet, f) for f in sheet.fields}
            for row_id in rng.sample(range(-70_000, 400_000, 500), num_rows)
        ]
        for sheet, num_rows in zip(SHEETS, (140, 400, 120, 350))
    }
    resolutions = ["approved", " Rejected\t", "CORRECTED", "ask again", "", None]
    tables["validation_queue"] = [
        random_finding_key()
        | {
            "queue_row": n,
            "action": rng.choice([FLAGGED, FLAGGED, AUTO_FIXED, None]),
            "detected_at": rng.choice(
                ["2025-12-31 07:00:00", "2025-2-3", "1/8/2025", None]
            ),
            "reviewed_by": "someone",
            "resolution": rng.choice(resolutions),
        }
        for n in range(150)
    ]
    decisions = [
        random_finding_key()
        | {
            "decision_id": n,
            "reviewed_by": rng.choice([f"reviewer {n}", None]),
            "resolution": rng.choice(resolutions),
            "decided_at": random_timestamp()
            + timedelta(microseconds=rng.choice([0, 600_000])),
        }
        for n in range(300)
    ]
    edits = [
        {
            "edit_id": n,
            "sheet": rng.choice([sheet.name] * 9 + ["scratch"]),
            "row_id": rng.choice(tables[sheet.name][:25])["row_id"]
            + rng.choice([0] * 9 + [1]),
            "edit_kind": rng.choice(["set"] * 12 + ["delete", "SET"]),
            "field": rng.choice([field.name] * 8 + ["row_id", None]),
            "new_value": rng.choice([random_cell(sheet, field)] * 4 + [None, ""]),
            "edited_at": random_timestamp(),
        }
        for n, sheet in enumerate(rng.choices(SHEETS, k=400))
        for field in [rng.choice(sheet.fields[:6])]
    ]
    tables["review_decisions"] = decisions + decisions[:20]
    tables["source_edits"] = edits + edits[:20]
    amounts = [
        10.0,
        10.0,
        20.0,
        20.01,
        20.02,
        -5.0,
        -0.001,
        None,
        float("nan"),
        float("-inf"),
    ]
    tables["orders"] = [
        {"o_orderkey": n, "o_totalprice": rng.choice(amounts)} for n in range(60)
    ]
    tables["lineitem"] = [
        {
            "l_orderkey": rng.randint(-3, 65),
            "l_linenumber": rng.choice([1, 2, 3, None]),
            "l_extendedprice": rng.choice(amounts),
        }
        for _ in range(130)
    ]
    return tables
