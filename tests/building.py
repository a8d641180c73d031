"""Helpers for building small source tables in tests."""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from splitmart.schemas import SOURCE_TABLES

TABLE_SCHEMAS = {
    **{table.name: table.columns for table in SOURCE_TABLES},
    "experiment_plans": {
        "experiment_name": "string",
        "start_date": "date",
        "end_date": "date",
        "eligibility_event": "string",
        "treatment_share": "double",
        "outcome_window_days": "int",
    },
    "landing_lines": {
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "line_no": "int",
        "line": "string",
    },
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}

START_TS = datetime(2023, 6, 1)


def at(**offset: float) -> datetime:
    """Return a timestamp offset from midnight on the default experiment's start date."""
    return START_TS + timedelta(**offset)


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def make_arrow_table(name: str, rows: list) -> pa.Table:
    """Build a source table from tuples or dicts. Missing columns are null."""
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in TABLE_SCHEMAS[name].items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all source tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def event(
    event_id: int, user_id: int, event_type: str, event_ts: datetime, **overrides
) -> dict:
    """Build a raw event. By default it has no arrival delay and its session ID is the user ID."""
    row = {
        "event_id": event_id,
        "event_ts": event_ts,
        "user_id": user_id,
        "session_id": user_id,
        "product_id": 1,
        "event_type": event_type,
        "received_ts": event_ts or START_TS,
    }
    if event_type == "purchase":
        row |= {"price_paid": Decimal(10), "quantity": 1, "discount_amount": Decimal(0)}
    return row | overrides


def make_assignments(variants: dict[int, str]) -> list[tuple]:
    """Build an assignment log with one row per user."""
    name = "pdp_redesign_experiment"
    return [
        (seq, name, user, arm, START_TS)
        for seq, (user, arm) in enumerate(variants.items())
    ]


def landed(files: dict[str, str]) -> list[tuple]:
    """Build ``landing_lines`` rows from file contents keyed by ``<feed>-<suffix>`` file names."""
    line_ids = count(1)
    return [
        (next(line_ids), name.partition("-")[0], name, line_no, line)
        for name, text in files.items()
        for line_no, line in enumerate(text.split("\n"), 1)
    ]
