"""Builders for small test inputs. All people and positions in the tests are fictional."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from staffspan.sources import schemas
from staffspan.sources.inputs import with_parsed_dates

EXTRACT_DATE = date(2024, 9, 16)
TERM_CLASS = "Greater than 6 months"

# Field overrides for the default transaction, which is an active substantive term appointment.
TERM_END = {"reason_descr": "End of Specified Term", "pay_status": "Terminated"}
SUNSET_NOTICE = {"reason_descr": "Sunset Program"}
CASUAL = {"empl_class": "Casual"}
PERMANENT = {"empl_class": "Indeterminate"}
OUTSIDE_PROGRAM = {"in_program": "N"}

_DEFAULT_TRANSACTION = {
    "person_id": 1,
    "empl_record": 0,
    "eff_seq": 0,
    "in_program": "Y",
    "reason_descr": "Hire",
    "appt_type": "Substantive",
    "empl_class": TERM_CLASS,
    "pay_status": "Active",
    "position_no": 10,
    "work_region": "North",
    "weekly_hours": Decimal("37.50"),
    "data_update_date": EXTRACT_DATE,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(4,2)": pa.decimal128(4, 2),
}

iso = date.fromisoformat


def format_source_date(day):
    """Format a date as M/D/YYYY, matching the source system."""
    return f"{day.month}/{day.day}/{day.year:04}"


def txn(eff_date, **fields):
    return {**_DEFAULT_TRANSACTION, "eff_date": eff_date, **fields}


def make_change(change_id, kind, txn_id, eff_date, at="2024-10-01 09:00", **fields):
    change_metadata = {
        "change_id": change_id,
        "change_kind": kind,
        "changed_at": datetime.fromisoformat(at),
    }
    return txn(eff_date, txn_id=txn_id, **change_metadata, **fields)


def make_delivery(file_id, csv_text, kind="tracker", at="2024-10-01 09:00"):
    return {
        "file_id": file_id,
        "file_kind": kind,
        "file_name": f"{kind}.csv",
        "delivered_at": datetime.fromisoformat(at),
        "csv_text": csv_text,
    }


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts (missing fields become null) or tuples in schema order."""
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    )
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def make_extract_df(spark, rows):
    """Build an extract DataFrame, defaulting ``txn_id`` to the 1-based row number."""
    rows_with_ids = [
        {"txn_id": row_number, **row} for row_number, row in enumerate(rows, 1)
    ]
    return make_df(spark, schemas.EXTRACT_SCHEMA, rows_with_ids)


def make_transactions_df(spark, rows):
    return with_parsed_dates(make_extract_df(spark, rows))


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(schemas.TABLE_SCHEMAS[name], rows),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
