"""Builders for small test inputs. All names, ids and amounts are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reliefledger.schemas import MONEY, TIMESTAMP
from reliefledger.sources.envelopes import RECORDS_KEY

RUN_TIME = datetime(2024, 1, 1)
RECEIVED_AT = datetime(2023, 11, 1)


def make_arrow_table(table, rows):
    """Build a typed Arrow table from dicts. Omitted columns are null; amounts and timestamps may be strings."""

    def cast_value(field, value):
        if value is not None and field.type == MONEY:
            return Decimal(str(value))
        return (
            datetime.fromisoformat(value)
            if field.type == TIMESTAMP and isinstance(value, str)
            else value
        )

    columns = {
        field.name: [cast_value(field, row.get(field.name)) for row in rows]
        for field in table.fields
    }
    return pa.table(columns, schema=to_arrow_schema(table.schema))


def make_df(spark, table, rows):
    return spark.createDataFrame(
        make_arrow_table(table, rows) if rows else [], table.schema
    )


def write_rows(path, table, rows):
    """Write a Parquet file atomically via a hidden temp file, so a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(make_arrow_table(table, rows), temp_path)
    temp_path.rename(path)


def project(pw_number, disaster_number=1, **columns):
    return {"disaster_number": disaster_number, "pw_number": str(pw_number), **columns}


def update(update_id, pw_number, **columns):
    return {
        "update_id": update_id,
        "received_at": RECEIVED_AT,
        **project(pw_number, **columns),
    }


def make_landed_record(ingest_seq, **fields):
    return {
        "ingest_seq": ingest_seq,
        "received_at": RECEIVED_AT,
        "disasterNumber": "1",
        "pwNumber": "1",
        **fields,
    }


def make_record(pw_number, **fields):
    return {"disasterNumber": 1, "pwNumber": pw_number, **fields}


def records(count, start=0, **fields):
    return [
        make_record(pw_number, **fields) for pw_number in range(start, start + count)
    ]


def make_envelope(page_records):
    return json.dumps({"metadata": {}, RECORDS_KEY: page_records})


def page(page_id, content, offset=0, run_id=1, status=200):
    """Build a fetched page row. ``content`` is either a list of records or the raw response body."""
    return {
        "page_id": page_id,
        "run_id": run_id,
        "page_offset": offset,
        "fetched_at": RECEIVED_AT,
        "http_status": status,
        "body": make_envelope(content) if isinstance(content, list) else content,
    }


def collect_by_key(df, key="pw_number"):
    """Collect a DataFrame into a dict of rows indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_column_by_key(df, column, key="pw_number"):
    return {
        key_value: row[column] for key_value, row in collect_by_key(df, key).items()
    }
