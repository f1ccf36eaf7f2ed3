"""Build small test tables from lists of dicts. Missing keys become nulls."""

import json
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.schemas import PAYMENT, TABLES
from ledgerloom.sources.tables import table_path

START = datetime(2025, 3, 3)
HEADER = "\t".join(PAYMENT.names)


def _to_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def frame(spark, name, rows):
    """Create a DataFrame with the schema of the named standard table."""
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLES[name])


def write_tables(data_dir, **tables):
    """Write each table to the data directory as three Parquet files. Omitted tables are written empty."""
    for name in TABLES:
        path = Path(table_path(data_dir, name))
        path.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                _to_arrow_table(name, tables.get(name, [])[part::3]),
                path / f"part-{part}.parquet",
            )
    return str(data_dir)


def read_rows(data_dir, name):
    """Read a standard table as a list of dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def delete_last_commit(target_dir):
    """Delete the latest checkpoint commit to simulate a crash just before it, so the last batch is reprocessed."""
    commits_dir = target_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_payment(**fields):
    defaults = {
        "step": 1,
        "type": "TRANSFER",
        "amount": 10.0,
        "nameorig": "A",
        "namedest": "B",
        "load_day": 1,
    }
    return defaults | {"isfraud": 0, "isflaggedfraud": 0} | fields


def payments(spark, *rows):
    return frame(spark, "transactions", [make_payment(**row) for row in rows])


def item(name="kettle", quantity=1):
    return {"name": name, "quantity": quantity}


def make_order_fields(number, **fields):
    """Return the fields of a valid order, with optional overrides. The address is synthetic."""
    return {
        "order_number": number,
        "items": [item()],
        "amount": 5.0,
        "delivery_address": "1 Test Lane",
    } | fields


def make_order(order_id, number, **fields):
    return {"id": order_id, "status": "новый"} | make_order_fields(number, **fields)


def make_request(seq, op, order_id=None, body=None, batch_no=1):
    body_text = json.dumps(body) if isinstance(body, dict) else body
    received_at = START + timedelta(seconds=seq, microseconds=seq)
    return {
        "seq": seq,
        "batch_no": batch_no,
        "received_at": received_at,
        "op": op,
        "order_id": order_id,
        "body": body_text,
    }


def action(seq, session_id, op, **fields):
    return {
        "seq": seq,
        "session_id": session_id,
        "happened_at": START,
        "op": op,
    } | fields
