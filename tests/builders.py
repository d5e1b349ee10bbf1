"""Builders for small input tables. All names, emails and phone numbers are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwright import schema

START = datetime(2025, 3, 8)
# Disable auto-broadcast and partition coalescing so small tables get large-table query plans.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EXTRACT_COLUMNS = {**schema.EXTRACT_COLUMNS, "date_kind": "string"}
_COLUMNS_BY_TABLE = {
    "retail_data1": _EXTRACT_COLUMNS,
    "retail_data2": {
        **dict(reversed(_EXTRACT_COLUMNS.items())),
        "order_note": "string",
    },
    schema.CATALOGUE: schema.CATALOGUE_COLUMNS,
    schema.CATALOGUE_UPDATES: schema.UPDATE_COLUMNS,
    schema.FEED: schema.FEED_COLUMNS,
    schema.WORKBOOKS: schema.WORKBOOK_COLUMNS,
    schema.CSV_LINES: schema.CSV_LINE_COLUMNS,
}


def product(product_id, product_name="Laptop", category="Electronics", price=1000.0):
    return dict(
        product_id=product_id, product_name=product_name, category=category, price=price
    )


PRODUCTS = [
    product(1),
    product(2, "Phone", "Electronics", 500.0),
    product(3, "Sofa", "Furniture", 800.0),
    product(4, "Dining Table", "Furniture", 600.0),
    product(5, "Refrigerator", "Home Appliances", 700.0),
    product(6, "Shirt", "Clothing", 20.0),
]


def sale(transaction_id, **changes):
    """Build a sale that, by default, passes all validation checks and has a revenue of 100."""
    defaults = dict(
        transaction_id=transaction_id,
        customer_name="Name A",
        email="a@example.com",
        phone="5550100001",
        city="Northtown",
        product_id=1,
        product_name="laptop",
        category="elec",
        price=100.0,
        quantity=1,
        discount=0.0,
        transaction_date="2024-01-05",
        payment_method="Card",
        payment_status="successful",
        purchase_location="Online",
        date_kind="str",
    )
    return defaults | changes


def timestamp_at(hours=0, seconds=0):
    return START + timedelta(hours=hours, seconds=seconds)


def feed_record(record_id, transaction_id, received_at=START, **changes):
    """Build a feed record whose event time defaults to its arrival time."""
    meta = dict(
        record_id=record_id,
        batch_no=1,
        recorded_at=received_at,
        received_at=received_at,
    )
    return sale(transaction_id) | meta | changes


def update(update_id, product_id, changed_at=START, **changes):
    return (
        product(product_id) | dict(update_id=update_id, changed_at=changed_at) | changes
    )


def workbook_upload(workbook_id, content, uploaded_at=START):
    file_name = f"branch/{workbook_id}.xlsx"
    return dict(
        workbook_id=workbook_id,
        file_name=file_name,
        uploaded_at=uploaded_at,
        file_bytes=content,
    )


def arrow_table(name, rows):
    """Build an Arrow table with the named table's schema, numbering extract rows in input order."""
    arrow_schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in _COLUMNS_BY_TABLE[name].items()
        }
    )
    numbered_rows = [
        {"row_seq": row_seq} | row for row_seq, row in enumerate(rows, start=1)
    ]
    # Reverse the rows, since results must not depend on storage order.
    return pa.Table.from_pylist(numbered_rows[::-1], arrow_schema)


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables. The catalogue defaults to ``PRODUCTS``; the rest default to empty."""
    tables.setdefault(schema.CATALOGUE, PRODUCTS)
    for name in _COLUMNS_BY_TABLE:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
