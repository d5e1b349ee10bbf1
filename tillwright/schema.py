"""Names and schemas of the input tables."""

from collections.abc import Mapping

EXTRACTS = ("retail_data1", "retail_data2")
CATALOGUE = "product_details"
CATALOGUE_UPDATES = "product_updates"
FEED = "retail_feed"
WORKBOOKS = "workbooks"
CSV_LINES = "csv_lines"

BUSINESS_COLUMNS = {
    "transaction_id": "bigint",
    "customer_name": "string",
    "email": "string",
    "phone": "string",
    "city": "string",
    "product_id": "bigint",
    "product_name": "string",
    "category": "string",
    "price": "double",
    "quantity": "bigint",
    "discount": "double",
    "transaction_date": "string",
    "payment_method": "string",
    "payment_status": "string",
    "purchase_location": "string",
}
CATALOGUE_COLUMNS = {
    "product_id": "bigint",
    "product_name": "string",
    "category": "string",
    "price": "double",
}
EXTRACT_COLUMNS = {"row_seq": "bigint", **BUSINESS_COLUMNS}
FEED_COLUMNS = {
    "record_id": "bigint",
    "batch_no": "int",
    "recorded_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    **BUSINESS_COLUMNS,
    "date_kind": "string",
}
UPDATE_COLUMNS = {
    "update_id": "bigint",
    **CATALOGUE_COLUMNS,
    "changed_at": "timestamp_ntz",
}
WORKBOOK_COLUMNS = {
    "workbook_id": "bigint",
    "file_name": "string",
    "uploaded_at": "timestamp_ntz",
    "file_bytes": "binary",
}
CSV_LINE_COLUMNS = {"line_id": "bigint", "file_name": "string", "line_text": "string"}

CONTACT_COLUMNS = ("email", "phone")
PERSONAL_COLUMNS = ("customer_name", *CONTACT_COLUMNS)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
