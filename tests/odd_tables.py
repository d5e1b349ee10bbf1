"""Small test tables in which nearly every row is an edge case. All values are synthetic."""

import csv
import io
from datetime import timedelta
from random import Random

from tests.builders import (
    PRODUCTS,
    timestamp_at,
    product,
    sale,
    update,
    workbook_upload,
)
from tests.workbook_files import sheet, workbook
from tillwright import schema

NAN = float("nan")

_DATE_CELLS = {
    "datetime": ["2024-03-10 02:30:00", "2023-01-31 00:00:00", None],
    "int": ["45292", "-999999", "20240117", " 45000 ", "x"],
    "float": ["45323.99", "44927.0", "1e300"],
    "bool": ["True"],
    "null": [None],
    "str": (
        "03/04/2024|13/04/2024|4-3-2024|3/3/2024|2/30/2024|3/4-2024|5 mAR 2024|Feb 29, 2023|45292"
        "|Dec 1, 2023| 2024-1-5 |2024-06-01T7:5:3|2024-06-01 25:00:00|1500-01-01||--"
    ).split("|"),
}
_VALUES_BY_COLUMN = {
    "customer_name": ["Name A", " Ñame, B ", "", None, 'says "hi"', "back\\slash"],
    "email": [
        " A@Example.com\u00a0",
        "É@example.com",
        "é@example.com",
        "\t",
        "",
        None,
        "same",
    ]
    + [f"user{number}@example.com" for number in range(6)],
    "phone": ["555-0100", "5550100 ", "", None, None, None, "same"]
    + ["5550101", "5550102"],
    "city": [
        "Northtown",
        "Northtown",
        "northtown ",
        "",
        None,
        "Ämberg",
        "📦",
        "\uff5e",
    ],
    "product_id": [1, 1, 1, 1, 1, 2, 3, 6, 7, 8, 9, 10, 11, 99, None],
    "product_name": [
        "laptop",
        " LAPTOP\u3000",
        "lpatop",
        "sofaa",
        "Sofa " + "x" * 300,
        " ",
        None,
    ],
    "category": [
        "elec",
        "\u2003FURN\n",
        "Home Appliances",
        "home  appliances",
        "cloth",
        "",
        None,
    ],
    "price": [10.0, 10.0, 10.0, 19.99, 0.25, 0.0, -0.0, -5.0, 1234567.89, NAN, None],
    "quantity": [1, 1, 1, 1, 2, 3, 1000, 0, -1, None],
    "discount": [0.0, -0.0, 0.1, 0.125, 0.5, 1.0, 1.5, -0.1, NAN, None],
    "payment_method": ["Card", "card", "Cash", "", None],
    "payment_status": [
        "successful",
        "SUCCESSFUL",
        "successful ",
        "failed",
        "Failed",
        " failed",
        None,
    ],
    "purchase_location": ["Online", "Offline", "Kiosk", "", None],
    "order_note": [None, "", " ", 'a,"b"\nc', "cr\rlf\r\n", "\\", "\\N", "#first", '"'],
}


def edge_case_tables():
    """Return edge-case rows for every input table, keyed by table name."""
    rng = Random(7)
    first_extract, second_extract = (
        [_edge_case_sale(rng, 300) for _ in range(250)] for _ in range(2)
    )
    incomplete_products = [
        product(7, None),
        product(8, "Desk", None),
        product(9, "Sofas", price=NAN),
    ]
    return {
        "retail_data1": first_extract
        + first_extract[:10]
        + [sale(1000 + i) for i in range(3)],
        "retail_data2": second_extract,
        "product_details": [
            *PRODUCTS,
            *incomplete_products,
            product(10, "Sofa", "", 0.0),
            product(11, " "),
        ],
        "retail_feed": _add_duplicates(
            rng, [_edge_case_record(rng, record_id) for record_id in range(400)]
        ),
        "product_updates": _add_duplicates(
            rng, [_edge_case_update(rng, update_id) for update_id in range(90)]
        ),
        "workbooks": _edge_case_workbooks(first_extract, second_extract),
        "csv_lines": _edge_case_csv_lines(first_extract),
    }


def _edge_case_sale(rng, id_upper_bound):
    date_kind = rng.choice([*_DATE_CELLS, "str", "str", "str"])
    return {name: rng.choice(values) for name, values in _VALUES_BY_COLUMN.items()} | {
        "transaction_id": rng.choice(
            [None, 5, *rng.sample(range(-5, id_upper_bound), 5)]
        ),
        "transaction_date": rng.choice(_DATE_CELLS[date_kind]),
        "date_kind": date_kind,
    }


def _edge_case_record(rng, record_id):
    # The timestamps span the start of daylight saving time and include ties and near-ties.
    recorded_at = timestamp_at(
        hours=rng.randrange(0, 140), seconds=rng.choice([0, 0, 0.5, 1800])
    )
    delay = timedelta(
        seconds=rng.choice([0, 0, 60, 7200, 86400, 86400.000001, 200000, -300000])
    )
    return _edge_case_sale(rng, rng.choice([12, 400])) | {
        "record_id": record_id,
        "batch_no": rng.choice([1, 2, 5]),
        "recorded_at": rng.choice([recorded_at] * 15 + [None]),
        "received_at": recorded_at + delay,
    }


def _edge_case_update(rng, update_id):
    return update(
        update_id,
        rng.choice([1, 1, 1, 2, 8, 9, 99, 100, None]),
        timestamp_at(hours=rng.randrange(0, 140, 10)),
        price=rng.choice([1000.0, 1000.0, 500.0, NAN, None]),
        category=rng.choice(["Electronics", "Electronics", None]),
    )


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)


def _edge_case_workbooks(first_extract, second_extract):
    valid_workbook = workbook(
        [sale(1), sale(2, price=None, phone=5550100002)],
        [sale(1, quantity=9), sale(None)],
    )
    contents = [
        valid_workbook,
        valid_workbook,
        valid_workbook[:200],
        b"upload failed",
        b"upload failed",
        workbook(),
        workbook([sale(1, quantity=0)]),
        workbook(first_extract[:40], second_extract[:40]),
        workbook([sale(1)], retail_data2=None, Retail_Data2=sheet([sale(2)])),
        workbook(retail_data1=sheet([sale(1)], ["transaction_id", "price"])),
        workbook([sale(1)], retail_data2=[]),
        workbook([sale(1)], products=[*PRODUCTS, product(1)]),
        workbook([sale(1)], products=[*PRODUCTS, product(None)]),
        workbook([sale(1)], products=[product(1, category=None)]),
        workbook([sale(1)], products=[]),
        valid_workbook,
    ]
    return [
        workbook_upload(upload_id, content, timestamp_at(hours=upload_id % 5))
        for upload_id, content in enumerate(contents, 1)
    ]


def _edge_case_csv_lines(sales):
    def to_csv_line(row):
        buffer = io.StringIO()
        values = (row[name] for name in schema.BUSINESS_COLUMNS)
        csv.writer(buffer, lineterminator="").writerow(values)
        return buffer.getvalue().replace("\n", " ")

    header = ",".join(schema.BUSINESS_COLUMNS)
    numeric_inputs = [
        "two",
        "1.5",
        " 1",
        "1e3",
        "-7",
        "9223372036854775807",
        "9223372036854775808",
        "1,0",
    ]
    lines = [
        header,
        *map(to_csv_line, sales[:80]),
        "",
        header,
        header.upper(),
        "," * 14,
        "," * 15,
        "1,2",
    ]
    lines += [
        to_csv_line(sale(1, **{name: text}))
        for text in numeric_inputs
        for name in ("quantity", "price")
    ]
    lines += ['"1",""' + ',""' * 13, "#" + to_csv_line(sale(1))]
    return [
        dict(line_id=n, file_name=f"{n // 50}.csv", line_text=text)
        for n, text in enumerate(lines)
    ]
