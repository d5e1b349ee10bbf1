"""Tests of the analytics queries on five sales, with hand-calculated expected results.

Laptop revenue: sales 1 and 2 are 100 each in January, and sale 3 is 2 x 1000 x 0.9 in March. Sofa
revenue: sale 4 is 800 in February, in the wrong category. Sale 5 has an unknown product and zero
revenue.
"""

from datetime import date

import pytest

from tests.builders import timestamp_at, feed_record, sale, update, write_tables
from tests.comparison import assert_same_rows
from tillwright.queries import (
    incremental,
    investigations,
    kpis,
    predictions,
    profiling,
    validation,
)

NORTH = "Northtown"
STRAY = "northtown "
ELECTRONICS = "Electronics"
TABLES = dict(
    retail_data1=[
        sale(1, price=90.0, payment_status="failed"),
        sale(2),
        sale(3, price=None, quantity=2, discount=0.1, transaction_date="03/04/2024"),
        sale(
            4,
            product_id=3,
            price=800.0,
            city=STRAY,
            transaction_date="45323",
            date_kind="int",
        ),
        sale(6, quantity=-1, category=" ELEC"),
    ],
    retail_data2=[
        sale(1),
        sale(
            5,
            product_id=99,
            price=None,
            category=None,
            transaction_date="?",
            email=None,
        ),
    ],
    retail_feed=[
        feed_record(1, 11, price=None, payment_status="failed"),
        feed_record(2, 11, timestamp_at(hours=2), price=None),
        feed_record(3, 12, timestamp_at(hours=2), payment_status="failed"),
    ],
    product_updates=[
        update(1, 1, timestamp_at(hours=1), price=900.0),
        update(2, 1, timestamp_at(5), price=900.0),
    ],
)
# Maps each query to a filter condition and the rows expected after filtering.
EXAMPLES = {
    kpis.revenue_cube: (
        "purchase_location IS NULL",
        [
            (None, None, None, 2800.0, 6, 5),
            (None, ELECTRONICS, None, 2800.0, 5, 4),
            (NORTH, None, None, 2000.0, 5, 4),
            (NORTH, ELECTRONICS, None, 2000.0, 4, 3),
            (STRAY, None, None, 800.0, 1, 1),
            (STRAY, ELECTRONICS, None, 800.0, 1, 1),
        ],
    ),
    kpis.top_products_per_city: (
        "true",
        [(NORTH, 1, "Laptop", 2000.0, 4), (STRAY, 1, "Sofa", 800.0, 1)],
    ),
    kpis.monthly_category_growth: (
        "true",
        [
            (ELECTRONICS, "2024-01", 200.0, None, None, 200.0),
            (ELECTRONICS, "2024-02", 800.0, 4.0, None, 1000.0),
            (ELECTRONICS, "2024-03", 1800.0, 2.25, None, 2800.0),
        ],
    ),
    kpis.product_revenue_ranking: (
        "true",
        [
            (1, 2000.0, 1, 2000.0, 5 / 7),
            (3, 800.0, 2, 2800.0, 1.0),
            (99, 0.0, 3, 2800.0, 1.0),
        ],
    ),
    kpis.discount_impact: (
        "discount > 0",
        [(ELECTRONICS, 0.1, True, 1, 2000.0, 1800.0, 200.0)],
    ),
    kpis.revenue_highlights: (
        "runner_up IS NOT NULL",
        [
            ("city", NORTH, 2000.0, STRAY, 1200.0),
            ("product_name", "Laptop", 2000, "Sofa", 1200),
        ],
    ),
    predictions.monthly_revenue_forecast: (
        "forecast_month = '2024-04'",
        [(NORTH, "2024-04", 2000 / 3 + 2 * 800), (STRAY, "2024-04", 800 / 3)],
    ),
    validation.cleaning_revenue_bridge: (
        "true",
        [
            (1, "raw", 7, 990.0, None),
            (2, "deduplicated", 6, 900.0, -90.0),
            (3, "prices_filled", 6, 2700.0, 1800.0),
            (4, "valid_quantities", 5, 2800.0, 100.0),
        ],
    ),
    validation.mask_check: (
        "true",
        [("email", 4, 1, [64], 1, 0), ("phone", 5, 0, [64], 1, 0)],
    ),
    validation.orphan_rows: ("true", [("retail_data2", 2, 5, 99, "unknown_product")]),
    investigations.batch_drift: (
        "column_name IN ('city', 'payment_status')",
        [(1, "city", 3, 1 / 7, 0), (1, "payment_status", 3, 2 / 3 - 1 / 7, 0)],
    ),
    investigations.price_variance: (
        "true",
        [
            (1, 1000.0, 2, 2, 0, 100.0, 100.0, -1800.0),
            (3, 800.0, 1, 0, 0, 800.0, 800.0, 0.0),
        ],
    ),
    investigations.category_conflicts: (
        "NOT agrees",
        [(ELECTRONICS, "Furniture", False, 1, 800.0), (None, None, False, 1, 0.0)],
    ),
    investigations.split_kpi_labels: (
        "true",
        [("city", "northtown", 2, NORTH, 2800.0, 800.0)],
    ),
    investigations.ambiguous_date_exposure: (
        "true",
        [("2024-03", "2024-04", 1, 1800.0)],
    ),
    investigations.duplicate_conflicts: ("true", [(1, 2, True, 1, "price")]),
    investigations.suspected_double_charges: ("true", [(2, 1, 2)]),
    investigations.payment_retry_outcomes: ("true", [("Card", 2, 3, 2, 1, 0.5)]),
    profiling.spelling_variants: (
        "spellings > 1",
        [("category", "elec", 2, 6, "elec")],
    ),
    profiling.date_kind_counts: (
        "true",
        [
            ("int", 1, 0, *[date(2024, 2, 1)] * 2),
            ("str", 6, 1, date(2024, 1, 5), date(2024, 3, 4)),
        ],
    ),
    incremental.fill_prices_as_of: (
        "true",
        [(1, 1, 1000.0, 1000.0), (2, 1, 900.0, 900.0), (3, 1, 900.0, 100.0)],
    ),
    incremental.product_price_history: (
        "product_id = 1",
        [
            (1, 1, 1000.0, None, timestamp_at(hours=1)),
            (1, 2, 900.0, timestamp_at(hours=1), None),
        ],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("query", EXAMPLES)
def test_worked_example(spark, example_dir, query):
    condition, expected = EXAMPLES[query]
    assert_same_rows(query(spark, example_dir).where(condition), expected)


def test_preview_limits_each_extract_to_five_rows_and_excludes_pii(spark, tmp_path):
    folder = write_tables(
        tmp_path, retail_data1=map(sale, range(9)), retail_data2=[sale(20)]
    )
    preview = profiling.safe_preview(spark, folder)
    assert sorted(row.transaction_id for row in preview.collect()) == [
        0,
        1,
        2,
        3,
        4,
        20,
    ]
    assert not {"customer_name", "email", "phone"} & set(preview.columns)
