"""Test queries on oversized amounts caused by a barcode entered as price and quantity.

Queries must still succeed, and unaffected values must keep their precision.
"""

import pytest

from tests.builders import sale, write_tables
from tillwright.queries import investigations, kpis, reports, validation

# Synthetic barcode.
BARCODE = 4006381333931
OVERSIZED_REVENUE = pytest.approx(float(BARCODE) ** 2)
SOFA = dict(product_id=3, category="furn", city="northtown ", email="b@example.com")
SALES = [
    sale(1, price=float(BARCODE), quantity=BARCODE),
    sale(2, transaction_date="2024-03-01"),
    sale(3, price=0.1, **SOFA),
    sale(4, price=0.2, **SOFA),
    sale(4, price=0.2, **SOFA),
]
# Maps each query to (filter condition, selected columns, expected rows in order).
EXAMPLES = {
    kpis.revenue_cube: (
        "city IS NULL AND purchase_location IS NULL",
        ["category", "revenue"],
        [
            (None, OVERSIZED_REVENUE),
            ("Electronics", OVERSIZED_REVENUE),
            ("Furniture", 0.3),
        ],
    ),
    kpis.monthly_category_growth: (
        "category = 'Electronics'",
        ["transaction_month", "revenue", "running_revenue"],
        [
            ("2024-01", OVERSIZED_REVENUE, OVERSIZED_REVENUE),
            ("2024-02", 0.0, OVERSIZED_REVENUE),
            ("2024-03", 100.0, OVERSIZED_REVENUE),
        ],
    ),
    kpis.product_revenue_ranking: (
        "true",
        ["position", "product_id", "revenue", "running_revenue", "running_share"],
        [
            (1, 1, OVERSIZED_REVENUE, OVERSIZED_REVENUE, 1.0),
            (2, 3, 0.3, OVERSIZED_REVENUE, 1.0),
        ],
    ),
    kpis.discount_impact: (
        "true",
        ["category", "gross_revenue", "discount_cost"],
        [("Electronics", OVERSIZED_REVENUE, 0.0), ("Furniture", 0.3, 0.0)],
    ),
    kpis.revenue_highlights: (
        "dimension = 'category'",
        ["leader", "revenue", "runner_up", "lead"],
        [("Electronics", OVERSIZED_REVENUE, "Furniture", OVERSIZED_REVENUE)],
    ),
    investigations.split_kpi_labels: (
        "true",
        ["main_spelling", "revenue", "stray_revenue"],
        [("Northtown", OVERSIZED_REVENUE, 0.3)],
    ),
    investigations.customer_summary: (
        "true",
        ["revenue", "purchases"],
        [(0.3, 2), (OVERSIZED_REVENUE, 2)],
    ),
    validation.cleaning_revenue_bridge: (
        "stage_no < 4",
        ["stage_no", "revenue", "revenue_change"],
        [
            (1, OVERSIZED_REVENUE, None),
            (2, OVERSIZED_REVENUE, -0.2),
            (3, OVERSIZED_REVENUE, 0.0),
        ],
    ),
    # The KPI is a single double, so the three valid sales are lost to floating-point rounding.
    reports.kpi_report_export: (
        "table_name IN ('clean_data', 'kpi_total_revenue')",
        ["table_name", "revenue", "unaccounted"],
        [
            ("clean_data", OVERSIZED_REVENUE, 0.0),
            ("kpi_total_revenue", OVERSIZED_REVENUE, 100.3),
        ],
    ),
}


@pytest.fixture(scope="module")
def mistyped_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("mistyped"), retail_data1=SALES)


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_oversized_amount_is_included_and_other_values_keep_precision(
    spark, mistyped_dir, query
):
    condition, columns, expected = EXAMPLES[query]
    actual_df = (
        query(spark, mistyped_dir).where(condition).select(columns).orderBy(columns[0])
    )
    assert list(map(tuple, actual_df.collect())) == expected
