"""Tests for report comparison, report restatement and dashboard model loads."""

from collections import Counter
from datetime import timedelta

import pytest

from tests.builders import (
    PRODUCTS,
    timestamp_at,
    product,
    feed_record,
    sale,
    update,
    write_tables,
)
from tests.comparison import assert_same_rows, fetch_sql_rows
from tillwright.plans import dashboard
from tillwright.plans.report import CLEAN_DATA, REPORT_TABLES, run_report
from tillwright.plans.revisions import compare_reports, restate_with_updates
from tillwright.queries import common_sql, history
from tillwright.storage.publication import Publication


def test_report_changes_account_for_total_revenue_delta(spark, tmp_path):
    rows = [
        sale(None, payment_status="pending"),
        sale(2, payment_status="pending"),
        sale(3),
    ]
    feed = [
        feed_record(1, None, price=130.5),
        feed_record(2, 2, quantity=0),
        feed_record(3, 4, city="Westtown"),
    ]
    input_dir = write_tables(tmp_path, retail_data1=rows, retail_feed=feed)
    total_diff = (300.0, 330.5, 30.5)
    assert_same_rows(
        history.report_changes(spark, input_dir),
        [
            ("clean_data", None, "changed", "payment_status,price,revenue,source")
            + (100.0, 130.5, 30.5),
            ("clean_data", "2", "removed", "", 100.0, None, -100.0),
            ("clean_data", "4", "added", "", None, 100.0, 100.0),
            (
                "kpi_total_revenue",
                "Total Revenue",
                "changed",
                "formatted_value,value",
                *total_diff,
            ),
            (
                "kpi_revenue_by_category",
                "Electronics",
                "changed",
                "revenue",
                *total_diff,
            ),
            (
                "kpi_revenue_by_city",
                "Northtown",
                "changed",
                "quantity,revenue,transactions",
            )
            + (300.0, 230.5, -69.5),
            ("kpi_revenue_by_city", "Westtown", "added", "", None, 100.0, 100.0),
            ("kpi_monthly_trend", "2024-01", "changed", "revenue", *total_diff),
            ("kpi_top5_products", "Laptop", "changed", "revenue", *total_diff),
            ("kpi_by_payment_method", "Card", "changed", "revenue", *total_diff),
            ("kpi_online_vs_offline", "Online", "changed", "revenue", *total_diff),
            ("kpi_avg_order_value", "Average Order Value", "changed")
            + ("formatted_value,total_revenue,value", 150.0, 165.25, 15.25),
        ],
    )


def test_large_reports_are_compared_exactly(spark, make_inputs, tmp_path, as_if_large):
    # Synthetic before/after pairs with the smallest possible differences.
    defaults = dict(
        transaction_id=None, city="a", note=None, seen=timestamp_at(), revenue=0.0
    )
    pairs = {
        None: ({}, {"city": "A"}),
        1: ({}, {"city": "a "}),
        2: ({}, {"note": ""}),
        3: ({}, {"city": None, "note": "a"}),
        4: ({}, {"seen": timestamp_at(seconds=1e-6)}),
        5: ({}, {"revenue": -0.0}),
        6: ({}, {}),
        7: ({"revenue": None}, None),
        8: (None, {"revenue": 2.5}),
    }
    schema = "transaction_id bigint, city string, note string, seen timestamp_ntz, revenue double"
    inputs = make_inputs()
    report_dirs = [str(tmp_path / name) for name in ("before", "after")]
    for report_dir, versions in zip(report_dirs, zip(*pairs.values())):
        run_report(inputs, report_dir, enforce_gates=False)
        overrides = [
            (key, values) for key, values in zip(pairs, versions) if values is not None
        ]
        rows = [
            defaults | values | {"transaction_id": key} for key, values in overrides
        ]
        draft = Publication(spark, report_dir).draft()
        draft.write(CLEAN_DATA, spark.createDataFrame(rows, schema))
        draft.commit()
    changed = {None: "city", "1": "city", "2": "note", "3": "city,note", "4": "seen"}
    assert_same_rows(
        compare_reports(spark, *report_dirs),
        [
            *(
                (CLEAN_DATA, key, "changed", cols, 0.0, 0.0, 0.0)
                for key, cols in changed.items()
            ),
            (CLEAN_DATA, "7", "removed", "", None, None, 0.0),
            (CLEAN_DATA, "8", "added", "", None, 2.5, 2.5),
        ],
    )


def test_restatement_is_idempotent_and_matches_full_rebuild(make_inputs, tmp_path):
    rows = [
        sale(1, price=1000.0),
        sale(None, price=None),
        sale(3, product_id=50, price=None),
    ]
    changed = [
        product(1, "Notebook", price=900.0),
        product(50, "Lamp", "Furniture", 30.0),
    ]
    updates = [update(update_id, **row) for update_id, row in enumerate(changed)]
    inputs = make_inputs(retail_data1=rows, product_updates=updates)
    output_dir = str(tmp_path / "a")
    run_report(inputs, output_dir, enforce_gates=False, restatable=True)
    updated_inputs = make_inputs(
        retail_data1=rows, product_details=changed + PRODUCTS[1:]
    )
    rebuilt = run_report(updated_inputs, str(tmp_path / "b"), enforce_gates=False)
    assert rebuilt.read("kpi_total_revenue").first().value == 1930
    for _ in range(2):
        restated = restate_with_updates(inputs, output_dir)
        for name in REPORT_TABLES:
            assert_same_rows(restated.read(name), rebuilt.read(name))


@pytest.mark.parametrize("data_set", ["odd_dir", "empty_dir"])
def test_dashboard_dimensions_are_complete_with_stable_surrogate_keys(
    spark, request, data_set
):
    data_dir = request.getfixturevalue(data_set)
    expected = []
    for name, column in dashboard.DIMENSIONS.items():
        first_load = {None: 1}
        for load, table in enumerate(["sales", "sales_with_feed"], start=1):
            statement = (
                f"{common_sql.WITH_TABLES} SELECT {column}, revenue FROM {table}"
            )
            sales = fetch_sql_rows(data_dir, statement)
            values = {value for value, _ in sales} - {None}
            if name == "date" and values:
                start_date, num_days = min(values), (max(values) - min(values)).days + 1
                values = [start_date + timedelta(offset) for offset in range(num_days)]
            first_load = dict.fromkeys(values, load) | first_load
        counts, cents = Counter(value for value, _ in sales), Counter()
        for value, revenue in sales:
            cents[value] += round(100 * (revenue or 0))
        expected += [
            (
                name,
                None if value is None else str(value),
                load,
                counts[value],
                cents[value] / 100,
            )
            for value, load in first_load.items()
        ]
    actual = history.dashboard_model_load(spark, data_dir).collect()
    assert_same_rows([row[:2] + row[4:] for row in actual], expected)
    assert len({(row.dimension, row.member_key) for row in actual}) == len(actual)
    assert all(
        r.key_before == (r.member_key if r.first_load == 1 else None) for r in actual
    )


def test_dashboard_load_is_idempotent(make_inputs, output_dir, as_if_large):
    inputs = make_inputs(
        retail_data1=[sale(1), sale(2, city=None, transaction_date="2024-01-07")]
    )
    first, second = (
        dashboard.load_dashboard_model(inputs, output_dir) for _ in range(2)
    )
    for name in first.tables:
        assert_same_rows(second.read(name), first.read(name))
    dates_df = second.read("dim_date").select("member", "month")
    assert_same_rows(
        dates_df, [(None, "NaT"), *((f"2024-01-0{n}", "2024-01") for n in (5, 6, 7))]
    )
    assert second.read("dim_product").dropna().first()[-3:] == (
        "Laptop",
        "Electronics",
        1000.0,
    )
