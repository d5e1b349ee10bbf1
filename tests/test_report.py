"""Tests for the main report job: expected KPIs, quality gates and restart behaviour."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, sha2

from tests.builders import PRODUCTS, arrow_table, product, sale, write_tables
from tests.comparison import assert_same_rows
from tillwright.errors import QualityGateError, InputError
from tillwright.operators import gates
from tillwright.operators.kpis import build_kpi_tables
from tillwright.plans.report import (
    CLEAN_DATA,
    REPORT_TABLES,
    ReportRun,
    reconcile,
    run_report,
)
from tillwright.plans.run_log import RUN_LOG, read_run_log
from tillwright.sources.tables import InputFolder
from tillwright.storage.publication import Publication

IN_STORE = dict(payment_method="Cash", purchase_location="Offline")
FIRST_EXTRACT = [
    sale(1, price=1000.0, quantity=5, payment_status="failed"),
    sale(
        1,
        price=1000.0,
        quantity=2,
        discount=0.1,
        category=" ELEC ",
        payment_status="Successful",
    ),
    sale(2, product_id=3, category="furn", price=None, city="Southtown", **IN_STORE)
    | dict(transaction_date="45292.75", date_kind="float"),
    sale(3, quantity=0),
    sale(3, payment_status="pending"),
    sale(4, quantity=-1),
    sale(
        5,
        product_id=2,
        price=450.0,
        city="Southtown",
        transaction_date="03/04/2024",
        email=None,
    ),
]
SECOND_EXTRACT = [
    sale(5, quantity=9),
    sale(
        6,
        product_id=5,
        category="home",
        price=350.0,
        city=None,
        transaction_date="13/04/2024",
    ),
    sale(
        7,
        product_id=6,
        category="cloth",
        price=0.25,
        discount=0.5,
        transaction_date="?",
        **IN_STORE,
    ),
    sale(
        8, product_id=4, category="Furniture", discount=None, payment_status="pending"
    ),
    sale(9, quantity=None),
]


def list_output_files(folder):
    """Map output files to their mtimes, excluding the run log, which failed runs also append to."""
    paths = [path for path in Path(folder).rglob("*") if RUN_LOG not in path.parts]
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def test_report_matches_worked_example(make_inputs, output_dir):
    report = run_report(
        make_inputs(retail_data1=FIRST_EXTRACT, retail_data2=SECOND_EXTRACT), output_dir
    )
    assert_same_rows(
        report.read(CLEAN_DATA).select(
            "transaction_id", "product_name", "transaction_date", "revenue"
        ),
        [
            (1, "Laptop", date(2024, 1, 5), 1800.0),
            (2, "Sofa", date(2024, 1, 1), 800.0),
            (5, "Phone", date(2024, 3, 4), 450.0),
            (6, "Refrigerator", date(2024, 4, 13), 350.0),
            (7, "Shirt", None, 0.12),
            (8, "Dining Table", date(2024, 1, 5), None),
        ],
    )
    expected = {
        "kpi_total_revenue": [("Total Revenue", 3400.12, "$3,400.12")],
        "kpi_revenue_by_category": [
            ("Electronics", 2250.0, 3, 2),
            ("Furniture", 800.0, 2, 2),
            ("Home Appliances", 350.0, 1, 1),
            ("Clothing", 0.12, 1, 1),
        ],
        "kpi_revenue_by_city": [
            ("Northtown", 1800.12, 4, 3),
            ("Southtown", 1250.0, 2, 2),
        ],
        "kpi_monthly_trend": [
            ("2024-01", 2600.0, 3),
            ("2024-03", 450.0, 1),
            ("2024-04", 350.0, 1),
            ("NaT", 0.12, 1),
        ],
        "kpi_top5_products": [
            ("Laptop", 1800.0, 2, 0.1),
            ("Sofa", 800.0, 1, 0.0),
            ("Phone", 450.0, 1, 0.0),
            ("Refrigerator", 350.0, 1, 0.0),
            ("Shirt", 0.12, 1, 0.5),
        ],
        "kpi_by_payment_method": [("Card", 2600.0, 4), ("Cash", 800.12, 2)],
        "kpi_online_vs_offline": [("Online", 2600.0, 4), ("Offline", 800.12, 2)],
        "kpi_avg_order_value": [("Average Order Value", 3400.12, 6, 566.69, "$566.69")],
    }
    assert {name: report.read(name).collect() for name in expected} == expected
    assert set(report.tables) == set(REPORT_TABLES)
    discrepancies_df = (
        reconcile(report).where("unaccounted != 0").select("table_name", "unaccounted")
    )
    assert discrepancies_df.collect() == [("kpi_revenue_by_city", 350.0)]


@pytest.mark.parametrize(
    ("row", "products", "gate", "failures"),
    [
        (
            sale(2, payment_status="FAILED"),
            PRODUCTS,
            "cleaning",
            {"failed_payment_rows": 1},
        ),
        (sale(2, category="toys"), PRODUCTS, "cleaning", {"missing_category_rows": 1}),
        (
            sale(2, product_id=99, price=None),
            PRODUCTS,
            "cleaning",
            {"missing_price_rows": 1, "missing_product_name_rows": 1},
        ),
        (sale(2), [product(1, category=None)], "enrichment", {"unmatched_rows": 2}),
        (sale(2), [product(1), product(1)], "catalogue key", {"duplicate_key_rows": 1}),
        (sale(2), [product(1), product(None)], "catalogue key", {"null_key_rows": 1}),
    ],
)
def test_gate_failure_reports_failed_checks_and_leaves_no_output(
    make_inputs, output_dir, row, products, gate, failures
):
    inputs = make_inputs(retail_data1=[sale(1), row], product_details=products)
    with pytest.raises(QualityGateError, match=next(iter(failures))) as exc_info:
        run_report(inputs, output_dir)
    assert (exc_info.value.gate, exc_info.value.failures) == (gate, failures)
    assert not list_output_files(output_dir)


def test_failed_run_preserves_report_and_successful_run_replaces_it(
    spark, make_inputs, output_dir
):
    run_report(make_inputs(retail_data1=[sale(1), sale(2, city="Oldtown")]), output_dir)
    published_files = list_output_files(output_dir)
    with pytest.raises(QualityGateError):
        run_report(make_inputs(retail_data1=[sale(3, category=None)]), output_dir)
    assert list_output_files(output_dir) == published_files

    report = run_report(make_inputs(retail_data2=[sale(4)]), output_dir)
    assert report.read(CLEAN_DATA).select("transaction_id").collect() == [(4,)]
    assert report.read("kpi_revenue_by_city").collect() == [("Northtown", 100.0, 1, 1)]
    for name in REPORT_TABLES:
        assert (
            spark.read.parquet(f"{output_dir}/{name}").collect()
            == report.read(name).collect()
        )
    runs_df = read_run_log(spark, output_dir).groupBy("run_no", "published").count()
    assert_same_rows(runs_df, [(1, True, 17), (2, False, 17), (3, True, 17)])


def test_gate_failure_reports_and_logs_unmatched_products(
    spark, make_inputs, output_dir
):
    rows = [sale(1, product_id=7), sale(2, product_id=7)]
    products = [product(7, price=None)]
    with pytest.raises(QualityGateError, match=r"unmatched_rows=2.*\[7\]"):
        run_report(make_inputs(retail_data1=rows, product_details=products), output_dir)
    unmatched_df = read_run_log(spark, output_dir).dropna(subset="product_id")
    assert unmatched_df.collect() == [
        (1, "enrichment", "unmatched_product_id", 7, 2, False, False)
    ]


def test_restart_reuses_completed_tables_without_exposing_partial_report(
    spark, make_inputs, output_dir
):
    first_report = run_report(make_inputs(retail_data1=[sale(1)]), output_dir)
    inputs = make_inputs(retail_data1=FIRST_EXTRACT, retail_data2=SECOND_EXTRACT)
    interrupted_run = ReportRun(inputs, output_dir)
    interrupted_run.write_clean_data()
    interrupted_run.write_kpis(["kpi_total_revenue"])
    assert Publication(spark, output_dir).current().tables == first_report.tables

    report = run_report(inputs, output_dir)
    superseded_folders = [
        folder
        for name in sorted(first_report.tables)
        for folder in first_report.folders(name).values()
    ]
    assert Publication(spark, output_dir).unused_folders() == superseded_folders
    assert report.read(CLEAN_DATA).count() == 6
    for name, expected_df in build_kpi_tables(report.read(CLEAN_DATA)).items():
        assert_same_rows(report.read(name), expected_df)


def test_restart_recomputes_when_input_changes(spark, tmp_path, output_dir):
    folder = write_tables(tmp_path, retail_data1=[sale(1)])
    ReportRun(InputFolder(spark, folder), output_dir).write_clean_data()
    write_tables(tmp_path, retail_data1=[sale(1), sale(2)])
    assert (
        run_report(InputFolder(spark, folder), output_dir).read(CLEAN_DATA).count() == 2
    )


def test_restart_enforces_quality_gates(make_inputs, output_dir):
    inputs = make_inputs(retail_data1=[sale(1, payment_status="failed")])
    ReportRun(inputs, output_dir).write_clean_data(enforce_gates=False)
    with pytest.raises(QualityGateError):
        run_report(inputs, output_dir)


def test_missing_tables_and_columns_are_reported_before_processing(
    spark, tmp_path, output_dir
):
    with pytest.raises(InputError, match="product_details, retail_data1, retail_data2"):
        run_report(InputFolder(spark, str(tmp_path)), output_dir)

    folder = write_tables(tmp_path)
    incomplete_table = arrow_table("retail_data2", []).drop_columns(["city", "price"])
    pq.write_table(incomplete_table, tmp_path / "retail_data2.parquet")
    with pytest.raises(InputError, match="retail_data2.city, retail_data2.price"):
        run_report(InputFolder(spark, folder), output_dir)
    assert not Path(output_dir).exists()


def test_accepts_any_extract_with_required_business_columns(
    spark, tmp_path, output_dir
):
    folder = write_tables(tmp_path)
    extract_df = spark.createDataFrame(
        arrow_table("retail_data1", [sale(1, transaction_date="45292")])
    )
    column_overrides = {
        "till no. (`a`)": lit(7),
        "transaction_id": lit("T-1"),
        "phone": lit(5550100001.0),
    }
    extract_df.drop("date_kind").withColumns(column_overrides).write.parquet(
        f"{folder}/web-shop.parquet"
    )

    report = run_report(InputFolder(spark, folder, ["web-shop"]), output_dir)
    row = (
        report.read(CLEAN_DATA)
        .withColumn("digits", sha2(lit("5550100001"), 256))
        .first()
    )
    assert (row["till no. (`a`)"], row.transaction_id, row.source) == (
        7,
        "T-1",
        "web-shop",
    )
    assert (row.transaction_date, row.phone) == (date(2024, 1, 1), row.digits)
    assert "row_seq" not in row and "date_kind" not in row


def test_merge_gate_fails_on_row_count_mismatch_and_null_source(spark):
    def get_failures(expected_count, sources):
        merged_df = spark.createDataFrame(
            [(source,) for source in sources], "source string"
        )
        with pytest.raises(QualityGateError) as exc_info:
            gates.enforce(
                {
                    gates.MERGE_GATE: gates.merge_report(
                        spark.range(expected_count), merged_df, ["a"]
                    )
                }
            )
        return exc_info.value.failures

    assert get_failures(3, ["a", "a"]) == {"rows_lost": 1}
    assert get_failures(1, ["a", None]) == {"rows_lost": -1, "source_null_rows": 1}


def test_cleaning_gate_detects_duplicates_and_invalid_quantities(spark):
    rows = [sale(1), sale(1, quantity=0), sale(None), sale(None, quantity=None)]
    report = gates.cleaning_report(
        spark.createDataFrame(arrow_table("retail_data1", rows))
    ).first()
    assert (report.duplicate_transaction_id_rows, report.quantity_lte_zero_rows) == (
        2,
        1,
    )
    assert not report.passed
