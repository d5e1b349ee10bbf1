"""Tests that consecutive report runs limit large table scans and reuse results correctly."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from tests.builders import product, feed_record, sale, update, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tillwright.operators.cleaning import build_sales
from tillwright.plans.inputs import read_raw_and_catalogue
from tillwright.plans.report import (
    CLEAN_DATA,
    FILLED_PRICES,
    REPORT_TABLES,
    run_report,
    shared_deduplication,
)
from tillwright.plans.revisions import restate_with_updates
from tillwright.queries import history
from tillwright.queries.common import load_sales
from tillwright.sources.tables import InputFolder
from tillwright.storage.publication import Publication


@pytest.fixture
def small_dir(tmp_path):
    """Null, duplicate and unique IDs. The feed settles, restores, removes and adds transactions."""
    pending = dict(payment_status="pending")
    return write_tables(
        tmp_path,
        retail_data1=[
            sale(None, **pending),
            sale(None, price=None, **pending),
            sale(1),
            sale(1),
        ]
        + [sale(2, quantity=0, **pending), sale(3, **pending), sale(4, quantity=0)],
        retail_data2=[sale(5, product_id=2, price=None, email=None, order_note="gift")],
        retail_feed=[
            feed_record(1, None),
            feed_record(2, 2),
            feed_record(3, 3, quantity=0),
            feed_record(4, 4),
        ]
        + [feed_record(5, 6, product_id=None), feed_record(6, 7), feed_record(6, 7)],
        product_updates=[update(1, **product(2, "Mobile", price=None))],
    )


@pytest.fixture
def scans_of(spark, as_if_large, configure, monkeypatch):
    """Return a function counting scans of paths matching a pattern. Persisted plans count once."""
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    scanned_paths = []
    dataframe_cls = type(spark.range(0))

    def track_scans(cls, method_name):
        original_method = getattr(cls, method_name)

        def wrapper(instance, *args, **kwargs):
            df = instance if cls is dataframe_cls else instance._df
            leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
            for i in range(leaves.size()):
                leaf = leaves.apply(i).simpleString(100)
                scanned_paths.extend(
                    re.findall(r"Parquet, Location: .*?\[(.*?)\]", leaf)
                )
            return original_method(instance, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    track_scans(DataFrameWriter, "parquet")
    for method_name in ("collect", "count", "persist"):
        track_scans(dataframe_cls, method_name)
    return lambda pattern: sum(bool(re.search(pattern, path)) for path in scanned_paths)


def test_report_changes_shares_extract_scans_between_reports(
    spark, small_dir, scans_of
):
    changes_df = history.report_changes(spark, small_dir).where(
        col("table_name") == CLEAN_DATA
    )
    change_types = dict(changes_df.select("row_key", "change_type").collect())
    assert change_types == {
        None: "changed",
        "2": "added",
        "3": "removed",
        "6": "added",
        "7": "added",
    }
    assert scans_of("retail_data1") == 3


def test_logged_runs_deduplicate_and_list_unmatched_products_once(
    spark, small_dir, scans_of
):
    get_persisted_rdds = spark.sparkContext._jsc.getPersistentRDDs
    already_persisted = set(get_persisted_rdds())
    log_df = history.etl_run_log(spark, small_dir)
    assert_matches_sql(log_df, small_dir, history.RUN_LOG_SQL)
    assert_same_rows(
        log_df.dropna().select("run_no", "product_id", "published"), [(2, 2, False)]
    )
    assert scans_of("retail_data1") == 4
    # One scan each for both runs' quality gates, run 1's KPIs and run 2's unmatched products.
    assert scans_of(CLEAN_DATA) == 4
    assert set(get_persisted_rdds()) <= already_persisted


def test_restatement_does_not_copy_report_or_scan_for_hot_ids(
    spark, small_dir, scans_of
):
    restated_df = history.catalogue_restatement(spark, small_dir)
    # One scan each for both reports' KPIs, hot product key sampling and the restatement itself.
    assert scans_of(f"/sales-|{CLEAN_DATA}(/[^/]+)?$") == 4
    assert_matches_sql(restated_df, small_dir, history.RESTATED_SALES_SQL)


@pytest.mark.parametrize(
    "kept, filled", [("true", [(None,)]), ("row_seq > 2", []), ("false", [])]
)
def test_restatable_report_writes_plain_parquet_tables(
    spark, small_dir, output_dir, as_if_large, kept, filled
):
    extract_df = spark.read.parquet(f"{small_dir}/retail_data1.parquet").where(
        "row_seq > 1"
    )
    extract_df = extract_df.where(kept).withColumn("till no. (`a`)", lit(7))
    extract_df.write.parquet(f"{small_dir}/shop.parquet")
    inputs = InputFolder(spark, small_dir, ["shop"])
    run_report(inputs, output_dir, enforce_gates=False, restatable=True)
    sales_df, filled_ids_df = (
        spark.read.parquet(f"{output_dir}/{name}")
        for name in (CLEAN_DATA, FILLED_PRICES)
    )
    expected_df = build_sales(*read_raw_and_catalogue(inputs))
    assert sales_df.dtypes == expected_df.dtypes
    assert_same_rows(sales_df, expected_df)
    assert (filled_ids_df.columns, filled_ids_df.collect()) == (
        ["transaction_id"],
        filled,
    )
    restate_with_updates(inputs, output_dir)
    assert len(Publication(spark, output_dir).unused_folders()) >= len(REPORT_TABLES)


@pytest.mark.parametrize("data_set", ["odd_dir", "empty_dir"])
def test_incremental_report_matches_full_run(
    spark, request, tmp_path, as_if_large, data_set
):
    data_dir = request.getfixturevalue(data_set)
    inputs = InputFolder(spark, data_dir)
    options = dict(with_feed=True, enforce_gates=False)
    with shared_deduplication(inputs, with_feed=True) as key_profile:
        base_report = run_report(
            inputs, str(tmp_path / "a"), enforce_gates=False, census=key_profile
        )
        incremental_report = run_report(
            inputs,
            str(tmp_path / "a"),
            census=key_profile,
            building_on=base_report,
            **options,
        )
    assert_same_rows(base_report.read(CLEAN_DATA), load_sales(spark, data_dir))
    full_report = run_report(inputs, str(tmp_path / "b"), **options)
    for name in REPORT_TABLES:
        assert incremental_report.read(name).dtypes == full_report.read(name).dtypes
        assert_same_rows(incremental_report.read(name), full_report.read(name))


def test_sales_are_not_reused_from_report_with_different_catalogue(
    spark, small_dir, make_inputs, output_dir, as_if_large
):
    inputs = InputFolder(spark, small_dir)
    options = dict(with_feed=True, enforce_gates=False)
    run_report(inputs, output_dir, enforce_gates=False, restatable=True)
    restated_report = restate_with_updates(inputs, output_dir)
    other_inputs = make_inputs(retail_data2=[sale(5)], product_details=[product(1)])
    for base_report in (
        restated_report,
        run_report(other_inputs, output_dir, enforce_gates=False),
    ):
        sales_df = run_report(
            inputs, output_dir, building_on=base_report, **options
        ).read(CLEAN_DATA)
        assert sales_df.where("transaction_id = 5").first().product_name == "Phone"


def test_all_sales_are_reprocessed_when_feed_widens_column_type(
    spark, small_dir, output_dir, as_if_large
):
    extract_df = spark.read.parquet(f"{small_dir}/retail_data2.parquet")
    int_id_df = extract_df.withColumn(
        "transaction_id", col("transaction_id").cast("int")
    )
    int_id_df.write.parquet(f"{small_dir}/narrow.parquet")
    inputs = InputFolder(spark, small_dir, ["narrow"])
    base_report = run_report(inputs, output_dir, enforce_gates=False)
    rebuilt_report = run_report(
        inputs, output_dir, with_feed=True, enforce_gates=False, building_on=base_report
    )
    ids_df = rebuilt_report.read(CLEAN_DATA).select("transaction_id")
    assert_same_rows(ids_df, [(None,), (2,), (4,), (5,), (6,), (7,)])
