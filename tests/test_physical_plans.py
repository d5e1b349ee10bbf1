"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tillwright import schema
from tillwright.operators import gates
from tillwright.queries import cleaning, kpis, reports
from tillwright.queries.common import load_sales, load_table
from tillwright.sources.csv_extracts import parse_lines
from tillwright.storage.scratch import materialize


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_cleaning_uses_single_skew_resistant_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(cleaning.revenue_lines(spark, sample_dir))
    assert re.findall(r"Exchange \w+partitioning\((\w+)", plan) == ["transaction_id"]
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert plan.count("BroadcastHashJoin") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_large_catalogue_is_not_broadcast(spark, sample_dir, as_if_large, plan_of):
    assert "Broadcast" not in plan_of(kpis.revenue_by_city(spark, sample_dir))


def test_kpi_prunes_unused_columns_and_cleaning_steps(spark, sample_dir, plan_of):
    plan = plan_of(kpis.total_revenue(spark, sample_dir))
    scanned = set(re.findall(r"(\w+):", "".join(re.findall("ReadSchema: (.*)", plan))))
    revenue_cols = {"quantity", "price", "discount"}
    assert scanned == {
        "row_seq",
        "transaction_id",
        "payment_status",
        "product_id",
        *revenue_cols,
    }
    assert "sha2" not in plan and "RLIKE" not in plan


def test_quantity_filter_is_pushed_down_only_without_deduplication(
    spark, sample_dir, plan_of
):
    assert "GreaterThan(quantity,0)" in plan_of(
        cleaning.valid_quantities(spark, sample_dir)
    )
    assert "GreaterThan(quantity,0)" not in plan_of(
        cleaning.revenue_lines(spark, sample_dir)
    )


def test_filters_do_not_duplicate_expensive_parsing(spark, sample_dir, plan_of):
    valid_df = parse_lines(load_table(spark, sample_dir, "csv_lines")).where(
        "status = 'ok'"
    )
    assert plan_of(valid_df).count("regexp_extract_all") == 1
    assert (
        plan_of(kpis.monthly_category_growth(spark, sample_dir)).count("find_in_set")
        == 1
    )


def test_price_lookup_shuffles_only_rows_with_null_price(
    spark, sample_dir, as_if_large, plan_of
):
    for query in (cleaning.fill_missing_prices, kpis.total_revenue):
        lookup, _, bypass = plan_of(query(spark, sample_dir)).partition(
            "product_details.parquet"
        )
        assert re.search(
            r"Exchange hashpartitioning\(product_id.*Filter isnull", lookup, re.DOTALL
        )
        assert "Filter isnotnull" in bypass and "Exchange" not in bypass


def test_quality_gates_share_single_scan(spark, sample_dir, plan_of):
    sales_df = materialize(load_sales(spark, sample_dir), "sales")
    assert plan_of(gates.sales_report(sales_df, schema.EXTRACTS)).count("FileScan") == 1


@pytest.mark.parametrize("job", [reports.clean_transactions, reports.merge_and_enrich])
def test_job_deduplicates_once(spark, sample_dir, monkeypatch, plan_of, job):
    written_dfs = []
    write_parquet = DataFrameWriter.parquet

    def spy_write_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write_parquet)
    job(spark, sample_dir)
    assert (
        "".join(map(plan_of, written_dfs)).count("hashpartitioning(transaction_id") == 1
    )
