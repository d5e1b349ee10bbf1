"""Tests for how often jobs shuffle full rows when no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import feed_record, sale, write_tables
from tests.comparison import assert_matches_sql
from tillwright.queries import history, incremental, validation
from tillwright.storage.scratch import materialize

SALES, NAME_LENGTH = 1000, 4000
_UNITS = {"B": 1, "KiB": 2**10, "MiB": 2**20}


@pytest.fixture
def wide_dir(tmp_path):
    """Sales with synthetic customer names that dominate row size. The feed settles 10, adds 10."""
    wide_fields = dict(customer_name="x" * NAME_LENGTH, payment_status="pending")
    return write_tables(
        tmp_path,
        retail_data1=[
            sale(transaction_id, **wide_fields)
            for transaction_id in [*range(SALES), 7, None, None]
        ],
        retail_feed=[feed_record(i, SALES - 10 + i) for i in range(20)],
    )


@pytest.fixture
def run_and_weigh(spark, wide_dir, as_if_large, monkeypatch, capsys):
    """Provide a query runner returning the result and the ratio of shuffle bytes to sales bytes."""
    shuffle_sizes = []
    original_write = DataFrameWriter.parquet

    def measure_shuffle_and_write(writer, *args, **kwargs):
        writer._df.collect()
        writer._df.explain("formatted")
        stage_pattern = (
            r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)"
        )
        matches = re.findall(stage_pattern, capsys.readouterr().out)
        shuffle_sizes.extend(float(size) * _UNITS[unit] for size, unit in matches)
        original_write(writer, *args, **kwargs)

    def run_query(query):
        monkeypatch.setattr(DataFrameWriter, "parquet", measure_shuffle_and_write)
        return materialize(query(spark, wide_dir), "result"), sum(shuffle_sizes) / (
            SALES * NAME_LENGTH
        )

    return run_query


def test_month_refresh_shuffles_sales_only_by_product_and_month(
    wide_dir, run_and_weigh
):
    months_df, shuffle_ratio = run_and_weigh(incremental.month_refresh)
    assert_matches_sql(months_df, wide_dir, incremental.MONTH_REFRESH_SQL)
    assert 0 < shuffle_ratio < 2.5


def test_report_changes_shuffles_sales_only_by_product(run_and_weigh):
    changes_df, shuffle_ratio = run_and_weigh(history.report_changes)
    change_counts_df = (
        changes_df.where("table_name = 'clean_data'").groupBy("change_type").count()
    )
    assert dict(change_counts_df.collect()) == {"added": 10, "changed": 10}
    assert 0 < shuffle_ratio < 2.5


def test_quarantine_shuffles_non_duplicate_rows_only_by_product(
    wide_dir, run_and_weigh
):
    outcomes_df, shuffle_ratio = run_and_weigh(validation.quarantine_rejected_rows)
    assert_matches_sql(outcomes_df, wide_dir, validation.ROW_OUTCOMES_SQL)
    assert 0 < shuffle_ratio < 1.5
