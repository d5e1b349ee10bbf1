"""Tests for the outputs, idempotency and restart behaviour of stage and incremental jobs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, length

from tests.builders import (
    timestamp_at,
    product,
    feed_record,
    sale,
    update,
    write_tables,
)
from tests.comparison import assert_same_rows
from tillwright import schema
from tillwright.errors import QualityGateError
from tillwright.operators import cleaning
from tillwright.operators.catalogue import Catalogue
from tillwright.operators.catalogue_updates import apply_updates
from tillwright.operators.combine import feed_as_raw_rows
from tillwright.plans import catalogue as catalogue_jobs
from tillwright.plans import monthly, stages
from tillwright.plans.incremental import (
    CityKpiTable,
    CleanTable,
    merge_feed,
    upsert_transactions,
    update_city_kpi,
)
from tillwright.plans.inputs import (
    read_validated_catalogue,
    read_raw_and_catalogue,
    read_raw_rows,
    source_names,
)
from tillwright.plans.run_log import GateFigures
from tillwright.sources.tables import InputFolder
from tillwright.storage.publication import Publication
from tillwright.storage.upserts import UpsertTable


def test_profiling_publishes_five_reports_without_pii(make_inputs, output_dir):
    row = sale(1)
    reports = stages.profile_raw_tables(
        make_inputs(retail_data1=[row, row]), output_dir
    )
    report_text = str([reports.read(name).collect() for name in reports.tables])
    assert len(reports.tables) == 5 and reports.read("quality_findings").count() == 16
    assert not any(row[name] in report_text for name in schema.PERSONAL_COLUMNS)


def test_cleaning_reports_row_counts_before_and_after_each_step(
    make_inputs, output_dir
):
    inputs = make_inputs(
        retail_data1=[sale(1), sale(1), sale(2, quantity=0), sale(3, quantity=-1)]
    )
    steps_df = (
        stages.store_clean_transactions(inputs, output_dir)
        .read("step_rows")
        .drop("metric")
    )
    unchanged = [
        ("dates", 3, 3),
        ("prices", 3, 3),
        ("categories", 1, 1),
        ("names", 1, 1),
        ("masking", 1, 1),
    ]
    assert_same_rows(steps_df, [("dedup", 4, 3), ("quantities", 3, 1), *unchanged])


def test_quantity_filter_reports_dropped_row_counts(spark, make_inputs, output_dir):
    inputs = make_inputs(
        retail_data1=[sale(1, quantity=n) for n in (2, 1, -1, -5, 0, None)]
    )
    assert stages.filter_quantities(read_raw_rows(inputs), output_dir).count() == 2
    report_df = Publication(spark, output_dir).current().read("quantity_report")
    assert report_df.collect() == [(6, 2, 4, 2, 1, 1)]


def test_deduplication_is_idempotent_and_independent_of_partitioning(spark, odd_dir):
    raw_df = read_raw_rows(InputFolder(spark, odd_dir))
    deduplicated_df = cleaning.deduplicate_transactions(raw_df)
    assert_same_rows(
        cleaning.deduplicate_transactions(deduplicated_df), deduplicated_df
    )
    assert_same_rows(
        cleaning.deduplicate_transactions(raw_df.repartition(7)), deduplicated_df
    )


@pytest.mark.parametrize(
    "job",
    [
        stages.store_clean_transactions,
        stages.merge_and_enrich,
        stages.quarantine_rejects,
    ],
)
def test_jobs_reject_duplicate_catalogue_keys(make_inputs, output_dir, job):
    with pytest.raises(QualityGateError, match="duplicate_key_rows=1"):
        job(make_inputs(product_details=[product(1), product(1)]), output_dir)


def test_merge_writes_each_source_and_reports_unmatched_products(
    make_inputs, output_dir
):
    inputs = make_inputs(
        retail_data1=[sale(1), sale(2, product_id=99)], retail_data2=[sale(1), sale(3)]
    )
    tables = stages.merge_and_enrich(inputs, output_dir)
    assert "source" not in tables.read("clean_retail_data2").columns
    assert tables.read("merge_report").collect() == [(3, 3, 0, 2, 1, 0, True)]
    assert tables.read("enrichment_report").collect() == [(3, 1, 1, 1, False)]
    assert tables.read("unmatched_products").collect() == [(99, 1)]


def test_accepted_rows_pass_quality_gates_and_both_tables_mask_pii(
    spark, odd_dir, output_dir
):
    inputs = InputFolder(spark, odd_dir)
    tables = stages.quarantine_rejects(inputs, output_dir)
    GateFigures.of(
        tables.read("accepted"), source_names(inputs, with_feed=True)
    ).enforce()
    for name in ("accepted", "quarantine"):
        lengths = (
            tables.read(name)
            .select(length("email"), length("phone"))
            .dropna()
            .distinct()
        )
        assert lengths.collect() == [(64, 64)]


LATER_RECORDS = [
    feed_record(1, 1, city="Southtown", transaction_date="2024-05-01"),
    feed_record(2, 2, quantity=0),
    feed_record(3, 3, batch_no=2),
    feed_record(4, 4, batch_no=2, price=999.0),
    feed_record(5, 5, batch_no=2, city="Westtown", transaction_date="2024-05-02"),
]


@pytest.fixture
def changing_inputs(make_inputs):
    """Return inputs whose feed settles sale 1, cancels sale 2 and inserts sale 5.

    For sales 3 and 4 the existing rows take precedence, even though sale 3 has a zero quantity.
    """
    initial_rows = [
        sale(
            1, payment_status="pending", city="Oldtown", transaction_date="2024-01-01"
        ),
        sale(2, payment_status="pending", transaction_date="2024-02-01"),
        sale(3, quantity=0, transaction_date="2024-03-01"),
        sale(4, transaction_date="2024-04-01"),
    ]
    return make_inputs(retail_data1=initial_rows, retail_feed=LATER_RECORDS * 2)


def test_clean_table_resumes_without_extracts_and_matches_full_rebuild(
    spark, changing_inputs, tmp_path, output_dir
):
    raw_df, catalogue = read_raw_and_catalogue(changing_inputs)
    feed_df = changing_inputs.table(schema.FEED)
    interrupted = CleanTable(spark, output_dir, catalogue)
    interrupted.load(raw_df)
    interrupted.catch_up(feed_df.where("batch_no = 1"))

    feed_dir = write_tables(tmp_path, retail_feed=LATER_RECORDS)
    resumed = merge_feed(
        InputFolder(spark, feed_dir, ["an archived extract"]), output_dir
    )
    rebuilt_df = cleaning.build_sales(
        read_raw_rows(changing_inputs, with_feed=True), catalogue
    )
    assert_same_rows(resumed.read(), rebuilt_df)
    assert {row.transaction_id for row in rebuilt_df.collect()} == {1, 4, 5}
    replayed_df = cleaning.deduplicate_and_clean(feed_as_raw_rows(feed_df), catalogue)
    assert upsert_transactions(resumed.publication.draft(), replayed_df).isEmpty()


def test_city_kpi_retracts_superseded_sales_and_ignores_replayed_batches(
    spark, changing_inputs, output_dir
):
    raw_df, catalogue = read_raw_and_catalogue(changing_inputs)
    table = CityKpiTable(spark, output_dir, catalogue)
    table.load(raw_df)
    for _ in range(2):
        table.catch_up(changing_inputs.table(schema.FEED))
    expected_keys = [
        (1, "Northtown"),
        (1, "Southtown"),
        (2, "Northtown"),
        (2, "Southtown"),
        (2, "Westtown"),
    ]
    assert_same_rows(table.read(), [(*key, 100.0, 1, 1) for key in expected_keys])


def test_city_kpi_includes_oversized_amounts_until_corrected(
    spark, make_inputs, output_dir
):
    # Synthetic barcodes, mistakenly entered as both price and quantity.
    barcodes = {2: 4006381333931, 3: 9780201379624}
    mistyped = [
        feed_record(key, key, price=float(code), quantity=code, payment_status="failed")
        for key, code in barcodes.items()
    ]
    corrected = [feed_record(10 + key, key, batch_no=key) for key in barcodes]
    inputs = make_inputs(retail_data1=[sale(1)], retail_feed=mistyped + corrected)
    raw_df, catalogue = read_raw_and_catalogue(inputs)
    table = CityKpiTable(spark, output_dir, catalogue)
    table.load(raw_df)
    table.catch_up(inputs.table(schema.FEED))
    assert dict(table.read().select("batch_no", "revenue").collect()) == {
        1: pytest.approx(barcodes[2] ** 2 + barcodes[3] ** 2),
        2: pytest.approx(barcodes[3] ** 2),
        3: 300.0,
    }


@pytest.mark.parametrize(
    ("follower", "late_record"), [(CleanTable, 1), (CityKpiTable, 1), (CityKpiTable, 5)]
)
def test_batch_with_late_arriving_record_matches_full_rebuild(
    spark, changing_inputs, tmp_path, follower, late_record
):
    raw_df, catalogue = read_raw_and_catalogue(changing_inputs)
    feed_df = changing_inputs.table(schema.FEED)
    incremental, rebuilt = (
        follower(spark, str(tmp_path / name), catalogue) for name in "ab"
    )
    incremental.load(raw_df)
    incremental.catch_up(feed_df.where(col("record_id") != late_record))
    incremental.catch_up(feed_df)
    rebuilt.load(raw_df)
    rebuilt.catch_up(feed_df)
    assert_same_rows(incremental.read(), rebuilt.read())


def test_refresh_rewrites_only_affected_month_partitions(changing_inputs, output_dir):
    raw_df, catalogue = read_raw_and_catalogue(changing_inputs)
    feed_df = feed_as_raw_rows(changing_inputs.table(schema.FEED))
    before = monthly.store_by_month(raw_df, catalogue, output_dir).folders(
        monthly.TABLE
    )
    mtimes = {
        path: path.stat().st_mtime_ns for path in Path(before["2024-04"]).iterdir()
    }

    refreshed = monthly.refresh_months(feed_df, catalogue, output_dir)
    after = refreshed.folders(monthly.TABLE)
    assert refreshed.notes["rewritten"] == [
        "2024-01",
        "2024-02",
        "2024-05",
        monthly.NON_SALES_PARTITION,
    ]
    assert sorted(after) == ["2024-04", "2024-05", monthly.NON_SALES_PARTITION]
    assert {
        path: path.stat().st_mtime_ns for path in Path(after["2024-04"]).iterdir()
    } == mtimes
    assert monthly.read_sales(refreshed, ["2024-05"]).count() == 2
    partition_dirs = sorted(
        path.name for path in Path(output_dir, monthly.TABLE).iterdir()
    )
    assert partition_dirs == [f"table_part={partition}" for partition in sorted(after)]

    rerun = monthly.refresh_months(feed_df, catalogue, output_dir)
    assert (rerun.notes["rewritten"], rerun.folders(monthly.TABLE)) == ([], after)


def test_merge_handles_late_and_duplicate_product_updates(make_inputs, output_dir):
    inputs = make_inputs(
        product_updates=[
            update(1, 1, timestamp_at(9), price=2.0),
            update(2, 1, timestamp_at(1), price=1.0),
            update(3, 50),
        ]
    )
    catalogue = read_validated_catalogue(inputs)
    updates_df = inputs.table(schema.CATALOGUE_UPDATES)
    catalogue_jobs.merge_product_updates(
        catalogue, updates_df.where("update_id = 1"), output_dir
    )
    for batch_df in (updates_df.where("update_id > 1"), updates_df):
        merged = catalogue_jobs.merge_product_updates(catalogue, batch_df, output_dir)
        assert_same_rows(
            merged.read(catalogue_jobs.PRODUCTS), apply_updates(catalogue, updates_df)
        )


def test_quarantined_record_is_released_exactly_once(make_inputs, output_dir):
    feed = [
        feed_record(1, 1),
        feed_record(2, 2, product_id=50),
        feed_record(3, 3, product_id=51),
    ]
    inputs = make_inputs(retail_feed=feed * 2, product_updates=[update(1, 50)])
    catalogue = read_validated_catalogue(inputs)
    updated_catalogue = Catalogue(
        apply_updates(catalogue, inputs.table(schema.CATALOGUE_UPDATES))
    )
    for _ in range(2):
        catalogue_jobs.quarantine_orphans(
            inputs.table(schema.FEED), catalogue, output_dir
        )
        tables = catalogue_jobs.reprocess_orphans(updated_catalogue, output_dir)
        enriched_df = tables.read(catalogue_jobs.ENRICHED).select(
            "record_id", "was_held"
        )
        assert_same_rows(enriched_df, [(1, False), (2, True)])
        assert tables.read(catalogue_jobs.QUARANTINE).select("record_id").collect() == [
            (3,)
        ]


def test_backlog_reads_existing_keys_once_and_preserves_per_batch_results(
    spark, make_inputs, output_dir, monkeypatch
):
    pending = dict(payment_status="pending")
    feed = [
        feed_record(1, 1, city="Lostville", **pending),
        feed_record(2, 1, batch_no=3, city="Westtown"),
        feed_record(3, None, city="Southtown", **pending),
        feed_record(4, None, batch_no=2, city="Easttown"),
        feed_record(5, None, batch_no=3, city="Lostville"),
    ]
    inputs = make_inputs(retail_data1=[sale(1, **pending)], retail_feed=feed)
    lookups, read_keys = [], UpsertTable.read_keys

    def spy_read_keys(*args):
        lookups.append(args)
        return read_keys(*args)

    monkeypatch.setattr(UpsertTable, "read_keys", spy_read_keys)
    sale_one_keys = [(1, "Northtown"), (2, "Northtown"), (3, "Westtown")]
    null_id_keys = [(1, "Southtown"), (2, "Easttown"), (3, "Easttown")]
    expected = [(*key, 100.0, 1, 1) for key in sale_one_keys]
    expected += [(*key, 100.0, 1, 0) for key in null_id_keys]
    assert_same_rows(update_city_kpi(inputs, output_dir).read(), expected)
    assert len(lookups) == 1
