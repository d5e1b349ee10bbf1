"""Tests for streaming jobs with crashes, late duplicates and varying micro-batch boundaries."""

from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import PRODUCTS, arrow_table, timestamp_at, feed_record, sale
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.workbook_files import workbook
from tillwright import schema
from tillwright.operators.catalogue import Catalogue
from tillwright.queries import streams
from tillwright.sources.tables import InputFolder
from tillwright.sources.workbooks import watch_workbook_folder
from tillwright.storage.publication import Draft, Publication
from tillwright.streaming import (
    best_records,
    category_kpi,
    clean_ingest,
    payment_alerts,
    quality_windows,
    workbook_intake,
)
from tillwright.streaming.feed import watch_feed_folder
from tillwright.streaming.replay import replay


def run_available_now(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


@pytest.fixture
def catalogue(spark):
    return Catalogue(spark.createDataFrame(arrow_table(schema.CATALOGUE, PRODUCTS)))


@pytest.fixture
def deliver(spark, tmp_path, output_dir):
    """Write records to one input file, run a job on all available data and return its release."""
    input_dir = tmp_path / "inbox"
    file_counter = count()
    input_dir.mkdir()

    def write_and_run(job, *records):
        if records:
            pq.write_table(
                arrow_table(schema.FEED, records),
                input_dir / f"{next(file_counter)}.parquet",
            )
        run_available_now(
            job(watch_feed_folder(spark, str(input_dir)), output_dir=output_dir)
        )
        return Publication(spark, output_dir).current()

    return write_and_run


@pytest.mark.parametrize("crash_after_commit", [False, True])
def test_ingest_is_exactly_once_with_crash_before_or_after_commit(
    deliver, catalogue, monkeypatch, crash_after_commit
):
    job = partial(clean_ingest.clean_ingest, catalogue=catalogue)
    original_commit = Draft.commit

    def simulate_crash(draft, **metadata):
        if crash_after_commit:
            original_commit(draft, **metadata)
        raise RuntimeError("a crash made up for the test")

    deliver(job, feed_record(1, 1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "commit", simulate_crash)
        deliver(job, feed_record(2, 2), feed_record(3, 3, quantity=0))
    release = deliver(job, feed_record(2, 2), feed_record(4, 4))
    assert_same_rows(
        release.read(clean_ingest.CLEAN).select("record_id"), [(1,), (2,), (4,)]
    )
    quarantined_df = release.read(clean_ingest.QUARANTINE).select(
        "record_id", "outcome"
    )
    assert quarantined_df.collect() == [(3, "invalid_quantity")]


def test_best_records_prefers_late_success_and_ignores_late_duplicate(deliver):
    failed_payment = feed_record(1, 7, payment_status="failed")
    deliver(
        best_records.best_records,
        failed_payment,
        feed_record(2, 8, timestamp_at(hours=1000)),
    )
    release = deliver(
        best_records.best_records,
        failed_payment,
        feed_record(3, 7, timestamp_at(hours=2000), recorded_at=timestamp_at()),
    )
    best_df = best_records.BEST_RECORDS.read(release).select(
        "transaction_id", "record_id", "attempts"
    )
    assert_same_rows(best_df, [(7, 3, 2), (8, 2, 1)])


def test_duplicates_across_files_are_counted_once(spark, tmp_path, output_dir):
    for record_id in range(2, 8):
        records = [feed_record(1, 7)] * 500 + [feed_record(record_id, 7)]
        pq.write_table(
            arrow_table(schema.FEED, records), tmp_path / f"{record_id}.parquet"
        )
    run_available_now(
        best_records.best_records(watch_feed_folder(spark, str(tmp_path)), output_dir)
    )
    best_df = best_records.BEST_RECORDS.read(Publication(spark, output_dir).current())
    assert best_df.select("record_id", "attempts").collect() == [(1, 7)]


def test_kpi_group_is_removed_when_its_last_sale_is_superseded(deliver, catalogue):
    job = partial(category_kpi.monthly_category_kpi, catalogue=catalogue)
    release = deliver(job, feed_record(1, 7, payment_status="pending", category="furn"))
    assert category_kpi.read_monthly_category_kpi(release).collect() == [
        ("2024-01", "Furniture", 100.0, 1, 1)
    ]
    release = deliver(job, feed_record(2, 7, quantity=2))
    assert category_kpi.read_monthly_category_kpi(release).collect() == [
        ("2024-01", "Electronics", 200.0, 2, 1)
    ]


def test_lateness_is_per_record_and_clock_skew_does_not_affect_other_records(deliver):
    job = quality_windows.quality_windows
    deliver(
        job, feed_record(1, 1), feed_record(2, 2, recorded_at=timestamp_at(hours=500))
    )
    release = deliver(
        job,
        feed_record(3, 3, timestamp_at(hours=24), recorded_at=timestamp_at()),
        feed_record(
            4, 4, timestamp_at(hours=24, seconds=1), recorded_at=timestamp_at()
        ),
        feed_record(5, 5, timestamp_at(hours=25), recorded_at=None),
    )
    hourly_df = release.read(quality_windows.HOURLY).select("window_start", "row_count")
    assert_same_rows(hourly_df, [(timestamp_at(), 2), (timestamp_at(hours=500), 1)])
    assert_same_rows(
        release.read(quality_windows.EXCLUDED).select("record_id"), [(4,), (5,)]
    )


def test_alert_waits_for_allowed_lateness_then_evicts_state(deliver):
    job = payment_alerts.failed_payment_alerts
    failed_payments = [feed_record(i, i, payment_status="failed") for i in (1, 2)]
    release = deliver(job, *failed_payments, feed_record(3, 3, timestamp_at(hours=25)))
    assert release.read(payment_alerts.OUTCOMES).isEmpty()

    release = deliver(
        job,
        feed_record(4, 1, timestamp_at(hours=25), recorded_at=timestamp_at(hours=1)),
        feed_record(
            5, 2, timestamp_at(hours=25), recorded_at=timestamp_at(hours=1, seconds=0.5)
        ),
    )
    for i in range(6, 6 + payment_alerts.CONFIRMING_BATCHES):
        assert release.read(payment_alerts.OUTCOMES).isEmpty()
        release = deliver(job, feed_record(i, i, timestamp_at(hours=500)))
    assert_same_rows(
        release.read(payment_alerts.OUTCOMES),
        [(1, 1, 4, 3600, False), (2, 2, None, None, True)],
    )
    assert release.read(payment_alerts.OPEN).isEmpty()


@pytest.mark.parametrize("name", ["clean", "best", "quality", "alerts"])
def test_records_are_counted_once_despite_out_of_order_and_future_timestamps(
    spark, deliver, catalogue, output_dir, name
):
    job = {
        "clean": partial(clean_ingest.clean_ingest, catalogue=catalogue),
        "best": best_records.best_records,
        "quality": quality_windows.quality_windows,
        "alerts": payment_alerts.failed_payment_alerts,
    }[name]
    failed_payment = feed_record(1, 1, timestamp_at(hours=7), payment_status="failed")
    deliver(job, failed_payment, feed_record(2, 2, timestamp_at(hours=90_000)))
    out_of_order_record = feed_record(3, 3, payment_status="failed")
    release = deliver(
        job,
        failed_payment,
        out_of_order_record,
        out_of_order_record,
        feed_record(4, 1, timestamp_at(hours=7, seconds=5)),
    )
    if name == "clean":
        ingested_df = release.read(clean_ingest.CLEAN).union(
            release.read(clean_ingest.QUARANTINE)
        )
        assert_same_rows(ingested_df.select("record_id"), [(1,), (2,), (3,), (4,)])
    elif name == "best":
        best_df = best_records.BEST_RECORDS.read(release).select(
            "record_id", "attempts"
        )
        assert_same_rows(best_df, [(4, 2), (2, 1), (3, 1)])
    elif name == "quality":
        hourly_df = release.read(quality_windows.HOURLY).select(
            "window_start", "row_count"
        )
        assert_same_rows(
            hourly_df,
            [
                (timestamp_at(), 1),
                (timestamp_at(hours=7), 2),
                (timestamp_at(hours=90_000), 1),
            ],
        )
    else:
        outcomes_df = payment_alerts.close_alerts(spark, output_dir).read(
            payment_alerts.OUTCOMES
        )
        assert_same_rows(outcomes_df, [(1, 1, 4, 5, False), (3, 3, None, None, True)])


@pytest.mark.parametrize("deliveries", [1, 8])
def test_alerts_are_independent_of_micro_batch_boundaries(
    spark, odd_dir, output_dir, deliveries
):
    feed_df = InputFolder(spark, odd_dir).table(schema.FEED)
    job = partial(payment_alerts.failed_payment_alerts, output_dir=output_dir)
    replay(feed_df, schema.FEED_COLUMNS, "received_at", job, deliveries)
    outcomes_df = payment_alerts.close_alerts(spark, output_dir).read(
        payment_alerts.OUTCOMES
    )
    assert_matches_sql(outcomes_df, odd_dir, streams.FAILED_PAYMENT_ALERTS_SQL)


def test_workbooks_are_ingested_incrementally(spark, tmp_path, output_dir):
    upload_dir = tmp_path / "uploads"
    (upload_dir / "f").mkdir(parents=True)
    valid_workbook = workbook([sale(1), sale(2)])
    for batch in (
        {"a": valid_workbook, "b": b"made-up damage"},
        {"c": valid_workbook, "d": workbook(second=[sale(3)])},
        {"e": b"", "f/_branch": workbook([sale(4)])},
    ):
        for name, content in batch.items():
            (upload_dir / f"{name}.xlsx").write_bytes(content)
        uploads_df = watch_workbook_folder(spark, str(upload_dir))
        run_available_now(
            workbook_intake.workbook_intake(uploads_df, output_dir, str(upload_dir))
        )

    release = Publication(spark, output_dir).current()
    log_rows = release.read(workbook_intake.LOG).orderBy("file_name").collect()
    assert [(row.status, row.loaded_rows, row.duplicate_of) for row in log_rows] == [
        ("loaded", 2, None),
        ("unreadable", 0, None),
        ("duplicate", 0, log_rows[0].workbook_id),
        ("loaded", 1, None),
        ("unreadable", 0, None),
        ("loaded", 1, None),
    ]
    loaded_df = release.read(workbook_intake.RAW).select("transaction_id")
    assert_same_rows(loaded_df, [(1,), (2,), (3,), (4,)])
