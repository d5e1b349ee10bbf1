"""Tests for the command-line interface."""

import shutil
from pathlib import Path

import pytest

from tests.builders import feed_record, sale, update, write_tables
from tests.workbook_files import workbook
from tillwright import cli
from tillwright.plans.report import REPORT_TABLES
from tillwright.sources.csv_extracts import HEADER


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    write_tables(
        folder,
        retail_data1=[sale(1)],
        retail_data2=[sale(2)],
        retail_feed=[feed_record(1, 3, payment_status="failed")],
        product_updates=[update(1, 1)],
    )
    (folder / "upload.xlsx").write_bytes(workbook([sale(1)]))
    (folder / "extract.csv").write_text(f"{HEADER}\ntoo,short\n")
    return str(folder)


def published_folders(capsys):
    lines = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    return {name: folders for name, *folders in lines}


def test_report_prints_readable_parquet_paths(spark, input_dir, output_dir, capsys):
    assert (
        cli.main(["report", input_dir, output_dir, "--extracts", "retail_data2"]) == 0
    )
    folders = published_folders(capsys)
    assert set(folders) == set(REPORT_TABLES)
    assert spark.read.parquet(*folders["clean_data"]).select(
        "transaction_id"
    ).collect() == [(2,)]


def test_failed_quality_gate_exits_with_error_naming_the_check(
    spark, input_dir, output_dir, capsys
):
    assert cli.main(["report", input_dir, output_dir, "--with-feed"]) == 1
    assert "failed_payment_rows=1" in capsys.readouterr().err
    assert cli.main(["report", input_dir, output_dir, "--with-feed", "--no-gates"]) == 0


def test_report_prints_gate_metrics_and_can_be_restated_and_compared(
    spark, input_dir, output_dir, tmp_path, capsys
):
    assert cli.main(["restate", input_dir, output_dir]) == 1
    assert cli.main(["report", input_dir, output_dir, "--restatable"]) == 0
    assert "final_rows=2" in capsys.readouterr().err
    assert cli.main(["restate", input_dir, output_dir]) == 0
    changes_dir = str(tmp_path / "changes")
    assert (
        cli.main(["compare-reports", output_dir, changes_dir, "--before", output_dir])
        == 0
    )
    assert spark.read.parquet(f"{changes_dir}/report_changes").isEmpty()


def test_missing_input_folder_exits_with_error(spark, tmp_path, output_dir, capsys):
    assert cli.main(["ingest-csv", str(tmp_path / "nowhere"), output_dir]) == 1
    assert "nowhere does not exist" in capsys.readouterr().err


@pytest.mark.parametrize("job", [*cli.TABLE_JOBS, *cli.FILE_JOBS])
def test_batch_job_publishes_output(spark, input_dir, output_dir, capsys, job):
    assert cli.main([job, input_dir, output_dir]) == 0
    folders = [
        folder
        for table_folders in published_folders(capsys).values()
        for folder in table_folders
    ]
    assert folders and all(Path(folder).is_dir() for folder in folders)


def test_streaming_job_processes_available_files_and_stops(
    spark, input_dir, tmp_path, output_dir, capsys
):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    shutil.copy(Path(input_dir, "retail_feed.parquet"), source_dir)
    assert (
        cli.main(
            ["stream-clean", str(source_dir), output_dir, "--catalogue", input_dir]
        )
        == 0
    )
    quarantine_df = spark.read.parquet(*published_folders(capsys)["quarantine"])
    assert quarantine_df.select("outcome").collect() == [("failed_payment",)]

    assert (
        cli.main(
            ["stream-alerts", str(source_dir), str(tmp_path / "alerts"), "--close"]
        )
        == 0
    )
    outcomes_df = spark.read.parquet(*published_folders(capsys)["outcomes"])
    assert outcomes_df.select("record_id", "alert").collect() == [(1, True)]
