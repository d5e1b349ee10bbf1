"""Queries that process uploaded workbooks and CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tillwright import schema
from tillwright.operators import workbook_checks
from tillwright.operators.combine import union_by_name
from tillwright.plans import workbooks
from tillwright.plans.csv_exchange import export_clean_csv, ingest_csv_lines
from tillwright.plans.workbook_export import export_workbook_reports, read_back_reports
from tillwright.queries.common import load_table, new_output_dir
from tillwright.sources.tables import InputFolder
from tillwright.sources.workbooks import parse_sheet_rows


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all workbooks into raw tables and return the transaction rows."""
    release = workbooks.ingest_workbooks(
        _load_workbooks(spark, data_dir), new_output_dir(spark)
    )
    return release.read("transactions").drop("extra_cells")


def missing_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each workbook is readable and has the three required sheets."""
    return workbook_checks.missing_sheets(
        parse_sheet_rows(_load_workbooks(spark, data_dir), headers_only=True)
    )


def workbook_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's shape and inferred column types to detect schema drift."""
    return workbook_checks.schema_profile(
        parse_sheet_rows(_load_workbooks(spark, data_dir))
    )


def workbook_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sixteen raw data quality findings per workbook, for branches to correct."""
    return workbooks.workbook_findings(_load_workbooks(spark, data_dir))


def workbook_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each workbook's raw sheets: nulls, distinct values, duplicates and frequencies."""
    release = workbooks.profile_workbooks(
        _load_workbooks(spark, data_dir), new_output_dir(spark)
    )
    return release.read("sheet_profile")


def workbook_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's validation errors, quality gate metrics and unmatched products."""
    release = workbooks.explain_workbooks(
        _load_workbooks(spark, data_dir), new_output_dir(spark)
    )
    return release.read("gate_findings").drop("file_name")


def workbook_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report on each workbook and return its status and totals."""
    release = workbooks.run_workbook_reports(
        _load_workbooks(spark, data_dir), new_output_dir(spark)
    )
    return release.read("workbook_status").drop("file_name")


def workbook_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an XLSX report per valid workbook, then read it back and summarise each sheet."""
    release = export_workbook_reports(
        _load_workbooks(spark, data_dir), new_output_dir(spark)
    )
    return read_back_reports(release)


def csv_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV lines and return each line's status, with parsed values for valid lines."""
    release = ingest_csv_lines(
        load_table(spark, data_dir, schema.CSV_LINES), new_output_dir(spark)
    )
    return union_by_name(
        [release.read("transactions"), release.read("quarantine").drop("line_text")]
    )


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean transactions as CSV files and read them back."""
    return export_clean_csv(InputFolder(spark, data_dir), new_output_dir(spark))


def _load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, schema.WORKBOOKS)
