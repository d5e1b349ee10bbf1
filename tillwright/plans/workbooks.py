"""Batch jobs that process many workbooks independently of each other.

Each job takes a table of workbooks or the result of ``read_workbook_folder``. Instead of looping
over files, the standard operators run once with ``workbook_id`` included in every key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tillwright import schema
from tillwright.functions.labels import first_matching_label
from tillwright.operators import gates, profiling, workbook_checks
from tillwright.operators.catalogue import Catalogue
from tillwright.operators.cleaning import build_sales
from tillwright.operators.combine import rank_sources, tagged_union, union_by_name
from tillwright.operators.kpis import build_kpi_tables
from tillwright.plans.report import CLEAN_DATA
from tillwright.scaling.lookup import lookup_join
from tillwright.sources.workbooks import (
    extract_product_rows,
    parse_sheet_rows,
    extract_transaction_rows,
)
from tillwright.storage.publication import Publication, Release
from tillwright.storage.scratch import materialize, scratch_scope

WORKBOOK_KEY = ["workbook_id"]
_STATUS_COLUMNS = ("workbook_id", "file_name", "status")
_REPORTED_COUNTS = [
    "final_rows",
    *gates.CLEANING_GATE.checks,
    *gates.ENRICHMENT_GATE.checks,
    "std_category_null_rows",
    "std_price_null_rows",
]


@scratch_scope()
def ingest_workbooks(workbooks: DataFrame, output_dir: str) -> Release:
    """Publish all workbooks' raw ``transactions`` and ``products``, and ``unreadable_files``."""
    sheet_rows = materialize(parse_sheet_rows(workbooks), "sheets")
    errors = sheet_rows.dropna(subset="error").select("workbook_id", "error")
    tables = {
        "transactions": extract_transaction_rows(sheet_rows),
        "products": extract_product_rows(sheet_rows),
        "unreadable_files": workbooks.select("workbook_id", "file_name").join(
            errors, WORKBOOK_KEY
        ),
    }
    return Publication(workbooks.sparkSession, output_dir).publish(tables)


def workbook_findings(workbooks: DataFrame) -> DataFrame:
    """Return the sixteen raw data quality findings and the file ``status`` for each workbook.

    The status is ``unreadable`` (findings are null), ``missing_sheet`` or ``complete``.
    """
    return _compute_findings(materialize(parse_sheet_rows(workbooks), "sheets"))


@scratch_scope()
def profile_workbooks(workbooks: DataFrame, output_dir: str) -> Release:
    """Publish each workbook's raw ``sheet_profile``, ``column_types`` and ``quality_findings``."""
    sheet_rows = materialize(parse_sheet_rows(workbooks), "sheets")
    reports = {
        "sheet_profile": workbook_checks.sheet_profile(sheet_rows),
        "column_types": workbook_checks.schema_profile(sheet_rows),
        "quality_findings": _compute_findings(sheet_rows),
        "files": workbooks.select("workbook_id", "file_name"),
    }
    return Publication(workbooks.sparkSession, output_dir).publish(reports)


@scratch_scope()
def explain_workbooks(workbooks: DataFrame, output_dir: str) -> Release:
    """Publish ``gate_findings``, explaining why each branch's workbook passed or failed validation.

    A workbook rejected before cleaning gets one row per missing sheet, missing column or invalid
    product key. All others get their quality gate metrics and one row per unmatched product.
    """
    sheet_rows, sales, validation_results = _validate_workbooks(workbooks)
    flag_value = lit(1).alias("value")
    layout = workbook_checks.layout_report(sheet_rows)
    products_by_key = extract_product_rows(sheet_rows).groupBy(
        *WORKBOOK_KEY, col("product_id").cast("string").alias("item")
    )
    errors = {
        "unreadable": validation_results.select(*WORKBOOK_KEY, flag_value),
        "missing_sheet": layout.select(
            *WORKBOOK_KEY, explode("missing_sheets").alias("item"), flag_value
        ),
        "missing_column": workbook_checks.missing_columns(sheet_rows).select(
            "*", flag_value
        ),
        "bad_product_key": products_by_key.agg(count("*").alias("value")).where(
            "item IS NULL OR value > 1"
        ),
    }
    gate_metrics = validation_results.unpivot(
        WORKBOOK_KEY, _REPORTED_COUNTS, "finding", "value"
    )
    unmatched = gates.unmatched_products(sales, WORKBOOK_KEY).selectExpr(
        *WORKBOOK_KEY,
        "'unmatched_product_id' AS finding",
        "string(product_id) AS item",
        "row_count AS value",
    )
    all_findings = union_by_name(
        [tagged_union(errors, "finding"), gate_metrics, unmatched]
    )
    status = col("status")
    finding = col("finding")
    is_relevant = (finding == status) | ~(status.isin(*errors) | finding.isin(*errors))
    findings = all_findings.join(
        validation_results.select(*_STATUS_COLUMNS), WORKBOOK_KEY
    ).where(is_relevant)
    return Publication(workbooks.sparkSession, output_dir).publish(
        {"gate_findings": findings.select(*_STATUS_COLUMNS, "finding", "item", "value")}
    )


@scratch_scope()
def run_workbook_reports(workbooks: DataFrame, output_dir: str) -> Release:
    """Publish the nine report tables for valid workbooks and ``workbook_status`` for all workbooks.

    The status is ``ok`` or the first failed check: ``unreadable``, ``missing_sheet``,
    ``missing_column``, ``bad_product_key``, ``cleaning_gate`` or ``enrichment_gate``.
    """
    statuses, tables = build_report_tables(workbooks)
    totals = tables["kpi_avg_order_value"].select(
        *WORKBOOK_KEY, "transaction_count", "total_revenue"
    )
    row_counts = tables[CLEAN_DATA].groupBy(WORKBOOK_KEY).count()
    summary = (
        statuses.join(totals, WORKBOOK_KEY, "left")
        .join(row_counts, WORKBOOK_KEY, "left")
        .select(
            *statuses.columns,
            when(col("status") == "ok", zeroifnull("count")).alias("clean_rows"),
            "transaction_count",
            "total_revenue",
        )
    )
    return Publication(workbooks.sparkSession, output_dir).publish(
        {"workbook_status": summary, **tables}
    )


def build_report_tables(workbooks: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return each workbook's ``file_name`` and ``status``, and the nine tables for valid ones."""
    _, sales, validation_results = _validate_workbooks(workbooks)
    statuses = validation_results.select(*_STATUS_COLUMNS)
    valid_ids = statuses.where("status = 'ok'").select(WORKBOOK_KEY)
    clean_data = lookup_join(sales, valid_ids, WORKBOOK_KEY, "left_semi")
    # A null placeholder row gives workbooks without sales zero totals and affects no other group.
    kpis = build_kpi_tables(union_by_name([clean_data, valid_ids]), WORKBOOK_KEY)
    return statuses, {CLEAN_DATA: clean_data, **kpis}


def _extract_raw_rows(sheet_rows: DataFrame) -> DataFrame:
    transactions = extract_transaction_rows(sheet_rows).withColumnRenamed(
        "sheet_name", "source"
    )
    return rank_sources(transactions, schema.EXTRACTS)


def _precheck_workbooks(sheet_rows: DataFrame, products: DataFrame) -> DataFrame:
    """Return each workbook's first failed pre-cleaning check as ``fault``, or null if all pass."""
    error_conditions = workbook_checks.file_error_conditions() | {
        "missing_column": col("lacks_columns"),
        "bad_product_key": ~col("passed"),
    }
    key_report = gates.key_report(products, within=WORKBOOK_KEY)
    reports = workbook_checks.layout_report(sheet_rows).join(
        key_report, WORKBOOK_KEY, "left"
    )
    return reports.select(
        "workbook_id", first_matching_label(error_conditions).alias("fault")
    )


def _validate_workbooks(workbooks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the sheet rows, the sales, and each workbook's name, gate metrics and ``status``."""
    sheet_rows = materialize(parse_sheet_rows(workbooks), "sheets")
    products = extract_product_rows(sheet_rows)
    precheck_results = materialize(
        _precheck_workbooks(sheet_rows, products), "inspected"
    )
    passed_precheck = precheck_results.where(isnull("fault"))
    catalogue = Catalogue(
        lookup_join(products, passed_precheck, WORKBOOK_KEY, "left_semi"),
        within=WORKBOOK_KEY,
    )
    sales = materialize(build_sales(_extract_raw_rows(sheet_rows), catalogue), "sales")

    files = workbooks.select("workbook_id", "file_name").join(
        precheck_results, WORKBOOK_KEY
    )
    gate_metrics = gates.sales_report(sales, schema.EXTRACTS, WORKBOOK_KEY)
    failure_conditions = {
        "cleaning_gate": ~gates.CLEANING_GATE.is_passed(),
        "enrichment_gate": ~gates.ENRICHMENT_GATE.is_passed(),
    }
    status = coalesce("fault", first_matching_label(failure_conditions, "ok"))
    validation_results = (
        files.join(gate_metrics, WORKBOOK_KEY, "left")
        .fillna(0)
        .withColumn("status", status)
    )
    return (
        sheet_rows,
        sales,
        materialize(
            validation_results.select(*_STATUS_COLUMNS, *_REPORTED_COUNTS), "statuses"
        ),
    )


def _compute_findings(sheet_rows: DataFrame) -> DataFrame:
    status = first_matching_label(
        workbook_checks.file_error_conditions(), "complete"
    ).alias("status")
    files = materialize(
        workbook_checks.layout_report(sheet_rows).select(*WORKBOOK_KEY, status), "files"
    )
    findings = profiling.quality_findings(
        _extract_raw_rows(sheet_rows), schema.EXTRACTS, files.select(WORKBOOK_KEY)
    )
    value = when(col("status") != "unreadable", col("value"))
    return files.join(findings, WORKBOOK_KEY).withColumn("value", value)
