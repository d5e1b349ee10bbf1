"""Jobs that each publish one pipeline stage, so stages can be scheduled or inspected separately."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, struct, when

from tillwright import schema
from tillwright.operators import audit, cleaning, gates, profiling
from tillwright.operators.catalogue import CATALOGUE_HELPER_COLUMNS, STANDARD_COLUMNS
from tillwright.operators.combine import append_feed, deduplicate_feed, tagged_union
from tillwright.plans.inputs import read_raw_and_catalogue, read_raw_rows
from tillwright.session import settings
from tillwright.sources.tables import InputFolder
from tillwright.storage.publication import Publication, Release
from tillwright.storage.scratch import scratch_scope


@scratch_scope()
def profile_raw_tables(inputs: InputFolder, output_dir: str) -> Release:
    """Publish data quality reports for the raw tables. None contains a name, email or phone.

    The tables are ``column_profile``, ``duplicate_counts``, ``value_counts``, ``date_kinds`` and
    ``quality_findings``.
    """
    tables = inputs.tables(*inputs.extract_names, schema.CATALOGUE)
    raw = read_raw_rows(inputs)
    reports = {
        "column_profile": profiling.column_profile(tables),
        "duplicate_counts": profiling.duplicate_counts(tables),
        "value_counts": profiling.value_counts(raw),
        "date_kinds": profiling.date_kind_counts(raw),
        "quality_findings": profiling.quality_findings(raw, inputs.extract_names),
    }
    return Publication(inputs.spark, output_dir).publish(reports)


def store_clean_transactions(inputs: InputFolder, output_dir: str) -> Release:
    """Publish ``clean_transactions``, and ``step_rows`` with row counts before and after each step.

    No quality gates apply, so rows with a failed status or an unknown product are kept.
    ``not_sales`` lists the deduplicated rows dropped for an invalid quantity. Row counts are
    computed from the written tables.
    """
    raw, catalogue = read_raw_and_catalogue(inputs)
    deduplicated = cleaning.select_published_columns(
        cleaning.deduplicate_and_clean(raw, catalogue)
    )
    deduplicated = deduplicated.drop(*STANDARD_COLUMNS, *cleaning.REVENUE_COLUMNS)
    detail_columns = deduplicated.drop("transaction_id", "quantity", "source").columns
    draft = Publication(inputs.spark, output_dir).blank_draft()
    draft.append_routed(
        deduplicated,
        when(cleaning.has_valid_quantity(), "clean_transactions").otherwise(
            "not_sales"
        ),
        {"clean_transactions": [], "not_sales": detail_columns},
    )
    sales = draft.read("clean_transactions")
    non_sales = draft.read("not_sales")
    draft.write("step_rows", audit.step_rows(raw, sales, non_sales))
    return draft.commit()


def store_step_audit(inputs: InputFolder, output_dir: str) -> Release:
    """Publish ``step_audit`` with the metrics before and after each cleaning step."""
    metrics = audit.audit_cleaning_steps(*read_raw_and_catalogue(inputs))
    return Publication(inputs.spark, output_dir).publish({"step_audit": metrics})


def filter_quantities(df: DataFrame, report_dir: str) -> DataFrame:
    """Return rows with a valid quantity and publish a ``quantity_report`` on the dropped rows."""
    report = audit.quantity_report(df)
    Publication(df.sparkSession, report_dir).publish({"quantity_report": report})
    return cleaning.filter_valid_quantities(df)


def merge_and_enrich(inputs: InputFolder, output_dir: str) -> Release:
    """Publish a ``clean_<source>`` table per extract, and their enriched union as ``enriched``.

    Quality gates are not enforced. Their results are written to ``merge_report``,
    ``enrichment_report`` and ``unmatched_products``.
    """
    raw, catalogue = read_raw_and_catalogue(inputs)
    sources = inputs.extract_names
    draft = Publication(inputs.spark, output_dir).blank_draft()
    draft.append_routed(
        cleaning.clean_transactions(raw, catalogue),
        concat(lit("clean_"), "source"),
        {f"clean_{name}": ["source"] for name in sources},
    )
    merged = tagged_union({name: draft.read(f"clean_{name}") for name in sources})
    enriched = draft.write(
        "enriched", catalogue.attach(merged).drop(*CATALOGUE_HELPER_COLUMNS)
    )
    draft.write_all(
        {
            "merge_report": gates.merge_report(merged, enriched, sources),
            "enrichment_report": gates.enrichment_report(enriched),
            "unmatched_products": gates.unmatched_products(enriched),
        }
    )
    return draft.commit()


@scratch_scope()
def quarantine_rejects(inputs: InputFolder, output_dir: str) -> Release:
    """Publish every extract row and feed record to either ``accepted`` or ``quarantine``.

    Both tables are cleaned and masked, and include ``source``, ``row_id`` and ``outcome``.
    Accepted rows pass the quality gates. Quarantined rows also keep the raw values of the repaired
    columns in ``as_typed`` so that they can be corrected.
    """
    extracts, catalogue = read_raw_and_catalogue(inputs)
    raw = append_feed(extracts, deduplicate_feed(inputs.table(schema.FEED)))
    classified = audit.row_outcomes(raw, catalogue).withColumns(
        {"row_id": col("row_seq"), "as_typed": struct(*cleaning.REPAIRED_COLUMNS)}
    )
    cleaned = cleaning.add_revenue(
        cleaning.mask_contacts(cleaning.repair_values(classified))
    )

    draft = Publication(inputs.spark, output_dir).blank_draft()
    tables = {"accepted": ["as_typed"], "quarantine": []}
    # Allow more concurrent writers than tables; otherwise each task sorts its rows and may spill.
    with settings(
        inputs.spark, {"spark.sql.maxConcurrentOutputFileWriters": str(len(tables) + 1)}
    ):
        draft.append_routed(
            cleaning.select_published_columns(cleaned),
            when(col("outcome") == "accepted", "accepted").otherwise("quarantine"),
            tables,
        )
    return draft.commit()
