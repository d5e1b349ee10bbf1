"""Jobs that ingest CSV extracts and export the clean table as CSV."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillwright import schema
from tillwright.operators.cleaning import clean_transactions
from tillwright.plans.inputs import read_raw_and_catalogue
from tillwright.sinks.csv_files import read_csv, write_csv
from tillwright.sources.csv_extracts import parse_lines
from tillwright.sources.tables import InputFolder
from tillwright.storage.publication import Publication, Release


def ingest_csv_lines(lines: DataFrame, output_dir: str) -> Release:
    """Publish valid lines as typed ``transactions`` and route invalid lines to ``quarantine``.

    ``lines`` is a table of CSV lines or the result of ``read_csv_folder``. A quarantined line keeps
    its file name and text, and its ``status`` gives the rejection reason.
    """
    target_table = when(col("status") == "ok", "transactions").otherwise("quarantine")
    excluded_columns = {
        "transactions": ["line_text"],
        "quarantine": list(schema.BUSINESS_COLUMNS),
    }
    draft = Publication(lines.sparkSession, output_dir).blank_draft()
    draft.append_routed(parse_lines(lines), target_table, excluded_columns)
    return draft.commit()


def export_clean_csv(inputs: InputFolder, output_dir: str) -> DataFrame:
    """Publish the clean transactions as CSV in ``clean_csv`` and return the data read back."""
    transactions = clean_transactions(*read_raw_and_catalogue(inputs))
    draft = Publication(inputs.spark, output_dir).blank_draft()
    write_csv(transactions, draft.folder_for_files("clean_csv").path)
    (folder,) = draft.commit().folders("clean_csv").values()
    return read_csv(inputs.spark, folder, transactions.schema)
