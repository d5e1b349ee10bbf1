"""Streaming ingestion that cleans and masks feed records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from tillwright.functions.labels import first_matching_label, is_failed
from tillwright.operators import cleaning
from tillwright.operators.catalogue import CATALOGUE_HELPER_COLUMNS, Catalogue
from tillwright.storage.publication import Draft
from tillwright.streaming.feed import deduplicate_records
from tillwright.streaming.sink import publishing_writer

CLEAN = "clean"
QUARANTINE = "quarantine"


def clean_ingest(
    feed: DataFrame, catalogue: Catalogue, output_dir: str
) -> DataStreamWriter:
    """Clean each record and append it once to ``clean``, or to ``quarantine`` with a reason.

    Records are not deduplicated by transaction. Contact details are masked before any write.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        cleaned_df = cleaning.repair_values(
            catalogue.attach(deduplicate_records(batch_df, draft))
        )
        reject_rules = {
            "invalid_quantity": ~cleaning.has_valid_quantity(),
            "failed_payment": is_failed(),
            "missing_price": isnull("price"),
            "missing_category": isnull("category"),
            "missing_product_name": isnull("product_name"),
        }
        tagged_df = cleaned_df.withColumn(
            "outcome", first_matching_label(reject_rules, "accepted")
        )
        output_df = tagged_df.drop(*CATALOGUE_HELPER_COLUMNS, "date_kind")
        target_table = when(col("outcome") == "accepted", CLEAN).otherwise(QUARANTINE)
        draft.append_routed(output_df, target_table, {CLEAN: [], QUARANTINE: []})

    return publishing_writer(cleaning.mask_contacts(feed), output_dir, process_batch)
