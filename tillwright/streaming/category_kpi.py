"""Revenue by month and category, updated incrementally from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tillwright import schema
from tillwright.operators import changes
from tillwright.operators.catalogue import Catalogue
from tillwright.operators.cleaning import deduplicate_and_clean
from tillwright.operators.combine import feed_as_raw_rows
from tillwright.plans.incremental import KPI_STATE_COLUMNS, upsert_transactions
from tillwright.storage.publication import Draft, Release
from tillwright.storage.scratch import materialize
from tillwright.streaming.sink import publishing_writer

TOTALS = "monthly_category_totals"
_GROUP_KEYS = ("transaction_month", "category")


def monthly_category_kpi(
    feed: DataFrame, catalogue: Catalogue, output_dir: str
) -> DataStreamWriter:
    """Update the totals with each micro-batch, retracting superseded records.

    A streaming aggregation cannot retract rows, so each transaction's best record is kept in a
    table. A duplicate never outranks the original, so it needs no special handling.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        cleaned_df = deduplicate_and_clean(
            feed_as_raw_rows(batch_df), catalogue
        ).select(*KPI_STATE_COLUMNS)
        changes_df = upsert_transactions(draft, materialize(cleaned_df, "challengers"))
        totals_df = draft.read(TOTALS) if TOTALS in draft else None
        draft.write(TOTALS, changes.update_totals(totals_df, changes_df, _GROUP_KEYS))

    redacted_df = feed.withColumns(
        dict.fromkeys(schema.PERSONAL_COLUMNS, lit(None).cast("string"))
    )
    return publishing_writer(redacted_df, output_dir, process_batch)


def read_monthly_category_kpi(release: Release) -> DataFrame:
    """Return revenue, units and transactions per month and category."""
    return changes.as_kpi(release.read(TOTALS))
