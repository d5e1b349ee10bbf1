"""The clean table partitioned by month, refreshed by overwriting only the affected partitions.

Deduplicated rows with an invalid quantity are not sales, but they still take precedence over later
rows for the same transaction, so they are stored in a separate partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from tillwright import schema
from tillwright.functions.money import money_sum
from tillwright.operators import changes, cleaning
from tillwright.operators.catalogue import Catalogue
from tillwright.operators.combine import feed_as_raw_rows, tagged_union, union_by_name
from tillwright.plans.incremental import KPI_STATE_COLUMNS
from tillwright.plans.inputs import read_validated_catalogue, read_raw_rows
from tillwright.scaling.lookup import fits_broadcast, with_key_in, without_key_in
from tillwright.scaling.sieve import split_by_bloom_filter
from tillwright.sources.tables import InputFolder
from tillwright.storage.publication import Publication, Release
from tillwright.storage.scratch import materialize, scratch_scope

TABLE = "clean_by_month"
NON_SALES_PARTITION = "not_sales"


def refresh_from_feed(inputs: InputFolder, output_dir: str) -> DataFrame:
    """Apply the feed to the month-partitioned table, building it first if it does not exist.

    Returns the :func:`refresh_summary`.
    """
    raw_updates = feed_as_raw_rows(inputs.table(schema.FEED))
    catalogue = read_validated_catalogue(inputs)
    before = Publication(inputs.spark, output_dir).current()
    if TABLE not in before:
        before = store_by_month(read_raw_rows(inputs), catalogue, output_dir)
    return refresh_summary(before, refresh_months(raw_updates, catalogue, output_dir))


@scratch_scope()
def store_by_month(raw: DataFrame, catalogue: Catalogue, output_dir: str) -> Release:
    """Clean the raw rows and publish them partitioned by month."""
    draft = Publication(raw.sparkSession, output_dir).blank_draft()
    deduplicated = cleaning.deduplicate_and_clean_unmasked(
        raw, catalogue, in_place=True
    )
    draft.write_parts(
        TABLE, _repartition_and_mask(deduplicated), _partition_key(), gathered=True
    )
    return draft.commit(rewritten=[])


@scratch_scope()
def refresh_months(
    raw_updates: DataFrame, catalogue: Catalogue, output_dir: str
) -> Release:
    """Upsert new raw rows and list the affected partitions in the release's ``rewritten`` note.

    A partition is affected when a row is added to or removed from it. All other files are left
    unchanged, and replayed rows rewrite nothing. Retained rows in an affected partition are copied
    directly to the new files.
    """
    draft = Publication(raw_updates.sparkSession, output_dir).draft()
    incoming = cleaning.deduplicate_and_clean_unmasked(
        raw_updates, catalogue, in_place=True
    )
    existing = with_key_in(draft.read(TABLE), raw_updates, "transaction_id")
    upserts = materialize(
        _repartition_and_mask(_select_upserts(incoming, existing)), "winners"
    )
    superseded = changes.get_superseded_rows(upserts)

    # Safe to collect: the partition count is bounded by the months in the supported date range.
    changed_rows = union_by_name([upserts, superseded])
    affected_partitions = sorted(
        row[0] for row in changed_rows.select(_partition_key()).distinct().collect()
    )
    if affected_partitions:
        retained = without_key_in(
            draft.read(TABLE, affected_partitions), superseded, "transaction_id"
        )
        merged = union_by_name([retained, upserts.drop(changes.SUPERSEDED)])
        draft.write_parts(
            TABLE,
            merged,
            _partition_key(),
            replacing=affected_partitions,
            gathered=True,
        )
    return draft.commit(rewritten=affected_partitions)


def read_sales(release: Release, months: list[str] | None = None) -> DataFrame:
    """Read the stored sales, scanning only the partitions in ``months`` if given."""
    return cleaning.select_valid_sales(release.read(TABLE, months))


def refresh_summary(before: Release, after: Release) -> DataFrame:
    """Return each month's before/after sales counts, current revenue and ``rewritten`` flag."""
    combined = tagged_union(
        {"before": read_sales(before), "after": read_sales(after)}, "_side"
    )
    is_after = col("_side") == "after"
    return combined.groupBy("transaction_month").agg(
        count_if(~is_after).alias("rows_before"),
        count_if(is_after).alias("rows_after"),
        money_sum(when(is_after, col("revenue"))).alias("revenue_after"),
        col("transaction_month").isin(after.notes["rewritten"]).alias("rewritten"),
    )


def _select_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming rows to upsert. New transactions can bypass the shuffle join."""
    existing_state = existing.select(*KPI_STATE_COLUMNS)
    if fits_broadcast(existing_state):
        return changes.compute_upserts(incoming, existing_state)
    existing_state = materialize(existing_state, "holders")
    possible_matches, new_rows = split_by_bloom_filter(
        incoming, existing_state, ["transaction_id"]
    )
    return union_by_name(
        [
            changes.compute_upserts(possible_matches, existing_state),
            changes.as_inserts(new_rows),
        ]
    )


def _repartition_and_mask(transactions: DataFrame) -> DataFrame:
    """Rebalance by partition key before masking contacts, to avoid shuffling the wider hashes."""
    rebalanced = transactions.withColumn("_part", _partition_key()).hint(
        "rebalance", "_part"
    )
    return cleaning.mask_contacts(rebalanced.drop("_part"))


def _partition_key() -> Column:
    return when(cleaning.has_valid_quantity(), col("transaction_month")).otherwise(
        NON_SALES_PARTITION
    )
