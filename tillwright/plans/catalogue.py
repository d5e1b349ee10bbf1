"""Jobs that process product catalogue updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from tillwright import schema
from tillwright.operators.catalogue import CATALOGUE_HELPER_COLUMNS, Catalogue
from tillwright.operators.catalogue_updates import apply_updates, build_price_history
from tillwright.operators.cleaning import mask_contacts
from tillwright.operators.combine import deduplicate_feed, union_by_name
from tillwright.operators.gates import is_unmatched
from tillwright.plans.inputs import read_validated_catalogue
from tillwright.scaling.lookup import without_key_in
from tillwright.sources.tables import InputFolder
from tillwright.storage.publication import Draft, Publication, Release
from tillwright.storage.scratch import scratch_scope

PRODUCTS = "products"
PRICE_HISTORY = "price_history"
ENRICHED = "enriched"
QUARANTINE = "held"


def update_products(inputs: InputFolder, output_dir: str) -> Release:
    """Merge the input's catalogue updates into the stored product dimension."""
    updates = inputs.table(schema.CATALOGUE_UPDATES)
    return merge_product_updates(read_validated_catalogue(inputs), updates, output_dir)


def merge_product_updates(
    catalogue: Catalogue, updates: DataFrame, output_dir: str
) -> Release:
    """Apply new and previously merged updates to the catalogue and publish it as ``products``.

    Updates may be replayed or arrive out of order; an older one never overwrites a newer one.
    """
    draft = Publication(updates.sparkSession, output_dir).draft()
    if PRODUCTS in draft:
        updates = union_by_name(
            [updates, draft.read(PRODUCTS).dropna(subset="update_id")]
        )
    draft.write(PRODUCTS, apply_updates(catalogue, updates))
    return draft.commit()


@scratch_scope()
def store_price_history(inputs: InputFolder, output_dir: str) -> Release:
    """Publish ``price_history``: one row per product and period of unchanged price."""
    history = build_price_history(
        read_validated_catalogue(inputs), inputs.table(schema.CATALOGUE_UPDATES)
    )
    return Publication(inputs.spark, output_dir).publish({PRICE_HISTORY: history})


def repair_orphans(inputs: InputFolder, output_dir: str) -> Release:
    """Quarantine unmatched feed records, then reprocess them against the updated catalogue."""
    feed, updates = inputs.tables(schema.FEED, schema.CATALOGUE_UPDATES).values()
    catalogue = read_validated_catalogue(inputs)
    quarantine_orphans(feed, catalogue, output_dir)
    return reprocess_orphans(Catalogue(apply_updates(catalogue, updates)), output_dir)


def quarantine_orphans(
    feed: DataFrame, catalogue: Catalogue, output_dir: str
) -> Release:
    """Append each new feed record to ``enriched``, or to ``held`` if catalogue enrichment fails."""
    draft = Publication(feed.sparkSession, output_dir, fixed_paths=False).draft()
    records = deduplicate_feed(feed)
    if QUARANTINE in draft:
        existing = union_by_name([draft.read(ENRICHED), draft.read(QUARANTINE)])
        records = without_key_in(records, existing, "record_id")
    _route_records(
        draft, catalogue.attach(mask_contacts(records), keyed_like=feed), was_held=False
    )
    return draft.commit()


def reprocess_orphans(catalogue: Catalogue, output_dir: str) -> Release:
    """Move quarantined records that a newer catalogue can enrich to ``enriched``.

    Both tables change in one commit, so a record is always in exactly one of them.
    """
    draft = Publication(
        catalogue.products.sparkSession, output_dir, fixed_paths=False
    ).draft()
    quarantined = draft.read(QUARANTINE)
    draft.drop(QUARANTINE)
    _route_records(draft, catalogue.attach(quarantined), was_held=True)
    return draft.commit()


def _route_records(draft: Draft, records: DataFrame, was_held: bool) -> None:
    output_rows = records.drop(*CATALOGUE_HELPER_COLUMNS).withColumn(
        "was_held", lit(was_held)
    )
    target_table = when(is_unmatched(), QUARANTINE).otherwise(ENRICHED)
    draft.append_routed(
        output_rows, target_table, {ENRICHED: [], QUARANTINE: ["was_held"]}
    )
