"""Incremental table updates from the feed, producing the same result as a full rebuild.

The deduplicated row of *every* transaction is stored, because a row with an invalid quantity is not
a sale but still takes precedence over later rows. Each batch is committed separately, so an
interrupted job resumes at the next batch.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tillwright import schema
from tillwright.errors import InputError
from tillwright.operators import changes, cleaning
from tillwright.operators.catalogue import Catalogue
from tillwright.operators.combine import ARRIVAL_COLUMNS, BATCH, feed_as_raw_rows
from tillwright.plans.inputs import read_validated_catalogue, read_raw_rows
from tillwright.sources.tables import InputFolder
from tillwright.storage.publication import Draft, Publication, Release
from tillwright.storage.scratch import materialize, scratch_scope
from tillwright.storage.upserts import UpsertTable

DEDUPLICATED_TABLE = UpsertTable("winners", key="transaction_id")
# The only columns of a deduplicated row that incremental KPI updates need to store.
KPI_STATE_COLUMNS = (*changes.SUPERSEDED_COLUMNS, "payment_status", *ARRIVAL_COLUMNS)


def upsert_transactions(draft: Draft, incoming: DataFrame) -> DataFrame:
    """Upsert the cleaned rows that take precedence and return them with the rows they supersede.

    Reads only the key ranges affected by the batch, and only a few narrow columns.
    """
    if DEDUPLICATED_TABLE.name not in draft:
        return DEDUPLICATED_TABLE.upsert(draft, changes.as_inserts(incoming))
    existing = DEDUPLICATED_TABLE.read_keys(draft, incoming)
    return DEDUPLICATED_TABLE.upsert(draft, changes.compute_upserts(incoming, existing))


class IncrementalTable(ABC):
    """A table that is loaded once from the extracts and then updated with each feed batch."""

    stored_columns: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, path: str, catalogue: Catalogue):
        self.publication = Publication(spark, path, fixed_paths=False)
        self._catalogue = catalogue

    def exists(self) -> bool:
        """Return whether :meth:`load` has run."""
        return DEDUPLICATED_TABLE.name in self.publication.current()

    def load(self, raw: DataFrame) -> None:
        """Run a full load from the unioned extracts, replacing any existing state."""
        draft = self.publication.blank_draft()
        self._store(draft, changes.as_inserts(self._best_per_batch(raw)), batch_no=None)
        draft.commit(batches={})

    @scratch_scope()
    def catch_up(self, feed: DataFrame) -> None:
        """Merge batches that are new or have gained records since being merged, in ascending order.

        Upserts for all pending batches are computed up front, so the catalogue and the existing
        rows are looked up only once, regardless of backlog size.
        """
        checksum_expr = F.sum(xxhash64("record_id").cast("decimal(28,0)")).cast(
            "string"
        )
        feed_checksums = dict(feed.groupBy("batch_no").agg(checksum_expr).collect())

        def get_pending_batches(release: Release) -> list[int]:
            merged_checksums = release.notes["batches"]
            return sorted(
                n
                for n, checksum in feed_checksums.items()
                if merged_checksums.get(str(n)) != checksum
            )

        self._prepare(
            get_pending_batches(self.publication.current()), feed_checksums.keys()
        )
        current_release = self.publication.current()
        if not (pending_batches := get_pending_batches(current_release)):
            return
        incoming = feed_as_raw_rows(feed.where(col("batch_no").isin(pending_batches)))
        existing = DEDUPLICATED_TABLE.read_keys(current_release, incoming)
        upserts = changes.compute_upserts_by_batch(
            self._best_per_batch(incoming), existing
        )
        staged_upserts = materialize(upserts, "batches", partition_by=BATCH)
        for batch_no in pending_batches:
            draft = self.publication.draft()
            self._store(draft, staged_upserts.where(col(BATCH) == batch_no), batch_no)
            draft.commit(
                batches=draft.notes["batches"]
                | {str(batch_no): feed_checksums[batch_no]}
            )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result."""

    @abstractmethod
    def _store(self, draft: Draft, upserts: DataFrame, batch_no: int | None) -> None:
        """Apply the upserts from the initial load or from one batch to the draft's tables."""

    def _prepare(
        self, pending_batches: Sequence[int], available_batches: Collection[int]
    ) -> None:
        """Prepare to merge the pending batches. No-op by default: upserts are order-independent."""

    def _best_per_batch(self, raw: DataFrame) -> DataFrame:
        return cleaning.deduplicate_and_clean(raw, self._catalogue, [BATCH]).select(
            *self.stored_columns
        )


class CleanTable(IncrementalTable):
    """The clean sales table. Each batch can insert, update and delete sales."""

    def read(self) -> DataFrame:
        """Return one row per valid sale."""
        deduplicated = DEDUPLICATED_TABLE.read(self.publication.current())
        return cleaning.select_valid_sales(deduplicated.drop(changes.SUPERSEDED))

    def _store(self, draft: Draft, upserts: DataFrame, batch_no: int | None) -> None:
        DEDUPLICATED_TABLE.upsert(draft, upserts)


class CityKpiTable(IncrementalTable):
    """The city KPI as of each feed batch. A batch adds its upserts and subtracts superseded rows.

    Late-arriving records for an earlier batch change the history. It is then restated from the
    initial load's snapshot, which requires all previously merged batches to still be in the feed.
    """

    TOTALS = "city_totals"
    stored_columns = KPI_STATE_COLUMNS

    def read(self) -> DataFrame:
        """Return one row per merged batch and city."""
        history = self.publication.current().read(self.TOTALS)
        return changes.as_kpi(history.dropna(subset="batch_no"))

    def _store(self, draft: Draft, upserts: DataFrame, batch_no: int | None) -> None:
        stored_upserts = DEDUPLICATED_TABLE.upsert(draft, upserts)
        totals = changes.update_totals(
            self._latest_totals(draft), stored_upserts, ["city"]
        )
        batch_totals = totals.select(lit(batch_no).cast("int").alias("batch_no"), "*")
        draft.append(self.TOTALS, batch_totals, f"after {batch_no}")
        if batch_no is None:
            for name in (DEDUPLICATED_TABLE.name, self.TOTALS):
                draft.copy(name, f"{name}_of_extracts")

    def _prepare(
        self, pending_batches: Sequence[int], available_batches: Collection[int]
    ) -> None:
        draft = self.publication.draft()
        merged_batches = set(map(int, draft.notes["batches"]))
        if (
            pending_batches
            and merged_batches
            and pending_batches[0] < max(merged_batches)
        ):
            if missing_batches := sorted(merged_batches - set(available_batches)):
                raise InputError(
                    f"restating batch {pending_batches[0]} needs the batches {missing_batches} again"
                )
            for name in (DEDUPLICATED_TABLE.name, self.TOTALS):
                draft.copy(f"{name}_of_extracts", name)
            draft.commit(batches={})

    def _latest_totals(self, release: Release) -> DataFrame | None:
        if self.TOTALS not in release:
            return None
        *_, latest_partition = release.folders(self.TOTALS)
        return release.read(self.TOTALS, [latest_partition]).drop("batch_no")


def merge_feed(inputs: InputFolder, output_dir: str) -> IncrementalTable:
    """Bring the clean table up to date with the feed, building it first if it does not exist."""
    return _apply_feed_batches(
        CleanTable(inputs.spark, output_dir, read_validated_catalogue(inputs)), inputs
    )


def update_city_kpi(inputs: InputFolder, output_dir: str) -> IncrementalTable:
    """Bring the city KPI up to date with the feed, building it first if it does not exist."""
    return _apply_feed_batches(
        CityKpiTable(inputs.spark, output_dir, read_validated_catalogue(inputs)), inputs
    )


def _apply_feed_batches(
    table: IncrementalTable, inputs: InputFolder
) -> IncrementalTable:
    feed = inputs.table(schema.FEED)
    if not table.exists():
        table.load(read_raw_rows(inputs))
    table.catch_up(feed)
    return table
