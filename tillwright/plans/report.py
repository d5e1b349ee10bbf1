"""The main job, which builds the clean table and eight KPI tables from the raw extracts."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, isnull, lit, when

from tillwright import __version__, schema
from tillwright.errors import QualityGateError
from tillwright.functions.money import subtract_subtotals, subtotal, subtotal_to_double
from tillwright.operators.cleaning import (
    DeduplicatedRows,
    build_sales,
    deduplicate_transactions,
)
from tillwright.operators.combine import tagged_union, union_by_name
from tillwright.operators.kpis import KPI_TABLES, build_kpi_tables, revenue_column
from tillwright.plans.inputs import read_raw_and_catalogue, read_raw_rows, source_names
from tillwright.plans.run_log import GateFigures
from tillwright.scaling.census import KeyProfile, profile_keys
from tillwright.scaling.lookup import fits_broadcast
from tillwright.session import settings
from tillwright.sources.tables import InputFolder
from tillwright.storage.publication import Publication, Release
from tillwright.storage.scratch import scratch_scope

CLEAN_DATA = "clean_data"
FILLED_PRICES = "filled_prices"
REPORT_TABLES = (CLEAN_DATA, *KPI_TABLES)


class ReportRun:
    """A single report run, split into steps. :func:`run_report` executes all of them.

    Sales are computed once and written to a draft, from which quality gates and KPIs read only the
    columns they need. Completed tables are checkpointed under a fingerprint of the input files, so
    an interrupted run resumes if the input is unchanged and restarts otherwise.
    """

    def __init__(self, inputs: InputFolder, output_dir: str, with_feed: bool = False):
        self._inputs, self._with_feed = inputs, with_feed
        self._sources = source_names(inputs, with_feed)
        self._raw, self._catalogue = read_raw_and_catalogue(inputs, with_feed)
        self._key = _input_fingerprint(inputs, self._sources)
        self._draft = Publication(inputs.spark, output_dir).resume(self._key)
        self._figures: GateFigures | None = None

    @scratch_scope()
    def write_clean_data(
        self,
        enforce_gates: bool = True,
        restatable: bool = False,
        census: KeyProfile | None = None,
        building_on: Release | None = None,
    ) -> None:
        """Write sales to the draft. If a quality gate fails, log it, discard the draft and raise."""
        already_written = CLEAN_DATA in self._draft
        if not already_written or (restatable and FILLED_PRICES not in self._draft):
            census = census or _collect_transaction_stats(self._inputs, self._with_feed)
            if restatable:
                self._write_with_filled_prices(census)
            elif building_on and self._can_build_on(building_on):
                self._draft.write(
                    CLEAN_DATA, self._sales_building_on(building_on, census)
                )
            else:
                self._draft.write(CLEAN_DATA, self._sales(self._raw, census))
        if enforce_gates:
            self._figures = GateFigures.of(self._draft.read(CLEAN_DATA), self._sources)
            try:
                self._figures.enforce()
            except QualityGateError:
                self._figures.log(self._draft.root.path, published=False)
                self._draft.discard()
                raise
        if not already_written:
            self._draft.save(self._key)

    def write_kpis(self, names: Iterable[str] = KPI_TABLES) -> None:
        """Write the named KPI tables that are not yet in the draft."""
        missing_tables = [name for name in names if name not in self._draft]
        if missing_tables:
            with scratch_scope():
                self._draft.write_all(
                    build_kpi_tables(self._draft.read(CLEAN_DATA), names=missing_tables)
                )
            self._draft.save(self._key)

    def publish(self) -> Release:
        """Write the remaining KPI tables and replace the previous report with all nine tables."""
        self.write_kpis()
        gate_metrics = self._figures.counts.asDict() if self._figures else {}
        report = self._draft.commit(input=self._key, gate_figures=gate_metrics)
        if self._figures:
            self._figures.log(report.root.path, published=True)
        return report

    def _sales(self, raw: DataFrame, census: KeyProfile) -> DataFrame:
        deduplicated = deduplicate_transactions(raw, in_place=True, census=census)
        return build_sales(
            DeduplicatedRows(deduplicated, census.keyed_like), self._catalogue
        )

    def _can_build_on(self, base_report: Release) -> bool:
        """Return whether the input is large and shares the base report's extracts and catalogue."""
        # A restatable report may since have been restated with a different catalogue.
        if fits_broadcast(self._raw) or FILLED_PRICES in base_report:
            return False
        # A feed that widens a column's type also changes how the extracts' values are cleaned.
        if not set(read_raw_rows(self._inputs).dtypes) <= set(self._raw.dtypes):
            return False
        return base_report.notes.get("input") == _input_fingerprint(
            self._inputs, source_names(self._inputs)
        )

    def _sales_building_on(self, base_report: Release, census: KeyProfile) -> DataFrame:
        """Build sales, reusing the base report's results for extract rows with no duplicates."""
        _, unchanged = census.split(base_report.read(CLEAN_DATA))
        feed_candidates, unique_feed_rows = census.split(
            self._raw.where(col("source") == schema.FEED)
        )
        duplicate_candidates = union_by_name(
            [_deduplicate_repeated_ids(self._inputs, census), feed_candidates]
        )
        deduplicated = deduplicate_transactions(duplicate_candidates).unionByName(
            unique_feed_rows
        )
        cleaned = build_sales(
            DeduplicatedRows(deduplicated, census.keyed_like), self._catalogue
        )
        return union_by_name([cleaned, unchanged])

    def _write_with_filled_prices(self, census: KeyProfile) -> None:
        """Write the sales and the ids of those with no source price in a single pass."""
        draft = self._draft
        sales = self._sales(self._raw.withColumn("_unpriced", isnull("price")), census)
        exclusions_by_table = {
            CLEAN_DATA: [],
            FILLED_PRICES: sales.drop("transaction_id", "_unpriced").columns,
        }
        target_tables = when(
            col("_unpriced"), lit(list(exclusions_by_table))
        ).otherwise(lit([CLEAN_DATA]))
        # Allow more concurrent writers than tables, or each task falls back to sorting its rows.
        writer_conf = {
            "spark.sql.maxConcurrentOutputFileWriters": str(
                len(exclusions_by_table) + 1
            )
        }
        draft.drop(CLEAN_DATA)
        with settings(sales.sparkSession, writer_conf):
            draft.append_routed(
                sales,
                explode(target_tables),
                exclusions_by_table,
                unstored=["_unpriced"],
            )
        # The ids outlive these sales, so rewrite them to their own folder without the null columns.
        draft.write(FILLED_PRICES, draft.read(FILLED_PRICES))
        if not draft.folders(CLEAN_DATA):
            # Routing empty input writes no files, but other tools expect a table at the fixed path.
            draft.write(CLEAN_DATA, draft.read(CLEAN_DATA))


def run_report(
    inputs: InputFolder,
    output_dir: str,
    *,
    with_feed: bool = False,
    enforce_gates: bool = True,
    restatable: bool = False,
    census: KeyProfile | None = None,
    building_on: Release | None = None,
) -> Release:
    """Clean, validate, enrich and publish. On any error the previous report is left unchanged.

    Raises :class:`InputError` for a missing table or column, and :class:`QualityGateError` for
    invalid catalogue keys or the first failing cleaning, merge or enrichment gate. Gate metrics go
    to the run log on both success and failure, and to the release's ``gate_figures`` note. A
    ``restatable`` report also lists the sales whose price was filled from the catalogue.

    Two arguments avoid recomputation across reports. ``census`` must be the key profile from a
    :func:`shared_deduplication` that covers all rows of this run. ``building_on`` is the report
    built without the feed, whose sales are reused for ids with no duplicates; it is ignored if it
    was built from different input.
    """
    run = ReportRun(inputs, output_dir, with_feed)
    run.write_clean_data(enforce_gates, restatable, census, building_on)
    return run.publish()


@contextmanager
def shared_deduplication(
    inputs: InputFolder, with_feed: bool = False
) -> Iterator[KeyProfile]:
    """Yield a key profile for the runs in the block, which may use any catalogue or omit the feed.

    The first run also caches the deduplicated extract rows for repeated ids. Their contacts are
    not masked yet, so they are persisted only on the executors' disks, like shuffle data.
    """
    with scratch_scope():
        census = _collect_transaction_stats(inputs, with_feed)
        deduplicated = _deduplicate_repeated_ids(inputs, census).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            yield census
        finally:
            deduplicated.unpersist()


def reconcile(report: Release) -> DataFrame:
    """Return each published table's row count, revenue and difference from the clean revenue."""
    table_totals = {
        name: report.read(name).agg(
            count("*").alias("row_count"), subtotal(revenue_column(name)).alias("total")
        )
        for name in REPORT_TABLES
    }
    clean_total = table_totals[CLEAN_DATA].select("total").scalar()
    comparison = tagged_union(table_totals, "table_name").withColumn(
        "clean_total", clean_total
    )
    return comparison.select(
        "table_name",
        "row_count",
        subtotal_to_double("total").alias("revenue"),
        subtract_subtotals(col("clean_total"), col("total")).alias("unaccounted"),
    )


def _collect_transaction_stats(inputs: InputFolder, with_feed: bool) -> KeyProfile:
    """Profile duplicate transaction ids and, for a large catalogue, sample the product ids sold."""
    products = inputs.tables(*source_names(inputs, with_feed), schema.CATALOGUE)[
        schema.CATALOGUE
    ]
    lookup_keys = [] if fits_broadcast(products) else ["product_id"]
    return profile_keys(
        read_raw_rows(inputs, with_feed), ["transaction_id"], lookup_keys
    )


def _deduplicate_repeated_ids(inputs: InputFolder, census: KeyProfile) -> DataFrame:
    """Deduplicate the extract rows with repeated ids, the only ones needing a full-row shuffle."""
    duplicate_candidates, _ = census.split(read_raw_rows(inputs))
    return deduplicate_transactions(duplicate_candidates)


def _input_fingerprint(inputs: InputFolder, sources: Iterable[str]) -> str:
    return f"{__version__}-{inputs.fingerprint([*sources, schema.CATALOGUE])}"
