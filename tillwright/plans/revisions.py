"""Jobs that diff two published reports or restate one with a new catalogue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillwright import schema
from tillwright.errors import InputError
from tillwright.functions.columns import quoted
from tillwright.functions.labels import first_matching_label
from tillwright.functions.money import round_half_even
from tillwright.functions.text import digest
from tillwright.operators import cleaning
from tillwright.operators.catalogue import Catalogue
from tillwright.operators.catalogue_updates import apply_updates
from tillwright.operators.combine import tagged_union
from tillwright.operators.kpis import KPI_TABLES, build_kpi_tables
from tillwright.plans.inputs import read_validated_catalogue
from tillwright.plans.report import CLEAN_DATA, FILLED_PRICES, REPORT_TABLES
from tillwright.scaling.lookup import fits_broadcast, lookup_join, with_key_in
from tillwright.sources.tables import InputFolder
from tillwright.storage.publication import Publication, Release
from tillwright.storage.scratch import materialize, scratch_scope


def compare_reports(spark: SparkSession, before_dir: str, after_dir: str) -> DataFrame:
    """List the sales and KPI rows that differ between two reports, to explain a metric change.

    Each row has its table name, its key as a string, its change type (added, removed or changed),
    the changed columns, and its revenue before and after. Only the stored tables are read.
    """
    before, after = (
        Publication(spark, path).current() for path in (before_dir, after_dir)
    )
    diffs = {
        name: _diff_table(name, before.read(name), after.read(name))
        for name in REPORT_TABLES
    }
    return tagged_union(diffs, "table_name")


@scratch_scope()
def restate_with_updates(inputs: InputFolder, output_dir: str) -> Release:
    """Restate a report after applying all of the input's catalogue updates."""
    updated_products = apply_updates(
        read_validated_catalogue(inputs), inputs.table(schema.CATALOGUE_UPDATES)
    )
    return restate_report(
        Catalogue(materialize(updated_products, "products")), output_dir
    )


@scratch_scope()
def restate_report(catalogue: Catalogue, output_dir: str) -> Release:
    """Republish all nine tables to match a run with this catalogue, using only the stored sales.

    Prices from the source data are preserved, even if they equal the old catalogue price.
    """
    draft = Publication(catalogue.products.sparkSession, output_dir).draft()
    if FILLED_PRICES not in draft:
        raise InputError(
            f"{output_dir} holds no report that was published as restatable"
        )
    stored_sales = draft.read(CLEAN_DATA)
    join_key = struct("transaction_id").alias("_id")
    filled_ids = draft.read(FILLED_PRICES).select(join_key, lit(True).alias("_filled"))
    keyed_sales = stored_sales.select("*", join_key)
    # Ids are unique, so there are no hot keys to sample for.
    flagged_sales = lookup_join(
        keyed_sales, filled_ids, ["_id"], keyed_like=keyed_sales.limit(0)
    )
    with_source_prices = flagged_sales.withColumn(
        "price", when(isnull("_filled"), col("price"))
    )
    enriched = catalogue.attach(with_source_prices, keyed_like=stored_sales)
    restated = cleaning.add_revenue(
        cleaning.use_catalogue_names(cleaning.fill_prices(enriched))
    )
    sales = draft.write(CLEAN_DATA, restated.select(*map(quoted, stored_sales.columns)))
    draft.write_all(build_kpi_tables(sales))
    return draft.commit(gate_figures={})


def _diff_table(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    columns = sorted({*before.columns, *after.columns})
    old, new = (
        table.unionByName(other.limit(0), allowMissingColumns=True).select(
            *map(quoted, columns)
        )
        for table, other in [(before, after), (after, before)]
    )
    if name == CLEAN_DATA:
        return _diff_sales(old, new)
    key = KPI_TABLES[name].key or "metric"
    return _describe_changes(_find_changed_pairs(old, new, key), key, columns)


def _diff_sales(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff sales. For large tables, compare fingerprints first, then only changed rows in full."""
    key = "transaction_id"
    if fits_broadcast(old) and fits_broadcast(new):
        return _describe_changes(_find_changed_pairs(old, new, key), key, old.columns)
    fingerprint_diffs = materialize(
        _find_changed_pairs(_fingerprint_sales(old), _fingerprint_sales(new), key),
        "differences",
    )
    in_both = isnotnull("old") & isnotnull("new")
    changed_keys = materialize(
        fingerprint_diffs.where(in_both).select("key.*"), "changed"
    )
    pairs = _find_changed_pairs(
        with_key_in(old, changed_keys, key), with_key_in(new, changed_keys, key), key
    )
    return _describe_changes(pairs, key, old.columns).union(
        _describe_changes(fingerprint_diffs.where(~in_both), key, [])
    )


def _fingerprint_sales(sales: DataFrame) -> DataFrame:
    """Return each sale's id, revenue and SHA-256 row hash truncated to 128 bits."""
    row = struct("*")
    # JSON distinguishes columns and nulls but loses microseconds and non-UTF-8 bytes, so add a hash.
    serialized_row = concat(to_json(row), F.hex(xxhash64(row)))
    fingerprint = unhex(substring(digest(serialized_row), 1, 32))
    return sales.select("transaction_id", "revenue", fingerprint.alias("fingerprint"))


def _find_changed_pairs(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    def pack_rows(table: DataFrame, side: str) -> DataFrame:
        return table.select(struct(key).alias("key"), struct("*").alias(side))

    pairs = pack_rows(old, "old").join(pack_rows(new, "new"), "key", "full")
    return pairs.where(~equal_null("old", "new"))


def _describe_changes(pairs: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    def get_amount(side: str) -> Column:
        return col(side)["value" if key == "metric" else "revenue"]

    change_type = first_matching_label(
        {"added": isnull("old"), "removed": isnull("new")}, "changed"
    )
    column_diffs = [
        when(~equal_null(col("old")[name], col("new")[name]), name) for name in columns
    ]
    changed_columns = when(
        change_type == "changed", concat_ws(",", *column_diffs)
    ).otherwise("")
    amount_delta = zeroifnull(get_amount("new")) - zeroifnull(get_amount("old"))
    return pairs.select(
        col("key")[key].cast("string").alias("row_key"),
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
        get_amount("old").alias("amount_before"),
        get_amount("new").alias("amount_after"),
        round_half_even(amount_delta, 2).alias("amount_change"),
    )
