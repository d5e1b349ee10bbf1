"""Analyses of duplicate, conflicting and retried payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    min_by,
    struct,
    try_divide,
    unhex,
    when,
)

from tillwright.functions.dates import parse_date
from tillwright.functions.labels import is_failed, is_successful
from tillwright.functions.text import digest, normalize_text_or_null
from tillwright.operators.cleaning import parse_dates, select_raw_sales
from tillwright.scaling.lookup import lookup_join
from tillwright.storage.scratch import materialize

COMPARED_COLUMNS = ("discount", "price", "product_id", "quantity", "transaction_date")


def find_duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """List the columns with conflicting values for each duplicated transaction id.

    Dates are compared after parsing, and nulls do not count as conflicts.
    """
    # A column has multiple distinct values exactly when min < max, which avoids a distinct count.
    conflict_exprs = [
        when(F.min(name) < F.max(name), name) for name in COMPARED_COLUMNS
    ]
    transactions = (
        parse_dates(raw.dropna(subset="transaction_id"))
        .groupBy("transaction_id")
        .agg(
            count("*").alias("row_count"),
            (F.min("_source_rank") < F.max("_source_rank")).alias("in_both_sources"),
            count_if(is_successful()).alias("successful_rows"),
            concat_ws(",", *conflict_exprs).alias("conflicting_columns"),
        )
    )
    return transactions.where(col("row_count") > 1)


def find_suspected_double_charges(raw: DataFrame) -> DataFrame:
    """Find sales with the same email, product, quantity and date as a sale with a lower id.

    Each is reported once, against the lowest id in its group, to avoid pairwise output for large
    groups.
    """
    match_keys = ["email", "product_id", "quantity", "day"]
    sales = select_raw_sales(raw).select(
        "transaction_id",
        unhex(digest(normalize_text_or_null("email"))).alias("email"),
        "product_id",
        "quantity",
        parse_date().alias("day"),
    )
    purchases = materialize(sales, "purchases").dropna()
    groups = purchases.groupBy(*match_keys).agg(
        F.min("transaction_id").alias("first_transaction_id"),
        count("*").alias("group_size"),
    )
    duplicate_groups = materialize(groups.where(col("group_size") > 1), "groups")
    return (
        lookup_join(purchases, duplicate_groups, match_keys, "inner")
        .where("transaction_id > first_transaction_id")
        .drop(*match_keys)
    )


def retry_outcomes(records: DataFrame) -> DataFrame:
    """Count transactions with a failed attempt, and those that recovered, per payment method.

    ``records`` must be deduplicated feed records. Each transaction is attributed to the payment
    method of its first record.
    """
    transactions = (
        records.dropna(subset="transaction_id")
        .groupBy("transaction_id")
        .agg(
            min_by("payment_method", struct("batch_no", "record_id")).alias(
                "payment_method"
            ),
            count("*").alias("attempts"),
            bool_or(is_failed()).alias("failed"),
            bool_or(is_successful()).alias("succeeded"),
        )
    )
    failed_count = count_if("failed")
    recovered_count = count_if(col("failed") & col("succeeded"))
    return transactions.groupBy("payment_method").agg(
        count("*").alias("transactions"),
        F.sum("attempts").alias("attempts"),
        failed_count.alias("failed_transactions"),
        recovered_count.alias("recovered_transactions"),
        try_divide(recovered_count, failed_count).alias("recovery_rate"),
    )
