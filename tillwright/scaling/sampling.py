"""Exact, deterministic stratified sampling without a full sort of any stratum."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, xxhash64

from tillwright.scaling.lookup import lookup_join
from tillwright.storage.scratch import materialize


def stratified_sample(
    rows: DataFrame,
    strata_cols: Sequence[str],
    id_cols: Sequence[str],
    share: Fraction,
    seed: int = 0,
    bucket_bits: int = 16,
) -> DataFrame:
    """Sample ``share`` of each stratum, rounded up, and add the stratum size as ``stratum_rows``.

    Rows with the lowest seeded hash of ``id_cols`` are selected. The leading ``bucket_bits`` of the
    hash assign each row to a bucket. Per-bucket counts determine how many rows each bucket
    contributes, so only rows in contributing buckets are ranked, and only within their bucket.
    """
    row_hash = xxhash64(lit(seed), *id_cols)
    bucket = shiftright(row_hash, 64 - bucket_bits)
    bucketed_df = materialize(rows, "population").withColumns(
        {"_stratum": struct(*strata_cols), "_bucket": bucket}
    )

    stratum_window = Window.partitionBy("_stratum")
    bucket_counts_df = bucketed_df.groupBy("_stratum", "_bucket").count()
    cumulative_counts_df = bucket_counts_df.withColumns(
        {
            "stratum_rows": F.sum("count").over(stratum_window),
            "lower_tickets": F.sum("count").over(stratum_window.orderBy("_bucket"))
            - col("count"),
        }
    )
    sample_size_sql = f"(stratum_rows * {share.numerator} + {share.denominator - 1}) DIV {share.denominator}"
    quotas_df = cumulative_counts_df.selectExpr(
        "_stratum",
        "_bucket",
        "stratum_rows",
        f"{sample_size_sql} - lower_tickets AS _quota",
    )
    selected_buckets_df = materialize(quotas_df.where(col("_quota") > 0), "quotas")

    row_number = F.row_number().over(
        Window.partitionBy("_stratum", "_bucket").orderBy(row_hash, *id_cols)
    )
    ranked_df = lookup_join(
        bucketed_df, selected_buckets_df, ["_stratum", "_bucket"], "inner"
    ).withColumn("_place", row_number)
    return ranked_df.where("_place <= _quota").drop(
        "_stratum", "_bucket", "_quota", "_place"
    )
