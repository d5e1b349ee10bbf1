"""Train/test split for sales."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TEST_SPLIT_MODULUS = 5


def split_label() -> Column:
    """Return ``test`` for every fifth transaction id, else ``train``. Models score both splits."""
    return when(col("transaction_id") % TEST_SPLIT_MODULUS == 0, "test").otherwise(
        "train"
    )
