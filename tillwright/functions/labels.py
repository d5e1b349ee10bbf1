"""Column expressions for payment statuses and product categories."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    equal_null,
    lit,
    lower,
    try_element_at,
    when,
)

from tillwright.functions.columns import ColumnOrName
from tillwright.functions.text import normalize_text

# Canonical categories mapped to the normalised aliases found in point-of-sale data.
CATEGORY_SPELLINGS = {
    "Clothing": ("cloth", "clothing"),
    "Electronics": ("elec", "electronics"),
    "Furniture": ("furn", "furniture"),
    "Home Appliances": ("home", "home appliances"),
}


def is_successful(status: ColumnOrName = "payment_status") -> Column:
    """Return true for ``successful`` (case-insensitive). Padded or null values return false."""
    return equal_null(lower(status), lit("successful"))


def is_failed(status: ColumnOrName = "payment_status") -> Column:
    """Return true for ``failed`` (case-insensitive). Padded or null values return false."""
    return equal_null(lower(status), lit("failed"))


def standardize_category(
    raw_category: ColumnOrName = "category",
    category_aliases: Mapping[str, tuple[str, ...]] = CATEGORY_SPELLINGS,
) -> Column:
    """Map a raw category to its canonical label, or null if no alias matches."""
    entries = [
        lit(text)
        for label, aliases in category_aliases.items()
        for alias in aliases
        for text in (alias, label)
    ]
    return try_element_at(create_map(*entries), normalize_text(raw_category))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise))
