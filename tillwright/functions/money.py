"""Revenue arithmetic.

Line revenue is rounded in binary floating point, the representation spreadsheets and NumPy use.
Sums use decimals, so totals are exact to the cent regardless of partitioning. Amounts too large for
the decimal type, such as a barcode entered as price and quantity, are summed separately as doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    lit,
    rint,
    struct,
    when,
    zeroifnull,
)

from tillwright.functions.columns import ColumnOrName, as_column

_DECIMAL_LIMIT = 1e23


def round_half_even(value: ColumnOrName, decimal_places: int) -> Column:
    """Round half to even at the given number of decimal places, using double arithmetic.

    ``bround`` rounds the double's decimal representation instead and differs on about 1 row in 200.
    """
    scale = 10**decimal_places
    return rint(as_column(value) * scale) / scale


def line_revenue(
    quantity: ColumnOrName, price: ColumnOrName, discount: ColumnOrName
) -> Column:
    """Compute discounted line-item revenue rounded to cents, or null if any input is null."""
    return round_half_even(
        as_column(quantity) * as_column(price) * (1 - as_column(discount)), 2
    )


def split_money(amount: ColumnOrName) -> tuple[Column, Column]:
    """Return ``(decimal, null)``, or ``(null, double)`` for amounts outside the decimal range."""
    value = as_column(amount)
    in_range = F.abs(amount) < _DECIMAL_LIMIT
    return when(in_range, value.cast("decimal(26,2)")), when(
        ~in_range, value.cast("double")
    )


def sum_money_parts(exact: ColumnOrName, oversized: ColumnOrName) -> Column:
    """Aggregate: sum both :func:`split_money` parts into a double, defaulting to 0."""
    return zeroifnull(F.sum(exact)).cast("double") + zeroifnull(F.sum(oversized))


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate: sum two-decimal amounts into a double, ignoring nulls and defaulting to 0."""
    return sum_money_parts(*split_money(amount))


def subtotal(amount: ColumnOrName) -> Column:
    """Aggregate: return an intermediate sum as a struct of ``exact`` and ``oversized``."""
    exact, oversized = (zeroifnull(F.sum(part)) for part in split_money(amount))
    return struct(exact.alias("exact"), oversized.alias("oversized"))


def subtotal_to_double(total: ColumnOrName) -> Column:
    """Convert a :func:`subtotal` struct to a double."""
    return as_column(total)["exact"].cast("double") + as_column(total)["oversized"]


def sum_subtotals(totals: ColumnOrName) -> Column:
    """Aggregate: sum subtotals into a single :func:`subtotal` struct."""
    parts = ("exact", "oversized")
    return struct(
        *(zeroifnull(F.sum(as_column(totals)[part])).alias(part) for part in parts)
    )


def subtract_subtotals(left: Column, right: Column) -> Column:
    """Return ``left - right`` for two :func:`subtotal` structs as a double.

    An oversized amount present on both sides cancels out without loss of precision.
    """
    exact = (left["exact"] - right["exact"]).cast("double")
    return exact + (left["oversized"] - right["oversized"])


def format_currency(amount: ColumnOrName) -> Column:
    """Format the amount as currency, e.g. ``$3,400.12`` or ``$-5.50``."""
    without_negative_zero = as_column(amount) + 0.0
    return concat(lit("$"), format_number(without_negative_zero, 2))
