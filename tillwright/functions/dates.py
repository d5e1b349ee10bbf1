"""Parse the mixed-format date column: date cells, spreadsheet serial numbers and text.

Each supported format is normalised to year-month-day and cast once. Trying format patterns in
sequence would throw a JVM exception for every mismatch, and would depend on the session's time zone
and parser policy.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_add,
    date_from_unix_date,
    find_in_set,
    floor,
    format_string,
    isnull,
    lit,
    lower,
    month,
    nanvl,
    regexp_extract,
    regexp_replace,
    substring,
    trim,
    try_multiply,
    unix_date,
    when,
    year,
)

from tillwright.functions.columns import ColumnOrName, as_column

# Epoch for spreadsheet serial dates.
SERIAL_ORIGIN = "1899-12-30"
MISSING_MONTH_LABEL = "NaT"
MONTH_ABBREVIATIONS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
PLAIN_DECIMAL = r"^-?\d+(\.\d+)?\z"

_NANOSECONDS_PER_DAY = 86_400 * 10**9
_SERIAL_KINDS = ("int", "float")
_YEAR_FIRST = r"^\d{4}-\d\d?-\d\d?(?:[ T](?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?\z"
_MONTH_FIRST = r"^(0?[1-9]|1[0-2])([/-])(\d\d?)\2(\d{4})\z"
_DAY_FIRST = r"^(\d\d?)([/-])(\d\d?)\2(\d{4})\z"
_NAMED_MONTH = r"^(?:\d\d? [A-Za-z]{3}|[A-Za-z]{3} \d\d?,) \d{4}\z"


def parse_date(
    raw_date: ColumnOrName = "transaction_date", cell_type: ColumnOrName = "date_kind"
) -> Column:
    """Parse a cell as a date, returning null if it is unparseable.

    Cells of type ``int`` or ``float`` are serial numbers. All others are parsed as text in one of
    these formats: ``yyyy-M-d`` (with an optional time), ``M/d/yyyy`` or ``d/M/yyyy`` (with slashes
    or dashes), ``d MMM yyyy`` and ``MMM d, yyyy``. Ambiguous dates are parsed month-first.
    """
    text = trim(raw_date)
    is_serial = as_column(cell_type).isin(*_SERIAL_KINDS)
    return within_calendar(
        when(is_serial, _serial_to_date(text)).otherwise(_normalize_date_text(text))
    )


def infer_cell_kind(raw_date: ColumnOrName = "transaction_date") -> Column:
    """Infer the cell type for an untyped source. Plain numbers are treated as serial dates."""
    text = trim(raw_date)
    return (
        when(isnull(text), "null")
        .when(text.rlike(r"^-?\d+\z"), "int")
        .when(text.rlike(PLAIN_DECIMAL), "float")
        .otherwise("str")
    )


def month_label(day: ColumnOrName = "transaction_date") -> Column:
    """Format a date as ``yyyy-MM``. Nulls become ``NaT`` so that monthly totals reconcile."""
    return coalesce(
        substring(as_column(day).cast("string"), 1, 7), lit(MISSING_MONTH_LABEL)
    )


def month_index(day: ColumnOrName = "transaction_date") -> Column:
    """Return a sequential index that increments by one per calendar month."""
    return year(day) * 12 + month(day) - 1


def month_index_label(index: ColumnOrName) -> Column:
    """Format a :func:`month_index` as ``yyyy-MM``."""
    index = as_column(index)
    return format_string("%04d-%02d", floor(index / 12), index % 12 + 1)


def parse_day_first(raw_date: ColumnOrName = "transaction_date") -> Column:
    """Parse text such as ``03/04/2024`` as a day-first date, returning null on failure."""
    text = trim(raw_date)
    return when(text.rlike(_DAY_FIRST), _day_first_as_iso(text)).try_cast("date")


def month_number(abbreviation: Column) -> Column:
    """Map a three-letter English month (case-insensitive) to 1-12, or 0 if unrecognised."""
    return find_in_set(lower(abbreviation), lit(MONTH_ABBREVIATIONS))


def within_calendar(day: Column) -> Column:
    """Null out dates outside the nanosecond timestamp range, 1677-09-22 to 2262-04-11."""
    # An overflow check references the date once. A range check would parse it three times.
    nanoseconds = try_multiply(unix_date(day), lit(_NANOSECONDS_PER_DAY))
    return date_from_unix_date((nanoseconds / _NANOSECONDS_PER_DAY).cast("int"))


def _serial_to_date(text: Column) -> Column:
    whole_days = floor(nanvl(text.try_cast("double"), lit(None))).try_cast("int")
    return date_add(lit(SERIAL_ORIGIN).cast("date"), whole_days)


def _normalize_date_text(text: Column) -> Column:
    # Text that matches the month-first pattern but is invalid has a second number of 0 or above
    # 28, so it is also invalid as day-first. One parse attempt per value is enough.
    named_month_iso = concat_ws(
        "-",
        substring(text, -4, 4),
        month_number(regexp_extract(text, "[A-Za-z]+", 0)),
        regexp_extract(text, r"\d+", 0),
    )
    return (
        when(text.rlike(_YEAR_FIRST), text)
        .when(text.rlike(_MONTH_FIRST), regexp_replace(text, _MONTH_FIRST, "$4-$1-$3"))
        .when(text.rlike(_DAY_FIRST), _day_first_as_iso(text))
        .when(text.rlike(_NAMED_MONTH), named_month_iso)
        .try_cast("date")
    )


def _day_first_as_iso(text: Column) -> Column:
    return regexp_replace(text, _DAY_FIRST, "$4-$3-$1")
