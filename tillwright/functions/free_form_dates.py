"""Parse free-form dates without a fixed list of formats.

Non-date tokens are stripped first: times, time zones, weekdays, ordinal suffixes and filler words.
The remainder must be a month name with one or two numbers, or numbers only. Year, month and day are
inferred from the length and value of each number.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substring,
    transform,
    when,
)

from tillwright.functions.columns import ColumnOrName
from tillwright.functions.dates import month_number, within_calendar
from tillwright.functions.text import normalize_text

# Two-digit years below this are in the 2000s and the others in the 1900s, as in POSIX.
CENTURY_PIVOT = 69

_MONTH_NAME = (
    r"(?<![a-z])(?:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?"
    r"|aug(?:ust)?|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)(?![a-z])"
)
_MERIDIEM = r"\s*[ap]\.?m\b\.?"
_TIME_OF_DAY = (
    rf"\d\d?:\d\d?(?::\d\d?(?:[.,]\d+)?)?(?:{_MERIDIEM})?|\d\d?(?:\.\d\d){{0,2}}{_MERIDIEM}"
    r"|(?<=\bat\s|\S.\d{4},?\s|[-/]\d\d,?\s)\d\d?\.\d\d(?!\d|[./-]\d)"
)
_ZONE_NAME = (
    r"z|utc?|gmt|[ecmp][sd]t|[cew]es?t|[bij]st|ae[sd]t|msk"
    r"|(?:africa|america|antarctica|asia|atlantic|australia|etc|europe|indian|pacific)/[a-z_/-]+"
)
# After a time of day, any short word ending in "t" is treated as a time zone unless it is a month.
_GENERIC_ZONE_ABBREVIATION = rf"(?!{_MONTH_NAME})[a-z]{{1,4}}t"
# A signed number is not a UTC offset if more date components follow it.
_OFFSET = (
    rf"\s*[+-]\d\d?(?::?\d\d)?\b(?![/.:-]\d|[\s/.-]*{_MONTH_NAME}\W*\d{{2,4}}\W*\z)"
)
_ZONE = rf"(?:\s*(?:{_ZONE_NAME}|{_GENERIC_ZONE_ABBREVIATION})\b)?(?:{_OFFSET})?(?:\s*[(\[][a-z _/]+[)\]])?"
_TIME = rf"(?:(?<=\d)t(?:{_TIME_OF_DAY}|\d{{4,6}})|(?<!\d)(?:{_TIME_OF_DAY})){_ZONE}"
_ZONE_AFTER_DATE = (
    rf"(?<=\d)\s*(?:(?:{_ZONE_NAME})(?:{_OFFSET})?|\+\d\d?(?::?\d\d)?|-\d\d:\d\d)\s*\z"
)
_WEEKDAY = r"(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
_FILLER = rf"\b(?:{_WEEKDAY}|the|of|on|at)\b|(?<=\d)(?:st|nd|rd|th)\b"
_NOISE = rf"(?U){_TIME}|{_ZONE_AFTER_DATE}|{_FILLER}"
_DIGITS_ONLY = r"^\s*(\d{4})(\d\d)(\d\d)(?:(?:[01]\d|2[0-3])(?:[0-5]\d){1,2})?\s*\z"
_DIGITS_AND_SEPARATORS = r"[0-9\s,./'’()-]*"
_DATE_ONLY = (
    rf"(?U)^{_DIGITS_AND_SEPARATORS}+(?:{_MONTH_NAME}{_DIGITS_AND_SEPARATORS}+)?\z"
)


def parse_free_form_date(text: ColumnOrName, day_first: bool = False) -> Column:
    """Parse free-form English text as a date, returning null if it is unparseable.

    Accepts input such as ``Tuesday, 5th of March 2024``, ``3/5/24``, ``20240305``, ``05.03.2024``,
    ``March 2024`` (the first of the month) and ``2024-03-05T23:30:00+05:30``. UTC offsets are
    ignored and never shift the date. Ambiguous dates are parsed month-first unless ``day_first``
    is set. Text with unrecognised words or no year returns null.
    """
    cleaned_text = regexp_replace(normalize_text(text), _NOISE, " ")
    # A single-element array binds the value to a lambda variable, so it is evaluated once per row.
    fields = transform(array(cleaned_text), _fields)
    dates = transform(
        fields, lambda parts: _assemble_date(parts, day_first).try_cast("date")
    )
    return get(transform(dates, within_calendar), 0)


def _fields(words: Column) -> Column:
    """Extract the named month (0 if absent) and the numbers; return null if other tokens remain."""
    delimited = regexp_replace(words, _DIGITS_ONLY, "$1 $2 $3")
    month = month_number(substring(regexp_extract(words, _MONTH_NAME, 0), 1, 3))
    numbers = regexp_extract_all(delimited, lit(r"\d+"), 0)
    fields = struct(month.alias("month"), numbers.alias("numbers"))
    return when(words.rlike(_DATE_ONLY), fields)


def _assemble_date(fields: Column, day_first: bool) -> Column:
    """Build a year-month-day string from the extracted fields."""
    month = fields["month"]
    count = size(fields["numbers"])
    first, second, third = (get(fields["numbers"], index) for index in range(3))
    starts_with_year = (length(first) == 4) | (first.try_cast("int") > 31)
    if day_first:
        starts_with_day = second.try_cast("int") <= 12
    else:
        starts_with_day = first.try_cast("int") > 12
    default_day = lit(1)
    named_month_date = (
        when(
            (count == 1) & starts_with_year, _format_iso_date(first, month, default_day)
        )
        .when((count == 2) & starts_with_year, _format_iso_date(first, month, second))
        .when(count == 2, _format_iso_date(second, month, first))
    )
    numeric_date = (
        when(
            (count == 2) & (length(first) == 4),
            _format_iso_date(first, second, default_day),
        )
        .when(
            (count == 2) & (length(second) == 4),
            _format_iso_date(second, first, default_day),
        )
        .when((count == 3) & starts_with_year, _format_iso_date(first, second, third))
        .when((count == 3) & starts_with_day, _format_iso_date(third, second, first))
        .when(count == 3, _format_iso_date(third, first, second))
    )
    return when(month > 0, named_month_date).otherwise(numeric_date)


def _format_iso_date(year: Column, month: Column, day: Column) -> Column:
    century = when(year.try_cast("int") < CENTURY_PIVOT, "20").otherwise("19")
    full_year = when(length(year) == 2, concat(century, year)).otherwise(year)
    return concat_ws("-", full_year, month, day)
