"""Normalisation and hashing for free-text columns."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, nullif, sha2

from tillwright.functions.columns import ColumnOrName

# All Unicode whitespace, the highest being ideographic space U+3000. Spark only trims U+0020.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace, including tabs, newlines and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase the text, preserving internal whitespace and accents."""
    return lower(strip_whitespace(text))


def normalize_text_or_null(text: ColumnOrName) -> Column:
    """Apply :func:`normalize_text` and convert blank strings to null."""
    return nullif(normalize_text(text), lit(""))


def digest(text: ColumnOrName) -> Column:
    """Return the SHA-256 hash of the unmodified text as 64 lowercase hex digits."""
    return sha2(text, 256)


def mask_contact(contact: ColumnOrName) -> Column:
    """Pseudonymise an email or phone number by hashing its normalised text.

    The hash is unsalted so the same contact can be joined across tables. Short values such as phone
    numbers can therefore be recovered by brute force, so the result is not anonymised.
    """
    return digest(normalize_text(contact))
