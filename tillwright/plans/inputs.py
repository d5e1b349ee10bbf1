"""Readers for the validated inputs shared by most jobs."""

from pyspark.sql import DataFrame

from tillwright import schema
from tillwright.operators.catalogue import Catalogue
from tillwright.operators.combine import append_feed, union_extracts
from tillwright.sources.tables import InputFolder


def source_names(inputs: InputFolder, with_feed: bool = False) -> list[str]:
    """Return the names of the source transaction tables, highest priority first."""
    return [*inputs.extract_names, *([schema.FEED] if with_feed else [])]


def read_raw_rows(inputs: InputFolder, with_feed: bool = False) -> DataFrame:
    """Union the extracts and append the feed if ``with_feed`` is set."""
    raw = union_extracts(inputs.extracts())
    return append_feed(raw, inputs.table(schema.FEED)) if with_feed else raw


def read_validated_catalogue(inputs: InputFolder) -> Catalogue:
    """Read the product catalogue, raising :class:`QualityGateError` on null or duplicate keys."""
    return Catalogue.checked(inputs.table(schema.CATALOGUE))


def read_raw_and_catalogue(
    inputs: InputFolder, with_feed: bool = False
) -> tuple[DataFrame, Catalogue]:
    """Validate all required tables and columns, then read the raw rows and the catalogue."""
    inputs.tables(*source_names(inputs, with_feed), schema.CATALOGUE)
    return read_raw_rows(inputs, with_feed), read_validated_catalogue(inputs)
