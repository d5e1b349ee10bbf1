"""Input loaders and output folder helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwright import schema
from tillwright.operators.catalogue import Catalogue
from tillwright.operators.cleaning import build_sales
from tillwright.operators.combine import deduplicate_feed
from tillwright.plans import inputs
from tillwright.sources.tables import InputFolder
from tillwright.storage.scratch import create_scratch_folder


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table by name."""
    return InputFolder(spark, data_dir).table(name)


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of the raw extracts."""
    return inputs.read_raw_rows(InputFolder(spark, data_dir))


def load_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the feed records."""
    return deduplicate_feed(load_table(spark, data_dir, schema.FEED))


def load_catalogue(spark: SparkSession, data_dir: str) -> Catalogue:
    """Load the catalogue and validate its keys."""
    return inputs.read_validated_catalogue(InputFolder(spark, data_dir))


def load_raw_and_catalogue(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Catalogue]:
    """Load the union of the raw extracts, along with the validated catalogue."""
    return inputs.read_raw_and_catalogue(InputFolder(spark, data_dir))


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cleaned, enriched sales with revenue from the extracts."""
    return build_sales(*load_raw_and_catalogue(spark, data_dir))


def new_output_dir(spark: SparkSession) -> str:
    """Return the path of a new scratch folder for a job's output."""
    return create_scratch_folder(spark, "output").path
