"""Input loaders for the queries. Selecting only the required listing columns keeps query plans small."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.cleaning import clean_listings, drop_unpriced, fill_labels
from staylens.sources.delivery import Delivery, TypingPolicy
from staylens.sources.store import TableStore
from staylens.sources.tables import read_raw, read_typed


def listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load ``id``, ``price`` and the given columns for all listings, typed but not cleaned."""
    return read_typed(spark, data_dir, "listings", "id", *columns, "price")


def load_priced_listings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load priced listings and fill missing labels; room types and numeric columns stay as scraped."""
    return fill_labels(drop_unpriced(listings(spark, data_dir, *columns)))


def load_cleaned_listings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load the listings and apply all cleaning steps."""
    return clean_listings(listings(spark, data_dir, *columns))


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calendar with parsed availability flags and prices."""
    return read_typed(spark, data_dir, "calendar")


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw reviews."""
    return read_raw(spark, data_dir, "reviews")


def load_delivery(
    spark: SparkSession, data_dir: str, typing_policy: TypingPolicy = TypingPolicy()
) -> Delivery:
    """Load the delivered CSV files from the ``csv_lines`` landing table."""
    return Delivery.in_line_table(read_raw(spark, data_dir, "csv_lines"), typing_policy)


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty table store in the shared scratch directory."""
    return TableStore.in_scratch(spark)
