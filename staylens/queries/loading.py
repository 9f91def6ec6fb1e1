"""Queries that read, validate and store scraped data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staylens.functions import parsing
from staylens.operators import quality
from staylens.plans import ingest
from staylens.queries import inputs
from staylens.sources.delivery import ESSENTIAL_COLUMN_TYPES, TypingPolicy
from staylens.sources.schemas import REQUIRED_LISTING_COLUMNS, column_types
from staylens.sources.store import TableStore
from staylens.sources.tables import read_raw, read_typed, create_small_df

CORE_LISTING_COLUMNS = (
    "id",
    "name",
    "description",
    "host_id",
    "host_name",
    "neighbourhood",
    "zipcode",
    "latitude",
    "longitude",
    "room_type",
    "amenities",
    "price",
    "cleaning_fee",
    "minimum_nights",
    "number_of_reviews",
    "availability_365",
)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed core columns of the delivered listings files, preserving multi-line text."""
    return (
        inputs.load_delivery(spark, data_dir)
        .dataset("listings")
        .rows(CORE_LISTING_COLUMNS)
    )


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered calendar files with parsed dates, flags and prices."""
    return (
        inputs.load_delivery(spark, data_dir)
        .dataset("calendar")
        .rows(list(column_types("calendar")))
    )


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered review files with typed columns, preserving comments verbatim."""
    return (
        inputs.load_delivery(spark, data_dir)
        .dataset("reviews")
        .rows(list(column_types("reviews")))
    )


def validate_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered listings file's missing columns, record counts and status."""
    dataset = inputs.load_delivery(spark, data_dir).dataset(
        "listings", REQUIRED_LISTING_COLUMNS
    )
    return dataset.file_report().withColumnRenamed("file", "file_id")


def ingest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the delivery, and report each stored table's row count."""
    return ingest.ingest_tables(
        inputs.load_delivery(spark, data_dir), inputs.create_scratch_store(spark)
    )


def catalog_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the delivery as ``delivery.<dataset>`` SQL tables with inferred schemas, and return a data dictionary."""
    store = TableStore.in_scratch(spark, database="delivery")
    ingest.ingest_tables(
        inputs.load_delivery(
            spark, data_dir, TypingPolicy(infer=True, kinds=ESSENTIAL_COLUMN_TYPES)
        ),
        store,
    )
    return ingest.build_data_dictionary(store)


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed listings with all their columns, and report the number of rows written."""
    row_count = inputs.create_scratch_store(spark).write_table(
        "listings", read_typed(spark, data_dir, "listings")
    )
    return create_small_df(
        spark, [("listings", row_count)], "table_name string, row_count bigint"
    )


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews to a table and read them back."""
    store = inputs.create_scratch_store(spark)
    store.write_table("reviews", inputs.load_reviews(spark, data_dir), allow_empty=True)
    return store.read_table("reviews")


def replace_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored calendar, unless the input is empty, and reconcile it by month."""
    return ingest.replace_calendar(
        inputs.calendar(spark, data_dir), inputs.create_scratch_store(spark)
    )


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's raw price string and its parsed numeric value."""
    price = col("price")
    listings = read_raw(spark, data_dir, "listings")
    return listings.select(
        "id", price.alias("price_text"), parsing.parse_price(price).alias("price")
    )


def parse_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw availability flag in the calendar with its parsed value and row count."""
    flag_counts = (
        read_raw(spark, data_dir, "calendar")
        .groupBy(col("available").alias("flag_text"))
        .count()
    )
    return flag_counts.select(
        "flag_text",
        parsing.parse_availability(col("flag_text")).alias("available"),
        col("count").alias("row_count"),
    )


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the listings, calendar and reviews for invalid values, duplicates and unmatched ids."""
    tables = [
        read_raw(spark, data_dir, name) for name in ("listings", "calendar", "reviews")
    ]
    return quality.audit_data_quality(*tables)


def reconcile_listing_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each listing's reported counters against the reviews and calendar tables."""
    return quality.reconcile_listing_counters(
        inputs.listings(spark, data_dir, "number_of_reviews", "availability_365"),
        inputs.calendar(spark, data_dir),
        inputs.load_reviews(spark, data_dir),
    )
