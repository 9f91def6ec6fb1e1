"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from staylens.distributed.joins import materialize_lookup_table

WORD = r"[^\x20\x09-\x0D]+"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.where(col("doc_id").isNotNull())


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns from rows with a non-null id. Null texts become empty."""
    text = coalesce(col("text").cast("string"), lit(""))
    return drop_null_ids(docs).select(
        col("doc_id").cast("bigint"), text.alias("text"), *extra_cols
    )


def map_texts(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` to rows that contain full document texts.

    Executors hold several off-heap copies of each batch, so this sets a small Arrow batch size on
    the session unless one is already configured. The batch size does not affect results.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, "8m")
    return df.mapInArrow(func, schema)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def assign_fold(num_folds: int) -> Column:
    """Assign each document to one of ``num_folds`` holdout folds using the CRC-32 of its id."""
    return crc32(col("doc_id").cast("string")) % num_folds


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom number between 0 and 1, so task retries produce the same value."""
    return xxhash64(*cols) / 2.0**64 + 0.5


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_id(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join a narrow lookup table to documents on ``doc_id``, preserving column order.

    The lookup table is broadcast if its measured size is small, which avoids shuffling the texts.
    Otherwise it is the build side of a shuffle hash join, which avoids sorting the texts.
    """
    join_key = unique_column_name(docs, "fact_id")
    lookup_df = materialize_lookup_table(
        lookup_df.withColumnRenamed("doc_id", join_key), otherwise="shuffle_hash"
    )
    return docs.join(lookup_df, col("doc_id") == col(join_key), how).drop(join_key)
