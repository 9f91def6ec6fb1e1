"""Skew-resistant exact deduplication using only DataFrame functions.

The first pass shuffles only ids and digests, and resolves every text with a unique digest. The
remaining texts are aggregated in three stages. Each stage includes the full content in the grouping
key, so digest collisions cannot cause false matches:

1. Each task aggregates its own duplicates (Spark's partial aggregation).
2. Partial results are aggregated by digest and salt. More frequent digests get more salts.
3. The per-salt results are aggregated by digest.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from staylens.distributed.joins import skew_join
from staylens.llm.documents import join_by_id, lower_ascii, select_texts
from staylens.scratch import stored_copy


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 text."""
    return unhex(sha2(text, 256))


def exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    copies_per_salt: int = 10_000,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary ``digest`` for every row.

    Texts are duplicates if they are identical after ``normalise``, and the largest id in each group
    is kept. Null and empty texts form one group. Rows with a duplicate id are counted and returned
    individually, and ``kept`` is true for every row whose id equals ``keep_id``.
    Texts are never truncated. Rows with a null id are dropped, other columns are ignored
    regardless of name, and empty input produces an empty result.
    """
    normalised = select_texts(docs).select(
        "doc_id", normalise(col("text")).alias("content")
    )
    digest_col = digest(col("content")).alias("digest")
    digests, _ = stored_copy(normalised.select("doc_id", digest_col))
    duplicate_digests = digests.groupBy("digest").count().where("count > 1")
    candidate_ids, _ = stored_copy(
        skew_join(digests, duplicate_digests, ["digest"], "inner")
        .groupBy("doc_id")
        .agg(ceil(F.max("count") / copies_per_salt).alias("salts"))
    )

    # Salt by partition id so that duplicates within a task share a salt and their text is shuffled once.
    salt = pmod(F.hash(spark_partition_id()), "salts").alias("salt")
    candidates = join_by_id(select_texts(docs), candidate_ids, "inner").withColumn(
        "content", normalise(col("text"))
    )
    grouped_docs = _merge_salted_groups(
        candidates.select("doc_id", "content", digest_col, salt)
    )
    unique_docs = join_by_id(
        digests, candidate_ids.select("doc_id"), "left_anti"
    ).withColumns({"keep_id": col("doc_id"), "group_size": lit(1)})
    is_kept = col("doc_id") == col("keep_id")
    return grouped_docs.unionByName(unique_docs).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def _merge_salted_groups(salted_df: DataFrame) -> DataFrame:
    """Compute ``keep_id`` and ``group_size`` for each row. Id lists are never combined across salts."""
    salted_groups, _ = stored_copy(
        salted_df.groupBy("digest", "salt", "content").agg(
            F.max("doc_id").alias("winner"),
            count("*").alias("copies"),
            collect_list("doc_id").alias("members"),
        )
    )
    merged_groups = (
        salted_groups.groupBy("digest", "content")
        .agg(
            F.max("winner").alias("keep_id"),
            F.sum("copies").alias("group_size"),
            collect_list(struct("salt", "winner")).alias("winners"),
        )
        .select("digest", inline("winners"), "keep_id", "group_size")
    )
    return salted_groups.join(merged_groups, ["digest", "salt", "winner"]).select(
        explode("members").alias("doc_id"), "digest", "keep_id", "group_size"
    )
