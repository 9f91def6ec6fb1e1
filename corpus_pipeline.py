"""Build a deduplicated, source-weighted and tokenised training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns, regardless of name. Rows with a null ``doc_id``
are dropped, texts are processed without truncation, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from staylens.llm import bpe
from staylens.llm.documents import WORD, drop_null_ids, unique_column_name
from staylens.llm.jaccard_join import drop_near_duplicates
from staylens.llm.language_id import fit_language_model, keep_languages
from staylens.llm.line_dedup import remove_repeated_lines
from staylens.llm.mixing import plan_mix
from staylens.llm.queries import SOURCE_WEIGHTS, read_documents, read_vocabulary
from staylens.scratch import new_scratch_path, temporary_steps


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no language covering at least 60% of their words.

    The model is trained on rows with a ``lang`` label and applied to all rows, including unlabelled and
    duplicate ones. If no row is labelled, every text that contains a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return drop_null_ids(docs).where(col("text").rlike(r"\p{L}"))
    return keep_languages(docs, model, min_score=0.6)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of three lines or fifty words, keeping the first occurrence.

    Documents left with no words are dropped, and ``n_chars`` is recomputed for shortened texts.
    Duplicate rows and texts that were already null or blank are kept.
    """
    removed_count_col = unique_column_name(docs, "removed_lines")
    is_shortened = col(removed_count_col) > 0
    deduplicated_df = remove_repeated_lines(docs, count_as=removed_count_col).where(
        ~is_shortened | col("text").rlike(WORD)
    )
    n_chars = when(is_shortened, length("text")).otherwise(col("n_chars"))
    return deduplicated_df.withColumn("n_chars", n_chars).drop(removed_count_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near-duplicates, choosing the lowest id.

    Clusters use a Jaccard similarity threshold of 0.8 on five-word shingles. Null and blank texts
    never match and are kept.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources with weights of 5, 2 and 1, assigned in turn, preserving the corpus size.

    Each row is sampled up to three times, and copies keep their ``doc_id``. A null source sorts last,
    and a null text counts as zero words.
    """
    return plan_mix(docs, SOURCE_WEIGHTS).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, ``n_tokens`` and the SHA-256 of the decoded text.

    Duplicate rows are each tokenised, and a null text produces no tokens.
    """
    return bpe.encode(docs, read_vocabulary(), with_decoded=True).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, writing each result as Parquet to shared scratch storage.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with temporary_steps(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
