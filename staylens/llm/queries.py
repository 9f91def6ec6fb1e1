"""Predefined corpus queries: each takes ``(spark, data_dir)`` and applies one operator to a whole table.

``data_dir`` contains ``documents.parquet``, ``pages.parquet`` and ``embeddings.parquet``.
"""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lower, sha2

from staylens.distributed.joins import skew_join, materialize_lookup_table
from staylens.llm import bpe, exact_dedup
from staylens.llm.documents import assign_fold
from staylens.llm.jaccard_join import find_near_duplicate_groups
from staylens.llm.language_id import fit_language_model, identify_languages
from staylens.llm.license_scan import scan_licenses
from staylens.llm.line_dedup import remove_repeated_lines
from staylens.llm.lm_scoring import score_documents
from staylens.llm.mixing import plan_mix, cycle_weights
from staylens.llm.neighbours import find_nearest_neighbours
from staylens.llm.url_filter import ALLOW, BLOCK, filter_urls
from staylens.sources.tables import create_small_df, table_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = cycle_weights(5, 2, 1)
# Allow/block rules, keyed by host and path prefix.
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under the attention model and a word unigram model, holding out 10%."""
    return score_documents(
        read_documents(spark, data_dir),
        read_vocabulary(),
        held_out=assign_fold(10) == 0,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language and per-language spans, holding out 25% of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(4) == 2
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching rule, falling back to boosted trees trained on rule-matched pages."""
    return filter_urls(spark.read.parquet(table_path(data_dir, "pages")), URL_RULES)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring ASCII case."""
    groups = exact_dedup.exact_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the common licenses that each document names or quotes, with their positions."""
    return scan_licenses(read_documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, returning the token count and digests of the token ids and decoded bytes."""
    return bpe.encode(
        read_documents(spark, data_dir), read_vocabulary(), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return find_nearest_neighbours(vectors, vectors.where(col("vec_id") % 50 == 0), k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.85 on four-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), words=4, threshold=0.85
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights 5, 2 and 1 assigned round-robin."""
    mix = plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    quotas = [
        ([source], size, mix.targets[source]) for source, size in mix.sizes.items()
    ]
    quotas = materialize_lookup_table(
        create_small_df(
            spark, quotas, "sources array<string>, source_size bigint, target double"
        )
    )
    allocation = skew_join(mix.allocation(), quotas, ["sources"])
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans of three lines or fifty words from each text, and count the removed lines."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Read the multilingual byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}."
        )
    return bpe.Vocabulary.read(Path(tokenizer_dir) / VOCABULARY_FILE)


def read_reference_sql(name: str) -> str:
    """Read a query's DuckDB reference SQL from ``sql/``. It covers as much of the result as SQL can express."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
