"""A smoothed word unigram model over the full vocabulary, used as a baseline for other language models.

The vocabulary grows with the corpus and stays distributed. Only words with a relative frequency of
at least one in a million, so at most a million words, are shipped to the tasks. The occurrences
of all other words are joined to their counts, which keeps frequent words out of the join.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lit,
    log10,
    xxhash64,
)

from staylens.distributed.joins import skew_join
from staylens.distributed.tasks import register_pickle_by_value
from staylens.llm.arrays import Ragged, iter_blocks, concat_in_chunks, hash_words
from staylens.llm.documents import map_texts
from staylens.scratch import materialize_with_metrics, stored_copy

register_pickle_by_value(__name__)

_WORDS_IN_MEMORY = 4_000_000


def unigram_scores(
    texts: DataFrame, smoothing: float = 0.1, frequent_share: float = 1e-6
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per ``doc_id`` and ``version`` (text hash).

    ``texts`` has non-null ``doc_id``, ``text`` and ``held_out`` columns. A text's tokens are its
    words, ASCII-lowercased and identified by 64-bit hashes, followed by one end token. With
    N training tokens and a vocabulary of size V, a token with training count c scores
    ``log10((c + smoothing) / (N + smoothing * (V + 1)))``, and is known if c > 0.
    """
    train_df = texts.where(~col("held_out")).select("text")
    partial_counts = map_texts(train_df, _count_words, "word bigint, count bigint")
    counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    counts, metrics = materialize_with_metrics(
        counts, words=F.sum("count"), kinds=count("*")
    )
    eos_count = train_df.count()
    train_tokens = (metrics["words"] or 0) + eos_count
    vocab_size = metrics["kinds"] + (eos_count > 0)
    frequent_counts = counts.where(
        col("count") >= train_tokens * frequent_share
    ).toArrow()
    frequent_words = frequent_counts["word"].to_numpy()
    # Log-probability gain over an unknown token. The last entry is a zero sentinel for all infrequent words.
    gains = np.log10(1 + np.append(frequent_counts["count"].to_numpy(), 0) / smoothing)

    def score_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = pd.Index(frequent_words)
        for block in iter_blocks(batches):
            words = _signed_word_hashes(block)
            word_idx = index.get_indexer(words.items)
            gain = Ragged(gains[word_idx], words.bounds).sums(np.float64)
            columns = {
                "words": words.lengths,
                "gain": gain,
                "rare": words.where(word_idx < 0).to_lists(),
            }
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "version": block["version"], **columns}
            )

    key_cols = ["doc_id", "version"]
    versioned_texts = texts.select("doc_id", xxhash64("text").alias("version"), "text")
    schema = (
        "doc_id bigint, version bigint, words bigint, gain double, rare array<bigint>"
    )
    documents, _ = stored_copy(map_texts(versioned_texts, score_frequent_words, schema))
    rare_scores = skew_join(
        documents.select(*key_cols, explode("rare").alias("word")),
        counts,
        ["word"],
        "inner",
    ).select(
        *key_cols,
        lit(1).alias("known"),
        log10(1 + col("count") / smoothing).alias("gain"),
    )
    frequent_scores = documents.selectExpr(
        *key_cols, "words - size(rare) AS known", "gain", "words"
    )

    # Duplicate rows each contribute to the sums, so divide by the number of copies.
    copies = count("words")
    n_tokens = F.max("words") + 1
    unknown_score = np.log10(smoothing / (train_tokens + smoothing * (vocab_size + 1)))
    base_score = (
        F.sum("gain") / copies
        + float(np.log10(1 + eos_count / smoothing))
        + n_tokens * float(unknown_score)
    )
    return (
        frequent_scores.unionByName(rare_scores, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            n_tokens.alias("n_tokens"),
            (call_function("div", F.sum("known"), copies) + int(eos_count > 0)).alias(
                "n_known"
            ),
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            base_score.alias("base_score"),
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in concat_in_chunks(
        (_signed_word_hashes(block).items for block in iter_blocks(batches)),
        _WORDS_IN_MEMORY,
    ):
        yield pa.record_batch(
            list(np.unique(words, return_counts=True)), ["word", "count"]
        )


def _signed_word_hashes(block: pa.RecordBatch) -> Ragged:
    hashes = hash_words(Ragged.from_bytes(block["text"]))
    return Ragged(hashes.items.view(np.int64), hashes.bounds)
