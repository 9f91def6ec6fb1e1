"""Word-level language identification with a linear-chain conditional random field (CRF).

A word is a contiguous sequence of letters. Its features are its prefixes, suffixes, byte n-grams and
lexicon membership. Learned transition weights disambiguate words from their neighbours, and the
forward-backward algorithm computes per-word marginal probabilities, which determine the document
language and the language spans.

Training needs only document-level labels: word segments are spliced into synthetic code-switched
sequences with a known label for every word. The model is fitted on a bounded sample. Inference
processes every word of every text and requires no shuffle.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    create_map,
    explode,
    length,
    lit,
    sequence,
    substring,
    xxhash64,
)

from staylens.distributed.tasks import register_pickle_by_value
from staylens.llm.arrays import (
    BLOCK_BYTES,
    Ragged,
    Words,
    iter_blocks,
    lengths_to_offsets,
    classify_characters,
    byte_to_char_offsets,
    read_uint64_prefix,
    hash_spans,
    ascii_lower,
    parent_indices,
    concat_ranges,
    find_runs,
    splitmix64_finalize,
)
from staylens.llm.crf import forward_backward
from staylens.llm.documents import (
    deterministic_uniform,
    drop_null_ids,
    map_texts,
    select_texts,
)

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 200

_FEATURE_BITS = 16
_AFFIX_LENGTHS = (1, 2, 3, 4)
_NGRAM_LENGTHS = (2, 4)
# Exclude words that occur only once from the lexicons, so that training includes out-of-vocabulary words.
_LEXICON_MIN_COUNT = 2
_PASSAGE_CHARACTERS = 300
_WORDS_PER_STEP = 4096
_LEARNING_RATE = 0.15
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>"


@dataclass
class LanguageModel:
    """A fitted CRF. ``listed[i, j]`` is true if the word ``lexicon[i]`` is in the lexicon of language ``j``."""

    languages: list[str]
    lexicon: pd.Index
    listed: np.ndarray
    feature_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def listings(self, words: Ragged) -> np.ndarray:
        """Return each word's lexicon membership. Out-of-vocabulary words map to the last row of ``listed``."""
        return self.listed[self.lexicon.get_indexer(_hash_spellings(words))]

    def emissions(self, features: Ragged, in_lexicon: np.ndarray) -> np.ndarray:
        """Compute the emission score for each word and language."""
        feature_scores = [
            Ragged(row[features.items], features.bounds).sums(np.float32)
            for row in self.feature_weights
        ]
        return np.column_stack(feature_scores) + in_lexicon @ self.lexicon_weights


def fit_language_model(
    labelled_df: DataFrame, max_passages: int = 8000, steps: int = 120, seed: int = 0
) -> LanguageModel:
    """Fit a CRF on the ``text`` and ``lang`` columns, ignoring rows with no label or no letters.

    Training uses at most ``max_passages`` passages of 300 characters, sampled from anywhere in the
    texts and approximately balanced across languages. Up to 200 languages are supported.
    """
    passages = _sample_passages(labelled_df, max_passages, seed)
    words, tokens = _tokenize_words(passages["passage"].combine_chunks())
    languages, passage_labels = np.unique(
        passages["lang"].to_numpy(), return_inverse=True
    )
    labels = passage_labels[parent_indices(words.bounds)]
    vocabulary = Ragged.from_bytes(tokens.dictionary)
    word_ids = tokens.indices.to_numpy()

    lexicon, lexicon_ids = np.unique(_hash_spellings(vocabulary), return_inverse=True)
    counts = np.zeros((len(lexicon) + 1, len(languages)), np.int32)
    np.add.at(counts, (lexicon_ids[word_ids], labels), 1)
    frequent_ids = np.flatnonzero((counts >= _LEXICON_MIN_COUNT).any(axis=1))
    model = LanguageModel(
        languages=languages.tolist(),
        lexicon=pd.Index(lexicon[frequent_ids]),
        listed=counts[[*frequent_ids, -1]] >= _LEXICON_MIN_COUNT,
        feature_weights=np.zeros((len(languages), 2**_FEATURE_BITS), np.float32),
        lexicon_weights=np.zeros((len(languages), len(languages)), np.float32),
        transitions=np.zeros((len(languages), len(languages)), np.float32),
    )
    if len(labels):
        # Use leave-one-out counts so that a word's own label does not leak into its lexicon features.
        in_lexicon = (
            counts[lexicon_ids[word_ids]]
            - np.eye(len(languages), dtype=np.int32)[labels]
            >= _LEXICON_MIN_COUNT
        )
        _train(
            model,
            _extract_features(vocabulary),
            word_ids,
            in_lexicon,
            labels,
            steps,
            np.random.default_rng(seed),
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each row, predicted from the text alone.

    ``lang_pred`` is the language with the largest expected fraction of words, with ties broken by
    name, and ``score`` is that fraction. ``spans`` groups consecutive words with the same most likely
    language, as zero-based, end-exclusive character offsets. A null text or one without letters gets
    ``und``, score 0 and no spans, as does every text if the model has no languages.
    Texts are never truncated. Rows with a null id are dropped, other columns are ignored regardless
    of their names, and empty input returns an empty result.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_prediction_blocks(batches, model):
            yield pa.record_batch(
                {"doc_id": block["doc_id"], **_predict(model, block["text"])}
            )

    return map_texts(
        select_texts(docs), predict_batches, f"doc_id bigint, {_PREDICTION_SCHEMA}"
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows that :func:`identify_languages` assigns a ``wanted`` language with at least ``min_score``.

    Rows are returned unchanged. ``wanted`` defaults to all of the model's languages, which drops
    texts without letters and texts in which no language reaches ``min_score``.
    """
    allowed_languages = pa.array(
        model.languages if wanted is None else list(wanted), pa.string()
    )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_prediction_blocks(batches, model):
            predictions = _predict(model, block["text"].fill_null(""))
            is_allowed = pc.is_in(predictions["lang_pred"], allowed_languages)
            yield block.filter(
                pc.and_(is_allowed, pc.greater_equal(predictions["score"], min_score))
            )

    return map_texts(drop_null_ids(docs), filter_batches, docs.schema)


def _sample_passages(labelled_df: DataFrame, limit: int, seed: int) -> pa.Table:
    texts = labelled_df.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    passage_count = ceil(length("text") / _PASSAGE_CHARACTERS).cast("int")
    totals = texts.groupBy("lang").agg(F.sum(passage_count)).take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different labels.")
    fractions = create_map(
        *[
            lit(item)
            for lang, total in totals
            for item in (lang, limit / len(totals) / total)
        ]
    )
    fraction = fractions.cast("map<string, double>")[col("lang")]

    def is_sampled(passage_index: Column) -> Column:
        return deterministic_uniform("content", passage_index) <= col("chance")

    passage = substring(
        "text", col("number") * _PASSAGE_CHARACTERS + 1, _PASSAGE_CHARACTERS
    )
    return (
        texts.withColumns({"content": xxhash64(lit(seed), "text"), "chance": fraction})
        .withColumn(
            "number", explode(F.filter(sequence(lit(0), passage_count - 1), is_sampled))
        )
        .select(
            deterministic_uniform("content", "number").alias("draw"),
            "lang",
            passage.alias("passage"),
        )
        .distinct()
        .orderBy("draw", "lang")
        .limit(limit)
        .toArrow()
    )


def _train(
    model: LanguageModel,
    features: Ragged,
    word_ids: np.ndarray,
    in_lexicon: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Maximize the log-likelihood with RMSProp, sampling new spliced sequences at each step.

    The gradient is the observed minus the expected feature counts.
    """
    weights = (model.feature_weights, model.lexicon_weights, model.transitions)
    squared_grads = [np.ones_like(param) for param in weights]
    for _ in range(steps):
        indices, is_sequence_start = _sample_spliced_sequences(len(labels), rng)
        batch_features, observed = (
            features.take(word_ids[indices]),
            np.eye(len(model.languages))[labels[indices]],
        )
        posterior = forward_backward(
            model.emissions(batch_features, in_lexicon[indices]),
            model.transitions,
            is_sequence_start,
        )
        errors, feature_to_word = observed - posterior.marginals, batch_features.owners
        gradients = (
            np.stack(
                [
                    np.bincount(
                        batch_features.items, error[feature_to_word], 2**_FEATURE_BITS
                    )
                    for error in errors.T
                ]
            ),
            in_lexicon[indices].T @ errors,
            observed[:-1].T @ (observed[1:] * ~is_sequence_start[1:, None])
            - posterior.transitions,
        )
        for param, squared_grad, gradient in zip(
            weights, squared_grads, gradients, strict=True
        ):
            squared_grad *= 0.9
            squared_grad += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(squared_grad + 1)


def _sample_spliced_sequences(
    word_count: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices for random segments of about 16 words, and a mask starting a sequence every four segments."""
    lengths = rng.geometric(1 / 16, _WORDS_PER_STEP // 16)
    indices = (
        concat_ranges(rng.integers(word_count, size=len(lengths)), lengths) % word_count
    )
    is_sequence_start = np.zeros(len(indices), bool)
    is_sequence_start[lengths_to_offsets(lengths)[:-1:4]] = True
    return indices, is_sequence_start


def _iter_prediction_blocks(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    """Yield blocks sized inversely to the language count, since each word needs one probability per language."""
    return iter_blocks(batches, size=8 * BLOCK_BYTES // max(4, len(model.languages)))


def _predict(model: LanguageModel, column: pa.Array) -> dict[str, pa.Array]:
    words, tokens = _tokenize_words(
        column if model.languages else pa.repeat("", len(column))
    )
    is_sequence_start = np.zeros(len(words.starts) + 1, bool)
    is_sequence_start[words.bounds] = True
    marginals = np.zeros((0, 1))
    if len(words.starts):
        vocabulary = Ragged.from_bytes(tokens.dictionary)
        emissions = model.emissions(
            _extract_features(vocabulary), model.listings(vocabulary)
        ).take(tokens.indices, axis=0)
        marginals = forward_backward(
            emissions, model.transitions, is_sequence_start[:-1]
        ).marginals

    languages = pa.array([*model.languages, UNDETERMINED])
    word_counts = np.diff(words.bounds)
    fractions = (
        Ragged(marginals, words.bounds).sums(np.float64)
        / np.maximum(word_counts, 1)[:, None]
    )
    return {
        "lang_pred": languages.take(
            np.where(word_counts > 0, fractions.argmax(axis=1), len(model.languages))
        ),
        "score": pa.array(np.minimum(fractions.max(axis=1), 1.0)),
        "spans": _build_language_spans(
            Ragged.from_bytes(column), words, marginals.argmax(axis=1), languages
        ),
    }


def _build_language_spans(
    texts: Ragged, words: Words, labels: np.ndarray, languages: pa.Array
) -> pa.ListArray:
    boundaries = np.union1d(words.bounds, np.flatnonzero(np.diff(labels)) + 1)
    offsets = np.searchsorted(boundaries, words.bounds)
    byte_offsets = words.starts[boundaries[:-1]], words.ends[boundaries[1:] - 1]
    fields = [
        languages.take(labels[boundaries[:-1]]),
        *byte_to_char_offsets(texts, parent_indices(offsets), *byte_offsets),
    ]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    )


def _tokenize_words(column: pa.Array) -> tuple[Words, pa.DictionaryArray]:
    """Split texts into alphabetic words and return their spans and dictionary-encoded lowercase tokens."""
    texts = Ragged.from_bytes(column)
    is_letter = classify_characters(texts.items, str.isalpha).view(bool)
    words = find_runs(texts, is_letter)
    letters = Ragged(
        ascii_lower(texts).items[is_letter],
        lengths_to_offsets(words.ends - words.starts),
    )
    tokens = letters.to_bytes().dictionary_encode()
    dictionary = pc.utf8_lower(tokens.dictionary.view(pa.string()))
    return words, pa.DictionaryArray.from_arrays(tokens.indices, dictionary)


def _extract_features(words: Ragged) -> Ragged:
    """Return each word's hashed affix and n-gram features. N-grams are truncated at the end of the word."""
    starts = words.bounds[:-1]
    ends = words.bounds[1:]
    lengths = words.lengths
    offsets = lengths_to_offsets(
        2 * len(_AFFIX_LENGTHS) + len(_NGRAM_LENGTHS) * lengths
    )
    templates = []
    for size in _AFFIX_LENGTHS:
        size = np.minimum(lengths, size)
        for affix_starts in (starts, ends - size):
            templates.append(
                (
                    offsets[:-1] + len(templates),
                    read_uint64_prefix(words.items, affix_starts, size),
                )
            )
    ngram_starts = np.arange(len(words.items))
    remaining = np.repeat(ends, lengths) - ngram_starts
    for i, size in enumerate(_NGRAM_LENGTHS, 1):
        indices = concat_ranges(offsets[1:] - i * lengths, lengths)
        templates.append(
            (
                indices,
                read_uint64_prefix(
                    words.items, ngram_starts, np.minimum(remaining, size)
                ),
            )
        )

    features = np.empty(offsets[-1], np.intp)
    for template_id, (indices, values) in enumerate(templates):
        features[indices] = splitmix64_finalize(
            values << np.uint64(8) | np.uint64(template_id)
        ) >> np.uint64(64 - _FEATURE_BITS)
    return Ragged(features, offsets)


def _hash_spellings(words: Ragged) -> np.ndarray:
    return hash_spans(words.items, words.bounds[:-1], words.bounds[1:])
