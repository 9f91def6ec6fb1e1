"""Score texts with a causal self-attention language model trained on the same corpus.

Texts are tokenized once and their subword ids are written to shared storage. Training runs for one
epoch, split into a few phases. In each phase, all tasks start from the same weights and run Adam on
their partition of the phase's documents, then Spark averages the resulting weights. Early phases are
short to keep the embedding spaces aligned across tasks. The long final phase trains only the output
layer, which is a convex problem and therefore well suited to parameter averaging.
Failed tasks can simply be retried, and the driver collects only one copy of the weights per phase.
"""

import copy
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from staylens.distributed.joins import skew_join
from staylens.distributed.tasks import register_pickle_by_value, sum_over_partitions
from staylens.llm.arrays import Ragged, iter_blocks
from staylens.llm.attention import (
    Architecture,
    AttentionModel,
    Windows,
    build_context_windows,
)
from staylens.llm.bpe import Encoder, Vocabulary
from staylens.llm.documents import map_texts, select_texts
from staylens.llm.unigram import unigram_scores
from staylens.scratch import new_intermediate_path

register_pickle_by_value(__name__)

_HELD_OUT = -1
_TOKENS_PER_BATCH = 8192
_LEARNING_RATE = 0.05
_LR_DECAY_STEPS = 100
# In a task's running average, the parameters after step n are weighted by roughly n to this power.
_WEIGHT_AVERAGING_RECENCY = 10


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    architecture: Architecture = Architecture(),
    overlap: int = 4,
    phases: Sequence[int] = (1, 3, 4, 24),
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, the unigram baseline, ``score``, ``n_subwords`` and ``perplexity`` per row.

    ``score`` is the log10 probability of the text's subwords and its end-of-sequence (EOS) token,
    which is included in ``n_subwords``. Each token is scored once, with at least ``overlap`` tokens
    of context where available. The word-level baseline columns come from
    :func:`staylens.llm.unigram.unigram_scores`.

    Both models are trained on all rows where ``held_out`` is not true; ``phases`` gives the relative
    sizes of the training phases. A null or empty text is scored on its EOS token alone. Duplicate rows
    each count in training and get the same score. Without training data, the subword distribution is
    roughly uniform. The weights, and therefore the scores, vary slightly with the input file layout.
    Texts are never truncated. Rows with a null id are dropped, other columns are ignored regardless
    of their names, and empty input returns an empty result.
    """
    if not 0 <= overlap < architecture.context:
        raise ValueError("The overlap must be shorter than the context.")
    texts = select_texts(docs, lit(held_out).eqNullSafe(True).alias("held_out"))
    corpus = _EncodedCorpus(texts, vocabulary, phases, seed)
    token_bytes = [*vocabulary.tokens.to_bytes().to_pylist(), b""]
    model = AttentionModel(token_bytes, corpus.token_counts(), architecture, seed)
    for phase in range(len(phases)):
        corpus.train(model, phase, outputs_only=0 < phase == len(phases) - 1)

    scored_df = skew_join(
        corpus.scores(model, overlap), unigram_scores(texts), ["doc_id", "version"]
    )
    perplexity = F.pow(10.0, -col("score") / col("n_subwords")).alias("perplexity")
    baseline_cols = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scored_df.select(
        "doc_id", "held_out", *baseline_cols, "score", "n_subwords", perplexity
    )


class _EncodedCorpus:
    """Subword ids for all texts, stored as Parquet partitioned by training phase. The EOS id is ``vocabulary.size``."""

    def __init__(
        self, texts: DataFrame, vocabulary: Vocabulary, phases: Sequence[int], seed: int
    ):
        self._end, self._seed = vocabulary.size, seed

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = Encoder(vocabulary)
            for block in iter_blocks(batches):
                ids = encoder.encode(Ragged.from_bytes(block["text"]))
                packed = Ragged(
                    ids.items.astype(np.min_scalar_type(vocabulary.size)), ids.bounds
                ).to_bytes()
                yield block.drop_columns("text").append_column("ids", packed)

        phase_by_bucket = lit(
            [phase for phase, weight in enumerate(phases) for _ in range(weight)]
        )
        assigned_phase = phase_by_bucket[pmod(F.hash(lit(seed), "doc_id"), sum(phases))]
        phase = when(col("held_out"), _HELD_OUT).otherwise(assigned_phase)
        schema = "doc_id bigint, version bigint, phase int, ids binary"
        path = new_intermediate_path(texts.sparkSession)
        df = texts.select(
            "doc_id", xxhash64("text").alias("version"), phase.alias("phase"), "text"
        )
        map_texts(df, encode_batches, schema).write.partitionBy("phase").parquet(path)
        self._rows = texts.sparkSession.read.schema(schema).parquet(path)

    def token_counts(self) -> np.ndarray:
        """Count the occurrences of each token id in the training texts."""
        eos_id = self._end

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            counts = np.zeros(eos_id + 1)
            for block in iter_blocks(batches, "ids"):
                counts += np.bincount(
                    _unpack_token_ids(block, eos_id).items, minlength=eos_id + 1
                )
                counts[eos_id] += block.num_rows
            return counts

        return sum_over_partitions(
            self._rows.where(col("phase") != _HELD_OUT).select("ids"),
            count_tokens,
            (eos_id + 1,),
        )

    def train(self, model: AttentionModel, phase: int, outputs_only: bool) -> None:
        """Train one phase and set the model's parameters to the mean across tasks, weighted by token count."""
        eos_id, seed = self._end, self._seed

        def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            local_model = copy.deepcopy(model)
            token_count = _train_with_adam(
                local_model,
                _iter_training_batches(batches, eos_id, local_model.context, seed),
                outputs_only,
            )
            return token_count * np.append(local_model.parameters, 1.0)

        phase_df = self._rows.where(col("phase") == phase).select("ids")
        sums = sum_over_partitions(
            phase_df, train_partition, (len(model.parameters) + 1,)
        )
        if sums[-1]:
            model.parameters = (sums[:-1] / sums[-1]).astype(np.float32)

    def scores(self, model: AttentionModel, overlap: int) -> DataFrame:
        """Return ``doc_id``, ``version``, ``held_out``, ``n_subwords`` and ``score`` for each row."""
        eos_id, context_length = self._end, model.context
        batch_size = max(1, _TOKENS_PER_BATCH // context_length)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches, "ids"):
                ids = _unpack_token_ids(block, eos_id)
                windows = build_context_windows(ids, eos_id, context_length, overlap)
                window_log_probs = [
                    model.log_probabilities(
                        windows.take(slice(start, start + batch_size))
                    ).sum(axis=1)
                    for start in range(0, len(windows.owners), batch_size)
                ]
                score = np.bincount(
                    windows.owners, np.concatenate(window_log_probs)
                ) / np.log(10)
                block = block.drop_columns("ids").append_column(
                    "n_subwords", pa.array(ids.lengths + 1)
                )
                yield block.append_column("score", pa.array(score))

        df = self._rows.select(
            "doc_id", "version", (col("phase") == _HELD_OUT).alias("held_out"), "ids"
        )
        return df.mapInArrow(
            score_batches,
            f"{df.drop('ids').schema.toDDL()}, n_subwords bigint, score double",
        )


def _train_with_adam(
    model: AttentionModel, batches: Iterator[Windows], outputs_only: bool
) -> int:
    """Run one Adam step per batch with learning rate decay, and return the number of training tokens.

    The final parameters are a recency-weighted average over steps, which reduces per-step noise.
    """
    token_count = 0
    first_moment = 0.0
    second_moment = 0.0
    avg_params = model.parameters.copy()
    for step, windows in enumerate(batches, 1):
        gradient = model.gradient(windows, outputs_only)
        # The epsilon terms keep the moments of unused weights from decaying into slow subnormal floats.
        first_moment = 0.9 * first_moment + 0.1 * (gradient + 1e-20)
        second_moment = 0.99 * second_moment + 0.01 * (gradient * gradient + 1e-12)
        learning_rate = _LEARNING_RATE * math.sqrt(
            (1 - 0.99**step) / (1 + step / _LR_DECAY_STEPS)
        )
        trainable = slice(len(gradient))
        model.parameters[trainable] -= (
            learning_rate * first_moment / np.sqrt(second_moment)
        )
        avg_params[trainable] += (
            model.parameters[trainable] - avg_params[trainable]
        ) * ((1 + _WEIGHT_AVERAGING_RECENCY) / (step + _WEIGHT_AVERAGING_RECENCY))
        token_count += np.count_nonzero(windows.scored)
    model.parameters = avg_params
    return token_count


def _iter_training_batches(
    batches: Iterator[pa.RecordBatch], eos_id: int, context_length: int, seed: int
) -> Iterator[Windows]:
    """Yield mini-batches of a task's windows, shuffled within blocks. Batch size ramps up for more early steps."""
    rng = np.random.default_rng(seed)
    batch_tokens = 128
    for block in iter_blocks(batches, "ids"):
        windows = build_context_windows(
            _unpack_token_ids(block, eos_id), eos_id, context_length, overlap=0
        )
        remaining_indices = rng.permutation(len(windows.owners))
        while len(remaining_indices):
            batch_indices, remaining_indices = np.split(
                remaining_indices, [max(1, batch_tokens // context_length)]
            )
            batch_tokens = min(batch_tokens + 16, _TOKENS_PER_BATCH)
            yield windows.take(batch_indices)


def _unpack_token_ids(block: pa.RecordBatch, eos_id: int) -> Ragged:
    return Ragged.from_bytes(block["ids"], np.min_scalar_type(eos_id))
