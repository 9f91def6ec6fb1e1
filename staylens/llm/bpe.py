"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary. No shuffle is required.

Each task pre-tokenizes a block of texts into pieces, looks them up in its cache, and applies BPE
merges to the deduplicated cache misses in a single batch.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.distributed.tasks import register_pickle_by_value
from staylens.llm.arrays import (
    Ragged,
    iter_blocks,
    lengths_to_offsets,
    read_uint64_prefix,
    concat_ranges,
)
from staylens.llm.documents import map_texts, select_texts
from staylens.llm.pretokenizer import find_piece_starts

register_pickle_by_value(__name__)

_CACHE_BYTES = 48 * 2**20
# A piece of up to this many bytes can be packed, with its length, into two 64-bit integers.
_MAX_CACHED_PIECE_BYTES = 15
_NO_MERGE = 2**31 - 1
# Vectorized merging takes one array pass per merge, so a heap is faster for longer pieces.
_MAX_VECTORIZED_PIECE_BYTES = 48


class Vocabulary:
    """A BPE vocabulary of byte strings and their ranks. A rank is both the token id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "A vocabulary needs every single byte, and ranks that count from 0 without gaps."
            )
        self.size = len(ranks)
        self.tokens = Ragged.from_bytes(
            pa.array(sorted(ranks, key=ranks.get), pa.binary())
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] * self.size + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs = np.array(list(merges), np.int64)
        self.merged = np.array([*merges.values(), _NO_MERGE], np.int32)

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a local ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each list of token ids to bytes."""
        if len(ids.items) and not 0 <= ids.items.min() <= ids.items.max() < self.size:
            raise ValueError(f"Token ids must lie between 0 and {self.size - 1}.")
        token_bytes = Ragged.from_bytes(self.tokens.to_bytes().take(ids.items))
        return Ragged(token_bytes.items, token_bytes.bounds[ids.bounds])


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    with_offsets: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` for every row, including duplicates. No special tokens are used.

    ``with_offsets`` adds ``offsets``, the starting byte offset of each token in the UTF-8 text.
    ``with_decoded`` adds the output of :func:`decode` without needing a second Python worker per task.
    Null or empty texts produce no tokens. When pairs have the same rank, the leftmost is merged first.
    Texts are never truncated. Rows with a null id are dropped, other columns are ignored
    regardless of name, and empty input produces an empty result.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for block in iter_blocks(batches):
            texts = Ragged.from_bytes(block["text"])
            ids = encoder.encode(texts)
            columns = {"doc_id": block["doc_id"], "ids": ids.to_lists()}
            if with_offsets:
                starts = (
                    lengths_to_offsets(vocabulary.tokens.lengths[ids.items])[:-1]
                    - texts.bounds[ids.owners]
                )
                columns["offsets"] = Ragged(
                    starts.astype(np.int32), ids.bounds
                ).to_lists()
            if with_decoded:
                columns["decoded"] = vocabulary.decode(ids).to_bytes()
            yield pa.record_batch(columns)

    schema = (
        "doc_id bigint, ids array<int>"
        + ", offsets array<int>" * with_offsets
        + ", decoded binary" * with_decoded
    )
    return map_texts(select_texts(docs), encode_batches, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes for every row. Cast ``decoded`` to get a string.

    The output is binary because a slice of ids may end in the middle of a character. A null list
    decodes to empty bytes. A null or out-of-vocabulary token id raises an error.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "ids", 2**18):
            yield block.append_column(
                "decoded", vocabulary.decode(Ragged.from_lists(block["ids"])).to_bytes()
            )

    ids_df = encoded_df.selectExpr("CAST(doc_id AS bigint)", "CAST(ids AS array<int>)")
    return ids_df.mapInArrow(
        decode_batches, "doc_id bigint, ids array<int>, decoded binary"
    )


class _PieceCache:
    """A direct-mapped cache of token ids per piece. Slots store the piece's bytes, so there are no false hits.

    All ids are stored in ``pool``. A *span* packs a piece's pool offset (upper 32 bits) and token count.
    """

    def __init__(self):
        self._bits = (_CACHE_BYTES // 64).bit_length() - 1
        self._slots = np.zeros((2**self._bits, 4), np.int64)
        self.pool = np.empty(_CACHE_BYTES // 8, np.int32)
        self._used = 0

    def make_room(self, num_ids: int) -> None:
        """Clear the cache and reallocate the pool if ``num_ids`` more ids would not fit."""
        if self._used + num_ids > len(self.pool):
            self._slots[:] = self._used = 0
            self.pool = np.empty(max(num_ids, _CACHE_BYTES // 8), np.int32)

    def spans(self, pieces: Ragged) -> np.ndarray:
        """Return the span of each piece, or 0 on a cache miss."""
        slots, head, tail = self._keys(pieces)
        entries = self._slots.take(slots, axis=0)
        return entries[:, 2] * ((entries[:, 0] == head) & (entries[:, 1] == tail))

    def add(self, pieces: Ragged, ids: Ragged) -> np.ndarray:
        """Append the ids of distinct pieces to the pool and return their spans. Short pieces overwrite their slots."""
        spans = ids.bounds[:-1] + self._used << 32 | ids.lengths
        self.pool[self._used : self._used + len(ids.items)] = ids.items
        self._used += len(ids.items)
        (slots, head, tail), is_cacheable = (
            self._keys(pieces),
            pieces.lengths <= _MAX_CACHED_PIECE_BYTES,
        )
        self._slots[slots[is_cacheable], :3] = np.column_stack([head, tail, spans])[
            is_cacheable
        ]
        return spans

    def _keys(self, pieces: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = pieces.bounds[:-1]
        lengths = np.minimum(pieces.lengths, _MAX_CACHED_PIECE_BYTES + 1)
        head = read_uint64_prefix(pieces.items, starts, lengths)
        tail = lengths.astype(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        tail[long_idx] |= read_uint64_prefix(
            pieces.items, starts[long_idx] + 8, lengths[long_idx] - 8
        ) << np.uint64(8)
        hashes = head * np.uint64(0x9E3779B97F4A7C15) + tail * np.uint64(
            0xBF58476D1CE4E5B9
        )
        return tuple(
            part.view(np.int64)
            for part in (hashes >> np.uint64(64 - self._bits), head, tail)
        )


class Encoder:
    """A per-task BPE encoder that caches the token ids of merged pieces across blocks."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._cache = _PieceCache()
        self._pairs = pd.Index(vocabulary.pairs)
        self._rank_of_pair = dict(
            zip(vocabulary.pairs.tolist(), vocabulary.merged[:-1].tolist(), strict=True)
        )
        self._rank_of_bytes = self._ranks(
            np.repeat(vocabulary.byte_ids, 256), np.tile(vocabulary.byte_ids, 256)
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        starts = find_piece_starts(texts)
        pieces = Ragged(texts.items, np.append(starts, len(texts.items)))
        self._cache.make_room(len(texts.items))
        spans = self._cache.spans(pieces)
        miss_idx = np.flatnonzero(spans == 0)
        misses = pieces.to_bytes().take(miss_idx).dictionary_encode()
        distinct_pieces = Ragged.from_bytes(misses.dictionary)
        spans[miss_idx] = self._cache.add(
            distinct_pieces, self._merge(distinct_pieces)
        )[misses.indices.to_numpy()]
        token_counts = spans & 0xFFFFFFFF
        tokens_per_text = Ragged(
            token_counts, np.searchsorted(starts, texts.bounds)
        ).sums(np.int64)
        return Ragged(
            self._cache.pool.take(concat_ranges(spans >> 32, token_counts)),
            lengths_to_offsets(tokens_per_text),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._vocabulary.merged[
            self._pairs.get_indexer(
                left.astype(np.int64) * self._vocabulary.size + right
            )
        ]

    def _merge(self, pieces: Ragged) -> Ragged:
        """Merge each piece's lowest-ranked pair until none remain. Consumed tokens are marked -1, then dropped."""
        ids = self._vocabulary.byte_ids[pieces.items]
        is_long = pieces.lengths > _MAX_VECTORIZED_PIECE_BYTES
        ranks = self._rank_of_bytes.take(
            pieces.items.astype(np.int64) << 8 | np.roll(pieces.items, -1)
        )
        self._merge_in_step(
            ids,
            ranks.astype(np.int64),
            pieces.bounds[:-1][~is_long],
            pieces.lengths[~is_long],
        )
        for piece_idx in np.flatnonzero(is_long):
            span = slice(*pieces.bounds[piece_idx : piece_idx + 2])
            ids[span] = self._merge_by_heap(ids[span].tolist())
        return Ragged(ids, pieces.bounds).where(ids >= 0)

    def _merge_in_step(
        self,
        ids: np.ndarray,
        ranks: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Merge in place, one pair per unfinished piece per pass. ``ranks`` holds the rank of each adjacent pair."""
        positions = concat_ranges(starts, lengths)
        bounds = lengths_to_offsets(lengths)
        while len(lengths):
            ranks[positions[bounds[1:] - 1]] = _NO_MERGE
            best = np.minimum.reduceat(
                ranks[positions] << 32 | np.arange(len(positions)), bounds[:-1]
            )
            can_merge = best >> 32 != _NO_MERGE
            left = best[can_merge] & 0xFFFFFFFF
            is_active = np.repeat(can_merge, lengths)
            ids[positions[left]], ids[positions[left + 1]], is_active[left + 1] = (
                best[can_merge] >> 32,
                -1,
                False,
            )

            left -= bounds[:-1][can_merge]
            positions = positions[is_active]
            lengths = lengths[can_merge] - 1
            bounds = lengths_to_offsets(lengths)
            changed = np.concatenate([left + bounds[:-1] - 1, left + bounds[:-1]])
            ranks[positions[changed]] = self._ranks(
                ids[positions[changed]], ids[positions.take(changed + 1, mode="clip")]
            )

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to a single piece in O(n log n) time, using a heap and a linked list."""
        end = len(ids)
        next_idx = list(range(1, end + 1))
        prev_idx = list(range(-1, end))

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or ids[left] < 0 or next_idx[left] == end:
                return None
            return self._rank_of_pair.get(
                ids[left] * self._vocabulary.size + ids[next_idx[left]]
            )

        heap = sorted(
            rank * end + left
            for left in range(end)
            if (rank := get_pair_rank(left)) is not None
        )
        while heap:
            rank, left = divmod(heapq.heappop(heap), end)
            if rank != get_pair_rank(left):
                continue
            right = next_idx[left]
            ids[left], ids[right] = rank, -1
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for changed in (prev_idx[left], left):
                if (rank := get_pair_rank(changed)) is not None:
                    heapq.heappush(heap, rank * end + changed)
        return ids
