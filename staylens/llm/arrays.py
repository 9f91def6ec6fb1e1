"""Vectorized text operations on flat NumPy arrays, so tasks process 1 MB blocks rather than single words.

A ragged array is stored as a flat ``items`` array and the list offsets in ``bounds``: list ``i``
is ``items[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from staylens.distributed.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_BYTES = 2**20

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Ragged(NamedTuple):
    """Variable-length lists, such as the UTF-8 bytes or token IDs of a batch of texts."""

    items: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_bytes(cls, values: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """Create a zero-copy view of an Arrow string or binary array as lists of ``dtype``."""
        _, offsets_buffer, data_buffer = (
            values := values.cast(pa.large_binary())
        ).buffers()
        bounds = np.frombuffer(offsets_buffer, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        items = np.frombuffer(data_buffer or b"", np.uint8)[
            bounds[0] : bounds[-1]
        ].view(dtype)
        return cls(items, (bounds - bounds[0]) // items.itemsize)

    @classmethod
    def from_lists(cls, values: pa.ListArray) -> "Ragged":
        """Convert a numeric Arrow list array. Null lists become empty, and null elements become NaN."""
        lengths = values.value_lengths().fill_null(0).to_numpy()
        return cls(
            values.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each item's parent list."""
        return parent_indices(self.bounds)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the lists at ``indices``, in that order."""
        lengths = self.lengths[indices]
        return Ragged(
            self.items[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the items within each list by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Ragged(self.items[indices], np.searchsorted(indices, self.bounds))

    def sums(self, dtype: type) -> np.ndarray:
        """Return the sum of each list."""
        totals = np.zeros((len(self.bounds) - 1, *self.items.shape[1:]), dtype)
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            self.items, self.bounds[:-1][is_nonempty], dtype=dtype
        )
        return totals

    def to_bytes(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array with one value per list. Inverse of :meth:`from_bytes`."""
        offsets = pa.array(self.bounds * self.items.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.items)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.items)


class Words(NamedTuple):
    """Start and end byte offsets of words, with ``bounds`` grouping the words by text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``size`` bytes or list items in ``column``, or a single oversized value."""
    for batch in batches:
        to_ragged = (
            Ragged.from_lists
            if pa.types.is_list(batch[column].type)
            else Ragged.from_bytes
        )
        bounds, start = to_ragged(batch[column]).bounds, 0
        while start < batch.num_rows:
            stop = max(
                start + 1, np.searchsorted(bounds, bounds[start] + size, "right") - 1
            )
            yield batch.slice(start, stop - start)
            start = stop


def concat_in_chunks(
    arrays: Iterable[np.ndarray], chunk_size: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays along their last axis into chunks of about ``chunk_size`` items."""
    buffer, buffered_size = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_size += array.shape[-1]
        if buffered_size >= chunk_size:
            yield np.concatenate(buffer, axis=-1)
            buffer, buffered_size = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=-1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each item's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def ascii_lower(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters in each text."""
    is_upper = texts.items - np.uint8(ord("A")) < 26
    return Ragged(texts.items + is_upper.view(np.uint8) * np.uint8(32), texts.bounds)


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def translate_bytes(data: np.ndarray, table: Iterable[int]) -> np.ndarray:
    """Map bytes through a lookup table of up to 256 entries. Several times faster than NumPy indexing."""
    return np.frombuffer(
        bytearray(data).translate(bytes(table).ljust(256, b"\0")), np.uint8
    )


def classify_characters(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return the character class of each UTF-8 byte, calling ``classify`` once per distinct character."""
    byte_table = [classify(chr(code)) for code in range(128)] + [
        classify("\N{REPLACEMENT CHARACTER}")
    ] * 128
    classes = translate_bytes(np.append(data, np.zeros(3, np.uint8)), byte_table)
    lead_indices = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
    codes = data[lead_indices] & (0x7F >> widths)
    for offset in (1, 2, 3):
        codes = np.where(
            offset < widths,
            codes << 6 | data.take(lead_indices + offset, mode="clip") & 0x3F,
            codes,
        )
    unique_codes, inverse = np.unique(np.minimum(codes, 0x10FFFF), return_inverse=True)
    multibyte_classes = np.array(
        [classify(chr(code)) for code in unique_codes], np.uint8
    )[inverse]
    classes[concat_ranges(lead_indices, widths)] = np.repeat(multibyte_classes, widths)
    return classes[: len(data)]


def byte_to_char_offsets(
    texts: Ragged, text_indices: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert byte offsets within a block to character offsets within the texts at ``text_indices``."""
    skipped = np.flatnonzero(is_continuation_byte(texts.items))
    starts = texts.bounds[text_indices]
    return [
        pos
        - starts
        - (np.searchsorted(skipped, pos) - np.searchsorted(skipped, starts))
        for pos in byte_offsets
    ]


def find_runs(texts: Ragged, mask: np.ndarray) -> Words:
    """Find contiguous runs of bytes where ``mask`` is true. Runs never cross text boundaries."""
    is_boundary = np.zeros(len(mask) + 1, bool)
    np.not_equal(mask[1:], mask[:-1], out=is_boundary[1:-1])
    is_boundary[texts.bounds] = True
    offsets = np.flatnonzero(is_boundary)
    run_indices = np.flatnonzero(mask[offsets[:-1]])
    return Words(
        offsets[run_indices],
        offsets[run_indices + 1],
        np.searchsorted(offsets[run_indices], texts.bounds),
    )


def hash_words(texts: Ragged) -> Ragged:
    """Split texts on ASCII whitespace and compute a 64-bit hash of each word, ignoring ASCII case."""
    words = find_runs(
        texts, (texts.items != ord(" ")) & (texts.items - np.uint8(ord("\t")) > 4)
    )
    return Ragged(
        hash_spans(ascii_lower(texts).items, words.starts, words.ends), words.bounds
    )


def read_uint64_prefix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to the first eight bytes of each span as a little-endian uint64."""
    padded = np.append(data, np.zeros(8, np.uint8))
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    lengths = ends - starts
    hashes = (
        splitmix64_finalize(read_uint64_prefix(data, starts, lengths))
        + lengths.astype(np.uint64) * _GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, counts)
    chunks = read_uint64_prefix(
        data,
        np.repeat(starts[long_spans], counts) + offsets,
        np.repeat(lengths[long_spans], counts) - offsets,
    )
    chunk_hashes = splitmix64_finalize(
        splitmix64_finalize(chunks) + offsets.astype(np.uint64) * _GOLDEN_GAMMA
    )
    hashes[long_spans] += np.add.reduceat(chunk_hashes, lengths_to_offsets(counts)[:-1])
    return splitmix64_finalize(hashes)


def hash_shingles(word_hashes: Ragged, width: int) -> Ragged:
    """Hash each shingle of ``width`` words. A shorter text yields one hash of all its words, or none if empty."""
    shingle_counts = np.where(
        word_hashes.lengths > 0, np.maximum(word_hashes.lengths - width + 1, 1), 0
    )
    starts = word_hashes.bounds[:-1] + width * np.arange(len(shingle_counts))
    padded = np.zeros(
        len(word_hashes.items) + width * (len(shingle_counts) + 1), np.uint64
    )
    padded[concat_ranges(starts, word_hashes.lengths)] = word_hashes.items
    hashes = padded[:-width].copy()
    for offset in range(1, width):
        hashes *= _GOLDEN_GAMMA
        hashes += padded[offset : offset - width]
    return Ragged(
        splitmix64_finalize(hashes[concat_ranges(starts, shingle_counts)]),
        lengths_to_offsets(shingle_counts),
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
