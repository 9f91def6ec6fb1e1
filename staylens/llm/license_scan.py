"""Detect license notices and license texts in documents by fuzzy matching, without a shuffle.

A template *matches* a span of text that is at most 25% longer than the template and contains the
required fraction of its word shingles. To avoid comparing every template with every span, texts are
split into windows with 50% overlap, and MinHash locality-sensitive hashing (LSH) retrieves candidate
templates for each window. Candidates are then verified against the actual words.

Templates are grouped by size, and each group uses windows at least twice as long as its longest
span, so every match is fully contained in some window. This gives a lower bound on the Jaccard
similarity of window and template, and the LSH bands are chosen to reach the required collision
probability at that bound.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort
from pyspark.sql.pandas.types import from_arrow_type

from staylens.distributed.tasks import register_pickle_by_value
from staylens.llm.arrays import (
    Ragged,
    iter_blocks,
    classify_characters,
    byte_to_char_offsets,
    hash_spans,
    ascii_lower,
    find_runs,
    splitmix64_finalize,
    hash_shingles,
)
from staylens.llm.documents import map_texts, select_texts
from staylens.llm.license_templates import COMMON_LICENSES

register_pickle_by_value(__name__)

_MAX_SPAN_RATIO = 1.25
_FILTER_BITS = 18
_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            ("license", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("containment", pa.float64()),
        ]
    )
)


class Bands(NamedTuple):
    """LSH banding parameters: ``count`` bands of ``rows`` MinHash values each."""

    count: int
    rows: int

    @classmethod
    def guaranteeing(
        cls, jaccard: float, miss_probability: float, max_hashes: int
    ) -> "Bands":
        """Choose bands with a false negative rate of at most ``miss_probability`` at similarity ``jaccard``.

        Uses the most rows per band that ``max_hashes`` hash functions allow, falling back to one row.
        """
        options = [
            cls(
                math.ceil(math.log(miss_probability) / math.log1p(-(jaccard**rows))),
                rows,
            )
            for rows in range(1, 9)
        ]
        return max(
            (bands for bands in options if bands.count * bands.rows <= max_hashes),
            default=options[0],
        )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = COMMON_LICENSES,
    min_containment: float = 0.8,
    shingle_words: int = 3,
    miss_probability: float = 1e-6,
    max_hashes: int = 128,
) -> DataFrame:
    """Return ``doc_id``, the sorted ``licenses`` and the ``matches`` for each row, including duplicate rows.

    Each match has a ``license``, zero-based ``start`` and exclusive ``end`` character offsets, and
    ``containment``, the fraction of the template's shingles found. Words are alphanumeric sequences
    with A-Z lowercased, so punctuation and line breaks are ignored. Matches that mostly overlap are
    resolved by highest containment, then longest span, then license name. Null or empty texts have
    no matches.

    ``templates`` maps each license to its template texts, each at least ``shingle_words`` words long.
    The false negative probability is at most ``miss_probability``, and there are no false positives.
    Texts are never truncated. Rows with a null id are dropped, other columns are ignored regardless
    of their names, and empty input returns an empty result.
    """
    index = TemplateIndex(
        templates, min_containment, shingle_words, miss_probability, max_hashes
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            matches = pa.array(index.matches(block["text"]), _MATCHES_TYPE)
            yield pa.record_batch({"doc_id": block["doc_id"], "matches": matches})

    matches_df = map_texts(
        select_texts(docs),
        scan_batches,
        f"doc_id bigint, matches {from_arrow_type(_MATCHES_TYPE).simpleString()}",
    )
    return matches_df.select(
        "doc_id",
        array_sort(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


class _ShingledTexts:
    """Word shingles for a batch of texts, indexed consecutively across the batch."""

    def __init__(self, column: pa.Array, width: int):
        self.texts = ascii_lower(Ragged.from_bytes(column))
        self.width = width
        self.words = find_runs(
            self.texts, classify_characters(self.texts.items, str.isalnum)
        )
        word_hashes = Ragged(
            hash_spans(self.texts.items, self.words.starts, self.words.ends),
            self.words.bounds,
        )
        hashes, self.bounds = hash_shingles(word_hashes, width)
        self.hashes = hashes.astype(np.uint32) | np.uint32(1)

    def words_of(self, text_index: int, start: int, stop: int) -> slice:
        """Return the slice of words covered by a text's shingles in ``[start, stop)``."""
        offset = self.words.bounds[text_index] - self.bounds[text_index]
        return slice(
            start + offset,
            min(stop + offset + self.width - 1, self.words.bounds[text_index + 1]),
        )

    def spelled(
        self, text_index: int, start: int, stop: int
    ) -> list[tuple[bytes, ...]]:
        """Return a text's shingles in ``[start, stop)`` as tuples of words."""
        word_slice = self.words_of(text_index, start, stop)
        data = self.texts.items.data
        words = [
            bytes(data[span])
            for span in map(
                slice, self.words.starts[word_slice], self.words.ends[word_slice]
            )
        ]
        return list(
            zip(*[words[offset:] for offset in range(self.width)], strict=False)
        )


class _Template(NamedTuple):
    license: str
    shingles: frozenset[tuple[bytes, ...]]
    hashes: np.ndarray
    needed: int
    stretch: int


class _Match(NamedTuple):
    containment: float
    license: str
    start: int
    stop: int


class _SizeGroup:
    """LSH buckets for the templates that share a window size of ``2 * stride`` shingles."""

    def __init__(
        self,
        stride: int,
        templates: list[_Template],
        miss_probability: float,
        max_hashes: int,
    ):
        min_jaccard = min(
            t.needed / (2 * stride + len(t.shingles) - t.needed) for t in templates
        )
        self.stride, self.templates = stride, templates
        self.bands = Bands.guaranteeing(min_jaccard, miss_probability, max_hashes)
        self.hash_count = self.bands.count * self.bands.rows
        self._buckets = defaultdict(list)
        self._may_be_key = np.zeros(2**_FILTER_BITS, bool)
        for template_index, template in enumerate(templates):
            signature = np.multiply.outer(
                _minhash_multipliers(self.hash_count), template.hashes
            ).min(axis=1)
            keys = _compute_band_keys(signature.reshape(self.bands).T)
            self._may_be_key[keys >> np.uint32(32 - _FILTER_BITS)] = True
            for band, key in enumerate(keys.tolist()):
                self._buckets[band << 32 | key].append(template_index)
        self._keys = np.array(list(self._buckets), np.int64)

    def likely(self, band: int, minhashes: list[np.ndarray]) -> np.ndarray:
        """Prefilter windows by band key and return a two-row array of window indices and their keys."""
        keys = _compute_band_keys(minhashes)
        windows = np.flatnonzero(
            self._may_be_key.take(keys >> np.uint32(32 - _FILTER_BITS))
        )
        return np.stack([windows, keys[windows].astype(np.int64) | band << 32])

    def retrieve(self, candidates: np.ndarray) -> Iterator[tuple[_Template, int, int]]:
        """Yield ``(template, start, stop)`` for each shingle range covered by a template's colliding windows."""
        windows_by_template = defaultdict(set)
        for window, key in candidates[:, np.isin(candidates[1], self._keys)].T.tolist():
            for template_index in self._buckets[key]:
                windows_by_template[template_index].add(window)
        for template_index, windows in windows_by_template.items():
            windows = np.sort(list(windows))
            for run in np.split(windows, np.flatnonzero(np.diff(windows) > 2) + 1):
                yield self.templates[template_index], run[0] * self.stride, (
                    run[-1] + 2
                ) * self.stride


class TemplateIndex:
    """MinHash LSH index of license templates. See :func:`scan_licenses` for the parameters."""

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        min_containment: float,
        width: int,
        miss_probability: float,
        max_hashes: int,
    ):
        if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "Containment and the miss probability must lie between 0 and 1."
            )
        self._width = width
        names = [name for name, texts in templates.items() for _ in texts]
        shingled = _ShingledTexts(
            pa.array(
                [text for texts in templates.values() for text in texts], pa.string()
            ),
            width,
        )
        by_stride = defaultdict(list)
        for i, (start, stop) in enumerate(pairwise(shingled.bounds.tolist())):
            shingles = frozenset(shingled.spelled(i, start, stop))
            if not shingles:
                raise ValueError(
                    f"A wording of {names[i]} has fewer than {width} words."
                )
            min_shingles = math.ceil(min_containment * len(shingles) - 1e-9)
            max_span = int((stop - start) * _MAX_SPAN_RATIO)
            template = _Template(
                names[i],
                shingles,
                np.unique(shingled.hashes[start:stop]),
                min_shingles,
                max_span,
            )
            by_stride[1 << (max_span - 1).bit_length()].append(template)
        self.groups = [
            _SizeGroup(stride, by_stride[stride], miss_probability, max_hashes)
            for stride in sorted(by_stride)
        ]

    def matches(self, column: pa.Array) -> list[list[tuple]]:
        """Return the matches for each text, sorted by start offset."""
        block = _ShingledTexts(column, self._width)
        matches_by_text = defaultdict(list)
        for template, start, stop in self._candidates(block.hashes):
            first, last = np.searchsorted(
                block.bounds[1:-1], [start, stop - 1], "right"
            )
            for text_index in range(first, last + 1):
                begin = max(start, block.bounds[text_index])
                end = min(stop, block.bounds[text_index + 1])
                span_hashes = block.hashes[begin:end]
                nearest = template.hashes.take(
                    template.hashes.searchsorted(span_hashes), mode="clip"
                )
                if np.count_nonzero(nearest == span_hashes) >= template.needed:
                    matches_by_text[text_index] += _verified(
                        template, block.spelled(text_index, begin, end), begin
                    )

        best_matches = [
            (text_index, match)
            for text_index, matches in matches_by_text.items()
            for match in _drop_overlapping_matches(matches)
        ]
        word_slices = [
            block.words_of(text_index, match.start, match.stop)
            for text_index, match in best_matches
        ]
        byte_offsets = (
            block.words.starts[[s.start for s in word_slices]],
            block.words.ends[[s.stop - 1 for s in word_slices]],
        )
        results = [[] for _ in range(len(column))]
        char_offsets = byte_to_char_offsets(
            block.texts,
            np.array([text_index for text_index, _ in best_matches], int),
            *byte_offsets,
        )
        for (text_index, match), start, end in zip(
            best_matches, *char_offsets, strict=True
        ):
            results[text_index].append((match.license, start, end, match.containment))
        return results

    def _candidates(self, hashes: np.ndarray) -> Iterator[tuple[_Template, int, int]]:
        """Yield LSH candidates for a block. Windows may cross text boundaries; the Jaccard bound still holds."""
        if not self.groups:
            return
        max_stride = self.groups[-1].stride
        padded = np.pad(
            hashes, (0, max_stride + -len(hashes) % max_stride), constant_values=1
        )
        band_rows = defaultdict(list)
        candidates = defaultdict(list)
        for hash_index, multiplier in enumerate(
            _minhash_multipliers(max(group.hash_count for group in self.groups))
        ):
            minhashes = padded * multiplier
            for group in (
                group for group in self.groups if hash_index < group.hash_count
            ):
                while len(minhashes) * group.stride > len(padded):
                    minhashes = np.minimum(minhashes[0::2], minhashes[1::2])
                band_rows[group].append(np.minimum(minhashes[:-1], minhashes[1:]))
                if len(band_rows[group]) == group.bands.rows:
                    candidates[group].append(
                        group.likely(
                            hash_index // group.bands.rows, band_rows.pop(group)
                        )
                    )
        for group in self.groups:
            yield from group.retrieve(np.hstack(candidates[group]))


def _verified(
    template: _Template, shingles: list[tuple[bytes, ...]], offset: int
) -> Iterator[_Match]:
    """Slide a window over the shingles and yield a trimmed match wherever it meets the containment threshold."""
    hits = [
        (position, shingle)
        for position, shingle in enumerate(shingles, offset)
        if shingle in template.shingles
    ]
    counts, left = Counter(), 0
    for position, shingle in hits:
        counts[shingle] += 1
        while hits[left][0] <= position - template.stretch or counts[hits[left][1]] > 1:
            counts[hits[left][1]] -= 1
            if not counts[hits[left][1]]:
                del counts[hits[left][1]]
            left += 1
        if len(counts) >= template.needed:
            yield _Match(
                len(counts) / len(template.shingles),
                template.license,
                hits[left][0],
                position + 1,
            )


def _drop_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    best_matches, covered = [], set()
    for match in sorted(
        matches, key=lambda m: (-m.containment, m.start - m.stop, m.license, m.start)
    ):
        positions = range(match.start, match.stop)
        if 2 * len(covered.intersection(positions)) < len(positions):
            best_matches.append(match)
            covered.update(positions)
    return sorted(best_matches, key=lambda m: m.start)


def _minhash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers, each defining a different permutation of the 32-bit hash space."""
    return splitmix64_finalize(np.arange(1, count + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)


def _compute_band_keys(rows: Sequence[np.ndarray]) -> np.ndarray:
    keys = np.uint32(0)
    for row in rows:
        keys = (keys + row) * np.uint32(0x9E3779B1)
    return keys
