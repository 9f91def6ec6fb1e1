"""Exact Jaccard similarity self-join on word n-gram sets, using vertical partitioning.

N-grams are ordered by their 64-bit hash, and the hash space is range-partitioned into *fragments*.
Each set is stored as one segment per fragment. The overlap of two sets is counted per fragment and
then summed per pair, so no task needs a full set or a full group of sets.

Overlap is computed only for candidate pairs. None of these pruning steps causes false negatives:

1. A set with too many n-grams unique to its document cannot match. The first fragments are enough
   to prune most documents, so their remaining n-grams are never shuffled.
2. Identical sets are deduplicated and represented by their lowest id.
3. With n-grams ordered rarest first, matching sets must share an n-gram in their short prefixes
   (prefix filter), have enough n-grams remaining from that position (positional filter), and differ
   in few bits of a parity bitmap (bitmap filter).
4. When grouping, sets that share a prefix n-gram are first compared with a single pivot. Only sets
   still in different groups are then compared, avoiding all-pairs comparison of near-duplicates.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    length,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from staylens.distributed.components import connected_components
from staylens.distributed.joins import skew_join
from staylens.distributed.tasks import register_pickle_by_value
from staylens.llm.arrays import (
    Ragged,
    iter_blocks,
    lengths_to_offsets,
    concat_in_chunks,
    concat_ranges,
    splitmix64_finalize,
    hash_shingles,
    hash_words,
)
from staylens.llm.documents import drop_null_ids, join_by_id, map_texts, select_texts
from staylens.scratch import checkpoint, materialize_with_metrics, stored_copy

register_pickle_by_value(__name__)

# The first filter scans just enough of the hash space to prune sets with this fraction of unique n-grams.
_UNIQUE_SHARE_THRESHOLD = 0.65
_GRAMS_PER_RANGE = 250_000
_GRAMS_IN_MEMORY = 1_000_000
_SETS_PER_SALT = 256
_BITMAP_WORDS = 8
_INDEX_SCHEMA = """id bigint, size bigint, unique bigint, bits array<bigint>, prefix array<bigint>,
    segments array<array<bigint>>"""


def find_near_duplicate_groups(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, num_fragments: int = 8
) -> DataFrame:
    """Return one row per id with ``doc_id``, the n-gram set size ``n_shingles``, and ``component_id``.

    Each set holds the distinct n-grams of ``words`` words, with A-Z lowercased; a shorter text is one
    n-gram. Documents match if their Jaccard similarity is at least ``threshold``, and ``component_id``
    is the lowest id in the connected component. A null or blank text has an empty set and never matches.
    Rows with the same id are treated as one document, represented by the row with the largest set.
    Texts are never truncated. Rows with a null id are dropped, other columns are ignored
    regardless of name, and empty input produces an empty result.
    """
    return JaccardJoin(docs, words, threshold, num_fragments).groups().drop("n_rows")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest id in each group from :func:`find_near_duplicate_groups`, with all columns.

    If several rows have that id, the one with the longest text is kept.
    """
    groups, _ = stored_copy(JaccardJoin(docs, words, threshold).groups())
    is_canonical = col("doc_id") == col("component_id")
    has_duplicate_id = col("n_rows") > 1
    deduped = join_by_id(
        drop_null_ids(docs),
        groups.where(~is_canonical | has_duplicate_id).select("doc_id"),
        "left_anti",
    )
    duplicate_ids = groups.where(is_canonical & has_duplicate_id).select("doc_id")
    if duplicate_ids.isEmpty():
        return deduped
    duplicate_rows = join_by_id(docs, duplicate_ids, "left_semi").select(
        "doc_id", "text", struct("*").alias("row")
    )
    longest_row = max_by("row", struct(length("text"), "text")).alias("row")
    return deduped.union(
        duplicate_rows.groupBy("doc_id").agg(longest_row).select("row.*")
    )


class JaccardJoin:
    """A Jaccard self-join over one corpus. The constructor scans the texts and materializes the candidate sets.

    ``members`` has ``doc_id``, ``n_shingles``, ``n_rows`` and ``class_id``, the lowest id with an identical set.
    """

    def __init__(
        self,
        docs: DataFrame,
        words: int = 5,
        threshold: float = 0.8,
        num_fragments: int = 8,
    ):
        if words < 1 or num_fragments < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Words and fragments must be positive, and the threshold above 0 and at most 1."
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        texts = select_texts(docs)
        summaries = _with_unique_counts(
            texts, words, (1 - threshold) / _UNIQUE_SHARE_THRESHOLD
        )
        is_candidate = (col("size") > 0) & (
            col("size") - col("unique") >= self._least_overlap(col("size"))
        )
        summaries = checkpoint(summaries.withColumn("might_link", is_candidate))

        candidate_sets = summaries.where("might_link")
        classes = checkpoint(
            candidate_sets.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
        )
        singletons = summaries.where("NOT might_link").withColumn(
            "class_id", col("doc_id")
        )
        members = skew_join(candidate_sets, classes, ["digest"]).unionByName(singletons)
        self.members = members.selectExpr(
            "doc_id", "size AS n_shingles", "n_rows", "class_id"
        )

        representatives = classes.selectExpr("class_id AS doc_id", "digest AS wanted")
        sets = _sets(join_by_id(texts, representatives, "inner"), words).where(
            "digest = wanted"
        )
        self._sets, _ = stored_copy(
            _build_index(
                sets.select("doc_id", "size", "grams"), self._threshold, num_fragments
            )
        )
        self._prefixes, _ = stored_copy(self._prefix_entries())
        self._fragments = num_fragments

    def pairs(self) -> DataFrame:
        """Return all matching pairs of classes ``a`` < ``b``, with their ``overlap`` and ``jaccard`` similarity."""
        entries = self._prefixes.withColumn("group", col("id"))
        return self._verified(self._pairs_across_groups(entries))

    def groups(self) -> DataFrame:
        """Return ``members`` with ``class_id`` replaced by ``component_id``."""
        pivots = self._prefixes.groupBy("gram").agg(
            F.min(struct("skipped", "id", "size", "bitmap")).alias("y")
        )
        pivot_pairs = skew_join(
            self._prefixes.select("gram", struct("*").alias("x")),
            pivots,
            ["gram"],
            "inner",
        )
        pivot_groups = connected_components(
            self._verified(self._plausible(pivot_pairs))
        ).toDF("id", "group")

        entries, _ = stored_copy(_relabel(self._prefixes, "id", pivot_groups, "group"))
        cross_edges = self._verified(self._pairs_across_groups(entries))
        components = connected_components(
            _relabel(
                _relabel(cross_edges, "a", pivot_groups, "a"), "b", pivot_groups, "b"
            )
        )
        grouped_members = _relabel(self.members, "class_id", pivot_groups, "class_id")
        return _relabel(grouped_members, "class_id", components, "component_id").drop(
            "class_id"
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and keep the pairs that meet the threshold."""
        candidates = checkpoint(candidates)
        fragment_ids = sequence(lit(0), lit(self._fragments - 1))

        def get_segments(side: str) -> DataFrame:
            sets = self._sets.withColumnRenamed("id", "doc_id")
            candidate_sets = join_by_id(
                sets,
                candidates.select(col(side).alias("doc_id")).distinct(),
                "left_semi",
            )
            column_names = side, f"size_{side}", "fragment", f"of_{side}"
            return candidate_sets.select("doc_id", "size", posexplode("segments")).toDF(
                *column_names
            )

        pair_fragments = candidates.withColumn("fragment", explode(fragment_ids))
        for side in "ab":
            pair_fragments = skew_join(
                pair_fragments, get_segments(side), [side, "fragment"], "inner"
            )
        partial_overlap = F.size(array_intersect("of_a", "of_b"))
        pair_totals = pair_fragments.groupBy("a", "b", "size_a", "size_b").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        overlap = col("overlap")
        sizes = col("size_a") + col("size_b")
        return pair_totals.where(self._links(overlap, sizes)).select(
            "a", "b", "overlap", (overlap / (sizes - overlap)).alias("jaccard")
        )

    def _prefix_entries(self) -> DataFrame:
        """Return one row per prefix ``gram``, that is, each n-gram that could be a set's first overlap with a match.

        ``skipped`` is the number of preceding n-grams, including those unique to the set.
        """
        entries = self._sets.select(
            "id", "size", struct("unique", "bits").alias("bitmap"), posexplode("prefix")
        )
        return entries.selectExpr(
            "col AS gram", "id", "size", "bitmap.unique + pos AS skipped", "bitmap"
        )

    def _pairs_across_groups(self, entries: DataFrame) -> DataFrame:
        """Return candidate pairs of sets that share a prefix n-gram but have a different ``group``.

        Each n-gram's sets are salted, and those outside its largest group are replicated to every salt.
        A set is pruned if it has too few remaining n-grams to match even the n-gram's smallest set.
        """
        gram_stats = (
            entries.groupBy("gram", "group")
            .agg(F.count("*").alias("count"), F.min("size").alias("smallest"))
            .groupBy("gram")
            .agg(
                F.max(struct("count", "group"))["group"].alias("largest"),
                ceil(F.sum("count") / _SETS_PER_SALT).alias("salts"),
                F.count("*").alias("groups"),
                F.min("smallest").alias("smallest"),
            )
            .where("groups > 1")
        )
        entry = struct("id", "size", "skipped", "bitmap", "group")
        can_match = self._links(
            col("size") - col("skipped"), col("size") + col("smallest")
        )
        eligible = skew_join(entries, gram_stats, ["gram"], "inner").where(can_match)
        replicated = eligible.where("group != largest").select(
            "gram",
            explode(sequence(lit(0), col("salts") - 1)).alias("salt"),
            entry.alias("x"),
        )
        salted = eligible.select(
            "gram",
            pmod(xxhash64("id"), "salts").alias("salt"),
            entry.alias("y"),
            "largest",
        )
        entry_pairs = skew_join(replicated, salted, ["gram", "salt"], "inner")
        return self._plausible(
            entry_pairs.where("x.group < y.group OR y.group = largest")
        )

    def _plausible(self, entry_pairs: DataFrame) -> DataFrame:
        """Return distinct id pairs whose entries ``x`` and ``y`` pass the positional and bitmap overlap bounds."""
        sizes = col("x.size") + col("y.size")
        min_distance = expr("x.bitmap.unique + y.bitmap.unique") + sum(
            expr(f"bit_count(x.bitmap.bits[{word}] ^ y.bitmap.bits[{word}])")
            for word in range(_BITMAP_WORDS)
        )
        positional_bound = least(expr("x.size - x.skipped"), expr("y.size - y.skipped"))
        bitmap_bound = shiftright(sizes - min_distance, 1)
        candidates = entry_pairs.where(
            expr("x.id != y.id")
            & self._links(positional_bound, sizes)
            & self._links(bitmap_bound, sizes)
        )
        return candidates.selectExpr(
            "least(x.id, y.id) AS a", "greatest(x.id, y.id) AS b"
        ).distinct()

    def _links(self, overlap: Column, sizes: Column) -> Column:
        return (
            overlap * self._threshold.denominator
            >= (sizes - overlap) * self._threshold.numerator
        )

    def _least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap that a set of this size needs for any match."""
        ceil_numerator = size * self._threshold.numerator + (
            self._threshold.denominator - 1
        )
        return call_function("div", ceil_numerator, lit(self._threshold.denominator))


def _relabel(rows: DataFrame, join_key: str, labels: DataFrame, name: str) -> DataFrame:
    """Set column ``name`` by looking up ``join_key`` in a (node, label) table, falling back to the key itself."""
    labelled = skew_join(rows, labels.toDF(join_key, "label"), [join_key])
    return labelled.withColumn(name, coalesce("label", join_key)).drop("label")


def _build_index(sets: DataFrame, threshold: Fraction, num_fragments: int) -> DataFrame:
    """Index the sets that share enough n-grams to match. See :func:`_build_index_rows` for the columns.

    Sets are hashed into buckets of bounded size. Each bucket emits each n-gram once, packed by hash
    range, and receives the global counts back, so a frequent n-gram cannot skew its range.
    """
    sets, metrics = materialize_with_metrics(sets, grams=F.sum("size"))
    num_buckets = (metrics["grams"] or 0) // _GRAMS_PER_RANGE + 1
    buckets = sets.withColumn("lot", pmod(xxhash64("doc_id"), num_buckets)).groupBy(
        "lot"
    )

    def count_bucket_grams(bucket: pa.Table) -> pa.Table:
        grams, counts = np.unique(
            _unpack_hashes(bucket, "grams").items, return_counts=True
        )
        range_ids, starts = np.unique(
            _assign_hash_range(grams, num_buckets), return_index=True
        )
        packed = [
            Ragged(values, np.append(starts, len(grams))).to_bytes()
            for values in (grams, counts)
        ]
        bucket_ids = np.full(len(range_ids), bucket["lot"][0].as_py())
        return pa.table(
            [bucket_ids, range_ids, *packed], ["lot", "range", "grams", "counts"]
        )

    def sum_range_counts(rows: pa.Table) -> pa.Table:
        _, inverse = np.unique(_unpack_hashes(rows, "grams").items, return_inverse=True)
        counts = _unpack_hashes(rows, "counts")
        totals = Ragged(
            np.bincount(inverse, counts.items).astype(np.uint64)[inverse], counts.bounds
        )
        return rows.select(["lot", "range"]).append_column("counts", totals.to_bytes())

    def index_bucket(bucket: pa.Table, totals: pa.Table) -> pa.Table:
        grams = _unpack_hashes(bucket, "grams")
        counts = _unpack_hashes(totals.sort_by("range"), "counts").items[
            np.unique(grams.items, return_inverse=True)[1]
        ]
        return _build_index_rows(
            bucket["doc_id"].to_numpy(), grams, counts, threshold, num_fragments
        )

    partial_counts = buckets.applyInArrow(
        count_bucket_grams, "lot bigint, range bigint, grams binary, counts binary"
    )
    global_counts = partial_counts.groupBy("range").applyInArrow(
        sum_range_counts, "lot bigint, range bigint, counts binary"
    )
    return buckets.cogroup(stored_copy(global_counts)[0].groupBy("lot")).applyInArrow(
        index_bucket, _INDEX_SCHEMA
    )


def _build_index_rows(
    ids: np.ndarray,
    sets: Ragged,
    doc_freqs: np.ndarray,
    threshold: Fraction,
    num_fragments: int,
) -> pa.Table:
    """Build one index row per set, given ``doc_freqs``, the number of sets that contain each n-gram.

    A set has ``size`` n-grams, of which ``unique`` occur in no other set. The shared n-grams form its
    ``segments`` and parity ``bits``, and the rarest form its ``prefix``. Sets with no prefix are dropped.
    """
    shared = sets.where(doc_freqs > 1)
    set_idx = shared.owners
    grams = shared.items.view(np.int64)
    bits = np.zeros(len(ids) * _BITMAP_WORDS, np.int64)
    np.bitwise_xor.at(
        bits, set_idx * _BITMAP_WORDS + (grams >> 6) % _BITMAP_WORDS, 1 << (grams & 63)
    )
    min_overlap = -(-sets.lengths * threshold.numerator // threshold.denominator)
    prefix_lengths = np.maximum(shared.lengths - min_overlap + 1, 0)
    prefix_idx = np.lexsort((doc_freqs[doc_freqs > 1], set_idx))[
        concat_ranges(shared.bounds[:-1], prefix_lengths)
    ]
    segment_bounds = np.searchsorted(
        set_idx * num_fragments + _assign_hash_range(shared.items, num_fragments),
        np.arange(len(ids) * num_fragments + 1),
    )
    row_offsets = np.arange(len(ids) + 1)
    columns = {
        "id": ids,
        "size": sets.lengths,
        "unique": sets.lengths - shared.lengths,
        "bits": Ragged(bits, row_offsets * _BITMAP_WORDS).to_lists(),
        "prefix": Ragged(
            grams[prefix_idx], lengths_to_offsets(prefix_lengths)
        ).to_lists(),
        "segments": Ragged(
            Ragged(grams, segment_bounds).to_lists(), row_offsets * num_fragments
        ).to_lists(),
    }
    return pa.table(columns).filter(prefix_lengths > 0)


def _unpack_hashes(rows: pa.Table, column: str) -> Ragged:
    return Ragged.from_bytes(rows[column].combine_chunks(), np.uint64)


def _with_unique_counts(
    texts: DataFrame, words: int, scan_fraction: float
) -> DataFrame:
    """Return ``size``, ``digest``, ``n_rows`` and the ``unique`` n-gram count for each id.

    Unique n-grams are counted only in the first ``scan_fraction`` of the hash space.
    """
    sets, metrics = materialize_with_metrics(
        _sets(texts, words, with_grams=False), grams=F.sum("size")
    )
    summaries = sets.groupBy("doc_id").agg(
        F.max(struct("size", "digest")).alias("set"), F.count("*").alias("n_rows")
    )
    num_ranges = max(64, (metrics["grams"] or 0) // _GRAMS_PER_RANGE)
    num_scanned_ranges = math.ceil(scan_fraction * num_ranges)

    def extract_leading_grams(block: pa.RecordBatch) -> np.ndarray:
        gram_sets = _build_ngram_sets(block["text"], words)
        gram_sets = gram_sets.where(
            _assign_hash_range(gram_sets.items, num_ranges) < num_scanned_ranges
        )
        return np.stack(
            [
                gram_sets.items,
                np.repeat(block["doc_id"].to_numpy(), gram_sets.lengths).view(
                    np.uint64
                ),
            ]
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, doc_ids in concat_in_chunks(
            map(extract_leading_grams, iter_blocks(batches)), _GRAMS_IN_MEMORY
        ):
            yield _pack_by_hash_range(grams, doc_ids, num_ranges)

    unique_counts = (
        map_texts(
            texts,
            pack_batches,
            "range bigint, once binary, owners binary, repeated binary",
        )
        .repartition("range")
        .sortWithinPartitions("range")
        .mapInArrow(_find_unique_ngram_owners, "doc_id bigint")
        .groupBy("doc_id")
        .agg(F.count("*").alias("unique"))
    )
    unique_lower_bound = coalesce(when(col("n_rows") == 1, col("unique")), lit(0))
    return summaries.join(unique_counts, "doc_id", "left").select(
        "doc_id", "set.*", "n_rows", unique_lower_bound.alias("unique")
    )


def _pack_by_hash_range(
    grams: np.ndarray, doc_ids: np.ndarray, num_ranges: int
) -> pa.RecordBatch:
    """Pack one row per hash range: n-grams seen ``once``, their document ids (``owners``), and ``repeated`` n-grams.

    A repeated n-gram is emitted once, without document ids, so a frequent one cannot skew its range.
    """
    unique, doc_ids, repeated = _split_by_count(grams, doc_ids)
    range_ids = np.union1d(
        _assign_hash_range(unique, num_ranges), _assign_hash_range(repeated, num_ranges)
    )

    def pack(grams: np.ndarray, values: np.ndarray) -> pa.Array:
        return Ragged(
            values,
            np.append(
                np.searchsorted(_assign_hash_range(grams, num_ranges), range_ids),
                len(grams),
            ),
        ).to_bytes()

    columns = [
        range_ids,
        pack(unique, unique),
        pack(unique, doc_ids),
        pack(repeated, repeated),
    ]
    return pa.record_batch(columns, ["range", "once", "owners", "repeated"])


def _find_unique_ngram_owners(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the document id of each n-gram that occurs exactly once. The packed rows must be sorted by range."""
    for range_batches in _group_batches_by_range(batches):
        unique, doc_ids, repeated = (
            np.concatenate(
                [
                    Ragged.from_bytes(batch[name], np.int64).items
                    for batch in range_batches
                ]
            )
            for name in ("once", "owners", "repeated")
        )
        yield pa.record_batch(
            {
                "doc_id": _split_by_count(
                    np.concatenate([unique, repeated, repeated]), doc_ids
                )[1]
            }
        )


def _group_batches_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    range_batches, current_range = [], None
    for batch in batches:
        range_ids, starts, counts = np.unique(
            batch["range"].to_numpy(), return_index=True, return_counts=True
        )
        for range_id, start, count in zip(range_ids, starts, counts, strict=True):
            if range_batches and range_id != current_range:
                yield range_batches
                range_batches = []
            current_range = range_id
            range_batches.append(batch.slice(start, count))
    if range_batches:
        yield range_batches


def _split_by_count(
    grams: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-grams that occur once, their document ids, and the repeated n-grams, all sorted by hash."""
    order = np.argsort(grams)
    sorted_grams = grams[order]
    is_run_start = np.ones(len(grams) + 1, bool)
    is_run_start[1:-1] = sorted_grams[1:] != sorted_grams[:-1]
    is_unique = is_run_start[:-1] & is_run_start[1:]
    return (
        sorted_grams[is_unique],
        doc_ids[order[is_unique]],
        sorted_grams[is_run_start[:-1] & ~is_unique],
    )


def _assign_hash_range(grams: np.ndarray, num_ranges: int) -> np.ndarray:
    return (grams >> np.uint64(32)).astype(np.int64) * num_ranges >> 32


def _sets(texts: DataFrame, words: int, with_grams: bool = True) -> DataFrame:
    """Replace ``text`` with its n-gram set's ``size``, 128-bit ``digest`` and, optionally, ``grams``."""

    def add_set_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            sets = _build_ngram_sets(block["text"], words)
            sums = np.column_stack(
                [
                    sets.sums(np.uint64),
                    Ragged(splitmix64_finalize(sets.items), sets.bounds).sums(
                        np.uint64
                    ),
                ]
            )
            digests = Ragged(sums.ravel(), 2 * np.arange(len(sums) + 1)).to_bytes()
            block = block.append_column("size", pa.array(sets.lengths)).append_column(
                "digest", digests
            )
            if with_grams:
                block = block.append_column("grams", sets.to_bytes())
            yield block.drop_columns("text")

    extra_fields = ", size bigint, digest binary" + (
        ", grams binary" if with_grams else ""
    )
    return map_texts(
        texts, add_set_columns, texts.drop("text").schema.toDDL() + extra_fields
    )


def _build_ngram_sets(texts: pa.Array, words: int) -> Ragged:
    """Return the sorted, distinct n-gram hashes of each text."""
    grams = hash_shingles(hash_words(Ragged.from_bytes(texts)), words)
    for start, end in pairwise(grams.bounds):
        grams.items[start:end].sort()
    is_run_start = np.ones(len(grams.items) + 1, bool)
    is_run_start[1:-1] = grams.items[1:] != grams.items[:-1]
    is_run_start[grams.bounds] = True
    return grams.where(is_run_start[:-1])
