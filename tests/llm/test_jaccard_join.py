"""Tests that the Jaccard join finds the same pairs and clusters as a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from staylens.llm import jaccard_join, queries
from staylens.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    INTERNAL_COLUMN_NAMES,
    generate_text,
    split_words,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, recorded_plans, collect_tuples


def build_shingle_sets(rows: list[tuple], width: int) -> dict[int, frozenset]:
    def extract_shingles(tokens: list[bytes]) -> frozenset:
        return frozenset(
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        )

    return {id_: extract_shingles(split_words(text)) for id_, text in rows}


def compute_expected_pairs(
    shingle_sets: dict[int, frozenset], threshold: float
) -> list[tuple]:
    pairs = []
    min_similarity = Fraction(str(threshold))
    for (id_a, set_a), (id_b, set_b) in combinations(sorted(shingle_sets.items()), 2):
        if 2 * min(len(set_a), len(set_b)) >= max(len(set_a), len(set_b), 1) and (
            overlap := len(set_a & set_b)
        ):
            similarity = Fraction(overlap, len(set_a) + len(set_b) - overlap)
            pairs += [(id_a, id_b, overlap, float(similarity))] * (
                similarity >= min_similarity
            )
    return pairs


def compute_expected_clusters(
    shingle_sets: dict[int, frozenset], threshold: float
) -> list[tuple]:
    clusters = {id_: {id_} for id_ in shingle_sets}
    for id_a, id_b, *_ in compute_expected_pairs(shingle_sets, threshold):
        merged = clusters[id_a] | clusters[id_b]
        clusters.update(dict.fromkeys(merged, merged))
    return [(id_, len(shingle_sets[id_]), min(clusters[id_])) for id_ in shingle_sets]


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate texts with a common footer, mostly small edits of earlier texts so that similar pairs form chains."""
    rng, texts = random.Random(seed), []
    for i in range(260):
        if i < 12:
            texts.append(words(rng.randrange(1, 90), seed + i) + words(8, 0))
            continue
        tokens = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(tokens) + 1)
            tokens[pos : pos + rng.randrange(3)] = words(
                rng.randrange(2), rng.randrange(5)
            )
        texts.append(tokens)
    return list(
        zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize(
    ("width", "threshold", "fragments"), [(4, 0.85, 8), (2, 0.6, 3)]
)
def test_matches_brute_force(table, width, threshold, fragments):
    rows = generate_near_duplicates(width)
    shingle_sets = build_shingle_sets(rows, width)
    join = JaccardJoin(table(DOCS_SCHEMA, rows), width, threshold, fragments)
    assert_rows_equal(
        join.groups().select("doc_id", "n_shingles", "component_id"),
        compute_expected_clusters(shingle_sets, threshold),
    )
    min_ids = {
        shingles: id_ for id_, shingles in sorted(shingle_sets.items(), reverse=True)
    }
    assert_rows_equal(
        join.members.select("doc_id", "class_id"),
        [(id_, min_ids[shingles]) for id_, shingles in shingle_sets.items()],
    )
    assert_rows_equal(
        join.pairs(),
        compute_expected_pairs(
            {id_: shingles for shingles, id_ in min_ids.items()}, threshold
        ),
    )


def test_counts_ngrams_in_packed_batches_without_exploding(table, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_GRAMS_PER_RANGE", 300)
    rows = generate_near_duplicates(7)
    with recorded_plans() as plans:
        assert_rows_equal(
            find_near_duplicate_groups(table(DOCS_SCHEMA, rows), 4, 0.85),
            compute_expected_clusters(build_shingle_sets(rows, 4), 0.85),
        )
    assert not any("explode(grams" in plan or "collect_list" in plan for plan in plans)


def test_threshold_is_inclusive(table):
    def build_text(*parts: range) -> str:
        return " ".join(f"w{number}" for part in parts for number in part)

    rows = [
        (1, build_text(range(20))),
        (2, build_text(range(17))),
        (3, build_text(range(100, 200))),
        (4, build_text(range(100, 184))),
    ]
    result = find_near_duplicate_groups(
        table(DOCS_SCHEMA, rows), words=1, threshold=0.85
    )
    assert_rows_equal(result, [(1, 20, 1), (2, 17, 1), (3, 100, 3), (4, 84, 4)])


def test_near_duplicates_avoid_all_pairs_comparison(table, monkeypatch):
    original_verified = JaccardJoin._verified
    candidate_counts = []

    def count_and_verify(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verified(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    rows = [(id_, f"{generate_text(100, 1)} number{id_}") for id_ in range(1500)]
    assert_rows_equal(
        find_near_duplicate_groups(table(DOCS_SCHEMA, rows))
        .select("component_id")
        .distinct(),
        [(0,)],
    )
    assert sum(candidate_counts) < 1500


def test_edge_case_rows(table):
    long_text = generate_text(150_000, 1)
    retained_rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two  words"),
        (6, "two wörds"),
        (7, "two WÖRDS"),
        (8, long_text),
    ]
    dropped_rows = [
        (4, "Two  words"),
        (5, "two\nWORDS"),
        (9, long_text + " more"),
        (None, "two words"),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(table(DOCS_SCHEMA, retained_rows + dropped_rows))
    )
    assert_rows_equal(result, [(*row, *INTERNAL_COLUMN_NAMES) for row in retained_rows])


def test_empty_input(table):
    assert_rows_equal(find_near_duplicate_groups(table(DOCS_SCHEMA, [])), [])


def test_sample_corpus_matches_brute_force(spark, sample):
    shingle_sets = build_shingle_sets(
        collect_tuples(queries.read_documents(spark, sample).select("doc_id", "text")),
        4,
    )
    assert_rows_equal(
        queries.near_duplicates(spark, sample),
        compute_expected_clusters(shingle_sets, 0.85),
    )
