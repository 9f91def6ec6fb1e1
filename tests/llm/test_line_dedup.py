"""Tests that winnowing removes the same lines as a brute-force comparison of all line sequences."""

import random

import pytest

from staylens.distributed import joins
from staylens.llm import queries
from staylens.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    DOCS_SCHEMA,
    INTERNAL_COLUMN_NAMES,
    assert_matches_sql,
    assert_no_python_udfs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, recorded_plans


def deduplicate_lines_brute_force(
    rows: list[tuple], min_lines: int, min_words: int
) -> list[tuple]:
    seen, results = set(), []
    for id_, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices)):
            for stop in range(start + 1, len(nonblank_indices) + 1):
                sequence = tuple(lines[i].strip() for i in nonblank_indices[start:stop])
                if sequence in seen and (
                    len(sequence) >= min_lines
                    or len(" ".join(sequence).split()) >= min_words
                ):
                    removed_indices.update(
                        range(nonblank_indices[start], nonblank_indices[stop - 1] + 1)
                    )
                seen.add(sequence)
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        results.append((id_, "\n".join(retained_lines), len(removed_indices)))
    return results


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 6), (5, 9)])
def test_matches_brute_force(table, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = ["a", " a\r", "b", "c", "d e f", "g h i j k l", "", "  "]
    rows = [
        (id_, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for id_ in range(80)
    ]
    result = remove_repeated_lines(table(DOCS_SCHEMA, rows), min_lines, min_words)
    assert_rows_equal(result, deduplicate_lines_brute_force(rows, min_lines, min_words))


def test_removes_duplicate_sequence_of_lines_first_seen_separately(table):
    rows = [
        (1, "a\na\na"),
        (2, "b\nb\nb"),
        (3, "c\nc\nc"),
        (4, "a\nb\nc"),
        (5, "x\na\nb\nc\ny"),
    ]
    assert_rows_equal(
        remove_repeated_lines(table(DOCS_SCHEMA, rows)).where("removed_lines > 0"),
        [(5, "x\ny", 3)],
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_edge_case_rows(table, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    long_text = "\n".join(f"line {number}" for number in range(30_000))
    paragraph = generate_text(50, 1)
    rows = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "\n\n\n\n", "\n\n\n\n", 0),
        (4, "z\n" * 9, "z\n", 8),
    ]
    rows += [
        (5, long_text, long_text, 0),
        (6, f"top\n{long_text}\nend", "top\nend", 30_000),
    ]
    rows += (
        [(7, paragraph, paragraph, 0)] * 2
        + [(8, paragraph, "", 1)] * 2
        + [(8, "same id", "same id", 0)]
    )
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, [(None, paragraph), *[row[:2] for row in rows]])
    )
    assert_rows_equal(
        remove_repeated_lines(docs),
        [(id_, text, *INTERNAL_COLUMN_NAMES, count) for id_, _, text, count in rows],
    )


def test_empty_input(table):
    assert_rows_equal(remove_repeated_lines(table(DOCS_SCHEMA, [])), [])


def test_sample_corpus_matches_sql_without_python_udfs(spark, sample):
    with recorded_plans() as plans:
        result = queries.deduplicated_lines(spark, sample)
    assert_matches_sql(result, "deduplicated_lines", sample)
    assert_no_python_udfs([*plans, get_physical_plan(result)])
