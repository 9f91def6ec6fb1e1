"""Test that exact deduplication compares full content and salts large duplicate groups."""

from pyspark.sql.functions import length

from staylens.llm import queries
from staylens.llm.exact_dedup import exact_duplicates
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_matches_sql,
    assert_no_python_udfs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, recorded_plans


def test_sample_corpus_matches_reference_sql_without_python_udfs(spark, sample):
    with recorded_plans() as plans:
        result = queries.exact_duplicates(spark, sample)
    assert_matches_sql(result, "exact_duplicates", sample)
    assert_no_python_udfs([*plans, get_physical_plan(result)])


def test_handles_edge_case_rows(table):
    long_text = generate_text(200_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, "Café"),
        (4, "CAFé"),
        (5, "CAFÉ"),
        (6, "twice"),
        (6, "twice"),
        (None, "café"),
    ]
    rows += [
        (7, long_text),
        (8, long_text.upper()),
        (9, long_text + "."),
        (3, "another text with the same id"),
    ]
    assert_rows_equal(
        exact_duplicates(with_conflicting_columns(table(DOCS_SCHEMA, rows))).drop(
            "digest"
        ),
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 4, 2, False),
            (4, 4, 2, True),
            (5, 5, 1, True),
            (3, 3, 1, True),
        ]
        + [
            (6, 6, 2, True),
            (6, 6, 2, True),
            (7, 8, 2, False),
            (8, 8, 2, True),
            (9, 9, 1, True),
        ],
    )


def test_hash_collision_does_not_merge_salted_groups(spark, as_on_a_cluster):
    docs = spark.range(3000, numPartitions=12).selectExpr(
        "id AS doc_id", "concat('text ', id % 3) AS text"
    )
    result = exact_duplicates(docs, digest=length, copies_per_salt=100).drop("digest")
    assert_rows_equal(
        result,
        [(doc_id, 2997 + doc_id % 3, 1000, doc_id >= 2997) for doc_id in range(3000)],
    )


def test_handles_empty_input(table):
    assert_rows_equal(exact_duplicates(table(DOCS_SCHEMA, [])), [])
