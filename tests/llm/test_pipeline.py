"""Tests that each pipeline stage is applied and that the final output decodes to the retained texts."""

import hashlib

import pytest

import corpus_pipeline
from staylens.scratch import get_shared_folder, stored_copy
from staylens.sources.files import HadoopFiles
from tests.llm.corpus import DOCS_SCHEMA, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, collect_tuples

CORPUS_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint"
CLEAN_DOCS = {
    id_: generate_text(40, id_, "aa" if id_ % 2 else "bb") for id_ in range(60)
}
DUPLICATE_PASSAGE = "\n".join(generate_text(6, seed) for seed in (100, 101, 102))
EDGE_CASE_DOCS = {
    60: None,
    61: "",
    62: "1234 !!",
    63: f"{generate_text(30, 63)}\n{DUPLICATE_PASSAGE}",
    64: f"{DUPLICATE_PASSAGE}\n{generate_text(30, 64)}",
    65: DUPLICATE_PASSAGE,
    66: f"{CLEAN_DOCS[1]} kaki",
    67: generate_text(60_000, 67),
}


@pytest.fixture(scope="module")
def results(spark, table):
    rows = [
        (id_, text, "aa" if id_ % 2 else "bb", f"s{id_ % 2}", len(text))
        for id_, text in CLEAN_DOCS.items()
    ]
    rows += [(id_, text, None, None, None) for id_, text in EDGE_CASE_DOCS.items()] + [
        rows[0],
        (None, *rows[2][1:]),
    ]
    results = {"input": with_conflicting_columns(table(CORPUS_SCHEMA, rows))}
    docs = results["input"]
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = stored_copy(stage(spark, docs, "unused"))[0]
    return results


def collect_doc_ids(docs) -> list[int]:
    return sorted(id_ for (id_,) in collect_tuples(docs.select("doc_id")))


def test_all_stages_except_last_preserve_schema(results):
    assert all(
        docs.dtypes == results["input"].dtypes for docs in list(results.values())[:-1]
    )


def test_language_id_drops_docs_with_undetermined_language(results):
    assert collect_doc_ids(results["language_id"]) == [
        0,
        *CLEAN_DOCS,
        63,
        64,
        65,
        66,
        67,
    ]


def test_line_dedup_removes_repeated_passages_and_emptied_docs(results):
    assert collect_doc_ids(results["line_dedup"]) == [0, *CLEAN_DOCS, 63, 64, 66, 67]
    deduplicated = (
        results["line_dedup"].where("doc_id IN (63, 64)").select("text", "n_chars")
    )
    assert_rows_equal(
        deduplicated,
        [
            (EDGE_CASE_DOCS[63], None),
            (generate_text(30, 64), len(generate_text(30, 64))),
        ],
    )


def test_jaccard_join_keeps_one_doc_per_cluster(results):
    assert collect_doc_ids(results["jaccard_join"]) == [*CLEAN_DOCS, 63, 64, 67]


def test_small_sources_are_upsampled_to_repetition_limit(results):
    assert collect_doc_ids(
        results["source_mixing"].where("source IS NOT NULL")
    ) == sorted([*CLEAN_DOCS] * 3)


def test_bpe_round_trips_every_mixed_row(results):
    mixed_rows = collect_tuples(results["source_mixing"].select("doc_id", "text"))
    expected = [
        (id_, hashlib.sha256(text.encode()).hexdigest()) for id_, text in mixed_rows
    ]
    assert_rows_equal(results["byte_bpe"].select("doc_id", "decoded_sha256"), expected)


def test_language_filter_without_labels_keeps_docs_containing_letters(spark, table):
    docs = table(
        CORPUS_SCHEMA, [(1, "words", None, None, None), (2, "12", None, None, None)]
    )
    assert collect_doc_ids(
        corpus_pipeline.filter_by_language(spark, docs, "unused")
    ) == [1]


def test_empty_corpus_returns_no_rows_and_cleans_up_intermediate_tables(
    spark, table, tmp_path
):
    table(CORPUS_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    step_glob = f"{get_shared_folder(spark)}/step-*"
    paths_before = HadoopFiles(spark, step_glob).matching(step_glob)
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
    assert HadoopFiles(spark, step_glob).matching(step_glob) == paths_before
