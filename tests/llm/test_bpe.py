"""Test byte-pair encoding against a reference regex and tiktoken, and check lossless round trips."""

import hashlib
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm import bpe, queries
from staylens.llm.arrays import Ragged
from staylens.llm.pretokenizer import find_piece_starts
from tests.llm.corpus import DOCS_SCHEMA, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan, collect_tuples

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = st.lists(
    st.text("''''   \n\t\x1c\x85\xa0\u3000stmdrvellaSé日7²!\u0301😀\x00", max_size=24),
    max_size=6,
)


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {
        token: rank
        for rank, token in enumerate(vocabulary.tokens.to_bytes().to_pylist())
    }
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


def to_ragged(texts: list[str]) -> Ragged:
    return Ragged.from_bytes(pa.array(texts, pa.string()))


@given(EDGE_CASE_TEXTS)
@settings(max_examples=600, deadline=None, database=None)
def test_pretokenizer_matches_reference_regex(texts):
    ragged = to_ragged(texts)
    pieces = [
        ragged.items[start:end].tobytes().decode()
        for start, end in pairwise([*find_piece_starts(ragged), len(ragged.items)])
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZE_PATTERN, text)
    ]


@given(
    texts=EDGE_CASE_TEXTS
    | st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn"])), max_size=4)
)
@settings(max_examples=300, deadline=None, database=None)
def test_encode_matches_tiktoken_for_arbitrary_text(encoder, library, texts):
    assert encoder.encode(to_ragged(texts)).to_lists().to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_encode_matches_tiktoken_for_all_vocabulary_tokens(
    encoder, library, vocabulary
):
    texts = [
        token.decode(errors="ignore")
        for token in vocabulary.tokens.to_bytes().to_pylist()
    ]
    assert encoder.encode(to_ragged(texts)).to_lists().to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_full_cache_does_not_affect_encoding(vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 1000)
    encoder = bpe.Encoder(vocabulary)
    for text in (generate_text(200, seed % 2) for seed in range(4)):
        assert encoder.encode(
            to_ragged([text])
        ).items.tolist() == library.encode_ordinary(text)


def test_edge_cases_round_trip_without_shuffle(table, vocabulary, library):
    rows = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|> it's"),
        (3, "<|endoftext|> it's"),
        (4, "a" * 20_000),
    ]
    rows += [
        (5, generate_text(200_000, 1)),
        (6, generate_text(3000, 2, "cc").replace(" ", "")),
        (7, " " * 500 + "x"),
    ]
    docs = with_conflicting_columns(table(DOCS_SCHEMA, [*rows, (None, "no id")]))
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert_rows_equal(
        decoded_df,
        [
            (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_offsets_match_token_boundaries(table, vocabulary, library):
    texts = ["Grüße, 世界!", "", "two words"]
    for doc_id, token_ids, offsets in collect_tuples(
        bpe.encode(table(DOCS_SCHEMA, enumerate(texts)), vocabulary, with_offsets=True)
    ):
        token_bytes = [
            texts[doc_id].encode()[start:end]
            for start, end in pairwise([*offsets, None])
        ]
        assert token_bytes == library.decode_tokens_bytes(token_ids)


def test_decode_handles_null_array_and_rejects_invalid_ids(table, vocabulary):
    assert_rows_equal(
        bpe.decode(table("doc_id bigint, ids array<int>", [(1, None)]), vocabulary),
        [(1, None, b"")],
    )
    for token_ids in ([vocabulary.size], [-1], [None]):
        with pytest.raises(ValueError, match="Token ids"):
            vocabulary.decode(
                Ragged.from_lists(pa.array([token_ids], pa.list_(pa.int32())))
            )


def test_handles_empty_input(table, vocabulary):
    assert_rows_equal(
        bpe.decode(bpe.encode(table(DOCS_SCHEMA, []), vocabulary), vocabulary), []
    )


def test_sample_corpus_round_trips(spark, sample, library):
    def compute_count_and_digests(text: str) -> tuple:
        token_ids = library.encode_ordinary(text)
        return len(token_ids), *[
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, token_ids)), text)
        ]

    docs = collect_tuples(
        queries.read_documents(spark, sample).select("doc_id", "text")
    )
    assert_rows_equal(
        queries.token_round_trip(spark, sample),
        [(doc_id, *compute_count_and_digests(text)) for doc_id, text in docs],
    )
