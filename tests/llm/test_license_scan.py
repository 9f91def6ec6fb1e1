"""Tests that LSH banding retrieves every match found by a brute-force template scan."""

import random
import re

import pyarrow as pa
import pytest

from staylens.llm import queries
from staylens.llm.license_scan import Bands, TemplateIndex, scan_licenses
from staylens.llm.license_templates import COMMON_LICENSES
from tests.llm.corpus import DOCS_SCHEMA, generate_text, with_conflicting_columns, words
from tests.support import assert_rows_equal, collect_tuples


def shingles(text: str) -> list[tuple]:
    tokens = re.findall(r"[^\W_]+", text.lower())
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


def compute_max_containment(template: str, doc_shingles: list[tuple]) -> float:
    template_shingles = set(shingles(template))
    window_size = int(len(shingles(template)) * 1.25)
    starts = [
        i for i, shingle in enumerate(doc_shingles) if shingle in template_shingles
    ]
    return max(
        (
            len(template_shingles.intersection(doc_shingles[i : i + window_size]))
            / len(template_shingles)
            for i in starts
        ),
        default=0,
    )


@pytest.mark.parametrize("jaccard", [0.1, 0.3, 0.5, 0.9])
def test_bands_meet_false_negative_bound(jaccard):
    bands = Bands.guaranteeing(jaccard, 1e-6, 128)
    assert (1 - jaccard**bands.rows) ** bands.count <= 1e-6
    assert (bands.rows > 1) == (jaccard >= 0.5)


def test_edited_template_detection_matches_brute_force():
    rng, texts = random.Random(1), []
    templates = {
        f"size {size}": generate_text(size, size, "bb")
        for size in (3, 7, 20, 45, 150, 700)
    }
    for seed in range(300):
        tokens = rng.choice(list(templates.values())).split()
        for _ in range(rng.randrange(2 + len(tokens) // 7)):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randrange(2)] = words(rng.randrange(3), seed)
        texts.append(" ".join(words(seed % 40, seed) + tokens + words(seed % 7, seed)))

    index = TemplateIndex(
        {name: [text] for name, text in templates.items()}, 0.8, 3, 1e-6, 128
    )
    results = index.matches(pa.array(texts))
    assert 100 < sum(map(bool, results)) < 280
    for text, matches in zip(texts, results, strict=True):
        containments = {
            name: compute_max_containment(template, shingles(text))
            for name, template in templates.items()
        }
        assert [(match[0], match[3]) for match in matches] == [
            item for item in containments.items() if item[1] >= 0.8
        ]


def test_reports_offsets_and_prefers_best_matching_template(table):
    notice = COMMON_LICENSES["GPL-2.0"][1].upper().replace(" BY ", "\n * BY ")
    text = f"Größe – {notice}. © All rights, reserved!"
    [(_, licenses, matches)] = collect_tuples(
        scan_licenses(table(DOCS_SCHEMA, [(1, text)]))
    )
    assert licenses == ["GPL-2.0", "LicenseRef-All-Rights-Reserved"]
    assert [text[match["start"] : match["end"]] for match in matches] == [
        notice,
        "All rights, reserved",
    ]


def test_edge_case_rows(table):
    rows = [(1, None, []), (2, "", []), (3, "all rights", []), (4, "reserved", [])]
    rows += [(5, "CC BY-SA 4.0", ["CC-BY-SA-4.0"])] * 2 + [
        (6, f"{generate_text(300_000, 1)} under the MIT license", ["MIT"])
    ]
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, [(None, "CC BY 4.0"), *[row[:2] for row in rows]]).coalesce(
            1
        )
    )
    assert_rows_equal(
        scan_licenses(docs).drop("matches"),
        [(id_, licenses) for id_, _, licenses in rows],
    )


def test_empty_input_and_empty_or_short_templates(table):
    assert_rows_equal(scan_licenses(table(DOCS_SCHEMA, [])), [])
    assert_rows_equal(scan_licenses(table(DOCS_SCHEMA, [(1, None)])), [(1, [], [])])
    assert_rows_equal(
        scan_licenses(table(DOCS_SCHEMA, [(1, "All rights reserved")]), {}),
        [(1, [], [])],
    )
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(table(DOCS_SCHEMA, []), {"short": ["two words"]})


def test_sample_corpus_matches_brute_force(spark, sample):
    def detect_licenses(doc_shingles: list[tuple]) -> list[str]:
        containments = {
            name: max(
                compute_max_containment(template, doc_shingles)
                for template in templates
            )
            for name, templates in COMMON_LICENSES.items()
        }
        return sorted(
            name for name, containment in containments.items() if containment >= 0.8
        )

    docs = collect_tuples(
        queries.read_documents(spark, sample).select("doc_id", "text")
    )
    expected = [(id_, detect_licenses(shingles(text))) for id_, text in docs]
    assert any(licenses for _, licenses in expected)
    assert_rows_equal(
        queries.document_licenses(spark, sample).drop("matches"), expected
    )
