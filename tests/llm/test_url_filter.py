"""Tests that rules take precedence and boosted trees generalize from labelled URLs. All URLs are synthetic."""

import random

from staylens.llm import queries, url_filter
from staylens.llm.boosting import fit_boosted_trees
from staylens.llm.url_filter import filter_urls
from tests.llm.corpus import (
    assert_matches_sql,
    assert_no_python_udfs,
    with_conflicting_columns,
    words,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    recorded_plans,
    collect_tuples,
)

PAGES_SCHEMA = "page_id bigint, url string"


def test_sample_pages_match_sql_and_rules_take_precedence(spark, sample):
    with recorded_plans() as plans:
        verdicts = queries.url_verdicts(spark, sample)
    assert_matches_sql(verdicts, "url_rules", sample)
    assert_no_python_udfs([*plans, get_physical_plan(verdicts)])
    for rule, verdict, score in collect_tuples(
        verdicts.select("rule", "verdict", "block_score")
    ):
        assert verdict == queries.URL_RULES.get(
            rule, "block" if score > 0.5 else "allow"
        )


def test_edge_case_urls(table):
    long_path = "/" + "x" * 200_000
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        ("example.com/en/", "", "", None),
        ("http://example.com?/en/", "example.com", "", None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None),
        ("http://telecom/", "telecom", "/", None),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        (
            "x://É.EXAMPLE.com/en/a\nb#c?d",
            "É.example.com",
            "/en/a\nb",
            "example.com/en/",
        ),
        (
            "://m.www.example.com/en/?to=http://net/es/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        (f"https://net/fr{long_path}", "net", f"/fr{long_path}", "net/fr/"),
    ] * 2
    verdicts = filter_urls(
        with_conflicting_columns(
            table(PAGES_SCHEMA, [(None, case[0]) for case in cases])
        ),
        queries.URL_RULES,
    )
    valid_verdicts = verdicts.where(
        "block_score BETWEEN 0 AND 1 AND verdict IN ('allow', 'block')"
    )
    assert_rows_equal(
        valid_verdicts.select("host", "path", "rule"), [case[1:] for case in cases]
    )


def test_lexical_features(table):
    urls = table("url string", [("a://u@x-1.b.cc:80/d/e.HTML?f=2&g#h&i",), ("aabb",)])
    full, short = url_filter._with_url_features(url_filter._parsed(urls)).collect()
    assert (
        full.host_depth,
        full.path_depth,
        full.hyphens,
        full.parameters,
        full.digit_ratio,
    ) == (3, 2, 1, 2, 4 / 36)
    assert (full.top_level, full.domain, full.extension, full.section) == (
        "cc",
        "b.cc",
        "html",
        "d",
    )
    assert short.entropy == 1.0


def test_held_out_accuracy(table):
    rng = random.Random(1)

    def generate_labelled_url(seed: int) -> tuple[str, bool]:
        site, page = words(2, seed)
        return rng.choice(
            [
                (f"https://{site}.example/{page}/{rng.randrange(99)}", False),
                (f"https://www.{site}.test/{page}.html?page=2", False),
                (f"https://{site}.invalid/{page}", True),
                (f"https://{site}.example/{rng.getrandbits(96):x}?a=1&b=2&c=3", True),
            ]
        )

    train_rows = [generate_labelled_url(seed) for seed in range(600)]
    test_rows = [generate_labelled_url(seed) for seed in range(600, 800)]
    pages = table(PAGES_SCHEMA, [(id_, url) for id_, (url, _) in enumerate(test_rows)])
    verdicts = filter_urls(
        pages, {}, table("url string, blocked boolean", train_rows), max_examples=400
    )
    is_correct = [
        (verdict == "block") == test_rows[id_][1]
        for id_, verdict in collect_tuples(verdicts.select("page_id", "verdict"))
    ]
    assert sum(is_correct) >= 0.97 * len(test_rows)


def test_boosted_trees_learn_feature_interaction(spark):
    df = spark.range(400).selectExpr(
        "id % 20 AS x",
        "nullif(id div 20, 19) AS y",
        "(x < 5) = (id div 20 < 15) AS label",
    )
    model = fit_boosted_trees(df, ["x", "y"], "label", trees=3, depth=2)
    assert df.where((model.probability() > 0.5) != df.label).isEmpty()


def test_empty_input_and_empty_training_set(table):
    assert_rows_equal(filter_urls(table(PAGES_SCHEMA, []), queries.URL_RULES), [])
    unmatched = filter_urls(
        table(PAGES_SCHEMA, [(1, "http://a.test/")]), queries.URL_RULES
    )
    assert_rows_equal(unmatched, [(1, "a.test", "/", None, "allow", 0.5)])
