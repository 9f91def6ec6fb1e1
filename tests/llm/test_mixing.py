"""Tests that source mixes meet their targets with minimal repetition, regardless of partitioning."""

import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest

from staylens.llm import queries
from staylens.llm.mixing import (
    allocate_capped_shares,
    solve_min_cost_flow,
    plan_mix,
    cycle_weights,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    INTERNAL_COLUMN_NAMES,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_tuples

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def test_excess_over_caps_is_fully_redistributed():
    shares = allocate_capped_shares(
        Fraction(160), {"a": 5, "b": 2, "c": 1}, {"a": 10, "b": 60, "c": 500, "d": 9}
    )
    assert shares == {"a": 10, "b": 60, "c": 90, "d": 0}


@pytest.mark.parametrize("seed", range(12))
def test_min_cost_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    supplies = {
        pattern: rng.randint(1, 3)
        for pattern in [("a", "b"), ("b", "c"), ("a",), ("c",)]
    }
    quotas = {name: rng.randint(0, 5) for name in "abc"}
    arcs = [(pattern, name) for pattern in supplies for name in pattern]

    def compute_objective(flows: dict) -> tuple:
        outflows = {
            pattern: sum(flows.get((pattern, name), 0) for name in pattern)
            for pattern in supplies
        }
        exceeds_quota = any(
            sum(flows.get((pattern, name), 0) for pattern in supplies) > quotas[name]
            for name in quotas
        )
        if exceeds_quota or any(
            outflows[pattern] > 2 * size for pattern, size in supplies.items()
        ):
            return (-1, 0)
        unit_costs = [
            -(-8 * unit // supplies[pattern])
            for pattern in outflows
            for unit in range(1, outflows[pattern] + 1)
        ]
        return sum(outflows.values()), -sum(unit_costs)

    candidate_flows = product(*[range(quotas[name] + 1) for _, name in arcs])
    optimum = max(
        compute_objective(dict(zip(arcs, amounts, strict=True)))
        for amounts in candidate_flows
    )
    assert compute_objective(solve_min_cost_flow(supplies, quotas, 2)) == optimum


def test_multi_source_docs_are_allocated_to_smaller_source(table):
    patterns = [["web"]] * 200 + [["web", "law", "web"]] * 100 + [["law"]] * 100
    docs = table(
        f"{DOCS_SCHEMA}, source array<string>",
        [(id_, "one two", sources) for id_, sources in enumerate(patterns)],
    )
    mix = plan_mix(docs, {"web": 1, "law": 1})
    assert mix.sizes == {"web": 600, "law": 400}
    assert mix.flows == {
        (("web",), "web"): 400,
        (("law", "web"), "law"): 200,
        (("law",), "law"): 200,
    }
    assert_rows_equal(mix.allocation().select("copies").distinct(), [(1,)])


def test_sampling_depends_on_seed_not_partitioning(spark, as_on_a_cluster):
    def collect_copy_counts(num_partitions: int, seed: int) -> list[tuple]:
        docs = spark.range(900, numPartitions=num_partitions).selectExpr(
            "id AS doc_id",
            "repeat('w ', int(id % 17)) AS text",
            "string(least(id % 3, 1)) AS source",
        )
        return sorted(
            collect_tuples(
                plan_mix(docs, {"0": 3, "1": 1}, seed=seed)
                .allocation()
                .select("doc_id", "copies")
            )
        )

    assert (
        collect_copy_counts(1, 0)
        == collect_copy_counts(7, 0)
        != collect_copy_counts(7, 1)
    )


def test_edge_case_rows(table):
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        (3, "w " * 100_000, "é"),
        (4, "x\ty", None),
        (4, "x\ty", None),
    ]
    docs = with_conflicting_columns(
        table(
            DOCS_WITH_SOURCE_SCHEMA,
            [*rows, (5, "w " * 60_000, "Z"), (None, "no id", "b")],
        )
    )
    mix = plan_mix(docs, cycle_weights(5, 2, 1))
    assert mix.targets == pytest.approx(
        {"Z": 159_992 * 5 / 6, "a": 0, "é": 159_992 / 6, None: 12}
    )
    assert_rows_equal(
        mix.allocation().select("doc_id", "taken"),
        [(1, 0), (2, 0), (3, 0), (4, 6), (4, 6), (5, 120_000)],
    )
    assert Counter(collect_tuples(mix.apply(docs).drop("text"))) == {
        (4, None, *INTERNAL_COLUMN_NAMES): 6,
        (5, "Z", *INTERNAL_COLUMN_NAMES): 2,
    }


def test_empty_input(table):
    docs = table(DOCS_WITH_SOURCE_SCHEMA, [])
    mix = plan_mix(docs, cycle_weights(1))
    assert_rows_equal(mix.allocation(), [])
    assert_rows_equal(mix.apply(docs), [])


def test_sample_corpus_meets_source_targets(spark, sample):
    mix = (
        queries.source_mix(spark, sample)
        .join(queries.read_documents(spark, sample), "doc_id")
        .toPandas()
    )
    assert (mix["size"] == mix.text.map(lambda text: len(text.encode().split()))).all()
    assert (mix.taken <= 3 * mix["size"]).all()
    sources = mix.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (sources["size"] == sources.source_size).all()
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert (sources.target / sources.target.min()).tolist() == pytest.approx(
        ([5, 2, 1] * 7)[:20]
    )
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.01)
