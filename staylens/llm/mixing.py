"""Mix sources to target weights when a document may belong to several of them.

Word counts are aggregated by *pattern*, the set of sources that a document belongs to. A min-cost
flow allocates each pattern's words to the source quotas, at a cost that rises with every repetition,
so shared documents go to the sources that are short of data. Only per-pattern totals are collected.

A pattern sampled at 2.4 times its size yields two copies of each document, plus a third copy of those
that come first in a seeded hash order. The selection is stored as one cutoff per pattern, so applying
a mix is a per-row lookup and never shuffles the texts.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_min,
    array_repeat,
    array_sort,
    col,
    explode,
    expr,
    lit,
    row_number,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from staylens.distributed.joins import skew_join, materialize_lookup_table
from staylens.distributed.ordering import with_running_totals
from staylens.llm.documents import drop_null_ids, unique_column_name, word_count
from staylens.scratch import stored_copy
from staylens.sources.tables import create_small_df

Source = str | None
Pattern = tuple[Source, ...]
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

MAX_PATTERNS = 200_000

_COST_STEPS_PER_REPEAT = 8
_BUCKET_BITS = 12
_TOP_UP_DOCUMENTS = 64


@dataclass(frozen=True)
class MixPlan:
    """A mix plan: per-source ``sizes`` and ``targets``, and the ``flows`` of words from patterns to sources."""

    sizes: dict[Source, int]
    targets: dict[Source, float]
    flows: dict[tuple[Pattern, Source], int]
    _documents: DataFrame
    _cuts: DataFrame
    _source: str
    _seed: int

    def allocation(self) -> DataFrame:
        """Return each row's ``doc_id``, ``sources``, ``size``, ``copies`` and number of words ``taken``."""
        copies = _copy_count(col("cut"), col("draw"))
        return skew_join(self._documents, self._cuts, ["sources"]).select(
            "doc_id",
            "sources",
            "size",
            copies.alias("copies"),
            (copies * col("size")).alias("taken"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows with all their columns, each repeated by its planned copy count."""
        key_col, cutoff_col, copy_col = (
            unique_column_name(docs, name) for name in ("sources", "cut", "copy")
        )
        joined = drop_null_ids(docs).join(
            self._cuts.toDF(key_col, cutoff_col),
            _source_pattern(docs, self._source) == col(key_col),
        )
        copies = _copy_count(col(cutoff_col), _sampling_hash(self._seed)).cast("int")
        return joined.withColumn(copy_col, explode(array_repeat(lit(0), copies))).drop(
            key_col, cutoff_col, copy_col
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: int = 3,
    source_col: str = "source",
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the corpus word count, with at most ``max_repeats`` copies per document.

    ``source_col`` holds a source name or an array of names; null is treated as a regular source.
    ``weights`` maps sources to weights, defaulting to 0, or is a function that builds this mapping
    from the sources in code point order, null last. Each target is capped at ``max_repeats`` times
    its source's size, and the excess is redistributed to the other sources by weight. If overlapping
    sources cannot all reach their targets, the flows minimize the shortfall.

    Documents are never split, so a pattern can miss its allocation by up to half a document. A null or
    blank text has size 0. Rows with a duplicate id in a pattern all count and get the same copy count.
    Sampling depends only on the ids and ``seed``. Up to 200,000 patterns are supported.
    Texts are never truncated. Rows with a null id are dropped, other columns are ignored regardless
    of their names, and an empty input yields an empty mix.
    """
    doc_cols = [
        _source_pattern(docs, source_col).alias("sources"),
        word_count(col("text")).alias("size"),
    ]
    documents, _ = stored_copy(
        drop_null_ids(docs).select(
            "doc_id", *doc_cols, _sampling_hash(seed).alias("draw")
        )
    )
    totals = (
        documents.groupBy("sources")
        .sum("size")
        .orderBy("sources")
        .take(MAX_PATTERNS + 1)
    )
    if len(totals) > MAX_PATTERNS:
        raise ValueError(
            f"The documents have more than {MAX_PATTERNS} different sets of sources."
        )
    supplies = {tuple(pattern): size for pattern, size in totals}

    sizes = defaultdict(int)
    for pattern, size in supplies.items():
        for name in pattern:
            sizes[name] += size
    names = sorted(sizes, key=lambda name: (name is None, name))
    limits = {name: max_repeats * sizes[name] for name in names}
    weights = weights(names) if callable(weights) else weights
    targets = allocate_capped_shares(
        Fraction(fraction) * sum(supplies.values()), weights, limits
    )
    flows = solve_min_cost_flow(
        supplies, {name: round(target) for name, target in targets.items()}, max_repeats
    )

    allocations = [
        (
            list(pattern),
            *divmod(sum(flows.get((pattern, name), 0) for name in pattern), size or 1),
        )
        for pattern, size in supplies.items()
    ]
    allocations = materialize_lookup_table(
        create_small_df(
            docs.sparkSession,
            allocations,
            "sources array<string>, passes bigint, rest bigint",
        )
    )
    return MixPlan(
        dict(sizes),
        targets,
        flows,
        documents,
        materialize_lookup_table(_cuts(documents, allocations)),
        source_col,
        seed,
    )


def cycle_weights(*weights: float) -> Callable[[list[Source]], dict[Source, float]]:
    """Return a function that assigns these weights to the sources round-robin."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def allocate_capped_shares(
    total: Fraction, weights: Mapping[Source, float], limits: Mapping[Source, int]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at its limit and redistributing the excess by weight."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative.")
    positive_weights = {
        name: Fraction(weights[name]) for name in limits if weights.get(name)
    }
    shares = dict.fromkeys(limits, 0.0)
    remaining_weight = sum(positive_weights.values())
    for name in sorted(
        positive_weights, key=lambda name: limits[name] / positive_weights[name]
    ):
        amount = min(limits[name], total * positive_weights[name] / remaining_weight)
        shares[name], total, remaining_weight = (
            float(amount),
            total - amount,
            remaining_weight - positive_weights[name],
        )
    return shares


def solve_min_cost_flow(
    supplies: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[tuple[Pattern, Source], int]:
    """Compute the min-cost maximum flow of words from patterns to their sources.

    Each eighth of a pass over a pattern costs more per word than the previous one. Uses the successive
    shortest path algorithm. Only the arcs that supply the patterns have a cost, so the shortest
    path is any path in the residual graph from the cheapest such arc that still has one.
    """
    unmet_demand = dict(quotas)
    inflows: dict[Source, dict[Pattern, int]] = {
        name: defaultdict(int) for name in quotas
    }
    exhausted: set[Source] = set()
    for cost in range(max_repeats * _COST_STEPS_PER_REPEAT):
        for pattern, size in supplies.items():
            capacity = (
                size * (cost + 1) // _COST_STEPS_PER_REPEAT
                - size * cost // _COST_STEPS_PER_REPEAT
            )
            while capacity and (
                path := _find_augmenting_path(pattern, inflows, unmet_demand, exhausted)
            ):
                reverse_arcs = [
                    (supplier, name)
                    for (_, name), (supplier, _) in zip(path, path[1:], strict=False)
                ]
                amount = min(
                    capacity,
                    unmet_demand[path[-1][1]],
                    *[inflows[name][supplier] for supplier, name in reverse_arcs],
                )
                for supplier, name in path:
                    inflows[name][supplier] += amount
                for supplier, name in reverse_arcs:
                    inflows[name][supplier] -= amount
                unmet_demand[path[-1][1]] -= amount
                capacity -= amount
    return {
        (supplier, name): amount
        for name, flows in inflows.items()
        for supplier, amount in flows.items()
        if amount
    }


def _find_augmenting_path(
    start: Pattern,
    inflows: Mapping[Source, Mapping[Pattern, int]],
    unmet_demand: Mapping[Source, int],
    exhausted: set[Source],
) -> Sequence[tuple[Pattern, Source]]:
    """Return the forward arcs of an augmenting path from ``start`` to a source below its quota, using BFS.

    Each arc into a saturated source frees one of its suppliers for the next arc. Sources with no
    augmenting path can never gain one, so they are added to ``exhausted``.
    """
    visited: set[Source] = set()
    queue = deque([((), [start])])
    while queue:
        path, suppliers = queue.popleft()
        for supplier in suppliers:
            for name in supplier:
                if unmet_demand[name]:
                    return (*path, (supplier, name))
                if name not in visited and name not in exhausted:
                    visited.add(name)
                    queue.append(
                        (
                            (*path, (supplier, name)),
                            filter(inflows[name].get, inflows[name]),
                        )
                    )
    exhausted |= visited
    return ()


def _cuts(documents: DataFrame, allocations: DataFrame) -> DataFrame:
    """Compute each pattern's ``cut``: its full ``passes``, and the hashes that get an extra copy to cover ``rest``.

    These are all sampling hashes ``below`` the first that does not fit, plus the top-up hashes in ``spare``.
    """
    remainder_docs = skew_join(documents, allocations, ["sources"]).where("rest > 0")
    sizes_by_hash = remainder_docs.groupBy("sources", "rest", "draw").agg(
        F.sum("size").alias("size")
    )
    running_totals = with_running_totals(
        sizes_by_hash,
        ["sources"],
        shiftright("draw", 64 - _BUCKET_BITS),
        ["draw"],
        ["size"],
    )
    top_up_candidates = (
        running_totals.where("size_before + size > rest")
        .withColumn(
            "place", row_number().over(Window.partitionBy("sources").orderBy("draw"))
        )
        .where(col("place") <= _TOP_UP_DOCUMENTS)
        .groupBy("sources")
        .agg(
            expr("max(rest - size_before) AS gap"),
            expr("sort_array(collect_list(struct(draw, size))) AS next"),
        )
    )
    top_up_hashes = _select_top_up_documents(col("next"), col("gap"))
    cutoff = struct(
        "passes", col("next")[0]["draw"].alias("below"), top_up_hashes.alias("spare")
    )
    return skew_join(allocations, top_up_candidates, ["sources"]).select(
        "sources", cutoff.alias("cut")
    )


def _select_top_up_documents(documents: Column, gap: Column) -> Column:
    """Greedily fill ``gap`` and return the sampling hashes of the selected documents.

    The smallest unselected document is also included if overshooting gets closer to the target.
    """

    def make_state(remaining: Column, hashes: Column) -> Column:
        return struct(remaining.alias("gap"), hashes.alias("draws"))

    def add_if_fits(state: Column, document: Column) -> Column:
        updated = make_state(
            state["gap"] - document["size"],
            array_append(state["draws"], document["draw"]),
        )
        return when(document["size"] <= state["gap"], updated).otherwise(state)

    def finish(state: Column) -> Column:
        unselected = F.filter(
            documents,
            lambda document: ~array_contains(state["draws"], document["draw"]),
        )
        smallest = array_min(
            transform(
                unselected, lambda x: struct(x["size"].alias("size"), x.alias("one"))
            )
        )
        with_smallest = array_append(state["draws"], smallest["one"]["draw"])
        return when(smallest["size"] < 2 * state["gap"], with_smallest).otherwise(
            state["draws"]
        )

    return aggregate(
        documents, make_state(gap, array().cast("array<bigint>")), add_if_fits, finish
    )


def _copy_count(cutoff: Column, doc_hash: Column) -> Column:
    return cutoff["passes"] + when(
        (doc_hash < cutoff["below"]) | array_contains(cutoff["spare"], doc_hash), 1
    ).otherwise(0)


def _source_pattern(docs: DataFrame, source_col: str) -> Column:
    if not isinstance(docs.schema[source_col].dataType, ArrayType):
        return array(col(source_col).cast("string"))
    names = array_sort(array_distinct(col(source_col).cast("array<string>")))
    return when(F.size(names) > 0, names).otherwise(array(lit(None)))


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), col("doc_id").cast("bigint"))
