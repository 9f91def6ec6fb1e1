"""Allow or block URLs by rules, falling back to boosted trees, using only DataFrame functions.

All features are derived from the URL: lengths, depths, digit ratio, character entropy, query
parameter count, and the block rate of labelled URLs with the same host suffix, file extension or
first path segment. Training URLs get those rates by out-of-fold target encoding, so that a URL's own
label does not leak into its features.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    lit,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    when,
)

from staylens.distributed.joins import skew_join, materialize_lookup_table
from staylens.llm.boosting import fit_boosted_trees
from staylens.llm.documents import deterministic_uniform, lower_ascii
from staylens.scratch import materialize_with_metrics, stored_copy

ALLOW, BLOCK = "allow", "block"

_FOLDS = 4
# Pseudo-count that smooths each suffix's block rate towards the overall rate.
_PRIOR_URLS = 2
_LEXICAL_FEATURES = (
    "length",
    "host_length",
    "host_depth",
    "path_depth",
    "hyphens",
    "digit_ratio",
    "entropy",
    "parameters",
)
_SUFFIXES = ("top_level", "domain", "site", "extension", "section")
_FEATURES = (*_LEXICAL_FEATURES, *[f"{suffix}_rate" for suffix in _SUFFIXES])


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    labelled: DataFrame | None = None,
    max_examples: int = 200_000,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and predicted ``block_score``.

    ``rules`` maps a host and path prefix, such as ``example.com/ads/``, to ``allow`` or ``block``.
    A rule matches its host and all subdomains. The longest match applies, with ties going to the
    first rule. If none matches, ``rule`` is null and a score above ``block_threshold`` blocks the URL.

    The model is trained on ``labelled``, with columns ``url`` and ``blocked``, or by default on the
    pages that match a rule. At most ``max_examples`` distinct examples are sampled by hash. With no
    examples, every score is 0.5. A URL that is null or lacks ``://`` has an empty host and path.
    Duplicate rows get identical results, and null ids pass through.
    URLs are never truncated, other columns are ignored regardless of their names, and an empty
    input yields an empty result.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule must say {ALLOW!r} or {BLOCK!r}.")
    pages_with_rules = _parsed(pages.select("page_id", "url")).withColumn(
        "ruling", _match_longest_rule(rules)
    )
    if labelled is None:
        labelled = pages_with_rules.withColumn(
            "blocked", col("ruling.verdict") == BLOCK
        )

    examples = _with_url_features(
        _parsed(_sample_examples(labelled, max_examples))
    ).withColumn("fold", pmod(F.hash("url"), _FOLDS))
    examples, metrics = materialize_with_metrics(
        examples, rate=avg(col("blocked").cast("int"))
    )
    rates = _SuffixRates(examples, metrics["rate"] or 0.0)
    model = fit_boosted_trees(rates.attached(examples), _FEATURES, "blocked")

    features = rates.attached(
        _with_url_features(pages_with_rules).withColumn("fold", lit(_FOLDS))
    )
    scored = features.withColumn("block_score", model.probability())
    verdict = coalesce(
        "ruling.verdict",
        when(col("block_score") > block_threshold, BLOCK).otherwise(ALLOW),
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        verdict.alias("verdict"),
        "block_score",
    )


class _SuffixRates:
    """Smoothed block rates per suffix: one out-of-fold rate per fold, followed by the rate over all folds."""

    def __init__(self, examples: DataFrame, overall_rate: float):
        def out_of_fold_rate(fold: int) -> Column:
            is_other_fold = col("fold") != fold
            blocked_count = count_if(is_other_fold & col("blocked"))
            return (blocked_count + _PRIOR_URLS * overall_rate) / (
                count_if(is_other_fold) + _PRIOR_URLS
            )

        rates = array(*map(out_of_fold_rate, range(_FOLDS + 1))).alias("rates")
        self._tables = {
            suffix: materialize_lookup_table(examples.groupBy(suffix).agg(rates))
            for suffix in _SUFFIXES
        }
        self._overall = overall_rate

    def attached(self, urls: DataFrame) -> DataFrame:
        """Add a ``<suffix>_rate`` column for each suffix type, selecting the rate by the row's ``fold``."""
        for suffix, table in self._tables.items():
            rate = coalesce(col("rates")[col("fold")], lit(self._overall))
            urls = (
                skew_join(urls, table, [suffix])
                .withColumn(f"{suffix}_rate", rate)
                .drop("rates")
            )
        return urls


def _sample_examples(labelled: DataFrame, limit: int) -> DataFrame:
    distinct_df, count = stored_copy(
        labelled.select("url", "blocked").dropna().distinct()
    )
    sampled_df = distinct_df.where(
        deterministic_uniform("url") <= limit / max(1, count)
    )
    return (
        sampled_df.orderBy(deterministic_uniform("url"), "url", "blocked")
        .limit(limit)
        .hint("rebalance")
    )


def _parsed(df: DataFrame) -> DataFrame:
    url, pattern = coalesce(col("url").cast("string"), lit("")), "://([^/?#]*)([^?#]*)"
    return df.withColumns(
        {
            "url": url,
            "host": lower_ascii(regexp_extract(url, pattern, 1)),
            "path": regexp_extract(url, pattern, 2),
        }
    )


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    """Return a struct of the longest ``rule`` that matches ``host`` and ``path``, and its ``verdict``."""
    cases = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(lower_ascii(lit(f".{host}")))
        is_match &= col("path").startswith(slash + path)
        cases.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _with_url_features(urls: DataFrame) -> DataFrame:
    """Add the lexical feature and suffix columns."""
    length = F.length("url")
    hostname = regexp_replace(substring_index("host", "@", -1), r":\d*\z", "")

    def count_matches(pattern: str, text: Column | str) -> Column:
        return regexp_count(text, lit(pattern))

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(replace("url", character)) / length
        return acc - probability * log2(probability)

    entropy = aggregate(array_distinct(split("url", "")), lit(0.0), add_entropy_term)
    return urls.withColumns(
        {
            "length": length,
            "host_length": F.length("host"),
            "host_depth": count_matches(r"[^.]+", hostname),
            "path_depth": count_matches(r"[^/]+", "path"),
            "hyphens": count_matches("-", "host"),
            "digit_ratio": count_matches(r"\d", "url") / greatest(length, lit(1)),
            "entropy": when(length > 0, entropy).otherwise(0.0),
            "parameters": count_matches(
                r"[^&]+", regexp_extract("url", r"\A[^?#]*\?([^#]*)", 1)
            ),
            "top_level": substring_index(hostname, ".", -1),
            "domain": substring_index(hostname, ".", -2),
            "site": substring_index(hostname, ".", -3),
            "extension": lower(regexp_extract("path", r"\.(\w{1,5})\z", 1)),
            "section": regexp_extract("path", r"\A/([^/]*)/", 1),
        }
    )
