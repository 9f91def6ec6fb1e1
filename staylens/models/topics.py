"""Extract topics from guest reviews and compute their weight in each neighbourhood.

A sentence is usually about one thing, so the model is a mixture in which each sentence draws all
its terms from one topic. It is fitted by expectation maximisation (EM) over a term table, which may
be of any size: every iteration joins that table to the distinct sentences and re-aggregates it.

Each topic is initialised from the sentences containing one *anchor* term. Anchors are chosen
greedily: the next is the most frequent term in sentences unlike those of the previous anchors.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    md5,
    posexplode,
    product,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    unhex,
)

from staylens.distributed.joins import (
    skew_join,
    salted_join,
    find_hot_keys,
    materialize_lookup_table,
)
from staylens.functions.text import sentences, words
from staylens.operators.columns import join_neighbourhood
from staylens.scratch import materialize_with_metrics, stored_copy

_TERMS_PER_LABEL = 8
_SMOOTHING = 0.01
_CONVERGENCE_TOLERANCE = 1e-3


def extract_review_topics(
    listings: DataFrame, reviews: DataFrame, topics: int = 6, max_iter: int = 12
) -> DataFrame:
    """Return ``top_terms``, word ``mentions`` and their share (``weight``) per neighbourhood and ``topic``.

    Topics are numbered from most to least discussed. Reviews are deduplicated and stop words are
    removed. Every neighbourhood with a comment has a row for each topic, and its weights sum to 1;
    they are uniform if no terms remain in its comments.
    """
    sentence_counts, _ = stored_copy(
        _count_sentences_by_neighbourhood(listings, reviews)
    )
    corpus = _SentenceCorpus(sentence_counts)
    model = corpus.themes_from(corpus.anchored(topics), topics)
    for _ in range(max_iter):
        previous, model = model, corpus.themes_from(corpus.shares_under(model), topics)
        if sum(
            abs(a - b) for a, b in zip(previous.sizes, model.sizes, strict=True)
        ) <= _CONVERGENCE_TOLERANCE * sum(model.sizes):
            break

    topic_order = sorted(range(topics), key=lambda topic: -model.sizes[topic])
    posteriors = corpus.shares_under(model).select("sentence", "shares")
    term_counts = sentence_counts.select(
        "neighbourhood", "sentence", (col("count") * size("terms")).alias("uses")
    )
    mentions = [
        coalesce(F.sum(col("uses") * col("shares")[topic]), lit(0.0))
        for topic in topic_order
    ]
    weights = (
        salted_join(term_counts, posteriors, "sentence", spread_by="neighbourhood")
        .groupBy("neighbourhood")
        .agg(array(*mentions).alias("by_topic"), F.sum("uses").alias("all_mentions"))
        .select("*", posexplode("by_topic").alias("topic", "mentions"))
        .withColumn(
            "weight", coalesce(try_divide("mentions", "all_mentions"), lit(1 / topics))
        )
    )
    labelled = skew_join(
        weights, materialize_lookup_table(model.labels(topic_order)), ["topic"]
    )
    return labelled.select("neighbourhood", "topic", "top_terms", "mentions", "weight")


class _TopicModel:
    """Expected counts (``uses``) per ``term`` and topic, and the total count of each topic (``sizes``)."""

    def __init__(self, term_counts: DataFrame, num_topics: int):
        sizes = array(
            *[
                coalesce(F.sum(col("uses")[topic]), lit(0.0))
                for topic in range(num_topics)
            ]
        )
        self.uses, metrics = materialize_with_metrics(
            term_counts, sizes=sizes, terms=count("*")
        )
        self.sizes = metrics["sizes"]
        self.term_count = metrics["terms"]

    def labels(self, topic_order: list[int]) -> DataFrame:
        """Return the ``top_terms`` per ``topic``, where output topic ``i`` is model topic ``topic_order[i]``."""
        by_topic = posexplode(
            array(*[F.round(col("uses")[topic], 3) for topic in topic_order])
        ).alias("topic", "uses")
        term_rank = row_number().over(
            Window.partitionBy("topic").orderBy(desc("uses"), "term")
        )
        return (
            self.uses.select("term", by_topic)
            .where(col("uses") >= 0.5)
            .withColumn("place", term_rank)
            .where(col("place") <= _TERMS_PER_LABEL)
            .groupBy("topic")
            .agg(
                array_join(
                    sort_array(collect_list(struct("place", "term")))["term"], ", "
                ).alias("top_terms")
            )
        )


class _SentenceCorpus:
    """Distinct sentences with their ``terms`` and ``count``. ``shares`` holds a sentence's topic weights."""

    def __init__(self, sentence_counts: DataFrame):
        self._rows, _ = stored_copy(
            sentence_counts.groupBy("sentence", "terms").agg(
                F.sum("count").alias("count")
            )
        )
        self._uses = self._rows.select(
            "sentence", "count", explode("terms").alias("term")
        )
        self._common_terms = find_hot_keys(self._uses, "term")

    def anchored(self, num_topics: int) -> DataFrame:
        """Select anchor terms and give each sentence weight 1 in every topic whose anchor it contains."""
        anchors: list[str | None] = []
        scored_sentences = self._rows.withColumn("novelty", lit(1.0))
        for _ in range(num_topics):
            term_novelty = _aggregate_by_term(
                scored_sentences, F.sum(col("count") * col("novelty")).alias("novelty")
            )
            anchors.append(
                term_novelty.selectExpr(
                    "max(struct(round(novelty, 6), term)).term"
                ).first()[0]
            )
            has_anchor = arrays_overlap(
                "terms", lit(anchors).cast("array<string>")
            ).cast("int")
            term_coverage = _aggregate_by_term(
                self._rows,
                (F.sum(col("count") * has_anchor) / F.sum("count")).alias("covered"),
            )
            scored_sentences = self._summarised(
                term_coverage, product(1 - col("covered")).alias("novelty")
            )
        anchor_indicators = [
            array_contains("terms", lit(anchor).cast("string")).cast("double")
            for anchor in anchors
        ]
        return self._rows.withColumn("shares", array(*anchor_indicators))

    def themes_from(self, assignments: DataFrame, num_topics: int) -> _TopicModel:
        """Run the M-step: sum term counts per topic, weighted by each sentence's ``shares``."""
        expected_counts = array(
            *[F.sum(col("count") * col("shares")[topic]) for topic in range(num_topics)]
        )
        return _TopicModel(
            _aggregate_by_term(assignments, expected_counts.alias("uses")), num_topics
        )

    def shares_under(self, model: _TopicModel) -> DataFrame:
        """Run the E-step: compute the posterior probability of each topic, given a sentence's terms."""

        def log_probability(topic: int) -> Column:
            smoothed_size = model.sizes[topic] + _SMOOTHING * (model.term_count + 1)
            return log(lit(smoothed_size)) + F.sum(
                log((col("uses")[topic] + _SMOOTHING) / smoothed_size)
            )

        return (
            self._summarised(
                model.uses,
                array(*map(log_probability, range(len(model.sizes)))).alias("logs"),
            )
            .withColumn(
                "odds", expr("transform(logs, one -> exp(one - array_max(logs)))")
            )
            .withColumn(
                "shares",
                expr(
                    "transform(odds, one -> one / aggregate(odds, 0D, (a, b) -> a + b))"
                ),
            )
        )

    def _summarised(self, term_stats: DataFrame, agg_expr: Column) -> DataFrame:
        """Join per-term statistics to each sentence's terms and aggregate them by sentence."""
        joined = salted_join(
            self._uses, term_stats, "term", spread_by="sentence", hot=self._common_terms
        )
        return joined.groupBy("sentence", "count").agg(
            collect_list("term").alias("terms"), agg_expr
        )


def _aggregate_by_term(df: DataFrame, agg_expr: Column) -> DataFrame:
    return df.withColumn("term", explode("terms")).groupBy("term").agg(agg_expr)


def _count_sentences_by_neighbourhood(
    listings: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count sentences per neighbourhood and set of ``terms``; ``sentence`` is a hash of the terms."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    terms = sort_array(
        array_distinct(
            F.filter(words(col("text")), lambda word: ~word.isin(stop_words))
        )
    )
    comments = (
        reviews.where(col("comments").isNotNull())
        .select("id", "listing_id", "comments")
        .distinct()
    )
    review_sentences = comments.select(
        "listing_id", explode(sentences(col("comments"))).alias("text")
    )
    return (
        join_neighbourhood(
            review_sentences.groupBy("listing_id", terms.alias("terms")).count(),
            listings,
        )
        .groupBy("neighbourhood", "terms")
        .agg(F.sum("count").alias("count"))
        .withColumn("sentence", unhex(md5(array_join("terms", " "))))
    )
