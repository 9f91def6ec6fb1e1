"""Deduplicate runs of lines across a corpus with winnowing, using only built-in DataFrame functions.

A *window* is a short run of consecutive lines that meets the removal threshold; any longer run is a
union of windows. Winnowing selects the line with the minimum hash in each window as its
*fingerprint*. Identical windows select the same line, so every duplicate is guaranteed to share a
fingerprint with its original. Overlapping windows usually share a fingerprint, and only the
fingerprint positions are shuffled, never the text.

Each occurrence of a fingerprint is joined to its first occurrence, and the match is extended in both
directions using the hashes of neighbouring lines stored in the same row. A boilerplate line may
first occur in a different context, so unmatched windows are joined again with the hash of the whole
window as the join key. This finds every duplicate without an all-pairs comparison. Overlapping
matches combine into runs of any length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from staylens.distributed.joins import skew_join
from staylens.llm.documents import (
    drop_null_ids,
    join_by_id,
    select_texts,
    unique_column_name,
    word_count,
)
from staylens.scratch import stored_copy

_TRIM_CHARS = " \t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    count_as: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate runs of lines from ``text`` and add the number of removed lines as ``count_as``.

    A line is removed if it belongs to a run of at least ``min_lines`` lines or ``min_words`` words
    that also starts earlier, either in a document with a lower id or in the same document.
    Lines are trimmed and compared by 64-bit hash. Blank lines neither count towards nor break a run,
    and are removed only when they fall inside one.

    Null texts and texts without duplicates are unchanged. Rows with the same id and text are treated
    as one document and get the same result. Other columns pass through, except that an existing
    ``count_as`` column is overwritten. Texts are never truncated, rows with a null id are dropped,
    and empty input returns an empty result.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run needs at least one line and one word.")
    duplicates_col = unique_column_name(docs, "runs")
    runs_df = _find_repeated_runs(select_texts(docs), min_lines, min_words)
    doc_runs_df = runs_df.groupBy("doc_id").agg(
        collect_set(struct("version", "first", "last")).alias(duplicates_col)
    )

    def get_duplicate_line_numbers(version: Column) -> Column:
        version_runs = F.filter(duplicates_col, lambda run: run["version"] == version)
        return array_distinct(
            flatten(
                transform(version_runs, lambda run: sequence(run["first"], run["last"]))
            )
        )

    def drop_duplicate_lines(lines: Column) -> Column:
        retained_line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), duplicates_col
        )
        return array_join(
            transform(retained_line_numbers, lambda line_number: lines[line_number]),
            "\n",
        )

    line_numbers = when(
        col(duplicates_col).isNotNull(),
        _let(xxhash64("text"), get_duplicate_line_numbers),
    ).otherwise(array())
    flagged_df = join_by_id(drop_null_ids(docs), doc_runs_df, "left").withColumn(
        duplicates_col, line_numbers
    )
    text = when(
        size(duplicates_col) > 0, _let(split("text", "\n"), drop_duplicate_lines)
    ).otherwise(col("text"))
    return flagged_df.withColumns(
        {"text": text, count_as: size(duplicates_col).cast("bigint")}
    ).drop(duplicates_col)


def _find_repeated_runs(texts: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of runs that duplicate earlier ones. Runs may overlap."""
    fingerprints_df, _ = stored_copy(
        _winnow_fingerprints(_hash_lines(texts), min_lines, min_words)
    )
    matches_df, _ = stored_copy(_extend_matches(fingerprints_df))
    window_hash = expr(
        "xxhash64(key, slice(above.hash, 1, window.up), window, slice(below.hash, 1, window.down))"
    )
    unmatched_df = (
        matches_df.withColumn(
            "window", explode(F.filter("windows", lambda window: ~_is_matched(window)))
        )
        .withColumns({"windows": array("window"), "key": window_hash})
        .select(*fingerprints_df.columns)
    )
    return (
        matches_df.unionByName(_extend_matches(unmatched_df))
        .where(exists("windows", _is_matched))
        .selectExpr(
            "place.doc_id",
            "place.version",
            "if(up = 0, place.number, above[up - 1].number) AS first",
            "if(down = 0, place.number, below[down - 1].number) AS last",
        )
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Hash each text's non-blank ``lines``. ``version`` distinguishes different texts with the same id."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        line_hash = xxhash64(btrim(line, lit(_TRIM_CHARS)))
        return struct(
            line_number.alias("number"),
            line_hash.alias("hash"),
            word_count(line).alias("words"),
        )

    lines = F.filter(
        transform(split("text", "\n"), build_line_struct),
        lambda line: line["words"] > 0,
    )
    return stored_copy(
        texts.select("doc_id", xxhash64("text").alias("version"), lines.alias("lines"))
    )[0]


def _winnow_fingerprints(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return one row per line that has the minimum hash in a window, with that hash as ``key``.

    ``windows`` records how many lines those windows extend ``up`` and ``down``. ``above`` and
    ``below`` hold the neighbouring lines, nearest first.
    """
    context_size = max(min_lines - 1, 1)

    def build_windows(_: Column, start: Column) -> Column:
        def meets_threshold(run: Column) -> Column:
            total_words = aggregate(
                run, lit(0).cast("bigint"), lambda total, line: total + line["words"]
            )
            return (size(run) >= min_lines) | (total_words >= min_words)

        def locate_min_hash(run: Column) -> Column:
            offset = array_position(run["hash"], array_min(run["hash"])).cast("int") - 1
            return struct(
                (start + offset).alias("at"),
                offset.alias("up"),
                (size(run) - 1 - offset).alias("down"),
            )

        lengths = sequence(lit(1), least(lit(context_size + 1), size("lines") - start))
        runs = transform(lengths, lambda length: F.slice("lines", start + 1, length))
        return transform(F.filter(runs, meets_threshold), locate_min_hash)

    def build_fingerprints(windows: Column) -> Column:
        def build_fingerprint(line: Column, index: Column) -> Column:
            start = greatest(index - context_size, lit(0))
            line_windows = F.filter(
                flatten(F.slice(windows, start + 1, index - start + 1)),
                lambda window: window["at"] == index,
            )
            return struct(
                line["hash"].alias("key"),
                struct("doc_id", "version", line["number"].alias("number")).alias(
                    "place"
                ),
                transform(line_windows, lambda window: window.dropFields("at")).alias(
                    "windows"
                ),
                transform(
                    reverse(F.slice("lines", start + 1, index - start)),
                    _drop_words_field,
                ).alias("above"),
                transform(
                    F.slice("lines", index + 2, context_size), _drop_words_field
                ).alias("below"),
            )

        return transform("lines", build_fingerprint)

    return docs.select(
        inline(_let(transform("lines", build_windows), build_fingerprints))
    ).where("size(windows) > 0")


def _extend_matches(fingerprints_df: DataFrame) -> DataFrame:
    """Join each later occurrence of a ``key`` to the first and count the matching lines ``up`` and ``down``."""
    first_occurrence = F.min(
        struct(
            "place", col("above.hash").alias("above"), col("below.hash").alias("below")
        )
    )
    originals_df = (
        fingerprints_df.groupBy("key")
        .agg(first_occurrence.alias("first"), count("*").alias("count"))
        .where("count > 1")
    )

    def count_matching_lines(side: str) -> Column:
        is_equal = zip_with(
            f"{side}.hash", f"first.{side}", lambda left, right: left.eqNullSafe(right)
        )
        return array_position(array_append(is_equal, False), False).cast("int") - 1

    return (
        skew_join(fingerprints_df, originals_df, ["key"], "inner")
        .where("place > first.place")
        .select(
            *fingerprints_df.columns,
            count_matching_lines("above").alias("up"),
            count_matching_lines("below").alias("down"),
        )
    )


def _is_matched(window: Column) -> Column:
    return (window["up"] <= col("up")) & (window["down"] <= col("down"))


def _drop_words_field(line: Column) -> Column:
    return line.dropFields("words")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]
