"""Parse the physical lines of CSV files with headers into records, in parallel within each file.

Spark's CSV reader needs one task per file in multi-line mode, and it applies one header to all
files. Deliveries have both multi-line text and differing headers, so files are read as splittable
lines of text, with these columns:

``file``      the file's path or id
``chunk``     the id of a bounded, contiguous range of the file's lines; ids increase through the file
``position``  the line's order within its chunk
``text``      the line without its line feed

A line with an odd number of quotes *toggles* the quote state: it opens or closes a multi-line cell. A
first pass counts the toggles per chunk to determine whether each chunk starts inside a cell. Only chunks
that contain part of a multi-line record need a shuffle afterwards; calendar files never do.
"""

import json
import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from staylens.distributed.joins import broadcast_if_small
from staylens.scratch import checkpoint_with_metrics
from staylens.sources.files import HadoopFiles
from staylens.sources.tables import create_empty_df

log = logging.getLogger(__name__)

LINES_PER_CHUNK = 65_536

_LINE_SCHEMA = "file string, chunk bigint, position bigint, text string"
# Captures a cell without its enclosing quotes.
_CELL_THEN_COMMA = r'\G"?+((?<=")(?:[^"]++|"")*+(?=",)|[^,]*+)"?+,'
_QUOTE_AT_CELL_EDGE = r'(?:\A|,)"|"(?:,|\r?\z)'
_BYTE_ORDER_MARK_OR_LINE_END = r"\A\ufeff|\r\z"
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
_BYTES_PER_CHUNK_ROW = 100
# ``monotonically_increasing_id`` stores the row number within a partition in the lower 33 bits.
_ROWS_PER_TASK = 2**33


def lines_of_files(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, directory or glob pattern; return an empty DataFrame if nothing matches.

    Each input split is divided into chunks, so records from a non-splittable compressed file are
    still assembled in parallel.
    """
    paths = HadoopFiles(spark, path).matching(path)
    if not paths:
        log.warning("Found no files at %s.", path)
        return create_empty_df(spark, _LINE_SCHEMA)
    escaped_paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", matched_path) for matched_path in paths
    ]
    lines = spark.read.text(escaped_paths, lineSep="\n", recursiveFileLookup=True)
    numbered_lines = lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("text"),
    )
    chunk_expr = f"split * {_ROWS_PER_TASK // LINES_PER_CHUNK} + position % {_ROWS_PER_TASK} div {LINES_PER_CHUNK}"
    return _with_fixed_splits(
        numbered_lines.selectExpr("file", f"{chunk_expr} AS chunk", "position", "text")
    )


def read_lines_from_table(
    csv_lines: DataFrame, dataset: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Read one dataset's lines from a table with one row per physical line."""
    return csv_lines.where(col("dataset") == dataset).select(
        col("file_id").alias("file"),
        floor((col("line_no") - 1) / lines_per_chunk).alias("chunk"),
        col("line_no").alias("position"),
        col("line_text").alias("text"),
    )


class CsvFiles:
    """A set of CSV files with headers. The constructor eagerly scans the lines to build chunk metadata."""

    def __init__(self, lines: DataFrame):
        self.spark = lines.sparkSession
        self._lines = lines
        self._chunks, self._extent = checkpoint_with_metrics(
            _build_chunk_metadata(lines),
            chunks=count("*"),
            lines=expr("coalesce(sum(lines), 0)"),
            multiline=expr("coalesce(sum(if(multiline, lines, 0)), 0)"),
            name_bytes=expr("coalesce(sum(octet_length(string(file))), 0)"),
        )

    def headers(self) -> DataFrame:
        """Return one row per ``file``, with its column names in the ``header`` array."""
        return self._chunks.where("opens_file").select("file", "header")

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Return one row per record, excluding headers and blank lines.

        ``text`` is the raw record and ``cells`` holds its cells without enclosing quotes.
        ``slots`` holds the cell index of each of ``columns``, or -1 if the file lacks that
        column. ``too_long`` flags records with more cells than the header.
        """
        requested_cols = from_json(lit(json.dumps(list(columns))), "array<string>")
        cell_indices = transform(
            requested_cols,
            lambda name: (array_position("header", name) - 1).cast("int"),
        )
        layout = self._chunks.withColumns(
            {"slots": cell_indices, "width": size("header")}
        ).drop("header")
        layout_bytes = self._extent["name_bytes"] + self._extent["chunks"] * (
            _BYTES_PER_CHUNK_ROW + 4 * len(columns)
        )
        lines = self._lines.join(
            broadcast_if_small(layout, layout_bytes), ["file", "chunk"]
        )
        # Explode a single-element array so that downstream filters do not re-evaluate the split.
        cells = explode(array(_split_cells(col("text"))))
        return (
            self._whole_records(lines.where("NOT opens_file OR position > first_line"))
            .withColumn("text", expr(r"trim(TRAILING '\r' FROM text)"))
            .where(col("text") != "")
            .withColumn("cells", cells)
            .withColumn("too_long", size("cells") > col("width"))
        )

    def _whole_records(self, lines: DataFrame) -> DataFrame:
        """Assemble lines into records.

        Chunks of single-line records bypass the shuffle, unless there are too few to justify an extra scan.
        """
        if self._extent["multiline"] > self._extent["lines"] / 2:
            return _assemble_records(lines)
        single_line_records = lines.where(~col("multiline")).select(
            "file", "slots", "width", "text"
        )
        if not self._extent["multiline"]:
            return single_line_records
        return single_line_records.unionByName(
            _assemble_records(lines.where("multiline"))
        )


def collect_header_names(headers: DataFrame) -> list[str]:
    """Return the distinct column names in the ``header`` arrays, ordered by their earliest position."""
    names = headers.select(posexplode("header").alias("place", "name"))
    min_positions = (
        names.groupBy("name").agg(F.min("place").alias("place")).select("place", "name")
    )
    return [name for _, name in sorted(min_positions.collect())]


def undouble_quotes(cell: Column) -> Column:
    """Unescape doubled quotes in a CSV cell. Only needed for string columns."""
    return replace(cell, lit('""'), lit('"'))


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin the input splits so that chunk ids and positions are stable across passes.

    Spark recomputes split sizes for each query from the cores currently available. An RDD has fixed
    partitions; this one stays in the JVM and can still be recomputed after executor loss.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()), spark
    )


def _split_cells(record: Column) -> Column:
    cells = regexp_extract_all(concat(record, lit(",")), lit(_CELL_THEN_COMMA))
    return when(record.contains('"'), cells).otherwise(split(record, ","))


def _with_quote_toggles(lines: DataFrame) -> DataFrame:
    """Flag lines that open or close a multi-line cell.

    A stray quote in the middle of an unquoted cell, as in ``32" screen``, does not toggle the quote state.
    """
    has_odd_quotes = expr(
        """(octet_length(text) - octet_length(replace(text, '"'))) % 2 = 1"""
    )
    return lines.withColumn(
        "toggles", has_odd_quotes & col("text").rlike(_QUOTE_AT_CELL_EDGE)
    )


def _build_chunk_metadata(lines: DataFrame) -> DataFrame:
    """Return one row per chunk with its file's header and the quote state carried over from earlier chunks.

    An unterminated opening quote is ignored, so that the rest of the file is not parsed as one cell.

    Spark uses a sort-based aggregate when the buffer holds a string. The ``collect_set`` in
    ``has_toggles`` forces an object hash aggregate with one entry per chunk, which avoids sorting all lines.
    """
    chunks = lines.sparkSession.sql(
        """
        WITH counted AS (
            SELECT file, chunk,
                count(*) AS lines,
                min(position) AS first_line,
                min_by(text, position) AS first_text,
                array_contains(collect_set(toggles), true) AS has_toggles,
                count_if(toggles) AS own_toggles,
                min(if(toggles, position, NULL)) AS first_toggle,
                max(if(toggles, position, NULL)) AS last_toggle
            FROM {lines}
            GROUP BY file, chunk
        ), in_context AS (
            SELECT *,
                chunk = min(chunk) OVER whole_file AS opens_file,
                first(first_text) OVER whole_file AS header,
                sum(own_toggles) OVER whole_file AS all_toggles,
                coalesce(sum(own_toggles) OVER earlier, 0) AS earlier_toggles,
                max(if(own_toggles > 0, chunk, NULL)) OVER earlier AS last_toggling_chunk
            FROM counted
            WINDOW
                whole_file AS (PARTITION BY file ORDER BY chunk
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
                earlier AS (PARTITION BY file ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        )
        SELECT file, chunk, opens_file, header, lines, first_line, first_toggle,
            if(earlier_toggles % 2 = 1 AND earlier_toggles < all_toggles, last_toggling_chunk, NULL) AS continues,
            if(all_toggles % 2 = 1 AND earlier_toggles + own_toggles = all_toggles, last_toggle, NULL) AS never_closed,
            has_toggles OR continues IS NOT NULL AS multiline
        FROM in_context
        """,
        lines=_with_quote_toggles(lines),
    )
    column_names = _split_cells(
        regexp_replace("header", _BYTE_ORDER_MARK_OR_LINE_END, "")
    )
    return chunks.withColumn("header", transform(column_names, undouble_quotes))


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines into records with one shuffle, keyed by the chunk where each record starts (``home``)."""
    return lines.sparkSession.sql(
        r"""
        WITH placed AS (
            SELECT *,
                if(position > first_toggle, chunk, coalesce(continues, chunk)) AS home,
                int(toggles AND NOT position <=> never_closed) AS flips
            FROM {lines}
        ), marked AS (
            SELECT *, (sum(flips) OVER (PARTITION BY file, home ORDER BY chunk, position) - flips) % 2 = 0 AS starts
            FROM placed
        ), numbered AS (
            SELECT *, count_if(starts) OVER (PARTITION BY file, home ORDER BY chunk, position) AS record
            FROM marked
        )
        SELECT file, first(slots) AS slots, first(width) AS width,
            array_join(sort_array(collect_list(struct(chunk, position, text))).text, '\n') AS text
        FROM numbered
        GROUP BY file, home, record
        """,
        lines=_with_quote_toggles(lines),
    )
