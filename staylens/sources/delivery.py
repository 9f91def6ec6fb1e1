"""Read a delivery of listings, calendar and review CSV files into typed DataFrames."""

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    col,
    count_if,
    expr,
    get,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
)

from staylens.functions import parsing
from staylens.sources import schemas
from staylens.sources.csv_records import (
    CsvFiles,
    lines_of_files,
    read_lines_from_table,
    collect_header_names,
    undouble_quotes,
)
from staylens.sources.inference import with_inferred_types
from staylens.sources.store import TableStore

log = logging.getLogger(__name__)

DATASETS = ("listings", "calendar", "reviews")
ISSUE_TYPES = ("skipped_file", "rejected_record", "unreadable_price")

# Null markers written by common export tools, matched whether quoted or not.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NULL_TOKEN_PATTERN = r"\A(?:{})\z".format("|".join(map(re.escape, NULL_TOKENS)))
_MAX_UNROLLED_COLUMNS = 3
# Suffix after the dataset name: empty for a directory, or an optional "-part" and a file extension.
_FILE_SUFFIX_GLOB = "{,{,-*}.csv{,.gz,.bz2}}"


def _parse_text(cell: Column) -> Column:
    return when(~cell.rlike(_NULL_TOKEN_PATTERN), undouble_quotes(cell))


def _parse_money(cell: Column) -> Column:
    return parsing.parse_price(nullif(cell, lit("")))


# Null tokens never parse as numbers, dates or flags, so only strings need an explicit check.
_PARSERS = {
    "string": _parse_text,
    "bigint": parsing.parse_whole_number,
    "double": parsing.parse_number,
    "date": parsing.parse_date,
    "money": _parse_money,
    "flag": parsing.parse_availability,
}
_TYPE_BY_COLUMN_NAME = {"price": "money", "available": "flag"}
_ISSUE_COLUMN = "staylens_issue"

# Columns whose type cannot be inferred from their values.
ESSENTIAL_COLUMN_TYPES = {
    "listings": {"zipcode": "string", "price": "money"},
    "calendar": {
        "zipcode": "string",
        "date": "date",
        "available": "flag",
        "price": "money",
    },
    "reviews": {"zipcode": "string", "date": "date"},
}


class TypingPolicy(NamedTuple):
    """Configuration for declared and inferred column types.

    ``kinds`` declares column types per dataset and defaults to :mod:`staylens.sources.schemas`.
    Undeclared columns are strings, unless ``infer`` is set and all their values are numeric.
    """

    infer: bool = False
    kinds: Mapping[str, Mapping[str, str]] | None = None

    def declared(self, dataset: str) -> Mapping[str, str]:
        """Return the parser type for each declared column of a dataset."""
        if self.kinds is not None:
            return self.kinds.get(dataset, {})
        return {
            name: _TYPE_BY_COLUMN_NAME.get(name, dtype)
            for name, dtype in schemas.column_types(dataset).items()
        }


class LoadResult(NamedTuple):
    """The number of records written and the data quality ``issues``, as ``(dataset, file, issue, detail)``.

    For a ``skipped_file``, ``detail`` lists the missing columns. For a ``rejected_record``, which has
    more cells than its header, it is the raw record. For an ``unreadable_price``, it is the raw price,
    and the record is loaded with a null price.
    """

    row_count: int
    issues: DataFrame


class Dataset:
    """The CSV files of one table. Columns are matched by exact name within each file.

    Files whose header lacks one of the ``required`` columns are skipped.
    """

    def __init__(
        self,
        name: str,
        lines: DataFrame,
        required: Sequence[str] = (),
        typing: TypingPolicy = TypingPolicy(),
    ):
        self.name = name
        self._files = CsvFiles(lines)
        self._required = list(required)
        self._kinds = typing.declared(name)
        self._infers_types = typing.infer

    def named_columns(self) -> list[str]:
        """Return the columns in the headers of valid files, with declared columns first."""
        header_cols = collect_header_names(
            self._checked_headers().where(col("missing_columns") == "")
        )
        declared_cols = [name for name in self._kinds if name in header_cols]
        return declared_cols + [name for name in header_cols if name not in self._kinds]

    def all_columns(self) -> list[str]:
        """Return all declared columns, followed by any extra columns found in the files."""
        return list(dict.fromkeys([*self._kinds, *self.named_columns()]))

    def load(self, store: TableStore, columns: Sequence[str]) -> LoadResult:
        """Parse the records once and overwrite the dataset's table with the accepted records, if there are any."""
        parsed_df = self._parsed(columns)
        undeclared_cols = [
            alias
            for name, alias in zip(columns, parsed_df.columns, strict=False)
            if name not in self._kinds
        ]
        target_store = (
            TableStore.in_scratch(store.spark)
            if self._infers_types and undeclared_cols
            else store
        )
        is_accepted = ~col(_ISSUE_COLUMN)["issue"].eqNullSafe("rejected_record")
        row_count, record_issues = target_store.write_accepted(
            self.name, parsed_df, is_accepted, _ISSUE_COLUMN
        )
        if row_count and target_store is not store:
            store.write_table(
                self.name,
                with_inferred_types(
                    target_store.read_table(self.name), undeclared_cols
                ),
            )

        issues = record_issues.dropna().select(f"{_ISSUE_COLUMN}.*")
        if self._required:
            skipped_files = self._checked_headers().where(col("missing_columns") != "")
            issues = issues.union(
                skipped_files.selectExpr(
                    "string(file)", "'skipped_file'", "missing_columns"
                )
            )
        return LoadResult(
            row_count, issues.select(lit(self.name).alias("dataset"), "*")
        )

    def rows(
        self,
        columns: Sequence[str] | None = None,
        issues_store: TableStore | None = None,
    ) -> DataFrame:
        """Return the accepted records, including duplicates. ``columns`` defaults to :meth:`all_columns`.

        Records are parsed once and staged in the shared scratch directory. Issue counts are logged, and the
        issues are written to the ``<name>_issues`` table in ``issues_store``, or in the staging store by default.
        """
        columns = self.all_columns() if columns is None else columns
        staging = TableStore.in_scratch(self._files.spark)
        result = self.load(staging, columns)
        write_issues(result.issues, issues_store or staging, f"{self.name}_issues")
        return (
            staging.read_table(self.name)
            if result.row_count
            else self._parsed(columns).drop(_ISSUE_COLUMN).limit(0)
        )

    def file_report(self) -> DataFrame:
        """Return one row per file with its column count, missing columns, record counts and ``status``."""
        counts = (
            self._files.records([])
            .groupBy("file")
            .agg(
                count_if(~col("too_long")).alias("accepted_records"),
                count_if("too_long").alias("rejected_records"),
            )
        )
        status = (
            when(col("missing_columns") != "", "invalid")
            .when(col("accepted_records") == 0, "empty")
            .otherwise("ok")
        )
        return (
            self._checked_headers()
            .select("file", size("header").alias("column_count"), "missing_columns")
            .join(counts, "file", "left")
            .fillna(0, ["accepted_records", "rejected_records"])
            .withColumn("status", status)
        )

    def _parsed(self, columns: Sequence[str]) -> DataFrame:
        """Parse each record into typed columns plus an issue column, which is null if there is no issue."""
        input_cols = (
            list(dict.fromkeys([*columns, "price"]))
            if "price" in self._kinds
            else list(columns)
        )
        indices_by_type, exprs = defaultdict(list), {}
        for index, name in enumerate(input_cols):
            dtype = self._kinds.get(name, "string")
            exprs[name] = f"{dtype}_values[{len(indices_by_type[dtype])}]"
            indices_by_type[dtype].append(index)
        typed_arrays = [
            _parse_cells(_PARSERS[dtype], indices).alias(f"{dtype}_values")
            for dtype, indices in indices_by_type.items()
        ]

        def build_issue(issue_type: str, detail: Column) -> Column:
            return struct(
                col("file").cast("string").alias("file"),
                lit(issue_type).alias("issue"),
                detail.alias("detail"),
            )

        issue_expr = when(col("too_long"), build_issue("rejected_record", col("text")))
        if "price" in self._kinds:
            raw_price = _parse_text(
                nullif(_get_cell(lit(input_cols.index("price"))), lit(""))
            )
            issue_expr = issue_expr.when(
                expr(exprs["price"]).isNull() & raw_price.isNotNull(),
                build_issue("unreadable_price", raw_price),
            )
        records = (
            self._records(input_cols)
            .select("*", *typed_arrays)
            .withColumn(_ISSUE_COLUMN, issue_expr)
        )
        return records.selectExpr(
            *[exprs[name] for name in columns], _ISSUE_COLUMN
        ).toDF(*_disambiguate_names(columns), _ISSUE_COLUMN)

    def _checked_headers(self) -> DataFrame:
        missing_cols = array_except(lit(self._required).cast("array<string>"), "header")
        return self._files.headers().withColumn(
            "missing_columns", array_join(missing_cols, ",")
        )

    def _records(self, columns: Sequence[str]) -> DataFrame:
        """Return the records from files that have all required columns."""
        records = self._files.records([*columns, *self._required])
        required_indices = F.slice("slots", len(columns) + 1, len(self._required))
        return records.where(~array_contains(required_indices, -1))


class Delivery:
    """The location and typing policy of the CSV files from one scrape."""

    def __init__(
        self,
        read_lines: Callable[[str], DataFrame],
        typing: TypingPolicy = TypingPolicy(),
    ):
        self._lines_of = read_lines
        self._typing = typing

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        file_names: Mapping[str, str] | None = None,
        typing: TypingPolicy = TypingPolicy(),
    ) -> "Delivery":
        """Create a delivery from files named by dataset, such as ``calendar-2.csv.gz`` or ``reviews/part-1.csv``.

        ``file_names`` overrides a dataset's file name or glob pattern, relative to ``folder``.
        """
        patterns = {name: f"{name}{_FILE_SUFFIX_GLOB}" for name in DATASETS} | dict(
            file_names or {}
        )
        return cls(
            lambda name: lines_of_files(
                spark, f"{folder.rstrip('/')}/{patterns[name]}"
            ),
            typing,
        )

    @classmethod
    def in_line_table(
        cls, csv_lines: DataFrame, typing: TypingPolicy = TypingPolicy()
    ) -> "Delivery":
        """Create a delivery from a landing table with one row per physical line."""
        return cls(lambda name: read_lines_from_table(csv_lines, name), typing)

    def dataset(self, name: str, required: Sequence[str] = ()) -> Dataset:
        """Open the ``listings``, ``calendar`` or ``reviews`` dataset."""
        return Dataset(name, self._lines_of(name), required, self._typing)


def read_listings(
    spark: SparkSession,
    path: str,
    issues_store: TableStore | None = None,
    typing: TypingPolicy = TypingPolicy(),
) -> DataFrame:
    """Read listings with a numeric ``price``; see :func:`read_csv`."""
    return read_csv(spark, "listings", path, issues_store, typing)


def read_calendar(
    spark: SparkSession,
    path: str,
    issues_store: TableStore | None = None,
    typing: TypingPolicy = TypingPolicy(),
) -> DataFrame:
    """Read calendar rows with typed dates, flags and prices; see :func:`read_csv`."""
    return read_csv(spark, "calendar", path, issues_store, typing)


def read_reviews(
    spark: SparkSession,
    path: str,
    issues_store: TableStore | None = None,
    typing: TypingPolicy = TypingPolicy(),
) -> DataFrame:
    """Read reviews, preserving multi-line comments; see :func:`read_csv`."""
    return read_csv(spark, "reviews", path, issues_store, typing)


def read_csv(
    spark: SparkSession,
    name: str,
    path: str,
    issues_store: TableStore | None = None,
    typing: TypingPolicy = TypingPolicy(),
) -> DataFrame:
    """Read one dataset from a CSV file, directory or glob pattern.

    If nothing matches, return an empty DataFrame with the declared schema.
    Rejected records and unparseable prices are written to an issues table; see :meth:`Dataset.rows`.
    """
    return Dataset(name, lines_of_files(spark, path), typing=typing).rows(
        issues_store=issues_store
    )


def write_issues(issues: DataFrame, store: TableStore, table: str) -> None:
    """Overwrite an issues table and log the counts by dataset and issue type."""
    issue_keys = [(dataset, issue) for dataset in DATASETS for issue in ISSUE_TYPES]
    counts_sql = ", ".join(
        f"count_if(dataset = '{dataset}' AND issue = '{issue}')"
        for dataset, issue in issue_keys
    )
    missing_cols_sql = (
        "sort_array(collect_set(if(issue = 'skipped_file', detail, NULL))) AS gaps"
    )
    observation = Observation()
    store.write_table(
        table,
        issues.observe(
            observation, expr(f"array({counts_sql}) AS counts"), expr(missing_cols_sql)
        ),
        allow_empty=True,
    )
    for (dataset, issue), count in zip(
        issue_keys, observation.get["counts"], strict=True
    ):
        if count:
            log.warning(
                "%s: %d x %s, set aside in %s/%s",
                dataset,
                count,
                issue,
                store.root,
                table,
            )
    for missing_cols in observation.get["gaps"]:
        log.warning("Skipped files that are missing %s", missing_cols)


def _get_cell(column_index: Column) -> Column:
    return get("cells", get("slots", column_index))


def _parse_cells(parser: Callable[[Column], Column], indices: list[int]) -> Column:
    """Return an array of parsed cells. Unrolling generates faster code for a few columns; dozens need a loop."""
    if len(indices) <= _MAX_UNROLLED_COLUMNS:
        return array(*[parser(_get_cell(lit(index))) for index in indices])
    return transform(transform(expr(f"array{tuple(indices)}"), _get_cell), parser)


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    """Append underscores to empty or colliding names, since Spark cannot store both ``price`` and ``Price``."""
    used_names = {_ISSUE_COLUMN: _ISSUE_COLUMN}
    for name in names:
        while not name or name.lower() in used_names:
            name += "_"
        used_names[name.lower()] = name
    return list(used_names.values())[1:]
