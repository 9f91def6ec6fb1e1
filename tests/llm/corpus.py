"""Shared test data and assertions for the corpus operators. All text is synthetic."""

import random
import re
import zlib
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from staylens.llm.queries import read_reference_sql
from tests.support import assert_rows_equal

DOCS_SCHEMA = "doc_id bigint, text string"

# Names the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = """content count cut copy digest draw fact_id group host ids key label lines n_rows number phase row
    runs salt salts score size sources unique version words _fact_doc_id""".split()

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni ta to".split(),
    "bb": "sch ber ung lich ein ach zu ür öt pf".split(),
    "cc": "ло да ни ра ве ско ми ту жа бы".split(),
}


def words(count: int, seed: int, language: str = "aa") -> list[str]:
    """Generate synthetic words of two to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int, language: str = "aa") -> str:
    """Generate a line of ``count`` synthetic words."""
    return " ".join(words(count, seed, language))


def split_words(text: str | None) -> list[bytes]:
    """Encode the text as UTF-8, lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each internal column name to test for name collisions."""
    return docs.withColumns({name: lit(name) for name in INTERNAL_COLUMN_NAMES})


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``result`` matches the reference SQL query on the columns that the query returns."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(read_reference_sql(query_name)).to_arrow_table()
        connection.remove_function("crc32")
    assert_rows_equal(result.select(*expected.column_names), expected)


def assert_no_python_udfs(plans: Iterable[str]) -> None:
    """Assert that ``plans`` is non-empty and contains no Python, pandas or Arrow UDFs."""
    plan_text = "\n".join(plans)
    assert plan_text and not re.search("Python|Pandas|InArrow", plan_text)
