from datetime import date

import pytest
from pyspark.sql.functions import col

from staylens.functions import parsing, text
from staylens.sources.tables import normalize_types
from tests.support import collect_tuples

CASES = {
    parsing.parse_price: {
        "$1,200.00": 1200,
        "$85.50": 85.5,
        " $85.00 ": 85,
        "85": 85,
        "-$5.00": -5,
        "$": 0,
        " ": 0,
        **dict.fromkeys(
            [
                None,
                "N/A",
                "NaN",
                "Infinity",
                "1e3",
                "12.",
                ".5",
                "+3",
                "8 5",
                "$85.00\n",
                "\t85",
                "٨٥",
            ]
        ),
    },
    parsing.parse_availability: {
        "t": True,
        "f": False,
        **dict.fromkeys([None, "T", "yes", "f ", ""]),
    },
    parsing.parse_whole_number: {
        "9007199254740993": 2**53 + 1,
        "-3": -3,
        **dict.fromkeys(["two", "2.5", "9" * 30]),
    },
    parsing.parse_number: {
        "-1.5": -1.5,
        "2": 2,
        "1e-3": 0.001,
        **dict.fromkeys(["Infinity", "1d", "north"]),
    },
    parsing.parse_date: {
        "2016-02-29": date(2016, 2, 29),
        **dict.fromkeys(["2015-02-29", "2016-2-3", "2016", "2016-01-01 10:00", "soon"]),
    },
    text.amenity_list: {
        '{Wifi,"Wood Stove", TV,wifi ,}': ["wifi", "wood stove", "tv"],
        "{}": [],
        None: [],
    },
    text.words: {"Große STRASSE, 2 min": ["grosse", "strasse", "min"]},
    text.opinion_terms: {
        "NOT clean; the knot wasn't tied": ["not clean", "the", "knot", "wasn't tied"]
    },
}


@pytest.mark.parametrize("parse", CASES, ids=lambda parse: parse.__name__)
def test_parser(table, parse):
    input_df = table("text string", [(value,) for value in CASES[parse]])
    assert (
        dict(collect_tuples(input_df.select("text", parse(col("text")))))
        == CASES[parse]
    )


def test_normalize_types_is_idempotent(table):
    raw_df = table(
        "price string, available string, score double", [("$9.50", "f", float("nan"))]
    )
    assert collect_tuples(normalize_types(normalize_types(raw_df))) == [
        (9.5, False, None)
    ]
