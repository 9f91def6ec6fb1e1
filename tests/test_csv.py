"""Test CSV parsing against Python's csv module. All file contents are synthetic, many deliberately malformed."""

import csv
import gzip
import io
import random

import pytest

from staylens.queries import loading
from staylens.sources import delivery
from staylens.sources.csv_records import (
    LINES_PER_CHUNK,
    lines_of_files,
    read_lines_from_table,
)
from staylens.sources.delivery import Dataset
from staylens.sources.schemas import CSV_LINES, REQUIRED_LISTING_COLUMNS
from tests.csv_files import delivered_files, parse_expected_rows
from tests.support import assert_rows_equal, recorded_plans, settings, collect_tuples


def build_edge_case_reviews_csv(line_end: str = "\n") -> str:
    rng = random.Random(3)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n\n\n",
        "\r\n",
        "\\",
        " ",
        "NA",
        "é🙂",
        "plain words",
        '",\n"',
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(["comments", "id", "reviewer_name"])
    for review_id in range(150):
        texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(2)]
        writer.writerow(
            [texts[0], review_id, texts[1], ""][: rng.choice([0, 2, 3, 3, 3, 3, 4])]
        )
    return buffer.getvalue()


@pytest.mark.parametrize("dataset", delivery.DATASETS)
def test_parsed_files_match_python_csv_reader(spark, sample, dataset):
    df = getattr(loading, f"read_{dataset}")(spark, sample)
    assert_rows_equal(
        df,
        parse_expected_rows(
            delivered_files(sample, dataset).values(), dataset, df.columns
        ),
    )


def test_listing_files_are_validated(spark, sample):
    expected = []
    for file_id, content in delivered_files(sample, "listings").items():
        header, *records = filter(None, csv.reader(io.StringIO(content)))
        missing_columns = ",".join(
            name for name in REQUIRED_LISTING_COLUMNS if name not in header
        )
        accepted_count = sum(len(record) <= len(header) for record in records)
        status = "invalid" if missing_columns else "ok" if accepted_count else "empty"
        expected.append(
            (
                file_id,
                len(header),
                missing_columns,
                accepted_count,
                len(records) - accepted_count,
                status,
            )
        )
    assert_rows_equal(loading.validate_listing_files(spark, sample), expected)


@pytest.mark.parametrize("lines_per_chunk", [1, 3, 1000])
def test_records_may_span_any_number_of_chunks(table, lines_per_chunk):
    content = build_edge_case_reviews_csv()
    lines = [
        (1, "reviews", line_number, line)
        for line_number, line in enumerate(content.split("\n"), 1)
    ]
    random.Random(0).shuffle(lines)
    df = Dataset(
        "reviews",
        read_lines_from_table(table(CSV_LINES, lines), "reviews", lines_per_chunk),
    ).rows()
    assert_rows_equal(df, parse_expected_rows([content], "reviews", df.columns))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_file_is_split_across_tasks(spark, tmp_path, line_end):
    content = build_edge_case_reviews_csv(line_end)
    (tmp_path / "reviews.csv").write_bytes(content.encode("utf-8-sig"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        assert (
            lines_of_files(spark, str(tmp_path)).select("chunk").distinct().count() > 15
        )
        df = delivery.read_reviews(spark, str(tmp_path / "reviews.csv"))
    # The second pass uses a different split size, as it would after executor loss.
    assert_rows_equal(df, parse_expected_rows([content], "reviews", df.columns))


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a [1].csv").write_text(
        'id,price,floor.no,Price\n1,"$1,200.00",3,high\n'
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b'"price",zipcode,id\n$,00501,2\n')
    )
    (tmp_path / "c.csv").write_text("id,name\n")
    df = delivery.read_listings(spark, f"{tmp_path}/*").select(
        "id", "price", "zipcode", "`floor.no`", "Price_"
    )
    assert_rows_equal(df, [(1, 1200, None, "3", "high"), (2, 0, "00501", None, None)])


def test_compressed_files_are_reassembled_in_bounded_chunks(spark, tmp_path):
    comments = {
        review_id: f"first\n{review_id}\nlast" for review_id in range(LINES_PER_CHUNK)
    }
    for part in (0, 1):
        records = [
            f'{review_id},"{text}"'
            for review_id, text in comments.items()
            if review_id % 2 == part
        ]
        (tmp_path / f"{part}.csv.gz").write_bytes(
            gzip.compress("\n".join(["id,comments", *records]).encode())
        )
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        chunk_sizes_df = (
            lines_of_files(spark, str(tmp_path)).groupBy("file", "chunk").count()
        )
        assert (
            max(count for *_, count in collect_tuples(chunk_sizes_df))
            == LINES_PER_CHUNK
        )
        assert (
            dict(
                collect_tuples(
                    delivery.read_reviews(spark, str(tmp_path)).select("id", "comments")
                )
            )
            == comments
        )


def test_lowest_line_number_is_used_as_header(table):
    lines_df = table(
        CSV_LINES, [(1, "reviews", 70, "id,comments"), (1, "reviews", 90, "5,fine")]
    )
    assert_rows_equal(
        Dataset("reviews", read_lines_from_table(lines_df, "reviews", 10)).rows(
            ["id", "comments"]
        ),
        [(5, "fine")],
    )


def test_missing_file_returns_empty_dataframe_with_schema(spark, tmp_path):
    df = delivery.read_calendar(spark, str(tmp_path / "absent.csv"))
    assert df.dtypes == [
        ("listing_id", "bigint"),
        ("date", "date"),
        ("available", "boolean"),
        ("price", "double"),
    ]
    assert df.isEmpty()


def test_rejected_records_are_quarantined(spark, tmp_path, store):
    (tmp_path / "calendar.csv").write_text("listing_id,available\n1,t\n2,f,\n3\n")
    df = delivery.read_calendar(spark, str(tmp_path / "calendar.csv"), store)
    assert_rows_equal(df, [(1, None, True, None), (3, None, None, None)])
    assert_rows_equal(
        store.read_table("calendar_issues").select("issue", "detail"),
        [("rejected_record", "2,f,")],
    )


def test_unbalanced_quotes_do_not_corrupt_other_records(spark, tmp_path):
    (tmp_path / "reviews.csv").write_text(
        'id,comments\n1,a 32" screen\n2,"two\nlines"\n3,"never closed\n4,fine\n'
    )
    comments = dict(
        collect_tuples(
            delivery.read_reviews(spark, str(tmp_path)).select("id", "comments")
        )
    )
    assert comments == {
        1: 'a 32" screen',
        2: "two\nlines",
        3: "never closed",
        4: "fine",
    }


def test_single_line_records_are_not_shuffled(spark, tmp_path):
    (tmp_path / "calendar.csv").write_text('listing_id,price\n1,"$1,000.00"\n')
    with recorded_plans() as plans:
        delivery.read_calendar(spark, str(tmp_path)).collect()
    [parse_plan] = [plan for plan in plans if "cells#" in plan]
    assert "Exchange hashpartitioning" not in parse_plan


def test_records_are_reassembled_once_and_rejects_are_always_counted(
    spark, tmp_path, caplog
):
    (tmp_path / "reviews.csv").write_text(
        'id,comments\n1,"two\nlines"\n2,one,too many\n'
    )
    with recorded_plans() as plans:
        assert delivery.read_reviews(spark, str(tmp_path)).select("id").collect() == [
            (1,)
        ]
    assert "reviews: 1 x rejected_record" in caplog.text
    assert (
        sum(
            "array_join(sort_array" in plan or "collect_list(struct(chunk" in plan
            for plan in plans
        )
        == 1
    )
    assert "SortAggregate" not in plans[0]
