"""Build sample CSV contents and parse the expected rows with Python's ``csv`` module."""

import csv
import io
import re
from datetime import date

import pyarrow.parquet as pq

from staylens.sources.delivery import NULL_TOKENS
from staylens.sources.schemas import column_types


def delivered_files(sample_dir: str, dataset: str) -> dict[int, str]:
    lines = (
        pq.read_table(f"{sample_dir}/csv_lines.parquet")
        .to_pandas()
        .sort_values("line_no")
    )
    lines_by_file = lines[lines.dataset == dataset].groupby("file_id").line_text
    return {
        file_id: "\n".join(file_lines) + "\n" for file_id, file_lines in lines_by_file
    }


def parse_expected_rows(contents, dataset: str, columns) -> list[tuple]:
    rows = []
    for content in contents:
        for record in csv.DictReader(io.StringIO(content, newline="")):
            if None not in record:
                rows.append(
                    tuple(
                        parse_expected_value(dataset, column, record.get(column))
                        for column in columns
                    )
                )
    return rows


def parse_expected_value(dataset: str, column: str, raw_value: str | None):
    if raw_value is None or raw_value in NULL_TOKENS:
        return None
    if column == "available":
        return {"t": True, "f": False}.get(raw_value)
    if column == "price":
        cleaned = re.sub("[$,]", "", raw_value).strip(" ") or "0"
        return float(cleaned) if re.fullmatch(r"-?\d+(\.\d+)?", cleaned) else None
    parsers = {
        "bigint": int,
        "double": float,
        "date": date.fromisoformat,
        "string": str,
    }
    try:
        return parsers[column_types(dataset)[column]](raw_value)
    except ValueError:
        return None
