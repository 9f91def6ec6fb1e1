"""A small, fully synthetic market dataset for tests, consisting mostly of deliberate edge cases."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staylens.sources.schemas import column_types

NAN = float("nan")
SKEWED_LISTING_ID = 7
LISTING_IDS = [*range(1, 90), 2**53 + 1, 2**53 + 2]

_PRICES = [
    None,
    "",
    "$",
    "$0.00",
    "-$5.00",
    "N/A",
    "NaN",
    "1e2",
    "12.",
    " $85.00 ",
    "85",
    "$1,200.50",
]
_PRICES += ["$100.10", "$60.00", "$75.00", "$120.00", "$500.00", "$33.33"] * 4
_NEIGHBOURHOODS = [None, "", "Unknown", "All", "Öst", "öst", "Docks ", *["Docks"] * 4]
_ROOM_TYPES = [
    None,
    "Private room",
    "private room",
    "Hotel room",
    "Entire Home",
    *["Entire home/apt"] * 3,
]
_FLAGS = [None, "T", "f ", "", *"tf" * 5]
_VALUES_BY_COLUMN = {
    "listing_id": [*LISTING_IDS[:25], LISTING_IDS[-1], 999, *[SKEWED_LISTING_ID] * 13],
    "host_id": [None, 0, 1, 2, 3, 4, 5, 9, 9, 9],
    "neighbourhood": _NEIGHBOURHOODS,
    "room_type": _ROOM_TYPES,
    "price": _PRICES,
    "available": _FLAGS,
    "zipcode": [None, "98101", "98101 ", "09810", "98199"],
    "amenities": [None, "{}", '{Wifi,"Hot Tub", wifi ,}', "{TV,Wifi}", '{"tv"}'],
    "latitude": [None, NAN, 91.0, *[-0.002 + step * 0.00093 for step in range(9)]],
    "longitude": [None, 179.9991, 179.9973, -179.9984, -179.9957],
    "availability_365": [None, 0, 1, 73, 180, 365],
    "number_of_reviews": [None, 0, 3, 200, 201],
    "scrape_id": [20160104000001],
    "delisted": [True, False, False, False],
}
_VALUES_BY_TYPE = {
    "bigint": [None, 0, 1, 2, 3, 7],
    "double": [None, NAN, 0.5, 1.0, 2.5],
    "string": [None, "", 'a "b"\nc'],
    "date": [None, date(2015, 5, 5)],
}
_CSV_FILES = [
    ("listings", 'price,id,name\n$5,,"a\n\nb"\n$,two\n\n$7,1,x,surplus\n$9,1\n$9,1'),
    ("listings", "id,,id"),
    ("calendar", "available,listing_id\nf,1\nt,"),
    ("reviews", ""),
]
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, pa.Table]:
    """Generate tables with nulls, NaN, malformed prices, ties, duplicates, late arrivals, orphan rows and a skewed listing ID."""
    rng = random.Random(seed)
    period_starts = (date(2016, 1, 10), date(2016, 7, 25), date(2016, 12, 20))
    stay_dates = [
        start + timedelta(days) for start in period_starts for days in range(15)
    ]
    review_dates = [
        date(2016, 1, 3) - timedelta(days) for days in (0, 20, 364, 365, 729, 730)
    ]
    end_of_january = datetime(2016, 1, 31, 23, 30, tzinfo=timezone.utc)
    scrape_times = [
        end_of_january + timedelta(hours=hours)
        for hours in (0, 0.1, 1, 170, 2000, 4000)
    ]
    arrival_times = [
        scrape_time + timedelta(hours=delay)
        for scrape_time in scrape_times
        for delay in (0, 500)
    ]

    def generate_table(
        table_name: str,
        key_column: str | None,
        keys: list,
        num_duplicates: int = 0,
        **overrides: list,
    ) -> pa.Table:
        types = column_types(table_name)
        value_pools = {
            name: overrides.get(name)
            or _VALUES_BY_COLUMN.get(name)
            or _VALUES_BY_TYPE[dtype]
            for name, dtype in types.items()
        }
        records = [
            {name: rng.choice(values) for name, values in value_pools.items()}
            | {key_column: key}
            for key in keys
        ]
        records += rng.sample(records, num_duplicates)
        rng.shuffle(records)
        return pa.Table.from_pylist(
            records,
            pa.schema({name: ARROW_TYPES[dtype] for name, dtype in types.items()}),
        )

    timestamps = {"scraped_at": scrape_times, "received_at": arrival_times}
    csv_lines = [
        {"file_id": file_id, "dataset": dataset, "line_no": line_no, "line_text": line}
        for file_id, (dataset, content) in enumerate(_CSV_FILES)
        for line_no, line in enumerate(content.split("\n"), 1)
    ]
    return {
        "csv_lines": pa.Table.from_pylist(csv_lines),
        "listings": generate_table("listings", "id", LISTING_IDS),
        "calendar": generate_table(
            "calendar", None, range(1500), 50, date=[None, *stay_dates]
        ),
        "reviews": generate_table(
            "reviews", "id", range(250), 20, date=[None, *review_dates]
        ),
        "listing_updates": generate_table(
            "listing_updates", "update_id", range(150), 15, **timestamps
        ),
        "calendar_updates": generate_table(
            "calendar_updates",
            "update_id",
            range(500),
            40,
            date=stay_dates[::9],
            **timestamps,
        ),
        "price_probes": generate_table(
            "price_probes",
            "probe_id",
            range(200),
            asked_at=scrape_times,
            price=[None, NAN, -5.0, 0.0, 60.0, 85.0, 100.1, 101.0, 9000.5],
            neighbourhood=["Nowhere", "DOCKS", *_NEIGHBOURHOODS],
            room_type=[
                None,
                "",
                "room (",
                "Igloo",
                "PRIVATE",
                "home|hotel",
                "^entire home$",
            ],
        ),
        "night_offers": generate_table(
            "night_offers",
            "offer_id",
            range(400),
            20,
            date=stay_dates,
            lead_days=[None, -3, 0, 40],
            booked=_FLAGS,
        ),
    }


def write_tables(
    tables: dict[str, pa.Table], output_dir: Path, file_stem: str = "part"
) -> str:
    """Write each table as one Parquet file under ``<output_dir>/<table_name>.parquet`` and return the output directory."""
    for table_name, table in tables.items():
        (output_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, output_dir / f"{table_name}.parquet" / f"{file_stem}.parquet"
        )
    return str(output_dir)
