"""Shared fixtures for the Spark session and small market datasets."""

from datetime import date, timedelta

import pytest

from staylens import build_session
from staylens.sources.store import TableStore
from staylens.sources.tables import create_small_df
from tests.support import CLUSTER_PLAN_CONFIG, get_sample_dir, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "staylens tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the directory of a sample dataset with 600 listings."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_df(spark, rows, schema)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def as_on_a_cluster(spark):
    with settings(spark, CLUSTER_PLAN_CONFIG):
        yield


@pytest.fixture(scope="session")
def listings(table):
    """Return five listings whose metrics can be verified by hand."""
    return table(
        """id bigint, host_id bigint, neighbourhood string, room_type string, price double,
        minimum_nights bigint, number_of_reviews bigint, availability_365 bigint""",
        [
            (1, 101, "Capitol Hill", "Entire home/apt", 150, 2, 45, 200),
            (2, 102, "Downtown", "Private room", 75, 1, 120, 300),
            (3, 103, "Ballard", "Entire home/apt", 200, 3, 30, 150),
            (4, 104, "West Seattle", "Entire home/apt", 300, 2, 15, 100),
            (5, 105, "Capitol Hill", "Private room", 85, 1, 200, 350),
        ],
    )


@pytest.fixture(scope="session")
def calendar(table):
    """Return five January nights each for listing 1 (two booked) and listing 2 (one booked)."""
    nights = [(1, 150, flag) for flag in "tfttf"] + [(2, 75, flag) for flag in "tttft"]
    return table(
        "listing_id bigint, date date, available boolean, price double",
        [
            (listing, date(2024, 1, day), flag == "t", price)
            for day, (listing, price, flag) in enumerate(nights, 1)
        ],
    )


@pytest.fixture(scope="session")
def reviews(table):
    """Return one review per week: two each for listings 1 and 2, and one for listing 3."""
    return table(
        "listing_id bigint, id bigint, date date",
        [
            (listing, week, date(2024, 1, 7) + timedelta(weeks=week))
            for week, listing in enumerate([1, 1, 2, 2, 3])
        ],
    )
