import contextlib
import os

import pytest

from tacklewise.session import session_builder
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        # A non-UTC time zone exposes unintended conversions of the timezone-naive frame times.
        .config("spark.sql.session.timeZone", "America/New_York")
    )
    # Start outside the repository so that, as on a cluster, Python workers cannot import the package by accident.
    with contextlib.chdir(tmp_path_factory.mktemp("work")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    """A season with about 60,000 tracking rows."""
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_dir):
    """A season with over 10,000 examples, enough to evaluate a model."""
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def odd_tables():
    tables = made_up.generate_season()
    return {**tables, "csv_lines": made_up.make_corrupted_csv_lines(tables)}


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables):
    """A small season with nulls, duplicates, malformed strings and unmatched join keys."""
    return made_up.write_sources(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def shuffled_dir(tmp_path_factory, odd_tables):
    """The rows of ``odd_dir`` in reverse order, split across more files."""
    reversed_tables = {name: rows[::-1] for name, rows in odd_tables.items()}
    return made_up.write_sources(
        tmp_path_factory.mktemp("shuffled"), reversed_tables, parts=3
    )


@pytest.fixture(scope="session")
def relabelled_dir(tmp_path_factory, odd_tables):
    """The rows of ``odd_dir`` in more files, with made/missed labels flipped in the holdout plays."""

    def flip_holdout_label(row: dict) -> dict:
        if row["play_id"] % 5 or 1 not in (row["tackle"], row["missed_tackle"]):
            return row
        return {
            **row,
            "tackle": int(row["tackle"] != 1),
            "missed_tackle": int(row["tackle"] == 1),
        }

    tables = {
        **odd_tables,
        "tackles": [flip_holdout_label(row) for row in odd_tables["tackles"]],
    }
    return made_up.write_sources(tmp_path_factory.mktemp("relabelled"), tables, parts=2)


@pytest.fixture(scope="session")
def csv_dir(tmp_path_factory, odd_tables):
    """The tables of ``odd_dir`` as CSV files with headers."""
    return made_up.write_csv_sources(tmp_path_factory.mktemp("csv"), odd_tables)


@pytest.fixture(scope="session")
def delivered_dir(tmp_path_factory, odd_tables):
    """The expected result of reading ``csv_dir``."""
    tables = made_up.normalize_for_csv(odd_tables)
    return made_up.write_sources(tmp_path_factory.mktemp("delivered"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def one_class_dir(tmp_path_factory, odd_tables):
    made_tackles = [row for row in odd_tables["tackles"] if row["tackle"] == 1]
    return made_up.write_sources(
        tmp_path_factory.mktemp("made"), {**odd_tables, "tackles": made_tackles}
    )


@pytest.fixture(scope="session")
def one_example_dir(tmp_path_factory):
    tables = {
        "tracking": [made_up.make_frame()],
        "plays": [made_up.make_play()],
        "tackles": [made_up.make_tackle()],
    }
    return made_up.write_sources(tmp_path_factory.mktemp("single"), tables)


@pytest.fixture(scope="session")
def twins_dir(tmp_path_factory):
    """A made and a missed tackle with identical features."""
    tables = {
        "tracking": [made_up.make_frame(player_id=1), made_up.make_frame(player_id=2)],
        "plays": [made_up.make_play()],
        "tackles": [
            made_up.make_tackle(player_id=1),
            made_up.make_tackle(player_id=2, made=False),
        ],
    }
    return made_up.write_sources(tmp_path_factory.mktemp("twins"), tables)


@pytest.fixture
def sources(tmp_path_factory):
    """Return a function that writes the given tables to a new source directory."""
    return lambda **tables: made_up.write_sources(
        tmp_path_factory.mktemp("sources"), tables
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
