import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.sample_shops import messy_tables, small_tables
from tests.support import write_source
from tillworks.session import STARTUP_DEFAULTS
from tillworks.sources.folders import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=STARTUP_DEFAULTS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "10000")
        .config("spark.sql.warehouse.dir", tmp_path_factory.mktemp("catalog"))
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so small shuffles keep eight partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("messy"), messy_tables())


@pytest.fixture(scope="session")
def small(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("small"), small_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def stopped_before_note(monkeypatch):
    """Run a job and interrupt it just before ``Folder.write_note`` writes the named metadata file."""
    original_write_note = Folder.write_note

    def run_until_interrupted(note_name, job):
        def write_or_raise(folder, name, note):
            if name == note_name:
                raise InterruptedError
            original_write_note(folder, name, note)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "write_note", write_or_raise)
            job()

    return run_until_interrupted
