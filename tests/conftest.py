"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyloom.operators.joins import MAX_BROADCAST_BYTES_KEY
from tallyloom.session import build_session
from tallyloom.sources.tables import create_literal_table
from tests.support.rough_tables import write_dirty_tables, write_rows


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallyloom tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_data_spark(spark):
    """Return a session that forces large-table plans: no broadcasts or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "0")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    return write_dirty_tables(tmp_path_factory.mktemp("rough"), size=300)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dirty_tables(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_literal_table(spark, rows, schema)


@pytest.fixture(params=["spark", "large_data_spark"])
def any_size_table(request):
    """Return a factory like ``table``, parametrized over small-table and large-table plans."""
    session = request.getfixturevalue(request.param)
    return lambda schema, rows: create_literal_table(session, rows, schema)


@pytest.fixture
def data_dir(tmp_path_factory):
    """Return a function that writes input tables to a new directory and returns its path."""

    def write_tables(**tables):
        input_dir = tmp_path_factory.mktemp("tables")
        for name, rows in tables.items():
            write_rows(input_dir, name, rows)
        return str(input_dir)

    return write_tables


@pytest.fixture
def delivered(spark, tmp_path_factory):
    """Return a function that runs a job in a new output directory and reads its tables by name."""

    def run_job(job, input_dir, **job_kwargs):
        output_dir = tmp_path_factory.mktemp("output")
        job(spark, input_dir, output_dir=str(output_dir), **job_kwargs)
        return {
            path.stem: spark.read.parquet(str(path)) for path in output_dir.iterdir()
        }

    return run_job
