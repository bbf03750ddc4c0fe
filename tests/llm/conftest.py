"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import random

import pytest

from tallyloom.sources.tables import create_literal_table


@pytest.fixture(scope="package")
def spark(spark):
    """Return a session with few shuffle partitions, because Python tasks are slow to start."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="package")
def scattered(spark):
    """Return a DataFrame factory that mimics large data: multiple tasks and small Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set("spark.tallyloom.maxBroadcastBytes", "0")
    return lambda schema, rows: create_literal_table(session, rows, schema).repartition(
        2
    )


@pytest.fixture
def prose():
    """Return a factory for texts of ``n_words`` random words, unlikely to be duplicated by chance."""
    rng = random.Random(7)
    syllables = "ka lo mi ne ru sa té vü zo an".split()
    return lambda n_words: " ".join(
        "".join(rng.choices(syllables, k=3)) for _ in range(n_words)
    )
