"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from mailgauge.operators import threads
from mailgauge.operators.replies import followers, nearest
from mailgauge.session import build_session, use_default_settings
from tests import awkward_mail


@pytest.fixture(scope="session")
def spark():
    """Local session in a time zone with DST and a half-hour offset; neither may affect results."""
    session = build_session(
        "mailgauge-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Small edge-case tables with ties, nulls, duplicates and unusual text."""
    return awkward_mail.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_mail.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    tables = {name: [] for name in awkward_mail.generate_tables()}
    return awkward_mail.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def crowded(monkeypatch):
    """Lower the hot-key thresholds so small inputs exercise both the regular and skew paths."""
    _limit_group_size(monkeypatch, 3)


@pytest.fixture
def all_crowded(monkeypatch):
    """Treat every group with more than one message as a hot key."""
    _limit_group_size(monkeypatch, 1)


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so small inputs span many batches."""
    with use_default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}
    ):
        yield


def _limit_group_size(monkeypatch, max_rows: int) -> None:
    monkeypatch.setattr(nearest, "MAX_DIALOGUE_ROWS", max_rows)
    monkeypatch.setattr(threads, "MAX_THREAD_ROWS", max_rows)
    monkeypatch.setattr(followers, "MAX_STRETCH_ROWS", max_rows)
