"""Shared fixtures. TEST_DATA_DIR points to the directory containing the sample feeds."""

import os
import shutil
from pathlib import Path

import pytest

from rankdrift.operators import sizing
from rankdrift.session import build_session
from tests import odd_rows
from tests.feeds import ALL_FEEDS, FeedDirectory

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry a failed task once, to mimic retries on a cluster.
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Dates must be UTC in any session. This zone has a DST transition in the sample period.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_dir(spark, samples, tmp_path_factory) -> str:
    """Return a directory of the sf0.01 sample feeds, with edge-case rows added to each."""
    feed_dir = FeedDirectory(tmp_path_factory.mktemp("mixed"))
    for feed in ALL_FEEDS:
        feed_dir.deliver(feed, odd_rows.ROWS_BY_FEED[feed])
        shutil.copy(feed.path(samples / "sf0.01"), feed.path(feed_dir.path))
    return feed_dir.path


@pytest.fixture
def feeds(spark, tmp_path) -> FeedDirectory:
    """Return an empty feed directory."""
    return FeedDirectory(tmp_path / "feeds")


@pytest.fixture
def target(tmp_path) -> str:
    """Return the output path for the job under test."""
    return str(tmp_path / "target")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = []

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
            overridden_keys.append(key)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure):
    """Simulate large input by lowering the hot-key threshold and disabling auto-broadcast joins."""
    configure(
        {sizing.TASK_ROWS_CONF: 2_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test with both default and large-input settings."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
