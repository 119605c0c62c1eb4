"""Tests for staging files from multiple feeds, using synthetic data."""

from datetime import datetime

from skyledger.jobs import feeds
from skyledger.plans.feeds import with_download_path
from skyledger.sources.warehouse import Warehouse
from tests.support.folders import line
from tests.support.tables import write_inputs
from tests.support.work import measured

FEEDS, FILES, LINES = (1, 2), 50, 24


def test_staging_shuffles_files_instead_of_lines(spark, tmp_path):
    due_feeds = [
        (feed_id, True, "CRAWLED", f"landing/{feed_id}", None) for feed_id in FEEDS
    ]
    files = [
        (f"landing/{feed_id}/{file_index}.csv", datetime(2024, 3, 4), line() * LINES)
        for feed_id in FEEDS
        for file_index in range(FILES)
    ]
    warehouse = Warehouse(
        spark, write_inputs(tmp_path, feed_config=due_feeds, landing_files=files)
    )
    with measured(spark) as metrics:
        feeds.extract_due_feeds(
            warehouse, with_download_path(warehouse.input("landing_files"))
        )
    assert metrics.rows_shuffled < len(files) * LINES / 2
    for feed_id in FEEDS:
        staged_df = (
            feeds.feed_staging(warehouse).read([str(feed_id)]).select("config_id", "id")
        )
        assert sorted(staged_df.collect()) == [
            (feed_id, n + 1) for n in range(FILES * LINES)
        ]
