import pytest

from skyledger.jobs.conform import get_staged_batch_id
from skyledger.jobs.pipeline import run_pending_stages, run_pipeline
from skyledger.jobs.run import Run
from skyledger.queries.defaults import RULES
from skyledger.schemas import LANDING_FILES
from skyledger.sources.warehouse import Warehouse
from tests.support import pages as plain
from tests.support.tables import (
    Database,
    arrow,
    assert_same_rows,
    read_input_rows,
    write_inputs,
)


def get_successful_activities(warehouse):
    rows = (
        warehouse.log.read().where("status = 'SUCCESS'").orderBy("logged_at").collect()
    )
    return [(row.run, row.activity_type.lower()) for row in rows]


def test_incremental_run_lands_only_new_crawls_and_extracts_all_pending(
    spark, awkward_dir, root
):
    warehouse = Warehouse(spark, awkward_dir, root)
    first_link_df = warehouse.input("fetched_pages").where("link_id = 1")
    run_pending_stages(
        Run.open(warehouse, RULES, pages=first_link_df), ["crawl"], finish=True
    )
    warehouse.links.replace(warehouse.input("data_link"))
    run_pending_stages(Run.open(warehouse, RULES), ["crawl", "extract"])
    database = Database(awkward_dir)
    database.put(
        "landing_files", arrow(plain.landing_files(awkward_dir), LANDING_FILES)
    )
    assert_same_rows(warehouse.staging.read(), database.expected("extract_to_staging"))
    rejected_df = warehouse.rejected_lines.read().drop("line")
    assert_same_rows(rejected_df, database.expected("landing_rejects"))


def test_stage_failure_is_logged_and_marks_feed_as_failed(spark, small_dir, root):
    warehouse = Warehouse(spark, small_dir, root)
    with pytest.raises(RuntimeError, match="transform stage first"):
        run_pipeline(Run.open(warehouse, RULES, feed_id=2), ["load"])
    (log_entry,) = warehouse.log.read().collect()
    assert (log_entry.activity_type, log_entry.status, log_entry.config_id) == (
        "LOAD",
        "ERR",
        2,
    )
    assert warehouse.feeds.read().where("id = 2").first().status == "ERR"
    assert Run.open(warehouse, RULES).number == 1
    (alert,) = warehouse.alerts.read().where("reason = 'failed'").collect()
    assert (alert.config_id, alert.error_detail) == (2, log_entry.error_detail)


def test_run_cannot_skip_a_stage(spark, small_dir, root):
    run = Run.open(Warehouse(spark, small_dir, root), RULES)
    with pytest.raises(ValueError, match="from snapshot to daily"):
        run_pending_stages(run, ["snapshot", "daily"])


def test_unhealthy_feeds_can_stop_a_run(spark, small_dir, root):
    warehouse = Warehouse(spark, small_dir, root)
    with pytest.raises(RuntimeError, match="unhealthy"):
        run_pipeline(Run.open(warehouse, RULES), stop_on_unhealthy=True)
    assert warehouse.log.read().isEmpty()


def test_batch_id_ignores_row_order_and_distinguishes_batches_with_duplicates(
    spark, awkward_dir, tmp_path
):
    def get_batch_id(folder, rows):
        return get_staged_batch_id(
            Warehouse(spark, write_inputs(tmp_path / folder, records_staging=rows))
        )

    staged_rows = read_input_rows(awkward_dir, "records_staging")
    first = staged_rows[:5] * 2
    second = staged_rows[5:10] * 2
    assert (
        get_batch_id("first", first)
        == get_batch_id("reversed", first[::-1])
        != get_batch_id("second", second)
    )
