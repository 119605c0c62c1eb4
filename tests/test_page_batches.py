"""Test that Python memory usage stays bounded when processing batches of synthetic pages."""

import tracemalloc

import pyarrow as pa
import pytest

from skyledger.operators import markup
from skyledger.plans.cards import parse_pages
from tests.support.folders import deliver_files, line

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def without_a_chosen_size(spark):
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    yield
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)


@pytest.mark.parametrize(("chosen", "most"), [(None, 5 << 20), (1 << 20, 2 << 20)])
def test_parse_pages_limits_arrow_batch_size(spark, monkeypatch, chosen, most):
    original_scan_pages = markup.scan_pages

    def scan_with_batch_size_as_heading(batches):
        for batch in batches:
            (parsed,) = original_scan_pages([batch])
            sizes = pa.repeat(str(batch.nbytes), len(batch))
            yield parsed.set_column(
                parsed.schema.get_field_index("heading"), "heading", sizes
            )

    monkeypatch.setattr(markup, "scan_pages", scan_with_batch_size_as_heading)
    if chosen:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, chosen)
    pages = spark.range(1200, numPartitions=8).selectExpr(
        "id AS fetch_id",
        "id AS link_id",
        "1 AS page_day",
        "timestamp_ntz'2024-03-04' AS fetched_at",
        "200 AS http_status",
        "id || repeat('x', 100000) AS html",
    )
    pages, max_batch_bytes = (
        parse_pages(pages).selectExpr("count(*)", "max(bigint(heading))").first()
    )
    assert pages == 1200 and max_batch_bytes < most


def test_landing_write_limits_arrow_batch_size(spark, tmp_path):
    deliver_files(spark, tmp_path, "first", {"a.csv": line()})
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF, None) == str(4 << 20)


def test_scan_pages_bounds_peak_python_memory_for_large_batches():
    card_template = (
        '<div class="accordion-item hour"><div class="phrase">Sky {}</div></div>'
    )
    peak_bytes = []
    # The first batch is only a warm-up, because Arrow imports modules lazily on first use.
    for num_pages in (1, 200, 2000):
        html = [card_template.format(page) * 2 for page in range(num_pages)]
        batch = pa.record_batch({"fetch_id": range(num_pages), "html": html})
        tracemalloc.start()
        parsed = pa.Table.from_batches(markup.scan_pages([batch]))
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        rows = parsed.to_pylist()
        actual = [
            (row["fetch_id"], row["cards"][1]["description_text"]) for row in rows
        ]
        assert actual == [(page, f"Sky {page}") for page in range(num_pages)]
    assert peak_bytes[2] < 2 * peak_bytes[1]
