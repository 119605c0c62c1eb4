"""Test that retrying tasks after a partial failure does not affect the results."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from skyledger.operators.ordered import number_sorted
from skyledger.sources.deliveries import write_landing
from skyledger.sources.landing import read_landing
from skyledger.sources.tables import Table


def fail_first_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it yields one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of a task")

    return df.mapInArrow(inject_failure, df.schema)


def test_ids_stay_consecutive_after_retry(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sorted_df = spark.range(50_000).selectExpr("50000 - id AS place").orderBy("place")
    numbered = number_sorted(fail_first_attempt(sorted_df))
    assert numbered.count == numbered.rows.where("id = place").count() == 50_000


def test_retry_does_not_duplicate_rows_or_inflate_row_count_metric(spark, root):
    table = Table(spark, root, {"id": "bigint"})
    table.replace(fail_first_attempt(spark.range(200_000)), rows=F.count("*"))
    assert (
        table.note("rows")
        == table.read().count()
        == table.read().distinct().count()
        == 200_000
    )


def test_retry_does_not_duplicate_landing_lines(spark, root):
    chunks_df = spark.range(60).selectExpr(
        "id", "(id div 3) || '.csv' file_path", "'x\n' content"
    )
    assert write_landing(fail_first_attempt(chunks_df), root, "first", ["id"]) == 20
    assert read_landing(spark, root).select("content").collect() == [("x\n" * 3,)] * 20
