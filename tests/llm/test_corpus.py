import pytest
from pyspark.sql import functions as F

from skyledger.llm.corpus import read_documents
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, documents, generate_prose

TEXTS = [*EDGE_CASE_TEXTS, *(generate_prose(seed, 200) for seed in range(200))]


def stored(spark, data_dir, texts, files):
    documents(spark, texts).repartition(files).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return read_documents(spark, str(data_dir), share_bytes=4096)


def test_single_file_is_repartitioned_without_losing_rows(spark, tmp_path):
    docs = stored(spark, tmp_path, TEXTS, files=1)
    assert [row["text"] for row in collect_sorted(docs)] == TEXTS
    max_partition_rows = (
        docs.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < len(TEXTS) / 3


@pytest.mark.parametrize(
    "texts, files", [(TEXTS, 2), ([], 1)], ids=["several files", "empty"]
)
def test_multi_file_and_empty_tables_are_not_copied(spark, tmp_path, texts, files):
    docs = stored(spark, tmp_path, texts, files)
    assert all(tmp_path.name in file for file in docs.inputFiles())
    assert docs.count() == len(texts)
