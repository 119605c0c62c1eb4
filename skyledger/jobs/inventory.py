"""Audit every file under the landing root, so that unprocessed files are detected."""

from pyspark.sql import DataFrame

from skyledger.jobs import feeds
from skyledger.jobs.intake import assign_parts_to_feeds
from skyledger.plans.feeds import file_outcomes
from skyledger.session import create_local_df
from skyledger.sources.files import Folder
from skyledger.sources.landing import list_everything
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse


def landing_account(warehouse: Warehouse) -> Table:
    """Return the table holding the latest audit's outcome per file and feed."""
    schema = {"file_path": "string", "config_id": "bigint", "fate": "string"}
    return warehouse.table("landing_account", {**schema, "loaded_lines": "bigint"})


def audit_landing_folders(warehouse: Warehouse, landing_root: str) -> DataFrame:
    """Extract the due feeds, then write and return the outcome of every file under the root.

    The root is listed first, so a file that arrives during extraction is not reported as missed.
    """
    spark = warehouse.spark
    feeds_before_extract = warehouse.feeds.read()
    listed_files = list_everything(spark, landing_root)
    feeds.extract_from_folders(warehouse, landing_root)

    feed_folder_rows = [
        (feed_id, Folder(spark, source.folder).address(), source.prefix)
        for feed_id, source in feeds.sources(warehouse, landing_root).items()
    ]
    feed_folders = create_local_df(
        spark, feed_folder_rows, "config_id bigint, folder string, prefix string"
    )
    relative_path_start = len(Folder(spark, landing_root).address().rstrip("/")) + 2
    unmatched_folders = (
        listed_files.select("folder")
        .distinct()
        .join(feed_folders, "folder", "anti")
        .selectExpr("folder", f"substr(folder || '/', {relative_path_start}) AS prefix")
    )
    parts = assign_parts_to_feeds(
        listed_files,
        feed_folders.unionByName(unmatched_folders, allowMissingColumns=True),
    )
    audit_table = landing_account(warehouse)
    audit_table.replace(
        file_outcomes(parts, feeds_before_extract, warehouse.consumed_files.read())
    )
    return audit_table.read()
