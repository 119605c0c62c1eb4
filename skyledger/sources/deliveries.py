"""Write landing files to any number of folders in one Spark job. See `inbox` for the layout.

The job writes all destinations' shards to a staging directory. Each destination is then committed
with one rename and registered in its inbox, which needs no Spark job and can fail independently.
"""

import math
import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.failures import try_in_parallel
from skyledger.session import (
    limit_arrow_batch_size,
    create_local_df,
    require_shared_path,
    get_shuffle_partitions,
)
from skyledger.sources.files import Folder
from skyledger.sources.inbox import (
    DELIVERIES,
    FILES_PER_SHARD,
    MAX_NAME_LENGTH,
    STAGED,
    Inbox,
)

# Above 32 folders, Spark lists them in parallel with one task per folder.
_MIN_SHARDS = 40
_COMPLETE_MARKER = "complete"


def write_landing(
    chunks_df: DataFrame, folder: str, delivery: str, order_by: Sequence[str] = ()
) -> int:
    """Run `write_delivery` for a single folder and return the file count."""
    routed_df = chunks_df.withColumn("destination", F.lit(folder))
    file_counts, errors = write_delivery(
        routed_df, {folder: folder}, folder, delivery, order_by
    )
    if errors:
        raise errors[folder]
    return file_counts[folder]


def write_delivery(
    chunks_df: DataFrame,
    folders: Mapping[str, str],
    root: str,
    delivery: str,
    order_by: Sequence[str] = (),
) -> tuple[dict[str, int], dict[str, Exception]]:
    """Write one file per `destination` and `file_path`, concatenating `content` by `order_by`.

    `folders` maps each destination to a path on the same file system as `root`. Returns file counts
    for the destinations that succeeded and errors for those that failed.

    Every chunk except a file's last must end in a newline. Files are streamed from sorted rows, so
    none has to fit in memory. Retries are idempotent and only perform the unfinished steps.
    """
    spark = chunks_df.sparkSession
    staging_uri = Folder(spark, f"{root}/{STAGED}/{uuid.uuid4().hex}").address()
    require_shared_path(spark, staging_uri)
    targets = {
        name: _DeliveryTarget(spark, folder, delivery)
        for name, folder in folders.items()
    }
    listings, errors = try_in_parallel(
        spark, targets, lambda name: targets[name].home.names()
    )
    pending_counts = _count_files(
        chunks_df, [name for name in listings if _COMPLETE_MARKER not in listings[name]]
    )
    unwritten_counts = {
        name: count for name, count in pending_counts.items() if not listings[name]
    }
    try:
        staged_paths = (
            _stage_files(chunks_df, unwritten_counts, staging_uri, order_by)
            if unwritten_counts
            else {}
        )
    except Exception as error:
        staged_paths, errors = {}, errors | dict.fromkeys(unwritten_counts, error)

    def commit_destination(name: str) -> int:
        if _COMPLETE_MARKER not in listings[name]:
            targets[name].complete(staged_paths.get(name), pending_counts.get(name, 0))
        return int(targets[name].home.read_text(_COMPLETE_MARKER))

    file_counts, commit_errors = try_in_parallel(
        spark, listings.keys() - errors.keys(), commit_destination
    )
    return file_counts, errors | commit_errors


class _DeliveryTarget:
    """A single destination folder of a delivery."""

    def __init__(self, spark: SparkSession, folder: str, delivery: str):
        self._spark = spark
        self._folder = folder
        self._delivery = delivery
        self.home = Folder(spark, f"{folder}/{DELIVERIES}/{delivery}")

    def complete(self, staged_path: str | None, file_count: int) -> None:
        """Move staged output into place, unless already moved, and register each shard once."""
        inbox = Inbox(self._spark, self._folder)
        if staged_path:
            Folder(self._spark, staged_path).move_to(self.home)
        shards = [f"{self._delivery}/{name}" for name in self.home.names()]
        if shards:
            registered = {} if staged_path else inbox.shards_since()[0]
            inbox.announce(
                sorted(set(shards) - registered.keys()),
                math.ceil(file_count / len(shards)),
            )
        self.home.publish_text(_COMPLETE_MARKER, str(file_count))


def _count_files(chunks_df: DataFrame, destinations: list[str]) -> dict[str, int]:
    if not destinations:
        return {}
    files_df = chunks_df.where(F.col("destination").isin(destinations)).select(
        "destination", "file_path"
    )
    return dict(files_df.distinct().groupBy("destination").count().collect())


def _stage_files(
    chunks_df: DataFrame,
    file_counts: Mapping[str, int],
    staging_uri: str,
    order_by: Sequence[str],
) -> dict[str, str]:
    """Stage files for the destinations in `file_counts` and return the staged path of each."""
    spark = chunks_df.sparkSession
    total_files = sum(file_counts.values())
    routes = [
        (
            name,
            dest_id,
            max(count // FILES_PER_SHARD, math.ceil(_MIN_SHARDS * count / total_files)),
        )
        for dest_id, (name, count) in enumerate(file_counts.items())
    ]
    routes_df = create_local_df(
        spark, routes, "destination string, share int, shards int"
    )
    output_df = (
        _build_output_rows(
            chunks_df.select("destination", "file_path", "content", *order_by)
        )
        .join(routes_df, "destination")
        .withColumn("shard", F.pmod(F.xxhash64("name"), "shards"))
        .repartition(get_shuffle_partitions(spark), "share", "shard")
        .sortWithinPartitions("share", "shard", "name", F.desc("is_title"), *order_by)
        .select("share", "shard", "name", "content")
    )
    if staging_uri.startswith("file:"):
        _write_mounted(output_df, staging_uri.removeprefix("file:"))
    else:
        output_df.write.partitionBy("share", "shard", "name").text(staging_uri)
    return {name: f"{staging_uri}/share={dest_id}" for name, dest_id, _ in routes}


def _build_output_rows(chunks_df: DataFrame) -> DataFrame:
    """Build the rows for each encoded file `name`. The writer appends a newline to each row."""
    encoded_path = F.replace(F.url_encode("file_path"), F.lit("+"), F.lit(" "))
    is_valid_length = F.length(encoded_path).between(1, MAX_NAME_LENGTH)
    ends_with_newline = F.col("content").endswith("\n")
    name = F.concat(
        F.when(ends_with_newline, "").otherwise("~"),
        F.when(is_valid_length, encoded_path).otherwise(
            F.concat(F.lit("!"), F.sha2("file_path", 256))
        ),
    )
    named_df = chunks_df.withColumn("name", name)
    header_df = (
        named_df.where(~is_valid_length)
        .select("destination", "name", encoded_path.alias("content"))
        .distinct()
    )
    length = F.length("content") - ends_with_newline.cast("int")
    body_df = named_df.withColumn("content", F.left("content", length))
    return body_df.unionByName(
        header_df.withColumn("is_title", F.lit(True)), allowMissingColumns=True
    )


def _write_mounted(df: DataFrame, folder: str) -> None:
    """Write directly to a mounted file system, matching Spark's text writer in layout and bytes.

    This bypasses Hadoop, which without its native library spawns three processes per file written.
    """

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (dest_id, shard), shard_rows in groupby(rows, key=itemgetter(0, 1)):
            # Shards are committed atomically, so a retried task can skip existing ones.
            if os.path.exists(f"{folder}/share={dest_id}/shard={shard}"):
                continue
            temp_dir = f"{folder}/_{uuid.uuid4().hex}"
            for name, chunks in groupby(shard_rows, key=itemgetter(2)):
                file_dir = f"{temp_dir}/name={quote(name, safe=' !')}"
                os.makedirs(file_dir)
                with open(f"{file_dir}/part-00000.txt", "xb") as file:
                    file.writelines(f"{text}\n".encode() for *_, text in chunks)
            os.makedirs(f"{folder}/share={dest_id}", exist_ok=True)
            os.rename(temp_dir, f"{folder}/share={dest_id}/shard={shard}")
        yield from ()

    limit_arrow_batch_size(df.sparkSession)
    df.mapInArrow(write_shards, "name string").write.format("noop").mode(
        "append"
    ).save()
