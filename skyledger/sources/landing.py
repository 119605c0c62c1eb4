"""Readers for landing folders. See `inbox` for the layout.

Unreadable files neither fail the job nor get silently dropped. The listing and the contents are
scanned separately, and any listed file without content is returned with its `problem` column set.
Deliveries on a mounted file system are listed and read in one pass, with no driver-side listing.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate, islice

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import LANDING_FILES, conform_with_missing_columns
from skyledger.session import limit_listing_parallelism, create_local_df, materialize
from skyledger.sources.files import Folder, literal_path
from skyledger.sources.inbox import (
    DELIVERIES,
    FILES_PER_SHARD,
    MARKS,
    SHARDS_PER_MARKER,
    STAGED,
    Bookmark,
    Inbox,
    Shards,
)
from skyledger.sources.journal import stream_entries
from skyledger.sources.mounted import LOCAL_FILE_SCHEME, scan_mounted
from skyledger.sources.pruning import prune_by_modification_time

FILES_PER_BATCH = 100_000
# `file_path` is the logical file name in the landing `folder`; `address` is the part's physical
# path. Loose files have an empty `delivery` and `shard`. Either `content` or `problem` is set.
PARTS_SCHEMA = LANDING_FILES | dict.fromkeys(
    ["folder", "delivery", "shard", "address", "problem"], "string"
)

_PART_PATH_PATTERN = (
    f"(?s)^(.*)/{DELIVERIES}/(([^/]+)/shard=[0-9]+)/name=(~?)(!?)([^/]+)/part-[^/]+$"
)
_TITLED_PART_PATTERN = "/name=~?![^/]+/[^/]+$"
_MAX_FILE_SIZE_CONF = "spark.sql.sources.binaryFile.maxLength"
_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}
_SCAN_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "{*.csv,part-*.txt}",
    "ignoreCorruptFiles": True,
    "ignoreMissingFiles": True,
}


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's own `.csv` files, both loose and delivered, as `PARTS_SCHEMA` rows."""
    inbox = Inbox(spark, folder)
    shards = inbox.locate(inbox.shards_since()[0])
    return read_loose_files(spark, [folder]).unionByName(read_shards(spark, shards))


def list_loose_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `address` and `modificationTime` of each file `read_loose_files` would read."""
    paths = [Folder(spark, folder).address()]
    return _list_top_level_csv_files(_scan(spark, paths), paths).select(
        "address", "modificationTime"
    )


def read_loose_files(
    spark: SparkSession,
    folders: Iterable[str],
    file_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read the top-level `.csv` files of the given folders as `PARTS_SCHEMA` rows.

    `file_filter` filters the listing by `folder` and `file_path`. Excluded files are opened only if
    they were modified in the same minute as a selected file. Spark does not list files that are
    empty or whose names start with `_` or `.`.
    """
    directories = (Folder(spark, folder) for folder in folders)
    paths = [directory.address() for directory in directories if directory.has_names()]
    if not paths:
        return _empty_parts_df(spark)
    scan_df = _scan(spark, paths)
    listing_df = _list_top_level_csv_files(scan_df, paths)
    selected_df = materialize(
        file_filter(listing_df).select(*listing_df.columns).distinct()
    )
    pruned_df = prune_by_modification_time(scan_df, selected_df, "modificationTime")
    return (
        _empty_parts_df(spark)
        if pruned_df is None
        else _join_content(selected_df, pruned_df)
    )


def read_shards(spark: SparkSession, shards: Shards) -> DataFrame:
    """Read the `.csv` files under the given shard paths as `PARTS_SCHEMA` rows.

    Shards may belong to different landing folders. Any deleted by a retention policy are skipped.
    """
    return _filter_csv_files(
        reduce(
            DataFrame.union,
            _read_delivered_parts(spark, shards),
            _empty_parts_df(spark),
        )
    )


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given paths as `PARTS_SCHEMA` rows, skipping any that no longer exist."""
    return read_shards(spark, dict.fromkeys(paths, 1))


def list_everything(spark: SparkSession, root: str) -> DataFrame:
    """List `folder, file_path, delivery, is_empty` for every part under `root`, regardless of name.

    Loose files bypass Spark's listing, which would hide empty files and certain names. A part is
    opened only if its name is stored in its first line.
    """
    shards = {}

    def iter_loose_files() -> Iterator[tuple[str, int]]:
        for path, length in Folder(spark, root).walk(
            closed=(DELIVERIES, MARKS, STAGED)
        ):
            if length is not None:
                yield path, length
            elif path.endswith(f"/{MARKS}"):
                inbox = Inbox(spark, path.removesuffix(f"/{MARKS}"))
                shards.update(inbox.locate(inbox.shards_since()[0]))

    schema = {name: PARTS_SCHEMA[name] for name in ("folder", "file_path", "delivery")}
    schema["is_empty"] = "boolean"
    dfs = [conform_with_missing_columns(_empty_parts_df(spark), schema)]
    loose_files = iter_loose_files()
    while batch := list(islice(loose_files, FILES_PER_BATCH)):
        batch_df = conform_with_missing_columns(
            create_local_df(spark, batch, "path string, length bigint"),
            _BINARY_FILE_SCHEMA,
        )
        dfs.append(
            materialize(
                _parse_file_paths(batch_df).withColumn("is_empty", F.expr("length = 0"))
            )
        )
    for parts_df in _read_delivered_parts(spark, shards, _TITLED_PART_PATTERN):
        dfs.append(parts_df.withColumn("is_empty", F.lit(False)))
    return reduce(DataFrame.union, (parts_df.select(*schema) for parts_df in dfs))


def stream_landing(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    since: Bookmark = Bookmark(),
) -> DataFrame:
    """Stream the delivery markers after a bookmark as `mark, folder` rows.

    Polling lists neither delivered files nor earlier markers. A delivery is detected by its marker,
    regardless of file age. `streaming.arrivals` reads each batch's files and adds the loose ones.
    """
    markers_per_batch = max(files_per_batch // (FILES_PER_SHARD * SHARDS_PER_MARKER), 1)
    markers_df = stream_entries(
        spark, Inbox(spark, folder).marks_since(since), markers_per_batch
    )
    return markers_df.toDF("mark").withColumn("folder", F.lit(folder))


def _read_delivered_parts(
    spark: SparkSession, shards: Shards, opened: str = ""
) -> Iterator[DataFrame]:
    """Yield the shards' parts in batches, reading content only for paths that match `opened`."""
    mounted_shards = {
        shard: count
        for shard, count in shards.items()
        if shard.startswith(LOCAL_FILE_SCHEME)
    }
    if mounted_shards:
        scan_df = scan_mounted(spark, mounted_shards, _get_max_file_size(spark), opened)
        yield _materialize_parts(_parse_file_paths(scan_df, _text()))
    for scan_df in _scan_shards(
        spark, {shard: shards[shard] for shard in shards if shard not in mounted_shards}
    ):
        selected_df = (
            scan_df.where(F.col("_metadata.file_path").rlike(opened))
            if opened
            else scan_df
        )
        yield _join_content(_parse_file_paths(scan_df), selected_df)


def _scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    limit_listing_parallelism(spark)
    return spark.read.load(
        list(map(literal_path, paths)), "binaryFile", **_SCAN_OPTIONS
    )


def _scan_shards(spark: SparkSession, shards: Shards) -> Iterator[DataFrame]:
    """Scan shards in batches of bounded file count, since Spark keeps each listing in memory."""
    batches = defaultdict(list)
    for shard, cumulative_count in zip(shards, accumulate(shards.values(), initial=0)):
        batches[cumulative_count // FILES_PER_BATCH].append(shard)
    for batch in batches.values():
        try:
            yield _scan(spark, batch)
        except AnalysisException:
            if existing_paths := [
                path for path in batch if Folder(spark, path).exists()
            ]:
                yield _scan(spark, existing_paths)


def _parse_file_paths(scan_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse part metadata from file paths. Spark opens no files unless `content` is selected."""
    path = F.col("path")
    folder, shard, delivery, newline_flag, long_name_flag, name = (
        F.regexp_extract(path, _PART_PATH_PATTERN, group) for group in range(1, 7)
    )
    # Spark escapes percent signs in directory names, so these names are double-encoded.
    stored_name = (
        F.when(shard == "", F.substring_index(path, "/", -1))
        .when(long_name_flag == "", F.try_url_decode(name))
        .otherwise(F.concat(name, F.lit(".csv")))
    )
    return scan_df.select(
        F.when(shard == "", _parent_dir(path)).otherwise(folder).alias("folder"),
        _decode_name(stored_name).alias("file_path"),
        delivery.alias("delivery"),
        shard.alias("shard"),
        path.alias("address"),
        (newline_flag != "").alias("is_open"),
        (long_name_flag != "").alias("has_title"),
        "modificationTime",
        "length",
        *extra_columns,
    )


def _join_content(listing_df: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Left join the listed parts to the content the scan is able to read."""
    within_limit_df = scan_df.where(
        F.col("length") <= _get_max_file_size(scan_df.sparkSession)
    )
    text_df = within_limit_df.select(F.col("path").alias("address"), _text())
    return _materialize_parts(listing_df.join(text_df.hint("merge"), "address", "left"))


def _materialize_parts(files_df: DataFrame) -> DataFrame:
    """Convert listed files and their nullable `text` to `PARTS_SCHEMA` rows.

    The result is materialized because the source files may change.
    """
    text = F.col("text")
    is_within_limit = F.col("length") <= _get_max_file_size(files_df.sparkSession)
    name_header = F.when(F.col("has_title"), F.substring_index(text, "\n", 1))
    start = F.coalesce(F.length(name_header) + 2, F.lit(1))
    end = F.length(text) - F.col("is_open").cast("int")
    parts_df = files_df.withColumns(
        {
            "file_path": F.coalesce(_decode_name(name_header), "file_path"),
            "arrived_at": F.col("modificationTime"),
            "content": F.substring(text, start, end - start + 1),
            "problem": F.when(~is_within_limit, "too_large").when(
                text.isNull(), "read_failed"
            ),
        }
    )
    return materialize(conform_with_missing_columns(parts_df, PARTS_SCHEMA))


def _text() -> Column:
    return F.expr("make_valid_utf8(string(content)) AS text")


def _get_max_file_size(spark: SparkSession) -> int:
    return int(spark.conf.get(_MAX_FILE_SIZE_CONF))


def _list_top_level_csv_files(scan_df: DataFrame, folders: list[str]) -> DataFrame:
    return _filter_csv_files(
        _parse_file_paths(scan_df).where(F.col("folder").isin(folders))
    )


def _filter_csv_files(parts_df: DataFrame) -> DataFrame:
    return parts_df.where("endswith(file_path, '.csv')")


def _empty_parts_df(spark: SparkSession) -> DataFrame:
    return conform_with_missing_columns(spark.range(0).select(), PARTS_SCHEMA).limit(0)


def _parent_dir(path: Column) -> Column:
    return F.regexp_extract(path, "(?s)^(.*)/", 1)


def _decode_name(name: Column) -> Column:
    """Percent-decode a name, or keep it as is on failure: external programs may not encode it."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
