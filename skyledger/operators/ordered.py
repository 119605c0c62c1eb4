"""Row numbering and ordered window functions that avoid sending a large group to one task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.session import materialize, get_shuffle_partitions

# Groups with at most this many rows are never worth splitting.
SMALL_GROUP_ROWS = 100_000
_BUCKETS_PER_TASK = 16
_SEGMENT_KEY = ("_range", "_group")

Store = Callable[[DataFrame], DataFrame]


class NumberedRows(NamedTuple):
    """A DataFrame and the number of its rows that were assigned a new id."""

    rows: DataFrame
    count: int


def assign_row_ids(
    rows: DataFrame, order_by: Sequence[str], start: int = 1, store: Store = materialize
) -> NumberedRows:
    """Assign consecutive `id` values from `start`, ordered by the given columns."""
    return number_sorted(rows.orderBy(*order_by), start, store=store)


def number_sorted(
    rows: DataFrame, start: int = 1, counted: str = "true", store: Store = materialize
) -> NumberedRows:
    """Assign consecutive `id` values to an already sorted DataFrame.

    Projections, filters and explodes may follow the sort. Rows are numbered within each partition,
    then offset using the partition row counts. `store` materializes the rows between these steps,
    so losing an executor cannot move a row to another partition. Rows that fail the SQL predicate
    `counted` are kept with a null id and leave no gap in the sequence.
    """
    monotonic_id = F.when(F.expr(counted), F.monotonically_increasing_id())
    position_cols = {"_task": F.spark_partition_id(), "_tick": monotonic_id}
    indexed = store(rows.withColumns(position_cols))
    by_partition = indexed.where("_tick IS NOT NULL").groupBy("_task")
    partition_stats = by_partition.agg(F.min("_tick"), F.count("*")).collect()
    offsets = [0] * (max((pid for pid, *_ in partition_stats), default=0) + 1)
    count = 0
    for pid, min_monotonic_id, size in sorted(partition_stats):
        offsets[pid] = start + count - min_monotonic_id
        count += size
    offset = f"array({', '.join(map(str, offsets))})[_task]"
    return NumberedRows(
        indexed.withColumn("id", F.expr(f"_tick + {offset}")).drop(*position_cols),
        count,
    )


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    number: str | None = None,
    before: Mapping[str, str] | None = None,
    after: Mapping[str, str] | None = None,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Apply skew-tolerant window functions. `order_by` must be unique within a group.

    `number` names the output column for the 1-based row number within each group. `before` and
    `after` map output columns to source columns, and give the nearest preceding and following
    non-null value, respectively. To read the adjacent row even when its values are null, wrap them
    in a struct.

    Regular groups use a single window. Hot groups are range-partitioned into segments, which are
    processed in parallel and then adjusted with the other segments' row counts and boundary values.
    """
    scan = _GroupScan(number, before or {}, after or {})
    is_hot = hot_group_predicate(rows, keys, small_group_rows)
    if is_hot is None:
        return scan.within(rows, keys, order_by)
    regular = scan.within(rows.where(~is_hot), keys, order_by)
    return regular.unionByName(scan.in_ranges(rows.where(is_hot), keys, order_by))


def hot_group_predicate(
    rows: DataFrame, keys: Sequence[str], small_group_rows: int
) -> Column | None:
    """Return a predicate that matches every hot group, or None if no skew is detected.

    A group is hot if it exceeds both `small_group_rows` and the average shuffle partition size.
    Rows are counted by hash bucket, which gives an upper bound on each group's size while shuffling
    and collecting only a few counts per task.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_partitions * _BUCKETS_PER_TASK))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    skew_threshold = max(small_group_rows, sum(bucket_sizes.values()) / num_partitions)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


class _GroupScan(NamedTuple):
    """Output columns of `scan_groups`, with single-window and range-partitioned implementations."""

    number: str | None
    before: Mapping[str, str]
    after: Mapping[str, str]

    def within(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        row_num = (
            {self.number: F.row_number().over(window).cast("bigint")}
            if self.number
            else {}
        )
        return rows.withColumns(row_num | self._values(window))

    def in_ranges(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        partitioned = rows.repartitionByRange(
            get_shuffle_partitions(rows.sparkSession), *keys, *order_by
        )
        segmented = materialize(
            partitioned.withColumn("_range", F.spark_partition_id())
        )
        # Structs with null fields compare equal, which makes the join below null-safe.
        segmented = segmented.withColumn("_group", F.struct(*keys))
        boundaries = F.broadcast(self._carried(segmented, order_by))
        windowed = self.within(segmented, _SEGMENT_KEY, order_by).join(
            boundaries, list(_SEGMENT_KEY), "left"
        )

        value_cols = [*self.before, *self.after]
        merged_cols = {
            name: F.coalesce(name, f"_carried.{name}") for name in value_cols
        }
        if self.number:
            merged_cols[self.number] = F.expr(
                f"{self.number} + coalesce(_carried._earlier, 0)"
            )
        return windowed.withColumns(merged_cols).drop(*_SEGMENT_KEY, "_carried")

    def _carried(self, segmented: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Compute each segment's row offset and lag/lead values from its group's other segments.

        Each segment is aggregated to its boundary values, and the same window functions are applied
        to those. Only the first and last group of a range partition can span other partitions, so
        the result has at most two rows per range partition.
        """
        sort_key = f"struct({', '.join(order_by)})"
        boundary_aggs = [
            F.expr(
                f"{agg_func}({source}, {sort_key}) FILTER (WHERE {source} IS NOT NULL) AS {name}"
            )
            for agg_func, column_map in (
                ("max_by", self.before),
                ("min_by", self.after),
            )
            for name, source in column_map.items()
        ]
        segments = segmented.groupBy(*_SEGMENT_KEY).agg(
            F.expr("count(*) AS _rows"), *boundary_aggs
        )

        group_window = Window.partitionBy("_group")
        window = group_window.orderBy("_range")
        values = (
            value.alias(name)
            for name, value in self._values(window, in_place=True).items()
        )
        row_offset = (F.sum("_rows").over(window) - F.col("_rows")).alias("_earlier")
        return (
            segments.withColumn("_carried", F.struct(row_offset, *values))
            .withColumn("_pieces", F.count("*").over(group_window))
            .where("_pieces > 1")
            .select(*_SEGMENT_KEY, "_carried")
        )

    def _values(self, window: WindowSpec, in_place: bool = False) -> dict[str, Column]:
        """Build the lag/lead expressions. With `in_place`, each output column is its own source."""
        return {
            name: F.expr(
                f"{function}({name if in_place else source}) IGNORE NULLS"
            ).over(window)
            for function, column_map in (("lag", self.before), ("lead", self.after))
            for name, source in column_map.items()
        }
