"""Impute null readings from neighbouring rows. Rows are ordered by a unique integer `id`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.operators.ordered import assign_row_ids, scan_groups

# Blocks of 2**10 consecutive ids are filled independently.
BLOCK_BITS = 10

_HAS_PREVIOUS = "_previous_id = id - 1"
_HAS_NEXT = "_next_id = id + 1"


def fill_from_neighbours(
    rows: DataFrame,
    *,
    mean: Sequence[str] = (),
    from_previous: Mapping[str, str] | None = None,
    from_next: Sequence[str] = (),
    scope: Sequence[str] = (),
    half_up: bool = False,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Fill gaps from the rows with `id - 1` and `id + 1`. Values propagate by one row only.

    A null in a `mean` column is filled if both neighbouring rows exist, using their rounded mean
    or whichever value is non-null. The row with the highest id is then forward-filled from its
    filled predecessor. `from_previous` maps a column to the condition under which it takes the
    previous row's value, and nulls in `from_next` columns are backfilled from the next row. With
    `scope`, both the neighbour and last-row rules apply within each group of those columns.

    Ids are partitioned into blocks, and boundary rows are replicated to the adjacent block. All
    columns therefore share one shuffle, and no window partition is much larger than one block.
    """
    # Structs with null fields compare equal, so grouping by the scope struct is null-safe.
    scoped = rows.withColumn("_scope", F.struct(*scope)) if scope else rows
    group_cols = ["_scope"] if scope else []
    window = Window.partitionBy("_block", *group_cols).orderBy("id")
    block_id = f"shiftright(id, {block_bits})"
    # Copying the filled predecessor looks two rows back, so replicate two rows to the next block.
    target_blocks = (
        f"sequence(shiftright(id - 1, {block_bits}), shiftright(id + 2, {block_bits}))"
    )

    replicated = scoped.withColumn("_block", F.expr(f"explode({target_blocks})"))
    filled = _fill_single_pass(
        replicated, window, mean, from_previous or {}, from_next, half_up
    )
    if mean:
        last_ids = scoped.groupBy(*group_cols).agg(F.max("id").alias("id"))
        last_rows = last_ids.selectExpr(
            f"{block_id} AS _block", *group_cols, "id AS _last_id"
        )
        filled = _fill_last_rows(filled, window, mean, last_rows)
    return filled.where(f"_block = {block_id}").selectExpr(*rows.columns)


def fill_remaining(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls within each group, then backfill any that remain."""
    before = {f"_before_{name}": name for name in columns}
    after = {f"_after_{name}": name for name in columns}
    scanned = scan_groups(df, keys, ["id"], before=before, after=after)
    fills = {
        name: F.coalesce(name, f"_before_{name}", f"_after_{name}") for name in columns
    }
    return scanned.withColumns(fills).drop(*before, *after)


def fill_until_stable(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the fixed point of the neighbour-mean fill without iterating.

    Each pass would propagate the values on both sides of a gap one row inwards. A row therefore
    gets the nearer value, or the mean of both if they are equidistant, after a number of passes
    equal to that distance. `passes` is the maximum across the row's columns. Values never
    propagate across missing ids, and rows adjacent to a missing id are never filled.
    """
    ranked = assign_row_ids(df.withColumnRenamed("id", "_id"), ["_id"]).rows
    anchors = (
        f"if({name} IS NULL, NULL, struct(_id AS id, {name} AS value)) AS _at_{name}"
        for name in columns
    )
    runs = ranked.selectExpr("_id AS id", "_id - id AS _run", *columns, *anchors)
    sources = {"id": "id"} | {name: f"_at_{name}" for name in columns}
    scanned = scan_groups(
        runs,
        ["_run"],
        ["id"],
        before={f"_left_{name}": source for name, source in sources.items()},
        after={f"_right_{name}": source for name, source in sources.items()},
    )

    fills, pass_counts = [], []
    for name in columns:
        left, right = f"_left_{name}", f"_right_{name}"
        left_distance = f"id - {left}.id"
        right_distance = f"{right}.id - id"
        fillable = f"{name} IS NULL AND _left_id IS NOT NULL AND _right_id IS NOT NULL"
        fills.append(
            f"""CASE WHEN NOT ({fillable}) THEN {name}
                     WHEN {left_distance} < {right_distance} THEN {left}.value
                     WHEN {left_distance} > {right_distance} THEN {right}.value
                     ELSE {_null_safe_midpoint(f"{left}.value", f"{right}.value")} END AS {name}"""
        )
        pass_counts.append(
            f"if({fillable}, least({left_distance}, {right_distance}), 0)"
        )
    return scanned.selectExpr(
        "id", *fills, f"int(greatest(0, {', '.join(pass_counts)})) AS passes"
    )


def cap_upper(name: str, bound: int) -> Column:
    """Clip a column to an upper `bound`. Unlike `least`, this preserves nulls."""
    return F.when(F.col(name) > bound, bound).otherwise(F.col(name))


def _fill_single_pass(
    rows: DataFrame,
    window: WindowSpec,
    mean: Sequence[str],
    from_previous: Mapping[str, str],
    from_next: Sequence[str],
    half_up: bool,
) -> DataFrame:
    """Fill from the neighbours' original values, keeping them in `_previous_*` and `_next_*`."""
    lag_cols = ["id", *mean, *from_previous]
    lead_cols = ["id", *mean, *from_next]
    neighbours = {f"_previous_{name}": F.lag(name).over(window) for name in lag_cols}
    neighbours |= {f"_next_{name}": F.lead(name).over(window) for name in lead_cols}

    fills = {
        name: f"coalesce({name}, if({_HAS_NEXT}, _next_{name}, NULL))"
        for name in from_next
    }
    for name, condition in from_previous.items():
        fills[name] = (
            f"if({condition}, if({_HAS_PREVIOUS}, _previous_{name}, NULL), {name})"
        )
    for name in mean:
        midpoint = _null_safe_midpoint(f"_previous_{name}", f"_next_{name}", half_up)
        fills[name] = (
            f"coalesce({name}, if({_HAS_PREVIOUS} AND {_HAS_NEXT}, {midpoint}, NULL))"
        )
    return rows.withColumns(neighbours).withColumns(
        {name: F.expr(fills[name]) for name in fills}
    )


def _fill_last_rows(
    filled: DataFrame, window: WindowSpec, columns: Sequence[str], last_rows: DataFrame
) -> DataFrame:
    """Forward-fill nulls in each `_last_id` row from its already filled predecessor."""
    is_last = f"id = _last_id AND {_HAS_PREVIOUS}"
    fills = (
        f"coalesce({name}, if({is_last}, _filled.{name}, NULL))" for name in columns
    )
    return (
        filled.withColumn("_filled", F.lag(F.struct(*columns)).over(window))
        .join(last_rows, last_rows.drop("_last_id").columns, "left")
        .withColumns(dict(zip(columns, map(F.expr, fills))))
    )


def _null_safe_midpoint(a: str, b: str, half_up: bool = False) -> str:
    """Return SQL for the rounded midpoint of two integers, falling back to the non-null one."""
    rounding = "round" if half_up else "rint"
    return f"coalesce(int({rounding}((bigint({a}) + {b}) / 2)), {a}, {b})"
