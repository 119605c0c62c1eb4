"""Normalize chat data in various layouts to canonical turns: arrays of `role, text`.

Datasets nest the same content under different field names. A record's layout is detected from its
fingerprint, a hash of its nested field paths, and a declarative mapping for that layout locates its
turns. Only built-in functions are used, and converting records requires no shuffle.

Records are JSON strings, such as the lines of a JSONL file, or typed values: structs, such as
`struct("*")` of a table with nested columns, and variants.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import column, unique_column_name
from skyledger.operators.joins import broadcast_if_small, lookup, same
from skyledger.operators.ordered import scan_groups

_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")
_MAX_JSON_STRING_LENGTH = 20_000_000


@dataclass(frozen=True)
class Turn:
    """Field mapping for a single turn.

    The text is read from the dotted path `text`, with the value at `context` appended. The role is
    `role`, or is read from `role_path` and mapped through `role_names`. An `optional` turn is
    omitted when its text is missing.
    """

    text: str
    role: str = ""
    role_path: str | None = None
    role_names: Mapping[str, str] | None = None
    context: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        required_by_path = {
            path: not self.optional for path in (self.text, self.role_path) if path
        }
        return required_by_path | ({self.context: False} if self.context else {})

    def read(self, record: Column) -> Column:
        """Extract the turn as a single-element array, or an empty array if it is omitted."""
        text = _extract_text(record, self.text)
        role = F.lit(self.role)
        if self.role_path:
            role = F.coalesce(_extract_text(record, self.role_path), role)
        if self.role_names:
            role = F.coalesce(
                F.try_element_at(_literal_map(self.role_names), role), role
            )
        context = (
            [F.nullif(_extract_text(record, self.context), F.lit(""))]
            if self.context
            else []
        )
        turn = F.struct(
            role.alias("role"), F.concat_ws("\n\n", text, *context).alias("text")
        )
        return F.slice(
            F.array(turn), 1, text.isNotNull().cast("int") if self.optional else 1
        )


@dataclass(frozen=True)
class RepeatedTurns:
    """Applies `turns` to each element of the array at `path`, using element-relative paths."""

    path: str
    turns: Sequence[Turn]

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        element_paths = {
            path: required
            for turn in self.turns
            for path, required in turn.paths().items()
        }
        return {
            f"{self.path}[].{path}": required
            for path, required in element_paths.items()
        }

    def read(self, record: Column) -> Column:
        """Extract the turns from all array elements, preserving order."""
        elements = F.try_variant_get(record, f"$.{self.path}", "array<variant>")
        return F.flatten(
            F.transform(elements, lambda element: _extract_turns(self.turns, element))
        )


Layout = Sequence[Turn | RepeatedTurns]

_SYSTEM_TURN = Turn("system", "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Common layouts of chat and instruction data. `name[]` stands for each element of an array.
LAYOUTS: Mapping[str, Layout] = {
    "messages": (
        _SYSTEM_TURN,
        RepeatedTurns("messages", [Turn("content", role_path="role")]),
    ),
    "speakers": (
        _SYSTEM_TURN,
        RepeatedTurns(
            "conversations", [Turn("value", role_path="from", role_names=_ROLE_ALIASES)]
        ),
    ),
    "parts": (
        Turn("system_instruction.parts", "system", optional=True),
        RepeatedTurns(
            "contents", [Turn("parts", role_path="role", role_names=_ROLE_ALIASES)]
        ),
    ),
    "exchanges": (
        _SYSTEM_TURN,
        RepeatedTurns("dialog", [Turn("user", "user"), Turn("assistant", "assistant")]),
    ),
    "instruction": (
        _SYSTEM_TURN,
        Turn("instruction", "user", context="input"),
        Turn("output", "assistant"),
    ),
    "instruction_response": (
        _SYSTEM_TURN,
        Turn("instruction", "user", context="context"),
        Turn("response", "assistant"),
    ),
    "prompt": (_SYSTEM_TURN, Turn("prompt", "user"), Turn("completion", "assistant")),
    "question": (_SYSTEM_TURN, Turn("question", "user"), Turn("answer", "assistant")),
}


def normalize_turns(
    records: DataFrame,
    layouts: Mapping[str, Layout] = LAYOUTS,
    record_column: str = "record",
) -> DataFrame:
    """Add `fingerprint`, `layout` and `turns` columns to each record.

    The fingerprint covers only paths used by a layout, so metadata and field order do not affect
    it. A null text or role within a turn becomes an empty string. Layout and turns are null if the
    record is null, is not a JSON object Spark can parse, or matches no layout exactly; use
    `count_by_layout` to inspect those records. Existing columns with these names are overwritten;
    other columns and duplicate rows are preserved. Empty input returns an empty DataFrame.

    Spark cannot parse JSON strings over 20 million characters or hold records over 128 MB. The job
    fails rather than silently dropping such records. Only the second limit affects typed records.
    """
    names_by_fingerprint = _index_layouts_by_fingerprint(layouts)
    known_paths = sorted(
        {path for layout in layouts.values() for path in _paths(layout)}
    )
    depth = max(path.count(".") for path in known_paths) + 1
    parsed_column = unique_column_name(records, "parsed")
    paths = F.array_intersect(
        F.lit(known_paths), field_paths(F.col(parsed_column), depth)
    )
    turn_exprs = (
        F.when(F.col("layout") == name, _extract_turns(layout, F.col(parsed_column)))
        for name, layout in layouts.items()
    )
    return (
        records.withColumn(parsed_column, _as_variant(records, record_column))
        .withColumn("fingerprint", F.sha2(F.array_join(F.array_sort(paths), "\n"), 256))
        .withColumn(
            "layout",
            F.try_element_at(_literal_map(names_by_fingerprint), F.col("fingerprint")),
        )
        .withColumn("turns", F.coalesce(*turn_exprs))
        .drop(parsed_column)
    )


def count_by_layout(
    records: DataFrame,
    layouts: Mapping[str, Layout] = LAYOUTS,
    record_column: str = "record",
    depth: int = 3,
) -> DataFrame:
    """Count records by their full set of `paths` and `layout`, to find which need a mapping."""
    paths = field_paths(_as_variant(records, record_column), depth)
    normalized = normalize_turns(
        records.select(column(record_column)), layouts, record_column
    )
    return (
        normalized.withColumn("paths", F.array_sort(paths))
        .groupBy("paths", "layout")
        .count()
    )


def field_paths(value: Column, depth: int, prefix: Column | None = None) -> Column:
    """Return a variant object's distinct field paths, up to `depth` levels: `a`, `a.b`, `a[].b`."""

    def extract_paths(field: Column) -> Column:
        path = field["key"] if prefix is None else F.concat(prefix, field["key"])
        if depth == 1:
            return F.array(path)
        elements = F.coalesce(field["value"].try_cast("array<variant>"), F.array())
        element_prefix = F.concat(path, F.lit("[]."))
        return F.concat(
            F.array(path),
            field_paths(field["value"], depth - 1, F.concat(path, F.lit("."))),
            F.flatten(
                F.transform(
                    elements, lambda item: field_paths(item, depth - 1, element_prefix)
                )
            ),
        )

    fields = F.map_entries(value.try_cast("map<string, variant>"))
    return F.coalesce(
        F.array_distinct(F.flatten(F.transform(fields, extract_paths))), F.array()
    )


def gather_turns(
    df: DataFrame, id_column: str = "conv_id", part_turns: int = 256
) -> DataFrame:
    """Aggregate per-turn rows (`turn`, `role`, `text`) into id, `part`, `is_whole` and `turns`.

    A conversation with at most `part_turns` turns is returned whole, as part 0. Longer ones are
    numbered across multiple tasks and split into parts 0, 1, ... of that many turns, so no single
    row or task has to hold an entire conversation, however skewed the data is.

    Null roles and texts become empty strings, and null is treated as a regular id. Duplicate rows
    are kept as separate turns. Null turn numbers sort last, and ties are broken by role and text.
    Other columns are ignored.
    """
    turn_rows = df.select(
        column(id_column).alias("id"),
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    turn_counts = turn_rows.groupBy("id").count()
    long_ids = broadcast_if_small(
        turn_counts.where(F.col("count") > part_turns).select("id")
    )
    short_convs, long_convs = (
        lookup(turn_rows, long_ids, same("id"), how)
        for how in ("left_anti", "left_semi")
    )
    numbered = scan_groups(
        long_convs, ["id"], _TURN_ORDER, number="place", small_group_rows=part_turns
    )

    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER)))
    turns = F.transform(
        sorted_turns, lambda row: row.dropFields("is_unnumbered", "turn")
    ).alias("turns")
    part = F.expr(f"(place - 1) div {part_turns} AS part")
    whole_convs = (
        short_convs.groupBy("id").agg(turns).withColumn("part", F.lit(0).cast("bigint"))
    )
    split_convs = numbered.groupBy("id", part).agg(turns)
    return (
        whole_convs.withColumn("is_whole", F.lit(True))
        .unionByName(split_convs.withColumn("is_whole", F.lit(False)))
        .select(F.col("id").alias(id_column), "part", "is_whole", "turns")
    )


def _as_variant(records: DataFrame, record_column: str) -> Column:
    record = column(record_column)
    ((_, dtype),) = records.select(record).dtypes
    if dtype != "string":
        return record if dtype == "variant" else F.to_variant_object(record)
    length_error = F.raise_error(
        "a JSON record is too long to parse; pass it as a struct"
    )
    length_check = F.when(F.length(record) > _MAX_JSON_STRING_LENGTH, length_error)
    return F.coalesce(F.try_parse_json(record), length_check)


def _paths(layout: Layout) -> dict[str, bool]:
    return {
        path: required
        for mapping in layout
        for path, required in mapping.paths().items()
    }


def _extract_turns(layout: Layout, record: Column) -> Column:
    return F.concat(*(mapping.read(record) for mapping in layout))


def _fingerprints(layout: Layout) -> Iterator[str]:
    """Yield a fingerprint for every combination of the layout's optional paths."""
    paths = _paths(layout)
    optional = [path for path, required in paths.items() if not required]
    for count in range(len(optional) + 1):
        for omitted in combinations(optional, count):
            yield hashlib.sha256(
                "\n".join(sorted(paths.keys() - omitted)).encode()
            ).hexdigest()


def _index_layouts_by_fingerprint(layouts: Mapping[str, Layout]) -> dict[str, str]:
    names = {}
    for name, layout in layouts.items():
        for fingerprint in _fingerprints(layout):
            if names.setdefault(fingerprint, name) != name:
                raise ValueError(
                    f"layouts {names[fingerprint]} and {name} cannot be told apart"
                )
    return names


def _literal_map(entries: Mapping[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))


def _extract_text(record: Column, path: str) -> Column:
    """Extract the text at `path`. For an array of parts, concatenate their `text` fields."""
    parts = F.try_variant_get(record, f"$.{path}", "array<struct<text: string>>")
    plain_text = F.try_variant_get(record, f"$.{path}", "string")
    return F.coalesce(F.array_join(parts["text"], ""), plain_text)
