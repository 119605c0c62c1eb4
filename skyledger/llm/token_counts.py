"""Counts tokens per field or section of a document, as the model will tokenize it.

Tokenizing each part separately gives the wrong total because tokens can cross part boundaries.
Instead, each document is encoded once and the character spans of its tokens are joined to the spans
of its parts. A token that overlaps multiple parts is allocated to one of them according to `rule`:

- `"largest"`: the part with the largest character overlap, with ties going to the earlier part;
- `"first"`, `"last"`: the first or last part that it overlaps.

A token that contains only some bytes of a character spans that whole character. Special token
strings are encoded as ordinary text.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    CHUNK_BYTES,
    expand_ranges,
    build_list_array,
    offsets,
    slice_by_size,
    build_struct_array,
    make_text_udf,
)
from skyledger.llm.columns import column, unique_column_name
from skyledger.llm.vocabularies import read_ranks

ALLOCATION_RULES = ("largest", "first", "last")
PARAGRAPH_END = r"\n\s*\n"
SENTENCE_END = r"[.!?]\s+|[\n。！？]\s*"

# The GPT-2 pre-tokenization pattern. Whitespace is matched in fixed-size chunks, which gives the
# same matches but avoids overflowing the regex engine's stack on runs of millions of characters.
SPLIT_PATTERN = (
    r"(?>'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?:\s{1024})*\s{1,1024}(?!\S)|\s"
)

_TOTAL_COLUMNS = ("n_tokens", "n_crossing", "n_outside")
_COUNTS_SCHEMA = (
    "n_tokens bigint, n_crossing bigint, n_outside bigint, "
    "parts array<struct<start: int, end: int, n_tokens: int>>"
)


def count_by_section(
    docs: DataFrame,
    ranks_path: str,
    *,
    section_end: str = SENTENCE_END,
    rule: str = "largest",
    split_pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Split each text after every match of `section_end` and count the tokens in each section.

    Adds `n_tokens`, `n_crossing` (tokens that overlap multiple sections) and `sections`. Each
    section has zero-based `start` and `end` character offsets and its own `n_tokens`; these counts
    sum to the total. Null and empty texts have no tokens and no sections. Existing columns with
    these names are overwritten; other columns and duplicate rows are preserved. Empty input gives
    empty output. Each text is encoded in full by a single task, regardless of its length.
    """
    counter = _TokenCounter(ranks_path, split_pattern, rule)
    boundary = re.compile(section_end)

    def count_tokens(texts: pa.Array) -> pa.StructArray:
        strings = texts.fill_null("").to_pylist()
        section_bounds = (
            sorted({0, *map(re.Match.end, boundary.finditer(t)), len(t)})
            for t in strings
        )
        return counter.count(
            strings, [(bounds[:-1], bounds[1:]) for bounds in section_bounds]
        )

    counts = make_text_udf(count_tokens, _COUNTS_SCHEMA)(column(text_column))
    return _with_counts(
        docs, counts, _TOTAL_COLUMNS[:2], "sections", lambda parts: parts
    )


def count_by_field(
    df: DataFrame,
    ranks_path: str,
    fields: Sequence[str],
    *,
    separator: str = "\n\n",
    rule: str = "largest",
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Concatenate the text columns `fields` into one document and count the tokens in each field.

    Adds `n_tokens`, `n_crossing` (tokens that overlap multiple fields), `n_outside` (separator-only
    tokens) and the map `field_tokens`; the last two sum to `n_tokens`. Null and empty fields
    contribute no tokens and no separator. Existing columns with these names are overwritten; other
    columns and duplicate rows are preserved.
    """
    counter = _TokenCounter(ranks_path, split_pattern, rule)

    def get_field_spans(values: list[str | None]) -> tuple[list[int], list[int]]:
        starts, ends, offset = [], [], 0
        for value in values:
            starts.append(offset + len(separator) if offset and value else offset)
            offset = starts[-1] + len(value or "")
            ends.append(offset)
        return starts, ends

    @F.arrow_udf(_COUNTS_SCHEMA)
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.binary_length(batch.flatten()).fill_null(0).to_numpy()
            for chunk in slice_by_size(
                sizes.reshape(-1, len(fields)).sum(axis=1), CHUNK_BYTES
            ):
                records = batch[chunk].to_pylist()
                texts = [separator.join(filter(None, values)) for values in records]
                yield counter.count(texts, list(map(get_field_spans, records)))

    def to_field_map(parts: Column) -> Column:
        return F.map_from_arrays(F.lit(list(fields)), parts["n_tokens"])

    values = F.array(
        *(F.make_valid_utf8(column(name).cast("string")) for name in fields)
    )
    return _with_counts(
        df, count_tokens(values), _TOTAL_COLUMNS, "field_tokens", to_field_map
    )


def _with_counts(
    df: DataFrame, counts: Column, total_columns, parts_column: str, format_parts
) -> DataFrame:
    temp_column = unique_column_name(df, "counted")
    new_columns = {name: F.col(temp_column)[name] for name in total_columns}
    new_columns[parts_column] = format_parts(F.col(temp_column)["parts"])
    return df.withColumn(temp_column, counts).withColumns(new_columns).drop(temp_column)


class _TokenCounter:
    """Allocates tokens to parts for a batch of documents, using offsets into their concatenation."""

    def __init__(self, ranks_path: str, split_pattern: str, rule: str):
        if rule not in ALLOCATION_RULES:
            raise ValueError(f"rule must be one of {ALLOCATION_RULES}, not {rule!r}")
        ranks = read_ranks(ranks_path)
        self._rule = rule
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def count(
        self, texts: list[str], spans: list[tuple[list[int], list[int]]]
    ) -> pa.StructArray:
        """Count the tokens in each text, given the sorted starts and ends of its disjoint parts."""
        encoded = [
            self._encoding.encode_to_numpy(text, disallowed_special=())
            for text in texts
        ]
        token_counts = np.array([len(ids) for ids in encoded], np.int64)
        token_starts, token_ends = self._character_spans(texts, np.concatenate(encoded))

        num_parts = [len(starts) for starts, _ in spans]
        starts, ends = (np.concatenate(side).astype(np.int32) for side in zip(*spans))
        shifts = np.repeat(offsets([len(text) for text in texts])[:-1], num_parts)
        non_empty = np.flatnonzero(ends > starts)
        assigned_parts, num_overlaps = _allocate_tokens(
            token_starts,
            token_ends,
            (starts + shifts)[non_empty],
            (ends + shifts)[non_empty],
            self._rule,
        )
        tokens_per_part = np.bincount(
            non_empty[assigned_parts[num_overlaps > 0]], minlength=len(starts)
        )

        def count_per_text(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(mask), offsets(token_counts)))

        return build_struct_array(
            n_tokens=token_counts,
            n_crossing=count_per_text(num_overlaps > 1),
            n_outside=count_per_text(num_overlaps == 0),
            parts=build_list_array(
                num_parts,
                build_struct_array(
                    start=starts, end=ends, n_tokens=tokens_per_part.astype(np.int32)
                ),
            ),
        )

    def _character_spans(
        self, texts: list[str], ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        utf8_bytes = np.frombuffer("".join(texts).encode(), np.uint8)
        cumulative_chars = np.cumsum(utf8_bytes & 0xC0 != 0x80, dtype=np.int32)
        byte_offsets = offsets(self._token_bytes[ids])
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    part_starts: np.ndarray,
    part_ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join tokens to parts and return each token's assigned part and overlap count."""
    part_indices = np.searchsorted(part_ends, token_starts, "right")
    num_overlaps = np.searchsorted(part_starts, token_ends, "left") - part_indices
    if rule != "largest":
        return (
            part_indices if rule == "first" else part_indices + num_overlaps - 1
        ), num_overlaps
    crossing = np.flatnonzero(num_overlaps > 1)
    range_ids, parts = expand_ranges(part_indices[crossing], num_overlaps[crossing])
    tokens = crossing[range_ids]
    overlap_lengths = np.minimum(token_ends[tokens], part_ends[parts])
    overlap_lengths -= np.maximum(token_starts[tokens], part_starts[parts])
    sort_order = np.lexsort((parts, -overlap_lengths, range_ids))
    part_indices[crossing] = parts[sort_order[offsets(num_overlaps[crossing])[:-1]]]
    return part_indices, num_overlaps
