"""Fuzzy text joins, implemented as equi-joins on blocking keys with no false negatives.

Each text is exploded into many keys. Spark's size estimates do not account for this, so these joins
use a sort-merge join hint to avoid broadcasting a side whose size is underestimated.
"""

from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup, same
from skyledger.session import materialize

MAX_EDITS = 2

# Anchors are n-grams of this length. A text that contains a substring contains all its anchors.
_ANCHOR_LENGTH = 8
# Names up to this length are indexed by deletion variants, whose count is quadratic in length.
_SHORT_NAME_LENGTH = 32
# A segment whose text and name counts both exceed this would produce too many candidate pairs.
_HOT_SEGMENT_THRESHOLD = 16


def join_on_substring(
    texts: DataFrame, text_col: str, substrings: DataFrame, substring_col: str
) -> DataFrame:
    """Join each of the distinct `texts` to every non-empty value in `substrings` that it contains."""
    anchored = substrings.withColumn(
        "_anchors", _extract_anchors(F.array(substring_col))
    )
    return _join_by_anchor(anchored, texts, _candidate_anchors(text_col)).where(
        F.contains(text_col, substring_col)
    )


def unmatched_patterns(
    patterns: DataFrame, pattern_col: str, names: DataFrame
) -> DataFrame:
    """Return the rows whose pattern does not fully match any `name`.

    `%` matches any sequence of characters and `_` any single one; there is no escape character.
    """
    matched = pattern_candidates(patterns, pattern_col, names).where(
        _matches_pattern("name", pattern_col)
    )
    valid_patterns = names.select(F.col("name").alias(pattern_col)).unionByName(
        matched.select(pattern_col)
    )
    return patterns.join(valid_patterns, pattern_col, "anti")


def pattern_candidates(
    patterns: DataFrame, pattern_col: str, names: DataFrame
) -> DataFrame:
    """Pair wildcard patterns with candidate names by anchor, minimum length, prefix and suffix."""
    literals = F.split(pattern_col, "[%_]")
    anchors = _extract_anchors(literals)
    # A wildcard-only pattern depends only on length, so one sample name per length is enough.
    wildcard_patterns = patterns.where(F.size(literals) > 1).select(
        pattern_col,
        F.when(F.size(anchors) > 0, anchors).otherwise(F.lit([""])).alias("_anchors"),
    )
    samples = names.groupBy(F.length("name")).agg(F.min("name").alias("name"))
    candidates = names.selectExpr("name", "false AS _is_sample").unionByName(
        samples.selectExpr("name", "true AS _is_sample")
    )
    name_anchors = F.when(F.col("_is_sample"), F.array(F.lit(""))).otherwise(
        _candidate_anchors("name")
    )
    return _join_by_anchor(wildcard_patterns, candidates, name_anchors).where(
        (F.length("name") >= F.length(F.replace(pattern_col, F.lit("%"))))
        & F.startswith("name", literals[0])
        & F.endswith("name", F.element_at(literals, -1))
    )


def join_within_two_edits(
    texts: DataFrame, text_col: str, names: DataFrame, name_col: str
) -> DataFrame:
    """Join texts to names within a Levenshtein distance of two, adding a `distance` column."""
    distance = F.levenshtein(text_col, name_col, MAX_EDITS)
    candidates = edit_candidates(texts, text_col, names, name_col)
    return candidates.withColumn("distance", distance).where("distance >= 0")


def edit_candidates(
    texts: DataFrame, text_col: str, names: DataFrame, name_col: str
) -> DataFrame:
    """Return distinct (text, name) candidate pairs, including every pair within two edits.

    Such strings become equal after deleting at most two characters from each. A long name has too
    many deletion variants, so it is split into three segments, at least one of which is unchanged
    by two edits. Strings that share a hot segment are further blocked by deletion variants, after
    stripping the group's common prefix and suffix.
    """
    texts = materialize(texts)
    names = materialize(names)
    long_texts = texts.where(F.length(text_col) > _SHORT_NAME_LENGTH - MAX_EDITS)
    text_segments = _explode_keys(
        long_texts, _segment_hashes_sql(text_col, MAX_EDITS), "_piece"
    )
    name_segments = _explode_keys(
        names.where(F.length(name_col) > _SHORT_NAME_LENGTH),
        _segment_hashes_sql(name_col, 0),
        "_piece",
    )
    hot_segments = _find_hot_segments(
        text_segments.selectExpr(
            "_piece", f"{text_col} AS member", "true AS is_text"
        ).union(name_segments.selectExpr("_piece", name_col, "false"))
    )

    def build_blocking_keys(
        df: DataFrame, segments: DataFrame, column: str, max_short_length: int
    ) -> DataFrame:
        stripped = F.expr(
            f"substr({column}, _head + 1, length({column}) - _head - _tail)"
        )
        refined_keys = (
            f"transform({_deletion_hashes_sql('_rest')}, key -> xxhash64(_piece, key))"
        )
        joined = lookup(segments, hot_segments, same("_piece")).withColumn(
            "_rest", stripped
        )
        segment_keys = _explode_keys(
            joined, f"if(_head IS NULL, array(_piece), {refined_keys})", "_key"
        )
        deletion_keys = _explode_keys(
            df.where(F.length(column) <= max_short_length),
            _deletion_hashes_sql(column),
            "_key",
        )
        return deletion_keys.union(segment_keys.select(*deletion_keys.columns))

    text_keys = build_blocking_keys(
        texts, text_segments, text_col, _SHORT_NAME_LENGTH + MAX_EDITS
    ).hint("merge")
    name_keys = build_blocking_keys(names, name_segments, name_col, _SHORT_NAME_LENGTH)
    return text_keys.join(name_keys, "_key").drop("_key").distinct()


def _explode_keys(df: DataFrame, keys_sql: str, key_col: str) -> DataFrame:
    return df.withColumn(key_col, F.expr(f"explode(array_distinct({keys_sql}))"))


def _find_hot_segments(segments: DataFrame) -> DataFrame:
    """Return hot segments with their strings' common prefix (`_head`) and suffix (`_tail`) lengths."""

    def common_prefix_length_sql(first: str, last: str) -> str:
        char_matches = (
            f"zip_with(split({first}, ''), split({last}, ''), (a, b) -> a <=> b)"
        )
        return f"int(array_position(array_append({char_matches}, false), false)) - 1"

    prefix_length = common_prefix_length_sql("min(member)", "max(member)")
    suffix_length = common_prefix_length_sql(
        "min(reverse(member))", "max(reverse(member))"
    )
    return (
        segments.groupBy("_piece")
        .agg(
            F.expr(
                f"least(count_if(is_text), count_if(NOT is_text)) > {_HOT_SEGMENT_THRESHOLD} AS is_crowd"
            ),
            F.expr(f"{prefix_length} AS _head"),
            F.expr(
                f"least({suffix_length}, min(length(member)) - ({prefix_length})) AS _tail"
            ),
        )
        .where("is_crowd")
        .drop("is_crowd")
    )


def _extract_anchors(literals: Column) -> Column:
    """Return the distinct anchors of a string array. Strings shorter than an anchor are kept whole."""

    def extract_ngrams(literal: Column) -> Column:
        ngrams = F.regexp_extract_all(
            literal, F.lit(f"(?s)(?=(.{{{_ANCHOR_LENGTH}}}))."), 1
        )
        return F.when(F.length(literal) > _ANCHOR_LENGTH, ngrams).otherwise(
            F.array(literal)
        )

    return F.array_remove(
        F.array_distinct(F.flatten(F.transform(literals, extract_ngrams))), ""
    )


def _candidate_anchors(text_col: str) -> Column:
    """Return a column's distinct non-empty substrings of up to `_ANCHOR_LENGTH` characters."""
    ngrams = F.regexp_extract_all(
        text_col, F.lit(f"(?s)(?=(.{{1,{_ANCHOR_LENGTH}}}))."), 1
    )
    lengths = F.sequence(F.lit(1), F.lit(_ANCHOR_LENGTH))
    anchors = F.transform(
        ngrams, lambda ngram: F.transform(lengths, lambda n: F.left(ngram, n))
    )
    return F.array_distinct(F.flatten(anchors))


def _join_by_anchor(
    queries: DataFrame, texts: DataFrame, text_anchors: Column
) -> DataFrame:
    """Join each query to the texts that contain the rarest of its `_anchors`.

    Queries often share an anchor, but seldom their rarest one. Long texts have many anchors, so
    the inverted index stores only row hashes, and the texts are joined back afterwards.
    """
    keyed_texts = texts.withColumn("_key", F.xxhash64(*texts.columns))
    index = keyed_texts.select("_key", F.explode(text_anchors).alias("_anchor"))
    queries = queries.withColumn("_wish", F.sha2(F.to_json("_anchors"), 256))
    query_anchors = queries.select("_wish", F.explode("_anchors").alias("_anchor"))
    rarest = (
        lookup(
            query_anchors,
            index.groupBy("_anchor").count().hint("merge"),
            same("_anchor"),
        )
        .groupBy("_wish")
        .agg(F.expr("min(struct(count, _anchor))._anchor AS _anchor"))
    )
    candidates = queries.drop("_anchors").join(
        rarest.join(index.hint("merge"), "_anchor"), "_wish"
    )
    return keyed_texts.join(candidates, "_key").drop("_anchor", "_key", "_wish")


def _matches_pattern(name_col: str, pattern_col: str) -> Column:
    """Return a boolean column indicating whether the name matches the pattern.

    Patterns come from the data, and many wildcards cause catastrophic backtracking or a stack
    overflow in Spark's `LIKE`. `fnmatch` avoids both, and only a few candidate pairs reach the UDF.
    """

    @F.arrow_udf("boolean")
    def match(names: pa.Array, patterns: pa.Array) -> pa.Array:
        like_to_glob = str.maketrans(
            {"%": "*", "_": "?", "*": "[*]", "?": "[?]", "[": "[[]"}
        )
        pairs = zip(names.to_pylist(), patterns.to_pylist())
        return pa.array(
            [
                fnmatchcase(name, pattern.translate(like_to_glob))
                for name, pattern in pairs
            ],
            "bool",
        )

    return match(name_col, pattern_col)


def _deletion_hashes_sql(text_col: str) -> str:
    """Return SQL that hashes each variant of a text with up to two characters deleted.

    Deleting past the end is a no-op, which yields the variants with fewer than two deletions.
    """
    return f"""flatten(transform(sequence(1, length({text_col}) + 1), i ->
                   transform(sequence(i, length({text_col}) + 1), j ->
                       xxhash64(overlay(overlay({text_col}, '', i, 1), '', j, 1)))))"""


def _segment_hashes_sql(text_col: str, tolerance: int) -> str:
    """Return SQL that hashes a text's three segments, varying text length and offset by `tolerance`."""
    widths = f"sequence((length({text_col}) - {tolerance}) div 3, (length({text_col}) + {tolerance}) div 3)"
    return f"""flatten(flatten(transform({widths}, width ->
                   transform(sequence(0, 2), piece ->
                       transform(sequence({-tolerance}, {tolerance}), shift ->
                           xxhash64(piece, substr({text_col}, piece * width + shift + 1, width)))))))"""
