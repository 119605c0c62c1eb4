"""Detect licences by matching the digest of a text's canonical form.

The canonical form ignores differences that do not change a licence: case, punctuation, layout,
comment and list markers, copyright lines, equivalent spellings, and the holder's name in BSD
licence placeholders. Any other wording change produces a different digest, so matches are exact.
Each document is looked up as a whole to detect licence files, and by paragraph and line to detect
notices embedded in other text.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import column, let
from skyledger.llm.known_licences import builtin_licences, long_licence_digests
from skyledger.operators.joins import broadcast_if_small, lookup, same

# Spellings treated as equivalent in a licence, based on the SPDX matching guidelines.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_SIGN = r"(?:\(c\)|©)"
_YEAR = r"(?:\d{4}|[<\[{](?:year|yyyy))"
# Licence body text can also start a line with "copyright" or "(c)", so require a sign or year next.
_COPYRIGHT_LINE = rf"(?:copyright[ \t:]*+(?:{_COPYRIGHT_SIGN}|{_YEAR})|\(c\) *+(?:copyright|{_YEAR})|©)"
# Line wrapping cannot put "copyright" at the start of a paragraph, so a name is enough there.
_UNDATED_COPYRIGHT_LINE = r"copyright ++(?!(?:holder|owner|notice|law|and|in|is)s?\b)"
_RIGHTS_RESERVED = "all rights reserved"
# Mid-line, only a year distinguishes a copyright statement from a sentence about copyright.
_INLINE_DATED_COPYRIGHT = rf" (?=copyright[ \t:]*+(?:{_COPYRIGHT_SIGN} *+)?\d{{4}}\b)"
# Opening phrases of licences and notices, and abbreviations found in copyright holder names.
_LICENCE_OPENINGS = (
    "permission (?:is|to)|redistribution and|(?:licen[cs]ed|released|distributed) under|spdx-"
    "|this (?:software|program|work|file|library|source|project)"
)
_ABBREVIATIONS = r"\p{L}|al|co|corp|dr|inc|jr|ltd|prof|pty|st"
_SENTENCE_END = rf"(?<!\b(?:{_ABBREVIATIONS}))\. ++(?!and )\p{{L}}++ \p{{L}}"
_LIST_MARK = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t])"
# The opening phrase of a BSD licence, and the text around each holder name placeholder.
_BSD_OPENING = "redistribution and use in source and binary forms"
_BSD_HOLDER_DELIMITERS = {
    "neither the name of": "nor the names of",
    "this software is provided by": "as is",
    "in no event shall": "be liable",
}


def scan_licences(
    docs: DataFrame,
    known_licences: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match documents against `known_licences` (`licence`, `text`), by default the built-in set.

    Returns the id, `digest` (SHA-256 of the canonical text), `is_licence` (whether that digest is
    known) and the sorted `licences`: full-text matches, falling back to paragraph and line matches.

    A null text has a null digest. Null texts and texts with an empty canonical form never match. A
    text listed under several licences returns all of them. Rows are deduplicated by id and text,
    and null is treated as a regular id. Other columns are ignored, empty input returns an empty
    DataFrame, and texts are never truncated.
    """
    spark = docs.sparkSession
    if known_licences is None:
        digests = _compute_licence_digests(builtin_licences(spark)).unionByName(
            long_licence_digests(spark)
        )
    else:
        digests = _compute_licence_digests(known_licences)
    text = column(text_column)
    passages = docs.select(
        column(id_column).alias("id"),
        F.xxhash64(text).alias("text_hash"),
        F.posexplode_outer(_canonical_passages(text)).alias("place", "form"),
    ).selectExpr(
        "id",
        "text_hash",
        "coalesce(place, 0) = 0 AS is_whole",
        "sha2(form, 256) AS digest",
    )
    return (
        lookup(passages, broadcast_if_small(digests), same("digest"))
        .where("is_whole OR licence IS NOT NULL")
        .groupBy("id", "text_hash")
        .agg(
            F.expr("max(digest) FILTER (WHERE is_whole) AS digest"),
            F.expr("collect_set(licence) FILTER (WHERE is_whole) AS as_whole"),
            F.expr("collect_set(licence) AS anywhere"),
        )
        .withColumn("is_licence", F.size("as_whole") > 0)
        .withColumn(
            "licences", F.expr("sort_array(if(is_licence, as_whole, anywhere))")
        )
        .select(F.col("id").alias(id_column), "digest", "licences", "is_licence")
    )


def canonical_text(text: Column) -> Column:
    """Return lowercase words in standard spelling, without copyright lines or list markers."""
    return _canonical_passages(text)[0]


def _compute_licence_digests(known_licences: DataFrame) -> DataFrame:
    forms = known_licences.select(
        "licence", canonical_text(F.col("text")).alias("form")
    ).distinct()
    return forms.where("form <> ''").select(
        "licence", F.sha2("form", 256).alias("digest")
    )


def _canonical_passages(text: Column) -> Column:
    """Return the canonical forms of the full text, its paragraphs and its lines, in that order."""

    def build_passages(lines: Column) -> Column:
        paragraphs = F.split(F.array_join(lines, "\n"), "\n\n")
        candidate_paragraphs = F.when(F.size(paragraphs) > 1, paragraphs).otherwise(
            F.array()
        )
        paragraph_forms = F.transform(
            candidate_paragraphs,
            lambda paragraph: _join_lines(F.split(paragraph, "\n")),
        )
        return F.concat(F.array(_join_lines(lines)), paragraph_forms, lines)

    def normalize_spellings(forms: Column) -> Column:
        has_variant = F.exists(
            F.lit(list(EQUIVALENT_SPELLINGS)), lambda s: forms[0].contains(s)
        )
        return F.when(has_variant, F.transform(forms, _normalize_spelling)).otherwise(
            forms
        )

    def strip_holder_names(forms: Column) -> Column:
        has_bsd_opening = forms[0].contains(_BSD_OPENING)
        return F.when(has_bsd_opening, F.transform(forms, _strip_bsd_holder)).otherwise(
            forms
        )

    return reduce(
        let,
        (build_passages, normalize_spellings, strip_holder_names),
        _normalize_lines(text),
    )


def _normalize_lines(text: Column) -> Column:
    """Split text into lines of lowercase words, removing copyright statements.

    A statement runs until the end of its line or sentence, "all rights reserved", or the opening
    phrase of a licence.
    """
    lower = F.lower(text)
    for old, new in {"&": " and ", "\r\n": "\n", "\r": "\n"}.items():
        lower = F.replace(lower, F.lit(old), F.lit(new))
    lower = let(lower, _split_copyright_statements)
    holder_pattern = rf"[^\n]*?(?=\n|\z|\b(?:{_RIGHTS_RESERVED}|{_LICENCE_OPENINGS})|{_SENTENCE_END})"
    any_line_pattern = (
        rf"{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}{holder_pattern}|{_LIST_MARK})"
    )
    first_line_pattern = rf"(?:(?<=\A\n)|{_LINE_PREFIX}(\n)){_LINE_PREFIX}{_UNDATED_COPYRIGHT_LINE}{holder_pattern}"
    ignore_pattern = rf"\n(?:{any_line_pattern}|{first_line_pattern})"
    stripped = F.regexp_replace(F.concat(F.lit("\n"), lower), ignore_pattern, "\n$1")
    # Single spaces are already normalized, and skipping them avoids most replacements.
    normalized = F.regexp_replace(
        stripped, r"[^\p{L}\p{N}\n](?:[^\p{L}\p{N}\n]++|(?<! ))", " "
    )
    return F.transform(F.split(normalized, "\n"), lambda line: F.trim(line))


def _split_copyright_statements(lower: Column) -> Column:
    """Insert line breaks before copyright statements and after "all rights reserved"."""
    break_pattern = rf"{_INLINE_DATED_COPYRIGHT}|({_RIGHTS_RESERVED})\. ++(?=\p{{L}})"
    return F.when(
        lower.contains("right"), F.regexp_replace(lower, break_pattern, "$1\n")
    ).otherwise(lower)


def _join_lines(lines: Column) -> Column:
    """Join lines with spaces, dropping "all rights reserved" lines unless nothing else remains."""
    joined = F.array_join(
        F.filter(lines, lambda line: ~line.isin("", _RIGHTS_RESERVED)), " "
    )
    fallback = F.when(
        F.array_contains(lines, _RIGHTS_RESERVED), _RIGHTS_RESERVED
    ).otherwise("")
    return let(joined, lambda text: F.when(text == "", fallback).otherwise(text))


def _strip_bsd_holder(form: Column) -> Column:
    holder_patterns = (
        f"(?<={before}) (?:(?!{before}).)+?(?= {after})"
        for before, after in _BSD_HOLDER_DELIMITERS.items()
    )
    stripped = F.regexp_replace(form, "|".join(holder_patterns), "")
    return F.when(form.contains(_BSD_OPENING), stripped).otherwise(form)


def _normalize_spelling(form: Column) -> Column:
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        form = F.replace(form, F.lit(variant), F.lit(standard))
    return form
