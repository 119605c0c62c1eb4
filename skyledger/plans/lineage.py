"""Row-level lineage: trace each landing line to where it is published, dropped or replaced."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup, same
from skyledger.plans import cleaning, dimensions, facts, lines, marts
from skyledger.rules import Rules
from skyledger.schemas import SLOT_KEY, conform_with_missing_columns
from skyledger.sources.inputs import Dimensions

TRACE = {
    "file_path": "string",
    "line_no": "int",
    "staging_id": "bigint",
    "fact_id": "bigint",
    "fate": "string",
    "reason": "string",
    "replaced_by": "bigint",
}

_MART_KEY = ("province_name", "date_forecast", "time_forecast")


def trace_lines(
    files: DataFrame, last_fact_id: int, dims: Dimensions, rules: Rules
) -> DataFrame:
    """Dry-run loading and publishing the files, and return the outcome of each line.

    New facts have higher ids than all stored facts, so only other new facts can supersede them.
    Only the highest stored id is therefore needed, not the full history.
    """
    parse_rejects = lines.rejected_lines(lines.parse_lines(files))
    staged = lines.build_staging_rows(files).rows.withColumn("staging_id", F.col("id"))
    members = dimensions.new_descriptions(
        cleaning.drop_missing(staged), dims.descriptions
    )
    dims = dims._replace(
        descriptions=dimensions.extend_dimension(dims.descriptions, members).rows
    )
    load_rejects = cleaning.rejected_rows(staged, dims, rules)
    cleaned = cleaning.clean(
        staged, dims, rules, carry=["file_path", "line_no", "staging_id"]
    )
    loaded = _with_outcomes(
        facts.build_new_versions(cleaned, last_fact_id).rows, dims, rules
    )
    return (
        conform_with_missing_columns(
            parse_rejects.withColumn("fate", F.lit("not_extracted")), TRACE
        )
        .union(
            conform_with_missing_columns(
                load_rejects.withColumn("fate", F.lit("not_loaded")), TRACE
            )
        )
        .union(conform_with_missing_columns(loaded, TRACE))
    )


def _with_outcomes(loaded: DataFrame, dims: Dimensions, rules: Rules) -> DataFrame:
    slot_max_ids = (
        loaded.where(facts.HAS_SLOT)
        .groupBy(*SLOT_KEY)
        .agg(F.max("id").alias("slot_winner"))
    )
    versions = lookup(loaded, slot_max_ids, same(*SLOT_KEY))
    current = versions.where("id = coalesce(slot_winner, id)")
    snapshot = marts.denormalize(current, dims, rules.english_fallback).select(
        "id", *_MART_KEY
    )
    key_max_ids = snapshot.groupBy(*_MART_KEY).agg(F.max("id").alias("key_winner"))
    candidates = lookup(snapshot, key_max_ids, same(*_MART_KEY)).select(
        "id", "province_name", "key_winner"
    )
    return versions.join(candidates, "id", "left").selectExpr(
        "*",
        "id AS fact_id",
        """CASE WHEN slot_winner > id THEN 'superseded'
                WHEN key_winner IS NULL THEN 'orphan'
                WHEN province_name IS NULL THEN 'unnamed'
                WHEN key_winner > id THEN 'overwritten'
                ELSE 'published' END AS fate""",
        "decode(fate, 'superseded', slot_winner, 'overwritten', key_winner) AS replaced_by",
    )
