"""Province dimension maintenance: fuzzy-match misspelled names and merge duplicate members."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import is_digits, normalize_name
from skyledger.operators.components import connected_components
from skyledger.operators.joins import broadcast_if_small, lookup, same
from skyledger.operators.matching import join_within_two_edits
from skyledger.plans.cleaning import clean
from skyledger.plans.dimensions import member_names
from skyledger.rules import Rules
from skyledger.session import materialize
from skyledger.sources.inputs import Dimensions


def suggest_aliases(staging: DataFrame, provinces: DataFrame) -> DataFrame:
    """Suggest the nearest province within two edits for each unresolved name, ignoring accents."""
    known_names = _normalized_names(provinces)
    unresolved = materialize(
        staging.groupBy(normalize_name("province").alias("name"))
        .agg(F.expr("count(*) AS row_count"))
        .where(F.expr("name <> ''") & ~is_digits("name"))
        .join(known_names, "name", "anti")
        .withColumn("text", _strip_accents("name"))
    )
    unaccented = known_names.select("id", _strip_accents("name").alias("plain"))
    candidates = unaccented.groupBy("plain").agg(F.min("id").alias("id"))
    best_matches = (
        join_within_two_edits(
            unresolved.select("text").distinct(), "text", candidates, "plain"
        )
        .groupBy("text")
        .agg(F.expr("min(struct(distance, id)) AS nearest"))
    )
    return lookup(unresolved, best_matches, same("text")).selectExpr(
        "name", "row_count", "nearest.id AS province_id", "nearest.distance"
    )


def recover_rows(staging: DataFrame, dims: Dimensions, rules: Rules) -> DataFrame:
    """Clean and return the rows with a misspelled province, using the suggested match instead."""
    suggestions = suggest_aliases(staging, dims.provinces).dropna()
    aliases = suggestions.selectExpr(
        "name", "string(province_id) AS suggested", "distance"
    )
    corrected = lookup(
        staging, broadcast_if_small(aliases), {"name": normalize_name("province")}
    )
    corrected = corrected.withColumn("province", F.coalesce("suggested", "province"))
    return clean(corrected, dims, rules, carry=["distance"]).where(
        "distance IS NOT NULL"
    )


def resolve_canonical_ids(provinces: DataFrame) -> DataFrame:
    """Map each `province_id` to the lowest id transitively connected to it by shared names."""
    names = _normalized_names(provinces).where("name <> ''")
    # Linking each member to the lowest id with its name connects the group without pairwise edges.
    min_ids = names.groupBy("name").agg(F.min("id").alias("b"))
    edges = lookup(names, min_ids, same("name")).selectExpr("id AS a", "b")
    return lookup(
        provinces, connected_components(edges), {"node": F.col("id")}
    ).selectExpr("id AS province_id", "coalesce(root, id) AS surviving_id")


def merged_members(id_mapping: DataFrame) -> DataFrame:
    """Filter a `resolve_canonical_ids` result to groups with more than one member."""
    remapped = id_mapping.where("province_id <> surviving_id")
    return remapped.union(remapped.select("surviving_id", "surviving_id").distinct())


def remap_to_canonical_ids(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace `province_id` with its canonical id and flag changed rows with `is_moved`."""
    canonical_id = F.coalesce("surviving_id", "province_id")
    return (
        lookup(df, id_mapping, same("province_id"))
        .withColumns(
            {
                "is_moved": canonical_id != F.col("province_id"),
                "province_id": canonical_id,
            }
        )
        .drop("surviving_id")
    )


def merge_summary(slots: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Return each province's canonical id, group size and total remapped `rows` from `slots`."""
    group_sizes = id_mapping.groupBy("surviving_id").agg(
        F.expr("count(*) AS group_size")
    )
    fact_counts = slots.groupBy("province_id").agg(F.expr("sum(rows) AS count"))
    with_sizes = lookup(id_mapping, group_sizes, same("surviving_id"))
    return lookup(with_sizes, fact_counts, same("province_id")).selectExpr(
        "province_id",
        "surviving_id",
        "group_size",
        "if(province_id = surviving_id, 0, coalesce(count, 0)) AS facts_moved",
    )


def _normalized_names(provinces: DataFrame) -> DataFrame:
    return member_names(provinces).withColumn("name", normalize_name("name"))


def _strip_accents(col_name: str) -> Column:
    """Remove combining marks from lowercase text and replace d-with-stroke with `d`."""

    @F.arrow_udf("string")
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    return F.translate(F.regexp_replace(decompose(col_name), r"[̀-ͯ]", ""), "đ", "d")
