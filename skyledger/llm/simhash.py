"""Groups near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Candidate generation uses the pigeonring principle (Qin and Xiao, 2018). The bits are arranged as a
ring of m segments. If two fingerprints differ in at most d bits, there is a starting segment from
which every chain of l consecutive segments has at most l * d / m differing bits. With m = d + 1,
the first segment of that chain matches exactly and serves as the shuffle key, while the longer
chains prune candidates that share the key.

Fingerprints in a bucket share its key bits, so the same principle applies to their remaining bits.
Buckets that are too large for one task are split recursively this way without losing any edges.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import offsets, slice_by_size, make_text_udf
from skyledger.llm.columns import column, unique_column_name
from skyledger.operators.components import connected_components
from skyledger.operators.joins import broadcast_if_small, lookup, same
from skyledger.session import materialize_as_table

_BITS = 64
_SEED = 42
_BUCKET_KEY = ("ring", "first", "key")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    The text is split on ASCII whitespace, and only A-Z are lowercased. A bit is 1 if it is set in
    more than half of the shingles' XXH64 hashes. A text with fewer than `shingle_words` words is
    treated as a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "bigint")(text)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `fingerprint` (16 hex digits) and `component_id` of each row.

    The component id is the minimum id in the connected component, where edges join fingerprints at
    most `max_distance` bits apart. Identical fingerprints are deduplicated before the search.

    Null texts and texts with no words form one group. Duplicate rows produce duplicate results.
    Rows with null ids are grouped too, but the component id is null only if every id in the group
    is null. Other columns are ignored. Empty input gives empty output. Texts are never truncated.
    """
    fingerprint = simhash(column(text_column), shingle_words).alias("node")
    fingerprints = materialize_as_table(
        docs.select(column(id_column).alias("id"), fingerprint)
    )
    nodes = materialize_as_table(
        fingerprints.groupBy("node").agg(F.min("id").alias("first_id"))
    )
    roots = connected_components(
        build_hamming_edges(nodes.select("node"), max_distance, bucket_rows)
    )

    node_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    node_components = lookup(node_roots, component_ids, same("root")).select(
        "node", "component_id"
    )
    return lookup(fingerprints, node_components, same("node")).select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep the row with the minimum id in each of the `near_duplicate_groups`, unchanged.

    Rows with the same id and text are deduplicated. Rows with the same id (including null) but
    different texts are all kept if any of them is the representative of a group.
    """
    groups = near_duplicate_groups(
        docs, id_column=id_column, text_column=text_column, **options
    )
    join_key = unique_column_name(docs, "listed")
    keep_flag = unique_column_name(docs, "leads")
    is_representative = column(id_column).eqNullSafe(F.col("component_id"))
    duplicate_ids = broadcast_if_small(
        groups.groupBy(column(id_column).alias(join_key))
        .agg(F.bool_or(is_representative).alias(keep_flag), F.count("*").alias("rows"))
        .where(f"NOT {keep_flag} OR rows > 1")
        .drop("rows")
    )
    join_condition = column(id_column).eqNullSafe(F.col(join_key))
    unique_docs = docs.join(duplicate_ids, join_condition, "left_anti")
    if duplicate_ids.where(keep_flag).isEmpty():
        return unique_docs
    shared_id_docs = docs.join(
        duplicate_ids.where(keep_flag), join_condition, "left_semi"
    )
    return unique_docs.union(shared_id_docs.dropDuplicates([id_column, text_column]))


def build_hamming_edges(
    nodes: DataFrame, max_distance: int = 2, bucket_rows: int = 1024
) -> DataFrame:
    """Build edges `a, b` between the distinct fingerprints in the `node` column.

    The edges give the same connected components as all pairs within `max_distance` would.
    Comparisons run only within buckets of at most `bucket_rows` fingerprints, and each bucket
    emits fewer edges than it has fingerprints.
    """
    if bucket_rows < 2**max_distance:
        raise ValueError(
            f"buckets of {2**max_distance} fingerprints cannot always be split"
        )
    pending = nodes.withColumn("ring", F.lit(-1).cast("bigint"))
    rings = [-1]
    buckets = []
    while rings:
        # There are at most (max_distance + 1) ** level rings, regardless of corpus size.
        chains = _build_chain_map(rings, max_distance + 1)[F.col("ring").cast("string")]
        keyed = pending.select("*", F.inline(chains)).withColumn(
            "key", F.expr("node & ~rest")
        )
        bucket_sizes = keyed.groupBy(*_BUCKET_KEY, "rest").count()
        oversized = materialize_as_table(
            bucket_sizes.where(F.col("count") > bucket_rows)
        )
        rings = sorted(oversized.agg(F.collect_set("rest")).first()[0])
        if rings:
            to_split = lookup(
                keyed, oversized.select(*_BUCKET_KEY), same(*_BUCKET_KEY), "left_semi"
            )
            pending = materialize_as_table(
                to_split.selectExpr("node", "rest AS ring").distinct()
            )
            keyed = lookup(
                keyed, oversized.select(*_BUCKET_KEY), same(*_BUCKET_KEY), "left_anti"
            )
        buckets.append(keyed)
    return (
        reduce(DataFrame.unionByName, buckets)
        .groupBy(*_BUCKET_KEY)
        .agg(F.collect_list("node").alias("nodes"))
        .where("size(nodes) > 1")
        .mapInArrow(partial(_build_bucket_edges, max_distance), "a bigint, b bigint")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprints = np.zeros(len(texts), "<i8")
    for row, text in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        if words := text.lower().split():
            shifted = (words[start:] for start in range(min(shingle_words, len(words))))
            shingles = map(b" ".join, zip(*shifted))
            digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
            majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
            fingerprints[row] = int.from_bytes(
                np.packbits(majority), "big", signed=True
            )
    return pa.array(fingerprints)


def _chain_masks(ring: int, first_segment: int, num_segments: int) -> np.ndarray:
    """Split the ring and return the bitmasks of 1, 2, ... segments starting at `first_segment`."""
    bits = [1 << position for position in range(_BITS) if ring >> position & 1]
    bounds = [len(bits) * i // num_segments for i in range(num_segments + 1)]
    segments = [sum(bits[start:stop]) for start, stop in zip(bounds, bounds[1:])]
    return np.array(
        list(accumulate(segments[first_segment:] + segments[:first_segment])), np.uint64
    )


def _build_chain_map(rings: list[int], num_segments: int) -> Column:
    """Map each ring to its chain starts: the `first` segment and a mask of the `rest` of the ring."""

    def build_entry(ring: int, first_segment: int) -> dict[str, int]:
        segment_mask = int(
            _chain_masks(ring, first_segment, num_segments).view(np.int64)[0]
        )
        return {"first": first_segment, "rest": ring & ~segment_mask}

    chain_starts = {
        ring: [build_entry(ring, i) for i in range(num_segments)] for ring in rings
    }
    schema = "map<string, array<struct<first: bigint, rest: bigint>>>"
    return F.from_json(F.lit(json.dumps(chain_starts)), schema)


def _build_bucket_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rings = batch["ring"].to_numpy()
        first_segments = batch["first"].to_numpy()
        for ring, first_segment in set(zip(rings.tolist(), first_segments.tolist())):
            masks = _chain_masks(ring, first_segment, max_distance + 1)
            buckets = batch["nodes"].filter(
                (rings == ring) & (first_segments == first_segment)
            )
            sizes = buckets.value_lengths().to_numpy()
            for chunk in slice_by_size(sizes, 1 << 15):
                fingerprints = buckets[chunk].flatten().to_numpy()
                pairs = _find_close_pairs(
                    fingerprints.view(np.uint64), sizes[chunk], masks, max_distance
                )
                yield _to_star_edges(fingerprints[pairs])


def _find_close_pairs(
    fingerprints: np.ndarray,
    bucket_sizes: np.ndarray,
    chain_masks: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return index pairs of same-bucket fingerprints within every chain's distance threshold.

    The longest chain covers the whole ring, so the last filter is the full Hamming distance check.
    """
    bucket_ends = np.repeat(offsets(bucket_sizes)[1:], bucket_sizes)
    active, pairs = np.arange(len(fingerprints)), []
    for gap in range(1, bucket_sizes.max()):
        left = active = active[active + gap < bucket_ends[active]]
        diff_bits = fingerprints[left] ^ fingerprints[left + gap]
        for length, mask in enumerate(chain_masks[1:], start=2):
            threshold = length * max_distance // len(chain_masks)
            within_threshold = np.bitwise_count(diff_bits & mask) <= threshold
            left = left[within_threshold]
            diff_bits = diff_bits[within_threshold]
        pairs.append(np.stack([left, left + gap]))
    return np.concatenate(pairs, axis=1)


def _to_star_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce the pairs to one edge from each fingerprint to the minimum in its component."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    is_child = parents != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_child], "b": nodes[parents[is_child]]})
