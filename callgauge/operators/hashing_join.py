"""Similarity self-join of vectors using locality-sensitive hashing (random hyperplanes; Charikar, 2002).

A random hyperplane separates two vectors at angle a with probability a / pi. The sign bits of several hyperplanes form
a *band* of a vector's signature, and only vectors that match on a whole band, and so share a *bucket*, are compared.
Band length grows with the size of a space to keep random collisions rare; the band count depends on the target recall.

Singleton buckets are dropped before the vectors are shuffled. A pair is counted only in its first matching band, so
tasks can return counts and a spanning forest without emitting pairs. Skewed buckets are split into shards that are
compared pairwise, so no pairs are lost.

Inputs have the columns `space`, `id` and `vector`. Vectors must be unit length and are only compared within a space.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge.functions.geometry import to_matrix, to_list_array
from callgauge.operators.components import connected_components, union_roots
from callgauge.operators.neighbours import Side, search_in_tiles
from callgauge.operators.ranking import groups_fit_in_task
from callgauge.sources.folders import ensure_checkpoint_dir

SHARD_ROWS = 1024

# Extra bits per band, beyond the log2(n) needed to give each vector in a space its own bucket.
_SPARE_BITS = 4
_MAX_BAND_BITS = 62


def band_count(bits: int, threshold: float, recall: float) -> int:
    """Return the number of bands needed for a pair at cosine `threshold` to collide with probability `recall`."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def _with_signatures(
    vectors: DataFrame, threshold: float, recall: float, seed: int
) -> DataFrame:
    """Add a `signature` column containing each vector's bucket in every band."""
    bits = F.least(F.ceil(F.log2(F.count("*"))) + _SPARE_BITS, F.lit(_MAX_BAND_BITS))
    band_bits = vectors.groupBy("space").agg(bits.alias("bits")).checkpoint()
    vectors_with_bits = vectors.join(
        F.broadcast(band_bits) if groups_fit_in_task(band_bits) else band_bits, "space"
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack([batch["vector"].value_lengths(), batch["bits"]])
            for dimensions, num_bits in np.unique(shapes, axis=0):
                sub_batch = batch.filter((shapes == (dimensions, num_bits)).all(axis=1))
                points, rng = to_matrix(sub_batch["vector"]), np.random.RandomState(
                    seed
                )
                buckets = [
                    (points @ rng.normal(size=(dimensions, num_bits)) > 0)
                    @ (1 << np.arange(num_bits))
                    for _ in range(band_count(num_bits, threshold, recall))
                ]
                yield sub_batch.append_column(
                    "signature", to_list_array(np.column_stack(buckets))
                )

    return vectors_with_bits.mapInArrow(
        compute_signatures,
        f"{vectors_with_bits.schema.toDDL()}, signature array<bigint>",
    ).drop("bits")


def _link_tile(key: tuple, tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched `id` in a tile, with its neighbour count (`linked`) and its component `root`."""
    _, band, _, left_shard, right_shard = (part.as_py() for part in key)
    points = to_matrix(tile["vector"])
    previous_bands = to_matrix(tile["signature"])[:, :band]
    ids, copies, shards = (tile[name].to_numpy() for name in ("id", "copies", "shard"))
    left = np.flatnonzero(shards == left_shard)
    right = np.flatnonzero(shards == right_shard)

    is_match = (points[left] @ points[right].T >= threshold) & (
        (left_shard != right_shard) | (left[:, None] < right)
    )
    for buckets in previous_bands.T:
        if is_match.any():
            is_match &= buckets[left, None] != buckets[right]
    rows, columns = np.nonzero(is_match)
    left = left[rows]
    right = right[columns]
    roots = np.arange(len(tile))
    union_roots(roots, left, right)
    degrees = np.bincount(
        np.append(left, right), copies[np.append(right, left)], len(tile)
    ).astype(np.int64)
    return pa.table({"id": ids, "linked": degrees, "root": ids[roots]}).filter(
        degrees > 0
    )


def cluster_near_vectors(
    vectors: DataFrame, threshold: float, recall: float = 0.99, seed: int = 42
) -> DataFrame:
    """Cluster vectors into connected components, linking pairs with cosine similarity of at least `threshold`.

    Returns each `id` with its `n_links`, the smallest ID in its cluster as `class_id`, and the `class_size`. There are
    no false positives. A pair at the threshold is found with probability `recall`, closer pairs more often, and exact
    duplicates always. Misses within a dense cluster are correlated, so set `recall` higher than you need.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    ensure_checkpoint_dir(vectors.sparkSession)
    distinct_vectors = (
        vectors.groupBy("space", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .checkpoint()
    )
    hashed_vectors = _with_signatures(
        distinct_vectors, threshold, recall, seed
    ).checkpoint()

    bucket_keys = ["space", "band", "bucket"]
    bucket_assignments = hashed_vectors.select(
        "space", "id", F.posexplode("signature").alias("band", "bucket")
    )
    candidate_buckets = (
        bucket_assignments.groupBy(bucket_keys)
        .count()
        .filter(F.col("count") > 1)
        .checkpoint()
    )
    num_shards = F.ceil(F.col("count") / SHARD_ROWS)
    matches = (
        bucket_assignments.join(candidate_buckets, bucket_keys)
        .join(hashed_vectors.drop("space"), "id")
        .withColumn("shard", F.pmod(F.xxhash64("id"), num_shards))
        .withColumn("met", F.explode(F.sequence(F.lit(0), num_shards - 1)))
        .groupBy(*bucket_keys, F.least("shard", "met"), F.greatest("shard", "met"))
        .applyInArrow(
            lambda key, tile: _link_tile(key, tile, threshold),
            "id bigint, linked bigint, root bigint",
        )
        .checkpoint()
    )

    edges = matches.select(
        F.greatest("id", "root").alias("high"), F.least("id", "root").alias("low")
    )
    clustered = (
        distinct_vectors.join(
            matches.groupBy("id").agg(F.sum("linked").alias("linked")), "id", "left"
        )
        .join(
            connected_components(
                edges.filter(F.col("high") > F.col("low"))
            ).withColumnRenamed("high", "id"),
            "id",
            "left",
        )
        .withColumn("n_links", F.col("copies") - 1 + F.coalesce("linked", F.lit(0)))
        .select(
            "space",
            "vector",
            "copies",
            "n_links",
            F.coalesce("low", "id").alias("class_id"),
        )
        .checkpoint()
    )
    cluster_sizes = (
        clustered.groupBy("class_id")
        .agg(F.sum("copies").alias("class_size"))
        .checkpoint()
    )
    members = vectors.join(clustered, ["space", "vector"]).join(
        cluster_sizes, "class_id"
    )
    return members.select("id", "n_links", "class_id", "class_size")


def count_exact_neighbours(
    probes: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Count the exact neighbours (`true_links`) of each `id` in `probes`, a subset of `vectors`, by brute force."""

    def count_neighbours(block: pa.Table, shard: pa.Table) -> pa.Table:
        is_near = to_matrix(block["vector"]) @ to_matrix(shard["vector"]).T >= threshold
        is_not_self = block["id"].to_numpy()[:, None] != shard["id"].to_numpy()
        return pa.table(
            {"id": block["id"], "near": (is_near & is_not_self).sum(axis=1)}
        )

    sides = Side(probes, "id", SHARD_ROWS), Side(vectors, "id", 8 * SHARD_ROWS)
    partial_counts = search_in_tiles(
        *sides, ["space"], count_neighbours, "id bigint, near bigint"
    )
    return partial_counts.groupBy("id").agg(F.sum("near").alias("true_links"))
