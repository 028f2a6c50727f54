"""Tests for near-duplicate API detection with locality-sensitive hashing, against all-pairs cosine similarity."""

import numpy as np
import pytest

from callgauge.operators import hashing_join
from callgauge.plans.retrieval import near_duplicate_apis, near_duplicate_recall
from tests.support import (
    assert_rows_equal,
    group_by_key,
    collect_dicts,
    create_small_df,
)


def reference_duplicate_groups(apis, threshold=0.9):
    def get_space_key(api):
        vector = api["embedding"]
        is_valid = (
            vector and None not in vector and np.isfinite(vector).all() and any(vector)
        )
        return (api["hub"], len(vector)) if is_valid else None

    apis_by_space = group_by_key(apis, get_space_key)
    rows = [
        (api["api_id"], api["hub"], 0, api["api_id"], 1)
        for api in apis_by_space.pop(None, [])
    ]
    for (hub, _), space_apis in apis_by_space.items():
        unit_vectors = np.array(
            [api["embedding"] / np.linalg.norm(api["embedding"]) for api in space_apis]
        )
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        ids = np.array([api["api_id"] for api in space_apis])
        labels = ids
        while (
            (next_labels := np.where(adjacency, labels, ids.max()).min(axis=1)) < labels
        ).any():
            labels = next_labels
        sizes = (labels[:, None] == labels).sum(axis=1)
        rows += zip(
            ids.tolist(),
            [hub] * len(space_apis),
            (adjacency.sum(axis=1) - 1).tolist(),
            labels.tolist(),
            sizes.tolist(),
        )
    return rows


def make_clustered_apis(count):
    """Generate clustered APIs whose similarity within a cluster is close to the threshold.

    One cluster holds a third of the APIs, and some embeddings are exact duplicates.
    """
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(count // 8, 32))
    vectors = centroids[
        rng.integers(len(centroids), size=count) * (np.arange(count) % 3 > 0)
    ]
    vectors = (vectors + 0.33 * rng.normal(size=vectors.shape)).tolist()
    vectors += vectors[:40]
    return [
        {"api_id": -n, "hub": "made up", "record": "", "embedding": vector}
        for n, vector in enumerate(vectors, 1)
    ]


def test_high_recall_finds_each_pair_once_with_sharded_buckets(
    spark, data, make_data, monkeypatch
):
    monkeypatch.setattr(hashing_join, "SHARD_ROWS", 12)
    catalog = make_data(api_docs=data["api_docs"] + make_clustered_apis(160))
    assert_rows_equal(
        near_duplicate_apis(spark, catalog.path, recall=1 - 1e-6),
        reference_duplicate_groups(catalog["api_docs"]),
    )


def test_recall_uses_exact_link_count_and_is_at_least_90_percent(spark, make_data):
    catalog = make_data(api_docs=make_clustered_apis(600))
    true_links = sum(
        links
        for api_id, _, links, _, _ in reference_duplicate_groups(catalog["api_docs"])
        if api_id % 2 == 0
    )
    (metrics,) = collect_dicts(near_duplicate_recall(spark, catalog.path, step=2))
    assert (metrics["apis"], metrics["searched"], metrics["true_links"]) == (
        640,
        320,
        true_links,
    )
    assert 0.9 <= metrics["recall"] < 1


def test_candidate_pair_fraction_decreases_with_vector_count(spark):
    hashing_join.ensure_checkpoint_dir(spark)
    sizes, rows = {"small": 250, "large": 4000}, []
    for space, size in sizes.items():
        rows += [
            (space, n, vector)
            for n, vector in enumerate(
                np.random.default_rng(size).normal(size=(size, 32)).tolist()
            )
        ]
    vectors_df = create_small_df(
        spark, rows, "space string, id long, vector array<double>"
    )
    rows_by_space = group_by_key(
        collect_dicts(hashing_join._with_signatures(vectors_df, 0.9, 0.99, 1)),
        lambda row: row["space"],
    )
    pair_fractions = {}
    for space, space_rows in rows_by_space.items():
        bands = np.array([row["signature"] for row in space_rows]).T
        bucket_sizes = np.concatenate(
            [np.unique(band, return_counts=True)[1] for band in bands]
        )
        pair_fractions[space] = (bucket_sizes * (bucket_sizes - 1)).sum() / sizes[
            space
        ] ** 2
    assert (
        pair_fractions["small"] < 0.03
        and pair_fractions["large"] < pair_fractions["small"] / 2
    )


def test_handles_empty_catalog_and_rejects_invalid_recall(spark, make_data):
    assert near_duplicate_apis(spark, make_data(api_docs=[]).path).collect() == []
    with pytest.raises(ValueError, match="between 0 and 1"):
        near_duplicate_apis(spark, make_data(api_docs=[]).path, recall=1.0)
