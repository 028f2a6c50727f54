"""Test the pigeonhole similarity join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callgauge.llm import near_vectors
from callgauge.llm.near_vectors import group_near_vectors, near_duplicate_embeddings
from tests.support import assert_rows_equal, group_by_key, create_small_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_duplicate_groups(rows, threshold=0.98):
    def get_group_key(row):
        _, vector, label = row
        is_valid = (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        )
        return (label, len(vector)) if is_valid else None

    groups = group_by_key(rows, get_group_key)
    results = [(vec_id, 0, vec_id) for vec_id, _, _ in groups.pop(None, [])]
    for group_rows in groups.values():
        unit_vectors = np.array(
            [np.divide(vector, math.hypot(*vector)) for _, vector, _ in group_rows]
        )
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        min_ids = np.array(
            [math.inf if vec_id is None else vec_id for vec_id, _, _ in group_rows]
        )
        while (
            (propagated_ids := np.where(adjacency, min_ids, math.inf).min(axis=1))
            < min_ids
        ).any():
            min_ids = propagated_ids
        component_ids = [
            None if min_id == math.inf else int(min_id) for min_id in min_ids
        ]
        results += zip(
            (row[0] for row in group_rows),
            (adjacency.sum(axis=1) - 1).tolist(),
            component_ids,
        )
    return [(*row, row[0] is not None and row[0] == row[2]) for row in results]


def make_clustered_vectors(count, dimensions, seed):
    """Generate clusters about as wide as the similarity threshold allows, with a third of the vectors in one cluster."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(count // 6, dimensions))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    cluster_ids = rng.integers(len(centroids), size=count) * (np.arange(count) % 3 > 0)
    vectors = centroids[cluster_ids] + rng.normal(
        size=(count, dimensions)
    ) * 0.14 / math.sqrt(dimensions)
    return (vectors * rng.uniform(0.1, 9, (count, 1))).tolist()


def test_corpus_embeddings_match_reference(spark, corpus_dir):
    table = pq.read_table(
        f"{corpus_dir}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
    )
    rows = [tuple(row.values()) for row in table.to_pylist()]
    expected = reference_duplicate_groups(rows, 0.35)
    assert any(n_links for _, n_links, _, _ in expected)
    assert_rows_equal(near_duplicate_embeddings(spark, corpus_dir, 0.35), expected)


@pytest.mark.parametrize(
    ("dimensions", "blocks", "cell_rows"), [(64, 8, 4096), (64, 8, 120), (7, 3, 40)]
)
def test_links_are_counted_exactly_once_across_blocks_cells_and_shards(
    spark, dimensions, blocks, cell_rows
):
    vectors = make_clustered_vectors(1500, dimensions, seed=dimensions)
    rows = [
        (i, vector, int(i % 7 == 0))
        for i, vector in enumerate(vectors + vectors[:90] * 2)
    ]
    result_df = group_near_vectors(
        create_small_df(spark, rows, VECTORS_SCHEMA), blocks=blocks, cell_rows=cell_rows
    )
    assert_rows_equal(result_df, reference_duplicate_groups(rows))


@pytest.mark.parametrize("cell_rows", [4096, 40])
def test_pairs_within_quantization_error_of_threshold_use_exact_cosine(
    spark, cell_rows
):
    rng, rows = np.random.default_rng(3), []
    for i in range(200):
        base, orthogonal = np.linalg.qr(rng.normal(size=(24, 2)))[0].T
        angle = math.acos(0.98) + (-1) ** i * 10.0 ** -(2 + i % 9)
        rotated = math.cos(angle) * base + math.sin(angle) * orthogonal
        rows += [(2 * i, base.tolist(), 0), (2 * i + 1, rotated.tolist(), 0)]
    expected = reference_duplicate_groups(rows)
    assert sum(n_links for _, n_links, _, _ in expected) == 200
    assert_rows_equal(
        group_near_vectors(
            create_small_df(spark, rows, VECTORS_SCHEMA), cell_rows=cell_rows
        ),
        expected,
    )


def test_small_label_is_shuffled_once_and_few_rows_need_full_embeddings(
    spark, monkeypatch
):
    row_counts = {}
    original_link_tiles = near_vectors._link_tiles

    def spy_link_tiles(assignments_df, *args, by_cosine):
        row_counts["embedding" in assignments_df.columns] = assignments_df.count()
        return original_link_tiles(assignments_df, *args, by_cosine)

    monkeypatch.setattr(near_vectors, "_link_tiles", spy_link_tiles)
    rows = [
        (i, vector, 0)
        for i, vector in enumerate(make_clustered_vectors(900, 64, seed=4))
        if i % 3
    ]
    assert_rows_equal(
        group_near_vectors(create_small_df(spark, rows, VECTORS_SCHEMA)),
        reference_duplicate_groups(rows),
    )
    assert row_counts[False] == len(rows) and 0 < row_counts[True] < len(rows) / 5


def test_job_matches_specification(spark, tmp_path, stated):
    vectors = pa.array(
        [*make_clustered_vectors(300, 16, seed=0), None, [0.0] * 16, [math.nan] * 16],
        pa.list_(pa.float32()),
    )
    labels = [i % 4 or None for i in range(len(vectors))]
    table = pa.table(
        {"vec_id": range(len(vectors)), "embedding": vectors, "label": labels}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_rows_equal(
        near_duplicate_embeddings(spark, str(tmp_path)),
        stated("near_duplicate_embeddings", embeddings=table),
    )


def test_edge_case_rows(spark):
    def make_unit_vector(angle):
        return [math.cos(angle), math.sin(angle)]

    max_angle = math.acos(0.98)
    high_dim_vector = np.random.default_rng(1).normal(size=20_000).tolist()
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (4, [1.0, -0.0], 1),
    ]
    rows += [
        (None, [2.0, 0.0], 1),
        (None, [0.0, 1.0], 1),
        (5, [1e300, 0.0], 1),
        (6, [1e-300, 0.0], 1),
    ]
    rows += [
        (7, [1.0, 0.0, 0.0], 1),
        (8, [1.0, 0.0], 2),
        (9, [3.0], 1),
        (10, [0.5], 1),
        (11, [-1.0], 1),
    ]
    rows += [
        (12, high_dim_vector, 1),
        (13, [2 * value for value in high_dim_vector], 1),
    ]
    rows += [
        (20, make_unit_vector(0), 3),
        (21, make_unit_vector(max_angle - 1e-9), 3),
        (22, make_unit_vector(-max_angle - 1e-9), 3),
    ]
    rows += [(60 - step, make_unit_vector(0.15 * step), 4) for step in range(30)]
    vectors_df = create_small_df(spark, rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(["node", "point", "kept"], F.lit("clash"))
    )
    assert_rows_equal(group_near_vectors(vectors_df), reference_duplicate_groups(rows))


def test_empty_input(spark):
    result_df = group_near_vectors(create_small_df(spark, [], VECTORS_SCHEMA))
    assert result_df.collect() == [] and result_df.columns == [
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    ]


def test_grid_cells_stay_small_for_large_label():
    vectors = np.random.default_rng(2).normal(size=(20_000, 64)) + 0.5
    points = near_vectors._to_matrix(
        near_vectors._rotate_and_quantize(pa.array(list(vectors)))
    )
    axes, distance_budget = near_vectors._split_subspaces(64, 8, 0.98)[0]
    projected = points[:, axes]
    _, cells, _ = near_vectors._compute_grid_cells(
        projected, projected.mean(axis=0), projected.std(axis=0), 8, distance_budget
    )
    assert np.bincount(cells).max() < len(vectors) / 30 and len(cells) < 6 * len(
        vectors
    )
