"""Find near-duplicate embeddings with an exact similarity join that applies the pigeonhole principle to subspaces.

Unit vectors with a cosine similarity of at least t have a squared distance of at most 2 - 2t. Split the coordinates
into *blocks* and divide that distance *budget* among them in proportion to their size: a matching pair cannot exceed
the budget in every block. So each match is found by a range join in at least one of these low-dimensional subspaces.

1. Identical vectors are deduplicated. The distinct vectors are randomly rotated to spread their variance over all
   blocks, then quantized to integer *points* so that all tasks make consistent decisions.
2. For a large label, each block is partitioned into a grid. A point is assigned to its home cell and replicated to the
   lower cells within range, so a candidate pair is compared in the cell with the lower of its two intervals on every axis.
3. Each cell is swept along one axis. A pair counts only in that cell of the first block in which it is a candidate, which
   deduplicates candidates without materializing them. A label that fits in one cell is shuffled once for all blocks.
4. Only the points are shuffled to the cells. Their full distance decides a candidate unless it is within the quantization
   error of the limit. For those *borderline* pairs, the original vectors are fetched and compared in double precision.
5. Tasks return counts and a spanning forest, never pairs. A cell skewed by a large cluster of near duplicates is
   hash-partitioned into shards, and each pair of shards is processed as a *tile*.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.llm.words import concat_ranges
from callgauge.operators.components import connected_components, union_roots
from callgauge.operators.ranking import groups_fit_in_task
from callgauge.sources.folders import ensure_checkpoint_dir

# The L2 norm of a quantized point, chosen so that its coordinates fit in 16 bits.
_QUANTIZATION_SCALE = 1 << 14
# Approximate fraction of a cell's points, including replicas, that ends up in each half after a split.
_HALF_SHARE = 0.6
_SWEEP_BATCH_ROWS = 256

_SPACE_KEY = ["label", "dimensions"]
_CELL_KEY = [*_SPACE_KEY, "block", "cell"]
_TILE_KEY = [*_CELL_KEY, "lower_shard", "upper_shard"]
_ASSIGNMENT_COLUMNS = [*_TILE_KEY, "shard", "visits", "node"]
# Sentinel `block` value for the single cell of a label that has no grid.
_ALL_BLOCKS = -1


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1).astype(np.float64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale by the largest component first so that the squares do not overflow or underflow.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rotate_and_quantize(vectors: pa.Array) -> pa.Array:
    """Rotate with random sign flips and Hartley transforms, which are orthogonal and matrix-free, then quantize."""
    sizes = vectors.value_lengths().to_numpy()
    offsets = np.append(0, np.cumsum(sizes))
    points = np.empty(sizes.sum(), np.int16)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        rotated = _l2_normalize(_to_matrix(vectors.take(rows)))
        for signs in np.random.RandomState(size).choice([-1, 1], (3, size)):
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        points[offsets[rows, None] + np.arange(size)] = np.rint(
            rotated * _QUANTIZATION_SCALE
        )
    return pa.ListArray.from_arrays(offsets, points)


def _distance_bounds(dimensions: int, threshold: float) -> tuple[float, float]:
    """Return squared distance bounds for quantized points: pairs always match below the first, never above the second.

    Rounding changes a difference by at most 1 per axis, and an overall margin of 1 covers the rotation's numerical error.
    """
    radius = math.sqrt(2 - 2 * threshold) * _QUANTIZATION_SCALE
    error = math.sqrt(dimensions) + 1
    return max(radius - error, 0) ** 2, (radius + error) ** 2


def _split_subspaces(
    dimensions: int, blocks: int, threshold: float
) -> list[tuple[np.ndarray, int]]:
    """Return the axes of each block and its share of the squared distance budget."""
    _, budget = _distance_bounds(dimensions, threshold)
    block_axes = np.array_split(np.arange(dimensions), min(blocks, dimensions))
    return [(axes, math.ceil(budget * len(axes) / dimensions)) for axes in block_axes]


def _compute_grid_cells(
    points: np.ndarray,
    means: np.ndarray,
    stddevs: np.ndarray,
    n_splits: int,
    budget: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and cell of each assignment, with a bitmask of the axes along which the point is a replica.

    Each split doubles the intervals of one axis, in round-robin order. Boundaries lie half the search radius below the
    quantiles of a normal distribution to compensate for the replicas. Intervals narrower than that half radius would
    only increase replication.
    """
    rows = np.arange(len(points))
    half_radius = math.sqrt(budget) / 2
    cells = np.zeros_like(rows)
    replica_masks = np.zeros_like(rows)
    remaining_budget = np.full(len(rows), float(budget))
    for axis in range(min(n_splits, points.shape[1])):
        target_intervals = 2 ** len(range(axis, n_splits, points.shape[1]))
        n_intervals = max(
            min(target_intervals, int(2.5 * stddevs[axis] / half_radius)), 1
        )
        z_scores = np.array(
            [NormalDist().inv_cdf(step / n_intervals) for step in range(1, n_intervals)]
        )
        boundaries = np.rint(means[axis] + stddevs[axis] * z_scores - half_radius)
        values = points[rows, axis]

        home = np.searchsorted(boundaries, values, "right")
        lowest = np.searchsorted(
            boundaries, values - np.floor(np.sqrt(remaining_budget)), "right"
        )
        interval = concat_ranges(lowest, home - lowest + 1)
        source = np.repeat(np.arange(len(rows)), home - lowest + 1)
        gap = np.maximum(values[source] - np.append(boundaries, np.inf)[interval], 0)
        rows = rows[source]
        remaining_budget = remaining_budget[source] - gap**2
        cells = cells[source] * n_intervals + interval
        replica_masks = 2 * replica_masks[source] + (interval < home[source])
    return rows, cells, replica_masks


def _with_grid_params(nodes: DataFrame, cell_rows: int) -> DataFrame:
    """Add the split count (`cuts`) and per-axis statistics (`shape`) to the points of labels too large for one cell."""
    large_labels = (
        nodes.groupBy(*_SPACE_KEY)
        .count()
        .filter(F.col("count") > cell_rows)
        .checkpoint()
    )
    n_splits = F.ceil(F.log(1 / _HALF_SHARE, F.max("count") / cell_rows))
    grids = (
        nodes.join(
            (
                F.broadcast(large_labels)
                if groups_fit_in_task(large_labels)
                else large_labels
            ),
            _SPACE_KEY,
        )
        .select(*_SPACE_KEY, "count", F.posexplode("point").alias("axis", "value"))
        .groupBy(*_SPACE_KEY, "count", "axis")
        .agg(
            F.avg("value").cast("float").alias("mean"),
            F.stddev_pop("value").cast("float").alias("spread"),
        )
        .groupBy(*_SPACE_KEY)
        .agg(
            n_splits.alias("cuts"),
            F.sort_array(F.collect_list(F.struct("axis", "mean", "spread"))).alias(
                "shape"
            ),
        )
        .checkpoint()
    )
    can_broadcast = groups_fit_in_task(grids.select(F.explode("shape")))
    return nodes.join(
        F.broadcast(grids) if can_broadcast else grids, _SPACE_KEY, "left"
    )


def _assign_to_cells(
    gridded_nodes: DataFrame, keep_cols: list[str], blocks: int, threshold: float
) -> DataFrame:
    """Return the `keep_cols` of each point once for every `block` and `cell` it is assigned to."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Labels without a grid are processed together.
            keys = {"label": pc.if_else(batch["cuts"].is_valid(), batch["label"], None)}
            spaces = pa.table(
                {
                    **keys,
                    "dimensions": batch["dimensions"],
                    "row": np.arange(len(batch)),
                }
            )
            for group_rows in spaces.group_by(_SPACE_KEY, use_threads=False).aggregate(
                [("row", "list")]
            )["row_list"]:
                for start in range(0, len(group_rows), 4 * _SWEEP_BATCH_ROWS):
                    yield from assign_chunk(
                        batch.take(
                            group_rows.values[start : start + 4 * _SWEEP_BATCH_ROWS]
                        )
                    )

    def assign_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        def build_batch(
            block: int, rows: np.ndarray, cells: np.ndarray, replica_masks: np.ndarray
        ) -> pa.RecordBatch:
            columns = [
                *chunk.select(keep_cols).take(rows).columns,
                np.full(len(rows), block, np.int32),
                cells,
                replica_masks,
            ]
            return pa.record_batch(columns, [*keep_cols, "block", "cell", "visits"])

        n_splits = chunk["cuts"][0].as_py()
        if n_splits is None:
            yield build_batch(
                _ALL_BLOCKS, np.arange(len(chunk)), *np.zeros((2, len(chunk)), np.int64)
            )
            return
        points = _to_matrix(chunk["point"])
        axis_stats = chunk["shape"][0].values
        means, stddevs = (
            axis_stats.field(name).to_numpy() for name in ("mean", "spread")
        )
        for block, (axes, budget) in enumerate(
            _split_subspaces(points.shape[1], blocks, threshold)
        ):
            yield build_batch(
                block,
                *_compute_grid_cells(
                    points[:, axes], means[axes], stddevs[axes], n_splits, budget
                ),
            )

    projected = gridded_nodes.select(
        *dict.fromkeys([*keep_cols, "point", "cuts", "shape"])
    )
    return projected.mapInArrow(
        assign_batches,
        f"{gridded_nodes.select(keep_cols).schema.toDDL()}, block int, cell long, visits long",
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between two sets of points. Integer coordinates make them exact."""
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _sweep_range_join(
    tile: pa.Table, points: np.ndarray, subspaces: list[tuple[np.ndarray, int]]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Range-join a tile in the last of the `subspaces`, excluding pairs that are candidates in an earlier one."""
    *prev_subspaces, (axes, budget) = subspaces
    replica_masks = tile["visits"].to_numpy()
    shards = tile["shard"].to_numpy()
    is_cross_shard = tile["lower_shard"][0] != tile["upper_shard"][0]
    projected = points[:, axes]
    sweep_coords = projected[:, projected.var(axis=0).argmax()]
    order = np.argsort(sweep_coords)
    window_ends = np.searchsorted(
        sweep_coords[order], sweep_coords[order] + math.isqrt(budget), "right"
    )

    for start in range(0, len(order), _SWEEP_BATCH_ROWS):
        left = order[start : start + _SWEEP_BATCH_ROWS]
        right = order[start : window_ends[start + len(left) - 1]]
        is_candidate = np.triu(
            _squared_distances(projected[left], projected[right]) <= budget, 1
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        left = left[row_mask]
        right = right[column_mask]
        is_candidate = is_candidate[row_mask][:, column_mask]

        is_candidate &= (replica_masks[left, None] & replica_masks[right] == 0) & (
            (shards[left, None] != shards[right]) == is_cross_shard
        )
        for prev_axes, prev_budget in prev_subspaces:
            if is_candidate.any():
                is_candidate &= (
                    _squared_distances(
                        points[left][:, prev_axes], points[right][:, prev_axes]
                    )
                    > prev_budget
                )
        if is_candidate.any():
            yield left, right, np.where(
                is_candidate, _squared_distances(points[left], points[right]), np.inf
            )


def _iter_candidate_pairs(
    tile: pa.Table, blocks: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the candidate pairs unique to this tile, as batches of left rows, right rows and their squared distances.

    All other pairs get an infinite distance. Whether a pair is included does not depend on the other rows.
    """
    points = _to_matrix(tile["point"])
    block = tile["block"][0].as_py()
    subspaces = _split_subspaces(points.shape[1], blocks, threshold)
    for block_index in range(len(subspaces)) if block == _ALL_BLOCKS else [block]:
        yield from _sweep_range_join(tile, points, subspaces[: block_index + 1])


def _link_tiles(
    places: DataFrame, blocks: int, threshold: float, by_cosine: bool
) -> DataFrame:
    """Return, per tile, each node with its number of matching vectors (`linked`) and its union-find `root`.

    Only matches that the quantized points can confirm are counted, and `is_doubtful` flags nodes in a borderline pair.
    With `by_cosine`, only the borderline pairs are checked, by cosine similarity. Nodes with no matches and no flag
    are omitted.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        lower_bound, upper_bound = _distance_bounds(
            tile["dimensions"][0].as_py(), threshold
        )
        unit_vectors = (
            _l2_normalize(_to_matrix(tile["embedding"])) if by_cosine else None
        )
        roots = np.arange(len(tile))
        match_counts = np.zeros(len(tile), np.int64)
        needs_check = np.zeros(len(tile), bool)
        for left, right, distances in _iter_candidate_pairs(tile, blocks, threshold):
            is_borderline = (lower_bound <= distances) & (distances <= upper_bound)
            if by_cosine:
                rows, columns = np.nonzero(
                    is_borderline
                    & (unit_vectors[left] @ unit_vectors[right].T >= threshold)
                )
            else:
                rows, columns = np.nonzero(distances < lower_bound)
                needs_check[left[is_borderline.any(axis=1)]] = needs_check[
                    right[is_borderline.any(axis=0)]
                ] = True
            endpoints = left[rows], right[columns]
            np.add.at(
                match_counts,
                np.concatenate(endpoints),
                copies[np.concatenate(endpoints[::-1])],
            )
            union_roots(roots, *endpoints)
        results = {
            "linked": match_counts,
            "root": node_ids[roots],
            "is_doubtful": needs_check,
        }
        return pa.table(
            {name: tile[name] for name in _ASSIGNMENT_COLUMNS} | results
        ).filter((match_counts > 0) | needs_check)

    assignment_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in places.select(_ASSIGNMENT_COLUMNS).dtypes
    )
    return places.groupBy(_TILE_KEY).applyInArrow(
        link_tile, f"{assignment_ddl}, linked long, root long, is_doubtful boolean"
    )


def _assign_to_tiles(
    nodes: DataFrame, threshold: float, blocks: int, cell_rows: int
) -> DataFrame:
    """Return the `point` and `copies` of each node once for every tile it is assigned to."""
    gridded_nodes = _with_grid_params(nodes, cell_rows)
    skewed_cells = (
        _assign_to_cells(
            gridded_nodes.dropna(subset="cuts"), _SPACE_KEY, blocks, threshold
        )
        .groupBy(*_CELL_KEY)
        .agg(F.ceil(F.count("*") / (2 * cell_rows)).alias("shards"))
        .filter(F.col("shards") > 1)
        .checkpoint()
    )
    return (
        _assign_to_cells(
            gridded_nodes, [*_SPACE_KEY, "node", "copies", "point"], blocks, threshold
        )
        .join(
            (
                F.broadcast(skewed_cells)
                if groups_fit_in_task(skewed_cells)
                else skewed_cells
            ),
            _CELL_KEY,
            "left",
        )
        .fillna(1, "shards")
        .withColumn("shard", F.pmod(F.xxhash64("node"), "shards"))
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .withColumns(
            {
                "lower_shard": F.least("shard", "met"),
                "upper_shard": F.greatest("shard", "met"),
            }
        )
        .select(*_ASSIGNMENT_COLUMNS, "copies", "point")
    )


def _join_nodes(
    nodes: DataFrame, threshold: float, blocks: int, cell_rows: int
) -> DataFrame:
    """Return, per tile, each matched `node` with its number of matching vectors (`linked`) and its union-find `root`."""
    assignments = _assign_to_tiles(nodes, threshold, blocks, cell_rows)
    first_pass = _link_tiles(
        assignments, blocks, threshold, by_cosine=False
    ).checkpoint()
    borderline = first_pass.filter("is_doubtful").select(_ASSIGNMENT_COLUMNS)
    vectors = nodes.select("node", "copies", "point", "embedding")
    borderline_vectors = vectors.join(
        F.broadcast(borderline) if groups_fit_in_task(borderline) else borderline,
        "node",
    )
    verified = _link_tiles(
        borderline_vectors, blocks, threshold, by_cosine=True
    ).checkpoint()
    return (
        first_pass.unionByName(verified)
        .filter(F.col("linked") > 0)
        .select("node", "linked", "root")
    )


def group_near_vectors(
    vectors: DataFrame, threshold: float = 0.98, blocks: int = 8, cell_rows: int = 4096
) -> DataFrame:
    """Cluster each `label` into connected components, linking `embedding`s with a cosine similarity >= `threshold`.

    Returns, for every input row, `vec_id`, `n_links` (the number of other rows it matches), `component_id` (the
    smallest id in its component) and `kept`, which is true where the two ids are equal. No match is missed. The number
    of `blocks` and the target number of points per cell, `cell_rows`, affect only performance.

    A row matches nothing if its label is null, or if its vector is null, empty, zero or has a null or non-finite
    element. Vectors may have any length, but only those of equal length are compared. Duplicate rows match each other
    and get identical results. A row with a null id is clustered but never kept. Other columns are ignored, and an
    empty input gives an empty result.
    """
    if not -1 <= threshold <= 1 or min(blocks, cell_rows) < 1:
        raise ValueError(
            "threshold must lie in [-1, 1], and blocks and cell_rows be at least 1"
        )
    ensure_checkpoint_dir(vectors.sparkSession)

    # NaN sorts above infinity, and a null element makes the predicate null.
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    rows = vectors.select(
        "vec_id", "label", "embedding", is_valid.eqNullSafe(True).alias("is_usable")
    )
    # The digest is later used as the join key from rows to nodes, which avoids shuffling the vectors again.
    valid_rows = rows.filter("is_usable").withColumn(
        "digest", F.unhex(F.sha2(F.col("embedding").cast("string"), 256))
    )
    nodes = (
        valid_rows.groupBy("label", "digest", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn(
            "point", F.arrow_udf(_rotate_and_quantize, "array<short>")("embedding")
        )
        .withColumns(
            {"dimensions": F.size("embedding"), "node": F.monotonically_increasing_id()}
        )
        .checkpoint()
    )

    matches = _join_nodes(nodes, threshold, blocks, cell_rows).checkpoint()
    forest = matches.select(
        F.greatest("node", "root").alias("high"), F.least("node", "root").alias("low")
    )
    components = connected_components(
        forest.filter(F.col("high") > F.col("low"))
    ).withColumnRenamed("high", "node")
    members = (
        nodes.select("node", "first_id")
        .join(matches.groupBy("node").agg(F.sum("linked").alias("linked")), "node")
        .join(components, "node", "left")
        .withColumn("low", F.coalesce("low", "node"))
        .checkpoint()
    )
    # Checkpoint so that the join on the component is a plain shuffle join, in which Spark can split skewed keys.
    representatives = (
        members.groupBy("low").agg(F.min("first_id").alias("class_id")).checkpoint()
    )
    clustered_nodes = nodes.join(
        members.join(representatives, "low").select("node", "linked", "class_id"),
        "node",
        "left",
    )
    clustered_rows = valid_rows.join(clustered_nodes, ["label", "digest"]).select(
        "vec_id",
        (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("class_id", "first_id").alias("component_id"),
    )
    invalid_rows = rows.filter(~F.col("is_usable")).select(
        "vec_id", F.lit(0), F.col("vec_id").alias("component_id")
    )
    return clustered_rows.union(invalid_rows).withColumn(
        "kept", (F.col("vec_id") == F.col("component_id")).eqNullSafe(True)
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Flag one embedding to keep per near-duplicate cluster within each label, and count each row's direct matches."""
    return group_near_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold
    )
