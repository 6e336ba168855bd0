"""An exact k-nearest-neighbour join that avoids a cross join.

A k-d tree built from a bounded sample partitions space into cells, and donors are shuffled by cell.
Each query first searches its own cell. The distance to its k-th neighbour there bounds the search
radius, and a second pass searches only the other cells within that radius. Large cells are split
into tiles, each pairing a slice of donors with a slice of queries, to bound every task's input.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast, expr

from tacklewise.functions.draws import uniform
from tacklewise.operators import kdtree
from tacklewise.operators.ranking import top_n_per_group
from tacklewise.session import checkpoint, run_concurrently

DONORS_PER_CELL = 100_000
QUERIES_PER_TILE = 10_000
SAMPLES_PER_CELL = 200
MAX_SAMPLE_SIZE = 2_000_000

Batches = Iterator[pa.RecordBatch]

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(kdtree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_nearest_neighbours(
    queries: DataFrame, donors: DataFrame, count: int, cell_size: int = DONORS_PER_CELL
) -> DataFrame:
    """Return the ``count`` nearest ``neighbours`` of each distinct query ``point``, nearest first.

    Both inputs have ``point``, a struct of doubles; ``donors`` also has a sortable ``donor``.
    Each neighbour is a struct of the squared ``distance`` and ``donor``. Ties go to the smaller
    ``donor`` regardless of ``cell_size``. Null query coordinates are excluded from distances.
    The result is empty if there are no donors.
    """
    spark = queries.sparkSession
    # Donors at the same point are equidistant from any query, so keep only ``count`` per point.
    queries, (donors, donor_count) = run_concurrently(
        spark,
        lambda: checkpoint(queries.select("point").distinct()),
        lambda: _materialise_and_count(
            top_n_per_group(donors, ["donor"], count, ["point"])
        ),
    )
    search = partial(
        _search_cells,
        count=count,
        donors_per_tile=2 * cell_size,
        queries_per_tile=QUERIES_PER_TILE,
    )
    unbounded_queries = queries.selectExpr("point", "double('inf') AS limit")
    if donor_count <= cell_size:
        single_cell_dfs = [
            df.selectExpr("*", "0 AS cell") for df in (unbounded_queries, donors)
        ]
        return _merge_top_k(search(*single_cell_dfs), count)

    tree = _build_cell_tree(queries, donors, donor_count, count, cell_size)
    donors, first_pass_queries = run_concurrently(
        spark,
        lambda: _assign_cells(donors, partial(_assign_home_cell, tree)),
        lambda: _assign_cells(unbounded_queries, partial(_assign_home_cell, tree)),
    )
    local_neighbours_df = checkpoint(
        _merge_top_k(search(first_pass_queries, donors), count)
    )
    limit_expr = (
        f"coalesce(get(neighbours, {count - 1}).distance, double('inf')) AS limit"
    )
    second_pass_queries = _assign_cells(
        local_neighbours_df.selectExpr("point", limit_expr),
        partial(_assign_candidate_cells, tree),
    )
    return _merge_top_k(
        local_neighbours_df.unionByName(search(second_pass_queries, donors)), count
    )


def _materialise_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    df = checkpoint(df)
    return df, df.count()


def _build_cell_tree(
    queries: DataFrame, donors: DataFrame, donor_count: int, count: int, cell_size: int
) -> kdtree.KdTree:
    """Build cells of at least ``count`` donors, favouring axes that are rarely null in queries."""
    fraction = min(1.0, SAMPLES_PER_CELL / cell_size, MAX_SAMPLE_SIZE / donor_count)
    sample = (
        donors.filter(uniform(["point", "place"], seed=0) < fraction)
        .select("point")
        .toArrow()
    )
    axes = queries.schema["point"].dataType.names
    [non_null_counts] = queries.selectExpr(
        *[f"count(point.{axis})" for axis in axes]
    ).collect()
    return kdtree.KdTree(
        _extract_coordinates(sample),
        np.array(non_null_counts),
        int(cell_size * fraction),
        count,
    )


def _assign_cells(df: DataFrame, add_cells: Callable[[Batches], Batches]) -> DataFrame:
    schema = df.selectExpr("*", "0 AS cell").schema
    return checkpoint(df.mapInArrow(add_cells, schema))


def _search_cells(
    queries: DataFrame,
    donors: DataFrame,
    count: int,
    donors_per_tile: int,
    queries_per_tile: int,
) -> DataFrame:
    """Find each query's nearest neighbours within its ``limit`` in every tile of its ``cell``."""
    layout_df, tile_count = _plan_tiles(
        queries, donors, donors_per_tile, queries_per_tile
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        """Hash each row to one slice of its side and replicate it per slice of the other side."""
        sliced_df = df.join(broadcast(layout_df), "cell").selectExpr(
            "*",
            f"pmod(xxhash64(point), {side}_slices) AS {side}_slice",
            f"explode(sequence(0, {other_side}_slices - 1)) AS {other_side}_slice",
        )
        tile_expr = "int(first_tile + donor_slice * query_slices + query_slice) AS tile"
        # Re-alias the columns to avoid ambiguous references when both sides share a source table.
        tiled_df = sliced_df.selectExpr(
            *[f"{column} AS {column}" for column in df.columns], tile_expr
        )
        return tiled_df.repartitionById(max(tile_count, 1), "tile").groupBy("tile")

    schema_df = donors.selectExpr(
        "point", "array(struct(0D AS distance, donor)) AS neighbours"
    )
    cogrouped_tiles = group_by_tile(queries, "query", "donor").cogroup(
        group_by_tile(donors, "donor", "query")
    )
    return cogrouped_tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, count),
        schema_df.schema.toNullable(),
    )


def _plan_tiles(
    queries: DataFrame, donors: DataFrame, donors_per_tile: int, queries_per_tile: int
) -> tuple[DataFrame, int]:
    """Return each cell's slice counts and first tile ID, along with the total tile count.

    There are fewer cells than ``MAX_SAMPLE_SIZE``, so this table is small at any scale.
    """
    combined_df = donors.selectExpr("cell", "true AS is_donor").union(
        queries.selectExpr("cell", "false")
    )
    slice_counts = (
        combined_df.groupBy("cell")
        .agg(
            expr(f"ceil(count_if(is_donor) / {donors_per_tile}) AS donor_slices"),
            expr(f"ceil(count_if(NOT is_donor) / {queries_per_tile}) AS query_slices"),
        )
        .filter("donor_slices > 0 AND query_slices > 0")
        .toArrow()
    )
    tile_counts = (
        slice_counts["donor_slices"].to_numpy()
        * slice_counts["query_slices"].to_numpy()
    )
    layout = slice_counts.append_column(
        "first_tile", [tile_counts.cumsum() - tile_counts]
    )
    return queries.sparkSession.createDataFrame(layout), int(tile_counts.sum())


def _merge_top_k(candidates_df: DataFrame, count: int) -> DataFrame:
    """Merge each query's neighbour lists (at most one per tile), keeping the ``count`` nearest."""
    top_k_expr = f"slice(sort_array(flatten(collect_list(neighbours))), 1, {count}) AS neighbours"
    return candidates_df.groupBy("point").agg(expr(top_k_expr))


def _extract_coordinates(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    axes = table["point"].flatten()
    return np.column_stack([axis.to_numpy(zero_copy_only=False) for axis in axes])


def _assign_home_cell(tree: kdtree.KdTree, batches: Batches) -> Batches:
    for batch in batches:
        yield batch.append_column(
            "cell", pa.array(tree.leaf_of(_extract_coordinates(batch)))
        )


def _assign_candidate_cells(tree: kdtree.KdTree, batches: Batches) -> Batches:
    for batch in batches:
        points = _extract_coordinates(batch)
        max_distances = batch["limit"].to_numpy()
        for block in kdtree.split_into_blocks(np.arange(len(batch))):
            rows, cells, _ = tree.other_leaves_within(
                points[block], max_distances[block]
            )
            for match_indices in kdtree.split_into_blocks(np.arange(len(rows))):
                query_batch = batch.take(block[rows[match_indices]])
                yield query_batch.append_column(
                    "cell", pa.array(cells[match_indices], pa.int32())
                )


def _search_tile(queries: pa.Table, donors: pa.Table, count: int) -> pa.Table:
    if not len(queries) or not len(donors):
        return pa.table({})
    sort_keys = donors.select(["donor"]).flatten()
    donors = donors.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
    query_points = _extract_coordinates(queries)
    max_distances = queries["limit"].to_numpy()
    distances, indices = kdtree.nearest(
        _extract_coordinates(donors), query_points, count, max_distances
    )
    is_found = indices < len(donors)
    neighbours = pa.StructArray.from_arrays(
        [
            pa.array(distances[is_found]),
            donors["donor"].take(indices[is_found]).combine_chunks(),
        ],
        ["distance", "donor"],
    )
    offsets = np.concatenate([[0], is_found.sum(axis=1).cumsum()])
    result_cols = {
        "point": queries["point"],
        "neighbours": pa.ListArray.from_arrays(offsets, neighbours),
    }
    return pa.table(result_cols).filter(is_found.any(axis=1))
