"""Exact top-k search between two tables of vectors, without materializing their cross join.

Queries have ``query_id, features`` and candidates ``match_id, features``; the optional columns are described
in :mod:`marquee.kernels.matching`. Results have the query's keys and ``list_rank, match_id, score``.
Ties are broken by the lower ``match_id``, including at the top-k cutoff.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import desc, expr, lit

from marquee.kernels import matching as kernel
from marquee.kernels.matching import SearchSpec
from marquee.plans.joins import join_dimensions
from marquee.plans.ranking import top_k_per_group
from marquee.plans.sizing import estimate_num_partitions, repartition_if_small
from marquee.plans.totals import union_by_name
from marquee.plans.workspace import materialize

# The maximum number of vectors to broadcast: about 10 MB at rank 20.
MAX_BROADCAST_VECTORS = 100_000
# Above the broadcast limit, both sides are split into blocks of about this many vectors.
BLOCK_VECTORS = 50_000
VECTOR_BYTES_PER_TASK = 512 << 10
MAX_TASKS = 100_000


def repartition_vectors(vectors: DataFrame) -> DataFrame:
    """Repartition a small table of vectors so that scoring uses all cores."""
    return repartition_if_small(vectors, VECTOR_BYTES_PER_TASK)


def top_matches(
    queries: DataFrame, candidates: DataFrame, search: SearchSpec
) -> DataFrame:
    """Return the top candidates per query, optimized for a large query set.

    If the candidates fit the broadcast limit, queries are scored within their partitions, with no shuffle.
    """
    if candidates.count() > MAX_BROADCAST_VECTORS:
        return _match_in_single_grid(queries, candidates, search)
    broadcast_candidates = queries.sparkSession.sparkContext.broadcast(
        candidates.toArrow()
    )
    match_queries = partial(
        kernel.match_queries, candidates=broadcast_candidates, search=search
    )
    return repartition_vectors(queries).mapInArrow(
        match_queries, _result_schema(queries)
    )


def top_matches_among_many(
    queries: DataFrame, candidates: DataFrame, search: SearchSpec
) -> DataFrame:
    """Return the top candidates per query, optimized for a large candidate set.

    If the queries fit the broadcast limit, each task shuffles only its local top ``k`` per query.
    """
    if queries.count() > MAX_BROADCAST_VECTORS:
        return _match_in_single_grid(queries, candidates, search)
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(queries.toArrow())
    local_top_k = repartition_vectors(candidates).mapInArrow(
        partial(kernel.match_candidates, queries=broadcast_queries, search=search),
        "query_id bigint, match_id bigint, score double",
    )
    return _merge_top_matches(local_top_k, ["query_id"], search)


def find_top_matches_by_cell(
    queries: DataFrame, candidates: DataFrame, search: SearchSpec
) -> DataFrame:
    """Return the top candidates per query among those in the same ``cell``.

    Each cell, whatever its size, is split into a grid of query blocks by candidate blocks, and a task holds
    one tile of the grid in memory at a time.
    """
    members = union_by_name(
        queries.selectExpr("cell", "1 AS query"),
        candidates.selectExpr("cell", "1 AS candidate"),
    )
    grids = members.groupBy("cell").agg(
        expr(f"int(ceil(count(query) / {BLOCK_VECTORS})) AS grid_rows"),
        expr(f"int(ceil(count(candidate) / {BLOCK_VECTORS})) AS grid_columns"),
    )
    grids = {"cell": materialize(grids.filter("grid_rows > 0 AND grid_columns > 0"))}
    num_partitions = estimate_num_partitions(queries, VECTOR_BYTES_PER_TASK)
    return _match_in_grids(
        join_dimensions(queries, grids),
        join_dimensions(candidates, grids),
        search,
        num_partitions,
    )


def _match_in_single_grid(
    queries: DataFrame, candidates: DataFrame, search: SearchSpec
) -> DataFrame:
    grid_rows, grid_columns = (
        max(1, math.ceil(df.count() / BLOCK_VECTORS)) for df in (queries, candidates)
    )
    grid = {
        "cell": lit(0),
        "grid_rows": lit(grid_rows),
        "grid_columns": lit(grid_columns),
    }
    # Tiles are hash-partitioned, so use extra partitions to reduce collisions.
    num_partitions = min(4 * grid_rows * grid_columns, MAX_TASKS)
    return _match_in_grids(
        queries.withColumns(grid), candidates.withColumns(grid), search, num_partitions
    )


def _match_in_grids(
    queries: DataFrame, candidates: DataFrame, search: SearchSpec, num_partitions: int
) -> DataFrame:
    """Replicate queries across their row and candidates across their column of each cell's grid, then match per tile.

    ``num_partitions`` is fixed because a tile needs far more compute than its size in bytes suggests to Spark.
    """
    keys = _query_keys(queries)
    hashed_row = f"pmod(hash({', '.join(keys)}), grid_rows)"
    all_rows = "explode(sequence(0, grid_rows - 1))"
    hashed_column = "pmod(hash(match_id), grid_columns)"
    all_columns = "explode(sequence(0, grid_columns - 1))"
    query_blocks = _group_by_tile(queries, hashed_row, all_columns, num_partitions)
    candidate_blocks = _group_by_tile(
        candidates, all_rows, hashed_column, num_partitions
    )
    match_blocks = partial(kernel.match_blocks, search=search)
    local_top_k = query_blocks.cogroup(candidate_blocks).applyInArrow(
        match_blocks, _result_schema(queries)
    )
    return _merge_top_matches(local_top_k, keys, search)


def _group_by_tile(
    vectors: DataFrame, row_expr: str, column_expr: str, num_partitions: int
) -> GroupedData:
    # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
    aliased_cols = (
        f"{name} AS {name}"
        for name in vectors.columns
        if name not in ("grid_rows", "grid_columns")
    )
    tiled = vectors.selectExpr(
        *aliased_cols, f"{row_expr} AS grid_row", f"{column_expr} AS grid_column"
    )
    tile_keys = ["cell", "grid_row", "grid_column"]
    return tiled.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)


def _merge_top_matches(
    local_top_k: DataFrame, keys: list[str], search: SearchSpec
) -> DataFrame:
    global_top_k = top_k_per_group(
        local_top_k, keys, [desc("score"), "match_id"], search.k
    )
    return global_top_k.select(*keys, "list_rank", "match_id", "score")


def _query_keys(queries: DataFrame) -> list[str]:
    return ["query_id", "mask"] if "mask" in queries.columns else ["query_id"]


def _result_schema(queries: DataFrame) -> str:
    mask_field = "mask int, " if "mask" in queries.columns else ""
    return f"query_id bigint, {mask_field}list_rank int, match_id bigint, score double"
