"""Exact nearest neighbours by inner product: a Voronoi join.

Pivots divide the space into cells. Each cell is summed up by its number of vectors and its
radius; from these follow bounds on every inner product between a cell of queries and a
cell of data. Data goes only to the query cells where it could reach the best scores, and
each pair of bounded blocks is solved by itself.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.repeats import stored

DATA_BLOCK = 20_000
QUERY_BLOCK = 4_000


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy()
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _assign(pivots: np.ndarray):
    """Nearest pivot of every vector, and the distance to it."""
    squares = (pivots ** 2).sum(axis=1)

    def assign(batches):
        for batch in batches:
            vectors = _matrix(batch["vector"])
            if not len(vectors):
                continue
            apart = squares - 2 * vectors @ pivots.T
            cell = apart.argmin(axis=1)
            far = np.sqrt(((vectors - pivots[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(far)],
                names=[*batch.schema.names, "cell", "far"])
    return assign


def needed_cells(pivots: np.ndarray, queries: dict[int, float],
                 data: dict[int, tuple[int, float]], k: int) -> list[tuple[int, int]]:
    """(query cell, data cell) pairs that can hold one of a query's ``k`` best and itself.

    ``queries`` gives the radius per query cell, ``data`` the count and radius per data
    cell. The count is of ids, each counted in one cell only, so that any cells with ``k`` + 1
    of them hold ``k`` rows besides a query's own. A query and a vector lie within their radii of their pivots p and q, so their
    product differs from p.q by at most |p| r + |q| s + r s.
    """
    cells = sorted(data)
    counts = np.array([data[c][0] for c in cells])
    radii = np.array([data[c][1] for c in cells])
    norms = np.linalg.norm(pivots, axis=1)
    pairs = []
    for cell, radius in sorted(queries.items()):
        middle = pivots[cells] @ pivots[cell]
        slack = norms[cell] * radii + radius * norms[cells] + radius * radii
        slack += 1e-9 * (np.abs(middle) + slack) + 1e-6
        order = np.argsort(slack - middle)
        enough = np.searchsorted(np.cumsum(counts[order]), k + 1)
        floor = (middle - slack)[order[min(enough, len(order) - 1)]]
        if counts.sum() <= k:
            floor = -np.inf
        pairs += [(cell, cells[i]) for i in np.flatnonzero(middle + slack >= floor)]
    return pairs


def _solve(k: int):
    """The ``k`` best data vectors of each query of a block; a query skips its own id."""
    def solve(queries: pa.Table, data: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and data.num_rows:
            ids = data["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            vectors = _matrix(data["vector"])[order]
            own = queries["vec_id"].to_numpy()
            asked = _matrix(queries["vector"])
            for at in range(0, len(own), 256):
                scores = asked[at:at + 256] @ vectors.T
                scores[own[at:at + 256, None] == ids[None, :]] = -np.inf
                best = min(k, len(ids))
                # every score above the k-th, then the smallest ids among its equals
                least = -np.partition(-scores, best - 1, axis=1)[:, best - 1]
                for row, (query, line) in enumerate(zip(own[at:at + 256].tolist(), scores)):
                    near = np.flatnonzero((line >= least[row]) & np.isfinite(line))
                    near = near[np.argsort(-line[near], kind="stable")[:best]]
                    found += [(query, int(ids[i]), int(line[i])) for i in near]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in
                         zip(("query_id", "vec_id", "score"), columns)})
    return solve


def best_inner_products(vectors: DataFrame, is_query, k: int = 5, vec_id: str = "vec_id",
                        vector: str = "vector", pivots: int = 64) -> DataFrame:
    """Each query's ``k`` highest inner products with the vectors of all other ids.

    ``vector`` is an array of doubles that hold integers (products below 2^53 are exact);
    ``is_query`` is a condition on the rows. Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller id, and queries with fewer candidates get fewer rows. Rows
    with a null id, an empty or null vector, or a null or non-finite component take no part.
    Vectors of one length are searched by themselves. A repeated query row is asked once; repeated
    data rows count as often as they are there. ``pivots`` vectors, drawn by hash, are the
    only ones the driver sees.
    """
    usable = F.col(vector).isNotNull() & F.col(vec_id).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(usable & (F.size(vector) > 0)).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    empty = "query_id long, rank int, vec_id long, score long"
    lengths = sorted(r[0] for r in rows.select(F.size("vector")).distinct().collect())
    return reduce(DataFrame.unionByName, [
        _search(rows.where(F.size("vector") == length), k, pivots) for length in lengths],
        vectors.sparkSession.createDataFrame([], empty))


def _search(rows: DataFrame, k: int, pivots: int) -> DataFrame:
    """The Voronoi join among vectors of one length."""
    spark = rows.sparkSession
    drawn = rows.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(pivots)
    centres = np.array([r[0] for r in drawn.collect()])
    placed = stored(rows.mapInArrow(
        _assign(centres), "vec_id long, vector array<double>, asks boolean, cell int, "
        "far double"), "cells")
    summary = placed.groupBy("cell").agg(
        F.count("*").alias("n"), F.max("far").alias("radius"),
        F.sum(F.col("asks").cast("int")).alias("asking"),
        F.max(F.when(F.col("asks"), F.col("far"))).alias("query_radius")).collect()
    ids = dict(placed.groupBy("vec_id").agg(F.min("cell").alias("cell"))
               .groupBy("cell").count().collect())
    pairs = needed_cells(
        centres, {r["cell"]: r["query_radius"] for r in summary if r["asking"]},
        {r["cell"]: (ids.get(r["cell"], 0), r["radius"]) for r in summary}, k)
    # Query cells that need the same data share one copy of it.
    needs: dict[int, list[int]] = {}
    for query_cell, data_cell in pairs:
        needs.setdefault(query_cell, []).append(data_cell)
    groups: dict[tuple[int, ...], list[int]] = {}
    for query_cell, cells in needs.items():
        groups.setdefault(tuple(cells), []).append(query_cell)
    asking, counts = ({r["cell"]: r[name] for r in summary} for name in ("asking", "n"))
    query_routes, data_routes = [], []
    for group, (data_cells, query_cells) in enumerate(groups.items()):
        blocks = (-(-sum(asking[c] for c in query_cells) // QUERY_BLOCK),
                  -(-sum(counts[c] for c in data_cells) // DATA_BLOCK))
        query_routes += [(c, group, *blocks) for c in query_cells]
        data_routes += [(c, group, *blocks) for c in data_cells]
    kind = "cell int, group int, query_blocks int, data_blocks int"
    spread = F.xxhash64("vec_id", "vector")
    block = ["group", "query_block", "data_block"]
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    one_of = lambda blocks: F.pmod(spread, blocks).cast("int")
    asked = (placed.where("asks").dropDuplicates(["vec_id", "vector"])
             .join(F.broadcast(spark.createDataFrame(query_routes, kind)), "cell")
             .withColumn("query_block", one_of("query_blocks"))
             .withColumn("data_block", every("data_blocks"))
             .select(*block, "vec_id", "vector"))
    data = (placed.join(F.broadcast(spark.createDataFrame(data_routes, kind)), "cell")
            .withColumn("data_block", one_of("data_blocks"))
            .withColumn("query_block", every("query_blocks"))
            .select(*block, "vec_id", "vector").toDF(*block, "vec_id", "vector"))
    solved = asked.groupBy(*block).cogroup(data.groupBy(*block)).applyInArrow(
        _solve(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (solved.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
