"""Near-duplicate vectors by a forest of random projection trees.

A tree splits the vectors along one random direction per level. The cut goes through the
thinnest stretch around the middle, so that it rarely parts a tight group, and vectors close to
it go to both sides. Leaves of all trees are compared by themselves: each pair is checked by
its cosine and counted in the first leaf that holds both. Levels are built by counting and
joining, so trees grow with the data. A node whose vectors all lie close together is not split
but compared whole, in blocks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.components import component_roots
from cairn.llm.repeats import stored

BLOCK = 2048
# The cut of a node is sought between these shares of its vectors.
SHARES = [0.3 + 0.05 * i for i in range(9)]
# Places are spread with a deviation of 1 over unrelated vectors. Where the middle 40 % take up
# less than this, most of the vectors are near duplicates of each other.
TIGHT = 0.35
# A leaf's number holds its tree above these bits and its path from the root in them.
PATH_BITS = 40


def _matrix(column) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy().astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _project(trees: int, levels: int, seed: int):
    """Each vector's places along the directions of every tree; only its direction counts."""
    def project(batches):
        directions: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                some = batch.filter(pa.array(sizes == size))
                vectors = _matrix(some["vector"])
                if size not in directions:
                    directions[size] = np.random.default_rng(seed).normal(
                        size=(size, trees * levels))
                places = vectors / np.linalg.norm(vectors, axis=1)[:, None] @ directions[size]
                count = len(vectors)
                tree = size * trees + np.tile(np.arange(trees), count)
                yield pa.RecordBatch.from_arrays(
                    [some["node"].take(pa.array(np.repeat(np.arange(count), trees))),
                     pa.array((tree << PATH_BITS) + 1),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(count * trees + 1, dtype=np.int32) * levels),
                         pa.array(places.ravel().astype(np.float32)))],
                    names=["node", "leaf", "places"])
    return project


def forest_leaves(vectors: DataFrame, trees: int, leaf: int, spill: float,
                  seed: int) -> DataFrame:
    """(node, leaf) for every leaf of every tree that holds the vector of a node.

    A leaf holds at most ``leaf`` vectors unless they lie too close together to be split.
    Vectors within ``spill`` of a cut go to both sides of it.
    """
    levels = min(PATH_BITS - 1, (vectors.count() // leaf).bit_length() + 3)
    members = stored(vectors.select("node", "vector", F.size("vector").alias("size")).mapInArrow(
        _project(trees, levels, seed), "node long, leaf long, places array<float>"), "places")
    done = []
    for _ in range(levels):
        place = F.get("places", F.lit(0))
        at = lambda i: F.get("at", i)
        # of the gaps between the shares, the widest is where vectors lie thinnest
        gaps = F.transform(F.sequence(F.lit(1), F.lit(len(SHARES) - 1)), lambda i: F.struct(
            (at(i) - at(i - 1)).alias("width"), ((at(i) + at(i - 1)) / 2).alias("cut")))
        cuts = (members.groupBy("leaf").agg(F.count("*").alias("n"), F.percentile_approx(
            place, SHARES, 1000).alias("at"))
            .where((F.col("n") > leaf) & (at(F.lit(len(SHARES) - 1)) - at(F.lit(0)) > TIGHT))
            .select("leaf", F.array_max(gaps)["cut"].alias("cut")))
        placed = members.join(cuts, "leaf", "left")
        sides = F.array_compact(F.array(F.when(place <= F.col("cut") + spill, 0),
                                        F.when(place >= F.col("cut") - spill, 1)))
        path = F.col("leaf").bitwiseAND((1 << PATH_BITS) - 1)
        placed = stored(placed.select(
            "node", "places", "leaf", path.alias("path"), F.explode(F.when(
                F.col("cut").isNull(), F.array(F.lit(-1))).otherwise(sides)).alias("side"))
            .select("node", F.when(F.col("side") < 0, F.col("leaf")).otherwise(
                F.col("leaf") + F.col("path") + F.col("side")).alias("leaf"),
                F.when(F.col("side") >= 0, F.slice("places", 2, levels)).alias("places")),
            "tree-level")
        done.append(placed.where("places IS NULL").select("node", "leaf"))
        members = placed.where("places IS NOT NULL")
        if members.isEmpty():
            break
    return reduce(DataFrame.unionByName, [*done, members.select("node", "leaf")])


def _earlier(lists: list[list[int]], leaf: int) -> list[list[int]]:
    return [[x for x in own if x < leaf] for own in lists]


def _met_before(one: list[list[int]], two: list[list[int]]) -> np.ndarray:
    """True where a list of ``one`` and a list of ``two`` have a number in common."""
    column = {x: i for i, x in enumerate({x for own in one for x in own})}
    held = [np.zeros((len(side), len(column)), np.float32) for side in (one, two)]
    for side, matrix in zip((one, two), held):
        for row, own in enumerate(side):
            matrix[row, [column[x] for x in own if x in column]] = 1
    return held[0] @ held[1].T > 0


def _compare(similarity: float):
    """Links within one block of a leaf, or between two of its blocks.

    Returns for each vector with links the copies it is linked with that no earlier leaf has
    counted, and the smallest node that its links here lead to.
    """
    def compare(table: pa.Table) -> pa.Table:
        block = table["block"].to_numpy()
        ends = [table[c][0].as_py() for c in ("low", "high")]
        rows = [np.flatnonzero(block == end) for end in ends]
        vectors = _matrix(table["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        near = (vectors[rows[0]] @ vectors[rows[1]].T
                / np.outer(norms[rows[0]], norms[rows[1]])) >= similarity
        within = ends[0] == ends[1]
        if within:
            np.fill_diagonal(near, False)
            near |= near.T
        used = [near.any(axis=1), near.any(axis=0)]
        near = near[used[0]][:, used[1]]
        rows = [r[u] for r, u in zip(rows, used)]
        nodes, copies = (table[c].to_numpy() for c in ("node", "copies"))
        ids = [nodes[r] for r in rows]
        roots = [i.copy() for i in ids]
        last = np.iinfo(np.int64).max
        while len(ids[0]):
            one = np.minimum(roots[0], np.where(near, roots[1], last).min(axis=1))
            two = np.minimum(roots[1], np.where(near, one[:, None], last).min(axis=0))
            if (one == roots[0]).all() and (two == roots[1]).all():
                break
            roots = [one, two]
        if len(ids[0]):
            leaf = table["leaf"][0].as_py()
            near &= ~_met_before(*(_earlier(table["leaves"].take(pa.array(r)).to_pylist(), leaf)
                                   for r in rows))
        links = [near @ copies[rows[1]], copies[rows[0]] @ near]
        sides = slice(1 if within else 2)
        return pa.table({name: pa.array(np.concatenate(values[sides]).astype(np.int64))
                         for name, values in (("node", ids), ("links", links),
                                              ("root", roots))})
    return compare


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id",
                           vector: str = "embedding", similarity: float = 0.95,
                           trees: int = 6, leaf: int = 2000, spill: float = 0.08,
                           seed: int = 7) -> DataFrame:
    """Links between vectors whose cosine is at least ``similarity``, and their groups.

    Returns one row per row: the id, ``n_links`` (other rows linked directly, copies
    included), ``component_id`` (the smallest id that links lead to, its own included) and
    ``kept`` (the row names its group). Every link is verified; a pair is missed only if every
    tree parts it, which more ``trees`` or a wider ``spill`` make rarer. Vectors that are null,
    empty or zero or hold null or non-finite components link with nothing, nor do vectors of
    different lengths with each other. Equal vectors are compared once. Null ids name no group
    that has another id.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(vec_id).alias("vec_id"),
                          F.when(usable, F.col(vector)).alias("vector"))
    distinct = stored(rows.where("vector IS NOT NULL").groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    leaves = stored(forest_leaves(distinct, trees, leaf, spill, seed), "leaves")
    blocks = leaves.groupBy("leaf").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    block = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    dealt = (distinct.select("node", "vector", "copies")
             .join(leaves.groupBy("node").agg(F.collect_list("leaf").alias("leaves")), "node")
             .withColumn("leaf", F.explode("leaves")).join(blocks, "leaf", "left")
             .withColumn("block", block).withColumn("other", other)
             .select("leaf", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"), "block", "node", "vector",
                     "copies", "leaves"))
    found = stored(dealt.groupBy("leaf", "low", "high").applyInArrow(
        _compare(similarity), "node long, links long, root long"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = component_roots(found, "node", "root")
    placed = (distinct.select("node", "vector", "copies", "least_id").join(links, "node", "left")
              .join(roots.withColumnRenamed("root", "group"), "node", "left")
              .withColumn("group", F.coalesce("group", "node")))
    names = placed.groupBy("group").agg(F.min("least_id").alias("name"))
    groups = placed.join(names, "group").select(
        "vector", "name", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"))
    component = F.coalesce("name", "vec_id")
    return rows.join(groups, "vector", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
