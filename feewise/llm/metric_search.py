"""Exact search for the largest inner products with M-trees.

Inner products are turned into distances first: every vector gets one more coordinate that
lifts it to the length of the longest, queries get a zero there, and the nearest vector is then
the one with the largest product. Vectors are dealt to cells around sampled routing vectors.
Each cell is stored as one or more trees, whose nodes know their covering radius and their
distance to the cell's routing vector, and whose entries know their distance to their node.
The triangle inequality turns these into bounds, so whole cells, nodes and entries are passed over without
a product being computed. The most promising cell is searched first, then all others that could
still hold a better result; inside a tree the most promising node comes first. Nothing is skipped on
a guess: results are exact whatever the data, but only data with clusters let the search skip much.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feewise.llm.expressions import read_table, settled
from feewise.llm.vectors import array_column, even_lengths, exact_products, matrix, usable, whole_entries

NONE = -2 ** 63 + 1
ROUTER, ENTRY, QUERY = 0, 1, 2
TREE = "cell int, part int, kind int, node int, id bigint, vector array<bigint>, parent double, radius double"
FOUND = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])


@dataclass(frozen=True)
class TreeRules:
    """Sizes of the index.

    tree_rows: most vectors of one tree, which one task holds in memory. cells: most routing
    vectors, which every task and the driver know. Smaller tables get smaller trees in step with
    the square root of their size, so that the search spreads over many tasks.
    """

    tree_rows: int = 250_000
    cells: int = 1024

    def trees(self, rows: int) -> int:
        """Number of trees for so many vectors."""
        return max(1, math.ceil(rows / max(1, min(self.tree_rows, 16 * math.isqrt(rows)))))


class Metric:
    """Distances between vectors lifted to length ``reach``, and from queries to them."""

    def __init__(self, reach: float) -> None:
        self.reach = reach

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` with the coordinate that lifts them to the common length."""
        v = vectors.astype(np.float64)
        return np.column_stack([v, np.sqrt(np.maximum(self.reach ** 2 - (v * v).sum(axis=1), 0))])

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Distances between lifted vectors."""
        return np.sqrt(np.maximum(2 * self.reach ** 2 - 2 * (a @ b.T), 0))

    def from_queries(self, queries: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Distances from queries to lifted vectors."""
        q = queries.astype(np.float64)
        return np.sqrt(np.maximum((q * q).sum(axis=1)[:, None] + self.reach ** 2 - 2 * (q @ b[:, :-1].T), 0))

    def limits(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Distance beyond which no vector reaches ``scores``, with room for rounding."""
        q = queries.astype(np.float64)
        size = (q * q).sum(axis=1)
        far = np.sqrt(np.maximum(size + self.reach ** 2 - 2.0 * scores, 0)) + 1e-6 * (np.sqrt(size) + self.reach)
        return np.where(scores <= NONE, np.inf, far)


class Tree:
    """One stored tree; ``slices`` holds the place of each node's entries."""

    def __init__(self, metric: Metric, routers: pa.Table, entries: pa.Table, width: int) -> None:
        self.metric = metric
        routers, entries = routers.combine_chunks(), entries.sort_by("node").combine_chunks()
        numbers = routers["node"].to_numpy()
        self.routers = metric.lifted(matrix(routers["vector"].combine_chunks(), width))
        self.to_cell, self.radius = routers["parent"].to_numpy(), routers["radius"].to_numpy()
        self.vectors = matrix(entries["vector"].combine_chunks(), width)
        self.ids, self.to_node = entries["id"].to_numpy(), entries["parent"].to_numpy()
        places = entries["node"].to_numpy()
        self.slices = list(zip(np.searchsorted(places, numbers), np.searchsorted(places, numbers, side="right"), strict=True))

    def search(self, ids: np.ndarray, queries: np.ndarray, to_cell: np.ndarray, least: np.ndarray, k: int) -> pa.RecordBatch:
        """The ``k`` best entries for each query among those that score ``least`` or more.

        ``to_cell`` holds the queries' distances to the cell's routing vector.
        """
        scores, found = np.full((len(ids), k), NONE), np.full((len(ids), k), NONE)

        def limits(rows: np.ndarray) -> np.ndarray:
            return self.metric.limits(queries[rows], np.maximum(least[rows], scores[rows, -1]))

        every = np.arange(len(ids))
        bound = np.abs(to_cell[:, None] - self.to_cell) - self.radius
        near = np.flatnonzero((bound <= limits(every)[:, None]).any(axis=0))
        distance = self.metric.from_queries(queries, self.routers[near])
        bound = np.maximum(bound[:, near], distance - self.radius[near])
        for n in np.argsort(bound.min(axis=0)) if len(near) else []:
            limit = limits(every)
            rows = np.flatnonzero(bound[:, n] <= limit)
            start, end = self.slices[near[n]]
            if not len(rows):
                continue
            gap = np.abs(distance[rows, n][:, None] - self.to_node[start:end])
            places = start + np.flatnonzero((gap <= limit[rows][:, None]).any(axis=0))
            some = exact_products(queries[rows], self.vectors[places])
            some[self.ids[places] == ids[rows][:, None]] = NONE
            better = (some >= np.maximum(least[rows], scores[rows, -1])[:, None]).any(axis=1)
            rows, some = rows[better], some[better]
            all_scores = np.concatenate([scores[rows], some], axis=1)
            all_ids = np.concatenate([found[rows], np.broadcast_to(self.ids[places], some.shape)], axis=1)
            order = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
        keep = (scores > NONE) & (scores >= least[:, None])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, keep.sum(axis=1))), pa.array(found[keep]), pa.array(scores[keep])], schema=FOUND)


class MetricIndex:
    """Stored M-trees over the vectors of ``rows`` (id bigint, vector array<bigint>).

    The routing vectors are a sample of at most ``rules.cells`` rows; every row is indexed.
    """

    def __init__(self, rows: DataFrame, rules: TreeRules = TreeRules()) -> None:
        length = F.aggregate("vector", F.lit(0.0), lambda a, c: a + c.cast("double") * c)
        rows = settled(rows)
        size = rows.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width"), F.max(length).alias("square")).first()
        self.width = size["width"] or 0
        self.metric = Metric(math.sqrt(size["square"] or 0))
        sample = even_lengths(rows, "vector", self.width).orderBy(F.xxhash64("id", "vector")).limit(
            min(rules.cells, rules.trees(size["rows"]))).select("vector").collect()
        self.routers = self.metric.lifted(np.array([r["vector"] for r in sample], np.int64).reshape(len(sample), self.width))
        placed = settled(self.placed(rows))
        self.cells = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("parent").alias("radius")).collect()}
        per_tree = size["rows"] / rules.trees(size["rows"])
        self.parts = [math.ceil(self.cells[c]["rows"] / per_tree) if c in self.cells else 0 for c in range(len(sample))]
        self.trees = settled(self.grown(placed))

    def placed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the cell of the nearest routing vector, the distance to it and a number to deal rows out by."""
        metric, routers, width = self.metric, self.routers, self.width

        def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = 0
            for b in batches:
                distance = metric.between(metric.lifted(matrix(b["vector"], width)), routers)
                cell = distance.argmin(axis=1) if len(distance) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [b["id"], b["vector"], pa.array(cell.astype(np.int32)), pa.array(distance[np.arange(len(cell)), cell]),
                     pa.array(np.arange(seen, seen + len(cell)))], names=["id", "vector", "cell", "parent", "number"])
                seen += len(cell)

        return even_lengths(rows, "vector", self.width).mapInArrow(
            nearest, "id bigint, vector array<bigint>, cell int, parent double, number bigint")

    def part(self, cell: Column) -> Column:
        """Number of trees of a cell."""
        return F.get(F.lit(self.parts), cell)

    def grown(self, placed: DataFrame) -> DataFrame:
        """The trees' nodes and entries as rows."""
        metric, routers, width = self.metric, self.routers, self.width

        def grow(rows: pa.Table) -> pa.Table:
            vectors = matrix(rows["vector"].combine_chunks(), width)
            points = metric.lifted(vectors)
            # Rows arrive in no order that has to do with their vectors, so evenly spaced ones are a sample.
            chosen = np.linspace(0, len(points) - 1, math.isqrt(len(points))).astype(np.int64)
            node, parent = np.zeros(len(points), np.int32), np.zeros(len(points))
            for at in range(0, len(points), 4096):
                distance = metric.between(points[at:at + 4096], points[chosen])
                node[at:at + 4096], parent[at:at + 4096] = distance.argmin(axis=1), distance.min(axis=1)
            radius = np.full(len(chosen), -1.0)
            np.maximum.at(radius, node, parent)
            used = np.flatnonzero(radius >= 0)
            cell, part = rows["cell"][0].as_py(), rows["part"][0].as_py()
            to_cell = metric.between(points[chosen[used]], routers[cell:cell + 1])[:, 0]
            both = len(used) + len(points)
            return pa.table({
                "cell": np.full(both, cell, np.int32), "part": np.full(both, part, np.int32),
                "kind": np.repeat([ROUTER, ENTRY], [len(used), len(points)]).astype(np.int32),
                "node": np.concatenate([used.astype(np.int32), node]),
                "id": pa.concat_arrays([pa.nulls(len(used), pa.int64()), rows["id"].combine_chunks()]),
                "vector": array_column(np.concatenate([vectors[chosen[used]], vectors])),
                "parent": np.concatenate([to_cell, parent]),
                "radius": np.concatenate([radius[used], np.zeros(len(points))])})

        dealt = placed.withColumn("part", F.pmod(F.xxhash64("id", "number"), self.part(F.col("cell"))).cast("int"))
        return dealt.select("cell", "part", "id", "vector").groupBy("cell", "part").applyInArrow(grow, TREE)

    def visited(self, queries: DataFrame, k: int) -> DataFrame:
        """Results of every query (id, vector, cell, least) in the trees of its ``cell``."""
        metric, routers, width = self.metric, self.routers, self.width

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Rows come tree by tree: first its nodes, then their entries, then the queries."""
            tree, place, stored = None, None, []
            for batch in batches:
                marks = [batch[c].to_numpy() for c in ("cell", "part", "kind")]
                cuts = np.flatnonzero(np.any([np.diff(m) != 0 for m in marks], axis=0)) + 1
                for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                    cell, part, kind = (int(m[start]) for m in marks) if end else (0, 0, ROUTER)
                    if end and (cell, part) != place:
                        place, tree, stored = (cell, part), None, []
                    rows = batch.slice(start, end - start)
                    if kind != QUERY:
                        stored.append((kind, rows))
                        continue
                    if tree is None:
                        tree = Tree(metric, *(pa.Table.from_batches([r for k, r in stored if k == kind]) for kind in (ROUTER, ENTRY)), width)
                        stored = []
                    for at in range(0, rows.num_rows, 256):
                        some = rows.slice(at, 256)
                        vectors = matrix(some["vector"], width)
                        yield tree.search(some["id"].to_numpy(), vectors, metric.from_queries(vectors, routers[cell:cell + 1])[:, 0],
                                          some["least"].to_numpy(), k)

        every = queries.withColumn("part", F.explode(F.sequence(F.lit(0), self.part(F.col("cell")) - 1))).select(
            "cell", "part", F.lit(QUERY).alias("kind"), F.lit(0).alias("node"), "id", "vector", "least")
        rows = self.trees.withColumn("least", F.lit(NONE)).unionByName(every, allowMissingColumns=True)
        return rows.repartition("cell", "part").sortWithinPartitions("cell", "part", "kind").mapInArrow(
            search, "query_id bigint, id bigint, score bigint")

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """The ``k`` largest products of every query: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

        Equal scores are ranked by id. Rows with the query's own id are left out.
        """
        if not self.cells:
            return queries.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score bigint")
        metric, routers, width = self.metric, self.routers, self.width
        radius = np.array([self.cells[c]["radius"] if c in self.cells else -np.inf for c in range(len(self.parts))])
        asked = settled(self.placed(queries).select("id", "vector", "cell"))
        used = F.greatest(self.part(F.col("cell")), F.lit(0)) > 0
        first = settled(self.visited(asked.where(used).withColumn("least", F.lit(NONE)), k))
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        least = first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))

        def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Each query with the cells that could still hold a better result."""
            for b in batches:
                vectors, limit = matrix(b["vector"], width), b["least"].to_numpy()
                near = metric.from_queries(vectors, routers) - radius <= metric.limits(vectors, limit)[:, None]
                near[np.arange(len(near)), b["cell"].to_numpy()] = False
                ends = np.concatenate([[0], np.cumsum(near.sum(axis=1))]).astype(np.int32)
                cells = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(near)[1].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([b["id"], b["vector"], b["least"], cells], names=["id", "vector", "least", "cells"])

        rest = asked.join(least, "id", "left").fillna({"least": NONE}).select("id", "vector", "cell", "least").mapInArrow(
            others, "id bigint, vector array<bigint>, least bigint, cells array<int>")
        second = self.visited(rest.select("id", "vector", "least", F.explode("cells").alias("cell")), k)
        return first.unionByName(second).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
            "query_id", "rank", "id", "score")


def largest_products(rows: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                     vector_col: str = "embedding", rules: TreeRules = TreeRules()) -> DataFrame:
    """The ``k`` vectors of ``rows`` with the largest inner product for each of ``queries``.

    Entries count as ``floor(scale * entry)``, so scores are exact whole numbers. Returns
    ``query_id``, ``rank``, ``id`` and ``score``; equal scores are ranked by id. A null vector,
    one with a null, infinite or NaN entry, and a row without an id take no part. Missing entries
    of a shorter vector count as zero. All rows with a query's id are the query itself and not
    among its results; an id on several query rows is searched once, with the smallest
    vector. Equal rows of ``rows`` are all reported. Other columns don't matter.
    """

    def whole(df: DataFrame) -> DataFrame:
        return df.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
            F.col(id_col).cast("bigint").alias("id"), whole_entries(F.col(vector_col), scale).alias("vector"))

    return MetricIndex(whole(rows), rules).search(whole(queries).groupBy("id").agg(F.min("vector").alias("vector")), k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar embeddings for every fiftieth one."""
    rows = read_table(spark, data_dir, "embeddings")
    return largest_products(rows, rows.where(F.col("vec_id") % 50 == 0)).withColumnRenamed("id", "vec_id")
