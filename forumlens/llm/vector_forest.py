"""Nearest vectors by cosine: a forest of random-projection trees and exact scores.

Each tree halves the directions of all vectors again and again, level by level, by their
projection on a random vector.  A query walks all trees through one priority queue: the
branch that lies closest to the query comes next, whichever tree it is in, until the leaves
reached hold enough rows.  The rows in them are then scored exactly.  How many rows are enough
depends on the table: some trial queries are compared with every row, and all queries then
search as far as the trials had to for nearly all of their true neighbours.

Hyperplanes are fitted on a bounded sample; every row is indexed.  Rows meet queries leaf by
leaf, and a leaf with many rows is split into blocks, so no task grows with the table.  Of
equal vectors only the few with the smallest ids can be among the nearest, and only those
are indexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
TREES = 4
LEAF_ROWS = 512
SEARCH_ROWS = 40_000  # at least
TRIAL_QUERIES = 200
TRIAL_RECALL = 0.95  # so that all queries together stay above 0.9
BLOCK_ROWS = 4096


@dataclass
class Forest:
    """Projections and split points of all trees; node 1 is a root, 2k and 2k + 1 its halves."""

    directions: np.ndarray  # trees x levels x dimensions
    cuts: np.ndarray  # trees x nodes
    rows: np.ndarray | None = None  # trees x leaves, filled when the rows are indexed

    @classmethod
    def fit(cls, sample: np.ndarray, total: int, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 5) -> Forest:
        """Split at the median of the sample; nodes with little of it split at the level's median."""
        levels = max(0, int(np.ceil(np.log2(max(total, 1) / leaf_rows))))
        directions = np.random.default_rng(seed).standard_normal((trees, levels, sample.shape[1]))
        cuts = np.zeros((trees, 1 << levels))
        for tree in range(trees):
            node = np.ones(len(sample), dtype=np.int64)
            for level in range(levels):
                projected = sample @ directions[tree, level]
                cuts[tree, 1 << level : 2 << level] = np.median(projected) if len(sample) else 0
                order = np.argsort(node, kind="stable")
                names, starts = np.unique(node[order], return_index=True)
                for name, part in zip(names, np.split(projected[order], starts[1:]), strict=True):
                    if len(part) >= 8:
                        cuts[tree, name] = np.median(part)
                node = 2 * node + (projected > cuts[tree, node])
        return cls(directions, cuts)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree (vectors x trees)."""
        found = np.empty((len(vectors), len(self.cuts)), dtype=np.int64)
        for tree, planes in enumerate(self.directions):
            node = np.ones(len(vectors), dtype=np.int64)
            for plane in planes:
                node = 2 * node + (vectors @ plane > self.cuts[tree, node])
            found[:, tree] = node - self.cuts.shape[1]
        return found

    def walk(self, vector: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(tree, leaf, rows in the leaves before) of all leaves with rows, in order of closeness."""
        sides = self.directions @ vector
        first_leaf = self.cuts.shape[1]
        queue = [(0.0, tree, 1, 0) for tree in range(len(self.cuts))]
        rows = 0
        while queue:
            far, tree, node, level = heapq.heappop(queue)
            while node < first_leaf:
                gap = sides[tree, level] - self.cuts[tree, node]
                level += 1
                heapq.heappush(queue, (far + gap * gap, tree, 2 * node + (gap <= 0), level))
                node = 2 * node + (gap > 0)
            if here := int(self.rows[tree, node - first_leaf]):
                yield tree, node - first_leaf, rows
                rows += here

    def search(self, vector: np.ndarray, search_rows: int) -> list[tuple[int, int]]:
        """(tree, leaf) in order of closeness, until they hold ``search_rows`` rows in all."""
        return [(tree, leaf) for tree, leaf, _ in takewhile(lambda step: step[2] < search_rows, self.walk(vector))]

    def rows_needed(self, vector: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """The least ``search_rows`` that reaches each of some rows, given their leaves (rows x trees)."""
        needed = np.zeros(len(leaves), dtype=np.int64)
        for tree, leaf, before in self.walk(vector):
            needed[(needed == 0) & (leaves[:, tree] == leaf)] = before + 1
            if needed.all():
                break
        return needed


def usable(vector: str) -> Column:
    """Whether a vector column holds finite numbers only, not all of them zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in column]) if len(column) else np.empty((0, 0))


def _directions(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rows_to_search(placed: DataFrame, asked: DataFrame, forest: Broadcast, count: int) -> int:
    """The ``search_rows`` with which trial queries find ``TRIAL_RECALL`` of their ``count`` nearest.

    ``placed`` has vec_id, v and leaves of all indexed rows, ``asked`` vec_id and v of the queries.
    Every row is compared with the trial queries, so the figure holds for this table.
    """
    trials = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIAL_QUERIES).select("vec_id", "v").toPandas()
    if trials.empty:
        return 0
    own, directions = trials["vec_id"].to_numpy(), _directions(_matrix(trials["v"]))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, leaves = np.full((len(own), count), -np.inf), np.zeros((len(own), count, len(forest.value.cuts)), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                close = directions @ _directions(_matrix(batch["v"].to_pylist())).T
                close[own[:, None] == batch["vec_id"].to_numpy()] = -np.inf
                top = np.argsort(-close, axis=1)[:, :count]
                best = np.hstack([best, np.take_along_axis(close, top, axis=1)])
                leaves = np.hstack([leaves, np.array(batch["leaves"].to_pylist())[top]])
                top = np.argsort(-best, axis=1)[:, :count]
                best, leaves = np.take_along_axis(best, top, axis=1), np.take_along_axis(leaves, top[:, :, None], axis=1)
        trial, place = np.nonzero(best > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(trial), pa.array(best[trial, place]), pa.array(leaves[trial, place].tolist(), pa.list_(pa.int64()))], names=["trial", "score", "leaves"]
        )

    def needed(found: pd.DataFrame) -> pd.DataFrame:
        found = found.nlargest(count, "score")
        return pd.DataFrame({"needed": forest.value.rows_needed(directions[found["trial"].iloc[0]], np.stack(found["leaves"]))})

    found = placed.mapInArrow(nearest, "trial long, score double, leaves array<long>").groupBy("trial").applyInPandas(needed, "needed long").toPandas()
    return int(found["needed"].quantile(TRIAL_RECALL, interpolation="higher")) if len(found) else 0


def nearest_vectors(
    vectors: DataFrame, queries: Column, count: int = 5, trees: int = TREES, leaf_rows: int = LEAF_ROWS, search_rows: int = SEARCH_ROWS
) -> DataFrame:
    """For rows of ``vectors`` that meet ``queries``: the ``count`` nearest others found.

    ``vectors`` has vec_id and embedding.  Gives query_id, rank from 1, vec_id and score, the
    cosine in double precision; equal scores go to the smaller id.  Vectors that are null,
    empty or zero, or hold null or non-finite numbers, take no part, nor do rows without an
    id; vectors of another length than most are left out as well.  A table of up to
    ``search_rows / trees`` rows is searched in full; in larger ones each query searches
    ``search_rows`` rows or as many more as it takes to find over nine tenths of the nearest.
    """
    spark = vectors.sparkSession
    valid = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    sizes = valid.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("v") == sizes["size"])
    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("v").toPandas()["v"]
    forest = Forest.fit(_directions(_matrix(sample)), sizes["count"], trees, leaf_rows)

    same = Window.partitionBy("v").orderBy("vec_id")
    indexed = valid.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= count + 1).select("vec_id", "v")
    planned = spark.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = planned.value.leaves(_directions(_matrix(batch["v"].to_pylist())))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves.tolist(), type=pa.list_(pa.int64()))], names=["vec_id", "v", "leaves"])

    in_trees = indexed.mapInArrow(place, "vec_id long, v array<double>, leaves array<long>")
    placed = in_trees.select("vec_id", "v", F.posexplode("leaves").alias("tree", "leaf"))
    forest.rows = np.zeros((trees, forest.cuts.shape[1]), dtype=np.int64)
    for r in placed.groupBy("tree", "leaf").count().toLocalIterator():
        forest.rows[r["tree"], r["leaf"]] = r["count"]
    filled = spark.sparkContext.broadcast(forest)
    if forest.rows.sum() > search_rows:
        search_rows = max(search_rows, rows_to_search(in_trees, valid.where(queries), filled, count))
    visit_type = "query_id long, q array<double>, tree int, leaf long, block int"

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = filled.value
        for batch in batches:
            ids, raw = batch["vec_id"].to_pylist(), batch["v"].to_pylist()
            for query_id, q, direction in zip(ids, raw, _directions(_matrix(raw)) if ids else [], strict=True):
                visits = [(t, leaf, b) for t, leaf in known.search(direction, search_rows) for b in range(-(-int(known.rows[t, leaf]) // BLOCK_ROWS))]
                t, leaf, b = zip(*visits, strict=True)
                yield pa.RecordBatch.from_pydict({
                    "query_id": pa.array([query_id] * len(visits), pa.int64()), "q": pa.array([q] * len(visits), pa.list_(pa.float64())),
                    "tree": pa.array(t, pa.int32()), "leaf": pa.array(leaf, pa.int64()), "block": pa.array(b, pa.int32()),
                })

    # Equal query vectors are searched once, under the smallest of their ids.
    askers = valid.where(queries)
    searched = askers.groupBy("v").agg(F.min("vec_id").alias("vec_id"))
    asked = searched.select("vec_id", "v").mapInArrow(visit, visit_type)
    blocks = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("count") / BLOCK_ROWS)).cast("int")
    counts = spark.createDataFrame(
        [(int(t), int(leaf), int(forest.rows[t, leaf])) for t, leaf in np.argwhere(forest.rows > BLOCK_ROWS)], "tree int, leaf long, count long"
    )
    stored = placed.join(F.broadcast(counts), ["tree", "leaf"], "left").withColumn("block", F.coalesce(blocks, F.lit(0)))

    def score(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        here, there = _matrix(rows["v"]), _matrix(asked["q"])
        ids = rows["vec_id"].to_numpy()
        close = _directions(there) @ _directions(here).T
        wanted = min(count + 1, len(ids))  # one more, as a query's own row is found too
        last = np.partition(close, -wanted, axis=1)[:, [-wanted]]
        q, r = np.nonzero(close >= last - 1e-9)
        exact = (there[q] * here[r]).sum(axis=1) / (np.sqrt((there[q] ** 2).sum(axis=1)) * np.sqrt((here[r] ** 2).sum(axis=1)))
        return pd.DataFrame({"query_id": asked["query_id"].to_numpy()[q], "vec_id": ids[r], "score": exact})

    keys = ["tree", "leaf", "block"]
    scored = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(score, "query_id long, vec_id long, score double")
    found = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda rows, most: rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    nearest = ranked(found, count + 1).select(F.col("query_id").alias("searched_id"), "vec_id", "score")
    same_vector = askers.toDF("query_id", "v").join(searched.toDF("v", "searched_id"), "v").select("query_id", "searched_id")
    others = same_vector.join(nearest, "searched_id").where("vec_id != query_id")
    return ranked(others, count).select("query_id", "rank", "vec_id", "score")
