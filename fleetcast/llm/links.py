"""Similarity joins in bounded tiles, and connected components of their links.

Rows that may be linked share a bucket. A bucket with more than ``TILE_ROWS`` rows is cut
into chunks, and each pair of chunks meets in one tile, so every pair of rows is compared
but no task holds a whole large bucket. A tile returns a spanning forest of its links,
never all pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.common import WorkTables

#: Most rows of one bucket in one chunk; two chunks meet in a tile.
TILE_ROWS = 4000
#: Rows that one group of small tiles holds on average.
GROUP_ROWS = 8000


def deal_tiles(rows: DataFrame, bucket: str, key: str, total: int, tables: WorkTables,
               tile_rows: int = TILE_ROWS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Rows with ``tile`` (a 64-bit name), ``chunk``, ``mixed`` and ``cell``.

    Rows of one tile share a cell, the unit to group by. In a tile that is ``mixed``,
    only rows of different chunks are to be compared; other tiles hold one chunk.
    ``key`` spreads the rows of a bucket over its chunks.
    """
    large = tables.put(rows.groupBy(F.col(bucket).alias("large_bucket")).count().where(F.col("count") > tile_rows)
                       .select("large_bucket", F.ceil(F.col("count") / tile_rows).cast("int").alias("chunks")))
    cells = max(1, total // group_rows)
    chunks = F.coalesce("chunks", F.lit(1))
    return (rows.join(large, F.col(bucket) == F.col("large_bucket"), "left")
            .withColumn("chunk", F.pmod(F.xxhash64(key, F.lit("chunk")), chunks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
            .withColumn("mixed", F.col("chunk") != F.col("other"))
            .withColumn("tile", F.xxhash64(bucket, F.least("chunk", "other"), F.greatest("chunk", "other")))
            .withColumn("cell", F.pmod(F.xxhash64("tile"), F.lit(cells)))
            .drop("large_bucket", "chunks", "other"))


class Forest:
    """Groups of linked rows within one task; each row points toward the smallest row of its group."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        found = self.parent[rows]
        while (above := self.parent[found]).shape and (above != found).any():
            found = above
        self.parent[rows] = found
        return found

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
            np.minimum.at(self.parent, b, a)

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Each row that is not a root, with its root."""
        root = self.roots(np.arange(len(self.parent)))
        rows = np.flatnonzero(root != np.arange(len(root)))
        return rows, root[rows]


def components(edges: DataFrame, tables: WorkTables) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)``: equal roots mean connected nodes.

    In each round every node joins the neighbour (or itself) that comes first in a hashed
    order, and the edges are redrawn between the joined nodes. The number of nodes falls
    by a constant factor a round. All steps are grouped minima and joins on written tables,
    so a node with very many neighbours is split like any skewed join key.
    """
    edges = tables.put(edges.where("a != b").distinct())
    labels = tables.put(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                        .select("node", F.col("node").alias("root")))
    first = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
    while not edges.isEmpty():
        both = edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.least(first("a"), first("b")).alias("best")),
            F.struct(F.col("b").alias("node"), F.least(first("a"), first("b")).alias("best")))).alias("e"))
        joined = tables.put(both.groupBy(F.col("e.node").alias("old")).agg(F.min("e.best").alias("best"))
                            .select("old", F.col("best.id").alias("new")))
        relabelled = tables.put(labels.join(joined, labels["root"] == joined["old"], "left")
                                .select("node", F.coalesce("new", "root").alias("root")))
        half = tables.put(edges.join(joined, edges["a"] == joined["old"]).select(F.col("new").alias("a"), "b"))
        redrawn = tables.put(half.join(joined, half["b"] == joined["old"]).select("a", F.col("new").alias("b"))
                             .where("a != b").distinct())
        tables.drop(labels, edges, half, joined)
        labels, edges = relabelled, redrawn
    tables.drop(edges)
    return labels
