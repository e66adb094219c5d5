"""Near-duplicate embeddings by an exact metric range join.

Unit vectors with cosine at least c lie within r = sqrt(2 - 2c) of each other. Pivots
split the space into cells; each vector's home is its nearest pivot's cell. By the
triangle inequality a vector can only have a neighbour in another cell if it lies
within r of the border between the two, so it is copied to just those cells. Each cell
then joins on its own, and no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import WorkTables, prepare
from fleetcast.llm.links import Forest, components, deal_tiles

COSINE = 0.98
#: Pivots, and the vectors they are chosen from. In many dimensions more pivots copy more than they prune.
PIVOTS, PIVOT_CHOICE = 8, 256
#: Most vectors of a cell in one chunk, and vectors in a group of small tiles.
TILE_ROWS, GROUP_ROWS = 10_000, 4000
#: Slack for rounding in distances, far above double precision's error.
SLACK = 1e-9


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of norm 1, in double precision."""
    rows = np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from one another, picked one at a time."""
    chosen = [0]
    gap = 1 - vectors @ vectors[0]
    while len(chosen) < min(count, len(vectors)) and gap.max() > SLACK:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, 1 - vectors @ vectors[chosen[-1]])
    return vectors[chosen]


def cells_of(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Which cells each vector belongs to (rows, cells), and its home cell.

    A path from the vector to a neighbour in cell j crosses the border between home and
    j, so the vector's distance to that border is at most the radius.
    """
    squares = 2 - 2 * vectors @ pivots.T
    home = squares.argmin(axis=1)
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    border = squares - squares[np.arange(len(home)), home][:, None]
    return border <= 2 * (radius + SLACK) * between + SLACK, home


def link_cells(least: float):
    """Function from a group of tiles to ``node, root, n``: links of each home vector, and its group in the tile."""
    def run(table: pa.Table) -> pa.Table:
        tiles, nodes, copies, chunks = (table.column(c).to_numpy() for c in ("tile", "node", "copies", "chunk"))
        home, mixed = table.column("home").to_numpy(), table.column("mixed").to_numpy()
        vectors = table.column("vector").combine_chunks()
        order = np.argsort(tiles, kind="stable")
        out = []
        for rows in np.split(order, np.flatnonzero(np.diff(tiles[order])) + 1):
            unit = unit_rows(vectors.take(pa.array(rows)))
            forest, links = Forest(len(rows)), np.zeros(len(rows), np.int64)
            own_chunk, is_home, weight = chunks[rows], home[rows], copies[rows]
            step = max(1, 4_000_000 // len(rows))
            for low in range(0, len(rows), step):
                a, b = np.nonzero(unit[low:low + step] @ unit.T >= least)
                a = a + low
                keep = a != b
                if mixed[rows[0]]:
                    keep &= own_chunk[a] != own_chunk[b]
                a, b = a[keep], b[keep]
                links += np.bincount(a, weight[b], minlength=len(rows)).astype(np.int64)
                forest.link(a, b)
            linked = np.flatnonzero(links)
            out.append((nodes[rows][linked], nodes[rows][forest.roots(linked)], np.where(is_home, links, 0)[linked]))
        node, root, n = (np.concatenate(x) for x in zip(*out))
        return pa.table({"node": node, "root": root, "n": n})

    return run


def near_vectors(vectors: DataFrame, least: float = COSINE, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Rows link when their labels are equal and their cosine is at least ``least``. A row
    with a null label, or whose vector is null, zero, or has null or non-finite parts,
    links with nothing. Vectors of different length never link. Equal vectors are joined
    once and counted by their number, so large groups of copies cost nothing.
    """
    spark = prepare(vectors.sparkSession)
    tables = WorkTables(spark, "vectors")
    radius = float(np.sqrt(2 - 2 * least))
    part = F.col(vector)
    usable = (F.col(label).isNotNull() & part.isNotNull() & F.exists(part, lambda x: x != 0)
              & F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    hashed = [F.when(usable, F.xxhash64(F.lit(seed), F.size(vector), label, vector)) for seed in (1, 2)]
    keyed = vectors.select(F.col(key).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
                           hashed[0].alias("h1"), hashed[1].alias("h2"))
    distinct = tables.put(
        keyed.where("h1 is not null").groupBy("h1", "h2")
        .agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"),
             F.min("vec_id").alias("smallest"))
        .withColumn("node", F.monotonically_increasing_id()))

    size = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimension = size["size"] if size else 0
    choice = (distinct.where(F.size("vector") == dimension).orderBy(F.xxhash64("node")).limit(PIVOT_CHOICE)
              .select("vector").toArrow().column(0).combine_chunks())
    pivots = spread_pivots(unit_rows(choice), PIVOTS) if len(choice) else np.zeros((1, 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                rows = batch.take(pa.array(np.flatnonzero(lengths == length)))
                if length == dimension:
                    inside, home = cells_of(unit_rows(rows.column(0)), pivots, radius)
                else:
                    inside, home = np.ones((rows.num_rows, 1), bool), np.zeros(rows.num_rows, np.int64)
                row, cell = np.nonzero(inside)
                copied = rows.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*copied.columns, pa.array(cell.astype(np.int32)), pa.array(cell == home[row])],
                    names=["vector", "label", "node", "copies", "pivot", "home"])

    kinds = dict(distinct.dtypes)
    placed = (distinct.select("vector", "label", "node", "copies")
              .mapInArrow(place, f"vector {kinds['vector']}, label {kinds['label']}, node long, copies long, pivot int, home boolean")
              .withColumn("bucket", F.xxhash64(F.size("vector"), "label", "pivot")))
    tiles = deal_tiles(placed, "bucket", "node", distinct.count() * PIVOTS // 2, tables, TILE_ROWS, GROUP_ROWS)
    found = tables.put(tiles.select("cell", "tile", "chunk", "mixed", "node", "copies", "home", "vector")
                       .groupBy("cell").applyInArrow(link_cells(least), "node long, root long, n long"))
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), tables)
    groups = tables.put(distinct.select("h1", "h2", "node", "copies", "smallest")
                        .join(roots.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
                        .join(counts.withColumnRenamed("node", "counted"), F.col("node") == F.col("counted"), "left")
                        .select("h1", "h2", "smallest", F.coalesce("root", "node").alias("root"),
                                (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    smallest = tables.put(groups.groupBy(F.col("root").alias("of")).agg(F.min("smallest").alias("component_id")))
    result = tables.put(groups.join(smallest, F.col("root") == F.col("of"))
                        .select(F.col("h1").alias("g1"), F.col("h2").alias("g2"), "n_links", "component_id"))
    rows = tables.put(keyed.select("vec_id", "h1", "h2"))
    component = F.when(F.col("g1").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (rows.join(result, (F.col("h1") == F.col("g1")) & (F.col("h2") == F.col("g2")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, within its label."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
