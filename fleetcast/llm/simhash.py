"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Fingerprints within the radius must agree on some pair of bit blocks, which gives the
buckets to search. Each fingerprint's Hamming distances to a fixed set of pivots are
tabulated first. By the triangle inequality, two fingerprints whose distances to any
pivot differ by more than the radius cannot be linked, so most pairs are discarded from
the table, and only the survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import WorkTables, add_columns, free_name, prepare, raw_texts
from fleetcast.llm.links import Forest, components, deal_tiles

SEED = 42
SHINGLE_WORDS, RADIUS = 4, 4
#: Reference fingerprints; any fixed set gives the same links.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 12, np.uint64)


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 of all ``size``-word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    if len(words) < size:
        return digest(joined, SEED)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:])), np.uint64)
    ones = np.zeros(64, np.uint64)
    for low in range(0, len(hashes), 1 << 16):
        part = hashes[low:low + (1 << 16)].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, text: str, name: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with each whole text's fingerprint as a signed 64-bit number."""
    def make():
        def work(column: pa.Array) -> list[pa.Array]:
            return [pa.array(np.array([fingerprint(x, size) for x in raw_texts(column)], np.uint64).view(np.int64))]

        return work

    return add_columns(docs, text, f"`{name}` long", make)


def block_buckets(radius: int) -> Column:
    """Buckets of a fingerprint: its bits in every pair of ``radius + 2`` blocks.

    At most ``radius`` blocks can differ, so two linked fingerprints agree on two blocks.
    """
    edges = np.linspace(0, 64, radius + 3).astype(int)
    masks = [sum(1 << bit for i in pair for bit in range(edges[i], edges[i + 1]))
             for pair in combinations(range(radius + 2), 2)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])


def link_tile_group(radius: int):
    """Function from one group of tiles to a spanning forest of its links."""
    def run(table: pa.Table) -> pa.Table:
        tile, chunk, prints = (table.column(c).to_numpy() for c in ("tile", "chunk", "fp"))
        mixed = table.column("mixed").to_numpy()
        prints = prints.view(np.uint64)
        pivots = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
        order = np.lexsort((pivots[:, 0], tile))
        tile, chunk, mixed, prints, pivots = tile[order], chunk[order], mixed[order], prints[order], pivots[order]
        forest = Forest(len(prints))
        rows, step = np.arange(len(prints)), 0
        while len(rows):
            step += 1
            rows = rows[rows + step < len(prints)]
            other = rows + step
            # Rows are sorted by the first pivot distance: once it is too large, later rows are too.
            near = (tile[rows] == tile[other]) & (pivots[other, 0] - pivots[rows, 0] <= radius)
            rows, other = rows[near], other[near]
            left, right = rows, other
            keep = ~mixed[left] | (chunk[left] != chunk[right])
            left, right = left[keep], right[keep]
            for k in range(1, pivots.shape[1]):
                keep = np.abs(pivots[left, k] - pivots[right, k]) <= radius
                left, right = left[keep], right[keep]
            keep = np.bitwise_count(prints[left] ^ prints[right]) <= radius
            forest.link(left[keep], right[keep])
        a, b = forest.edges()
        signed = prints.view(np.int64)
        return pa.table({"a": signed[a], "b": signed[b]})

    return run


def link_fingerprints(prints: DataFrame, key: str, name: str, radius: int, tables: WorkTables) -> DataFrame:
    """``fp, component_id``: the smallest key reachable from each distinct fingerprint."""
    distinct = tables.put(prints.groupBy(F.col(name).alias("fp")).agg(F.min(key).alias("smallest")))
    buckets = distinct.select("fp", F.explode(block_buckets(radius)).alias("bucket"))
    total = distinct.count() * (radius + 2) * (radius + 1) // 2
    tiles = deal_tiles(buckets, "bucket", "fp", total, tables)
    edges = (tiles.select("cell", "tile", "chunk", "mixed", "fp").groupBy("cell")
             .applyInArrow(link_tile_group(radius), "a long, b long"))
    roots = components(edges, tables)
    members = tables.put(distinct.join(roots, distinct["fp"] == roots["node"])
                         .select("fp", "root", "smallest"))
    smallest = tables.put(members.groupBy(F.col("root").alias("of")).agg(F.min("smallest").alias("component_id")))
    linked = tables.put(members.join(smallest, members["root"] == smallest["of"])
                        .select(F.col("fp").alias("linked"), "component_id"))
    return tables.put(distinct.join(linked, distinct["fp"] == linked["linked"], "left")
                      .select("fp", F.coalesce("component_id", "smallest").alias("component_id")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    ``component_id`` is the smallest key reachable over links of at most ``radius``
    differing bits, the row's own included. Null and empty texts have fingerprint 0 and
    link like any other. Equal fingerprints are searched once, so copies cost nothing.
    """
    spark = prepare(docs.sparkSession)
    tables = WorkTables(spark, "simhash")
    slim = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    prints = tables.put(add_fingerprints(slim, "text", "own_fp", size).drop("text"))
    found = link_fingerprints(prints, "doc_id", "own_fp", radius, tables)
    hexed = F.lower(F.lpad(F.hex("own_fp"), 16, "0"))
    return prints.join(found, prints["own_fp"] == found["fp"]).select("doc_id", hexed.alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, text: str = "text", size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates; columns stay the same.

    Rows are numbered in a written copy of the table, so repeated or missing keys do not
    matter; the group's first row stays.
    """
    spark = prepare(docs.sparkSession)
    tables = WorkTables(spark, "deduplicated")
    row, name = free_name(docs.columns, "row_number"), free_name(docs.columns, "fingerprint")
    numbered = tables.put(add_fingerprints(docs.withColumn(row, F.monotonically_increasing_id()), text, name, size))
    found = link_fingerprints(numbered.select(row, name), row, name, radius, tables)
    spare = free_name(docs.columns, "spare_row")
    slim = numbered.select(F.col(row).alias(spare), F.col(name).alias("own_fp"))
    spares = tables.put(slim.join(found, F.col("own_fp") == F.col("fp")).where(F.col(spare) != F.col("component_id")).select(spare))
    return numbered.join(spares, F.col(row) == F.col(spare), "left_anti").select(*docs.columns)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
