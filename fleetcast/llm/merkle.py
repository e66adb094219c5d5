"""Merkle manifest of a dataset, and proof that rows read back are the rows written.

Each row is a leaf: the digest of its fields. The leaves of a group (say, a source) ascend
by key, and every ``ARITY`` consecutive nodes become their digest until one is left, the
group's subroot. The subroots, ordered by group, become the root in the same way.

The levels are built and stored ``LEVELS`` at a time by a grouped aggregation. A stored node
holds the digests below it and its place under its own parent. To check the rows, a recursive
query takes each row's digest as received and climbs from node to node: it appends the
siblings it meets and folds them with the digest, up to the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import WorkTables, group_name, prepare, row_digest

#: Consecutive digests that become one, and levels of digests that a stored node covers.
ARITY, LEVELS = 3, 3
BLOCK = ARITY ** LEVELS
#: Most nodes that are sent to every executor (about 1.3 kB each), once for every step. They
#: are the top of the tree, where few nodes meet all rows; lower nodes are joined by shuffles.
TOP_NODES = 10_000
#: Name of the tree over the subroots. Groups' trees start with ``=``, or are ``-`` for null.
TOP_TREE = ""

PARENT = ["up_tree", "up_level", "up_spot", "up_place"]


def as_hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def joined(level: Column, size: Column) -> Column:
    """The level above: each run of digests becomes one. A level that is a whole tree of one stays."""
    run = lambda i: F.array_join(F.transform(F.slice(level, i * ARITY + 1, ARITY), as_hex), "")
    above = F.transform(F.sequence(F.lit(0), F.ceil(F.size(level) / ARITY).cast("int") - 1),
                        lambda i: F.unhex(F.sha2(run(i).cast("binary"), 256)))
    return F.when(size > 1, above).otherwise(level)


def number(rows: DataFrame, order: list[str], tables: WorkTables) -> DataFrame:
    """Add ``row`` (unique), ``spot`` (0-based place within the tree) and ``size`` (rows of the tree).

    Ranges of ``tree`` and ``order`` spread a large tree over many partitions; a table with
    one row per partition and tree shifts the places counted within each partition.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = tables.put(rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
                        .withColumn("row", F.monotonically_increasing_id())
                        .withColumn("part", F.shiftright("row", 33)))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = tables.put(
        ranged.groupBy("part", "tree").agg(F.min("row").alias("first"), F.count("*").alias("n"))
        .select("part", "tree", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                F.sum("n").over(tree).alias("size")))
    return ranged.join(runs, ["part", "tree"]).withColumn("spot", F.col("row") + F.col("shift")).drop("part", "shift")


def grow(nodes: DataFrame, base: int, tables: WorkTables) -> list[DataFrame]:
    """All stored levels above ``nodes``, numbered from ``base + 1``; each tree ends with a level of one node.

    ``below0`` has the digests right below a node, ``below1`` the level above them, and so on;
    ``runs`` is the number of digests that the whole tree has at the lowest of these levels.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels, below = [], nodes
    while largest > 1:
        largest = -(-largest // BLOCK)
        above = below.where("size > 1").groupBy("tree", F.floor(F.col("spot") / BLOCK).alias("spot"), F.col("size").alias("runs")).agg(
            F.sort_array(F.collect_list(F.struct("spot", "digest")))["digest"].alias("below0"))
        for i in range(LEVELS):
            above = above.withColumn(f"below{i + 1}", joined(F.col(f"below{i}"), F.ceil(F.col("runs") / ARITY ** i)))
        below = tables.put(above.withColumn("digest", F.col(f"below{LEVELS}")[0]).drop(f"below{LEVELS}")
                           .withColumn("size", F.ceil(F.col("runs") / BLOCK)).withColumn("level", F.lit(base + len(levels) + 1)))
        levels.append(below)
    return levels


def link(nodes: DataFrame, subroots: DataFrame | None, top_level: int) -> DataFrame:
    """Add each node's parent and its place under it; subroots hang in the top tree, the root nowhere."""
    inner = nodes.where("size > 1").select(
        "*", F.col("tree").alias("up_tree"), (F.col("level") + 1).alias("up_level"),
        F.floor(F.col("spot") / BLOCK).alias("up_spot"), F.pmod("spot", F.lit(BLOCK)).cast("int").alias("up_place"))
    if subroots is None:
        ends = nodes.where("size = 1").select("*", *[F.lit(None).cast(inner.schema[c].dataType).alias(c) for c in PARENT])
        return inner.unionByName(ends)
    spots = subroots.select("tree", F.col("spot").alias("rank"), F.col("size").alias("ranks"))
    ranked = nodes.where("size = 1").join(spots, "tree")
    up = F.when(F.col("ranks") > 1, F.struct(
        F.lit(TOP_TREE).alias("up_tree"), F.lit(top_level + 1).alias("up_level"),
        F.floor(F.col("rank") / BLOCK).alias("up_spot"), F.pmod("rank", F.lit(BLOCK)).cast("int").alias("up_place")))
    return inner.unionByName(ranked.withColumn("up", up).select(*nodes.columns, *[F.col(f"up.{c}") for c in PARENT]))


def fold(source: str, level: int) -> str:
    """SQL that folds the digests of ``source`` with their siblings at one level of their nodes."""
    sibling = lambda i: f"coalesce(get(below{level}, place - place % {ARITY} + {i}), X'')"
    mine = ", ".join(f"IF(place % {ARITY} = {i}, folded, {sibling(i)})" for i in range(ARITY))
    others = ", ".join(f"IF(place % {ARITY} = {i}, X'', {sibling(i)})" for i in range(ARITY))
    more = f"runs > {ARITY ** level}"
    return f"""SELECT * EXCEPT (place, folded, siblings), CAST(floor(place / {ARITY}) AS INT) AS place,
        IF({more}, unhex(sha2(CAST(lower(hex(concat({mine}))) AS BINARY), 256)), folded) AS folded,
        IF({more}, concat(siblings, {others}), siblings) AS siblings FROM ({source})"""


def climb(starts: DataFrame, nodes: DataFrame, small: bool) -> DataFrame:
    """From each start up to the last of ``nodes``: a row per node, with the siblings met and the digest so far."""
    step = f"""SELECT {'/*+ BROADCAST(n) */' if small else ''} c.row, c.step + 1 AS step, c.up_place AS place, c.folded,
            X'' AS siblings, n.* FROM climb c JOIN {{nodes}} n ON n.tree = c.up_tree AND n.level = c.up_level AND n.spot = c.up_spot"""
    for level in range(LEVELS):
        step = fold(step, level)
    return starts.sparkSession.sql(f"""
        WITH RECURSIVE climb AS (
            SELECT row, step, up_tree, up_level, up_spot, up_place, folded, siblings FROM {{starts}}
            UNION ALL
            SELECT row, step, up_tree, up_level, up_spot, up_place, folded, siblings FROM ({step}))
        SELECT * FROM climb""", starts=starts, nodes=nodes)


def verify(rows: DataFrame, fields: list[str], received: dict[str, str], key: str = "doc_id", group: str = "source",
           top_nodes: int = TOP_NODES) -> DataFrame:
    """Build the manifest of ``rows`` and check against it the values that came back.

    ``fields`` make up a leaf; ``received`` names, for some of them, the column with the
    value as read back. One result row per input row: the key, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (digest of all siblings on the way up), ``folded_root`` (the root as it
    follows from the received values) and ``verified``.

    Null fields have an encoding of their own, and rows without a group form a group. Rows
    with equal keys are all leaves, ordered by digest. Other columns are ignored. An empty
    table gives no rows. Texts of any length are digested whole.
    """
    spark = prepare(rows.sparkSession)
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    tables = WorkTables(spark, "merkle")
    leaves = tables.put(rows.select(
        F.col(key).alias("key"), group_name(F.col(group)).alias("tree"),
        row_digest([F.col(f) for f in fields]).alias("digest"),
        row_digest([F.col(received.get(f, f)) for f in fields]).alias("folded")))
    numbered = tables.put(number(leaves, ["key", "digest"], tables).withColumn("level", F.lit(0)))

    levels = grow(numbered, 0, tables)
    columns = ["tree", "level", "spot", "size", "digest"]
    tops = reduce(DataFrame.unionByName, [t.where("size = 1").select("tree", "digest") for t in [numbered, *levels]])
    subroots = tables.put(number(tops.withColumnsRenamed({"tree": "group"}).withColumn("tree", F.lit(TOP_TREE)),
                                 ["group"], tables))
    top = grow(subroots, len(levels), tables)
    named = subroots.select(F.col("group").alias("tree"), "spot", "size", F.col("digest").alias("subroot"))
    root = (top[-1] if top else subroots).select("digest").first()

    starts = (link(numbered.select("row", "folded", *columns), named, len(levels))
              .select("row", F.lit(0).alias("step"), *PARENT, "folded", F.lit(b"").alias("siblings")))
    inner = [link(t, named, len(levels)) for t in levels] + [link(t, None, 0) for t in top]
    steps = starts
    if inner:
        nodes = tables.put(reduce(DataFrame.unionByName, inner))
        counts, upper, split = sorted(nodes.groupBy("level").count().collect(), reverse=True), 0, len(levels) + len(top) + 1
        for level, count in counts:
            upper += count
            if upper > top_nodes:
                break
            split = level
        if split > 1:
            lower = tables.put(climb(starts, nodes.where(F.col("level") < split), small=False))
            # The last step of a row in the lower levels is where it enters the upper ones.
            steps, starts = lower.where(F.col("up_level") < split), lower.where(
                (F.col("up_level") >= split) | F.col("up_level").isNull())
            steps = steps.unionByName(climb(starts, nodes.where(F.col("level") >= split), small=True))
        else:
            steps = climb(starts, nodes, small=True)
    folds = steps.groupBy("row").agg(F.max_by("folded", "step").alias("folded_root"),
                                     F.sort_array(F.collect_list(F.struct("step", "siblings"))).alias("path"))
    proof = F.array_join(F.transform("path", lambda s: as_hex(s["siblings"])), "")
    whole = F.lit(root[0] if root else None).cast("binary")
    return (numbered.select("row", "key", "tree", "digest").join(folds, "row").join(named.select("tree", "subroot"), "tree")
            .select(F.col("key").alias(key), as_hex(F.col("digest")).alias("leaf"), as_hex(F.col("subroot")).alias("subroot"),
                    as_hex(whole).alias("root"), F.sha2(proof.cast("binary"), 256).alias("proof_sha256"),
                    as_hex(F.col("folded_root")).alias("folded_root"), (F.col("folded_root") == whole).alias("verified")))
