"""Rendezvous sharding: each record goes to the shard that wins a hash contest for its key.

Every shard draws one number per key; the lowest ``-ln(u) / weight`` wins. A new
shard only takes the keys it wins, so no record moves between old shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import WorkTables, free_name, prepare

#: Bytes that a record takes besides its text.
RECORD_OVERHEAD = 16


def key_hash(key: str, text: str) -> Column:
    """64-bit hash of a record's key. Records without a key use their text, so they spread too."""
    return F.when(F.col(key).isNotNull(), F.xxhash64(F.col(key).cast("string"))).otherwise(
        F.xxhash64(F.coalesce(F.col(text), F.lit("")), F.lit(1)))


def draw(hashed: Column, shard: Column, weight: Column) -> Column:
    """(cost, shard) of one shard's draw; the smallest wins. Costs are exponential variates."""
    bits = F.shiftrightunsigned(F.xxhash64(hashed, shard), 11)
    return F.struct((-F.ln((bits + 0.5) / float(1 << 53)) / weight).alias("cost"), shard.alias("shard"))


def best_draw(hashed: Column, weights: list[float]) -> Column:
    table = F.array(*[F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("w")) for i, w in enumerate(weights)])
    return F.array_min(F.transform(table, lambda s: draw(hashed, s["id"], s["w"])))


def assign_shards(docs: DataFrame, weights: list[float], key: str = "doc_id", text: str = "text",
                  shard: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row; ``weights`` has one positive weight per shard.

    Rows with equal keys share a shard. An existing column of the same name is kept
    and the new one gets a trailing underscore.
    """
    return docs.withColumn(free_name(docs.columns, shard), best_draw(key_hash(key, text), weights)["shard"])


def write_shards(docs: DataFrame, path: str, weights: list[float], key: str = "doc_id",
                 text: str = "text") -> None:
    """Write whole records as Parquet, one folder per shard."""
    name = free_name(docs.columns, "shard")
    assign_shards(docs, weights, key, text, name).write.partitionBy(name).parquet(path)


def shard_manifest(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per record: its size, checksum, shard, place in the shard, and shard once one more is added.

    Slots count from 0 without gaps in each shard. They are numbered within each
    part of the written manifest, then shifted by the rows of earlier parts, so no
    task handles a whole shard. A null text has size 16 and checksum 0; repeated
    rows each get a slot; an empty table gives no rows.
    """
    spark = prepare(docs.sparkSession)
    tables = WorkTables(spark, "manifest")
    hashed = key_hash(key, text)
    rows = tables.put(
        docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), hashed.alias("hashed"))
        .select("doc_id",
                (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_OVERHEAD).cast("long").alias("size"),
                F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                best_draw(F.col("hashed"), [1.0] * shards).alias("best"),
                draw(F.col("hashed"), F.lit(shards), F.lit(1.0)).alias("extra"),
                F.monotonically_increasing_id().alias("row"))
        .select("doc_id", "size", "text_crc32", F.col("best.shard").alias("shard"),
                F.least("best", "extra")["shard"].alias("grown_shard"), "row",
                F.shiftright("row", 33).alias("part")))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tables.put(
        rows.groupBy("shard", "part").count()
        .select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return (rows.withColumn("place", place).join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("before") + F.col("place")).cast("long").alias("slot"), "grown_shard"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over 40 shards of equal weight."""
    return shard_manifest(spark.read.parquet(f"{tables_dir}/documents.parquet"), shards=40)
