"""Document quality by hierarchical empirical Bayes.

A classifier gives each text its own evidence. Texts of one host, and of one path on
that host, share a posterior: grouped sums of the evidence, shrunk toward the level
above by a prior strength estimated from how much hosts really differ. A site with few
texts stays near the global rate. A text's final probability combines its own evidence
with its path's posterior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import WorkTables, add_columns, free_name, prepare, raw_texts
from fleetcast.llm.labelled import fit_logistic, labelled_sample

#: About this many labelled texts of each class teach the classifier.
FIT_TEXTS = 4000
#: Texts of at least this quality are kept.
THRESHOLD = 0.5
#: Bounds of a text's own probability, so that no text settles a site alone.
CLIP = 1e-4

#: Byte classes: 0 letter or high byte, 1 capital, 2 digit, 3 white space, 4 sentence mark, 5 other symbol.
CLASSES = np.full(256, 5, np.uint8)
CLASSES[[*range(97, 123), *range(128, 256)]] = 0
CLASSES[65:91] = 1
CLASSES[48:58] = 2
CLASSES[[9, 10, 11, 12, 13, 32]] = 3
CLASSES[[ord(c) for c in ".,;:'\"-()"]] = 4


def describe(text: bytes) -> list[float]:
    """Shares of byte classes, and how much words and lines repeat."""
    if not text:
        return [0.0] * 10
    shares = np.bincount(CLASSES[np.frombuffer(text, np.uint8)], minlength=6) / len(text)
    words = text.lower().split()
    n = max(1, len(words))
    doubled = sum(map(bytes.__eq__, words, words[1:])) / n
    lines = text.split(b"\n")
    distinct = len(set(words)) / n
    marks = text.count(b"!") + text.count(b"?")
    return [shares[1], shares[2], shares[4], shares[5], min(1.0, marks / n), doubled, distinct ** 2 * min(1, n / 50),
            1 - len(set(lines)) / len(lines), min(len(text) / n, 20) / 20, min(np.log1p(n) / 10, 1.0)]


def expand(features: np.ndarray) -> np.ndarray:
    """Each share with its square root, so that small shares count as well."""
    return np.hstack([features, np.sqrt(features)])


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "quality") -> np.ndarray:
    """Classifier weights from a bounded sample; without both classes, every text is rated good."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [describe(x) for x in raw_texts(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1), batch.column(2)],
                                             names=["x", "y", "n"])

    rows = labelled_sample(docs, labels, label, key, text, FIT_TEXTS).mapInArrow(
        run, "x array<double>, y int, n double").collect()
    truth = np.array([r["y"] for r in rows])
    if len(set(truth.tolist())) < 2:
        return np.array([0.0] * 20 + [4.0])
    weights = fit_logistic(expand(np.array([r["x"] for r in rows])), truth, np.array([r["n"] for r in rows]), penalty=0.1)
    return weights


def own_evidence(docs: DataFrame, weights: np.ndarray, text: str, name: str) -> DataFrame:
    """``docs`` with the probability that each text is good by itself."""
    def make():
        def work(column: pa.Array) -> list[pa.Array]:
            x = expand(np.array([describe(t) for t in raw_texts(column)], float).reshape(-1, 10))
            odds = np.clip(x @ weights[:-1] + weights[-1], -30, 30)
            return [pa.array(np.clip(1 / (1 + np.exp(-odds)), CLIP, 1 - CLIP))]

        return work

    return add_columns(docs, text, f"`{name}` double", make)


def site_rates(scored: DataFrame, host: str, path: str, own: str, tables: WorkTables) -> DataFrame:
    """Posterior share of good texts for each ``host`` and ``path``, shrunk level by level.

    The prior strength k follows from the spread of host rates by the method of moments:
    large when hosts are alike. Returns ``host, path, site_rate, global_rate``.
    """
    paths = tables.put(scored.groupBy(F.col(host).alias("host"), F.col(path).alias("path"))
                       .agg(F.count("*").alias("n"), F.sum(own).alias("good")))
    hosts = tables.put(paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good")))
    total = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_good").alias("good"), F.count("*").alias("sites"),
                      F.sum(F.col("host_good") ** 2 / F.col("host_n")).alias("squares"),
                      F.sum(F.col("host_n") ** 2).alias("n2")).first()
    n = total["n"] or 1
    rate = min(max((total["good"] or 0.0) / n, CLIP), 1 - CLIP)
    noise = rate * (1 - rate)
    spread = (total["squares"] or 0.0) - n * rate ** 2 - (total["sites"] - 1) * noise
    between = max(spread / max(n - (total["n2"] or 0) / n, 1e-9), 1e-6)
    strength = max(noise / between - 1, 1.0)
    host_rate = (F.col("host_good") + strength * rate) / (F.col("host_n") + strength)
    return tables.put(paths.join(hosts, paths["host"].eqNullSafe(hosts["host"])).select(
        paths["host"], "path", ((F.col("good") + strength * host_rate) / (F.col("n") + strength)).alias("site_rate"),
        F.lit(rate).alias("global_rate")))


def log_odds(p: Column) -> Column:
    return F.ln(p / (1 - p))


def rate_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                 key: str = "doc_id", text: str = "text", quality: str = "quality",
                 keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` (default: all) and each row's quality from 0 to 1.

    ``host`` and ``path`` name two columns that place a text on a site, such as its host
    and its section; null is a site of its own. An empty text has only its site's
    evidence and the classifier's view of empty texts. An empty table gives no rows.
    """
    spark = prepare(docs.sparkSession)
    tables = WorkTables(spark, "quality")
    kept = keep or docs.columns
    own, name = free_name(docs.columns, "own_quality"), free_name(docs.columns, quality)
    scored = own_evidence(docs.select(*dict.fromkeys([*kept, host, path, text])), learn(docs, labels, key, text), text, own)
    # Texts are read twice rather than written again: their evidence is cheap to compute.
    slim = tables.put(scored.select(*dict.fromkeys([*(c for c in kept if c != text), host, path]), own))
    sites = site_rates(slim, host, path, own, tables)
    scored = scored if text in kept else slim
    site_host, site_path = free_name(docs.columns, "site_host"), free_name(docs.columns, "site_path")
    sites = sites.withColumnsRenamed({"host": site_host, "path": site_path,
                                      "site_rate": (rate := free_name(docs.columns, "site_rate")),
                                      "global_rate": (base := free_name(docs.columns, "global_rate"))})
    odds = log_odds(F.col(own)) + log_odds(F.col(rate)) - log_odds(F.col(base))
    on = F.col(host).eqNullSafe(F.col(site_host)) & F.col(path).eqNullSafe(F.col(site_path))
    return scored.join(sites, on).select(*kept, (1 / (1 + F.exp(-odds))).alias(name))


def drop_poor(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows of poor quality; columns stay the same."""
    name = free_name(docs.columns, "quality")
    return rate_quality(docs, labels, quality=name).where(F.col(name) >= threshold).drop(name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document and whether to keep it; a document's source is its host, its language the section."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rated = rate_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), keep=["doc_id"])
    return rated.withColumn("keep", F.col("quality") >= THRESHOLD)
