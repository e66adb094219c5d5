"""Logistic regression on a bounded, repeatable sample of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.common import WorkTables


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str,
                    per_class: int) -> DataFrame:
    """About ``per_class`` labelled texts of each class, chosen by a hash of their key, as ``text, label, weight``.

    A row's weight is the number of labelled texts it stands for, so that a fit sees the
    classes in their real proportion, however large the table is.
    Repeated label rows count once. Rows whose labels contradict each other are left out.
    The chosen keys are written first: their number is bounded, so Spark sees a small table
    and sends it to the texts instead of shuffling all texts.
    """
    clear = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col(key).alias("key")).agg(F.min(label).alias("label"), F.max(label).alias("most"))
             .where("label = most").select("key", F.col("label").cast("int").alias("label")))
    sizes = {r[0]: r[1] for r in clear.groupBy("label").count().collect()}
    if not sizes:
        return docs.select(F.col(text).alias("text"), F.lit(0).alias("label"), F.lit(1.0).alias("weight")).limit(0)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_class / n))])
    draw = F.pmod(F.xxhash64(F.col("key"), F.lit("fit")), F.lit(1_000_000)) / 1e6
    chosen = WorkTables(docs.sparkSession, "labelled").put(
        clear.where(draw < share[F.col("label")]).withColumn("weight", 1 / share[F.col("label")]).coalesce(1))
    return (docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
            .join(chosen, "key").select("text", "label", "weight"))


def fit_logistic(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float = 1.0,
                 rounds: int = 30) -> np.ndarray:
    """Weights with the intercept last, by Newton steps on the penalised likelihood.

    Each row counts as ``counts`` equal texts.
    """
    x = np.hstack([features, np.ones((len(features), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-9),
                               x.T @ (counts * (labels - p)) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w
