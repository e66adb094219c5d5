"""How well logged forecasts matched the readings that arrived afterwards, and which models wore out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.scaling import clip_unit, minmax, present
from fleetcast.operators.series import DEDUP_KEYS, chunked, number_rows, prefix_offsets
from fleetcast.schema import CHANNELS, KEY, MAPE_EPSILON, SEQ, TIME

ISSUE = [KEY, "model_version", "issued_at"]
#: A marker for an issue sorts after all readings of its instant.
AFTER_READINGS = 2**63 - 1


def count_readings(readings: DataFrame, issues: DataFrame) -> DataFrame:
    """Readings and issues in time order, each with ``reading_no``: the machine's readings up to and with it.

    Issues (``workspace_id, issued_at``) come back as rows without channel values and with
    ``is_issue``. The count runs over bounded chunks, so a busy machine spans many tasks.
    """
    known = issues.select(KEY).distinct()
    rows = (readings.select(*DEDUP_KEYS, *CHANNELS).join(known, KEY, "left_semi").dropDuplicates(DEDUP_KEYS)
            .withColumn("is_issue", F.lit(False)))
    markers = issues.select(KEY, F.col("issued_at").alias(TIME), F.lit(AFTER_READINGS).alias(SEQ),
                            *[F.lit(None).cast("double").alias(c) for c in CHANNELS], F.lit(True).alias("is_issue"))
    parts = chunked(number_rows(rows.unionByName(markers))).withColumn("_one", (~F.col("is_issue")).cast("long"))
    so_far = Window.partitionBy(KEY, "chunk").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    earlier = prefix_offsets(parts.groupBy(KEY, "chunk").agg(F.sum("_one").alias("_readings")), "_readings", "_before")
    counted = parts.withColumn("_run", F.sum("_one").over(so_far)).join(
        earlier.select(KEY, "chunk", "_before"), [KEY, "chunk"])
    return counted.select(KEY, TIME, *CHANNELS, "is_issue", (F.col("_before") + F.col("_run")).alias("reading_no"))


def issue_accuracy(history: DataFrame, readings: DataFrame) -> DataFrame:
    """Accuracy of each issue whose whole horizon has been observed: 100 less its mean percentage error.

    Step ``s`` is compared with the machine's ``s``-th reading after the issue, scaled by the
    issue's own bounds. Repeated forecast rows count once.
    """
    cells = history.dropDuplicates([*ISSUE, "step", "channel"])
    counted = count_readings(readings, cells.select(KEY, "issued_at").distinct())
    starts = counted.where("is_issue").select(KEY, F.col(TIME).alias("issued_at"), F.col("reading_no").alias("_start"))
    later = counted.where("NOT is_issue").select(KEY, "reading_no", *CHANNELS, F.lit(True).alias("_read"))
    rows = (cells.join(starts, [KEY, "issued_at"]).withColumn("reading_no", F.col("_start") + F.col("step"))
            .join(later, [KEY, "reading_no"], "left"))
    value = F.coalesce(*[F.when(F.col("channel") == c, F.col(c)) for c in CHANNELS])
    actual = present(clip_unit(minmax(value, F.col("lo"), F.col("hi"))))
    error = F.abs((actual - present(F.col("yhat_scaled"))) / (actual + F.lit(MAPE_EPSILON))) * 100
    channels = rows.groupBy(*ISSUE, "channel").agg(
        F.avg(error).alias("_mape"), F.max("step").alias("_last"), F.max(F.when(F.col("_read"), F.col("step"))).alias("_seen"))
    issues = channels.groupBy(*ISSUE).agg(F.avg("_mape").alias("_mape"), F.max("_last").alias("_last"),
                                          F.max("_seen").alias("_seen"))
    return issues.where("_seen = _last AND _mape IS NOT NULL").select(
        *ISSUE, F.greatest(F.lit(0.0), 100 - F.col("_mape")).alias("accuracy"))


def forecast_accuracy_drift(history: DataFrame, readings: DataFrame, window: int = 10, drop: float = 10.0) -> DataFrame:
    """Rolling accuracy of each model version, and whether it fell ``drop`` points below its start.

    The start is the rolling accuracy at the version's ``window``-th observed issue. The
    ranking holds one small row per issue of one machine and version.
    """
    version = Window.partitionBy(KEY, "model_version")
    ordered = version.orderBy("issued_at")
    rolling = (issue_accuracy(history, readings)
               .withColumn("rolling_accuracy", F.avg("accuracy").over(ordered.rowsBetween(1 - window, 0)))
               .withColumn("_n", F.row_number().over(ordered)))
    start = F.max(F.when(F.col("_n") == window, F.col("rolling_accuracy"))).over(
        ordered.rowsBetween(Window.unboundedPreceding, 0))
    worn = F.coalesce(F.col("rolling_accuracy") < start - F.lit(drop), F.lit(False))
    return rolling.select(*ISSUE, "accuracy", "rolling_accuracy", worn.alias("needs_retraining"))
