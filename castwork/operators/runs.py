"""Telling the polls of a snapshot table apart by the pauses between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def run_starts(captures: DataFrame, pause_seconds: int = 10) -> DataFrame:
    """Each distinct ``captured_at`` with ``run_start``, the first capture of its run.

    A capture more than the pause after the one before it starts a run. Times are
    compared within a date first; one row per date then carries the last capture and
    the last start on to later dates, so no task holds all times.
    """
    times = captures.select("captured_at", F.to_date("captured_at").alias("day")).distinct()
    within = Window.partitionBy("day").orderBy("captured_at")
    later = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = times.groupBy("day").agg(F.max("captured_at").alias("last"))
    before = days.select("day", F.max("last").over(later).alias("last_before"))
    pause = F.make_dt_interval(secs=F.lit(pause_seconds))
    previous = F.coalesce("previous", "last_before")
    marked = (
        times.withColumn("previous", F.lag("captured_at").over(within)).join(before, "day")
        .withColumn("start", F.when(previous.isNull() | (F.col("captured_at") - previous > pause), F.col("captured_at")))
        .withColumn("local_start", F.max("start").over(within))
    )
    carried = marked.groupBy("day").agg(F.max("start").alias("start")).select("day", F.max("start").over(later).alias("start_before"))
    return marked.drop("start").join(carried, "day").select("captured_at", F.coalesce("local_start", "start_before").alias("run_start"))
