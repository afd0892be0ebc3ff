"""How many intervals overlap, found by a sweep over their ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_peaks(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """(day, intervals, peak, peak_time): how many ``intervals`` are open at some time
    of each UTC day, the most of them open in one second, and the first such second.

    Both ends belong to an interval.  Rows with a null end, or one before the
    start, are left out, and so are days on which nothing is open.  The changes
    are summed per second first.  Running totals per hour then start from the
    totals of the hours before, of which there are few, so neither a busy hour nor
    the whole time line is sorted in one task.
    """
    valid = intervals.where(F.col(start) <= F.col(end))
    changes = valid.select(F.explode(F.array(
        F.struct(F.date_trunc("second", start).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct((F.date_trunc("second", end) + F.expr("INTERVAL 1 SECOND")).alias("at"), F.lit(-1).alias("change"),
                 F.lit(0).alias("started"))))
        .alias("c")).select("c.*")
    # A day begins with what is still open from the day before.
    days = valid.agg(F.min(F.to_date(start)).alias("a"), F.max(F.to_date(end)).alias("b")).where("a IS NOT NULL") \
        .select(F.explode(F.sequence("a", "b")).alias("day")) \
        .select(F.col("day").cast("timestamp").alias("at"), F.lit(0).alias("change"), F.lit(0).alias("started"))
    seconds = changes.unionByName(days).groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started")) \
        .withColumn("hour", F.date_trunc("hour", "at"))
    hours = seconds.groupBy("hour").agg(F.sum("change").alias("total"))
    before = hours.select("hour", (F.sum("total").over(Window.orderBy("hour")) - F.col("total")).alias("before"))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    opened = seconds.withColumn("running", running).join(before, "hour") \
        .select("at", "started", (F.col("running") + F.col("before")).alias("n"))
    best = F.max(F.struct("n", (-F.unix_seconds("at")).alias("early"))).alias("best")
    # Open on a day: those open in its first second, and those that start later.
    met = F.sum(F.when(F.col("at") == F.date_trunc("day", "at"), F.col("n")).otherwise(F.col("started")))
    return opened.groupBy(F.to_date("at").alias("day")).agg(best, met.alias("intervals")).where("best.n > 0") \
        .select("day", "intervals", F.col("best.n").alias("peak"), F.timestamp_seconds(-F.col("best.early")).alias("peak_time"))
