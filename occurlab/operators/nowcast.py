"""Monthly counts corrected for reports still to come.

How late events are reported is learnt from those already reported. A recent event can only have been
reported with a short delay, so the share reported within d days is built up backwards, one delay at a
time, from the events old enough to have shown that delay. Everything after the first two groupings
works on one row a day, whatever the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from occurlab.session import materialize


def expected_counts(events: DataFrame) -> DataFrame:
    """``(month_end, reported, expected)`` per month of ``date`` from events with ``age`` (days from the
    event to the cutoff) and ``delay`` (days from the event to its report, at most the age).

    ``expected`` counts each event as one divided by the share of events of its age that are reported by
    now; it is null where no event of that age could have been reported yet."""
    events = materialize(events.groupBy("date", "age", "delay").agg(F.count(F.lit(1)).alias("n")))
    days = events.select(F.inline(F.array(
        F.struct(F.col("delay").alias("day"), F.col("n").alias("delayed"), F.lit(0).alias("aged")),
        F.struct(F.col("age").alias("day"), F.lit(0).alias("delayed"), F.col("n").alias("aged")))))
    days = days.groupBy("day").agg(F.sum("delayed").alias("delayed"), F.sum("aged").alias("aged"))
    # One row a day, so one task can hold them.
    up = Window.orderBy("day")
    # Events with a delay of at most this day, less those not yet this old.
    able = (F.sum("delayed").over(up.rowsBetween(Window.unboundedPreceding, 0))
            - F.coalesce(F.sum("aged").over(up.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    steps = days.withColumn("step", F.when(F.col("delayed") > 0, 1 - F.col("delayed") / able).otherwise(1.0))
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    shares = steps.withColumn("share", F.coalesce(F.product("step").over(later), F.lit(1.0)))
    months = events.join(shares.select(F.col("day").alias("age"), "share"), "age")
    unknown = F.max((F.col("share") <= 0).cast("int")) > 0
    return months.groupBy(F.last_day("date").alias("month_end")).agg(
        F.sum("n").alias("reported"), F.when(~unknown, F.sum(F.try_divide(F.col("n"), F.col("share")))).alias("expected"))
