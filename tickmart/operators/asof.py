"""As-of join of a few timestamps per key against any number of events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, collect_set, lit, struct

from tickmart.functions.times import DAY_MS, floor_ms
from tickmart.operators.selection import broadcast_if_small


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    join_key: str,
    probe_ms: str,
    event_ms: str,
    payload_cols: Sequence[str],
) -> DataFrame:
    """Add an ``event`` struct with the latest event at or before each probe for the same key.

    Times are epoch milliseconds and the lookback is unbounded. Ties on event time are broken by
    ``payload_cols``. Probes with a null time or no matching event are kept with a null ``event``.

    The full event set is never sorted by key. Probe times split each day into intervals, and
    events are pre-aggregated to the latest per interval, so the final window processes only a
    key's probes and about one event per probe and day.
    """
    boundaries = probes.groupBy(join_key, floor_ms(probe_ms, DAY_MS).alias("_day")).agg(
        collect_set(probe_ms).alias("_cuts")
    )
    next_boundary = array_min(
        F.filter("_cuts", lambda boundary: boundary >= col(event_ms))
    )
    latest_per_interval = (
        events.withColumn("_day", floor_ms(event_ms, DAY_MS))
        .join(broadcast_if_small(boundaries), [join_key, "_day"], "left")
        .groupBy(
            join_key, coalesce(next_boundary, col("_day") + DAY_MS).alias(probe_ms)
        )
        .agg(F.max(struct(event_ms, *payload_cols)).alias("event"))
    )
    timeline = probes.withColumn("_is_probe", lit(True)).unionByName(
        latest_per_interval.withColumn("_is_probe", lit(False)),
        allowMissingColumns=True,
    )
    running_window = Window.partitionBy(join_key).orderBy(probe_ms, "_is_probe")
    return (
        timeline.withColumn("event", F.max("event").over(running_window))
        .where("_is_probe")
        .drop("_is_probe")
    )
