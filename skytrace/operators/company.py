"""Who else was in the air: interference episodes compared with what other aircraft saw meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.columns import aircraft_id, floor_divide
from skytrace.operators.episodes import HOUR_MS
from skytrace.operators.running import running

#: Length of the time slots by which episodes meet the aircraft that join them.
SLOT_MS = 10_000


def shared_interference(windows: DataFrame, episodes: DataFrame, window_ms: int = 100) -> DataFrame:
    """Count, for each episode, the other aircraft with a window in it, and those with a spike in it.

    An aircraft is in an episode if it has a window at the episode's first instant, or if its first window
    after that instant comes before the end. The former are counts by instant. Only windows that follow a
    pause can be the latter, so steady flights are never paired with each other's episodes.
    Spellings of a flight id that differ in ASCII case or in blanks around it are one aircraft. Windows
    without a flight id belong to no aircraft; episodes without one keep their row.
    """
    at, spike = F.col("_at"), F.col("_spike")
    seen = windows.where("flight_id is not null").groupBy(
        aircraft_id("flight_id").alias("_aircraft"), F.unix_millis("window_start").alias("_at")
    ).agg(F.coalesce(F.max("emi_spike"), F.lit(False)).alias("_spike"))
    seen = running(seen, "_aircraft", "_at", HOUR_MS, before={"_last": at, "_last_spike": F.when(spike, at)})

    def after_pause(last: str):
        return F.col(last).isNull() | (at - F.col(last) > window_ms)

    present = seen.groupBy("_at").agg(F.count("*").alias("_active"), F.count_if("_spike").alias("_hit"))
    joining = seen.where(after_pause("_last") | (spike & after_pause("_last_spike"))).select(
        "_at", "_last", "_spike", "_last_spike", floor_divide("_at", SLOT_MS).alias("_slot")
    )

    start, end = F.unix_millis("episode_start"), F.unix_millis("episode_end")
    cols = ["flight_id", "episode_start", "episode_end", "emi_peak"]
    slots = F.sequence(F.floor(start / SLOT_MS), F.floor((end - 1) / SLOT_MS))
    spread = episodes.select(*cols, start.alias("_start"), end.alias("_end"), F.explode(slots).alias("_in_slot"))
    meets = (F.col("_in_slot") == F.col("_slot")) & (at > F.col("_start")) & (at < F.col("_end"))

    def new(last: str):
        return F.col("_at").isNotNull() & (F.col(last).isNull() | (F.col(last) < F.col("_start")))

    joined = spread.join(joining, meets, "left").groupBy(*cols, "_start").agg(
        F.count_if(new("_last")).alias("_joined"), F.count_if(spike & new("_last_spike")).alias("_joined_hit")
    )
    # the aircraft itself is there at its episode's first instant, with a spike
    itself = F.when(F.col("flight_id").isNull(), 0).otherwise(1)
    count = lambda there, later: (F.coalesce(there, F.lit(0)) + F.col(later) - itself).cast("bigint")
    return joined.join(present, F.col("_start") == F.col("_at"), "left").select(
        *cols, count("_active", "_joined").alias("others_active"), count("_hit", "_joined_hit").alias("others_hit")
    )
