"""Aircraft that share an interference episode, against a plain count over made-up windows."""

import random

from pyspark.sql import functions as F

from skytrace.operators.company import shared_interference
from skytrace.operators.episodes import emi_episodes
from tests.helpers import T0


def test_shared_interference_equals_plain_count(spark):
    rng = random.Random(3)
    rows = []
    for flight in ["A", "a ", "B", "C", "D", None, " "]:
        for i in range(400):
            if rng.random() < (0.9 if flight in ("A", "B") else 0.05):
                rows.append((flight, T0 + i * 100, rng.choice([True, False, False, None]) if i % 60 < 12 else False))
    df = spark.createDataFrame(rows, "flight_id string, ms long, emi_spike boolean").select(
        "flight_id", F.timestamp_millis("ms").alias("window_start"), F.timestamp_millis(F.col("ms") + 100).alias("window_end"),
        F.lit(1.0).alias("emi_max"), "emi_spike", F.lit(False).alias("perf_anomaly"),
    )
    one = lambda f: None if f is None else f.strip(" ").upper()
    got = shared_interference(df, emi_episodes(df)).withColumns(
        {"a": F.unix_millis("episode_start"), "b": F.unix_millis("episode_end")}).collect()
    assert len(got) == emi_episodes(df).count() > 10
    for r in got:
        near = [(one(f), hit) for f, ms, hit in rows if f is not None and r.a <= ms < r.b and one(f) != one(r.flight_id)]
        assert (r.others_active, r.others_hit) == (len({f for f, _ in near}), len({f for f, hit in near if hit}))
    assert any(r.others_hit < r.others_active for r in got)
    assert shared_interference(df.limit(0), emi_episodes(df.limit(0))).count() == 0
