"""Interactions of filters against sets in plain Python."""

import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from skytrace.llm import filter_audit
from skytrace.llm.filter_audit import filter_interactions, text_faults


def plain_report(rows, filters, outcomes):
    """``rows``: part, set of names that hold for the document."""
    report = {}
    for part in {p or "" for p, _ in rows}:
        own = [(i, names) for i, (p, names) in enumerate(rows) if (p or "") == part]
        fails = {f: {i for i, names in own if f in names} for f in filters}
        shapley = dict.fromkeys(filters, 0)
        for order in permutations(filters):
            left = {i for i, _ in own}
            for step, f in enumerate(order, 1):
                removed = fails[f] & left
                left = left - removed
                shapley[f] += len(removed)
                alone = fails[f] - set().union(*(fails[g] for g in filters if g != f))
                lost = [len([i for i in removed if o in rows[i][1]]) for o in outcomes]
                report[part, "".join(order), step] = [len(left), len(removed), len(fails[f]) - len(removed), len(alone), *lost, f]
        # the sum over all orders is known only now
        for key, row in report.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    return {(*k, *v) for k, v in report.items()}


@pytest.mark.parametrize("parts", [["a", "b", None], ["a"] * 9 + [""]])
def test_every_order_of_the_filters(spark, parts):
    import random

    rng = random.Random(len(parts))
    names = ["x", "y", "z", "good"]
    rows = [(rng.choice(parts), {n for n in names if rng.random() < 0.4}) for _ in range(500)]
    table = [(p, rng.choice([i, 5, None]), *[True if n in s else rng.choice([False, None]) for n in names], "s") for i, (p, s) in enumerate(rows)]
    df = spark.createDataFrame(table, "source string, doc_id long, x boolean, y boolean, z boolean, good boolean, kept string")
    got = filter_interactions(df, names[:3], names[3:]).collect()
    assert len(got) == len({p or "" for p, _ in rows}) * 18
    assert set(map(tuple, got)) == plain_report(rows, names[:3], names[3:])
    assert filter_interactions(df.limit(0), names[:3]).count() == 0


def test_a_part_in_many_ranges(spark):
    df = spark.range(3000).select(
        F.lit("a").alias("source"), F.col("id").alias("doc_id"), (F.col("id") % 2 == 0).alias("x"), (F.col("id") % 3 == 0).alias("y")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert filter_audit.posting_lists(df.repartition(5), ["x", "y"], "source", "doc_id").count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = {(r.filter_order, r.step, r.kept, r.removed, r.shapley) for r in filter_interactions(df, ["x", "y"]).collect()}
    assert got == {("xy", 1, 1500, 1500, 2500), ("xy", 2, 1000, 500, 1500), ("yx", 1, 2000, 1000, 1500), ("yx", 2, 1000, 1000, 2500)}


def test_faults_of_texts(spark):
    word = r"[^\x20\x09-\x0D]+"
    texts = [None, "", "few words", "a b " * 100, " ".join(map(str, range(300))), "Aa " * 250, "WORD " * 201, "cost: 5$", "é" * 99 + "AB", "é" * 98 + "AB",
             " ".join(f"w{i % 101}" for i in range(201)), " ".join(f"w{i % 100}" for i in range(201)), "few words", "x\ty\x0b" * 150]
    rows = [(i, t, "s", "clash") for i, t in enumerate(texts)] + [(None, "few words", None, "clash"), (2, "few words", "s", "clash")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, A string")
    expected = []
    for i, t, source, _ in rows:
        t = t or ""
        words = re.findall(word, t)
        first = min((j for j, u, *_ in rows if j is not None and (u or "") == t), default=None)
        expected.append((
            source, i, len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
            bool(re.search("[#$%&*|]", t)), i is not None and i > first,
        ))
    assert sorted(map(tuple, text_faults(df).collect()), key=repr) == sorted(expected, key=repr)
