"""Fill-in-the-middle texts against a plain version that cuts and joins strings."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from skytrace.llm import infill
from skytrace.llm.infill import fill_in_middle, restored

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def plain_version(key, text):
    units = UNIT.findall(text or "")
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text or ""
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_same_texts_as_a_plain_version(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(["ab", "C", " ", "\n", "é", "日本", "\U0001f600", "<", "S>", "7"], k=rng.randint(1, 40))) for _ in range(300)]
    texts += ["", None, "one", "a <P> b", "<M>", "<S", "word " * 40_000, "é" * 3000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(7, texts[7], "clash"), (None, "some text", None)]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string"))
    got = made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    expected = [(i, *plain_version("" if i is None else i, t), t or "") for i, t, _ in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(made.select("doc_id", F.col("output").alias("text")).limit(0)).count() == 0


def test_units_of_a_text_in_blocks(monkeypatch):
    text = "ab cdé fghij日本 k  lmnopqrstuvwxyzé" * 3
    monkeypatch.setattr(infill, "BLOCK", 7)
    units = infill.Units(text.encode())
    expected = [m.start() for m in UNIT.finditer(text)] + [len(text)]
    assert len(units) == len(expected) - 1
    assert [units.offset(k) for k in range(len(expected))] == [len(text[:i].encode()) for i in expected]
