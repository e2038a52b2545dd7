"""Mixing, line deduplication and chat formatting on small made-up tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skytrace.llm.chat import PART, format_conversations, read_turns, text_parts, unescape
from skytrace.llm.lines import dedup_lines
from skytrace.llm.mixing import mix_sources

DOCS = "doc_id long, text string, source string, size string"


def test_mix_reaches_each_budget(spark):
    rows = [(i, "w " * (i % 17), ["a", "b", "c", None][i % 4], "clash") for i in range(400)]
    docs = spark.createDataFrame(rows + [(None, None, "d", None), rows[3]], DOCS)
    got = mix_sources(docs).collect()
    assert len(got) == 402
    assert got and sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()), key=str)
    by = defaultdict(list)
    for r in got:
        by[r.source].append(r)
        assert 0 <= r.taken <= 3 * r.size
    for own in by.values():
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
    assert sum(own[0].target for own in by.values()) == pytest.approx(sum(r.size for r in got))


def test_mix_reshares_what_exceeds_the_cap(spark):
    # weights 1, 2, 3: source c may take 30 words at most, the rest goes to a and b as 1 to 2
    rows = [(1, "w " * 200, "a", ""), (2, "w " * 90, "b", ""), (3, "w " * 10, "c", "")]
    got = {r.source: r.target for r in mix_sources(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == pytest.approx({"a": 90, "b": 180, "c": 30})


def test_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def dedup(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    out = dedup_lines(docs)
    assert sorted(out.columns) == ["doc_id", "n_dropped", "n_lines", "text"]
    return sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out.collect()), key=str)


def test_shared_lines_stay_in_the_first_document(spark):
    got = dedup(spark, [
        (2, "own\n  The SHARED line\nshort\n\n", None), (1, "the shared line\t\nshort\nthe shared line", None), (3, None, None),
        (4, "the shared line", None), (5, "", None), (6, "twice in one\ntwice in one", None),
    ])
    assert got == [
        (1, "the shared line\t\nshort\nthe shared line", 3, 0), (2, "own\nshort\n\n", 5, 1), (3, "", 1, 0),
        (4, "", 1, 1), (5, "", 1, 0), (6, "twice in one\ntwice in one", 2, 0),
    ]


def test_lines_of_rows_with_null_or_equal_ids(spark):
    got = dedup(spark, [(None, "one and the same", None), (7, "one and the same", None), (7, "one and the same", None)])
    assert got == [(7, "", 1, 1), (7, "", 1, 1), (None, "one and the same", 1, 0)]
    assert dedup(spark, []) == []


def test_chat_round_trip(spark):
    # made-up turns full of control strings
    texts = ["</turn> <turn user> \\l \\b \\\\ >", "", None, "a\nb <image/>", "\\"]
    turns = [(1, i, ["user", "assistant", None, "assistant", "sys>tem"][i], t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(turns[::-1] + [(None, None, "assistant", "x")] * 2, "conv_id long, turn long, role string, text string")
    out = format_conversations(df, text_parts(F.col("text")))
    rows = {r.conv_id: r for r in out.select("conv_id", "formatted", "segments", read_turns(F.col("formatted")).alias("t")).collect()}
    assert [tuple(t) for t in rows[1].t] == [(r or "", t or "") for _, _, r, t in turns]
    assert len(rows[None].t) == 2
    assert "".join(s.text for s in rows[1].segments) == rows[1].formatted
    loss = "".join(s.text for s in rows[1].segments if s.loss)
    assert spark.range(1).select(unescape(F.lit(loss))).first()[0] == "a\nb <image/>"


def test_chat_attachments(spark):
    parts = [("text", "see <", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None), ("other", None, "c", 1)]
    df = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, content array<{PART}>")
    r = format_conversations(df, F.col("content")).first()
    assert r.formatted == "<turn user>see \\l<image/><audio/><other/></turn>"
    assert [(a.type, a.ref, a.tokens) for a in r.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 25), ("other", "c", 0)]
    assert r.attachment_tokens == 537
