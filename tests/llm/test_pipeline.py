"""The corpus pipeline, stage by stage and as a whole, on small made-up tables."""

import random
import tempfile

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
# the last eight are named like columns that the operators add
COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "score string, lang_pred string, n_lines string, component_id string, edits string, size string, taken string, row string"
)
CLASH = ("s", "p", "l", "c", "e", "z", "t", "r")


def words(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))


def table(spark, rows):
    full = [(i, text, lang, source, len(text or ""), *CLASH) for i, text, lang, source in rows]
    return spark.createDataFrame(full, COLUMNS)


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp()
    item = (1, words("item", 20))
    spark.createDataFrame([item, (None, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    shared = "a line that two documents share"
    rows = [(i, words(i), "en", "ab"[i % 2]) for i in range(12)]
    rows += [
        (20, None, "en", "a"), (21, "", "en", None), (22, "12 + 30", None, "a"),
        (30, words(3) + " indeed", "en", "a"), (31, words(3), None, None),
        (40, words(40) + "\n" + shared, "en", "a"), (41, shared + "\n" + words(41), "en", "b"),
        (50, words(50) + " " + item[1].upper() + " " + words(51), "en", "b"), (60, "x", "en", None),
    ]
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    return path


def test_whole_pipeline(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    rows = {r.doc_id: r for r in out.collect()}
    assert len(rows) == out.count()
    # words of every source but the capped ones exceed their budgets, so the last stage may drop some
    assert set(rows) <= {*range(12), 40, 41, 60}
    assert 41 not in rows or rows[41].text == words(41) and rows[41].n_chars == len(words(41))
    assert all((r.score, r.lang_pred, r.n_lines, r.component_id, r.edits, r.row) == ("s", "p", "l", "c", "e", "r") for r in rows.values())
    assert all(0 < r.taken <= 3 * r.size for r in rows.values())


def test_what_each_filter_keeps(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda name: {r.doc_id for r in STAGES[name](spark, docs, folder).select("doc_id").collect()}
    every = {r.doc_id for r in docs.select("doc_id").collect()}
    assert every - ids("language") == {20, 21, 22}
    assert ids("lines") == every
    assert {31, 21} <= every - ids("near copies") <= {21, 30, 31}  # no words: 20 stands for 21
    assert every - ids("decontamination") == {50}


@pytest.mark.parametrize("name", STAGES)
def test_stage_on_odd_rows(spark, folder, name):
    nulls = (None, None, None, None)
    rows = [nulls, nulls, (1, words(1), None, None), (1, words(1), None, None), (2, "", "en", "a"), (3, words(3, 30_000), "en", "a")]
    docs = table(spark, rows)
    out = STAGES[name](spark, docs, folder)
    got = sorted((r.doc_id for r in out.collect() if r.doc_id is not None))
    # without words there is nothing to mix, and without a letter no language
    expected = {"language": [1, 1, 3], "near copies": [1, 2, 3], "mixture": [1, 1, 3]}.get(name, [1, 1, 2, 3])
    assert got == expected
    assert set(docs.columns) <= set(out.columns)
    assert STAGES[name](spark, docs.limit(0), folder).count() == 0


def test_documents_that_name_no_language_stay(spark, folder):
    docs = table(spark, [(1, words(1), None, "a"), (2, words(2), None, "b")])
    assert STAGES["language"](spark, docs, folder).count() == 2
