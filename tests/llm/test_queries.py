"""The corpus queries on a small made-up table: columns, types and digests against plain Python."""

import hashlib
import re
import tempfile
import zlib
from collections import Counter
from math import log10

import pytest

from skytrace.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    "The quick brown fox. <P> is a mark", "one two three four\nfive six  seven", None, "", "été à la plage, 日本 {}".format("mot " * 300),
    "SHOUTING TEXT WITH $IGNS", "one two three four\nfive six  seven", "a b c d e f g h i j k l m n o p", *(f"word{i} and word{i % 5}" for i in range(30)),
]
SOURCES = ["web", "books", None]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp()
    rows = [(i, t, SOURCES[i % 3]) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2, int(i == 5)) for i in range(0, 30, 3)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_middle_filling(spark, folder):
    out = queries.middle_filling(spark, folder)
    assert dict(out.dtypes) == {
        "doc_id": "bigint", "n": "bigint", "form": "string", "prefix_chars": "bigint", "middle_chars": "bigint",
        "output_sha256": "string", "restored_sha256": "string",
    }
    for r in out.collect():
        text = TEXTS[r.doc_id] or ""
        assert r.restored_sha256 == digest(text)
        assert (r.output_sha256 == digest(text)) == (r.form == "plain")


def test_language_model_scores(spark, folder):
    out = queries.language_model_scores(spark, folder)
    assert out.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(TEXTS))]
    # A-Z only, as in all other operators
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = [[*WORD.findall(lower(t)), ""] for t in TEXTS]
    count = Counter(w for own, out_of in zip(tokens, held_out) if not out_of for w in own)
    n, v = sum(count.values()), len(count)
    rows = out.collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(own), sum(w in count for w in own), n)
        assert r.base_score == pytest.approx(sum(log10((count[w] + 1) / (n + v + 1)) for w in own))


def test_filter_audit(spark, folder):
    out = queries.filter_audit(spark, folder)
    assert out.columns == [
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley",
    ]
    assert {t for c, t in out.dtypes if c not in ("part", "filter_order", "step")} == {"bigint"}
    rows = {(r.part, r.filter_order, r.step): r for r in out.collect()}
    assert len(rows) == 3 * 120 * 5
    own = [i for i in range(len(TEXTS)) if i % 3 == 2]  # without a source
    symbols = [i for i in own if re.search("[#$%&*|]", TEXTS[i] or "")]
    first = rows["", "DABCE", 1]
    assert symbols == [5] and (first.removed, first.kept, first.toxic_lost, first.good_lost) == (1, len(own) - 1, 0, 0)
    assert rows["books", "EABCD", 1].removed == 0 and rows["web", "EABCD", 1].removed == 2  # 6 copies 1, 3 copies 2


def test_mixture_columns(spark, folder):
    assert queries.mixed_documents(spark, folder).columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
