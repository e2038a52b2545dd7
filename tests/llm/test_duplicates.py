"""Near-duplicates, repeated strings and benchmark leaks against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytrace.llm import leaks, linking, simhash, substrings
from skytrace.llm.leaks import fewest_edits, find_leaks, find_passages, index_passages
from skytrace.llm.simhash import fingerprint, near_codes, near_duplicates
from skytrace.llm.substrings import remove_repeats
from skytrace.llm.vectors import linked_vectors


def brute_groups(n, linked):
    root = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


@pytest.mark.parametrize("max_bucket", [5, 10_000])
def test_codes_within_the_distance_are_linked(spark, max_bucket):
    rng = random.Random(5)
    codes = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(260):  # chains of changed bits, some of them crowded around one code
        code = rng.choice(codes[-30:] if rng.random() < 0.5 else codes[:3])
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            code ^= 1 << bit
        codes.append(code)
    codes = sorted({c - (1 << 64) if c >> 63 else c for c in codes})
    links = near_codes(spark.createDataFrame([(c,) for c in codes], "bits long"), 4, max_bucket)
    got = {r.node: r.component for r in linking.components(links).collect()}
    root = brute_groups(len(codes), lambda i, j: ((codes[i] ^ codes[j]) & (2**64 - 1)).bit_count() <= 4)
    assert [got.get(c, c) for c in codes] == [codes[r] for r in root]


def test_long_chain_is_one_component(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in linking.components(chain).collect()} == {0}


def test_fingerprint_of_a_text_in_blocks(monkeypatch):
    text = b"Some words   of a\tTEXT that\nis cut " * 30
    whole = fingerprint(text, 4)
    monkeypatch.setattr(simhash, "TEXT_BLOCK", 50)
    assert fingerprint(text, 4) == whole
    assert fingerprint(None, 4) == fingerprint(b" \n", 4) == 0
    assert fingerprint(b"One  two", 4) == fingerprint(b"one two", 4) != 0


def test_fingerprints_equal_a_plain_count_of_bits():
    import re

    import xxhash

    rng = random.Random(11)
    for n in (0, 1, 3, 4, 5, 60, 400):
        text = "".join(rng.choice(["Ab", "c\u00c9", "x", "7,"]) + rng.choice([" ", "\n\t", "\u00a0 "]) for _ in range(n))
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode(), 4) == expected


def test_one_tree_links_within_buckets_only():
    rng = np.random.default_rng(2)
    for n in (1, 15, 17, 900):
        bucket = np.sort(rng.integers(0, max(1, n // 7), n))
        codes = rng.integers(0, 2**64, 9, np.uint64)[rng.integers(0, 9, n)] ^ (np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64))
        order = np.lexsort((simhash.gray_rank(codes), bucket))
        codes, root = codes[order], np.arange(n)
        simhash.link_codes(codes, bucket, 1, root)
        near = lambda i, j: bucket[i] == bucket[j] and int(codes[i] ^ codes[j]).bit_count() <= 1
        assert root.tolist() == brute_groups(n, near)


def test_documents_in_groups(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text.upper()), (9, "something else entirely here"), (7, None), (8, " "), (9, "something else entirely here")]
    got = {(r.doc_id, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(5, 3), (3, 3), (9, 9), (7, 7), (8, 7)}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vector_links(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    near = base[:20].repeat(6, axis=0) + rng.standard_normal((120, 16)) * 0.2
    crowd = base[0] + rng.standard_normal((80, 16)) * 0.1  # a large bucket
    v = np.concatenate([base, near, crowd, base[:5]]).astype(np.float32)
    label = [i % 2 for i in range(60)] + [i // 6 % 2 for i in range(120)] + [0] * 80 + [i % 2 for i in range(5)]
    rows = [(i, x.tolist(), y) for i, (x, y) in enumerate(zip(v, label))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [], 1), (905, [None, 1.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in linked_vectors(df).collect()}
    u = v.astype(float) / np.linalg.norm(v.astype(float), axis=1, keepdims=True)
    close = (u @ u.T >= 0.93) & (np.array(label)[:, None] == np.array(label))
    root = brute_groups(len(v), lambda i, j: close[i, j])
    found, real = sum(got[i].n_links for i in range(len(v))), close.sum() - len(v)
    assert 0.995 * real <= found <= real
    assert [got[i].component_id for i in range(len(v))] == root
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 906))


def test_vectors_of_several_lengths(spark):
    rng = np.random.default_rng(5)
    base = [rng.standard_normal(n) for n in (4, 8, 12, 8, 4, 12)]
    rows = [(10 * i + k, (v * (k + 1)).tolist(), 1) for i, v in enumerate(base) for k in range(3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").coalesce(1)
    got = {(r.vec_id, r.n_links, r.component_id) for r in linked_vectors(df).collect()}
    assert got == {(10 * i + k, 2, 10 * i) for i in range(6) for k in range(3)}


def brute_cut(texts):
    n = substrings.LENGTH
    count = Counter(t[i : i + n] for t in texts for i in range(len(t) - n + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - n + 1):
            if count[t[i : i + n]] > 1:
                gone[i : i + n] = True
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out.append((np.frombuffer(t, np.uint8)[~gone].tobytes(), int(gone.sum()), runs))
    return out


@pytest.mark.parametrize("crowded", [1, 50_000])
def test_repeated_strings_are_removed(spark, monkeypatch, crowded):
    monkeypatch.setattr(substrings, "MAX_SURROUNDINGS", crowded)
    rng = random.Random(8)
    make = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [make(n) for n in (150, 205, 420, 900)]
    texts = [make(rng.randint(0, 400)) + rng.choice(passages)[rng.randint(0, 9) :] + make(rng.randint(0, 300)) for _ in range(40)]
    texts += [texts[3], "x" * 700, "ab" * 300, "", "y" * 200, "z" * 201]
    rows = list(enumerate(texts)) + [(900, None), (3, make(500))]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = brute_cut([(t or "").encode() for _, t in rows])
    key = lambda r: (r[0], r[1])
    assert sorted([(r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in got], key=key) == sorted(
        [(i, *e) for (i, _), e in zip(rows, expected)], key=key
    )


def test_benchmark_leaks(spark):
    rng = random.Random(2)
    make = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))
    items = [make(30) for _ in range(8)]
    edited = items[1].replace("a", "", 3)
    edited = edited[:40] + "zz" + edited[40:]
    changed = "".join(rng.choice("klmno") if i % 5 == 0 else c for i, c in enumerate(items[2]))
    docs = [
        (0, make(50) + " " + items[0].upper().replace(" ", "\n ") + make(9)), (1, make(20) + edited + make(20)),
        (2, changed), (3, make(200) + " a very short item of text"), (4, None), (5, items[3]), (6, ""), (5, items[3]), (7, items[4][: len(items[4]) // 2]),
    ]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, "short"), (92, "Very short  ITEM"), (93, "ery short item o")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in find_leaks(df, bench).collect()}
    assert set(got) == {(0, 0), (1, 1), (5, 3), (3, 92)} and got[3, 92] == 0
    assert got[0, 0] == got[5, 3] == 0 and got[1, 1] == 5
    assert find_leaks(df, bench.limit(0)).count() == find_leaks(df.limit(0), bench).count() == 0


def plain_edits(passage, region):
    costs = [0] * (len(region) + 1)
    for i, letter in enumerate(passage, 1):
        row = [i]
        for j, other in enumerate(region, 1):
            row.append(min(costs[j - 1] + (letter != other), costs[j] + 1, row[-1] + 1))
        costs = row
    return min(costs)


def test_edits_of_many_passages_at_once():
    rng = random.Random(9)
    passages, regions, budget = [], [], []
    for _ in range(150):
        text = bytes(rng.choices(b"abc ", k=rng.randint(42, 90)))
        changed = bytearray(text)
        for _ in range(rng.randint(0, 12)):
            at = rng.randrange(len(changed))
            changed[at : at + rng.randint(0, 1)] = rng.choice([b"", b"a", b"x"])
        allowed = len(text) // 10
        before = bytes(rng.choices(b"abc ", k=rng.randint(0, 2 * allowed)))
        region = (before + bytes(changed)).ljust(len(text) + 4 * allowed + 2, b"\0")[: len(text) + 4 * allowed + 2]
        passages.append(text)
        regions.append(region)
        budget.append(allowed)
    got = fewest_edits(passages, regions, np.array(budget))
    expected = [plain_edits(p, r) for p, r in zip(passages, regions)]
    assert got.tolist() == [e if e <= b else -1 for e, b in zip(expected, budget)]
    assert -1 in got and (got > 0).any()


def test_many_passages_with_a_common_first_sentence(monkeypatch):
    rng = random.Random(4)
    make = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)).encode()
    first = make(12)
    items = [first + b" " + make(12) for _ in range(1000)]
    text = b" " + b" ".join([first] * 9 + [items[5], make(30), items[700].replace(b"a", b"", 2)]) + b" "
    known = index_passages(None, items, 0.1)
    assert {f[:2] for f in find_passages([make(9), text], known)} == {(1, 5), (1, 700)}
    monkeypatch.setattr(leaks, "PAIRS", 1 << 12)
    assert {f[:2] for f in find_passages([make(9), text * 3], known)} == {(1, 5), (1, 700)}
