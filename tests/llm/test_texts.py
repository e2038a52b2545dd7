"""Token counts against the library, license places, and language prediction on held-out text."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from skytrace.llm import language
from skytrace.llm.language import identify_languages, learn_languages
from skytrace.llm.licenses import TEMPLATES, scan_licenses
from skytrace.llm.tokens import _encoder, count_in_chunks, count_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    rng = random.Random(4)
    odd = ["it's", "<|endoftext|>", "a<|startoftext|>b", "e\u0301", "\u00a0x\u2003y", "\x1c\x1f", "12.5%", "ß", "日本語", "\u0301", "I'll"]
    texts = [" \n\t"[rng.randint(0, 2)].join(rng.choices(odd, k=rng.randint(0, 60))) for _ in range(80)]
    texts += ["", None, "word" * 30_000, "some words, and it's long " * 4000]
    for separate in (True, False):
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        for r in count_tokens(df, VOCABULARY, drops_white_space=separate).collect():
            text = texts[r.doc_id] or ""
            assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_chunks_are_spliced_exactly():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    rng = random.Random(6)
    for _ in range(60):
        text = "".join(rng.choices(["ab", " ", "tion", "'s", "x" * 40, "9", "\n", "ü"], k=300))
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert count_in_chunks(text, _encoder(library), chunk=150, overlap=10) == expected


def test_work_of_long_texts_is_in_proportion():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    rng = random.Random(8)
    solid = "".join(rng.choices("abcdefgh123", k=60_000))
    spaced = "".join(rng.choices("abcdef ", k=60_000))
    for text in (solid, "x" * 60_000, "few words " + solid + " then more " + solid, spaced, spaced + solid, solid + spaced):
        encoded = []

        def encode(part):
            encoded.append(len(part))
            return _encoder(library)(part)

        assert count_in_chunks(text, encode, chunk=4096, overlap=256) == len(library.encode(text, add_special_tokens=False).ids)
        assert sum(encoded) <= 2 * len(text)


def test_license_places(spark):
    rows = [
        (1, "The MIT License. mit-license; Apache\nLicense, Version 2.0"), (2, "general public licenses"), (3, None), (4, ""),
        (5, "under GNU General Public License version 3"), (6, "License MIT"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(m.label, m.start) for m in r.found if m.name] for r in scan_licenses(df).collect()}
    assert found == {1: [("mit", 1), ("mit", 3), ("apache", 5)], 2: [], 3: [], 4: [], 5: [("gpl", 2)], 6: []}
    labels = {r.doc_id: {m.label for m in r.found} for r in scan_licenses(df).collect()}
    assert labels[1] == {"mit", "apache", "apache-2.0"} and labels[5] == {"gpl", "gpl-3.0"}
    assert scan_licenses(df.limit(0)).count() == 0


def test_license_passages_equal_plain_search(spark):
    # made-up texts: passages with words changed, left out and put in
    rng = random.Random(9)
    vocabulary = sorted({w for t in TEMPLATES for w in t.words} | {"the", "x", "\u00e9t\u00e9"})
    texts = []
    for _ in range(150):
        words = []
        for t in rng.choices(TEMPLATES, k=rng.randint(1, 4)):
            words += [rng.choice(vocabulary) if rng.random() < 0.05 else w for w in t.words if rng.random() > 0.02]
            words += rng.choices(vocabulary, k=rng.randint(0, 3))
        texts.append(words[rng.randint(0, 2):])
    texts.append(["license"] * 3000)

    def search(words):
        for t in TEMPLATES:
            for start in range(-len(t.words), len(words)):
                same = [0 <= start + k < len(words) and words[start + k] == w for k, w in enumerate(t.words)]
                if all(same[k] for k in t.required):
                    yield t.label, t.name, max(start, 0), round(sum(same) / len(same), 9)

    df = spark.createDataFrame([(i, ", ".join(w).upper().replace("\u00c9", "\u00e9")) for i, w in enumerate(texts)], "doc_id long, text string")
    rows = scan_licenses(df).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.n_words == len(texts[r.doc_id])
        assert [(m.label, m.name, m.start, round(m.share, 9)) for m in r.found] == list(search(texts[r.doc_id]))
    assert len({m.label for r in rows for m in r.found}) > 50


def test_language_of_held_out_texts(spark):
    # made-up languages: each has its own syllables
    rng = random.Random(1)
    syllables = {"aa": ["ka", "ro", "ti"], "bb": ["schu", "ver", "ß"], "cc": ["eau", "ç", "ti"]}
    make = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randint(5, 60)))
    rows = [(i, make(lang), lang) for i, lang in enumerate(list(syllables) * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = learn_languages(df.where("doc_id % 4 > 0"))
    odd = spark.createDataFrame([(900, None, "aa"), (901, "", None), (902, "12 +-", "bb"), (903, "\u00d7", "bb")], df.schema)
    got = {r.doc_id: r for r in identify_languages(df.where("doc_id % 4 = 0").unionAll(odd), known).collect()}
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for i, r in got.items() if i < 900)
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in range(900, 904))
    none = learn_languages(df.limit(0))
    assert {r.lang_pred for r in identify_languages(df.limit(5), none).collect()} == {"und"}


def test_long_texts_give_the_same_grams_in_pieces(monkeypatch):
    rng = random.Random(7)
    texts = ["".join(rng.choices("ab \u00e9Z1", k=n)).encode() for n in (0, 1, 95, 97, 98, 101, 700, 3, 5)]

    def grams():
        found = []
        for rows, starts, grams in language._blocks(texts):
            owner = rows[np.searchsorted(starts, np.arange(len(grams)), "right") - 1]
            found += [(int(r), int(g)) for r, g in zip(owner, grams) if g != language.SPACES]
        return sorted(found)

    whole = grams()
    padded = "  ab  ".encode()
    assert len([g for r, g in whole if r == 0]) == 0 and len(whole) > sum(map(len, texts)) // 2
    monkeypatch.setattr(language, "BLOCK", 101)
    assert grams() == whole
    texts[:] = [b"aB"]
    assert grams() == sorted((0, int.from_bytes((padded + b"   ")[i : i + 4], "little")) for i in range(5) if (padded + b"   ")[i : i + 4].strip())
