"""The suffix tree's scores against plain counting, and on texts it has not seen."""

import random
from collections import Counter
from math import log, log10

import numpy as np
import pytest

from skytrace.llm import language_model
from skytrace.llm.language_model import learn_model, score_texts
from skytrace.plans.layout import files, work_root


def markov_texts(n, seed):
    """Made-up texts in which the last two words often decide the next one."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words = ["a", "b"]
        for _ in range(rng.randint(0, 60)):
            fixed = "abcde"[(ord(words[-1][0]) + 2 * ord(words[-2][0])) % 5]
            follower = "bcdea"["abcde".find(words[-1][0])]
            other = rng.choice(["a", "b", "c", "d", "e", f"w{rng.randint(0, 400)}"])
            words.append(rng.choices([fixed, follower, other], [4, 3, 3])[0])
        texts.append(" ".join(words))
    return texts


class PlainTree:
    """The same model from whole dictionaries of counts."""

    def __init__(self, texts, divergence, d=0.75):
        docs = [(*(t or "").lower().split(), "") for t in texts]
        self.count = Counter(w[i : i + k] for w in docs for k in (1, 2, 3) for i in range(len(w) - k + 1))
        self.n = sum(map(len, docs))
        self.v = len({w for doc in docs for w in doc})
        self.d, self.states = d, {}
        usual = {g: n for g, n in self.count.items() if len(g) > 1 and n > 1}
        for length in (1, 2):
            found = {}
            for context in {g[:-1] for g in usual if len(g) == length + 1}:
                own = {g[-1]: (n - d) / self.count[context] for g, n in usual.items() if g[:-1] == context}
                other = {w: self.chance(context[1:], w) for w in own}
                left, rest = 1 - sum(own.values()), 1 - sum(other.values())
                if sum(p * log(p / other[w]) for w, p in own.items()) + left * log(left / rest) >= divergence:
                    found[context] = own, left / rest
            self.states |= found

    def chance(self, history, word):
        while history and history not in self.states:
            history = history[1:]
        if not history:
            n = self.count[word,]
            return (n - self.d) / self.n if n else self.d * self.v / self.n
        own, rest = self.states[history]
        return own[word] if word in own else rest * self.chance(history[1:], word)

    def score(self, text):
        words = (*(text or "").lower().split(), "")
        known = [self.count[w,] for w in words]
        base = sum(log10((n + 1) / (self.n + self.v + 1)) for n in known)
        return len(words), sum(n > 0 for n in known), base, sum(log10(self.chance(words[max(0, i - 2) : i], w)) for i, w in enumerate(words))


@pytest.mark.parametrize("word_share, share", [(0.0, 0.005), (0.004, 0.005), (0.004, 0.0), (1.0, 1.0)])
def test_scores_equal_plain_counting(spark, word_share, share):
    seen = markov_texts(120, 1) + [None, "", "A\tB a\n b", "a a a"]
    asked = markov_texts(40, 2) + [None, "", "never seen", "w1 " * 50, *seen[:3], seen[0]]
    table = lambda texts: spark.createDataFrame([(i % 46, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    model = learn_model(table(seen), min_word_share=word_share, min_share=share, min_divergence=0.05)
    plain = PlainTree(seen, 0.05)
    assert {len(s) for s in plain.states} == {1, 2} and model.states.count() == len(plain.states)
    got = sorted(map(tuple, score_texts(table(asked), model).collect()))
    expected = sorted((i % 46, *plain.score(t)[:2], plain.n, *plain.score(t)[2:]) for i, t in enumerate(asked))
    assert np.allclose(np.array(got, float), np.array(expected, float), rtol=1e-9)
    assert score_texts(table(asked).limit(0), model).count() == 0


def test_chances_of_all_next_words_add_up():
    plain = PlainTree(markov_texts(120, 1), 0.05)
    words = [g[0] for g in plain.count if len(g) == 1]
    for history in [(), *plain.states]:
        assert sum(plain.chance(history, w) for w in [*words, "unknown"]) == pytest.approx(1)


def test_context_helps_on_unseen_texts(spark):
    table = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    told = score_texts(table(markov_texts(60, 4)), learn_model(table(markov_texts(400, 3)), min_share=0.002)).toPandas()
    assert told["score"].sum() > 0.85 * told["base_score"].sum()  # both are negative
    assert (told["score"] <= 0).all()


def test_rare_contexts_count(spark):
    """Made-up texts: a passage that occurs twice among many others is expected, however large the corpus."""
    passage = " ".join(f"p{i}" for i in range(20))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([passage, passage, *["x y z " * 2000] * 100])], "doc_id long, text string")
    told = {r.doc_id: r.score for r in score_texts(docs, learn_model(docs)).collect()}
    assert told[0] == told[1] > -12  # by single words, it is below -100


def test_disk_is_free_after_each_step(spark):
    """Sequences found on the way are not left behind, and the session's own shuffle setting is as it was."""
    left = lambda: set(files(spark, f"{work_root(spark)}/skytrace/sequences-*"))
    before = left(), spark.conf.get(language_model.SHUFFLE_CLEANUP)
    docs = spark.createDataFrame([(1, "a b a b a b")], "doc_id long, text string")
    assert learn_model(docs).states.count() > 0
    assert (left(), spark.conf.get(language_model.SHUFFLE_CLEANUP)) == before


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [tuple(r) for r in score_texts(docs, learn_model(docs.limit(0))).collect()] == [(1, 3, 0, 0, 0.0, 0.0)]


def test_tokens_of_a_text_in_blocks(monkeypatch):
    texts = [b"one two  three four five", b"", b" ", b"six seven eight nine ten eleven"]

    def sequences(length):
        found = []
        for t in language_model.token_blocks(texts, 2):
            name = language_model._sequences(t, length)
            found += name[t.new & (t.before >= length - 1)].tolist()
        return found

    whole = [sequences(k) for k in (1, 2, 3)]
    assert [len(w) for w in whole] == [15, 11, 9]
    monkeypatch.setattr(language_model, "BLOCK", 2)
    monkeypatch.setattr("skytrace.llm.words.TEXT_BLOCK", 6)
    assert [sequences(k) for k in (1, 2, 3)] == whole
