"""Language-model scores from a probabilistic suffix tree over words.

Each state of the tree is a context: the last word or words before the next one. A context is kept if
its next-word distribution diverges from that of the next shorter context. A text is scored word by
word, always in the state of the longest kept context, and distributions are smoothed: what a state doesn't
list gets its share from the shorter context, down to the counts of single words.

The tree holds every sequence of words that repeats, so it grows with the corpus and stays in distributed tables.
The log probability of a text is a sum over its words and sequences: a state adds what it leaves to words that it
doesn't list, and a listed next word adds what its state says beyond that. Values of frequent words and sequences
are sent to all tasks, all others are joined to the texts.

Sequences far outnumber the texts. So a row of these tables holds many of them, as bytes of whole arrays: those of
one part, a range of names. Tables are grouped by part, and the number of parts grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.store import keep, kept_meanwhile
from skytrace.llm.words import word_blocks

#: The token after the last word.
END = b""
#: Tokens handled at a time.
BLOCK = 1 << 18
#: Taken off every count, for what was never seen.
DISCOUNT = 0.75
#: Leading bits of a name that give its place in a ``NameFilter``.
FILTER_BITS = 27
#: Bytes of text whose sequences make up one part, beyond the first ``MIN_PARTS`` parts.
PART_BYTES = 6 << 20
MIN_PARTS = 32
#: Texts are scored in so many turns, as what they look up takes more room than they do.
TURNS = 2
#: Whether Spark removes a query's shuffle files when the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: What the arrays in packed tables hold.
KINDS = {
    "name": np.uint64, "context": np.uint64, "shorter": np.uint64, "row": np.int64, "n": np.int64,
    "other": np.float64, "chance": np.float64, "value": np.float64,
}
#: Columns of the sequences found: a state has no ``chance``, a sequence that no state lists has no ``value`` (NaN).
ENTRY = ("name", "n", "chance", "value")


class Tokens(NamedTuple):
    text: np.ndarray  # number of each token's text
    before: np.ndarray  # how many tokens of the same text stand before it here
    new: np.ndarray  # false for tokens repeated from the last block as context
    name: np.ndarray  # hash of its word


def token_blocks(texts: Iterable[bytes], context: int) -> Iterator[Tokens]:
    """The texts' tokens, block by block: lower-cased words, then one end."""
    words: list[bytes] = []
    pieces: list[tuple[int, int, int]] = []  # text, tokens, tokens repeated

    def block() -> Tokens:
        name = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        text, length, repeated = np.array(pieces).T
        before = np.arange(len(words)) - np.repeat(np.cumsum(length) - length, length)
        return Tokens(np.repeat(text, length), before, before >= np.repeat(repeated, length), name)

    for number, text in enumerate(texts):
        carried: list[bytes] = []
        blocks = word_blocks(text.lower())
        part = next(blocks)
        while part is not None:
            following = next(blocks, None)
            part = carried + part + ([END] if following is None else [])
            pieces.append((number, len(part), len(carried)))
            words += part
            carried, part = part[max(0, len(part) - context) :], following
            if len(words) >= BLOCK:
                yield block()
                words, pieces = [], []
    if words:
        yield block()


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Name of the sequence made of ``a``, which lacks its last word, and ``b``, which lacks its first."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x = (x + b) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _place(sorted_names: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Where each name stands in the sorted ones, or -1."""
    if not len(sorted_names):
        return np.full(len(names), -1)
    at = np.minimum(np.searchsorted(sorted_names, names), len(sorted_names) - 1)
    return np.where(sorted_names[at] == names, at, -1)


def _sequences(tokens: Tokens, length: int) -> np.ndarray:
    """Name of the sequence of ``length`` words that ends at each token, where its text has so many."""
    name = tokens.name
    for _ in range(1, length):
        name = np.append(np.zeros(1, np.uint64), _join(name[:-1], name[1:]))
    return name


@contextmanager
def _short_shuffles(spark: SparkSession) -> Iterator[None]:
    """Each step's shuffle files go when its table is written, so that disk use is that of one step."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def _pack(parts: int, by: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part of the names ``by``, with its stretch of every column."""
    part = ((by >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    found, first = np.unique(part[order], return_index=True)
    offsets = pa.py_buffer((np.append(first, len(by)) * 8).astype(np.int32))
    packed = [
        pa.Array.from_buffers(pa.binary(), len(found), [None, offsets, pa.py_buffer(values.astype(KINDS[c], copy=False)[order])])
        for c, values in columns.items()
    ]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *packed], ["part", *columns])


def _unpack(rows: pa.RecordBatch | pa.Table, *columns: str) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows[c].drop_null().to_pylist()), KINDS[c]) for c in columns]


def _packed_schema(*columns: str) -> str:
    return ", ".join(["part int", *(f"{c} binary" for c in columns)])


def _change(table: DataFrame, parts: int, change: Callable[..., dict[str, np.ndarray]], old: tuple[str, ...], new: tuple[str, ...]) -> DataFrame:
    """The packed table with the columns ``new`` that ``change`` makes of the columns ``old``."""

    def changed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = change(*_unpack(batch, *old))
            yield _pack(parts, columns["name"], **columns)

    return table.select("part", *old).mapInArrow(changed, _packed_schema(*new))


def _rows(table: DataFrame, choose: Callable[..., np.ndarray]) -> DataFrame:
    """Entries that ``choose`` picks, in a row each."""

    def plain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = _unpack(batch, *ENTRY)
            chosen = choose(*columns)
            name, *others = (c[chosen] for c in columns)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (name.view(np.int64), *others)], list(ENTRY))

    return table.select(*ENTRY).mapInArrow(plain, "name long, n long, chance double, value double")


class NameFilter(NamedTuple):
    """Tells of most names outside a table that they are not in it, and of none inside. Its size is fixed."""

    bits: np.ndarray

    def may_hold(self, names: np.ndarray) -> np.ndarray:
        at = names >> np.uint64(64 - FILTER_BITS)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def name_filter(table: DataFrame) -> NameFilter:
    """The filter of a packed table's names; each part fills its own stretch."""

    def filled(rows: pa.Table) -> pa.Table:
        at = (_unpack(rows, "name")[0] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        first = at.min() >> 3
        bits = np.zeros(at.max() + 1 - 8 * first, bool)
        bits[at - 8 * first] = True
        return pa.table({"first": [first], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    found = table.select("part", "name").groupBy("part").applyInArrow(filled, "first long, bits binary").toArrow()
    for first, stretch in zip(found["first"].to_pylist(), found["bits"]):
        stretch = np.frombuffer(stretch.as_buffer(), np.uint8)
        bits[first : first + len(stretch)] |= stretch
    return NameFilter(bits)


class Frequent(NamedTuple):
    """The part of the model that all tasks hold; words and sequences are named by hashes, sorted."""

    words: np.ndarray
    counts: np.ndarray
    sequences: np.ndarray
    values: np.ndarray


class Model(NamedTuple):
    context: int  # words in the longest context
    total: int  # training tokens
    distinct: int
    parts: int
    frequent: Frequent
    others: DataFrame  # packed ``name``, ``n``, ``value``: what each other word or sequence (``n`` 0) adds to a text's score
    states: DataFrame  # ``name``, ``n``, ``value``: the contexts, and the log10 factor for words they don't list


def root_chance(count: int, total: int, distinct: int) -> float:
    """Probability of a word without context; 0 stands for the class of all unknown words."""
    if not total:
        return 1.0
    return (count - DISCOUNT) / total if count else DISCOUNT * distinct / total


def _texts(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def _count_words(texts: DataFrame, parts: int) -> DataFrame:
    """All words, packed, and how many ``tokens`` and ``distinct`` words each row holds."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens in token_blocks((t.as_py() for t in batch["text"]), 0):
                names, n = np.unique(tokens.name, return_counts=True)
                yield _pack(parts, names, name=names, n=n)

    def summed(rows: pa.Table) -> pa.Table:
        names, n = _unpack(rows, "name", "n")
        names, place = np.unique(names, return_inverse=True)
        n = np.bincount(place, n).astype(np.int64)
        packed = pa.Table.from_batches([_pack(parts, names, name=names, n=n)])
        return packed.append_column("tokens", pa.array([n.sum()])).append_column("distinct", pa.array([len(n)]))

    words = texts.mapInArrow(counted, _packed_schema("name", "n"))
    return words.groupBy("part").applyInArrow(summed, _packed_schema("name", "n") + ", tokens long, distinct long")


class Usual(NamedTuple):
    """The sequences of one length that are too frequent for all that belongs to them to be in one part."""

    names: np.ndarray
    n: np.ndarray
    chance: np.ndarray

    def spread(self, names: np.ndarray, wholes: np.ndarray) -> np.ndarray:
        """What to group by: the name, or that of the whole sequence if the name is frequent."""
        return np.where(_place(self.names, names) >= 0, wholes, names)


def _usual(less: DataFrame, least: float) -> Usual:
    found = _rows(less, lambda name, n, chance, value: n >= least).toArrow()  # at most total / least rows
    name, n, chance = (found[c].to_numpy() for c in ENTRY[:3])
    name = name.view(np.uint64)
    order = np.argsort(name)
    return Usual(name[order], n[order], chance[order])


def _find_repeated(texts: DataFrame, length: int, less: DataFrame, shared: Broadcast, parts: int) -> DataFrame:
    """The sequences of ``length`` words that repeat: their ``context`` (all but the last word), ``name``, ``n``, and
    ``other``, the last word's chance in the shorter context. ``less`` are the repeated sequences one word shorter,
    of which all tasks have the filter and the frequent ones."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, usual = shared.value
        for batch in batches:
            for tokens in token_blocks((t.as_py() for t in batch["text"]), length - 1):
                part = _sequences(tokens, length - 1)
                # a sequence repeats only if its parts do
                may = repeated.may_hold(part)
                at = np.flatnonzero(may[1:] & may[:-1] & tokens.new[1:] & (tokens.before[1:] >= length - 1)) + 1
                names, first, n = np.unique(_join(part[at - 1], part[at]), return_index=True, return_counts=True)
                context, shorter = part[at[first] - 1], part[at[first]]
                yield _pack(parts, usual.spread(shorter, names), context=context, shorter=shorter, n=n)

    def compared(found: pa.Table, less: pa.Table) -> pa.Table:
        usual = shared.value[1]
        context, shorter, n = _unpack(found, "context", "shorter", "n")
        names, first, place = np.unique(_join(context, shorter), return_index=True, return_inverse=True)
        n = np.bincount(place, n, len(names)).astype(np.int64)
        names, first, n = (c[n > 1] for c in (names, first, n))
        context, shorter = context[first], shorter[first]
        known, chance = (np.append(a, b) for a, b in zip(_unpack(less, "name", "chance"), (usual.names, usual.chance)))
        order = np.argsort(known)
        other = chance[order][_place(known[order], shorter)]
        return pa.Table.from_batches([_pack(parts, usual.spread(context, names), context=context, name=names, n=n, other=other)])

    found = texts.mapInArrow(counted, _packed_schema("context", "shorter", "n")).groupBy("part")
    return found.cogroup(less.select("part", "name", "chance").groupBy("part")).applyInArrow(
        compared, _packed_schema("context", "name", "n", "other")
    )


def _sums(context: np.ndarray, n: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The different contexts, and for each what its next words add up to: own and shorter context's chances, and gain."""
    names, place = np.unique(context, return_inverse=True)
    own = n - DISCOUNT
    return names, [np.bincount(place, c, len(names)) for c in (own, other, own * np.log(own / other))]


def _rest(n: np.ndarray, sums: list[np.ndarray], min_divergence: float) -> np.ndarray:
    """The log10 factor of each context for the words that it doesn't list; NaN if it is no state."""
    listed, listed_other, gain = sums
    left, left_other = 1 - listed / n, 1 - listed_other
    divergence = left * np.log(left / left_other) + (gain - listed * np.log(n)) / n
    return np.where(divergence >= min_divergence, np.log10(left / left_other), np.nan)


def _grow(found: DataFrame, less: DataFrame, usual: Usual, min_divergence: float, parts: int, last: bool) -> DataFrame:
    """Choose the states among the contexts of the sequences ``found``. Returns both, see ``ENTRY``.

    In the ``last`` step, no longer sequences need the chances, so these are 0, and what no state lists is left out."""
    context = found.sparkSession.sparkContext

    # The next words of a frequent context are in many parts.
    def partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = _unpack(batch, "context", "n", "other")
            chosen = _place(usual_names.value, columns[0]) >= 0
            names, sums = _sums(*(c[chosen] for c in columns))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (names.view(np.int64), *sums)], ["name", "own", "other", "gain"])

    usual_names = context.broadcast(usual.names)
    told = found.select("context", "n", "other").mapInArrow(partial_sums, "name long, own double, other double, gain double")
    told = told.groupBy("name").agg(*(F.sum(c).alias(c) for c in ("own", "other", "gain"))).toArrow()
    at = _place(usual.names, told["name"].to_numpy().view(np.uint64))
    rest = np.full(len(usual.names), np.nan)
    rest[at] = _rest(usual.n[at], [told[c].to_numpy() for c in ("own", "other", "gain")], min_divergence)
    shared = context.broadcast((usual, rest))

    def chosen(found: pa.Table, less: pa.Table) -> pa.Table:
        usual, usual_rest = shared.value
        context, names, n, other = _unpack(found, "context", "name", "n", "other")
        home, home_n = _unpack(less, "name", "n")
        order = np.argsort(home)
        home, home_n = home[order], home_n[order]
        rare = _place(usual.names, context) < 0
        own, sums = _sums(context[rare], n[rare], other[rare])
        own_n = home_n[_place(home, own)]
        # all contexts that the sequences here need, with the frequent ones
        known, seen = np.append(own, usual.names), np.append(own_n, usual.n)
        rest = np.append(_rest(own_n, sums, min_divergence), usual_rest)
        order = np.argsort(known)
        at = order[_place(known[order], context)]
        chance = (n - DISCOUNT) / seen[at]
        value = np.log10(chance / other) - rest[at]
        chance = np.where(np.isnan(value), other, chance)
        # each state is told once, where its own name belongs
        state = ~np.isnan(rest) & (_place(home, known) >= 0)
        if last:
            listed = ~np.isnan(value)
            names, n, chance, value = names[listed], n[listed], np.zeros(listed.sum()), value[listed]
        names, n = np.append(names, known[state]), np.append(n, seen[state])
        chance, value = np.append(chance, np.full(state.sum(), np.nan)), np.append(value, rest[state])
        return pa.Table.from_batches([_pack(parts, names, name=names, n=n, chance=chance, value=value)])

    return found.groupBy("part").cogroup(less.select("part", "name", "n").groupBy("part")).applyInArrow(chosen, _packed_schema(*ENTRY))


def learn_model(
    docs: DataFrame, context: int = 2, min_word_share: float = 1e-6, min_share: float = 1e-6, min_divergence: float = 0.02,
    text_col: str = "text",
) -> Model:
    """Learn the model from all texts.

    ``context`` is the number of words in the longest context. A context lists the next words that follow it more
    than once, however rare it is, and is kept if its distribution diverges from the shorter context's by
    ``min_divergence`` nats. Words with a share of ``min_word_share`` of all tokens, and sequences with a share of
    ``min_share``, are known to every task; these two settings don't change any score.

    Null texts are empty, and an empty text is one end. Repeated rows count each time. Without any text
    the model knows nothing and gives every token probability 1.
    """
    with _short_shuffles(docs.sparkSession):
        return _learn(_texts(docs, text_col), context, min_word_share, min_share, min_divergence)


def _learn(texts: DataFrame, context: int, min_word_share: float, min_share: float, min_divergence: float) -> Model:
    parts = MIN_PARTS + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    counts = keep(_count_words(texts, parts), "word-counts")
    total, distinct = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct"))).first()

    def entries(least: float, name: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
        name, n = name[n >= least], n[n >= least]
        return {"name": name, "n": n, "chance": (n - DISCOUNT) / total, "value": np.full(len(n), np.nan)}

    less = _change(counts, parts, partial(entries, 2), ("name", "n"), ENTRY)
    tables = []
    for length in range(2, context + 2):
        usual = _usual(less, min_share * total)
        shared = texts.sparkSession.sparkContext.broadcast((name_filter(less), usual))
        with kept_meanwhile(_find_repeated(texts, length, less, shared, parts), "sequences") as found:
            tables.append(keep(_grow(found, less, usual, min_divergence, parts, length > context), "next-words"))
        shared.destroy()
        less = _change(tables[-1], parts, _sequences_only, ENTRY, ENTRY)
    tree = reduce(DataFrame.union, tables)

    usual_word, usual_sequence = min_word_share * total, min_share * total
    # at most 1 / min_word_share rows
    words = _rows(_change(counts, parts, partial(entries, usual_word), ("name", "n"), ENTRY), lambda name, n, chance, value: n > 0).toArrow()
    # at most 2 * context / min_share rows
    told = _rows(tree, lambda name, n, chance, value: ~np.isnan(value) & (n >= usual_sequence)).toArrow()
    names, place = np.unique(told["name"].to_numpy().view(np.uint64), return_inverse=True)
    word, n = words["name"].to_numpy().view(np.uint64), words["n"].to_numpy()
    order = np.argsort(word)
    frequent = Frequent(word[order], n[order], names, np.bincount(place, told["value"].to_numpy(), len(names)))

    def rare_words(name: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
        name, n = name[n < usual_word], n[n < usual_word]
        # what they add to the score of an unknown one
        return {"name": name, "n": n, "value": np.log10((n - DISCOUNT) / (DISCOUNT * distinct))}

    def rare_sequences(name: np.ndarray, n: np.ndarray, value: np.ndarray) -> dict[str, np.ndarray]:
        chosen = ~np.isnan(value) & (n < usual_sequence)
        return {"name": name[chosen], "n": np.zeros(chosen.sum()), "value": value[chosen]}

    columns = ("name", "n", "value")
    others = _change(counts, parts, rare_words, columns[:2], columns).union(_change(tree, parts, rare_sequences, columns, columns))
    states = _rows(tree, lambda name, n, chance, value: np.isnan(chance)).drop("chance")
    return Model(context, total, distinct, parts, frequent, others, states)


def _sequences_only(name: np.ndarray, n: np.ndarray, chance: np.ndarray, value: np.ndarray) -> dict[str, np.ndarray]:
    chosen = ~np.isnan(chance)
    return {c: values[chosen] for c, values in zip(ENTRY, (name, n, chance, value))}


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each whole text.

    Returns per input row: the id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by single words, one added to each count) and ``score`` (log10
    probability by the suffix tree). All unknown words are one class in both. Null and empty texts are one end.
    Repeated rows are scored on their own.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    context, total, distinct, parts = model.context, model.total, model.distinct, model.parts
    with _short_shuffles(docs.sparkSession):
        others = name_filter(model.others)
    shared = docs.sparkSession.sparkContext.broadcast((model.frequent, others))
    sums_of = ["n_tokens", "n_known", "base_score", "score"]
    own_schema = f"text long, id {kind}, n_tokens long, n_known long, base_score double, score double"

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text with what is known here, and packed rows of the words and sequences to look up."""
        frequent, others = shared.value
        # the last value is for names that aren't found
        base = np.log10((np.append(frequent.counts, 0) + 1) / (total + distinct + 1))
        root = np.append(np.log10((frequent.counts - DISCOUNT) / max(1, total)), log10(root_chance(0, total, distinct)))
        values = np.append(frequent.values, 0)
        # most sequences aren't frequent, which their first bits tell soon
        usual = np.zeros(1 << 22, bool)
        usual[frequent.sequences >> np.uint64(42)] = True
        for batch in batches:
            rows = batch["row"].to_numpy()
            own_types = [pa.int64(), batch["id"].type, pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            columns = ["part", "row", "name", "text", "id", *sums_of]
            sums = np.zeros((4, len(batch)))
            for tokens in token_blocks((t.as_py() for t in batch["text"]), context):
                place = _place(frequent.words, tokens.name)
                score = root[place]
                asked_rows, asked_names = [], []
                for length in range(1, context + 2):
                    at = np.flatnonzero(tokens.new & (tokens.before >= length - 1))
                    names = _sequences(tokens, length)[at]
                    likely = np.flatnonzero(usual[names >> np.uint64(42)])
                    score[at[likely]] += values[_place(frequent.sequences, names[likely])]
                    asked = others.may_hold(names)
                    asked_rows.append(rows[tokens.text[at[asked]]])
                    asked_names.append(names[asked])
                row, names = np.concatenate(asked_rows), np.concatenate(asked_names)
                order = np.argsort(row, kind="stable")  # long runs of a row take little room
                packed = _pack(parts, names[order], row=row[order], name=names[order])
                yield pa.RecordBatch.from_arrays([*packed.columns, *(pa.nulls(len(packed), t) for t in own_types)], columns)
                text = tokens.text[tokens.new]
                for k, weight in enumerate((None, place >= 0, base[place], score)):
                    sums[k] += np.bincount(text, None if weight is None else weight[tokens.new], len(batch))
            own = [pa.array(s.astype(np.int64)) for s in sums[:2]] + [pa.array(s) for s in sums[2:]]
            nothing = pa.nulls(len(batch), pa.binary())
            part = pa.array((rows % parts).astype(np.int32))
            yield pa.RecordBatch.from_arrays([part, nothing, nothing, batch["row"], batch["id"], *own], columns)

    def looked_up(told: pa.Table, others: pa.Table) -> pa.Table:
        own = told.filter(told["text"].is_valid()).select(["text", "id", *sums_of])
        rows, names = _unpack(told, "row", "name")
        known, n, value = _unpack(others, "name", "n", "value")
        known, place = np.unique(known, return_inverse=True)
        n, value = (np.append(np.bincount(place, c, len(known)), 0) for c in (n, value))
        at = _place(known, names)
        rows, place = np.unique(rows[at >= 0], return_inverse=True)
        at = at[at >= 0]
        add = lambda c: pa.array(np.bincount(place, c[at], len(rows)).astype(np.float64))
        more = [pa.array(rows), pa.nulls(len(rows), own["id"].type), pa.array(np.zeros(len(rows), np.int64))]
        more += [add(n > 0).cast(pa.int64()), add(np.log10(n + 1)), add(value)]
        return pa.concat_tables([own, pa.table(more, own.column_names)])

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )

    def scores(texts: DataFrame) -> DataFrame:
        told = texts.mapInArrow(scored, f"{_packed_schema('row', 'name')}, {own_schema}")
        # All names looked up are rare, so no part gets more than its share.
        told = told.groupBy("part").cogroup(model.others.groupBy("part")).applyInArrow(looked_up, own_schema)
        return told.groupBy("text").agg(
            F.max("id").alias(id_col), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"), F.sum("base_score").alias("base_score"), F.sum("score").alias("score"),
        ).drop("text")

    turn = F.pmod(F.xxhash64("text"), F.lit(TURNS))
    with _short_shuffles(docs.sparkSession):
        return reduce(DataFrame.union, [keep(scores(texts.where(turn == i)), "scores") for i in range(TURNS)])
