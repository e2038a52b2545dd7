"""Token counts of whole texts, however long."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts of more bytes are encoded in overlapping chunks of this many characters.
CHUNK = 1 << 16
OVERLAP = 1 << 9
#: Tokens on which two encodings must agree on both sides of a splice.
AGREE = 4
#: Words whose token counts a Python worker remembers; it starts afresh when they are full.
MAX_WORDS = 400_000
SPACE = re.compile(r"\s")

Encode = Callable[[str], tuple[np.ndarray, np.ndarray]]


@lru_cache(maxsize=2)
def _tokenizer(spec: str):
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def _encoder(tokenizer) -> Encode:
    def encode(text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the tokens, and where each starts in the text."""
        e = tokenizer.encode(text, add_special_tokens=False)
        return np.array(e.ids, np.int64), np.array(e.offsets, np.int64).reshape(-1, 2)[:, 0]

    return encode


def _splice(text: str, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], after: int) -> int | None:
    """A place after ``after`` where the encodings of two chunks can be joined.

    A token of both starts there, behind white space, which no token spans; and the encodings
    agree on the tokens around it.
    """
    _, in_a, in_b = np.intersect1d(a[1], b[1], return_indices=True)
    for i, j in zip(in_a[::-1], in_b[::-1]):
        x = int(a[1][i])
        if x <= after:
            return None
        if not text[x - 1].isspace() or i < AGREE or j < AGREE or i + AGREE > len(a[0]) or j + AGREE > len(b[0]):
            continue
        near_a, near_b = slice(i - AGREE, i + AGREE), slice(j - AGREE, j + AGREE)
        if (a[0][near_a] == b[0][near_b]).all() and (a[1][near_a] == b[1][near_b]).all():
            return x
    return None


def _chunk_end(text: str, at_least: int, overlap: int) -> int:
    """Where a chunk ends: half an overlap behind white space, so that the next one can be joined there."""
    space = SPACE.search(text, at_least - overlap // 2)
    return min(space.end() + overlap // 2, len(text)) if space else len(text)


def count_in_chunks(text: str, encode: Encode, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of the whole text, encoded in overlapping chunks.

    Neighbouring chunks are joined behind white space, where both give the same tokens. Where they don't
    align, the overlap is widened, and in the end the first chunk is made twice as long. A stretch without
    white space is encoded in one piece, so the work stays in proportion to the text.
    """
    total = counted = begin = 0
    end = _chunk_end(text, chunk, overlap)
    ids, at = encode(text[:end])
    while end < len(text):
        wide, joint = overlap, None
        while joint is None and wide <= max(overlap, chunk // 2) and end - wide > counted:
            start = end - wide
            stop = _chunk_end(text, start + chunk, overlap)
            more, places = encode(text[start:stop])
            joint = _splice(text, (ids, at), (more, places + start), counted) if stop > end else None
            wide *= 2
        if joint is None:
            end = _chunk_end(text, begin + 2 * (end - begin), overlap)
            ids, at = encode(text[begin:end])
            at = at + begin
            continue
        total += int(((at >= counted) & (at < joint)).sum())
        counted, begin, end, ids, at = joint, start, stop, more, places + start
    return total + int((at >= counted).sum())


def _learn(tokenizer, known: dict[bytes, int], words: list[bytes]) -> None:
    """Add the token counts of new words, encoded many at a time."""
    encode = _encoder(tokenizer)
    for i in range(0, len(words), 2000):
        some = [w.decode(errors="replace") for w in words[i : i + 2000]]
        starts = np.cumsum([0, *(len(w) + 1 for w in some)])
        _, at = encode(" ".join(some))
        counts = np.bincount(np.searchsorted(starts, at, "right") - 1, minlength=len(some))
        known.update(zip(words[i : i + 2000], counts.tolist()))


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    drops_white_space: bool,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count the tokens of each document's whole text, without special tokens around it.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that the driver can read; it is sent to the
    tasks (a vocabulary's size doesn't grow with the data). ``drops_white_space`` says that the
    vocabulary's tokens never hold or depend on white space. The count of a text is then the sum over
    its words, and each worker encodes a word it has met before only once. Without it, texts are
    encoded whole. Very long texts are encoded in overlapping chunks either way.

    Returns per input row: the id, ``n_bytes`` (UTF-8) and ``n_tokens``. Null and empty texts count 0 of
    both; repeated rows are counted on their own.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[id_col].dataType.simpleString()

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = _tokenizer(shared.value)
        encode = _encoder(tokenizer)

        def count(text: bytes) -> int:
            if len(text) > CHUNK:
                return count_in_chunks(text.decode(errors="replace"), encode)
            if not drops_white_space:
                return len(encode(text.decode(errors="replace"))[0])
            words = text.split()
            if new := set(words).difference(known):
                if len(known) > MAX_WORDS:
                    known.clear()
                    new = set(words)
                _learn(tokenizer, known, list(new))
            return sum(map(known.__getitem__, words))

        for batch in batches:
            texts = [t.as_py() or b"" for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(map(count, texts), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    counts = texts.mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counts.withColumnRenamed("doc_id", id_col)
