"""Fill-in-the-middle texts: cut each text in three, mark the parts, and move the middle to the end.

The parts are exchanged in place. Reversing two neighbours one by one, and then both together, swaps
them; the same three steps swap them back, so every text can be restored exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes of a text that are scanned at a time, and of output texts sent back at a time.
BLOCK = 1 << 20
SEND = 16 << 20

LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
CONTINUES = np.array([0x80 <= b < 0xC0 for b in range(256)])
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _unit_starts(text: bytes, at: int) -> np.ndarray:
    """Places in a block at which a unit starts: a run of ASCII letters, or any other character."""
    data = np.frombuffer(text, np.uint8, min(BLOCK, len(text) - at), at)
    letter = LETTER[data]
    inside = np.append(at > 0 and LETTER[text[at - 1]], letter[:-1]) & letter
    return np.flatnonzero(~inside & ~CONTINUES[data])


class Units:
    """The units of a text, found block by block."""

    def __init__(self, text: bytes):
        self.text = text
        self.before = np.cumsum([0, *(len(_unit_starts(text, at)) for at in range(0, len(text), BLOCK))])

    def __len__(self) -> int:
        return int(self.before[-1])

    def offset(self, unit: int) -> int:
        """Where a unit starts, or the text's end for the number of all units."""
        if unit == len(self):
            return len(self.text)
        block = int(np.searchsorted(self.before, unit, "right")) - 1
        return block * BLOCK + int(_unit_starts(self.text, block * BLOCK)[unit - self.before[block]])


def _reverse(data: np.ndarray) -> None:
    half = len(data) // 2
    if half:
        left = data[:half].copy()
        data[:half] = data[: -half - 1 : -1]
        data[-half:] = left[::-1]


def exchange(data: bytearray, begin: int, middle: int, end: int) -> None:
    """Swap the neighbouring parts [begin, middle) and [middle, end) in place, by three reversals."""
    view = np.frombuffer(data, np.uint8)
    _reverse(view[begin:middle])
    _reverse(view[middle:end])
    _reverse(view[begin:end])


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """Mark the parts that two cuts make, and put them in the order of the form, ``psm`` or ``spm``."""
    data = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        data[at:at] = mark
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(data, middle if form == "psm" else 0, suffix, len(data))
    return bytes(data)


def restore(output: bytes, form: str) -> bytes:
    """The text from which ``rearrange`` made the output."""
    if form == "plain":
        return output
    data = bytearray(output)
    begin, moved = (output.index(SUFFIX), output.index(MIDDLE)) if form == "psm" else (0, output.index(PREFIX))
    exchange(data, begin, moved, len(data))
    suffix = len(data) - (moved - begin)
    for at, mark in ((suffix, SUFFIX), (data.index(MIDDLE), MIDDLE), (0, PREFIX)):
        del data[at : at + len(mark)]
    return bytes(data)


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Turn each text into training text for filling in its middle.

    Two cuts, drawn from a hash of seed and id, fall between units (runs of ASCII letters, or single other
    characters). Returns per input row: the id, ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars``
    (code points), and ``output``. The forms are ``psm`` (``<P>``prefix``<S>``suffix``<M>``middle), ``spm``
    (``<S>``suffix``<P>``prefix``<M>``middle) and ``plain``, the text itself.

    Texts that are null, empty or hold one of the marks stay plain, and so do ``plain_percent`` of the
    others; of the rest, ``suffix_first_percent`` are ``spm``. Plain texts have NULL lengths. Repeated rows are
    cut alike; a null id is hashed as an empty one.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, key string, n long, form string, prefix_chars long, middle_chars long, output string"

    def made(key: str | None, text: bytes) -> tuple:
        units = Units(text)
        n = len(units)
        digest = sha256(f"{seed}:{key or ''}".encode()).digest()
        h1, h2, h3, h4 = (int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))
        if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or h3 % 100 >= 100 - plain_percent:
            return n, "plain", None, None, text
        form = "spm" if h4 % 100 < suffix_first_percent else "psm"
        first, second = (units.offset(k) for k in sorted((h1 % (n + 1), h2 % (n + 1))))
        chars = [len(part.translate(None, CONTINUATION_BYTES)) for part in (text[:first], text[first:second])]
        return n, form, *chars, rearrange(text, first, second, form)

    def arranged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sent, rows, size = 0, [], 0
            for i in range(len(batch)):
                rows.append(made(batch["key"][i].as_py(), batch["text"][i].as_py() or b""))
                size += len(rows[-1][-1])
                if size >= SEND or i == len(batch) - 1:
                    n, form, prefix, middle, output = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.slice(sent, len(rows)).columns[:2], pa.array(n, pa.int64()), pa.array(form),
                         pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                        ["id", "key", "n", "form", "prefix_chars", "middle_chars", "output"],
                    )
                    sent, rows, size = i + 1, [], 0

    texts = docs.select(
        F.col(id_col).alias("id"), F.col(id_col).cast("string").alias("key"), F.col(text_col).cast("binary").alias("text")
    )
    return texts.mapInArrow(arranged, schema).drop("key").withColumnRenamed("id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The original text of each output."""

    @F.arrow_udf("string")
    def back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([restore(o.as_py().encode(), f.as_py()) for o, f in zip(outputs, forms)], pa.string())

    return back(output, form)
