"""Rearranging texts so that a model learns to fill in their middle, and putting them back.

A text is cut at two places between code points into prefix, middle and suffix, which are
written in another order with marks before them.  Cuts are drawn as numbers of code points but
made in bytes: the UTF-8 text is viewed as 64-bit words, the bytes that end a code point are
marked by arithmetic on whole words, and a running count of marks leads from the number of a
code point to its word and, within the word, to its byte.  No text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.text import row_runs

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_TOP = np.uint64(0x8080808080808080)
_ONES = np.uint64(0x0101010101010101)


class CodePoints:
    """Counts and finds the code points of UTF-8 bytes, eight bytes at a time."""

    def __init__(self, data: np.ndarray) -> None:
        words = np.zeros(len(data) // 8 + 2, "<u8")
        words.view(np.uint8)[: len(data)] = data
        # A continuation byte has its top bit set and the next one clear; all others begin a code point.
        begins = ~(words & ~(words << np.uint64(1))) & _TOP
        # A byte ends a code point if the next byte begins one.
        self.ends = (begins[:-1] >> np.uint64(8)) | (begins[1:] << np.uint64(56))
        self.before = np.zeros(len(self.ends) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.ends), out=self.before[1:], dtype=np.int64)

    def count(self, places: np.ndarray) -> np.ndarray:
        """How many code points end before each byte offset."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        lower = (np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.ends[word] & lower)

    def end_of(self, numbers: np.ndarray) -> np.ndarray:
        """The byte offset at which each code point ends; the first one has number 1."""
        word = np.searchsorted(self.before, numbers) - 1
        wanted = (numbers - self.before[word]).astype(np.uint64)
        # Multiplying adds up the marks: byte i then holds how many there are in bytes 0 to i.
        reached = (self.ends[word] >> np.uint64(7)) * _ONES
        enough = ((reached | _TOP) - wanted * _ONES) & _TOP
        return word * 8 + 9 - np.bitwise_count(enough)


def cut_places(
    data: np.ndarray, offsets: np.ndarray, first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(length, units, bytes)`` of each row: its code points and where its two cuts lie.

    A row of n code points is cut after ``first`` and ``second`` modulo n + 1 of them, the smaller
    number first.  ``units`` and ``bytes`` have a row for each cut.
    """
    points = CodePoints(data)
    begun = points.count(offsets)
    length, begun = np.diff(begun), begun[:-1]
    units = np.sort(np.stack([first % (length + 1), second % (length + 1)]), axis=0)
    places = np.where(units == 0, offsets[:-1], points.end_of(np.maximum(begun + units, 1)))
    return length, units, places


def draw(seed: int, number: int) -> Column:
    """A random 32-bit number that depends on the seed, the document's id and ``number`` (0 to 7) alone."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    digits = F.substring(F.sha2(F.encode(key, "UTF-8"), 256), 1 + 8 * number, 8)
    return F.conv(digits, 16, 10).cast("long")


def rearrange(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every row of ``docs(doc_id, text)``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) for
    ``suffix_first_percent`` of the rearranged texts, or ``plain``: the text as it is.  Plain are
    ``plain_percent`` of the texts, empty and null ones (``output`` is empty then) and those that
    hold one of the marks, which could not be put back.  ``n`` counts the text's code points;
    the lengths of prefix and middle are null for plain texts.

    Everything drawn depends on ``seed`` and ``doc_id`` alone, so repeated rows come out alike.
    Null ids share their draws.  Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (draw(seed, 2) % 100 >= 100 - plain_percent), "plain")
        .when(draw(seed, 3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    out = T.StructType([
        docs.schema["doc_id"],
        T.StructField("n", T.LongType()),
        T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()),
        T.StructField("middle_chars", T.LongType()),
        T.StructField("output", T.StringType()),
    ])
    prefix, suffix, middle = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in row_runs(batch.column("text")):
                part = batch.slice(at, len(offsets) - 1)
                forms = part.column("form").to_pylist()
                length, units, places = cut_places(
                    data, offsets, part.column("first").to_numpy(), part.column("second").to_numpy()
                )
                raw, rows = data.tobytes(), []
                for kind, a, b, c, d in zip(forms, offsets[:-1], *places, offsets[1:], strict=True):
                    if kind == "plain":
                        rows.append(raw[a:d])
                    elif kind == "psm":
                        rows.append(b"".join([prefix, raw[a:b], suffix, raw[c:d], middle, raw[b:c]]))
                    else:
                        rows.append(b"".join([suffix, raw[c:d], prefix, raw[a:b], middle, raw[b:c]]))
                plain = np.array([kind == "plain" for kind in forms])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(length), part.column("form"),
                        pa.array(units[0], mask=plain), pa.array(units[1] - units[0], mask=plain),
                        pa.array(rows, pa.string()),
                    ],
                    out.names,
                )

    drawn = docs.select(
        "doc_id", text.alias("text"), form.alias("form"), draw(seed, 0).alias("first"), draw(seed, 1).alias("second")
    )
    return drawn.mapInArrow(run, out)


def restored(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The original text of a rearranged one.

    Marks never overlap themselves or each other, so they are found again wherever the cuts were.
    """
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
