"""Encoding text into the pieces of a merge-type SentencePiece vocabulary, and decoding.

A text starts as one symbol per character.  An agenda (a heap) holds every adjacent pair of
symbols whose concatenation is a piece, best score first and leftmost among equals; the best
pair is merged, its new neighbours enter the agenda, and stale entries are skipped.
Characters outside the vocabulary become byte pieces.

No piece continues past the start of a run of blanks, so a text falls apart into segments
that merge independently: recurring segments are merged once per worker process and remembered, until the
worker has had nothing to encode for a while.
Segments that are new in an Arrow batch are also encoded by the sentencepiece library, and
any difference is an error, so a vocabulary this code does not understand cannot pass
silently.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablescope.llm.workers import Kept

BLANK = "▁"
#: Segments in one generation of those remembered (there are two), and the longest one worth it.
REMEMBERED = 200_000
REMEMBERED_CHARS = 48
#: Segments of up to so many characters keep their agenda as a list in text order.
SHORT_CHARS = 40
_NEVER = float("inf")


class PieceCodec:
    """One vocabulary's encoder and decoder."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, n = self.library, self.library.vocab_size()
        ids = range(n)
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) for i in ids]
        names = [lib.id_to_piece(i) for i in ids]
        self.id_of = {names[i]: i for i in ids if not special[i]}
        self.rank = {names[i]: -lib.get_score(i) for i in ids if not special[i]}
        self.byte_id = {int(names[i][3:5], 16): i for i in ids if lib.is_byte(i)}
        self.unknown = lib.unk_id()
        self.surface = [
            "" if lib.is_control(i) else " ⁇ " if lib.is_unknown(i) else names[i].replace(BLANK, " ")
            for i in ids
        ]
        self.byte_of = {i: b for b, i in self.byte_id.items()}
        longer = [p for p in self.id_of if len(p) > 1]
        if any(BLANK in p.lstrip(BLANK) for p in longer):
            raise ValueError("pieces that span words are not supported")
        alone = not any("\n" in p for p in longer)
        # A line break that no longer piece contains merges with nothing: a segment of its own.
        self.segments = re.compile("\n| *[^ \n]+| +" if alone else " *[^ ]+| +").findall
        # Segments are remembered with plain blanks and packed ids, which take half the memory.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, segment: str) -> tuple[int, ...]:
        """The ids of one segment, by merging the best pair on the agenda until none is left."""
        symbols = self.merge_short(segment) if len(segment) <= SHORT_CHARS else self.merge_long(segment)
        ids: list[int] = []
        for symbol in symbols:
            found = self.id_of.get(symbol)
            if found is not None:
                ids.append(found)
            elif self.byte_id:
                ids.extend(self.byte_id[b] for b in symbol.encode("utf-8"))
            else:
                ids.append(self.unknown)
        return tuple(ids)

    def merge_short(self, segment: str) -> list[str]:
        """The merged symbols; finding the best of a few pairs is quicker without a heap."""
        symbols, rank = list(segment), self.rank.get
        agenda = [rank(a + b, _NEVER) for a, b in zip(segment, segment[1:], strict=False)]
        while agenda and (best := min(agenda)) != _NEVER:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = rank(symbols[i] + symbols[i + 1], _NEVER)
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + symbols[i], _NEVER)
        return symbols

    def merge_long(self, segment: str) -> list[str]:
        """The merged symbols, with the agenda on a heap."""
        symbols: list[str | None] = list(segment)
        rank, n = self.rank, len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = []
        for i in range(n - 1):
            joined = segment[i : i + 2]
            if joined in rank:
                agenda.append((rank[joined], i, i + 1, joined))
        heapq.heapify(agenda)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            a, b = symbols[left], symbols[right]
            if a is None or b is None or after[left] != right or len(a) + len(b) != len(joined):
                continue  # one side has merged with something else meanwhile
            symbols[left], symbols[right] = joined, None
            following = after[left] = after[right]
            if following < n:
                before[following] = left
                wider = joined + symbols[following]
                if wider in rank:
                    heapq.heappush(agenda, (rank[wider], left, following, wider))
            previous = before[left]
            if previous >= 0:
                wider = symbols[previous] + joined
                if wider in rank:
                    heapq.heappush(agenda, (rank[wider], previous, left, wider))
        return [symbol for symbol in symbols if symbol is not None]

    def encode_batch(self, texts: list[str | None]) -> Iterator[bytes]:
        """For every text, its ids in order as 32-bit integers; new segments are checked.

        Once a generation of remembered segments is full, those of the one before are forgotten
        unless they have been met again meanwhile.
        """
        known, fresh = self.known, []
        for text in texts:
            if not text:
                yield b""
                continue
            if len(known) > REMEMBERED:
                known, self.older = {}, known
                self.known = known
            parts = self.segments(" " + text.replace(BLANK, " "))
            got = list(map(known.get, parts))
            if None in got:
                for at, ids in enumerate(got):
                    if ids is not None:
                        continue
                    part = parts[at]
                    ids = known.get(part) or self.older.get(part)
                    if ids is None:
                        segment = part.replace(" ", BLANK)
                        merged = self.merge(segment)
                        fresh.append((segment, merged))
                        ids = array("i", merged).tobytes()
                    if len(part) <= REMEMBERED_CHARS:
                        known[part] = ids
                    got[at] = ids
                if len(fresh) >= 4096:
                    self.check(fresh)
                    fresh = []
            yield b"".join(got)
        self.check(fresh)

    def check(self, merged: list[tuple[str, tuple[int, ...]]]) -> None:
        """Compare merged segments with the library, which adds one blank before a text.

        Segments that do not begin with that blank are encoded behind a line break.
        """
        if not merged:
            return
        first = self.library.encode("\n")
        added = [part[0] == BLANK and len(part) > 1 for part, _ in merged]
        texts = [part[1:] if blank else "\n" + part for blank, (part, _) in zip(added, merged, strict=True)]
        expected = self.library.encode(texts, num_threads=1)
        for blank, (part, ids), wanted in zip(added, merged, expected, strict=True):
            if ([] if blank else first) + list(ids) != wanted:
                raise ValueError(f"merging {part!r} gave {ids}, the library gives {wanted}")

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the blank that encoding puts before it."""
        if not len(ids):
            return ""
        pick, surface = ids.tolist(), self.surface
        if self.byte_of.keys().isdisjoint(pick):
            text = "".join(map(surface.__getitem__, pick))
            return text[1:] if self.blank_first(pick[0]) else text
        out, raw, seen = [], bytearray(), self.byte_of
        for i in pick:
            byte = seen.get(i)
            if byte is None:
                if raw:
                    out.append(_from_bytes(raw))
                    raw = bytearray()
                out.append(surface[i])
            else:
                raw.append(byte)
        if raw:
            out.append(_from_bytes(raw))
        text = "".join(out)
        return text[1:] if self.blank_first(pick[0]) else text

    def blank_first(self, piece: int) -> bool:
        """Whether a text beginning with ``piece`` begins with the blank added by encoding."""
        return piece != self.unknown and self.surface[piece][:1] == " " and piece not in self.byte_of


_CODEC = Kept(PieceCodec)


def codec_of(model: bytes) -> AbstractContextManager[PieceCodec]:
    """The codec of a vocabulary, shared by the tasks that a worker process runs one after another."""
    return _CODEC.using(model)


def _from_bytes(raw: bytearray) -> str:
    """UTF-8 bytes as text; every byte that does not belong to a character becomes U+FFFD."""
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError as error:
        good = raw[: error.start].decode("utf-8")
        return good + "�" + _from_bytes(raw[error.start + 1 :])


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``; ids are an array of ints.

    Whole texts are encoded, without begin or end marks.  Null and empty texts give an empty
    array; repeated rows give repeated rows.  Other columns are not read.
    """
    out = T.StructType(
        [docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType(), False))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with codec_of(model) as codec:
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    packed = list(codec.encode_batch(part.column("text").to_pylist()))
                    bounds = np.cumsum([0, *map(len, packed)]) // 4
                    ids = pa.ListArray.from_arrays(
                        pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32))
                    )
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, out)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, ids, text)`` for every row of ``encoded(doc_id, ids)``; null ids give ''."""
    out = T.StructType([*encoded.select("doc_id", "ids").schema, T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with codec_of(model) as codec:
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    column = part.column("ids")
                    values = column.values.to_numpy(zero_copy_only=False)
                    bounds = column.offsets.to_numpy()
                    texts = [codec.decode(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), column, pa.array(texts, pa.string())],
                        ["doc_id", "ids", "text"],
                    )

    return encoded.select("doc_id", "ids").mapInArrow(run, out)
