"""Counting the tokens of texts under a byte-level merge vocabulary, without producing them.

A word starts as one symbol per byte, linked to its neighbours.  A heap holds every adjacent
pair that the vocabulary merges, lowest rank first and leftmost among equals; the best pair is
merged until none is left.  Each merge takes one symbol away, so the word's count is its bytes
less the merges, and no token id is ever looked up.

Words merge independently, so recurring ones are counted once per worker process and
remembered, up to a fixed number.
"""

from __future__ import annotations

import functools
import heapq
import json
from collections.abc import Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How a byte-level vocabulary splits text into words: English contractions, then runs of
#: letters, of digits and of other signs, each with one blank before it, then white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words in one generation of those remembered (there are two), and the longest one worth it.
REMEMBERED, REMEMBERED_CHARS = 300_000, 48
#: Texts counted together, so that an Arrow batch is never held twice as Python strings.
ROWS = 500


def symbol_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others follow from U+0100 in their order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCounter:
    """Counts tokens as the tokenizers library does for one vocabulary file."""

    def __init__(self, vocabulary: bytes) -> None:
        import regex
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        words = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
        added = spec["added_tokens"]
        if model["type"] != "BPE" or not plain or not words or spec["normalizer"] or any(
            token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError("only plain byte-level merge vocabularies are supported")
        # Symbols are numbers: a byte stands for itself, what merge r makes is 256 + r.
        number = symbol_bytes()
        self.rank: dict[tuple[int, int], int] = {}
        for r, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[number[left], number[right]] = r
            number[left + right] = 256 + r
        self.words = regex.compile(WORDS).findall
        names = sorted((token["content"] for token in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None
        # Characters younger than the Unicode tables of Python may count as letters in one library only.
        every = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]))
        self.young = frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", every) if category(c) == "Cn")
        self.split = Tokenizer.from_str(vocabulary.decode()).pre_tokenizer.pre_tokenize_str
        self.known: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def merged(self, word: bytes) -> int:
        """The number of symbols left when the best pair has been merged until none is left."""
        symbols, rank, n = list(word), self.rank, len(word)
        agenda = [(r, i) for i, pair in enumerate(zip(word, word[1:], strict=False)) if (r := rank.get(pair)) is not None]
        if not agenda:
            return n
        heapq.heapify(agenda)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        merges = 0
        while agenda:
            r, left = heapq.heappop(agenda)
            right = after[left]
            # One side may have merged with something else since this entry was made.
            if right >= n or rank.get((symbols[left], symbols[right])) != r:
                continue
            merges += 1
            symbols[left], symbols[right] = 256 + r, -1
            following = after[left] = after[right]
            if following < n:
                before[following] = left
                if (wider := rank.get((256 + r, symbols[following]))) is not None:
                    heapq.heappush(agenda, (wider, left))
            after[right] = n
            previous = before[left]
            if previous >= 0 and (wider := rank.get((symbols[previous], 256 + r))) is not None:
                heapq.heappush(agenda, (wider, previous))
        return n - merges

    def count(self, text: str | None) -> int:
        """The tokens of a text; a special token's string inside it counts as that one token."""
        if not text:
            return 0
        if self.special is None or not (marks := self.special.findall(text)):
            return self.count_words(text)
        return len(marks) + sum(self.count_words(part) for part in self.special.split(text) if part)

    def count_words(self, text: str) -> int:
        if text.isascii() or self.young.isdisjoint(text):
            words = self.words(text)
        else:
            words = [text[a:b] for _, (a, b) in self.split(text)]
        counts = list(map(self.known.get, words))
        if None in counts:
            for i, n in enumerate(counts):
                if n is None:
                    counts[i] = self.count_new(words[i])
        return sum(counts)

    def count_new(self, word: str) -> int:
        """Count a word that this generation does not know; forget the one before when it is full."""
        n = self.known.get(word) or self.older.get(word) or self.merged(word.encode())
        if len(word) <= REMEMBERED_CHARS:
            if len(self.known) >= REMEMBERED:
                self.known, self.older = {}, self.known
            self.known[word] = n
        return n


@functools.lru_cache(maxsize=1)
def counter_of(vocabulary: bytes) -> TokenCounter:
    """The counter of a vocabulary, shared by the tasks that a worker process runs one after another."""
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs(doc_id, text)``.

    ``vocabulary`` is the content of a tokenizers file that holds a byte-level merge vocabulary;
    another kind is an error.  Whole texts are counted, without begin or end marks.  Null and
    empty texts have no bytes and no tokens; repeated rows give repeated rows.  Other columns are
    not read.
    """
    out = T.StructType(
        [docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(vocabulary)
        for batch in batches:
            texts = batch.column("text")
            counts = np.empty(len(texts), np.int64)
            for at in range(0, len(texts), ROWS):
                part = texts.slice(at, ROWS).to_pylist()
                counts[at : at + len(part)] = [counter.count(text) for text in part]
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(counts)], out.names)

    return docs.select("doc_id", "text").mapInArrow(run, out)
