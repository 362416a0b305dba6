"""Personal data by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits, the ``://`` of an
address and words that announce an account number.  At each anchor a small parser expands to the
left and right as far as its pattern reaches, then validates what it found.  Text without
anchors costs one pass and nothing else.

Kinds found everywhere: ``email``, ``ip`` (four parts up to 255), ``card`` (12 to 19 digits that
pass the Luhn check) and ``phone`` (international, 9 to 15 digits).  Two more need context:
``account`` is an IBAN announced by a cue word and passing its check digits, ``login`` the user
and password inside an address (``scheme://user:password@host``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone", "account", "login")
SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType(), False),
            T.StructField("start", T.IntegerType(), False),
            T.StructField("end", T.IntegerType(), False),
        ]
    ),
    False,
)

#: Words that announce an account number, in lower case.
ACCOUNT_CUES = ("iban", "account", "konto", "compte", "cuenta")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
_DIGITS = re.compile(r"[0-9]+").match
_QUAD = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)").match
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+").match
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").match
_IBAN = re.compile(r"[^A-Za-z0-9]{0,12}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])").match
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+(?=@)").match


@cache
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for word in ("@", "+", "://", *"0123456789"):
        found.add_word(word, (len(word), "0" if word.isdigit() else word))
    for cue in ACCOUNT_CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, (len(form), "account"))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _valid_iban(text: str) -> bool:
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, end exclusive, by start and then kind.

    Matches of one kind never overlap; a match that fails validation is dropped and the search
    goes on behind it.  Matches of different kinds may overlap.
    """
    if not text:
        return []
    found = []
    email = quad = card = phone = 0  # where the search for the next match of a kind begins
    for last, (width, anchor) in _anchors().iter(text):
        at = last - width + 1
        if anchor == "0":
            if at >= quad:
                if hit := _QUAD(text, at):
                    quad = hit.end()
                    if all(map(_small, hit.groups())):
                        found.append(("ip", at, quad))
                else:
                    quad = _DIGITS(text, at).end()
            if at >= card:
                if hit := _CARD(text, at):
                    card = hit.end()
                    if card - at >= 12:
                        digits = hit[0].replace(" ", "").replace("-", "")
                        if 12 <= len(digits) <= 19 and luhn(digits):
                            found.append(("card", at, card))
                else:
                    card = at + 1
        elif anchor == "@":
            if hit := _DOMAIN(text, at + 1):
                start = at
                while start > email and text[start - 1] in _LOCAL:
                    start -= 1
                if start < at:
                    email = hit.end()
                    found.append(("email", start, email))
        elif anchor == "+":
            if at >= phone and (hit := _PHONE(text, at)):
                phone = hit.end()
                if 9 <= sum(map(str.isdigit, hit[0])) <= 15:
                    found.append(("phone", at, phone))
        elif anchor == "account":
            if (hit := _IBAN(text, last + 1)) and _valid_iban(hit[1]):
                found.append(("account", *hit.span(1)))
        elif hit := _LOGIN(text, last + 1):
            found.append(("login", *hit.span()))
    found = list(dict.fromkeys(found))  # two cues may announce one number
    found.sort(key=lambda span: (span[1], KINDS.index(span[0])))
    return found


def redact(text: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    spans = find_spans(text)
    if not spans:
        return text
    out, done, reach, label = [], 0, -1, ""
    for kind, start, end in spans:
        if start < reach:
            reach = max(reach, end)
            continue
        if label:
            out.append(label)
            done = reach
        out.append(text[done:start])
        reach, label = end, f"[{kind.upper()}]"
    return "".join([*out, label, text[reach:]])


def find_in_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``.

    Whole texts are searched.  Null and empty texts give no spans, repeated rows repeated rows.
    Other columns are not read.
    """
    out = T.StructType([docs.schema["doc_id"], T.StructField("spans", SPANS, False)])
    kind = pa.list_(
        pa.struct(
            [
                pa.field("kind", pa.string(), False),
                pa.field("start", pa.int32(), False),
                pa.field("end", pa.int32(), False),
            ]
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": k, "start": a, "end": b} for k, a, b in find_spans(text.as_py())]
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, out)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; all columns and rows stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([redact(t.as_py()) for t in batch.column(at)], batch.column(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)
