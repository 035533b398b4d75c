"""Personal data in texts: patterns propose spans, checksums and context words decide.

Addresses, card numbers and international phone numbers that pass their check always count.
Weaker candidates (account numbers, local phone numbers, identity numbers, access keys) start from a
score that words nearby raise, and count from ``MIN_SCORE`` on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "identity_number", "secret")
CERTAIN_KINDS = KINDS[:4]
MIN_SCORE = 0.6
CONTEXT_CHARS = 40

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text hold personal data of a kind."""

    kind: str
    start: int
    end: int


# Runs are taken whole (++), and a digit run is only tried from its beginning: with a shorter or
# later part of the run the patterns could not match either, and long runs would take long.
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY_DIGIT = re.compile(r"[0-9]")

_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")
_IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
# Access keys: long runs of letters and digits that hold at least one digit.
_SECRET = re.compile(r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,200}+(?![\w+/-])")
_WEAK = (
    ("iban", _IBAN, 0.9, re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.I)),
    ("local_phone", _LOCAL_PHONE, 0.4, re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|téléphone)\b", re.I)),
    ("identity_number", _IDENTITY, 0.4, re.compile(r"\b(?:ssn|social security|identity|insurance)\b", re.I)),
    ("secret", _SECRET, 0.4, re.compile(r"(?:token|secret|password|passwd|api[ _-]?key|access[ _-]?key|bearer)\b", re.I)),
)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international account number carries the right check digits."""
    compact = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    done = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = domain.start()
        while start > done and _MAIL_NAME.match(text, start - 1):
            start -= 1
        if start < domain.start():
            yield Span("email", start, domain.end())
            done = domain.end()


def certain_spans(text: str) -> list[Span]:
    """Spans whose form and checksum suffice, ordered by start and then by kind."""
    spans = list(_emails(text)) if "@" in text else []
    if _ANY_DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                spans.append(Span("ip", *m.span()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = _digits(m[0])
                if 12 <= len(digits) <= 19 and luhn(digits):
                    spans.append(Span("card", *m.span()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_digits(m[0])) <= 15:
                    spans.append(Span("phone", *m.span()))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def find_spans(text: str) -> list[Span]:
    """All spans of personal data; weaker candidates never overlap certain ones or each other."""
    spans = certain_spans(text)
    if not _ANY_DIGIT.search(text):
        return spans
    taken = bytearray(len(text))
    for span in spans:
        taken[span.start : span.end] = b"\1" * (span.end - span.start)
    for kind, pattern, score, context in _WEAK:
        for m in pattern.finditer(text):
            start, end = m.span()
            if kind == "iban":
                while end > start and not mod_97(text[start:end]):
                    end = text.rfind(" ", start, end)
                if end - start < 15:
                    continue
            near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
            if score + 0.3 * bool(context.search(near)) < MIN_SCORE:
                continue
            if taken.find(1, start, end) < 0:
                taken[start:end] = b"\1" * (end - start)
                spans.append(Span(kind, start, end))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans are
    replaced together, by the kind of the first."""
    out, done = [], 0
    for span in spans:
        if span.start >= done:
            out += [text[done : span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def detect_pii(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pii_spans``, and ``masked_text``: ``text`` without the personal data.

    A null text has no spans and stays null. Columns of these two names in ``docs`` are replaced.
    """
    kept = docs.drop("pii_spans", "masked_text")
    columns = kept.columns
    place = columns.index("text")
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, texts = [], []
            for value in batch.column(place):
                text = value.as_py()
                found = find_spans(text) if text else []
                spans.append([s._asdict() for s in found])
                texts.append(masked(text, found) if found else text)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(spans, span_type), pa.array(texts, pa.string())],
                [*columns, "pii_spans", "masked_text"],
            )

    added = StructType.fromDDL(f"pii_spans {SPAN_TYPE}, masked_text string")
    return kept.mapInArrow(detect, StructType([*kept.schema.fields, *added.fields]))


def span_digest(spans: str):
    """``kind:start:end`` of each span in a column, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
