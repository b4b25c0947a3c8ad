"""Personal data in texts: patterns propose, checksums confirm, context decides.

Each kind has a pattern and, where the format has one, a check: card numbers
must pass the Luhn formula and bank account numbers (IBAN) leave 1 modulo 97.
E-mail addresses, IP addresses, cards and phone numbers count by their form
alone. The other kinds start with a base score that words standing close
before the span raise or lower, and count from a score of 0.5.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.common import map_batches, values

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "secret")
THRESHOLD = 0.5
# Characters before a span in which context words count.
CONTEXT_CHARS = 40

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Digits are taken from the start of their run, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?![A-Za-z0-9+/_-])")

# Words that raise (+) or lower (-) the score of a span that follows them.
_CONTEXT = {
    "iban": re.compile(r"(?P<up>iban|account|konto|compte|cuenta)|(?P<down>example|sample)", re.I),
    "ssn": re.compile(r"(?P<up>ssn|social security|tax id)|(?P<down>part no|serial|isbn|order)", re.I),
    "secret": re.compile(r"(?P<up>token|secret|passw(?:or)?d|api[ _-]?key|private[ _-]?key|credential)"
                         r"|(?P<down>commit|checksum|sha-?\d+|md5|hash|digest)", re.I),
}
_BASE_SCORE = {"iban": 0.6, "ssn": 0.4, "secret": 0.2}
_CONTEXT_WEIGHT = 0.35


class Span(NamedTuple):
    start: int
    kind: str
    end: int
    score: float


def luhn_valid(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban_valid(text: str) -> bool:
    """Whether the letters (10 to 35) and digits, first four last, leave 1 modulo 97."""
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Valid account numbers; upper-case words and further numbers after one are not part of it."""
    at = 0
    while m := _IBAN.search(text, at):
        found = m[0]
        while found and not iban_valid(found):
            found = found.rpartition(" ")[0]
        if found:
            yield m.start(), m.start() + len(found)
        at = m.start() + (len(found) or 4)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: every @ with a local part before and a domain after it."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _context(kind: str, text: str, start: int) -> float:
    score = _BASE_SCORE[kind]
    for word in _CONTEXT[kind].finditer(text, max(0, start - CONTEXT_CHARS), start):
        score += _CONTEXT_WEIGHT if word["up"] else -_CONTEXT_WEIGHT
    return min(1.0, max(0.0, score))


def find_spans(text: str) -> list[Span]:
    """All spans of personal data in ``text``, by start and then by kind; ends are exclusive."""
    spans = [Span(start, "email", end, 1.0) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(Span(m.start(), "ip", m.end(), 1.0))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn_valid(d):
            spans.append(Span(m.start(), "card", m.end(), 1.0))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_digits(m[0])) <= 15:
            spans.append(Span(m.start(), "phone", m.end(), 1.0))
    proposed = [("iban", *span) for span in _ibans(text)]
    proposed += [("ssn", *m.span()) for m in _SSN.finditer(text)]
    proposed += [("secret", *m.span()) for m in _SECRET.finditer(text)
                 if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]
    covered = bytearray(len(text)) if proposed else b""
    for s in spans if proposed else ():
        covered[s.start:s.end] = b"\1" * (s.end - s.start)
    for kind, start, end in proposed:
        score = _context(kind, text, start)
        if score >= THRESHOLD and not any(covered[start:end]):
            spans.append(Span(start, kind, end, round(score, 2)))
            covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def mask_spans(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for s in spans:
        if s.start >= at:
            out += [text[at:s.start], f"[{s.kind.upper()}]"]
        at = max(at, s.end)
    return "".join(out) + text[at:]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def detect(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data per document.

    Returns doc_id, the number of spans of each base kind (n_email, n_ip,
    n_card, n_phone), base_sha256 (of the base spans as ``kind:start:end``,
    comma-joined), spans (all of them, written alike) and scores. Positions
    count code points. A null text is empty; repeated rows each give their
    own row, and other columns of ``docs`` are ignored.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(t or "") for t in values(batch.column(1))]
            base = [[s for s in spans if s.kind in BASE_KINDS] for spans in found]
            counts = [pa.array([sum(s.kind == kind for s in spans) for spans in base], pa.int64())
                      for kind in BASE_KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts,
                 pa.array([hashlib.sha256(_listed(spans).encode()).hexdigest() for spans in base], pa.string()),
                 pa.array([_listed(spans) for spans in found], pa.string()),
                 pa.array([[s.score for s in spans] for spans in found], pa.list_(pa.float64()))],
                ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans", "scores"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return source.transform(
        map_batches, scan, f"doc_id {id_type}, {counts}, base_sha256 string, spans string, scores array<double>")


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by placeholders such as ``[EMAIL]``.

    All rows and columns stay; a null text stays null.
    """
    position = docs.columns.index(text)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and mask_spans(t, find_spans(t)) for t in values(batch.column(position))]
            yield batch.set_column(position, batch.schema.field(position), pa.array(texts, batch.schema.field(position).type))

    return docs.transform(map_batches, replace, docs.schema)
