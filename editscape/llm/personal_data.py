"""Find personal data: patterns propose spans, checks confirm them, nearby words set a score.

Four kinds are always reported when their check passes: e-mail addresses, IP
addresses with parts up to 255, card numbers that pass the Luhn check, and
international phone numbers of 10 to 15 digits. Two more are reported when
their score is high enough: bank accounts (IBAN) whose remainder modulo 97 is 1,
and phone numbers without a country code beside a word such as "phone".
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
BASE_KINDS = KINDS[:4]
#: Characters on either side of a span in which context words count.
CONTEXT = 40
#: Score before context: what the check alone is worth.
START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.8, "iban": 0.8, "local_phone": 0.3}
CONTEXT_SCORE = 0.3
#: Score from which spans beyond the four base kinds are reported.
THRESHOLD = 0.5

_EMAIL_NAME_END = re.compile(r"[A-Za-z0-9._%+-]")
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![+0-9A-Za-z])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z])")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_CONTEXT_WORDS = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|write)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|address|host|server|login)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|credit|payment|karte|carte|tarjeta)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|teléfono|téléphone)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|account|bank|konto|compte|cuenta)\b"),
}
_CONTEXT_WORDS["local_phone"] = _CONTEXT_WORDS["phone"]

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
SCHEMA = "doc_id long, spans array<struct<kind:string,start:long,end:long,score:double>>"


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether a bank account's two check digits are right."""
    text = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that long runs of letters cost one look."""
    free = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = domain.start()
        while start > free and _EMAIL_NAME_END.match(text, start - 1):
            start -= 1
        if start < domain.start():
            free = domain.end()
            yield start, free


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose pattern and check both hold."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                yield "phone", m.start(), m.end()
    for m in _IBAN.finditer(text):
        if mod97(m[0]):
            yield "iban", m.start(), m.end()
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", m.start(), m.end()


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """All reported spans (kind, start, end, score) by start, then kind; offsets count code points."""
    found = []
    for kind, start, end in _candidates(text):
        around = text[max(0, start - CONTEXT) : start] + "\n" + text[end : end + CONTEXT]
        score = min(1.0, START_SCORE[kind] + CONTEXT_SCORE * bool(_CONTEXT_WORDS[kind].search(around)))
        if kind in BASE_KINDS or score >= THRESHOLD:
            found.append((kind, start, end, score))
    base = [(s, e) for kind, s, e, _ in found if kind in BASE_KINDS]
    if len(base) < len(found) and base:  # a wider reading of the same characters adds nothing
        found = [x for x in found if x[0] in BASE_KINDS or not any(s < x[2] and x[1] < e for s, e in base)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every document: (doc_id, spans).

    Reads doc_id and text; other columns are ignored. A null text counts as
    empty and has no spans. Repeated rows are reported each, null ids stay null.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(text or "")] for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, pa.list_(SPAN))], names=["doc_id", "spans"])

    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(scan, SCHEMA)
