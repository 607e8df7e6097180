"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from geomarts.llm.common import join_spans, sha256, texts

# Kinds in the order in which spans with the same start are listed.
KINDS = {"email": 0, "ip": 1, "card": 2, "phone": 3, "iban": 4, "id_number": 5}
BASE = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Looks ahead, so that a number is also found inside the capitals and digits that follow another.
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9]))")
_ID_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Characters of an account number by country, spaces not counted.
IBAN_LENGTHS = {
    country: int(length)
    for length, countries in (
        line.split(":")
        for line in (
            "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV",
            "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK SA SE SK TN VG", "25:LY PT ST",
            "26:IS TR", "27:BI DJ FR GR IT MC MR SM", "28:AL AZ BY CY DO GT HN HU LB NI PL SV", "29:BR EG PS QA UA",
            "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU",
        )
    )
    for country in countries.split()
}

# Score of a span by its kind alone; a checksum is worth more than a shape.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "id_number": 0.3}
CONTEXT = {
    "email": re.compile(r"(?i)mail|contact|write"),
    "ip": re.compile(r"(?i)\bip\b|address|host|server"),
    "card": re.compile(r"(?i)card|credit|visa|payment|karte|tarjeta|carte"),
    "phone": re.compile(r"(?i)phone|call|tel|fax|mobile|whatsapp"),
    "iban": re.compile(r"(?i)iban|bank|account|konto|cuenta|compte"),
    "id_number": re.compile(r"(?i)\bssn\b|social security|tax id|insurance"),
}
NEAR = 40
BOOST = 0.3
THRESHOLD = 0.5


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(iban: str) -> bool:
    """The checksum of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ is looked at once: the name before it, then the domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, without the capitals and digits that may follow them.

    The country gives the length; of an unknown country all that follows is tried.
    """
    free = 0
    for m in _IBAN.finditer(text):
        start, end = m.span(1)
        if start < free:
            continue
        if length := IBAN_LENGTHS.get(m[1][:2]):
            ends = [i for i, c in enumerate(m[1], start + 1) if c != " "]
            if len(ends) < length:
                continue
            end = ends[length - 1]
            if text[end : end + 1].isalnum():
                continue
        if mod97(text[start:end].replace(" ", "")):
            yield start, end
            free = end


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose shape and checksum fit."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(map(_octet, m.groups())):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in _ID_NUMBER.finditer(text):
        yield "id_number", *m.span()


def pii_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of personal data; offsets count characters, the end excluded.

    Context words within ``NEAR`` characters raise a span's score. Kinds whose
    shape alone is weak evidence, such as ``id_number``, need them to reach the
    threshold.
    """
    spans = []
    for kind, start, end in _proposals(text):
        near = CONTEXT[kind].search(text[max(0, start - NEAR) : start]) or CONTEXT[kind].search(text[end : end + NEAR])
        score = min(1.0, SCORES[kind] + (BOOST if near else 0.0))
        if score >= THRESHOLD:
            spans.append((kind, start, end, score))
    return spans


def scan_pii(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans.

    ``spans`` lists ``kind:start:end``, joined by commas. A null text is an
    empty one. Every row gives one result row, repeated rows and null ids
    included; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pii_spans(t) for t in texts(batch.column("text"))]
            out = {"doc_id": batch.column("doc_id")}
            for kind in BASE:
                out[f"n_{kind}"] = pa.array([sum(s[0] == kind for s in spans) for spans in found], pa.int64())
            out["base_sha256"] = pa.array([sha256(join_spans((s for s in x if s[0] in BASE), KINDS)) for x in found], pa.string())
            out["spans"] = pa.array([join_spans(x, KINDS) for x in found], pa.string())
            yield pa.record_batch(out)

    schema = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def redact(text: str) -> str:
    """The text with each span of personal data replaced by its kind, such as ``[EMAIL]``."""
    out, free = [], 0
    for kind, start, end, _ in sorted(pii_spans(text), key=lambda s: (s[1], KINDS[s[0]])):
        if start >= free:
            out += [text[free:start], f"[{kind.upper()}]"]
        free = max(free, end)
    return "".join([*out, text[free:]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data replaced in ``text``, and ``n_chars`` brought in line.

    Null texts stay null.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cleaned = [None if t is None else redact(t) for t in batch.column("text").to_pylist()]
            columns = dict(zip(batch.schema.names, batch.columns)) | {"text": pa.array(cleaned, pa.string())}
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([None if t is None else len(t) for t in cleaned], batch.schema.field("n_chars").type)
            yield pa.record_batch(list(columns.values()), names=list(columns))

    return docs.mapInArrow(clean, docs.schema)
