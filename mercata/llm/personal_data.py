"""Find personal data in texts: patterns propose spans, checksums confirm, nearby words decide."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "social_security")
BASE_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digit runs are taken whole, so a long run without a match is read once only.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Characters of an account number in each country that uses them.
_IBAN_SIZE = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
_SOCIAL_SECURITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_NOT_DIGITS = re.compile(r"[^0-9]+")

#: Words within this many characters of a span change its score.
_NEAR = 60
_FOR = {
    "iban": ("iban", "account", "bank", "konto", "cuenta", "compte"),
    "social_security": ("ssn", "social security", "taxpayer", "insurance number"),
}
_AGAINST = ("version", "isbn", "order no", "part no", "serial")
_START = {"iban": 0.9, "social_security": 0.4}
_ENOUGH = 0.5


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international account number has valid check digits."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    m = _IBAN.search(text)
    while m:
        start, size = m.start(), _IBAN_SIZE.get(m[0][:2])
        # upper-case words or another number may follow, so the country's length sets the end
        places = [k for k in range(start, m.end()) if text[k] != " "][:size]
        end = places[-1] + 1
        if len(places) == size and (end == m.end() or text[end] == " ") and mod_97(text[start:end].replace(" ", "")):
            yield start, end
        else:
            end = start + 1  # what the pattern took may hold the start of a number
        m = _IBAN.search(text, end)


def _context_score(kind: str, text: str, start: int, end: int) -> float:
    near = text[max(0, start - _NEAR):end + _NEAR].lower()
    return _START[kind] + 0.3 * any(w in near for w in _FOR[kind]) - 0.5 * any(w in near for w in _AGAINST)


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """All spans ``(start, end, kind)`` of a text, in order of start and kind; ends are exclusive."""
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((*m.span(), "phone"))
    for kind, spans in (("iban", _ibans(text)), ("social_security", (m.span() for m in _SOCIAL_SECURITY.finditer(text)))):
        for start, end in spans:
            if _context_score(kind, text, start, end) >= _ENOUGH:
                found.append((start, end, kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def mask(text: str) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans merge."""
    out, at = [], 0
    for start, end, kind in find_spans(text):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


_SPAN_COLUMNS = ", ".join([*(f"n_{k} bigint" for k in BASE_KINDS), "base_sha256 string", "spans string"])


def _described(batches):
    for batch in batches:
        rows = [find_spans(text.as_py() or "") for text in batch.column(1)]
        listed = [[(k, f"{k}:{a}:{b}") for a, b, k in spans] for spans in rows]
        base = [",".join(s for k, s in spans if k in BASE_KINDS) for spans in listed]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array([sum(k == kind for *_, k in spans) for spans in rows], pa.int64()) for kind in BASE_KINDS],
             pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
             pa.array([",".join(s for _, s in spans) for spans in listed], pa.string())],
            names=["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"])


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """Counts, a digest and the list of the personal data in every whole text.

    Takes ``doc_id`` and ``text``; returns a row per input row: ``n_email``, ``n_ip``, ``n_card``
    and ``n_phone``, ``base_sha256`` (digest of those four kinds' spans) and ``spans`` (all kinds, as
    ``kind:start:end`` in code points). A null or empty text has no spans.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _described, f"doc_id {kind}, {_SPAN_COLUMNS}")


def _masked(batches):
    for batch in batches:
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array([t if (t := x.as_py()) is None else mask(t) for x in batch.column(at)], pa.string()))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same table with all personal data in ``text`` masked; null texts stay null."""
    return docs.withColumn("text", F.col("text").cast("string")).mapInArrow(_masked, docs.schema)
