"""Personal data spans against plain patterns. All personal data here is made up for the test."""

import hashlib
import random
import re

from mercata.llm.personal_data import find_spans, mask, mask_personal_data, personal_data_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) \
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15:
                found.append((m.start(), order, m.end(), kind))
    return [(a, b, k) for a, _, b, k in sorted(found)]


def base(text):
    return [s for s in find_spans(text) if s[2] in PLAIN]


def test_equals_plain_patterns():
    rng = random.Random(11)
    signs = ["@", ".", "-", "+", " ", "a", "B.c", "é", "1", "22", "4111 1111 1111 1111", "10.0.0.255", "@x.y", "+49 (30) 123456", "256", "\n", "_%"]
    for _ in range(20_000):
        text = "".join(rng.choices(signs, k=rng.randrange(1, 14)))
        assert base(text) == plain_spans(text), text


def test_long_runs_are_read_once():
    for sign in ("a", "1", "+", "@", "1.", "A1 ", "+1", "a@"):
        find_spans(sign * 200_000)


def test_method_adds_confirmed_spans():
    assert [k for *_, k in find_spans("bank DE89 3704 0044 0532 0130 00 THE END")] == ["iban"]
    assert find_spans("bank DE88 3704 0044 0532 0130 00") == []
    assert [k for *_, k in find_spans("her SSN is 078-05-1120")] == ["social_security"]
    assert find_spans("part no 078-05-1120") == []
    assert mask("é mail a.b@c.de, call +49 30 1234567.") == "é mail <email>, call <phone>."


def test_account_numbers_side_by_side():
    # well-known example numbers, not real accounts
    first, second = "GB29 NWBK 6016 1331 9268 19", "DE89 3704 0044 0532 0130 00"
    assert find_spans(f"{first} {second}") == [(0, 27, "iban"), (28, 55, "iban")]
    assert find_spans(f"PO12 IBAN {first}") == [(10, 37, "iban")]
    assert mask(f"{first} {second} {first}") == "<iban> <iban> <iban>"


def test_tables(spark):
    rows = [(1, None, 5), (1, "", 5), (2, "a@b.c 1.2.3.4", None), (2, "a@b.c 1.2.3.4", None), (None, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans int")
    found = sorted(map(tuple, personal_data_spans(docs).collect()), key=str)
    digest = [hashlib.sha256(x).hexdigest() for x in (b"", b"email:0:5,ip:6:13")]
    assert found == sorted([(i, *(2 * [int("@" in (t or ""))]), 0, 0, digest["@" in (t or "")], "email:0:5,ip:6:13" if "@" in (t or "") else "")
                            for i, t, _ in rows], key=str)
    assert personal_data_spans(docs.limit(0)).count() == 0
    assert sorted(map(tuple, mask_personal_data(docs).collect()), key=str)[0] == (1, "", 5)
    assert mask_personal_data(docs).schema == docs.schema
