"""Personal data: base spans against plain regular expressions, learned ones on planted secrets."""

from __future__ import annotations

import hashlib
import random
import re

from feedyard.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# All addresses, numbers and keys are made up for the test.
TEXTS = [
    None, "", "no data", "😀 a.b@c.de, a@b.com+x@c.de f@g h@i.j.k. @x.y", "1.2.3.4.5.6.7.8 999.1.2.3.4 001.002.255.0256 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 12", "+1 (456) 555-2186 or +44 20 7946 0958- +1 2 +123456789012345678",
    "+1 (269) 555-3296 4111111111111111", "x" * 50000 + "@" + "y" * 10, "1 " * 9000, "a@b" + ".c" * 5000, "7" * 20000,
    "é 0.0.0.0\n 10.0.0.1", "5-5-5-5-5-5-5-5-5-5-5-5-5-7",
]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute(text):
    out = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fine = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if fine:
                out.append((m.start(), number, m.end(), kind))
    return [(k, s, e) for s, _, e, k in sorted(out)]


def test_base_spans_equal_plain_patterns(spark):
    pick = random.Random(11)
    parts = ["4111 1111", "1", "12", "@", "a", "b.c", ".", "-", " ", "+", "+1 ", "(", "255", "4242424242424242", "é", "😀", "\n"]
    texts = TEXTS + ["".join(pick.choices(parts, k=pick.randrange(1, 40))) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    got = {r.doc_id: r for r in personal_data.personal_data_report(personal_data.find_personal_data(docs)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = brute(text)
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in want)
        kept = ",".join(s for s in got[i].spans.split(",") if not s.startswith("secret"))
        assert kept == listed, (i, text[:80])
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (got[i].n_email, got[i].n_card) == (sum(k == "email" for k, *_ in want), sum(k == "card" for k, *_ in want))


def test_learned_spans(spark):
    pick, rows = random.Random(2), []
    for i in range(400):
        words = pick.choices(["the", "of", "version 3.", "CC BY-NC 4.0", "in 1999", "page 12,", "x=1", "and"], k=30)
        secret = None
        if i % 10 == 0:
            secret = "AKIA" + "".join(pick.choices("ABCDEFGH234567", k=16))
        elif i % 10 == 5:
            secret = "password=" + "".join(pick.choices("abcdefgh234567", k=10))
        if secret:
            words[15] = f'"{secret}",'
        rows.append((i, " ".join(words), secret))
    docs = spark.createDataFrame(rows, "doc_id long, text string, secret string")
    got = {r.doc_id: r.spans for r in personal_data.personal_data_report(personal_data.find_personal_data(docs)).collect()}
    for i, text, secret in rows:
        at = text.find(secret) if secret else 0
        assert got[i] == (f"secret:{at}:{at + len(secret)}" if secret else ""), text


def secrets_found(spark, cases):
    """For each text whether exactly its secret is found, among texts with ordinary numbers."""
    texts = [text for text, _ in cases] + ["in 1999 the version 3. of page 12, x=1"] * 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.personal_data_report(personal_data.find_personal_data(docs)).collect()}
    return [got[i] == f"secret:{t.rindex(s)}:{t.rindex(s) + len(s)}" for i, (t, s) in enumerate(cases)]


def test_secrets_behind_a_lone_equals_sign(spark):
    # Made up for the test; the last one stands behind more matches than are placed together.
    cases = [("my password = hunter22x", "hunter22x"), ("x=1 token = \"ab12cd\" and", "ab12cd"), ("1 " * 256 + "passwd = hunter22x", "hunter22x")]
    assert secrets_found(spark, cases) == [True] * len(cases)


def test_passwords_of_letters_only(spark):
    # Made up for the test.
    cases = [("password: CorrectHorse", "CorrectHorse"), ("Passwort = geheimnis.", "geheimnis"), ("the passwd : 'Battery' is", "Battery")]
    assert secrets_found(spark, cases) == [True] * len(cases)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(docs).collect() == []
