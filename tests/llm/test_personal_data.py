"""All names and numbers here are made up for the tests."""

import random
import re

from reelhouse.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(c) * 2 - 9 * (int(c) > 4) if i % 2 else int(c) for i, c in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def confirmed(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_base_kinds_match_plain_searches(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("0123456789@.-+ (a") for _ in range(150)) for _ in range(300)]
    texts += [None, "", "a@b.com_c@d.ef x@y", "1.2.3.4.5.6.7.8 001.002.3.4", "9" * 30000, "é\U0001F600 x@y.zz", "1 2 " * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.personal_data_report(docs).collect():
        want = [
            f"{kind}:{m.start()}:{m.end()}"
            for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, texts[row.doc_id] or "")
            if confirmed(kind, m[0])
        ]
        assert [s for s in row.spans.split(",") if s.split(":")[0] in PATTERNS] == want


def test_checksums_and_context(spark):
    far = "." * 60
    text = f"iban DE89370400440532013000, not DE89370400440532013001; ssn 123-45-6789 {far} 123-45-6789"
    docs = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, personal_data string")
    kinds = [s["kind"] for s in personal_data.find_personal_data(docs).first()["personal_data"]]
    assert kinds == ["iban", "ssn"]


def test_bank_accounts_end_before_the_next_word(spark):
    texts = [
        "IBAN ES91 2100 0418 4502 0005 1332 BIC CAIXESBB", "BE68 5390 0754 7034 BIC X", "BE68539007547034 2024",
        "REF AB12 CODE 3456 BE68 5390 0754 7034 EUR", "DE89 3704 0044 0532 0130 00 OK",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert [masked[i] for i in range(len(texts))] == [
        "IBAN [IBAN] BIC CAIXESBB", "[IBAN] BIC X", "[IBAN] 2024", "REF AB12 CODE 3456 [IBAN] EUR", "[IBAN] OK",
    ]


def test_masking_keeps_rows_and_columns(spark):
    rows = [(1, "mail a@b.com or +49 30 1234567."), (1, "mail a@b.com or +49 30 1234567."), (2, None), (3, "nothing")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert sorted(r.text or "" for r in masked.collect()) == ["", "mail [EMAIL] or [PHONE].", "mail [EMAIL] or [PHONE].", "nothing"]


def test_masking_keeps_columns_of_any_name(spark):
    names = ["personal_data", "row", "email", "ip", "_found_email"]
    docs = spark.createDataFrame([("a@b.test", *names)], ", ".join(f"{n} string" for n in ["text", *names]))
    assert personal_data.mask_personal_data(docs).collect() == [("[EMAIL]", *names)]
