import random
import re

from quayside.llm import pii

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(digits))) % 10 == 0


def plainly(text):
    out = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text):
            digits = re.sub(r"\D", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, *m.span()))
    return out


def test_fixed_forms_match_their_plain_definition():
    rng = random.Random(6)
    parts = ["4111 1111 1111 1111", "4111111111111111", "+1 (555) 010-9999", "10.0.0.1", "256.1.1.1", "a.b@c-d.ef", "@", ".", " ", "-", "+",
             "1", "42", "é", "x", "..", "(", "0001.2.3.4", "+12-345.678 90"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        assert pii.fixed_forms(text) == plainly(text), text
    for long in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" * 150_000, "a@" * 150_000, "a@b" + "-" * 300_000):
        pii.fixed_forms(long)


def test_context_finds_unseen_identifiers_and_masks_them(spark):
    # Invented numbers: the words "reach me" lead to valid phone numbers, then to one of another form.
    texts = [f"please reach me +1 (555) 010-{i:04d} now" for i in range(20)] + [
        "or reach me 5550-1234567 instead", "the year 2024 and the code 123456", None, "", "x" * 100_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    found = {r.doc_id: [tuple(s) for s in r.found] for r in pii.find_personal_data(docs).collect()}
    assert found[20] == [("other", 12, 24)]
    assert found[0] == [("phone", 16, 33)] and not any(found[i] for i in (21, 22, 23, 24))
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns
    text = {r.doc_id: r.text for r in masked.collect()}
    assert text[20] == "or reach me [other] instead" and text[0] == "please reach me [phone] now" and text[22] is None
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_rare_patterns_count_in_a_large_corpus(spark):
    # Invented numbers: most phone numbers follow other words, and "desk" is only known from what "reach me" found.
    texts = [f"please reach me +1 (555) 010-{i:04d} now" for i in range(20)] + [f"reach me 5550-{i:07d}, desk 5550-{i:07d}" for i in range(6)]
    docs = spark.createDataFrame([(t,) for t in [*texts, "or reach me 5550-1234567 instead", "at desk 7770-7654321 today"]], "text string")
    others = spark.range(300_000).selectExpr("concat('dial +1 (555) ', lpad(id, 7, '0')) text")
    found = pii.find_personal_data(docs.unionByName(others)).where("text like 'or reach%' or text like 'at desk%'").collect()
    assert [[tuple(s) for s in r.found] for r in found] == [[("other", 12, 24)], [("other", 8, 20)]]
