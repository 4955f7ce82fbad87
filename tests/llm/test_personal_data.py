import re

from brezo.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def by_hand(text):
    spans = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


#: Made-up contact data.
TEXTS = [
    None, "", "plain words only", "é😀 mail bob.x@mail.example.com, or a@b.c_d@e.f-g.h now", "x@y z@q. @a.b a@@b.c",
    "10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8 and 0000255.01.1.1", "4111 1111 1111 1111 or 4111-1111-1111-1112",
    "call +34 (600) 123-456. or +1 2 or ++49 30 1234567 9", "+4111111111111111 12 345", "9" * 5000 + " " + "a" * 5000 + "@",
    "1.1.1." * 50, "a.b+c@d.e " * 300,
]


def test_spans_equal_the_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, base int")
    rows = personal_data.personal_data(docs).select("*", personal_data.span_list("base").alias("list")).collect()
    assert {r.doc_id: r["list"] for r in rows} == {i: by_hand(t) for i, t in enumerate(TEXTS)}
    for r in rows:
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(r.base)
    assert personal_data.personal_data(docs.limit(0)).count() == 0


def test_many_matches_in_one_text(spark):
    text = " ".join(f"{i} 10.0.{i % 300}.1" for i in range(50_000))
    row = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id int, text string")).select(
        "n_ip", personal_data.span_list("base").alias("list")).first()
    assert row["list"] == by_hand(text) and row.n_ip > 40_000


def test_words_that_give_an_entity_away(spark):
    texts = [f"note {i} from Archibald at arch@ibald.example today number {'x' * i} ok" for i in range(1, 6)]
    texts += [f"nothing today about anyone at all, ok? A note {'y' * i} from here" for i in range(60)]
    texts.append("far from any address: “ARCHIBALD” and archibalds")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: r.spans for r in personal_data.personal_data(docs).collect()}
    assert {s.found for s in rows[0] if s.kind == "term"} == {"Archibald", "number"}
    assert all(not spans for doc, spans in rows.items() if 5 <= doc < 65)
    assert [(s.start, s.end, s.found) for s in rows[65]] == [(23, 32, "ARCHIBALD")]
    clean = {r.doc_id: r.text for r in personal_data.sanitized(docs).collect()}
    assert clean[0] == "note 1 from <term> at <email> today <term> x ok"
    assert clean[7] == texts[7]
