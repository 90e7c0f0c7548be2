"""Personal data: strict spans against plain patterns, further spans, odd texts.  All data here is made up."""

import random
import re

from tillroll.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    spans = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 12 <= len(digits) <= 19 and pd.luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((*m.span(), kind))
    return sorted(spans, key=lambda s: (s[0], list(PLAIN).index(s[2])))


def test_strict_spans_equal_the_plain_patterns():
    rng = random.Random(1)
    bits = ["a", "b-c", "@", ".", "1", "23", "255", "4111 1111 1111 1111", "+1 (555) 555-0100", "x@y.z", " ", "-", "é", "_", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 12)))
        assert pd.strict_spans(text) == plain_spans(text), text
    assert pd.strict_spans("a" * 300 + "@b.c") == [(0, 304, "email")]
    assert pd.strict_spans("a" * 300_000) == pd.strict_spans("") == []


def test_model_adds_other_ways_of_writing(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        said = rng.choice([
            f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}", f"{rng.randint(1, 255)}.7.8.9", "2.0.",
            f"page {rng.randint(1, 99)}", f"in {rng.randint(1900, 2030)}",
        ])
        rows.append((i, f"some words {said} and more words"))
    odd = [None, "", "no digits", "call (555) 555-0123 now", "page 12 of 30", "1 " * 50_000, "版 2.0. x"]
    rows += [(1000 + i, t) for i, t in enumerate(odd)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in pd.personal_data(frame).collect()}
    assert len(got) == len(rows)
    assert got[1003].spans == "phone:5:19" and got[1003].n_phone == 0
    assert [got[1000 + i].spans for i in (0, 1, 2, 4, 6)] == [""] * 5
    for key, text in rows[:400]:
        assert got[key].spans == pd.written(plain_spans(text)), text
    assert pd.personal_data(frame.limit(0)).count() == 0
