"""Personal data in texts. All names, numbers and addresses are made up for the tests."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from veritab.llm.personal_data import KINDS, learn_personal_data, luhn, mask_personal_data, pattern_spans, with_personal_data

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain(text):
    def fits(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return [
            True,
            kind == 1 and all(int(x) < 256 for x in found.split(".")),
            16 <= len(digits) <= 19 and luhn(digits),
            8 <= len(digits) <= 15,
        ][kind]

    return [[m.span() for m in re.finditer(p, text) if fits(k, m[0])] for k, p in enumerate(PATTERNS)]


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="a.@-+ 0145(_é", max_size=60))
def test_patterns_equal_plain_expressions(text):
    assert pattern_spans(text) == plain(text)


def card(pick):
    number = "".join(pick.choices("0123456789", k=15))
    return next(number + c for c in "0123456789" if luhn(number + c))


def test_spans_counts_and_masks(spark):
    pick = random.Random(1)
    texts = []
    for i in range(300):
        n = card(pick)
        spaced = " ".join(n[k : k + 4] for k in range(0, 16, 4))
        texts.append(f"Write to user{i}@mail.example or pay {n} again {spaced}. Born {1900 + i % 99}, 10.0.{i % 250}.7 é")
    texts += [None, "", "No data in 2024."]
    texts += ["jane.roe@mail.example wrote; jane.roe called +1 (499) 555-0100", "9" * 50_000 + "a" * 50_000 + "@"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = learn_personal_data(df)
    rows = {r.doc_id: r for r in with_personal_data(df, field).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts[:304]):
        base = plain(text or "")
        written = ",".join(f"{KINDS[k]}:{a}:{b}" for k, spans in enumerate(base) for a, b in spans)
        assert rows[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert [rows[i][f"n_{k}"] for k in KINDS] == [len(x) for x in base]
        assert not written or set(written.split(",")) <= set(rows[i].spans.split(","))
    assert rows[302].spans == ""
    assert "email:29:37" in rows[303].spans
    masked = {r.doc_id: r.text for r in mask_personal_data(df, field).collect()}
    assert masked[303] == "<EMAIL> wrote; <EMAIL> called <PHONE>"
    assert masked[302] == texts[302] and masked[300] is None and masked[304] == texts[304]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, spans int")
    assert with_personal_data(df, learn_personal_data(df)).count() == 0
