"""Personal data against a plain search of small texts. All names, numbers and addresses are made up."""

import hashlib
import re
import time

import pytest

pytest.importorskip("occurlab.llm")

from occurlab.llm import personal_data

TEXTS = [
    None, "", "no data here", "mail a.b@x-y.example.org@c.de or @example.com, x@y",
    "host 10.0.0.256, 1.2.3.4.5 and 0010.1.1.1", "pay 4111 1111-1111 1111 or 4111 1111 1111 1112",
    "call +44 (20) 7946-0958.", "+1 (555) 010-0199 192.0.2.7 follows", "4111111111111111 5500005555555559",
    "IBAN DE89 3704 0044 0532 0130 00 KONTO", "DE88 3704 0044 0532 0130 00", "tel. 030 / 901820, page 030 / 901820",
    "born 12.05.1980, printed 12.05.1980 in the year after it all, which was a long while before this one",
    "ssn 123-45-6789", "ünï x@ü.de ä@b.co", "a" * 200_000 + " " + "1" * 200_000 + "." * 1000 + "+" * 1000,
]


def plain(text):
    """The plain kinds by their definitions, one regular expression each."""
    text = text or ""

    def digits(found):
        return re.sub("[^0-9]", "", found.group())

    def luhn(number):
        return sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(number))) % 10 == 0

    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m.group().split("."))]
    found += [("card", m) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
              if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return [(kind, *m.span()) for kind, m in found]


def test_plain_spans_equal_the_definitions():
    for text in TEXTS[:-1]:
        found = [(s["kind"], s["start"], s["end"]) for s in personal_data.spans_of(text) if s["plain"]]
        assert found == plain(text), text


def test_added_spans_need_a_checksum_or_a_word_nearby():
    def added(text):
        return [(s["kind"], text[s["start"]:s["end"]]) for s in personal_data.spans_of(text) if not s["plain"]]

    assert added(TEXTS[7]) == [("phone", "+1 (555) 010-0199")]
    assert added(TEXTS[8]) == [("card", "4111111111111111"), ("card", "5500005555555559")]
    assert added(TEXTS[9]) == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert added(TEXTS[10]) == []
    assert added("tel. 030 / 901820") == [("phone", "030 / 901820")]
    assert added("page 030 / 901820") == []
    assert added(TEXTS[12]) == [("birth_date", "12.05.1980")] * 2
    assert added("printed 12.05.1980") == []
    assert added(TEXTS[13]) == [("social_security", "123-45-6789")]


def test_long_runs_take_linear_time():
    start = time.time()
    for run in ("a", "1", "1.", "+1 ", "@", "a@", "1 ", "A1", "(", "1-", "19"):
        personal_data.spans_of(run * (400_000 // len(run)))
    assert time.time() - start < 20


def test_spans_and_masks_of_a_table(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "again")],
                                 "doc_id long, text string, spans string")
    rows = personal_data.find_personal_data(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    assert all([(s.kind, s.start, s.end) for s in r.spans if s.plain] == plain(TEXTS[r.doc_id])
               for r in rows if r.doc_id < len(TEXTS) - 1)
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[0] is None and texts[1] == "" and texts[2] == TEXTS[2]
    assert texts[7] == "<phone> <ip> follows"
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_digest_of_a_written_table(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    for row in personal_data.document_personal_data(spark, str(tmp_path)).collect():
        if row.doc_id == len(TEXTS) - 1:
            continue
        spans = plain(TEXTS[row.doc_id])
        text = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(kind == k for k, *_ in spans) for kind in ("email", "ip", "card", "phone")]
