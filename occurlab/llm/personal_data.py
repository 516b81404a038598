"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Four plain kinds are always reported when their pattern and check hold: e-mail addresses, IP
addresses, payment cards (Luhn) and international phone numbers. Further rules add what those miss:
cards and phone numbers that run into the next number, bank accounts (IBAN, mod 97), and phone
numbers, birth dates and social security numbers that only the words around them give away. An added
span needs a score of at least ``LEAST_SCORE`` and never overlaps a span found before it.

Every pattern takes time in proportion to the text, whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from occurlab.llm.common import read_table

LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
PLAIN_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "birth_date", "social_security")
SPAN_TYPE = "array<struct<kind string, start int, end int, score double, plain boolean>>"

NAME_BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only where a run of digits starts keeps the search linear and finds the same addresses.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{2,5}\)?(?:[ ./-]{1,3}[0-9]{2,8}){1,4}(?![0-9])")
BIRTH_DATE = re.compile(r"(?<![0-9])(?:[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}"
                        r"|(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2})(?![0-9])")
SOCIAL_SECURITY = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Length of an account number by country.
IBAN_LENGTHS = {
    "AD": 24, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20,
    "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GI": 23, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26,
    "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28,
    "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TR": 26,
}

# Words near a span that speak for its kind, in English, German, French and Spanish.
CONTEXT = {
    "email": "e-?mail|mail|contact|kontakt|correo|courriel",
    "ip": "ip|address|adresse|host|server|login|dirección",
    "card": "card|credit|visa|mastercard|amex|payment|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|telephone|mobile|cell|call|fax|telefon|handy|mobil|anruf|téléphone|portable|"
             "appelez|teléfono|móvil|llame",
    "iban": "iban|account|bank|konto|compte|banque|cuenta|banco",
    "birth_date": "born|birth|birthday|dob|geboren|geburtsdatum|née?|naissance|nacid[oa]|nacimiento",
    "social_security": "ssn|social security|social|security number",
}
CONTEXT = {kind: re.compile(rf"(?<!\w)(?:{words})(?!\w)", re.IGNORECASE) for kind, words in CONTEXT.items()}
# Scores without and with such a word.
SCORES = {
    "email": (0.9, 1.0), "ip": (0.6, 0.9), "card": (0.7, 1.0), "phone": (0.7, 1.0), "iban": (0.8, 1.0),
    "local_phone": (0.2, 0.7), "birth_date": (0.1, 0.8), "social_security": (0.4, 0.9),
}


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """The check of account numbers: letters count as 10 to 35, the first four characters go last."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Each is sought around its at sign, so that long words without
    one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and NAME_BEFORE_AT.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        # No later address can use what lies before this sign.
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", max(done, at + 1))


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def plain_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in emails(text):
        yield "email", start, end
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.group().split(".")):
            yield "ip", *found.span()
    for found in CARD.finditer(text):
        if is_card(found.group()):
            yield "card", *found.span()
    for found in PHONE.finditer(text):
        if 9 <= len(digits_of(found.group())) <= 15:
            yield "phone", *found.span()


def cards_in_runs(text: str) -> Iterator[tuple[int, int]]:
    """Cards written as one group, or as groups of four, in a longer run of digits."""
    for run in CARD.finditer(text):
        if len(run.group()) > 13 and not is_card(run.group()):
            for found in re.finditer(r"(?<![0-9])[3-6](?:[0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])",
                                     run.group()):
                if is_card(found.group()):
                    yield run.start() + found.start(), run.start() + found.end()


def phones_in_runs(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Phone numbers that run into a number after them: they end before a span already taken, and
    before the group of digits that would make them too long."""
    for run in PHONE.finditer(text):
        if len(digits_of(run.group())) <= 15:
            continue
        limit = min([start for start, _ in taken if start > run.start()], default=run.end())
        count, end = 0, run.start()
        for group in re.finditer("[0-9]+", run.group()):
            stop = run.start() + group.end()
            if stop > limit or count + len(group.group()) > 15:
                break
            count, end = count + len(group.group()), stop
        if count >= 9:
            yield run.start(), end


def accounts(text: str) -> Iterator[tuple[int, int]]:
    for found in IBAN.finditer(text):
        length, end = IBAN_LENGTHS.get(found.group()[:2], 0), found.start()
        for _ in range(length):
            end += 1 + text.startswith(" ", end)
        account = text[found.start():end].replace(" ", "")
        if length and end <= found.end() and len(account) == length and passes_mod_97(account):
            yield found.start(), end


def added_spans(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[str, str, int, int]]:
    """Kind, key of its scores, start and end of what the further rules propose."""
    for start, end in cards_in_runs(text):
        yield "card", "card", start, end
    for start, end in phones_in_runs(text, taken):
        yield "phone", "phone", start, end
    for start, end in accounts(text):
        yield "iban", "iban", start, end
    for kind, pattern in (("birth_date", BIRTH_DATE), ("social_security", SOCIAL_SECURITY)):
        for found in pattern.finditer(text):
            yield kind, kind, *found.span()
    for found in LOCAL_PHONE.finditer(text):
        if 7 <= len(digits_of(found.group())) <= 13:
            yield "phone", "local_phone", *found.span()


def scored(text: str, kind: str, scores: str, start: int, end: int) -> float:
    near = text[max(0, start - CONTEXT_CHARS):start] + "\n" + text[end:end + CONTEXT_CHARS // 2]
    return SCORES[scores][CONTEXT[kind].search(near) is not None]


def spans_of(text: str | None) -> list[dict]:
    """All spans of one text: by kind, then by start. Positions count code points, ends exclusive."""
    text, spans = text or "", []
    for kind, start, end in plain_spans(text):
        spans.append({"kind": kind, "start": start, "end": end, "plain": True,
                      "score": scored(text, kind, kind, start, end)})
    if re.search("[0-9]", text):
        taken = sorted((s["start"], s["end"]) for s in spans)
        for kind, scores, start, end in added_spans(text, taken):
            score = scored(text, kind, scores, start, end)
            if score >= LEAST_SCORE and not any(s["start"] < end and start < s["end"] for s in spans):
                spans.append({"kind": kind, "start": start, "end": end, "plain": False, "score": score})
    order = PLAIN_KINDS + ADDED_KINDS
    return sorted(spans, key=lambda s: (order.index(s["kind"]), s["start"]))


def personal_spans(texts: pd.Series) -> pd.Series:
    return texts.map(spans_of)


def masked_texts(texts: pd.Series) -> pd.Series:
    def masked(text: str | None) -> str | None:
        if text is None:
            return None
        parts, done = [], 0
        for span in sorted(spans_of(text), key=lambda s: (s["start"], -s["end"])):
            if span["start"] >= done:
                parts += [text[done:span["start"]], f"<{span['kind']}>"]
            done = max(done, span["end"])
        return "".join(parts) + text[done:]

    return texts.map(masked).astype(object)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``: kind, start, end, score and whether a plain
    rule found it. A null or empty text has none; repeated rows are reported each time."""
    return docs.select("doc_id", F.pandas_udf(personal_spans, SPAN_TYPE)("text").alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``<email>``."""
    return docs.withColumn("text", F.pandas_udf(masked_texts, "string")("text"))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: the number of plain spans of each kind, a digest of them, and
    the positions of all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: s.plain)
    kinds = F.transform(plain, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in PLAIN_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
