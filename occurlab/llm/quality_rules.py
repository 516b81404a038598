"""Line-first cleaning: judge every line on its own, drop the failing ones, then reject documents
that lose too much of their text or fail two whole-document limits.

Line rules, each aimed at one kind of junk:

- punctuation: runs of exclamation marks, or shouting in capitals;
- symbols: markup and filler characters beside most words;
- navigation: short items between separators such as ``|``;
- repetition: words that repeat the word before them;
- boilerplate: short licence, copyright and cookie notices.

A null text counts as empty: no words, every count zero, not kept. Rows repeat as they come in.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurlab.llm.common import WORD_SEPARATORS, free_name, read_table, split_words

SYMBOLS = b"#*$%&|<>"
SEPARATORS = ("|", "»", "•", "·", ">")
BULLETS = " \t•·»>"
# Whole phrases of notices, so that text about cookies, copyright or licences stays.
BOILERPLATE = re.compile(
    r"\ball rights reserved\b"
    r"|(?:^\W*|[.!?|]\s+|\b(?:is|are) )(?:licensed|released|distributed) under .*(?:\blicen[cs]e\b|\bcc\b|\bgpl)"
    r"|\bcopyright (?:\(c\)|©|\d{4}\b)|(?:\(c\)|©) ?(?:copyright )?\d{4}\b"
    r"|\b(?:web)?site uses cookies\b|\baccept all cookies\b|\bcookie (?:policy|settings|preferences)\b"
    r"|\bwe use cookies(?:\W*$| on (?:this|our)\b| and similar\b"
    r"| to (?:improve|ensure|enhance|personali[sz]e|analy[sz]e|give you|provide you|offer you)\b)"
    r"|\b(?:our|this) (?:privacy policy|terms of (?:use|service))\b|\bprivacy policy\W+(?:and )?terms of\b"
    r"|\benable javascript\b|\bsubscribe to our\b|\bsign up (?:for (?:our|free)|now|today|here)\b"
    r"|\blog in (?:to (?:your|continue|view|comment|post|reply)|or (?:sign up|register))\b"
    r"|^\W*(?:privacy policy|terms of (?:use|service)|sign up|log in)\W*$", re.IGNORECASE)
BASE_COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                "n_repeat_words long, base_failed boolean, kept boolean, lost_words long")


@dataclass(frozen=True)
class RuleLimits:
    """Limits of the line rules and of the document verdict."""

    min_words: int = 50  # shorter documents fail
    max_repeat_percent: int = 50  # more words inside repeated three-word windows fail
    max_lost: float = 0.3  # share of a document's words that failing lines may hold
    symbols_per_word: float = 0.5
    separators_per_word: float = 0.2
    shouted_words: float = 0.6
    exclaimed_words: float = 0.2
    doubled_words: float = 0.3
    boilerplate_words: int = 25  # longer lines are prose that mentions a notice


def repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that occurs at least twice."""
    if len(words) < 4:
        return 0
    last_place = dict(zip(words, range(len(words))))
    ids = np.array(list(map(last_place.__getitem__, words)), np.int64)
    pairs = ids[:-1] * len(words) + ids[1:]
    if len(words) > 2_000_000:  # keeps the product below within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(words) + ids[2:],
                                 return_inverse=True, return_counts=True)
    repeated = count[window] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:len(words) - 2 + shift] |= repeated
    return int(inside.sum())


def failing_rule(line: str, words: list[bytes], limits: RuleLimits) -> str | None:
    """Name of the first rule that ``line`` fails, or None. Lines without words pass."""
    n = len(words)
    if not n:
        return None
    if n >= 3 and sum(map(line.lstrip(BULLETS).count, SEPARATORS)) > limits.separators_per_word * n:
        return "navigation"
    raw = line.encode()
    if len(raw) - len(raw.translate(None, SYMBOLS)) > limits.symbols_per_word * n:
        return "symbols"
    if line.count("!!") > limits.exclaimed_words * n:
        return "punctuation"
    if n >= 4 and sum(map(bytes.isupper, words)) > limits.shouted_words * n:
        return "punctuation"
    if n >= 6 and sum(map(bytes.__eq__, words, words[1:])) > limits.doubled_words * n:
        return "repetition"
    if n <= limits.boilerplate_words and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def judge(text: str | None, limits: RuleLimits) -> tuple:
    """All counts and the verdict of one document, with its text without failing lines last."""
    text = text or ""
    raw = text.encode()
    words, filled, kept_lines, lost = [], [], [], 0
    for line in text.split("\n"):
        inside = split_words(line)
        if inside:
            filled.append(line)
            words += inside
        if failing_rule(line, inside, limits):
            lost += len(inside)
        else:
            kept_lines.append(line)
    n = len(words)
    repeats = repeated_words(words)
    failed = n < limits.min_words or 100 * repeats > limits.max_repeat_percent * n
    return (n, len(text) - sum(map(text.count, WORD_SEPARATORS)),
            len(raw) - len(raw.translate(None, SYMBOLS)), len(filled) - len(set(filled)), repeats,
            failed, not failed and lost <= limits.max_lost * n, lost, "\n".join(kept_lines))


def judge_documents(docs: DataFrame, limits: RuleLimits = RuleLimits(), with_text: bool = False,
                    verdict: str = "verdict") -> DataFrame:
    """``docs`` with one more column ``verdict``: the counts, ``kept``, and with ``with_text``
    also ``clean_text``, the document without its failing lines."""
    schema = BASE_COLUMNS + (", clean_text string" if with_text else "")
    names = [part.split()[0] for part in schema.split(", ")]

    def of(texts: pd.Series) -> pd.DataFrame:
        rows = [judge(t, limits)[:len(names)] for t in texts]
        return pd.DataFrame(rows, columns=names)

    # Marked as non-deterministic so that a later filter on the verdict doesn't run it again.
    judged = F.pandas_udf(of, schema).asNondeterministic()
    return docs.select("*", judged("text").alias(verdict))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_documents(docs).select("doc_id", "verdict.*")


def keep_clean_documents(docs: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """The documents that pass, without their failing lines; ``n_chars`` follows the new text.
    Other columns stay as they are."""
    verdict = free_name(docs, "verdict")
    judged = judge_documents(docs, limits, with_text=True, verdict=verdict)
    changed = {"text": F.col(f"{verdict}.clean_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(f"{verdict}.clean_text").cast(docs.schema["n_chars"].dataType)
    return judged.filter(F.col(f"{verdict}.kept")).withColumns(changed).select(*docs.columns)
