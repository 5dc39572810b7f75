"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass over a text finds the places where personal data can be:
at-signs, digits, schemes and the words that announce an account or a secret.
From each anchor a parser for its kind expands to the boundaries and validates
what lies between. Text without anchors costs nothing further.
"""

from __future__ import annotations

import re
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import documents_of

#: All kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "login", "secret")
SPAN = "array<struct<start: int, end: int, kind: string>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: Every character that an address, a card or a phone number can have.
NUMERIC = frozenset("0123456789 ().+-")
NUMERIC_RUN = re.compile(r"[0-9 ().+-]+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[ :]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
USER_INFO = re.compile(r"[^\s/?#@:]++:[^\s/?#@]++(?=@)")
SECRET = re.compile(r"[\"']?([^\s\"',;]{8,}+)")
ACCESS_KEY = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")

#: Words that announce an account number or a secret, in the spellings that are searched for.
ACCOUNT_CUES = ("IBAN", "Iban", "iban")
SECRET_CUES = ("password=", "Password=", "PASSWORD=", "passwd=", "secret=", "SECRET=", "token=", "TOKEN=", "api_key=", "API_KEY=")
ACCESS_KEY_CUES = ("AKIA", "ASIA")


@cache
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    cues = {"email": "@", "number": "0123456789", "login": ("://",), "iban": ACCOUNT_CUES, "secret": SECRET_CUES, "access key": ACCESS_KEY_CUES}
    for kind, words in cues.items():
        for word in words:
            automaton.add_word(word, kind)
    automaton.make_automaton()
    return automaton


def spans(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all personal data, in code points with the end exclusive.

    Spans of one kind do not overlap; a text may have overlapping spans of
    different kinds. Null and empty texts have none.
    """
    if not text:
        return []
    found: list[tuple[int, int, str]] = []
    reach = dict.fromkeys(("email", "number", "secret"), 0)
    for last, anchor in _anchors().iter(text):
        if anchor == "email":
            start = last
            while start > reach["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            domain = DOMAIN.match(text, last + 1)
            if domain and start < last:
                found.append((start, domain.end(), "email"))
                reach["email"] = domain.end()
        elif anchor == "number":
            if last >= reach["number"]:
                start = last
                while start > reach["number"] and text[start - 1] in NUMERIC:
                    start -= 1
                reach["number"] = NUMERIC_RUN.match(text, start).end()
                found += _numbers(text, start, reach["number"])
        elif anchor == "iban":
            match = IBAN.match(text, last + 1)
            if match and _valid_iban(match[1]):
                found.append((*match.span(1), "iban"))
        elif anchor == "login":
            match = USER_INFO.match(text, last + 1)
            if match:
                found.append((*match.span(), "login"))
        elif last < reach["secret"]:
            continue
        elif anchor == "secret":
            match = SECRET.match(text, last + 1)
            if match:
                found.append((*match.span(1), "secret"))
                reach["secret"] = match.end()
        elif ACCESS_KEY.match(text, last + 1) and not text[max(0, last - 4) : last - 3].isalnum():
            found.append((last - 3, last + 17, "secret"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _numbers(text: str, start: int, end: int) -> list[tuple[int, int, str]]:
    """The network addresses, card and phone numbers in a stretch of numeric characters."""
    found = [(*m.span(), "ip") for m in IP.finditer(text, start, end) if all(_at_most_255(part) for part in m[0].split("."))]
    for match in CARD.finditer(text, start, end):
        digits = [int(c) for c in match[0] if c.isdigit()]
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((*match.span(), "card"))
    for match in PHONE.finditer(text, start, end):
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append((*match.span(), "phone"))
    return found


def _at_most_255(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _valid_iban(text: str) -> bool:
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``; see :func:`spans`."""

    @F.pandas_udf(SPAN)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([spans(t) for t in texts])

    return documents_of(docs).select("doc_id", find("text").alias("spans"))


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str | None) -> str | None:
    """The text with its personal data replaced by the kind in angle brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind in spans(text):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with :func:`redact` applied to ``text``, and ``n_chars``, where there is one, counted anew."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t) for t in texts])

    clean = docs.withColumn("text", redacted(docs["text"]))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
