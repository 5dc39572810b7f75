"""Counts that describe the surface of a text, for quality models and rules."""

from __future__ import annotations

import re
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import documents_of

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
COUNTS = (
    "n_chars",
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_symbols",
    "n_exclamations",
    "n_capitals",
    "n_digits",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
LINE_WITH_WORD = re.compile(rb"[^\x20\x09-\x0d]")


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; all 0 for null.

    Words are runs of anything but ASCII white space. Repeated lines have a word
    and equal an earlier line; repeated words lie in a run of five words that the
    text has at least twice, the first time included.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if LINE_WITH_WORD.search(line)]
    octets = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = len(data) - int(octets[128:192].sum())
    blanks = int(octets[[9, 10, 11, 12, 13, 32]].sum())
    return (
        chars,
        len(words),
        chars - blanks,
        len(set(words)),
        int(octets[list(SYMBOLS)].sum()),
        int(octets[ord("!")]),
        int(octets[65:91].sum()),
        int(octets[48:58].sum()),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """How many words lie in a run of ``window`` words that occurs twice or more."""
    numbers: dict[bytes, int] = {}
    codes = [numbers.setdefault(word, len(numbers)) for word in words]
    runs = list(zip(*(islice(codes, i, None) for i in range(window))))
    first: dict[tuple[int, ...], int] = {}
    covered = np.zeros(len(words) + 1, np.int64)
    for at, run in enumerate(runs):
        before = first.setdefault(run, at)
        if before != at:
            for start in (before, at):
                covered[start] += 1
                covered[start + window] -= 1
    return int((np.cumsum(covered[:-1]) > 0).sum())


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the columns of ``COUNTS`` for every row of ``docs``."""
    return documents_of(docs).select("doc_id", counts_of("text").alias("counts")).select("doc_id", "counts.*")


def counts_of(text: str | Column) -> Column:
    """A struct of the ``COUNTS`` of a text column."""

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS)

    return count(text)


def ratios(counts: pd.DataFrame) -> pd.DataFrame:
    """Size-free measures of texts from their counts; a text without words has 0 for each ratio."""
    words = counts["n_words"].clip(lower=1)
    return pd.DataFrame(
        {
            "log_words": np.log1p(counts["n_words"]),
            "word_length": counts["word_chars"] / words,
            "distinct_words": counts["n_distinct_words"] / words,
            "symbols": counts["n_symbols"] / words,
            "exclamations": counts["n_exclamations"] / words,
            "capitals": counts["n_capitals"] / counts["word_chars"].clip(lower=1),
            "digits": counts["n_digits"] / counts["word_chars"].clip(lower=1),
            "repeated_lines": counts["n_dup_lines"] / counts["n_lines"].clip(lower=1),
            "repeated_words": counts["n_repeat_words"] / words,
        }
    )
