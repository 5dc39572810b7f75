"""URL filtering with many wildcard rules at once, by a bit-parallel automaton.

Every rule is a glob over the host and one over the path. All rules are packed
side by side into the bits of a few machine words, one bit for each position in
a rule. Reading one character of a URL moves all rules on with a shift and two
masks (Shift-And), for all URLs of a batch together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands between host and path; no UTF-8 text has this byte.
BOUNDARY = 255


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str


#: Host globs of sites that are not worth reading. They judge only URLs that no rule fits.
JUNK_HOSTS = ("*casino*", "*poker*", "*porn*", "*xxx*", "*viagra*", "*replica-watch*", "*payday-loan*")


class GlobAutomaton:
    """All globs as one automaton. ``*`` stands for any characters, in a host glob up to the host's end."""

    def __init__(self, globs: list[tuple[str, str]]):
        symbols: list[tuple[int, list[int], list[bool]]] = []
        size = 0
        for host, path in globs:
            codes = [*host.encode(), BOUNDARY, *path.encode()]
            symbols.append((size, codes, [i < len(host.encode()) for i in range(len(codes))]))
            size += 1 + sum(c != ord("*") for c in codes)
        self.words = max(1, -(-size // 64))
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        self.final = []
        for bit, codes, in_host in symbols:
            self._set(self.start, bit)
            for code, host in zip(codes, in_host):
                if code != ord("*"):
                    bit += 1
                    self._set(self.step[code], bit)
                else:
                    for any_code in range(256):
                        if not host or any_code != BOUNDARY:
                            self._set(self.stay[any_code], bit)
            self.final.append(bit)

    @staticmethod
    def _set(words: np.ndarray, bit: int) -> None:
        words[bit // 64] |= np.uint64(1 << bit % 64)

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text and a column for each glob: whether the glob fits the whole text."""
        length = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-length, kind="stable")
        codes = np.frombuffer(b"".join(texts), np.uint8)
        at = (np.cumsum(length) - length)[order]
        state = np.tile(self.start, (len(texts), 1))
        reading = np.searchsorted(-length[order], -np.arange(1, length.max(initial=0) + 1), side="right")
        for position, n in enumerate(reading):
            code, now = codes[at[:n] + position], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.step[code] | now & self.stay[code]
        final = np.array(self.final, np.int64)
        fits = np.empty((len(texts), len(final)), bool)
        fits[order] = state[:, final // 64] >> (final % 64).astype(np.uint64) & np.uint64(1)
        return fits


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host after the first ``://``, with A-Z lowered, and the path; both empty if there is no ``://``."""
    _, scheme, rest = (url or "").partition("://")
    address = rest.partition("#")[0].partition("?")[0] if scheme else ""
    host, slash, path = address.partition("/")
    return host.encode("utf-8", "replace").lower().decode(), slash + path


def judge_urls(pages: DataFrame, rules: list[Rule], junk_hosts: tuple[str, ...] = JUNK_HOSTS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages`` (``page_id, url``).

    The longest rule that fits decides, the first listed among equally long
    ones; ``rule`` names it as host and path. Where none fits, ``rule`` is null
    and the verdict is ``block`` for junk hosts, else ``allow``, also for null
    URLs and URLs without a host.
    """
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    globs = [(host, r.path + "*") for r in ranked for host in (r.host, "*." + r.host)]
    automaton = GlobAutomaton(globs + [(glob, "*") for glob in junk_hosts])
    names = np.array([r.host + r.path for r in ranked] + [None], object)
    verdicts = np.array([r.verdict for r in ranked] + ["allow"], object)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(urls: pd.Series) -> pd.DataFrame:
        parts = [host_and_path(url) for url in urls]
        separator = bytes([BOUNDARY])
        fits = automaton.matches([h.encode("utf-8", "replace") + separator + p.encode("utf-8", "replace") for h, p in parts])
        by_rule = fits[:, : 2 * len(ranked)].reshape(len(parts), len(ranked), 2).any(axis=2)
        best = np.where(by_rule.any(axis=1), by_rule.argmax(axis=1) if ranked else 0, len(ranked))
        junk = (best == len(ranked)) & fits[:, 2 * len(ranked) :].any(axis=1)
        host, path = zip(*parts) if parts else ((), ())
        return pd.DataFrame({"host": host, "path": path, "rule": names[best], "verdict": np.where(junk, "block", verdicts[best])})

    return pages.select(pages["page_id"], judged(pages["url"]).alias("judged")).select("page_id", "judged.*")
