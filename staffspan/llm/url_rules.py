"""URL filtering by glob rules, all matched in a single pass by a Shift-And automaton.

Each character of each glob is one bit of a state vector that spans as many 64-bit words as needed
(Baeza-Yates and Gonnet, 1992). One shift and two masks advance all rules by one byte of a URL, so
matching time is linear in the URL's length, regardless of wildcards.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffspan.llm.frames import ascii_lower
from staffspan.llm.words import concat_texts, make_text_udf
from staffspan.sources.schemas import get_unused_column_name

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Approximate work a task does per slice, measured as URL bytes times 64-bit state words.
_WORK_PER_SLICE = 1 << 23


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs whose concatenated host and path fully match one of ``globs``.

    ``*`` matches any number of characters and ``?`` exactly one. Wildcards in the host never
    match into the path.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"rule {self.name} must {ALLOW} or {BLOCK}, not {self.verdict}"
            )


def build_site_rules(rules: Sequence[tuple[str, str]]) -> list[UrlRule]:
    """Build rules from ``(verdict, "host/path")`` pairs, ordered longest pattern first.

    Each rule matches URLs on its host or any subdomain whose path starts with the rule's path.
    """
    site_rules = []
    for verdict, site in sorted(rules, key=lambda rule: -len(rule[1])):
        globs = build_glob_rule(verdict, f"{site}*" if "/" in site else site).globs
        site_rules.append(
            UrlRule(site, verdict, (*globs, *(f"*.{glob}" for glob in globs)))
        )
    return site_rules


def build_glob_rule(verdict: str, glob: str) -> UrlRule:
    """Build a rule from a glob like ``*.example.org/*.exe``. A host-only glob matches any path."""
    host, slash, path = glob.partition("/")
    host = host.encode().lower().decode()
    return UrlRule(glob, verdict, (f"{host}/{path}",) if slash else (host, f"{host}/*"))


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, first matching ``rule`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased; the path
    continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If no rule
    matches, the rule is null and the verdict is ``default``. Rows are evaluated independently,
    without truncating URLs and without a shuffle. Empty input returns an empty DataFrame.
    """
    automaton = GlobAutomaton([rule.globs for rule in rules])
    outcomes = pa.array(
        [*((rule.name, rule.verdict) for rule in rules), (None, default)],
        pa.struct([("rule", pa.string()), ("verdict", pa.string())]),
    )
    match_udf = make_text_udf(
        lambda urls: outcomes.take(automaton.first_match(urls)),
        "rule string, verdict string",
        slice_bytes=max(1, _WORK_PER_SLICE // automaton.words),
    )
    url = F.coalesce("url", F.lit(""))
    outcome_col = get_unused_column_name(pages, "outcome")
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return (
        pages.withColumns({"host": ascii_lower(host), "path": path})
        .withColumn(outcome_col, match_udf(F.concat("host", "path")))
        .withColumns({name: F.col(outcome_col)[name] for name in ("rule", "verdict")})
        .drop(outcome_col)
    )


class GlobAutomaton:
    """Shift-And automaton for groups of globs, packed into bitmasks in order of precedence.

    A glob has one start bit and one bit for each byte it must consume. Consuming a byte shifts an
    active bit left where ``_enter`` allows it, and also keeps it set where ``_stay`` does. Start
    bits have no incoming transitions, so state never carries over from one glob to the next.
    """

    def __init__(self, groups: Sequence[Sequence[str]]) -> None:
        globs = [
            (group, glob.encode())
            for group, patterns in enumerate(groups)
            for glob in patterns
        ]
        self.words = (
            sum(len(glob.replace(b"*", b"")) + 1 for _, glob in globs) // 64 + 1
        )
        self._enter, self._stay = np.zeros((2, 256, self.words), np.uint64)
        self._start, self._accept = np.zeros((2, self.words), np.uint64)
        self._no_match = len(groups)
        self._group_at = np.zeros(64 * self.words, np.int32)
        bit = -1
        for group, glob in globs:
            bit = self._pack(glob, bit + 1)
            self._group_at[bit] = group

    def _pack(self, glob: bytes, bit: int) -> int:
        """Compile ``glob`` into the masks starting at ``bit`` and return its accepting bit."""
        all_bytes = np.arange(256)
        is_utf8_continuation = (all_bytes & 0xC0) == 0x80
        matches_wildcard = all_bytes != ord("/")
        word, mask = _locate_bit(bit)
        self._start[word] |= mask
        for byte in glob:
            if byte == ord("*"):
                self._stay[matches_wildcard, word] |= mask
                continue
            bit += 1
            word, mask = _locate_bit(bit)
            if byte == ord("?"):
                self._enter[matches_wildcard & ~is_utf8_continuation, word] |= mask
                self._stay[is_utf8_continuation, word] |= mask
            else:
                self._enter[byte, word] |= mask
            if byte == ord("/"):
                matches_wildcard[byte] = True
        self._accept[word] |= mask
        return bit

    def first_match(self, urls: pa.Array) -> np.ndarray:
        """Return each URL's first matching group index, or the number of groups if none matches."""
        raw, offsets = concat_texts(urls, b" ")
        data = np.frombuffer(raw, np.uint8)
        lengths = np.diff(offsets) - 1
        order = np.argsort(lengths)
        starts = offsets[order] + 1
        lengths = lengths[order]
        states = np.tile(self._start, (len(urls), 1))
        finished_counts = np.searchsorted(
            lengths, np.arange(lengths.max(initial=0)), "right"
        )
        for step, num_finished in enumerate(finished_counts):
            active = states[num_finished:]
            next_bytes = data[starts[num_finished:] + step]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            states[num_finished:] = (shifted & self._enter[next_bytes]) | (
                active & self._stay[next_bytes]
            )

        accepted = states[np.argsort(order)] & self._accept
        word = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(urls)), word]
        lowest_set_bit = np.frexp((bits & -bits).astype(float))[1] - 1
        return np.where(
            bits != 0, self._group_at[64 * word + lowest_set_bit], self._no_match
        )


def _locate_bit(bit: int) -> tuple[int, np.uint64]:
    return bit // 64, np.uint64(1 << bit % 64)
