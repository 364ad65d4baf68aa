"""URL allow and block rules, matched simultaneously by a bit-parallel wildcard automaton.

Each glob character maps to one bit of a state vector stored in 64-bit words. Each input character shifts and masks
the state (Shift-And; Baeza-Yates and Gonnet, 1992), and a star acts as a self-loop that keeps its bit set. Matching
costs a few operations per word per character, regardless of how the globs overlap, and never backtracks.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
)

from brandwise.llm.frames import with_struct_fields
from brandwise.llm.workers import WorkerLocal, make_batch_udf
from brandwise.session import BROADCAST_BYTES

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_STATE_WORDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``.

    In both host and path, ``?`` matches one character and ``*`` matches any number, excluding ``/``. In a path,
    ``**`` matches anything.
    """

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )
        if "/" in self.host or "**" in self.host or not self.path.startswith("/"):
            raise ValueError(f"{self.name!r} is not a host followed by a path")

    @property
    def name(self) -> str:
        """The rule name reported in the output."""
        return self.host + self.path

    @property
    def glob(self) -> str:
        """The glob matched against canonical URLs, which have the form ``.<host><path>``."""
        return f"*.{self.host.translate(_ASCII_LOWERCASE_TABLE)}{self.path}**"


class WildcardAutomaton:
    """A multi-pattern matcher that finds the first glob matching an entire string."""

    def __init__(self, globs: Sequence[str]) -> None:
        self._alphabet = np.array(
            sorted({ord(character) for glob in ("/", *globs) for character in glob})
        )
        char_to_row = {chr(code): row for row, code in enumerate(self._alphabet)}
        literals = []
        start_bits = []
        end_bits = []
        any_char_bits = []
        star_bits = []
        globstar_bits = []
        bit = -1
        for glob in globs:
            # A start bit has no incoming transition, so state cannot leak from one glob into the next.
            start_bits.append(bit := bit + 1)
            for token in re.findall(r"\*+|.", glob, re.DOTALL):
                if token.startswith("*"):
                    (star_bits if token == "*" else globstar_bits).append(bit)
                elif token == "?":
                    any_char_bits.append(bit := bit + 1)
                else:
                    literals.append((char_to_row[token], bit := bit + 1))
            end_bits.append(bit)
        self._words = max(bit, 0) // 64 + 1
        self._start, self._accepting, self._ends = (
            self._mask(start_bits),
            self._mask(end_bits),
            np.array(end_bits),
        )
        # One row per alphabet character, plus a final row for all other characters.
        self._advance = np.tile(self._mask(any_char_bits), (len(char_to_row) + 1, 1))
        self._stay = np.tile(
            self._mask(star_bits + globstar_bits), (len(char_to_row) + 1, 1)
        )
        self._advance[char_to_row["/"]], self._stay[char_to_row["/"]] = 0, self._mask(
            globstar_bits
        )
        for row, bit in literals:
            self._advance[row, bit // 64] |= np.uint64(1 << bit % 64)

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching glob for each string, or -1 if none matches."""
        matches = np.empty(len(texts), np.int64)
        longest_first = np.argsort([-len(text) for text in texts])
        batch_size = max(1, _STATE_WORDS_PER_BATCH // self._words)
        for start in range(0, len(texts), batch_size):
            batch_indices = longest_first[start : start + batch_size]
            matches[batch_indices] = self._first_accepted(
                self._run([texts[i] for i in batch_indices])
            )
        return matches

    def _run(self, texts_longest_first: list[str]) -> np.ndarray:
        codes = np.frombuffer("".join(texts_longest_first).encode("utf-32-le"), "<u4")
        rows = np.where(
            np.isin(codes, self._alphabet),
            np.searchsorted(self._alphabet, codes),
            len(self._alphabet),
        )
        lengths = np.array([len(text) for text in texts_longest_first])
        offsets = np.cumsum(lengths) - lengths
        states = np.tile(self._start, (len(lengths), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:n_active]
            char_rows = rows[offsets[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            states[:n_active] = (shifted & self._advance[char_rows]) | (
                state & self._stay[char_rows]
            )
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accepting
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(word_index)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        return np.where(bits != 0, np.searchsorted(self._ends, lowest_set_bit), -1)

    def _mask(self, bits: list[int]) -> np.ndarray:
        flags = np.zeros(64 * self._words, bool)
        flags[bits] = True
        return np.packbits(flags, bitorder="little").view("<u8")


def host_and_path(url: Column) -> Column:
    """Parse a URL into a struct of ASCII-lowercased host and path. Both are empty if it is null or has no ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return struct(
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    )


def bare_host_and_path(url: Column) -> Column:
    """Parse a URL like :func:`host_and_path`, normalizing the parts that could be used to bypass a rule.

    Strips the user info, port and trailing dot from the host, and collapses repeated slashes in the path.
    """
    parts = host_and_path(url)
    host = regexp_replace(parts["host"], r"(?s)\A.*@|\.?(:[0-9]*)?\z", "")
    return struct(
        host.alias("host"),
        regexp_replace(concat(lit("/"), parts["path"]), "/+", "/").alias("path"),
    )


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    otherwise: str = ALLOW,
    canonical: Callable[[Column], Column] = host_and_path,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on the ``url`` column, without a shuffle.

    The longest matching rule applies. Ties are broken by preferring block rules, then by name. If no rule matches, as
    for a null or empty URL, ``rule`` is null and the verdict is ``otherwise``. URLs are never truncated, and each row
    is evaluated independently, including duplicates. Other columns pass through, and empty input gives empty output.
    Raises ``ValueError`` if the automaton would exceed the broadcast limit.
    """
    sorted_rules = sorted(
        set(rules), key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    globs = [rule.glob for rule in sorted_rules]
    characters = "".join(globs)
    if len(characters) * (len(set(characters)) + 2) // 4 > BROADCAST_BYTES.of(
        pages.sparkSession
    ):
        raise ValueError(
            f"the masks of {len(globs)} rules exceed {BROADCAST_BYTES.key}"
        )

    def build_matcher(globs, outcomes):
        return WildcardAutomaton(globs), outcomes

    def match_urls(canonical_urls):
        automaton, outcomes = matcher.get()
        return zip(
            *(
                outcomes[index]
                for index in automaton.first_match(canonical_urls.to_pylist())
            )
        )

    # Index -1 (no match) selects the default outcome at the end of the list.
    outcomes = [
        *((rule.name, rule.verdict) for rule in sorted_rules),
        (None, otherwise),
    ]
    matcher = WorkerLocal(pages.sparkSession, build_matcher, globs, outcomes)
    parsed = with_struct_fields(pages, canonical(col("url")), ["host", "path"])
    rule_match = make_batch_udf(match_urls, "rule string, verdict string")(
        concat(lit("."), "host", "path")
    )
    return with_struct_fields(parsed, rule_match, ["rule", "verdict"])
