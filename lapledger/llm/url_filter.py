"""URL filtering: compile all glob rules into one Shift-And automaton that matches each canonical URL in a single pass.

A URL's *host* starts after the first ``://`` and ends at ``/``, ``?``, ``#`` or the end of the string, with ASCII
letters lowercased. Its *path* continues up to ``?``, ``#`` or the end. The canonical URL is their concatenation. Both
are empty if the URL is null or has no ``://``. URLs are never truncated, and rows are processed independently without a
shuffle. Empty input produces empty output.

A glob must match the entire canonical URL. ``**`` matches any text, ``*`` any text without ``/``, and ``?`` a single
character other than ``/``. A backslash escapes the next character.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, regexp_extract, translate

from lapledger.llm import batches
from lapledger.llm.frames import select_columns, sanitize_text

ALLOW, BLOCK = "allow", "block"

# Keywords that flag gambling, adult, drug, spam and advertising hosts when delimited by dots or hyphens.
UNWANTED_HOST_WORDS = tuple(
    "ads adserver adult bets betting casino malware phishing pills porn spam xxx".split()
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_GLOB_TOKEN_RE = re.compile(rb"\\.|\*+|.", re.DOTALL)
_BYTE_VALUES = np.arange(256)
_CONTINUATION_BYTE_MASK = batches.is_utf8_continuation(_BYTE_VALUES)


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for the URLs that match any of the ``globs``, reported under ``name``."""

    name: str
    verdict: str
    globs: tuple[str, ...]


def _escape_glob(text: str) -> str:
    return re.sub(r"[\\*?]", r"\\\g<0>", text)


def build_site_rules(entries: Iterable[tuple[str, str]]) -> list[Rule]:
    """Rules from pairs like ``("block", "example.org/es/")``, the longest first and, on a tie, blocks first.

    Each fits its host and all subdomains, where the path starts with the rule's.
    """
    rules = []
    for verdict, site in sorted(
        entries, key=lambda entry: (-len(entry[1]), entry[0] != BLOCK)
    ):
        host, slash, path = site.partition("/")
        suffixes = [f"/{_escape_glob(path)}**"] if slash else ["", "/**"]
        globs = (
            f"{subdomain}{_escape_glob(host.lower())}{suffix}"
            for subdomain in ("", "*.")
            for suffix in suffixes
        )
        rules.append(Rule(site, verdict, tuple(globs)))
    return rules


def build_host_word_rules(words: Iterable[str] = UNWANTED_HOST_WORDS) -> list[Rule]:
    """Build rules that block hosts by whole-word match: ``ads`` matches ``ads-1.test`` but not ``roads.test``."""
    affixes = [
        (prefix, suffix)
        for prefix in ("", "*.", "*-")
        for suffix in ("", "/**", ".**", "-**", ":**")
    ]
    return [
        Rule(f"*{word}*", BLOCK, tuple(map(_escape_glob(word).join, affixes)))
        for word in words
    ]


class GlobAutomaton:
    """A Shift-And matcher with one state bit per glob position, packed into 64-bit words.

    A bit is set while the input read so far matches the glob up to that position. Each byte shifts a bit forward if the
    next position accepts that byte, and keeps it set if a wildcard self-loop does.
    """

    def __init__(self, globs: Sequence[str]):
        empty_mask = np.zeros(256, np.bool_)
        transitions = []
        self_loops = []
        starts = []
        ends = []
        for glob in globs:
            starts.append(len(transitions))
            transitions.append(empty_mask)
            self_loops.append(empty_mask)
            for token in _GLOB_TOKEN_RE.findall(glob.encode()):
                if token.startswith(b"*"):
                    self_loops[-1] = (_BYTE_VALUES != ord("/")) | (token != b"*")
                elif token == b"?":
                    transitions.append(
                        (_BYTE_VALUES != ord("/")) & ~_CONTINUATION_BYTE_MASK
                    )
                    self_loops.append(_CONTINUATION_BYTE_MASK)
                else:
                    transitions.append(_BYTE_VALUES == token[-1])
                    self_loops.append(empty_mask)
            ends.append(len(transitions) - 1)
        n_bits = 64 * (len(transitions) // 64 + 1)

        def pack_bits(bits: np.ndarray) -> np.ndarray:
            padded = np.zeros((len(bits), n_bits), np.bool_)
            padded[:, : bits.shape[1]] = bits
            return np.packbits(padded, axis=1, bitorder="little").view("<u8")

        self._enters, self._stays = (
            pack_bits(np.reshape(masks, (-1, 256)).T)
            for masks in (transitions, self_loops)
        )
        self._start, self._accept = (
            pack_bits(np.isin(np.arange(n_bits), indices)[None])
            for indices in (starts, ends)
        )
        self._ends = np.array(ends)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each text, or -1 if none matches."""
        # Process in chunks to limit the state to a few megabytes regardless of the number of globs.
        step = max(1, (1 << 18) // self._start.size)
        return np.concatenate(
            [
                self._run(texts[start : start + step])
                for start in range(0, len(texts), step)
            ]
        )

    def _run(self, texts: pa.Array) -> np.ndarray:
        data, offsets = batches.byte_view(texts)
        length_order = np.argsort(np.diff(offsets), kind="stable")
        lengths = np.diff(offsets)[length_order]
        starts = offsets[length_order]
        states = np.repeat(self._start, len(texts), axis=0)
        for position, n_finished in enumerate(
            np.searchsorted(lengths, np.arange(lengths[-1]), "right")
        ):
            state = states[n_finished:]
            symbols = data[starts[n_finished:] + position]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state[:] = shifted & self._enters[symbols] | state & self._stays[symbols]
        accepted = (states & self._accept)[np.argsort(length_order)]
        word_indices = (accepted != 0).argmax(1)
        match_bits = accepted[np.arange(len(texts)), word_indices]
        lowest_bit = 64 * word_indices + np.bitwise_count(
            ~match_bits & (match_bits - np.uint64(1))
        )
        return np.where(match_bits != 0, np.searchsorted(self._ends, lowest_bit), -1)


def extract_host(url: Column | str) -> Column:
    """Extract the host from a URL, lowercasing ASCII letters."""
    return translate(
        regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path from a URL."""
    return regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, 2)


def match_first_rule(
    canonical_url: Column, rules: Sequence[Rule], default: str = ALLOW
) -> Column:
    """Return a struct of the first matching ``rule`` name and its ``verdict``, or null and ``default`` if unmatched."""
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs])
    outcomes = [(rule.name, rule.verdict) for rule in rules for _ in rule.globs] + [
        (None, default)
    ]

    def match_urls(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = pa.array(
            outcomes, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )
        return (
            lookup.take(automaton.first_match(urls) % len(lookup)) for urls in slices
        )

    return batches.map_text_batches(
        canonical_url, match_urls, "rule string, verdict string"
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW
) -> DataFrame:
    """Classify each row's ``url`` by the first matching rule.

    Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.
    """
    input_df = select_columns(pages, page_id="page_id", url="url")
    parsed_df = input_df.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    classified_df = parsed_df.withColumn(
        "ruling", match_first_rule(concat("host", "path"), rules, default)
    )
    return classified_df.select(*parsed_df.columns, "ruling.*")
